"""Tests that merges and streams tolerate out-of-order data, replayed batches and crashes."""

from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from skyreckon import aviation
from skyreckon.functions.columns import to_ddl
from skyreckon.plans import revisions
from skyreckon.streaming.job import read_file_stream
from skyreckon.streaming.messages import EventUpsert
from skyreckon.streaming.regions import LocationClusters
from tests.awkward import write_tables
from tests.support import assert_same_rows


@pytest.fixture
def messages(table):
    """Return a factory that builds event updates from (update_id, ev_id, day of change, city)."""

    def create_updates(*versions):
        rows = []
        for update_id, ev_id, day, city in versions:
            fields = {"update_id": update_id, "ev_id": ev_id, "ev_city": city}
            fields["changed_at"] = day and datetime(2025, 1, day)
            rows.append(tuple(map(fields.get, aviation.EVENT_UPDATES_SCHEMA)))
        return table(to_ddl(aviation.EVENT_UPDATES_SCHEMA), *rows).coalesce(1)

    return create_updates


def test_merge_keeps_latest_versions_with_out_of_order_and_replayed_batches(
    messages, tmp_path
):
    raw_df = messages((0, "a", 5, "old"), (0, "b", 5, "old"), (0, "c", None, "old"))
    events = revisions.initialize_events_table(
        raw_df.select(*aviation.RAW_EVENTS_SCHEMA), str(tmp_path)
    )
    later_batch = messages(
        (7, "b", 5, None), (8, "c", None, "tie"), (9, "d", 1, "stale")
    )
    earlier_batch = messages(
        (1, "a", 4, "stale"),
        (2, "a", None, "stale"),
        (3, "b", 5, "x"),
        (4, "d", 2, "new"),
    )
    for batch in (later_batch, earlier_batch, later_batch):
        revisions.merge_updates(events, batch)
    expected = [("a", "old", None), ("b", None, 7), ("c", "tie", 8), ("d", "new", 4)]
    assert_same_rows(events.read()["ev_id", "ev_city", "update_id"], expected)


def test_refresh_inserts_updates_and_deletes_events_idempotently(spark, tmp_path):
    def make_event(ev_id: str, wx_temp: float | None, **overrides) -> dict:
        location = {
            "ev_city": "Town",
            "ev_country": "C",
            "latitude": "1",
            "longitude": "2",
        }
        weather = {"vis_sm": 10.0, "wind_vel_kts": 5.0, "wx_temp": wx_temp}
        return (
            {"ev_id": ev_id, "ev_date": "2020-01-01"} | location | weather | overrides
        )

    aircraft = {"acft_make": "make", "acft_model": "model", "total_seats": "2"}
    sources = {
        "raw_events": [
            make_event("same", 50.0),
            make_event("filled", None),
            make_event("spoilt", 70.0),
        ],
        "raw_aircraft": [
            aircraft | {"row_no": n, "ev_id": ev_id}
            for n, ev_id in enumerate(("same", "filled", "spoilt", "new"))
        ],
    }
    updates = [
        make_event("spoilt", 70.0, update_id=1, latitude="N"),
        make_event("new", 30.0, update_id=2),
    ]
    write_tables(tmp_path / "first", sources)
    write_tables(tmp_path / "later", sources | {"event_updates": updates})

    store_dir = str(tmp_path / "store")
    revisions.run(spark, str(tmp_path / "first"), store_dir)
    changes = revisions.run(spark, str(tmp_path / "later"), store_dir)
    assert_same_rows(
        changes, [("new", "inserted"), ("filled", "replaced"), ("spoilt", "removed")]
    )
    master = revisions.open_master_table(spark, f"{store_dir}/master").read()
    assert_same_rows(
        master["ev_id", "wx_temp"], [("same", 50.0), ("filled", 40.0), ("new", 30.0)]
    )
    assert revisions.run(spark, str(tmp_path / "later"), store_dir).isEmpty()


def test_crash_between_batch_write_and_checkpoint_creates_no_duplicates(
    cramped, messages, tmp_path
):
    class CrashingUpsert(EventUpsert):
        def store(self, batch, batch_id):
            super().store(batch, batch_id)
            raise OSError("lost the machine")

    def append_and_process(job_class, batch):
        batch.write.parquet(str(tmp_path / "inbox"), mode="append")
        job = job_class(cramped, str(tmp_path))
        stream = read_file_stream(
            cramped, tmp_path / "inbox", to_ddl(aviation.EVENT_UPDATES_SCHEMA)
        )
        job.start(stream, tmp_path / "progress").awaitTermination()
        return job.result()

    with pytest.raises(StreamingQueryException, match="lost the machine"):
        append_and_process(
            CrashingUpsert, messages((2, "a", 9, "latest"), (3, "b", 1, "first"))
        )
    result = append_and_process(
        EventUpsert, messages((1, "a", 1, "late"), (3, "b", 1, "first"))
    )
    expected = [("a", "latest", 2), ("b", "first", 1)]
    assert_same_rows(result["ev_id", "ev_city", "versions"], expected)


def test_centroids_are_added_incrementally_and_batch_replay_is_idempotent(
    spark, table, tmp_path
):
    schema = "record_no bigint, latitude double, longitude double"
    job = LocationClusters(spark, str(tmp_path), k=2)
    job.store(table(schema), 0)
    job.store(table(schema, (1, 0.0, 0.0)), 1)
    for _ in range(2):
        job.store(table(schema, (2, 0.5, 0.0), (3, 80.0, 80.0)), 2)
    assert_same_rows(job.result()["record_no", "cluster"], [(1, 0), (2, 0), (3, 1)])
    assert_same_rows(job.centroids.read(), [(0, 0.25, 0.0, 2), (1, 80.0, 80.0, 1)])

"""Streaming jobs for event update messages. Each message holds a full version of one event."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyreckon import aviation
from skyreckon.functions.columns import to_ddl
from skyreckon.operators.children import first_non_null
from skyreckon.operators.joins import lookup, prefilter_by_keys
from skyreckon.operators.normalize import coerce_types
from skyreckon.operators.regression import ols_predict
from skyreckon.plans.events import ACCEPTED, validate_events
from skyreckon.plans.injury_model import TARGET, load_model
from skyreckon.plans.revisions import VERSION_COLUMNS, STORED_EVENTS_SCHEMA
from skyreckon.runtime import cached, materialize_with_size
from skyreckon.sources.stored import StoredTable
from skyreckon.streaming.job import StreamJob

_VALIDATED_UPDATES_SCHEMA = aviation.EVENT_UPDATES_SCHEMA | {
    "event_ts": "timestamp_ntz",
    "decoded_latitude": "double",
    "decoded_longitude": "double",
    "status": "string",
    "bad_value": "string",
}
_SCORES_SCHEMA = {"update_id": "bigint", "ev_id": "string", f"pred_{TARGET}": "double"}


class EventUpsert(StreamJob):
    """Upserts the latest version of each event, with a count of its distinct ``versions``."""

    reads = aviation.EVENT_UPDATES_SCHEMA

    def __init__(self, spark: SparkSession, output_dir: str):
        schema = to_ddl(STORED_EVENTS_SCHEMA | {"versions": "bigint"})
        self.table = StoredTable(spark, f"{output_dir}/events", schema, key=["ev_id"])

    def transform(self, stream_df: DataFrame) -> DataFrame:
        latest_version = F.max_by(
            F.struct(*STORED_EVENTS_SCHEMA), F.struct(*VERSION_COLUMNS)
        )
        return (
            stream_df.dropDuplicates(["update_id"])
            .groupBy("ev_id")
            .agg(latest_version.alias("latest"), F.count("*").alias("versions"))
            .select("latest.*", "versions")
        )


class EventIntake(StreamJob):
    """Deduplicates, validates and decodes messages; stores valid ones and quarantines the rest."""

    reads = aviation.EVENT_UPDATES_SCHEMA

    def __init__(self, spark: SparkSession, output_dir: str):
        self.table = StoredTable(
            spark, f"{output_dir}/accepted", to_ddl(_VALIDATED_UPDATES_SCHEMA)
        )
        self.quarantine = StoredTable(
            spark, f"{output_dir}/quarantine", to_ddl(_VALIDATED_UPDATES_SCHEMA)
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return validate_events(stream_df.dropDuplicates(["update_id"]))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as validated_df:
            self.table.add(validated_df.filter(f"status = '{ACCEPTED}'"), batch_id)
            self.quarantine.add(
                validated_df.filter(f"status != '{ACCEPTED}'"), batch_id
            )

    def result(self) -> DataFrame:
        """Return the union of accepted and quarantined messages, with decoded coordinates."""
        combined_df = self.table.read().unionByName(self.quarantine.read())
        return combined_df.selectExpr(
            *("update_id", "ev_id", "status", "event_ts"),
            "decoded_latitude AS latitude",
            "decoded_longitude AS longitude",
        )


class InjuryScoring(StreamJob):
    """Scores deduplicated messages with a saved model, using weather and aircraft features."""

    reads = aviation.EVENT_UPDATES_SCHEMA

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        model_path: str,
        aircraft_df: DataFrame,
    ):
        self.table = StoredTable(spark, f"{output_dir}/scores", to_ddl(_SCORES_SCHEMA))
        self.model = load_model(spark, model_path)
        feature_types = dict.fromkeys(aviation.AIRCRAFT_FEATURES, "double")
        features_df = first_non_null(
            aircraft_df, "ev_id", "row_no", list(feature_types)
        )
        self.aircraft = materialize_with_size(coerce_types(features_df, feature_types))

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(
            "update_id", "ev_id", *aviation.WEATHER_FEATURES
        ).dropDuplicates(["update_id"])

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as updates_df:
            aircraft = self.aircraft
            if not aircraft.broadcastable:
                aircraft = prefilter_by_keys(
                    aircraft.frame, updates_df.select("ev_id").distinct()
                )
            scored_df = ols_predict(lookup(updates_df, aircraft, ["ev_id"]), self.model)
            self.table.add(scored_df.selectExpr(*_SCORES_SCHEMA), batch_id)

"""Small accident tables for testing edge cases.

All data is synthetic, including the corrupted fields, URLs and email addresses. It covers NaN,
negative zero, empty strings, ties, exact duplicates, and skewed keys with a third of the rows.
"""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from skyreckon import aviation

ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
}
NAN = math.nan
SENTENCES = (
    "The pilot's loss of lift in gusts led to a hard landing.",
    "LOSS OF LIFT, loss of lift; gust after gust and two hard landings.",
    "The café’s No. 2 engine stopped for undetermined reasons.",
    "Contributing to the accident was glass in the Straße fuel valves.",
    "A factor was the fuel valve at 120 feet, 10s after take-off.",
    "*This report was modified on a later day.* Engines and wings were lost.",
    'Member A. "B" Nobody did not approve this text.\r\nThe wing stalled.',
    "See https://example.invalid/a?b=1 or write to nobody@example.invalid @ once.",
    "The reason for this occurrence was undetermined. Also causal were ŒILLET Æther ǿ.",
    'Re\u0301sume\u0301 \\ "quoted", жолвир ルヴォク ✈ causing the accident at dusk.\tNo.3 seal',
)


def write_tables(
    output_dir: Path, tables: dict[str, list[dict]], files: int = 1
) -> None:
    """Write each table's rows as Parquet, filling missing columns with null."""
    for name, types in aviation.TABLE_SCHEMAS.items():
        schema = pa.schema(
            {column: ARROW_TYPES[dtype] for column, dtype in types.items()}
        )
        (output_dir / f"{name}.parquet").mkdir(parents=True)
        for part in range(files):
            arrow_table = pa.Table.from_pylist(
                tables.get(name, [])[part::files], schema
            )
            pq.write_table(
                arrow_table, output_dir / f"{name}.parquet" / f"part-{part}.parquet"
            )


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def maybe_edge_case(value, *edge_cases):
        return value if rng.random() < 0.85 else rng.choice((None, *edge_cases))

    def make_skewed_key(prefix: str, cardinality: int) -> str:
        return f"{prefix}{0 if rng.random() < 1 / 3 else rng.randrange(cardinality)}"

    def make_date() -> datetime:
        year_start = datetime(rng.choice((2018, 2019, 2020, 2022)), 1, 1)
        return year_start + timedelta(rng.randrange(330))

    def make_narrative() -> str | None:
        text = " ".join(rng.choices(SENTENCES, k=rng.randint(1, 3)))
        return maybe_edge_case(
            f"{text} w{rng.randrange(250)}", "", " Missing. ", "missing", "N/A", "a\rb"
        )

    def make_weather() -> dict:
        return {
            "vis_sm": maybe_edge_case(
                rng.choice((10.0, 10.0, 10.0, 0.25, 7.0)), NAN, 100.0, 8000.0, -0.0
            ),
            "wind_vel_kts": maybe_edge_case(
                float(rng.randrange(30)), NAN, 100.0, 120.0, 121.0, -0.0
            ),
            "wx_temp": maybe_edge_case(
                rng.randrange(200, 900) / 10, NAN, -75.0, 100.0, 295.0
            ),
            "inj_tot_t": maybe_edge_case(2.0, NAN),
            "light_cond": maybe_edge_case(
                rng.choice(("DAYL", "DAYL", "NITE", "DUSK")), "", "NA", "dayl"
            ),
            "ev_highest_injury": maybe_edge_case(rng.choice(("NONE", "MINR", "FATL"))),
        }

    def make_event(ev_id: str) -> dict:
        date_format = rng.choice(("%Y-%m-%d", "%Y-%m-%d %H:%M:%S", "%m/%d/%Y"))
        return make_weather() | {
            "ev_id": ev_id,
            "ev_date": maybe_edge_case(
                make_date().strftime(date_format),
                *(
                    "2013-02-30",
                    "31/12/2009",
                    "0000-01-01",
                    "1979-12-31 23:59:59",
                    "1980-01-01",
                ),
                *(
                    "2019-03-10 02:30:00",
                    "2019-1-5",
                    " 2019-01-05",
                    "2019-01-05\n",
                    "N/A",
                ),
            ),
            "ev_time": maybe_edge_case(
                f"{rng.randrange(24)}{rng.randrange(60):02}.0",
                *(
                    "2400",
                    "2401",
                    "1260",
                    "-5",
                    "930.7",
                    " 5\t",
                    "9.3e2",
                    "12D",
                    "09:30",
                    "",
                ),
            ),
            "ev_city": maybe_edge_case(
                make_skewed_key('Town, "old" ', 40),
                "",
                "\t",
                "NaN",
                "NONE",
                " na ",
                "null",
            ),
            "ev_state": maybe_edge_case("BD"),
            "ev_country": maybe_edge_case(
                "QMC", "XAV", "xav", "XAV", "XAV", "  ", "na"
            ),
            "latitude": maybe_edge_case(
                f"{rng.randrange(80):02}{rng.randrange(10000):04}{rng.choice('NSns')}",
                *(
                    "-14.25S",
                    "41150N",
                    "900000N",
                    "44.5D",
                    "N",
                    " 12.5 N\t",
                    "123456 N",
                    "1e1",
                ),
            ),
            "longitude": maybe_edge_case(
                f"{rng.randrange(170):03}{rng.randrange(10000):04}{rng.choice('EWw')}",
                *(
                    "98.5W",
                    "983000W",
                    "-180",
                    "180.01",
                    "1E",
                    "1E2E",
                    "",
                    "0000000W",
                    ".5",
                ),
            ),
            "ev_type": maybe_edge_case("ACC", "INC", "INC"),
            "changed_at": maybe_edge_case(
                datetime(2023, 1, rng.randint(1, 3), microsecond=250)
            ),
        }

    def make_foreign_key() -> str | None:
        return maybe_edge_case(make_skewed_key("E", 200), "", "NA", "e1", "E1 ")

    def make_aircraft(row_no: int) -> dict:
        return {
            "row_no": row_no,
            "ev_id": make_foreign_key(),
            "acft_make": maybe_edge_case(
                make_skewed_key("Make", 9), "", "N/A", "Straße", "make1 "
            ),
            "acft_model": maybe_edge_case(
                make_skewed_key(rng.choice("mM"), 70), "", "None"
            ),
            "damage": maybe_edge_case(rng.choice(("SUBS", "DEST")), ""),
            "num_eng": maybe_edge_case(rng.choice((None, 2.0, 10.0)), NAN, 0.0),
            "acft_year": maybe_edge_case(
                str(rng.randrange(2012, 2026)), "0", "9999", " 1977.0 ", "1968D"
            ),
            "total_seats": maybe_edge_case(
                rng.choice((None, "2", "5.0", "9")), "7400", "1,200", "NaN"
            ),
            "regis_no": maybe_edge_case(f"Q0-{row_no % 7}"),
        }

    def make_record(record_no: int) -> dict:
        seats = float(rng.choice((2, 4, 6, 150)))
        location_draw = rng.random()
        gaussian_point = (rng.gauss(38, 6), rng.gauss(rng.choice((-120, -98, -80)), 4))
        grid_point = (float(rng.randrange(30, 36)), float(rng.randrange(-112, -106)))
        latitude, longitude = (
            (40.5, -100.25)
            if location_draw < 1 / 3
            else grid_point if location_draw < 0.5 else gaussian_point
        )
        aircraft_make = make_skewed_key("MAKE", 8)
        return make_weather() | {
            "record_no": record_no,
            "ev_id": maybe_edge_case(f"R{record_no // 2}", ""),
            "ev_date": maybe_edge_case(
                make_date(),
                datetime(2019, 3, 10, 2, 30, 0, 5),
                datetime(2020, 2, 29, 23),
            ),
            "ev_time": maybe_edge_case(
                f"{rng.randrange(24):02}:59", "24:00", "24:01", " 9:30 ", "9:30:00"
            ),
            "ev_type": maybe_edge_case(
                rng.choice(("ACC", "ACC", "INC") if seats < 9 else ("INC",)), "acc"
            ),
            "ev_city": maybe_edge_case(
                make_skewed_key("Town ", 30), "<NA>", "Otros", "Otros", " a,\n", "None"
            ),
            "ev_country": maybe_edge_case(
                make_skewed_key("C", 45), "", "É", "E\u0301", "😀", "\uffee"
            ),
            "latitude": maybe_edge_case(latitude, NAN, 0.0, -0.0, -0.2, 90.0, 700.0),
            "longitude": maybe_edge_case(longitude, NAN, -110.0, -90.0, -0.5, -4000.0),
            "acft_make": maybe_edge_case(
                aircraft_make, "", "MAKE1 ", f"RARE{record_no}"
            ),
            "acft_model": str(rng.randrange(12)) if rng.random() < 0.97 else None,
            "damage": maybe_edge_case(
                rng.choice(("SUBS", "SUBS", "DEST", "MINR")), "UNK"
            ),
            "num_eng": (
                1.0 if aircraft_make == "MAKE0" else maybe_edge_case(seats / 2 % 5, NAN)
            ),
            "acft_year": maybe_edge_case(
                float(rng.randrange(1970, 2018)), NAN, 0.0, 2021.0, 2029.0, 1999.5
            ),
            "total_seats": maybe_edge_case(seats, NAN, 600.0, 7400.0),
            "inj_total": maybe_edge_case(int(seats / 2) + rng.randrange(3), 0, 300, -3),
            "narr_cause": make_narrative(),
        }

    def shuffle_rows(rows: list[dict], num_duplicates: int = 0) -> list[dict]:
        rows = rows + rng.sample(rows, num_duplicates)
        return rng.sample(rows, len(rows))

    raw_counts = (
        "2",
        "2.0",
        "1.9",
        "-1.9",
        " 2 ",
        "0",
        "+3",
        "1e1",
        ".5",
        "1e30",
        "3D",
        "x",
        "",
        None,
    )
    injuries = [
        {
            "ev_id": make_foreign_key(),
            "injury_level": maybe_edge_case("NONE", "TOTL"),
            "inj_person_count": count,
        }
        for count in rng.choices(raw_counts, k=400)
    ]
    updates = [
        make_event(make_skewed_key("E", 200))
        | {"update_id": update_id, "sent_at": datetime(2025, 1, 1)}
        for update_id in range(150)
    ]
    records = [make_record(record_no) for record_no in range(-300, 1800, 3)]
    records += [
        row | {"record_no": 2**40 + n} for n, row in enumerate(records[:1] * 25)
    ]
    stop_words = "the of to in and a was after at or it's were missing".split()
    return {
        "raw_events": shuffle_rows(
            [make_event(ev_id) for ev_id in ("", "NA", *[f"E{n}" for n in range(180)])]
        ),
        "raw_aircraft": shuffle_rows(
            [make_aircraft(row_no) for row_no in range(5, 1300, 3)]
        ),
        "raw_injury": shuffle_rows(injuries, num_duplicates=40),
        "raw_narratives": shuffle_rows(
            [
                {"ev_id": make_foreign_key(), "narr_cause": make_narrative()}
                for _ in range(250)
            ],
            num_duplicates=20,
        ),
        "event_updates": shuffle_rows(updates, num_duplicates=30),
        "accident_records": shuffle_rows(records),
        "stop_words": [{"word": word, "list_name": "general"} for word in stop_words]
        + [{"word": "the", "list_name": "cloud"}],
    }

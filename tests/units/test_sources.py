"""Tests for CSV I/O and stored tables. The edge-case field values are synthetic."""

import io
import math
from datetime import datetime
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import functions as F

from skyreckon.sources import csv_files
from skyreckon.sources.stored import StoredTable
from skyreckon.sources.tables import load_records, with_record_numbers
from tests.support import assert_same_rows, collect_rows

EDGE_CASE_STRINGS = (
    *(
        "a\r\nb",
        "a\rb",
        "\n",
        "end\r",
        " both ",
        "\t",
        '"',
        '""',
        '"a"',
        'a"\n"b',
        "a\\",
        '\\"',
    ),
    *(
        "a,b",
        "",
        "#x",
        "\x00",
        "\ufeffa",
        "\u2028",
        "None",
        "😀",
        "text",
        "x" * 100_000,
        None,
    ),
)


def test_csv_round_trip_preserves_edge_case_values(spark, table, tmp_path):
    timestamp = datetime(2019, 3, 10, 2, 30, 0, 7)
    rows = [
        (text, 0.1 + i, timestamp, text) for i, text in enumerate(EDGE_CASE_STRINGS)
    ]
    rows += [
        (None, None, None, None),
        ("a", math.nan, None, "a"),
        ("a", math.nan, None, "a"),
    ]
    df = table("text string, x double, at timestamp_ntz, last string", *rows)
    for _ in range(2):
        csv_files.write_csv(df, tmp_path / "out")
    assert_same_rows(
        csv_files.read_csv_with_schema(spark, tmp_path / "out", df.schema), rows
    )


def test_write_csv_does_not_overwrite_unrelated_files(table, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            csv_files.write_csv(table("n int", 1), path)
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_single_column_csv_preserves_null_rows(spark, table, tmp_path):
    csv_files.write_csv(table("n int", 1, None), tmp_path / "out")
    assert_same_rows(
        csv_files.read_csv_with_schema(spark, tmp_path / "out", "n int"),
        [(1,), (None,)],
    )


def test_types_are_inferred_after_missing_tokens_become_null(spark, tmp_path):
    max_bigint = 2**63 - 1
    lines = ["n,x,word,void", f"{max_bigint},1.5,NONE,NA", "N/A, 2 ,12D,"]
    (tmp_path / "in.csv").write_bytes("\r\n".join(lines).encode())
    df = csv_files.csv_scan(spark, tmp_path / "in.csv").table
    assert [dtype for _, dtype in df.dtypes] == ["bigint", "double", "string", "string"]
    assert_same_rows(df, [(max_bigint, 1.5, "NONE", None), (None, 2.0, "12D", None)])


def test_missing_input_raises_file_not_found(spark, tmp_path):
    for reader in (csv_files.csv_scan, load_records):
        with pytest.raises(FileNotFoundError):
            reader(spark, tmp_path / "absent.csv")


def test_load_records_is_consistent_across_source_types(spark, table, tmp_path):
    row = (7, datetime(2020, 3, 4), 1.5, "None")
    df = table(
        "record_no bigint, ev_date timestamp_ntz, vis_sm double, ev_city string", row
    )
    df.createOrReplaceTempView("some_records")
    df.write.partitionBy("ev_city").parquet(str(tmp_path / "parquet"))
    csv_files.write_csv(df, tmp_path / "iso")
    csv_files.write_csv(df, tmp_path / "month_first", csv_files.MONTH_FIRST)
    StoredTable(spark, str(tmp_path / "stored"), df.schema.toDDL()).replace(df)
    for source in ("some_records", *tmp_path.iterdir()):
        assert collect_rows(load_records(spark, source)) == [row]


def test_missing_record_numbers_are_assigned_in_event_order(table):
    df = table(
        "ev_id string, text string", ("b", "x"), ("a", "y"), ("b", "x"), ("c", None)
    )
    expected = [(0, "a", "y"), (1, "b", "x"), (2, "b", "x"), (3, "c", None)]
    assert_same_rows(with_record_numbers(df), expected)


def test_upserts_persist_after_compaction_and_batch_replay(spark, table, tmp_path):
    schema = "v int, id string"
    stored_table = StoredTable(
        spark, str(tmp_path / "t"), schema, key=["id"], compact_after=2
    )
    assert stored_table.read().isEmpty()
    stored_table.replace(table(schema, (0, "a"), (0, "b"), (0, "c")))
    stored_table.add(table(schema, (1, "a"), (1, "d")))
    stored_table.add(table(schema, (None, "a")))
    for _ in range(2):
        stored_table.add(table(schema, (3, "b")), version=3)
    assert_same_rows(stored_table.read(), [(None, "a"), (3, "b"), (0, "c"), (1, "d")])
    assert_same_rows(
        stored_table.read(before=2), [(1, "a"), (0, "b"), (0, "c"), (1, "d")]
    )
    stale_dirs = {
        str(Path(path).relative_to(tmp_path / "t"))
        for path in stored_table.superseded()
    }
    assert stale_dirs == {
        "snapshot/_version=0",
        "changes/_version=1",
        "changes/_version=2",
    }


def test_failed_write_preserves_existing_data(spark, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path / "t"), "id bigint")
    stored_table.replace(spark.range(2))
    with pytest.raises(Exception, match="stopped"):
        stored_table.replace(
            spark.range(9).where(F.expr("if(id < 8, true, raise_error('stopped'))"))
        )
    assert_same_rows(stored_table.read(), [(0,), (1,)])
    stored_table.replace(stored_table.read().selectExpr("id + 5 AS id"))
    assert_same_rows(stored_table.read(), [(5,), (6,)])


@pytest.mark.parametrize(
    "row", ["a,loss of power, then fire", "a,,,x", 'a,"b\n",', ",b,c"]
)
def test_extra_fields_raise_regardless_of_projection_or_filter(spark, tmp_path, row):
    (tmp_path / "in.csv").write_text(f"id,text\nfine,row\n{row}\n")
    df = csv_files.read_csv_as_strings(spark, tmp_path / "in.csv")
    for action in (df.collect, df.count, df.select("id").where("id = 'fine'").collect):
        with pytest.raises(Exception, match="in.csv has more fields than its header"):
            action()


def test_missing_trailing_fields_are_filled_with_nulls(spark, tmp_path):
    (tmp_path / "in.csv").write_text('a,b,c\n"1,2,""3"",4",5\n')
    df = csv_files.read_csv_as_strings(spark, tmp_path / "in.csv")
    assert collect_rows(df) == [('1,2,"3",4', "5", None)]


def test_missing_value_tokens_match_pandas():
    tokens = [
        *csv_files.MISSING_TOKENS,
        "NONE",
        "none",
        "na",
        "Null",
        " NA",
        "-",
        "nil",
        "NaT",
    ]
    pdf = pd.read_csv(
        io.StringIO("n,word\n" + "".join(f"0,{token}\n" for token in tokens))
    )
    assert list(pdf.word.isna()) == [True] * 19 + [False] * 8

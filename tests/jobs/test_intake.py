"""Tests for ingesting a master CSV without record numbers. All records are synthetic."""

import pytest

from skyreckon.plans import descriptive, intake, narratives
from tests.support import assert_same_rows, read_csv

HEADER = (
    "ev_id,light_cond,damage,acft_make,ev_country,ev_type,wx_temp,narr_cause,remark\n"
)
FILES = {
    "b 1.csv": 'z,NITE,NONE,N/A,USA,ACC,NaN,"two\nlines",\n',
    "b+2.csv": "y,DAYL,NONE,Zeta,USA,INC,7.5,None,\n"
    + "x,NITE,DEST,Alfa,USA,ACC,, N/A,kept\n" * 2,
    "a.csv": "w,DUSK,SUBS,Alfa,CAN,ACC,1,first,\n",
}


@pytest.fixture
def source(tmp_path):
    (tmp_path / "in").mkdir()
    for name, rows in FILES.items():
        (tmp_path / "in" / name).write_text(HEADER + rows)
    return str(tmp_path / "in")


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_records_are_numbered_and_encoded_in_file_order(
    request, source, tmp_path, session
):
    spark = request.getfixturevalue(session)
    output_dir = tmp_path / "out"
    records = intake.run(spark, source, str(output_dir), null_tokens=True).table
    assert_same_rows(
        records.select(
            "record_no", "ev_id", "wx_temp", "narr_cause", *intake.CODE_COLUMNS.values()
        ),
        [
            (1, "w", 1.0, "first", 0, 0, 0, 0, 0),
            (2, "z", None, "two\nlines", None, None, None, None, None),
            (3, "y", 7.5, None, 1, 1, 1, 1, 1),
            (4, "x", None, " N/A", 2, 2, 0, 1, 0),
            (5, "x", None, " N/A", 2, 2, 0, 1, 0),
        ],
    )
    assert "remark" in records.columns and "vis_sm" not in records.columns
    column_status = read_csv(output_dir / "columns").set_index("column_name").status
    assert (column_status.vis_sm, column_status.wx_temp) == ("absent", "ok")
    make_codes = read_csv(output_dir / "dictionary").query("column_name == 'acft_make'")
    assert_same_rows(make_codes[["code", "label"]], [(0, "Alfa"), (1, "Zeta")])


def test_null_tokens_are_preserved_by_default_and_output_can_be_analysed(
    spark, source, tmp_path
):
    for null_tokens in (True, False):
        records = intake.run(spark, source, str(tmp_path / "out"), null_tokens).table
    assert records.filter("acft_make = 'N/A' AND make_code = 1").count() == 1
    profile = descriptive.run(
        spark, str(tmp_path / "out/records"), str(tmp_path / "report")
    ).table
    assert profile.filter("column_name = 'wx_temp'").first().n == 2


def test_term_rank_ties_use_file_order_without_record_numbers(spark, tmp_path):
    (tmp_path / "in.csv").write_text("ev_id,narr_cause\nb,zulu\na,alfa\n")
    terms = narratives.run(
        spark, str(tmp_path / "in.csv"), str(tmp_path / "out"), []
    ).table
    assert_same_rows(terms.select("term_rank", "term"), [(1, "zulu"), (2, "alfa")])

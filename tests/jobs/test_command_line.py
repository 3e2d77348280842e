import pytest

from skyreckon import cli
from skyreckon.sources.stored import StoredTable
from tests.support import (
    assert_same_rows,
    inject_chart_write_failure,
    load_generated_table,
    read_csv,
)


def test_options_are_passed_to_job(spark, tmp_path, capsys):
    csv_rows = "".join(
        f"e,{day},1\n" for day in ("2020-01-01", "03/01/2020", "03/02/2020", "")
    )
    (tmp_path / "in.csv").write_text("ev_id,ev_date,inj_total\n" + csv_rows)
    assert (
        cli.main(
            ["forecast", str(tmp_path / "in.csv"), str(tmp_path), "--horizon", "2"]
        )
        == 0
    )
    assert list(read_csv(tmp_path / "forecast").forecast) == pytest.approx([2.0, 2.5])
    assert "2020-05-31" in capsys.readouterr().out


def test_failed_export_is_reported_after_writing_other_tables(table, tmp_path):
    table("a int, b int", (1, 2)).write.parquet(str(tmp_path / "there.parquet"))
    with pytest.raises(SystemExit, match="absent failed"):
        cli.main(
            [
                "export",
                str(tmp_path),
                str(tmp_path / "out"),
                "--tables",
                "absent",
                "there",
            ]
        )
    assert_same_rows(read_csv(tmp_path / "out/there"), [(1, 2)])


def test_import_infers_numeric_column_types(spark, tmp_path):
    (tmp_path / "parts.csv").write_text("name,weight\nwing,1.5\n7,NA\n")
    cli.main(["import", str(tmp_path), str(tmp_path / "out"), "--tables", "parts"])
    stored_df = spark.read.parquet(str(tmp_path / "out/parts.parquet"))
    assert_same_rows(stored_df, [("wing", 1.5), ("7", None)])


def test_each_stream_run_ingests_only_new_files(spark, table, tmp_path):
    for text in ("The wing, the wing", "A wing tip"):
        batch = table("ev_id string, narr_cause string", ("e", text))
        batch.write.parquet(str(tmp_path / "inbox"), mode="append")
        cli.main(
            [
                "stream",
                str(tmp_path / "inbox"),
                str(tmp_path / "out"),
                "--keep",
                "words",
            ]
        )
    word_counts = StoredTable(spark, str(tmp_path / "out/words"), key=["word"]).read()
    assert_same_rows(word_counts, [("wing", 3, 2), ("tip", 1, 1)])


def test_chart_failure_exits_with_error(spark, tmp_path, monkeypatch):
    (tmp_path / "in.csv").write_text(
        "acft_make,latitude,longitude,inj_total\nA,1,2,3\n"
    )
    inject_chart_write_failure(monkeypatch, f"{tmp_path}/out/chart=map")
    with pytest.raises(SystemExit, match="map failed"):
        cli.main(["charts", str(tmp_path / "in.csv"), str(tmp_path / "out")])
    assert spark.read.parquet(str(tmp_path / "out/chart=makes")).count() == 1


@pytest.mark.parametrize("option, label", [([], "N/A"), (["--null-tokens"], "<NA>")])
def test_null_tokens_are_parsed_only_when_flag_is_set(spark, tmp_path, option, label):
    (tmp_path / "in.csv").write_text("acft_make\nN/A\n")
    cli.main(["charts", str(tmp_path / "in.csv"), str(tmp_path / "out"), *option])
    assert spark.read.parquet(str(tmp_path / "out/chart=makes")).first().label == label


def test_regression_diagnostics_write_all_outputs(spark, tmp_path):
    records = load_generated_table("accident_records").drop(
        columns=["record_no", "narr_cause"]
    )
    records.to_csv(tmp_path / "in.csv", index=False)
    cli.main(
        [
            "diagnose",
            str(tmp_path / "in.csv"),
            str(tmp_path / "out"),
            "--cluster",
            "ev_id",
        ]
    )
    row_counts = {
        path.name: len(read_csv(path)) for path in (tmp_path / "out").iterdir()
    }
    n_fitted = read_csv(tmp_path / "out/metrics").n[0]
    summary_counts = {
        "metrics": 1,
        "features": 6,
        "classical": 7,
        "robust": 7,
        "tests": 4,
    }
    assert row_counts == summary_counts | {"intervals": n_fitted, "influence": n_fitted}

import io

import pandas as pd

from skyreckon.aviation import CATEGORICAL_COLUMNS, REGRESSION_CAPS, SOURCE_TABLES
from skyreckon.queries import exchange
from tests.support import assert_same_rows, checks, collect_rows


@checks(exchange.export_source_tables)
def test_missing_table_does_not_fail_other_exports(tables):
    report = {
        row[0]: row[1:]
        for row in collect_rows(tables.arrow(exchange.export_source_tables))
    }
    *outcome, message = report.pop("raw_engines")
    assert outcome == ["failed", None, None] and "raw_engines" in message
    assert report == {
        name: ("ok", *tables.table(name).shape, None) for name in SOURCE_TABLES
    }


@checks(exchange.aircraft_from_untyped_csv)
def test_inferred_types_and_nulls_match_pandas(tables):
    expected = pd.read_csv(
        io.StringIO(tables.table("raw_aircraft").to_csv(index=False))
    )
    actual = tables.result(exchange.aircraft_from_untyped_csv)
    # The only intended difference: an all-null column stays a string, whereas pandas infers float.
    dtypes = {
        name: values.dtype if values.count() else object
        for name, values in expected.items()
    }
    assert actual.dtypes.to_dict() == dtypes
    assert_same_rows(actual, expected)

import pytest

from skyreckon.aviation import SOURCE_TABLES
from tests.support import load_generated_table


@pytest.fixture(scope="session")
def exports(tmp_path_factory):
    """Simulate an external export: one CSV per source table, with no ``row_no`` for aircraft."""
    export_dir = tmp_path_factory.mktemp("exports")
    for name in SOURCE_TABLES:
        df = load_generated_table(name)
        if "row_no" in df:
            df = df.sort_values("row_no").drop(columns="row_no")
        df.iloc[:, ::-1].to_csv(export_dir / f"{name}.csv", index=False)
    return export_dir

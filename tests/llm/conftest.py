"""Fixtures for the generated corpus tables."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def corpus(corpus_dir):
    """Return a function that reads a generated table into a pandas DataFrame."""
    return lambda name: pq.read_table(f"{corpus_dir}/{name}.parquet").to_pandas()

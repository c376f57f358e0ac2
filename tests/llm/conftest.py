"""Shared fixtures for the corpus operator tests."""

from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import create_df

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = "id row hash slot group tile vector weight label score kept component_id shard_id token_ids features start"


@pytest.fixture
def table(spark) -> Callable[[str, list[tuple]], DataFrame]:
    """Return a DataFrame factory that appends extra columns to expose column name collisions."""

    def build_df(schema: str, rows: list[tuple]) -> DataFrame:
        return create_df(spark, schema, rows).withColumns(
            dict.fromkeys(CONFLICTING_COLUMNS.split(), F.lit("extra"))
        )

    return build_df

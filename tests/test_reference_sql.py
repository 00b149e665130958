"""Every query with reference SQL returns exactly the rows DuckDB computes.

The reference SQL is written in a different shape (window deduplication,
calendar range joins, correlated subqueries), so each side checks the other.
"""

import os
import tempfile

import pytest

from staylens.plans.sql import available, reference_sql
from tests.frames import assert_same_rows, duckdb_rows, spark_rows
from tests.registry import STREAMS, query_function

SCALES = ["odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", available())
def test_matches_reference_sql(spark, data_root, name, scale):
    source = os.path.join(data_root, scale)
    fn = query_function(name)
    if name in STREAMS:
        df = fn(spark, source, work_dir=tempfile.mkdtemp(prefix="staylens-stream-"))
    elif "out_dir" in fn.__code__.co_varnames:
        df = fn(spark, source, out_dir=tempfile.mkdtemp(prefix="staylens-out-"))
    else:
        df = fn(spark, source)
    cols, expected = duckdb_rows(source, reference_sql(name))
    assert df.columns == cols
    assert_same_rows(spark_rows(df), expected, name)

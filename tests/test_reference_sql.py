"""Each job with reference SQL returns exactly the rows that SQL states.

Run on a regular data folder and on a small copy full of nulls, repeated rows
and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from liftlab.plans import duckdb_sql, jobs
from liftlab.sources.schemas import RAW_SCHEMAS
from tests.compare import assert_same_rows, duckdb_rows, rows_of


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(duckdb_sql.ORACLE_SQL))
def test_job_matches_reference_sql(spark, data_root, name, folder):
    data_dir = os.path.join(data_root, folder)
    df = getattr(jobs, name)(spark, data_dir)
    cols, expected = duckdb_rows(duckdb_sql.ORACLE_SQL[name], data_dir, list(RAW_SCHEMAS))
    assert df.columns == cols
    assert_same_rows(rows_of(df), expected, name)

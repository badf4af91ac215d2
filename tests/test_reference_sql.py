"""Every job with reference SQL returns what the SQL returns, on the sf0.01
tables and on the small tables full of odd rows."""

from __future__ import annotations

import pytest

from stratum.plans import jobs
from stratum.plans.reference import reference_names, reference_sql
from tests.compare import assert_same_rows, duckdb_rows
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", reference_names())
def test_job_matches_reference_sql(spark, name, folder):
    path = data_dir(folder)
    df = getattr(jobs, name)(spark, path)
    ref_cols, ref_rows = duckdb_rows(path, reference_sql(name))
    assert_same_rows(df.columns, df.collect(), ref_cols, ref_rows)

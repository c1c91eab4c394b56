"""Every job with reference SQL returns what the SQL returns, on the regular
tables and on the small copy full of NULLs, repeats and repeated keys."""

import pandas as pd
import pytest

from tapline import jobs
from tapline.plans.sql import available, reference_sql
from tests.compare import assert_same_rows, duckdb_result, spark_pandas

NAMES = available()


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, name, which, sf001, odd_dir):
    source = sf001 if which == "sf0.01" else odd_dir
    expected = duckdb_result(source, reference_sql(name))
    actual = spark_pandas(getattr(jobs, name)(spark, source))
    expected = pd.DataFrame(
        [tuple(None if pd.isna(v) else v for v in r) for r in expected.itertuples(index=False, name=None)],
        columns=expected.columns,
        dtype=object,
    )
    assert_same_rows(actual, expected)

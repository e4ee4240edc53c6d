"""Every job with a DuckDB statement also agrees with it on the copy of the tables that
carries NULLs, repeated rows and repeated keys."""

import pytest

from compare import data_root, duck, unmatched
from slipway import jobs
from slipway.plans import oracles

ODD = data_root() / "odd"
JOBS = sorted(oracles.by_job())


@pytest.mark.skipif(not ODD.exists(), reason="no odd-table copy")
@pytest.mark.parametrize("job", JOBS)
def test_job_matches_oracle_on_odd_tables(spark, job):
    df = getattr(jobs, job)(spark, str(ODD))
    expected = duck(str(ODD)).sql(oracles.statement(job))
    assert df.columns == expected.columns
    only_spark, only_duck = unmatched([tuple(r) for r in df.collect()], expected.fetchall())
    assert not only_spark and not only_duck, (only_spark[:5], only_duck[:5])

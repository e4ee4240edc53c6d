"""Each job with a DuckDB statement of its result must agree with it row for row."""

import pytest

from compare import duck, unmatched
from slipway import jobs
from slipway.plans import oracles

JOBS = sorted(oracles.by_job())


@pytest.mark.parametrize("job", JOBS)
def test_job_matches_oracle(spark, sf001, job):
    df = getattr(jobs, job)(spark, sf001)
    expected = duck(sf001).sql(oracles.statement(job))
    assert df.columns == expected.columns
    only_spark, only_duck = unmatched([tuple(r) for r in df.collect()], expected.fetchall())
    assert not only_spark and not only_duck, (only_spark[:5], only_duck[:5])

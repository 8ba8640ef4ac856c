"""Every job with reference SQL returns the same rows as that SQL on sf0.01."""

import pytest

from hourcast.plans import jobs
from hourcast.plans.reference_sql import reference_sql
from tests.frames import assert_same_rows, duck

CASES = sorted(reference_sql())


@pytest.mark.parametrize("name", CASES)
def test_job_matches_reference_sql(spark, sf001, name):
    actual = getattr(jobs, name)(spark, sf001).toPandas()
    expected = duck(sf001, reference_sql()[name])
    assert_same_rows(actual, expected[list(actual.columns)] if set(actual.columns) == set(expected.columns) else expected)

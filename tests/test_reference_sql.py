"""Each query with reference SQL returns exactly the rows DuckDB computes from the same tables."""

import pytest

from campuslake import jobs
from campuslake.plans.reference_sql import reference_sql
from tests.oracle import assert_matches

CASES = sorted(reference_sql())


@pytest.mark.parametrize("name", CASES)
def test_query_matches_reference_sql(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    assert_matches(df, sf001, reference_sql()[name])

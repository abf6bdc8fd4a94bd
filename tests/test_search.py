import pytest

from hirelens.jobs import search as jobs
from hirelens.reference_sql import reference_sql
from tests.oracle import data_dir, diff

CASES = ["personalized_search"]


@pytest.mark.parametrize("name", CASES)
def test_matches_reference_sql(spark, name):
    d = data_dir("sf0.01")
    assert diff(getattr(jobs, name)(spark, d), reference_sql(name), d) is None

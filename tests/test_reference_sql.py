"""Every job with reference SQL returns exactly the rows DuckDB computes from the raw tables."""

import pytest

from chainlake import jobs
from chainlake.plans.reference import names, reference_sql
from tests.compare import assert_same, duck

NAMES = names()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference(spark, data_root, folder, name):
    root = f"{data_root}/{folder}"
    df = getattr(jobs, name)(spark, root)
    assert_same(df, duck(root), reference_sql(name), f"{name}@{folder}")

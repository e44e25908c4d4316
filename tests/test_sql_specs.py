"""Every query with specification SQL returns exactly what the SQL returns."""

import pytest

from spendgate import oracles
from spendgate.plans import jobs
from tests.helpers import assert_same_rows, duck

NAMES = sorted(oracles.all_sql())


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_matches_specification_sql(spark, name, scale):
    from tests.conftest import data_root

    data = f"{data_root()}/{scale}"
    df = getattr(jobs, name)(spark, data)
    assert_same_rows(df, duck(data), oracles.sql(name))

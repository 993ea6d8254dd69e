"""Every job with expected-result SQL returns exactly what the SQL states."""

from __future__ import annotations

import pytest

from areatally.plans import queries as Q
from areatally.expected_sql import all_expected_sql
from tests.compare import assert_same_rows, duck_rows

CASES = sorted(all_expected_sql())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_job_matches_expected_sql(spark, data_root, name, folder):
    path = f"{data_root}/{folder}"
    cols, rows = duck_rows(path, all_expected_sql()[name])
    df = getattr(Q, f"{name}_job")(spark, path)
    assert_same_rows(df, cols, rows)

"""Findings and risk over dated snapshots against their expected-result SQL."""

import pytest

from cirrusguard.plans import history
from tests import compare


@pytest.mark.parametrize("name", ["finding_lifecycle", "daily_account_risk", "privilege_changes"])
def test_history_matches_expected_sql(spark, table_dir, name):
    compare.assert_same(getattr(history, name)(spark, table_dir), compare.duck(table_dir),
                        getattr(history, name.upper() + "_SQL"))

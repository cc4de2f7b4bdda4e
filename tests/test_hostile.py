"""The list of hostile addresses against its expected-result SQL."""

from cirrusguard.plans import hostile
from tests import compare


def test_hostile_sources(spark, table_dir):
    compare.assert_same(hostile.hostile_sources(spark, table_dir), compare.duck(table_dir), hostile.HOSTILE_SOURCES_SQL)

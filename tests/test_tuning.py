"""Cross-validation scores each fold with a model of the others; the winner alone meets the later capture."""

import statistics

import pytest

from benchlab.functions.splits import key_hash
from benchlab.operators import features as fx

SETTINGS = [(0.01, 0.5), (0.1, 1.0)]


def test_key_hash_is_spread_evenly(spark):
    sizes = [r["count"] for r in spark.range(5000).groupBy(key_hash(296, "id") % 5).count().collect()]
    assert len(sizes) == 5 and statistics.pstdev(sizes) < 100

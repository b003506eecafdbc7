"""A comparison of two copies shuffles only rows in buckets that differ."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dbfleet.operators import movement


@pytest.mark.parametrize("few", [0, 100_000])
def test_one_changed_row_leaves_one_bucket(spark, monkeypatch, few):
    monkeypatch.setattr(movement, "FEW_ROWS", few)
    left = spark.range(50_000).select("id", F.when(F.col("id") % 7 > 0, F.col("id") % 100).alias("v"), F.create_map(F.lit("k"), "id").alias("m"))
    right = left.withColumn("v", F.when(F.col("id") == 77, F.lit(-1)).otherwise(F.col("v"))).unionByName(left.where("id = 5"))
    kept = [side.count() for side in movement.only_differing(left, right)]
    assert all(1 <= n <= (3 if few == 0 else 300) for n in kept)
    assert movement.table_diff(left, right) == (50_000, 50_001, 1, 2, True)
    assert movement.table_diff(left, left.limit(0)) == (50_000, 0, 50_000, 0, True)

"""The skew-aware left join: same rows as a plain left join, and its hot key
can be split by adaptive execution."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clinicflow.operators import keep_left_join

from compare import assert_same_rows


@pytest.fixture()
def hot(spark):
    # A third of the right side carries key 0, which also exists on the left;
    # other right keys are missing on the left, and some keys are NULL.
    left = spark.range(0, 3000).select(
        F.when(F.col("id") % 500 == 7, F.lit(None)).otherwise(F.col("id")).alias("k"), (F.col("id") * 10).alias("a")
    )
    right = spark.range(0, 30000).select(
        F.when(F.col("id") % 3 == 0, F.lit(0))
        .when(F.col("id") % 101 == 1, F.lit(None))
        .otherwise(F.col("id") % 5000)
        .cast("long")
        .alias("k"),
        F.col("id").alias("b"),
    )
    return left, right


def test_same_rows_as_left_outer_join(spark, hot):
    left, right = hot
    got = keep_left_join(left, right, "k").select("k", "a", "b")
    want = left.join(right, "k", "left").select("k", "a", "b")
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])


def test_hot_key_is_split_by_adaptive_execution(spark, hot, capsys):
    left, right = hot
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        df = keep_left_join(left, right, "k")
        df.collect()  # runs the plan; explain then shows the final adaptive plan
        df.explain(mode="formatted")
        plan = capsys.readouterr().out
    finally:
        for key in settings:
            spark.conf.unset(key)
    assert "isSkewJoin=true" in plan or "skewed" in plan.lower()

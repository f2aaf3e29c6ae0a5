"""Half-up rounding and action refresh on values with known answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from lotwise.functions.numeric import round_half_up
from lotwise.operators.recommend import ACTION_TABLE_COLUMNS, refresh_open_actions


def test_round_half_up_follows_the_decimal_value(spark):
    rows = [(94.5 * 0.75, 70.88), (0.1 * 3 * 0.5, 0.15), (1.005, 1.01), (-1.005, -1.0), (187.5, 187.5), (None, None)]
    got = spark.createDataFrame(rows, "x double, want double").select(round_half_up("x"), "want").collect()
    assert all(a == b for a, b in got), got


def test_round_half_up_keeps_nan_and_infinity(spark):
    got = [r[0] for r in spark.createDataFrame([(math.nan,), (math.inf,), (-math.inf,)], "x double")
           .select(round_half_up("x")).collect()]
    assert math.isnan(got[0]) and got[1:] == [math.inf, -math.inf]


def test_refresh_keeps_every_action_that_is_not_open(spark, small):
    stored = spark.read.parquet(f"{small}/action_recommendation.parquet").limit(5)
    states = ["OPEN", " open", "", None, "DONE"]
    stored = (stored.withColumn("action_id", F.row_number().over(_by_id()).cast("long"))
              .withColumn("action_status", F.get(F.array(*map(F.lit, states)), (F.col("action_id") - 1).cast("int"))))
    new = stored.select(*ACTION_TABLE_COLUMNS).limit(0)
    assert sorted(r.action_id for r in refresh_open_actions(stored, new).collect()) == [3, 4, 5]


def _by_id():
    from pyspark.sql import Window

    return Window.orderBy("action_id")

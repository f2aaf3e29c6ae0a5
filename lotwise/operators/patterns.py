"""Parameters that go wrong together more often than chance explains."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def anomaly_patterns(lots: DataFrame, anomalies: DataFrame, cause_rule: DataFrame, least_support: float = 0.01) -> DataFrame:
    """Every set of two or more parameters that are all abnormal on a share of the lots.

    ``lift`` compares that share with what independent parameters would give, and
    ``has_bonus`` tells whether a cause rule already rewards two of them. Lots without
    anomalies count as lots. The frequent sets are found by parallel FP-growth.
    """
    together = anomalies.groupBy("lot_id").agg(F.collect_set("parameter_name").alias("items"))
    baskets = lots.select("lot_id").join(together, "lot_id", "left").select(
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))
    total = baskets.count()
    # a little less than asked, as the product of share and lots may round up; exact below
    found = FPGrowth(itemsCol="items", minSupport=max(least_support - 1e-9, 0.0)).fit(baskets).freqItemsets
    found = found.where(F.col("freq") >= F.lit(least_support * total - 1e-6)).withColumn("items", F.array_sort("items"))
    support = F.col("freq") / F.lit(float(max(total, 1)))
    single = found.where(F.size("items") == 1).select(F.col("items")[0].alias("item"), support.alias("alone"))
    sets = found.where(F.size("items") > 1).select(F.array_join("items", ", ").alias("parameters"), "items",
                                                   F.col("freq").alias("lot_count"), support.alias("support"))
    expected = (sets.select("parameters", F.explode("items").alias("item")).join(single, "item")
                .groupBy("parameters").agg(F.product("alone").alias("expected")))
    # the rule table is small and fixed
    rewarded = [F.array_contains("items", r.parameter_name) & F.array_contains("items", r.other_parameter_name)
                for r in cause_rule.where("rule_kind = 'BONUS' and other_parameter_name is not null")
                .select("parameter_name", "other_parameter_name").distinct().collect()]
    return sets.join(expected, "parameters").select(
        "parameters", F.size("items").alias("parameter_count"), "lot_count", "support",
        (F.col("support") / F.col("expected")).alias("lift"),
        reduce(lambda a, b: a | b, rewarded, F.lit(False)).alias("has_bonus"))

"""Failure-risk model: split, train, evaluate, score.

Forest and boosted trees are MLlib's models, trained from counts of binned rows
(``operators.forest``, ``operators.boosting``).
Evaluation is plain aggregation: the confusion matrix is four ``count_if``s,
and the exact ROC AUC is a rank-sum computed from per-score counts with a
bucketed running total, so no step sorts the whole table in one task.
"""

from __future__ import annotations

import json
import os
from math import ceil

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.grading import RISK_ORDER, ordinal
from ..functions.numeric import round_half_up, safe_ratio
from ..functions.sequence import running_totals, sequence_positions
from .boosting import CountedBoosting
from .features import FEATURES, LABEL
from .forest import CountedForest

SEED = 42

# Forest settings: 300 trees, depth at most 10, at least 2 rows per leaf,
# square-root feature sampling, balanced class weights.
FOREST = {"numTrees": 300, "maxDepth": 10, "minInstancesPerNode": 2,
          "featureSubsetStrategy": "sqrt", "seed": SEED, "maxBins": 32, "impurity": "gini"}


# Boosted trees: each tree sees half of the rows and a third of the features.
BOOSTED = {"maxIter": 40, "maxDepth": 4, "stepSize": 0.15, "subsamplingRate": 0.5, "minInstancesPerNode": 10,
           "featureSubsetStrategy": "onethird"}


# Most training rows of the forest in one partition.
PARTITION_ROWS = 100_000


def _hash_key(seed: int) -> Column:
    """A 40-bit key from the lot id and the seed: the split's reproducible random order."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col("lot_id")), F.lit(1 << 40))


def stratified_split(dataset: DataFrame, test_fraction: float = 0.2, seed: int = SEED,
                     label: str = LABEL) -> DataFrame:
    """Every row once as TRAIN or TEST; per label, round(fraction × count) rows are TEST.

    Rows are ordered per label by a seeded hash; the first ones form the test
    set. Positions use hash-prefix buckets, so the two label groups never sit in
    two tasks. A single label value raises an error when the plan runs.
    """
    keyed = dataset.withColumn("_h", _hash_key(seed))
    pos = sequence_positions(keyed, [label], ["_h", "lot_id"], F.floor(F.col("_h") / F.lit(1 << 28)),
                             with_count=True)
    classes = dataset.select(F.count_distinct(label)).scalar()
    is_test = F.col("_pos") <= F.round(F.col("_n") * F.lit(test_fraction))
    split = (F.when(classes < 2, F.raise_error(F.lit("the dataset holds a single label value")))
             .when(is_test, "TEST").otherwise("TRAIN"))
    return pos.withColumn("split", split).drop("_h", "_pos", "_n")


def class_weights(train: DataFrame, label: str = LABEL) -> DataFrame:
    """Balanced weights n / (2 × class count), as a column ``w``."""
    n = train.select(F.count("*")).scalar()
    per = train.groupBy(label).agg(F.count("*").alias("_c"))
    k = per.select(F.count("*")).scalar()
    # one row per label value (0 or 1): bounded by construction
    return train.join(F.broadcast(per), label).withColumn(
        "w", n / (k * F.col("_c")).cast("double")).drop("_c")


def fit_spread(pipeline: Pipeline, train: DataFrame) -> PipelineModel:
    """Fit on partitions of about ``PARTITION_ROWS`` rows at most; fewer rows stay as they lie.

    Bootstrap samples follow the partitions and the order in them, so both come from the lot
    ids alone and a repeated training gives the same trees.
    """
    rows = train.count()
    if rows <= PARTITION_ROWS:
        return pipeline.fit(train)
    parts = max(ceil(rows / PARTITION_ROWS), train.sparkSession.sparkContext.defaultParallelism)
    # read several times before training keeps its own copy, which needs the memory
    spread = train.repartition(parts, "lot_id").sortWithinPartitions("lot_id").persist(StorageLevel.DISK_ONLY)
    try:
        return pipeline.fit(spread)
    finally:
        spread.unpersist()


def forest_pipeline(features: list[str] = FEATURES, label: str = LABEL, **overrides) -> Pipeline:
    settings = {**FOREST, **overrides}
    assembler = VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="error")
    forest = RandomForestClassifier(featuresCol="features", labelCol=label, weightCol="w",
                                    probabilityCol="probability", predictionCol="prediction",
                                    **settings)
    return Pipeline(stages=[assembler, CountedForest(forest, key="lot_id")])


def train_forest(train: DataFrame, features: list[str] = FEATURES, label: str = LABEL,
                 **overrides) -> PipelineModel:
    weighted = class_weights(train.select("lot_id", *features, F.col(label).cast("double").alias(label)),
                             label)
    return fit_spread(forest_pipeline(features, label, **overrides), weighted)


def train_boosted_trees(train: DataFrame, features: list[str], label: str = LABEL, seed: int = SEED) -> PipelineModel:
    """Small trees that each correct the ones before, on balanced classes."""
    weighted = class_weights(train.select("lot_id", *features, F.col(label).cast("double").alias(label)), label)
    trees = GBTClassifier(featuresCol="features", labelCol=label, weightCol="w", seed=seed, **BOOSTED)
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    return Pipeline(stages=[assembler, CountedBoosting(trees, key="lot_id")]).fit(weighted)


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Adds ``failure_probability`` (class-1 probability) and ``prediction``."""
    out = model.transform(rows)
    return out.withColumn("failure_probability", vector_to_array("probability")[1]).drop(
        "features", "rawPrediction", "probability")


def binary_metrics(scored: DataFrame, score_col: str, label: str = LABEL,
                   threshold: float = 0.5) -> DataFrame:
    """Confusion matrix, accuracy, precision, recall and test size (zero divisors give 0)."""
    pred = F.col(score_col) >= threshold
    y = F.col(label) == 1
    m = scored.agg(
        F.count_if(~pred & ~y).alias("tn"), F.count_if(pred & ~y).alias("fp"),
        F.count_if(~pred & y).alias("fn"), F.count_if(pred & y).alias("tp"),
        F.count("*").alias("test_size"),
    )
    tp, tn, fp, fn = (F.col(c).cast("double") for c in ["tp", "tn", "fp", "fn"])
    return m.select(
        "tn", "fp", "fn", "tp",
        safe_ratio(tp + tn, F.col("test_size").cast("double")).alias("accuracy"),
        safe_ratio(tp, tp + fp).alias("precision"),
        safe_ratio(tp, tp + fn).alias("recall"),
        "test_size",
    )


AUC_BUCKETS = 1 << 16


def roc_auc(scored: DataFrame, score_col: str, label: str = LABEL) -> DataFrame:
    """Exact ROC AUC: share of (positive, negative) pairs ranked right, ties count half.

    Rows are first reduced to one row per distinct score (so a score shared by
    many rows costs one row), then negatives below each score come from a
    running total over score buckets. Null when a class is absent.
    """
    y = F.col(label) == 1
    per_score = scored.groupBy(F.col(score_col).alias("s")).agg(
        F.count_if(y).alias("pos"), F.count_if(~y).alias("neg"))
    bucket = F.floor(F.least(F.greatest(F.col("s"), F.lit(0.0)), F.lit(1.0)) * F.lit(AUC_BUCKETS - 1))
    ranked = _running_negatives(per_score, bucket)
    pairs = F.col("pos") * (F.col("neg_before") + F.lit(0.5) * F.col("neg"))
    tot = ranked.agg(F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"),
                     F.sum(pairs).alias("_good"))
    both = (F.col("positives") > 0) & (F.col("negatives") > 0)
    return tot.select(
        F.coalesce("positives", F.lit(0)).cast("long").alias("positives"),
        F.coalesce("negatives", F.lit(0)).cast("long").alias("negatives"),
        F.when(both, F.col("_good") / (F.col("positives").cast("double") * F.col("negatives")))
        .alias("roc_auc"),
    )


def pr_auc(scored: DataFrame, score_col: str, label: str = LABEL) -> DataFrame:
    """Exact area under the precision-recall curve: mean precision over the positives.

    Each positive counts with the precision of a threshold at its own score, so equal
    scores share one. Null when a class is absent.
    """
    y = F.col(label) == 1
    per_score = scored.groupBy(F.col(score_col).alias("s")).agg(
        F.count_if(y).alias("pos"), F.count_if(~y).alias("neg"))
    falling = (1 - F.least(F.greatest("s", F.lit(0.0)), F.lit(1.0))) * (AUC_BUCKETS - 1)
    ranked = running_totals(per_score, [F.desc("s")], F.floor(falling), ["pos", "neg"])
    found = F.col("pos") + F.col("pos_before")
    total = ranked.agg(F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"), F.sum(
        F.col("pos") * found / (found + F.col("neg") + F.col("neg_before"))).alias("precisions"))
    return total.select(F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                               F.col("precisions") / F.col("positives")).alias("pr_auc"))


def _running_negatives(per_score: DataFrame, bucket: Column) -> DataFrame:
    return running_totals(per_score, ["s"], bucket, ["neg"])


def classification_report(scored: DataFrame, score_col: str, label: str = LABEL,
                          threshold: float = 0.5) -> DataFrame:
    """Per-class precision, recall, F1 and support, with macro and weighted means.

    One aggregate pass counts the four (prediction, label) cells; the four
    report rows are then built from that single row.
    """
    pred = (F.col(score_col) >= threshold).cast("int")
    y = F.col(label).cast("int")
    c = scored.agg(*[F.count_if((pred == p) & (y == t)).alias(f"n{p}{t}")
                     for p in (0, 1) for t in (0, 1)])
    stats = {}
    for k in (0, 1):
        correct = F.col(f"n{k}{k}").cast("double")
        predicted = (F.col(f"n{k}0") + F.col(f"n{k}1")).cast("double")
        support = (F.col(f"n0{k}") + F.col(f"n1{k}")).cast("double")
        p = safe_ratio(correct, predicted)
        r = safe_ratio(correct, support)
        stats[k] = (p, r, safe_ratio(F.lit(2.0) * p * r, p + r), support)
    n = stats[0][3] + stats[1][3]

    def row(name, p, r, f1, support):
        return F.struct(F.lit(name).alias("label"), p.alias("precision"), r.alias("recall"),
                        f1.alias("f1"), support.cast("long").alias("support"))

    rows = [row(str(k), *stats[k]) for k in (0, 1)]
    rows.append(row("macro avg", *[(stats[0][i] + stats[1][i]) / F.lit(2.0) for i in range(3)], n))
    rows.append(row("weighted avg",
                    *[safe_ratio(stats[0][i] * stats[0][3] + stats[1][i] * stats[1][3], n)
                      for i in range(3)], n))
    return c.select(F.inline(F.array(*rows)))


def threshold_report(scored: DataFrame, score_col: str, label: str = LABEL, step: int = 5) -> DataFrame:
    """Confusion matrix and its ratios at every ``step`` percent; ``best`` marks the greatest F1.

    One pass counts all thresholds; equal F1 values go to the lowest threshold.
    """
    p, y = F.col(score_col), F.col(label) == 1
    percents = range(0, 101, step)
    c = scored.agg(F.count_if(y).alias("pos"), F.count_if(~y).alias("neg"),
                   *[F.count_if((p >= t / 100) & y).alias(f"tp{t}") for t in percents],
                   *[F.count_if((p >= t / 100) & ~y).alias(f"fp{t}") for t in percents])
    m = c.select(F.inline(F.array(*[
        F.struct(F.lit(t).alias("threshold_percent"), (F.col("neg") - F.col(f"fp{t}")).alias("tn"),
                 F.col(f"fp{t}").alias("fp"), (F.col("pos") - F.col(f"tp{t}")).alias("fn"),
                 F.col(f"tp{t}").alias("tp")) for t in percents])))
    tn, fp, fn, tp = (F.col(x).cast("double") for x in ["tn", "fp", "fn", "tp"])
    precision, recall = F.col("precision"), F.col("recall")
    m = m.select("*", safe_ratio(tp + tn, tn + fp + fn + tp).alias("accuracy"),
                 safe_ratio(tp, tp + fp).alias("precision"), safe_ratio(tp, tp + fn).alias("recall"))
    m = m.withColumn("f1", safe_ratio(F.lit(2.0) * precision * recall, precision + recall))
    place = F.row_number().over(Window.orderBy(F.col("f1").desc(), "threshold_percent"))
    return m.withColumn("best", place == 1)


def forest_of(model: PipelineModel):
    return model.stages[-1]


def feature_importance(spark: SparkSession, model: PipelineModel,
                       features: list[str] = FEATURES) -> DataFrame:
    """Impurity importance per feature, ranked (ties by feature order)."""
    imp = forest_of(model).featureImportances.toArray().tolist()
    df = spark.createDataFrame([(f, float(v), i) for i, (f, v) in enumerate(zip(features, imp))],
                               "feature string, importance double, _order int")
    r = F.row_number().over(Window.orderBy(F.col("importance").desc(), F.col("_order").asc()))
    return df.withColumn("rank", r.cast("int")).orderBy("rank").drop("_order")


def risk_level(p: Column) -> Column:
    return (F.when(p >= 0.8, "CRITICAL").when(p >= 0.6, "HIGH").when(p >= 0.4, "MEDIUM")
            .otherwise("LOW"))


ADVICE = {"CRITICAL": "INSPECT_NOW", "HIGH": "CHECK_BEFORE_PRODUCTION", "MEDIUM": "KEEP_WATCHING",
          "LOW": "LOW_RISK"}


def percent_text(p: Column) -> Column:
    return F.concat(F.format_string("%.1f", round_half_up(p * F.lit(100.0), 1)), F.lit("%"))


def risk_message(equipment: Column, p: Column, level: Column) -> Column:
    pct = percent_text(p)
    return (
        F.when(level == "CRITICAL", F.concat(F.lit("Inspect "), equipment, F.lit(" now: failure risk "),
                                             pct, F.lit(".")))
        .when(level == "HIGH", F.concat(F.lit("Check "), equipment, F.lit(" before the next production run: failure risk "),
                                        pct, F.lit(".")))
        .when(level == "MEDIUM", F.concat(F.lit("Keep watching "), equipment, F.lit(": failure risk "), pct,
                                          F.lit(".")))
        .otherwise(F.concat(equipment, F.lit(" is at low risk ("), pct, F.lit(")."))))


def advice_code(level: Column) -> Column:
    expr = None
    for k, v in ADVICE.items():
        expr = F.when(level == k, v) if expr is None else expr.when(level == k, v)
    return expr


def stand_in_probability(rows: DataFrame) -> Column:
    """A transparent score for checking the evaluation code: least(1, DP mean / 2.5)."""
    return F.least(F.lit(1.0), F.col("filter_differential_pressure_mean_5") / F.lit(2.5))


def risk_ranking(latest: DataFrame) -> DataFrame:
    p = stand_in_probability(latest)
    s = latest.select("equipment_id", "lot_id", p.alias("failure_probability"))
    s = s.withColumn("risk_level", risk_level(F.col("failure_probability")))
    # one row per tool: the ranking window is bounded by the fleet size
    r = F.row_number().over(Window.orderBy(ordinal("risk_level", RISK_ORDER).desc(),
                                           F.col("failure_probability").desc(), F.col("equipment_id")))
    return s.withColumn("position", r.cast("int")).select(
        "position", "equipment_id", "lot_id", "failure_probability", "risk_level").orderBy("position")


def risk_kpis(ranking: DataFrame) -> DataFrame:
    return ranking.agg(
        F.count("*").alias("equipment_count"),
        F.max("failure_probability").alias("max_probability"),
        F.avg("failure_probability").alias("mean_probability"),
        F.count_if(F.col("risk_level") == "CRITICAL").alias("critical_count"),
        F.count_if(F.col("risk_level").isin("CRITICAL", "HIGH")).alias("critical_or_high_count"),
    )


def risk_messages(ranking: DataFrame) -> DataFrame:
    p, lvl, eq = F.col("failure_probability"), F.col("risk_level"), F.col("equipment_id")
    return ranking.select("equipment_id", "risk_level", percent_text(p).alias("percent_text"),
                          advice_code(lvl).alias("advice_code"),
                          risk_message(eq, p, lvl).alias("message"))


def save_model(model: PipelineModel, path: str, features: list[str]) -> None:
    """The fitted pipeline and its feature order, side by side in a new folder ``path``."""
    model.write().save(os.path.join(path, "model"))
    _write_json(os.path.join(path, "features"), {"features": list(features), "label": LABEL})


def save_metrics(path: str, metrics: dict) -> None:
    """The evaluation of a saved model, beside it."""
    _write_json(os.path.join(path, "metrics"), metrics)


def _write_json(path: str, value: dict) -> None:
    spark = SparkSession.getActiveSession()
    spark.createDataFrame([(json.dumps(value),)], "value string").coalesce(1).write.text(path)


def load_model(path: str) -> tuple[PipelineModel, list[str]]:
    """The saved pipeline and its feature order."""
    spark = SparkSession.getActiveSession()
    meta = json.loads(spark.read.text(os.path.join(path, "features")).first()[0])
    return PipelineModel.load(os.path.join(path, "model")), meta["features"]

"""Failure-risk queries: rolling features, the forest, its evaluation and explanations.

The dataset is built from the lot trend (one sort per tool chunk, see
``operators.features``). The forest is trained once per folder and session:
the feature dataset and the train/test split are written as stage tables in
the shared checkpoint folder (they feed several readers, and a lost executor
then recomputes nothing upstream), the fitted pipeline is saved beside it and every scoring query uses
the reloaded model, exactly as a separate scoring job would.

Queries named ``model_metrics``, ``roc_auc``, ``classification_report`` and
``risk_*`` score with a transparent stand-in probability (filter-pressure mean
over 2.5) so that the evaluation and reporting code can be checked against
plain SQL independently of the forest.
"""

from __future__ import annotations

import hashlib
import os
from dataclasses import dataclass, field
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.numeric import round_half_up
from ..functions.sequence import day_bucket, running_totals
from ..operators import explain, features, model
from ..operators.features import FEATURES, LABEL, SIGNALS, SUFFIXES
from ..session import ensure_checkpoint_dir, scratch_dir
from ..sources.store import TableStore
from ..workspace import Workspace, write_stage
from .ingest import FACT_TABLES, default_out

# Readable names of the model signals and of the rolling statistics.
SIGNAL_LABELS = {
    "filter_differential_pressure": "Filter differential pressure",
    "flow_rate": "Flow rate",
    "motor_current": "Motor current",
    "vibration": "Vibration",
    "particle_count": "Particle count",
    "yield_percent": "Yield",
}
STAT_LABELS = {
    "mean_5": "5-lot mean",
    "std_5": "5-lot standard deviation",
    "min_5": "5-lot minimum",
    "max_5": "5-lot maximum",
    "slope_5": "5-lot slope",
    "change_1": "change from the previous lot",
}

RISK_COLUMNS = ["equipment_id", "lot_id", "start_time", "severity", "filter_differential_pressure",
                "flow_rate", "motor_current", "vibration", "particle_count", "yield_percent",
                "failure_probability", "failure_probability_percent", "risk_level",
                "recommended_action"]

SHAP_COLUMNS = ["equipment_id", "lot_id", "start_time", "failure_probability", "base_value",
                "feature", "feature_label", "feature_value", "shap_value", "absolute_shap_value",
                "contribution_direction", "engineer_interpretation", "importance_rank"]


# ---- dataset ------------------------------------------------------------------------------

def dataset_of(ws: Workspace) -> DataFrame:
    """The feature dataset, written once as a stage: every model query reads it several times."""
    return write_stage(ws.spark, features.maintenance_dataset(ws.lot_trend))


def stored_csv(spark: SparkSession, base: str, name: str, rows: DataFrame, out: str | None = None) -> DataFrame:
    """Write a result as CSV with a header line, as the next version of its table, and return it."""
    TableStore(spark, out or default_out(spark, base)).write(name, rows, fmt="csv")
    return rows


def maintenance_dataset(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Rolling five-lot features of six signals per tool and the ten-lot failure label; also stored as CSV."""
    return stored_csv(spark, base, "maintenance_dataset", dataset_of(Workspace(spark, base, written=["sensor_means"])), out)


def newest_rows_of(ws: Workspace, lots: int = 16) -> DataFrame:
    """The newest feature-complete lot of each tool, from about its ``lots`` newest lots.

    Tools without such a lot among them are tried again with more lots, at last with all.
    """
    found: list[DataFrame] = []
    for newest in (lots, 16 * lots, None):
        part = ws if newest is None else ws.ends_of_tools(newest)
        found.append(write_stage(ws.spark, features.latest_feature_rows(features.maintenance_dataset(part.lot_trend))))
        # mostly none are left, which the lots alone tell, without their facts
        left = write_stage(ws.spark, ws.table("lot_history").join(found[-1], "equipment_id", "left_anti").select("lot_id"))
        if left.isEmpty():
            break
        ws = ws.for_lots(left)
        if ws.lots_having().isEmpty():
            break
    return reduce(DataFrame.unionByName, found)


def latest_feature_rows(spark: SparkSession, base: str) -> DataFrame:
    """The newest feature-complete lot of each tool."""
    return newest_rows_of(Workspace(spark, base))


def label_summary(spark: SparkSession, base: str) -> DataFrame:
    """Label balance per tool and mean lots to the next failure."""
    return features.label_summary(dataset_of(Workspace(spark, base, written=["sensor_means"])))


def stratified_split(spark: SparkSession, base: str, seed: int = model.SEED) -> DataFrame:
    """Reproducible 80/20 TRAIN/TEST split that keeps the label balance."""
    ds = dataset_of(Workspace(spark, base, written=["sensor_means"]))
    return model.stratified_split(ds, seed=seed).select("lot_id", LABEL, "split")


# ---- the forest ---------------------------------------------------------------------------

@dataclass
class FittedForest:
    """A trained, saved and reloaded forest with its test-split evaluation."""

    base: str
    path: str
    model: PipelineModel
    features: list[str]
    dataset: DataFrame
    split: DataFrame
    test_scores: DataFrame
    metrics: dict = field(default_factory=dict)
    leaves: explain.LeafTable | None = None

    @property
    def model_path(self) -> str:
        return os.path.join(self.path, "model")


_FITTED: dict[tuple, FittedForest] = {}


def model_folder(spark: SparkSession, base: str, tag: str) -> str:
    key = hashlib.sha1(base.encode()).hexdigest()[:16]
    return scratch_dir(spark, os.path.join("maintenance", key, tag))


def evaluation(scored: DataFrame) -> DataFrame:
    """One row: test_rows, accuracy and ROC AUC of ``failure_probability``."""
    m = model.binary_metrics(scored, "failure_probability")
    a = model.roc_auc(scored, "failure_probability")
    return m.select(F.col("test_size").alias("test_rows"), "accuracy",
                    a.select("roc_auc").scalar().alias("roc_auc"))


def input_version(spark: SparkSession, base: str) -> tuple:
    """Size, number and change time of the files behind the training data."""
    found = []
    for name in [*FACT_TABLES, "recipe_master", "process_limit"]:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(base, f"{name}.parquet"))
        fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        size = fs.getContentSummary(path)
        found.append((name, size.getLength(), size.getFileCount(), fs.getFileStatus(path).getModificationTime()))
    return tuple(found)


def fit_forest(spark: SparkSession, base: str, seed: int = model.SEED, **settings) -> FittedForest:
    """Train on the TRAIN split, save, reload and evaluate on TEST.

    Remembered for each state of the input and each setting. The confusion matrix and
    the report per class are stored beside the model.
    """
    key = (spark.sparkContext.applicationId, base, input_version(spark, base), seed,
           tuple(sorted(settings.items())))
    if key in _FITTED:
        return _FITTED[key]
    ensure_checkpoint_dir(spark)
    ds = dataset_of(Workspace(spark, base, written=["sensor_means"]))
    split = write_stage(spark, model.stratified_split(ds, seed=seed))
    trained = model.train_forest(split.where(F.col("split") == "TRAIN"), seed=seed, **settings)
    # a folder for each application, input and setting, so that no model replaces another
    path = model_folder(spark, base, "forest-" + hashlib.sha1(repr(key).encode()).hexdigest()[:16])
    model.save_model(trained, path, FEATURES)
    reloaded, feats = model.load_model(path)
    scored = write_stage(spark, model.score(reloaded, split.where(F.col("split") == "TEST")).select(
        "lot_id", LABEL, "failure_probability"))
    for name, report in [("confusion_matrix", model.binary_metrics), ("class_report", model.classification_report)]:
        report(scored, "failure_probability").coalesce(1).write.csv(os.path.join(path, name), header=True)
    ev = evaluation(scored).first().asDict()
    metrics = {k: (float(v) if v is not None else None) for k, v in ev.items()}
    model.save_metrics(path, metrics)
    fitted = FittedForest(base=base, path=path, model=reloaded, features=feats, dataset=ds,
                          split=split, test_scores=scored, metrics=metrics)
    _FITTED[key] = fitted
    return fitted


def train_forest(spark: SparkSession, base: str) -> DataFrame:
    """Fit the failure-risk forest and report test rows, accuracy and ROC AUC."""
    m = fit_forest(spark, base).metrics
    return spark.createDataFrame([(int(m["test_rows"]), m["accuracy"], m["roc_auc"])],
                                 "test_rows bigint, accuracy double, roc_auc double")


def risk_threshold_report(spark: SparkSession, base: str) -> DataFrame:
    """How the forest does on the test rows at every decision threshold."""
    return model.threshold_report(fit_forest(spark, base).test_scores, "failure_probability")


def feature_importance(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Impurity importance of the 36 features in the trained forest, ranked; also stored as CSV."""
    fitted = fit_forest(spark, base)
    rows = model.feature_importance(spark, fitted.model, fitted.features)
    return stored_csv(spark, base, "feature_importance", rows, out)


def risk_of(scored: DataFrame) -> DataFrame:
    p = F.col("failure_probability")
    level = model.risk_level(p)
    return scored.select(
        "equipment_id", "lot_id", "start_time", "severity", "filter_differential_pressure",
        "flow_rate", "motor_current", "vibration",
        F.col("particle_count").cast("double").alias("particle_count"), "yield_percent",
        "failure_probability", (p * F.lit(100.0)).alias("failure_probability_percent"),
        level.alias("risk_level"),
        model.risk_message(F.col("equipment_id"), p, level).alias("recommended_action"),
    )


def equipment_risk_of(spark: SparkSession, base: str) -> DataFrame:
    """Each tool's newest feature-complete lot of the training dataset, scored."""
    fitted = fit_forest(spark, base)
    latest = features.latest_feature_rows(fitted.dataset)
    return risk_of(model.score(fitted.model, latest))


def equipment_risk(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Failure probability, risk level and advice for each tool's newest lot; also stored as CSV."""
    rows = write_stage(spark, equipment_risk_of(spark, base).select(*RISK_COLUMNS))
    return stored_csv(spark, base, "equipment_risk", rows, out)


# ---- attributions -------------------------------------------------------------------------

def feature_label(feature: Column) -> Column:
    labels = {f"{s}_{x}": f"{SIGNAL_LABELS[s]}, {STAT_LABELS[x]}"
              for s in SIGNALS for x in SUFFIXES}
    lookup = F.create_map(*[F.lit(v) for kv in labels.items() for v in kv])
    return F.coalesce(lookup[feature], feature)


def direction(shap: Column) -> Column:
    return F.when(shap > 0, "RAISES").when(shap < 0, "LOWERS").otherwise("NONE")


def interpretation(label: Column, value: Column, shap: Column, dirn: Column) -> Column:
    verb = (F.when(dirn == "RAISES", F.lit("raises")).when(dirn == "LOWERS", F.lit("lowers"))
            .otherwise(F.lit("does not change")))
    return F.format_string("%s is %.3f; this %s the failure risk by %.3f points.", label,
                           round_half_up(value, 3), verb,
                           round_half_up(F.abs(shap) * F.lit(100.0), 3))


def leaves_of(spark: SparkSession, fitted: FittedForest) -> explain.LeafTable:
    if fitted.leaves is None:
        fitted.leaves = explain.leaf_table(explain.read_nodes(spark, fitted.model_path))
    return fitted.leaves


def scored_rows(risk: DataFrame, fitted: FittedForest, keep: list[str]) -> DataFrame:
    """The ``keep`` columns of each scored lot with its features."""
    latest = features.latest_feature_rows(fitted.dataset)
    return risk.select(*keep).join(latest.select("equipment_id", *fitted.features), "equipment_id")


def shap_interactions(spark: SparkSession, base: str) -> DataFrame:
    """How much each pair of features changes the risk of each scored lot only together."""
    fitted = fit_forest(spark, base)
    keep = ["equipment_id", "lot_id"]
    found = explain.shap_frame(scored_rows(equipment_risk_of(spark, base), fitted, keep), fitted.features,
                               leaves_of(spark, fitted), keep, explain.forest_interactions)
    names, n = F.array(*map(F.lit, fitted.features)), len(fitted.features)
    return found.select(*keep, names.alias("names"), F.posexplode("shap").alias("pair", "interaction_value")).select(
        *keep, F.col("names")[F.floor(F.col("pair") / n).cast("int")].alias("feature"),
        F.col("names")[F.col("pair") % n].alias("other_feature"), "interaction_value")


def attributions(spark: SparkSession, risk: DataFrame, fitted: FittedForest) -> DataFrame:
    """One row per scored lot and feature with its exact class-1 attribution."""
    keep = ["equipment_id", "lot_id", "start_time", "failure_probability"]
    explained = explain.shap_frame(scored_rows(risk, fitted, keep), fitted.features, leaves_of(spark, fitted), keep)
    names = F.array(*[F.lit(f) for f in fitted.features])
    long = explained.select(*keep, "base_value", "values", names.alias("_names"),
                            F.posexplode("shap").alias("_i", "shap_value"))
    long = long.select(*keep, "base_value", F.col("_i").alias("feature_order"),
                       F.col("_names")[F.col("_i")].alias("feature"),
                       F.col("values")[F.col("_i")].alias("feature_value"), "shap_value")
    dirn = direction(F.col("shap_value"))
    rank = F.row_number().over(Window.partitionBy("equipment_id").orderBy(
        F.abs("shap_value").desc(), F.col("feature_order")))
    lab = feature_label(F.col("feature"))
    return long.select(
        *keep, "base_value", "feature", lab.alias("feature_label"), "feature_value", "shap_value",
        F.abs("shap_value").alias("absolute_shap_value"), dirn.alias("contribution_direction"),
        interpretation(lab, F.col("feature_value"), F.col("shap_value"), dirn)
        .alias("engineer_interpretation"),
        rank.cast("int").alias("importance_rank"), "feature_order",
    )


def attributions_of(spark: SparkSession, base: str) -> DataFrame:
    """The attribution table, written once: its readers use it under several partitionings."""
    fitted = fit_forest(spark, base)
    return write_stage(spark, attributions(spark, equipment_risk_of(spark, base), fitted))


def shap_attributions(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Exact tree attributions of each scored lot's 36 features, ranked; also stored as CSV."""
    rows = attributions_of(spark, base).select(*SHAP_COLUMNS)
    return stored_csv(spark, base, "shap_attributions", rows, out)


def top_attributions_of(shap: DataFrame) -> DataFrame:
    """Top three raising and top three lowering features per tool."""
    per_dir = Window.partitionBy("equipment_id", "contribution_direction").orderBy(
        F.col("absolute_shap_value").desc(), F.col("feature_order"))
    counts = shap.groupBy("equipment_id").agg(
        F.count_if(F.col("contribution_direction") == "RAISES").alias("raises_count"),
        F.count_if(F.col("contribution_direction") == "LOWERS").alias("lowers_count"))
    ranked = shap.where(F.col("contribution_direction").isin("RAISES", "LOWERS")).withColumn(
        "direction_rank", F.row_number().over(per_dir).cast("int"))
    return ranked.where(F.col("direction_rank") <= 3).join(counts, "equipment_id").select(
        "equipment_id", "contribution_direction", "direction_rank", "feature", "shap_value",
        "raises_count", "lowers_count")


def top_attributions(spark: SparkSession, base: str) -> DataFrame:
    """For each tool, the three features that most raise and most lower its risk."""
    return top_attributions_of(attributions_of(spark, base))


def risk_band(p: Column) -> Column:
    return (F.when(p >= 0.8, "VERY_HIGH").when(p >= 0.6, "HIGH").when(p >= 0.4, "ELEVATED")
            .otherwise("LOW"))


def maintenance_brief_of(risk: DataFrame, top: DataFrame) -> DataFrame:
    """Per tool: risk band and ordered factor lists with a short summary."""

    def factors(kind: str, name: str) -> DataFrame:
        rows = top.where(F.col("contribution_direction") == kind)
        ordered = F.array_sort(F.collect_list(F.struct("direction_rank", "feature")))
        return rows.groupBy("equipment_id").agg(
            F.transform(ordered, lambda s: s["feature"]).alias(name))

    empty = F.array().cast("array<string>")
    j = (risk.select("equipment_id", "failure_probability")
         .join(factors("RAISES", "raising_factors"), "equipment_id", "left")
         .join(factors("LOWERS", "lowering_factors"), "equipment_id", "left")
         .withColumn("raising_factors", F.coalesce("raising_factors", empty))
         .withColumn("lowering_factors", F.coalesce("lowering_factors", empty))
         .withColumn("risk_band", risk_band(F.col("failure_probability"))))
    raising = F.when(F.size("raising_factors") > 0,
                     F.concat(F.lit("Main risk drivers: "), F.array_join("raising_factors", ", "),
                              F.lit("."))).otherwise(F.lit("No feature raises the risk."))
    lowering = F.when(F.size("lowering_factors") > 0,
                      F.concat(F.lit(" Protective factors: "),
                               F.array_join("lowering_factors", ", "), F.lit(".")))\
        .otherwise(F.lit(" No feature lowers the risk."))
    summary = F.concat(F.col("equipment_id"), F.lit(" risk band "), F.col("risk_band"),
                       F.lit(". "), raising, lowering)
    return j.select("equipment_id", "failure_probability", "risk_band", "raising_factors",
                    "lowering_factors", summary.alias("summary")).orderBy(
        F.col("failure_probability").desc(), "equipment_id")


def maintenance_brief(spark: SparkSession, base: str) -> DataFrame:
    """Per tool maintenance brief: risk band and main raising and lowering factors."""
    shap = attributions_of(spark, base)
    risk = equipment_risk_of(spark, base)
    return maintenance_brief_of(risk, top_attributions_of(shap))


# ---- evaluation with the stand-in score ---------------------------------------------------

def stand_in_scored(spark: SparkSession, base: str) -> DataFrame:
    ds = dataset_of(Workspace(spark, base, written=["sensor_means", "lot_trend"], gathered=True))
    return ds.select("lot_id", LABEL, model.stand_in_probability(ds).alias("p"))


def model_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Confusion matrix, accuracy, precision and recall of the stand-in score."""
    return model.binary_metrics(stand_in_scored(spark, base), "p")


def roc_auc(spark: SparkSession, base: str) -> DataFrame:
    """Exact ROC AUC of the stand-in score against the failure label."""
    return model.roc_auc(stand_in_scored(spark, base), "p")


def classification_report(spark: SparkSession, base: str) -> DataFrame:
    """Per-class precision, recall, F1 and support of the stand-in predictions."""
    return model.classification_report(stand_in_scored(spark, base), "p")


def risk_ranking(spark: SparkSession, base: str) -> DataFrame:
    """Tools ordered by stand-in risk level and probability."""
    return model.risk_ranking(latest_feature_rows(spark, base))


def risk_kpis(spark: SparkSession, base: str) -> DataFrame:
    """One-row fleet risk summary over the risk ranking."""
    return model.risk_kpis(risk_ranking(spark, base))


def risk_messages(spark: SparkSession, base: str) -> DataFrame:
    """Advice text per tool from its stand-in failure probability."""
    return model.risk_messages(risk_ranking(spark, base))


# ---- time-ordered evaluation --------------------------------------------------------------

def cut_time(rows: DataFrame, share: float) -> Column:
    """Start time of the row at position ceil(share * rows) in order of start time, as a scalar subquery."""
    per_start = rows.groupBy("start_time").agg(F.count("*").alias("n"))
    placed = running_totals(per_start, ["start_time"], day_bucket("start_time"), ["n"])
    wanted = F.ceil(rows.select(F.count("*")).scalar() * F.lit(share))
    return placed.where(F.col("n_before") + F.col("n") >= wanted).select(F.min("start_time")).scalar()


def time_ordered_evaluation(spark: SparkSession, base: str, train_share: float = 0.8,
                            seed: int = model.SEED) -> DataFrame:
    """Train on earlier lots, test on later ones, without label leakage across the cut.

    The cut is the start time of the row at position ceil(share * rows) in
    (start_time, lot_id) order, read from the counts of rows per start time. A
    training row whose ten-lot label horizon reaches the cut is left out.
    """
    ensure_checkpoint_dir(spark)
    ws = Workspace(spark, base, written=["sensor_means"])
    rows = write_stage(spark, features.rolling_features(ws.lot_trend))
    marked = rows.withColumn("_cut", cut_time(rows, train_share)).withColumn(
        "split", F.when(F.col("start_time") < F.col("_cut"), "TRAIN").otherwise("TEST"))
    marked = write_stage(spark, marked)
    usable = (F.col("split") == "TRAIN") & (
        F.col("horizon_end").isNull() | (F.col("horizon_end") < F.col("_cut")))
    train = marked.where(usable)
    classes = train.select(F.count_distinct(LABEL)).first()[0]
    if classes < 2:
        raise ValueError("the training rows before the cut hold a single label value")
    fitted = model.train_forest(train, seed=seed)
    scored = model.score(fitted, marked.where(F.col("split") == "TEST"))
    ev = evaluation(scored)
    sizes = marked.agg(F.max("_cut").alias("cut_time"), F.count_if(usable).alias("train_rows"))
    return ev.select(sizes.select("cut_time").scalar().alias("cut_time"),
                     sizes.select("train_rows").scalar().alias("train_rows"),
                     "test_rows", "accuracy", "roc_auc")


"""Statistical process control over the lot trend.

The monitored signals are the lot-trend columns that have specification
limits in the limit table. Statistics are ordinary aggregates (partial before
the shuffle), so a tool with a large share of the lots costs no more than
others. Per-tool sequences (moving averages, first and last lots) use the
deterministic positions of ``functions.sequence`` instead of a window over a
tool's whole history.

Sigma is the overall sample standard deviation, so ``cp``/``cpk`` are what is
often called Pp/Ppk (long-term capability).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import safe_ratio
from ..functions.sequence import (
    HOME,
    POS,
    chunk_window,
    chunked_frames,
    day_bucket,
    sequence_positions,
)

# Lot-trend columns that control charts watch (those with specification limits).
SPC_SIGNALS = ["yield_percent", "particle_count", "filter_differential_pressure", "flow_rate",
               "motor_current", "vibration"]

TREND_ORDER = ["start_time", "lot_id"]


def signal_values(trend: DataFrame, limits: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Long form (lot, parameter, value) of the monitored signals with their spec limits."""
    ids = ["lot_id", "equipment_id", "start_time", *(extra or [])]
    wide = trend.select(*ids, *[F.col(s).cast("double").alias(s) for s in SPC_SIGNALS])
    longf = wide.unpivot(ids, SPC_SIGNALS, "parameter_name", "value")
    spec = limits.where(F.col("spec_lsl").isNotNull() | F.col("spec_usl").isNotNull()).select(
        "parameter_name", "spec_lsl", "spec_usl")
    return longf.join(spec, "parameter_name")


def last_lots(trend: DataFrame, last_n: int) -> DataFrame:
    """The ``last_n`` newest lots of the scope (a top-k, not a sort of everything)."""
    if last_n <= 0:
        raise ValueError("last_n must be positive")
    return trend.orderBy(F.col("start_time").desc(), F.col("lot_id").desc()).limit(last_n)


def _out_of_spec(v: Column) -> Column:
    return (v < F.col("spec_lsl")) | (v > F.col("spec_usl"))


def value_statistics(values: DataFrame, keys: list[str]) -> DataFrame:
    """n, mean, sigma, specification and values outside it, in one pass."""
    stats = values.groupBy(*keys).agg(
        F.count("value").alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("sigma"),
        F.first("spec_lsl").alias("spec_lsl"),
        F.first("spec_usl").alias("spec_usl"),
        F.count_if(_out_of_spec(F.col("value"))).alias("out_of_spec"),
    )
    return stats.withColumn("sigma", F.when(F.col("n") >= 2, F.col("sigma")))


def control_statistics(values: DataFrame) -> DataFrame:
    """``value_statistics`` of each signal with control limits and the values outside them."""
    stats = (value_statistics(values, ["parameter_name"])
             .withColumn("ucl", F.col("mean") + F.lit(3.0) * F.col("sigma"))
             .withColumn("lcl", F.col("mean") - F.lit(3.0) * F.col("sigma")))
    v = F.col("value")
    counted = values.join(stats.select("parameter_name", "lcl", "ucl"), "parameter_name").groupBy(
        "parameter_name").agg(F.count_if((v < F.col("lcl")) | (v > F.col("ucl"))).alias("out_of_control"))
    return stats.join(counted, "parameter_name", "left").select(
        "parameter_name", "n", "mean", "sigma", "lcl", "ucl", "spec_lsl", "spec_usl",
        "out_of_spec",
        F.coalesce("out_of_control", F.lit(0)).cast("long").alias("out_of_control"),
    )


def capability_columns() -> list[Column]:
    sigma = F.col("sigma")
    cp = (F.when(sigma.isNull(), F.lit(None).cast("double"))
          .when(sigma == 0, F.lit(0.0))
          .otherwise(safe_ratio(F.col("spec_usl") - F.col("spec_lsl"), F.lit(6.0) * sigma, None)))
    near = F.least(F.col("spec_usl") - F.col("mean"), F.col("mean") - F.col("spec_lsl"))
    cpk = (F.when(sigma.isNull(), F.lit(None).cast("double"))
           .when(sigma == 0, F.lit(0.0))
           .otherwise(safe_ratio(near, F.lit(3.0) * sigma, None)))
    return [cp.alias("cp"), cpk.alias("cpk")]


def capability_grade(cpk: Column) -> Column:
    return (F.when(cpk >= 1.67, "EXCELLENT").when(cpk >= 1.33, "CAPABLE")
            .when(cpk >= 1.0, "MARGINAL").otherwise("NEEDS_IMPROVEMENT"))


def spc_control_limits(trend: DataFrame, limits: DataFrame, last_n: int = 60) -> DataFrame:
    values = signal_values(last_lots(trend, last_n), limits)
    return control_statistics(values)


def process_capability(control: DataFrame) -> DataFrame:
    c = control.select("*", *capability_columns())
    return c.select(
        "parameter_name", "mean", "sigma", "cp", "cpk",
        capability_grade(F.col("cpk")).alias("grade"),
        F.coalesce(F.col("cp") - F.col("cpk") >= 0.2, F.lit(False)).alias("off_centre"),
    )


def spc_violations(trend: DataFrame, limits: DataFrame, last_n: int = 60) -> DataFrame:
    values = signal_values(last_lots(trend, last_n), limits)
    stats = control_statistics(values).select("parameter_name", "lcl", "ucl")
    v = F.col("value")
    # one row per monitored signal (six at most): bounded by construction
    j = values.join(F.broadcast(stats), "parameter_name")
    spec_out = _out_of_spec(v)
    ctrl_out = (v < F.col("lcl")) | (v > F.col("ucl"))
    violation = F.when(spec_out, "OUT_OF_SPEC").when(ctrl_out, "OUT_OF_CONTROL")
    return (j.withColumn("violation", violation).where(F.col("violation").isNotNull())
            .select("lot_id", "equipment_id", "start_time", "parameter_name", "value", "violation"))


def fleet_capability(trend: DataFrame, limits: DataFrame) -> DataFrame:
    """Capability of every tool for every monitored signal over its whole history."""
    stats = value_statistics(signal_values(trend, limits), ["equipment_id", "parameter_name"])
    c = stats.select("*", *capability_columns())
    # one row per tool and signal: the ranking window is bounded by the fleet size
    rank = F.row_number().over(Window.partitionBy("parameter_name").orderBy(
        F.col("cpk").desc_nulls_last(), F.col("equipment_id").asc()))
    return c.select(
        "equipment_id", "parameter_name", "n", "mean", "sigma", "cp", "cpk",
        capability_grade(F.col("cpk")).alias("grade"), "out_of_spec",
        rank.cast("int").alias("capability_rank"),
    )


BINS = 20


def capability_histogram(trend: DataFrame, limits: DataFrame, bins: int = BINS) -> DataFrame:
    """Equal-width histogram per tool and signal; every bin present, empty ones at 0."""
    values = signal_values(trend, limits).where(F.col("value").isNotNull())
    k = ["equipment_id", "parameter_name"]
    rng = values.groupBy(*k).agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    rng = rng.withColumn("width", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))
    b = (F.when(F.col("width") == 0, F.lit(1))
         .otherwise(F.least(F.floor((F.col("value") - F.col("lo")) / F.col("width")) + 1,
                            F.lit(bins))))
    counts = (values.join(rng, k).withColumn("bin", b.cast("int"))
              .groupBy(*k, "bin").agg(F.count("*").alias("lot_count")))
    grid = rng.withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins))))
    return grid.join(counts, [*k, "bin"], "left").select(
        *k, "bin",
        (F.col("lo") + (F.col("bin") - 1) * F.col("width")).alias("bin_low"),
        (F.col("lo") + F.col("bin") * F.col("width")).alias("bin_high"),
        F.coalesce("lot_count", F.lit(0)).cast("long").alias("lot_count"),
    )


def signal_quartiles(trend: DataFrame, limits: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles (mergeable sketches, rank error about n / accuracy)."""
    values = signal_values(trend, limits).where(F.col("value").isNotNull())
    q = F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy)
    g = values.groupBy("equipment_id", "parameter_name").agg(
        F.count("*").alias("n"), F.min("value").alias("min"), q.alias("_q"),
        F.max("value").alias("max"))
    return g.select("equipment_id", "parameter_name", "n", "min",
                    F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                    F.col("_q")[2].alias("q3"), "max")


def tool_positions(trend: DataFrame, with_count: bool = False) -> DataFrame:
    """Lot trend rows numbered 1..n per tool in (start_time, lot_id) order."""
    return sequence_positions(trend, ["equipment_id"], TREND_ORDER, day_bucket("start_time"),
                              with_count=with_count)


def moving_average(trend: DataFrame, window: int = 5, chunk_rows: int | None = None) -> DataFrame:
    """Trailing mean of this lot and up to ``window - 1`` earlier lots of the same tool."""
    pos = tool_positions(trend)
    framed = chunked_frames(pos, back=window - 1, ahead=0,
                            **({"chunk_rows": chunk_rows} if chunk_rows else {}))
    w = chunk_window(["equipment_id"]).rowsBetween(-(window - 1), 0)
    out = framed.select("lot_id", "equipment_id", "start_time", HOME,
                        *[F.avg(F.col(s).cast("double")).over(w).alias(f"{s}_ma{window}")
                          for s in SPC_SIGNALS])
    return out.where(F.col(HOME)).drop(HOME)


def period_comparison(trend: DataFrame, recent: int = 10) -> DataFrame:
    """The last ``recent`` lots of each tool against the ``recent`` lots before them."""
    pos = tool_positions(trend, with_count=True)
    rev = F.col("_n") - F.col(POS) + 1
    is_recent = rev <= recent
    is_earlier = (rev > recent) & (rev <= 2 * recent)
    dp = F.col("filter_differential_pressure")
    g = pos.groupBy("equipment_id").agg(
        F.count_if(is_recent).alias("recent_lots"),
        F.count_if(is_earlier).alias("earlier_lots"),
        F.avg(F.when(is_recent, F.col("yield_percent"))).alias("_ry"),
        F.avg(F.when(is_earlier, F.col("yield_percent"))).alias("_ey"),
        F.avg(F.when(is_recent, F.col("particle_count"))).alias("_rp"),
        F.avg(F.when(is_earlier, F.col("particle_count"))).alias("_ep"),
        F.avg(F.when(is_recent, dp)).alias("_rd"),
        F.avg(F.when(is_earlier, dp)).alias("_ed"),
        F.max(F.when(rev == 1, dp)).alias("_last"),
        F.max(F.when(rev == F.least(F.col("_n"), F.lit(recent)), dp)).alias("_first"),
    )

    def change(r: str, e: str) -> Column:
        return F.when((F.col("earlier_lots") == 0) | F.col(e).isNull() | (F.col(e) == 0),
                      F.lit(0.0)).otherwise((F.col(r) - F.col(e)) / F.col(e) * F.lit(100.0))

    direction = (F.when(F.col("_last").isNull() | F.col("_first").isNull(), "FLAT")
                 .when(F.col("_last") > F.col("_first"), "UP")
                 .when(F.col("_last") < F.col("_first"), "DOWN").otherwise("FLAT"))
    return g.select(
        "equipment_id", "recent_lots", "earlier_lots",
        F.when((F.col("earlier_lots") == 0) | F.col("_ey").isNull() | (F.col("_ey") == 0), F.lit(0.0))
        .otherwise(F.col("_ry") - F.col("_ey")).alias("yield_diff"),
        change("_rp", "_ep").alias("particle_change_pct"),
        change("_rd", "_ed").alias("dp_change_pct"),
        direction.alias("dp_direction"),
    )


def degradation_check(trend: DataFrame, lot_counts: DataFrame, early: int = 20, recent: int = 10,
                      min_lots: int = 30, threshold: float = 0.20) -> DataFrame:
    """Tools whose recent filter pressure clearly exceeds their early level.

    ``trend`` needs each tool's ``early`` oldest and ``recent`` newest lots only, and
    ``lot_counts`` says how many it has in all.
    """
    pos = tool_positions(trend, with_count=True)
    rev = F.col("_n") - F.col(POS) + 1
    dp = F.col("filter_differential_pressure")
    g = pos.groupBy("equipment_id").agg(
        F.avg(F.when(F.col(POS) <= early, dp)).alias("early_dp"),
        F.avg(F.when(rev <= recent, dp)).alias("recent_dp"),
    )
    inc = F.col("recent_dp") - F.col("early_dp")
    known = g.join(lot_counts, "equipment_id").where(F.col("lot_count") >= min_lots)
    return known.select("equipment_id", "lot_count", "early_dp", "recent_dp", inc.alias("increase"),
                    F.coalesce(inc > F.lit(threshold), F.lit(False)).alias("degraded"))


def peer_comparison(trend: DataFrame) -> DataFrame:
    """Tools whose mean particle count is above the plain mean of the other tools."""
    means = trend.groupBy("equipment_id").agg(F.avg("particle_count").alias("mean_particles"))
    total = means.select(F.sum("mean_particles")).scalar()
    k = means.select(F.count("mean_particles")).scalar()
    own_k = F.when(F.col("mean_particles").isNull(), F.lit(0)).otherwise(F.lit(1))
    others = k - own_k
    peer = F.when(others > 0, (total - F.coalesce(F.col("mean_particles"), F.lit(0.0))) / others)
    return means.select("equipment_id", "mean_particles", peer.alias("peer_mean")).withColumn(
        "above_peers", F.coalesce(F.col("mean_particles") > F.col("peer_mean"), F.lit(False)))


def run_rule_violations(trend: DataFrame, limits: DataFrame, chunk_rows: int | None = None) -> DataFrame:
    """Points where a run rule holds: seven on one side, five steps one way, a shifted mean of eight.

    Differences up to 1e-9 count as equal, so a constant signal breaks no rule.
    """
    keys, v, equal = ["equipment_id", "parameter_name"], F.col("value"), F.lit(1e-9)
    points = signal_values(trend, limits).where(v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    centre = points.groupBy(*keys).agg(F.avg("value").alias("centre"), F.stddev_samp("value").alias("sigma"))
    placed = sequence_positions(points, keys, TREND_ORDER, day_bucket("start_time")).join(centre, keys)
    framed = chunked_frames(placed, back=7, ahead=0, **({"chunk_rows": chunk_rows} if chunk_rows else {}))
    w = chunk_window(keys)

    def last(n: int) -> Window:
        return w.rowsBetween(1 - n, 0)

    far, n = v - F.col("centre"), F.col(POS)
    steps = framed.withColumn("step", v - F.lag("value").over(w))
    shift = F.avg(far).over(last(8))
    most = F.lit(1.5) * F.col("sigma") + equal
    found = {
        ("SAME_SIDE", "UP"): (n >= 7) & (F.min(far).over(last(7)) > equal),
        ("SAME_SIDE", "DOWN"): (n >= 7) & (F.max(far).over(last(7)) < -equal),
        ("TREND", "UP"): (n >= 6) & (F.min("step").over(last(5)) > equal),
        ("TREND", "DOWN"): (n >= 6) & (F.max("step").over(last(5)) < -equal),
        ("MEAN_SHIFT", "UP"): (n >= 8) & (shift > most),
        ("MEAN_SHIFT", "DOWN"): (n >= 8) & (shift < -most),
    }
    rules = F.array_compact(F.array(*[
        F.when(holds, F.struct(F.lit(rule).alias("rule"), F.lit(way).alias("direction")))
        for (rule, way), holds in found.items()]))
    return (steps.select("lot_id", "equipment_id", "start_time", "parameter_name", "value", HOME,
                         rules.alias("rules"))
            .where(F.col(HOME)).select("lot_id", "equipment_id", "start_time", "parameter_name",
                                       F.inline("rules"), "value"))

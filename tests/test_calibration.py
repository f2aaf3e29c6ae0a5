"""Calibrated risk: periods against pandas, and probabilities that rise with the score."""

from __future__ import annotations

import math
import random

from lotwise.operators import model
from lotwise.operators.features import LABEL
from lotwise.plans import calibration, maintenance, reporting
from lotwise.sources.store import TableStore


def test_later_lots_and_newest_lots_are_scored(spark, medium, tmp_path, monkeypatch):
    fit = model.train_forest
    monkeypatch.setattr(model, "train_forest", lambda rows: fit(rows, numTrees=20, maxDepth=5))
    got = calibration.risk_calibration_run(spark, medium, out=str(tmp_path)).toPandas()
    trend = reporting.lot_trend(spark, medium).toPandas().sort_values(["equipment_id", "start_time", "lot_id"])
    ahead = trend.assign(end=trend.groupby("equipment_id").start_time.shift(-10)).set_index("lot_id").end
    rows = maintenance.maintenance_dataset(spark, medium, out=str(tmp_path)).toPandas()
    rows = rows[rows.lot_id.map(ahead).notna()].sort_values(["start_time", "lot_id"])
    later = rows[rows.start_time >= rows.start_time.iloc[math.ceil(0.8 * len(rows)) - 1]].set_index("lot_id")[LABEL]
    test = got[got.split == "TEST"].set_index("lot_id")
    assert test[LABEL].astype(int).to_dict() == later.to_dict()
    newest = {r.lot_id for r in maintenance.latest_feature_rows(spark, medium).collect()}
    assert set(got[got.split == "CURRENT"].lot_id) == newest and got[got.split == "CURRENT"][LABEL].isna().all()
    assert got.raw_probability.between(0, 1).all() and got.calibrated_probability.between(0, 1).all()
    assert got.sort_values("raw_probability").calibrated_probability.is_monotonic_increasing
    errors = TableStore(spark, str(tmp_path)).read("calibration_errors", fmt="json").head()
    assert errors.test_rows == len(test) and errors.error_after < 0.3


def test_calibration_mends_scores_that_are_too_low(spark):
    rng = random.Random(3)
    rows = [(p / 3, int(rng.random() < p)) for p in (rng.random() for _ in range(4000))]
    scored = spark.createDataFrame(rows, f"raw_probability double, {LABEL} int")
    fitted = calibration.fit_calibration(scored.limit(3000))
    errors = calibration.calibrate(scored, fitted).selectExpr(
        f"avg(pow(raw_probability - {LABEL}, 2)) as before", f"avg(pow(calibrated_probability - {LABEL}, 2)) as after").head()
    assert errors.after < 0.8 * errors.before
    assert calibration.fit_calibration(scored.limit(0)) is None
    assert calibration.calibrate(scored, None).where("raw_probability = calibrated_probability").count() == 4000

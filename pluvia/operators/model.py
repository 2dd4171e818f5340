"""Linear model on (year, latitude, longitude): fitting, scoring and evaluation.

Full-batch gradient descent on a least-squares loss touches the data only through the
moments ``G = avg(x x^T)`` and ``c = avg(x y)`` of the training rows. One distributed
aggregation computes them (for the training and the test split at once), and the
descent then runs as a fixed-size recurrence on the Spark driver whose cost does not
grow with the data. The exact least-squares fit solves the same moments directly.
"""

from __future__ import annotations

import datetime as _dt
import math
import time
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from pluvia import schemas
from pluvia.functions import min_max_scaled
from pluvia.operators.features import (
    BOUND_COLUMNS,
    Bounds,
    Preset,
    feature_bounds,
    preset as get_preset,
    scale_features,
    trainable_rows,
    unscale_label,
    with_split,
)

FEATURES = ("year_s", "lat_s", "lon_s")


@dataclass(frozen=True)
class LinearModel:
    """Weights (year, latitude, longitude), intercept and the bounds inputs were scaled with."""

    preset: str
    scale: float
    weights: tuple
    intercept: float
    bounds: Bounds
    iterations: int | None = None
    converged: bool | None = None
    model_id: int | None = None
    trained_at: _dt.datetime | None = None

    def as_row(self) -> dict:
        return {
            "model_id": self.model_id, "preset": self.preset, "trained_at": self.trained_at,
            "scale": float(self.scale), "weights": [float(w) for w in self.weights],
            "intercept": float(self.intercept), **self.bounds.as_dict(),
            "iterations": self.iterations, "converged": self.converged,
        }

    @classmethod
    def from_row(cls, row: Row | dict) -> "LinearModel":
        r = row.asDict() if isinstance(row, Row) else dict(row)
        return cls(preset=r["preset"], scale=float(r["scale"]), weights=tuple(float(w) for w in r["weights"]),
                   intercept=float(r["intercept"]), bounds=Bounds(**{k: float(r[k]) for k in BOUND_COLUMNS}),
                   iterations=r.get("iterations"), converged=r.get("converged"),
                   model_id=r.get("model_id"), trained_at=r.get("trained_at"))


@dataclass(frozen=True)
class FitResult:
    model: LinearModel
    test_mse: float
    n_train: int
    n_test: int
    extra: dict = field(default_factory=dict)


@dataclass(frozen=True)
class Moments:
    """Second moments of ``x`` (with a trailing 1 when an intercept is fitted) and ``y``."""

    n: int
    G: np.ndarray
    c: np.ndarray
    yy: float


def _moment_aggs() -> list[Column]:
    cols = [F.col(f) for f in FEATURES]
    y = F.col("label")
    aggs = [F.count(F.lit(1)).alias("n"), F.avg(y).alias("m_y"), F.avg(y * y).alias("m_yy")]
    for i, xi in enumerate(cols):
        aggs.append(F.avg(xi).alias(f"m_{i}"))
        aggs.append(F.avg(xi * y).alias(f"m_{i}y"))
        for j in range(i, len(cols)):
            aggs.append(F.avg(xi * cols[j]).alias(f"m_{i}{j}"))
    return aggs


def _to_moments(row, intercept: bool) -> Moments:
    d = len(FEATURES)
    size = d + 1 if intercept else d
    G = np.zeros((size, size))
    c = np.zeros(size)
    for i in range(d):
        c[i] = row[f"m_{i}y"]
        for j in range(i, d):
            G[i, j] = G[j, i] = row[f"m_{i}{j}"]
        if intercept:
            G[i, d] = G[d, i] = row[f"m_{i}"]
    if intercept:
        G[d, d] = 1.0
        c[d] = row["m_y"]
    return Moments(int(row["n"]), G, c, float(row["m_yy"]))


def split_moments(scaled: DataFrame, intercept: bool, split_col: str = "is_train") -> dict:
    """Moments of the training and the test rows in one pass: ``{True: ..., False: ...}``."""
    rows = scaled.groupBy(split_col).agg(*_moment_aggs()).collect()
    return {bool(r[split_col]): _to_moments(r, intercept) for r in rows if r["n"]}


def moments(scaled: DataFrame, intercept: bool) -> Moments | None:
    row = scaled.agg(*_moment_aggs()).first()
    return _to_moments(row, intercept) if row["n"] else None


def gradient_descent(m: Moments, p: Preset) -> tuple[np.ndarray, int, bool]:
    """Full-batch descent on the least-squares loss with an optional L2 penalty.

    ``w`` starts at 0 with the intercept at 1; step ``e = step / sqrt(t)``;
    ``w <- w (1 - e * reg) - e (G w - c)`` (the intercept is penalised too); stops when
    ``t > 1`` and the change is below ``tolerance * max(|w|, 1)``. Returns the weights,
    the last iteration and whether the tolerance was met.
    """
    w = np.zeros(m.G.shape[0])
    if p.intercept:
        w[-1] = 1.0
    t = 0
    converged = False
    for t in range(1, p.iterations + 1):
        e = p.step / math.sqrt(t)
        w_new = w * (1.0 - e * p.reg_param) - e * (m.G @ w - m.c)
        change = float(np.linalg.norm(w_new - w))
        w = w_new
        if t > 1 and change < p.tolerance * max(float(np.linalg.norm(w)), 1.0):
            converged = True
            break
    return w, t, converged


def least_squares(m: Moments) -> np.ndarray:
    """Exact minimiser of the training squared error from the normal equations.

    A feature that is the same in all rows says nothing about its effect and gets weight 0.
    """
    squares = np.diag(m.G)
    means = m.G[:, -1] if len(m.G) > len(FEATURES) else np.zeros(len(m.G))
    used = squares - means ** 2 > 1e-12 * squares
    used[len(FEATURES):] = True  # the intercept
    w = np.zeros(len(m.G))
    w[used] = np.linalg.lstsq(m.G[np.ix_(used, used)], m.c[used], rcond=None)[0]
    return w


def mse_from_moments(m: Moments, w: np.ndarray) -> float:
    """``mean((y - x.w)^2) = mean(y^2) - 2 w.c + w^T G w`` over the rows behind ``m``."""
    return float(m.yy - 2.0 * w @ m.c + w @ m.G @ w)


def _finish(w: np.ndarray, p: Preset, bounds: Bounds, iterations, converged) -> LinearModel:
    if not np.all(np.isfinite(w)):
        raise ValueError(f"fit of preset {p.name!r} gave non-finite weights {w.tolist()}")
    weights = tuple(float(v) for v in w[:3])
    intercept = float(w[3]) if p.intercept else 0.0
    return LinearModel(preset=p.name, scale=p.scale, weights=weights, intercept=intercept, bounds=bounds,
                       iterations=iterations, converged=converged,
                       model_id=time.time_ns() // 1000,
                       trained_at=_dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None, microsecond=0))


def fit_model(features: DataFrame, preset_name="final", split: str = "hash", checkpoint: bool = False) -> FitResult:
    """Take bounds, scale, split, fit and evaluate on the trainable feature rows.

    Bounds come from all trainable rows, before the split. ``split="hash"`` uses the
    stable key hash; ``split="random"`` uses ``DataFrame.randomSplit`` with the preset's
    seed, whose membership depends on partitioning. Two aggregations run over the data:
    one for the bounds and one for the moments of both splits. Pass a feature table read
    from storage, or ``checkpoint=True`` for a DataFrame still computed from the readings:
    its rows are then checkpointed to the session's checkpoint folder first, so the two
    passes do not both recompute it and a lost executor does not replay the whole lineage.
    """
    p = get_preset(preset_name)
    rows = trainable_rows(features.checkpoint() if checkpoint else features)
    bounds = feature_bounds(rows, p)
    scaled = scale_features(rows, bounds, p.scale)
    if split == "hash":
        mom = split_moments(with_split(scaled, p.train_fraction, p.seed), p.intercept)
    elif split == "random":
        train, test = scaled.randomSplit([p.train_fraction, 1.0 - p.train_fraction], seed=p.seed)
        mom = {k: v for k, v in ((True, moments(train, p.intercept)), (False, moments(test, p.intercept))) if v}
    else:
        raise ValueError(f"unknown split {split!r}")
    train_m, test_m = mom.get(True), mom.get(False)
    if train_m is None:
        raise ValueError("the training split is empty")
    if p.exact:
        w, iterations, converged = least_squares(train_m), None, None
    else:
        w, iterations, converged = gradient_descent(train_m, p)
    model = _finish(w, p, bounds, iterations, converged)
    test_mse = mse_from_moments(test_m, w) if test_m is not None else float("nan")
    return FitResult(model, test_mse, train_m.n, test_m.n if test_m else 0)


def prediction_expr(model: LinearModel, bounds: Bounds | None = None) -> Column:
    """Scaled prediction ``w . (year', lat', lon') + intercept`` over ``yy``, ``latitude``, ``longitude``."""
    b = bounds or model.bounds
    k = model.scale
    w = model.weights
    return (min_max_scaled(F.col("yy").cast("double"), b.year_min, b.year_max, k) * F.lit(w[0])
            + min_max_scaled("latitude", b.lat_min, b.lat_max, k) * F.lit(w[1])
            + min_max_scaled("longitude", b.lon_min, b.lon_max, k) * F.lit(w[2])
            + F.lit(model.intercept))


def scaled_label(model: LinearModel) -> Column:
    """``avg_prcp`` scaled with the model's label bounds."""
    b = model.bounds
    return min_max_scaled("avg_prcp", b.label_min, b.label_max, model.scale)


def predict(rows: DataFrame, model: LinearModel, bounds: Bounds | None = None) -> DataFrame:
    """Add ``prediction_scaled = w . (year', lat', lon') + intercept`` and ``prediction``.

    Inputs are scaled with the model's bounds unless ``bounds`` overrides them, and the
    prediction is returned to input units with the label bounds; nothing is clipped.
    All of it is literal arithmetic on columns, so it fuses into the scan's stage.
    """
    b = bounds or model.bounds
    return (rows.withColumn("prediction_scaled", prediction_expr(model, b))
            .withColumn("prediction", unscale_label(F.col("prediction_scaled"), b, model.scale)))


def mean_squared_error(df: DataFrame, label: str = "label", prediction: str = "prediction_scaled") -> DataFrame:
    """One row: ``n_rows`` and ``mse``, the mean of ``(label - prediction)^2``."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"),
                  F.avg(F.pow(F.col(label) - F.col(prediction), 2)).alias("mse"))


def evaluate_models(rows: DataFrame, models: DataFrame) -> DataFrame:
    """``n_rows`` and ``mse``, in scaled label units, of every model of a model table on all ``rows``.

    A residual is linear in mean, year and coordinates, so its mean square follows from their
    means and covariances: one pass over the rows serves any number of models.
    """
    inputs = {"avg_prcp": "label", "yy": "year", "latitude": "lat", "longitude": "lon"}
    names = list(inputs)
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i:]]
    found = rows.agg(F.count(F.lit(1)), *(F.avg(c) for c in names), *(F.covar_pop(a, b) for a, b in pairs)).first()
    n, means, spread = found[0], dict(zip(names, found[1:])), dict(zip(pairs, found[1 + len(names):]))

    def number(x: float | None) -> Column:
        return F.lit(x).cast("double")

    slope, mean = {}, -F.col("intercept")
    for i, (c, bound) in enumerate(inputs.items()):
        low, high = F.col(f"{bound}_min"), F.col(f"{bound}_max")
        weight = F.lit(1.0) if i == 0 else -F.col("weights")[i - 1]
        slope[c] = F.when(high != low, weight * F.col("scale") / (high - low)).otherwise(0.0)
        mean = mean + slope[c] * (number(means[c]) - low)
    mse = mean * mean
    for a, b in pairs:
        mse = mse + slope[a] * slope[b] * number(spread[a, b]) * (1 if a == b else 2)
    return models.select("model_id", F.lit(n).cast("bigint").alias("n_rows"), mse.alias("mse"))


def models_frame(spark: SparkSession, models) -> DataFrame:
    """Models as rows of the model-store schema."""
    return spark.createDataFrame([m.as_row() for m in models], schemas.MODELS)


def select_model(models: DataFrame, model_id: int | None = None) -> LinearModel:
    """One model from a model table: ``model_id``, or the lowest id when it is None."""
    if model_id is None:
        row = models.orderBy("model_id").first()
    else:
        row = models.where(F.col("model_id") == F.lit(model_id)).first()
    if row is None:
        raise ValueError("the model store is empty" if model_id is None else f"model {model_id} is not in the store")
    return LinearModel.from_row(row)

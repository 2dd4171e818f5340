"""Feature table, scaling bounds, min-max scaling and the train/test split."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvia.functions import min_max_scaled, split_hash, unscaled


@dataclass(frozen=True)
class Preset:
    """Training configuration: scaling range, fixed year bounds, split and descent settings."""

    name: str
    scale: float
    year_min: float
    year_max: float
    train_fraction: float
    iterations: int
    step: float
    reg_param: float
    intercept: bool
    exact: bool = False
    tolerance: float = 0.001
    seed: int = 0


# The two descent configurations the forecasting jobs were tuned with, and the exact
# least-squares fit on the final preset's scaling and split.
PRESETS = {
    "final": Preset("final", scale=3.0, year_min=1990.0, year_max=2050.0, train_fraction=0.8,
                    iterations=500, step=1.0, reg_param=10.0, intercept=True),
    "prototype": Preset("prototype", scale=1.0, year_min=1950.0, year_max=2050.0, train_fraction=0.6,
                        iterations=5000, step=0.1, reg_param=0.0, intercept=False),
    "exact": Preset("exact", scale=3.0, year_min=1990.0, year_max=2050.0, train_fraction=0.8,
                    iterations=0, step=0.0, reg_param=0.0, intercept=True, exact=True),
}


def preset(name_or_preset) -> Preset:
    if isinstance(name_or_preset, Preset):
        return name_or_preset
    try:
        return PRESETS[name_or_preset]
    except KeyError:
        raise ValueError(f"unknown preset {name_or_preset!r}; expected one of {sorted(PRESETS)}") from None


@dataclass(frozen=True)
class Bounds:
    """Minimum and maximum of each model input, as used for min-max scaling."""

    label_min: float
    label_max: float
    year_min: float
    year_max: float
    lat_min: float
    lat_max: float
    lon_min: float
    lon_max: float

    def as_dict(self) -> dict:
        return asdict(self)


BOUND_COLUMNS = list(Bounds.__dataclass_fields__)


def trainable_rows(features: DataFrame) -> DataFrame:
    """Feature rows a model can learn from: non-null mean and year. Repeats are kept."""
    return features.where(F.col("avg_prcp").isNotNull() & F.col("yy").isNotNull())


def bounds_frame(trainable: DataFrame, year_min: float, year_max: float) -> DataFrame:
    """One row of bounds: label, latitude and longitude extremes of the rows, fixed years."""
    return trainable.agg(
        F.min("avg_prcp").cast("double").alias("label_min"),
        F.max("avg_prcp").cast("double").alias("label_max"),
        F.lit(float(year_min)).alias("year_min"),
        F.lit(float(year_max)).alias("year_max"),
        F.min("latitude").cast("double").alias("lat_min"),
        F.max("latitude").cast("double").alias("lat_max"),
        F.min("longitude").cast("double").alias("lon_min"),
        F.max("longitude").cast("double").alias("lon_max"))


def feature_bounds(trainable: DataFrame, preset_name="final") -> Bounds:
    """Scaling bounds of the trainable rows, taken in one aggregation before any split.

    Raises ``ValueError`` when there is no trainable row.
    """
    p = preset(preset_name)
    row = bounds_frame(trainable, p.year_min, p.year_max).first()
    if row is None or row["label_min"] is None:
        raise ValueError("no trainable feature rows: every station-year mean is NULL or unmatched")
    return Bounds(**{k: float(row[k]) for k in BOUND_COLUMNS})


def scale_features(rows: DataFrame, bounds: Bounds, scale: float, with_label: bool = True) -> DataFrame:
    """Add ``year_s``, ``lat_s``, ``lon_s`` (and ``label`` from ``avg_prcp``) scaled to ``0..scale``.

    Values are not clipped, so a forecast year past the bounds scales past ``scale``.
    The bounds are literals, so the expressions fold into the scan's code-generated stage.
    """
    b = bounds
    out = rows.withColumns({
        "year_s": min_max_scaled(F.col("yy").cast("double"), b.year_min, b.year_max, scale),
        "lat_s": min_max_scaled("latitude", b.lat_min, b.lat_max, scale),
        "lon_s": min_max_scaled("longitude", b.lon_min, b.lon_max, scale),
    })
    if with_label:
        out = out.withColumn("label", min_max_scaled("avg_prcp", b.label_min, b.label_max, scale))
    return out


def unscale_label(p, bounds: Bounds, scale: float):
    """Column returning a scaled label or prediction to input units."""
    return unscaled(p, bounds.label_min, bounds.label_max, scale)


def with_split(rows: DataFrame, train_fraction: float, seed: int = 0) -> DataFrame:
    """Add the split hash ``h`` and ``is_train`` (``h / 2^32 < train_fraction``).

    Membership depends only on ``(station, yy, seed)``, so all rows of a station-year fall
    on the same side and the split does not move when the data is repartitioned.
    """
    h = split_hash("station", "yy", seed)
    return rows.withColumn("h", h).withColumn("is_train", (F.col("h") / F.lit(4294967296.0)) < F.lit(train_fraction))

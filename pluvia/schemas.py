"""Declared schemas of every dataset the jobs read or write."""

from pyspark.sql import types as T

# Daily readings: one measurement per row. station, date and element are required.
OBSERVATIONS = T.StructType([
    T.StructField("station", T.StringType(), False),
    T.StructField("date", T.IntegerType(), False),
    T.StructField("element", T.StringType(), False),
    T.StructField("value", T.IntegerType(), True),
    T.StructField("mflag", T.StringType(), True),
    T.StructField("qflag", T.StringType(), True),
    T.StructField("sflag", T.StringType(), True),
    T.StructField("obstime", T.StringType(), True),
    T.StructField("loaded_at", T.TimestampNTZType(), True),
])

OBSERVATION_COLUMNS = [f.name for f in OBSERVATIONS.fields]

# The headerless CSV export of the feed carries the first eight columns only.
OBSERVATIONS_CSV = T.StructType(OBSERVATIONS.fields[:8])

# Daily precipitation of the dense network.
NETWORK_READINGS = T.StructType([
    T.StructField("station", T.StringType(), False),
    T.StructField("date", T.IntegerType(), True),
    T.StructField("value", T.IntegerType(), True),
    T.StructField("loaded_at", T.TimestampNTZType(), False),
])

# Fields a reading must carry to be loaded.
REQUIRED_OBSERVATION_FIELDS = ("station", "date", "element")

TEXT_LINES = T.StructType([T.StructField("line", T.StringType(), True)])

STATIONS = T.StructType([
    T.StructField("station", T.StringType(), True),
    T.StructField("latitude", T.DoubleType(), True),
    T.StructField("longitude", T.DoubleType(), True),
])

COUNTRIES = T.StructType([
    T.StructField("code", T.StringType(), True),
    T.StructField("country", T.StringType(), True),
])

FEATURES = T.StructType([
    T.StructField("avg_prcp", T.DoubleType(), True),
    T.StructField("station", T.StringType(), True),
    T.StructField("yy", T.IntegerType(), True),
    T.StructField("latitude", T.DoubleType(), True),
    T.StructField("longitude", T.DoubleType(), True),
])

# A fitted linear model with the bounds its inputs were scaled with.
MODELS = T.StructType([
    T.StructField("model_id", T.LongType(), False),
    T.StructField("preset", T.StringType(), False),
    T.StructField("trained_at", T.TimestampNTZType(), False),
    T.StructField("scale", T.DoubleType(), False),
    T.StructField("weights", T.ArrayType(T.DoubleType()), False),
    T.StructField("intercept", T.DoubleType(), False),
    T.StructField("label_min", T.DoubleType(), False),
    T.StructField("label_max", T.DoubleType(), False),
    T.StructField("year_min", T.DoubleType(), False),
    T.StructField("year_max", T.DoubleType(), False),
    T.StructField("lat_min", T.DoubleType(), False),
    T.StructField("lat_max", T.DoubleType(), False),
    T.StructField("lon_min", T.DoubleType(), False),
    T.StructField("lon_max", T.DoubleType(), False),
    T.StructField("iterations", T.IntegerType(), True),
    T.StructField("converged", T.BooleanType(), True),
])

MODEL_COLUMNS = [f.name for f in MODELS.fields]

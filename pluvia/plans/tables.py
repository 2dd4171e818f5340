"""Loading the input tables of a jobs folder and the defaults the jobs run with."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pluvia.session import table_path
from pluvia.sources.catalogue import read_countries, read_stations
from pluvia.sources.models import load_models
from pluvia.sources.observations import read_observations

# Forecast year of the country forecast, and of the station forecast.
COUNTRY_FORECAST_YEAR = 2020
STATION_FORECAST_YEAR = 2016

# Years of the fixed-list history export, and of the multi-year forecast.
HISTORY_EXPORT_YEARS = (2000, 2001, 2002, 2003, 2004)
MULTI_YEAR_FORECAST_YEARS = (2025, 2026, 2027, 2028, 2029, 2030)

# History year the forecast is compared with.
COMPARISON_HISTORY_YEAR = 2020


class Tables:
    """The input tables of one folder, read lazily with their declared schemas."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir

    def observations(self) -> DataFrame:
        return read_observations(self.spark, table_path(self.dir, "observations"))

    def station_lines(self) -> DataFrame:
        return self.spark.read.parquet(table_path(self.dir, "station_lines")).select("line")

    def next_station_lines(self) -> DataFrame:
        return self.spark.read.parquet(table_path(self.dir, "station_lines_next")).select("line")

    def country_lines(self) -> DataFrame:
        return self.spark.read.parquet(table_path(self.dir, "country_lines")).select("line")

    def network_stations(self) -> DataFrame:
        return self.spark.read.parquet(table_path(self.dir, "network_stations")).select("station", "latitude", "longitude").distinct()

    def network_readings(self) -> DataFrame:
        return self.spark.read.parquet(table_path(self.dir, "network_readings")).select("station", "date", "value", "loaded_at")

    def stations(self) -> DataFrame:
        return read_stations(self.station_lines())

    def countries(self, names: str = "full") -> DataFrame:
        return read_countries(self.country_lines(), names=names)

    def saved_models(self) -> DataFrame:
        return load_models(self.spark, table_path(self.dir, "saved_models"))


def register_views(spark: SparkSession, tables_dir: str, prefix: str = "") -> list[str]:
    """Expose the inputs and their parsed forms to ``spark.sql`` as temporary views.

    Views: ``observations``, ``station_lines``, ``country_lines``, ``saved_models``, and the
    parsed ``stations`` and ``countries``. Returns the view names.
    """
    t = Tables(spark, tables_dir)
    views = {"observations": t.observations(), "station_lines": t.station_lines(),
             "country_lines": t.country_lines(), "saved_models": t.saved_models(),
             "stations": t.stations(), "countries": t.countries()}
    for name, df in views.items():
        df.createOrReplaceTempView(prefix + name)
    return [prefix + n for n in views]

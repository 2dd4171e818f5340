"""Precipitation analytics on daily weather-station records, built on Spark DataFrames.

The package turns a raw feed of daily readings, a station catalogue and a country list
into yearly precipitation means per station and per country, fits a linear model on
year, latitude and longitude, and forecasts precipitation by station or by country.

Layout:

- ``sources``: readers and writers for the feed, the catalogue, the country list, the
  feature table, the model store and the exported CSV and text files.
- ``functions``: column expressions shared by the operators (year of a date, country
  code of a station, min-max scaling, the split hash).
- ``operators``: DataFrame-in, DataFrame-out building blocks (means, joins, quality
  profiles, scaling, fitting, scoring).
- ``plans``: end-to-end jobs that read tables from a folder and return a result.
- ``streaming``: Structured Streaming and incremental versions of the load and the means.
"""

__version__ = "0.1.0"

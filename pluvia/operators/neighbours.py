"""Which stations lie near each other, on the whole globe.

Places are cut into cubes of space rather than into degrees: two places at most so many kilometres
apart always lie in the same cube of that size or in adjacent ones, also at the poles and across
the 180th meridian. Only places in such cubes are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pluvia.session import stored

EARTH_KM = 6371.0
#: Sides of the cubes that a search for the nearest places goes through; the last holds the whole globe.
SEARCH_KM = (50.0, 200.0, 800.0, 3200.0, 13000.0)
#: Places closer than this are the same place.
SAME_KM = 0.001


def distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance on a sphere, from coordinates in degrees."""
    half_lat, half_lon = F.sin(F.radians(lat2 - lat1) / 2), F.sin(F.radians(lon2 - lon1) / 2)
    h = half_lat * half_lat + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half_lon * half_lon
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def _cube(km: float) -> list[Column]:
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return [F.floor(EARTH_KM * c / km) for c in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]


def _close_pairs(places: DataFrame, others: DataFrame, km: float) -> DataFrame:
    """Each of ``places`` with those of ``others`` within ``km`` and some farther ones, and their distance."""
    around = others.select(*(F.col(c).alias(f"other_{c}") for c in others.columns), *(c.alias(n) for c, n in zip(_cube(km), "xyz")))
    for n in "xyz":
        around = around.withColumn(n, F.explode(F.array(F.col(n) - 1, F.col(n), F.col(n) + 1)))
    distance = distance_km(F.col("latitude"), F.col("longitude"), F.col("other_latitude"), F.col("other_longitude"))
    return (places.withColumns(dict(zip("xyz", _cube(km)))).join(around, ["x", "y", "z"]).drop("x", "y", "z")
            .withColumn("km", distance))


def stations_nearby(stations: DataFrame, km: float) -> DataFrame:
    """Each station that has others within ``km``, and these as the array ``near``.

    The array is as long as the network is dense there, whatever the size of the network.
    """
    places = stations.select("station", "latitude", "longitude")
    return (_close_pairs(places, places, km).where((F.col("km") <= km) & (F.col("station") != F.col("other_station")))
            .groupBy("station").agg(F.array_sort(F.collect_set("other_station")).alias("near")))


def nearest(places: DataFrame, sources: DataFrame, n: int) -> DataFrame:
    """The ``n`` nearest ``sources`` of each of ``places``, with the columns of both and the distance in ``km``.

    Both have ``station``, ``latitude`` and ``longitude``; those of sources come back with the
    prefix ``other_``. Sources as far as the last count too, and so do all at the same place.

    The search starts in small cubes. A place is done once enough sources lie so near that none
    outside its cubes can be nearer; the others go on to larger cubes. So dense regions are never
    compared over long distances, and a remote place still finds its sources.
    """
    found, left = None, places
    for km in SEARCH_KM:
        pairs = _close_pairs(left, sources, km)
        if km < SEARCH_KM[-1]:
            pairs = pairs.where(F.col("km") <= km * (1 - 1e-9))
        # Distances are compared to the millimetre, below which rounding decides.
        place = Window.partitionBy(*places.columns)
        ranked = pairs.withColumns({"rank": F.rank().over(place.orderBy(F.round(F.col("km") * 1e6))), "sources": F.count("*").over(place)})
        enough = F.lit(km == SEARCH_KM[-1]) | (F.col("sources") >= n)
        done = ranked.where(enough & ((F.col("rank") <= n) | (F.col("km") <= SAME_KM))).drop("rank", "sources")
        done = stored(done, "nearest")
        found = done if found is None else found.unionByName(done)
        left = left.join(done.select(*places.columns).distinct(), places.columns, "left_anti")
        if left.isEmpty():
            break
    return found

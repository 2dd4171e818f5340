"""DuckDB SQL stating what the feed-loading jobs return."""

ALL_READINGS = """
SELECT station, date, element, value, mflag, qflag, sflag, obstime, loaded_at FROM observations"""

ACCEPTED_READINGS = """
SELECT station, date, element, value, mflag, qflag, sflag, obstime, loaded_at,
       CAST(floor(date / 10000) AS INTEGER) AS yy
FROM observations WHERE station IS NOT NULL AND date IS NOT NULL AND element IS NOT NULL"""

REJECTED_READINGS = """
SELECT station, date, element, value, mflag, qflag, sflag, obstime, loaded_at,
       CASE WHEN station IS NULL THEN 'station' WHEN date IS NULL THEN 'date' ELSE 'element' END AS reason
FROM observations WHERE station IS NULL OR date IS NULL OR element IS NULL"""

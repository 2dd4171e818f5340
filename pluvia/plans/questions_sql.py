"""DuckDB SQL stating the answer to the default question."""

from pluvia.plans.common_sql import CATALOGUE, COUNTRIES, HISTORY, PRCP_READINGS, STATION_YEAR_MEANS, with_ctes

WETTEST_YEARS_AND_STATIONS = with_ctes(PRCP_READINGS, STATION_YEAR_MEANS, COUNTRIES, CATALOGUE, HISTORY) + """
SELECT h.country, arg_max(h.yy, (h.avg_prcp, -h.yy)) AS yy, max(h.avg_prcp) AS avg_prcp,
    (SELECT count(DISTINCT s.station) FROM catalogue s JOIN countries c ON c.code = substr(s.station, 1, 2) WHERE c.country = h.country) AS n_stations
FROM history h WHERE h.avg_prcp IS NOT NULL AND h.yy IS NOT NULL GROUP BY h.country"""

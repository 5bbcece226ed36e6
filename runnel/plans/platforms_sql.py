"""DuckDB statements for the platform jobs, by direct interval
containment (a self-join), not by a sweep."""

_VALID = """
WITH v AS (SELECT * FROM platform_visits QUALIFY row_number() OVER (PARTITION BY visit_id) = 1),
ok AS (SELECT * FROM v WHERE arrive IS NOT NULL AND depart IS NOT NULL
       AND arrive >= 0 AND arrive // 100 <= 23 AND arrive % 100 <= 59
       AND depart >= 0 AND depart // 100 <= 23 AND depart % 100 <= 59 AND depart >= arrive)
"""

PLATFORM_OCCUPANCY_CHANGES = _VALID + """,
pts AS (SELECT DISTINCT station, service_day, arrive AS at_time FROM ok
        UNION SELECT DISTINCT station, service_day, depart FROM ok)
SELECT p.station, p.service_day, p.at_time::INT AS at_time,
       count(*) FILTER (WHERE o.arrive = p.at_time)::BIGINT AS arrivals,
       count(*) FILTER (WHERE o.depart = p.at_time)::BIGINT AS departures,
       count(*)::BIGINT AS present
FROM pts p JOIN ok o ON o.station = p.station AND o.service_day = p.service_day
     AND o.arrive <= p.at_time AND p.at_time <= o.depart
GROUP BY 1, 2, 3
"""

PEAK_PLATFORMS = (
    "WITH occ AS (" + PLATFORM_OCCUPANCY_CHANGES + ")"
    + " SELECT station, service_day, max(present)::BIGINT AS peak FROM occ GROUP BY 1, 2"
)

PEAK_PLATFORMS_GLOBAL = _VALID + """,
pts AS (SELECT DISTINCT service_day, arrive AS at_time FROM ok),
c AS (SELECT p.service_day, p.at_time, count(*) AS n FROM pts p JOIN ok o
      ON o.service_day = p.service_day AND o.arrive <= p.at_time AND p.at_time <= o.depart GROUP BY 1, 2)
SELECT coalesce(max(n), 0)::BIGINT AS peak FROM c
"""

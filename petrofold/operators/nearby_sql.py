"""SQL (DuckDB dialect) stating what the views of neighbouring wells return: every pair of wells is measured."""

from __future__ import annotations

from petrofold.operators.lifecycle_sql import WELL_MASTER_SQL

_USABLE = "lat BETWEEN -90 AND 90 AND long BETWEEN -180 AND 180 AND NOT (lat = 0 AND long = 0)"
_KM = (
    "2 * 6371.0088 * asin(least(1, sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)"
    " + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.long - a.long) / 2), 2))))"
)

WELL_SPACING_SQL = f"""
WITH latest AS (SELECT * FROM completions WHERE report_year = (SELECT max(report_year) FROM completions) AND API_num IS NOT NULL),
places AS (
  SELECT API_num, lat, long, row_number() OVER (PARTITION BY API_num ORDER BY lat, long) AS n FROM latest WHERE {_USABLE}
), starts AS (
  SELECT API_num, min(first_prod_date) AS start FROM latest WHERE first_prod_date <> DATE '1900-01-01' GROUP BY API_num
), wells AS (SELECT API_num, lat, long, start FROM places JOIN starts USING (API_num) WHERE n = 1),
pairs AS (
  SELECT a.API_num, {_KM} AS km FROM wells a JOIN wells b ON b.start < a.start AND left(a.API_num, 12) <> left(b.API_num, 12)
)
SELECT API_num, count(km) AS older_wells, min(km) AS nearest_km
FROM wells LEFT JOIN (SELECT * FROM pairs WHERE km <= 1.6) USING (API_num) GROUP BY API_num
"""

PRODUCING_FIELDS_SQL = f"""
WITH RECURSIVE wells AS (SELECT * FROM ({WELL_MASTER_SQL}) WHERE first_year IS NOT NULL AND {_USABLE}),
links AS (SELECT a.API_num AS u, b.API_num AS v FROM wells a JOIN wells b ON {_KM} <= 1),
reached(u, v) AS (SELECT u, v FROM links UNION SELECT r.u, l.v FROM reached r JOIN links l ON r.v = l.u),
fields AS (SELECT u AS API_num, min(v) AS field_id FROM reached GROUP BY u)
SELECT field_id, count(*) AS wells, count(DISTINCT operator_num) AS operators, min(first_year) AS first_year,
       max(last_year) AS last_year, sum(cum_oil) AS cum_oil, sum(cum_gas) AS cum_gas
FROM wells JOIN fields USING (API_num) GROUP BY field_id
"""

"""SQL (DuckDB dialect) stating what the views of wells' lives return."""

from __future__ import annotations

from petrofold.operators.quality_sql import LATEST_REVISION_UPSERT_SQL
from petrofold.plans.report_sql import CLEAN_COMPLETIONS_SQL, well_summary_sql

_PRODUCING = f"""
SELECT * FROM ({well_summary_sql()})
WHERE API_num IS NOT NULL AND boe_prod > 0 AND isfinite(boe_prod)
"""

IDLE_UNPLUGGED_WELLS_SQL = f"""
WITH latest AS (SELECT max(report_year) AS y FROM completions),
listed AS (
  SELECT DISTINCT API_num FROM completions, latest WHERE report_year = y AND API_num IS NOT NULL
  EXCEPT
  SELECT API_num FROM completions, latest WHERE report_year = y AND upper(well_bore_status) = 'PA'
), ranked AS (
  SELECT API_num, report_year, operator_num, row_number() OVER (PARTITION BY API_num ORDER BY report_year DESC) AS n
  FROM ({_PRODUCING}), latest WHERE report_year <= y
)
SELECT API_num, report_year AS last_year, y - report_year AS idle_years, operator_num
FROM listed LEFT JOIN (SELECT * FROM ranked WHERE n = 1) USING (API_num), latest
WHERE report_year IS NULL OR report_year < y
"""

VINTAGE_TYPE_CURVES_SQL = f"""
WITH producing AS ({_PRODUCING}),
started AS (SELECT API_num, min(report_year) AS vintage FROM producing GROUP BY ALL),
typed AS (
  SELECT s.API_num, vintage, well_type AS first_type
  FROM started s JOIN producing p ON s.API_num = p.API_num AND report_year = vintage
  WHERE vintage > (SELECT min(report_year) FROM production)
), sizes AS (SELECT vintage, first_type, count(*) AS all_wells FROM typed GROUP BY ALL)
SELECT vintage, first_type, report_year - vintage + 1 AS year_no, count(*) AS wells,
       count(*) / any_value(all_wells) AS share, avg(boe_prod) AS mean_boe, median(boe_prod) AS median_boe
FROM typed JOIN producing USING (API_num) JOIN sizes USING (vintage, first_type)
GROUP BY vintage, first_type, report_year
"""

_RECORD = "API_num, facility_name, facility_num, well_name, well_bore_status, county, lat, long, first_prod_date, gas_type"

COMPLETION_HISTORY_SQL = f"""
WITH snapshots AS (
  SELECT report_year, row_number() OVER (ORDER BY report_year) AS place FROM (SELECT DISTINCT report_year FROM completions)
), held AS (SELECT DISTINCT * FROM ({CLEAN_COMPLETIONS_SQL}) JOIN snapshots USING (report_year)),
runs AS (SELECT *, place - row_number() OVER (PARTITION BY {_RECORD} ORDER BY place) AS run FROM held)
SELECT {_RECORD}, min(report_year) AS from_year, max(report_year) AS to_year,
       max(report_year) = (SELECT max(report_year) FROM completions) AS is_current
FROM runs GROUP BY {_RECORD}, run
"""

WELL_MASTER_SQL = f"""
WITH made AS (
  SELECT '05-' || lpad(replace(api_county_code, ' ', ''), 3, '0') || '-' || lpad(replace(api_seq_num, ' ', ''), 5, '0')
         || '-' || lpad(replace(sidetrack_num, ' ', ''), 2, '0') AS id,
         report_year, oil_prod, gas_prod, operator_num,
         coalesce(oil_prod > 0 AND NOT isnan(oil_prod), false) OR coalesce(gas_prod > 0 AND NOT isnan(gas_prod), false) AS produced
  FROM ({LATEST_REVISION_UPSERT_SQL})
  WHERE regexp_full_match(replace(api_county_code, ' ', ''), '[0-9]{{1,3}}')
    AND regexp_full_match(replace(api_seq_num, ' ', ''), '[0-9]{{1,5}}')
    AND regexp_full_match(replace(sidetrack_num, ' ', ''), '[0-9]{{1,2}}')
), totals AS (
  SELECT id, min(report_year) FILTER (produced) AS first_year, max(report_year) FILTER (produced) AS last_year,
         coalesce(sum(oil_prod), 0) AS cum_oil, coalesce(sum(gas_prod), 0) AS cum_gas
  FROM made GROUP BY id
), operators AS (
  SELECT id, operator_num, row_number() OVER (PARTITION BY id ORDER BY report_year DESC, operator_num) AS n
  FROM made WHERE operator_num IS NOT NULL
), digits AS (
  SELECT *, replace(replace(API_num, ' ', ''), '-', '') AS d FROM completions
), described AS (
  SELECT left(d, 2) || '-' || d[3:5] || '-' || d[6:10] || '-' || d[11:12] AS id, report_year AS snapshot_year,
         well_name, well_bore_status, county, lat, long,
         row_number() OVER (PARTITION BY d ORDER BY report_year DESC, well_name NULLS LAST, well_bore_status NULLS LAST,
                            county NULLS LAST, lat NULLS LAST, long NULLS LAST) AS n
  FROM digits WHERE regexp_full_match(d, '05[0-9]{{10}}')
)
SELECT id AS API_num, first_year, last_year, coalesce(cum_oil, 0) AS cum_oil, coalesce(cum_gas, 0) AS cum_gas,
       operator_num, snapshot_year, well_name, well_bore_status, county, lat, long
FROM totals FULL JOIN (SELECT * FROM described WHERE n = 1) USING (id)
LEFT JOIN (SELECT * FROM operators WHERE n = 1) USING (id)
"""

_DESCRIBED = "facility_name, facility_num, well_name, well_bore_status, county, lat, long, first_prod_date, gas_type"

HISTORICAL_WELL_REPORT_SQL = f"""
WITH wells AS ({well_summary_sql()}), cleaned AS ({CLEAN_COMPLETIONS_SQL}),
chosen AS (
  SELECT API_num, report_year AS snapshot_year, {_DESCRIBED},
         row_number() OVER (PARTITION BY API_num, report_year ORDER BY {", ".join(f"{c} NULLS LAST" for c in _DESCRIBED.split(", "))}) AS n
  FROM cleaned WHERE API_num IS NOT NULL
), held AS (
  SELECT w.report_year, w.API_num, max(snapshot_year) AS snapshot_year
  FROM wells w JOIN chosen c ON w.API_num = c.API_num AND snapshot_year <= w.report_year GROUP BY ALL
)
SELECT wells.*, snapshot_year, {_DESCRIBED}
FROM wells LEFT JOIN held USING (report_year, API_num) LEFT JOIN (SELECT * FROM chosen WHERE n = 1) USING (API_num, snapshot_year)
"""

"""SQL (DuckDB dialect) for cleaning, quality and revision views.

Independent restatements over the raw tables, compared with the DataFrame
code by the tests.
"""

from __future__ import annotations

from petrofold.plans.report_sql import (
    API_NUM_SQL,
    CLEAN_COMPLETIONS_SQL,
    WELL_SUMMARY_SQL,
    annual_well_report_sql,
    zfill_sql,
)

_MEASURES = (
    "gas_btu_sales, gas_sales, gas_shrinkage, gas_used_on_lease, flared_vented, "
    "oil_adjustment, oil_gravity, oil_sales, gas_prod, oil_prod, water_prod"
)
_FILLED = ", ".join(f"coalesce({m.strip()}, 0.0) AS {m.strip()}" for m in _MEASURES.split(","))
_PRODUCTION_COLS = (
    "report_year, api_county_code, api_seq_num, sidetrack_num, formation, name, operator_num, Prod_days, "
    + _MEASURES
    + ", revised_at"
)

ZERO_PAD_SQL = f"""
SELECT report_year, {zfill_sql("api_county_code", 3)} AS county_padded,
       {zfill_sql("api_seq_num", 5)} AS seq_padded, {zfill_sql("sidetrack_num", 2)} AS sidetrack_padded
FROM production
"""

API_NUMBER_SQL = f"""
SELECT report_year, api_county_code, api_seq_num, sidetrack_num, {API_NUM_SQL} AS API_num FROM production
"""

KEEP_COLUMNS_SQL = f"""
SELECT report_year, name, operator_num, {API_NUM_SQL} AS API_num, Prod_days, {_MEASURES} FROM production
"""

FILL_NULL_ZERO_SQL = f"""
SELECT report_year, name, operator_num, API_num, Prod_days, {_FILLED} FROM ({KEEP_COLUMNS_SQL})
"""

DEDUP_ROWS_SQL = f"SELECT DISTINCT * FROM ({KEEP_COLUMNS_SQL})"

SELECT_YEARS_SQL = f"SELECT {_PRODUCTION_COLS} FROM production WHERE report_year IN (2020, 2021, 2022, 2023)"

SCAN_PARQUET_BY_YEAR_SQL = f"SELECT {_PRODUCTION_COLS} FROM production"

LATEST_SNAPSHOT_SQL = "SELECT * FROM completions WHERE report_year = 2023"

CLEAN_COMPLETIONS_VIEW_SQL = CLEAN_COMPLETIONS_SQL

JOIN_COMPLETIONS_SQL = f"""
SELECT report_year, API_num, well_type, API_num_right, well_name, county
FROM ({annual_well_report_sql(producing_only=False)})
"""

FILTER_PRODUCING_SQL = f"""
SELECT * FROM ({annual_well_report_sql(producing_only=False)}) WHERE Prod_days IS NOT NULL AND Prod_days <> 0
"""

FORMAT_DATES_SQL = """
SELECT report_year, API_num, strftime(first_prod_date, '%Y-%m-%d') AS first_prod_date_text,
       strftime(spud_date, '%Y-%m-%d') AS spud_date_text
FROM completions
"""

_BAD_PART = "({c} IS NULL OR NOT regexp_full_match(trim({c}, ' '), '[0-9]+'))"
_MISSING_ID = " OR ".join(_BAD_PART.format(c=c) for c in ("api_county_code", "api_seq_num", "sidetrack_num"))

PRODUCTION_ROW_QUARANTINE_SQL = f"""
SELECT {_PRODUCTION_COLS}, 'missing_id' AS reason FROM production WHERE {_MISSING_ID}
UNION ALL
SELECT {_PRODUCTION_COLS}, 'bad_days' AS reason FROM production WHERE Prod_days < 0 OR Prod_days > 366
"""

API_FORMAT_EXCEPTIONS_SQL = """
SELECT API_num, count(*) AS rows, min(report_year) AS first_year, max(report_year) AS last_year
FROM completions
WHERE API_num IS NULL OR NOT regexp_full_match(API_num, '05-[0-9]{3}-[0-9]{5}-[0-9]{2}')
GROUP BY API_num
"""

DUPLICATE_COMPLETION_KEYS_SQL = f"""
SELECT report_year, API_num, count(*) AS rows, count(DISTINCT first_prod_date) AS first_prod_dates
FROM ({CLEAN_COMPLETIONS_SQL}) WHERE API_num IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 2
"""

UNMATCHED_PRODUCTION_WELLS_SQL = f"""
WITH ws AS ({WELL_SUMMARY_SQL})
SELECT report_year, API_num, well_type, boe_prod FROM ws
WHERE report_year IN (2020, 2021, 2022, 2023)
  AND (API_num IS NULL OR API_num NOT IN (SELECT API_num FROM completions
                                          WHERE report_year = 2023 AND API_num IS NOT NULL))
"""

ORPHAN_COMPLETIONS_SQL = f"""
WITH ws AS ({WELL_SUMMARY_SQL}), cc AS ({CLEAN_COMPLETIONS_SQL})
SELECT API_num, well_name, well_bore_status, first_prod_date FROM cc
WHERE report_year = 2023
  AND (API_num IS NULL OR API_num NOT IN (SELECT API_num FROM ws
                                          WHERE report_year IN (2020, 2021, 2022, 2023) AND API_num IS NOT NULL))
"""

_KEYED = f"SELECT *, {API_NUM_SQL} AS API_num FROM production"

RESTATED_ROWS_SQL = f"""
SELECT report_year, API_num, formation, count(DISTINCT revised_at) AS revisions,
       min(revised_at) AS first_revised_at, max(revised_at) AS last_revised_at
FROM ({_KEYED}) WHERE API_num IS NOT NULL AND formation IS NOT NULL AND revised_at IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(DISTINCT revised_at) >= 2
"""

LATE_REVISIONS_SQL = """
SELECT report_year, count(*) AS rows,
       count(*) FILTER (WHERE revised_at >= make_timestamp(report_year + 2, 1, 1, 0, 0, 0)) AS late_rows,
       late_rows / rows AS late_share
FROM production GROUP BY report_year
"""

STREAM_LATE_REVISIONS_SQL = f"""
SELECT report_year, API_num, formation, revised_at,
       CAST(date_diff('day', make_date(report_year + 1, 1, 1), CAST(revised_at AS DATE)) AS BIGINT) AS lateness_days
FROM ({_KEYED}) WHERE revised_at >= make_timestamp(report_year + 2, 1, 1, 0, 0, 0)
"""

LATEST_REVISION_UPSERT_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM production), k AS (SELECT *, {API_NUM_SQL} AS API_num FROM d)
SELECT {_PRODUCTION_COLS}, API_num FROM k
WHERE API_num IS NULL OR formation IS NULL
   OR revised_at IS NOT DISTINCT FROM (SELECT max(revised_at) FROM k k2
        WHERE k2.report_year = k.report_year AND k2.API_num = k.API_num AND k2.formation = k.formation)
"""



def expected_final_volumes_sql(as_of_year: int) -> str:
    """Every report year's volume as known in each later year, restated row by row, and the growth still to come."""
    return f"""
WITH r AS (
  SELECT DISTINCT * FROM production
  WHERE isfinite(coalesce(oil_prod, 0)) AND isfinite(coalesce(gas_prod, 0)) AND report_year < {as_of_year}
), seen AS (
  SELECT r.*, {API_NUM_SQL} AS API_num, k
  FROM r, range(1, 200) AS t(k)
  WHERE report_year + k <= {as_of_year} AND (revised_at IS NULL OR revised_at < make_timestamp(report_year + k + 1, 1, 1, 0, 0, 0))
), ranked AS (
  SELECT *, max(revised_at) OVER (PARTITION BY report_year, API_num, formation, k) AS newest FROM seen
), v AS (
  SELECT report_year, k, sum(coalesce(oil_prod, 0) + coalesce(gas_prod, 0) / 6) AS boe FROM ranked
  WHERE API_num IS NULL OR formation IS NULL OR revised_at IS NOT DISTINCT FROM newest GROUP BY ALL
), years AS (SELECT DISTINCT report_year, {as_of_year} - report_year AS n FROM production WHERE report_year < {as_of_year}
), grid AS (
  SELECT y.report_year, t.k, coalesce(a.boe, 0) AS before, coalesce(b.boe, 0) AS after
  FROM years y JOIN range(1, 200) AS t(k) ON t.k < y.n
  LEFT JOIN v a ON a.report_year = y.report_year AND a.k = t.k LEFT JOIN v b ON b.report_year = y.report_year AND b.k = t.k + 1
), g AS (SELECT k, CASE WHEN sum(before) = 0 THEN 1.0 ELSE sum(after) / sum(before) END AS growth FROM grid GROUP BY k)
SELECT years.report_year, n AS years_known, coalesce(boe, 0.0) AS known_boe,
       coalesce(boe, 0.0) * coalesce((SELECT product(growth) FROM g WHERE g.k >= n), 1.0) AS expected_boe
FROM years LEFT JOIN v ON v.report_year = years.report_year AND v.k = n
"""


EXPECTED_FINAL_VOLUMES_SQL = expected_final_volumes_sql(2026)

FORMATION_ANNUAL_TOTALS_SQL = f"""
SELECT report_year, formation, count(*) AS rows, count(DISTINCT API_num) AS wells,
       coalesce(sum(oil_prod), 0.0) AS oil_prod, coalesce(sum(gas_prod), 0.0) AS gas_prod,
       coalesce(sum(water_prod), 0.0) AS water_prod
FROM ({LATEST_REVISION_UPSERT_SQL}) GROUP BY 1, 2
"""

YEAR_COVERAGE_SQL = f"""
WITH k AS ({_KEYED}), d AS (SELECT report_year, count(*) AS distinct_rows
                            FROM (SELECT DISTINCT * FROM production) GROUP BY 1)
SELECT report_year, count(*) AS rows, any_value(d.distinct_rows) AS distinct_rows,
       count(DISTINCT API_num) AS wells, count(DISTINCT operator_num) AS operators,
       count(*) FILTER (WHERE API_num IS NULL) AS null_key_rows,
       count(*) FILTER (WHERE Prod_days IS NULL) AS null_days_rows
FROM k JOIN d USING (report_year) GROUP BY report_year
"""

COLLAPSED_FORMATIONS_SQL = f"""
SELECT report_year, API_num, count(*) AS input_rows, any_value(kept) AS kept_rows
FROM ({KEEP_COLUMNS_SQL}) k
JOIN (SELECT report_year AS y, API_num AS a, count(*) AS kept FROM (SELECT DISTINCT * FROM ({KEEP_COLUMNS_SQL}))
      GROUP BY 1, 2) d ON d.y = k.report_year AND d.a IS NOT DISTINCT FROM k.API_num
GROUP BY 1, 2 HAVING count(*) > any_value(kept)
"""

INCREMENTAL_WELL_SUMMARY_SQL = f"""
SELECT * FROM ({WELL_SUMMARY_SQL})
WHERE report_year IN (SELECT report_year FROM production WHERE revised_at > TIMESTAMP '2026-01-01 00:00:00')
"""

VALIDATE_SETTINGS_SQL = """
WITH s AS (
  SELECT setting_id,
    coalesce(production_keep, ['name', 'operator_num', 'API_num', 'Prod_days', 'gas_btu_sales', 'gas_sales',
      'gas_shrinkage', 'gas_used_on_lease', 'flared_vented', 'oil_adjustment', 'oil_gravity', 'oil_sales',
      'gas_prod', 'oil_prod', 'water_prod']) AS pk,
    coalesce(production_fill, ['gas_btu_sales', 'gas_sales', 'gas_shrinkage', 'gas_used_on_lease',
      'flared_vented', 'oil_adjustment', 'oil_gravity', 'oil_sales', 'gas_prod', 'oil_prod', 'water_prod']) AS pf,
    coalesce(completions_keep, ['facility_name', 'facility_num', 'well_name', 'API_num', 'well_bore_status',
      'county', 'lat', 'long', 'first_prod_date', 'gas_type']) AS ck,
    coalesce(completions_fill, ['gas_type']) AS cf,
    years
  FROM transform_settings
)
SELECT setting_id, 'fill_not_kept' AS rule FROM s
  WHERE NOT list_has_all(pk, pf) OR NOT list_has_all(ck, cf)
UNION ALL SELECT setting_id, 'no_key' FROM s WHERE NOT list_contains(pk, 'API_num') OR NOT list_contains(ck, 'API_num')
UNION ALL SELECT setting_id, 'days_filled' FROM s WHERE list_contains(pf, 'Prod_days')
UNION ALL SELECT setting_id, 'no_oil_gas' FROM s WHERE NOT list_contains(pf, 'oil_prod') OR NOT list_contains(pf, 'gas_prod')
UNION ALL SELECT setting_id, 'bad_year' FROM s
  WHERE years IS NOT NULL AND len(list_filter(years, lambda y: y < 1999 OR y > 2026)) > 0
UNION ALL SELECT setting_id, 'no_years' FROM s WHERE years IS NOT NULL AND len(years) = 0
"""

VALIDATE_YEARS_SQL = """
WITH present AS (SELECT DISTINCT report_year FROM production),
listed AS (
  SELECT DISTINCT setting_id, CAST(unnest(years) AS INTEGER) AS year FROM transform_settings WHERE years IS NOT NULL
  UNION ALL
  SELECT setting_id, report_year AS year FROM transform_settings, present WHERE years IS NULL
)
SELECT setting_id, year,
  CASE WHEN year < 1999 OR year > 2026 THEN 'out_of_range'
       WHEN year NOT IN (SELECT report_year FROM present) THEN 'no_data'
       ELSE 'ok' END AS status
FROM listed
"""

WRITE_PARQUET_BY_YEAR_SQL = """
SELECT 'production' AS table_name, report_year, count(*) AS rows FROM production GROUP BY 2
UNION ALL
SELECT 'completions' AS table_name, report_year, count(*) AS rows FROM completions GROUP BY 2
"""

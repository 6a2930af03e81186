"""SQL (DuckDB dialect) for the well-level views built on well summaries.

Each statement restates one view over the raw ``production`` and
``completions`` tables, independently of the DataFrame code: trends use
self-joins where the code uses windows, so a mistake in either shows up as
a difference.
"""

from __future__ import annotations

from petrofold.operators.quality_sql import LATEST_REVISION_UPSERT_SQL
from petrofold.plans.report_sql import (
    CLEAN_COMPLETIONS_SQL,
    FORMATION_ROWS_SQL,
    WELL_SUMMARY_SQL,
    annual_well_report_sql,
    ieee_div,
    well_summary_sql,
)

_WS = f"WITH ws AS ({WELL_SUMMARY_SQL})"

BOE_SQL = f"SELECT report_year, API_num, oil_prod, gas_prod, boe_prod FROM ({FORMATION_ROWS_SQL})"

BOE_PER_DAY_SQL = f"SELECT report_year, API_num, Prod_days, boe_prod, BOEd FROM ({FORMATION_ROWS_SQL})"

_MEASURES = (
    "gas_btu_sales, gas_sales, gas_shrinkage, gas_used_on_lease, flared_vented, "
    "oil_adjustment, oil_gravity, oil_sales, gas_prod, oil_prod, water_prod"
)

WELL_TOTALS_SQL = f"{_WS} SELECT report_year, API_num, {_MEASURES}, boe_prod, BOEd FROM ws"

WELL_OPERATOR_SQL = f"{_WS} SELECT report_year, API_num, name, operator_num FROM ws"

WELL_PRODUCING_DAYS_SQL = f"{_WS} SELECT report_year, API_num, Prod_days FROM ws"

GAS_OIL_RATIO_SQL = f"{_WS} SELECT report_year, API_num, gas_prod, oil_prod, GOR FROM ws"

CLASSIFY_WELLS_SQL = f"{_WS} SELECT report_year, API_num, boe_prod, oil_prod, gas_prod, GOR, well_type FROM ws"

OPERATOR_ANNUAL_TOTALS_SQL = f"""{_WS}
SELECT report_year, operator_num, count(*) AS wells,
       coalesce(sum(oil_prod), 0.0) AS oil_prod, coalesce(sum(gas_prod), 0.0) AS gas_prod,
       coalesce(sum(water_prod), 0.0) AS water_prod, coalesce(sum(boe_prod), 0.0) AS boe_prod,
       count(*) FILTER (WHERE Prod_days > 0) AS producing_wells
FROM ws GROUP BY report_year, operator_num
"""

COUNTY_ANNUAL_TOTALS_SQL = f"""{_WS}
SELECT report_year, split_part(API_num, '-', 2) AS county_code, count(*) AS wells,
       sum(oil_prod) AS oil_prod, sum(gas_prod) AS gas_prod, sum(boe_prod) AS boe_prod,
       count(*) FILTER (WHERE well_type = 'Inactive') AS inactive_wells
FROM ws WHERE API_num IS NOT NULL GROUP BY 1, 2
"""

WELL_TYPE_COUNTS_SQL = f"{_WS} SELECT report_year, well_type, count(*) AS wells, sum(boe_prod) AS boe_prod FROM ws GROUP BY 1, 2"

FLARING_SHARE_BY_OPERATOR_SQL = f"""{_WS}
SELECT report_year, operator_num, flared, gas, {ieee_div("flared", "gas")} AS share
FROM (SELECT report_year, operator_num, sum(flared_vented) AS flared, sum(gas_prod) AS gas
      FROM ws GROUP BY 1, 2)
"""

GAS_DISPOSITION_BALANCE_SQL = f"""{_WS}
SELECT report_year, API_num, gas_prod, disposed, gas_prod - disposed AS imbalance,
       {ieee_div("gas_prod - disposed", "gas_prod")} AS imbalance_share
FROM (SELECT *, gas_sales + gas_used_on_lease + gas_shrinkage + flared_vented AS disposed FROM ws)
"""

WATER_CUT_BY_WELL_SQL = f"""{_WS}
SELECT report_year, API_num, water_prod, oil_prod, {ieee_div("water_prod", "water_prod + oil_prod")} AS water_cut
FROM ws
"""

WELL_LOCATION_GRID_SQL = f"""{_WS}, cc AS ({CLEAN_COMPLETIONS_SQL}),
loc AS (
  SELECT API_num, min(lat) AS lat FROM cc
  WHERE report_year = 2023 AND API_num IS NOT NULL AND lat IS NOT NULL AND long IS NOT NULL GROUP BY 1
), loc2 AS (
  SELECT l.API_num, l.lat, min(c.long) AS long FROM loc l JOIN cc c
    ON c.API_num = l.API_num AND c.lat = l.lat AND c.report_year = 2023 AND c.long IS NOT NULL
  GROUP BY 1, 2
)
SELECT floor(l.lat * 10) / 10 AS lat_cell, floor(l.long * 10) / 10 AS long_cell,
       count(*) AS wells, sum(w.boe_prod) AS boe_prod
FROM ws w JOIN loc2 l ON w.API_num = l.API_num
WHERE w.report_year = 2023
GROUP BY 1, 2
"""

REPORT_FANOUT_WELLS_SQL = f"""
SELECT report_year, API_num, count(*) AS copies, max(boe_prod) AS boe_prod
FROM ({annual_well_report_sql()}) WHERE API_num IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 2
"""

TOP_WELLS_BY_BOE_SQL = f"""{_WS},
c AS (SELECT * FROM ws WHERE API_num IS NOT NULL AND NOT isnan(boe_prod)),
r AS (SELECT w.report_year, CAST(1 + (SELECT count(*) FROM c o WHERE o.report_year = w.report_year
            AND o.boe_prod > w.boe_prod) AS INTEGER) AS rank, w.API_num, w.operator_num, w.boe_prod FROM c w)
SELECT * FROM r WHERE rank <= 10
"""

TOP_OPERATORS_BY_BOE_SQL = f"""WITH ot AS ({OPERATOR_ANNUAL_TOTALS_SQL}), ws AS ({WELL_SUMMARY_SQL}),
yt AS (SELECT report_year, sum(boe_prod) AS total FROM ws GROUP BY 1),
c AS (SELECT * FROM ot WHERE operator_num IS NOT NULL AND NOT isnan(boe_prod)),
r AS (SELECT c.report_year, CAST(1 + (SELECT count(*) FROM c o WHERE o.report_year = c.report_year
            AND o.boe_prod > c.boe_prod) AS INTEGER) AS rank, c.operator_num, c.boe_prod FROM c)
SELECT r.report_year, r.rank, r.operator_num, r.boe_prod, {ieee_div("r.boe_prod", "yt.total")} AS share
FROM r JOIN yt USING (report_year) WHERE r.rank <= 5
"""

WELL_YEAR_OVER_YEAR_SQL = f"""{_WS}
SELECT c.report_year, c.API_num, c.boe_prod, p.boe_prod AS prev_boe_prod, c.boe_prod - p.boe_prod AS change,
       {ieee_div("c.boe_prod", "p.boe_prod")} AS ratio
FROM ws c JOIN ws p ON c.API_num = p.API_num AND p.report_year = c.report_year - 1
"""

CUMULATIVE_WELL_PRODUCTION_SQL = f"""{_WS}
SELECT c.report_year, c.API_num, sum(p.oil_prod) AS cum_oil, sum(p.gas_prod) AS cum_gas, sum(p.boe_prod) AS cum_boe
FROM ws c JOIN ws p ON c.API_num = p.API_num AND p.report_year <= c.report_year
GROUP BY 1, 2
"""

NEW_WELLS_BY_YEAR_SQL = f"""{_WS},
pos AS (SELECT * FROM ws WHERE API_num IS NOT NULL AND boe_prod > 0 AND NOT isnan(boe_prod)),
f AS (SELECT API_num, min(report_year) AS y FROM pos GROUP BY 1)
SELECT f.y AS report_year, count(*) AS new_wells, sum(p.boe_prod) AS first_year_boe
FROM f JOIN pos p ON p.API_num = f.API_num AND p.report_year = f.y GROUP BY 1
"""

WELLS_GONE_IDLE_SQL = f"""{_WS}, mx AS (SELECT max(report_year) AS m FROM production)
SELECT CAST(p.report_year + 1 AS INTEGER) AS report_year, p.API_num, p.boe_prod AS prev_boe_prod,
       n.API_num IS NULL AS absent
FROM ws p LEFT JOIN ws n ON n.API_num = p.API_num AND n.report_year = p.report_year + 1, mx
WHERE p.API_num IS NOT NULL AND p.boe_prod > 0 AND NOT isnan(p.boe_prod)
  AND ((n.API_num IS NULL AND p.report_year + 1 <= mx.m) OR n.boe_prod = 0)
"""

OPERATOR_CHANGES_SQL = f"""{_WS},
k AS (SELECT * FROM ws WHERE API_num IS NOT NULL AND operator_num IS NOT NULL)
SELECT c.report_year, c.API_num, p.operator_num AS from_operator, c.operator_num AS to_operator
FROM k c JOIN k p ON c.API_num = p.API_num AND p.report_year = c.report_year - 1
WHERE c.operator_num <> p.operator_num
"""

COMPLETION_SNAPSHOT_CHANGES_SQL = """
WITH s AS (SELECT DISTINCT report_year, API_num FROM completions WHERE API_num IS NOT NULL),
y AS (SELECT DISTINCT report_year FROM completions)
SELECT y.report_year,
  (SELECT count(*) FROM s a WHERE a.report_year = y.report_year AND NOT EXISTS
     (SELECT 1 FROM s b WHERE b.report_year = y.report_year - 1 AND b.API_num = a.API_num)) AS added,
  (SELECT count(*) FROM s b WHERE b.report_year = y.report_year - 1 AND NOT EXISTS
     (SELECT 1 FROM s a WHERE a.report_year = y.report_year AND a.API_num = b.API_num)) AS removed,
  (SELECT count(*) FROM s a WHERE a.report_year = y.report_year AND EXISTS
     (SELECT 1 FROM s b WHERE b.report_year = y.report_year - 1 AND b.API_num = a.API_num)) AS kept
FROM y WHERE y.report_year - 1 IN (SELECT report_year FROM y)
"""

DECLINE_RATE_FIT_SQL = f"""{_WS},
p AS (SELECT API_num, report_year, ln(boe_prod) AS y FROM ws
      WHERE API_num IS NOT NULL AND boe_prod > 0 AND NOT isnan(boe_prod) AND NOT isinf(boe_prod)),
f AS (SELECT API_num, min(report_year) AS first_year, count(*) AS n FROM p GROUP BY 1 HAVING count(*) >= 3)
SELECT f.API_num, f.n AS years_used, f.first_year,
       exp(regr_intercept(p.y, p.report_year - f.first_year)) AS initial_rate,
       -regr_slope(p.y, p.report_year - f.first_year) AS decline
FROM f JOIN p USING (API_num) GROUP BY f.API_num, f.n, f.first_year
"""

_PRODUCTION_COLS = (
    "report_year, api_county_code, api_seq_num, sidetrack_num, formation, name, operator_num, Prod_days, "
    + _MEASURES
    + ", revised_at"
)

RESTATEMENT_IMPACT_SQL = f"""
WITH a AS ({WELL_SUMMARY_SQL}),
b AS ({well_summary_sql(f"(SELECT {_PRODUCTION_COLS} FROM ({LATEST_REVISION_UPSERT_SQL}))")}),
j AS (SELECT coalesce(a.report_year, b.report_year) AS report_year, a.boe_prod AS boe_all, b.boe_prod AS boe_latest
      FROM a FULL OUTER JOIN b ON a.report_year = b.report_year AND a.API_num IS NOT DISTINCT FROM b.API_num)
SELECT report_year,
       count(*) FILTER (WHERE NOT coalesce((boe_all IS NULL AND boe_latest IS NULL)
            OR (isnan(boe_all) AND isnan(boe_latest)) OR boe_all = boe_latest
            OR abs(boe_all - boe_latest) <= 1e-9 * greatest(abs(boe_all), abs(boe_latest)), false)) AS wells_changed,
       coalesce(sum(boe_all), 0.0) AS boe_all, coalesce(sum(boe_latest), 0.0) AS boe_latest,
       coalesce(sum(boe_latest), 0.0) - coalesce(sum(boe_all), 0.0) AS boe_difference
FROM j GROUP BY report_year
"""

OPERATOR_CONCENTRATION_SQL = f"""{_WS},
ops AS (SELECT report_year, operator_num, sum(boe_prod) AS boe_prod FROM ws
        WHERE operator_num IS NOT NULL GROUP BY 1, 2),
pos AS (SELECT * FROM ops WHERE boe_prod > 0 AND NOT isnan(boe_prod) AND NOT isinf(boe_prod)),
tot AS (SELECT report_year, count(*) AS operators, sum(boe_prod) AS total_boe FROM pos GROUP BY 1),
rk AS (SELECT *, row_number() OVER (PARTITION BY report_year ORDER BY boe_prod DESC, operator_num) AS r FROM pos)
SELECT t.report_year, t.operators, t.total_boe,
       (SELECT sum(boe_prod) FROM rk WHERE rk.report_year = t.report_year AND r <= 5) / t.total_boe AS top_share,
       (SELECT sum(pow(p.boe_prod / t.total_boe * 100, 2)) FROM pos p WHERE p.report_year = t.report_year) AS hhi
FROM tot t
"""

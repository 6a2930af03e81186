"""SQL (DuckDB dialect) stating what the report queries return.

These statements are independent restatements of the report rules over the
raw ``production`` and ``completions`` tables; the tests compare the Spark
jobs with them. DuckDB's ``lpad`` truncates and its ``concat`` skips nulls,
so padding is spelled out and ids are joined with ``||``.
"""

from __future__ import annotations


def zfill_sql(c: str, w: int) -> str:
    """Zero padding to w characters after a leading sign, never truncating."""
    return (
        f"CASE WHEN length({c}) >= {w} THEN {c} "
        f"WHEN {c} LIKE '+%' OR {c} LIKE '-%' THEN left({c}, 1) || lpad(substr({c}, 2), {w - 1}, '0') "
        f"ELSE lpad({c}, {w}, '0') END"
    )


def ieee_div(n: str, d: str) -> str:
    return f"CASE WHEN ({d}) = 0 THEN ({n}) * 'inf'::DOUBLE ELSE ({n}) / ({d}) END"


API_NUM_SQL = (
    f"'05-' || {zfill_sql('api_county_code', 3)} || '-' || {zfill_sql('api_seq_num', 5)}"
    f" || '-' || {zfill_sql('sidetrack_num', 2)}"
)

_M = [
    "gas_btu_sales", "gas_sales", "gas_shrinkage", "gas_used_on_lease", "flared_vented",
    "oil_adjustment", "oil_gravity", "oil_sales", "gas_prod", "oil_prod", "water_prod",
]

def formation_rows_sql(source: str = "production") -> str:
    """Keyed, projected, de-duplicated, zero-filled rows with rates, from ``source``."""
    return f"""
WITH keyed AS (
  SELECT report_year, name, operator_num, {API_NUM_SQL} AS API_num, Prod_days, {", ".join(_M)}
  FROM {source}
), dedup AS (SELECT DISTINCT * FROM keyed),
filled AS (
  SELECT report_year, name, operator_num, API_num, Prod_days,
         {", ".join(f"coalesce({m}, 0.0) AS {m}" for m in _M)}
  FROM dedup
), boe AS (SELECT *, oil_prod + gas_prod / 6.0 AS boe_prod FROM filled)
SELECT *, {ieee_div("boe_prod", "Prod_days")} AS BOEd FROM boe
"""


FORMATION_ROWS_SQL = formation_rows_sql()


def well_summary_sql(source: str = "production") -> str:
    """One row per well and report year, from ``source``."""
    return f"""
WITH rows AS ({formation_rows_sql(source)}),
agg AS (
  SELECT report_year, API_num,
         {", ".join(f"coalesce(sum({m}), 0.0) AS {m}" for m in _M + ["boe_prod", "BOEd"])},
         first(name ORDER BY name ASC NULLS LAST, operator_num ASC NULLS LAST) AS name,
         first(operator_num ORDER BY name ASC NULLS LAST, operator_num ASC NULLS LAST) AS operator_num,
         max(Prod_days) AS Prod_days
  FROM rows GROUP BY report_year, API_num
), ratio AS (SELECT *, {ieee_div("gas_prod", "oil_prod")} AS GOR FROM agg)
SELECT report_year, API_num, {", ".join(_M)}, boe_prod, BOEd, name, operator_num, Prod_days, GOR,
  CASE WHEN boe_prod = 0 THEN 'Inactive'
       WHEN oil_prod = 0 AND gas_prod > 0 AND NOT isnan(gas_prod) THEN 'Coal Bed Methane'
       WHEN GOR <= 0.3 THEN 'Heavy Oil'
       WHEN GOR <= 100 THEN 'Light Oil'
       WHEN GOR <= 1000 THEN 'Wet Gas'
       ELSE 'Dry Gas' END AS well_type
FROM ratio
"""


WELL_SUMMARY_SQL = well_summary_sql()

_COMPLETIONS_COLS = (
    "facility_name, facility_num, well_name, API_num, well_bore_status, county, lat, long, first_prod_date"
)

# The clean completions rows.
CLEAN_COMPLETIONS_SQL = f"""
SELECT report_year, {_COMPLETIONS_COLS}, coalesce(gas_type, '') AS gas_type
FROM (SELECT DISTINCT report_year, {_COMPLETIONS_COLS}, gas_type FROM completions)
"""

_REPORT_RIGHT = (
    "c.facility_name, c.facility_num, c.well_name, c.API_num AS API_num_right, c.well_bore_status, "
    "c.county, c.lat, c.long, c.first_prod_date, c.gas_type"
)


def annual_well_report_sql(years=(2020, 2021, 2022, 2023), producing_only: bool = True) -> str:
    """The report as one full outer join per requested year, then the filter."""
    latest = max(years)
    per_year = []
    for y in sorted(set(years)):
        per_year.append(f"""
  SELECT coalesce(w.report_year, {y}) AS report_year, w.API_num,
         {", ".join(f"w.{m}" for m in _M)}, w.boe_prod, w.BOEd, w.name, w.operator_num, w.Prod_days,
         w.GOR, w.well_type, {_REPORT_RIGHT}
  FROM (SELECT * FROM ws WHERE report_year = {y}) w
  FULL OUTER JOIN (SELECT * FROM cc WHERE report_year = {latest}) c ON w.API_num = c.API_num""")
    body = " UNION ALL ".join(per_year)
    flt = "WHERE Prod_days IS NOT NULL AND Prod_days <> 0" if producing_only else ""
    return f"""
WITH ws AS ({WELL_SUMMARY_SQL}), cc AS ({CLEAN_COMPLETIONS_SQL})
SELECT * FROM ({body}) r {flt}
"""


ANNUAL_WELL_REPORT_SQL = annual_well_report_sql()


def _differs(column: str, exact: bool) -> str:
    """SQL: the column's old and new values differ; numbers may be a billionth apart."""
    old, new = f"o.{column}", f"n.{column}"
    if exact:
        return f"{old} IS DISTINCT FROM {new}"
    close = f"isfinite({old}) AND isfinite({new}) AND abs({old} - {new}) <= 1e-9 * greatest(abs({old}), abs({new}))"
    return f"{old} IS DISTINCT FROM {new} AND NOT coalesce({close}, false)"


_COMPARED = {c: c in ("name", "operator_num", "Prod_days", "well_type") for c in [*_M, "boe_prod", "BOEd", "name", "operator_num", "Prod_days", "GOR", "well_type"]}

REPORT_CHANGES_SQL = f"""
WITH rows AS (SELECT * FROM production WHERE report_year IN (2020, 2021, 2022, 2023)),
known AS (SELECT * FROM rows WHERE revised_at IS NULL OR revised_at <= TIMESTAMP '2025-01-01'),
o AS (SELECT *, true AS found FROM ({well_summary_sql("known")})), n AS ({well_summary_sql("rows")}),
compared AS (
  SELECT n.report_year, n.API_num, found, o.boe_prod AS old_boe_prod, n.boe_prod AS new_boe_prod,
         list_filter([{", ".join(f"CASE WHEN {_differs(c, exact)} THEN '{c}' END" for c, exact in _COMPARED.items())}], lambda x: x IS NOT NULL) AS columns
  FROM n LEFT JOIN o ON n.report_year = o.report_year AND n.API_num IS NOT DISTINCT FROM o.API_num
)
SELECT report_year, API_num, CASE WHEN found THEN 'changed' ELSE 'added' END AS change,
       CASE WHEN found THEN columns ELSE [] END AS changed_columns, old_boe_prod, new_boe_prod
FROM compared WHERE found IS NULL OR len(columns) > 0
"""

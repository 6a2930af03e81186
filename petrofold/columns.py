"""Column lists and table schemas shared by every job.

The report is configurable through four column lists and one flag. The
defaults below are the production and completions columns of the yearly
state summary databases that the annual well report uses.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The eleven production measures, in table order. They are zero-filled
# before the rollup and summed per well.
MEASURES = (
    "gas_btu_sales",
    "gas_sales",
    "gas_shrinkage",
    "gas_used_on_lease",
    "flared_vented",
    "oil_adjustment",
    "oil_gravity",
    "oil_sales",
    "gas_prod",
    "oil_prod",
    "water_prod",
)

# Production columns kept for the well summary (after the key is built).
PRODUCTION_KEEP = ("name", "operator_num", "API_num", "Prod_days") + MEASURES

# Production columns whose nulls become zero; the same list is summed.
PRODUCTION_FILL = MEASURES

# Completions columns kept for the report.
COMPLETIONS_KEEP = (
    "facility_name",
    "facility_num",
    "well_name",
    "API_num",
    "well_bore_status",
    "county",
    "lat",
    "long",
    "first_prod_date",
    "gas_type",
)

# Completions columns whose nulls become a typed zero ('' for text).
COMPLETIONS_FILL = ("gas_type",)

# Report years used when a caller names none.
DEFAULT_YEARS = (2020, 2021, 2022, 2023)

# First report year the state publishes.
FIRST_REPORT_YEAR = 1999

# Columns of one well summary row, in output order.
WELL_SUMMARY_COLUMNS = (
    ("report_year", "API_num")
    + MEASURES
    + ("boe_prod", "BOEd", "name", "operator_num", "Prod_days", "GOR", "well_type")
)

PRODUCTION_SCHEMA = T.StructType(
    [
        T.StructField("report_year", T.IntegerType(), False),
        T.StructField("api_county_code", T.StringType()),
        T.StructField("api_seq_num", T.StringType()),
        T.StructField("sidetrack_num", T.StringType()),
        T.StructField("formation", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("operator_num", T.LongType()),
        T.StructField("Prod_days", T.IntegerType()),
    ]
    + [T.StructField(m, T.DoubleType()) for m in MEASURES]
    + [T.StructField("revised_at", T.TimestampNTZType())]
)

COMPLETIONS_SCHEMA = T.StructType(
    [
        T.StructField("report_year", T.IntegerType(), False),
        T.StructField("API_num", T.StringType()),
        T.StructField("facility_name", T.StringType()),
        T.StructField("facility_num", T.StringType()),
        T.StructField("well_name", T.StringType()),
        T.StructField("well_bore_status", T.StringType()),
        T.StructField("county", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("long", T.DoubleType()),
        T.StructField("first_prod_date", T.DateType()),
        T.StructField("gas_type", T.StringType()),
        T.StructField("completed_formation", T.StringType()),
        T.StructField("spud_date", T.DateType()),
    ]
)

# Landed archive files, in the shape of a binary-file listing.
ARCHIVES_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modification_time", T.TimestampNTZType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

# Listing of databases already extracted.
EXTRACTED_FILES_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modification_time", T.TimestampNTZType()),
        T.StructField("length", T.LongType()),
    ]
)

# Stored manifests, one JSON text per file.
MANIFEST_FILES_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("stage", T.StringType()),
        T.StructField("written_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
    ]
)

# Saved report settings; a null list means the default list.
TRANSFORM_SETTINGS_SCHEMA = T.StructType(
    [
        T.StructField("setting_id", T.LongType()),
        T.StructField("label", T.StringType()),
        T.StructField("production_keep", T.ArrayType(T.StringType())),
        T.StructField("production_fill", T.ArrayType(T.StringType())),
        T.StructField("completions_keep", T.ArrayType(T.StringType())),
        T.StructField("completions_fill", T.ArrayType(T.StringType())),
        T.StructField("producing_only", T.BooleanType()),
        T.StructField("years", T.ArrayType(T.IntegerType())),
    ]
)

SCHEMAS = {
    "production": PRODUCTION_SCHEMA,
    "completions": COMPLETIONS_SCHEMA,
    "archives": ARCHIVES_SCHEMA,
    "extracted_files": EXTRACTED_FILES_SCHEMA,
    "manifest_files": MANIFEST_FILES_SCHEMA,
    "transform_settings": TRANSFORM_SETTINGS_SCHEMA,
}

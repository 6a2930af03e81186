"""Column functions: ids, volumes, ratios, dates, hashes and names."""

from petrofold.functions.dates import format_date
from petrofold.functions.hashing import sha256_hex
from petrofold.functions.ids import api_number, base_name, is_standard_api, zero_pad
from petrofold.functions.measures import (
    boe,
    boe_per_day,
    gas_oil_ratio,
    gt,
    ieee_divide,
    well_type,
)

__all__ = [
    "api_number",
    "base_name",
    "boe",
    "boe_per_day",
    "format_date",
    "gas_oil_ratio",
    "gt",
    "ieee_divide",
    "is_standard_api",
    "sha256_hex",
    "well_type",
    "zero_pad",
]

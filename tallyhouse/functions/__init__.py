"""Column-level cleansing rules: functions from ``Column`` to ``Column``.

All rules are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from tallyhouse.functions.dates import (
    age_in_years, month_start, null_after, parse_int_date, stamp_load_date, valid_int_date)
from tallyhouse.functions.money import repair_amount, repair_price
from tallyhouse.functions.text import (
    COUNTRY_ALIASES, GENDER_CODES, MARITAL_STATUS_CODES, NOT_AVAILABLE, PRODUCT_LINE_CODES,
    decode_code, fill_null, natural_key, prefer_source, remove_separator, split_category_id,
    split_product_number, standardize_country, strip_prefix, trim_spaces)

__all__ = [
    "COUNTRY_ALIASES", "GENDER_CODES", "MARITAL_STATUS_CODES", "NOT_AVAILABLE",
    "PRODUCT_LINE_CODES", "age_in_years", "decode_code", "fill_null", "month_start",
    "natural_key",
    "null_after", "parse_int_date", "prefer_source", "remove_separator", "repair_amount",
    "repair_price", "split_category_id", "split_product_number", "standardize_country",
    "stamp_load_date", "strip_prefix", "trim_spaces", "valid_int_date",
]

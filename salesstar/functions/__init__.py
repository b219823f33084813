"""Column functions: warehouse semantics and cleansing rules."""

from salesstar.functions.cleanse import (
    COUNTRY_CODES,
    CRM_GENDER_CODES,
    ERP_GENDER_CODES,
    ERP_KEY_PREFIX,
    MARITAL_STATUS_CODES,
    NOT_AVAILABLE,
    PRODUCT_LINE_CODES,
    bucketize,
    category_id,
    fill_default,
    map_codes,
    null_if_after,
    prefer_source,
    product_number,
    remove_chars,
    repair_amount,
    repair_price,
    standardize,
    strip_prefix,
    trim_columns,
)
from salesstar.functions.semantics import (
    as_of_date,
    concat_text,
    int_avg,
    int_div,
    match_key,
    month_diff,
    parse_int_date,
    percent_text,
    trim_spaces,
    year_diff,
)

__all__ = [
    "COUNTRY_CODES", "CRM_GENDER_CODES", "ERP_GENDER_CODES", "ERP_KEY_PREFIX",
    "MARITAL_STATUS_CODES", "NOT_AVAILABLE", "PRODUCT_LINE_CODES", "as_of_date",
    "bucketize", "category_id", "concat_text", "fill_default", "int_avg", "int_div",
    "map_codes", "match_key", "month_diff", "null_if_after", "parse_int_date",
    "percent_text", "prefer_source", "product_number", "remove_chars", "repair_amount",
    "repair_price", "standardize", "strip_prefix", "trim_columns", "trim_spaces", "year_diff",
]

"""Column-level functions: text normalisation, parsing and rating rules."""

from riskledger.functions.parse import (
    REGISTER_DATE_FORMATS,
    parse_decimal_comma,
    parse_register_timestamp,
    parse_timestamp_multi,
)
from riskledger.functions.rating import (
    CRITICAL_LEVELS,
    PLANT_CODE_RULES,
    RISK_SCALE,
    STATUS_CODES,
    code_category,
    effective_risk,
    is_critical,
    month_start,
    plant_code,
    record_id,
    risk_level,
    status_code,
    status_weight,
)
from riskledger.functions.text import (
    ascii_header_key,
    blank_to_null,
    clean_key,
    collapse_whitespace,
    slugify,
    strip_accents,
    strip_key_punctuation,
)

__all__ = [
    "REGISTER_DATE_FORMATS",
    "CRITICAL_LEVELS",
    "PLANT_CODE_RULES",
    "RISK_SCALE",
    "STATUS_CODES",
    "ascii_header_key",
    "blank_to_null",
    "clean_key",
    "code_category",
    "collapse_whitespace",
    "effective_risk",
    "is_critical",
    "month_start",
    "parse_decimal_comma",
    "parse_register_timestamp",
    "parse_timestamp_multi",
    "plant_code",
    "record_id",
    "risk_level",
    "slugify",
    "status_code",
    "status_weight",
    "strip_accents",
    "strip_key_punctuation",
]

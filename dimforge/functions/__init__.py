"""Column expressions shared by the table builders.

All are built from Spark's own functions, so they compile into whole-stage
code and never leave the JVM.
"""

from dimforge.functions.numbers import (
    int_div,
    round_half_away,
    safe_ratio,
    scale_half_away,
    whole_decimal,
)
from dimforge.functions.text import (
    blank_to_null,
    canonical_fallback,
    coordinate_text,
    is_blank,
    split_token,
)
from dimforge.functions.time import (
    calendar_parts,
    epoch_ms_to_second,
    epoch_ms_to_timestamp,
    md5_level_second_key,
    parse_report_date,
    utc_date_of_ms,
    utc_date_of_timestamp,
    utc_hour_of_ms,
    utc_second_text,
)

__all__ = [
    "blank_to_null",
    "calendar_parts",
    "canonical_fallback",
    "coordinate_text",
    "epoch_ms_to_second",
    "epoch_ms_to_timestamp",
    "int_div",
    "is_blank",
    "md5_level_second_key",
    "parse_report_date",
    "round_half_away",
    "safe_ratio",
    "scale_half_away",
    "split_token",
    "utc_date_of_ms",
    "utc_date_of_timestamp",
    "utc_hour_of_ms",
    "utc_second_text",
    "whole_decimal",
]

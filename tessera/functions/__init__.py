"""Column expressions: native Spark expressions only, so they stay inside
whole-stage code generation."""

from tessera.functions.numeric import net, safe_ratio, scaled, sum_strict, sum_zero_filled, zero_if_null
from tessera.functions.text import blank_to_null, hash_key, is_blank, not_blank, to_int_strict, try_int
from tessera.functions.time import (
    calendar_parts,
    epoch_millis,
    epoch_whole_seconds,
    parse_us_date,
    truncate_day,
    weekday,
)

__all__ = [
    "blank_to_null",
    "calendar_parts",
    "epoch_millis",
    "epoch_whole_seconds",
    "hash_key",
    "is_blank",
    "net",
    "not_blank",
    "parse_us_date",
    "safe_ratio",
    "scaled",
    "sum_strict",
    "sum_zero_filled",
    "to_int_strict",
    "truncate_day",
    "try_int",
    "weekday",
    "zero_if_null",
]

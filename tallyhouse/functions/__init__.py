"""Column expressions: tolerant parsing, narrowing casts and report formulas."""

from tallyhouse.functions.columns import (
    click_through_rate,
    default_if_blank,
    growth_pct,
    round_half_away,
    to_float32,
    to_int32,
    try_date,
    try_timestamp_ntz,
)

"""Column expressions shared by the operators: time parsing and labels, the
bot test, rounding and lead-time buckets. All are built-in Spark expressions,
so they stay inside whole-stage code generation."""

from repolens.functions.numbers import (
    floor_div,
    round_half_up_tenths,
    tenths_of_mean,
    tenths_of_ratio,
)
from repolens.functions.text import is_bot
from repolens.functions.times import (
    cut_off,
    epoch_day_label,
    lead_bucket_label,
    lead_bucket_order,
    local_hour,
    local_weekday,
    parse_instant,
    seconds_between,
    week_label,
)

__all__ = [
    "cut_off",
    "epoch_day_label",
    "floor_div",
    "is_bot",
    "lead_bucket_label",
    "lead_bucket_order",
    "local_hour",
    "local_weekday",
    "parse_instant",
    "round_half_up_tenths",
    "seconds_between",
    "tenths_of_mean",
    "tenths_of_ratio",
    "week_label",
]

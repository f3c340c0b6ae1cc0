"""Column expressions used by the models: casts, keys, labels and time grains.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from farebox.functions.columns import (
    PAYMENT_LABELS,
    duration_hours,
    hour_start,
    month_start,
    money,
    parse_double,
    parse_long,
    parse_timestamp,
    payment_label,
    register_payment_label_function,
    safe_long,
    strictly_positive,
    surrogate_key,
    whole_units,
)

__all__ = [
    "PAYMENT_LABELS",
    "duration_hours",
    "hour_start",
    "month_start",
    "money",
    "parse_double",
    "parse_long",
    "parse_timestamp",
    "payment_label",
    "register_payment_label_function",
    "safe_long",
    "strictly_positive",
    "surrogate_key",
    "whole_units",
]

"""Column expressions shared by every job.

All helpers return :class:`pyspark.sql.Column` objects built from Spark's
built-in functions, so they stay inside whole-stage code generation.
"""

from ledgerline.functions.columns import (
    MISSING_TOKENS,
    MONEY,
    amount_text_is_zero,
    amount_text_parses,
    exceeds_share,
    is_missing,
    missing_to_null,
    month_label,
    parse_amount_text,
    parse_iso_date,
    parse_iso_month_start,
    parse_text_date,
    ratio,
    round_half_even,
    round_half_up,
    safe_divide,
    to_money,
)

__all__ = [
    "MISSING_TOKENS",
    "MONEY",
    "amount_text_is_zero",
    "amount_text_parses",
    "exceeds_share",
    "is_missing",
    "missing_to_null",
    "month_label",
    "parse_amount_text",
    "parse_iso_date",
    "parse_iso_month_start",
    "parse_text_date",
    "ratio",
    "round_half_even",
    "round_half_up",
    "safe_divide",
    "to_money",
]

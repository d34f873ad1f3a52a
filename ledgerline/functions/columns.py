"""Typing, rounding and safe-division expressions."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money is exact: two decimals, eighteen digits.
MONEY = "decimal(18,2)"

# Texts that extracts use for "no value"; they are read as NULL.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None")

# A date is valid only when written yyyy-MM-dd and it names a real calendar day.
# The pattern also allows a line break after the day, so the length is checked as well;
# a cast then reads the day without a date formatter, which takes several times as long.
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# A decimal number with optional sign, fraction and exponent; spaces around it
# are allowed, spaces or commas inside it are not.
_DECIMAL_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


_TOKENS_SQL = ", ".join("'" + t + "'" for t in MISSING_TOKENS)


# Helpers given a column name build their expression from SQL text in one
# call; the plan is the same as with the Column API.


def is_missing(c: Column | str) -> Column:
    """True when the value is NULL or one of the missing-value texts."""
    if isinstance(c, str):
        return F.expr(f"{_quoted(c)} IS NULL OR {_quoted(c)} IN ({_TOKENS_SQL})")
    return c.isNull() | c.isin(*MISSING_TOKENS)


def missing_to_null(c: Column | str) -> Column:
    """The text itself, or NULL when it is a missing-value text."""
    if isinstance(c, str):
        return F.expr(f"CASE WHEN NOT {_quoted(c)} IN ({_TOKENS_SQL}) THEN {_quoted(c)} END")
    return F.when(~c.isin(*MISSING_TOKENS), c)


def parse_iso_date(c: Column | str) -> Column:
    """Date of a yyyy-MM-dd text; any other text, or an impossible day, gives NULL."""
    if isinstance(c, str):
        q = _quoted(c)
        return F.expr(f"CASE WHEN length({q}) = 10 AND {q} RLIKE '{_ISO_DATE}' THEN try_cast({q} AS DATE) END")
    return F.when((F.length(c) == 10) & c.rlike(_ISO_DATE), c.try_cast("date"))


def parse_text_date(name: str) -> Column:
    """Date of a text column whose missing-value texts count as NULL (one expression)."""
    return parse_iso_date(name)


def parse_iso_month_start(c: Column | str) -> Column:
    """First day of the month of a yyyy-MM-dd text, NULL when it does not parse."""
    return F.trunc(parse_iso_date(c), "month")


def month_label(d: Column | str) -> Column:
    """yyyy-MM label of a date (NULL stays NULL)."""
    return F.date_format(_col(d), "yyyy-MM")


def to_money(c: Column | str) -> Column:
    """A double amount as decimal(18,2), rounded half-up; NaN and infinities give NULL."""
    if isinstance(c, str):
        q = _quoted(c)
        return F.expr(f"try_cast(CASE WHEN NOT isnan({q}) THEN {q} END AS {MONEY})")
    c = _col(c)
    return F.when(~F.isnan(c), c).try_cast(MONEY)


def amount_text_parses(c: Column | str) -> Column:
    """True when an amount text is a plain decimal number that fits the money type (False for NULL)."""
    c = _col(c)
    return F.coalesce(c.rlike(_DECIMAL_TEXT) & _amount(c).isNotNull(), F.lit(False))


def _amount(c: Column) -> Column:
    return F.trim(c).try_cast(MONEY)


def amount_text_is_zero(c: Column | str) -> Column:
    """True when an amount text is a number equal to 0 before any rounding."""
    return amount_text_parses(c) & (F.trim(_col(c)).try_cast("double") == 0)


def parse_amount_text(c: Column | str) -> Column:
    """decimal(18,2) of an amount text, NULL when the text is not a plain number."""
    c = _col(c)
    return F.when(amount_text_parses(c), _amount(c))


def round_half_even(x: Column, places: int) -> Column:
    """Round a double to ``places`` decimals, ties to even, on its scaled value."""
    scale = float(10**places)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def round_half_up(x: Column, places: int) -> Column:
    """Round to ``places`` decimals, ties away from zero."""
    return F.round(x, places)


def safe_divide(a: Column, b: Column) -> Column:
    """a / b as doubles, NULL when b is 0 or either side is NULL."""
    return F.try_divide(a.cast("double"), b.cast("double"))


def exceeds_share(part: Column, whole: Column, share: float) -> Column:
    """Whether |part| is more than ``share`` of |whole|, compared exactly; false when whole is 0."""
    return (whole != 0) & (F.abs(part) > F.abs(whole) * F.lit(Decimal(str(share))))


def ratio(a: Column, b: Column, places: int = 4) -> Column:
    """Reporting ratio a / b, rounded half-even.

    0 when either side is missing or both are 0; NULL when only b is 0.
    """
    ad, bd = a.cast("double"), b.cast("double")
    return (
        F.when(ad.isNull() | bd.isNull() | ((ad == 0) & (bd == 0)), F.lit(0.0))
        .when(bd == 0, F.lit(None).cast("double"))
        .otherwise(round_half_even(F.try_divide(ad, bd), places))
    )

"""Column expressions for cleaning and typing raw register text.

Every function returns a built-in Spark ``Column``: the work stays inside
whole-stage codegen and no Python runs per row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

ColumnLike = Column | str

# The Unicode space separators: U+0020, the no-break space and the others of
# category Zs. Tabs are not among them and are kept.
_SPACES = "\u0020\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u202f\u205f\u3000"

# Forms that a typed value must have between its edge spaces, as the first group.
# Finding and trimming it in one step keeps the compiled code of wide tables small.
_NUMBER = r"^\p{Zs}*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\p{Zs}*\z"
_EIGHT_DIGITS = r"^\p{Zs}*([0-9]{8})\p{Zs}*\z"


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: ColumnLike) -> Column:
    """Strip leading and trailing space separators, keeping tabs."""
    return F.btrim(_col(c), F.lit(_SPACES))


def clean_text(c: ColumnLike, case: str | None = None) -> Column:
    """Trim, optionally upper- or lower-case, and turn empty text into NULL."""
    t = trim_spaces(c)
    if case == "upper":
        t = F.upper(t)
    elif case == "lower":
        t = F.lower(t)
    elif case is not None:
        raise ValueError(f"case must be None, 'upper' or 'lower', not {case!r}")
    return F.nullif(t, F.lit(""))


def sentence_case(c: ColumnLike) -> Column:
    """First character upper-cased, the rest lower-cased; empty becomes NULL.

    Unlike ``initcap`` only the first character of the whole text is raised:
    'LPG' gives 'Lpg' and ' diesel' gives 'Diesel'.
    """
    t = trim_spaces(c)
    return F.nullif(F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substring(t, 2, 1 << 30))), F.lit(""))


def compact_date(c: ColumnLike) -> Column:
    """Trimmed ``yyyyMMdd`` text to a date; anything else (7 digits, 30 Feb) is NULL."""
    return F.try_to_date(F.regexp_extract(_col(c), _EIGHT_DIGITS, 1), "yyyyMMdd")


def _numeric_text(c: ColumnLike) -> Column:
    """The number in a text, or empty text, which casts to NULL."""
    return F.regexp_extract(_col(c), _NUMBER, 1)


def lenient_int(c: ColumnLike) -> Column:
    """Decimal text to int, rounded half away from zero; NULL if not a number or out of range."""
    return _numeric_text(c).try_cast(DecimalType(38, 0)).try_cast("int")


def lenient_decimal(c: ColumnLike, precision: int, scale: int) -> Column:
    """Decimal text to ``decimal(precision, scale)``, rounded half up; NULL on failure or overflow."""
    return _numeric_text(c).try_cast(DecimalType(precision, scale))


def year_of(d: ColumnLike) -> Column:
    """Calendar year of a date, as bigint."""
    return F.year(_col(d)).cast("bigint")


def month_start(d: ColumnLike) -> Column:
    """First day of the date's month, as a date."""
    return F.trunc(_col(d), "month")


def utc_date(ts: ColumnLike) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(_col(ts), F.current_timezone()))


def days_between(a: ColumnLike, b: ColumnLike) -> Column:
    """Signed number of days from ``a`` to ``b``."""
    return F.datediff(_col(b), _col(a))


def _date_lit(as_of: dt.date | ColumnLike) -> Column:
    if isinstance(as_of, dt.datetime):
        raise TypeError("as_of must be a date, not a datetime")
    if isinstance(as_of, dt.date):
        return F.lit(as_of)
    return _col(as_of)


def age_years(d: ColumnLike, as_of: dt.date | ColumnLike) -> Column:
    """Calendar-year boundaries crossed from ``d`` to ``as_of`` (31 Dec to 1 Jan is 1)."""
    return (F.year(_date_lit(as_of)) - F.year(_col(d))).cast("bigint")


def rounded(x: ColumnLike, n: int) -> Column:
    """Round a double half away from zero at ``n`` places, on the double value.

    Scaling first and rounding to an integer matches engines that round the
    binary value: 1.005 is stored below 1.005 and rounds to 1.0.
    """
    scale = float(10**n)
    return F.round(_col(x).cast("double") * F.lit(scale), 0) / F.lit(scale)


def safe_pct(part: ColumnLike, whole: ColumnLike, n: int = 2) -> Column:
    """``100 * part / whole`` in doubles, rounded to ``n`` places; NULL when ``whole`` is 0."""
    ratio = F.try_divide(F.lit(100.0) * _col(part).cast("double"), F.nullif(_col(whole).cast("double"), F.lit(0.0)))
    return rounded(ratio, n)


def with_default(c: ColumnLike, value) -> Column:
    """``c``, or ``value`` where ``c`` is NULL."""
    return F.coalesce(_col(c), F.lit(value))


def surrogate_key(*cols: ColumnLike) -> Column:
    """Deterministic hex MD5 key.

    One column hashes its UTF-8 text; several are joined with '-' and a NULL
    marker so that (NULL, 'a') and ('', 'a') stay apart.
    """
    if len(cols) == 1:
        return F.md5(_col(cols[0]).cast("string"))
    parts = [F.coalesce(_col(c).cast("string"), F.lit("_null_")) for c in cols]
    return F.md5(F.concat_ws("-", *parts))

"""Text forms of numbers used in report and export lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed_decimal_text(units, places: int = 2) -> Column:
    """Text of ``units / 10**places`` with trailing zeros and point removed.

    ``units`` is an exact integer count of hundredths (for places=2), so the
    value is already truncated: 7142 gives '71.42', 1590 '15.9', 10000
    '100' and 50 '0.5'.
    """
    u = _col(units).cast("long")
    scale = 10 ** places
    sign = F.when(u < 0, F.lit("-")).otherwise(F.lit(""))
    a = F.abs(u)
    whole = F.floor(a / F.lit(scale)).cast("long")
    frac = (a % F.lit(scale)).cast("long")
    text = F.concat(whole.cast("string"), F.lit("."),
                    F.lpad(frac.cast("string"), places, "0"))
    text = F.regexp_replace(F.regexp_replace(text, r"0+\z", ""), r"\.\z", "")
    return F.concat(sign, text)


def whole_number_text(c) -> Column:
    """An integral value written with a '.0' suffix, e.g. -35 -> '-35.0'."""
    return F.concat(_col(c).cast("long").cast("string"), F.lit(".0"))


def vector_text(cols, brackets: str = "[]") -> Column:
    """Whole-number vector text such as '[1.0,-2.0]' or '(1.0,-2.0)'."""
    return F.concat(F.lit(brackets[0]),
                    F.concat_ws(",", *[whole_number_text(c) for c in cols]),
                    F.lit(brackets[1]))


def format_report(template: str, *cols) -> Column:
    """A labelled report line, e.g. ``format_report('Age = %d Balance = %d', 'age', 'b')``."""
    return F.format_string(template, *[_col(c) for c in cols])


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(micros_per_day)).cast("int"))

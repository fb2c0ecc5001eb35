"""Strict parsing of delimited text fields.

Spark 4 runs with ANSI casts, so a bad number raises instead of giving null.
These helpers test a field with a regular expression first and use
``try_cast`` so that dirty input yields null and never fails a task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A field of a delimited line: runs of ordinary characters, complete quoted
# sections, or an unclosed quote that runs to the end of the line. Each
# match starts at the beginning of the line or right after a separator, so
# quoted separators stay inside their field. Possessive quantifiers keep the
# match linear in the line length.
_FIELD_TEMPLATE = r'(?:^|(?<={sep}))((?:[^{q}{sep}]++|{quoted}|{q}[^{q}]*+\z)*+)(?:{sep}|\z)'


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def drop_trailing_cr(c) -> Column:
    """Remove one carriage return at the very end of a line."""
    return F.regexp_replace(_col(c), r"\r\z", "")


def is_blank(c) -> Column:
    """True for a null line or one holding only spaces."""
    c = _col(c)
    return c.isNull() | (F.btrim(c, F.lit(" ")) == "")


def split_outside_quotes(c, sep: str = ";", quote: str = '"', escape: bool = False) -> Column:
    """Split a line on ``sep`` where it is not inside ``quote`` characters.

    A quote toggles the quoted state, so ``a;"b;c";d`` has three fields.
    With ``escape`` a backslash inside quotes escapes the next character.
    Empty fields are kept, including a trailing one.
    """
    for ch in (sep, quote):
        if len(ch) != 1 or ch in "\\^$.|?*+()[]{}-":
            raise ValueError("sep and quote must be single plain characters")
    if escape:
        quoted = r"{q}(?:[^{q}\\]++|\\.)*+{q}".format(q=quote)
    else:
        quoted = r"{q}[^{q}]*+{q}".format(q=quote)
    pattern = _FIELD_TEMPLATE.format(sep=sep, q=quote, quoted=quoted)
    return F.regexp_extract_all(_col(c), F.lit(pattern), 1)


def strip_enclosing(c, left: str = '"', right: str | None = None) -> Column:
    """Remove one enclosing pair of ``left``...``right`` characters, if present."""
    right = left if right is None else right
    c = _col(c)
    n = F.char_length(c)
    return F.when((n >= 2) & c.startswith(left) & c.endswith(right),
                  c.substr(F.lit(2), n - 2)).otherwise(c)


def empty_to_null(c) -> Column:
    """Map the empty string to null."""
    c = _col(c)
    return F.when(c == "", F.lit(None)).otherwise(c)


def is_strict_int(c) -> Column:
    """True when the text is an optional '-' and ASCII digits within int range."""
    c = _col(c)
    return c.rlike(r"^-?[0-9]+\z") & c.try_cast("int").isNotNull()


def strict_int(c) -> Column:
    """The int value of an optional '-' and digits within int range, else null."""
    c = _col(c)
    return F.when(c.rlike(r"^-?[0-9]+\z"), c.try_cast("int"))

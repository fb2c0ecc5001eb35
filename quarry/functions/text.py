"""Text normalisation and word splitting for letter histograms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_text(c) -> Column:
    """Delete every character but ASCII letters and U+0020, then lower-case.

    Tabs and hyphens therefore fuse neighbouring words and accented letters
    vanish. Runs of spaces are kept as they are. Null stays null.
    """
    return F.lower(F.regexp_replace(_col(c), r"[^a-zA-Z ]", ""))


def words(c) -> Column:
    """Maximal runs of non-space characters, as an array (empty for '')."""
    return F.regexp_extract_all(_col(c), F.lit(r"[^ ]+"), 0)


def drop_last(arr, n: int) -> Column:
    """The array without its last ``n`` elements (empty when it has <= n).

    ``arr`` should be a column reference, not a costly expression: it is
    used twice.
    """
    arr = _col(arr)
    if n <= 0:
        return arr
    return F.slice(arr, 1, F.greatest(F.size(arr) - F.lit(n), F.lit(0)))


def word_initials(normalized) -> Column:
    """First character of every word of normalised text, in word order.

    For text holding only a-z and spaces a word starts at a letter that
    follows the start or a space, so this equals ``first_letters(words(x))``
    without building the word strings.
    """
    return F.regexp_extract_all(_col(normalized), F.lit(r"(?:^| )([a-z])"), 1)


def initials_text(normalized, skip_last: int = 0) -> Column:
    """The first letter of every word of normalised text, as one string.

    Each run of letters becomes its first letter and spaces are removed, so
    character i is the initial of word i; ``skip_last`` drops the initials of
    the last words.
    """
    s = F.array_join(word_initials(normalized), "")
    if skip_last > 0:
        s = s.substr(F.lit(1), F.greatest(F.length(s) - F.lit(skip_last), F.lit(0)))
    return s


def first_letters(arr) -> Column:
    """The first character of every element of a string array."""
    return F.transform(_col(arr), lambda w: F.substring(w, 1, 1))


def strip_space(c) -> Column:
    """``c`` without white space of any kind (tabs and carriage returns too) at its ends."""
    return F.regexp_replace(c, r"^\s+|\s+\z", "")

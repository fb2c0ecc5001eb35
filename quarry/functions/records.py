"""Expressions over student record fields (roll number, grade)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Grade letters and their points, compared after upper-casing.
GRADE_POINTS = {"A": 4, "B": 3, "C": 2, "D": 1, "F": 0}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def grade_points(c, scale: dict[str, int] | None = None) -> Column:
    """Points of a grade, ignoring case; null for any other grade."""
    scale = GRADE_POINTS if scale is None else scale
    g = F.upper(_col(c))
    expr = None
    for letter, points in scale.items():
        expr = (F.when(g == letter, F.lit(points)) if expr is None
                else expr.when(g == letter, F.lit(points)))
    return expr.cast("int")


def roll_year2(c) -> Column:
    """Characters 1-2 as an int when both are ASCII digits, else null."""
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]{2}"), F.substring(c, 1, 2).cast("int"))


def roll_campus(c) -> Column:
    """Character 3 of the roll, case kept; null when the roll is shorter."""
    c = _col(c)
    return F.when(F.char_length(c) >= 3, F.substring(c, 3, 1))


def roll_serial(c) -> Column:
    """Characters 4 to the end as a bigint when they are ASCII digits, else null."""
    rest = F.substring(_col(c), 4, 2 ** 31 - 1)
    return F.when(rest.rlike(r"^[0-9]+\z"), rest.try_cast("bigint"))


def century_year(yy, pivot: int = 95) -> Column:
    """1900 + yy when yy >= pivot, else 2000 + yy; null stays null."""
    yy = _col(yy)
    return F.when(yy >= pivot, yy + 1900).otherwise(yy + 2000).cast("int")

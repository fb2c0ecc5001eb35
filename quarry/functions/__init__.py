"""Column expressions shared by the readers, operators and jobs.

Every function here returns a ``pyspark.sql.Column`` built only from Spark's
built-in expressions, so it stays inside whole-stage code generation.
"""

from quarry.functions.parsing import (
    drop_trailing_cr,
    is_blank,
    split_outside_quotes,
    strict_int,
    is_strict_int,
    strip_enclosing,
    empty_to_null,
)
from quarry.functions.text import normalize_text, words, drop_last, first_letters, word_initials
from quarry.functions.records import grade_points, roll_year2, roll_campus, roll_serial, century_year
from quarry.functions.formatting import trimmed_decimal_text, whole_number_text, vector_text

__all__ = [
    "drop_trailing_cr", "is_blank", "split_outside_quotes", "strict_int", "is_strict_int",
    "strip_enclosing", "empty_to_null", "normalize_text", "words", "drop_last",
    "first_letters", "word_initials", "grade_points", "roll_year2", "roll_campus", "roll_serial",
    "century_year", "trimmed_decimal_text", "whole_number_text", "vector_text",
]

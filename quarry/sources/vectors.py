"""Vector text lines such as ``(1.0,2.0)``, ``[1.0, 2.0]`` or ``1.0,2.0``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.evaluation import with_columns_once

# Sizes of the vector sets held in the point lines.
VECTOR_SIZES = {"five": 5, "seven": 7}

_NUMBER = r"^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?\z"


def parse_vectors(lines: DataFrame, sizes: dict[str, int] | None = None,
                  value_col: str = "value", set_col: str = "set_name") -> DataFrame:
    """Parse vector lines; adds ``features array<double>`` and ``valid``.

    The trimmed line loses one enclosing '(...)' or '[...]' pair; any other
    bracket makes it invalid. Fields split on ',' and are trimmed; each must
    be a finite decimal number, and the count must match the size of the
    line's set. Null or empty lines are ``valid = false`` as well, so the
    caller can keep them apart (quarantine) or drop them.
    """
    sizes = VECTOR_SIZES if sizes is None else sizes
    v = F.trim(F.col(value_col))
    enclosed = v.rlike(r"^\(.*\)\z") | v.rlike(r"^\[.*\]\z")
    inner = F.when(enclosed, v.substr(F.lit(2), F.char_length(v) - 2)).otherwise(v)
    fields = F.transform(F.split(inner, ",", -1), lambda x: F.trim(x))
    values = F.transform(fields, lambda f: F.when(f.rlike(_NUMBER), f.try_cast("double")))
    expected = None
    for name, n in sizes.items():
        cond = F.col(set_col) == name
        expected = F.when(cond, F.lit(n)) if expected is None else expected.when(cond, F.lit(n))
    finite = F.forall(F.col("_values"),
                      lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    valid = (v.isNotNull() & (v != "") & ~F.col("_inner").rlike(r"[\[\]()]")
             & (F.size(F.col("_values")) == expected) & finite)
    return (with_columns_once(lines, {"_values": values, "_inner": inner})
            .withColumn("valid", F.coalesce(valid, F.lit(False)))
            .withColumn("features", F.when(F.col("valid"), F.col("_values")))
            .drop("_values", "_inner"))


def read_vectors(spark, path: str, set_name: str, size: int) -> DataFrame:
    """Vector text lines of one set from a text file or folder.

    Each line gets an id that grows with its position in the input (the
    line order inside each split is kept). Returns ``line_id, set_name,
    features`` for the valid lines.
    """
    lines = (spark.read.text(path)
             .select(F.monotonically_increasing_id().alias("line_id"),
                     F.lit(set_name).alias("set_name"), "value"))
    parsed = parse_vectors(lines, {set_name: size})
    return parsed.where("valid").select("line_id", "set_name", "features")

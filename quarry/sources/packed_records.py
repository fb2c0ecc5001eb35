"""Lines that pack several ``roll,subject,grade;`` records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import strip_space


def read_packed_records(lines: DataFrame, names: tuple[str, ...] = ("roll", "subject", "grade"),
                        record_sep: str = ";", field_sep: str = ",",
                        value_col: str = "value", id_col: str = "line_id") -> DataFrame:
    """One row per record: ``id, rec_no, <names>``.

    The line is split on ``record_sep``; pieces are trimmed and empty ones
    dropped; a piece with exactly ``len(names)`` fields is a record and the
    others are dropped. Records are numbered from 1 in line order and their
    fields are trimmed. Null lines give nothing.
    """
    pieces = F.filter(F.transform(F.split(F.col(value_col), record_sep, -1), strip_space),
                      lambda p: p != "")
    records = F.filter(pieces, lambda p: F.size(F.split(p, field_sep, -1)) == len(names))
    exploded = lines.select(id_col, F.posexplode(records).alias("_pos", "_rec"))
    parts = F.split(F.col("_rec"), field_sep, -1)
    return exploded.select(
        id_col,
        (F.col("_pos") + 1).cast("int").alias("rec_no"),
        *[strip_space(F.get(parts, i)).alias(n) for i, n in enumerate(names)],
    )


def explode_fields(lines: DataFrame, seps: str = ";,", value_col: str = "value",
                   id_col: str = "line_id") -> DataFrame:
    """Flatten both delimiter levels into ``id, token_no, token`` rows.

    Tokens are trimmed, empty ones dropped, and numbered from 1 among the
    kept tokens of their line.
    """
    pattern = "[" + "".join("\\" + s for s in seps) + "]"
    tokens = F.filter(F.transform(F.split(F.col(value_col), pattern, -1), strip_space),
                      lambda t: t != "")
    return (lines.select(id_col, F.posexplode(tokens).alias("_pos", "token"))
            .select(id_col, (F.col("_pos") + 1).cast("int").alias("token_no"), "token"))

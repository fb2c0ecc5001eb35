"""Semicolon-separated call files: strict ingest and the positional reader.

``classify_call_lines`` gives every raw line one status - ``blank``,
``header``, ``valid`` or ``rejected`` - and the parsed fields, in a single
narrow pass (no shuffle). The ingest job writes valid rows and rejected
lines from that one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.evaluation import with_columns_once
from quarry.functions.parsing import (
    drop_trailing_cr, empty_to_null, is_blank, is_strict_int, split_outside_quotes,
    strict_int, strip_enclosing,
)
from quarry.session import saved

# The 17 fields of a call line, in file order, with their types.
CALL_FIELDS: list[tuple[str, str]] = [
    ("age", "int"), ("job", "string"), ("marital", "string"), ("education", "string"),
    ("credit_default", "string"), ("balance", "int"), ("housing", "string"),
    ("loan", "string"), ("contact", "string"), ("day", "int"), ("month", "string"),
    ("duration", "int"), ("campaign", "int"), ("pdays", "int"), ("previous", "int"),
    ("poutcome", "string"), ("y", "string"),
]
CALL_NAMES = [name for name, _ in CALL_FIELDS]
HEADER_MARKER = "age"


def _clean_field(f: Column) -> Column:
    return empty_to_null(strip_enclosing(F.btrim(f, F.lit(" ")), '"'))


def classify_call_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``status`` and ``fields`` (cleaned strings) to raw call lines.

    A line loses one trailing carriage return; it is ``blank`` when null or
    only spaces, a ``header`` when its first field is ``age``, ``valid`` with
    exactly 17 fields whose integer fields are null or a strict int, and
    ``rejected`` otherwise. Fields split on ';' outside double quotes, are
    trimmed of spaces and lose one enclosing pair of quotes; '' becomes null.
    """
    v = drop_trailing_cr(F.col(value_col))
    fields = F.transform(split_outside_quotes(v, ";"), _clean_field)
    with_fields = with_columns_once(lines, {"_line": v, "fields": fields})
    f = F.col("fields")
    ints_ok = F.lit(True)
    for pos, (_, typ) in enumerate(CALL_FIELDS):
        if typ == "int":
            cell = F.get(f, pos)
            ints_ok = ints_ok & (cell.isNull() | is_strict_int(cell))
    status = (F.when(is_blank(F.col("_line")), F.lit("blank"))
              .when(F.get(f, 0) == HEADER_MARKER, F.lit("header"))
              .when((F.size(f) == len(CALL_FIELDS)) & ints_ok, F.lit("valid"))
              .otherwise(F.lit("rejected")))
    return with_fields.withColumn("status", status).drop("_line")


def typed_calls(classified: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed call columns of ``valid`` rows of ``classify_call_lines``."""
    keep = ["line_id", "file_name"] if keep is None else keep
    cols = [F.col(c) for c in keep]
    for pos, (name, typ) in enumerate(CALL_FIELDS):
        cell = F.get(F.col("fields"), pos)
        cols.append((cell.try_cast("int") if typ == "int" else cell).alias(name))
    return classified.where(F.col("status") == "valid").select(*cols)


def read_delimited(lines: DataFrame, names: list[tuple[str, str]] | None = None,
                   sep: str = ";", header_marker: str | None = HEADER_MARKER,
                   value_col: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Split lines by position on every ``sep``, quotes not respected.

    Each field loses all double quotes and surrounding spaces; '' is null.
    Null or blank lines and lines whose first field equals
    ``header_marker`` are dropped. Missing positions are null, extra fields
    ignored; integer columns hold a strict int or null.
    """
    names = CALL_FIELDS if names is None else names
    keep = ["line_id"] if keep is None else keep
    v = drop_trailing_cr(F.col(value_col))
    parts = F.transform(F.split(v, _regex_quote(sep), -1),
                        lambda p: empty_to_null(F.btrim(F.regexp_replace(p, '"', ""), F.lit(" "))))
    df = with_columns_once(lines, {"_line": v, "_parts": parts})
    cond = ~is_blank(F.col("_line"))
    if header_marker is not None:
        cond = cond & ~F.coalesce(F.get(F.col("_parts"), 0) == header_marker, F.lit(False))
    cols = [F.col(c) for c in keep]
    for pos, (name, typ) in enumerate(names):
        cell = F.get(F.col("_parts"), pos)
        cols.append((strict_int(cell) if typ == "int" else cell).alias(name))
    return df.where(cond).select(*cols)


def _regex_quote(sep: str) -> str:
    return "".join("\\" + ch if ch in r"\^$.|?*+()[]{}" else ch for ch in sep)


def write_call_tables(lines: DataFrame, rows_path: str, rejects_path: str) -> None:
    """Write valid lines as typed rows and rejected ones as (line_id, file_name, value).

    Lines are parsed once for each table: parsing costs less than keeping all lines in the executors' memory.
    """
    write_classified(classify_call_lines(lines), rows_path, rejects_path)


def write_classified(found: DataFrame, rows_path: str, rejects_path: str) -> None:
    """Write the two tables of ``write_call_tables`` from lines that ``classify_call_lines`` has parsed."""
    typed_calls(found).select("line_id", "file_name", *[n for n, _ in CALL_FIELDS]).write.parquet(rows_path)
    found.where(F.col("status") == "rejected").select("line_id", "file_name", "value").write.parquet(rejects_path)


def column_types(lines: DataFrame) -> DataFrame:
    """(file_name, pos, column_name, type, n_values, n_numbers): what each column of each call file seems to hold.

    A file's first line that is not blank is its header, all others are data. The
    type is the narrowest of int, bigint and double that holds every value, and string otherwise.
    """
    rows = classify_call_lines(lines).where("status != 'blank'").select("file_name", F.struct("line_no", "line_id").alias("at"), "fields")
    headers = rows.groupBy("file_name").agg(F.min_by("fields", "at").alias("names"), F.min("at").alias("first"))
    headers = saved(headers, "headers")
    cells = (rows.join(headers.select("file_name", "first"), "file_name").where(F.col("at") > F.col("first"))
             .select("file_name", F.posexplode("fields").alias("pos", "value")).where("value IS NOT NULL"))
    value, whole = F.col("value"), F.col("value").rlike(r"^-?[0-9]+\z")
    found = cells.groupBy("file_name", "pos").agg(
        F.count("*").alias("n_values"), F.count_if(value.rlike(r"^-?[0-9]+(\.[0-9]+)?\z")).alias("n_numbers"),
        *[F.count_if(whole & value.try_cast(t).isNotNull()).alias(t) for t in ("int", "bigint")])
    n = F.col("n_values")
    kind = (F.when(n.isNull() | (F.col("n_numbers") < n), "string").when(F.col("int") == n, "int").when(F.col("bigint") == n, "bigint")
            .otherwise("double"))
    named = headers.select("file_name", F.posexplode("names").alias("pos", "column_name"))
    return named.join(found, ["file_name", "pos"], "left").select(
        "file_name", (F.col("pos") + 1).alias("pos"), "column_name", kind.alias("type"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_values", "n_numbers")])

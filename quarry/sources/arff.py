"""Dense ARFF relation files stored one line per row.

The input is ``(file_id, line_no, value)``. The header is small, so the
declared attributes of every file are gathered into one row per file and
joined to the data lines with a size-checked broadcast; the data lines,
which carry the volume, are parsed by per-row expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.evaluation import with_columns_once
from quarry.functions.parsing import split_outside_quotes, strip_enclosing
from quarry.operators.joins import join_lookup
from quarry.sources.sinks import write_lines

_NUMERIC_TYPES = ("numeric", "real", "integer")


def _content(lines: DataFrame, value_col: str) -> DataFrame:
    t = F.trim(F.col(value_col))
    return (lines.withColumn("_t", t)
            .where(F.col("_t").isNotNull() & (F.col("_t") != "") & ~F.col("_t").startswith("%")))


def _unquoted(c) -> Column:
    """A trimmed field without enclosing single quotes and without the backslashes that escape characters in them."""
    t = F.trim(c)
    inner = strip_enclosing(t, "'")
    return F.when(inner == t, t).otherwise(F.regexp_replace(inner, r"\\(.)", "$1"))


def _unquoted_fields(c) -> Column:
    return F.transform(split_outside_quotes(c, ",", "'", escape=True), _unquoted)


def _headers(lines: DataFrame, file_col: str, line_col: str, value_col: str) -> DataFrame:
    """One row per file: relation, the line of ``@data`` and the attributes declared before it, in line order.

    All come from one aggregation over the lines that start with ``@``.
    """
    t, line = F.col("_t"), F.col(line_col)
    heads = _content(lines, value_col).where(t.startswith("@"))
    heads = heads.withColumn("_kw", F.lower(F.regexp_extract(t, r"^@([A-Za-z]+)", 1)))
    m = r"(?i)^@attribute\s+('(?:[^'\\]|\\.)*'|\S+)\s*(.*)$"
    typ = F.trim(F.regexp_extract(t, m, 2))
    is_domain = typ.startswith("{") & typ.endswith("}")
    inner = typ.substr(F.lit(2), F.char_length(typ) - 2)
    attribute = F.struct(line.alias("line"), _unquoted(F.regexp_extract(t, m, 1)).alias("attribute"),
                         F.lower(typ).isin(*_NUMERIC_TYPES).alias("is_numeric"),
                         F.when(is_domain, _unquoted_fields(inner)).alias("domain"))
    relation = _unquoted(F.regexp_extract(t, r"(?i)^@relation\s+(.*)$", 1))

    def of(keyword: str, value: Column) -> Column:
        return F.when(F.col("_kw") == keyword, value)

    found = heads.groupBy(file_col).agg(
        F.min(of("data", line)).alias("_data_at"),
        F.min_by(of("relation", relation), of("relation", line)).alias("relation"),
        F.array_sort(F.collect_list(of("attribute", attribute))).alias("_attrs"))
    before_data = F.filter("_attrs", lambda a: F.col("_data_at").isNull() | (a["line"] < F.col("_data_at")))
    return found.withColumn("_attrs", before_data)


def arff_schemas(lines: DataFrame, file_col: str = "file_id", line_col: str = "line_no",
                 value_col: str = "value") -> DataFrame:
    """One row per declared attribute before ``@data`` of each file.

    Columns: file_id, relation, attr_pos (from 1), attribute, is_numeric,
    domain (the ``{...}`` values in declared order, null for numeric).
    Comment and blank lines are ignored; keywords match in any case.
    """
    attrs = _headers(lines, file_col, line_col, value_col).select(
        file_col, "relation", F.posexplode("_attrs").alias("_pos", "_attr"))
    return attrs.select(file_col, "relation", (F.col("_pos") + 1).cast("int").alias("attr_pos"),
                        "_attr.attribute", "_attr.is_numeric", "_attr.domain")


def arff_cells(lines: DataFrame, file_col: str = "file_id", line_col: str = "line_no",
               value_col: str = "value") -> DataFrame:
    """One row per data cell: file_id, line_no, attr_pos, attribute, value, num_value.

    Data lines follow ``@data``; they split on ',' outside single quotes,
    fields are trimmed and unquoted, '?' is null. Lines whose field count
    differs from the attribute count are left out.
    """
    layout = _headers(lines, file_col, line_col, value_col).select(
        file_col, "_data_at", F.transform("_attrs", lambda a: F.struct(a["attribute"].alias("attribute"),
                                                                       a["is_numeric"].alias("is_numeric"))).alias("_attrs"))
    data = join_lookup(_content(lines, value_col), layout, file_col, "inner")
    data = data.where(F.col(line_col) > F.col("_data_at"))
    data = with_columns_once(data, {"_fields": _unquoted_fields(F.col("_t"))}).where(F.size("_fields") == F.size("_attrs"))
    cells = data.select(file_col, line_col, "_attrs",
                        F.posexplode("_fields").alias("_pos", "_v"))
    attr = F.get(F.col("_attrs"), F.col("_pos"))
    value = F.when(F.col("_v") != "?", F.col("_v"))
    return cells.select(
        file_col, line_col,
        (F.col("_pos") + 1).cast("int").alias("attr_pos"),
        attr["attribute"].alias("attribute"),
        value.alias("value"),
        F.when(attr["is_numeric"], value.try_cast("double")).alias("num_value"),
    )


def arff_value(c):
    """A nominal value as written in a relation file; quoted when it holds a
    comma, space or quote (backslash and single quote escaped)."""
    esc = F.regexp_replace(F.regexp_replace(c, r"\\", r"\\\\"), "'", r"\\'")
    return F.when(c.rlike("[, '\"]"), F.concat(F.lit("'"), esc, F.lit("'"))).otherwise(c)


def arff_lines(df: DataFrame, relation: str, order_by: str, numeric: set[str],
               names: dict[str, str] | None = None) -> DataFrame:
    """A relation file as ``line_no, line`` rows: header, then one data line
    per row in ``order_by`` order.

    Nominal domains list each column's values in order of first appearance
    by ``order_by``; one aggregation (value -> first key) gathers them and
    only the domains reach the driver. Data lines are numbered by a global
    position, never a single-partition sort.
    """
    from quarry.operators.ordering import with_position

    spark = df.sparkSession
    names = names or {}
    cols = [c for c in df.columns if c != order_by]
    nominal = [c for c in cols if c not in numeric]
    domains: dict[str, list] = {c: [] for c in nominal}
    if nominal:
        cells = df.select(order_by, F.explode(F.array(*[
            F.struct(F.lit(c).alias("col"), F.col(c).cast("string").alias("v")) for c in nominal
        ])).alias("c")).select(order_by, "c.col", "c.v").where(F.col("v").isNotNull())
        firsts = cells.groupBy("col", "v").agg(F.min(order_by).alias("first")) \
            .withColumn("q", arff_value(F.col("v")))
        for r in firsts.collect():
            domains[r["col"]].append((r["first"], r["q"]))
    header = [f"@relation {relation}", ""]
    for c in cols:
        name = names.get(c, c)
        if c in numeric:
            header.append(f"@attribute {name} numeric")
        else:
            header.append(f"@attribute {name} {{{','.join(v for _, v in sorted(domains[c]))}}}")
    header += ["", "@data"]
    data = df.select(order_by, F.concat_ws(",", *[
        F.coalesce(F.col(c).cast("string") if c in numeric else arff_value(F.col(c).cast("string")),
                   F.lit("?")) for c in cols]).alias("line"))
    data = with_position(data, [order_by], "pos")
    data = data.select((F.col("pos") + len(header)).cast("long").alias("line_no"), "line")
    head = spark.createDataFrame([(i + 1, t) for i, t in enumerate(header)], "line_no bigint, line string")
    return head.coalesce(1).unionByName(data)


def write_arff(lines: DataFrame, path: str, mode: str = "error") -> None:
    """Write the result of ``arff_lines`` as text parts that form the relation file when read in name order.

    Its partitions already hold the header and then the sorted ranges of the
    data lines, so they are written where they lie.
    """
    write_lines(lines, "line", path, mode)


def read_arff(spark, path: str) -> DataFrame:
    """Relation files at ``path`` (a file or folder) as one row per data cell."""
    from quarry.sources.text_lines import read_line_table

    return arff_cells(read_line_table(spark, path).select("file_id", "line_no", "value"))

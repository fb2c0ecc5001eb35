"""Line-oriented text input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LINE_BREAK = r"\r\n|\r|\n"


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of a text file or folder: ``value string``."""
    return spark.read.text(path)


def split_document_lines(docs: DataFrame, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """One row per line of each multi-line text: ``id, line_no, value``.

    Lines end at '\\n', '\\r\\n' or a lone '\\r'. A break at the very end does
    not start another line; empty lines between breaks are kept. Null and
    empty texts give no rows. The split is a per-row expression, so a very
    long text never leaves its task.
    """
    text = F.col(text_col)
    parts = F.split(text, _LINE_BREAK, -1)
    keep = (F.when(text.isNull() | (text == ""), F.lit(0))
            .when(text.rlike(r"(\r\n|\r|\n)\z"), F.size(parts) - 1)
            .otherwise(F.size(parts)))
    lines = F.slice(parts, 1, keep)
    return (docs.select(id_col, F.posexplode(lines).alias("pos", "value"))
            .select(id_col, (F.col("pos") + 1).cast("int").alias("line_no"), "value"))


#: Keeps quotes, spaces and line breaks of delimited text as they are.
CSV_RULES = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
#: Reads a bare empty field as null and a quoted one as the empty string: no field holds the character that stands for null.
CSV_READ_RULES = CSV_RULES | {"nullValue": "\0", "emptyValue": "", "multiLine": True}
#: Rows of one written file, as files with line breaks in their fields are read by one task each.
CSV_FILE_ROWS = 1_000_000


def read_csv_inferred(spark: SparkSession, path: str, sep: str = ";", known: dict[str, str] | None = None) -> DataFrame:
    """Delimited files with a header row, types inferred from the values.

    ``known`` names the types of columns whose values could suggest another,
    such as codes of digits. Quoted fields may hold line breaks, so each file is
    read by one task; write large tables as many files. Inference reads the data once more; for large
    recurring loads prefer ``read_delimited`` with a declared schema.
    """
    inferred = spark.read.csv(path, sep=sep, inferSchema=True, **CSV_READ_RULES)
    if not known:
        return inferred
    schema = ", ".join(f"`{n}` {known.get(n, t)}" for n, t in inferred.dtypes)
    return spark.read.csv(path, sep=sep, schema=schema, **CSV_READ_RULES)


def write_csv(df: DataFrame, path: str, sep: str = ";") -> None:
    """Delimited text with a header row, readable by ``read_csv_inferred``."""
    df.write.option("maxRecordsPerFile", CSV_FILE_ROWS).csv(path, sep=sep, **CSV_RULES)


def read_line_table(spark: SparkSession, path: str) -> DataFrame:
    """Text files as ``file_id, file_name, line_no, value`` with 1-based line numbers.

    Rows are ordered by (file, split start, position inside the split), which
    is file order, and numbered by a global position; each file's first
    position is subtracted. No file is read whole or by a single task.
    """
    from quarry.operators.ordering import with_position

    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
        "value")
    ranked = with_position(lines, ["file_name", "_block", "_row"], "_pos")
    firsts = ranked.groupBy("file_name").agg(F.min("_pos").alias("_first"))
    out = ranked.join(firsts, "file_name")
    return out.select(F.xxhash64("file_name").alias("file_id"), "file_name",
                      (F.col("_pos") - F.col("_first") + 1).cast("int").alias("line_no"), "value")

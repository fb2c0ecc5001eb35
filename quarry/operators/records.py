"""Student record operators: filters, routing, counts and grade points."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.records import century_year, grade_points, roll_campus, roll_serial, roll_year2


def filter_id_year(records: DataFrame, id_col: str = "roll", after: int = 95,
                   before: int = 18) -> DataFrame:
    """Keep records whose id starts with two digits ``yy`` with yy > after or yy < before."""
    yy = roll_year2(F.col(id_col))
    return records.where((yy > after) | (yy < before))


def parse_id(df: DataFrame, id_col: str = "roll", pivot: int = 95) -> DataFrame:
    """Add yy, campus, serial and year parsed from the id."""
    yy = roll_year2(F.col(id_col))
    return (df.withColumn("yy", yy)
            .withColumn("campus", roll_campus(F.col(id_col)))
            .withColumn("serial", roll_serial(F.col(id_col)))
            .withColumn("year", century_year(F.col("yy"), pivot)))


def route_by_code(df: DataFrame, code_col: str, codes: DataFrame, code_key: str = "code",
                  bucket_col: str = "bucket", overflow: int | None = None) -> DataFrame:
    """Bucket of each row from a small code table; unknown codes overflow.

    The code table is joined with a size-checked broadcast.
    """
    from quarry.operators.joins import join_lookup

    routes = codes.select(F.col(code_key).alias("_code"), F.col(bucket_col).alias("_bucket"))
    joined = join_lookup(df, routes, F.col(code_col) == F.col("_code"), "left")
    fallback = F.lit(overflow) if overflow is not None else F.lit(None)
    return joined.withColumn(bucket_col, F.coalesce(F.col("_bucket"), fallback).cast("int")) \
        .drop("_code", "_bucket")


def with_points(records: DataFrame, grade_col: str = "grade", out: str = "points") -> DataFrame:
    """Add grade points (A=4 .. F=0, any case; null for other grades)."""
    return records.withColumn(out, grade_points(F.col(grade_col)))


def grade_point_average(records: DataFrame, id_col: str = "roll",
                        grade_col: str = "grade") -> DataFrame:
    """Per id: records, graded records and the mean of their points."""
    pts = grade_points(F.col(grade_col))
    return records.groupBy(id_col).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count(pts).alias("n_graded"),
        F.avg(pts).alias("gpa"),
    )


def group_collect(records: DataFrame, keys: list[str], value, order_by: list[str],
                  out: str = "values") -> DataFrame:
    """Per group, the values (nulls left out) in ``order_by`` order.

    Meant for groups of bounded size, such as the records of one student;
    the sort runs on the collected structs inside each group. Rows without a
    value are not gathered; a group of such rows alone has an empty list.
    """
    s = F.when(value.isNotNull(), F.struct(*[F.col(c) for c in order_by], value.alias("_v")))
    agg = records.groupBy(*keys).agg(F.array_sort(F.collect_list(s)).alias("_s"))
    return agg.select(*keys, F.transform(F.col("_s"), lambda x: x["_v"]).alias(out))


def group_first(records: DataFrame, keys: list[str], value, order_by: list[str],
                out: str = "first") -> DataFrame:
    """Per group, the non-null ``value`` of the first row in ``order_by`` order."""
    s = F.struct(*[F.col(c) for c in order_by], value.alias("_v"))
    return (records.where(value.isNotNull()).groupBy(*keys)
            .agg(F.min(s).alias("_m"))
            .select(*keys, F.col("_m._v").alias(out), *[F.col(f"_m.{c}").alias(c) for c in order_by]))


def count_by_id_code(records: DataFrame, id_col: str = "roll", pos: int = 3,
                     out: str = "campus") -> DataFrame:
    """Records and distinct ids per id character at ``pos`` (null when shorter)."""
    code = F.when(F.char_length(id_col) >= pos, F.substring(id_col, pos, 1))
    return records.groupBy(code.alias(out)).agg(F.count(F.lit(1)).alias("n_records"),
                                                F.count_distinct(id_col).alias("n_students"))


def failure_counts(records: DataFrame, id_col: str = "roll", subject: str = "subject",
                   grade: str = "grade", fail: str = "F", pos: int = 3) -> DataFrame:
    """Records whose grade is exactly ``fail`` per (id character at ``pos``, subject)."""
    code = F.when(F.char_length(id_col) >= pos, F.substring(id_col, pos, 1))
    return (records.where(F.col(grade) == fail)
            .groupBy(code.alias("campus"), subject)
            .agg(F.count(F.lit(1)).alias("n_failures")))


def sort_by_id_parts(records: DataFrame, id_col: str = "roll", pivot: int = 95,
                     tiebreak: list[str] | None = None) -> DataFrame:
    """Well-formed ids (2 digits, 1 letter, digits) ordered by year, letter, serial.

    Adds ``year``, ``serial`` and a 1-based ``pos`` from a global position.
    """
    from quarry.operators.ordering import with_position

    tiebreak = tiebreak or []
    recs = records.where(F.col(id_col).rlike(r"^[0-9]{2}[A-Za-z][0-9]+\z"))
    recs = (recs.withColumn("year", century_year(roll_year2(id_col), pivot))
            .withColumn("_letter", roll_campus(id_col))
            .withColumn("serial", roll_serial(id_col)))
    return with_position(recs, ["year", "_letter", "serial", id_col, *tiebreak], "pos").drop("_letter")


def failure_risk(records: DataFrame, order_by: list[str], student: str = "roll", fail: str = "F") -> DataFrame:
    """For every two subjects, how often students fail the later one after failing, and after passing, the earlier one.

    A student's result in a subject is that of the first graded record in
    ``order_by`` order. Students with the same results in the same order are counted
    together before subjects are paired; a student has one result per subject at most.
    """
    graded = records.where(grade_points("grade").isNotNull())
    first = graded.groupBy(student, F.upper("subject").alias("subject")).agg(
        F.min(F.struct(*order_by, (F.upper("grade") == fail).alias("failed"))).alias("at"))
    results = F.transform(F.array_sort(F.collect_list(F.struct("at", "subject"))),
                          lambda r: F.struct(r["subject"].alias("subject"), r["at"]["failed"].alias("failed")))
    courses = first.groupBy(student).agg(results.alias("results")).groupBy("results").agg(F.count("*").alias("n"))
    pairs = (courses.select("n", "results", F.posexplode("results").alias("i", "earlier"))
             .select("n", "earlier", F.explode(F.slice("results", F.col("i") + 2, F.size("results"))).alias("later")))
    n, failed = F.col("n"), F.col("earlier.failed")
    total = lambda rows: F.sum(F.when(rows, n).otherwise(0))
    return (pairs.groupBy(F.col("earlier.subject").alias("earlier_subject"), F.col("later.subject").alias("later_subject"))
            .agg(total(failed).alias("n_failed"), total(failed & F.col("later.failed")).alias("n_failed_both"),
                 total(~failed).alias("n_passed"), total(~failed & F.col("later.failed")).alias("n_passed_then_failed"))
            .withColumn("risk_after_failure", F.try_divide("n_failed_both", "n_failed"))
            .withColumn("risk_after_pass", F.try_divide("n_passed_then_failed", "n_passed")))

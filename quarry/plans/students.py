"""Jobs over packed student record lines ``roll_lines``.

Lines are parsed once into one row per record (``read_packed_records``);
each report is a separate DataFrame function of those records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.records import grade_points, roll_campus
from quarry.operators.history import dated_versions
from quarry.operators.ordering import with_position
from quarry.operators.records import (
    count_by_id_code, failure_counts, failure_risk, filter_id_year, grade_point_average, group_collect,
    group_first, parse_id, route_by_code, sort_by_id_parts,
)
from quarry.plans._io import output, table
from quarry.sources.packed_records import explode_fields, read_packed_records as parse_records
from quarry.sources.sinks import write_by_bucket, write_table

LINES = "roll_lines"


def records(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record: line_id, rec_no, roll, subject, grade."""
    return parse_records(table(spark, folder, LINES))


def read_packed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the packed lines, numbered within their line."""
    return records(spark, folder)


def roll_line_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every non-empty token of both delimiter levels, numbered within its line."""
    return explode_fields(table(spark, folder, LINES), ";,")


def parsed_rolls(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct roll split into year, campus letter and serial."""
    rolls = records(spark, folder).select("roll").distinct()
    return parse_id(rolls, "roll").select("roll", "yy", "campus", "serial", "year")


def student_year_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose roll year is above 95 or below 18."""
    return filter_id_year(records(spark, folder), "roll", 95, 18)


def campus_record_split(spark: SparkSession, folder: str, out: str | None = None,
                        overflow: int = 5) -> DataFrame:
    """Kept records routed to the folder of their campus; '(roll,1)' lines."""
    kept = filter_id_year(records(spark, folder), "roll").withColumn("campus", roll_campus("roll"))
    codes = table(spark, folder, "campus_codes")
    routed = route_by_code(kept, "campus", codes, "code", "bucket", overflow)
    res = routed.select("line_id", "rec_no", "roll", "campus", "bucket")
    lines = res.withColumn("_line", F.concat(F.lit("("), F.col("roll"), F.lit(",1)")))
    write_by_bucket(lines, "bucket", "_line", output(spark, "campus_record_split", out))
    return res


def campus_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Kept records and distinct students per campus letter."""
    return count_by_id_code(filter_id_year(records(spark, folder), "roll"), "roll", 3, "campus")


def campus_subject_failures(spark: SparkSession, folder: str, fail: str = "F") -> DataFrame:
    """Records with grade exactly ``fail`` per (campus letter, subject)."""
    return failure_counts(records(spark, folder), "roll", "subject", "grade", fail)


def records_per_student(spark: SparkSession, folder: str) -> DataFrame:
    """Records and distinct (subject, grade) pairs per roll."""
    recs = records(spark, folder)
    return recs.groupBy("roll").agg(F.count(F.lit(1)).alias("n_records"),
                                    F.count_distinct("subject", "grade").alias("n_distinct"))


def distinct_student_records(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (roll, subject, grade) with the number of copies."""
    return records(spark, folder).groupBy("roll", "subject", "grade").agg(
        F.count(F.lit(1)).alias("n_copies"))


def student_gpa_report(spark: SparkSession, folder: str) -> DataFrame:
    """Unweighted grade-point average per roll over all attempts."""
    return grade_point_average(records(spark, folder), "roll", "grade")


def student_grade_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Grade points per roll in record order (other grades left out)."""
    return group_collect(records(spark, folder), ["roll"], grade_points("grade"),
                         ["line_id", "rec_no"], "points")


def student_first_grade(spark: SparkSession, folder: str) -> DataFrame:
    """Points of the first graded record per roll, and its line."""
    first = group_first(records(spark, folder), ["roll"], grade_points("grade"),
                        ["line_id", "rec_no"], "first_points")
    return first.select("roll", F.col("first_points").cast("int"),
                        F.col("line_id").alias("first_line_id"))


def records_sorted_by_roll(spark: SparkSession, folder: str) -> DataFrame:
    """Records in binary roll order (ties by line and record), with positions."""
    recs = records(spark, folder)
    ranked = with_position(recs, ["roll", "line_id", "rec_no"], "pos")
    return ranked.select("pos", "line_id", "rec_no", "roll", "subject", "grade")


def records_sorted_by_id_parts(spark: SparkSession, folder: str, pivot: int = 95) -> DataFrame:
    """Well-formed records ordered by year, campus letter, numeric serial."""
    ranked = sort_by_id_parts(records(spark, folder), "roll", pivot, ["line_id", "rec_no"])
    return ranked.select("pos", "line_id", "rec_no", "roll", "year", "serial")


def campus_subject_gpa(spark: SparkSession, folder: str) -> DataFrame:
    """Mean points per (campus, upper-cased subject) over distinct kept records."""
    kept = filter_id_year(records(spark, folder), "roll").select("roll", "subject", "grade").distinct()
    graded = kept.withColumn("points", grade_points("grade")).where(F.col("points").isNotNull())
    return (graded.groupBy(roll_campus("roll").alias("campus"), F.upper("subject").alias("subject"))
            .agg(F.count(F.lit(1)).alias("n_records"),
                 F.count_distinct("roll").alias("n_students"),
                 F.avg("points").alias("mean_points")))


def approx_distinct_students_by_campus(spark: SparkSession, folder: str,
                                       rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct rolls per campus after the year filter."""
    kept = filter_id_year(records(spark, folder), "roll")
    return kept.groupBy(roll_campus("roll").alias("campus")).agg(
        F.approx_count_distinct("roll", rsd).alias("approx_students"))


def student_retake_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per student and subject: attempts with different grades, and the best points reached."""
    recs = records(spark, folder).select("roll", F.upper("subject").alias("subject"), F.upper("grade").alias("grade")).distinct()
    return recs.groupBy("roll", "subject").agg(F.count("*").alias("attempts"),
                                               F.max(grade_points("grade")).cast("int").alias("best_points"))


def dated_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records with the moment their line arrived: arrived_at, line_id, rec_no, roll, subject, grade."""
    lines = table(spark, folder, LINES).select(F.struct("arrived_at", "line_id").alias("at"), "value")
    return parse_records(lines, id_col="at").select("at.*", "rec_no", "roll", "subject", "grade")


def student_grade_history(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Each student's grade per subject as dated versions, written as a table, for transcripts as of any moment.

    Late lines take the place that their arrival time gives them.
    """
    recs = dated_records(spark, folder).withColumns({c: F.upper(c) for c in ("subject", "grade")})
    history = dated_versions(recs, ["roll", "subject"], "grade", "arrived_at", ["line_id", "rec_no"])
    path = output(spark, "student_grade_history", out)
    write_table(history, path)
    return spark.read.schema(history.schema).parquet(path)


def subject_failure_risk(spark: SparkSession, folder: str) -> DataFrame:
    """For every two subjects, the risk of failing the later one after failing or passing the earlier one."""
    return failure_risk(dated_records(spark, folder), ["arrived_at", "line_id", "rec_no"])

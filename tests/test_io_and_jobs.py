"""Sinks, restartable loading, streaming restarts, round trips and the
jobs without reference SQL (seeded or approximate ones), checked by laws."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from jobs import job
from oracle import duck
from quarry.sources import incremental
from quarry.sources.arff import arff_cells
from quarry.sources.incremental import IncrementalCallLoader
from quarry.sources.sinks import write_key_value, write_sorted_lines
from quarry.sources.vectors import parse_vectors
from quarry.streaming.jobs import bank_ingest_results, latest_totals, stream_bank_ingest, stream_letter_histogram


def _folder(root, name="sf0.01"):
    return os.path.join(root, name)


def test_sorted_lines_across_files(spark, scratch):
    df = spark.range(0, 500).select(F.format_string("%05d", (F.col("id") * 7919) % 500).alias("k"))
    out = os.path.join(scratch, "kv")
    write_key_value(df.withColumn("v", F.lit(1)), "k", "v", out, files=4)
    parts = sorted(p for p in os.listdir(out) if p.startswith("part-"))
    lines = []
    for p in parts:
        with open(os.path.join(out, p)) as fh:
            lines += [x.rstrip("\n") for x in fh]
    assert len(parts) > 1 and lines == sorted(lines) and len(lines) == 500
    with pytest.raises(Exception):
        write_sorted_lines(df.withColumn("line", F.col("k")), "line", ["k"], out)


def test_key_value_job_refuses_existing_output(spark, data_root, scratch):
    out = os.path.join(scratch, "jobs")
    first = job("job_counts_key_value_output")(spark, _folder(data_root), out=out)
    keys = [r["key"] for r in first.collect()]
    in_files = []
    for part in sorted(p for p in os.listdir(out) if p.startswith("part-")):
        with open(os.path.join(out, part)) as fh:
            in_files += [line.split("\t")[0] for line in fh]
    assert in_files == sorted(keys)
    with pytest.raises(Exception):
        job("job_counts_key_value_output")(spark, _folder(data_root), out=out)
    again = job("job_counts_key_value_output")(spark, _folder(data_root), out=out, overwrite=True)
    assert again.count() == len(keys)


def test_incremental_load_resumes_without_loss_or_duplicates(spark, data_root, scratch):
    lines = spark.read.parquet(os.path.join(_folder(data_root), "bank_lines.parquet"))
    expected = job("bank_lines_ingest")(spark, _folder(data_root)).select("line_id").collect()
    state = os.path.join(scratch, "state")
    loader = IncrementalCallLoader(spark, state)
    assert loader.run(lines, lines_per_batch=200, max_batches=1) == 1     # stop after one batch
    first = {r["line_id"] for r in loader.target().select("line_id").collect()}
    assert 0 < len(first) < len(expected)

    def fail(name):
        raise OSError(name)

    # a crash after a batch was written but before it was committed: it must not be read, and its files load again
    broken = IncrementalCallLoader(spark, state)
    broken.commit = fail
    with pytest.raises(OSError):
        broken.run(lines, lines_per_batch=300)
    restarted = IncrementalCallLoader(spark, state)
    assert {r["line_id"] for r in restarted.target().select("line_id").collect()} == first
    restarted.run(lines, lines_per_batch=500)
    assert restarted.run(lines) == 0                                      # nothing new: no change
    got = [r["line_id"] for r in restarted.target().select("line_id").collect()]
    assert len(got) == len(set(got)) and set(got) == {r["line_id"] for r in expected}
    rejected = [r["line_id"] for r in restarted.quarantine().collect()]
    assert len(rejected) == len(set(rejected)) > 0


def test_a_batch_is_spread_over_all_cores_and_parsed_once(spark, data_root, scratch, monkeypatch):
    seen, write = [], incremental.write_classified

    def watched(found, *paths):
        seen.append((found.storageLevel.useMemory, found.rdd.getNumPartitions()))
        write(found, *paths)

    monkeypatch.setattr(incremental, "write_classified", watched)
    lines = spark.read.parquet(os.path.join(_folder(data_root), "bank_lines.parquet"))
    IncrementalCallLoader(spark, os.path.join(scratch, "state")).run(lines)
    assert seen == [(True, spark.sparkContext.defaultParallelism)]


def test_ingest_writes_typed_rows_and_a_three_column_quarantine(spark, data_root, scratch):
    out = os.path.join(scratch, "ingest")
    rows = job("bank_lines_ingest")(spark, _folder(data_root), out=out)
    rejects = spark.read.parquet(out + "/rejects")
    assert "value" not in spark.read.parquet(out + "/rows").columns
    assert rejects.columns == ["line_id", "file_name", "value"] and rejects.count() > 0
    assert rows.join(rejects, "line_id").count() == 0


def test_split_writes_each_line_to_the_folder_of_its_bucket(spark, data_root, scratch):
    out = os.path.join(scratch, "split")
    rows = job("job_bucket_split")(spark, _folder(data_root), out=out).select("bucket", "line").collect()
    written = spark.read.text(out).select("bucket", "value").collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, written))


def _written(path: str) -> list[str]:
    """Lines of the text parts of a folder, read in name order."""
    lines = []
    for part in sorted(p for p in os.listdir(path) if p.startswith("part-")):
        with open(os.path.join(path, part)) as fh:
            lines += fh.read().splitlines()
    return lines


def test_reports_are_written_in_order(spark, data_root, scratch):
    folder = _folder(data_root)
    reports = {"age_balance_report": (["age"], lambda r: f"{r['age']}\t{r['line']}"),
               "job_share_within_age_report": (["age", "job"], lambda r: r["line"]),
               "letter_histogram_report": (["letter"], lambda r: f"{r['letter']}\t{r['n']}")}
    for name, (order, line) in reports.items():
        out = os.path.join(scratch, name)
        rows = job(name)(spark, folder, out=out).collect()
        assert _written(out) == [line(r) for r in sorted(rows, key=lambda r: [r[c] for c in order])], name


def test_exports_write_one_line_per_row(spark, data_root, scratch):
    folder = _folder(data_root)
    exports = {"five_feature_export": lambda r: r["line"], "seven_feature_export": lambda r: r["line"],
               "chunk_pruned_itemset_job": lambda r: f"{', '.join(r['items'])}\t{r['n_lower']}"}
    for name, line in exports.items():
        out = os.path.join(scratch, name)
        rows = job(name)(spark, folder, out=out).collect()
        assert rows and sorted(_written(out)) == sorted(line(r) for r in rows), name


def test_relation_export_is_written_in_line_order(spark, data_root, scratch):
    out = os.path.join(scratch, "rel")
    rows = job("nominal_arff_export")(spark, _folder(data_root), out=out).orderBy("line_no").collect()
    assert [r["line_no"] for r in rows] == list(range(1, len(rows) + 1))
    assert _written(out) == [r["line"] for r in rows]


def test_campus_split_writes_each_record_to_the_folder_of_its_bucket(spark, data_root, scratch):
    out = os.path.join(scratch, "split")
    rows = job("campus_record_split")(spark, _folder(data_root), out=out).collect()
    written = spark.read.text(out).select("bucket", "value").collect()
    assert rows and sorted((r["bucket"], f"({r['roll']},1)") for r in rows) == sorted(map(tuple, written))


def test_vector_reader_quarantines_the_other_lines(spark, data_root, scratch):
    folder, out = _folder(data_root), os.path.join(scratch, "vectors")
    valid = {r["line_id"] for r in job("read_vectors")(spark, folder, out=out).collect()}
    bad = spark.read.parquet(out + "/quarantine")
    lines = spark.read.parquet(os.path.join(folder, "point_lines.parquet")).where("trim(value) != ''")
    assert bad.columns == ["line_id", "set_name", "value"]
    ids = {r["line_id"] for r in bad.collect()}
    assert ids and not ids & valid and ids | valid == {r["line_id"] for r in lines.collect()}


def test_stream_job_resumes_midway(spark, data_root, scratch):
    lines = spark.read.parquet(os.path.join(_folder(data_root), "roll_lines.parquet"))
    source, out = os.path.join(scratch, "roll_lines.parquet"), os.path.join(scratch, "counts")
    lines.where("line_id % 2 = 0").repartition(3).write.parquet(source)
    half = job("campus_counts_stream")(spark, scratch, out=out, files_per_batch=1).agg(F.sum("n_records")).first()[0]
    lines.where("line_id % 2 = 1").repartition(2).write.mode("append").parquet(source)
    resumed = job("campus_counts_stream")(spark, scratch, out=out, files_per_batch=1)
    whole = job("campus_counts_stream")(spark, _folder(data_root))
    assert sorted(map(str, resumed.collect())) == sorted(map(str, whole.collect()))
    assert 0 < half < whole.agg(F.sum("n_records")).first()[0]


def test_stream_ingest_restarts_over_new_files(spark, data_root, scratch):
    src = os.path.join(scratch, "incoming")
    lines = spark.read.parquet(os.path.join(_folder(data_root), "bank_lines.parquet"))
    names = [r[0] for r in lines.select("file_name").distinct().orderBy("file_name").collect()]
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    lines.where(F.col("file_name") == names[0]).write.parquet(os.path.join(src, "a"))
    stream_bank_ingest(spark, src + "/a", out, ck)
    # later files arrive in the watched folder; the restarted stream picks up only them
    src_all = os.path.join(scratch, "incoming_all")
    lines.where(F.col("file_name") == names[0]).write.parquet(src_all)
    out2, ck2 = os.path.join(scratch, "out2"), os.path.join(scratch, "ck2")
    stream_bank_ingest(spark, src_all, out2, ck2, max_files=1)
    lines.where(F.col("file_name") != names[0]).write.mode("append").parquet(src_all)
    stream_bank_ingest(spark, src_all, out2, ck2, max_files=1)
    counts, typed = bank_ingest_results(spark, out2)
    total = counts.agg(F.sum(F.col("valid_lines") + F.col("rejected_lines") + F.col("skipped_lines"))).first()[0]
    assert total == lines.count()
    ids = [r[0] for r in typed.select("line_id").collect()]
    assert len(ids) == len(set(ids))
    assert set(ids) == {r[0] for r in job("bank_lines_ingest")(spark, _folder(data_root)).select("line_id").collect()}


def test_letter_stream_equals_batch(spark, data_root, scratch):
    corpus = spark.read.parquet(os.path.join(_folder(data_root), "corpus_lines.parquet"))
    src = os.path.join(scratch, "corpus")
    corpus.repartition(4).write.parquet(src)
    out, ck = os.path.join(scratch, "hist"), os.path.join(scratch, "ck")
    stream_letter_histogram(spark, src, out, ck, max_files=1)
    got = {r["letter"]: r["n"] for r in latest_totals(spark, out, "letter string, n bigint").collect()}
    want = {r["letter"]: r["n"] for r in job("letter_histogram_report")(spark, _folder(data_root)).collect()}
    assert got == want


def test_seven_feature_export_round_trip(spark, data_root):
    lines = job("seven_feature_export")(spark, _folder(data_root))
    back = parse_vectors(lines.select(F.col("call_id").alias("line_id"), F.lit("seven").alias("set_name"),
                                      F.col("line").alias("value")))
    vec = job("seven_feature_vectors")(spark, _folder(data_root))
    joined = back.join(vec.withColumnRenamed("call_id", "line_id").withColumnRenamed("features", "want"), "line_id")
    assert joined.where(F.col("features") != F.col("want")).count() == 0
    assert joined.count() == vec.count() == back.where("valid").count()


def test_nominal_arff_export_round_trip(spark, data_root):
    lines = job("nominal_arff_export")(spark, _folder(data_root))
    as_file = lines.select(F.lit(1).cast("long").alias("file_id"), F.col("line_no").cast("int"),
                           F.col("line").alias("value"))
    cells = arff_cells(as_file)
    calls = spark.read.parquet(os.path.join(_folder(data_root), "marketing_calls.parquet")) \
        .dropDuplicates(["call_id"])
    n = calls.count()
    assert cells.select("line_no").distinct().count() == n
    jobs = cells.where("attribute = 'job'").select("value").distinct().collect()
    want = calls.select(F.lower(F.trim("job")).alias("value")).where("value is not null").distinct().collect()
    assert sorted(r[0] for r in jobs if r[0] is not None) == sorted(r[0] for r in want)


def test_approx_quantiles_within_bounds(spark, data_root):
    folder = _folder(data_root)
    got = {r["job"]: r for r in job("approx_balance_quantiles_by_job")(spark, folder).collect()}
    con = duck(folder)
    groups = con.execute("""SELECT lower(trim(job)) AS job, list(balance ORDER BY balance) AS b
                            FROM (SELECT DISTINCT call_id, job, balance FROM marketing_calls
                                  WHERE balance IS NOT NULL) GROUP BY 1""").fetchall()
    assert set(got) == {g[0] for g in groups}
    for name, bal in groups:
        n = len(bal)
        for p, col in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(bal) if v == got[name][col]]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_approx_distinct_students_within_bounds(spark, data_root):
    folder = _folder(data_root)
    got = {r["campus"]: r["approx_students"] for r in job("approx_distinct_students_by_campus")(spark, folder).collect()}
    exact = {r["campus"]: r["n_students"] for r in job("campus_counts")(spark, folder).collect()}
    assert set(got) == set(exact)
    for c, n in exact.items():
        assert abs(got[c] - n) <= (0.05 * n if n > 100 else 5)


def test_seven_feature_kmeans_laws(spark, data_root, scratch):
    folder = _folder(data_root)
    res = job("kmeans_seven_features_cost")(spark, folder, out=scratch).collect()
    n = job("seven_feature_vectors")(spark, folder).count()
    assert len(res) == 6 and sum(r["size"] for r in res) == n
    assert len({r["cost"] for r in res}) == 1
    assert os.path.isdir(os.path.join(scratch, "model"))
    shares = job("cluster_job_shares")(spark, folder).collect()
    per = {}
    for r in shares:
        per.setdefault(r["cluster"], []).append(r)
    sizes = {r["cluster"]: r["size"] for r in res}
    for c, rs in per.items():
        assert math.isclose(sum(r["share"] for r in rs), 1.0)
        assert sum(r["n"] for r in rs) == sizes[c]
    saved = job("cluster_job_shares")(spark, folder, model=os.path.join(scratch, "model")).collect()
    assert sorted(map(str, saved)) == sorted(map(str, shares))


def test_lloyd_five_features_laws(spark, data_root, scratch):
    folder = _folder(data_root)
    res = job("kmeans_lloyd_five_features")(spark, folder, out=scratch).collect()
    pts = job("read_vectors")(spark, folder).where("set_name = 'five'").count()
    assert sum(r["size"] for r in res) == pts
    assert all(r["last_movement"] <= 1e-4 or r["rounds"] == 100 for r in res)
    rounds = spark.read.parquet(os.path.join(scratch, "rounds")).count()
    assert rounds == res[0]["rounds"]


def test_sample_centers_repeatable(spark, data_root):
    folder = _folder(data_root)
    a = [tuple(r) for r in job("sample_centers")(spark, folder).orderBy("cluster").collect()]
    b = [tuple(r) for r in job("sample_centers")(spark, folder).orderBy("cluster").collect()]
    assert a == b and len(a) == 6 and len({r[1] for r in a}) == 6


def test_letter_stream_restart_keeps_state(spark, data_root, scratch):
    corpus = spark.read.parquet(os.path.join(_folder(data_root), "corpus_lines.parquet"))
    src = os.path.join(scratch, "corpus")
    first, rest = corpus.where("line_id % 2 = 0"), corpus.where("line_id % 2 = 1")
    first.repartition(2).write.parquet(src)
    out, ck = os.path.join(scratch, "hist"), os.path.join(scratch, "ck")
    stream_letter_histogram(spark, src, out, ck, max_files=1)
    rest.repartition(2).write.mode("append").parquet(src)
    stream_letter_histogram(spark, src, out, ck, max_files=1)      # restart from the checkpoint
    got = {r["letter"]: r["n"] for r in latest_totals(spark, out, "letter string, n bigint").collect()}
    want = {r["letter"]: r["n"] for r in job("letter_histogram_report")(spark, _folder(data_root)).collect()}
    assert got == want

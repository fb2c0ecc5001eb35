"""Reusable operators and readers on rows and files made up for the tests."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from quarry.functions.formatting import format_report
from quarry.operators.features import assemble_features, select_numeric
from quarry.operators.records import count_by_id_code, failure_counts, sort_by_id_parts
from quarry.operators.stats import group_avg, group_count, group_max, group_min, segment_counts
from quarry.sources.arff import arff_cells, arff_lines, arff_schemas, write_arff
from quarry.sources.text_lines import read_csv_inferred
from quarry.sources.vectors import read_vectors


def test_read_csv_inferred(spark, scratch):
    path = os.path.join(scratch, "calls.csv")
    with open(path, "w") as fh:
        fh.write('"age";"job";"balance"\n30;"admin.";-5\n41;"retired";1200\n')
    df = read_csv_inferred(spark, path)
    assert dict(df.dtypes) == {"age": "int", "job": "string", "balance": "int"}
    assert sorted(tuple(r) for r in df.collect()) == [(30, "admin.", -5), (41, "retired", 1200)]


def test_read_vectors_from_text(spark, scratch):
    path = os.path.join(scratch, "points.txt")
    with open(path, "w") as fh:
        fh.write("[1.0,2.0]\n(3,4)\n\n[5.0,NaN]\n6,7\n")
    got = sorted(r["features"] for r in read_vectors(spark, path, "two", 2).collect())
    assert got == [[1.0, 2.0], [3.0, 4.0], [6.0, 7.0]]


def test_select_and_assemble(spark):
    df = spark.createDataFrame([(1, "x", 2, 3)], "a int, b string, c int, d long")
    assert [tuple(r) for r in select_numeric(df, [0, 3]).collect()] == [(1.0, 3.0)]
    assert assemble_features(df, ["a", "c", "d"], keep=["b"]).first()["features"] == [1.0, 2.0, 3.0]


def test_simple_group_statistics(spark):
    df = spark.createDataFrame([("a", 1), ("a", 5), ("b", -2), (None, 7)], "k string, v int")
    assert {r["k"]: r["n"] for r in group_count(df, ["k"]).collect()} == {"a": 2, "b": 1, None: 1}
    assert {r["k"]: r["min_v"] for r in group_min(df, ["k"], "v").collect()}["a"] == 1
    assert {r["k"]: r["max_v"] for r in group_max(df, ["k"], "v").collect()}["a"] == 5
    assert {r["k"]: r["avg_v"] for r in group_avg(df, ["k"], "v").collect()}["a"] == 3.0
    seg = segment_counts(df, (F.col("k") == "a") | (F.col("v") < 0), "k")
    assert {r["k"]: r["n"] for r in seg.collect()} == {"a": 2, "b": 1}


def test_record_id_operators(spark):
    # made-up student records: unknown and lower-case campus letters, a two-character roll
    rows = [("96P0001", "CS", "F"), ("96P0001", "CS", "F"), ("05l0002", "MA", "f"), ("1X", "CS", "F"),
            ("16K0010", "CS", "A"), ("96K9", "MA", "B")]
    df = spark.createDataFrame(rows, "roll string, subject string, grade string")
    counts = {r["campus"]: (r["n_records"], r["n_students"]) for r in count_by_id_code(df).collect()}
    assert counts == {"P": (2, 1), "l": (1, 1), None: (1, 1), "K": (2, 2)}
    fails = {(r["campus"], r["subject"]): r["n_failures"] for r in failure_counts(df).collect()}
    assert fails == {("P", "CS"): 2, (None, "CS"): 1}
    order = [r["roll"] for r in sort_by_id_parts(df).orderBy("pos").collect()]
    assert order == ["96K9", "96P0001", "96P0001", "05l0002", "16K0010"]


def test_format_report(spark):
    df = spark.createDataFrame([(47, 677)], "age int, balance int")
    assert df.select(format_report("Age = %d Balance = %d", "age", "balance")).first()[0] == \
        "Age = 47 Balance = 677"


def test_relation_file_round_trip(spark, scratch):
    # made-up rows with values that need quoting, and nulls
    rows = [(3, 30, "blue collar", "it's"), (1, None, "admin.", "a,b"), (2, 45, None, "x"), (0, 7, r"c:\d", r"\ 'q'\,")]
    df = spark.createDataFrame(rows, "id long, age int, job string, note string")
    lines = arff_lines(df, "made_up", "id", {"age"})
    out = os.path.join(scratch, "rel")
    write_arff(lines, out)
    text = []
    for part in sorted(p for p in os.listdir(out) if p.startswith("part-")):
        with open(os.path.join(out, part)) as fh:
            text += [x.rstrip("\n") for x in fh]
    assert text[0] == "@relation made_up" and text[2] == "@attribute age numeric"
    assert text[3] == r"@attribute job {c:\d,admin.,'blue collar'}"
    assert text[4] == r"@attribute note {'\\ \'q\'\\,','a,b',x,'it\'s'}"
    assert text[-3:] == ["?,admin.,'a,b'", "45,?,x", "30,'blue collar','it\\'s'"]
    as_lines = spark.createDataFrame([(7, i + 1, t) for i, t in enumerate(text)],
                                     "file_id long, line_no int, value string")
    schema = {r["attribute"]: r["domain"] for r in arff_schemas(as_lines).collect()}
    assert schema["note"] == [r"\ 'q'\,", "a,b", "x", "it's"]
    cells = {(r["line_no"], r["attribute"]): r["value"] for r in arff_cells(as_lines).collect()}
    for key, _, role, note in rows:
        assert (cells[(len(text) - 3 + key, "job")], cells[(len(text) - 3 + key, "note")]) == (role, note)
    assert cells[(len(text), "job")] == "blue collar" and cells[(len(text) - 2, "age")] is None


def test_read_line_table_and_arff_files(spark, scratch):
    from quarry.sources.arff import read_arff
    from quarry.sources.text_lines import read_line_table

    folder = os.path.join(scratch, "rel")
    os.makedirs(folder)
    # two made-up relation files
    texts = {
        "a.arff": ["% made up", "@relation a", "@attribute x numeric", "@attribute y {p,q}", "@data",
                   "1,p", "2,'q'", "?,p"],
        "b.arff": ["@RELATION b", "", "@ATTRIBUTE z numeric", "@DATA"] + [str(i) for i in range(500)],
    }
    for name, lines in texts.items():
        with open(os.path.join(folder, name), "w") as fh:
            fh.write("\n".join(lines) + "\n")
    # tiny splits, so the long file is read by many tasks
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256")
    try:
        table = read_line_table(spark, folder).collect()
        splits = spark.read.text(folder).rdd.getNumPartitions()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert splits > 4
    by_file = {}
    for r in table:
        by_file.setdefault(os.path.basename(r["file_name"]), {})[r["line_no"]] = r["value"]
    for name, lines in texts.items():
        assert by_file[name] == {i + 1: v for i, v in enumerate(lines)}
    cells = read_arff(spark, folder).collect()
    assert len(cells) == 3 * 2 + 500
    a_x = sorted((r["line_no"], r["num_value"]) for r in cells if r["attribute"] == "x")
    assert a_x == [(6, 1.0), (7, 2.0), (8, None)]


def test_delimited_text_gives_back_every_value(spark, scratch):
    from quarry.sources.text_lines import write_csv

    texts = ["", None, "a;b", 'say "hi"', '"', "two\nlines", "cr\r", "a\r\nb", " space ", "\\", "\\\"", "é", "null", "1"]
    rows = [(i, t, None if i % 2 else i) for i, t in enumerate(texts)]
    frame = spark.createDataFrame(rows, "n long, text string, some int").repartition(3)
    write_csv(frame, scratch + "/csv")
    back = read_csv_inferred(spark, scratch + "/csv", known=dict(frame.dtypes))
    assert back.dtypes == frame.dtypes and sorted(map(tuple, back.collect()), key=lambda r: r[0]) == rows
    assert dict(read_csv_inferred(spark, scratch + "/csv").dtypes) == {"n": "int", "text": "string", "some": "int"}

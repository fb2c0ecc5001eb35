"""Column functions and readers on small rows made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from quarry.functions import (
    drop_last, normalize_text, split_outside_quotes, strict_int, trimmed_decimal_text,
    whole_number_text, words,
)
from quarry.sources.bank import classify_call_lines, read_delimited, typed_calls
from quarry.sources.packed_records import explode_fields, read_packed_records
from quarry.sources.text_lines import split_document_lines
from quarry.sources.vectors import parse_vectors


def test_split_outside_quotes(spark):
    cases = {
        "a;b;c": ["a", "b", "c"],
        ";x": ["", "x"],
        "a;;b": ["a", "", "b"],
        "a;b;": ["a", "b", ""],
        '"abc;def': ['"abc;def'],
        'a"b;c"d;e': ['a"b;c"d', "e"],
        '1;"x; y";2': ["1", '"x; y"', "2"],
    }
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = {r["v"]: r["f"] for r in df.select("v", split_outside_quotes("v").alias("f")).collect()}
    assert got == cases


def test_strict_int(spark):
    df = spark.createDataFrame([(" 35",), ("-12",), ("4O",), ("99999999999",), ("+5",), ("007",), (None,)],
                               "v string")
    got = [r[0] for r in df.select(strict_int("v")).collect()]
    assert got == [None, -12, None, None, None, 7, None]


def test_trimmed_decimal_text(spark):
    df = spark.createDataFrame([(7142,), (1590,), (10000,), (50,), (0,), (-350,)], "u long")
    got = [r[0] for r in df.select(trimmed_decimal_text("u")).collect()]
    assert got == ["71.42", "15.9", "100", "0.5", "0", "-3.5"]


def test_whole_number_text(spark):
    df = spark.createDataFrame([(-35,), (0,), (1204,)], "x int")
    assert [r[0] for r in df.select(whole_number_text("x")).collect()] == ["-35.0", "0.0", "1204.0"]


def test_words_and_drop_last(spark):
    # made-up text lines: tabs, hyphens, digits, accents, runs of spaces
    lines = ["Héllo wörld-wide\tfoo  bar 42 baz qux", "", "one two three four five", None,
             "a b c d e f"]
    df = spark.createDataFrame([(x,) for x in lines], "v string")
    out = df.select(normalize_text("v").alias("n")).select(
        "n", words("n").alias("w")).select("n", "w", drop_last("w", 5).alias("k")).collect()
    assert out[0]["n"] == "hllo wrldwidefoo  bar  baz qux"
    assert out[0]["w"] == ["hllo", "wrldwidefoo", "bar", "baz", "qux"]
    assert out[0]["k"] == []
    assert out[1]["w"] == []
    assert out[2]["k"] == []
    assert out[3]["n"] is None
    assert out[4]["k"] == ["a"]


def test_classify_call_lines(spark):
    header = '"age";"job";"marital";"education";"default";"balance";"housing";"loan";"contact";' \
             '"day";"month";"duration";"campaign";"pdays";"previous";"poutcome";"y"'
    good = '30;"admin.";"married";"secondary; evening";"no";-5;"yes";"no";"cellular";3;"may";10;1;-1;0;"unknown";"no"'
    rows = [
        (1, header), (2, good + "\r"), (3, ""), (4, "   "), (5, good.replace("30;", "4O;", 1)),
        (6, good.replace("30;", " 35;", 1)), (7, good[:40]), (8, good.replace('"no";-5', '"no";"1,234"')),
        (9, good.replace("30;", ";", 1)), (10, None), (11, good),
    ]
    df = spark.createDataFrame([(i, "f.csv", v) for i, v in rows], "line_id long, file_name string, value string")
    cls = classify_call_lines(df)
    status = {r["line_id"]: r["status"] for r in cls.collect()}
    assert status == {1: "header", 2: "valid", 3: "blank", 4: "blank", 5: "rejected", 6: "valid",
                      7: "rejected", 8: "rejected", 9: "valid", 10: "blank", 11: "valid"}
    typed = {r["line_id"]: r for r in typed_calls(cls).collect()}
    assert typed[2]["education"] == "secondary; evening"
    assert typed[2]["balance"] == -5
    assert typed[6]["age"] == 35
    assert typed[9]["age"] is None


def test_read_delimited(spark):
    rows = [(1, '30;"a";"b"'), (2, '"age";"job"'), (3, ""), (4, '4O;" x ";;"1,2"')]
    df = spark.createDataFrame(rows, "line_id long, value string")
    names = [("age", "int"), ("job", "string"), ("marital", "string"), ("balance", "string")]
    got = {r["line_id"]: tuple(r)[1:] for r in read_delimited(df, names).collect()}
    assert got == {1: (30, "a", "b", None), 4: (None, "x", None, "1,2")}


def test_read_packed_records(spark):
    # made-up student record lines
    rows = [(1, "05L6429,MA,A; 96P1234 , CS ,f;;"), (2, None), (3, "bad;x,y;1,2,3,4"),
            (4, "17K0001,EN,B")]
    df = spark.createDataFrame(rows, "line_id long, value string")
    got = [tuple(r) for r in read_packed_records(df).orderBy("line_id", "rec_no").collect()]
    assert got == [(1, 1, "05L6429", "MA", "A"), (1, 2, "96P1234", "CS", "f"), (4, 1, "17K0001", "EN", "B")]
    toks = [tuple(r) for r in explode_fields(df).where("line_id = 1").orderBy("token_no").collect()]
    assert [t[2] for t in toks] == ["05L6429", "MA", "A", "96P1234", "CS", "f"]


def test_parse_vectors(spark):
    rows = [(1, "five", "(1.0,2.0,3.0,4.0,5.0)"), (2, "five", "1, 2, 3, 4, 5"),
            (3, "five", "(1.0,2.0,3.0,4.0"), (4, "five", "(NaN,2,3,4,5)"), (5, "seven", "[1,2,3,4,5,6,7]"),
            (6, "seven", "[1,2,3,4,5,6]"), (7, "five", ""), (8, "five", "(1,2,,4,5)"),
            (9, "five", "[1,2,3,4,5)"), (10, "five", "(1e999,2,3,4,5)")]
    df = spark.createDataFrame(rows, "line_id long, set_name string, value string")
    got = {r["line_id"]: r["features"] for r in parse_vectors(df).where("valid").collect()}
    assert got == {1: [1.0, 2.0, 3.0, 4.0, 5.0], 2: [1.0, 2.0, 3.0, 4.0, 5.0],
                   5: [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0]}


def test_split_document_lines(spark):
    rows = [(1, "a\nb\r\nc\rd\n"), (2, ""), (3, None), (4, "x\n\ny"), (5, "\n")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = [tuple(r) for r in split_document_lines(df).orderBy("doc_id", "line_no").collect()]
    assert got == [(1, 1, "a"), (1, 2, "b"), (1, 3, "c"), (1, 4, "d"),
                   (4, 1, "x"), (4, 2, ""), (4, 3, "y"), (5, 1, "")]


def test_no_python_udf_in_plans(spark):
    df = spark.createDataFrame([(1, "x;y")], "line_id long, value string")
    plan = classify_call_lines(df.withColumn("file_name", F.lit("f")))._jdf.queryExecution() \
        .executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_utc_date_ignores_session_zone(spark):
    from quarry.functions.formatting import utc_date

    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    try:
        df = spark.createDataFrame([(1,)], "x int").select(
            F.to_timestamp(F.lit("2026-01-01 23:30:00+00:00")).alias("t"))
        assert str(df.select(utc_date("t")).first()[0]) == "2026-01-01"
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_packed_records_lose_all_white_space_around_fields(spark):
    lines = spark.createDataFrame([(1, "05L1\t,MATH ,\tA;06K2,ART,B\r")], "line_id long, value string")  # made up for the test
    got = [tuple(r)[2:] for r in read_packed_records(lines).orderBy("rec_no").collect()]
    assert got == [("05L1", "MATH", "A"), ("06K2", "ART", "B")]


def test_vector_numbers_start_with_a_digit(spark):
    lines = spark.createDataFrame([(1, "s", "(.5,1.0)"), (2, "s", "(0.5,-1e2)")], "line_id long, set_name string, value string")
    got = {r["line_id"]: r["features"] for r in parse_vectors(lines, {"s": 2}).collect()}
    assert got == {1: None, 2: [0.5, -100.0]}

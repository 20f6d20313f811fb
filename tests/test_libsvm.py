"""LibSVM line parsing against a plain Python parser, on lines built here (including bad ones)."""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import functions as F

from tixforest.operators.examples import with_array
from tixforest.sources.libsvm import parse_lines, read_libsvm, write_libsvm, write_libsvm_partitioned

NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")

# Lines made up for the test, good and bad.
LINES = [
    "1 1:0.5 3:2",
    "2.0 2:1 40:-3.25",
    "  0\t5:1.5   7:2  ",
    "3",
    "",
    "   ",
    "# a comment",
    "? 1:1",
    "1 0:1",
    "1 41:1",
    "1 3:1 2:1",
    "1 2:1 2:3",
    "1 2:x",
    "1 2:1:3",
    "x 1:1",
    "1 1:NaN",
    "4 10:1e-3",
    "1 a:1",
]


def brute_force(line: str, width: int = 40):
    text = line.strip()
    if text == "" or text.startswith("#"):
        return "skipped", None, None
    tokens = re.split(r"[ \t]+", text)
    if not NUMBER.fullmatch(tokens[0]):
        return "quarantined", None, None
    slots = [0.0] * width
    last = 0
    for pair in tokens[1:]:
        parts = pair.split(":")
        if len(parts) != 2 or not parts[0].isdigit() or not NUMBER.fullmatch(parts[1]):
            return "quarantined", None, None
        i = int(parts[0])
        if i < 1 or i > width or i <= last:
            return "quarantined", None, None
        last = i
        slots[i - 1] = float(parts[1])
    return "valid", float(tokens[0]), slots


def test_parse_matches_brute_force(spark):
    df = spark.createDataFrame(list(enumerate(LINES)), "line_no long, line string")
    got = {r["line_no"]: (r["status"], r["label"], None if r["features"] is None else list(r["features"]))
           for r in parse_lines(df).collect()}
    for i, line in enumerate(LINES):
        assert got[i] == brute_force(line), line


def test_every_quarantined_line_has_a_reason(spark):
    df = spark.createDataFrame(list(enumerate(LINES)), "line_no long, line string")
    parsed = parse_lines(df)
    assert parsed.where((F.col("status") == "quarantined") & F.col("reason").isNull()).count() == 0
    assert parsed.where((F.col("status") != "quarantined") & F.col("reason").isNotNull()).count() == 0
    assert parsed.count() == len(LINES)


def test_trailing_zero_slot_survives_round_trip(spark, scratch_dir):
    df = spark.createDataFrame([(1.0, [1.0, 0.0, 0.0]), (0.0, [0.0, 2.0, 0.0])], "label double, features array<double>")
    write_libsvm(df, f"{scratch_dir}/a")
    back = read_libsvm(spark, f"{scratch_dir}/a", 3)
    assert sorted((r["label"], list(r["features"])) for r in back.collect()) == sorted(
        (r["label"], list(r["features"])) for r in df.collect())


def test_partitioned_text_is_readable_libsvm(spark, scratch_dir):
    df = spark.createDataFrame([("t1", 1.0, [1.0, 0.0]), ("t2", 3.0, [0.5, 0.0])],
                               "target string, label double, features array<double>")
    write_libsvm_partitioned(df, f"{scratch_dir}/p", ["target"])
    back = with_array(spark.read.format("libsvm").option("numFeatures", "2").load(f"{scratch_dir}/p/target=t2"),
                      "features", "arr")
    assert [(r["label"], list(r["arr"])) for r in back.collect()] == [(3.0, [0.5, 0.0])]


def test_partitioned_text_is_compressed_and_leaves_the_session_as_it_was(spark, scratch_dir):
    before = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    df = spark.createDataFrame([(t, float(i), [float(i), 0.0]) for i in range(500) for t in "ab"],
                               "target string, label double, features array<double>").coalesce(1)
    write_libsvm_partitioned(df, f"{scratch_dir}/p", ["target"])
    files = list(Path(f"{scratch_dir}/p").rglob("part-*"))
    assert len(files) == 2 and all(f.name.endswith(".txt.gz") for f in files)
    assert read_libsvm(spark, f"{scratch_dir}/p/target=a", 2).count() == 500
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == before

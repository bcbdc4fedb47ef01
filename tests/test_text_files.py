"""Folders of text files: exact line numbers (also when a file is read as many splits),
carriage returns, empty lines, streaming ingest with restart, and the labelled sink."""

import os

import pytest

from rivulet.plans.files import ingest_lines
from rivulet.sinks.text import read_labelled_text, write_labelled_text
from rivulet.sources.text_files import read_lines


def write(folder, name, lines):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as handle:
        for line in lines:
            handle.write(line + "\n")


@pytest.mark.parametrize("broadcast_rows", [200_000, 0])
def test_line_numbers_across_splits(spark, scratch, broadcast_rows):
    big = [f"line {i} {'x' * (i % 50)}" for i in range(3000)]
    big[5] = ""
    big[6] = "ends with cr\r"
    big[7] = "inner\rcr"
    big[8] = "two crs\r\r"
    write(scratch, "g1/big.txt", big)
    write(scratch, "g2/small.txt", ["a", "", " b 😀"])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows = read_lines(spark, scratch, broadcast_rows).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    got = {(r.file_name, r.line_no): r.value for r in rows}
    want = {("g1/big.txt", i + 1): v.removesuffix("\r") for i, v in enumerate(big)}
    want.update({("g2/small.txt", i + 1): v for i, v in enumerate(["a", "", " b 😀"])})
    assert got == want


def test_ingest_reads_each_file_once_across_restarts(spark, scratch):
    source, job = os.path.join(scratch, "in"), os.path.join(scratch, "job")
    write(source, "a/1.txt", ["x", "y"])
    write(source, "a/2.txt", ["z\r"])
    ingest_lines(spark, source, job, files_per_trigger=1)
    write(source, "b/3.txt", ["", "w"])
    table = ingest_lines(spark, source, job, files_per_trigger=1)
    assert sorted(tuple(r) for r in table.collect()) == [
        ("a/1.txt", 1, "x"), ("a/1.txt", 2, "y"), ("a/2.txt", 1, "z"), ("b/3.txt", 1, ""), ("b/3.txt", 2, "w")]


def test_labelled_text_round_trip(spark, scratch):
    rows = [(i * 5, f"v{i}" if i % 4 else "") for i in range(200)]
    rows[3] = (15, "cr\r")
    df = spark.createDataFrame(rows, "seq bigint, value string")
    written = write_labelled_text(df, os.path.join(scratch, "out"), "sensor", rows_per_file=30)
    got = {r.seq: r.line for r in read_labelled_text(spark, os.path.join(scratch, "out"), written).collect()}
    assert got == {s: "sensor> " + v.removesuffix("\r") for s, v in rows}

"""Line numbers of text files read in many splits equal the numbers of a plain line count."""

from __future__ import annotations

import os

from hitflow.sources.text_lines import read_text_lines


def write_file(path: str, lines: list[str], ending: str = "\n") -> None:
    with open(path, "w", encoding="utf-8", newline="") as handle:
        handle.write("".join(line + ending for line in lines))


def test_numbers_lines_across_splits(spark, workdir):
    # Invented lines of uneven length, long enough for each file to span several splits.
    big = [f"line {i} " + "x" * (i % 97) for i in range(20000)]
    small = ["header", "only one data line"]
    crlf = ["first", "second", "third"]
    write_file(os.path.join(workdir, "big.tsv"), big)
    write_file(os.path.join(workdir, "small.tsv"), small)
    write_file(os.path.join(workdir, "crlf.tsv"), crlf, ending="\r\n")
    write_file(os.path.join(workdir, "empty.tsv"), [])
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(64 * 1024))
    try:
        rows = read_text_lines(spark, workdir).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    got = {}
    for row in rows:
        got.setdefault(os.path.basename(row["file_path"]), {})[row["line_no"]] = row["line"]
    assert got["big.tsv"] == {i + 1: line for i, line in enumerate(big)}
    assert got["small.tsv"] == {1: "header", 2: "only one data line"}
    assert got["crlf.tsv"] == {i + 1: line + "\r" for i, line in enumerate(crlf)}
    assert "empty.tsv" not in got


def test_numbers_hold_when_the_splits_change(spark, workdir):
    # Invented lines, read as if executors had come between planning and reading.
    lines = [f"line {i}" for i in range(50000)]
    write_file(os.path.join(workdir, "hits.tsv"), lines)
    setting = "spark.sql.files.minPartitionNum"
    spark.conf.set(setting, "4")
    try:
        numbered = read_text_lines(spark, workdir)
        spark.conf.set(setting, "3")
        got = {row.line_no: row.line for row in numbered.collect()}
    finally:
        spark.conf.unset(setting)
    assert got == {i + 1: line for i, line in enumerate(lines)}

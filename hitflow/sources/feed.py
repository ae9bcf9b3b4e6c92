"""Delivered hit files: choosing the inputs, binding columns by header, and typed ingest.

The job's unit of input is a *lines* table with ``feed_file``, ``line_no`` and ``line``: the
raw lines of each delivered file. It comes either from a landed lines table or from the files
themselves (:func:`read_feed_location`). Line 1 of each file is its header and names the
columns, so files with reordered or missing columns bind correctly. Each data line is joined
to its file's header, one header row per file. The header rows are measured first (one small
job over the lines numbered 1) and broadcast when they fit the bound; otherwise the join is a
shuffle join whose skewed partitions, such as one file holding a third of all lines, adaptive
execution splits.

Field rules: split on TAB after dropping one CR that ends the line; a field starting with a
double quote is quoted and its inner ``""`` reads ``"``; other fields are literal; an empty
field is NULL; a column the header lacks is NULL; a short line leaves its last columns NULL;
extra fields are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hitflow.functions.dates import parse_date_time_col, utc_day_col
from hitflow.schema import HIT_COLUMNS
from hitflow.sources.text_lines import read_text_lines

INPUT_SUFFIX = ".tsv"
INPUT_GLOB = "*.tsv"

# Reasons a data line cannot become a typed hit, in the order the rules are tried.
FIELD_COUNT = "field_count"
BAD_HIT_TIME = "bad_hit_time"

HIT_TIME_PATTERN = r"^[+-]?[0-9]+\z"

# Header rows (one per file) are broadcast to the data lines when they measure at most this.
HEADER_BROADCAST_BYTES = 64 * 1024 * 1024


class NoInputError(RuntimeError):
    """No object at the feed location qualifies as hit input."""


class HiddenInputError(RuntimeError):
    """Files at the feed location are input by their suffix, but have names that readers skip."""


def is_input_key(key: str | Column) -> Column:
    """Whether an object key names hit input: it ends in '.tsv', case-sensitive."""
    return (F.col(key) if isinstance(key, str) else key).endswith(INPUT_SUFFIX)


def select_input_objects(objects: DataFrame) -> DataFrame:
    """Objects whose key ends in '.tsv': object_key and size_bytes.

    Checksums, markers, partial uploads, folder markers and other suffixes are not taken; a
    zero-byte '.tsv' is taken and yields no hits.
    """
    return objects.where(is_input_key("object_key")).select("object_key", "size_bytes")


def require_inputs(selected: DataFrame) -> DataFrame:
    """Raise :class:`NoInputError` when no object qualifies; return ``selected`` otherwise."""
    if selected.isEmpty():
        raise NoInputError("no object at the feed location ends in '.tsv'")
    return selected


def list_feed_objects(spark: SparkSession, location: str) -> DataFrame:
    """The objects under a feed location as object_key, size_bytes and last_modified.

    The binary-file source lists in parallel; selecting only its metadata columns means no
    file content is read.
    """
    listed = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(location)
        .select("path", "length", "modificationTime")
    )
    return listed.select(
        key_under(location, F.col("path")).alias("object_key"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("last_modified"),
    )


def key_under(location: str, path: Column) -> Column:
    """Object key of a file path relative to ``location`` (scheme and prefix removed)."""
    root = location.rstrip("/").split("://")[-1] + "/"
    at = F.locate(root, path)  # the first one: a key may hold the location's path again
    return F.when(at > 0, F.substr(path, at + len(root))).otherwise(path)


def require_visible(spark: SparkSession, location: str, suffix: str = INPUT_SUFFIX) -> None:
    """Raise :class:`HiddenInputError` if Spark's readers would pass over an input file.

    They skip files and folders whose names start with ``_`` or ``.``, without a word.
    """
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    above = len(fs.makeQualified(root).toUri().getPath().rstrip("/"))
    files, hidden = fs.listFiles(root, True), []
    while files.hasNext():
        key = files.next().getPath().toUri().getPath()[above:].lstrip("/")
        if key.endswith(suffix) and any(name[:1] in ("_", ".") for name in key.split("/")):
            hidden.append(key)
    if hidden:
        raise HiddenInputError(f"{len(hidden)} input files have hidden names: {sorted(hidden)[:10]}")


def read_feed_location(spark: SparkSession, location: str) -> DataFrame:
    """Lines of every '.tsv' file under a feed location: feed_file (key under it), line_no, line."""
    require_visible(spark, location)
    lines = read_text_lines(spark, location, glob=INPUT_GLOB)
    return lines.select(
        key_under(location, F.col("file_path")).alias("feed_file"), "line_no", "line"
    )


def _fields(line: Column) -> Column:
    return F.split(F.regexp_replace(line, r"\r\z", ""), "\t", -1)


def _unquote(field: Column) -> Column:
    quoted = F.replace(F.regexp_extract(field, r'(?s)^"(.*?)"?\z', 1), F.lit('""'), F.lit('"'))
    return F.when(field == "", F.lit(None).cast("string")).when(
        field.startswith('"'), quoted
    ).otherwise(field)


def _header_names(line: Column) -> Column:
    """The column names of a header line, which may be quoted like any other field."""
    return F.transform(_fields(line), lambda name: F.coalesce(_unquote(name), F.lit("")))


def header_bytes(lines: DataFrame) -> int:
    """Bytes of text in the header rows (file name plus header line) of ``lines``."""
    size = F.sum(F.octet_length("feed_file") + F.octet_length("line"))
    return lines.where(F.col("line_no") == 1).select(F.coalesce(size, F.lit(0))).first()[0]


def bind_lines(lines: DataFrame, broadcast_bytes: int = HEADER_BROADCAST_BYTES) -> DataFrame:
    """Data lines joined to their file's header: feed_file, line_no, line, _fields, _header."""
    headers = lines.where(F.col("line_no") == 1).select(
        "feed_file", _header_names(F.col("line")).alias("_header")
    )
    if header_bytes(lines) <= broadcast_bytes:
        headers = F.broadcast(headers)
    data = lines.where(F.col("line_no") > 1).withColumn("_fields", _fields(F.col("line")))
    return data.join(headers, "feed_file")


def _by_name(name: str) -> Column:
    index = F.array_position(F.col("_header"), name).cast("int") - 1
    return _unquote(F.get(F.col("_fields"), index))


def scan_hits_tsv(lines: DataFrame) -> DataFrame:
    """Every data line: feed_file, line_no and the twelve hit columns (text)."""
    bound = bind_lines(lines)
    return bound.select("feed_file", "line_no", *[_by_name(c).alias(c) for c in HIT_COLUMNS])


def _text(name: str) -> Column:
    """A hit column's text, as taken once per line by :func:`classify_lines`."""
    return F.col(f"_text_{name}")


def _line_reason() -> Column:
    hit_time = _text("hit_time_gmt")
    return F.when(F.size("_fields") != F.size("_header"), F.lit(FIELD_COUNT)).when(
        hit_time.isNull()
        | ~hit_time.rlike(HIT_TIME_PATTERN)
        | hit_time.try_cast("bigint").isNull(),
        F.lit(BAD_HIT_TIME),
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Bound data lines with each hit column's text and ``reason`` (NULL for a good line).

    The texts are taken in their own projection, before any rule or type looks at them:
    expressions inside conditional branches are not shared by Spark's subexpression
    elimination, so taking a field inside each rule would repeat the header lookup.
    """
    texts = bind_lines(lines).withColumns({f"_text_{c}": _by_name(c) for c in HIT_COLUMNS})
    return texts.withColumn("reason", _line_reason())


def feed_bad_lines(lines: DataFrame) -> DataFrame:
    """Quarantine: data lines of '.tsv' files that cannot become hits, with the reason."""
    return (
        classify_lines(lines.where(is_input_key("feed_file")))
        .where(F.col("reason").isNotNull())
        .select("feed_file", "line_no", "line", "reason")
    )


def _typed_values() -> list[tuple[str, Column]]:
    """The twelve hit columns of a classified line: hit_time_gmt bigint, date_time timestamp_ntz."""
    values = []
    for c in HIT_COLUMNS:
        value = _text(c)
        if c == "hit_time_gmt":
            value = value.try_cast("bigint")
        elif c == "date_time":
            value = parse_date_time_col(value)
        values.append((c, value))
    return values


def typed_hits(classified: DataFrame) -> DataFrame:
    """Good lines as typed hits: hit_time_gmt bigint, date_time timestamp_ntz, others text."""
    good = classified.where(F.col("reason").isNull())
    return good.select("feed_file", "line_no", *[v.alias(c) for c, v in _typed_values()])


def hits_ingest(lines: DataFrame) -> DataFrame:
    """Typed hits from the good data lines of every '.tsv' file; bad lines are left out."""
    return typed_hits(classify_lines(lines.where(is_input_key("feed_file"))))


# Values of the ``kind`` partition of an ingest table.
HIT_KIND = "hit"
QUARANTINE_KIND = "quarantine"


def write_ingest(lines: DataFrame, table_dir: str, mode: str = "overwrite") -> None:
    """Write typed hits and quarantined lines in one pass, as one table under ``table_dir``.

    The table is partitioned by ``kind`` (``hit`` or ``quarantine``) and UTC ``hit_date``,
    so one scan of the lines and one header join feed both sides; :func:`ingested_hits` and
    :func:`quarantined_lines` read one side each by partition pruning. A hit row keeps its
    typed columns, a quarantined row its raw line and reason. The rows are rebalanced by day
    before the write: small days get one file each, and adaptive execution splits a large one.
    """
    classified = classify_lines(lines.where(is_input_key("feed_file")))
    good = F.col("reason").isNull()
    rows = classified.select(
        "feed_file",
        "line_no",
        *[F.when(good, value).alias(c) for c, value in _typed_values()],
        F.when(~good, F.col("line")).alias("line"),
        "reason",
        F.when(good, F.lit(HIT_KIND)).otherwise(F.lit(QUARANTINE_KIND)).alias("kind"),
    ).withColumn("hit_date", hit_date_col())
    rows = rows.hint("rebalance", F.col("kind"), F.col("hit_date"))
    rows.write.mode(mode).partitionBy("kind", "hit_date").parquet(table_dir)


def ingested_hits(spark: SparkSession, table_dir: str) -> DataFrame:
    """The typed hits of an ingest table: feed_file, line_no and the twelve hit columns."""
    table = spark.read.parquet(table_dir)
    return table.where(F.col("kind") == HIT_KIND).select("feed_file", "line_no", *HIT_COLUMNS)


def quarantined_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """The quarantined lines of an ingest table: feed_file, line_no, line and reason."""
    table = spark.read.parquet(table_dir)
    return table.where(F.col("kind") == QUARANTINE_KIND).select(
        "feed_file", "line_no", "line", "reason"
    )


def hit_date_col() -> Column:
    """UTC calendar date of ``hit_time_gmt`` (epoch seconds); NULL beyond the calendar."""
    return utc_day_col("hit_time_gmt")


def feed_file_summary(lines: DataFrame) -> DataFrame:
    """One row per delivered file: selection, header checks, line endings and line counts.

    Lines are first counted per (file, field count) inside each task, so only a handful of
    rows per file reach the join with the headers; no data line is shuffled.
    """
    standard = F.array(*[F.lit(c) for c in HIT_COLUMNS])
    headers = lines.where(F.col("line_no") == 1).select(
        "feed_file", _header_names(F.col("line")).alias("_header")
    )
    by_width = lines.groupBy("feed_file", F.size(_fields(F.col("line"))).alias("_width")).agg(
        F.count_if(F.col("line_no") > 1).alias("_data"),
        F.bool_and(F.col("line").endswith("\r")).alias("_cr"),
    )
    summary = (
        by_width.join(headers, "feed_file", "left")
        .groupBy("feed_file")
        .agg(
            F.first("_header", ignorenulls=True).alias("_header"),
            F.bool_and("_cr").alias("crlf"),
            F.sum("_data").cast("bigint").alias("data_lines"),
            F.coalesce(
                F.sum(F.when(F.col("_width") != F.size("_header"), F.col("_data"))), F.lit(0)
            )
            .cast("bigint")
            .alias("bad_lines"),
        )
    )
    return summary.select(
        "feed_file",
        is_input_key("feed_file").alias("selected"),
        F.size("_header").alias("header_columns"),
        F.filter(standard, lambda c: ~F.array_contains(F.col("_header"), c)).alias(
            "missing_columns"
        ),
        (F.col("_header") == standard).alias("standard_order"),
        "crlf",
        "data_lines",
        "bad_lines",
    )


def lost_lines(lines: DataFrame, landed: DataFrame) -> DataFrame:
    """Good data lines of the delivered files that no landed row came from: feed_file, line_no, line."""
    good = classify_lines(lines).where(F.col("reason").isNull())
    return good.select("feed_file", "line_no", "line").join(
        landed.select("feed_file", "line_no"), ["feed_file", "line_no"], "left_anti"
    )


def reconcile_files(lines: DataFrame, landed: DataFrame) -> DataFrame:
    """Per feed_file of either table: its data lines against the rows that landed from them.

    Both sides are counted by file and line number in one aggregation, so no file is one group.
    ``stray_rows`` landed from no good data line: from a header, a bad line or an unknown one.
    """
    judged = classify_lines(lines).select(
        "feed_file",
        "line_no",
        F.lit(1).alias("data"),
        F.col("reason").isNotNull().cast("int").alias("bad"),
        F.lit(0).alias("landed"),
    )
    none = [F.lit(0).alias("data"), F.lit(0).alias("bad")]
    headers = lines.where(F.col("line_no") == 1).select("feed_file", "line_no", *none, F.lit(0).alias("landed"))
    rows = landed.select("feed_file", "line_no", *none, F.lit(1).alias("landed"))
    counted = judged.unionByName(headers).unionByName(rows).groupBy("feed_file", "line_no").agg(
        F.max("data").alias("data"), F.max("bad").alias("bad"), F.sum("landed").alias("landed")
    )
    good = (F.col("data") == 1) & (F.col("bad") == 0)

    def total(value: Column, name: str) -> Column:
        return F.sum(value).cast("bigint").alias(name)

    return counted.groupBy("feed_file").agg(
        total(F.col("data"), "data_lines"),
        total(F.col("bad"), "bad_lines"),
        total(F.col("landed"), "landed_rows"),
        F.count_if(good & (F.col("landed") == 0)).alias("lost_lines"),
        total(F.when(good & (F.col("landed") > 1), F.col("landed") - 1).otherwise(0), "repeated_rows"),
        total(F.when(good, 0).otherwise(F.col("landed")), "stray_rows"),
    )

"""Loading the CSV reading-log folders, whatever each file's layout.

The folders are given as two relations: ``log_files`` (path, size,
modification time, sink batch and commit state) and ``log_lines`` (the
text, one row per line). :func:`scan_log_folder` builds both from a real
folder. Loading then takes four steps, all distributed:

1. keep files that end in ``.csv``, are not empty, and are committed (sink
   output) or legacy;
2. split each line as CSV (double quotes, backslash escapes);
3. find each file's header (a first line with a cell exactly ``location``)
   and join it back by path: the header relation has one row per file;
4. select cells by header name, or by position for headerless files, and
   coerce the numeric columns leniently.

A headerless file with a line of more than 8 cells cannot be named and is
skipped whole; it is reported by :func:`bad_log_files`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.config import READING_FIELDS
from roadpulse.functions.materialize import with_computed_once

NUMERIC_FIELDS = ("vehicles", "current_speed", "freeflow_speed", "ratio", "confidence")
TEXT_FIELDS = ("location", "congestion_level", "timestamp")
MAX_CELLS = len(READING_FIELDS)

NOT_CSV, EMPTY, UNCOMMITTED, TOO_MANY_COLUMNS, LOADED = (
    "not_csv",
    "empty",
    "uncommitted",
    "too_many_columns",
    "loaded",
)

# A cell after its comma: quoted, with backslash escapes, or plain. Possessive
# repeats keep very long cells off the stack.
_CELL = r'(?s),("[^"\\]*+(?:\\.[^"\\]*+)*+"|[^,]*+)'
# A CSV record with its line end; quoted cells may hold line breaks.
_RECORD = r'(?s)((?:(?:"[^"\\]*+(?:\\.[^"\\]*+)*+")?+[^,\n]*+,)*+(?:"[^"\\]*+(?:\\.[^"\\]*+)*+")?+[^,\n]*+)\n'
# Plain decimal numbers only: no NaN, infinities or hex.
_DECIMAL = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def lenient_number(text: Column) -> Column:
    """Decimal text to double; anything else (``abc``, empty, NaN) gives
    null. ``12.7`` stays 12.7."""
    return F.when(text.rlike(_DECIMAL), text.try_cast("double"))


def split_cells(line: Column) -> Column:
    """The cells of a CSV line, however many, without quotes and escapes."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CELL), 1)
    plain = lambda c: F.regexp_replace(F.substring(c, F.lit(2), F.length(c) - 2), r'\\(["\\])', "$1")
    return F.transform(raw, lambda c: F.when(c.startswith('"') & (F.length(c) > 1), plain(c)).otherwise(c))


def split_records(text: Column) -> Column:
    """The CSV records of a file's text, without their line ends."""
    closed = F.concat(F.regexp_replace(text, r"\r?\n\z", ""), F.lit("\n"))
    return F.transform(F.regexp_extract_all(closed, F.lit(_RECORD), 1), lambda line: F.regexp_replace(line, r"\r\z", ""))


def file_outcome_before_content(files: DataFrame) -> Column:
    """Why a file is not read, judged by name, size and commit state only;
    null for a file whose content is read."""
    path = F.col("file_path")
    return (
        F.when(~path.endswith(".csv"), F.lit(NOT_CSV))
        .when(F.col("size_bytes") == 0, F.lit(EMPTY))
        .when(
            path.startswith("output/") & ~F.coalesce(F.col("committed"), F.lit(False)),
            F.lit(UNCOMMITTED),
        )
    )


def _parsed_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines of readable files, split into cells. ``files`` has one row per
    path, so the join neither drops nor multiplies lines; AQE turns it into
    a broadcast join when the file list is small."""
    readable = files.filter(file_outcome_before_content(files).isNull()).select("file_path", "modified_ts")
    joined = lines.join(readable, "file_path", "inner")
    return with_computed_once(joined, ["file_path", "line_no", "modified_ts"], cells=split_cells(F.col("line")))


def _layouts(parsed: DataFrame) -> DataFrame:
    """Per file: its header (null if the first line names no ``location``
    column), its number of lines, and whether it can't be read because it
    has no header and more cells than there are reading fields."""
    header = F.when((F.col("line_no") == 1) & F.array_contains("cells", F.lit("location")), F.col("cells"))
    found = parsed.groupBy("file_path").agg(F.max(header).alias("header"), F.max(F.size("cells")).alias("_width"), F.count(F.lit(1)).alias("lines"))
    return found.select("file_path", "header", "lines", (F.col("header").isNull() & (F.col("_width") > MAX_CELLS)).alias("bad"))


def load_log_readings(files: DataFrame, lines: DataFrame, keep_file_time: bool = False) -> DataFrame:
    """Typed readings from the log folders, one row per data line.

    Header cells name columns (unknown names ignored, absent columns null);
    headerless files take the first n reading fields by position. Missing
    trailing cells and empty cells are null; text is kept exactly. Rows
    whose vehicles is not a number are dropped.
    """
    parsed = _parsed_lines(files, lines)
    data = parsed.join(_layouts(parsed).filter(~F.col("bad")), "file_path")
    data = data.filter(~(F.col("header").isNotNull() & (F.col("line_no") == 1)))

    def cell(name: str, pos: int) -> Column:
        idx = F.when(F.col("header").isNotNull(), F.array_position(F.col("header"), F.lit(name))).otherwise(
            F.lit(pos + 1)
        )
        raw = F.when(idx > 0, F.try_element_at(F.col("cells"), idx.cast("int")))
        return F.when(raw != F.lit(""), raw)

    out = []
    for pos, name in enumerate(READING_FIELDS):
        c = cell(name, pos)
        out.append((lenient_number(c) if name in NUMERIC_FIELDS else c).alias(name))
    extra = ["modified_ts"] if keep_file_time else []
    typed = data.select("file_path", "line_no", *extra, *out)
    return typed.filter(F.col("vehicles").isNotNull())


def bad_log_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Files that would be read but are skipped for their content: a
    headerless file with a line of more than 8 cells."""
    bad = _layouts(_parsed_lines(files, lines)).filter("bad")
    return bad.select("file_path", F.lit(TOO_MANY_COLUMNS).alias("reason"), "lines")


def log_file_manifest(files: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per file: whether the load uses it and why not, its row
    count and whether it has a header."""
    found = _layouts(_parsed_lines(files, lines)).select("file_path", F.col("header").isNotNull().alias("_hdr"), F.col("bad").alias("_bad"))
    rows = (
        load_log_readings(files, lines)
        .groupBy("file_path")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    f = files.select("file_path", "size_bytes", "committed").withColumn(
        "_pre", file_outcome_before_content(files)
    )
    j = f.join(found, "file_path", "left").join(rows, "file_path", "left")
    outcome = F.coalesce(
        F.col("_pre"), F.when(F.col("_bad"), F.lit(TOO_MANY_COLUMNS)), F.lit(LOADED)
    )
    return j.select(
        "file_path",
        outcome.alias("outcome"),
        F.when(outcome == F.lit(LOADED), F.coalesce(F.col("_rows"), F.lit(0))).otherwise(F.lit(0)).cast("long").alias("rows"),
        F.when(outcome.isin(LOADED, TOO_MANY_COLUMNS), F.coalesce(F.col("_hdr"), F.lit(False))).alias("has_header"),
    )


def log_order_key(event_time: str = "event_time") -> Column:
    """Total order of log rows: parsed reading time (unparseable first),
    then the file's modification time, its path and the line number."""
    return F.struct(
        F.col(event_time).alias("t"),
        F.col("modified_ts").alias("m"),
        F.col("file_path").alias("f"),
        F.col("line_no").alias("l"),
    )


def _local_form(uri: str) -> str:
    """``file:///x`` and ``file:/x`` both name ``/x``; other schemes stay."""
    import re

    return re.sub(r"^file:/+", "/", uri)


def _same_path(c: Column) -> Column:
    return F.regexp_replace(c, r"^file:/+", "/")


def _list_files(spark: SparkSession, fs, path, root: str) -> DataFrame:
    """File metadata under ``path`` (recursive), empty files included.
    Spark's file sources skip zero-length files, so the listing comes from
    the file system, as the planner's own file index does; only paths,
    sizes and times pass through the driver, never content."""
    rows = []
    it = fs.listFiles(path, True)
    while it.hasNext():
        st = it.next()
        name = st.getPath().getName()
        if name.startswith("_") or name.startswith("."):
            continue
        full = _local_form(st.getPath().toString())
        rows.append((full, full.replace(root, "", 1), int(st.getLen()), int(st.getModificationTime())))
    df = spark.createDataFrame(rows, "abs_path string, file_path string, size_bytes long, mtime_ms long")
    return df.select(
        "abs_path",
        "file_path",
        "size_bytes",
        F.timestamp_millis(F.col("mtime_ms")).cast("timestamp_ntz").alias("modified_ts"),
    )


def scan_log_folder(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Build ``(log_files, log_lines)`` from real log folders.

    ``folder`` holds ``output/`` (a streaming CSV sink with its
    ``_spark_metadata`` commit log) and optionally ``legacy/``. Each file is
    read as whole text and split into numbered lines inside its task; a
    missing folder yields two empty relations.
    """
    from roadpulse.schemas import LOG_FILE_SCHEMA, LOG_LINE_SCHEMA
    from roadpulse.streaming.sinks import committed_files

    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return (
            spark.createDataFrame([], LOG_FILE_SCHEMA),
            spark.createDataFrame([], LOG_LINE_SCHEMA),
        )
    root = _local_form(fs.makeQualified(jvm_path).toString()).rstrip("/") + "/"
    rel = F.replace(_same_path(F.col("abs_path")), F.lit(root), F.lit(""))
    listing = _list_files(spark, fs, jvm_path, root).filter(~F.col("file_path").contains("_spark_metadata"))
    commits = committed_files(spark, folder.rstrip("/") + "/output")
    commits = commits.select(_same_path(F.col("abs_path")).alias("abs_path"), F.lit(True).alias("committed"))
    files = listing.join(commits, "abs_path", "left").select(
        "file_path",
        "size_bytes",
        "modified_ts",
        F.lit(None).cast("long").alias("batch_id"),
        F.when(F.col("file_path").startswith("output/"), F.coalesce(F.col("committed"), F.lit(False))).alias(
            "committed"
        ),
    )
    raw = (
        spark.read.text(folder, wholetext=True, recursiveFileLookup=True, pathGlobFilter="[!_.]*")
        .select("value", F.col("_metadata.file_path").alias("abs_path"))
        .withColumn("file_path", rel)
        .filter(~F.col("file_path").contains("_spark_metadata"))
    )
    lines = raw.filter(F.col("value") != F.lit("")).select(
        "file_path", F.posexplode(split_records(F.col("value"))).alias("pos", "line")
    ).select("file_path", (F.col("pos") + 1).cast("int").alias("line_no"), "line")
    return files, lines


def union_log_sources(*sources: DataFrame) -> DataFrame:
    """Concatenate reading relations from separate sources by column name,
    filling columns a source lacks with nulls and keeping duplicates."""
    out = sources[0]
    for s in sources[1:]:
        out = out.unionByName(s, allowMissingColumns=True)
    return out

"""Quality rules from word repeats and from lines that many documents of a host share.

Everything is a DataFrame expression. Words are runs of characters other than
blank and the controls 9 to 13; a null text has none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.tables import read_corpus
from roadpulse.session import reuse

SEPARATORS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"


def removed_length(text: Column, characters: str) -> Column:
    """How many of these characters the text has."""
    return F.length(text) - F.length(F.translate(text, characters, ""))


def words(text: Column) -> Column:
    return F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")


#: Words of a run whose return counts as a repeat.
RUN = 8


def with_runs(docs: DataFrame) -> DataFrame:
    """Add `_runs`: a hash of each RUN words in a row of the array column `_words`.

    Hashes of one word give those of two, those of two give those of four, and so on.
    """
    docs, size = docs.withColumn("_runs", F.transform("_words", lambda word: F.xxhash64(word))), 1
    while size < RUN:
        later = F.slice("_runs", size + 1, F.size("_runs"))
        docs, size = docs.withColumn("_runs", F.zip_with("_runs", later, lambda a, b: F.xxhash64(a, b))), 2 * size
    return docs.withColumn("_runs", F.slice("_runs", 1, F.greatest(F.size("_words") - RUN + 1, F.lit(0))))


def words_in_repeats(runs: Column) -> Column:
    """Number of words inside runs that come twice or more, from a column of with_runs."""
    by_hash = F.array_sort(F.transform(runs, lambda run, at: F.struct(run.alias("run"), at.alias("at"))))

    def repeated(s: Column) -> Column:
        """Where repeated runs begin: in hash order they stand side by side."""
        same = lambda j, k: F.coalesce(F.get(s, j)["run"] == F.get(s, k)["run"], F.lit(False))
        return F.array_sort(F.transform(F.filter(F.sequence(F.lit(0), F.size(s) - 1), lambda j: same(j, j - 1) | same(j, j + 1)), lambda j: F.get(s, j)["at"]))

    # A lambda's argument is worked out once; a column used inside a lambda would be again and again.
    begins = F.transform(F.array(by_hash), repeated)[0]
    add = lambda a, i: F.struct((i + RUN).alias("end"), (a["n"] + F.least(F.lit(RUN), i + RUN - a["end"])).alias("n"))
    covered = F.aggregate(begins, F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")), add)["n"]
    return F.when(F.size(F.array_distinct(runs)) == F.size(runs), 0).otherwise(covered)


def word_measures(docs: DataFrame) -> DataFrame:
    """Add the numbers of words, their characters, symbols, repeated lines and repeated words."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    filled = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, SEPARATORS, "")) > 0)
    return (
        with_runs(docs.withColumns({"_words": words(text), "_lines": filled}))
        .withColumns({
            "n_words": F.size("_words").cast("long"),
            "word_chars": (F.length(text) - removed_length(text, SEPARATORS)).cast("long"),
            "n_symbols": removed_length(text, SYMBOLS).cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "n_repeat_words": words_in_repeats(F.col("_runs")).cast("long"),
        })
        .drop("_words", "_lines", "_runs")
    )


def line_hashes(text: Column) -> Column:
    """Hashes of the text's lines: lower case, digits as 0, single blanks; null for an empty line."""
    plain = lambda line: F.trim(F.regexp_replace(F.translate(F.lower(line), SEPARATORS[1:] + "123456789", " " * 5 + "0" * 9), " +", " "))
    hashed = lambda line: F.when(line != "", F.xxhash64(line))
    return F.transform(F.transform(F.split(text, "\n"), plain), hashed)


def host_lines(text: Column) -> Column:
    """Hashes of the text's lines together with the host, the column source; null is a host too."""
    host = F.coalesce(F.col("source").cast("string"), F.lit(""))
    return F.transform(line_hashes(text), lambda line: F.when(line.isNotNull(), F.xxhash64(host, line)))


#: Up to so many common lines go to every task; more are joined by a shuffle.
BROADCAST_LINES = 1_000_000


def common_lines(lines: DataFrame, least_documents: int) -> DataFrame:
    """The values of `line` (from host_lines, each once a document) that `least_documents` or more have.

    The limit is the same for every host: in a share of its documents, a large host could
    repeat a line very often.
    """
    common = reuse(lines.where("line is not null").groupBy("line").agg(F.count("*").alias("n")).where(F.col("n") >= least_documents).select("line"))
    return F.broadcast(common) if common.count() <= BROADCAST_LINES else common


def without_common_lines(docs: DataFrame, least_documents: int = 10) -> DataFrame:
    """Add `text_left`, the text without lines that `least_documents` or more of its host have."""
    lines = host_lines(F.col("text").cast("string"))
    # Equal texts of a host lose the same lines.
    key = F.xxhash64(F.coalesce(F.col("source").cast("string"), F.lit("")), "text")
    had = reuse(docs.select(key.alias("_key"), F.array_distinct(lines).alias("_lines"))).select("_key", F.explode("_lines").alias("line"))
    gone = had.join(common_lines(had, least_documents), "line").groupBy("_key").agg(F.collect_set("line").alias("_common"))
    pairs = F.arrays_zip(F.split("text", "\n").alias("line"), lines.alias("hash"))
    left = F.array_join(F.transform(F.filter(pairs, lambda p: ~F.coalesce(F.array_contains("_common", p["hash"]), F.lit(False))), lambda p: p["line"]), "\n")
    return docs.withColumn("_key", key).join(gone, "_key", "left").withColumn("text_left", F.when(F.col("_common").isNull(), F.col("text")).otherwise(left)).drop("_key", "_common")


def words_left(docs: DataFrame, least_documents: int = 10) -> DataFrame:
    """Put the measures of word_measures and `n_words_left`, the words outside common lines, in place of `text`.

    Texts are read once and not shuffled; only hashes and numbers of words are.
    """
    text = F.col("text").cast("string")
    sizes = F.transform(F.split(text, "\n"), lambda line: F.size(words(line)))
    numbered = docs.withColumns({"_row": F.monotonically_increasing_id(), "_hashes": host_lines(text), "_sizes": sizes})
    rows = reuse(word_measures(numbered).drop("text"))
    common = common_lines(rows.select(F.explode(F.array_distinct("_hashes")).alias("line")), least_documents)
    lines = rows.select("_row", F.explode(F.arrays_zip(F.col("_hashes").alias("line"), F.col("_sizes").alias("n"))).alias("x")).select("_row", "x.*")
    gone = lines.join(common, "line").groupBy("_row").agg(F.sum("n").alias("_gone"))
    return rows.join(gone, "_row", "left").withColumn("n_words_left", F.col("n_words") - F.coalesce("_gone", F.lit(0))).drop("_row", "_hashes", "_sizes", "_gone")


def document_line_rules(spark: SparkSession, data_dir: str, least_left: float = 0.3) -> DataFrame:
    """Measures of every document, and whether it is kept.

    Out go documents of under 20 words, those with over 30 % of their words in
    repeats, and those left with under `least_left` of their words once common
    lines are gone.
    """
    measured = words_left(read_corpus(spark, data_dir, "documents").select("doc_id", "source", "text"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    measures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return measured.select("doc_id", *measures, failed.alias("base_failed"), (~failed & (F.col("n_words_left") >= least_left * F.col("n_words"))).alias("kept"), "n_words_left")

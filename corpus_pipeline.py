"""Turn raw documents into token ids for training, in five stages.

Each stage gets the documents that the one before kept and passes on the columns
of `documents`; the last one adds the ids. A stage's result is written as Parquet
before the next one reads it, so a later failure doesn't repeat earlier work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm import bpe, decontamination, near_duplicates, personal_data, quality
from roadpulse.llm.tables import read_corpus
from roadpulse.session import new_run_folder


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are rather bad than good, as learned from the labels."""
    return quality.good_documents(docs, read_corpus(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, that with the smallest id.

    Ids may be null (these count as the largest) or come again, so each row gets a
    number of its own. It is written, since another reading could number rows anew.
    """
    path = new_run_folder(spark, "numbered")
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    groups = near_duplicates.near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text")).select(F.col("doc_id").alias("_row"), "component_id")
    smallest = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row"))["_row"]
    kept = rows.select("_row", "doc_id").join(groups, "_row").groupBy("component_id").agg(smallest.alias("_row"))
    return rows.join(kept, "_row", "left_semi").select(*docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item; they are told apart by their texts, as ids may be null or come again."""
    text = F.xxhash64("text")
    found = decontamination.leaks(docs.select(text.alias("doc_id"), "text"), read_corpus(spark, sf_dir, "benchmark"))
    return docs.join(found.select(F.col("doc_id").alias("_text")).distinct(), text == F.col("_text"), "left_anti")


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the kind of data in place of each piece of personal data."""
    return personal_data.mask_personal_data(docs, personal_data.fit(docs, F.col("doc_id")))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids of each text and their number."""
    return bpe.encode_texts(docs, bpe.tokenizer_text()).withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("quality", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_leaks),
    ("personal data", mask_personal_data),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table `documents` of sf_dir; the result lies in the shared folder."""
    folder, docs = new_run_folder(spark, "corpus"), read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = f"{folder}/{name.replace(' ', '_')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

"""Near-duplicate documents by an inverted join on MinHash signatures.

A document is the set of its word shingles; two documents are linked if their
sets are alike enough. Every set gets a signature of MinHash coordinates, and
like sets agree in many of them:

1. Documents with equal sets count as one.
2. Each document is posted under its coordinate values. Values that no other
   document has can't collide. To agree in `MATCHES` coordinates, two documents
   must meet in the rarest few values of each (its prefix); the others are
   skipped and serve only to count.
3. Within each posting list, collisions are counted over whole signatures. Pairs
   over the match threshold tie documents into families; a list gives no more
   ties than it has documents.
4. Links are confirmed on the full shingle sets, family by family, and linked
   documents form components.

Lists and families beyond a block's size are split: every pair of blocks is
compared in a task of its own, so none is cut short and none fills one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.tables import read_corpus
from roadpulse.llm.words import Words, mixed, window_hashes, word_slices
from roadpulse.operators.components import components
from roadpulse.session import reuse

#: Two sets with a similarity of 0.85 agree in fewer of 32 coordinates than this
#: with a probability of 4 in a million; sets that are more alike, less often.
COORDINATES, MATCHES = 32, 17
#: Documents of a posting list or family that one task compares.
BLOCK = 1500
_FACTORS = np.random.default_rng(32).integers(0, 1 << 64, COORDINATES, np.uint64) | np.uint64(1)


def shingle_sets(part: Words, size: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; A-Z count as a-z.

    A text with fewer words than a shingle is one shingle, one without words has none.
    """
    words = part.hashes(lower=True)
    hashed = window_hashes(words, size)
    sets = []
    for a, b in zip(part.bounds, part.bounds[1:], strict=False):
        some = hashed[a : b - size + 1] if b - a >= size else window_hashes(words[a:b], b - a)
        sets.append(np.unique(some) if b > a else words[:0])
    return sets


def signatures(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, n_shingles, a 128-bit key of the set (k1, k2), and its signature."""

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in word_slices(batch.column(1)):
                sets = shingle_sets(part, size)
                n = np.array([len(s) for s in sets])
                full = n > 0
                keys, marks = np.zeros((2, len(n)), np.uint64), np.zeros((len(n), COORDINATES), np.uint64)
                if full.any():
                    flat, at = np.concatenate(sets), (np.cumsum(n) - n)[full]
                    keys[0, full], keys[1, full] = np.add.reduceat(mixed(flat), at), np.add.reduceat(mixed(~flat), at)
                    for k, factor in enumerate(_FACTORS):
                        marks[full, k] = np.minimum.reduceat(flat * factor, at)
                offsets = pa.array(np.arange(len(n) + 1, dtype=np.int32) * COORDINATES)
                yield pa.record_batch([batch.column(0)[part.first : part.first + len(n)], pa.array(n), *(pa.array(k.view(np.int64)) for k in keys), pa.ListArray.from_arrays(offsets, pa.array(marks.view(np.int64).ravel()))], ["doc_id", "n_shingles", "k1", "k2", "signature"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(signed, "doc_id long, n_shingles long, k1 long, k2 long, signature array<long>")


def in_blocks(rows: DataFrame, group: str, size: str, key: str) -> DataFrame:
    """Give rows a `block`; two rows of a group share at least one.

    A group of up to BLOCK rows is one block. A larger one is dealt into parts by
    `key`, and each pair of parts is a block.
    """
    parts = F.ceil(F.col(size) / BLOCK)
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(key), parts)).withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
    return dealt.withColumn("block", F.xxhash64(group, F.least("_part", "_other"), F.greatest("_part", "_other"))).drop("_part", "_other")


def spanning(count: int, like: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, np.ndarray]]:
    """Enough pairs to connect all that are linked: (i, those first reached from i).

    like(i, others) tells which of the others are linked to i.
    """
    left = np.arange(count)
    while len(left):
        reached, left = [int(left[0])], left[1:]
        while reached and len(left):
            i = reached.pop()
            hit = like(i, left)
            if hit.any():
                yield i, left[hit]
                reached += left[hit].tolist()
                left = left[~hit]


def tied(rows: DataFrame, ties: Callable[[pa.Table], Iterator[tuple[int, np.ndarray]]], per_task: int) -> DataFrame:
    """Edges (a, b) that `ties` finds inside each block of rows; about `per_task` rows at a time."""
    rows = reuse(rows)
    bins = max(1, rows.count() // per_task)

    def search(table: pa.Table) -> pa.Table:
        table = table.sort_by("block")
        blocks, ids = table.column("block").to_numpy(), table.column("doc_id").to_numpy()
        edges = np.flatnonzero(np.r_[True, blocks[1:] != blocks[:-1], True])
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        for a, b in zip(edges, edges[1:], strict=False):
            if b - a > 1:
                found += [(np.full(len(others), ids[a + i]), ids[a + others]) for i, others in ties(table.slice(a, b - a))]
        return pa.table([pa.array(np.concatenate(x)) for x in zip(*found, strict=True)], ["a", "b"])

    return rows.withColumn("_bin", F.pmod("block", F.lit(bins))).groupBy("_bin").applyInArrow(lambda t: search(t), "a long, b long")


def families(unique: DataFrame) -> DataFrame:
    """Tie documents (doc_id, signature) that agree in MATCHES coordinates; returns (a, b)."""
    postings = unique.select("doc_id", F.explode("signature").alias("value"))
    met = postings.groupBy("value").agg(F.count("*").alias("n")).where("n > 1")
    rarest = postings.join(met, "value").groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("n", "value"))).alias("met")).where(F.size("met") >= MATCHES)
    prefix = rarest.select("doc_id", F.explode(F.slice("met", 1, F.size("met") - MATCHES + 1)).alias("p")).select("doc_id", "p.*")
    marks = unique.select("doc_id", F.transform("signature", lambda x: F.hash(x)).alias("marks"))

    def ties(table: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
        marks = table.column("marks").combine_chunks().flatten().to_numpy().reshape(-1, COORDINATES)
        return spanning(len(marks), lambda i, others: (marks[others] == marks[i]).sum(1) >= MATCHES)

    return tied(in_blocks(prefix.join(marks, "doc_id"), "value", "n", "doc_id"), ties, 50_000)


def confirmed(docs: DataFrame, family: DataFrame, size: int, similarity: float) -> DataFrame:
    """Links (a, b) between documents of a family (node, component) whose full sets are alike enough."""
    percent = round(100 * similarity)
    sized = family.join(family.groupBy("component").agg(F.count("*").alias("n")), "component")
    texts = sized.join(docs.select(F.col("doc_id").cast("long").alias("node"), F.col("text").cast("string").alias("text")), "node")

    def ties(table: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
        sets = [s for part in word_slices(table.column("text")) for s in shingle_sets(part, size)]
        n = np.array([len(s) for s in sets])
        _, flat = np.unique(np.concatenate(sets), return_inverse=True)
        at = np.cumsum(n) - n

        def like(i: int, others: np.ndarray) -> np.ndarray:
            mine = np.zeros(flat.max() + 1, bool)
            mine[flat[at[i] : at[i] + n[i]]] = True
            both = np.add.reduceat(mine[flat], at, dtype=np.int64)[others]
            return 100 * both >= percent * (n[i] + n[others] - both)

        return spanning(len(sets), like)

    return tied(in_blocks(texts.withColumnRenamed("node", "doc_id"), "component", "n", "doc_id"), ties, 2_000)


def near_duplicates(docs: DataFrame, size: int = 5, similarity: float = 0.8) -> DataFrame:
    """Per document (doc_id, text): n_shingles, component_id and kept.

    component_id is the smallest doc_id reachable over links, and only the document
    that bears it is kept. A document without words is linked with nothing. doc_id
    must be unique and not null.
    """
    signed = reuse(signatures(docs, size))
    unique = reuse(signed.where("n_shingles > 0").groupBy("k1", "k2", "n_shingles").agg(F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature")))
    linked = components(confirmed(docs, components(families(unique)), size, similarity))
    leader = unique.join(linked, F.col("doc_id") == F.col("node"), "left").select("k1", "k2", F.col("n_shingles").alias("n"), F.coalesce("component", "doc_id").alias("leader"))
    same = (signed["k1"] == leader["k1"]) & (signed["k2"] == leader["k2"]) & (signed["n_shingles"] == leader["n"])
    return signed.join(leader, same, "left").select("doc_id", "n_shingles", F.coalesce("leader", "doc_id").alias("component_id")).withColumn("kept", F.col("doc_id") == F.col("component_id"))


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents that share 85 % of their three-word shingles."""
    return near_duplicates(read_corpus(spark, data_dir, "documents"), size=3, similarity=0.85)

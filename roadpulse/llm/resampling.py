"""Draw the documents that are most like a target collection, by importance resampling.

Word runs are counted by hashed bucket over both collections. A bucket that is more
frequent in the target gains, and a document weighs the mean gain of its runs. Noise
that depends on the document's id alone turns the highest weights into a random draw
without replacement, in which a document's chance grows with its weight.

A run's hash is its CRC-32. The checksum is linear in its bytes but for a constant of
the length: each byte contributes a value that depends on its distance from the end. So
a table of these values and one XOR over each run give the checksums of a whole slice
of texts at once. Long runs are cut into blocks, whose checksums are folded in pairs.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadpulse.llm.tables import read_corpus
from roadpulse.session import reuse

#: Texts are hashed in slices of about this many bytes, which bounds memory.
SLICE_BYTES = 1_000_000
#: Bytes of a run that the table covers; a power of two.
BLOCK = 64

_CODES = np.arange(256, dtype=np.uint8)
_WORD = (_CODES >= 0x80) | np.isin(_CODES, np.frombuffer(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", np.uint8))
_LOWER = np.where((_CODES >= 65) & (_CODES <= 90), _CODES + 32, _CODES).astype(np.uint8)
#: What a byte adds to a checksum, by its distance from the end.
_ADDS = np.array([[zlib.crc32(bytes([b, *bytes(d)])) ^ zlib.crc32(bytes(d + 1)) for b in range(256)] for d in range(BLOCK)], np.uint32)


def _moved(values: np.ndarray, by: np.ndarray) -> np.ndarray:
    """Contributions after more bytes have followed; `by` has one row for each byte of a value."""
    return by[0, values & 255] ^ by[1, values >> 8 & 255] ^ by[2, values >> 16 & 255] ^ by[3, values >> 24]


def _applied(bits: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The linear map that sends bit i to bits[i], applied to values."""
    return np.bitwise_xor.reduce(np.where(values[:, None] >> np.arange(32, dtype=np.uint32) & 1, bits, np.uint32(0)), axis=1)


def _block_move() -> np.ndarray:
    """The table for :func:`_moved` by BLOCK bytes, from the step of one byte by doubling."""
    ones = np.uint32(1) << np.arange(32, dtype=np.uint32)
    bits = _ADDS[0, ones & 255] ^ ones >> 8
    for _ in range(BLOCK.bit_length() - 1):
        bits = _applied(bits, bits)
    return np.stack([_applied(bits, np.arange(256, dtype=np.uint32) << np.uint32(8 * k)) for k in range(4)])


_MOVE = _block_move()


def checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """zlib.crc32 of data[start:end] for every span; spans may overlap, none is empty."""
    if not len(starts):
        return np.zeros(0, np.uint32)
    sizes = ends - starts
    first = np.cumsum(sizes) - sizes
    at = np.arange(sizes.sum())
    back = np.repeat(first + sizes - 1, sizes) - at
    adds = _ADDS[back % BLOCK, data[np.repeat(ends - 1, sizes) - back]]
    blocks = -(-sizes // BLOCK)
    if blocks.max() == 1:
        out = np.bitwise_xor.reduceat(adds, first)
    else:
        out = np.bitwise_xor.reduceat(adds, np.flatnonzero((back % BLOCK == BLOCK - 1) | (at == np.repeat(first, sizes))))
        move = _MOVE
        while blocks.max() > 1:
            begin = np.cumsum(blocks) - blocks
            order = np.repeat(begin + blocks - 1, blocks) - np.arange(len(out))  # blocks that follow in the span
            out = np.where(order % 2 == 1, _moved(out, move), out)
            heads = (order % 2 == 1) | (np.arange(len(out)) == np.repeat(begin, blocks))
            out = np.bitwise_xor.reduceat(out, np.flatnonzero(heads))
            blocks, move = -(-blocks // 2), np.stack([_moved(row, move) for row in move])
    lengths, which = np.unique(sizes, return_inverse=True)
    return out ^ np.array([zlib.crc32(bytes(int(n))) for n in lengths], np.uint32)[which]


def feature_buckets(texts: pa.Array, shortest: int, longest: int, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For a few whole texts at a time: words per text, features per text, and the features' buckets in order of texts."""
    texts = pc.binary_join_element_wise(texts.cast(pa.large_string()).fill_null(""), pa.scalar("", pa.large_string()), pa.scalar("\n", pa.large_string()))
    _, offsets, data = texts.buffers()
    offsets, data = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1], np.frombuffer(data, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        part, limits = data[offsets[first] : offsets[last]], offsets[first + 1 : last + 1] - offsets[first]
        inside = _WORD[part]
        ended = ~inside & np.r_[False, inside[:-1]]
        text = np.where(inside, _LOWER[part], 32)[inside | ended].astype(np.uint8)  # one blank after each word
        ends = np.flatnonzero(text == 32)
        starts = np.r_[0, ends[:-1] + 1][: len(ends)]
        until = np.searchsorted(np.flatnonzero(ended), limits)
        words = np.diff(until, prepend=0)
        left = np.repeat(until, words) - np.arange(len(ends))  # words from here to the end of the text
        found = [(np.flatnonzero(left >= n), n) for n in range(shortest, longest + 1)]
        hashed = np.concatenate([checksums(text, starts[i], ends[i + n - 1]) for i, n in found])
        order = np.argsort(np.concatenate([i for i, _ in found]), kind="stable") if len(found) > 1 else slice(None)
        yield words, np.add.reduce([np.maximum(words - n + 1, 0) for _, n in found]), hashed[order] % buckets
        first = last


def bucket_counts(docs: DataFrame, shortest: int, longest: int, buckets: int) -> np.ndarray:
    """Features of all texts in each bucket. A task returns no more rows than there are buckets, and so does the sum."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, found in feature_buckets(batch.column(0), shortest, longest, buckets):
                total += np.bincount(found, minlength=buckets)
        some = np.flatnonzero(total)
        yield pa.record_batch([pa.array(some), pa.array(total[some])], ["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for bucket, n in docs.select(F.col("text").cast("string")).mapInArrow(counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousand times the log of how much more frequent each bucket is in the target, with one added to each count."""
    s, t, size = source.astype(float), target.astype(float), float(len(source))
    return np.floor(1000 * np.log((t + 1) * (s.sum() + size) / ((s + 1) * (t.sum() + size)))).astype(np.int64)


def scored(docs: DataFrame, gain: np.ndarray, shortest: int, longest: int, seed: int) -> DataFrame:
    """Per document: doc_id, n_words, n_features, weight and score, the weight plus Gumbel noise drawn by its id."""

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for words, features, found in feature_buckets(batch.column(1), shortest, longest, len(gain)):
                total = np.r_[0, np.cumsum(gain[found])]
                until = np.cumsum(features)
                weight = (total[until] - total[until - features]) // np.maximum(features, 1)
                ids = batch.column(0)[first : first + len(words)]
                drawn = np.array([int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16) for i in ids.to_pylist()], float)
                noise = np.floor(-1000 * np.log(-np.log((drawn + 0.5) / 4294967296))).astype(np.int64)
                yield pa.record_batch([ids, *(pa.array(x) for x in (words, features, weight, weight + noise))], ["doc_id", "n_words", "n_features", "weight", "score"])
                first += len(words)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(weighed, "doc_id long, n_words long, n_features long, weight long, score long")


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, shortest: int = 1, longest: int = 2, buckets: int = 10_000, min_words: int = 20, seed: int = 2024) -> DataFrame:
    """Rank the `percent` of `docs` (doc_id, text) that are drawn to resemble `target` (text).

    Returns every document's doc_id, n_features, weight, score and rank: 1 for the
    highest score, ties in order of doc_id, null if not drawn. Only documents of at
    least `min_words` words can be drawn, and the share is taken of these. A null or
    empty text has no features and weight 0. A repeated row is ranked like any other; a
    null doc_id counts as the text "None" in the draw and comes before other ids in a
    tie. An empty target or an empty table of documents is no error.

    Scores are whole numbers within about 100,000 of each other, however many
    documents there are, so the ranks of scores are summed up in one small table. The
    noise spreads even equal documents: no score holds more than 0.04 % of them.
    """
    gain = gains(bucket_counts(docs, shortest, longest, buckets), bucket_counts(target, shortest, longest, buckets))
    found = reuse(scored(docs, gain, shortest, longest, seed))
    able = found.where(F.col("n_words") >= min_words)
    quota = able.count() * percent // 100
    above = F.sum("n").over(Window.orderBy(F.desc("score"))) - F.col("n")
    heads = able.groupBy("score").agg(F.count("*").alias("n")).select("score", above.alias("above")).where(F.col("above") < quota)
    place = F.row_number().over(Window.partitionBy("score").orderBy("doc_id")) + F.col("above")
    near = able.join(heads, "score").withColumn("rank", place)
    rank = F.when(F.col("rank") <= quota, F.col("rank")).cast("long").alias("rank")
    last = heads.agg(F.min("score")).first()[0]
    columns = ["doc_id", "n_features", "weight", "score"]
    # Whoever can't be drawn, or scores less than the last one drawn, has no rank.
    rest = found if last is None else found.where((F.col("n_words") < min_words) | (F.col("score") < last))
    return near.select(*columns, rank).union(rest.select(*columns, F.lit(None).cast("long")))


def document_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by single words to resemble the benchmark."""
    return resample(read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "benchmark"), longest=1)

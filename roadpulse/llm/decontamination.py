"""Find benchmark items inside documents with SimHash windows.

Each item has a SimHash fingerprint of its weighted word shingles. Documents are
read through windows of exactly an item's number of words; one with fewer words
is a single window. Fingerprints are cut
into blocks: two that differ in at most `RADIUS` bits differ in at most
RADIUS / BLOCKS bits of some block, so looking up items by near blocks finds all
within the radius. Candidates are then verified by the exact weighted similarity
of their shingles: common weight by total weight, a shingle weighing as often as
it occurs.

A window without any shingle of an item has no similarity with it; fingerprints
are only made of windows around such a shingle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.tables import read_corpus
from roadpulse.llm.words import window_hashes, word_slices

#: Sets with a similarity of 0.8 have fingerprints 10 bits apart on average, and
#: more than this in one case of 100,000.
RADIUS, BLOCKS = 22, 4
#: Items sent to every task at once. A larger benchmark takes several passes.
ITEMS_PER_PASS = 20_000
_BITS = np.arange(64, dtype=np.uint64)


@dataclass
class Items:
    """Items of one length in words."""

    ids: list[int] = field(default_factory=list)
    prints: list[int] = field(default_factory=list)
    shingles: list[np.ndarray] = field(default_factory=list)


@dataclass
class Benchmark:
    by_length: dict[int, Items]
    known: dict[int, np.ndarray]  #: by shingle size: sorted hashes of all items' shingles
    marks: dict[int, np.ndarray]  #: by shingle size: whether one begins with these 20 bits


def fingerprints(hashes: np.ndarray, size: int) -> np.ndarray:
    """SimHash of every run of `size` shingles: each bit by the weight of shingles that have it."""
    votes = np.zeros((len(hashes) + 1, 64), np.int32)
    np.cumsum(((hashes[:, None] >> _BITS) & np.uint64(1)).astype(np.int32) * 2 - 1, axis=0, out=votes[1:])
    return (((votes[size:] - votes[:-size]) > 0).astype(np.uint64) << _BITS).sum(1, dtype=np.uint64)


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Common by total weight of two lists of shingles."""
    found, where = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = np.bincount(where[: len(a)], minlength=len(found)), np.bincount(where[len(a) :], minlength=len(found))
    return np.minimum(x, y).sum() / np.maximum(x, y).sum()


def benchmark(ids: list[int], texts: pa.Array, shingle: int) -> Benchmark:
    by_length: dict[int, Items] = defaultdict(Items)
    known = defaultdict(list)
    for part in word_slices(texts):
        words = part.hashes(lower=True)
        for i, (a, b) in enumerate(zip(part.bounds, part.bounds[1:], strict=False)):
            if b > a:
                own = window_hashes(words[a:b], min(shingle, b - a))
                items = by_length[int(b - a)]
                items.ids.append(ids[part.first + i])
                items.prints.append(int(fingerprints(own, len(own))[0]))
                items.shingles.append(own)
                known[int(min(shingle, b - a))].append(own)
    known = {k: np.unique(np.concatenate(v)) for k, v in known.items()}
    marks = {k: np.isin(np.arange(1 << 20), (v >> np.uint64(44)).astype(np.int64)) for k, v in known.items()}
    return Benchmark(dict(by_length), known, marks)


def near(prints: np.ndarray, items: np.ndarray) -> Iterator[tuple[int, int]]:
    """(window, item) pairs within the radius, by way of near blocks."""
    width = 64 // BLOCKS
    part = lambda x, k: (x >> np.uint64(k * width)) & np.uint64((1 << width) - 1)
    hit = np.zeros((len(prints), len(items)), bool)
    for k in range(BLOCKS):
        values, where = np.unique(part(prints, k), return_inverse=True)
        hit |= (np.bitwise_count(values[:, None] ^ part(items, k)) <= RADIUS // BLOCKS)[where]
    w, i = np.nonzero(hit)
    close = np.bitwise_count(prints[w] ^ items[i]) <= RADIUS
    return zip(w[close].tolist(), i[close].tolist(), strict=True)


def found_items(words: np.ndarray, marked: dict[int, np.ndarray], bench: Benchmark, shingle: int, least: float) -> dict[int, tuple[float, int, int]]:
    """Best window of each item in one document: similarity, first word, number of words."""
    best: dict[int, tuple[float, int, int]] = {}
    for length, items in bench.by_length.items():
        k = min(shingle, length)
        size = min(length, len(words))
        at, run = marked.get(k, ()), size - k + 1
        # A shorter document can't be more alike than its share of the item's shingles.
        if not len(at) or run / (length - k + 1) < least:
            continue
        # Windows that hold a marked shingle, in stretches that touch.
        cuts = np.flatnonzero(np.diff(at) > run)
        for first, last in zip(at[np.r_[0, cuts + 1]], at[np.r_[cuts, len(at) - 1]], strict=True):
            a, b = max(0, first - run + 1), min(len(words) - size, last)
            if a > b:
                continue
            own = window_hashes(words[a : b + size], k)
            for w, i in near(fingerprints(own, run), np.array(items.prints, np.uint64)):
                alike = similarity(own[w : w + run], items.shingles[i])
                if alike >= least and alike > best.get(items.ids[i], (0, 0, 0))[0]:
                    best[items.ids[i]] = (float(alike), int(a + w), size)
    return best


def leaks(docs: DataFrame, items: DataFrame, shingle: int = 5, least: float = 0.8) -> DataFrame:
    """Each benchmark item found in a document: doc_id, item_id, similarity, first_word, n_words.

    docs: doc_id and text; items: item_id and text. Letters A-Z match a-z. An item
    shorter than a shingle must occur as it is; null and empty texts match nothing.
    Of several places the best one is given, of equals the first. Repeated rows of
    items count once.
    """
    items = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).where("text is not null").distinct()
    passes = max(1, -(-items.count() // ITEMS_PER_PASS))
    out = None
    for k in range(passes):
        table = items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == k).toArrow()
        shared = docs.sparkSession.sparkContext.broadcast(benchmark(table.column(0).to_pylist(), table.column(1), shingle))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            bench = shared.value
            for batch in batches:
                rows = []
                for part in word_slices(batch.column(1)):
                    words, marked = part.hashes(lower=True), {}
                    for size, known in bench.known.items():
                        hashes = window_hashes(words, size)
                        at = np.flatnonzero(bench.marks[size][(hashes >> np.uint64(44)).astype(np.int32)])
                        marked[size] = at[np.isin(hashes[at], known)]
                    held = {int(i) for at in marked.values() for i in np.unique(np.searchsorted(part.bounds, at, "right") - 1)}
                    for i in sorted(held):
                        a, b = part.bounds[i : i + 2]
                        mine = {s: at[(at >= a) & (at <= b - s)] - a for s, at in marked.items()}
                        rows += [(batch.column(0)[int(part.first + i)].as_py(), item, *place) for item, place in found_items(words[a:b], mine, bench, shingle, least).items()]
                kinds = [pa.int64(), pa.int64(), pa.float64(), pa.int32(), pa.int32()]
                columns = list(zip(*rows, strict=True)) or [()] * 5
                yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["doc_id", "item_id", "similarity", "first_word", "n_words"])

        found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(search, "doc_id long, item_id long, similarity double, first_word int, n_words int")
        out = found if out is None else out.unionByName(found)
    return out


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that a document holds."""
    return leaks(read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "benchmark"))

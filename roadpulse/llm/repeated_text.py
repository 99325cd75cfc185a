"""Remove passages that an earlier document already has, found by fixed-block anchors.

A passage counts as repeated from a window of `window` words on. Any such window
holds a whole block of half its size wherever blocks begin, so it is enough to
index the blocks of each document that lie end to end:

1. Every rolling run of a block's size is probed against the indexed blocks of
   all documents. The hash is short; a chance hit costs a little work later.
2. The windows around each hit are hashed in full (64 bits) and matched exactly.
   Windows that match one after another are the extension of the hit to the whole
   repeated passage.
3. A word goes if a window over it also starts in a document with a smaller id.

Windows are judged on the input texts. Documents are dealt to parts of a few
megabytes. A part sends each of its hashes once, however often its texts repeat it,
to the bin that has this range of hashes, and gets back those that other parts
share. So a passage that a third of all documents hold costs a bin one entry a part.
The numbers of parts and bins follow the corpus; their sizes do not.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructType

from roadpulse.llm.tables import read_corpus
from roadpulse.llm.words import Words, window_hashes, word_slices

#: Documents of about so many bytes are handled together.
PART_BYTES = 8_000_000
#: About so many hashes are matched at a time.
BIN_HASHES = 2_000_000
SENT = "bin int, part int, hashes binary, notes binary"
SHARED = "part int, hashes binary"


def packed(values: np.ndarray) -> bytes:
    """The values' bytes, first all first bytes and so on, which compresses well where values ascend."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def unpacked(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are in `known`, which ascends."""
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values if len(known) else np.zeros(len(values), bool)


def grouped(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts the values, ties as they come, and where each distinct value begins in it."""
    order = np.argsort(values, kind="stable")
    return order, np.flatnonzero(np.diff(values[order], prepend=~values[order[:1]]))


def hashed(slices: list[Words], size: int, starts: list[np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text and place in the text of each run of `size` words; starts: only of those that begin at these words."""
    found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for i, words in enumerate(slices):
        at = words.windows(size) if starts is None else starts[i]
        text = np.searchsorted(words.bounds, at, "right") - 1
        found.append((window_hashes(words.hashes(), size)[at], text + words.first, at - words.bounds[text]))
    return tuple(map(np.concatenate, zip(*found, strict=True)))


def to_bins(part: int, hashes: np.ndarray, notes: np.ndarray, bits: int, bins: int) -> pa.Table:
    """Rows of SENT for distinct, ascending hashes of `bits` bits; each bin has a range of them."""
    home = ((hashes << np.uint64(64 - bits)) >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)
    edges = np.flatnonzero(np.r_[True, home[1:] != home[:-1], True]) if len(home) else np.zeros(1, np.int64)
    cut = lambda values: pa.array([packed(values[a:b]) for a, b in zip(edges, edges[1:], strict=False)], pa.binary())
    return pa.table([pa.array(home[edges[:-1]], pa.int32()), pa.array(np.full(len(edges) - 1, part), pa.int32()), cut(hashes), cut(notes)], ["bin", "part", "hashes", "notes"])


def shared_hashes(sent: DataFrame, kind: type, chosen: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """Rows of SHARED with the hashes that `chosen` picks.

    It gets the notes (of this kind) of all hashes of a bin in ascending order and where
    each distinct hash begins, and says which entries to send back to their parts.
    """

    def match(table: pa.Table) -> pa.Table:
        hashes = [unpacked(x.as_py(), np.uint64) for x in table.column("hashes")]
        sender = np.repeat(np.arange(len(hashes), dtype=np.int32), [len(x) for x in hashes])
        hashes = np.concatenate(hashes)
        order, first = grouped(hashes)
        notes = np.concatenate([unpacked(x.as_py(), kind) for x in table.column("notes")])[order]
        back = np.zeros(len(hashes), bool)
        back[order] = chosen(notes, first)
        edges = np.searchsorted(sender[back], np.arange(len(table) + 1))
        found = [packed(hashes[back][a:b]) for a, b in zip(edges, edges[1:], strict=False)]
        return pa.table([table.column("part"), pa.array(found, pa.binary())], ["part", "hashes"]).filter(pa.array(np.diff(edges) > 0))

    return sent.groupBy("bin").applyInArrow(lambda table: match(table), SHARED)


def received(table: pa.Table) -> np.ndarray:
    """All hashes of rows of SHARED, ascending."""
    return np.sort(np.concatenate([np.zeros(0, np.uint64), *(unpacked(x.as_py(), np.uint64) for x in table.column("hashes"))]))


def known_blocks(notes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Blocks that are indexed somewhere (1) and in two documents, of one part (2) or of several."""
    sizes = np.diff(np.r_[first, len(notes)])
    any_note = np.bitwise_or.reduceat(notes, first)
    return np.repeat((any_note & 1 > 0) & ((any_note & 2 > 0) | (sizes > 1)), sizes)


def not_first(notes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Windows that start in a document with a smaller id than the part's own smallest, which is the note."""
    return notes > np.repeat(np.minimum.reduceat(notes, first), np.diff(np.r_[first, len(notes)]))


def covered(places: np.ndarray, size: int, length: int) -> np.ndarray:
    """Which of `length` positions lie in a run of `size` that begins at one of the places, each given once."""
    steps = np.zeros(length + size + 1, np.int32)
    steps[places] += 1
    steps[places + size] -= 1
    return np.cumsum(steps)[:length] > 0


def without_repeats(docs: DataFrame, window: int = 13) -> DataFrame:
    """Add `n_words`, `n_removed` and `text_left` (the other words, joined by blanks) to each document.

    docs has doc_id (a whole number) and text; columns with the names of the new ones are
    replaced. A null text has no words and leaves an empty one. A null id counts as larger
    than all others. Rows with the same id are no repeats of each other.
    """
    block = (window + 1) // 2
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # A word has about 6 bytes.
    parts, bins = 1 + size // PART_BYTES, 1 + size // 6 // BIN_HASHES
    # Few enough bits for small rows, and enough to make chance hits rare in a full bin.
    bits = min(64, 24 + bins.bit_length())

    added = StructType().add("n_words", IntegerType()).add("n_removed", IntegerType()).add("text_left", StringType())
    names = [c for c in docs.columns if c not in added.names]
    column = lambda c: F.col(f"`{c}`")
    rest = F.struct(*[column(c) for c in names if c != "text"]).alias("rest")
    number = F.col("doc_id").cast("long")
    part = F.pmod(F.xxhash64(number, "text"), F.lit(parts)).cast("int").alias("part")
    # All steps read the same shuffled texts.
    texts = docs.select(part, F.coalesce(number, F.lit((1 << 63) - 1)).alias("id"), F.col("text").cast("string").alias("text"), rest).repartition("part")

    def short(hashes: np.ndarray) -> np.ndarray:
        return hashes >> np.uint64(64 - bits)

    def blocks(table: pa.Table) -> pa.Table:
        hashes, text, place = hashed(list(word_slices(table.column("text"))), block)
        hashes = short(hashes)
        order, first = grouped(hashes)
        if not len(first):
            return to_bins(0, hashes, np.zeros(0, np.uint8), bits, bins)
        last = np.r_[first[1:], len(order)] - 1
        notes = np.bitwise_or.reduceat((place % block == 0)[order].astype(np.uint8), first) | (text[order[first]] != text[order[last]]) * np.uint8(2)
        return to_bins(table.column("part")[0].as_py(), hashes[order[first]], notes, bits, bins)

    def windows(table: pa.Table, blocks: pa.Table) -> pa.Table:
        known, slices, near = received(blocks), list(word_slices(table.column("text"))), []
        for words in slices:
            at, hits = words.windows(block), np.zeros(len(words.starts) + 1, np.int32)
            hits[at + 1] = among(short(window_hashes(words.hashes(), block)[at]), known)
            hits, at = np.cumsum(hits), words.windows(window)
            near.append(at[hits[at + window - block + 1] > hits[at]])
        hashes, text, _ = hashed(slices, window, near)
        order, first = grouped(hashes)
        if not len(first):
            return to_bins(0, hashes, np.zeros(0, np.int64), 64, bins)
        smallest = np.minimum.reduceat(table.column("id").to_numpy()[text[order]], first)
        return to_bins(table.column("part")[0].as_py(), hashes[order[first]], smallest, 64, bins)

    def cut(table: pa.Table, repeats: pa.Table) -> pa.Table:
        slices, ids = list(word_slices(table.column("text"))), table.column("id").to_numpy()
        hashes, text, place = hashed(slices, window)
        gone = among(hashes, received(repeats))
        order, first = grouped(hashes)
        if len(first):
            gone[order] |= not_first(ids[text[order]], first)
        place, edges = place[gone], np.searchsorted(text[gone], np.arange(len(ids) + 1))
        n_words, n_removed, left = [], [], []
        for words in slices:
            for i, (a, b) in enumerate(zip(words.bounds, words.bounds[1:], strict=False)):
                row = words.first + i
                keep = ~covered(place[edges[row] : edges[row + 1]], window, b - a)
                n_words.append(b - a)
                n_removed.append(b - a - int(keep.sum()))
                data, shift = words.data[words.texts[i] : words.texts[i + 1]].tobytes(), words.texts[i]
                kept = zip((words.starts[a:b][keep] - shift).tolist(), (words.ends[a:b][keep] - shift).tolist(), strict=True)
                left.append(b" ".join([data[s:e] for s, e in kept]).decode())
        columns = [table.column("text"), table.column("rest"), pa.array(n_words, pa.int32()), pa.array(n_removed, pa.int32()), pa.array(left, pa.string())]
        return pa.table(columns, ["text", "rest", *added.names])

    by_part = texts.groupBy("part")
    near = shared_hashes(by_part.applyInArrow(lambda table: blocks(table), SENT), np.uint8, known_blocks)
    repeats = shared_hashes(by_part.cogroup(near.groupBy("part")).applyInArrow(lambda table, found: windows(table, found), SENT), np.int64, not_first)
    result = by_part.cogroup(repeats.groupBy("part")).applyInArrow(lambda table, found: cut(table, found), StructType([texts.schema["text"], texts.schema["rest"], *added]))
    return result.select(*[F.col("text") if c == "text" else F.col(f"rest.`{c}`") for c in names], *added.names)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: words, words removed as repeats of 13 words or more, and digest of the rest."""
    left = without_repeats(read_corpus(spark, data_dir, "documents").select("doc_id", "text"))
    count = lambda name: F.col(name).cast("long").alias(name)
    return left.select("doc_id", count("n_words"), count("n_removed"), F.sha2("text_left", 256).alias("kept_sha256"))

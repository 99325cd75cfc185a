"""Word sequences that repeat back to back inside a text, such as looping output.

A run is a stretch of words with a period (words that far apart are equal) that is at
least twice as long and can't be extended. All runs are found, by grammar compression:

1. In a run, some words stand twice at the distance of the period. Only stretches of
   words that occur again in their text can hold a run, and only they go on.
2. Re-Pair: the most frequent pairs of neighbouring symbols are replaced by new
   symbols, many at a time, until one symbol stands for each stretch. Neighbours choose
   by frequency, then by a hash, so the grammar stays about as deep as the log of a text.
3. A run lies across the boundary between the two halves of the smallest symbol that
   holds it. So each symbol is searched once for runs across its boundary, however often
   it occurs.
4. The runs are moved to all places where their symbol stands. What touches an edge of
   its symbol and goes on beyond is part of a longer run, and gives way to that.

Equal stretches are compared by two checksums of 31 bits each over word numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.words import Words, mixed, window_hashes, word_slices

#: Places compared at once, which bounds memory.
CELLS = 1_000_000
_PRIMES = np.array([[2147483647], [2147483629]], np.int64)


class _Stretches:
    """Word numbers of which any two stretches can be compared at once."""

    def __init__(self, words: np.ndarray) -> None:
        self.words, base = words, np.array([[1103515245], [1597334677]], np.int64)
        power = np.ones((2, 1), np.int64)
        while power.shape[1] <= len(words):
            power = np.concatenate([power, power * (power[:, -1:] * base % _PRIMES) % _PRIMES], axis=1)
        self.power = power
        self.sums = np.concatenate([np.zeros((2, 1), np.int64), np.cumsum((words + 1) * power[:, : len(words)] % _PRIMES, axis=1) % _PRIMES], axis=1)

    def equal(self, i: np.ndarray, j: np.ndarray, size: int) -> np.ndarray:
        """Whether `size` words from i on are those from j on; i < j."""
        first = (self.sums[:, i + size] - self.sums[:, i]) % _PRIMES * self.power[:, j - i] % _PRIMES
        return (first == (self.sums[:, j + size] - self.sums[:, j]) % _PRIMES).all(0)

    def reach(self, i: np.ndarray, j: np.ndarray, room: np.ndarray, back: bool) -> np.ndarray:
        """How many words from i and j on (back: before them) are equal, up to `room`."""
        far = np.zeros(len(i), np.int64)
        step = 1 << int(room.max(initial=0)).bit_length()
        while step := step // 2:
            some = np.flatnonzero(far + step <= room)
            at = -far[some] - step if back else far[some]
            far[some[self.equal(i[some] + at, j[some] + at, step)]] += step
        return far


def _symbols(words: np.ndarray, stretch: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Replace pairs in rounds. Each yields, for all places of its new symbols: the symbol's number in the round, start, boundary and end."""
    symbol, start = words, np.arange(len(words))
    end, names = start + 1, int(words.max(initial=0)) + 1
    while len(symbol) > 1:
        inner = stretch[start[1:]] == stretch[start[:-1]]
        if not inner.any():
            return
        pair = np.where(inner, symbol[:-1] * names + symbol[1:], -1)
        kinds, which, count = np.unique(pair, return_inverse=True, return_counts=True)
        rank = np.log2(count).astype(np.uint64) << np.uint64(56) | mixed(kinds.view(np.uint64)) >> np.uint64(9)
        # Of equal pairs in a row, every other one may be replaced.
        fresh = np.r_[True, pair[1:] != pair[:-1]]
        place = np.arange(len(pair)) - np.maximum.accumulate(np.where(fresh, np.arange(len(pair)), 0))
        rank = np.r_[np.uint64(0), np.where(inner, rank[which] * np.uint64(2) + np.uint64(2) - (place % 2).astype(np.uint64), np.uint64(0)), np.uint64(0)]
        taken = np.flatnonzero((rank[1:-1] > rank[:-2]) & (rank[1:-1] > rank[2:]))
        yield which[taken], start[taken], end[taken], end[taken + 1]
        symbol = symbol.copy()
        symbol[taken], end = names + which[taken], end.copy()
        end[taken] = end[taken + 1]
        left = np.ones(len(symbol), bool)
        left[taken + 1] = False
        _, symbol = np.unique(symbol[left], return_inverse=True)
        start, end, names = start[left], end[left], int(symbol.max()) + 1


def _across(text: _Stretches, start: np.ndarray, middle: np.ndarray, end: np.ndarray, shortest: int) -> tuple[np.ndarray, ...]:
    """Runs across the boundary of each symbol: its number, and the run's start, end and period."""
    half = (end - start) // 2
    found = []
    for left in (False, True):
        # A word just before the boundary and its next copy, or one just after it and its last copy.
        sizes = np.minimum(half, middle - start if left else end - middle)
        which = np.repeat(np.arange(len(sizes)), sizes)
        period = np.arange(len(which)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + 1
        at = middle[which] - (period if left else 1)
        some = np.flatnonzero(text.words[at] == text.words[at + period])
        found.append((which[some], at[some], period[some]))
    which, at, period = (np.concatenate(x) for x in zip(*found, strict=True))
    need = np.maximum(period, shortest - period)
    lower, upper = start[which], end[which] - period
    on = text.reach(at, at + period, np.minimum(upper - at, 8), back=False)
    off = text.reach(at, at + period, np.minimum(at - lower, 8), back=True)
    some = np.flatnonzero((on + off >= need) | (on == 8) | (off == 8))
    which, at, period, need, lower, upper = (x[some] for x in (which, at, period, need, lower, upper))
    on = text.reach(at, at + period, upper - at, back=False)
    off = text.reach(at, at + period, at - lower, back=True)
    some = on + off >= need
    return which[some], (at - off)[some], (at + on + period)[some], period[some]


def find_runs(words: np.ndarray, bounds: np.ndarray, shortest: int = 12) -> np.ndarray:
    """All runs of at least `shortest` words in texts bounds[i] to bounds[i + 1] of `words` (hashes).

    Returns rows (start, end, smallest period) in order of start, then period.
    """
    size = (shortest + 1) // 2
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    none = np.zeros((0, 3), np.int64)
    if len(words) < shortest:
        return none
    inner = text[size - 1 :] == text[: len(text) - size + 1]
    grams = window_hashes(words, size) + mixed(text[: len(inner)].astype(np.uint64) + np.uint64(1))
    _, which, count = np.unique(grams, return_inverse=True, return_counts=True)
    again = np.flatnonzero(inner & (count[which] > 1))
    if not len(again):
        return none
    covered = np.zeros(len(words) + 1, np.int64)
    covered[again] += 1
    np.subtract.at(covered, again + size, 1)
    live = np.flatnonzero(np.cumsum(covered[:-1]) > 0)
    stretch = np.cumsum(np.r_[True, (np.diff(live) > 1) | (np.diff(text[live]) > 0)])
    _, numbers = np.unique(words[live], return_inverse=True)
    known = _Stretches(numbers)

    found = [none]
    for symbol, start, middle, end in _symbols(numbers, stretch):
        order = np.argsort(symbol, kind="stable")
        heads = np.flatnonzero(np.r_[True, np.diff(symbol[order]) > 0])
        copies = np.diff(np.r_[heads, len(order)])
        one = order[heads]
        long = np.flatnonzero(end[one] - start[one] >= shortest)
        task = np.cumsum(end[one[long]] - start[one[long]]) // CELLS
        for part in np.split(long, np.flatnonzero(np.diff(task)) + 1) if len(long) else []:
            which, a, b, period = _across(known, start[one[part]], middle[one[part]], end[one[part]], shortest)
            which = part[which]
            times = copies[which]
            place = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + np.repeat(heads[which], times)
            moved = start[order[place]] - np.repeat(start[one[which]], times)
            a, b, period = np.repeat(a, times) + moved, np.repeat(b, times) + moved, np.repeat(period, times)
            before, after = np.maximum(a - 1, 0), np.minimum(b, len(numbers) - 1)
            longer = (a > 0) & (stretch[before] == stretch[a]) & (numbers[before] == numbers[before + period])
            longer |= (b < len(numbers)) & (stretch[after] == stretch[a]) & (numbers[after] == numbers[after - period])
            found.append(np.stack([a, b, period], axis=1)[~longer])
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    runs = runs[np.r_[True, (np.diff(runs[:, :2], axis=0) != 0).any(1)][: len(runs)]]  # the smallest period
    runs[:, 0], runs[:, 1] = live[runs[:, 0]], live[runs[:, 1] - 1] + 1
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def joined(part: Words, keep: np.ndarray) -> list[bytes]:
    """The kept words of each text, joined by one blank."""
    starts, sizes = part.starts[keep], (part.ends - part.starts)[keep]
    first = np.cumsum(sizes + 1) - sizes - 1
    out = np.full(int((sizes + 1).sum()), 32, np.uint8)
    inside = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out[np.repeat(first, sizes) + inside] = part.data[np.repeat(starts, sizes) + inside]
    edges = np.r_[first, len(out)][np.r_[0, np.cumsum(keep)][part.bounds]].tolist()
    whole = out.tobytes()
    return [whole[a : max(a, b - 1)] for a, b in zip(edges, edges[1:], strict=False)]


def periodic_runs(docs: DataFrame, shortest: int = 12) -> DataFrame:
    """Runs of each document (doc_id, text), and its words without the repeats.

    Returns doc_id, runs (start, length and period, counted in words from 0, in order of
    start, then period) and collapsed: the words joined by one blank, of which each run
    keeps its first period only. Words are split at blanks and the controls 9 to 13 and
    compared exactly. A null or empty text has no runs and an empty collapsed text.
    Every row is judged by itself, so ids may be null or repeated.
    """

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in word_slices(batch.column(1)):
                runs = find_runs(part.hashes(), part.bounds, shortest)
                covered = np.zeros(len(part.starts) + 1, np.int64)
                np.add.at(covered, runs[:, 0] + runs[:, 2], 1)
                np.subtract.at(covered, runs[:, 1], 1)
                owner = np.searchsorted(part.bounds, runs[:, 0], "right") - 1
                fields = [runs[:, 0] - part.bounds[owner], runs[:, 1] - runs[:, 0], runs[:, 2]]
                offsets = np.searchsorted(owner, np.arange(len(part.bounds))).astype(np.int32)
                listed = pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays([pa.array(x) for x in fields], ["start", "length", "period"]))
                texts = pa.array(joined(part, np.cumsum(covered[:-1]) == 0), pa.binary()).cast(pa.string())
                yield pa.record_batch([batch.column(0)[part.first : part.first + len(listed)], listed, texts], ["doc_id", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(searched, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """One row per document: its number of runs, the longest one, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then that with the smaller period.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    length, start, period = longest["length"], -longest["start"], -longest["period"]
    text: Column = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    return periodic_runs(docs).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        start.alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(text, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )

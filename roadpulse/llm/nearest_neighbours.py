"""Nearest vectors by cosine, over an inverted multi-index.

Vectors are scaled to length one and cut into two halves. Each half has its own
centroids, and a vector lies in the cell of its two nearest ones, so few centroids make
many cells. A query goes through the cells by the sum of its two distances, nearest
first, until it has seen a share of all vectors; a heap holds the cells that may come
next. What lies in those cells is ranked by the exact cosine.

The share is measured, not guessed: on a bounded sample it is raised until the index
finds nearly all that brute force finds. A larger table is denser, so its nearest
vectors lie nearer and are found with more certainty than those of the sample.

Cells of consecutive numbers form blocks of about the same number of rows; a cell with
too many rows for a block is dealt over several. A task compares one block of vectors
with one block of queries.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadpulse.llm.tables import about, read_corpus
from roadpulse.session import reuse

#: Centroids of each half, which makes CENTROIDS * CENTROIDS cells.
CENTROIDS = 64
#: About so many vectors are drawn to fit centroids and to measure the share.
SAMPLE, TRIALS = 10_000, 200
#: Rows of a block of vectors and of a block of queries, and scores held at once.
BLOCK, SCORES = 8192, 2_000_000


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors * vectors).sum(1))[:, None]


def _squares(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances of all vectors (of length one when whole) from all centroids."""
    return np.maximum((vectors * vectors).sum(1)[:, None] - 2 * vectors @ centroids.T + (centroids * centroids).sum(1), 0)


def _centroids(vectors: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    """k-means from evenly spread distinct vectors; a centroid without vectors stays where it is."""
    distinct = np.unique(vectors, axis=0)
    found = np.random.default_rng(13).permutation(distinct)[:count]
    for _ in range(rounds):
        nearest = _squares(vectors, found).argmin(1)
        n = np.bincount(nearest, minlength=len(found))
        sums = np.stack([np.bincount(nearest, column, len(found)) for column in vectors.T], axis=1)
        found = np.where(n[:, None] > 0, sums / np.maximum(n, 1)[:, None], found)
    return found


@dataclass
class MultiIndex:
    """Centroids of both halves; the cell of centroids i and j has the number i * len(second) + j."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, vectors: np.ndarray, count: int = CENTROIDS) -> MultiIndex:
        cut = vectors.shape[1] // 2
        return cls(_centroids(vectors[:, :cut], count), _centroids(vectors[:, cut:], count))

    def distances(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cut = self.first.shape[1]
        return _squares(vectors[:, :cut], self.first), _squares(vectors[:, cut:], self.second)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        one, two = self.distances(vectors)
        return one.argmin(1) * len(self.second) + two.argmin(1)

    def visits(self, vectors: np.ndarray, rows: np.ndarray, least: float) -> Iterator[np.ndarray]:
        """For each vector, the filled cells by nearness until they hold `least` rows; rows has each cell's number."""
        width, filled = len(self.second), rows.tolist()
        for one, two in zip(*self.distances(vectors), strict=True):
            i, j = np.argsort(one, kind="stable").tolist(), np.argsort(two, kind="stable").tolist()
            a, b = one[i].tolist(), two[j].tolist()
            # A row of pairs is opened once its predecessor's first pair is taken.
            seen, found, heap = 0, [], [(a[0] + b[0], 0, 0)]
            while heap and seen < least:
                _, x, y = heapq.heappop(heap)
                cell = i[x] * width + j[y]
                if filled[cell]:
                    seen += filled[cell]
                    found.append(cell)
                if y + 1 < len(b):
                    heapq.heappush(heap, (a[x] + b[y + 1], x, y + 1))
                if y == 0 and x + 1 < len(a):
                    heapq.heappush(heap, (a[x + 1] + b[0], x + 1, 0))
            yield np.array(found)


def needed_share(index: MultiIndex, sample: np.ndarray, count: int, recall: float) -> float:
    """The share of the sample that queries must see to find `recall` of their nearest vectors."""
    queries = np.arange(0, len(sample), max(1, len(sample) // TRIALS))
    scores = sample[queries] @ sample.T
    scores[np.arange(len(queries)), queries] = -2
    nearest = np.argsort(-scores, axis=1)[:, :count]
    cells = index.cells(sample)
    rows = np.bincount(cells, minlength=len(index.first) * len(index.second))
    seen = []
    for near, path in zip(nearest, index.visits(sample[queries], rows, len(sample)), strict=True):
        before = np.full(len(rows), len(sample))
        before[path] = np.cumsum(rows[path]) - rows[path]
        seen.append(before[cells[near]])
    return float(np.quantile(np.concatenate(seen), recall)) / len(sample)


def _vectors(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def _best(ids: np.ndarray, vectors: np.ndarray, cells: np.ndarray, queries: np.ndarray, asked: np.ndarray, paths: list[np.ndarray], count: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query: its id, and ids and cosines of the `count` best vectors in its cells; ties by id."""
    numbers, local = np.unique(cells, return_inverse=True)
    scaled, length = unit(vectors), np.sqrt((vectors * vectors).sum(1))
    step = max(1, SCORES // len(ids))
    for a in range(0, len(queries), step):
        scores = unit(asked[a : a + step]) @ scaled.T
        for query, vector, path, near in zip(queries[a : a + step], asked[a : a + step], paths[a : a + step], scores, strict=False):
            some = np.flatnonzero(np.isin(numbers, path)[local] & (ids != query))
            if len(some) > count:
                # Rounding in the product may swap near ties, so these are all scored anew.
                some = some[near[some] >= np.partition(near[some], -count)[-count] - 1e-9]
            exact = (vectors[some] * vector).sum(1) / (length[some] * np.sqrt((vector * vector).sum()))
            order = np.lexsort((ids[some], -exact))[:count]
            yield int(query), ids[some][order], exact[order]


def nearest_neighbours(rows: DataFrame, queries: DataFrame, count: int = 5, recall: float = 0.97) -> DataFrame:
    """The `count` nearest of `rows` (vec_id, embedding) for each of `queries` (same columns).

    Returns query_id, rank from 1, vec_id and score, the cosine in double precision;
    equal scores stand in order of vec_id. A query doesn't find rows with its own id.
    Where there are fewer rows, all are returned. Vectors that are null, zero, hold null
    or a number that isn't finite, or differ in length from most, take no part, nor do rows
    without an id. Repeated rows count as rows of their own.

    At least `recall` of the nearest rows are meant to be found, see :func:`needed_share`.
    """
    spark = rows.sparkSession
    vector = F.col("embedding").cast("array<double>")
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    sizes = rows.where(sound).groupBy(F.size("embedding").alias("size")).agg(F.count("*").alias("n"))
    most = sizes.orderBy(F.desc("n"), "size").first()
    schema = "query_id long, rank int, vec_id long, score double"
    if most is None:
        return spark.createDataFrame([], schema)
    usable = lambda df: df.where(sound & (F.size("embedding") == most["size"]) & F.col("vec_id").isNotNull()).select(F.col("vec_id").cast("long"), vector.alias("embedding"))
    rows, queries = usable(rows), usable(queries)

    sample = unit(_vectors(about(rows, F.col("vec_id"), SAMPLE).select("embedding").toArrow().column(0).combine_chunks()))
    index = MultiIndex.fit(sample)
    share = needed_share(index, sample, count, recall)

    def celled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield pa.record_batch([*batch.columns, pa.array(index.cells(unit(_vectors(batch.column(1)))))], ["vec_id", "embedding", "cell"])

    indexed = reuse(rows.mapInArrow(celled, "vec_id long, embedding array<double>, cell long"))
    filled = np.zeros(len(index.first) * len(index.second), np.int64)
    for cell, n in indexed.groupBy("cell").count().collect():  # no more rows than cells
        filled[cell] = n
    before, total = np.cumsum(filled) - filled, int(filled.sum())
    least = max(share * total, 20 * count)

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _vectors(batch.column(1)) if len(batch) else np.zeros((0, 2))
            for i, path in enumerate(index.visits(unit(vectors), filled, least) if len(batch) else ()):
                spread = [np.arange(a, b + 1) for a, b in zip(before[path] // BLOCK, (before[path] + filled[path] - 1) // BLOCK, strict=True)]
                blocks = np.concatenate(spread)
                cells = np.repeat(path, [len(s) for s in spread])
                order = np.argsort(blocks, kind="stable")
                heads = np.flatnonzero(np.r_[True, np.diff(blocks[order]) > 0])
                one = pa.array(np.full(len(heads), i))
                paths = pa.ListArray.from_arrays(pa.array(np.r_[heads, len(order)].astype(np.int32)), pa.array(cells[order]))
                yield pa.record_batch([batch.column(0).take(one), batch.column(1).take(one), pa.array(blocks[order][heads]), paths], ["vec_id", "embedding", "block", "path"])

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A cell's rows are dealt by a hash of the id over the blocks that the cell reaches into.
        for batch in batches:
            cell, draw = batch.column(2).to_numpy(), batch.column(3).to_numpy()
            block = (before[cell] + draw % np.maximum(filled[cell], 1)) // BLOCK
            yield pa.record_batch([*batch.columns[:3], pa.array(block)], ["vec_id", "embedding", "cell", "block"])

    parts = max(1, -(-queries.count() // BLOCK))
    drawn = indexed.withColumn("draw", F.pmod(F.xxhash64("vec_id"), F.lit(1 << 40)))
    blocks = drawn.mapInArrow(placed, "vec_id long, embedding array<double>, cell long, block long")
    blocks = blocks.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    visits = queries.mapInArrow(asked, "vec_id long, embedding array<double>, block long, path array<long>").withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int"))

    def searched(block: pa.Table, visitors: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(block) and len(visitors):
            block, visitors = block.combine_chunks(), visitors.combine_chunks()
            ids, cells = block["vec_id"].to_numpy(), block["cell"].to_numpy()
            paths = [np.asarray(p) for p in visitors["path"].to_pylist()]
            best = _best(ids, _vectors(block["embedding"].combine_chunks()), cells, visitors["vec_id"].to_numpy(), _vectors(visitors["embedding"].combine_chunks()), paths, count)
            found += [(np.full(len(i), query), i, score) for query, i, score in best]
        return pa.table([pa.array(np.concatenate(x)) for x in zip(*found, strict=True)], ["query_id", "vec_id", "score"])

    near = blocks.groupBy("block", "part").cogroup(visits.groupBy("block", "part")).applyInArrow(lambda a, b: searched(a, b), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    rows = read_corpus(spark, data_dir, "embeddings")
    return nearest_neighbours(rows, rows.where(F.col("vec_id") % 50 == 0))

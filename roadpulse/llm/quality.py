"""Document quality by co-training two classifiers on separate views.

One classifier sees the text: its distinct words and word endings. The other
sees what is known about the page without reading it: source, language, size
and layout. Each is fitted on the labelled documents, then labels those
unlabelled documents of which it is sure, for the other one to learn from; this
repeats for some rounds. Both scores are calibrated on labelled documents that
neither learned from, and a last small regression weighs them together.

A document is bad if a label says that its quality is 0 or that it is toxic.
Fitting happens on the driver with bounded samples; scoring covers every whole
text, in parallel.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from roadpulse.llm.tables import about, read_corpus
from roadpulse.llm.words import Words, mixed, word_slices

BUCKETS = 1 << 20
#: About this many labelled and unlabelled documents are brought to the driver to fit on.
LABELLED, UNLABELLED = 10_000, 4_000
#: A feature counts only if this many training documents have it, and if it tells
#: good from bad by this many standard errors.
LEAST_DOCUMENTS, LEAST_EVIDENCE = 5, 4.0


def word_features(part: Words) -> tuple[np.ndarray, np.ndarray]:
    """Feature buckets of some texts, two for a word, and where each text's begin (one more than texts)."""
    ends = part.ends[:, None] - np.array([1, 2])
    last = np.where(ends >= part.starts[:, None], part.data[ends], 0).astype(np.uint64)
    ending = mixed(last[:, 0] * np.uint64(256) + last[:, 1] + np.uint64(1))
    both = np.stack([part.hashes(lower=True), ending], 1).ravel()
    return (both >> np.uint64(44)).astype(np.int32), part.bounds * 2


def page_facts(source: Column, lang: Column, text: Column) -> Column:
    """Facts about a page as strings: source, language, size and line length in powers of two."""
    size = F.coalesce(F.length(text), F.lit(0))
    lines = F.coalesce(F.size(F.split(text, "\n")), F.lit(1))
    step = lambda c: F.floor(F.log2(c + 1)).cast("string")
    return F.array(F.concat(F.lit("source "), F.coalesce(source, F.lit(""))), F.concat(F.lit("lang "), F.coalesce(lang, F.lit(""))), F.concat(F.lit("size "), step(size)), F.concat(F.lit("line "), step(size / lines)))


def page_features(docs: DataFrame) -> Column:
    column = lambda name: F.col(name).cast("string") if name in docs.columns else F.lit(None).cast("string")
    return F.transform(page_facts(column("source"), column("lang"), column("text")), lambda x: F.pmod(F.xxhash64(x), F.lit(BUCKETS)).cast("int"))


@dataclass
class View:
    """A logistic regression over the presence of features."""

    weights: np.ndarray
    bias: float

    def scores(self, features: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Log odds of being good; a feature counts once a document."""
        told = np.flatnonzero((self.weights != 0)[features])
        pairs = np.unique((np.searchsorted(at, told, "right") - 1) * BUCKETS + features[told])
        return self.bias + np.bincount(pairs // BUCKETS, self.weights[pairs % BUCKETS], len(at) - 1)


def fit_view(documents: list[np.ndarray], good: np.ndarray, steps: int = 300, decay: float = 2e-4) -> View:
    """documents: distinct feature buckets of each; good: 1 or 0 for each."""
    weights, bias = np.zeros(BUCKETS), float(np.log((good.sum() + 1) / ((1 - good).sum() + 1)))
    count = lambda some: sum((np.bincount(np.concatenate(some[i : i + 500]), minlength=BUCKETS) for i in range(0, len(some), 500)), np.zeros(BUCKETS, np.int64))
    have, share = count(documents), good.mean()
    spread = np.sqrt(np.maximum(have, 1) * share * (1 - share)) + 1e-9
    evidence = np.abs(count([d for d, g in zip(documents, good, strict=True) if g]) - have * share) / spread
    used = np.flatnonzero((have >= LEAST_DOCUMENTS) & (evidence >= LEAST_EVIDENCE))
    place = np.full(BUCKETS, -1)
    place[used] = np.arange(len(used))
    kept = [p[p >= 0] for p in (place[d] for d in documents)]
    features, owner = np.concatenate(kept), np.repeat(np.arange(len(kept)), [len(k) for k in kept])
    w, pace = np.zeros(len(used)), np.full(len(used), 1e-6)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-bias - np.bincount(owner, w[features], len(documents))))
        slope = np.bincount(features, (p - good)[owner], len(used)) / len(documents) + decay * w
        pace += slope**2
        w -= 0.3 * slope / np.sqrt(pace)
        bias -= 0.3 * (p - good).mean()
    weights[used] = w
    return View(weights, bias)


@dataclass
class QualityModel:
    text: View
    page: View
    mix: np.ndarray  #: weights of the two views' log odds and a bias

    def probabilities(self, text: np.ndarray, page: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.mix[0] * text + self.mix[1] * page + self.mix[2], -30, 30)))


def _scores(view: View, documents: list[np.ndarray]) -> np.ndarray:
    return view.scores(np.concatenate([*documents, np.zeros(0, np.int32)]), np.cumsum([0, *map(len, documents)]))


def regression(x: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Logistic regression of good on the columns of x and a bias, by Newton steps.

    The first column starts at weight 1; none may turn a score round.
    """
    x, w = np.column_stack([x, np.ones(len(x))]), np.array([1.0, *[0.0] * x.shape[1]])
    start = w.copy()
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(len(w)), x.T @ (p - good) + (w - start))
    w[:-1] = np.maximum(w[:-1], 0)
    return w


def co_train(text: list[np.ndarray], page: list[np.ndarray], good: np.ndarray, rounds: int = 3, sure: float = 0.98) -> QualityModel:
    """Fit both views; good is 1, 0 or NaN for documents without a label.

    Every fourth labelled document only calibrates. Without any, every document gets a
    probability of a half.
    """
    labelled = np.flatnonzero(~np.isnan(good))
    if not len(labelled):
        unknown = View(np.zeros(BUCKETS), 0.0)
        return QualityModel(unknown, unknown, np.zeros(3))
    held = labelled[::4]
    learn = np.setdiff1d(labelled, held) if len(labelled) > 1 else labelled
    told = {name: {int(i): good[i] for i in learn} for name in ("text", "page")}
    views = {"text": text, "page": page}
    fitted: dict[str, View] = {}
    for step in range(rounds):
        for name, documents in views.items():
            fitted[name] = fit_view([documents[i] for i in told[name]], np.array(list(told[name].values())))
        if step + 1 < rounds:
            for name, other in (("text", "page"), ("page", "text")):
                odds = _scores(fitted[name], views[name])
                scale = regression(_scores(fitted[name], [views[name][i] for i in held])[:, None], good[held])
                p = 1 / (1 + np.exp(-np.clip(scale[0] * odds + scale[1], -30, 30)))
                told[other] |= {int(i): float(p[i] > 0.5) for i in np.flatnonzero(np.isnan(good) & (np.abs(p - 0.5) > sure - 0.5))}
    odds = [_scores(fitted[name], [views[name][i] for i in held]) for name in ("text", "page")]
    return QualityModel(fitted["text"], fitted["page"], regression(np.column_stack(odds), good[held]))


def fit(docs: DataFrame, labels: DataFrame, labelled: int = LABELLED, unlabelled: int = UNLABELLED) -> QualityModel:
    """Fit on about so many documents with and without a row in labels (doc_id, quality, toxic).

    A null label says nothing; of repeated rows for a document the worst counts.
    """
    told = labels.where("doc_id is not null").groupBy("doc_id").agg(F.min(F.when((F.col("quality") == 0) | (F.col("toxic") == 1), 0.0).when(F.col("quality").isNotNull() | F.col("toxic").isNotNull(), 1.0)).alias("good")).where("good is not null")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = [np.unique(found[a:b]).tolist() for part in word_slices(batch.column(0)) for found, at in [word_features(part)] for a, b in zip(at, at[1:], strict=False)]
            yield pa.record_batch([pa.array(text, pa.list_(pa.int32())), *batch.columns[1:]], ["text", "page", "good"])

    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"), page_features(docs).alias("page"))
    some = rows.join(about(told, F.col("doc_id"), labelled), "doc_id").unionByName(about(rows.join(told, "doc_id", "left_anti"), F.col("doc_id"), unlabelled).withColumn("good", F.lit(None).cast("double")))
    table = some.select("text", "page", "good").mapInArrow(features, "text array<int>, page array<int>, good double").toArrow()
    lists = lambda name: [x.values.to_numpy() for x in table.column(name)]
    return co_train(lists("text"), lists("page"), table.column("good").to_numpy())


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add `quality_score`, the probability that a document is good, from its whole text.

    A null or empty text has no words and is judged by the page's facts and the
    usual share of good documents. A column already so called is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(DoubleType())
    def probability(texts: pa.Array, pages: pa.Array) -> pa.Array:
        model = shared.value
        text = np.concatenate([*(model.text.scores(*word_features(part)) for part in word_slices(texts)), np.zeros(0)])
        page = model.page.scores(pages.values.to_numpy().astype(np.int64), pages.offsets.to_numpy())
        return pa.array(model.probabilities(text, page))

    return docs.withColumn("quality_score", probability(F.col("text").cast("string"), page_features(docs)))


def good_documents(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """The documents that are rather good than bad, with their own columns."""
    return score(docs, fit(docs, labels)).where(F.col("quality_score") >= least).select(*docs.columns)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document and whether it is kept."""
    docs = read_corpus(spark, data_dir, "documents")
    model = fit(docs, read_corpus(spark, data_dir, "labels"))
    return score(docs, model).select("doc_id", "quality_score", (F.col("quality_score") >= 0.5).alias("kept"))

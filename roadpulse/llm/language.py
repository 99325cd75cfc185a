"""Language of a text from averaged subword embeddings and a linear softmax.

A text is the mean of the embeddings of its subwords (runs of 1 to 4 bytes
inside a word and its blanks), each found by hash. Training is stochastic
gradient descent in numpy on a bounded sample of labelled texts. Part of the
sample is held back to calibrate the probabilities (one temperature) and to
place the rejection limit, under which a prediction counts as unsure.

Once trained, embeddings and softmax fold into one table of a score per subword
and language, so predicting costs one lookup per subword of the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructType

from roadpulse.llm.tables import about, read_corpus
from roadpulse.llm.words import Words, word_slices

BUCKETS = 1 << 15
SIZES = (1, 2, 3, 4)  # in this order, each one's hash builds on the last
#: About this many labelled texts are brought to the driver to train on.
TRAINING_TEXTS = 4000


@dataclass
class LanguageModel:
    languages: list[str]
    scores: np.ndarray  #: per subword bucket and language
    bias: np.ndarray
    reject_below: float

    def probabilities(self, means: np.ndarray) -> np.ndarray:
        z = means + self.bias
        p = np.exp(z - z.max(1, keepdims=True))
        return p / p.sum(1, keepdims=True)


def subwords(part: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each subword size: the buckets of all subwords, and where each text's begin (one more than texts)."""
    spread = np.uint32(0x9E3779B1)
    raw = part.data.astype(np.uint32)
    raw[(raw >= 65) & (raw <= 90)] += np.uint32(32)
    edge = np.zeros(len(raw) + 1, np.int8)
    edge[part.starts] += 1
    edge[part.ends] -= 1
    blank = np.cumsum(edge[:-1], dtype=np.int8) == 0
    raw[blank] = 32
    code, inner = np.zeros(len(raw), np.uint32), np.ones(len(raw), bool)
    text = np.repeat(np.arange(len(part.texts) - 1), np.diff(part.texts))
    for size in SIZES:
        n = max(len(raw) - size + 1, 0)
        code = (code[:n] * np.uint32(257) + raw[size - 1 :]) * spread
        # A blank may open or close a subword but not stand inside it.
        if size > 2:
            inner = inner[:n] & ~blank[size - 2 : size - 2 + n]
        at = np.flatnonzero(inner[:n] & ~(blank[:n] & blank[size - 1 :]) & (text[:n] == text[size - 1 :]))
        found = code[at]
        yield ((found ^ (found >> np.uint32(15))) % np.uint32(BUCKETS)).astype(np.int32), np.searchsorted(at, part.texts)


def text_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct subword buckets of each text with their shares of all its subwords."""
    for part in word_slices(texts):
        sizes = list(subwords(part))
        for i in range(len(part.texts) - 1):
            grams = np.concatenate([grams[at[i] : at[i + 1]] for grams, at in sizes])
            found, times = np.unique(grams, return_counts=True)
            yield found, (times / max(1, len(grams))).astype(np.float32)


def train(samples: list[tuple[np.ndarray, np.ndarray, str]], width: int = 16, rounds: int = 8, rate: float = 3.0, most_errors: float = 0.01) -> LanguageModel:
    """Fit on (buckets, shares, language) triples; every fifth one only calibrates."""
    if not samples:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0, np.float32), 1.0)
    random = np.random.default_rng(5)
    languages = sorted({s[2] for s in samples})
    known = {x: i for i, x in enumerate(languages)}
    samples = [samples[i] for i in random.permutation(len(samples))]
    held, learn = samples[::5], [s for i, s in enumerate(samples) if i % 5] or samples
    embeddings = random.normal(0, 0.1, (BUCKETS, width)).astype(np.float32)
    softmax, bias = random.normal(0, 0.1, (width, len(languages))).astype(np.float32), np.zeros(len(languages), np.float32)
    for step in range(rounds):
        for i in random.permutation(len(learn)):
            found, shares, language = learn[i]
            mean = shares @ embeddings[found]
            z = mean @ softmax + bias
            error = np.exp(z - z.max())
            error /= error.sum()
            error[known[language]] -= 1
            pull = softmax @ error
            now = rate * (1 - step / rounds)
            softmax -= 0.1 * now * np.outer(mean, error)
            bias -= 0.01 * now * error
            embeddings[found] -= now * 20 * shares[:, None] * pull
    scores = embeddings @ softmax
    z = np.array([s[1] @ scores[s[0]] for s in held]) + bias
    truth = np.array([known[s[2]] for s in held])

    def surprise(heat: float) -> float:
        p = np.exp(z * heat - (z * heat).max(1, keepdims=True))
        return -np.log((p / p.sum(1, keepdims=True))[np.arange(len(z)), truth] + 1e-9).mean()

    heat = min(np.geomspace(0.05, 20, 60), key=surprise)
    model = LanguageModel(languages, (scores * heat).astype(np.float32), bias * heat, 0.0)
    p = model.probabilities(np.array([s[1] @ model.scores[s[0]] for s in held]))
    order = np.argsort(-p.max(1), kind="stable")
    wrong = np.cumsum(p.argmax(1)[order] != truth[order]) / np.arange(1, len(order) + 1)
    good = np.flatnonzero(wrong <= most_errors)
    model.reject_below = float(p.max(1)[order][good[-1]]) if len(good) else 1.0
    return model


def fit(docs: DataFrame, key: Column, text: str = "text", lang: str = "lang", texts: int = TRAINING_TEXTS) -> LanguageModel:
    """Train on about `texts` rows of docs that have a language and a letter in their text."""

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = list(text_features(batch.column(0)))
            yield pa.record_batch([pa.array([x.tolist() for x, _ in rows], pa.list_(pa.int32())), pa.array([y.tolist() for _, y in rows], pa.list_(pa.float32())), batch.column(1)], ["found", "shares", "lang"])

    rows = docs.where(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}")).select(key.alias("_key"), F.col(text).alias("text"), F.col(lang).cast("string").alias("lang"))
    table = about(rows, F.col("_key"), texts).select("text", "lang").mapInArrow(features, "found array<int>, shares array<float>, lang string").toArrow()
    return train([(np.array(f.values, np.int32), np.array(s.values, np.float32), x.as_py()) for f, s, x in zip(*(table.column(c) for c in table.column_names), strict=True)])


def predict(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add `lang_pred`, `score` and `accepted` to every row, from the whole text alone.

    A null text or one without a letter is `und` with score 0 and not accepted. So is
    every text if there was none to learn from.
    Columns already so called are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(StructType().add("lang", StringType()).add("score", DoubleType()))
    def best(texts: pa.Array) -> pa.Array:
        model, means = shared.value, []
        for part in word_slices(texts):
            total, count = np.zeros((len(part.texts) - 1, len(model.languages))), np.zeros(len(part.texts) - 1)
            for grams, at in subwords(part):
                some = np.diff(at) > 0
                count += np.diff(at)
                if some.any():
                    total[some] += np.add.reduceat(model.scores[grams], at[:-1][some], axis=0)
            means.append(total / np.maximum(1, count)[:, None])
        p = model.probabilities(np.concatenate(means)) if means else np.zeros((0, 1))
        return pa.StructArray.from_arrays([pa.array(np.array(model.languages, object)[p.argmax(1)], pa.string()), pa.array(p.max(1))], ["lang", "score"])

    letters = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)) if model.languages else F.lit(False)
    out = docs.withColumn("_best", best(text))
    return out.withColumns({"lang_pred": F.when(letters, F.col("_best.lang")).otherwise("und"), "score": F.when(letters, F.col("_best.score")).otherwise(0.0), "accepted": letters & (F.col("_best.score") >= model.reject_below)}).drop("_best")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is never learned from."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit(docs.where(~held_out), F.col("doc_id"))
    return predict(docs.select("doc_id", held_out.alias("held_out"), "text"), model).select("doc_id", "held_out", "lang_pred", "score", "accepted")

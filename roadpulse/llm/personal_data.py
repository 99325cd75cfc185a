"""Personal data in texts: patterns, and a skip-chain field that finds repeats in other forms.

Patterns find e-mail addresses, IP addresses, card and phone numbers. They miss
mentions written differently, such as a phone number that comes back without its
country code. A conditional random field labels every token that could be
personal data (it holds a digit or an @; all other tokens are plain words and
cut the chain). Potentials join each token with its features, with its
neighbours, and with distant tokens that repeat it or end in the same digits.
Loopy message passing makes the labels of one document agree; tokens that the
patterns found are fixed. Weights are learned from tokens labelled by the
patterns, by stochastic gradient descent on the pseudo-likelihood.

Positions are code points, ends exclusive. A null or empty text has no spans.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from roadpulse.llm.tables import about, read_corpus

KINDS = ("email", "ip", "card", "phone")
LABELS = ("other", *KINDS)
#: About this many texts with a digit or an @ are brought to the driver to learn from.
TRAINING_TEXTS = 3000

# Numbers start where no digit stands before them: a match never ends inside a run of digits.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_TOKEN = re.compile(r"[^\x20\x09-\x0D]+")
_EVIDENCE = re.compile(r"[0-9@]")

Span = tuple[str, int, int]


def emails(text: str) -> Iterator[Span]:
    """Each @ with the longest local part before it that no earlier address took."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            done = domain.end()
            yield "email", start, done
        at = text.find("@", max(at + 1, done))


def luhn(digits: str) -> bool:
    """The check sum that card numbers pass."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Spans that the patterns find, by kind and start."""
    if not _EVIDENCE.search(text):
        return []
    found = list(emails(text))
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p) <= 3 and int(p or 0) <= 255 for p in (p.lstrip("0") for p in m[0].split(".")))]
    for m in _CARD.finditer(text):
        digits = re.sub("[ -]", "", m[0])
        if 16 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return found


@dataclass
class Token:
    start: int
    end: int
    label: int  #: from the patterns; 0: none
    place: int  #: number of the token's first word in the text
    features: list[int]
    keys: list[str]  #: tokens that share one may be the same thing


FEATURES = 24


def tokens(text: str, spans: list[Span]) -> list[Token]:
    """Candidate tokens: the spans found, and other words with a digit or an @.

    Neighbouring words of digits, brackets, dots and dashes count as one number.
    """
    taken = sorted((a, b, LABELS.index(kind)) for kind, a, b in spans)
    out: list[Token] = []
    covered, k = 0, 0
    for place, m in enumerate(_TOKEN.finditer(text)):
        while k < len(taken) and taken[k][0] < m.end():
            a, b, label = taken[k]
            out.append(_token(text, a, b, label, place))
            covered, k = max(covered, b), k + 1
        if m.start() < covered or not _EVIDENCE.search(m[0]):
            continue
        a, b = m.start(), m.end()
        while b > a and not (text[b - 1].isalnum()):
            b -= 1
        while a < b and not (text[a].isalnum() or text[a] in "+("):
            a += 1
        number = re.compile(r"[0-9(][0-9().-]*").fullmatch(text, a, b)
        if out and number and not out[-1].label and out[-1].place >= place - 1 and text[out[-1].end : a] in (" ", ") ", "") and re.fullmatch(r"[0-9() .-]+", text[out[-1].start : b]) and b - out[-1].start <= 24:
            a = out.pop().start
        if a < b:
            out.append(_token(text, a, b, 0, place))
    return out


def _token(text: str, a: int, b: int, label: int, place: int) -> Token:
    word = text[a : min(b, a + 80)]
    digits = re.sub(r"[^0-9]", "", word)
    letters = any(c.isalpha() for c in word)
    features = [0, 1 + min(len(digits), 20) // 2, 12 + min(word.count("."), 3), 16 + ("@" in word), 18 + letters, 20 + ("(" in word or "-" in word), 22 + word.startswith("+")]
    keys = [word.lower()] if len(word) >= 6 else []
    if len(digits) >= 7 and not letters:
        keys.append("ends " + digits[-7:])
    return Token(a, b, label, place, features, keys)


@dataclass
class Field:
    """Potentials: of features, of neighbouring labels, and for two like tokens that agree."""

    features: np.ndarray
    chain: np.ndarray
    agree: float


def links(found: list[Token]) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """Neighbour pairs and skip pairs; each token links to the last like one and to the first labelled one."""
    near = [(i - 1, i) for i in range(1, len(found)) if found[i].place - found[i - 1].place <= 1]
    groups: dict[str, list[int]] = defaultdict(list)
    for i, t in enumerate(found):
        for key in t.keys:
            groups[key].append(i)
    far = set()
    for group in groups.values():
        far.update(zip(group, group[1:], strict=False))
        first = next((i for i in group if found[i].label), None)
        if first is not None:
            far.update((min(i, first), max(i, first)) for i in group if i != first)
    return near, sorted(far)


def learn(documents: list[list[Token]], steps: int = 4, rate: float = 0.1) -> Field:
    """Pseudo-likelihood: predict each label from its features and its neighbours' labels.

    Every other time the features are left out, so that repeats learn their own weight.
    """
    field, random = Field(np.zeros((FEATURES, len(LABELS))), np.zeros((len(LABELS), len(LABELS))), 1.0), np.random.default_rng(6)
    for _ in range(steps):
        for found in documents:
            near, far = links(found)
            beside, like = defaultdict(list), defaultdict(list)
            for a, b in near:
                beside[b].append((found[a].label, True))
                beside[a].append((found[b].label, False))
            for a, b in far:
                like[a].append(found[b].label)
                like[b].append(found[a].label)
            for i, t in enumerate(found):
                used = t.features if random.random() < 0.5 else t.features[:1]
                z = field.features[used].sum(0)
                for label, before in beside[i]:
                    z = z + (field.chain[label] if before else field.chain[:, label])
                for label in like[i]:
                    z[label] += field.agree
                p = np.exp(z - z.max())
                error = p / p.sum()
                error[t.label] -= 1
                field.features[used] -= rate * error
                for label, before in beside[i]:
                    if before:
                        field.chain[label] -= 0.1 * rate * error
                    else:
                        field.chain[:, label] -= 0.1 * rate * error
                field.agree = float(np.clip(field.agree - 0.1 * rate * sum(error[x] for x in like[i]), 0, 6))
    return field


def beliefs(found: list[Token], field: Field, sweeps: int = 6) -> np.ndarray:
    """Label probabilities of each token after loopy message passing."""
    own = np.array([field.features[t.features].sum(0) for t in found])
    fixed = np.array([t.label for t in found])
    own[fixed > 0] = np.where(np.arange(len(LABELS)) == fixed[fixed > 0, None], 0, -50)
    near, far = links(found)
    pairs = np.array(near + far, np.int64).reshape(-1, 2)
    if len(pairs):
        tables = np.concatenate([np.broadcast_to(field.chain, (len(near), *field.chain.shape)), np.broadcast_to(np.eye(len(LABELS)) * field.agree, (len(far), *field.chain.shape))])
        source, target = np.concatenate([pairs[:, 0], pairs[:, 1]]), np.concatenate([pairs[:, 1], pairs[:, 0]])
        tables, back = np.concatenate([tables, tables.transpose(0, 2, 1)]), np.roll(np.arange(2 * len(pairs)), len(pairs))
        messages = np.zeros((len(source), len(LABELS)))
        for _ in range(sweeps):
            total = own.copy()
            np.add.at(total, target, messages)
            new = np.logaddexp.reduce((total[source] - messages[back])[:, :, None] + tables, axis=1)
            messages = 0.5 * messages + 0.5 * (new - new.max(1, keepdims=True))
        np.add.at(own, target, messages)
    p = np.exp(own - own.max(1, keepdims=True))
    return p / p.sum(1, keepdims=True)


def added_spans(text: str, spans: list[Span], field: Field, least: float = 0.5) -> list[Span]:
    """Tokens that the field labels as personal data and no pattern found, beside a like token that one did."""
    if not spans:
        return []
    found = tokens(text, spans)
    if all(t.label for t in found):
        return []
    known = {key for t in found if t.label for key in t.keys}
    p = beliefs(found, field)
    return [(LABELS[int(p[i, 1:].argmax()) + 1], t.start, t.end) for i, t in enumerate(found) if not t.label and p[i, 1:].max() >= least and known.intersection(t.keys)]


def fit(docs: DataFrame, key: Column, text: str = "text", texts: int = TRAINING_TEXTS) -> Field:
    """Learn the potentials from about so many texts that hold a digit or an @."""

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [[(t.label, t.place, t.features, t.keys) for t in tokens(x, pattern_spans(x))] for x in batch.column(0).to_pylist()]
            kind = pa.list_(pa.struct([("label", pa.int32()), ("place", pa.int32()), ("features", pa.list_(pa.int32())), ("keys", pa.list_(pa.string()))]))
            yield pa.record_batch([pa.array([[dict(zip(("label", "place", "features", "keys"), t, strict=True)) for t in row] for row in rows], kind)], ["found"])

    rows = docs.select(key.alias("_key"), F.col(text).cast("string").alias("text")).where(F.col("text").rlike("[0-9@]"))
    table = about(rows, F.col("_key"), texts).select("text").mapInArrow(candidates, "found array<struct<label: int, place: int, features: array<int>, keys: array<string>>>").toArrow()
    return learn([[Token(0, 0, **t) for t in row] for row in table.column(0).to_pylist()])


def all_spans(text: str, base: list[Span], field: Field) -> list[Span]:
    """The spans that patterns found and those that the field adds, by kind and start."""
    return sorted({*base, *added_spans(text, base, field)}, key=lambda s: (KINDS.index(s[0]), *s[1:]))


SPANS = ArrayType(StructType().add("kind", StringType()).add("start", "long").add("end", "long"))


def find_personal_data(docs: DataFrame, field: Field, text: str = "text") -> DataFrame:
    """Add `pattern_spans` and `personal_data` (those and the added ones), both by kind and start."""
    shared = docs.sparkSession.sparkContext.broadcast(field)

    @F.arrow_udf(StructType().add("patterns", SPANS).add("all", SPANS))
    def spans(texts: pa.Array) -> pa.Array:
        rows = []
        for value in texts:
            text = value.as_py() or ""
            base = pattern_spans(text)
            every = all_spans(text, base, shared.value)
            rows.append({"patterns": [dict(zip(("kind", "start", "end"), s, strict=True)) for s in base], "all": [dict(zip(("kind", "start", "end"), s, strict=True)) for s in every]})
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        return pa.array(rows, pa.struct([("patterns", kind), ("all", kind)]))

    return docs.withColumn("_spans", spans(F.col(text).cast("string"))).withColumns({"pattern_spans": F.col("_spans.patterns"), "personal_data": F.col("_spans.all")}).drop("_spans")


def mask_personal_data(docs: DataFrame, field: Field) -> DataFrame:
    """Replace each span in `text` by its kind in angle brackets.

    Of a span that begins inside another, what goes on past the other's end is replaced too.

    Other columns stay; `n_chars`, if present, becomes the new length. Spans are found and
    replaced in one step: each further Python step of a task needs a worker of its own, which
    keeps its memory afterwards.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field)

    @F.arrow_udf(StringType())
    def masked(texts: pa.Array) -> pa.Array:
        out = []
        for value in texts:
            text, parts, done = value.as_py(), [], 0
            for kind, start, end in sorted(all_spans(text, pattern_spans(text), shared.value) if text else [], key=lambda s: (s[1], -s[2])):
                if end > done:
                    parts += [text[done:start], f"<{kind}>"]
                    done = end
            out.append(text if text is None else "".join(parts) + text[done:])
        return pa.array(out, pa.string())

    out = docs.withColumn("text", masked(F.col("text").cast("string")))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(*docs.columns)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: spans found by pattern, counted by kind and digested, and all spans listed."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    found = find_personal_data(docs, fit(docs, F.col("doc_id")))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("pattern_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(listed("pattern_spans"), 256).alias("base_sha256"), listed("personal_data").alias("spans"))

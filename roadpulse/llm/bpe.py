"""Byte-pair encoding and decoding of whole texts, cut at forced boundaries.

Merges only ever build vocabulary tokens. Two neighbouring bytes that stand
side by side in no token can therefore never be merged, and a word may be cut
between them: the fragments are encoded on their own and their ids put one
after another. Each task keeps the ids of the words it has seen.

The tokenizer file is the JSON format of the `tokenizers` library, with a word
end mark and a lower-casing normalizer. Texts come out as that library encodes
them without adding special tokens; the strings of special tokens inside a text
become their ids. A null or empty text has no ids and decodes to an empty text.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType
from tokenizers import Regex, normalizers, pre_tokenizers

from roadpulse.llm.tables import read_corpus

#: A task forgets the chunks it has seen when it would hold more than this.
MAX_KNOWN = 500_000
TEXTS_AT_ONCE = 500

# The control characters 28 to 31 count as white space for str.split only.
_CONTROLS = re.compile(r"[\x1c-\x1f]")
_CHUNK = re.compile(r"[^\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


_PIECE = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+")


_KINDS = pre_tokenizers.Split(Regex(r"\p{L}+|\p{N}|[^\p{L}\p{N}]+"), "isolated")


@lru_cache(maxsize=100_000)
def stand_in(char: str) -> str:
    """An ASCII character of the same kind, by the Unicode tables that the library has."""
    return {1: "a", 2: "!", 3: "0"}[len(_KINDS.pre_tokenize_str(f"a{char}{char}"))]


def pieces(chunk: str) -> list[str]:
    """Split a lower-case chunk into English endings, letters, single digits and the rest."""
    if chunk.isascii():
        return _PIECE.findall(chunk)
    if any(unicodedata.category(c) == "Cn" for c in chunk):  # perhaps a capital in newer tables
        chunk = normalizers.Lowercase().normalize_str(chunk)
    like = "".join(c if c < "\x80" else stand_in(c) for c in chunk)
    return [chunk[m.start() : m.end()] for m in _PIECE.finditer(like)]


def byte_symbols() -> list[str]:
    """The visible character that stands for each byte in vocabulary files."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in own]
    return [chr(b) if b in own else chr(256 + rest.index(b)) for b in range(256)]


class Chunks(dict):
    """Ids of chunks without white space, as little-endian 32-bit integers.

    New chunks are encoded together: each pass joins, in every fragment at once, the
    pair that was learned first.
    """

    def __init__(self, tokenizer: str) -> None:
        spec = json.loads(tokenizer)
        vocab, end = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.names = {i: t for t, i in (vocab | special).items()}
        # A chunk holds no blank, so one before a special token's string tells it from the same letters in a text.
        self.special = {f" {t}": i.to_bytes(4, "little") for t, i in special.items()}
        self.marks = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        self.inside = np.array([vocab[c] for c in byte_symbols()], np.int64)
        self.last = np.array([vocab[c + end] for c in byte_symbols()], np.int64)

        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        codes = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], np.int64)
        self.rank = np.argsort(codes)
        self.codes, self.result = codes[self.rank], np.array([vocab[a + b] for a, b in pairs], np.int64)

        def symbols(token: str) -> list[str]:
            return [*token[: -len(end) - 1], token[-len(end) - 1 :]] if token.endswith(end) and token != end else list(token)

        together = {pair for token in vocab for s in [symbols(token)] for pair in zip(s, s[1:], strict=False)}
        self.side_by_side = np.unique(np.array([vocab[a] << 32 | vocab[b] for a, b in together if a in vocab and b in vocab], np.int64))
        self.update(self.special)

    def learn(self, chunks: list[str]) -> None:
        """Encode chunks that aren't known yet."""
        parts = [[p.encode() for p in pieces(chunk)] for chunk in chunks]
        sizes = np.array([len(p) for part in parts for p in part])
        owner = np.repeat(np.arange(len(parts)), [sum(map(len, part)) for part in parts])
        data = np.frombuffer(b"".join([p for part in parts for p in part]), np.uint8)
        tokens, ends = self.inside[data], np.cumsum(sizes) - 1
        tokens[ends] = self.last[data[ends]]
        # A fragment ends with its piece, or between bytes that no token has side by side.
        cut = ~_among(tokens[:-1] << 32 | tokens[1:], self.side_by_side)
        cut[ends[:-1]] = True
        fragment = np.r_[0, np.cumsum(cut)]
        tokens = self.merged(tokens, fragment, alive := np.ones(len(tokens), bool))
        owner, packed = owner[alive], tokens[alive].astype("<u4").tobytes()
        edges = np.searchsorted(owner, np.arange(len(parts) + 1)) * 4
        for chunk, a, b in zip(chunks, edges.tolist(), edges[1:].tolist(), strict=False):
            self[chunk] = packed[a:b]

    def merged(self, tokens: np.ndarray, fragment: np.ndarray, alive: np.ndarray) -> np.ndarray:
        """Join tokens within fragments; alive marks those that stay."""
        at, never = np.arange(len(tokens)), len(self.rank)
        while len(at) > 1:
            left, right = at[:-1], at[1:]
            pair = tokens[left] << 32 | tokens[right]
            place = np.minimum(np.searchsorted(self.codes, pair), never - 1)
            rank = np.where((self.codes[place] == pair) & (fragment[left] == fragment[right]), self.rank[place], never)
            begins = np.flatnonzero(np.r_[True, fragment[left[1:]] != fragment[left[:-1]]])
            first = np.repeat(np.minimum.reduceat(rank, begins), np.diff(np.r_[begins, len(rank)]))
            hit = np.flatnonzero((rank == first) & (rank < never))
            # In a run like aaaa every other pair is joined.
            run = np.flatnonzero(np.r_[True, np.diff(hit) > 1]) if len(hit) else hit
            hit = hit[(np.arange(len(hit)) - np.repeat(run, np.diff(np.r_[run, len(hit)]))) % 2 == 0]
            tokens[left[hit]] = self.result[rank[hit]]
            alive[right[hit]] = False
            # Fragments without a known pair are done.
            busy = np.r_[first < never, False]
            busy[1:] |= (first < never) & (fragment[left] == fragment[right])
            at = at[busy & alive[at]]
        return tokens

    def split(self, text: str | None) -> list[str]:
        """Chunks of the normalized text; strings of special tokens stay as they are, after a blank."""
        if not text:
            return []
        if not self.marks or not self.marks.search(text):
            return plain_chunks(text)
        parts = self.marks.split(text)  # every other one is a mark
        return [chunk for i, p in enumerate(parts) for chunk in ([f" {p}"] if i % 2 else plain_chunks(p))]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        split = [self.split(t) for t in texts]
        new = set().union(*split).difference(self)
        if len(self) + len(new) > MAX_KNOWN:
            self.clear()
            self.update(self.special)
            new = set().union(*split).difference(self)
        if new:
            self.learn(list(new))
        return [b"".join(map(self.__getitem__, chunks)) for chunks in split]

    def decode(self, ids: list[int]) -> str:
        return " ".join(map(self.names.__getitem__, ids))


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def plain_chunks(text: str) -> list[str]:
    # Each capital sigma becomes the same small letter, also at a word's end.
    text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
    return _CHUNK.findall(text) if _CONTROLS.search(text) else text.split()


@lru_cache(maxsize=2)
def _chunks(tokenizer: str) -> Chunks:
    return Chunks(tokenizer)


def tokenizer_text(path: str | None = None) -> str:
    """The tokenizer file's text; by default word_bpe_49k.json in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def encode_texts(docs: DataFrame, tokenizer: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the column `ids` (array of int), the encoded column `text`.

    tokenizer is the tokenizer file's text. A column already called `ids` is replaced.
    Documents are passed on a few hundred at a time, which bounds memory.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    kept = [c for c in docs.columns if c != ids]
    columns = [F.col(f"`{c}`") for c in kept]
    # Texts are most of a row's bytes, so they travel once unless they have to be converted.
    if text in kept and docs.schema[text].dataType == StringType():
        source = kept.index(text)
    else:
        source = len(kept)
        columns.append(F.col(text).cast("string").alias("_text"))
    plain = docs.select(*columns)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = _chunks(shared.value)
        for batch in batches:
            for i in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.slice(i, TEXTS_AT_ONCE)
                found = chunks.encode(part.column(source).to_pylist())
                offsets = np.cumsum([0, *(len(x) // 4 for x in found)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(offsets, pa.array(np.frombuffer(b"".join(found), "<i4")))
                yield pa.record_batch([*part.columns[: len(kept)], lists], [*kept, ids])

    schema = StructType([*plain.schema.fields[: len(kept)], StructField(ids, ArrayType(IntegerType()))])
    return plain.mapInArrow(encoded, schema)


def decode_ids(docs: DataFrame, tokenizer: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add the column `decoded`: the tokens of `ids`, special ones too, as the library joins them.

    The file names no decoder, so tokens keep their end marks and a blank stands between them.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    @F.arrow_udf(StringType())
    def joined(lists: pa.Array) -> pa.Array:
        chunks = _chunks(shared.value)
        parts = (lists[i : i + TEXTS_AT_ONCE].to_pylist() for i in range(0, len(lists), TEXTS_AT_ONCE))
        return pa.array([chunks.decode(x or []) for part in parts for x in part], pa.string())

    return docs.withColumn(decoded, joined(ids))


def encoding_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: number of tokens, digest of its ids (little-endian 32-bit) and of the text decoded from them."""
    shared = spark.sparkContext.broadcast(tokenizer_text())
    digest = lambda data: hashlib.sha256(data).hexdigest()

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = _chunks(shared.value)
        for batch in batches:
            rows = []
            for i in range(0, len(batch), TEXTS_AT_ONCE):
                for ids in chunks.encode(batch.column(1)[i : i + TEXTS_AT_ONCE].to_pylist()):
                    decoded = chunks.decode(np.frombuffer(ids, "<i4").tolist())
                    rows.append((len(ids) // 4, digest(ids), digest(decoded.encode())))
            columns = zip(*rows, strict=True) if rows else ([], [], [])
            kinds = (pa.int64(), pa.string(), pa.string())
            yield pa.record_batch([batch.column(0), *map(pa.array, columns, kinds)], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    docs = read_corpus(spark, data_dir, "documents").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return docs.mapInArrow(digested, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")

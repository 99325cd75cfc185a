import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np

from roadpulse.llm.resampling import checksums, resample

LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


def test_checksums_of_short_long_and_overlapping_spans():
    chance = np.random.default_rng(1)
    data = chance.integers(0, 256, 60_000, dtype=np.uint8)
    sizes = np.r_[1, 63, 64, 65, 128, 129, 20_000, chance.integers(1, 3000, 300)]
    starts = chance.integers(0, 40_000, len(sizes))
    got = checksums(data, starts, starts + sizes)
    assert got.tolist() == [zlib.crc32(data[a : a + n].tobytes()) for a, n in zip(starts, sizes)]


def expected(docs, target, percent, shortest, longest, buckets, min_words):
    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        runs = [" ".join(words[i : i + n]) for n in range(shortest, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(r.encode()) % buckets for r in runs]

    found = {i: features(t) for i, t in docs}
    source, wanted = Counter(b for _, f in found.values() for b in f), Counter(b for t in target for b in features(t)[1])
    s, t = sum(source.values()) + buckets, sum(wanted.values()) + buckets
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * s / ((source[b] + 1) * t))) for b in range(buckets)]
    out = {}
    for i, (words, f) in found.items():
        weight = sum(gain[b] for b in f) // len(f) if f else 0
        drawn = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        out[i] = [len(f), weight, weight + math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2**32))), None]
    able = sorted((i for i in out if found[i][0] >= min_words), key=lambda i: (-out[i][2], i))
    for place, i in enumerate(able[: percent * len(able) // 100], 1):
        out[i][3] = place
    return {i: tuple(v) for i, v in out.items()}


def test_equals_plain_resampling(spark):
    chance = np.random.default_rng(2)
    word = lambda: str(chance.choice(["Road", "straße", "7", "道路", "A", "x" * 200])) + str(chance.integers(30))
    text = lambda n: str(chance.choice([" ", "-", "\n"])).join(word() for _ in range(n))
    docs = [(i, text(int(chance.integers(0, 30)))) for i in range(300)] + [(900, None), (901, ""), (902, "?!"), (903, "end"), (904, "end")]
    target = [text(12) for _ in range(9)] + [None]
    rows = spark.createDataFrame([(i, t, 1, 2) for i, t in docs], "doc_id long, text string, rank int, bucket int")
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    for percent, shortest, longest in ((10, 1, 1), (35, 1, 3), (100, 2, 2), (0, 1, 1)):
        got = resample(rows, wanted, percent, shortest, longest, buckets=97, min_words=5).collect()
        assert len(got) == len(docs)
        assert {r.doc_id: (r.n_features, r.weight, r.score, r.rank) for r in got} == expected(docs, target, percent, shortest, longest, 97, 5)


def test_empty_tables_and_rows_without_an_id(spark):
    rows = spark.createDataFrame([(None, "a b c"), (1, "a b c"), (1, "a b c")], "doc_id long, text string")
    assert resample(rows.limit(0), rows).count() == 0
    ranks = sorted(r["rank"] for r in resample(rows, rows.limit(0), percent=100, min_words=1).collect())
    assert ranks == [1, 2, 3]

import random

from roadpulse.llm.repeated_text import without_repeats


def expected(rows, window):
    first, out = {}, {}
    texts = {i: [w for w in (t or "").replace("\n", " ").split(" ") if w] for i, t in rows}
    for i in sorted(texts):
        for k in range(len(texts[i]) - window + 1):
            first.setdefault(tuple(texts[i][k : k + window]), i)
    for i, words in texts.items():
        gone = {k + j for k in range(len(words) - window + 1) if first[tuple(words[k : k + window])] < i for j in range(window)}
        out[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    return out


def test_equals_comparing_all_windows(spark, monkeypatch):
    chance = random.Random(7)
    word = lambda: chance.choice(["é", "a", "B", "word", "ß1"]) + str(chance.randrange(50))
    shared = [[word() for _ in range(n)] for n in (12, 13, 14, 20, 60)]  # made-up passages
    rows = [(500, None), (501, ""), (502, " \n "), (503, "one two")]
    for i in range(80):
        words = [word() for _ in range(chance.randrange(40))]
        for _ in range(chance.randrange(3)):
            passage = chance.choice(shared)
            at = chance.randrange(len(passage))
            words += passage[at // 3 :] + [word() for _ in range(chance.randrange(9))]
        rows.append((i * 7 % 80, chance.choice([" ", "\n"]).join(words)))
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, part int")
    for size in (2_000_000, 400):  # everything at once, and several parts and bins
        monkeypatch.setattr("roadpulse.llm.repeated_text.BIN_HASHES", size)
        monkeypatch.setattr("roadpulse.llm.repeated_text.PART_BYTES", size)
        got = {r.doc_id: (r.n_words, r.n_removed, r.text_left) for r in without_repeats(docs).collect()}
        assert got == expected(rows, 13)
    assert without_repeats(docs.limit(0)).count() == 0


def test_missing_and_repeated_ids_and_taken_names(spark, monkeypatch):
    monkeypatch.setattr("roadpulse.llm.repeated_text.PART_BYTES", 100)
    text = " ".join(f"w{i}" for i in range(15))
    rows = [(1, text, "a"), (1, text, "b"), (2, text + " end", "c"), (None, "new " + text, "d"), (None, None, "e"), (0, "w1", None)]
    got = without_repeats(spark.createDataFrame(rows, "doc_id int, text string, n_words string"))
    assert got.columns == ["doc_id", "text", "n_words", "n_removed", "text_left"]
    assert sorted(tuple(r)[2:] for r in got.collect()) == sorted([(15, 0, text), (15, 0, text), (16, 15, "end"), (16, 15, "new"), (0, 0, ""), (1, 0, "w1")])

import random

from roadpulse.llm.decontamination import leaks


def test_finds_exact_and_edited_passages_only(spark):
    chance = random.Random(3)
    text = lambda n: [f"w{chance.randrange(3000)}" for _ in range(n)]
    items = [text(n) for n in (3, 14, 25, 25, 40, 59)]  # made-up benchmark items
    docs, planted = [(1000, None), (1001, ""), (1002, "w1")], set()
    for i in range(120):
        words = text(chance.randrange(5, 200))
        if i % 3 == 0:
            k = chance.randrange(len(items))
            passage = [w.upper() for w in items[k]]
            if len(passage) >= 40 and i % 2:
                passage[0] = "other"  # one of 36 shingles or fewer differs
            at = chance.randrange(len(words) + 1)
            words[at:at] = passage
            planted.add((i, k))
        docs.append((i, "\n".join(words)))
    table = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, item_id string")
    bench = spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(items)] * 2 + [(99, None), (98, "")], "item_id int, text string")
    found = leaks(table, bench).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == sorted(planted)
    assert all(r.similarity >= 0.8 for r in found)
    assert leaks(table, bench.limit(0)).count() == leaks(table.limit(0), bench).count() == 0


def test_documents_shorter_than_an_item(spark):
    item = [f"w{i}" for i in range(50)]  # made-up benchmark item
    texts = [item[:-1], item[1:], item[5:45], item[:41], item[:40], item[:4], ["x"] * 49]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = leaks(docs, spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")).collect()
    assert {r.doc_id: (round(r.similarity * 46), r.first_word, r.n_words) for r in found} == {0: (45, 0, 49), 1: (45, 0, 49), 3: (37, 0, 41)}

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from roadpulse.llm.line_rules import without_common_lines, word_measures, words_left


def measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    covered = {i + k for i in range(len(words) - 7) if runs[tuple(words[i : i + 8])] > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered)


def test_measures_equal_plain_python(spark):
    chance = random.Random(10)
    texts = [None, "", " \n\t", "one", "a " * 8, "a " * 9, "a b c d e f g h " * 3, "x\ny\nx\n\n \nx", "é#*$ <b>|&% z\x1cq"]
    texts += ["".join(chance.choice(["a", "b ", "\n", " c", "\t"]) for _ in range(chance.randrange(200))) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = word_measures(docs).orderBy("doc_id").collect()
    assert [tuple(r)[2:] for r in rows] == [measures(t) for t in texts]


def test_common_lines_of_a_host_go(spark):
    rows = [(i, "big" if i < 40 else None, f"Own line {'x' * i}\n  READ more 1{i:02}\nend {'q' * i}") for i in range(80)]
    docs = spark.createDataFrame([*rows, (99, "big", None), (98, "big", "read  MORE 770"), (97, "small", "read more 770")], "doc_id long, source string, text string")
    left = {r.doc_id: r.text_left for r in without_common_lines(docs, least_documents=10).collect()}
    assert left == {i: t.replace(f"  READ more 1{i:02}\n", "") for i, _, t in rows} | {99: None, 98: "", 97: "read more 770"}
    assert without_common_lines(docs.where(F.lit(False))).count() == 0


def test_a_large_host_has_the_same_limit(spark):
    rows = [(i, "big", f"own {'x' * i}\n" + ("Read more\nread MORE" if i < 10 else "Nine times" if i < 19 else "")) for i in range(300)]
    docs = spark.createDataFrame([*rows, (5, "big", None), (5, "other", "read more")], "doc_id long, source string, text string")
    left = {(r.source, r.text): r.text_left for r in without_common_lines(docs).collect()}
    assert left == {(host, t): t and t.replace("\nRead more\nread MORE", "") if host == "big" else t for _, host, t in [tuple(r) for r in docs.collect()]}
    counts = sorted((r.doc_id, r.source, r.n_words, r.n_words_left) for r in words_left(docs).collect())
    assert counts == sorted((r.doc_id, r.source, len((r.text or "").split()), len((left[r.source, r.text] or "").split())) for r in docs.collect())

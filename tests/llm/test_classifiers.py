"""Language and quality models on made-up texts, with held-out accuracy."""

import random

import pyarrow as pa

from roadpulse.llm import language, personal_data, quality

SYLLABLES = {"one": ["ka", "to", "mi", "ru"], "two": ["sch", "ein", "öl", "ung"], "three": ["eau", "oi", "ç", "ment"]}


def words(chance, syllables, n):
    return " ".join("".join(chance.choice(syllables) for _ in range(chance.randrange(1, 4))) for _ in range(n))


def test_languages_of_texts_never_seen(spark):
    chance = random.Random(5)
    rows = [(i, words(chance, SYLLABLES[lang], chance.randrange(3, 60)), lang) for i in range(600) for lang in [chance.choice(list(SYLLABLES))]]
    docs = spark.createDataFrame([(i, t, lang, 1) for i, t, lang in rows], "doc_id long, text string, lang string, score int")
    model = language.fit(docs.where("doc_id < 400"), docs["doc_id"])
    found = language.predict(docs.where("doc_id >= 400"), model).collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 0.98 * len(found)
    odd = spark.createDataFrame([(None,), ("",), ("12 !",)], "text string")
    assert {(r.lang_pred, r.score, r.accepted) for r in language.predict(odd, model).collect()} == {("und", 0.0, False)}
    untaught = language.fit(docs.limit(0), docs["doc_id"])
    assert {(r.lang_pred, r.score, r.accepted) for r in language.predict(docs, untaught).collect()} == {("und", 0.0, False)}


def test_a_language_does_not_depend_on_the_next_text():
    texts = ["schein", "eau", "katomi"]
    features = lambda some: [(found.tolist(), shares.tolist()) for found, shares in language.text_features(pa.array(some))]
    assert features(texts) == [features([t])[0] for t in texts]


def test_without_labels_all_documents_stay(spark):
    docs = spark.createDataFrame([(1, "a b", "s"), (2, None, None)], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert quality.good_documents(docs, labels).count() == 2
    assert quality.good_documents(docs.limit(0), labels).count() == 0


def test_numbers_of_thousands_of_digits():
    # Made-up addresses: parts may have any number of leading zeros.
    spans = personal_data.pattern_spans(f"{'0' * 5000}1.2.3.4 and {'9' * 5000}.2.3.4")
    assert spans == [("ip", 0, 5007)]


def test_bad_documents_go_and_good_ones_stay(spark):
    chance = random.Random(8)
    rows = []
    for i in range(900):
        bad = i % 4 == 0
        text = words(chance, SYLLABLES["one"], 40) + (" awful" if bad else "")
        rows.append((i, text if i else None, "en", f"host{i % 3}", len(text)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    labels = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(600)] * 2 + [(601, None, None)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in quality.good_documents(docs, labels).collect()} - {0}
    assert kept == {i for i in range(1, 900) if i % 4}


def test_personal_data_in_other_forms(spark):
    text = "call +1 (377) 555-0271 or (377) 555-0271; mail bo.x@ex.com, not 1.2.3 or 1234567890"
    docs = spark.createDataFrame([(i, text.replace("0271", f"{i:04}")) for i in range(60)] + [(99, None), (98, "")], "doc_id long, text string")
    field = personal_data.fit(docs, docs["doc_id"])
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(docs, field).collect()}
    assert masked[7].startswith("call <phone> or ") and "mail <email>, not 1.2.3 or" in masked[7]
    assert masked[99] is None and masked[98] == ""
    # Made-up number and address that share digits: nothing of either stays.
    overlapping = spark.createDataFrame([(1, "Tel +49 30 1234567 4711bob@x.com now")], "doc_id long, text string")
    assert personal_data.mask_personal_data(overlapping, field).first().text == "Tel <phone><email> now"
    again = personal_data.Field(field.features, field.chain, 6.0)  # repeats must agree
    spans = personal_data.pattern_spans(text)
    assert ("phone", 26, 40) in personal_data.added_spans(text, spans, again)


def test_personal_data_is_masked_in_one_python_step(spark):
    docs = spark.createDataFrame([(1, "Tel +49 30 1234567 now", 22)], "doc_id long, text string, n_chars long")  # a made-up number
    masked = personal_data.mask_personal_data(docs, personal_data.fit(docs, docs["doc_id"]))
    assert masked._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    assert tuple(masked.first()) == (1, "Tel <phone> now", 15)

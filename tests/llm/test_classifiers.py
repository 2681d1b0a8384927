import math
import zlib

import pytest
from rows import ODD, documents

from clinicflow.llm import languages, quality_classifier
from clinicflow.llm.languages import document_languages, predict, predictions
from clinicflow.llm.quality_classifier import quality_scores, scored_documents
from clinicflow.llm.samples import labelled_sample


def test_held_out_quality(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    found = scored_documents(spark, folder).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in found)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in found)
    for label in (0, 1):
        own = [r.predicted for r in found if r.held_out and labels.get(r.doc_id) == label]
        assert sum(p == label for p in own) > 0.88 * len(own)


def test_quality_of_odd_rows_and_without_labels(spark):
    rows = documents(spark, ODD)
    none = quality_classifier.train(rows.selectExpr("doc_id", "text", "1 AS label"))
    assert {r.score for r in rows.select(quality_scores("text", none).alias("score")).collect()} == {0.5}
    few = quality_classifier.train(rows.selectExpr("doc_id", "text", "CAST(doc_id % 2 AS int) AS label"))
    assert all(0 <= r.score <= 1 for r in rows.select(quality_scores("text", few).alias("score")).collect())


def test_held_out_languages(spark, sf01):
    rows = {r.doc_id: r for r in spark.read.parquet(f"{sf01}/documents.parquet").collect()}
    found = document_languages(spark, sf01).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in found)
    own = [r for r in found if r.held_out]
    assert sum(r.lang_pred == rows[r.doc_id].lang for r in own) > 0.98 * len(own)


def test_texts_without_letters_have_no_language(spark):
    rows = [(i, t, "en" if i % 2 else "de") for i, t in enumerate(["the cat and the dog", "der Hund und die Katze"] * 5)]
    labelled = spark.createDataFrame([(i, t, "en" if "the" in t else "de") for i, t, _ in rows], "doc_id long, text string, label string")
    model = languages.train(labelled)
    assert predict("the dog", model)[0] == "en" and predict("die Katze " * 100_000, model)[0] == "de"
    assert {predict(t, model) for t in (None, "", " 12 ½ !_", "²³")} == {("und", 0.0)}
    assert predict("the", languages.train(labelled.limit(0))) == ("und", 0.0)


def test_batches_score_like_single_ngrams(spark, monkeypatch):
    """Adding up the log probabilities of all n-grams one by one gives the same languages and scores."""
    known = {"de": "der Hund und die Katze schlafen", "fr": "le chien et le chat dorment", "en": "the dog and the cat sleep"}
    model = languages.train(spark.createDataFrame([(i, t, k) for i, (k, t) in enumerate(known.items())], "doc_id long, text string, label string"))
    texts = ["dog, und chat!", None, "Katze", "", "le the der " * 50, "42", "ç", *known.values()]

    def plain(text):
        letters = " " + " ".join("".join(c if c.isalpha() else " " for c in (text or "").lower()).split()) + " "
        if not letters.strip():
            return "und", 0.0
        grams = [letters[at : at + n] for n in (1, 2, 3) for at in range(len(letters) - n + 1)]
        total = [sum(float(model.log_probability[languages._buckets(g)[-1]][k]) for g in grams) for k in range(len(known))]
        return model.languages[total.index(max(total))], 1 / sum(math.exp(t - max(total)) for t in total)

    for products in (languages.PRODUCTS, 10):
        monkeypatch.setattr(languages, "PRODUCTS", products)
        found = predictions(texts, model)
        assert list(found["language"]) == [plain(t)[0] for t in texts]
        assert list(found["score"]) == pytest.approx([plain(t)[1] for t in texts])


def test_signals_late_in_long_texts_are_learnt(spark):
    """All texts begin alike; only their second halves tell the labels apart."""
    start, late = "the same start of all texts " * 2000, {"de": "der Hund und die Katze ", "fr": "le chien avec un chat "}
    rows = [(i, start + late[label] * 2500, label) for i in range(6) for label in late]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, label string")
    sample = labelled_sample(labelled, 100, 4000)
    assert len(sample) == 12 and all(3500 < len(t) < 4100 for t in sample["text"])
    model = languages.train(labelled)
    assert [predict(late[label], model)[0] for label in late] == list(late)

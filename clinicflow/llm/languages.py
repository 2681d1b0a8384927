"""Telling the language of a text by naive Bayes over hashed character n-grams."""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from clinicflow.llm.samples import labelled_sample, remainder
from clinicflow.llm.tables import read_table

SAMPLE_DOCUMENTS = 8000  # labelled texts that the model is fitted on, over all languages
SAMPLE_CHARACTERS = 4000  # of each of them
BUCKETS = 1 << 15
NGRAMS = (1, 2, 3)
BLOCK = 1 << 18  # characters looked at together, to bound memory
PRODUCTS = 1 << 22  # numbers multiplied together, to bound memory
UNKNOWN = "und"
NO_LETTERS = re.compile(r"[\W\d_]+")


class LanguageModel(NamedTuple):
    languages: list[str]
    log_probability: np.ndarray  # one row for each bucket, one column for each language


def _buckets(text: str) -> np.ndarray:
    """The hashed n-grams of a text of letters and single spaces."""
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), "<u4").astype(np.uint64)
    found = []
    for n in NGRAMS:
        mixed = np.full(max(0, len(codes) - n + 1), n, np.uint64)
        for k in range(n):
            mixed = (mixed ^ codes[k : k + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
        found.append((mixed >> np.uint64(49)).astype(np.int64) % BUCKETS)
    return np.concatenate(found)


def _blocks(text: str | None):
    """A text's n-grams, block by block, in lower case with everything but letters as one space."""
    letters = NO_LETTERS.sub(" ", (text or "").lower())
    if any(map(str.isalpha, letters)):
        letters = f" {letters.strip()} "
        for at in range(0, len(letters), BLOCK):
            yield _buckets(letters[at : at + BLOCK])


def train(labelled: DataFrame, documents: int = SAMPLE_DOCUMENTS, characters: int = SAMPLE_CHARACTERS) -> LanguageModel:
    """Fit on a bounded sample of rows with ``doc_id``, ``text`` and ``label`` (the language)."""
    sample = labelled_sample(labelled.where("label IS NOT NULL AND text IS NOT NULL"), documents, characters)
    languages = sorted(sample["label"].unique())
    counts = np.ones((BUCKETS, len(languages)))
    for column, language in enumerate(languages):
        for text in sample["text"][sample["label"] == language]:
            for found in _blocks(text):
                counts[:, column] += np.bincount(found, minlength=BUCKETS)
    return LanguageModel(languages, np.log(counts / counts.sum(axis=0)).astype(np.float32))


def log_probabilities(texts: Sequence[str | None], model: LanguageModel) -> np.ndarray:
    """Log probability of every text in each language; 0 in all of them for a text without a letter.

    The texts' n-gram counts are the rows of a sparse matrix, which is
    multiplied with the model's. Large batches are multiplied in several steps.
    """
    totals = np.zeros((len(texts), len(model.languages)))
    rows, buckets, counts, entries = [], [], [], 0

    def multiply():
        starts = np.cumsum([0, *map(len, buckets[:-1])])
        products = np.concatenate(counts)[:, None] * model.log_probability[np.concatenate(buckets)]
        np.add.at(totals, rows, np.add.reduceat(products, starts))

    for row, text in enumerate(texts):
        for found in _blocks(text):
            count = np.bincount(found, minlength=BUCKETS)
            rows.append(row)
            buckets.append(np.flatnonzero(count))
            counts.append(count[buckets[-1]])
            entries += len(buckets[-1])
            if entries * len(model.languages) > PRODUCTS:
                multiply()
                rows, buckets, counts, entries = [], [], [], 0
    if rows:
        multiply()
    return totals


def predictions(texts: Sequence[str | None], model: LanguageModel) -> pd.DataFrame:
    """The likeliest ``language`` of each text and its probability as ``score``; ``und`` and 0 if it has no letter."""
    if not model.languages:
        return pd.DataFrame({"language": [UNKNOWN] * len(texts), "score": 0.0})
    totals = log_probabilities(texts, model)
    known = totals.any(axis=1)
    best = np.array(model.languages, object)[totals.argmax(axis=1)]
    score = 1 / np.exp(totals - totals.max(axis=1, keepdims=True)).sum(axis=1)
    return pd.DataFrame({"language": np.where(known, best, UNKNOWN), "score": np.where(known, score, 0.0)})


def predict(text: str | None, model: LanguageModel) -> tuple[str, float]:
    """Language and score of a single text."""
    return tuple(predictions([text], model).iloc[0])


def predicted_languages(text: str, model: LanguageModel):
    """Column of ``language`` and ``score`` for the texts in column ``text``.

    The model goes to the executors once. Its size is fixed by the number of
    buckets and languages: 128 KB for each language.
    """
    sent = SparkSession.active().sparkContext.broadcast(model)

    @pandas_udf("language string, score double")
    def of(texts: pd.Series) -> pd.DataFrame:
        return predictions(texts, sent.value)

    return of(F.col(text))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, learnt from four fifths of them.

    Rows without an id are never learnt from.
    """
    documents = read_table(spark, source_dir, "documents")
    held_out = F.coalesce(remainder("doc_id", 5) == 0, F.lit(False))
    learnt = documents.where(~held_out & F.col("doc_id").isNotNull()).select("doc_id", "text", F.col("lang").alias("label"))
    found = documents.select("doc_id", held_out.alias("held_out"), predicted_languages("text", train(learnt)).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score")

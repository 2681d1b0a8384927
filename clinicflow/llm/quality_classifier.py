"""Judging text quality by which of two compression dictionaries suits a text better."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from clinicflow.llm.samples import labelled_sample, remainder
from clinicflow.llm.tables import read_table

SAMPLE_DOCUMENTS = 6000  # labelled texts that the dictionaries and the calibration are fitted on
SAMPLE_CHARACTERS = 8000  # of each of them
DICTIONARY_BYTES = 64 * 1024
BLOCK_BYTES = 1024  # texts are compressed in blocks, so a dictionary matters as much at the end as at the start
LEVEL = 3


class QualityModel(NamedTuple):
    good: bytes
    bad: bytes
    slope: float
    offset: float


def _dictionary(texts: list[bytes]) -> bytes:
    """A dictionary of the phrases that the texts' blocks share, or their plain end if there are too few."""
    blocks = [t[at : at + BLOCK_BYTES] for t in texts for at in range(0, len(t), BLOCK_BYTES)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, blocks).as_bytes()
    except zstandard.ZstdError:
        return b"".join(texts)[-DICTIONARY_BYTES:]


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    options = {"write_content_size": False, "write_dict_id": False}
    if not dictionary:
        return zstandard.ZstdCompressor(level=LEVEL, **options)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(dictionary), **options)


class Differences:
    """How much smaller texts get with the good dictionary than with the bad one, from -1 to 1."""

    def __init__(self, good: bytes, bad: bytes):
        self.good, self.bad = _compressor(good), _compressor(bad)

    def of(self, text: str | None) -> float:
        data, good, bad = (text or "").encode(), 0, 0
        for at in range(0, len(data), BLOCK_BYTES):
            block = data[at : at + BLOCK_BYTES]
            good += len(self.good.compress(block))
            bad += len(self.bad.compress(block))
        return (bad - good) / (bad + good) if data else 0.0


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a weighted logistic regression on one number, lightly held towards zero."""
    design, beta = np.column_stack([x, np.ones_like(x)]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        gradient = design.T @ (weight * (y - p)) - 1e-3 * beta
        curvature = (design * (weight * p * (1 - p))[:, None]).T @ design + 1e-3 * np.eye(2)
        step = np.linalg.solve(curvature, gradient)
        beta += np.clip(step, -20, 20)
        if np.abs(step).max() < 1e-8:
            break
    return float(beta[0]), float(beta[1])


def train(labelled: DataFrame, documents: int = SAMPLE_DOCUMENTS, characters: int = SAMPLE_CHARACTERS) -> QualityModel:
    """Fit on a bounded sample of rows with ``doc_id``, ``text`` and ``label`` (1 good, 0 bad).

    Half of the sample gives the dictionaries, the other half turns size
    differences into probabilities, both labels counting alike. Without rows
    of both labels every text gets 0.5.
    """
    sample = labelled_sample(labelled.where("label IN (0, 1) AND text IS NOT NULL"), documents, characters)
    sample = sample.sample(frac=1, random_state=0).reset_index(drop=True)
    if sample["label"].nunique() < 2:
        return QualityModel(b"", b"", 0.0, 0.0)
    first = sample.index % 2 == 0
    good, bad = (_dictionary([t.encode() for t in sample["text"][first & (sample["label"] == label)]]) for label in (1, 0))
    rest = sample[~first]
    differences = Differences(good, bad)
    x = np.array([differences.of(t) for t in rest["text"]])
    y = rest["label"].to_numpy(float)
    weight = np.where(y == 1, 0.5 / max(y.sum(), 1), 0.5 / max((1 - y).sum(), 1)) * len(y)
    return QualityModel(good, bad, *_logistic(x, y, weight))


def quality_scores(text: str, model: QualityModel):
    """Column of the probability, from 0 to 1, that the text in column ``text`` is good."""

    @pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        differences = Differences(model.good, model.bad)
        for texts in batches:
            x = np.array([differences.of(t) for t in texts], float)
            yield pd.Series(1 / (1 + np.exp(-np.clip(model.slope * x + model.offset, -500, 500))))

    return score(F.col(text))


def scored_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labels of two thirds of them.

    Rows without an id are never learnt from; null texts score like empty ones.
    """
    documents = read_table(spark, source_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, source_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    held_out = F.coalesce(remainder("doc_id", 3) == 1, F.lit(False))
    model = train(documents.join(labels.where(~held_out), "doc_id"))
    scored = documents.select("doc_id", held_out.alias("held_out"), quality_scores("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))

"""Bounded samples of labelled texts for fitting classifiers."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def remainder(doc_id: str, parts: int):
    """crc32 of a document's id as text, modulo ``parts``; null for rows without an id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts


PIECES = 8  # of a long text, spread over its whole length


def spread_pieces(text: str, characters: int, seed: int):
    """Column ``text`` cut to ``characters``: one piece from each eighth of a longer text, at a hashed place."""
    length, piece = F.length(text), characters // PIECES
    part = F.expr(f"length({text}) div {PIECES}")

    def cut(k: int):
        start = k * part + F.pmod(F.xxhash64(F.lit(seed + k), "doc_id"), part - piece + 1)
        return F.substring(F.col(text), start.cast("int") + 1, F.lit(piece))

    return F.when(length <= characters, F.col(text)).otherwise(F.concat_ws("\n", *[cut(k) for k in range(PIECES)]))


def labelled_sample(rows: DataFrame, documents: int, characters: int, seed: int = 5) -> pd.DataFrame:
    """About ``documents`` texts spread evenly over the labels, at most ``characters`` of each, for the driver.

    ``rows`` has ``doc_id``, ``text`` and ``label``. Rows are drawn by a hash of
    the id and sorted, so reruns agree. Longer texts give pieces from all over
    their length. Labels with few rows give all they have; twice ``documents``
    is never exceeded, even if one row is repeated without end.
    """
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if not counts:
        return pd.DataFrame({"label": [], "text": []})
    share = documents / len(counts)
    chance = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) / float(1 << 53)
    drawn = None
    for label, count in counts.items():
        mine = (F.col("label") == F.lit(label)) & (chance < share / count)
        drawn = mine if drawn is None else drawn | mine
    sample = rows.where(drawn).select("label", spread_pieces("text", characters, seed).alias("text")).limit(2 * documents).toPandas()
    return sample.sort_values(["label", "text"], ignore_index=True)

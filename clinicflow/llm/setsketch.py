"""Near-duplicate documents by the share of word sequences that they have in common.

Texts are compared as sets of shingles. A SetSketch stands for each set: it
keeps, in every register, how early the first of the set's elements comes there
in a random order, on a logarithmic scale. Similar sets agree in most
registers, so texts that agree in a whole band of registers are candidates. The
sketches' joint likelihood tells which of these are worth comparing, and the
full sets decide.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import BinaryType, BooleanType, LongType, StructType

from clinicflow.llm.tables import keyed, read_table
from clinicflow.operators import connected_components
from clinicflow.sources.checkpoints import saved

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 85
REGISTERS = 512
BASE = 1.1  # a register's value grows by one when the first element comes earlier by this factor
RATE = 20.0  # elements per unit of time and register; keeps the values of single elements above zero
# Texts are candidates if all registers of one band agree. Of pairs at the similarity looked for,
# one in four million agrees in no band.
BANDS, BAND_REGISTERS = 48, 8
# Estimates scatter by about 0.016 at that similarity; pairs estimated this much lower are still compared.
MARGIN = 0.08
BLOCK = 1024  # sketches that one task compares with each other at once
MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def _mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finisher of SplitMix64)."""
    values = (values ^ (values >> np.uint64(30))) * MIX[1]
    values = (values ^ (values >> np.uint64(27))) * MIX[2]
    return values ^ (values >> np.uint64(31))


def shingles(text: str | None, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles.

    A-Z count as a-z, and white space only separates words. A text of fewer
    words is one shingle; one without words, or null, has none.
    """
    found = (text or "").encode().lower().split()
    if len(found) < words:
        return np.array([xxhash.xxh64_intdigest(b" ".join(found))] if found else [], np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, found), np.uint64, len(found))
    count = len(found) - words + 1
    joined = hashes[:count]
    for k in range(1, words):
        joined = joined * MIX[0] + hashes[k : k + count]
    return np.unique(_mixed(joined))


def registers(elements: np.ndarray) -> np.ndarray:
    """The SetSketch of a set that is not empty.

    Every element comes at random times, each time in a random register. Times
    are drawn in order, until the next ones are too late to be the first
    anywhere, so large sets take little more than one draw for each element.
    """
    first = np.full(REGISTERS, np.inf)
    at, drawn = np.zeros(len(elements)), 0
    with np.errstate(over="ignore"):
        while len(elements):
            draws = np.arange(drawn + 1, drawn + 2 + 3 * REGISTERS // len(elements), dtype=np.uint64)
            drawn += len(draws)
            bits = _mixed(elements[:, None] + draws * MIX[0])
            waits = -np.log1p(-((bits >> np.uint64(11)) / 2.0**53)) / (RATE * REGISTERS)
            times = at[:, None] + np.cumsum(waits, axis=1)
            np.minimum.at(first, (bits % np.uint64(REGISTERS)).astype(np.int64).ravel(), times.ravel())
            early = times[:, -1] < first.max()
            elements, at = elements[early], times[early, -1]
    return np.clip(np.floor(1 - np.log(first) / math.log(BASE)), 0, 255).astype(np.uint8)


def similarity(size_a, size_b, above, below) -> np.ndarray:
    """Most likely Jaccard similarity of sets of known sizes.

    ``above`` and ``below`` count the registers in which the first sketch is
    larger and smaller; all arguments may be arrays.
    """
    a, b = size_a / (size_a + size_b), size_b / (size_a + size_b)
    equal = REGISTERS - above - below
    part = lambda x: -np.log1p(-np.clip(x, 1e-12, 1) * (BASE - 1) / BASE) / math.log(BASE)

    def likelihood(j):
        up, down = part(a - b * j), part(b - a * j)
        return above * np.log(up) + below * np.log(down) + equal * np.log(np.clip(1 - up - down, 1e-12, 1))

    low, high = np.zeros(np.shape(above)), np.minimum(a / b, b / a) * np.ones(np.shape(above))
    for _ in range(24):  # the likelihood has one peak
        third = (high - low) / 3
        left = likelihood(low + third) > likelihood(high - third)
        low, high = np.where(left, low, low + third), np.where(left, high - third, high)
    return (low + high) / 2


@pandas_udf(StructType().add("n_shingles", LongType()).add("digest", BinaryType()).add("registers", BinaryType()))
def _sketches(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for text in texts:
        found = shingles(text)
        rows.append((len(found), xxhash.xxh3_128_digest(found.tobytes()), registers(found).tobytes()) if len(found) else (0, None, None))
    return pd.DataFrame(rows, columns=["n_shingles", "digest", "registers"])


@pandas_udf(BooleanType())
def _likely(size_a: pd.Series, size_b: pd.Series, sketch_a: pd.Series, sketch_b: pd.Series) -> pd.Series:
    if not len(size_a):
        return pd.Series([], dtype=bool)
    a, b = (np.frombuffer(b"".join(s), np.uint8).reshape(-1, REGISTERS) for s in (sketch_a, sketch_b))
    found = similarity(size_a.to_numpy(), size_b.to_numpy(), (a > b).sum(axis=1), (a < b).sum(axis=1))
    return pd.Series(found >= SIMILARITY_PERCENT / 100 - MARGIN)


def _alike(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sets of shingles are similar."""
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= SIMILARITY_PERCENT * (len(a) + len(b) - common)


@pandas_udf(BooleanType())
def _similar(sets_a: pd.Series, sets_b: pd.Series) -> pd.Series:
    return pd.Series([_alike(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)) for a, b in zip(sets_a, sets_b, strict=True)], dtype=bool)


@pandas_udf(BinaryType())
def _full_sets(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: shingles(text).tobytes())


def _compare_blocks(rows: pd.DataFrame) -> pd.DataFrame:
    """Links that join differently labelled sets between two blocks of one bucket, or within one block.

    Sets that are joined share a label from then on and are not compared any
    more, so there are always fewer links than sets.
    """
    sketches = np.frombuffer(b"".join(rows["registers"]), np.uint8).reshape(-1, REGISTERS)
    ids, labels, sizes, blocks = (rows[c].to_numpy(copy=True) for c in ("id", "label", "n_shingles", "block"))
    sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"]]
    within = rows["low"].iat[0] == rows["high"].iat[0]
    found = []
    for at in range(len(rows)) if within else np.flatnonzero(blocks == rows["low"].iat[0]):
        others = np.flatnonzero((labels != labels[at]) & ((ids > ids[at]) if within else (blocks != blocks[at])))
        near = sketches[others]
        above, below = (sketches[at] > near).sum(axis=1), (sketches[at] < near).sum(axis=1)
        agree = above + below < 0.3 * REGISTERS  # sets within the margin differ in fewer registers
        others, above, below = others[agree], above[agree], below[agree]
        if len(others):
            for other in others[similarity(sizes[at], sizes[others], above, below) >= SIMILARITY_PERCENT / 100 - MARGIN]:
                if labels[other] != labels[at] and _alike(sets[at], sets[other]):
                    found.append((max(ids[at], ids[other]), min(ids[at], ids[other])))
                    labels[labels == labels[other]] = labels[at]
    return pd.DataFrame(found, columns=["a", "b"], dtype="int64")


def _both(pairs: DataFrame, table: DataFrame, *columns: str) -> DataFrame:
    """Add columns of ``table`` for both sides of each pair, ending in ``_a`` and ``_b``."""
    for side in ("a", "b"):
        pairs = pairs.join(table.select(F.col("id").alias(side), *[F.col(c).alias(f"{c}_{side}") for c in columns]), side)
    return pairs


def _with_shingles(ids: DataFrame, sets: DataFrame, documents: DataFrame) -> DataFrame:
    """The full sets of shingles of some texts: ``id`` and ``shingles``."""
    wanted = ids.distinct().join(sets.select("id", "key"), "id")
    return saved(documents.join(wanted, "key").select("id", _full_sets("row.text").alias("shingles")))


def _links(sets: DataFrame, documents: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that connect all sets within reach of each other over similar ones.

    Sets meet in buckets, one for each band of registers. In every bucket all
    are compared with its most typical one, that which meets the most others
    anywhere. This joins large groups of near copies with few comparisons.
    What is then still apart in a bucket is compared with each other, by
    sketches and in blocks of bounded size, so no link is lost, and what leaves
    a task are links that join groups, not pairs.
    """
    band = lambda k: F.xxhash64(k, F.expr(f"substring(registers, {BAND_REGISTERS} * band + 1, {BAND_REGISTERS})"))
    bands = sets.select("id", "registers", F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1))).alias("band")).select("id", band(F.col("band")).alias("bucket"))
    shared = bands.groupBy("bucket").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    met = saved(bands.join(shared, "bucket"))
    popular = saved(met.groupBy("id").agg(F.sum("members").alias("popularity")))
    centres = met.join(popular, "id").groupBy("bucket").agg(F.max(F.struct("popularity", "id")).getField("id").alias("centre"))
    around = saved(met.join(saved(centres), "bucket").where("id != centre"))
    pairs = around.select(F.greatest("id", "centre").alias("a"), F.least("id", "centre").alias("b")).distinct()
    likely = _both(pairs, sets, "n_shingles", "registers").where(_likely("n_shingles_a", "n_shingles_b", "registers_a", "registers_b"))
    likely = saved(likely.select("a", "b"))
    full = _with_shingles(likely.select(F.explode(F.array("a", "b")).alias("id")), sets, documents)
    links = connected_components(_both(likely, full, "shingles").where(_similar("shingles_a", "shingles_b")).select("a", "b"))

    labels = links.select(F.col("a").alias("id"), F.col("b").alias("label"))
    labelled = saved(around.join(labels, "id", "left").select("bucket", "id", F.coalesce("label", "id").alias("label")))
    apart = labelled.groupBy("bucket").agg(F.min("label").alias("first"), F.max("label").alias("last"), F.count(F.lit(1)).alias("members"))
    rest = saved(labelled.join(saved(apart.where("first < last")), "bucket"))
    full = _with_shingles(rest.select("id"), sets, documents)
    rest = rest.join(full.join(sets.select("id", "n_shingles", "registers"), "id"), "id")
    blocks = F.ceil(F.col("members") / BLOCK)
    placed = rest.withColumn("block", F.pmod(F.xxhash64("id"), blocks)).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    ranged = placed.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    further = ranged.groupBy("bucket", "low", "high").applyInPandas(_compare_blocks, "a long, b long")
    return links.unionByName(further)


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """``key``, ``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Takes rows as :func:`~clinicflow.llm.tables.keyed` gives them. Documents
    are linked if at least ``SIMILARITY_PERCENT`` of their distinct shingles
    are common to both; ``component_id`` is the smallest ``doc_id`` reachable
    over links, the document's own included. Texts with equal sets are compared
    once. Null texts and those without words are linked with nothing. Rows
    without a ``doc_id`` are grouped like others but never name a group. An
    empty table gives an empty result.
    """
    marked = saved(documents.select("key", "row.doc_id", _sketches("row.text").alias("sketch")).select("key", "doc_id", "sketch.*"))
    same = marked.where("digest IS NOT NULL").groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.min("key").alias("key"), F.first("n_shingles").alias("n_shingles"), F.first("registers").alias("registers")
    )
    sets = saved(same.withColumn("id", F.monotonically_increasing_id()))
    roots = connected_components(_links(sets, documents)).select(F.col("a").alias("id"), F.col("b").alias("root"))
    rooted = saved(sets.join(roots, "id", "left").select("digest", "first_id", F.coalesce("root", "id").alias("root")))
    named = saved(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")))
    groups = saved(rooted.join(named, "root").select("digest", "component_id"))
    alone = F.when(F.col("digest").isNull(), F.col("doc_id"))
    return marked.join(groups, "digest", "left").select("key", "doc_id", "n_shingles", F.coalesce("component_id", alone).alias("component_id"))


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate group of every document, and whether it is the one to keep of its group."""
    groups = near_duplicate_groups(keyed(read_table(spark, source_dir, "documents")))
    return groups.select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)).alias("kept"))

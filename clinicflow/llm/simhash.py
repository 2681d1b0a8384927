"""Near-duplicate documents by SimHash fingerprints that differ in few bits."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from clinicflow.llm.tables import read_table
from clinicflow.operators import connected_components
from clinicflow.sources.checkpoints import saved

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
BLOCK = 1 << 16  # shingles whose bits are counted at once, to bound memory


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text, as a signed integer.

    A-Z count as a-z, and white space only separates words. A bit is set if
    it is set in over half of the shingles' hashes, repeats included. A text
    of fewer words than a shingle is one shingle; one without words gives 0.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    shingles = zip(*(found[k:] for k in range(words)), strict=False) if len(found) > words else [found]
    count = max(1, len(found) - words + 1)
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), HASH_SEED) for s in shingles), np.uint64, count)
    ones = np.zeros(64, np.int64)
    for start in range(0, count, BLOCK):
        block = hashes[start : start + BLOCK].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def fingerprints(text: str, words: int = SHINGLE_WORDS):
    """Column of the fingerprints of the texts in column ``text``."""

    @pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, words) for t in texts], dtype="int64")

    return of(F.col(text))


def _flips(bits: int) -> list[int]:
    """All 64-bit masks with exactly ``bits`` set bits, as signed integers."""
    masks = (sum(1 << k for k in at) for at in combinations(range(64), bits))
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def close_fingerprints(distinct: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints within ``max_distance`` bits of each other.

    ``distinct`` holds each fingerprint once. Every fingerprint is sent to all
    values within half the distance, itself included; two fingerprints within
    the distance meet at one of these values. At a meeting, any fingerprint
    within the smaller half is close to all others there, so linking them to
    one such fingerprint keeps every connection without listing all pairs.
    At most 65 fingerprints meet at a value for distances 1 and 2, however
    large the table.
    """
    near, far = max_distance // 2, (max_distance + 1) // 2
    flips = F.array(*[F.struct(F.lit(m).alias("mask"), F.lit(bits <= near).alias("near")) for bits in range(far + 1) for m in _flips(bits)])
    sent = distinct.select("fingerprint", F.explode(flips).alias("flip")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip.mask")).alias("variant"), "flip.near"
    )
    centre = F.min(F.when(F.col("near"), F.col("fingerprint"))).over(Window.partitionBy("variant"))
    met = sent.select("fingerprint", centre.alias("centre")).where("fingerprint != centre")
    apart = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("centre")))
    return met.where(apart <= max_distance).select(F.col("fingerprint").alias("a"), F.col("centre").alias("b")).distinct()


def near_duplicate_groups(
    documents: DataFrame, words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE, carried: tuple[str, ...] = ()
) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every document.

    Documents are linked if their fingerprints differ in ``max_distance`` bits
    or fewer; ``component_id`` is the smallest ``doc_id`` reachable over
    links, the document's own included. Null texts count as empty, and texts
    without words share fingerprint zero. Rows without a ``doc_id`` are
    grouped like others but never name a group; a group without any
    ``doc_id`` has a null ``component_id``; ``group`` tells such groups apart. ``carried`` names further columns
    to keep; other columns are ignored. An empty table gives an empty result.
    """
    marked = saved(documents.select("doc_id", *carried, fingerprints("text", words).alias("fingerprint")))
    distinct = saved(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    # Fingerprints are short, but each is sent to many values, so they are dealt to as many tasks as other shuffles.
    tasks = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    roots = connected_components(close_fingerprints(distinct.select("fingerprint").repartition(tasks), max_distance))
    rooted = distinct.join(roots.withColumnRenamed("a", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("b", "fingerprint").alias("root")
    )
    # Saved results can be joined in pieces, however many rows share a root or a fingerprint.
    named = saved(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")))
    groups = saved(rooted.join(named, "root").select("fingerprint", "component_id", F.col("root").alias("group")))
    return marked.join(groups, "fingerprint").select("doc_id", *carried, "fingerprint", "component_id", "group")


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate group of every document; the fingerprint is given as 16 hex digits."""
    groups = near_duplicate_groups(read_table(spark, source_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")

"""Dealing a collection into shards that all have the mixture of the whole."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.llm.tables import keyed, read_table, stratum, with_running_totals
from clinicflow.sources.checkpoints import saved

SHARDS = 40
SEED = 11
ROW_BYTES = 16  # what a row takes besides its text


def interleaved(documents: DataFrame, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """The ``shard`` of every row and its ``slot`` there, beside ``key``, ``doc_id``, ``size`` and ``text_crc32``.

    Takes rows as :func:`~clinicflow.llm.tables.keyed` gives them. Rows are
    shuffled by a seeded hash within their source, and each gets its fractional
    rank there. Sorting all rows by that fraction spreads every source evenly
    over the whole order, which is then cut into ``shards`` runs whose row
    counts differ by at most one. Null sources form a source of their own;
    null texts have no bytes. With fewer rows than shards some stay empty, and
    an empty table gives an empty result.
    """
    text = F.coalesce("row.text", F.lit(""))
    rows = documents.select(
        "key",
        "row.doc_id",
        "row.source",
        (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(F.lit(seed), "row.doc_id", text).alias("draw"),
    )
    rows = saved(rows.select("key", "doc_id", stratum("source").alias("stratum"), "size", "text_crc32", "draw"))
    within = with_running_totals(rows, ["stratum"], ["draw", "doc_id", "key"], "size")
    fraction = (F.col("rank") + 0.5) / F.col("group_rows")
    spread = within.select("key", "doc_id", "size", "text_crc32", "draw", fraction.alias("fraction"))
    dealt = with_running_totals(saved(spread), [], ["fraction", "draw", "key"], "size")
    placed = dealt.withColumn("shard", F.expr(f"(rank * {shards}) div group_rows"))
    slot = F.col("rank") - F.expr(f"(shard * group_rows + {shards - 1}) div {shards}")
    return placed.select("key", "doc_id", "size", "text_crc32", F.col("shard").cast("int").alias("shard"), slot.alias("slot"))


def write_shards(documents: DataFrame, path: str, shards: int = SHARDS, seed: int = SEED) -> None:
    """Write the rows as Parquet, one folder ``shard=N`` for each shard, rows in the order of their slots."""
    rows = keyed(documents)
    placed = rows.join(interleaved(rows, shards, seed).select("key", "shard", "slot"), "key")
    stored = placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    stored.select("row.*", "shard").write.partitionBy("shard").parquet(path)


def sharded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shard and slot of every document; shards differ by at most one row."""
    placed = interleaved(keyed(read_table(spark, source_dir, "documents")))
    no_growth = F.lit(None).cast("int").alias("grown_shard")
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", no_growth)

"""What the operations on text collections share: tables, stable row keys and
running totals that no single task has to compute."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinicflow.sources.checkpoints import saved
from clinicflow.sources.tables import source_path

# ASCII white space and everything else, as in Java and Python patterns.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Scan one table of a collection (``documents``, ``pages``, ``labels`` ...)."""
    return spark.read.parquet(source_path(source_dir, name))


def keyed(rows: DataFrame) -> DataFrame:
    """``rows`` as two columns: ``key``, which no two rows share, and ``row`` with all their columns.

    The key is the row's place in its Parquet file, so it stays the same
    however often and in however many pieces the table is read. Rows that do
    not come straight from Parquet files are numbered and saved instead.
    """
    packed = F.struct("*").alias("row")
    try:
        place = rows.metadataColumn("_metadata")
        key = F.struct(F.xxhash64(place["file_path"]).alias("file"), place["row_index"].alias("at"))
        return rows.select(key.alias("key"), packed)
    except AnalysisException:
        key = F.struct(F.lit(0).cast("long").alias("file"), F.monotonically_increasing_id().alias("at"))
        return saved(rows.select(key.alias("key"), packed))


def stratum(column: str) -> Column:
    """A text column as a group name that is never null and sorts by code point, null last."""
    return F.when(F.col(column).isNull(), F.lit("1")).otherwise(F.concat(F.lit("0"), F.col(column)))


def with_running_totals(rows: DataFrame, group: Sequence[str], order: Sequence[str], size: str) -> DataFrame:
    """Add each row's place within its group, in the given order.

    New columns: ``rank`` (rows ahead of it), ``ahead`` (their summed
    ``size``), ``group_rows`` and ``group_size``.

    ``rows`` must be saved, have no null in ``group``, and be told apart by
    ``order``. They are dealt out by ranges of (group, order), so a group of
    any size is spread over tasks; each range then needs only the totals of
    the ranges before it, one short row per group and range.
    """
    ranged = saved(rows.repartitionByRange(*group, *order).withColumn("_range", F.spark_partition_id()))
    whole = Window.partitionBy(*group)
    before = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = (
        ranged.groupBy(*group, "_range")
        .agg(F.count(F.lit(1)).alias("_rows"), F.sum(size).alias("_total"))
        .select(
            *group,
            "_range",
            F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_rows_before"),
            F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_size_before"),
            F.sum("_rows").over(whole).alias("group_rows"),
            F.sum("_total").over(whole).alias("group_size"),
        )
    )
    within = Window.partitionBy(*group, "_range").orderBy(*order)
    here = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        ranged.withColumns({"_row": F.row_number().over(within), "_so_far": F.sum(size).over(here)})
        .join(totals, [*group, "_range"])
        .withColumns(
            {
                "rank": F.col("_rows_before") + F.col("_row") - 1,
                "ahead": F.col("_size_before") + F.col("_so_far") - F.col(size),
            }
        )
        .drop("_range", "_row", "_so_far", "_rows_before", "_size_before")
    )

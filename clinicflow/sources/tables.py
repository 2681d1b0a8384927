"""Reading the practice database: Parquet snapshots or a live JDBC connection."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clinicflow.sources.schemas import SOURCE_SCHEMAS


def source_path(source_dir: str, name: str) -> str:
    """Location of one source table's Parquet snapshot inside ``source_dir``."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Scan one source table snapshot with its declared schema (no inference)."""
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(source_path(source_dir, name))


def conform_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns in order, each cast to its declared type."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_snapshot(
    spark: SparkSession,
    url: str,
    table: str,
    columns: Sequence[str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a whole relational table through JDBC, split over executors.

    ``table`` may be a table name or a parenthesised subquery with an alias, so
    masking expressions can run on the database before rows leave it. With a
    numeric ``partition_column`` and bounds, each executor reads one key range
    in parallel; no row is filtered out. ``columns`` is an allow-list that
    Spark prunes into the generated SELECT.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or num_partitions is None:
            raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    df = reader.load()
    return df.select(*columns) if columns else df

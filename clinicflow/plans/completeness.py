"""Missing values of every staged column, counted while the tables are written.

The counts come from Spark's observed metrics: they are gathered in the tasks
that write the rows, so they cost no further scan and describe exactly what
was stored, whatever is repeated after a lost executor.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from clinicflow.plans.pipeline import resolve_root, run_concurrently
from clinicflow.plans.practice import PracticeData
from clinicflow.sources.store import Published, publish_version, replace_table, write_version

COMPLETENESS_SCHEMA = "table_name string, column_name string, row_count bigint, missing bigint, missing_share double"


@dataclass(frozen=True)
class Counted(Published):
    missing: dict[str, int]  # rows without a value, by column


def publish_counted(df: DataFrame, root: str, layer: str, name: str) -> Counted:
    """Publish ``df`` as a new version of ``layer.name``; its rows and each column's NULLs are counted during the write.

    A table without rows has counts of zero.
    """
    written = Observation()
    missing = [F.count_if(F.col(f"`{column}`").isNull()).alias(f"missing_{i}") for i, column in enumerate(df.columns)]
    path = write_version(df.observe(written, F.count(F.lit(1)).alias("row_count"), *missing), root, layer, name)
    counts = written.get
    publish_version(df.sparkSession, path, root, layer, name)
    return Counted(layer, name, path, counts["row_count"], {column: counts[f"missing_{i}"] for i, column in enumerate(df.columns)})


def publish_staged_tables(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Publish the five staged tables; one row per column with its missing values, also stored as a table.

    ``missing_share`` is NULL for a table without rows.
    """
    root = resolve_root(spark, source_dir, root)
    staged = PracticeData(spark, source_dir).staged_tables()
    published = run_concurrently({name: partial(publish_counted, df, root, "staging", name) for name, df in staged.items()})
    rows = [
        (name, column, table.row_count, missing, missing / table.row_count if table.row_count else None)
        for name, table in published.items()
        for column, missing in table.missing.items()
    ]
    report = spark.createDataFrame(rows, COMPLETENESS_SCHEMA).coalesce(1)
    return spark.read.parquet(replace_table(report, root, "staging", "column_completeness").path)

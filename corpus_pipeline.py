"""From raw documents to packed training sequences, in five stages.

Every stage works on all rows that the one before it kept, and its result is
written to the session's shared folder, so a failed stage can be repeated from
there. All stages but the last return the columns of ``documents``. Columns of
any other name are carried along; an empty table passes through as one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.llm.exact_dedup import duplicate_groups
from clinicflow.llm.mixing import mix
from clinicflow.llm.packing import pack, tokenized_pieces, tokenizer_path
from clinicflow.llm.quality_rules import judged
from clinicflow.llm.simhash import near_duplicate_groups
from clinicflow.llm.tables import keyed, read_table
from clinicflow.sources.checkpoints import shared_folder


def _without(documents: DataFrame, dropped: DataFrame) -> DataFrame:
    return documents.join(dropped.select("key"), "key", "left_anti").select("row.*")


def reject_low_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    rows = keyed(docs)
    return _without(rows, judged(rows).where("NOT kept"))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each text."""
    rows = keyed(docs)
    return _without(rows, duplicate_groups(rows).where("NOT kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group: that with the smallest ``doc_id``."""
    rows = keyed(docs)
    groups = near_duplicate_groups(rows.select("key", "row.doc_id", "row.text"), carried=("key",))
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key")
    first = groups.groupBy("group").agg(F.min(order).alias("first"))
    return _without(rows, groups.join(first, "group").where("key != first.key"))


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Take each document as often as the mix of sources asks for: not at all, once or twice."""
    rows = keyed(docs)
    copies = mix(rows).where("copies > 0").select("key", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    return rows.join(copies.select("key"), "key").select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Place the pieces of all documents in sequences of 2,048 tokens."""
    return pack(tokenized_pieces(keyed(docs), tokenizer_path())).drop("key")


STAGES = [
    ("quality rules", reject_low_quality),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``source_dir``; returns the packed pieces."""
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, source_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs

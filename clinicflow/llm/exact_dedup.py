"""Exact duplicates by comparing documents as ordered lists of chunk identifiers.

Each text is cut into chunks at places that its own words decide, so equal
passages give equal chunks wherever they stand. Chunks are deduplicated by
content; from then on a chunk is a short identifier, checked to stand for one
content only, and a document is its list of identifiers. Grouping and joining
move these lists, never the texts.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.llm.tables import SPACE, keyed, read_table
from clinicflow.sources.checkpoints import saved

# A chunk has 1,024 to 8,192 characters and ends after a word whose last letter is one of these.
CHUNK = r"(?s).{1024,8192}?(?<=[dnt] )(?=[a-h])|.{1,8192}"


def normalised(text: str) -> Column:
    """A text with each run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), SPACE + "+", " ")


def _identifier(chunk: Column, seed: int) -> Column:
    """128 bits of a chunk's content, as two integers."""
    return F.array(F.xxhash64(F.lit(seed), chunk), F.xxhash64(chunk, F.lit(seed)))


def _ambiguous(chunks: DataFrame, seed: int) -> bool:
    """Whether any identifier stands for two different chunks."""
    contents = chunks.select(_identifier(F.col("chunk"), seed).alias("id"), "chunk").distinct()
    uses = contents.groupBy("id").count().where("count > 1")
    return uses.agg(F.count(F.lit(1))).first()[0] > 0


def duplicate_groups(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of every row, and its ``key``.

    Takes rows as :func:`~clinicflow.llm.tables.keyed` gives them. Texts are
    equal if they are the same after each run of ASCII white space became one
    space; null counts as empty. Of equal texts, the row with the smallest
    ``doc_id`` stays, rows without one last; of repeated rows with the same
    ``doc_id``, exactly one stays. An empty table gives an empty result.
    """
    texts = documents.select("key", "row.doc_id", normalised("row.text").alias("text"))
    cut = texts.withColumn("chunks", F.regexp_extract_all("text", F.lit(CHUNK), F.lit(0)))
    chunks = cut.select(F.explode("chunks").alias("chunk"))
    seed = next(s for s in count() if not _ambiguous(chunks, s))
    recipe = F.flatten(F.transform("chunks", lambda chunk: _identifier(chunk, seed)))
    recipes = saved(cut.select("key", "doc_id", recipe.alias("recipe"), F.sha2("text", 256).alias("text_sha256")))
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key")
    # Saved, so that Spark can split the join at a text with very many copies.
    groups = saved(recipes.groupBy("recipe").agg(F.min(order).alias("first"), F.count(F.lit(1)).alias("group_size")))
    return recipes.join(groups, "recipe").select(
        "doc_id",
        F.col("first.doc_id").alias("keep_id"),
        "group_size",
        (F.col("key") == F.col("first.key")).alias("kept"),
        "text_sha256",
        "key",
    )


def exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document, which document of its text stays and how many share the text."""
    return duplicate_groups(keyed(read_table(spark, source_dir, "documents"))).drop("key")

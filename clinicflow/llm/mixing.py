"""Mixing sources to target weights: how often each document is taken."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinicflow.llm.quality_classifier import quality_scores, train
from clinicflow.llm.tables import WORD, keyed, read_table, stratum, with_running_totals
from clinicflow.sources.checkpoints import saved

SOURCE_WEIGHTS = (5, 2, 1)
SHARE = 1.5  # words of the mix for each word of the corpus
MAX_EPOCHS = 2
SEED = 7
LEAST_WEIGHT = 0.1


def source_targets(sources: DataFrame, total: float, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Add to each source (``weight``, ``source_size``) its ``target`` of words out of ``total``.

    Targets follow the weights but stop at ``max_epochs`` times the source;
    what is cut off there is shared among the others by weight until no target
    is above its limit. Each pass over the sources, one short row each, only
    brings two sums to the driver.
    """
    limit, level, wanted = F.col("source_size") * float(max_epochs), 0.0, None
    while wanted != level:
        wanted = level
        full = F.col("weight") * wanted >= limit
        held, weight = sources.agg(F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight")))).first()
        level = max(level, (total - (held or 0.0)) / weight) if weight else level
    return sources.withColumn("target", F.least(limit, F.col("weight") * level))


def symbol_weight(text: str, size: str) -> Column:
    """From 0.1 for a text with as many symbol characters as words to 1 for one without any."""
    symbols = F.coalesce(F.regexp_count(F.col(text), F.lit(r"[#*$%&|<>]")), F.lit(0))
    return F.greatest(F.lit(LEAST_WEIGHT), 1 - symbols / F.greatest(F.col(size), F.lit(1)))


def mix(
    documents: DataFrame,
    weights: Sequence[float] = SOURCE_WEIGHTS,
    share: float = SHARE,
    max_epochs: int = MAX_EPOCHS,
    seed: int = SEED,
    quality: Column | None = None,
) -> DataFrame:
    """How many ``copies`` of each row the mix takes, with the sizes and targets that led to it.

    Takes rows as :func:`~clinicflow.llm.tables.keyed` gives them and returns
    ``key``, ``doc_id``, ``size`` (words), ``source_size``, ``target`` and
    ``copies``. Sources in code point order, null last, get the ``weights`` in
    turn. A source first gives all its documents as often as its target holds
    them whole. The rest is a weighted sample without replacement: documents
    in the order of exponential keys divided by their quality weight, until
    the running sum of words comes nearest to the target. That weight is
    ``quality``, a column over ``text`` and ``size`` that counts as 0.1 at
    least; by default it is :func:`symbol_weight`. Keys depend on ``seed``,
    ``doc_id`` and text only, so reruns agree. Null texts have size 0; texts
    of size 0 are taken with each whole pass. An empty table gives an empty
    result.
    """
    sized = documents.select("key", "row.doc_id", "row.source", "row.text").select(
        "key", "doc_id", stratum("source").alias("stratum"), "text", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")
    )
    chance = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) + 0.5) / float(1 << 53)
    weight = symbol_weight("text", "size") if quality is None else F.greatest(F.lit(LEAST_WEIGHT), quality)
    drawn = saved(sized.select("key", "doc_id", "stratum", "size", (-F.log(chance) / weight).alias("draw")))
    sources = drawn.groupBy("stratum").agg(F.sum("size").alias("source_size"))
    turn = (F.row_number().over(Window.orderBy("stratum")) - 1) % len(weights)  # one row for each source
    sources = saved(sources.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn)))
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    targets = source_targets(sources, share * total, max_epochs).select("stratum", "source_size", "target")
    placed = with_running_totals(drawn, ["stratum"], ["draw", "doc_id", "key"], "size").join(targets, "stratum")
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.col("target") - passes * F.col("source_size")
    chosen = (F.col("ahead") + F.col("size") / 2 < rest).cast("long")
    return placed.select("key", "doc_id", "size", "source_size", "target", (passes + chosen).alias("copies"))


def mixed_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that the mix takes of every document, repeats counted, beside its source's size and target.

    Documents are weighted by the quality score that the labelled ones teach.
    """
    documents = read_table(spark, source_dir, "documents")
    labels = read_table(spark, source_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model = train(documents.select("doc_id", "text").join(labels, "doc_id"))
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return mix(keyed(documents), quality=quality_scores("text", model)).select("doc_id", "size", "source_size", "target", taken)

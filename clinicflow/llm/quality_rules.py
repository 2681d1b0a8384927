"""Rejecting documents whose text statistics are far from those of their language and source."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.llm.tables import SPACE, keyed, read_table, stratum
from clinicflow.sources.checkpoints import saved

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW_WORDS = 5
SYMBOLS = r"[#*$%&|<>]"

CORE_SHARE = 0.501  # of a group's documents, the most central ones, that the estimates rest on; of two, both
STEPS = 4  # of concentration; the core hardly changes after the third
CORE_VARIANCE = 2.109  # variance of normally distributed statistics over that of their central half
DEVIATION = 1.4826  # their standard deviation over their median deviation
LANGUAGE_ROWS = 50  # weight, in documents, of a language's covariance in that of each of its sources
MEDIAN_DISTANCE = 3.357  # of squared distances, for normally distributed statistics (chi-squared, 4 degrees of freedom)
CLEAN_LOSS = 1e-6  # share of clean documents that lie beyond the limit
PARTS = 32  # tasks over which a group's rows are spread where they meet its estimates
# Counts whose share of a text's words is compared: the smallest spread that means anything, whether the
# root is taken, and how many further words, typical ones of its group, each text counts as having.
STATISTICS = {
    "word_chars": (0.25, False, 100),
    "n_symbols": (0.08, True, 50),
    "n_dup_lines": (0.025, True, 100),
    "n_repeat_words": (0.08, True, 50),
}


def word_statistics(documents: DataFrame, text: str) -> DataFrame:
    """Replace column ``text`` by counts over its words; null texts have none.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word, equal to an earlier line) and
    ``n_repeat_words`` (words in five-word windows that occur twice or more).
    """
    others = [c for c in documents.columns if c != text]
    trimmed = F.btrim(F.coalesce(F.col(text), F.lit("")), F.lit(" \t\n\x0b\f\r"))
    counted = documents.select(
        *others,
        F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE + "+")).alias("_words"),
        F.coalesce(F.regexp_count(text, F.lit(SYMBOLS)), F.lit(0)).cast("long").alias("n_symbols"),
        F.filter(F.split(F.coalesce(F.col(text), F.lit("")), "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("_lines"),
    )
    kept = [*others, "n_symbols"]
    hashed = counted.select(
        *kept,
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.transform("_words", lambda word: F.xxhash64(word)).alias("_hashes"),
    )
    kept = [*kept, "n_words", "word_chars", "n_dup_lines"]
    last = F.col("n_words").cast("int") - WINDOW_WORDS
    starts = F.when(last >= 0, F.sequence(F.lit(0), F.greatest(last, F.lit(0)))).otherwise(F.array().cast("array<int>"))
    windows = F.transform(starts, lambda at: F.xxhash64(*[F.get("_hashes", at + k) for k in range(WINDOW_WORDS)]))
    windowed = hashed.select(*kept, windows.alias("_windows"))
    # Only texts with a repeated window are sorted, which brings equal windows together.
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    pairs = F.transform("_windows", lambda window, at: F.struct(window.alias("window"), at.alias("at")))
    paired = windowed.select(*kept, F.when(repeats, F.sort_array(pairs)).alias("_pairs"))

    def again(pair: Column, at: Column) -> Column:
        same = F.get("_pairs", at + 1)["window"] == pair["window"]
        return F.coalesce(same, F.lit(False)) | F.coalesce(F.get("_pairs", at - 1)["window"] == pair["window"], F.lit(False))

    repeated = paired.select(*kept, F.sort_array(F.transform(F.filter("_pairs", again), lambda pair: pair["at"])).alias("_at"))
    covered = F.transform("_at", lambda at, k: F.least(F.coalesce(F.get("_at", k + 1) - at, F.lit(WINDOW_WORDS)), F.lit(WINDOW_WORDS)))
    total = F.aggregate(covered, F.lit(0), lambda so_far, words: so_far + words)
    return repeated.select(*kept, F.coalesce(total, F.lit(0)).cast("long").alias("n_repeat_words"))


def fails_base_rules() -> Column:
    """Whether a text has too few words, or too many in repeated windows."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def _in_parts(estimates: DataFrame) -> DataFrame:
    """Repeat each group's row for every part of its documents."""
    return estimates.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))


def _transformed(counted: DataFrame) -> DataFrame:
    """Replace the counts by shares of about equal spread.

    A short text's shares are drawn towards the medians of its group, so that
    it does not look extreme by chance, nor ordinary texts beside it.
    """
    medians = counted.groupBy("group").agg(
        *[F.percentile_approx(F.col(name) / F.col("n_words"), 0.5, 1000).alias(f"typical_{name}") for name in STATISTICS]
    )
    joined = counted.join(_in_parts(saved(medians)), ["group", "part"])
    shares = []
    for name, (spread, root, typical) in STATISTICS.items():
        share = (F.col(name) + typical * F.col(f"typical_{name}")) / (F.col("n_words") + typical)
        shares.append(((F.sqrt(share) if root else share) / spread).alias(name))
    return joined.select("key", "lang", "group", "part", *shares)


def _medians(rows: DataFrame) -> DataFrame:
    """Per group, the medians of the statistics and their spreads by median deviations, in the form of :func:`_moments`."""
    names = list(STATISTICS)
    medians = saved(rows.groupBy("group").agg(*[F.percentile_approx(a, 0.5, 1000).alias(f"mean_{a}") for a in names]))
    off = [F.percentile_approx(F.abs(F.col(a) - F.col(f"mean_{a}")), 0.5, 1000).alias(f"off_{a}") for a in names]
    spreads = rows.join(_in_parts(medians), ["group", "part"]).groupBy("group").agg(*off)
    roots = [
        (F.sqrt(1 + (DEVIATION * F.col(f"off_{a}")) ** 2) if a == b else F.lit(0.0)).alias(f"root_{a}_{b}")
        for i, a in enumerate(names)
        for b in names[: i + 1]
    ]
    return medians.join(spreads, "group").select("group", *[f"mean_{a}" for a in names], *roots)


def _moments(rows: DataFrame) -> DataFrame:
    """Per group, the mean and the triangular root of the covariance of the statistics, from the rows of its core.

    ``evidence`` is the number of independent rows that the covariance is worth.
    The covariance is blended by row count with that within all sources of the
    language, so a source of a few documents has a usable one as well. One is
    added to each variance, which is the smallest spread that means anything;
    so statistics that hardly vary, such as symbols in clean prose, still give
    a covariance that can be inverted.
    """
    names = list(STATISTICS)
    pairs = [(a, b) for i, a in enumerate(names) for b in names[: i + 1]]
    products = [(CORE_VARIANCE * F.count(F.lit(1)) * F.covar_pop(a, b)).alias(f"sum_{a}_{b}") for a, b in pairs]
    means = [F.avg(a).alias(f"mean_{a}") for a in names]
    own = saved(rows.groupBy("lang", "group").agg((F.count(F.lit(1)) - 1).alias("freedom"), *means, *products))
    shared = own.groupBy("lang").agg(
        F.greatest(F.sum("freedom"), F.lit(1)).alias("lang_freedom"),
        *[(F.sum(f"sum_{a}_{b}") / F.greatest(F.sum("freedom"), F.lit(1))).alias(f"lang_{a}_{b}") for a, b in pairs]
    )
    sums = own.join(shared, "lang")
    for i, a in enumerate(names):
        for j, b in enumerate(names[: i + 1]):
            blended = (F.col(f"sum_{a}_{b}") + LANGUAGE_ROWS * F.col(f"lang_{a}_{b}")) / (F.col("freedom") + LANGUAGE_ROWS)
            rest = blended + (1.0 if a == b else 0.0)
            for c in names[:j]:
                rest = rest - F.col(f"root_{a}_{c}") * F.col(f"root_{b}_{c}")
            sums = sums.withColumn(f"root_{a}_{b}", F.sqrt(rest) if a == b else rest / F.col(f"root_{b}_{b}"))
    # The variance of a weighted mean of two estimates, of which the second includes the first.
    doubt = F.col("freedom") + (LANGUAGE_ROWS**2 + 2 * LANGUAGE_ROWS * F.col("freedom")) / F.col("lang_freedom")
    evidence = ((F.col("freedom") + LANGUAGE_ROWS) ** 2 / doubt).alias("evidence")
    return saved(sums.select("group", evidence, *[f"mean_{a}" for a in names], *[f"root_{a}_{b}" for a, b in pairs]))


def _with_distance(rows: DataFrame, moments: DataFrame) -> DataFrame:
    """Add ``distance``, the squared Mahalanobis distance of each row from its group's mean."""
    names, joined = list(STATISTICS), rows.join(_in_parts(moments), ["group", "part"])
    for i, a in enumerate(names):
        rest = F.col(a) - F.col(f"mean_{a}")
        for b in names[:i]:
            rest = rest - F.col(f"root_{a}_{b}") * F.col(f"_part_{b}")
        joined = joined.withColumn(f"_part_{a}", rest / F.col(f"root_{a}_{a}"))
    total = sum((F.col(f"_part_{a}") * F.col(f"_part_{a}") for a in names[1:]), F.col(f"_part_{names[0]}") * F.col(f"_part_{names[0]}"))
    return joined.select(*rows.columns, total.alias("distance"))


def robust_distances(rows: DataFrame) -> DataFrame:
    """Add ``distance`` by minimum-covariance-determinant estimates of each group, and their ``evidence``.

    Starting from medians, each step keeps the half of a group that lies
    nearest to its centre and estimates mean and covariance again from these
    rows. So outliers do not shift the estimates as long as they are fewer than
    half. Distances are then scaled so that their median is at most that of
    normally distributed statistics. Groups are only ever aggregated, and their
    rows meet the estimates in parts, so one of any size is spread over tasks.
    """
    moments = saved(_medians(rows))
    for _ in range(STEPS):
        measured = _with_distance(rows, moments)
        limits = measured.groupBy("group").agg(F.percentile_approx("distance", CORE_SHARE, 1000).alias("limit"))
        moments = _moments(measured.join(_in_parts(limits), ["group", "part"]).where("distance <= limit"))
    measured = _with_distance(rows, moments)
    middle = measured.groupBy("group").agg(F.percentile_approx("distance", 0.5, 1000).alias("middle"))
    scales = middle.join(moments, "group").select(
        "group", "evidence", (MEDIAN_DISTANCE / F.greatest(F.lit(MEDIAN_DISTANCE), "middle")).alias("scale")
    )
    return measured.join(_in_parts(scales), ["group", "part"]).withColumn("distance", F.col("distance") * F.col("scale"))


def log_chance(distance: Column, evidence: Column) -> Column:
    """Logarithm of the chance that a clean document lies this far out or farther.

    Squared distances by estimates from few rows scatter widely; they follow
    an F-distribution, whose tail has this closed form for four statistics.
    """
    half = F.greatest(evidence - 3, F.lit(0)) / 2
    near = evidence / (evidence + distance)
    return half * F.log(near) + F.log1p(half * (1 - near))


def judged(documents: DataFrame) -> DataFrame:
    """Statistics of every row with ``base_failed`` and ``kept``, beside its ``key`` and ``doc_id``.

    Takes rows as :func:`~clinicflow.llm.tables.keyed` gives them. Rows that
    fail the base rules are rejected and take no part in the estimates. The
    others are compared within their language and source, null being a value
    of its own, by one rule for groups of all sizes: the fewer documents the
    estimates rest on, the farther out one may lie, and a document that is
    alone in its group is kept. An empty table gives an empty result.
    """
    group = F.concat_ws("\x00", stratum("lang"), stratum("source"))
    texts = documents.select("key", "row.doc_id", "row.lang", "row.source", "row.text").select(
        "key", "doc_id", stratum("lang").alias("lang"), group.alias("group"), "text"
    )
    counted = saved(word_statistics(texts, "text").withColumn("base_failed", fails_base_rules()))
    part = F.pmod(F.xxhash64("key"), F.lit(PARTS)).cast("int")
    verdicts = robust_distances(saved(_transformed(counted.where("NOT base_failed").withColumn("part", part))))
    within = log_chance(F.col("distance"), F.col("evidence")) >= math.log(CLEAN_LOSS)
    judged_rows = counted.join(verdicts.select("key", "distance", within.alias("_within")), "key", "left")
    return judged_rows.withColumn("kept", ~F.col("base_failed") & F.coalesce("_within", F.lit(True))).drop("lang", "group", "_within")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Word statistics of every document and whether the quality rules keep it."""
    return judged(keyed(read_table(spark, source_dir, "documents"))).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance"
    )

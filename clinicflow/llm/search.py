"""Ranked full-text search: the highest-scoring documents for each of many queries.

Documents are scored by their rarest terms first. Every batch of documents
keeps one running score (an accumulator) for each document and query that it
has to, and sends on its best documents only, so what is shuffled does not
grow with the frequency of a query's words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from clinicflow.llm.tables import read_table, with_running_totals
from clinicflow.sources.checkpoints import saved

RESULTS = 50
BLOCK_TERMS = 200_000  # terms of the queries that are answered in one pass over the documents
MERGED_PARTS = 64  # tasks that first merge the results of one query
# A term is a run of ASCII letters and digits and of all characters beyond ASCII; A-Z count as a-z.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order, repeats included; a null text has none."""
    return (text or "").encode().translate(TERM_BYTES).split()


def _distinct_terms(text: str):
    @pandas_udf("array<binary>")
    def of(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: sorted(set(terms(t))))

    return of(F.col(text))


def _term_counts(text: str, known: dict[bytes, int]):
    """Column of each text's number of terms, and which of the ``known`` ones it holds how often."""

    @pandas_udf("length long, terms array<int>, uses array<int>")
    def of(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = terms(text)
            uses = Counter(map(known.get, words))
            uses.pop(None, None)
            rows.append((len(words), list(uses), list(uses.values())))
        return pd.DataFrame(rows, columns=["length", "terms", "uses"])

    return of(F.col(text))


def best_of_batch(scores: list[tuple[np.ndarray, np.ndarray]], ids: np.ndarray, results: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the documents that score highest for one query, equal scores by ascending id, and all scores.

    ``scores`` holds, for each of the query's terms, the documents with that
    term and what it adds to their scores. Terms come rarest first. A document
    that no term has named yet can reach no more than the remaining terms'
    largest additions together; once that is below the score of the last
    document of the result so far, no further documents are taken in, and those
    already there are brought to their exact scores.
    """
    total, open_to_all = np.zeros(len(ids), np.int64), True
    seen = np.zeros(len(ids), bool)
    remaining = sum(int(added.max()) for _, added in scores)
    for places, added in scores:
        remaining -= int(added.max())
        if not open_to_all:
            held = seen[places]
            places, added = places[held], added[held]
        total[places] += added
        if open_to_all:
            seen[places] = True
            partial = total[seen]
            if len(partial) >= results:
                open_to_all = remaining >= np.partition(partial, len(partial) - results)[len(partial) - results]
    found = np.flatnonzero(total > 0)
    if len(found) > results:
        last = np.partition(total[found], len(found) - results)[len(found) - results]
        found = found[total[found] >= last]
    return found[np.lexsort((ids[found], -total[found]))][:results], total


def _search_block(documents: DataFrame, queries: list, results: int) -> DataFrame:
    """Candidates of one block of queries: ``query``, ``doc_id``, ``score``, the best of every batch of documents."""
    vocabulary = {term: at for at, term in enumerate(sorted({bytes(t) for q in queries for t in q.terms}))}
    counted = saved(documents.select("doc_id", _term_counts("text", vocabulary).alias("found")).select("doc_id", "found.*"))
    size = counted.where("length > 0").agg(F.count(F.lit(1)), F.sum("length")).first()
    n_documents, n_terms = size[0], size[1] or 1
    holders = counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect()
    frequency = np.ones(max(len(vocabulary), 1), np.int64)
    for row in holders:
        frequency[row["term"]] = row["count"]
    weight = np.floor(1000 * np.log((2 * n_documents + 2) / (2 * frequency + 1))).astype(np.int64)
    wanted = [(q.query, sorted((vocabulary[bytes(t)] for t in q.terms), key=lambda t: (frequency[t], t))) for q in queries]

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes = batch["terms"].map(len).to_numpy()
            if not sizes.sum():
                continue
            place = np.repeat(np.arange(len(batch)), sizes)
            term, uses = (np.concatenate(batch[c].to_list()).astype(np.int64) for c in ("terms", "uses"))
            typical = 50 + (50 * batch["length"].to_numpy(np.int64) * n_documents) // n_terms
            added = weight[term] * ((1_000_000_000 * uses) // (1000 * uses + 20 * typical[place]))
            order = np.argsort(term, kind="stable")
            term, place, added = term[order], place[order], added[order]
            held, starts = np.unique(term, return_index=True)
            ends = np.append(starts[1:], len(term))
            postings = {t: (place[a:b], added[a:b]) for t, a, b in zip(held.tolist(), starts, ends, strict=True)}
            ids = batch["doc_id"].fillna(np.iinfo(np.int64).max).to_numpy(np.int64)
            for query, rarest_first in wanted:
                best, total = best_of_batch([postings[t] for t in rarest_first if t in postings], ids, results)
                if len(best):
                    yield pd.DataFrame({"query": query, "doc_id": batch["doc_id"].array[best], "score": total[best]})

    return counted.mapInPandas(search, "query long, doc_id long, score long")


def search(documents: DataFrame, queries: DataFrame, results: int = RESULTS) -> DataFrame:
    """The ``results`` highest-scoring documents for each row of ``queries``: ``query``, ``rank``, ``doc_id``, ``score``.

    ``documents`` has ``doc_id`` and ``text``, ``queries`` has ``query`` (a
    number of its own for each) and ``text``; other columns are ignored.
    Scores weigh rare terms higher and level off with a term's repeats and a
    document's length. Equal scores rank by ``doc_id``, null last. Null and
    empty texts have no terms and are neither found nor answered; a repeated
    document is found once for each row. An empty table gives an empty result.
    """
    asked = saved(queries.select("query", _distinct_terms("text").alias("terms")).withColumn("size", F.size("terms").cast("long")))
    blocks = saved(with_running_totals(asked, [], ["query"], "size").withColumn("block", F.expr(f"ahead div {BLOCK_TERMS}")))
    found = None
    for row in blocks.select("block").distinct().orderBy("block").collect():
        block = blocks.where(F.col("block") == row["block"]).select("query", "terms").collect()
        answers = _search_block(documents, block, results)
        found = answers if found is None else found.unionByName(answers)
    if found is None:
        found = queries.sparkSession.createDataFrame([], "query long, doc_id long, score long")
    best_first = [F.desc("score"), F.asc_nulls_last("doc_id")]
    part = F.pmod(F.xxhash64("doc_id"), F.lit(MERGED_PARTS))
    few = found.withColumn("place", F.row_number().over(Window.partitionBy("query", part).orderBy(*best_first))).where(F.col("place") <= results)
    ranked = few.drop("place").withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*best_first)))
    return ranked.where(F.col("rank") <= results).select("query", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents most like each benchmark item, to find test passages in training data."""
    items = saved(read_table(spark, source_dir, "benchmark").withColumn("query", F.monotonically_increasing_id()))
    found = search(read_table(spark, source_dir, "documents"), items)
    return found.join(items.select("query", "item_id"), "query").select("item_id", "rank", "doc_id", "score")

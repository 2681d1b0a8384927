import math
import re
from collections import Counter

import numpy as np
from rows import ODD, documents

from clinicflow.llm import search as module
from clinicflow.llm.search import benchmark_matches, best_of_batch, search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return [re.sub("[A-Z]", lambda c: c[0].lower(), t) for t in TERM.findall(text or "")]


def plain_search(docs, queries, results=50):
    """Every document's score for every query: lists of (doc_id, score), best first."""
    counted = [(i, Counter(t), len(t)) for i, t in ((i, plain_terms(text)) for i, text in docs) if t]
    n, total = len(counted), sum(size for *_, size in counted)
    df = Counter(t for _, uses, _ in counted for t in uses)
    found = []
    for text in queries:
        scored = []
        for i, uses, size in counted:
            m = 50 + 50 * size * n // total
            parts = [math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * uses[t] // (1000 * uses[t] + 20 * m)) for t in set(plain_terms(text)) if uses[t]]
            if sum(parts) > 0:
                scored.append((i, sum(parts)))
        found.append(sorted(scored, key=lambda r: (-r[1], r[0] is None, r[0]))[:results])
    return found


def test_whole_tables_equal_plain_scoring(spark, sf01, odd):
    for folder in (sf01, odd):
        docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
        items = [(r.item_id, r.text) for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
        expected = Counter((item, *row) for (item, _), rows in zip(items, plain_search(docs, [t for _, t in items])) for row in rows)
        found = benchmark_matches(spark, folder).collect()
        assert Counter((r.item_id, r.doc_id, r.score) for r in found) == expected


def test_order_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(module, "BLOCK_TERMS", 5)  # several passes
    texts = ["quick fox bank", "one TWO two", None, "", "ß 中文", "nowhere"]
    queries = spark.createDataFrame(list(enumerate(texts)), "query long, text string")
    expected = plain_search([(i, t) for i, t, _ in ODD], texts, 4)
    found = search(documents(spark, ODD), queries, 4).orderBy("query", "rank").collect()
    assert [(r.query, r.rank, r.doc_id, r.score) for r in found] == [(q, k + 1, *row) for q, rows in enumerate(expected) for k, row in enumerate(rows)]
    assert search(documents(spark, []), queries).count() == 0
    assert search(documents(spark, ODD), queries.limit(0)).count() == 0


def test_documents_left_out_early_never_belong_to_the_result():
    rng = np.random.default_rng(3)
    for _ in range(300):
        size, results = int(rng.integers(1, 60)), int(rng.integers(1, 8))
        scores = []
        for share in sorted(rng.random(6)):
            places = np.flatnonzero(rng.random(size) < share)
            if len(places):
                scores.append((places, rng.integers(0, int(40 * (1 - share)) + 2, len(places))))
        plain = np.zeros(size, np.int64)
        for places, added in scores:
            plain[places] += added
        expected = [i for i in sorted(range(size), key=lambda i: (-plain[i], i)) if plain[i] > 0][:results]
        best, total = best_of_batch(scores, np.arange(size), results)
        assert best.tolist() == expected and (total[best] == plain[best]).all()

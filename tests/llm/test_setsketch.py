import random
from collections import Counter, defaultdict

import numpy as np
from rows import ODD, PROSE, documents

from clinicflow.llm import setsketch
from clinicflow.llm.setsketch import near_duplicate_groups, near_duplicates, registers, shingles, similarity
from clinicflow.llm.tables import keyed


def shingle_set(text):
    words = (text or "").encode().lower().split()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))) if words else frozenset()


def plain_groups(rows):
    """Component of every row by comparing all sets that share a shingle."""
    sets = defaultdict(list)
    for doc_id, text in rows:
        sets[shingle_set(text)].append(doc_id)
    empty = sets.pop(frozenset(), [])
    names, holders = list(sets), defaultdict(list)
    parent = list(range(len(names)))

    def root(at):
        while parent[at] != at:
            at = parent[at]
        return at

    for at, name in enumerate(names):
        common = Counter(other for s in name for other in holders[s])
        for other, both in common.items():
            if 100 * both >= 85 * (len(name) + len(names[other]) - both):
                parent[root(at)] = root(other)
        for s in name:
            holders[s].append(at)
    members = defaultdict(list)
    for at, name in enumerate(names):
        members[root(at)] += [(i, len(name)) for i in sets[name]]
    least = lambda ids: min((i for i in ids if i is not None), default=None)
    return Counter([(i, n, least(i for i, _ in group)) for group in members.values() for i, n in group] + [(i, 0, i) for i in empty])


def found_groups(rows):
    return Counter((r.doc_id, r.n_shingles, r.component_id) for r in rows.collect())


def test_whole_tables_equal_comparing_all_pairs(spark, sf01, odd):
    for folder in (sf01, odd):
        rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
        found = near_duplicates(spark, folder)
        assert found_groups(found) == plain_groups(rows)
        assert all(r.kept == (r.doc_id == r.component_id) for r in found.collect())


def test_odd_rows_and_empty_table(spark):
    assert found_groups(near_duplicate_groups(keyed(documents(spark, ODD)))) == plain_groups([(i, t) for i, t, _ in ODD])
    assert near_duplicate_groups(keyed(documents(spark, []))).count() == 0


def test_dense_groups_lose_no_link(spark, monkeypatch):
    """Edited copies of one text, from hardly to heavily changed, compared in blocks of a few sets."""
    monkeypatch.setattr(setsketch, "BLOCK", 16)
    rng, base = random.Random(2), [f"w{k}" for k in range(150)]
    rows = []
    for i in range(400):
        words = list(base)
        for _ in range(i % 9):
            words[rng.randrange(150)] = f"new{rng.randrange(40)}"
        rows.append((i, " ".join(words), "a"))
    expected = plain_groups([(i, t) for i, t, _ in rows])
    assert 10 < len({c for _, _, c in expected}) < 390
    assert found_groups(near_duplicate_groups(keyed(documents(spark, rows)))) == expected


def test_estimates_are_close():
    rng = np.random.default_rng(1)
    for size, common in [(40, 36), (500, 450), (3000, 1000), (3000, 2900), (1, 1)]:
        a = rng.integers(0, 2**63, size, dtype=np.uint64)
        b = np.concatenate([a[:common], rng.integers(0, 2**63, size - common, dtype=np.uint64)])
        x, y = registers(a), registers(b)
        assert abs(similarity(size, size, (x > y).sum(), (x < y).sum()) - common / (2 * size - common)) < setsketch.MARGIN
    assert len(shingles(PROSE)) == 18 and len(shingles(" ")) == 0

from itertools import combinations

import xxhash
from pyspark.sql import functions as F
from rows import ODD, documents

from clinicflow.operators import connected_components
from clinicflow.llm.simhash import close_fingerprints, fingerprint, near_duplicate_groups, near_duplicates


def plain_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [words[i : i + 3] for i in range(len(words) - 2)] or ([words] if words else [])
    hashes = [xxhash.xxh64_intdigest(" ".join(s), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(links, nodes):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_every_close_pair_is_linked(spark, sf01):
    found = {r.doc_id: r for r in near_duplicates(spark, sf01).collect()}
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf01}/documents.parquet").collect()}
    marks = {i: plain_fingerprint(t) for i, t in texts.items()}
    assert {i: r.fingerprint for i, r in found.items()} == {i: f"{m:016x}" for i, m in marks.items()}
    links = [(a, b) for a, b in combinations(marks, 2) if (marks[a] ^ marks[b]).bit_count() <= 2]
    assert {i: r.component_id for i, r in found.items()} == components(links, marks)


def test_odd_rows(spark):
    found = near_duplicate_groups(documents(spark, ODD)).collect()
    assert len(found) == len(ODD)
    by_id = {r.doc_id: r for r in found}
    assert by_id[1].component_id == by_id[2].component_id == 1
    assert {by_id[i].component_id for i in (4, 5, 6)} == {4} and by_id[4].fingerprint == 0
    assert {r.component_id for r in found if r.doc_id is None} == {None, 1}
    assert near_duplicate_groups(documents(spark, [])).count() == 0


def test_links_at_other_distances(spark):
    marks = [0, 1, 0b111, 0b1111111, -1, (1 << 63) - 1, 1 << 40 | 1 << 50 | 1 << 60]
    for distance in (0, 1, 2, 3):
        rows = spark.createDataFrame([(m,) for m in marks], "fingerprint long")
        got = components([(r.a, r.b) for r in close_fingerprints(rows, distance).collect()], marks)
        close = [(a, b) for a, b in combinations(marks, 2) if ((a ^ b) & (1 << 64) - 1).bit_count() <= distance]
        groups = lambda found: {frozenset(n for n in marks if found[n] == root) for root in found.values()}
        assert groups(got) == groups(components(close, marks)), distance


def test_long_chains_and_stars_become_one_component(spark):
    chain = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    star = spark.range(1001, 1400).select(F.col("id").alias("a"), F.lit(1000).cast("long").alias("b"))
    found = {r.a: r.b for r in connected_components(chain.union(star)).collect()}
    assert found == {**dict.fromkeys(range(1, 301), 0), **dict.fromkeys(range(1001, 1400), 1000)}


def test_block_boundaries_do_not_change_a_fingerprint(monkeypatch):
    text = ODD[-1][1]
    whole = fingerprint(text)
    monkeypatch.setattr("clinicflow.llm.simhash.BLOCK", 7)
    assert fingerprint(text) == whole

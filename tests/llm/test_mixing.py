import math
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F
from rows import ODD, documents

from clinicflow.llm.mixing import mix, mixed_sources
from clinicflow.llm.tables import keyed


def targets(sizes, share=1.5):
    """Targets by moving excess step by step, as a check of the level search."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    target, open_, left = dict.fromkeys(names, 0.0), set(names), share * sum(sizes.values())
    while open_ and left > 1e-9:
        total = sum(weight[s] for s in open_)
        over = {s for s in open_ if target[s] + left * weight[s] / total >= 2 * sizes[s]}
        if not over:
            for s in open_:
                target[s] += left * weight[s] / total
            break
        for s in over:
            left -= 2 * sizes[s] - target[s]
            target[s] = 2.0 * sizes[s]
        open_ -= over
    return target


def test_taken_words_follow_the_targets(spark, sf01):
    found = mixed_sources(spark, sf01).collect()
    rows = {r.doc_id: r for r in spark.read.parquet(f"{sf01}/documents.parquet").collect()}
    sizes, taken, largest = Counter(), Counter(), defaultdict(int)
    for r in found:
        source = rows[r.doc_id].source
        assert r.size == len(rows[r.doc_id].text.encode().split()) and r.taken in (0, r.size, 2 * r.size)
        sizes[source] += r.size
        taken[source] += r.taken
        largest[source] = max(largest[source], r.size)
    want = targets(sizes)
    for r in found:
        source = rows[r.doc_id].source
        assert r.source_size == sizes[source] and r.target == pytest.approx(want[source])
    assert all(abs(taken[s] - want[s]) <= largest[s] / 2 for s in sizes)
    assert sorted(mixed_sources(spark, sf01).collect()) == sorted(found)


def test_documents_of_higher_weight_are_taken_more_often(spark):
    clean, noisy = "some plain words here now", "some | words | here now"
    rows = [(i, clean if i % 2 else noisy, "a") for i in range(2000)]
    found = mix(keyed(documents(spark, rows)), share=0.5).collect()
    copies = Counter()
    for r in found:
        copies[r.doc_id % 2] += r.copies
    assert copies[1] > 1.2 * copies[0] > 0


@pytest.mark.parametrize("given", [True, False])
def test_the_choice_equals_that_of_a_plain_version(spark, given):
    """Chances are the hash of seed, id and text; the lowest exponential keys fill the target."""
    texts = {i: " ".join(["word"] * (1 + i * 7 % 23) + ["|"] * (i % 4)) for i in range(300)}

    def draw(i):
        digest = 42  # Spark's first seed; each value is hashed with the hash before it as seed
        for value in (int(7).to_bytes(4, "little"), i.to_bytes(8, "little"), texts[i].encode()):
            digest = xxhash.xxh64_intdigest(value, digest)
        weight = max(0.1, i % 3 / 2) if given else max(0.1, 1 - (i % 4) / len(texts[i].split()))
        return -math.log(((digest >> 11) + 0.5) / 2**53) / weight

    left, chosen = 0.5 * sum(len(t.split()) for t in texts.values()), set()
    for i in sorted(texts, key=draw):
        size = len(texts[i].split())
        if size / 2 < left:
            chosen.add(i)
        left -= size
    quality = F.col("doc_id") % 3 / 2 if given else None
    found = mix(keyed(documents(spark, [(i, t, "a") for i, t in texts.items()])), share=0.5, quality=quality).collect()
    assert {r.doc_id for r in found if r.copies} == chosen


def test_odd_rows_and_empty_table(spark):
    found = mix(keyed(documents(spark, ODD))).collect()
    assert len(found) == len(ODD) and all(0 <= r.copies <= 2 for r in found)
    assert mix(keyed(documents(spark, []))).count() == 0
    wordless = mix(keyed(documents(spark, [(1, None, None), (2, "", "a")]))).collect()
    assert [r.size for r in wordless] == [0, 0]

import hashlib
import re
from collections import defaultdict

from rows import ODD, documents

from clinicflow.llm import exact_dedup
from clinicflow.llm.exact_dedup import duplicate_groups, exact_duplicates
from clinicflow.llm.tables import keyed


def normal(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[normal(text)].append(doc_id)
    return {text: (min((i for i in ids if i is not None), default=None), len(ids)) for text, ids in groups.items()}


def check(found, rows):
    groups = expected(rows)
    digests = {hashlib.sha256(text.encode()).hexdigest(): group for text, group in groups.items()}
    assert len(found) == len(rows)
    assert all((r.keep_id, r.group_size) == digests[r.text_sha256] for r in found)
    assert sorted(r.text_sha256 for r in found if r.kept) == sorted(digests)
    assert all(r.doc_id == r.keep_id for r in found if r.kept)


def test_groups_of_equal_texts(spark, odd):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{odd}/documents.parquet").collect()]
    check(exact_duplicates(spark, odd).collect(), rows)


def test_odd_rows_and_empty_table(spark):
    check(duplicate_groups(keyed(documents(spark, ODD))).collect(), [row[:2] for row in ODD])
    assert duplicate_groups(keyed(documents(spark, []))).count() == 0


def test_identifiers_that_stand_for_two_chunks_are_replaced(spark, monkeypatch):
    strong, seeds = exact_dedup._identifier, []

    def weak_at_first(chunk, seed):
        seeds.append(seed)
        return strong(exact_dedup.F.left(chunk, exact_dedup.F.lit(1)) if seed == 0 else chunk, seed)

    monkeypatch.setattr(exact_dedup, "_identifier", weak_at_first)
    check(duplicate_groups(keyed(documents(spark, ODD))).collect(), [row[:2] for row in ODD])
    assert max(seeds) == 1


def test_shared_passages_share_chunks():
    cut = lambda text: re.findall(exact_dedup.CHUNK.removeprefix("(?s)"), text, re.S)
    passage = " ".join(f"word{chr(97 + i % 26)}{i % 7} hand bird" for i in range(3000))
    first, second = cut("A short beginning. " + passage), cut("Quite another and longer beginning of it. " + passage)
    assert "".join(first).endswith(passage) and len(set(first) & set(second)) > len(first) / 2

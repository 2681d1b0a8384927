import zlib
from collections import Counter, defaultdict

from rows import ODD, documents

from clinicflow.llm.sharding import interleaved, sharded_documents, write_shards
from clinicflow.llm.tables import keyed


def check(found, rows, shards=40):
    assert len(found) == len(rows)
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    counts = [len(slots[s]) for s in range(shards)]
    assert max(counts) - min(counts) <= 1 and set(slots) <= set(range(shards))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    data = [(i, (t or "").encode()) for i, t in rows]
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in found) == Counter((i, len(d) + 16, zlib.crc32(d)) for i, d in data)


def test_every_shard_has_the_mixture(spark, sf01):
    rows = spark.read.parquet(f"{sf01}/documents.parquet").collect()
    found = sharded_documents(spark, sf01).collect()
    check(found, [(r.doc_id, r.text) for r in rows])
    source, total = {r.doc_id: r.source for r in rows}, Counter(r.source for r in rows)
    mixture = Counter((r.shard, source[r.doc_id]) for r in found)
    assert all(abs(mixture[shard, s] - total[s] / 40) < 2 for shard in range(40) for s in total)


def test_odd_rows_and_empty_table(spark):
    check(interleaved(keyed(documents(spark, ODD))).collect(), [row[:2] for row in ODD])
    assert interleaved(keyed(documents(spark, []))).count() == 0


def test_written_shards_hold_all_rows_in_slot_order(spark, tmp_path, sf001):
    rows = spark.read.parquet(f"{sf001}/documents.parquet")
    write_shards(rows, str(tmp_path / "shards"), shards=4)
    stored = spark.read.parquet(str(tmp_path / "shards"))
    assert stored.drop("shard").exceptAll(rows).isEmpty() and stored.count() == rows.count()
    assert {r["count"] for r in stored.groupBy("shard").count().collect()} == {rows.count() // 4}

import corpus_pipeline
from rows import ODD, PROSE, documents

from clinicflow.llm.exact_dedup import exact_duplicates
from clinicflow.llm.quality_rules import document_quality


def stages(spark, docs, folder, scratch):
    found = {}
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, folder).write.parquet(f"{scratch}/{number}")
        docs = found[name] = spark.read.parquet(f"{scratch}/{number}")
    return found


def test_each_stage_takes_effect(spark, sf01, tmp_path):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    found = stages(spark, docs, sf01, tmp_path)
    assert all(found[name].columns == docs.columns for name in list(found)[:-1])
    ids = {name: [r.doc_id for r in rows.select("doc_id").collect()] for name, rows in found.items()}
    assert set(ids["quality rules"]) == {r.doc_id for r in document_quality(spark, sf01).where("kept").collect()}
    kept = {r.doc_id: r.keep_id for r in exact_duplicates(spark, sf01).collect()}
    assert len({kept[i] for i in ids["quality rules"]}) == len(ids["exact duplicates"]) == len(set(ids["exact duplicates"]))
    assert set(ids["near duplicates"]) <= set(ids["exact duplicates"])
    assert max(map(ids["source mix"].count, set(ids["source mix"]))) == 2
    assert set(ids["packing"]) == set(ids["source mix"])


def test_odd_rows_pass_through(spark, tmp_path):
    rows = [*ODD, *[(100 + i, f"{PROSE} {i} " + " ".join(f"w{i}x{k}" for k in range(40)), "a") for i in range(5)]]
    long = " ".join(f"word{k}" for k in range(3000))
    docs = documents(spark, [*rows, (200, long, "a"), (201, long + " more", "a")])
    found = stages(spark, docs, "", tmp_path)
    near = {name: {r.doc_id for r in found[name].where("doc_id >= 200").select("doc_id").collect()} for name in found}
    assert near["exact duplicates"] == {200, 201} and near["near duplicates"] == {200}
    assert found["source mix"].columns == docs.columns and found["packing"].count() > 0


def test_an_empty_table_stays_empty(spark, tmp_path):
    assert all(rows.count() == 0 for rows in stages(spark, documents(spark, []), "", tmp_path).values())


def test_run_applies_all_stages(spark, sf001):
    assert corpus_pipeline.run(spark, sf001).count() > 0

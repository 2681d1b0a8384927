"""The pseudonym crosswalk against hashes computed in plain Python."""

from __future__ import annotations

import hashlib

from clinicflow.plans import jobs


def digest(data: bytes) -> str:
    return hashlib.sha512(data).hexdigest().upper()[:32]


def test_crosswalk_links_utf8_and_legacy_hashes(spark, odd):
    rows = jobs.pseudonyms_compatible_with_existing_raw(spark, odd).collect()
    assert len(rows) == len({tuple(r) for r in rows})
    names = spark.read.parquet(f"{odd}/src_receipts.parquet").select("PAT_Name").where("PAT_Name IS NOT NULL")
    expected = {(digest(v.encode("utf-8")), digest(v.encode("utf-16-le"))) for (v,) in names.collect()}
    got = {(r.pseudonym, r.legacy_pseudonym) for r in rows if (r.table_name, r.column_name) == ("src_receipts", "PAT_Name")}
    assert got == expected
    births = [r for r in rows if r.column_name == "PAT_Geburtsdatum"]
    assert births and all(r.pseudonym == r.legacy_pseudonym for r in births)

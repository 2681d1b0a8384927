import hashlib
from collections import Counter

from clinicflow.llm.archives import archived_pages, find_captures, parse_record, read_records, url_key, write_archives, write_index
from clinicflow.llm.tables import keyed

PAGES = "page_id long, url string, html string, digest string"


def expected(rows):
    first, out = {}, Counter()
    data = [(i, (html or "").encode()) for i, html in rows]
    for i, payload in data:
        if len(payload) >= 100 and i is not None:
            first[payload] = min(i, first.get(payload, i))
    written = set()
    for i, payload in sorted(data, key=lambda r: (r[0] is None, r[0] or 0)):
        again = len(payload) >= 100 and payload in written
        written.add(payload)
        out[(i, len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if again else "response", first.get(payload) if again else None)] += 1
    return out


def test_pages_come_back_from_the_archives(spark, sf01, odd):
    for folder in (sf01, odd):
        rows = [(r.page_id, r.html) for r in spark.read.parquet(f"{folder}/pages.parquet").collect()]
        assert Counter(map(tuple, archived_pages(spark, folder).collect())) == expected(rows)


def test_lookups_return_whole_payloads(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("clinicflow.llm.archives.BLOCK_CAPTURES", 3)
    same, hot = "<p>made up for the test</p>" * 9, "http://hot.example.com/a"
    rows = [(i, hot if i % 3 else f"http://Example.com:8080/{i}", f"<p>{i} ü</p>", "x") for i in range(60)]
    rows += [(70, None, same, "x"), (71, "no url\r\nWARC-Type: metadata", same, "x"), (71, "http://[bad", same, "x"), (None, hot, None, "x")]
    pages = keyed(spark.createDataFrame(rows, PAGES))
    directory = write_index(write_archives(pages, str(tmp_path)), str(tmp_path / "index"))
    assert directory.count() > 20
    wanted = spark.createDataFrame([(url_key(u),) for u in (hot, "http://example.com:8080/3", None, "http://nowhere.org/")], "url_key string")
    found = read_records(find_captures(wanted, directory, str(tmp_path / "index")), str(tmp_path)).collect()
    payloads = {r.page_id: (r.payload or b"").decode() for r in found}
    assert payloads == {**{i: h for i, u, h, _ in rows if u == hot and i is not None}, 3: rows[3][2], 70: same, None: ""}
    assert len(found) == 40 + 3
    everything = find_captures(pages.selectExpr("row.url").toPandas().pipe(lambda p: spark.createDataFrame([(url_key(u),) for u in p["url"]], "url_key string")), directory, str(tmp_path / "index"))
    assert everything.count() == len(rows)
    assert Counter(r.record_type for r in read_records(everything, str(tmp_path)).collect()) == {"response": 62, "revisit": 2}


def test_empty_table(spark, tmp_path):
    directory = write_index(write_archives(keyed(spark.createDataFrame([], PAGES)), str(tmp_path)), str(tmp_path / "index"))
    assert find_captures(spark.createDataFrame([("k",)], "url_key string"), directory, str(tmp_path / "index")).count() == 0


def test_keys_and_records():
    assert url_key("https://www.News.example.com/a/b?q=1#top") == "com,example,news)/a/b?q=1"
    record = b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:5:0:0>\r\nContent-Length: 21\r\n\r\nHTTP/1.1 200 OK\r\n\r\nab\r\n\r\n"
    assert parse_record(record)[:2] == (5, 2)

"""Web archives (WARC) with a two-level capture index.

Pages are written as compressed records, equal payloads once. The index lists
captures in the order of their reversed-host URL keys, in compressed blocks,
with a sparse directory of the blocks. A lookup searches the directory, reads
the blocks that can hold the key, and then reads only the records they name.

All files go through a file system that driver and executors share, given as a
path or URI. A file is named by its writer's attempt and only counts once the
attempt's rows are saved, so a repeated task never damages an archive.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import re
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote, urlsplit

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from clinicflow.llm.tables import keyed, read_table
from clinicflow.sources.checkpoints import saved, shared_folder

MIN_SHARED_BYTES = 100  # smaller payloads are always written in full
MAX_BATCH_BYTES = 32 * 1024 * 1024  # of payloads handed back to Spark at once
BLOCK_CAPTURES = 500  # index lines in a compressed block
CAPTURE = "url_key string, file string, offset long, length long"
DIRECTORY = "index_file string, first_key string, last_key string, offset long, length long, captures long"
RECORD = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def file_system(folder: str):
    """The file system of a path or URI and the path within it."""
    from pyarrow.fs import FileSystem

    return FileSystem.from_uri(re.sub(r"^file:/+", "file:///", folder))


def target_uri(url: str | None) -> str:
    """A URL with everything escaped that could end a header line; a missing one becomes ``about:blank``."""
    return quote(url, safe="!#$%&'()*+,/:;=?@[]~") if url else "about:blank"


def url_key(url: str | None) -> str:
    """A URL's index key: host reversed, so that a site's captures stand together, then path and query."""
    uri = target_uri(url)
    try:
        parts = urlsplit(uri)
        host = (parts.hostname or "").removeprefix("www.")
        port = f":{parts.port}" if parts.port not in (None, 80, 443) else ""
    except ValueError:  # not a URL that has a host
        return uri
    return ",".join(reversed(host.split("."))) + port + ")" + (parts.path or "/") + (f"?{parts.query}" if parts.query else "")


def url_keys(url: str) -> Column:
    """Column of the index keys of the URLs in column ``url``."""
    return pandas_udf(lambda urls: pd.Series([url_key(u) for u in urls], dtype="object"), "string")(F.col(url))


def planned_records(pages: DataFrame) -> DataFrame:
    """What to write for each page: its ``digest``, and the page it refers to if another has the same payload.

    Of equal payloads of at least 100 bytes, the page with the smallest
    ``page_id`` is written; of repeated rows with that id, one of them.
    """
    payload = F.coalesce(F.col("row.html"), F.lit("")).cast("binary")
    pages = saved(pages.select("key", "row.page_id", F.octet_length(payload).alias("bytes"), F.sha2(payload, 256).alias("digest")))
    order = F.struct(F.col("page_id").isNull().alias("unnamed"), "page_id", "key")
    shared = pages.where(F.col("bytes") >= MIN_SHARED_BYTES).groupBy("digest").agg(F.min(order).alias("first"), F.count("*").alias("copies"))
    joined = pages.join(shared.where("copies > 1").drop("copies"), "digest", "left")
    return joined.select("key", "digest", F.when(F.col("first.key") != F.col("key"), F.col("first")).alias("first"))


def _record_id(page_id: str, key: str) -> Column:
    """A page's id and, as ids may repeat or be missing, its row's key."""
    parts = [F.coalesce(F.col(page_id).cast("string"), F.lit("")), F.col(f"{key}.file"), F.col(f"{key}.at")]
    return F.concat(F.lit("<urn:page:"), F.concat_ws(":", *parts), F.lit(">"))


def _page_id(record_id: str) -> int | None:
    page_id = record_id.split(":")[2]
    return int(page_id) if page_id else None


def _record(row, date: str) -> bytes:
    """One WARC record as a gzip member of its own."""
    payload, revisit = row.payload or b"", row.refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row.bytes}\r\n\r\n".encode()
    block = http if revisit else http + payload
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": row.record_id,
        "WARC-Date": date,
        "WARC-Target-URI": target_uri(row.url),
        "WARC-Payload-Digest": f"sha256:{row.digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if revisit:
        head["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        head["WARC-Refers-To"] = row.refers_to
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    return gzip.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n", compresslevel=4, mtime=0)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record for every page into ``folder``; returns the captures (``url_key``, ``file``, ``offset``, ``length``).

    Takes rows as :func:`~clinicflow.llm.tables.keyed` gives them, with
    ``page_id``, ``url`` and ``html``. Null html is an empty payload. An empty
    table gives no captures.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = file_system(folder)
        name, out, offset = f"{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            captures = []
            for row in batch.itertuples(index=False):
                out = out or files.open_output_stream(f"{root}/{name}", compression=None)
                record = _record(row, date)
                out.write(record)
                captures.append((url_key(row.url), name, offset, len(record)))
                offset += len(record)
            yield pd.DataFrame(captures, columns=["url_key", "file", "offset", "length"])
        if out:
            out.close()

    _make_folder(folder)
    revisit = F.col("first").isNotNull()
    ready = pages.join(planned_records(pages), "key").select(
        _record_id("row.page_id", "key").alias("record_id"),
        "row.url",
        "digest",
        F.coalesce(F.octet_length("row.html"), F.lit(0)).alias("bytes"),
        F.when(~revisit, F.col("row.html").cast("binary")).alias("payload"),
        F.when(revisit, _record_id("first.page_id", "first.key")).alias("refers_to"),
    )
    return saved(ready.mapInPandas(write, CAPTURE))


def _make_folder(folder: str) -> None:
    files, root = file_system(folder)
    files.create_dir(root, recursive=True)


def write_index(captures: DataFrame, folder: str) -> DataFrame:
    """Write the captures as sorted, compressed blocks into ``folder``; returns the directory, one row for each block."""

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = file_system(folder)
        name, out, offset, waiting = f"{uuid.uuid4().hex}.cdx.gz", None, 0, []
        for batch in chain(batches, [None]):
            waiting += [] if batch is None else batch.values.tolist()
            blocks = []
            while len(waiting) >= BLOCK_CAPTURES or (batch is None and waiting):
                block, waiting = waiting[:BLOCK_CAPTURES], waiting[BLOCK_CAPTURES:]
                out = out or files.open_output_stream(f"{root}/{name}", compression=None)
                data = gzip.compress("".join(json.dumps(c) + "\n" for c in block).encode(), compresslevel=6, mtime=0)
                out.write(data)
                blocks.append((name, block[0][0], block[-1][0], offset, len(data), len(block)))
                offset += len(data)
            yield pd.DataFrame(blocks, columns=["index_file", "first_key", "last_key", "offset", "length", "captures"])
        if out:
            out.close()

    _make_folder(folder)
    order = ["url_key", "file", "offset"]
    ordered = captures.repartitionByRange(*order).sortWithinPartitions(*order)
    return saved(ordered.mapInPandas(write, DIRECTORY))


def find_captures(keys: DataFrame, directory: DataFrame, folder: str) -> DataFrame:
    """The captures of every ``url_key`` in ``keys``, found through the index in ``folder``.

    Index files cover ranges of keys. The ranges, one short row for each file,
    are searched first and send a key to the files that can hold it; there, the
    file's part of the directory is searched for the blocks to read. A key with
    very many captures lies in several files and is looked up in all of them.
    """
    ranges = directory.groupBy("index_file").agg(F.min("first_key").alias("low"), F.max("last_key").alias("high")).orderBy("low", "high").collect()
    lows, highs, names = [r["low"] for r in ranges], [r["high"] for r in ranges], [r["index_file"] for r in ranges]

    @pandas_udf("array<string>")
    def files_with(wanted: pd.Series) -> pd.Series:
        return pd.Series([names[bisect_left(highs, key) : bisect_right(lows, key)] for key in wanted], dtype="object")

    def search(key: tuple, wanted: pd.DataFrame, blocks: pd.DataFrame) -> pd.DataFrame:
        files, root = file_system(folder)
        blocks = blocks.sort_values(["offset"])
        firsts, lasts = blocks["first_key"].tolist(), blocks["last_key"].tolist()
        keys, needed = set(wanted["url_key"]), set()
        for one in keys:
            needed.update(range(bisect_left(lasts, one), bisect_right(firsts, one)))
        found = []
        with files.open_input_file(f"{root}/{key[0]}") as source:
            for at in sorted(needed):
                block = gzip.decompress(source.read_at(int(blocks["length"].iloc[at]), int(blocks["offset"].iloc[at])))
                found += [c for c in map(json.loads, block.splitlines()) if c[0] in keys]
        return pd.DataFrame(found, columns=["url_key", "file", "offset", "length"])

    sent = keys.select("url_key").distinct().withColumn("index_file", F.explode(files_with("url_key")))
    return sent.groupBy("index_file").cogroup(directory.groupBy("index_file")).applyInPandas(search, CAPTURE)


def parse_record(record: bytes) -> tuple:
    """``page_id``, payload size, digest, type, page referred to, and payload of one record.

    Size and digest of a written payload are taken from the payload itself;
    a revisit states those of the payload it refers to.
    """
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page_id = _page_id(fields["WARC-Record-ID"])
    if fields["WARC-Type"] == "revisit":
        size = int(re.search(rb"Content-Length: (\d+)", http)[1])
        digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
        return page_id, size, digest, "revisit", _page_id(fields["WARC-Refers-To"]), None
    return page_id, len(payload), hashlib.sha256(payload).hexdigest(), "response", None, payload


def read_records(captures: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """Read the records that ``captures`` name, each by its range in its archive."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = file_system(folder)
        name, source = None, None
        names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
        for batch in batches:
            found, size = [], 0
            for file, offset, length in zip(batch["file"], batch["offset"], batch["length"], strict=True):
                if file != name:
                    if source:
                        source.close()
                    name, source = file, files.open_input_file(f"{root}/{file}")
                record = parse_record(gzip.decompress(source.read_at(length, offset)))
                found.append(record if payloads else (*record[:5], None))
                size += record[1] if payloads else 0
                if size > MAX_BATCH_BYTES:
                    yield pd.DataFrame(found, columns=names, dtype="object")
                    found, size = [], 0
            yield pd.DataFrame(found, columns=names, dtype="object")

    # A fixed number, as Spark would merge these short rows into few tasks, whatever the records' size.
    tasks = int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = captures.repartitionByRange(tasks, "file", "offset").sortWithinPartitions("file", "offset")
    return ordered.select("file", "offset", "length").mapInPandas(read, RECORD)


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive all pages, then find every URL through the index and read its records back."""
    folder = f"{shared_folder(spark)}/archive-{uuid.uuid4().hex}"
    pages = keyed(read_table(spark, source_dir, "pages"))
    directory = write_index(write_archives(pages, folder), f"{folder}/index")
    captures = saved(find_captures(pages.select(url_keys("row.url").alias("url_key")), directory, f"{folder}/index"))
    return read_records(captures, folder, payloads=False).drop("payload")

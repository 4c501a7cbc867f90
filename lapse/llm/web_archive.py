"""Write web pages to WARC archives, and read them back.

Pages are sorted by id into shards of about equal size. Each shard goes to
gzipped files, a new one whenever the size on disk is reached. Files are
written under temporary names and renamed when complete, and a manifest that
lists them is written last; readers go by the manifest, so what a lost task
left behind is never read. Equal pages give equal files.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.session import run_dir
from lapse.sources.sinks import read_table

#: Ranges of ids whose sizes are summed to find the shards.
RANGES = 4096
DATE = "2025-01-01T00:00:00Z"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str = DATE) -> bytes:
    """One WARC record: a response, or a revisit of the page ``refers_to``.

    A revisit has the HTTP headers of the page, its length among them, but not
    the page.
    """
    name = lambda number: f"<urn:page:{'' if number is None else number}>"
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": name(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe="%/:=&?~#+!$,;'@()*[]") if url else None,
        "WARC-Profile": None if refers_to is None else REVISIT,
        "WARC-Refers-To": None if refers_to is None else name(refers_to),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Block-Digest": f"sha1:{base64.b32encode(hashlib.sha1(block).digest()).decode()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _write(folder: str, file_bytes: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = pyarrow.fs.FileSystem.from_uri(folder)
        done, shard, number, held, size, n = [], None, 0, [], 0, 0
        linked, links = None, {}  # an id, and what its pages refer to by their digest

        def close():
            if held:
                final, temporary = f"{shard:06d}-{number:04d}.warc.gz", f"{root}/_temporary/{uuid.uuid4().hex}"
                with store.open_output_stream(temporary, compression=None) as out:
                    out.write(b"".join(held))
                store.move(temporary, f"{root}/{final}")
                done.append((final, n, size))

        for batch in batches:
            for row in zip(*(batch[c] for c in ("shard", "id", "url", "html", "digest", "refers_to"))):
                at, page_id, url, html, digest, refers_to = (x.as_py() for x in row)
                if page_id != linked:
                    linked, links = page_id, {}
                if digest:  # comes before the page
                    links[digest] = refers_to
                    continue
                payload = (html or "").encode()
                refers_to = links.get(hashlib.sha1(payload).hexdigest()) if links else None
                if at != shard or size >= file_bytes:
                    close()
                    number, held, size, n = number + 1 if at == shard else 0, [], 0, 0
                    shard = at
                held.append(gzip.compress(record(page_id, url, payload, refers_to), 6, mtime=0))
                size, n = size + len(held[-1]), n + 1
        close()
        columns = list(zip(*done)) or [(), (), ()]
        yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, (pa.string(), pa.int64(), pa.int64()))], names=["file", "records", "bytes"])

    return write


def write_archives(
    pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
    shard_bytes: int = 32 << 20, file_bytes: int = 32 << 20, revisit_bytes: int = 1000,
) -> DataFrame:
    """Write a WARC record for every row of ``pages`` into ``folder``, a new one.

    Of pages with the same payload of at least ``revisit_bytes``, the one with
    the largest id is written whole and the others refer to it. Pages that share
    an id are written each, by their own payload. Null pages are empty; null ids and addresses are left out of the record. Returns the
    manifest (file, records, bytes), which is also stored in the folder.
    """
    spark = pages.sparkSession
    pages = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), F.coalesce(html_col, F.lit("")).alias("html"))
    known = pages.select("id", F.octet_length("html").alias("size"), F.sha1(F.col("html").cast("binary")).alias("digest"))
    known = known.where(f"size >= {revisit_bytes} and id is not null")
    last = known.groupBy("digest").agg(F.max("id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = known.join(last, "digest").where("id <> refers_to").select("id", "digest", "refers_to").distinct()

    low, high = pages.agg(F.min("id"), F.max("id")).first()
    low, width = low or 0, ((high or 0) - (low or 0)) // RANGES + 1
    part = F.coalesce(F.expr(f"cast((id - {low}L) div {width}L as int)"), F.lit(0))
    sizes = np.zeros(RANGES, dtype=np.int64)
    for row in pages.groupBy(part.alias("part")).agg(F.sum(F.octet_length("html")).alias("size")).collect():
        sizes[row["part"]] = row["size"]
    shards = ((np.cumsum(sizes) - sizes) // shard_bytes).tolist()
    shard = F.element_at(F.array(*map(F.lit, shards)), part + 1) if shards[-1] else F.lit(0)

    pyarrow_store, root = pyarrow.fs.FileSystem.from_uri(folder)
    pyarrow_store.create_dir(f"{root}/_temporary", recursive=True)
    # The links travel with the pages and sort before them, so page bodies move once.
    rows = pages.unionByName(revisits, allowMissingColumns=True).withColumn("shard", shard.cast("int")).repartitionById(shards[-1] + 1, F.col("shard"))
    files = rows.sortWithinPartitions("shard", "id", F.col("digest").asc_nulls_last(), "url", "html").mapInArrow(_write(folder, file_bytes), "file string, records long, bytes long")
    files.write.json(f"{folder}/manifest")
    return spark.read.schema("file string, records long, bytes long").json(f"{folder}/manifest")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = lambda text: int(text[10:-1]) if text and text[10:-1] else None
    for batch in batches:
        for content in batch["content"]:
            stream, rows = gzip.GzipFile(fileobj=io.BytesIO(content.as_buffer())), []
            while stream.readline():
                head = dict(line.decode().rstrip("\r\n").split(": ", 1) for line in iter(stream.readline, b"\r\n"))
                block = stream.read(int(head["Content-Length"]))
                stream.read(4)
                http, _, payload = block.partition(b"\r\n\r\n")
                digest = base64.b32decode(head["WARC-Payload-Digest"][5:])
                whole = head["WARC-Type"] == "response"
                if whole and hashlib.sha1(payload).digest() != digest:
                    raise ValueError(f"damaged record {head['WARC-Record-ID']}")
                size = int(re.search(rb"Content-Length: (\d+)", http)[1])
                rows.append((number(head["WARC-Record-ID"]), head.get("WARC-Target-URI"), payload.decode() if whole else None, size, digest.hex(), head["WARC-Type"], number(head.get("WARC-Refers-To"))))
                if len(rows) == 500:
                    yield _page_batch(rows)
                    rows = []
            yield _page_batch(rows)


PAGE = "page_id long, url string, html string, payload_bytes long, payload_digest string, record_type string, refers_to long"


def _page_batch(rows: list[tuple]) -> pa.RecordBatch:
    names = [c.split()[0] for c in PAGE.split(", ")]
    kinds = [pa.int64() if c.split()[1] == "long" else pa.string() for c in PAGE.split(", ")]
    return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [()] * len(names), kinds)], names=names)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of the archives that the folder's manifest lists.

    Digests are checked. The html of a revisit is null.
    """
    files = spark.read.schema("file string").json(f"{folder}/manifest")
    if files.isEmpty():
        return spark.createDataFrame([], PAGE)
    content = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(folder)
    content = content.withColumn("file", F.element_at(F.split("path", "/"), -1)).join(F.broadcast(files), "file", "left_semi")
    return content.select("content").mapInArrow(_read, PAGE)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to archives and return what reading them back gives."""
    folder = run_dir(spark, "web-archive")
    write_archives(read_table(spark, sf_dir, "pages"), folder)
    return read_archives(spark, folder).drop("url", "html")

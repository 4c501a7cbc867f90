"""Archives give back the pages written to them."""

import hashlib

from lapse.llm.web_archive import archived_pages, read_archives, write_archives
from lapse.session import run_dir


def expected(pages: dict) -> dict:
    last = {}
    for key in sorted(pages):
        last[pages[key] or ""] = key
    out = {}
    for key, html in pages.items():
        data = (html or "").encode()
        refers_to = last[html or ""] if len(data) >= 1000 and last[html or ""] != key else None
        out[key] = (len(data), hashlib.sha1(data).hexdigest(), "response" if refers_to is None else "revisit", refers_to)
    return out


def test_pages_table_comes_back(spark, sf001):
    pages = {r["page_id"]: r["html"] for r in spark.read.parquet(f"{sf001}/pages.parquet").collect()}
    assert {r[0]: tuple(r)[1:] for r in archived_pages(spark, sf001).collect()} == expected(pages)


def test_odd_pages_in_many_files(spark):
    pages = {k: "é" * 500 if k % 3 else f"<p>{k}\r\n\r\n</p>" * 200 for k in range(0, 900, 7)} | {-5: None, 2: "", 3: "é" * 499, 4: "q" * 300_000}
    df = spark.createDataFrame([(k, None if k % 2 else f"http://a/ü\n{k}", h, "x") for k, h in pages.items()], "page_id long, url string, html string, id string")
    folders = [run_dir(spark, "archive-test") for _ in range(2)]
    files = [write_archives(df.repartition(n), f, shard_bytes=20_000, file_bytes=500) for n, f in zip((2, 5), folders)]
    assert sorted(map(tuple, files[0].collect())) == sorted(map(tuple, files[1].collect())) and files[0].count() > 5
    rows = read_archives(spark, folders[0]).collect()
    assert {r["page_id"]: tuple(r)[3:] for r in rows} == expected(pages)
    assert all(r["html"] == (pages[r["page_id"]] or "") for r in rows if r["record_type"] == "response")
    empty = run_dir(spark, "archive-test")
    write_archives(df.limit(0), empty)
    assert read_archives(spark, empty).count() == 0


def test_pages_that_share_an_id_are_linked_by_their_own_payload(spark):
    same, other = "s" * 2000, "o" * 2000
    df = spark.createDataFrame([(1, None, same), (1, None, other), (9, None, same), (None, None, same)], "page_id long, url string, html string")
    folder = run_dir(spark, "archive-test")
    write_archives(df, folder)
    rows = sorted((r["page_id"] or 0, r["record_type"], r["refers_to"], r["html"]) for r in read_archives(spark, folder).collect())
    assert rows == [(0, "response", None, same), (1, "response", None, other), (1, "revisit", 9, None), (9, "response", None, same)]

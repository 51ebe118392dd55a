import base64
import gzip
import hashlib

from growthlens.llm.storage import new_folder, store_of
from growthlens.llm.warc import CHUNK_BYTES, archived_pages, read_chunks, write_archives

LONG = "<p>é\r\n\r\n" * 300_000
PAGES = [
    (1, "http://a.example/x y", "<html>A</html>"),
    (2, None, "<html>A</html>"),
    (3, "u", None),
    (4, "u", ""),
    (5, "u", LONG),
    (6, "u", LONG),
    (7, "u", "unique"),
    (7, "u", "unique"),
    (None, "u", "<html>A</html>"),
]


def digest(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


def test_round_trip(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").selectExpr("*", "'x' as digest")
    archives = write_archives(pages, new_folder(spark, "warc"), archive_bytes=1000)
    rows = archived_pages(archives).collect()
    first = {}
    for page, _, html in PAGES:
        if page is not None:
            first[html or ""] = min(page, first.get(html or "", page))
    expected = [
        (p, len((h or "").encode()), digest(h), *(("response", None) if first[h or ""] == p else ("revisit", first[h or ""])))
        for p, _, h in PAGES
    ]
    assert sorted(map(tuple, rows), key=str) == sorted(expected, key=str)


def test_long_payloads_come_in_chunks_with_running_digests(spark):
    pages = spark.createDataFrame(PAGES[:6], "page_id long, url string, html string")
    archives = write_archives(pages, new_folder(spark, "warc"))
    chunks = sorted((c for c in read_chunks(archives).collect() if c["page_id"] == 5), key=lambda c: c["chunk"])
    assert len(chunks) > 2 and all(len(c["data"]) <= CHUNK_BYTES for c in chunks)
    assert [c["last"] for c in chunks] == [False] * (len(chunks) - 1) + [True]
    data = b""
    for chunk in chunks:
        data += chunk["data"]
        assert chunk["bytes_so_far"] == len(data)
        assert chunk["digest_so_far"] == base64.b32encode(hashlib.sha1(data).digest()).decode()
    assert data == LONG.encode()


def test_archives_are_plain_gzip_and_small_payloads_can_stay(spark):
    pages = spark.createDataFrame(PAGES[:2], "page_id long, url string, html string")
    archives = write_archives(pages, new_folder(spark, "warc"), min_revisit_bytes=100)
    assert {r["record_type"] for r in archived_pages(archives).collect()} == {"response"}
    store, path = store_of(archives.first()["file"])
    text = gzip.decompress(store.open_input_stream(path, compression=None).read()).decode()
    assert text.startswith("WARC/1.1\r\nWARC-Type: response\r\n") and "<html>A</html>\r\n\r\n" in text


def test_empty_table(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert archived_pages(write_archives(pages, new_folder(spark, "warc"))).count() == 0

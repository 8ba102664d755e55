import base64
import hashlib

from socialpulse.llm import staging, web_archive

# Made-up pages: repeated, empty and null payloads, line breaks that look like
# the end of a record, and urls that are not urls.
PAGES = [
    (5, "http://www.example.org/a?x=1", "<p>é\r\n\r\nWARC/1.0\r\n\r\n</p>"),
    (3, "http://www.example.org/a?x=1", "<p>é\r\n\r\nWARC/1.0\r\n\r\n</p>"),
    (9, "https://EXAMPLE.org:8080/b", "<p>é\r\n\r\nWARC/1.0\r\n\r\n</p>"),
    (1, None, None),
    (2, "http://[broken", ""),
    (4, "a\r\nb\tc", "x\r\n\r\n"),
    (6, "", "x" * 100_000),
]


def archived(spark, rows, least_bytes=0, block_lines=2):
    """The pages' URLs, and the index of their archives."""
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    archives, index = (staging.new_folder(spark, n) for n in ("archives", "index"))
    web_archive.write_archives(pages, archives, least_bytes, file_records=2)
    web_archive.build_index(spark, archives, index, block_lines)
    return index, pages.select(web_archive.target_url().alias("url"))


def test_all_pages_come_back(spark):
    for least in (0, 1, 10**9):
        rows = {int(r.page_id): r for r in web_archive.find_captures(spark, *archived(spark, PAGES, least)).collect()}
        assert len(rows) == len(PAGES)
        for page, _, html in PAGES:
            payload = (html or "").encode()
            first = min(p for p, _, h in PAGES if (h or "") == (html or ""))
            again = first != page and len(payload) >= least
            row = rows[page]
            assert row.payload_bytes == len(payload)
            assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
            assert (row.record_type, row.refers_to) == (("revisit", str(first)) if again else ("response", None))


def test_lookup_reads_the_captures_of_a_url(spark):
    rows = PAGES + [(100 + i, f"http://host{i % 7}.example.org/{i // 14}", f"page {i}") for i in range(90)]
    rows += [(1000 + i, "http://often.example.org/", f"again {i}") for i in range(60)]
    index, _ = archived(spark, rows, block_lines=4)
    urls = ["http://www.example.org/a?x=1", "http://host3.example.org/2", "http://nowhere.example/", "http://zz.org/"]
    urls += ["http://often.example.org/", "http://often.example.org/", None]
    found = web_archive.find_captures(spark, index, spark.createDataFrame([(u,) for u in urls], "url string"))
    pages = sorted((r.url, int(r.page_id)) for r in found.collect())
    assert pages == sorted((url, page) for page, url, _ in rows if url and url in urls)


def test_archives_of_large_pages_are_scanned_in_pieces(spark):
    index, urls = archived(spark, [(i, f"http://large.org/{i}", chr(97 + i) * 5_000_000) for i in range(4)])
    found = web_archive.find_captures(spark, index, urls).collect()
    assert sorted((int(r.page_id), r.payload_bytes) for r in found) == [(i, 5_000_000) for i in range(4)]


def test_empty_table(spark):
    assert web_archive.find_captures(spark, *archived(spark, [])).count() == 0

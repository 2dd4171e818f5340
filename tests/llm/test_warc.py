import glob
import hashlib
import zlib

from pluvia.llm import warc

# Pages in this file are made up for the tests.
LONG = "é\r\n\r\nWARC/1.1\r\n" * 90


def test_archives_round_trip(spark, scratch):
    pages = [(1, "http://a.example/1", LONG), (5, None, LONG), (3, "http://a.example/\r\nx", LONG), (7, "u", "short"), (8, "u", "short"),
             (9, "u", None), (10, "u", LONG + "x"), (None, "u", LONG), (5, "u", LONG)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    rows = warc.archive_report(spark, scratch).collect()
    want = []
    for page, _, html in pages:
        body = (html or "").encode()
        revisit = html == LONG and page != 5
        want.append((page, len(body), hashlib.sha1(body).hexdigest(), "revisit" if revisit else "response", 5 if revisit else None))
    want[1] = (*want[1][:3], "revisit", 5)  # one of the two rows of page 5 refers to the other
    assert sorted(map(tuple, rows), key=str) == sorted(want, key=str)


def test_empty_table(spark, scratch):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    assert warc.archive_report(spark, scratch).count() == 0


def test_small_files_and_many_passes_give_the_same_archives(spark, scratch, monkeypatch):
    monkeypatch.setattr(warc, "FILE_BYTES", 2000)
    monkeypatch.setattr(warc, "PASS_RECORDS", 40)
    pages = spark.createDataFrame([(i, f"u{i}", f"{i % 7} {LONG}") for i in range(60)], "page_id long, url string, html string")
    warc.archive_pages(pages.coalesce(2), f"{scratch}/raw")
    files = glob.glob(f"{scratch}/raw/part-*")
    # Files are cut by size, and each of their records is compressed by itself.
    assert len(files) > 4
    data = open(files[0], "rb").read()
    records = data.count(b"\x1f\x8b\x08")
    assert 2000 <= len(data) < 3000 and records > 1
    first = zlib.decompressobj(31).decompress(data)
    assert first.startswith(b"WARC/1.1\r\n") and first.endswith(b"\r\n\r\n") and first.count(b"WARC-Record-ID") == 1
    # The parts of the files share them out.
    parts = [{r.file for r in warc.read_archives(spark, f"{scratch}/raw", part=i, parts=2).collect()} for i in range(2)]
    assert sum(map(len, parts)) == len(set.union(*parts)) == len(files)

    warc.deduplicate_archives(spark, f"{scratch}/raw", f"{scratch}/final")
    got = {r.page_id: (r.record_type, r.refers_to, r.bytes) for r in warc.resolved_records(spark, f"{scratch}/final").collect()}
    last = {i % 7: i for i in range(60)}
    size = len(f"0 {LONG}".encode())
    assert got == {i: ("response", None, size) if last[i % 7] == i else ("revisit", last[i % 7], size) for i in range(60)}

"""Archives written and read back through their index."""

import base64
import gzip
import hashlib

from playrank.llm.warc import make_record, merge_ranges, read_records, write_archives

PAGES = "page_id bigint, url string, html string"
ROWS = [(1, "http://a.example/", "<p>ä</p>"), (2, None, "<p>ä</p>"), (3, "http://c.example/\nx", None), (4, "u", ""), (5, "u", "long " * 40_000),
        (6, "u", "WARC/1.1\r\n\r\nx\r\n\r\n"), (None, "n", "<p>ä</p>"), (7, "u", "rep"), (7, "u", "rep")]


def test_round_trip(spark, tmp_path):
    index = write_archives(spark.createDataFrame(ROWS, PAGES + ""), f"file://{tmp_path}/w")
    found = read_records(index, f"file://{tmp_path}/w").collect()
    assert len(found) == len(ROWS)
    pages = {i: (h or "").encode() for i, _, h in ROWS}
    for r in found:
        payload = pages[r.page_id]
        assert r.payload_bytes == len(payload)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        original = max((i for i, p in pages.items() if i is not None and p == payload))
        revisit = r.page_id is not None and r.page_id != original
        assert (r.record_type, r.refers_to) == (("revisit", original) if revisit else ("response", None))
        assert (r.payload is None) == revisit and (revisit or bytes(r.payload) == payload)


def test_short_payloads_are_never_revisits(spark, tmp_path):
    index = write_archives(spark.createDataFrame(ROWS, PAGES), f"file://{tmp_path}/w", least_bytes=5)
    assert {r.page_id for r in index.where("record_type = 'revisit'").collect()} == {1}


def test_selected_records_and_empty_table(spark, tmp_path):
    index = write_archives(spark.createDataFrame(ROWS, PAGES), f"file://{tmp_path}/w")
    assert [r.page_id for r in read_records(index.where("page_id = 5"), f"file://{tmp_path}/w").collect()] == [5]
    none = write_archives(spark.createDataFrame([], PAGES), f"file://{tmp_path}/e")
    assert read_records(none, f"file://{tmp_path}/e").count() == 0


def test_ranges_merge_over_small_gaps():
    assert merge_ranges([(30, 5), (0, 10), (12, 8)], gap=2) == [(0, 20, [(0, 10), (12, 8)]), (30, 35, [(30, 5)])]


def test_each_record_is_a_gzip_member():
    text = gzip.decompress(make_record(1, "http://a.example/", b"x", None)).decode()
    assert text.startswith("WARC/1.1\r\nWARC-Type: response\r\n") and text.endswith("\r\n\r\nx\r\n\r\n")

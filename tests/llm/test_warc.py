import base64
import hashlib

import pytest
import zstandard

from pactum.llm.storage import read_range
from pactum.llm.warc import archive_pages, parse, read_archives, read_frame, seek_table, write_archives
from pactum.session import run_dir


def _digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def _expected(rows, min_bytes=0):
    out = []
    for page_id, _, html, *_ in rows:
        size = len((html or "").encode())
        first = min((r[0] for r in rows if r[0] is not None and (r[2] or "") == (html or "")), default=None)
        again = page_id is not None and size >= min_bytes and first < page_id
        out.append((page_id, size, _digest(html), "revisit" if again else "response", first if again else None))
    return sorted(out, key=repr)


ROWS = [(5, "http://a/\r\nx", "<p>é</p>\r\n\r\n", "x"), (2, None, "<p>é</p>\r\n\r\n", "x"), (7, "u", None, None), (8, "u", "", None),
        (3, "u", "once", None), (3, "u", "once", None), (9, "u", "once", None), (9, "u", "once", None),
        (None, "u", "once", None), (11, "u", "long " * 500_000, None)]


@pytest.mark.parametrize("min_bytes", [0, 5])
def test_archives_give_back_every_page(spark, min_bytes):
    df = spark.createDataFrame(ROWS, "page_id long, url string, html string, refers_to string")
    index = write_archives(df, run_dir(spark, "warc"), min_bytes)
    assert sorted(map(tuple, read_archives(index).collect()), key=repr) == _expected(ROWS, min_bytes)


def test_no_pages_give_no_records(spark):
    assert archive_pages(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []


def test_one_record_is_found_by_its_frame_and_offset(spark):
    rows = [(i, "u", f"page {i} " * 3000) for i in range(200)]
    index = write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1),
                           run_dir(spark, "warc")).collect()
    assert len(index) > 2
    row, at = next((r, x) for r in index for x in r.records if x.page_id == 150)
    data = read_frame(row.path, row.start, row.size)
    assert parse(data[at.offset:at.offset + at.length])[0]["payload_digest"] == _digest(rows[150][2])
    whole = read_range(row.path)
    table = seek_table(whole)
    assert [(r.frame, r.size) for r in sorted(index, key=lambda r: r.frame)] == [(i, s) for i, (s, _) in enumerate(table)]
    # A plain decompressor reads the file too: it skips the seek table.
    with zstandard.ZstdDecompressor().stream_reader(whole, read_across_frames=True) as plain:
        assert len(plain.read()) == sum(n for _, n in table)

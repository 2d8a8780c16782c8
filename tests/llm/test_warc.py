"""WARC round trips: every payload comes back, by offset, from single gzip members."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import os

import pytest

from loadsight.llm import warc


def digest(text: str | None) -> str:
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


PAGES = [(5, "http://a", "<p>é</p>"), (3, "http://b\r\nX: y", "<p>é</p>"), (9, None, None), (7, "u", ""), (1, "u", "\r\n\r\nWARC/1.1\r\n\r\n"),
         (2, "u", "x" * 3_000_000), (None, "u", "<p>é</p>"), (4, "u", "alone")]


def test_pages_come_back(spark, tmp_path):
    spark.createDataFrame(PAGES, "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    found = {r.page_id: tuple(r)[1:] for r in warc.archived_pages(spark, str(tmp_path)).collect()}
    revisits = {5: 3, 9: 7}
    assert found == {i: (len((h or "").encode()), digest(h), "revisit" if i in revisits else "response", revisits.get(i))
                     for i, _, h in PAGES}


def test_members_stand_alone(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").repartition(2)
    warc.write_archives(pages, str(tmp_path / "whole"), least_bytes=1)
    index = warc.normalise(spark, str(tmp_path / "whole"), str(tmp_path / "cut")).collect()
    assert len(index) == len(PAGES) and sum(r.record_type == "revisit" for r in index) == 1
    for row in index:
        with open(row.archive, "rb") as file:
            file.seek(row.offset)
            record = gzip.decompress(file.read(row.length))
        assert record.startswith(b"WARC/1.1\r\n") and row.record_id.encode() in record and record.endswith(b"\r\n\r\n")
    for name in {os.path.basename(r.archive) for r in index}:
        with gzip.open(tmp_path / "whole" / name) as whole, gzip.open(tmp_path / "cut" / name) as cut:
            assert whole.read() == cut.read()
    assert not [x for x in os.listdir(tmp_path / "cut") if x.startswith(".part") and not x.endswith(".crc")]


def test_empty_tables_and_broken_archives(spark, tmp_path):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    assert warc.archived_pages(spark, str(tmp_path)).count() == 0
    # An archive that was cut short, made up for the test.
    whole = gzip.compress(b"WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n" * 2)
    assert len(list(warc.records(warc.inflate(io.BytesIO(whole + whole))))) == 4
    with pytest.raises(ValueError):
        list(warc.records(warc.inflate(io.BytesIO(whole[:-12]))))

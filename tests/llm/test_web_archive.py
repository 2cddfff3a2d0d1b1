"""Archives written and read back, whole and damaged.  All pages and all damage are made up."""

from __future__ import annotations

import gzip
import hashlib
import os

import pyarrow as pa
import pytest

from fizzledger.llm import web_archive as wa
from tests.llm.texts import words

SHARED = "same page " * 200
PAGES = [
    (1, "http://a.org/?q=a b\r\n", SHARED), (2, "http://b.org/", SHARED), (3, None, SHARED), (4, "http://d.org/ä", "short"),
    (5, "http://e.org/", "short"), (6, "", None), (7, "http://g.org/", ""), (8, "http://h.org/", "ünique\r\n\r\nWARC/1.1\r\n" * 90),
    (3, "http://i.org/", SHARED), (None, "http://j.org/", SHARED), (None, "http://k.org/", "no id " * 300), (None, "http://l.org/", "no id " * 300),
]
SCHEMA = "page_id long, url string, html string"


def test_pages_come_back_and_equal_ones_refer_to_one(spark, scratch_dir):
    pages = spark.createDataFrame([(*p, "x") for p in PAGES], f"{SCHEMA}, digest string").repartition(3)
    files = wa.write_archives(pages, f"{scratch_dir}/archives")
    assert files.agg({"records": "sum"}).first()[0] == len(PAGES)
    found = wa.read_archives(files).collect()
    assert not [r for r in found if r["damage"]]
    got = sorted((r["record_id"], r["refers_to"] or "", r["payload_bytes"], r["payload_digest"], r["payload"]) for r in found)
    want = []
    for page_id, _, html in PAGES:
        data = (html or "").encode()
        refers = html == SHARED and page_id != 3
        want.append((wa.page_urn(page_id), wa.page_urn(3) if refers else "", len(data), hashlib.sha1(data).hexdigest(), None if refers else data))
    assert got == sorted(want)
    assert {r["url"] for r in found} == {"http://a.org/?q=a%20b%0D%0A", "http://d.org/ä", None, *(f"http://{x}.org/" for x in "beghijkl")}


def test_a_file_that_is_not_listed_is_not_read(spark, scratch_dir):
    files = wa.write_archives(spark.createDataFrame(PAGES, SCHEMA), f"{scratch_dir}/archives")
    with open(f"{scratch_dir}/archives/pages-left-behind.warc.gz", "wb") as left:
        left.write(b"begun by an executor that was lost")
    assert wa.read_archives(files).count() == len(PAGES)


def records(n):
    return [wa.page_record(k, "http://x.org", " ".join(words(k, 200)).encode(), digest(k), None, "2026-01-01T00:00:00Z") for k in range(n)]


def digest(k):
    return hashlib.sha1(" ".join(words(k, 200)).encode()).hexdigest()


def flipped(data, at):
    return data[:at] + bytes([data[at] ^ 0x55]) + data[at + 1:]


DAMAGE = {
    "none": (lambda r: r, []),
    "a byte in the middle": (lambda r: [*r[:2], flipped(r[2], len(r[2]) // 2), *r[3:]], [2]),
    "the start": (lambda r: [flipped(r[0], 1), *r[1:]], [0]),
    "the end cut off": (lambda r: [*r[:-1], r[-1][:-9]], [5]),
    "the middle cut out": (lambda r: [*r[:3], r[3][:500], r[4][600:], r[5]], [3, 4]),
    "junk between": (lambda r: [*r[:4], b"\x00junk \x1f\x8b\x08 WARC/9 " * 9, *r[4:]], []),
}


@pytest.mark.parametrize("pack", [gzip.compress, bytes], ids=["gzip", "plain"])
@pytest.mark.parametrize("damage", DAMAGE)
@pytest.mark.parametrize("window", [wa.READ_BYTES, 4096])
def test_all_undamaged_records_are_salvaged(monkeypatch, pack, damage, window):
    monkeypatch.setattr(wa, "READ_BYTES", window)
    spoil, lost = DAMAGE[damage]
    whole = [pack(r) for r in records(6)]
    parts = spoil(whole)
    data = b"".join(parts)
    found = list(wa.salvage(pa.BufferReader(data)))
    good = [r for r in found if "damage" not in r]
    assert [r["record_id"] for r in good] == [wa.page_urn(k) for k in range(6) if k not in lost]
    assert all(data[r["offset"]:r["offset"] + r["bytes"]] in whole for r in good)
    # Records and gaps cover the archive without overlap; what is lost lies in one gap.
    assert [r["offset"] for r in found] + [len(data)] == [0, *(r["offset"] + r["bytes"] for r in found)]
    assert len(found) - len(good) == (damage != "none")


def test_other_writers_records(scratch_dir):
    info = b"WARC/1.0\r\nWARC-Type: warcinfo\r\ncontent-length: 5\r\n\r\nhello\r\n\r\n"
    (row,) = wa.salvage(pa.BufferReader(info))
    assert (row["record_type"], row["payload"], row["payload_bytes"]) == ("warcinfo", b"hello", 5)
    (row,) = wa.salvage(pa.BufferReader(info.replace(b"5", b"x")))
    assert row == {"offset": 0, "bytes": len(info), "damage": "no content length"}
    assert not list(wa.salvage(pa.BufferReader(b"")))


def test_an_empty_table(spark, scratch_dir):
    files = wa.write_archives(spark.createDataFrame([], SCHEMA), os.path.join(scratch_dir, "archives"))
    assert wa.read_archives(files).isEmpty()

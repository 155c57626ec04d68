import base64
import gzip
import hashlib
import os

import pytest

from odd_rows import ODD_TEXTS, random_texts
from strata.llm.shared import shared_folder
from strata.llm.warc import read_warc, write_warc


def pages(spark, rows, kind="long"):
    return spark.createDataFrame([(*r, "x") for r in rows], f"page_id {kind}, url string, html string, shard string")


@pytest.mark.parametrize("least", [0, 20])
def test_round_trip(spark, least):
    texts = ODD_TEXTS + random_texts(60, 1) + ["same payload of some length"] * 30
    rows = [(1000 - 7 * i, f"http://a.example/{i}?q=é&b=\n" if i % 9 else None, t) for i, t in enumerate(texts)]
    folder = shared_folder(spark, "warc")
    manifest = write_warc(pages(spark, rows), folder, revisit_from=least, shard_bytes=3000, file_bytes=600)
    assert manifest.count() > 5
    got = {int(r.record_id): r for r in read_warc(spark, folder).collect()}
    assert len(got) == len(rows) == sum(r.records for r in manifest.collect())
    for page, _, text in rows:
        data = (text or "").encode()
        first = min(p for p, _, t in rows if (t or "").encode() == data)
        r = got[page]
        assert r.payload_bytes == len(data) and r.payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        again = len(data) >= least and first != page
        assert (r.record_type, r.refers_to) == (("revisit", str(first)) if again else ("response", None))
        assert r.payload == (None if again else data)


def test_files_are_sorted_and_the_same_on_every_run(spark):
    rows = [(i, "u", t) for i, t in enumerate(random_texts(200, 3))]
    made = []
    for parts in (1, 5):
        folder = shared_folder(spark, "warc")
        made.append(sorted(map(tuple, write_warc(pages(spark, rows).repartition(parts), folder, shard_bytes=20_000, file_bytes=5000).collect())))
        top = folder.removeprefix("file:")
        text = b"".join(gzip.open(f"{top}/archives/{name}").read() for name, *_ in made[-1])
        ids = [int(x.split(b">")[0]) for x in text.split(b"WARC-Record-ID: <tag:strata,2025:page/")[1:]]
        assert ids == list(range(200)) and not os.listdir(f"{top}/unfinished")
    assert made[0] == made[1]


def test_repeated_missing_and_text_ids(spark):
    rows = [("b", "u", "x"), ("b", "u", "x"), ("a", "u", "x"), (None, None, "x"), (None, "u", None), ("a", "u", "y")]
    folder = shared_folder(spark, "warc")
    write_warc(pages(spark, rows, "string"), folder)
    got = sorted((r.record_id or "", r.record_type, r.refers_to or "", r.payload_bytes) for r in read_warc(spark, folder).collect())
    assert got == [("", "response", "", 0), ("", "revisit", "a", 1), ("a", "response", "", 1), ("a", "response", "", 1), ("b", "revisit", "a", 1), ("b", "revisit", "a", 1)]


def test_no_pages(spark):
    folder = shared_folder(spark, "warc")
    assert write_warc(pages(spark, []), folder).count() == 0 and read_warc(spark, folder).count() == 0

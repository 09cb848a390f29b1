import hashlib
import random

import numpy as np

from tripyard.llm.warc import MAGIC, reachable, read_archives, write_archives
from tripyard.session import new_run_dir

PAGES = "page_id long, url string, html string"


def expected(rows):
    first = {}
    for i, _, html in rows:
        if len((html or "").encode()) >= 100:
            first[html] = min(i, first.get(html, i))
    out = {}
    for i, _, html in rows:
        raw, of = (html or "").encode(), first.get(html, i)
        out[i] = (len(raw), hashlib.sha256(raw).hexdigest(), "response" if of == i else "revisit", None if of == i else of)
    return out


def round_trip(spark, rows):
    folder = new_run_dir(spark, "test-archives")
    write_archives(spark.createDataFrame(rows, PAGES).repartition(2), folder)
    return read_archives(spark, folder).collect()


def test_round_trip_with_record_starts_in_payloads(spark):
    rng = random.Random(6)
    # A made-up record inside a page, complete with headers and a length.
    fake = f"{MAGIC}WARC-Type: response\r\nWARC-Record-ID: <urn:page:7>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    bits = ["<p>", "é", "\r\n\r\n", "\n", "x" * 90, MAGIC, fake, "Content-Length: 9\r\n"]
    rows = [(k, f"http://a/{k}\r\nX: y", "".join(rng.choice(bits) for _ in range(rng.randrange(12)))) for k in range(300)]
    rows += [(1000 + k, None, rows[k][2]) for k in range(0, 300, 3)] + [(2000, "u", None), (2001, "u", ""), (2002, "u", "y" * 3_000_000)]
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")  # many splits, cut anywhere
    try:
        got = round_trip(spark, rows)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(got) == len(rows)
    assert {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got} == expected(rows)


def test_null_ids_repeats_and_no_pages(spark):
    long = "z" * 200
    got = round_trip(spark, [(None, None, long), (None, None, long), (3, "u", long), (3, "u", long), (None, "u", None)])
    assert sorted((r.page_id or 0, r.record_type) for r in got) == [
        (0, "response"), (0, "revisit"), (0, "revisit"), (3, "response"), (3, "response"),
    ]
    assert round_trip(spark, []) == []


def test_chain_ignores_unreachable_starts():
    starts, ends = np.array([0, 5, 10, 12, 30]), np.array([10, 30, 30, 13, 40])
    assert reachable(starts, ends).tolist() == [True, False, True, False, True]

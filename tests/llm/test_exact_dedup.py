import re
from collections import defaultdict

from tests.llm.conftest import by_id
from tripyard.llm.exact_dedup import drop_exact_duplicates, exact_duplicates


def expected(rows):
    groups = defaultdict(list)
    for i, t in rows:
        groups[re.sub(r"[ \t-\r]", "", t or "")].append((-len(t or ""), i))
    return {i: (min(g)[1], len(g), i == min(g)[1]) for g in groups.values() for _, i in g}


def test_matches_plain_grouping(make_docs):
    long = "word " * 400
    rows = [(1, "a b"), (2, "ab"), (3, "a  b"), (4, None), (5, ""), (6, " \n\t"), (7, "a b"), (8, "ba")]
    rows += [(9, long + "x"), (10, long + "y"), (11, long + " x"), (12, "x" * 2_000_000), (13, "x" * 2_000_000)]
    rows += [(100 + k, "same text") for k in range(50)]
    got = by_id(exact_duplicates(make_docs(rows)), "keep_id", "group_size", "kept")
    assert got == expected(rows)


def test_null_ids_repeated_rows_and_clashing_columns(make_docs):
    rows = [(None, "a"), (1, "a"), (2, "b"), (2, "b"), (None, "c"), (None, "d")]
    docs = make_docs(rows, extra=["size", "prefix", "content", "kept", "keep_id", "points"])
    result = exact_duplicates(docs)
    assert result.count() == len(rows)
    left = drop_exact_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted((r.doc_id is None, r.doc_id or 0, r.text) for r in left.collect()) == [
        (False, 1, "a"), (False, 2, "b"), (True, 0, "c"), (True, 0, "d"),
    ]


def test_empty_table(make_docs):
    docs = make_docs([])
    assert exact_duplicates(docs).count() == 0
    assert drop_exact_duplicates(docs).count() == 0


def test_every_group_keeps_a_row_on_stored_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    assert by_id(exact_duplicates(docs), "keep_id", "group_size", "kept") == expected(rows)

"""Ranked search against a plain loop over all queries and documents."""

import math
import random
import re
from collections import Counter

import pytest

from tripyard.llm import ranked_search
from tripyard.llm.ranked_search import rank_documents, share_sums

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]


def looped(docs, items, k=10):
    words = [(i, terms(t)) for i, t in docs]
    n_docs, total = sum(bool(w) for _, w in words), sum(len(w) for _, w in words)
    holding = Counter(t for _, w in words for t in set(w))
    out = []
    for item, text in items:
        scored = []
        for doc_id, doc in words:
            length = 10 + 90 * len(doc) * n_docs // max(total, 1)
            score = 0
            for t in set(terms(text)):
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1)))
                score += weight * (1_000_000_000 * doc.count(t) // (1000 * doc.count(t) + 8 * length))
            if score > 0:
                scored.append((-score, doc_id is None, doc_id or 0, doc_id))
        out += [(item, rank, s[3], -s[0]) for rank, s in enumerate(sorted(scored)[:k], 1)]
    return sorted(out)


@pytest.fixture
def tables():
    rnd = random.Random(5)
    words = ["the", "of", "Über", "café", "x1", "And", "tree", "ÉTÉ", "a_b", "long-haul", *map(str, range(60))]
    text = lambda n: " ".join(rnd.choice(words[: rnd.randint(3, len(words))]) for _ in range(n))
    docs = [(i, text(rnd.randint(1, 40))) for i in range(300)]
    docs += [(300, None), (301, ""), (302, " .;! "), (303, "the " * 5000 + "of"), (None, "tree x1"), (7, docs[7][1]), (5, "copy"), (6, "copy")]
    items = [(i, text(rnd.randint(1, 30))) for i in range(40)] + [(90, None), (91, ""), (92, "nowhere"), (93, "COPY")]
    return docs, items


@pytest.mark.parametrize("pass_chars", [1 << 20, 500])
def test_like_a_plain_loop(spark, make_docs, tables, monkeypatch, pass_chars):
    monkeypatch.setattr(ranked_search, "PASS_CHARS", pass_chars)
    docs, items = tables
    queries = spark.createDataFrame(items, "item_id long, text string")
    found = rank_documents(make_docs(docs, extra=["score", "n"]), queries.union(queries.limit(3)))
    assert sorted(map(tuple, found.collect())) == looped(docs, items)


def test_empty_tables(spark, make_docs):
    queries = spark.createDataFrame([(1, "word")], "item_id long, text string")
    assert rank_documents(make_docs([]), queries).collect() == []
    assert rank_documents(make_docs([(1, "word")]), queries.limit(0)).collect() == []
    assert rank_documents(make_docs([(1, "word")]), queries).columns == ["item_id", "rank", "doc_id", "score"]


def test_shared_sets_are_summed_once():
    rnd = random.Random(1)
    queries = [set(rnd.sample(range(40), 12)) | {40, 41, 42} for _ in range(30)] + [set(), {1}]
    sums = share_sums(queries, 43)
    parts = [{t} for t in range(43)]
    for a, b in sums.pairs:
        assert not parts[a] & parts[b]
        parts.append(parts[a] | parts[b])
    for query, nodes in zip(queries, sums.nodes):
        assert sorted(t for n in nodes for t in parts[n]) == sorted(query)
    assert len(sums.pairs) + sum(map(len, sums.nodes)) < 0.8 * sum(map(len, queries))

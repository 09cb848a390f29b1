"""Secret search against plain regular expressions. All credentials are made up."""

import random
import re

from tests.llm.conftest import by_id
from tripyard.llm.secret_scan import ASSIGNMENT, RULES, secret_spans, trigram_query

PLAIN = [("assign", ASSIGNMENT, re.I | re.A, 2, 6), ("access", "AKIA[A-Z0-9]+", 0, 0, 20), ("hex", "[0-9a-f]+", 0, 0, 24)]


def expected(text):
    found = []
    for place, (kind, pattern, flags, group, least) in enumerate(PLAIN):
        found += [(m.start(), place, kind, m.end()) for m in re.finditer(pattern, text or "", flags) if len(m[group]) >= least]
    return [(a, kind, b) for a, _, kind, b in sorted(found)]


def test_queries_of_patterns():
    assert trigram_query("AKIA[A-Z0-9]{16,}") == [frozenset({"aki", "kia"})]
    assert trigram_query("[0-9a-f]{24,}") == [frozenset()]
    assert frozenset({"tok", "oke", "ken"}) in trigram_query(RULES[0].pattern)
    assert trigram_query("(ab|cdef)g") == [frozenset({"abg"}), frozenset({"cde", "def", "efg"})]


def test_matches_plain_search(make_docs):
    rng = random.Random(8)
    parts = ["password", "PassWD", "secret", "toKen", "api_key", "apikey", "=", ": ", " ", '"', "'", "AKIA", "0F9A8B7C6D5E4F3G"]
    parts += ["abc123", "abcdef0123456789", "deadbeefdeadbeef", "é𝒳", "\n", "token=abc", "word"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(30))) for _ in range(400)]
    texts += [None, "", "a" * 300_000, "x" * 200_000 + "token=abcdefgh", "password=hunter22 " * 500]
    rows = list(enumerate(texts))
    got = {k: [tuple(m) for m in v[0]] for k, v in by_id(secret_spans(make_docs(rows, ["kinds", "trigram"])), "spans").items()}
    assert got == {k: expected(t) for k, t in rows}


def test_null_ids_repeats_and_empty(make_docs):
    docs = make_docs([(None, "token=abcdefgh"), (None, "x"), (1, "token=abcdefgh"), (1, "token=abcdefgh")])
    assert sorted(len(r.spans) for r in secret_spans(docs).collect()) == [0, 1, 1, 1]
    assert secret_spans(make_docs([])).count() == 0


def test_text_full_of_matches(make_docs):
    text = "token=abcdefgh " * 400_000
    (row,) = secret_spans(make_docs([(1, text)])).collect()
    assert len(row["spans"]) == 400_000
    assert all(tuple(m) == (15 * k, "assign", 15 * k + 14) for k, m in enumerate(row["spans"]))

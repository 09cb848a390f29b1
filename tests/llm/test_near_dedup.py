import random
import re

import numpy as np

from tests.llm.conftest import by_id
from tripyard.llm import near_dedup
from tripyard.llm.near_dedup import REGISTERS, drop_near_duplicates, likely_similarity, near_duplicates, sketches


def shingles(text, size):
    words = [w for w in re.split(r"[ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def expected(rows, size):
    """Components by comparing every pair."""
    sets = [(i, shingles(t, size)) for i, t in rows]
    root = {i: i for i, _ in rows}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for k, (i, a) in enumerate(sets):
        for j, b in sets[:k]:
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return {i: (len(s), find(i), find(i) == i) for i, s in sets}


def edited(words, share, rng):
    return [rng.choice(words) + "x" if rng.random() < share else w for w in words]


def test_matches_all_pairs(make_docs):
    rng = random.Random(5)
    vocabulary = [f"w{k}" for k in range(900)]
    rows = [(900, None), (901, ""), (902, " \n "), (903, "one two"), (904, "One  two"), (905, "one"), (906, "w " * 90_000)]
    base = [rng.choice(vocabulary) for _ in range(260)]
    for k in range(120):  # copies around the threshold, most of them in one group
        rows.append((k, " ".join(edited(base, rng.choice([0.005, 0.02, 0.03, 0.05]), rng))))
    chain = [rng.choice(vocabulary) for _ in range(200)]
    for k in range(12):  # each is close to the next only
        rows.append((300 + k, " ".join(chain)))
        chain = chain[16:] + [rng.choice(vocabulary) for _ in range(16)]
    rows += [(400 + k, " ".join(rng.choice(vocabulary) for _ in range(60))) for k in range(40)]
    got = by_id(near_duplicates(make_docs(rows), shingle=4), "n_shingles", "component_id", "kept")
    assert got == expected(rows, 4)


def test_texts_of_one_form_stay_in_bounded_groups(make_docs, monkeypatch):
    """Filled-in forms, made up, that share most shingles but rarely enough of them."""
    rng = random.Random(8)
    form = [f"f{k}" for k in range(110)]
    rows = [(k, " ".join([*form, *(f"x{rng.random()}" for _ in range(36))])) for k in range(300)]
    rows += [(300 + k, f"{rows[k][1]} copy {k}") for k in range(0, 300, 7)]
    groups, staged = [], near_dedup.staged

    def watched(df, label):
        out = staged(df, label)
        if label == "mixed-buckets":
            groups.extend(r["count"] for r in out.groupBy("bucket", "block").count().collect())
        return out

    monkeypatch.setattr(near_dedup, "staged", watched)
    monkeypatch.setattr(near_dedup, "BLOCK", 20)
    got = by_id(near_duplicates(make_docs(rows), shingle=4), "n_shingles", "component_id", "kept")
    assert got == expected(rows, 4)
    assert max(groups, default=0) <= 80 and sum(groups) < 20 * len(rows)


def test_blocks_of_crowded_buckets_find_all_links(make_docs, monkeypatch):
    rng = random.Random(9)
    base = [f"w{k}" for k in range(200)]
    rows = [(k, " ".join(edited(base, rng.choice([0.01, 0.03, 0.04]), rng))) for k in range(150)]
    monkeypatch.setattr(near_dedup, "BLOCK", 3)
    got = by_id(near_duplicates(make_docs(rows), shingle=4), "n_shingles", "component_id", "kept")
    assert got == expected(rows, 4)


def test_stored_documents_match_all_pairs(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    got = by_id(near_duplicates(docs, shingle=4), "n_shingles", "component_id", "kept")
    assert got == expected(rows, 4)


def test_null_ids_repeats_and_empty(make_docs):
    rows = [(None, "a b c d e f"), (3, "a b c d e f"), (3, "a b c d e f"), (None, None), (4, "x y")]
    docs = make_docs(rows, extra=["component", "set_id", "kept"])
    assert near_duplicates(docs).count() == 5
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(((r.doc_id or 0), r.text or "") for r in left.collect()) == [(0, ""), (3, "a b c d e f"), (4, "x y")]
    assert near_duplicates(make_docs([])).count() == 0


def test_likelihood_estimate_is_close():
    rng = np.random.default_rng(1)
    for share in (0.5, 0.8, 0.95):
        common, size = int(2000 * share), 2000
        pool = rng.integers(0, 2**63, 2 * size, dtype=np.uint64)
        a, b = pool[:size], np.concatenate([pool[:common], pool[size : 2 * size - common]])
        s = sketches(np.concatenate([a, b]), np.array([0, size, 2 * size]))
        assert s.shape == (2, REGISTERS)
        true = common / (2 * size - common)
        n = np.array([float(size)])
        counts = [np.array([f(s[0], s[1]).sum()]) for f in (np.equal, np.greater, np.less)]
        assert abs(likely_similarity(*counts, n, n)[0] - true) < 0.15

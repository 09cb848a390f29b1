import random
import re

from tests.llm.conftest import by_id
from tripyard.llm.decontamination import benchmark_matches
from tripyard.llm.queries import decontamination_report

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items, size):
    out = {}
    for i, text in docs:
        w, hit, named = words(text), set(), set()
        for item, other in items:
            o = words(other)
            n = min(size, len(o))
            windows = {tuple(o[k : k + n]) for k in range(len(o) - n + 1)} if n else set()
            for k in range(len(w) - n + 1 if n else 0):
                if tuple(w[k : k + n]) in windows:
                    hit.update(range(k, k + n))
                    named.add(str(item))
        out[i] = (len(w), len(hit), sorted(named))
    return out


def found(df):
    out = {}
    for i, (n, matches) in by_id(df, "n_words", "matches").items():
        hit = {w for m in matches for w in range(m.first_word, m.last_word + 1)}
        out[i] = (n, len(hit), sorted({m.item_id for m in matches}))
    return out


def test_matches_plain_search(spark, make_docs):
    rng = random.Random(3)
    vocabulary = "the of and a über señor x1 to in is it was be".split()
    text = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(k, text(14)) for k in range(12)] + [(50, "Only three words"), (51, ""), (52, None), (53, "...")]
    docs = [(k, f"{text(rng.randrange(60))}, {rng.choice(items)[1]}! {text(rng.randrange(60))}") for k in range(80)]
    docs += [(100, None), (101, ""), (102, "only"), (103, "three words"), (104, "ONLY-three...words"), (105, "?")]
    docs += [(106, "the of " * 60_000 + items[0][1])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for size in (4, 10):
        assert found(benchmark_matches(make_docs(docs), benchmark, size)) == expected(docs, items, size)


def test_passes_give_the_same_matches(spark, make_docs, monkeypatch):
    items = [(k, f"p{k} q{k} r{k} s{k}") for k in range(7)]
    docs = [(k, f"a {items[k][1]} b {items[(k + 3) % 7][1]}") for k in range(7)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    monkeypatch.setattr("tripyard.llm.decontamination.ITEMS_PER_PASS", 3)
    assert found(benchmark_matches(make_docs(docs), benchmark, 3)) == expected(docs, items, 3)


def test_proximity(spark, make_docs):
    benchmark = spark.createDataFrame([(1, "red green blue")], "item_id long, text string")
    docs = make_docs([(1, "blue then red or green"), (2, "blue " + "x " * 20 + "red green"), (3, "red green blue")])
    got = by_id(benchmark_matches(docs, benchmark, 3, slack=3), "matches")
    assert [sorted({m.exact for m in got[k][0]}) for k in (1, 2, 3)] == [[False], [], [False, True]]


def test_report_names_items_copied_with_a_word_put_in(spark, make_docs, tmp_path):
    item = [f"w{k}" for k in range(15)]
    docs = [(1, " ".join([*item[:7], "extra", *item[7:]])), (2, " ".join(item)), (3, " ".join(item[:7]))]
    make_docs(docs).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(5, " ".join(item))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = by_id(decontamination_report(spark, str(tmp_path)), "n_hit", "n_items", "contaminated", "near_items")
    assert got == {1: (0, 0, False, ["5"]), 2: (15, 1, True, []), 3: (0, 0, False, [])}


def test_odd_tables(spark, make_docs):
    none = spark.createDataFrame([], "item_id long, text string")
    some = spark.createDataFrame([(None, "a b"), (2, "a b"), (2, "a b")], "item_id long, text string")
    docs = make_docs([(None, "a b"), (1, "a b"), (1, "a b"), (None, None)], extra=["item_id", "matches", "terms"])
    assert benchmark_matches(docs, none).count() == 4
    assert sorted(len(r.matches) for r in benchmark_matches(docs, some).collect()) == [0, 2, 2, 2]
    assert benchmark_matches(make_docs([]), some).count() == 0

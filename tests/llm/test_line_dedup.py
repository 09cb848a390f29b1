import random

from tests.llm.conftest import by_id
from tripyard.llm.line_dedup import drop_repeated_lines


def expected(rows, least):
    """Delete lines of all runs with enough words that an earlier place holds too, by comparing every place."""
    docs = [(i, (t or "").split("\n")) for i, t in sorted(rows)]
    places = [(d, [k for k, line in enumerate(lines) if line.split()]) for d, (_, lines) in enumerate(docs)]
    seen, gone = {}, {i: set() for i, _ in docs}
    for d, full in places:
        i, lines = docs[d]
        for a in range(len(full)):
            words = 0
            for b in range(a, len(full)):
                words += len(lines[full[b]].split())
                if words >= least:
                    run = tuple(lines[k] for k in full[a : b + 1])
                    first = seen.setdefault(run, (d, full[b]))
                    if first[0] != d or full[a] > first[1]:
                        gone[i].update(range(full[a], full[b] + 1))
    return {i: "\n".join(x for k, x in enumerate(lines) if k not in gone[i]) for i, lines in docs}


def test_matches_comparing_all_runs(make_docs):
    rng = random.Random(9)
    lines = [" ".join(f"w{k}x{n}" for n in range(rng.choice([1, 2, 3, 5]))) for k in range(40)] + ["", "  "]
    rows = []
    shared = [[rng.choice(lines) for _ in range(rng.randrange(2, 9))] for _ in range(6)]
    for k in range(60):
        parts = [rng.choice(shared) if rng.random() < 0.5 else [f"own {k} {rng.random()}"] for _ in range(5)]
        rows.append((k, "\n".join(x for p in parts for x in p)))
    got = {k: v[0] for k, v in by_id(drop_repeated_lines(make_docs(rows), 8), "text").items()}
    assert got == expected(rows, 8)


def test_odd_rows(make_docs):
    run = "\n".join(f"a b c d {k}" for k in range(12))
    rows = [(1, run), (1, run), (2, run + "\nown"), (3, None), (4, ""), (None, run), (5, "one line " * 100_000), (6, "x\n" * 50_000)]
    docs = make_docs(rows, extra=["n_lines", "ranges", "name"])
    out = drop_repeated_lines(docs)
    assert out.count() == len(rows)
    texts = {(r.doc_id, r.text) for r in out.select("doc_id", "text").where("doc_id < 5 OR doc_id IS NULL").collect()}
    assert texts == {(1, run), (2, "own"), (3, None), (4, ""), (None, "")}
    assert drop_repeated_lines(make_docs([])).count() == 0

"""Conversation repair against a search through all edits. All turns are made up for the tests."""

import hashlib
import random
import re
from itertools import product

import pytest

from tripyard.llm.conversation_repair import repair_conversations, summarise_repairs, tight_edits

SCHEMA = "conv_id long, turn long, role string, text string"
BLANKS = " \t\n\v\f\r"


def faults_of(turns):
    seen, out = set(), []
    for role, text in turns:
        end = text.rstrip(BLANKS)[-1:]
        out.append("blank" if not end else "duplicate" if (role, text) in seen else "" if end in ".!?" else "truncated")
        seen.add((role, text))
    return out


def searched(turns):
    """Cost, edits and text of the best repair, by trying everything: slow and plain."""
    faults = faults_of(turns)
    best = (3 * len(turns), "D" * len(turns), "")

    def go(i, cost, edits, made):
        nonlocal best
        roles = "".join(r[:1] or "-" for r, _ in made)
        if cost > best[0] or not re.fullmatch("s?(ua)*u?", roles):
            return
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            best = min(best, (cost, edits, "\n".join(f"{r}:{t}" for r, t in made)))
        for role in ("user", "assistant"):
            go(i, cost + 2, edits + "I", [*made, (role, "")])
        if i < len(turns):
            go(i + 1, cost + 3, edits + "D", made)
            if faults[i] not in ("blank", "duplicate"):
                cut = faults[i] == "truncated"
                go(i + 1, cost + cut, edits + "K", [*made, turns[i]])
                for role in ("user", "assistant"):
                    go(i + 1, cost + 2 + cut, edits + "R", [*made, (role, turns[i][1])])

    go(0, 0, "", [])
    return best


def expected(turns, numbers):
    cost, edits, text = searched(turns)
    faults = faults_of(turns)
    known = [n for n in numbers if n is not None]
    roles = [r[:1] or "-" for r, _ in turns]
    return (
        max(known) - min(known) + 1 - len(set(known)) if known else 0,
        *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
        sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])),
        cost,
        edits,
        hashlib.sha256(text.encode()).hexdigest(),
    )


def conversations(seed, count, longest):
    rnd = random.Random(seed)
    roles, texts = ["system", "user", "user", "assistant", "assistant", "tool", ""], ["Yes.", "No!", "", " \n", "Cut o", "Why? "]
    out = {}
    for conv in range(count):
        n = rnd.randint(1, longest)
        numbers = sorted(rnd.sample(range(n + 4), n))
        out[conv] = [(t, rnd.choice(roles), rnd.choice(texts) if rnd.random() < 0.5 else f"{t}.") for t in numbers]
    return out


@pytest.mark.parametrize("piece_turns", [2, 10_000])
def test_like_a_search_through_all_edits(spark, piece_turns):
    made = conversations(piece_turns, 60, 5)
    made[None] = [(None, "user", "Hi."), (3, "assistant", "Ho."), (7, "user", "Bye.")]
    rows = [(c, *turn) for c, turns in made.items() for turn in turns]
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = summarise_repairs(repair_conversations(df, piece_turns=piece_turns)).collect()
    assert {r["conv_id"]: tuple(r)[1:] for r in found} == {
        c: expected([t[1:] for t in turns], [t[0] for t in turns]) for c, turns in made.items()
    }
    assert len(found) == len(made)


def test_one_conversation_over_many_tasks(spark):
    turns = [(i, "user" if i % 2 else "assistant", f"{i}." if i % 7 else "again.") for i in range(1, 3001)]
    df = spark.createDataFrame([(1, *t) for t in turns], SCHEMA).repartition(6)
    whole = summarise_repairs(repair_conversations(df.coalesce(1), piece_turns=10_000)).collect()
    cut = summarise_repairs(repair_conversations(df, piece_turns=50)).collect()
    assert whole == cut and len(cut) == 1
    assert cut[0]["duplicate"] == sum(i % 7 == 0 for i in range(1, 3001)) - 2
    assert cut[0]["gaps"] == 0 and len(cut[0]["edits"].replace("I", "")) == 3000


def test_checkpoints_do_not_change_edits():
    for marks in map("".join, product("xsuaA", repeat=4)):
        edits, cost, _ = tight_edits(marks)
        prices = {"D": 3, "I": 2, "K": 0, "R": 2}
        rows = iter(marks)
        assert cost == sum(prices[e] + (e != "I" and next(rows).isupper() and e != "D") for e in edits)


def test_nulls_empty_table_and_other_columns(spark):
    schema = SCHEMA + ", edits string, piece int"
    assert repair_conversations(spark.createDataFrame([], schema)).collect() == []
    df = spark.createDataFrame([(1, 1, None, "Hi.", "x", 1), (1, 2, "assistant", None, "x", 1)], schema)
    (row,) = repair_conversations(df).collect()
    assert (row["edits"], row["cost"], row["repaired"]) == ("DD", 6, None)

"""Repair of conversations whose turns are lost, repeated, cut off or out of order.

A repaired conversation has an optional system turn, then user and assistant
turns by turns, the last one an assistant's. Of all edits that get there, the
cheapest are taken, found from the costs of finishing a conversation in each
state. These costs are known only from the end backwards, while the edits are
written from the start: so they are kept at checkpoints, the square root of the
turns apart, and worked out again from one checkpoint to the next on the way.

Conversations are sorted across the cluster, not gathered. One that lies whole
within a task is repaired there. A longer one is cut into pieces, which only
exchange their costs and states (a few numbers each), so its turns never come
together in one task.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from math import isqrt

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from tripyard.llm.texts import staged

#: A conversation is cut after so many turns or characters.
PIECE_TURNS, PIECE_CHARS = 10_000, 1 << 23

#: What a repaired conversation has come to: nothing yet, or its latest turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after the one turn that can be added or given a new role in each state.
FOLLOWING = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: Costs of ending in each state: a missing assistant turn, and a missing user turn before it.
END = (0, 4, 2, 0)

_LAST_CHARACTER = re.compile(r"[^\x20\x09-\x0D](?=[\x20\x09-\x0D]*\Z)")


def _choices(mark: str, state: int) -> list[tuple[str, int, int]]:
    """``(edit, cost, next state)`` of everything that can be done at a turn, by letter.

    Letters are D(elete), I(nsert before it), K(eep) and R(ename its role). A
    turn's mark is ``x`` if it has to go, else its role's initial, a capital if
    the text is cut off.
    """
    found = [("D", 3, state), ("I", 2, FOLLOWING[state])]
    if mark != "x":
        cut = int(mark.isupper())
        role = {"s": SYSTEM, "u": USER, "a": ASSISTANT}.get(mark.lower())
        if role == FOLLOWING[state] or (role == SYSTEM and state == START):
            found.append(("K", cut, role))
        found.append(("R", 2 + cut, FOLLOWING[state]))
    return found


CHOICES = {mark: [_choices(mark, state) for state in range(4)] for mark in "xsuaoSUAO"}


def costs_before(mark: str, after: tuple) -> tuple:
    """Costs of finishing from each state before a turn, given those after it."""
    start, system, user, assistant = (
        min(cost + after[to] for edit, cost, to in choices if edit != "I") for choices in CHOICES[mark]
    )
    user, assistant = min(user, 2 + assistant), min(assistant, 2 + user)
    return min(start, 2 + user), min(system, 2 + user), user, assistant


def tight_edits(marks: str, state: int = START, after: tuple | None = None) -> tuple[str, int, int]:
    """The cheapest edits of the marked turns, their cost and the state they lead to.

    Of equally cheap edits, those first in ASCII order. ``after`` holds the
    costs of what follows these turns; by default nothing does.
    """
    n, last = len(marks), after is None
    apart = isqrt(n) + 1
    costs = after = END if last else after
    checkpoints = {n: costs}
    for i in reversed(range(n)):
        costs = costs_before(marks[i], costs)
        if i % apart == 0:
            checkpoints[i] = costs
    total, edits = costs[state], []
    for first in range(0, n, apart):
        stop = min(first + apart, n)
        block = [checkpoints[stop]]
        for i in reversed(range(first, stop)):
            block.append(costs_before(marks[i], block[-1]))
        for i in range(first, stop):
            before, behind = block[stop - i], block[stop - i - 1]
            edit = "I"
            while edit == "I":
                edit, state = next(
                    (e, to)
                    for e, cost, to in CHOICES[marks[i]][state]
                    if cost + (before if e == "I" else behind)[to] == before[state]
                )
                edits.append(edit)
    while last and END[state]:
        edits.append("I")
        state = FOLLOWING[state]
    return "".join(edits), total - (0 if last else after[state]), state


def edited(turns: list[dict], edits: str, state: int = START) -> list[str]:
    """The turns left by ``edits``, as ``role:text``."""
    out, rows = [], iter(turns)
    for edit in edits:
        row = None if edit == "I" else next(rows)
        if edit == "D":
            continue
        if edit == "K":
            out.append(f"{row['role']}:{row['text']}")
            state = {"s": SYSTEM, "u": USER, "a": ASSISTANT}[row["role"][0]]
        else:
            state = FOLLOWING[state]
            out.append(f"{ROLES[state]}:{row['text'] if row else ''}")
    return out


def _faults(turns: list[dict]) -> str:
    """Each turn's first fault: b(lank), d(uplicate of an earlier turn), t(runcated) or ``-``."""
    seen, faults = set(), []
    for row in turns:
        end = _LAST_CHARACTER.search(row["text"])
        same = (row["role"], row["text"])
        faults.append("b" if not end else "d" if same in seen else "-" if end[0] in ".!?" else "t")
        seen.add(same)
    return "".join(faults)


def _marks(roles: str, faults: str) -> str:
    """The marks that :func:`tight_edits` reads."""
    known = (r if r in "sua" else "o" for r in roles)
    return "".join("x" if f in "bd" else r.upper() if f == "t" else r for r, f in zip(known, faults))


def _illegal(roles: str) -> int:
    return sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(roles, roles[1:])))


FIGURES = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
REPAIRED = f"conv_id long, piece long, whole boolean, {' long, '.join(FIGURES)} long, edits string, repaired string"
#: What is kept of a piece until the rest of its conversation is known.
UNFINISHED = (
    "turns array<struct<role:string,text:string>>, roles string, faults string, digests array<binary>, "
    "first_turn long, last_turn long"
)


def _arrow(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def _repaired(turns: list[dict], roles: str, faults: str, state: int = START, after: tuple | None = None) -> dict:
    edits, cost, _ = tight_edits(_marks(roles, faults), state, after)
    return {
        "blank": faults.count("b"),
        "duplicate": faults.count("d"),
        "truncated": faults.count("t"),
        "cost": cost,
        "edits": edits,
        "repaired": "\n".join(edited(turns, edits, state)) if edits.strip("D") else None,
    }


def _piece(conv_id, number: int, turns: list[dict], whole: bool) -> dict:
    """A piece's own figures, and its edits if it is a whole conversation."""
    # A role without any letter has an initial of its own, so that roles stay as long as turns.
    roles = "".join(t["role"][:1] or "-" for t in turns)
    faults = _faults(turns)
    known = [t["turn"] for t in turns if t["turn"] is not None]
    row = {
        "conv_id": conv_id,
        "piece": number,
        "whole": whole,
        "gaps": known[-1] - known[0] + 1 - len(set(known)) if known else 0,
        "illegal": _illegal(roles),
    }
    if whole:
        return row | _repaired(turns, roles, faults)
    digest = lambda t: hashlib.blake2b(f"{t['role']}\0{t['text']}".encode(), digest_size=16).digest()
    return row | {
        "turns": [{"role": t["role"], "text": t["text"]} for t in turns],
        "roles": roles,
        "faults": faults,
        "digests": list(map(digest, turns)),
        "first_turn": known[0] if known else None,
        "last_turn": known[-1] if known else None,
    }


def _cut(piece_turns: int, schema: pa.Schema):
    """Sorted turns to pieces. A task's first and last conversation may go on in its neighbours."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        turns, size, current, open_start = [], 0, None, True
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                changed = turns and row["conv_id"] != current
                if changed or len(turns) >= piece_turns or size > PIECE_CHARS:
                    found.append(_piece(current, number, turns, changed and not open_start))
                    open_start = not changed
                    number, turns, size = number + 1, [], 0
                current = row["conv_id"]
                size += len(row["text"])
                turns.append(row)
            yield pa.RecordBatch.from_pylist(found, schema)
        if turns:
            yield pa.RecordBatch.from_pylist([_piece(current, number, turns, False)], schema)

    return cut


def _later_copies(pieces: DataFrame) -> DataFrame:
    """``(piece, copies)``: positions of turns that an earlier piece of the conversation has already."""
    turns = pieces.select("conv_id", "piece", F.posexplode("digests").alias("position", "digest"))
    same = ["conv_id", "digest"]
    first = turns.groupBy(*same).agg(F.min("piece").alias("first"), F.max("piece").alias("last")).where("first < last")
    keys = turns["conv_id"].eqNullSafe(first["conv_id"]) & (turns["digest"] == first["digest"])
    return turns.join(first, keys).where("piece > first").groupBy("piece").agg(F.collect_list("position").alias("copies"))


@F.pandas_udf(StringType())
def _with_copies(faults: pd.Series, copies: pd.Series) -> pd.Series:
    def mark(row: str, positions) -> str:
        later = set(positions) if positions is not None else ()
        return "".join("d" if i in later and f != "b" else f for i, f in enumerate(row))

    return pd.Series([mark(f, c) for f, c in zip(faults, copies)])


@F.pandas_udf(ArrayType(LongType()))
def _crossing_costs(roles: pd.Series, faults: pd.Series) -> pd.Series:
    """Costs from each state before a piece to each state after it, row by row of the latter."""
    far = 1 << 40

    def costs(marks: str) -> list[int]:
        out = []
        for goal in range(4):
            after = tuple(0 if s == goal else far for s in range(4))
            for mark in reversed(marks):
                after = costs_before(mark, after)
            out += after
        return out

    return pd.Series([costs(_marks(r, f)) for r, f in zip(roles, faults)])


@F.pandas_udf(ArrayType(LongType()))
def _exits(roles: pd.Series, faults: pd.Series, after: pd.Series) -> pd.Series:
    """The state after a piece for each state before it."""
    return pd.Series(
        [[tight_edits(_marks(r, f), s, tuple(a))[2] for s in range(4)] for r, f, a in zip(roles, faults, after)]
    )


def _costs_behind(pieces: pd.DataFrame) -> pd.DataFrame:
    """Costs behind each piece of a conversation, from its last piece backwards."""
    pieces = pieces.sort_values("piece", ascending=False)
    after, costs = [], END
    for crossing in pieces["crossing"]:
        after.append(list(costs))
        costs = tuple(min(crossing[4 * to + s] + costs[to] for to in range(4)) for s in range(4))
    return pd.DataFrame({"piece": pieces["piece"], "after": after, "last": pieces["piece"] == pieces["piece"].max()})


def _entries(pieces: pd.DataFrame) -> pd.DataFrame:
    """The state before each piece, with the gap and the role order between it and the one before."""
    rows, state, turn, role = [], START, None, ""
    for p in pieces.sort_values("piece").to_dict("records"):
        known = not pd.isna(p["first_turn"])
        gap = max(int(p["first_turn"]) - turn - 1, 0) if known and turn is not None else 0
        rows.append((p["piece"], state, gap, _illegal(role + p["first_role"])))
        state, role = int(p["exits"][state]), p["last_role"]
        turn = int(p["last_turn"]) if known else turn
    return pd.DataFrame(rows, columns=["piece", "state", "gap", "turned"])


def _joined(pieces: DataFrame) -> DataFrame:
    """Pieces of conversations that several tasks hold, repaired as parts of their whole."""
    copies = _later_copies(pieces)
    marked = staged(
        pieces.select("conv_id", "piece", "roles", "faults", "first_turn", "last_turn")
        .join(copies, "piece", "left")
        .withColumn("faults", _with_copies("faults", "copies"))
        .drop("copies"),
        "conversation-marks",
    )
    behind = (
        marked.select("conv_id", "piece", _crossing_costs("roles", "faults").alias("crossing"))
        .groupBy("conv_id")
        .applyInPandas(_costs_behind, "piece long, after array<long>, last boolean")
    )
    marked = staged(marked.join(behind, "piece"), "conversation-costs")
    entries = (
        marked.select(
            "conv_id",
            "piece",
            "first_turn",
            "last_turn",
            F.substring("roles", 1, 1).alias("first_role"),
            F.substring("roles", -1, 1).alias("last_role"),
            _exits("roles", "faults", "after").alias("exits"),
        )
        .groupBy("conv_id")
        .applyInPandas(_entries, "piece long, state int, gap long, turned long")
    )
    context = marked.select("piece", "faults", "after", "last").join(entries, "piece")
    count = pieces.groupBy("conv_id").agg((F.count("*") == 1).alias("alone")).withColumnRenamed("conv_id", "_conv_id")
    placed = pieces.drop("faults", "whole").join(context, "piece")
    placed = placed.join(count, placed["conv_id"].eqNullSafe(count["_conv_id"])).drop("_conv_id")
    schema = _arrow(REPAIRED)

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                after = None if r["last"] else tuple(r["after"])
                row = {"conv_id": r["conv_id"], "piece": r["piece"], "whole": r["alone"]}
                row |= {"gaps": r["gaps"] + r["gap"], "illegal": r["illegal"] + r["turned"]}
                row |= _repaired(r["turns"], r["roles"], r["faults"], r["state"], after)
                yield pa.RecordBatch.from_pylist([row], schema)

    return placed.mapInArrow(repair, REPAIRED)


def repair_conversations(turns: DataFrame, piece_turns: int = PIECE_TURNS) -> DataFrame:
    """Find faults in conversations and the cheapest edits that mend them.

    ``turns`` needs columns ``conv_id``, ``turn``, ``role`` and ``text``; others
    are ignored. Turns are read by ``turn`` (null first), equal ones by role and
    text. A null role or text counts as empty, and null ids as one conversation.
    Text without any character but blanks is blank, text that ends without one
    of ``.!?`` is truncated, and a turn whose role and text came before is a
    duplicate. An empty table gives an empty result.

    Keeping a turn costs 0, giving it another role or adding an empty turn 2,
    deleting it 3, and leaving a truncated one in 1 more. Blank and duplicate
    turns have to go.

    Returns one row for each conversation: ``conv_id``, ``gaps`` (missing turn
    numbers), counts of ``blank``, ``duplicate``, ``truncated`` turns and of
    ``illegal`` pairs of neighbouring roles, the ``cost``, the ``edits`` as
    letters (D, I, K, R) and the ``repaired`` turns as lines ``role:text``, null
    if none is left. A long conversation comes in several rows, ``whole`` being
    false: in the order of ``piece``, their texts and edits follow each other,
    and their figures add up to those of the conversation.
    """
    empty = F.lit("")
    rows = turns.select(
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long"),
        F.coalesce("role", empty).alias("role"),
        F.coalesce("text", empty).alias("text"),
        # Tells equal rows apart, so that even their number can be shared out among tasks.
        F.monotonically_increasing_id().alias("row"),
    )
    rows = rows.withColumns({"head": F.substring("text", 1, 64), "hash": F.xxhash64("text")})
    order = [F.asc_nulls_first(c) for c in ("conv_id", "turn", "role", "head", "hash", "row")]
    ddl = f"{REPAIRED}, {UNFINISHED}"
    pieces = staged(
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select("conv_id", "turn", "role", "text")
        .mapInArrow(_cut(piece_turns, _arrow(ddl)), ddl),
        "conversation-pieces",
    )
    finished = pieces.where("edits IS NOT NULL").select(*StructType.fromDDL(REPAIRED).names)
    return finished.unionByName(_joined(pieces.where("edits IS NULL")))


def summarise_repairs(pieces: DataFrame) -> DataFrame:
    """One row for each conversation of :func:`repair_conversations`: its figures, all ``edits`` and ``repaired_sha256``.

    The hash covers the repaired turns, joined by line feeds. It needs a long
    conversation's texts one after the other, so they pass through one task,
    which holds a piece at a time.
    """
    ddl = f"conv_id long, {' long, '.join(FIGURES)} long, edits string, repaired_sha256 string"
    names = StructType.fromDDL(ddl).names
    alone = pieces.where("whole").withColumn("repaired_sha256", F.sha2(F.coalesce("repaired", F.lit("")), 256))
    schema = _arrow(ddl)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, edits, digest, started = None, [], None, False
        result = lambda: pa.RecordBatch.from_pylist(
            [total | {"edits": "".join(edits), "repaired_sha256": digest.hexdigest()}], schema
        )
        for row in (row for batch in batches for row in batch.to_pylist()):
            if total is None or row["conv_id"] != total["conv_id"]:
                if total:
                    yield result()
                total = {"conv_id": row["conv_id"]} | dict.fromkeys(FIGURES, 0)
                edits, digest, started = [], hashlib.sha256(), False
            for c in FIGURES:
                total[c] += row[c]
            edits.append(row["edits"])
            if row["repaired"] is not None:
                digest.update(("\n" * started + row["repaired"]).encode())
                started = True
        if total:
            yield result()

    parts = pieces.where("NOT whole").repartition("conv_id").sortWithinPartitions("conv_id", "piece")
    return alone.select(*names).unionByName(parts.mapInArrow(add_up, ddl))

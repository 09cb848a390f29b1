"""Secrets in texts, found through a trigram index.

Each rule's regular expression is turned into a Boolean query over letter
triples that any match must contain. The index has a posting for each document
and each trigram that some rule asks for; intersecting the postings gives the
rule's candidates, and only these are searched with the expression. A rule that
requires no trigram searches every text. All of it is DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import product
from re import _constants as sre
from re import _parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.llm.texts import staged, text_key


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose group ``measured`` has ``least`` characters or more."""

    kind: str
    pattern: str
    least: int
    measured: int = 0


ASSIGNMENT = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: A rule that counts whole matches only states its least length in the pattern, which is the same and faster.
RULES = (
    Rule("assign", f"(?i){ASSIGNMENT}", 6, measured=2),
    Rule("access", "AKIA[A-Z0-9]{16,}", 20),
    Rule("hex", "[0-9a-f]{24,}", 24),
)

#: Alternatives that a query keeps apart before it gives up on more of them.
MOST_STRINGS = 64
#: Matches of a text whose positions are worked out together.
MATCHES_TOGETHER = 64


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Sets of lower-case trigrams, one of which is in every match as a whole; an empty set requires nothing.

    Walks the parsed expression from left to right and keeps the strings that
    the part since the last open-ended element can be.
    """

    def strings(node) -> set[str] | None:
        """All strings a node matches, if few."""
        op, value = node
        if op is sre.LITERAL:
            return {chr(value).lower()}
        if op is sre.IN:
            if all(kind is sre.LITERAL for kind, _ in value) and len(value) <= 4:
                return {chr(v).lower() for _, v in value}
            return None
        if op is sre.SUBPATTERN:
            return joined(value[3])
        if op is sre.BRANCH:
            parts = [joined(p) for p in value[1]]
            return None if None in parts else set().union(*parts)
        if op is sre.MAX_REPEAT and value[1] == 1:
            inner = joined(value[2])
            return None if inner is None else inner | ({""} if value[0] == 0 else set())
        return None

    def joined(nodes) -> set[str] | None:
        parts = [strings(n) for n in nodes]
        return None if None in parts else {"".join(p) for p in product(*parts)}

    def required(texts: set[str]) -> set[frozenset[str]]:
        return {frozenset(t[k : k + 3] for k in range(len(t) - 2)) for t in texts}

    clauses, current = {frozenset()}, {""}
    for node in [*_parser.parse(pattern), (sre.ANY, None)]:
        found = strings(node)
        if found is not None and len(found) * len(current) <= MOST_STRINGS:
            current = {a + b for a in current for b in found}
        else:
            clauses = {a | b for a in clauses for b in required(current)}
            current = {""}
    return [c for c in sorted(clauses, key=sorted) if not any(other < c for other in clauses)]


def trigram_postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """``(trigram, doc_id, text_key)`` for each of the ``trigrams`` in each text, letters in either case."""
    small = F.lower("text")
    present = F.array_compact(F.array(*[F.when(F.contains(small, F.lit(t)), F.lit(t)) for t in trigrams]))
    return docs.select("doc_id", text_key(F.col("text")).alias("text_key"), F.explode(present).alias("trigram"))


def candidates(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``(doc_id, text_key, kinds)``: the rules whose trigram query each document meets, where that is any."""
    spark = docs.sparkSession
    queries = {r.kind: trigram_query(r.pattern) for r in rules}
    rows = [
        F.struct(*[F.lit(v).alias(n) for n, v in (("kind", kind), ("clause", number), ("trigram", trigram), ("size", len(clause)))])
        for kind, clauses in queries.items()
        if frozenset() not in clauses
        for number, clause in enumerate(clauses)
        for trigram in sorted(clause)
    ]
    trigrams = sorted({t for clauses in queries.values() for clause in clauses for t in clause})
    asked = spark.range(1).select(F.inline(F.array(*rows)))
    postings = staged(trigram_postings(docs, trigrams), "trigram-index")
    return (
        postings.join(F.broadcast(asked), "trigram")
        .groupBy("doc_id", "text_key", "kind", "clause")
        .agg(F.countDistinct("trigram").alias("n"), F.first("size").alias("size"))
        .where("n = size")
        .groupBy("doc_id", "text_key")
        .agg(F.collect_set("kind").alias("kinds"))
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` worked out once however often it is used."""
    return F.transform(F.array(value), body)[0]


def _spans(text: Column, rule: Rule) -> Column:
    """Start, end and kind of the rule's matches, from the pieces of text between them.

    Positions are sums over all pieces before. Appending to an array copies it,
    so the matches are taken in groups: first the place where each group starts
    is found, then those within a group.
    """
    pattern = F.lit(rule.pattern)
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    gaps = F.split(text, rule.pattern, -1)
    measured = found if rule.measured == 0 else F.regexp_extract_all(text, pattern, F.lit(rule.measured))
    parts = F.arrays_zip(
        F.transform(found, F.length).alias("size"),
        F.transform(F.slice(gaps, 1, F.size(found)), F.length).alias("gap"),
        F.transform(measured, F.length).alias("measure"),
    )
    none = F.array().cast("array<struct<start:int,kind:string,stop:int,measure:int>>")
    last = lambda places: F.element_at(places, -1)

    def add(done: Column, part: Column) -> Column:
        start = done["at"] + part["gap"]
        stop = start + part["size"]
        one = F.struct(start.alias("start"), F.lit(rule.kind).alias("kind"), stop.alias("stop"), part["measure"].alias("measure"))
        return F.struct(stop.alias("at"), F.concat(done["spans"], F.array(one)).alias("spans"))

    def group_spans(groups: Column) -> Column:
        length = lambda group: F.aggregate(group, F.lit(0), lambda n, part: n + part["gap"] + part["size"])
        starts = F.aggregate(groups, F.array(F.lit(0)), lambda places, g: F.concat(places, F.array(last(places) + length(g))))
        placed = F.zip_with(
            groups,
            F.slice(starts, 1, F.size(groups)),
            lambda group, at: F.aggregate(group, F.struct(at.alias("at"), none.alias("spans")), add, lambda done: done["spans"]),
        )
        return F.filter(F.flatten(placed), lambda m: m["measure"] >= rule.least)

    def grouped(parts: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.size(parts), F.lit(MATCHES_TOGETHER))
        return F.when(F.size(parts) == 0, F.array(F.slice(parts, 1, 0))).otherwise(
            F.transform(firsts, lambda k: F.slice(parts, k, F.lit(MATCHES_TOGETHER)))
        )

    return _let(parts, lambda p: _let(grouped(p), group_spans))


def secret_spans(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The secrets of each document.

    ``docs`` needs columns ``doc_id`` and ``text``. Returns a row for each
    input row: ``doc_id`` and ``spans``, an array of ``(start, kind, stop)`` in
    code points, ``stop`` exclusive, sorted by start and then in the order of
    ``rules``. Matches of one kind do not overlap. Null texts count as empty;
    repeated rows get the same answer each; an empty table gives an empty result.
    """
    found = staged(candidates(docs, rules), "secret-candidates")
    c = found.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "kinds")
    d = docs.select("doc_id", text_key(F.col("text")).alias("_text_key"), F.coalesce("text", F.lit("")).alias("text"))
    rows = d.join(c, d["doc_id"].eqNullSafe(c["_id"]) & (d["_text_key"] == c["_key"]), "left")
    none = F.array().cast("array<struct<start:int,kind:string,stop:int,measure:int>>")
    parts = []
    for rule in rules:
        if frozenset() in trigram_query(rule.pattern):
            wanted = F.col("text").rlike(rule.pattern)
        else:
            wanted = F.array_contains("kinds", rule.kind)
        parts.append(F.when(wanted, _spans(F.col("text"), rule)).otherwise(none))
    order = F.array(*[F.lit(r.kind) for r in rules])
    ranked = F.transform(
        F.concat(*parts),
        lambda m: F.struct(m["start"].alias("start"), F.array_position(order, m["kind"]).alias("place"), m["kind"].alias("kind"), m["stop"].alias("stop")),
    )
    plain = F.transform(
        F.array_sort(ranked), lambda m: F.struct(m["start"].alias("start"), m["kind"].alias("kind"), m["stop"].alias("stop"))
    )
    return rows.select("doc_id", plain.alias("spans"))

"""The best documents for each query of a set, scored by the words they share.

Queries of a set have many words in common. Sets of terms that several queries
share are mined first: again and again, the two terms that most queries hold
together become a new term. That gives a graph in which each node is the sum of
two others. For a document, the scores of single terms are added along this
graph, so a shared set is summed once and not for every query that has it.

Scores are whole numbers, so that neither the order of additions nor the number
of tasks changes them.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from tripyard.llm.texts import ALPHANUMERIC, hash_words, slices, staged, text_buffers, word_hashes

#: Characters of query text that are searched for in one pass over the documents.
PASS_CHARS = 1 << 20
#: Shared terms are mined in groups of this many, so that long queries take time in proportion to their length.
MINED_TOGETHER = 64
#: Cells of the table of scores (terms and their sums, by documents) that a task holds at once.
SCORED_CELLS = 1 << 22
#: Parts in which a query's candidates are ranked before those of all tasks come together.
RANKED_PARTS = 32

_MATCHES = "doc_id long, n long, terms array<int>, counts array<int>"
_RANKED = "query int, doc_id long, score long"


@dataclass(frozen=True)
class SharedSums:
    """Sums of terms. Node ``terms + k`` adds up ``pairs[k]``, and a query's score adds up its ``nodes``."""

    terms: int
    pairs: list[tuple[int, int]]
    nodes: list[list[int]]


def share_sums(queries: list[set[int]], terms: int) -> SharedSums:
    """Merge the pair of nodes that most queries hold together until no two queries share a pair."""
    common = Counter(t for q in queries for t in q)
    groups, owner = [], []
    for i, q in enumerate(queries):
        shared = sorted((t for t in q if common[t] > 1), key=lambda t: (-common[t], t))
        for k in range(0, len(shared), MINED_TOGETHER):
            groups.append(set(shared[k : k + MINED_TOGETHER]))
            owner.append(i)
    holders: dict[tuple[int, int], set[int]] = {}
    for g, nodes in enumerate(groups):
        for pair in combinations(sorted(nodes), 2):
            holders.setdefault(pair, set()).add(g)
    heap = [(-len(h), pair) for pair, h in holders.items() if len(h) > 1]
    heapq.heapify(heap)
    pairs: list[tuple[int, int]] = []
    while heap:
        size, (a, b) = heapq.heappop(heap)
        held = holders[a, b]
        if len(held) != -size:
            if len(held) > 1:
                heapq.heappush(heap, (-len(held), (a, b)))
            continue
        node = terms + len(pairs)
        pairs.append((a, b))
        fresh: dict[tuple[int, int], set[int]] = {}
        for g in list(held):
            groups[g] -= {a, b}
            for other in groups[g]:
                for old in (a, b):
                    holders[min(old, other), max(old, other)].discard(g)
                fresh.setdefault((other, node), set()).add(g)
            groups[g].add(node)
        held.clear()
        holders |= fresh
        for pair, h in fresh.items():
            if len(h) > 1:
                heapq.heappush(heap, (-len(h), pair))
    nodes = [[t for t in q if common[t] == 1] for q in queries]
    for i, group in zip(owner, groups):
        nodes[i] += group
    return SharedSums(terms, pairs, nodes)


def _count_terms(vocabulary: np.ndarray):
    """Each document's number of words, and how often it has each term of the (sorted) vocabulary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffers(batch.column("text"))
            for first, stop in slices(offsets):
                begin, end = offsets[first], offsets[stop]
                hashes, rows = word_hashes(data[begin:end], offsets[first : stop + 1] - begin, ALPHANUMERIC)
                place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                hit = np.flatnonzero(vocabulary[place] == hashes)
                row = np.searchsorted(rows, hit, "right") - 1
                cells, counts = np.unique(row * len(vocabulary) + place[hit], return_counts=True)
                ends = np.searchsorted(cells, np.arange(stop - first + 1) * len(vocabulary)).astype(np.int32)
                lists = lambda values: pa.ListArray.from_arrays(ends, pa.array(values.astype(np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(first, stop - first).cast(pa.int64()),
                        pa.array(np.diff(rows)),
                        lists(cells % len(vocabulary)),
                        lists(counts),
                    ],
                    ["doc_id", "n", "terms", "counts"],
                )

    return count


def _best(found: list[np.ndarray], k: int) -> list[np.ndarray]:
    """The first ``k`` rows of each query, by score, then id (null last); columns query, no id, id, score."""
    query, missing, ids, score = (np.concatenate(c) for c in zip(*found))
    order = np.lexsort((ids, missing, -score, query))
    query = query[order]
    start = np.searchsorted(query, query)
    order = order[np.arange(len(order)) - start < k]
    return [query[np.arange(len(query)) - start < k], missing[order], ids[order], score[order]]


def _score(sums: SharedSums, weights: np.ndarray, documents: int, words: int, k: int):
    """The best documents of a task for each query."""
    asked = [i for i, nodes in enumerate(sums.nodes) if nodes]
    flat = np.concatenate([np.array(sums.nodes[i]) for i in asked])
    starts = np.cumsum([0] + [len(sums.nodes[i]) for i in asked])[:-1]
    size = sums.terms + len(sums.pairs)
    width = max(16, SCORED_CELLS // size)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [np.zeros(0, np.int64)] * 4
        least = np.zeros(len(asked), np.int64)
        for batch in (b.slice(i, width) for b in batches for i in range(0, b.num_rows, width)):
            n = batch.column("n").to_numpy()
            length = 10 + 90 * n * documents // words
            lists = batch.column("terms")
            terms, counts = lists.flatten().to_numpy(), batch.column("counts").flatten().to_numpy().astype(np.int64)
            doc = np.repeat(np.arange(len(n)), lists.value_lengths().to_numpy())
            table = np.zeros((size, len(n)), np.int64)
            table[terms, doc] = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * length[doc]))
            for node, (a, b) in enumerate(sums.pairs, sums.terms):
                np.add(table[a], table[b], out=table[node])
            scores = np.add.reduceat(table[flat], starts, axis=0)
            query, doc = np.nonzero((scores > 0) & (scores >= least[:, None]))
            ids = batch.column("doc_id")
            missing, ids = ids.is_null().to_numpy(zero_copy_only=False), ids.fill_null(0).to_numpy()
            best = _best([best, [query, missing[doc].astype(np.int64), ids[doc], scores[query, doc]]], k)
            full = np.flatnonzero(np.bincount(best[0], minlength=len(asked)) == k)
            least[full] = best[3][np.searchsorted(best[0], full, "right") - 1]
        query, missing, ids, score = best
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.array(asked, np.int32)[query]), pa.array(ids, mask=missing > 0), pa.array(score)],
            ["query", "doc_id", "score"],
        )

    return score


def _search(docs: DataFrame, queries: list[set[int]], vocabulary: np.ndarray, k: int) -> DataFrame:
    """``query, doc_id, score, rank`` of the best documents for queries given as sets of vocabulary positions."""
    matches = staged(docs.mapInArrow(_count_terms(vocabulary), _MATCHES), "term-counts")
    total = matches.agg(F.count_if(F.col("n") > 0).alias("documents"), F.sum("n").alias("words")).first()
    holding = np.zeros(len(vocabulary))
    for row in matches.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[row["term"]] = row["count"]
    weights = np.floor(1000 * np.log((2 * total["documents"] + 2) / (2 * holding + 1))).astype(np.int64)
    if not total["words"]:
        return docs.sparkSession.createDataFrame([], f"{_RANKED}, rank int")
    sums = share_sums(queries, len(vocabulary))
    score = _score(sums, weights, total["documents"], total["words"], k)
    found = matches.where(F.size("terms") > 0).mapInArrow(score, _RANKED)
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    part = F.pmod(F.xxhash64("doc_id"), F.lit(RANKED_PARTS))
    for by in (["query", part], ["query"]):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order))).where(f"rank <= {k}")
    return found


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents that match each query best, out of all.

    ``docs`` has columns ``doc_id`` and ``text``, ``queries`` has ``item_id`` and
    ``text``; other columns are ignored. Terms are runs of letters, digits and
    characters beyond ASCII, A to Z read as small letters. A term counts more
    the fewer documents have it, and less in long documents.

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``. Documents
    without a term of the query are left out, and those of equal score come by
    id, a missing one last. Repeated rows of ``docs`` are documents of their
    own; a query that repeats both id and text is answered once. Null or empty
    texts, queries without terms and empty tables give no rows.

    Queries are searched for in blocks of about ``PASS_CHARS`` characters, each
    in one pass over the documents, so that only a block's terms go to all tasks.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    items = staged(queries.select("item_id", "text").where("text IS NOT NULL").distinct(), "queries")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = chars // PASS_CHARS + 1
    numbered = StructType([StructField("query", IntegerType()), items.schema["item_id"]])
    answers = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        words = [np.unique(h) for h in hash_words([r["text"] for r in rows], ALPHANUMERIC)]
        vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *words]))
        if len(vocabulary):
            found = _search(docs, [set(np.searchsorted(vocabulary, w).tolist()) for w in words], vocabulary, k)
            ids = docs.sparkSession.createDataFrame([(i, r["item_id"]) for i, r in enumerate(rows)], numbered)
            answers.append(staged(found.join(ids, "query").select("item_id", "rank", "doc_id", "score"), "ranked"))
    columns = [items.schema["item_id"], *(StructField(*c) for c in (("rank", IntegerType()), ("doc_id", LongType()), ("score", LongType())))]
    return reduce(DataFrame.unionByName, answers, docs.sparkSession.createDataFrame([], StructType(columns)))

"""Benchmark passages in training documents, found through a positional inverted index.

The corpus is cut into segments of about a megabyte. A segment's index lists,
for each term that the benchmark uses, the word positions where it occurs.
A phrase is looked up from its rarest term in the segment: that term's
positions, shifted to the start of the phrase, are intersected with the lists
of the other terms in order of rarity. A phrase with an absent term ends there.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.llm.texts import ALPHANUMERIC, hash_words, slices, staged, text_buffers, text_key, word_hashes

#: Benchmark items looked up in one pass; this bounds what each task holds of the benchmark.
ITEMS_PER_PASS = 20_000
#: Stands for "no term" where a phrase is shorter than the window.
NO_TERM = -1


class Phrases:
    """Windows of consecutive words of a block of benchmark items.

    ``terms`` are the sorted hashes of their words; ``windows`` has a row of
    term numbers for each distinct window, and ``owners`` the items it is in.
    """

    def __init__(self, items: list[tuple[object, str]], size: int):
        words = hash_words([text or "" for _, text in items], ALPHANUMERIC)
        self.size = size
        self.terms = np.unique(np.concatenate([*words, np.zeros(0, np.uint64)]))
        owners: dict[tuple, list] = {}
        for (item, _), hashes in zip(items, words):
            numbers = np.searchsorted(self.terms, hashes).tolist()
            for k in range(max(1, len(numbers) - size + 1) if numbers else 0):
                window = (numbers[k : k + size] + [NO_TERM] * size)[:size]
                of = owners.setdefault(tuple(window), [])
                if item not in of:
                    of.append(item)
        self.windows = np.array(list(owners), np.int64).reshape(-1, size)
        self.owners = list(owners.values())


def _blocks(benchmark: DataFrame, size: int) -> Iterator[Phrases]:
    """The benchmark in blocks; at least one, which may be empty."""
    rows = ((r[0], r[1]) for r in benchmark.select("item_id", "text").toLocalIterator())
    yield Phrases(list(islice(rows, ITEMS_PER_PASS)), size)
    while block := list(islice(rows, ITEMS_PER_PASS)):
        yield Phrases(block, size)


def build_index(docs: DataFrame, phrases: Phrases) -> DataFrame:
    """Index segments: the documents of each, where their words begin, and the postings of ``phrases``' terms.

    Postings are word positions in the segment, term after term, stored as
    differences. Documents are one position apart, so no phrase spans two.
    """
    terms = docs.sparkSession.sparkContext.broadcast(phrases.terms)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = terms.value
        for batch in batches:
            data, offsets = text_buffers(batch.column("text"))
            for i, j in slices(offsets):
                words, rows = word_hashes(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i], ALPHANUMERIC)
                term = np.searchsorted(known, words)
                if len(known):
                    term[known[np.minimum(term, len(known) - 1)] != words] = len(known)
                row = np.repeat(np.arange(j - i), np.diff(rows))
                at = np.flatnonzero(term < len(known))
                position = (at + row[at]).astype(np.int32)
                order = np.argsort(term[at], kind="stable")
                used, counts = np.unique(term[at], return_counts=True)
                one = lambda values, kind: pa.array([values], pa.list_(kind))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([batch.column("doc_id").slice(i, j - i).to_pylist()], pa.list_(batch.column("doc_id").type)),
                        one(batch.column("text_key").slice(i, j - i).to_numpy(zero_copy_only=False), pa.int64()),
                        one(rows.astype(np.int64), pa.int64()),
                        one(used.astype(np.int32), pa.int32()),
                        one(counts.astype(np.int32), pa.int32()),
                        one(np.diff(position[order], prepend=np.int32(0)), pa.int32()),
                    ],
                    ["doc_ids", "text_keys", "word_rows", "terms", "counts", "steps"],
                )

    schema = (
        f"doc_ids array<{id_type}>, text_keys array<long>, word_rows array<long>, "
        "terms array<int>, counts array<int>, steps array<int>"
    )
    rows = docs.select("doc_id", text_key(F.col("text")).alias("text_key"), "text")
    return staged(rows.mapInArrow(index, schema), "positional-index")


def _holds(sorted_list: np.ndarray, values: np.ndarray) -> np.ndarray:
    at = np.searchsorted(sorted_list, values)
    return sorted_list[np.minimum(at, len(sorted_list) - 1)] == values


def _near(sorted_list: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    return np.searchsorted(sorted_list, low) < np.searchsorted(sorted_list, high, "right")


def search_segment(
    phrases: Phrases, terms, counts, positions, begins, slack: int | None
) -> Iterator[tuple[int, np.ndarray, bool]]:
    """``(window, start positions, exact)`` of every window that the segment holds.

    With ``slack``, windows whose terms all lie within the window's length plus
    ``slack`` words of the rarest one are found too, as inexact. ``begins`` has
    the position of each document's first word.
    """
    size_of = np.zeros(len(phrases.terms) + 1, np.int64)
    size_of[terms] = counts
    start_of = np.zeros(len(phrases.terms) + 1, np.int64)
    start_of[terms] = np.cumsum(counts) - counts
    used = phrases.windows != NO_TERM
    sizes = np.where(used, size_of[phrases.windows], np.iinfo(np.int64).max)
    for w in np.flatnonzero(sizes.min(axis=1) > 0) if len(sizes) else ():
        window, order = phrases.windows[w], np.argsort(sizes[w], kind="stable")
        order = order[used[w][order]]
        listed = [positions[start_of[window[k]] : start_of[window[k]] + size_of[window[k]]] for k in order]
        starts = listed[0] - order[0]
        for k, postings in zip(order[1:], listed[1:]):
            starts = starts[_holds(postings, starts + k)]
            if not len(starts):
                break
        if len(starts):
            yield w, starts, True
        if slack is not None:
            reach, close, bounds = len(order) - 1 + slack, listed[0], np.append(begins, np.iinfo(np.int64).max)
            for postings in listed[1:]:
                row = np.searchsorted(begins, close, "right")
                close = close[_near(postings, np.maximum(close - reach, bounds[row - 1]), np.minimum(close + reach, bounds[row] - 1))]
            if len(close):
                yield w, close, False


def search(index: DataFrame, phrases: Phrases, slack: int | None = None) -> DataFrame:
    """Matches of ``phrases``: ``doc_id, text_key, item_id, first_word, last_word, exact`` (word numbers from 0)."""
    shared = index.sparkSession.sparkContext.broadcast(phrases)
    id_type = index.schema["doc_ids"].dataType.elementType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = shared.value
        length = (phrases.windows != NO_TERM).sum(axis=1)
        for batch in batches:
            for segment in range(batch.num_rows):
                rows, terms, counts, steps = (
                    batch.column(c)[segment].values.to_numpy(zero_copy_only=False)
                    for c in ("word_rows", "terms", "counts", "steps")
                )
                ids, keys = batch.column("doc_ids")[segment].values, batch.column("text_keys")[segment].values
                begins = rows[:-1] + np.arange(len(rows) - 1)
                found: dict[str, list] = {k: [] for k in ("row", "item", "first", "last", "exact")}
                for w, starts, exact in search_segment(phrases, terms, counts, np.cumsum(steps), begins, slack):
                    row = np.searchsorted(begins, starts, "right") - 1
                    first = starts - begins[row]
                    for item in phrases.owners[w]:
                        found["row"] += row.tolist()
                        found["item"] += [item] * len(row)
                        found["first"] += first.tolist()
                        found["last"] += (first + (length[w] - 1 if exact else 0)).tolist()
                        found["exact"] += [exact] * len(row)
                at = pa.array(found["row"], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.take(at),
                        keys.take(at),
                        pa.array([None if x is None else str(x) for x in found["item"]], pa.string()),
                        *(pa.array(found[k], pa.int64()) for k in ("first", "last")),
                        pa.array(found["exact"], pa.bool_()),
                    ],
                    ["doc_id", "text_key", "item_id", "first_word", "last_word", "exact"],
                )

    schema = f"doc_id {id_type}, text_key long, item_id string, first_word long, last_word long, exact boolean"
    return index.mapInArrow(run, schema)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = 10, slack: int | None = None) -> DataFrame:
    """Where documents repeat ``window`` consecutive words of a benchmark item.

    ``docs`` needs columns ``doc_id`` and ``text``, ``benchmark`` ``item_id``
    and ``text``. Words are runs of ASCII letters, digits and other characters
    beyond ASCII, with A to Z as small letters. An item of fewer words than
    ``window`` counts as one phrase. Returns a row for each input document:
    ``doc_id``, ``text_key``, ``n_words`` and ``matches``, an array of
    ``(item_id, first_word, last_word, exact)`` with ``item_id`` as text. With
    ``slack`` the array also has places where all words of a phrase stand close
    together in any order (``exact`` false).

    Null texts and items have no words. Items without an id are matched under a
    null ``item_id``. Repeated rows get the same answer each; empty tables are fine.
    """
    words, hits = None, []
    for phrases in _blocks(benchmark, window):
        index = build_index(docs, phrases)
        hits.append(search(index, phrases, slack))
        words = words if words is not None else index
    found = F.struct("item_id", "first_word", "last_word", "exact")
    matches = reduce(DataFrame.unionByName, hits).groupBy("doc_id", "text_key").agg(F.collect_set(found).alias("matches"))
    listed = words.select(
        F.explode(
            F.expr(
                "transform(doc_ids, (d, i) -> struct(d AS doc_id, text_keys[i] AS text_key,"
                " word_rows[i + 1] - word_rows[i] AS n_words))"
            )
        ).alias("d")
    ).select("d.*")
    m = matches.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "matches")
    same = listed["doc_id"].eqNullSafe(m["_id"]) & (listed["text_key"] == m["_key"])
    return listed.join(m, same, "left").select(
        "doc_id", "text_key", "n_words", F.coalesce("matches", F.array().cast(m.schema["matches"].dataType)).alias("matches")
    )

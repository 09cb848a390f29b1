"""Runs of lines that repeat across or within documents; later copies are deleted.

Documents are sequences of line ids, and their suffixes are ranked by prefix
doubling: from the ranks of suffixes by their first 1, 2, 4, ... lines, each
step gets those by twice as many, as the order of pairs of ranks. Every step is
a table that Spark groups, sorts and joins. Suffixes that share no such prefix
with another drop out, so that the tables shrink.

Suffixes with a common prefix of any length form an interval of that order. It
is named by two overlapping prefixes of ranked lengths that cover it. A run
counts once it has enough words. Every maximal repeated run is the union of the
shortest such runs that start or end at one of its lines, or lie across it, so
only the intervals of these are needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from tripyard.llm.texts import BLANK_SEPARATED, BYTE_VALUES, mixed, slices, span_hashes, staged, text_buffers, text_key

#: Words that a repeated run of lines needs to be deleted.
LEAST_WORDS = 50
#: Most bits of the filter that tells which documents lose lines: 64 MB. It passes nearly all others up to
#: tens of millions of such documents; beyond that, more texts are shuffled than need to be.
FILTER_BITS = 1 << 29
_PART_BITS = 1 << 19

_DOC = ["doc", "text_key"]
_LINE = "doc long, text_key long, at int, number int, words int, hash long, check long"
_POSITION = "doc long, text_key long, at int, number int, rank long, runs array<struct<lines:int,level:int,last:int>>"


def text_lines(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, ...]:
    """All lines with a word: row, place among these lines, number in the text, words, and two 64-bit hashes."""
    if not len(data):
        return (np.zeros(0, np.int64),) * 6
    inside = BLANK_SEPARATED[data]
    breaks = data == 0x0A
    row = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    edge = np.append(True, (row[1:] != row[:-1]) | breaks[:-1])
    starts = np.flatnonzero(edge)
    words = np.add.reduceat((inside & np.append(True, ~inside[:-1] | edge[1:])).astype(np.int64), starts)
    last = np.append(starts[1:], len(data)) - 1
    last = np.where(breaks[last], last - 1, last)
    line_row = row[starts]
    number = np.arange(len(starts)) - np.searchsorted(line_row, line_row)
    full = np.flatnonzero(words)
    starts, last, line_row = starts[full], last[full], line_row[full]
    last = np.where((data[last] == 0x0D) & (last > starts), last - 1, last)
    at = np.arange(len(full)) - np.searchsorted(line_row, line_row)
    hashes = (span_hashes(data, starts, last, values).view(np.int64) for values in (BYTE_VALUES, mixed(BYTE_VALUES)))
    return line_row, at, number[full], words[full], *hashes


def _split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = text_buffers(batch.column("text"))
        for i, j in slices(offsets):
            row, at, number, words, *hashes = text_lines(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
            own = [batch.column(c).slice(i, j - i).take(pa.array(row)) for c in _DOC]
            counts = [pa.array(c.astype(np.int32)) for c in (at, number, words)]
            yield pa.RecordBatch.from_arrays(own + counts + list(map(pa.array, hashes)), [c.split()[0] for c in _LINE.split(", ")])


def shortest_runs(stretch: np.ndarray, words: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """First line and number of lines of the shortest runs of ``least`` words from and up to every line, by first line.

    Runs stay within lines of the same ``stretch``.
    """
    total = np.concatenate([[0], np.cumsum(words)])
    first, end = np.searchsorted(stretch, stretch), np.searchsorted(stretch, stretch, "right")
    at = np.arange(len(words))
    ahead = np.searchsorted(total, total[at] + least)
    back = np.searchsorted(total, total[at + 1] - least, "right") - 1
    ok_ahead, ok_back = ahead <= end, (total[at + 1] >= least) & (back >= first)
    begins = np.concatenate([at[ok_ahead], back[ok_back]])
    sizes = np.concatenate([ahead[ok_ahead], at[ok_back] + 1]) - begins
    found = np.unique(np.stack([begins, sizes]), axis=1)
    return found[0], found[1]


def _find_runs(least: int):
    """Documents' repeated lines to those that lie in a long enough run, each with the runs it starts."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("lines")
            doc = np.repeat(np.arange(batch.num_rows), lists.value_lengths().to_numpy())
            at, number, words, rank = (c.to_numpy() for c in lists.flatten().flatten())
            new = np.append(True, (doc[1:] != doc[:-1]) | (at[1:] != at[:-1] + 1)) if len(doc) else doc
            begins, sizes = shortest_runs(np.cumsum(new), words, least)
            cover = np.zeros(len(at) + 1, np.int64)
            np.add.at(cover, begins, 1)
            np.add.at(cover, begins + sizes, -1)
            kept = np.flatnonzero(np.cumsum(cover)[:-1])
            runs = pa.StructArray.from_arrays(
                [pa.array(c.astype(np.int32)) for c in (sizes, np.frexp(sizes)[1] - 1, number[begins + sizes - 1])],
                ["lines", "level", "last"],
            )
            ends = np.searchsorted(begins, np.append(kept, len(at))).astype(np.int32)
            own = [batch.column(c).take(pa.array(doc[kept])) for c in _DOC]
            values = [pa.array(at[kept]), pa.array(number[kept]), pa.array(rank[kept]), pa.ListArray.from_arrays(ends, runs)]
            yield pa.RecordBatch.from_arrays(own + values, [*_DOC, "at", "number", "rank", "runs"])

    return find


def _ranks(rows: DataFrame, by: list[str]) -> DataFrame:
    """Values of ``by`` that several rows have, with a ``new_rank`` that follows their order."""
    repeated = rows.groupBy(*by).count().where("count > 1").select(*by)
    return staged(
        repeated.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("new_rank", F.monotonically_increasing_id()), "ranks"
    )


def suffix_ranks(positions: DataFrame, longest: int) -> DataFrame:
    """Ranks of all suffixes by their first 2**``level`` lines, up to ``longest``, where others share these lines.

    ``positions`` holds the ranks of single lines: ``doc, text_key, at, rank``.
    """
    ranks, width = positions.select(*_DOC, "at", "rank"), 1
    levels = [ranks]
    while 2 * width <= longest:
        behind = Window.partitionBy(*_DOC).orderBy("at").rangeBetween(width, width)
        pairs = staged(ranks.withColumn("next", F.first("rank").over(behind)).where("next IS NOT NULL"), "rank-pairs")
        doubled = pairs.join(_ranks(pairs, ["rank", "next"]), ["rank", "next"])
        ranks = staged(doubled.select(*_DOC, "at", F.col("new_rank").alias("rank")), "suffix-ranks")
        levels.append(ranks)
        width *= 2
    return reduce(DataFrame.unionByName, [r.withColumn("level", F.lit(k)) for k, r in enumerate(levels)])


def _doc(docs: DataFrame) -> DataFrame:
    """``docs`` with the columns that name a document: a missing id comes after all others."""
    return docs.withColumns({"doc": F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)), "text_key": text_key(F.col("text"))})


def repeated_lines(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``(doc, text_key, ranges)``: the line ranges of each document that repeat an earlier run of lines.

    Earlier means a smaller id, then an earlier line. A run that overlaps its
    own first copy is left alone.
    """
    lines = staged(_doc(docs.select("doc_id", "text")).select(*_DOC, "text").mapInArrow(_split, _LINE), "lines")
    line = ["hash", "check"]
    shared = lines.join(_ranks(lines, line), line)
    entry = F.struct("at", "number", "words", F.col("new_rank").alias("rank"))
    by_doc = shared.groupBy(*_DOC).agg(F.array_sort(F.collect_set(entry)).alias("lines"))
    positions = staged(by_doc.mapInArrow(_find_runs(least_words), _POSITION), "line-positions")
    runs = positions.select(*_DOC, "at", F.col("number").alias("first"), F.inline("runs"))
    ranks = suffix_ranks(positions, runs.agg(F.max("lines")).first()[0] or 0)

    second = runs.withColumn("second", F.expr("at + lines - shiftleft(1, level)"))
    named = second.join(ranks.withColumnRenamed("rank", "left"), [*_DOC, "at", "level"]).drop("at")
    named = named.withColumnRenamed("second", "at").join(ranks.withColumnRenamed("rank", "right"), [*_DOC, "at", "level"])
    interval = ["lines", "left", "right"]
    named = staged(named.select(*_DOC, "first", "last", *interval), "line-runs")
    place = F.struct(*_DOC, "first", "last")
    firsts = named.groupBy(*interval).agg(F.min(place).alias("origin"), F.max(place).alias("end")).where("origin != end").drop("end")
    same = (F.col("doc") == F.col("origin.doc")) & (F.col("text_key") == F.col("origin.text_key"))
    later = named.join(firsts, interval).where(~same | (F.col("first") > F.col("origin.last")))
    return later.groupBy(*_DOC).agg(F.collect_set(F.struct("first", "last")).alias("ranges"))


def _filter_of(keys: DataFrame, count: int) -> Column:
    """A test on ``key`` that holds for all ``keys`` (a long column) and few others, of a size bounded by ``FILTER_BITS``."""
    bits = min(FILTER_BITS, max(_PART_BITS, 1 << (16 * count).bit_length()))

    def fill(part: pd.DataFrame) -> pd.DataFrame:
        flags = np.zeros(_PART_BITS, bool)
        flags[part["bit"] % _PART_BITS] = True
        return pd.DataFrame({"part": [part["bit"].iloc[0] // _PART_BITS], "flags": [np.packbits(flags).tobytes()]})

    placed = keys.select(F.pmod("key", F.lit(bits)).alias("bit"))
    parts = placed.groupBy(F.floor(F.col("bit") / _PART_BITS)).applyInPandas(fill, "part long, flags binary").collect()
    table = np.zeros(bits // 8, np.uint8)
    for row in parts:
        start = row["part"] * _PART_BITS // 8
        table[start : start + _PART_BITS // 8] = np.frombuffer(row["flags"], np.uint8)
    shared = keys.sparkSession.sparkContext.broadcast(table)

    @F.pandas_udf(BooleanType())
    def holds(key: pd.Series) -> pd.Series:
        bit = key.to_numpy() % bits
        return pd.Series(shared.value[bit >> 3] >> (7 - (bit & 7)).astype(np.uint8) & 1 > 0)

    return holds("key")


def drop_repeated_lines(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` without later copies of repeated runs of lines, plus ``n_lines`` and ``n_deleted``.

    A run needs ``least_words`` words. Null texts stay null and have no lines.
    Rows that repeat id and text are one document here, so each of them keeps
    what the first copy keeps. Columns named like the two new ones are replaced.
    An empty table gives an empty result. Only texts that lose lines are shuffled.
    """
    found = staged(repeated_lines(docs, least_words), "repeated-lines")
    key = F.xxhash64(*_DOC)
    loses = _filter_of(found.select(key.alias("key")), found.count())
    others = [c for c in docs.columns if c not in ("text", "n_lines", "n_deleted")]
    named = docs.select(*[F.col(c).alias(f"own_{c}") for c in others], "doc_id", "text")
    named = _doc(named).drop("doc_id").withColumn("key", key)
    own = [F.col(f"own_{c}").alias(c) for c in others]
    lines = F.split("text", "\n", -1)
    size = F.coalesce(F.size(lines), F.lit(0)).cast("long").alias("n_lines")

    whole = named.where(~loses).select(*own, "text", size, F.lit(0).cast("long").alias("n_deleted"))
    rows = named.where(loses).join(found, _DOC, "left")
    gone = F.array_distinct(F.flatten(F.transform("ranges", lambda r: F.sequence(r["first"], r["last"]))))
    rows = rows.withColumn("gone", F.map_from_arrays(gone, F.transform(gone, lambda _: F.lit(True))))
    kept = F.filter(lines, lambda _, i: ~F.map_contains_key("gone", i))
    cut = rows.select(
        *own,
        F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"),
        size,
        F.coalesce(F.size(F.map_keys("gone")), F.lit(0)).cast("long").alias("n_deleted"),
    )
    return whole.unionByName(cut)

"""Shared helpers of the corpus operators: staged tables, row identity and
vectorised word hashing over Arrow text columns."""

from __future__ import annotations

import codecs
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.session import new_run_dir

#: Bytes of text that the vectorised code handles at once; one longer text is handled alone.
CHUNK_BYTES = 1 << 20

codecs.register_error("replace-each-byte", lambda e: ("�" * (e.end - e.start), e.end))


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as a table in the shared work folder and read it back.

    Cuts the lineage with files that outlive executors, and gives the planner
    the true size of the data.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_key(text: Column) -> Column:
    """A hash of the raw text: with ``doc_id`` it names a document row, even where ids are null or repeat."""
    return F.xxhash64(text)


def keep_rows(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``(doc_id, text_key)`` is in ``chosen``, with their own columns.

    Exact repetitions of a row (same id, same text) leave one row. ``chosen``
    has columns ``doc_id`` and ``text_key``.
    """
    c = chosen.select(F.col("doc_id").alias("_chosen_id"), F.col("text_key").alias("_chosen_key"))
    keyed = docs.withColumn("_text_key", text_key(F.col("text")))
    same = keyed["doc_id"].eqNullSafe(c["_chosen_id"]) & (keyed["_text_key"] == c["_chosen_key"])
    return keyed.join(c, same, "left_semi").dropDuplicates(["doc_id", "_text_key"]).select(*docs.columns)


def readable(column: pa.Array) -> pa.Array:
    """The column as large strings, null as empty, with U+FFFD for bytes that are not UTF-8."""
    column = column.fill_null("").cast(pa.large_string())
    try:
        column.validate(full=True)
        return column
    except pa.ArrowInvalid:
        raw = column.cast(pa.large_binary()).to_pylist()
        return pa.array([b.decode("utf-8", "replace-each-byte") for b in raw], pa.large_string())


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the ``n + 1`` offsets of its rows; null counts as empty."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column) or column.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def slices(offsets: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``limit`` bytes each, or of one row that is longer."""
    i, n = 0, len(offsets) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + limit, "right")) - 1)
        yield i, min(j, n)
        i = min(j, n)


def gathered(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Indices of the spans ``starts, sizes`` one after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)


def word_bytes(separators: Iterator[int]) -> np.ndarray:
    """A table of 256 flags that is false for the given separator bytes."""
    table = np.ones(256, bool)
    table[list(separators)] = False
    return table


#: Words between blanks: space and the control characters 9 to 13.
BLANK_SEPARATED = word_bytes([0x20, *range(0x09, 0x0E)])
#: Words of letters, digits and all characters beyond ASCII.
ALPHANUMERIC = word_bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])
ALPHANUMERIC[ord("A") : ord("Z") + 1] = True

_rng = np.random.Generator(np.random.PCG64(20240601))
#: A random 64-bit value for each byte; in the second table capitals A to Z share those of small letters.
BYTE_VALUES = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
CASELESS_VALUES = BYTE_VALUES.copy()
CASELESS_VALUES[ord("A") : ord("Z") + 1] = CASELESS_VALUES[ord("a") : ord("z") + 1]
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _base_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least ``n`` of each."""
    if len(_powers[0]) < n:
        size = 1 << (n - 1).bit_length()
        for k, base in enumerate((_BASE, _BASE_INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0], _powers[1]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (the splitmix64 finaliser)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_hashes(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words, A to Z read as small letters, and each row's offsets into them.

    ``data`` holds the rows' bytes back to back; words end at row boundaries.
    Every word's polynomial hash comes from one running sum over the bytes.
    """
    n = len(data)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = is_word[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < n)]
    starts[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    first, last = np.flatnonzero(starts), np.flatnonzero(ends)
    return span_hashes(data, first, last, CASELESS_VALUES), np.searchsorted(first, offsets)


def span_hashes(data: np.ndarray, first: np.ndarray, last: np.ndarray, values: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans ``first`` to ``last`` (inclusive); ``values`` gives each byte its weight."""
    power, inverse = _base_powers(len(data))
    sums = np.cumsum(values[data] * power[: len(data)], dtype=np.uint64)
    before = np.where(first > 0, sums[first - 1], np.uint64(0))
    return mixed((sums[last] - before) * inverse[first])


def hash_words(texts: list[str], is_word: np.ndarray) -> list[np.ndarray]:
    """Word hashes of each text of a small list."""
    hashes, rows = word_hashes(*text_buffers(pa.array(texts, pa.string())), is_word)
    return [hashes[a:b] for a, b in zip(rows[:-1], rows[1:])]

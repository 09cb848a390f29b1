"""SentencePiece BPE encoding and decoding in vectorised merge rounds.

Texts are cut into words at blanks, which no piece of the vocabulary crosses,
and every distinct word is encoded once. All words are merged together: flat
arrays hold their symbols, each round finds the best-ranked pair of every word
and merges it, and words without a pair left drop out. Document ids are then
gathered from the encoded words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType

from tripyard.llm.texts import BYTE_VALUES, gathered, readable, slices, span_hashes, text_buffers

SPACE = "▁"
#: Encoded words that a task remembers before it starts afresh.
REMEMBERED_WORDS = 300_000
#: Words longer than this are first cut where no piece can join two neighbouring characters.
LONG_WORD = 48
_NO_RANK = np.iinfo(np.int32).max
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6


class Pieces:
    """The vocabulary of a BPE model as lookup arrays.

    A symbol is a piece's id, or the vocabulary size plus the code point for a
    character without a piece of its own.
    """

    def __init__(self, path: str):
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as f:
            model.ParseFromString(f.read())
        rules, kinds = model.normalizer_spec, {p.type for p in model.pieces}
        plain = rules.add_dummy_prefix and rules.escape_whitespaces and not rules.remove_extra_whitespaces
        crossing = any(SPACE in p.piece.lstrip(SPACE) for p in model.pieces)
        if model.trainer_spec.model_type != 2 or rules.precompiled_charsmap or not plain or crossing:
            raise ValueError("only BPE models with identity normalisation and pieces within words are supported")
        if not kinds <= {_NORMAL, _UNKNOWN, _CONTROL, _BYTE} or _BYTE not in kinds:
            raise ValueError("only models with normal, control and byte pieces are supported")

        self.size = len(model.pieces)
        normal = {p.piece: i for i, p in enumerate(model.pieces) if p.type == _NORMAL}
        self.bytes_at = {p.piece: i for i, p in enumerate(model.pieces)}["<0x00>"]
        chars = sorted((ord(t), i) for t, i in normal.items() if len(t) == 1)
        self.char_codes, self.char_ids = (np.array(x, np.int64) for x in zip(*chars))
        scores = sorted({-p.score for p in model.pieces})
        rank = {s: k for k, s in enumerate(scores)}

        def symbol(part: str) -> int | None:
            return normal.get(part, self.size + ord(part) if len(part) == 1 else None)

        pairs, joined = {}, set()
        for text, i in normal.items():
            joined.update((ord(a) << 32) | ord(b) for a, b in zip(text, text[1:]))
            for k in range(1, len(text)):
                left, right = symbol(text[:k]), symbol(text[k:])
                if left is not None and right is not None:
                    pairs[(left << 32) | right] = (i, rank[-model.pieces[i].score])
        self.pair_keys = np.array(sorted(pairs), np.int64)
        targets = [pairs[k] for k in self.pair_keys.tolist()]
        self.pair_ids = np.array([t[0] for t in targets], np.int64)
        self.pair_ranks = np.array([t[1] for t in targets] + [_NO_RANK], np.int32)
        self.joined = np.array(sorted(joined), np.int64)
        surfaces = []
        for p in model.pieces:
            if p.type == _BYTE:
                surfaces.append(bytes([int(p.piece[1:-1], 16)]))
            elif p.type == _UNKNOWN:
                surfaces.append(model.trainer_spec.unk_surface.encode())
            else:
                surfaces.append(b"" if p.type == _CONTROL else p.piece.replace(SPACE, " ").encode())
        self.surface = np.frombuffer(b"".join(surfaces), np.uint8)
        self.surface_size = np.array([len(s) for s in surfaces], np.int64)
        self.surface_start = np.cumsum(self.surface_size) - self.surface_size
        self.longest_blank = self._blank_period(max(len(t) for t in normal if not t.strip(SPACE)))

    def _blank_period(self, longest: int) -> int:
        """``longest`` if long runs of blanks may be cut after every so many blanks, else 0."""
        self.longest_blank = 0
        sizes = np.arange(1, 3 * longest + 1)
        ids, counts = merge_words(self, np.full(sizes.sum(), ord(SPACE)), sizes)
        rows = np.split(ids, np.cumsum(counts)[:-1])
        cut = all((rows[n - 1][0] == rows[longest - 1][0]) and np.array_equal(rows[n - 1][1:], rows[n - longest - 1]) for n in sizes[longest:])
        return longest if cut and len(rows[longest - 1]) == 1 else 0

    def pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The number of each symbol pair in the pair table, or -1."""
        keys = (left << 32) | right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, at, -1)


def _split_long(pieces: Pieces, codes: np.ndarray, word: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Word numbers with long words cut where their parts cannot influence each other."""
    long = np.repeat(sizes > LONG_WORD, sizes)
    cut = np.zeros(len(codes), bool)
    cut[1:] = word[1:] != word[:-1]
    at = np.flatnonzero(long[1:] & ~cut[1:]) + 1
    keys = (codes[at - 1] << 32) | codes[at]
    found = np.searchsorted(pieces.joined, keys)
    cut[at] = pieces.joined[np.minimum(found, len(pieces.joined) - 1)] != keys
    if pieces.longest_blank:
        # Blanks stand only at the start of a word; the last one may join the letter behind it.
        first = np.flatnonzero(cut | (np.arange(len(codes)) == 0))
        since = np.arange(len(codes)) - np.repeat(first, np.diff(np.append(first, len(codes))))
        cut |= long & (codes == ord(SPACE)) & (since > 0) & (since % pieces.longest_blank == 0)
    return np.cumsum(cut)


def merge_words(pieces: Pieces, codes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode words given as code points: their ids back to back, and the number of ids of each."""
    if not len(codes):
        return np.zeros(0, np.int64), np.zeros(len(sizes), np.int64)
    at = np.minimum(np.searchsorted(pieces.char_codes, codes), len(pieces.char_codes) - 1)
    sym = np.where(pieces.char_codes[at] == codes, pieces.char_ids[at], pieces.size + codes)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    unit = _split_long(pieces, codes, owner, sizes) if sizes.max() > LONG_WORD else owner
    owner_of = owner[np.flatnonzero(np.diff(unit, prepend=-1))]
    unit = np.cumsum(np.diff(unit, prepend=unit[0]) != 0)

    pair = np.full(len(sym), -1)
    inner = np.flatnonzero(unit[:-1] == unit[1:])
    pair[inner] = pieces.pairs(sym[inner], sym[inner + 1])
    done_sym, done_unit = [], []
    while len(sym):
        starts = np.flatnonzero(np.diff(unit, prepend=-1))
        lengths = np.diff(np.append(starts, len(sym)))
        rank = pieces.pair_ranks[pair]
        best = np.minimum.reduceat(rank, starts)
        if (best == _NO_RANK).any():
            finished = np.repeat(best == _NO_RANK, lengths)
            done_sym.append(sym[finished])
            done_unit.append(unit[finished])
            sym, unit, pair, rank = (x[~finished] for x in (sym, unit, pair, rank))
            lengths, best = lengths[best != _NO_RANK], best[best != _NO_RANK]
            if not len(sym):
                break
        limit = np.repeat(best, lengths)
        at = np.flatnonzero(rank == limit)
        run = np.flatnonzero(np.diff(at, prepend=-2) != 1)
        at = at[(np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))) % 2 == 0]
        while True:
            keep = np.ones(len(sym), bool)
            keep[at + 1] = False
            new_sym = sym.copy()
            new_sym[at] = pieces.pair_ids[pair[at]]
            new_sym, new_unit, new_pair, new_limit = new_sym[keep], unit[keep], pair[keep], limit[keep]
            merged = at - np.arange(len(at))
            touched = np.concatenate([merged, merged[merged > 0] - 1])
            new_pair[touched] = -1
            touched = touched[touched + 1 < len(new_sym)]
            touched = touched[new_unit[touched] == new_unit[touched + 1]]
            new_pair[touched] = pieces.pairs(new_sym[touched], new_sym[touched + 1])
            # A pair of no worse rank that a merge makes comes before the word's later merges.
            early = new_unit[touched[pieces.pair_ranks[new_pair[touched]] <= new_limit[touched]]]
            close = at[:-1][np.diff(at) == 2]
            close = close[unit[close] == unit[close + 2]]
            if len(close):
                waiting = pieces.pairs(pieces.pair_ids[pair[close]], sym[close + 2])
                early = np.append(early, unit[close[pieces.pair_ranks[waiting] <= limit[close]]])
            if not len(early):
                break
            first = np.diff(unit[at], prepend=-1) != 0
            only_first = first | ~np.isin(unit[at], early)
            if only_first.all():
                break
            at = at[only_first]
        sym, unit, pair = new_sym, new_unit, new_pair

    sym, unit = np.concatenate(done_sym), np.concatenate(done_unit)
    order = np.argsort(unit, kind="stable")
    return _with_bytes(pieces, sym[order], owner_of[unit[order]], len(sizes))


def _with_bytes(pieces: Pieces, sym: np.ndarray, word: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Replace characters without a piece by the byte pieces of their UTF-8 form."""
    rare = np.flatnonzero(sym >= pieces.size)
    if len(rare):
        code = sym[rare] - pieces.size
        width = 1 + (code >= 0x80) + (code >= 0x800) + (code >= 0x10000)
        times = np.ones(len(sym), np.int64)
        times[rare] = width
        first = (np.cumsum(times) - times)[rare]
        sym, word = np.repeat(sym, times), np.repeat(word, times)
        text = codes_text(code).encode("utf-8", "surrogatepass")
        sym[gathered(first, width)] = pieces.bytes_at + np.frombuffer(text, np.uint8)
    return sym, np.bincount(word, minlength=n_words)


def codes_text(codes: np.ndarray) -> str:
    return codes.astype("<u4").tobytes().decode("utf-32-le", "surrogatepass")


class Encoder:
    """Encodes Arrow text columns and remembers the words it has met."""

    def __init__(self, pieces: Pieces):
        self.pieces = pieces
        self._forget()

    def _forget(self) -> None:
        self.number: dict[int, int] = {}
        self.ids, self.start, self.count = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _learn(self, hashes: list[int], data: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> None:
        flat = data[gathered(first, sizes)]
        codes = np.frombuffer(flat.tobytes().decode().encode("utf-32-le"), "<u4").astype(np.int64)
        codes[codes == ord(" ")] = ord(SPACE)
        lengths = np.add.reduceat((flat & 0xC0) != 0x80, np.cumsum(sizes) - sizes, dtype=np.int64)
        ids, counts = merge_words(self.pieces, codes, lengths)
        self.number.update(zip(hashes, range(len(self.start), len(self.start) + len(hashes))))
        self.start = np.concatenate([self.start, len(self.ids) + np.cumsum(counts) - counts])
        self.count = np.concatenate([self.count, counts])
        self.ids = np.concatenate([self.ids, ids.astype(np.int32)])

    def encode(self, column: pa.Array) -> Iterator[pa.Array]:
        """Lists of ids, for a part of the column at a time."""
        column = readable(column)
        if pc.any(pc.match_substring(column, SPACE)).as_py():
            column = pc.replace_substring(column, SPACE, " ")
        prefixed = pc.binary_join_element_wise(pa.scalar(" ", column.type), column, pa.scalar("", column.type))
        data, offsets = text_buffers(pc.if_else(pc.equal(pc.binary_length(column), 0), column, prefixed))
        for i, j in slices(offsets):
            part, rows = data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]
            blank = part == 0x20
            begins = blank.copy()
            begins[1:] &= ~blank[:-1]
            begins[rows[:-1][np.diff(rows) > 0]] = True
            first = np.flatnonzero(begins)
            if not len(first):
                yield pa.ListArray.from_arrays(pa.array(rows, pa.int32()), pa.array([], pa.int32()))
                continue
            last = np.append(first[1:], len(part)) - 1
            unique, example, which = np.unique(
                span_hashes(part, first, last, BYTE_VALUES), return_index=True, return_inverse=True
            )
            if len(self.number) > REMEMBERED_WORDS:
                self._forget()
            listed = unique.tolist()
            new = [k for k, h in enumerate(listed) if h not in self.number]
            if new:
                at = example[new]
                self._learn([listed[k] for k in new], part, first[at], last[at] - first[at] + 1)
            word = np.fromiter((self.number[h] for h in listed), np.int64, len(listed))[which]
            counts = self.count[word]
            ids = self.ids[gathered(self.start[word], counts)]
            ends = np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(first, rows)]
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))


def decode_ids(pieces: Pieces, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The texts of rows of ids: surfaces joined, without the blank that encoding put in front."""
    sizes = pieces.surface_size[ids]
    data = pieces.surface[gathered(pieces.surface_start[ids], sizes)]
    ends = np.concatenate([[0], np.cumsum(sizes)])[offsets]
    full = np.flatnonzero(np.diff(ends))
    leading = full[data[ends[full]] == 0x20]
    drop = np.ones(len(data), bool)
    drop[ends[leading]] = False
    fewer = np.zeros(len(ends), np.int64)
    fewer[leading + 1] = 1
    ends = ends - np.cumsum(fewer)
    kept = data[drop]
    return readable(
        pa.Array.from_buffers(pa.large_string(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(kept)])
    )


def encode(docs: DataFrame, model_path: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with the array column ``ids`` in place of ``text``.

    ``model_path`` is read on the calling machine only. Ids equal those of the
    sentencepiece library without begin and end marks. Null counts as empty and
    has no ids; a column named like ``ids`` is replaced.
    """
    pieces = docs.sparkSession.sparkContext.broadcast(Pieces(model_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(pieces.value)
        for batch in batches:
            done = 0
            for found in encoder.encode(batch.column(text)):
                rest = [batch.column(c).slice(done, len(found)) for c in others]
                yield pa.RecordBatch.from_arrays([*rest, found], [*others, ids])
                done += len(found)

    others = [c for c in docs.columns if c not in (text, ids)]
    schema = docs.select(*others).schema.add(ids, ArrayType(IntegerType()))
    return docs.select(*others, text).mapInArrow(run, schema)


def decode(encoded: DataFrame, model_path: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """``encoded`` with the texts of the array column ``ids`` as column ``text``; null arrays give empty texts."""
    pieces = encoded.sparkSession.sparkContext.broadcast(Pieces(model_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(ids)
            sizes = np.array(pc.fill_null(pc.list_value_length(column), 0))
            ends = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
            flat = np.array(column.flatten(), np.int64)
            for i, j in slices(ends, 1 << 18):
                made = decode_ids(pieces.value, flat[ends[i] : ends[j]], ends[i : j + 1] - ends[i])
                rest = [batch.column(c).slice(i, j - i) for c in others]
                yield pa.RecordBatch.from_arrays([*rest, made.cast(pa.string())], [*others, text])

    others = [c for c in encoded.columns if c != text]
    schema = encoded.select(*others).schema.add(text, "string")
    return encoded.select(*others).mapInArrow(run, schema)

"""Toxicity by a subsequence string kernel, a support vector machine and Nyström landmarks.

Two words are similar if they share subsequences of three letters, gaps
allowed; every gap lowers the weight. So "idiot" resembles "id-iot", "i.d.i.o.t"
and "idxiot", and words of one stem resemble each other. A few landmark words
span the space in which a linear support vector machine is trained.

The labels are those of whole texts. A text is as toxic as its most toxic
word, so training alternates between choosing the worst word of each toxic
text and fitting the machine. The kernel is a sum over subsequences, which
folds the trained machine into one weight for each subsequence; scoring is a
table lookup over all texts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.llm.texts import readable, slices, text_buffers

#: Toxic and clean labelled texts that training reads at most, chosen by a hash of the id.
TOXIC_TEXTS = 1000
CLEAN_TEXTS = 2000
#: Landmark words, and words of clean texts used as negative examples.
LANDMARKS = 400
NEGATIVES = 6_000
#: Weight of each position that a subsequence spans, and the distances between its letters.
DECAY = 0.7
STEPS = [(a, b) for a in range(1, 5) for b in range(1, 5) if a + b <= 5]
#: Letters are numbered from 1 and each word begins with START; 0 stands for all other characters.
START = 48
LETTERS = START + 1
ROUNDS = 4


def _letter_table() -> np.ndarray:
    """Numbers of the characters below U+0250, capitals as small letters; a to z, then others by code point."""
    table = np.zeros(0x250, np.int32)
    for code in range(0x250):
        low = chr(code).lower()
        if low.isalpha():
            o = ord(low[0])
            table[code] = o - 96 if 97 <= o <= 122 else 27 + o % (START - 27)
    return table


_LETTER = _letter_table()


@dataclass
class WordModel:
    """Weights of letter triples, the machine's bias and the calibration of document scores."""

    weights: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0


def _letters(codes: np.ndarray) -> np.ndarray:
    return np.where(codes < 0x250, _LETTER[np.minimum(codes, 0x24F)], 27 + codes % (START - 27)).astype(np.int32)


def words_of(codes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(letters, word starts, row of each word)``; spelled-out words are put together.

    ``rows`` are the row offsets into ``codes``. Only letters stay, so "i.d.i.o.t"
    is one plain word, and so is a run of single characters with one blank
    between them, as in "i d i o t".
    """
    blank = (codes == 0x20) | ((codes >= 0x09) & (codes <= 0x0D))
    row = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    edge = np.append(np.diff(row) != 0, True) if len(row) else blank
    start = ~blank & np.append(True, blank[:-1] | edge[:-1])
    end = ~blank & (np.append(blank[1:], True) | edge)
    single = start & end
    glued = np.zeros(len(codes), bool)
    if len(codes) > 2:
        glued[2:] = single[2:] & single[:-2] & blank[1:-1] & (row[2:] == row[:-2])
    word = np.cumsum(start & ~glued)
    letters = _letters(codes)
    kept = letters > 0
    letters, word, row = letters[kept], word[kept], row[kept]
    first = np.flatnonzero(np.diff(word, prepend=-1))
    return np.insert(letters, first, START), first + np.arange(len(first)), row[first]


def _norms(sizes: np.ndarray) -> np.ndarray:
    """The length of a word's feature vector, by its number of characters."""
    total = np.full(len(sizes), 1e-3)
    for a, b in STEPS:
        total += DECAY ** (2 * (a + b + 1)) * np.maximum(sizes - a - b, 0)
    return np.sqrt(total)


def _triples(letters: np.ndarray, starts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each pair of distances: where triples begin, their numbers and their weight."""
    left = np.repeat(np.append(starts[1:], len(letters)), np.diff(np.append(starts, len(letters)))) - np.arange(len(letters))
    for a, b in STEPS:
        span = a + b
        if len(letters) > span:
            x, y, z = letters[: len(letters) - span], letters[a : len(letters) - b], letters[span:]
            yield left[: len(letters) - span] > span, (x * LETTERS + y) * LETTERS + z, DECAY ** (span + 1)


def word_scores(model: WordModel, letters: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The machine's output for each word."""
    if not len(starts):
        return np.zeros(0)
    total = np.zeros(len(letters), np.float32)
    for valid, number, weight in _triples(letters, starts):
        total[: len(number)] += np.float32(weight) * model.weights[number] * valid
    return np.add.reduceat(total, starts) / _norms(np.diff(np.append(starts, len(letters)))) + model.bias


def _flat(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The letters of all words, and where each word starts. A word is a byte string of letter numbers."""
    sizes = np.array([len(w) for w in words], np.int64)
    return np.frombuffer(b"".join(words), np.uint8).astype(np.int32), np.cumsum(sizes) - sizes


def _features(words: list[bytes], known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Normalised feature vectors of words over the triples ``known``, by default all that occur."""
    letters, starts = _flat(words)
    sizes = np.diff(np.append(starts, len(letters)))
    word = np.repeat(np.arange(len(words)), sizes)
    found = [(word[: len(n)][v], n[v], w) for v, n, w in _triples(letters, starts)]
    if known is None:
        known = np.unique(np.concatenate([n for _, n, _ in found]))
    out = np.zeros(len(words) * len(known))
    for w, n, weight in found:
        at = np.minimum(np.searchsorted(known, n), len(known) - 1)
        ok = known[at] == n
        out += weight * np.bincount(w[ok] * len(known) + at[ok], minlength=len(out))
    return out.reshape(len(words), -1) / _norms(sizes)[:, None], known


def _fit_machine(x: np.ndarray, y: np.ndarray, weight: np.ndarray, penalty: float = 1e-4) -> tuple[np.ndarray, float]:
    """A linear support vector machine with squared hinge loss and weighted examples, by Newton steps."""
    x = np.hstack([x, np.ones((len(x), 1))])
    sign, w = np.where(y, 1.0, -1.0), np.zeros(x.shape[1])
    ridge = penalty * np.eye(len(w))
    ridge[-1, -1] = 1e-9
    for _ in range(30):
        active = sign * (x @ w) < 1
        a, c = x[active], weight[active]
        new = np.linalg.solve(ridge + (a * c[:, None]).T @ a, a.T @ (c * sign[active]))
        if np.allclose(new, w, atol=1e-7):
            break
        w = new
    return w[:-1], float(w[-1])


def _grams(word: bytes) -> set[bytes]:
    """The word itself and its runs of four to six letters."""
    return {word + b"$", *(word[k : k + n] for n in (4, 5, 6) for k in range(len(word) - n + 1))}


def _disguised(word: bytes, rng: np.random.Generator) -> list[bytes]:
    """The word with a letter doubled, and with a foreign letter inserted."""
    k, x = int(rng.integers(2, len(word))), int(rng.integers(1, 27))
    return [word[:k] + word[k - 1 : k] + word[k:], word[:k] + bytes([x]) + word[k:]]


def train(texts: list[str], toxic: list[bool]) -> WordModel:
    """Fit the word model on labelled texts. Without both classes, no text is toxic."""
    if not any(toxic) or all(toxic):
        return WordModel(np.zeros(LETTERS**3, np.float32), -1.0)
    rng = np.random.Generator(np.random.PCG64(11))
    listed = []
    for text in texts:
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
        letters, starts, _ = words_of(codes, np.array([0, len(codes)]))
        flat = letters.astype(np.uint8).tobytes()
        listed.append(sorted({flat[a:b] for a, b in zip(starts, [*starts[1:], len(flat)])}))

    # How much more often toxic texts hold a gram than clean ones; one more clean text guards against chance.
    bad, good = Counter(), Counter()
    for words, t in zip(listed, toxic):
        if t:
            bad.update({g for w in words for g in _grams(w)})
    for words, t in zip(listed, toxic):
        if not t:
            good.update({g for w in words for g in _grams(w) if g in bad})
    telling = {g: n / (good[g] + 1) for g, n in bad.items()}
    del bad, good
    vocabulary = sorted(set().union(*listed))
    number = {w: k for k, w in enumerate(vocabulary)}
    texts_words = [np.array([number[w] for w in words], np.int64) for words in listed]
    suspicion = np.array([max(telling.get(g, 0.0) for g in _grams(w)) for w in vocabulary])

    def leading(scores: np.ndarray, least: Callable[[float], float]) -> set[bytes]:
        """The words of each toxic text that come close to its worst."""
        own = [o for o, t in zip(texts_words, toxic) if t and len(o)]
        return {vocabulary[k] for o in own for k in o[scores[o] >= least(scores[o].max())]}

    worst = leading(suspicion, lambda top: max(top / 2, min(top, 1.5)))
    del telling

    clean = sorted({w for words, t in zip(listed, toxic) if not t for w in words})
    clean = [clean[k] for k in rng.permutation(len(clean))[:NEGATIVES]]
    hard: dict[bytes, None] = {}
    for _ in range(ROUNDS):
        suspects = sorted(worst, key=lambda w: (-suspicion[number[w]], w))
        landmarks = list(dict.fromkeys([*suspects[: LANDMARKS // 2], *list(hard)[: LANDMARKS // 4], *clean]))[:LANDMARKS]
        base, known = _features(landmarks)
        values, vectors = np.linalg.eigh(base @ base.T)
        use = values > 1e-4 * values.max()
        to_machine = base.T @ (vectors[:, use] / np.sqrt(values[use]))

        altered = [d for w in suspects if len(w) > 4 for d in _disguised(w, rng)]
        groups = [suspects, altered, list(hard), clean]
        words = [w for g in groups for w in g]
        shares = [0.4, 0.1, 0.25, 0.25]  # of all examples' weight
        weight = np.concatenate([np.full(len(g), share / max(1, len(g))) for g, share in zip(groups, shares)])
        x = np.vstack([_features(words[k : k + 400], known)[0] @ to_machine for k in range(0, len(words), 400)])
        w, bias = _fit_machine(x, np.arange(len(words)) < len(suspects) + len(altered), weight)
        weights = np.zeros(LETTERS**3, np.float32)
        weights[known] = to_machine @ w
        model = WordModel(weights, bias)
        scores = word_scores(model, *_flat(vocabulary))
        worst = leading(scores, lambda top: top - 0.3)
        misled = [vocabulary[own[scores[own].argmax()]] for own, t in zip(texts_words, toxic) if not t and len(own)]
        hard = dict.fromkeys([*misled, *hard])
    return _calibrated(model, document_scores(model, pa.array(texts, pa.large_string()), raw=True), np.array(toxic))


def _calibrated(model: WordModel, scores: np.ndarray, toxic: np.ndarray) -> WordModel:
    """Put the score 0.5 where it parts the classes best, in the middle of the widest such gap."""
    order = np.argsort(scores)
    right = np.cumsum(np.where(toxic[order], -1 / toxic.sum(), 1 / (~toxic).sum()))[:-1]
    gap = np.diff(scores[order])
    right[gap <= 0] = -np.inf
    cut = max(range(len(right)), key=lambda k: (round(right[k], 9), gap[k]), default=0)
    middle = scores[order][cut : cut + 2].mean()
    spread = np.median(scores[toxic]) - np.median(scores[~toxic])
    return WordModel(model.weights, model.bias, 10.0 / max(spread, 0.1), float(middle))


def document_scores(model: WordModel, column: pa.Array, raw: bool = False) -> np.ndarray:
    """The score of each text, from its most toxic word; texts without words get the lowest."""
    data, offsets = text_buffers(readable(column))
    out = []
    for i, j in slices(offsets):
        part = data[offsets[i] : offsets[j]]
        codes = np.frombuffer(part.tobytes().decode().encode("utf-32-le"), "<u4").astype(np.int64)
        points = np.concatenate([[0], np.cumsum((part & 0xC0) != 0x80)])[offsets[i : j + 1] - offsets[i]]
        kept, starts, row = words_of(codes, points)
        best = np.full(j - i, -10.0)
        if len(starts):
            first = np.flatnonzero(np.diff(row, prepend=-1))
            best[row[first]] = np.maximum.reduceat(word_scores(model, kept, starts), first)
        out.append(best)
    best = np.concatenate([*out, np.zeros(0)])
    return best if raw else 1 / (1 + np.exp(-np.clip(model.slope * (best - model.shift), -30, 30)))


def fit(docs: DataFrame, labels: DataFrame) -> WordModel:
    """Train on at most ``TOXIC_TEXTS`` and ``CLEAN_TEXTS`` texts of ``labels`` (``doc_id``, ``toxic``).

    Rows without an id or label are passed over. Only this bounded sample
    reaches the driver; all texts are scored with the result.
    """
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").select("doc_id", (F.col("toxic") == 1).alias("toxic"))
    mix = F.xxhash64("doc_id")
    toxic = known.where("toxic").orderBy(mix, "doc_id").limit(TOXIC_TEXTS)
    clean = known.where("NOT toxic").orderBy(mix, "doc_id").limit(CLEAN_TEXTS)
    rows = docs.select("doc_id", "text").join(F.broadcast(toxic.unionByName(clean)), "doc_id").collect()
    rows = sorted(((r["doc_id"], r["text"] or "", r["toxic"]) for r in rows))
    return train([r[1] for r in rows], [r[2] for r in rows])


def score(docs: DataFrame, model: WordModel) -> DataFrame:
    """``docs`` without ``text`` and with a column ``score`` from 0 to 1, which replaces one of that name.

    Null texts count as empty and score lowest. Every row gets its score, repeated
    ones too; an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    others = [c for c in docs.columns if c not in ("text", "score")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = document_scores(shared.value, batch.column("text"))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), pa.array(found)], [*others, "score"])

    return docs.select(*others, "text").mapInArrow(run, docs.select(*others).schema.add("score", "double"))

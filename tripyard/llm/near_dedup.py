"""Near duplicates by SetSketch registers, likelihood estimates and exact checks.

A document is its set of distinct word shingles. Equal sets form one class.
Every class gets a SetSketch: per register the smallest of exponentially
distributed hash values, kept only as its place on an exponential scale.
Sketches merge by the larger register, and similar sets agree in many
registers, so bands of registers serve as bucket keys.

Within a bucket every class is compared with one pivot, the class that meets
most others in all its buckets. Sketch pairs are judged first by the
maximum-likelihood estimate of their Jaccard similarity, and what passes is
verified on the full sets. Buckets that still hold several components after
that are compared across components, set by set and in blocks, so links that no
pivot shows are found as well; each set reports one link to a component.

Where many sets of a bucket stay apart, as with texts filled in from one form,
they get finer buckets first: one for each of their rarest shingles. Similar
sets always share one of these, and what the form gives to all counts for
nothing. Pivots and blocks then serve in the finer buckets too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.llm.components import connected_components
from tripyard.llm.texts import BLANK_SEPARATED, gathered, hash_words, keep_rows, mixed, slices, staged, text_buffers, text_key, word_hashes

#: Bands of registers; two sets of similarity 0.8 share no band with a probability of about one in a million.
BANDS = 32
BAND_REGISTERS = 5
REGISTERS = BANDS * BAND_REGISTERS
#: Ratio of neighbouring steps of the register scale, and the number of steps.
SCALE = 1.1
STEPS = 254
#: An estimate may be this many standard errors under the threshold before the pair is dropped unverified.
ERROR_MARGIN = 6
#: Sets in a block of a bucket; a group of a task holds two blocks.
BLOCK = 500
#: Counters that tell rare shingles from common ones; shingles share them by their highest bits.
COUNTER_BITS = 20

_seeds = np.random.Generator(np.random.PCG64(77)).integers(1, 2**32, (2, REGISTERS), dtype=np.uint64).astype(np.uint32)
_seeds[0] |= np.uint32(1)


def shingle_hashes(words: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words and each row's offsets; a shorter text is one run."""
    counts = np.diff(rows)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    offsets = np.concatenate([[0], np.cumsum(runs)])
    first = np.arange(offsets[-1]) + np.repeat(rows[:-1] - offsets[:-1], runs)
    end = np.repeat(rows[1:], runs)
    h = np.zeros(len(first), np.uint64)
    for k in range(size):
        at = first + k
        word = np.where(at < end, words[np.minimum(at, len(words) - 1)], np.uint64(0)) if len(words) else h
        h = mixed(h * np.uint64(0x2545F4914F6CDD1D) + word)
    return h, offsets


def distinct_shingles(words: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct shingle hashes in ascending order, and their offsets."""
    h, offsets = shingle_hashes(words, rows, size)
    row = np.repeat(np.arange(len(rows) - 1), np.diff(offsets))
    order = np.lexsort((h, row))
    h, row = h[order], row[order]
    new = np.ones(len(h), bool)
    new[1:] = (h[1:] != h[:-1]) | (row[1:] != row[:-1])
    h, row = h[new], row[new]
    return h, np.searchsorted(row, np.arange(len(rows)))


def sketches(h: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """SetSketch registers of each non-empty row, as an array of rows by ``REGISTERS`` bytes."""
    starts = offsets[:-1]
    low = (h ^ (h >> np.uint64(32))).astype(np.uint32)
    out = np.empty((len(starts), REGISTERS), np.uint8)
    for k in range(REGISTERS):
        v = (low ^ _seeds[1, k]) * _seeds[0, k]
        v = v ^ (v >> np.uint32(15))
        v *= np.uint32(0x2C1B3C6D)
        least = (np.minimum.reduceat(v, starts).astype(np.float64) + 0.5) / 2.0**32
        smallest = -np.log1p(-least)
        out[:, k] = np.clip(np.floor(1 - np.log(smallest) / np.log(SCALE)), 0, STEPS + 1)
    return out


def _describe(shingle: int):
    """A function over Arrow batches: set size, set digest and sketch of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffers(batch.column("text"))
            for i, j in slices(offsets):
                words = word_hashes(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i], BLANK_SEPARATED)
                h, rows = distinct_shingles(*words, shingle)
                counts = np.diff(rows)
                full = np.flatnonzero(counts)
                digests, registers = [None] * (j - i), [None] * (j - i)
                if len(full):
                    starts = rows[:-1][full]
                    halves = [np.add.reduceat(x, starts) for x in (h, mixed(h ^ np.uint64(0x5851F42D4C957F2D)))]
                    made = sketches(h, np.append(starts, len(h)))
                    for k, a, b, s in zip(full, *halves, made):
                        digests[k], registers[k] = f"{a:016x}{b:016x}", s.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(i, j - i),
                        batch.column("text_key").slice(i, j - i),
                        pa.array(counts, pa.int64()),
                        pa.array(digests, pa.string()),
                        pa.array(registers, pa.binary()),
                    ],
                    ["doc_id", "text_key", "n_shingles", "set_id", "sketch"],
                )

    return run


def likely_similarity(equal, larger, smaller, size_a, size_b) -> np.ndarray:
    """Maximum-likelihood Jaccard similarity of sketch pairs.

    ``equal``, ``larger`` and ``smaller`` count the registers in which the
    first sketch equals, exceeds or stays below the second; the set sizes are
    known. The likelihood has one peak over the feasible range, which a golden
    section search narrows down for all pairs at once.
    """
    u = size_a / (size_a + size_b)
    v = 1 - u
    spread = (SCALE - 1) / SCALE

    def chance(x):
        return -np.log1p(-np.clip(x, 0, 1) * spread) / np.log(SCALE)

    def loglik(j):
        up, down = chance(u - v * j), chance(v - u * j)
        tiny = 1e-12
        return larger * np.log(up + tiny) + smaller * np.log(down + tiny) + equal * np.log(np.maximum(1 - up - down, tiny))

    low, high = np.zeros(len(u)), np.minimum(u / v, v / u)
    ratio = (np.sqrt(5) - 1) / 2
    for _ in range(24):
        a, b = high - ratio * (high - low), low + ratio * (high - low)
        left = loglik(a) > loglik(b)
        low, high = np.where(left, low, a), np.where(left, b, high)
    return (low + high) / 2


def _promising(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, threshold: float) -> np.ndarray:
    """Whether each sketch pair may reach the threshold, allowing for the estimate's error."""
    fits = np.minimum(size_a, size_b) >= threshold * np.maximum(size_a, size_b) - 1e-9
    margin = ERROR_MARGIN * np.sqrt(threshold * (1 - threshold) / REGISTERS)
    out = np.zeros(len(a), bool)
    at = np.flatnonzero(fits)
    if len(at):
        x, y = a[at], b[at]
        found = likely_similarity((x == y).sum(1), (x > y).sum(1), (x < y).sum(1), size_a[at], size_b[at])
        out[at] = found >= threshold - margin
    return out


def _matrix(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.uint8).reshape(len(column), REGISTERS)


def _shared_buckets(classes: DataFrame) -> DataFrame:
    """A row for each class and band whose bucket holds other classes too: ``bucket``, ``set_id``, ``members``."""
    band = F.expr(
        f"transform(sequence(0, {BANDS - 1}), b -> xxhash64(b, substring(sketch, b * {BAND_REGISTERS} + 1, {BAND_REGISTERS})))"
    )
    rows = classes.select("set_id", F.explode(band).alias("bucket"))
    counts = rows.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    return staged(rows.join(counts, "bucket").select("bucket", "set_id", "members"), "shared-buckets")


def _texts(classes: DataFrame, wanted: DataFrame, docs: DataFrame) -> DataFrame:
    """``(set_id, text)`` of the classes in ``wanted``, from one document of each.

    Sorted by key on both sides at every size, so that costs grow evenly.
    """
    chosen = staged(classes.join(wanted, "set_id", "left_semi").select("set_id", "doc_id", "text_key"), "wanted-texts")
    keyed = docs.select(F.col("doc_id").alias("_id"), text_key(F.col("text")).alias("_key"), "text")
    same = keyed["_id"].eqNullSafe(chosen["doc_id"]) & (keyed["_key"] == chosen["text_key"])
    return keyed.join(chosen.hint("merge"), same).select("set_id", "text").dropDuplicates(["set_id"])


def _verified(pairs: DataFrame, classes: DataFrame, docs: DataFrame, shingle: int, threshold: float) -> DataFrame:
    """The pairs ``a, b`` of classes whose full shingle sets reach the threshold."""
    percent = round(threshold * 100)

    @F.pandas_udf("boolean")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        known: dict[str, np.ndarray] = {}

        def shingles(text: str) -> np.ndarray:
            words = hash_words([text], BLANK_SEPARATED)[0]
            return distinct_shingles(words, np.array([0, len(words)]), shingle)[0]

        out = []
        for x, y in zip(left, right):
            if y not in known:
                known = {y: shingles(y)}
            a, b = shingles(x), known[y]
            both = len(np.intersect1d(a, b, assume_unique=True))
            out.append(100 * both >= percent * (len(a) + len(b) - both))
        return pd.Series(out)

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    texts = staged(_texts(classes, wanted, docs), "compared-texts")
    a = texts.select(F.col("set_id").alias("a"), F.col("text").alias("text_a"))
    b = texts.select(F.col("set_id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(a, "a").join(b, "b").where(similar("text_a", "text_b")).select("a", "b")


def _pivot_pairs(buckets: DataFrame, classes: DataFrame, threshold: float) -> DataFrame:
    """Pairs of each class with the pivot of each of its buckets that the sketches deem similar."""

    @F.pandas_udf("boolean")
    def promising(a: pd.Series, b: pd.Series, size_a: pd.Series, size_b: pd.Series) -> pd.Series:
        if not len(a):
            return pd.Series([], dtype=bool)
        return pd.Series(_promising(_matrix(a), _matrix(b), size_a.to_numpy(float), size_b.to_numpy(float), threshold))

    meetings = buckets.groupBy("set_id").agg(F.sum("members").alias("meetings"))
    central = F.max_by("set_id", F.struct("meetings", "set_id")).alias("b")
    pivots = buckets.join(meetings, "set_id").groupBy("bucket").agg(central)
    pairs = buckets.join(pivots, "bucket").where("set_id != b").select(F.col("set_id").alias("a"), "b").distinct()
    a = classes.select(F.col("set_id").alias("a"), F.col("sketch").alias("sketch_a"), F.col("n_shingles").alias("size_a"))
    b = classes.select(F.col("set_id").alias("b"), F.col("sketch").alias("sketch_b"), F.col("n_shingles").alias("size_b"))
    return pairs.join(a, "a").join(b, "b").where(promising("sketch_a", "sketch_b", "size_a", "size_b")).select("a", "b")


def _sets(classes: DataFrame, wanted: DataFrame, docs: DataFrame, shingle: int) -> DataFrame:
    """``(set_id, shingles)`` of the classes in ``wanted``, the ascending hashes as bytes."""

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffers(batch.column("text"))
            for i, j in slices(offsets):
                words = word_hashes(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i], BLANK_SEPARATED)
                h, rows = distinct_shingles(*words, shingle)
                sets = pa.array([h[a:b].tobytes() for a, b in zip(rows[:-1], rows[1:])], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column("set_id").slice(i, j - i), sets], ["set_id", "shingles"])

    return _texts(classes, wanted, docs).mapInArrow(shingles, "set_id string, shingles binary")


def _mixed_buckets(rows: DataFrame) -> DataFrame:
    """Buckets of several components, and which of their sets have to meet all others.

    ``rows`` has ``bucket, set_id, component, leading``. Sets of the largest
    component need not meet each other, nor do sets that do not lead. The more
    numerous of the two stay apart; the others, ``n_meeting``, meet everyone.
    """
    return (
        rows.groupBy("bucket", "component")
        .agg(F.count("*").alias("n"), F.count_if("leading").alias("leaders"))
        .groupBy("bucket")
        .agg(
            F.max_by("component", F.struct("n", "component")).alias("main"),
            F.max("n").alias("largest"),
            F.count("*").alias("parts"),
            F.sum("n").alias("members"),
            F.sum("leaders").alias("leaders"),
        )
        .where("parts > 1 AND members > 2 AND leaders > 0")
        .withColumn("leaders_meet", F.expr("members - leaders > largest"))
        .withColumn("n_meeting", F.expr("if(leaders_meet, leaders, members - largest)"))
        .select("bucket", "main", "members", "leaders_meet", "n_meeting")
    )


def _labelled(buckets: DataFrame, labels: DataFrame) -> DataFrame:
    component = F.coalesce("component", "set_id").alias("component")
    return buckets.join(labels, "set_id", "left").select("bucket", "set_id", component, "leading")


def _rare_shingle_buckets(sets: DataFrame, threshold: float) -> DataFrame:
    """A bucket for each of the rarest shingles of ``sets``: ``bucket, set_id, members, leading``.

    With all shingles in one order, two similar sets share one among the first
    of both: a set with more than ``n - k`` of its ``n`` shingles in common has
    a common one among its first ``k``. The smaller set of a pair has the larger
    part in common, so fewer of its shingles do; in their buckets it leads.
    Rare shingles come first in the order, which keeps the buckets small.
    """
    percent = round(threshold * 100)
    shift = np.uint64(64 - COUNTER_BITS)

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in batches:
            every = np.frombuffer(b"".join(batch.column("shingles").to_pylist()), np.uint64)
            total += np.bincount((every >> shift).astype(np.int64), minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["counter", "n"])

    counted = sets.mapInArrow(tally, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    frequency = np.zeros(1 << COUNTER_BITS, np.int64)
    frequency[counted["counter"].to_numpy()] = counted["n"].to_numpy()
    shared = sets.sparkSession.sparkContext.broadcast(frequency)

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            firsts, leading = [np.zeros(0, np.uint64)], [np.zeros(0, bool)]
            for one in batch.column("shingles").to_pylist():
                h = np.frombuffer(one, np.uint64)
                n = len(h)
                first = h[np.lexsort((h, shared.value[(h >> shift).astype(np.int64)]))][: n + 1 + -percent * n // 100]
                firsts.append(first)
                leading.append(np.arange(len(first)) < n + 1 + -2 * percent * n // (100 + percent))
            owner = np.repeat(np.arange(batch.num_rows), [len(x) for x in firsts[1:]])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate(firsts).view(np.int64)),
                    batch.column("set_id").take(pa.array(owner)),
                    pa.array(np.concatenate(leading)),
                ],
                ["bucket", "set_id", "leading"],
            )

    rows = staged(sets.mapInArrow(rarest, "bucket long, set_id string, leading boolean"), "rare-shingles")
    counts = rows.groupBy("bucket").agg(F.count("*").alias("members"), F.count_if("leading").alias("leaders"))
    counts = counts.where("members > 1 AND leaders > 0").select("bucket", "members")
    return staged(rows.join(counts, "bucket").select("bucket", "set_id", "members", "leading"), "finer-buckets")


def _links_across(
    buckets: DataFrame, classes: DataFrame, labels: DataFrame, docs: DataFrame, shingle: int, threshold: float
) -> DataFrame:
    """Links between different components that share a bucket.

    Each bucket's sets are dealt out in blocks, those that have to meet all
    others apart from the rest. Each of their blocks meets every other block.
    The sets are compared in full. One link from a set to a component is enough.
    """
    percent = round(threshold * 100)

    def compare(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        sets = [np.frombuffer(x, np.uint64) for x in group["shingles"]]
        size, part = np.array([len(x) for x in sets]), pd.factorize(group["component"])[0]
        every = np.concatenate(sets)
        order = np.argsort(every, kind="stable")
        every, owner = every[order], np.repeat(np.arange(len(sets)), size)[order]
        names, found = group["set_id"].to_numpy(), []
        for k in np.flatnonzero(group["meeting"]):
            low, high = np.searchsorted(every, sets[k]), np.searchsorted(every, sets[k], "right")
            both = np.bincount(owner[gathered(low, high - low)], minlength=len(sets))
            at = np.flatnonzero((100 * both >= percent * (size[k] + size - both)) & (part != part[k]))
            found += [(names[k], names[o]) for o in at[np.unique(part[at], return_index=True)[1]]]
        return pd.DataFrame(found, columns=["a", "b"], dtype=object)

    rows = _labelled(buckets, labels)
    blocks = _mixed_buckets(rows).withColumns(
        {
            "first": F.ceil(F.col("n_meeting") / BLOCK).cast("int"),
            "rest": F.ceil((F.col("members") - F.col("n_meeting")) / BLOCK).cast("int"),
        }
    )
    # Blocks of sets that meet all others have the numbers below ``first``; those of the rest follow.
    own = F.expr("if(meeting, pmod(xxhash64(set_id), first), first + pmod(xxhash64(set_id), rest))").cast("int")
    others = F.expr("filter(sequence(0, if(meeting, first + rest, first) - 1), k -> k != own)")
    dealt = staged(
        rows.join(blocks, "bucket")
        .withColumn("meeting", F.when(F.col("leaders_meet"), F.col("leading")).otherwise(F.col("component") != F.col("main")))
        .withColumn("own", own)
        .withColumn("other", F.explode(others))
        .withColumn("block", F.struct(F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))
        .select("bucket", "block", "set_id", "component", "meeting"),
        "mixed-buckets",
    )
    sets = _sets(classes, dealt.select("set_id").distinct(), docs, shingle)
    return dealt.join(sets, "set_id").groupBy("bucket", "block").applyInPandas(compare, "a string, b string").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 5, threshold: float = 0.8) -> DataFrame:
    """Connected groups of documents whose shingle sets have a Jaccard similarity of ``threshold`` or more.

    ``docs`` needs columns ``doc_id`` and ``text``. Words are runs without
    ASCII white space, with A to Z as small letters; a text of fewer words than
    ``shingle`` is one shingle. Returns a row for each input row: ``doc_id``,
    ``text_key``, ``n_shingles``, ``component_id`` (the smallest id of the
    group) and ``kept`` (whether it is the row's own id). Null, empty and blank
    texts have no shingles and link with nothing. A null id is passed over as
    ``component_id`` unless no row of the group has an id. Repeated rows get
    the same answer each. An empty table gives an empty result.
    """
    rows = docs.select("doc_id", text_key(F.col("text")).alias("text_key"), "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    described = staged(
        rows.mapInArrow(
            _describe(shingle), f"doc_id {id_type}, text_key long, n_shingles long, set_id string, sketch binary"
        ),
        "set-sketches",
    )
    full = described.where("set_id IS NOT NULL")
    one = F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col("text_key"))
    classes = full.groupBy("set_id").agg(
        F.min(one).alias("one"), F.min("sketch").alias("sketch"), F.min("n_shingles").alias("n_shingles")
    )
    classes = staged(
        classes.select("set_id", F.col("one.doc_id"), F.col("one.text_key"), "sketch", "n_shingles"), "set-classes"
    )

    def pivot_links(buckets: DataFrame) -> DataFrame:
        candidates = staged(_pivot_pairs(buckets, classes, threshold), "pivot-pairs")
        return staged(_verified(candidates, classes, docs, shingle, threshold), "pivot-links")

    buckets = _shared_buckets(classes).withColumn("leading", F.lit(True))
    links = pivot_links(buckets)
    labels = connected_components(links)
    crowded = staged(_mixed_buckets(_labelled(buckets, labels)).where(F.col("n_meeting") > BLOCK).select("bucket"), "crowded-buckets")
    if not crowded.isEmpty():
        crowd = buckets.join(crowded, "bucket", "left_semi").select("set_id").distinct()
        finer = _rare_shingle_buckets(staged(_sets(classes, crowd, docs, shingle), "crowded-sets"), threshold)
        links = links.unionByName(pivot_links(finer))
        labels = connected_components(links)
        buckets = buckets.join(crowded, "bucket", "left_anti").unionByName(finer)
    across = _links_across(buckets, classes, labels, docs, shingle, threshold)
    links = links.unionByName(across)
    labels = connected_components(staged(links, "links"))

    classes = classes.join(labels, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    named = classes.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    answer = classes.join(named, "component").select("set_id", "component_id")
    alone = described.where("set_id IS NULL").withColumn("component_id", F.col("doc_id"))
    return (
        full.join(answer, "set_id")
        .unionByName(alone)
        .select(
            "doc_id",
            "text_key",
            "n_shingles",
            "component_id",
            F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"),
        )
    )


def drop_near_duplicates(docs: DataFrame, shingle: int = 5, threshold: float = 0.8) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, columns unchanged."""
    return keep_rows(docs, near_duplicates(docs, shingle, threshold).where("kept"))

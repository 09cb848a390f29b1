"""Exact duplicates by progressive refinement.

Texts are compared after deleting ASCII white space. A cheap trait decides who
needs a closer look: rows alone with their length are unique, of the others
those alone with their length and prefix hash are unique, and only what is
left gets a hash of its full content.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.llm.texts import keep_rows, staged, text_key

#: Characters of the normalised text that the second comparison hashes.
PREFIX_CHARS = 256


def normalised(text: Column) -> Column:
    """The text without the characters 0x20 and 0x09 to 0x0D; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def surviving_groups(docs: DataFrame) -> DataFrame:
    """``(size, prefix)`` of the texts that length and prefix hash cannot tell apart.

    Rows are counted by both traits before anything is shuffled by length, so that
    a common length is a few counts and not all of its rows.
    """
    plain = normalised(F.col("text"))
    traits = docs.select(plain.alias("plain")).select(
        F.octet_length("plain").alias("size"), F.xxhash64(F.substring("plain", 1, PREFIX_CHARS)).alias("prefix")
    )
    counts = staged(traits.groupBy("size", "prefix").count(), "text-traits")
    shared_lengths = counts.groupBy("size").agg(F.sum("count").alias("rows")).where("rows > 1").select("size")
    shared = counts.where("count > 1").join(shared_lengths, "size", "left_semi")
    return staged(shared.select("size", "prefix"), "shared-prefixes")


def exact_duplicates(docs: DataFrame, carried: dict[str, Column] | None = None) -> DataFrame:
    """Group documents of equal normalised text and choose the one that stays.

    ``docs`` needs columns ``doc_id`` and ``text``. Returns a row for each
    input row: ``doc_id``, ``text_key``, ``keep_id``, ``group_size``, ``kept``
    and the expressions ``carried``. The text with the most characters stays,
    then the one with the smallest id. A null text counts as empty, and all
    empty texts are equal. A null id comes after all others. Rows that repeat
    both id and text count as copies, and ``kept`` is true for each of them
    when their id stays. An empty table gives an empty result.
    """
    groups = surviving_groups(docs)
    carried = carried or {}
    plain = normalised(F.col("text"))
    rows = docs.select(
        "doc_id",
        text_key(F.col("text")).alias("text_key"),
        F.length(F.coalesce("text", F.lit(""))).alias("points"),
        plain.alias("plain"),
        *[c.alias(name) for name, c in carried.items()],
    ).withColumns({"size": F.octet_length("plain"), "prefix": F.xxhash64(F.substring("plain", 1, PREFIX_CHARS))})
    own = ["doc_id", "text_key", *carried]
    marked = groups.withColumn("shared", F.lit(True))
    looked = staged(
        rows.join(marked, ["size", "prefix"], "left").select(
            *own, "points", F.when(F.col("shared"), F.sha2("plain", 256)).alias("content")
        ),
        "text-contents",
    )
    rank = F.struct(F.col("points"), F.col("doc_id").isNotNull(), -F.col("doc_id"))
    best = (
        looked.where("content IS NOT NULL")
        .groupBy("content")
        .agg(F.max_by("doc_id", rank).alias("keep_id"), F.count("*").alias("group_size"))
    )
    # As a table of its own, it lets Spark share out the rows of a large group of copies in the join below.
    best = staged(best, "text-groups")
    alone = looked.where("content IS NULL").select(
        "doc_id",
        "text_key",
        F.col("doc_id").alias("keep_id"),
        F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"),
        *carried,
    )
    grouped = looked.join(best, "content").select(
        "doc_id", "text_key", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), *carried
    )
    return alone.unionByName(grouped)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, columns unchanged.

    Where several rows share the id that stays, the row with the most
    characters among them stays.
    """
    return keep_rows(docs, exact_duplicates(docs).where("kept"))

"""From raw documents to training tokens.

Each stage gets the documents that the one before has kept and returns those
that it keeps; the last returns their tokens.

In all stages a null text counts as an empty one. Such texts are not toxic, are
copies of each other, have no near copies or benchmark passages, and have no
tokens. Of rows that repeat id and text, one stays. Further columns pass through
unchanged, whatever their names, up to the last stage. No documents give none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm import decontamination, exact_dedup, near_dedup, pieces, toxicity
from tripyard.llm.queries import tokenizer_file
from tripyard.llm.texts import keep_rows, staged
from tripyard.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier trained on the folder's labels does not call toxic."""
    model = toxicity.fit(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    scored = toxicity.score(docs.select(F.struct(*docs.columns).alias("document"), "text"), model)
    return scored.where("score < 0.5").select("document.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose texts differ in white space only."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return near_dedup.drop_near_duplicates(docs, shingle=5, threshold=0.8)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a ten-word passage of a benchmark item."""
    found = decontamination.benchmark_matches(docs, read_table(spark, sf_dir, "benchmark"), window=10)
    return keep_rows(docs, found.where(F.size("matches") == 0))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The SentencePiece ids of each document, with the text they decode to."""
    model = tokenizer_file("piece_bpe_32k.model")
    return pieces.decode(pieces.encode(docs.select("doc_id", "text"), model), model)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents, each written as Parquet and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs

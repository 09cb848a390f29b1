"""Corpus operators applied to a folder of tables, ``(spark, root) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm import (
    decontamination,
    exact_dedup,
    line_dedup,
    near_dedup,
    pieces,
    ranked_search,
    secret_scan,
    surrogates,
    token_counts,
    toxicity,
    url_filter,
    warc,
)
from tripyard.session import new_run_dir
from tripyard.sources.tables import read_table

#: Sites and folders whose verdict is known.
LISTED_SITES = [
    url_filter.ListedSite(url_filter.BLOCK, "net"),
    url_filter.ListedSite(url_filter.ALLOW, "example.net", "/en/"),
    url_filter.ListedSite(url_filter.BLOCK, "example.com", "/de/"),
    url_filter.ListedSite(url_filter.ALLOW, "org", "/fr/"),
]


def exact_dedup_report(spark: SparkSession, root: str) -> DataFrame:
    """Which document of each group of equal texts stays, with the digest of every normalised text."""
    docs = read_table(spark, root, "documents")
    digest = F.sha2(exact_dedup.normalised(F.col("text")), 256)
    return exact_dedup.exact_duplicates(docs, {"text_sha256": digest}).drop("text_key")


def near_dedup_report(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    docs = read_table(spark, root, "documents")
    return near_dedup.near_duplicates(docs, shingle=4, threshold=0.8).drop("text_key")


def decontamination_report(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document lie in ten-word passages of benchmark items, and of which items.

    ``near_items`` names further items of which a document has all words of a
    passage close together, as in copies with a word put in or moved.
    """
    docs, benchmark = read_table(spark, root, "documents"), read_table(spark, root, "benchmark")
    hit_words = F.expr("array_distinct(flatten(transform(exact, m -> sequence(m.first_word, m.last_word))))")
    items = F.expr("array_sort(array_distinct(transform(exact, m -> m.item_id)))")
    near = F.expr("array_sort(array_except(transform(matches, m -> m.item_id), items))")
    return (
        decontamination.benchmark_matches(docs, benchmark, window=10, slack=3)
        .withColumn("exact", F.filter("matches", lambda m: m["exact"]))
        .withColumns({"n_hit": F.size(hit_words).cast("long"), "items": items})
        .select(
            "doc_id",
            "n_words",
            "n_hit",
            F.size("items").cast("long").alias("n_items"),
            F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
            (F.col("n_hit") > 0).alias("contaminated"),
            F.size(near).cast("long").alias("n_near_items"),
            near.alias("near_items"),
        )
    )


def tokenizer_file(name: str) -> str:
    """A public tokenizer's file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def piece_tokens_report(spark: SparkSession, root: str) -> DataFrame:
    """Every document as SentencePiece ids and back as text: token counts and digests of both."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    model = tokenizer_file("piece_bpe_32k.model")
    decoded = pieces.decode(pieces.encode(docs, model), model)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def toxicity_report(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document; a fifth of them, chosen by id, never serve as training examples."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, root, "labels").where(~held_out).select("doc_id", "toxic")
    model = toxicity.fit(docs, labels)
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def secrets_report(spark: SparkSession, root: str) -> DataFrame:
    """Passwords, access keys and long hexadecimal strings in every document."""
    found = secret_scan.secret_spans(read_table(spark, root, "documents"))
    written = F.transform("spans", lambda m: F.concat_ws(":", m["kind"], m["start"].cast("string"), m["stop"].cast("string")))
    count = lambda kind: F.size(F.filter("spans", lambda m: m["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", "spans", F.array_join(written, ",").alias("listed")).select(
        "doc_id", *map(count, ("assign", "access", "hex")), F.sha2("listed", 256).alias("base_sha256"), F.col("listed").alias("spans")
    )


def archive_report(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages as WARC archives into the work folder and report the records read back."""
    folder = new_run_dir(spark, "archives")
    warc.write_archives(read_table(spark, root, "pages"), folder)
    return warc.read_archives(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def token_counts_report(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of all documents, read off flat token files written into the work folder."""
    docs = read_table(spark, root, "documents")
    return token_counts.token_counts(docs, new_run_dir(spark, "tokens"), tokenizer_file("piece_bpe_32k.model"))


def line_dedup_report(spark: SparkSession, root: str) -> DataFrame:
    """All documents without later copies of line runs of fifty words or more."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs).select("doc_id", "n_lines", "n_deleted", "text")


def surrogates_report(spark: SparkSession, root: str, key: bytes = b"replace this key in production") -> DataFrame:
    """All documents with personal data replaced by surrogates; the same ``key`` gives the same surrogates."""
    return surrogates.pseudonymised(read_table(spark, root, "documents").select("doc_id", "text"), key)


def ranked_search_report(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.rank_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"), k=10)


def url_verdicts_report(spark: SparkSession, root: str) -> DataFrame:
    """A verdict on every page's URL. URLs of listed sites are the examples that rules for all others are learnt from."""
    pages = read_table(spark, root, "pages").select("page_id", "url")
    examples = url_filter.judge_urls(pages, LISTED_SITES, []).where("rule IS NOT NULL")
    return url_filter.judge_urls(pages, LISTED_SITES, url_filter.learn_rules(examples)).drop("url")

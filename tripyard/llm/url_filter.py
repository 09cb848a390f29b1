"""Verdicts on URLs by listed sites and by rules learnt from labelled URLs.

A list names sites and folders to block or allow. For all other URLs, FP-growth
mines which combinations of URL tokens nearly always go with one verdict. To
match them, each learnt rule stands in an index under its rarest token, so a URL
is compared only with rules that share such a token.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import pandas as pd
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tripyard.llm.texts import staged

BLOCK, ALLOW = "block", "allow"
#: URLs that rules are mined from, at most about this many; the choice goes by a hash of the URL.
MINED_URLS = 200_000
#: Tokens of a URL that may enter rules: those that tell most about the verdict. With the least
#: support this bounds the number of rules, whatever the number of URLs.
MINED_TOKENS = 8


@dataclass(frozen=True)
class ListedSite:
    """A verdict on all URLs of a host and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class LearntRule:
    tokens: tuple[str, ...]
    verdict: str
    confidence: float
    support: float


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A to Z as small letters) and path of a URL; both are empty without ``://``."""
    part = lambda k: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    return F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase), part(2)


def listed_site(host: Column, path: Column, sites: Sequence[ListedSite]) -> Column:
    """The longest entry of ``sites`` that fits, as a struct of ``rule`` and ``verdict``, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for site in sorted(sites, key=lambda s: len(s.host + s.path)):
        fits = ((host == site.host) | host.endswith(f".{site.host}")) & path.startswith(site.path)
        entry = F.struct(F.lit(site.host + site.path).alias("rule"), F.lit(site.verdict).alias("verdict"))
        found = F.when(fits, entry).otherwise(found)
    return found


def url_tokens(host: Column, path: Column) -> Column:
    """The distinct words of host and path, marked by where they stand; plain numbers are left out."""

    def words(part: Column, mark: str) -> Column:
        named = F.filter(F.split(part, r"[^\p{L}\p{N}]+"), lambda w: w.rlike(r"\p{L}"))
        return F.transform(named, lambda w: F.concat(F.lit(mark), w))

    return F.array_distinct(F.concat(words(host, "host:"), words(path, "path:")))


def learn_rules(labelled: DataFrame, min_support: float = 0.005, min_confidence: float = 0.9) -> list[LearntRule]:
    """Mine rules from URLs with known verdicts (columns ``url`` and ``verdict``).

    Repeated URLs count once. Of two rules with the same verdict where one needs
    further tokens, it stays only if that makes it more certain. URLs of one
    verdict only teach nothing, and neither does an empty table: the list is then
    empty.
    """
    known = labelled.where("url IS NOT NULL AND verdict IS NOT NULL").select("url", "verdict").distinct()
    host, path = url_parts(F.col("url"))
    known = staged(known.withColumn("tokens", url_tokens(host, path)), "labelled-urls")
    share = known.count() // MINED_URLS + 1
    examples = staged(known.where(F.pmod(F.xxhash64("url"), F.lit(share)) == 0), "url-examples")
    verdicts = {r["verdict"]: r["count"] for r in examples.groupBy("verdict").count().collect()}
    if len(verdicts) < 2:
        return []

    # How far a token moves the share of blocked URLs away from that of all.
    usual = verdicts.get(BLOCK, 0) / sum(verdicts.values())
    single = examples.select("url", "verdict", F.explode("tokens").alias("token"))
    telling = single.groupBy("token").agg(
        F.count("*").alias("urls"), F.abs(F.avg((F.col("verdict") == BLOCK).cast("double")) - usual).alias("shift")
    )
    telling = telling.where(F.col("urls") >= min_support * sum(verdicts.values()))
    rank = F.row_number().over(Window.partitionBy("url", "verdict").orderBy(F.desc("shift"), "token"))
    chosen = single.join(telling, "token").withColumn("rank", rank).where(F.col("rank") <= MINED_TOKENS)
    baskets = chosen.groupBy("url", "verdict").agg(F.collect_list("token").alias("tokens"))
    baskets = staged(baskets.select(F.array_append("tokens", F.col("verdict")).alias("items")), "url-baskets")

    mined = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    rules = mined.associationRules.where(F.col("consequent")[0].isin(BLOCK, ALLOW)).collect()
    found: dict[tuple, LearntRule] = {}
    for r in sorted(rules, key=lambda r: (len(r["antecedent"]), sorted(r["antecedent"]))):
        tokens, verdict = tuple(sorted(r["antecedent"])), r["consequent"][0]
        shorter = (found.get((verdict, part)) for k in range(1, len(tokens)) for part in combinations(tokens, k))
        if not any(s and s.confidence >= r["confidence"] for s in shorter):
            found[verdict, tokens] = LearntRule(tokens, verdict, r["confidence"], r["support"])
    return list(found.values())


def _matcher(rules: Sequence[LearntRule]):
    """A column function: the surest rule whose tokens a URL all has."""
    uses: dict[str, int] = defaultdict(int)
    for rule in rules:
        for token in rule.tokens:
            uses[token] += 1
    index = defaultdict(list)
    for rule in sorted(rules, key=lambda r: (-r.confidence, -r.support, r.tokens)):
        index[min(rule.tokens, key=lambda t: (uses[t], t))].append(rule)

    def surest(tokens) -> tuple[str | None, str | None]:
        have = set(tokens)
        fitting = (next((r for r in index.get(t, ()) if have.issuperset(r.tokens)), None) for t in have)
        best = min((r for r in fitting if r), key=lambda r: (-r.confidence, -r.support, r.tokens), default=None)
        return (best.verdict, " ".join(best.tokens)) if best else (None, None)

    @F.pandas_udf(StructType([StructField("verdict", StringType()), StructField("tokens", StringType())]))
    def match(tokens: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([surest(t) for t in tokens], columns=["verdict", "tokens"], dtype=object)

    return match


def judge_urls(pages: DataFrame, sites: Sequence[ListedSite], rules: Sequence[LearntRule]) -> DataFrame:
    """``pages`` with a verdict on each ``url``: by the longest listed site that fits, else by the surest learnt rule.

    Adds ``host``, ``path``, ``rule`` (the listed site, null if none fits),
    ``verdict`` (``block`` or ``allow``) and ``learnt`` (the tokens of the learnt
    rule that decided, null if none did); columns of these names are replaced.
    Every row stays, repeated ones too. URLs that no rule fits are allowed, and so
    are null URLs and those without ``://``, whose host and path are empty.
    """
    host, path = url_parts(F.col("url"))
    split = pages.withColumns({"host": host, "path": path})
    split = split.withColumn("_listed", listed_site(F.col("host"), F.col("path"), sites))
    tokens = F.when(F.col("_listed").isNull(), url_tokens(F.col("host"), F.col("path"))).otherwise(F.array().cast("array<string>"))
    judged = split.withColumn("_learnt", _matcher(rules)(tokens))
    return judged.withColumns(
        {
            "rule": F.col("_listed.rule"),
            "verdict": F.coalesce("_listed.verdict", "_learnt.verdict", F.lit(ALLOW)),
            "learnt": F.col("_learnt.tokens"),
        }
    ).drop("_listed", "_learnt")

"""URL filtering: explicit rules first, a learned classifier for all other addresses.

The classifier is a logistic regression on hashed character n-grams of host and
path. It learns from a small table of labelled addresses.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxlake.llm.linear import Rows, fit_logistic, scores, sigmoid
from fxlake.llm.texts import map_rows, ngram_buckets

BITS = 16

# Terms in addresses of sites that a training corpus leaves out, and of ordinary sites.
BLOCKED_TERMS = (
    "casino", "poker", "free-bets", "slots", "jackpot", "cheap-pills", "viagra", "pharma-deal",
    "porn", "xxx", "adult", "sex-cams", "escort", "ads-track", "click-ads", "adserver", "tracker",
    "free-download", "crack-keygen", "torrent", "payday-loan", "win-prize", "replica-watch",
)
ALLOWED_TERMS = (
    "news", "library", "university", "science", "history", "garden", "recipes", "travel-guide",
    "weather", "museum", "school", "docs", "wiki", "journal", "music", "health-info", "books",
    "city-council", "cooking", "football", "photography", "math-notes", "forum",
)

#: (host, path, verdict): rules of the registered job.
RULES = (
    ("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"), ("net", "/fr/", "block"),
)


def labelled_addresses() -> list[tuple[str, str, int]]:
    """(host, path, 1 = blocked): each term in several ordinary address shapes."""
    shapes = (("www.{}.org", "/en/{}.html"), ("{}.example.net", "/de/{}"), ("m.{}.com", "/{}/"),
              ("blog.{}.info", "/fr/{}"), ("the-{}.example.org", "/es/{}/"), ("{}-online.net", "/"))
    return [(host.format(term), path.format(17 * k * n + k), label)
            for label, terms in ((1, BLOCKED_TERMS), (0, ALLOWED_TERMS))
            for k, term in enumerate(terms) for n, (host, path) in enumerate(shapes)]


def host_and_path(url: str | Column) -> tuple[Column, Column]:
    """Host (ASCII letters in lower case) and path; both empty for NULL or without ``://``."""
    url = F.col(url) if isinstance(url, str) else url
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return lower, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def _features(host: str, path: str) -> tuple[np.ndarray, np.ndarray]:
    found = []
    for part, text in enumerate((f".{host}.", path)):
        codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32) + np.uint32(part << 21)
        found += [ngram_buckets(codes, size, BITS) for size in (3, 4, 5)]
    index = np.unique(np.concatenate(found))
    return index, np.full(len(index), 1 / np.sqrt(max(len(index), 1)), np.float32)


def fit_addresses(labelled: list[tuple[str, str, int]]) -> np.ndarray:
    """Weights learned from (host, path, 1 = blocked) rows.

    Ordinary addresses count ten times, since most addresses are ordinary:
    one that resembles no labelled address is allowed.
    """
    rows = Rows.of([_features(host, path) for host, path, _ in labelled])
    labels = np.array([x[2] for x in labelled], float)
    return fit_logistic(rows, labels, 1 << BITS, 1e-5, 100, weights=np.where(labels == 1, 1, 10))


def filter_urls(pages: DataFrame, weights: np.ndarray,
                rules: tuple[tuple[str, str, str], ...] = ()) -> DataFrame:
    """Per page: page_id, host, path, rule, verdict (allow or block) and p_block.

    ``pages`` has page_id and url. A rule fits its host and all subdomains if
    the path starts with the rule's; the longest wins, then the one with the
    longer host. Without a rule the classifier blocks from a probability of
    0.5. An address without a host (NULL, or no ``://``) has nothing to judge
    and is allowed.
    """
    host, path = host_and_path("url")
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))

    def run(host: str, path: str) -> tuple[float]:
        if not host:
            return (0.0,)
        return (float(sigmoid(scores(Rows.of([_features(host, path)]), weights))[0]),)

    judged = map_rows(parts.select("page_id", "host", "path", F.col("host").alias("h"),
                                   F.col("path").alias("p")), run,
                      "page_id long, host string, path string, p_block double", keep=3)
    rule, verdict = F.lit(None).cast("string"), F.when(F.col("p_block") >= 0.5, "block").otherwise("allow")
    for name, start, action in sorted(rules, key=lambda r: (len(r[0] + r[1]), len(r[0]))):
        fits = ((F.col("host") == name) | F.col("host").endswith("." + name)) & F.col("path").startswith(start)
        rule = F.when(fits, name + start).otherwise(rule)
        verdict = F.when(fits, action).otherwise(verdict)
    return judged.select("page_id", "host", "path", rule.alias("rule"), verdict.alias("verdict"), "p_block")


def page_url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block every page by its address: page_id, host, path, rule, verdict, p_block."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url")
    return filter_urls(pages, fit_addresses(labelled_addresses()), RULES)

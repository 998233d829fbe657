"""URL filter: host and path rules first, a small text classifier for the rest.

A rule names a host and a path prefix and fits that host and all its subdomains; the longest
fitting rule decides. URLs that no rule fits are judged by logistic regression on hashed character
n-grams of host and path, trained on a small table of labelled URLs.

Defined results: a null URL or one without ``://`` has an empty host and path, fits no rule and is
judged by the classifier like any other (it has no n-grams, so the intercept decides). Rows are
judged one by one, so repeated rows repeat their result; an empty table gives an empty result.
Only the named columns are read.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# (verdict, host and path prefix)
RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]

# Made-up addresses with the names that link farms and ordinary sites tend to have.
LABELLED_URLS = [
    ("block", "http://spam-farm.test/win/1"),
    ("block", "http://www.spam-links.test/buy/2"),
    ("block", "https://link-farm.test/out/77"),
    ("block", "http://cheap-pills.test/order/3"),
    ("block", "https://www.cheap-meds.test/sale/pills"),
    ("block", "http://discount-pills.test/buy-now"),
    ("block", "https://free-casino.test/bonus/9"),
    ("block", "http://best-casino-bonus.test/play"),
    ("block", "https://hot-singles.test/join/5"),
    ("block", "http://adult-cams.test/live/8"),
    ("block", "https://fast-payday-loans.test/apply"),
    ("block", "http://win-free-prizes.test/claim/4"),
    ("allow", "https://www.city-library.test/en/catalogue/12"),
    ("allow", "https://blog.gardening.test/en/2021/roses"),
    ("allow", "http://news.riverside.test/de/politik/88"),
    ("allow", "https://m.weather.test/fr/paris"),
    ("allow", "https://university.test/es/cursos/41"),
    ("allow", "http://docs.opentools.test/en/guide.html"),
    ("allow", "https://museum.test/en/visit/"),
    ("allow", "https://blog.teacher.test/en/650"),
    ("allow", "http://www.football.test/en/fixtures"),
    ("allow", "https://recipes.test/en/bread/7.html"),
    ("allow", "http://m.traveller.test/de/berge/19"),
    ("allow", "https://science.test/en/physics/305"),
]

NGRAM_SIZES = (3, 4, 5)
N_FEATURES = 1 << 14


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?``, ``#`` or the end, in lower case."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, string.ascii_uppercase, string.ascii_lowercase),
                      F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: Sequence[tuple[str, str]] = RULES) -> Column:
    """(rule, verdict) of the longest rule that fits, else null."""
    fits = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, rest = rule.partition("/")
        hit = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        fits = F.when(hit, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
                      ).otherwise(fits)
    return fits


def character_ngrams(host: Column, path: Column) -> Column:
    """N-grams of ``^host$`` and of the path, told apart by a leading letter."""
    def grams(text: Column, mark: str, n: int) -> Column:
        starts = F.sequence(F.lit(1), F.length(text) - (n - 1))
        cut = F.transform(starts, lambda i: F.concat(F.lit(mark), F.substr(text, i, F.lit(n))))
        return F.when(F.length(text) >= n, cut).otherwise(F.array().cast("array<string>"))

    whole = F.concat(F.lit("^"), host, F.lit("$"))
    return F.concat(*[grams(whole, "h", n) for n in NGRAM_SIZES],
                    *[grams(path, "p", n) for n in NGRAM_SIZES])


def _with_features(urls: DataFrame) -> DataFrame:
    grams = urls.withColumn("grams", character_ngrams(F.col("host"), F.col("path")))
    return HashingTF(numFeatures=N_FEATURES, binary=True, inputCol="grams",
                     outputCol="features").transform(grams)


def train(labelled: DataFrame, regularisation: float = 0.01):
    """Fit the classifier on a small table of (verdict, url)."""
    rows = labelled.select(F.when(F.col("verdict") == "block", 1.0).otherwise(0.0).alias("label"),
                           host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    return LogisticRegression(regParam=regularisation, maxIter=50).fit(_with_features(rows))


def labelled_urls(spark: SparkSession) -> DataFrame:
    rows = [F.struct(F.lit(v).alias("verdict"), F.lit(u).alias("url")) for v, u in LABELLED_URLS]
    return spark.range(1).select(F.inline(F.array(*rows)))


def filter_urls(pages: DataFrame, labelled: DataFrame, key: str = "page_id", url: str = "url",
                rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """``key``, host, path, the deciding rule (or null) and the verdict of every URL."""
    parts = pages.select(F.col(key).alias("key"), host_of(F.col(url)).alias("host"),
                         path_of(F.col(url)).alias("path"))
    scored = train(labelled).transform(_with_features(parts))
    rule = rule_for(F.col("host"), F.col("path"), rules)
    judged = F.when(F.col("prediction") == 1.0, "block").otherwise("allow")
    return scored.select(
        F.col("key").alias(key), "host", "path", rule["rule"].alias("rule"),
        F.coalesce(rule["verdict"], judged).alias("verdict"))


def page_url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Judge the URL of every page."""
    pages = spark.read.parquet(f"{base_dir.rstrip('/')}/pages.parquet")
    return filter_urls(pages, labelled_urls(spark))

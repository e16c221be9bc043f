"""Which URLs to crawl: host and path rules first, boosted trees on the URL's text for the rest.

The trees see only lexical features: lengths, depth, shares of digits, entropy,
counts of parameters, and how often labelled URLs of the same host suffix were
to be blocked. They are trained on a bounded sample of labelled URLs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Host and path prefix of each rule, and what it says.
CRAWL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

#: Words that a host's name has in the places a text corpus leaves out: gambling, adult pages, pill shops, spam and adverts.
UNWANTED_WORDS = [
    "adult", "ads", "adserver", "bet", "bets", "betting", "bingo", "casino", "escort", "gambling", "jackpot", "lottery",
    "pills", "poker", "porn", "sex", "slots", "spam", "viagra", "warez", "xxx",
]

#: Labelled URLs counted as this many more of the average kind, so rare suffixes say little.
PRIOR_WEIGHT = 20.0

FEATURES = [
    "url_length",
    "host_length",
    "path_length",
    "depth",
    "labels",
    "host_signs",
    "digit_share",
    "sign_share",
    "entropy",
    "parameters",
    "has_fragment",
    "top_blocked",
    "site_blocked",
]


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A to Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def deciding_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest rule whose host is the URL's or a parent of it and whose path begins the URL's; else null."""
    decided = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        rule_host, slash, rule_path = rule.partition("/")
        fits = (host == rule_host) | F.endswith(host, F.lit("." + rule_host))
        decided = F.when(fits & F.startswith(path, F.lit(slash + rule_path)), rule).otherwise(decided)
    return decided


def _features(urls: DataFrame) -> DataFrame:
    """Adds the features that need nothing but the URL itself."""
    url = F.coalesce("url", F.lit(""))
    length = F.greatest(F.length(url), F.lit(1))
    shares = F.transform(
        F.array_distinct(F.split(url, "")), lambda c: (F.length(url) - F.length(F.replace(url, c, F.lit("")))) / length
    )
    return urls.withColumns(
        {
            "url_length": F.length(url),
            "host_length": F.length("host"),
            "path_length": F.length("path"),
            "depth": F.length("path") - F.length(F.replace("path", F.lit("/"), F.lit(""))),
            "labels": F.size(F.split("host", r"\.")),
            "host_signs": F.length(F.regexp_replace("host", "[^-_0-9]", "")),
            "digit_share": F.length(F.regexp_replace(url, "[^0-9]", "")) / length,
            "sign_share": F.length(F.regexp_replace(url, "[A-Za-z0-9]", "")) / length,
            "entropy": F.aggregate(shares, F.lit(0.0), lambda sum_, p: sum_ - F.when(p > 0, p * F.log2(p)).otherwise(0.0)),
            "parameters": F.length(url) - F.length(F.regexp_replace(url, "[?&]", "")),
            "has_fragment": F.contains(url, F.lit("#")).cast("int"),
            "top": F.substring_index("host", ".", -1),
            "site": F.substring_index("host", ".", -2),
        }
    )


def _with_suffix_shares(urls: DataFrame, counted: DataFrame) -> DataFrame:
    """Adds, for two suffixes of the host, the share of the counted URLs with that suffix that were to be blocked."""
    usual = F.lit(counted.agg(F.avg("blocked")).first()[0] or 0.0)
    for suffix in ("top", "site"):
        # No more rows than the labelled sample has.
        seen = counted.groupBy(F.col(suffix).alias("suffix")).agg(F.count("*").alias("n"), F.sum("blocked").alias("bad"))
        share = (F.coalesce("bad", F.lit(0)) + usual * PRIOR_WEIGHT) / (F.coalesce("n", F.lit(0)) + PRIOR_WEIGHT)
        urls = (
            urls.join(F.broadcast(seen), F.col(suffix) == F.col("suffix"), "left")
            .withColumn(f"{suffix}_blocked", share)
            .drop("suffix", "n", "bad")
        )
    return urls


def judged_urls(
    pages: DataFrame,
    labelled: DataFrame,
    rules: Mapping[str, str] = CRAWL_RULES,
    id_col: str = "page_id",
    url_col: str = "url",
    sample_rows: int = 20_000,
    seed: int = 11,
) -> DataFrame:
    """One row per page: ``(id, host, path, rule, verdict)``.

    ``labelled`` has columns ``url`` and ``blocked`` (1 or 0); rows with a null
    label teach nothing. The trees learn from at most ``sample_rows`` of them,
    chosen by a seeded hash. Without any labelled URL, pages that no rule decides
    are allowed. A null URL has an empty host and path and is judged like any
    other. Other columns of ``pages`` are ignored.
    """
    parts = {"host": host_of(F.col("url")), "path": path_of(F.col("url"))}
    urls = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url")).withColumns(parts)
    urls = urls.withColumn("rule", deciding_rule(F.col("host"), F.col("path"), rules))
    known = labelled.select("url", F.col("blocked").cast("int").alias("blocked")).filter("blocked IS NOT NULL")
    sample = _features(known.orderBy(F.xxhash64(F.lit(seed), "url"), "blocked").limit(sample_rows).withColumns(parts))
    sample = sample.persist()
    by_rule = F.element_at(F.create_map(*[F.lit(x) for pair in rules.items() for x in pair]), F.col("rule"))
    # Suffixes are counted on one half and the trees learn from the other, else they would trust their own labels.
    counted_half = F.pmod(F.xxhash64(F.lit(seed + 1), "url"), F.lit(2)) == 0
    counted, taught = sample.filter(counted_half), sample.filter(~counted_half)
    if taught.isEmpty():
        judged = urls.withColumn("prediction", F.lit(0.0))
    else:
        assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
        trees = GBTClassifier(
            labelCol="blocked", maxIter=20, maxDepth=4, minInstancesPerNode=10, subsamplingRate=0.7, seed=seed
        )
        model = trees.fit(assembler.transform(_with_suffix_shares(taught, counted)))
        judged = model.transform(assembler.transform(_with_suffix_shares(_features(urls), counted)))
    learned = F.when(F.col("prediction") == 1.0, "block").otherwise("allow")
    return judged.select(F.col("id").alias(id_col), "host", "path", "rule", F.coalesce(by_rule, learned).alias("verdict"))


def labelled_by_words(urls: DataFrame, words: Sequence[str] = UNWANTED_WORDS) -> DataFrame:
    """``url`` and ``blocked``: 1 if a part of the host between dots and hyphens is one of ``words``, 0 if not, null without a host."""
    host = host_of(F.col("url"))
    unwanted = F.arrays_overlap(F.split(host, "[.-]"), F.array(*[F.lit(w) for w in words]))
    return urls.select("url", F.when(host != "", unwanted.cast("int")).alias("blocked"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL.

    The trees learn from the pages' own URLs, labelled by the words in their hosts.
    They never see the words, so they also judge hosts whose words are not listed.
    """
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    return judged_urls(pages, labelled_by_words(pages))

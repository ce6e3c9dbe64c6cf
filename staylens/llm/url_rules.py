"""URL filtering by explicit rules and by association rules mined from marked URLs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.staging import stage
from staylens.sources.tables import read_source

UNWANTED = "=unwanted"


@dataclass(frozen=True)
class SiteRule:
    """Allows or blocks the URLs of a host and its subdomains whose path starts so."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


SITE_RULES = (
    SiteRule("allow", "org", "/"),
    SiteRule("block", "example.org", "/es/"),
    SiteRule("block", "example.org", "/en/1"),
    SiteRule("allow", "com", "/fr/"),
    SiteRule("block", "com", "/de/"),
)

# A mined rule must hold for this share of the different marked URLs and be right this often.
LEAST_SUPPORT = 0.005
LEAST_CONFIDENCE = 0.8

# It must also be right in more than half of all such URLs with 97.5 % certainty: chance alone makes
# a rule that few URLs bear out. Four unwanted URLs without an exception are enough.
LEAST_SURE_CONFIDENCE = 0.5
DEVIATIONS = 1.96


def url_host(url: Column) -> Column:
    """The part after the first "://" up to "/", "?", "#" or the end, with A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """The part after the host up to "?", "#" or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct tokens: the registered domain, the words of the host, and path words."""
    domain = F.substring_index(host, ".", -2)
    names = F.split(host, r"[.\-_]")
    words = F.split(path, r"[^\p{L}]+")
    tokens = F.concat(F.array(F.concat(F.lit("domain:"), domain)),
                      F.transform(names, lambda x: F.concat(F.lit("host:"), x)),
                      F.transform(words, lambda x: F.concat(F.lit("path:"), x)))
    return F.array_distinct(F.filter(tokens, lambda x: ~x.endswith(":")))


def sure_confidence(confidence: Column, urls: Column) -> Column:
    """Lower bound (Wilson) of the share that ``confidence`` estimates from a number of URLs."""
    z2 = DEVIATIONS ** 2
    spread = DEVIATIONS * F.sqrt(confidence * (1 - confidence) / urls + z2 / (4 * urls * urls))
    return (confidence + z2 / (2 * urls) - spread) / (1 + z2 / urls)


def merge_inseparable(baskets: DataFrame) -> DataFrame:
    """Items for mining: tokens that stand in exactly the same baskets are one item, a sorted array.

    A long URL of its own then adds one item to the search, not all combinations of its words.
    ``baskets`` has ``basket``, unique, and ``tokens``.
    """
    held = baskets.select("basket", F.explode("tokens").alias("token"))
    places = held.groupBy("token").agg(F.count(F.lit(1)).alias("n"),
                                       F.sum(F.xxhash64("basket").cast("decimal(20,0)")).alias("mark"))
    items = places.groupBy("n", "mark").agg(F.sort_array(F.collect_list("token")).alias("item"))
    first = F.element_at("item", 1)
    return held.join(items.select("item", first.alias("token")), "token").select("basket", "item")


def mine_rules(marked: DataFrame, least_support: float = LEAST_SUPPORT,
               least_confidence: float = LEAST_CONFIDENCE) -> DataFrame:
    """Token combinations that make a URL unwanted: (tokens, key, confidence).

    ``marked`` has ``url``, unique, with its ``tokens`` and a boolean ``unwanted``. The needed support is a share of these
    URLs, so copies of a table and larger tables of the same kind give the same rules. ``key`` is
    the rarest token of the combination, under which the rule is indexed.
    """
    baskets = stage(marked.where("unwanted IS NOT NULL AND size(tokens) > 0")
                    .select(F.col("url").alias("basket"), "tokens", "unwanted"), "marked-urls")
    items = merge_inseparable(baskets).groupBy("basket").agg(F.collect_list(F.to_json("item")).alias("items"))
    marks = baskets.where("unwanted").select("basket", F.lit(UNWANTED).alias("mark"))
    transactions = items.join(marks, "basket", "left").select(
        F.when(F.col("mark").isNotNull(), F.array_append("items", F.col("mark"))).otherwise(F.col("items")).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=least_support, minConfidence=least_confidence).fit(transactions)
    tokens = F.flatten(F.transform("antecedent", lambda x: F.from_json(x, "array<string>")))
    fitting = F.col("support") * baskets.count() / F.col("confidence")
    rules = model.associationRules.where(F.element_at("consequent", 1) == UNWANTED).where(
        sure_confidence(F.col("confidence"), fitting) > LEAST_SURE_CONFIDENCE).select(
        F.sort_array(tokens).alias("tokens"), "confidence")
    counts = baskets.select(F.explode("tokens").alias("key")).groupBy("key").agg(F.count(F.lit(1)).alias("freq"))
    return (rules.withColumn("key", F.explode("tokens")).join(counts, "key").groupBy("tokens", "confidence")
            .agg(F.min_by("key", F.struct("freq", "key")).alias("key")).select("tokens", "key", "confidence"))


def unwanted_urls(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The ``url`` of rows whose ``tokens`` hold all tokens of a rule.

    Each token of a URL looks up the rules indexed under it.
    """
    found = urls.select("url", "tokens", F.explode("tokens").alias("key")).join(
        rules.select("key", F.col("tokens").alias("needed")), "key")
    return found.where(F.size(F.array_except("needed", "tokens")) == 0).select("url").distinct()


def judge(pages: DataFrame, marks: DataFrame, site_rules: tuple[SiteRule, ...] = SITE_RULES) -> DataFrame:
    """Per page: page_id, host, path, the site rule that fits best, and allow or block.

    The longest fitting site rule decides. Other URLs are blocked if a mined rule fits
    them and allowed if none does. Rules are mined from ``marks`` (page_id, unwanted); a URL is unwanted
    if most marks of its pages are. A URL that is NULL or has no "://" has an empty host and path
    and is allowed. Repeated rows each get a row.
    """
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    parts = stage(pages.select("page_id", host.alias("host"), path.alias("path")), "url-parts")
    url = F.struct("host", "path").alias("url")
    urls = stage(parts.select(url).distinct().withColumn("tokens", url_tokens(F.col("url.host"), F.col("url.path"))),
                 "url-tokens")
    votes = parts.join(marks.select("page_id", "unwanted"), "page_id").groupBy(url).agg(
        (F.avg(F.col("unwanted").cast("int")) > 0.5).alias("unwanted"))
    rules = stage(mine_rules(urls.join(votes, "url")), "url-rules")
    blocked = unwanted_urls(urls, rules).select("url.*", F.lit("block").alias("mined"))

    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for site in sorted(site_rules, key=lambda r: len(r.text)):
        fits = F.concat(F.lit("."), "host").endswith(f".{site.host}") & F.col("path").startswith(site.path)
        rule, verdict = F.when(fits, site.text).otherwise(rule), F.when(fits, site.verdict).otherwise(verdict)
    return parts.join(blocked, ["host", "path"], "left").select(
        "page_id", "host", "path", rule.alias("rule"),
        F.coalesce(verdict, "mined", F.lit("allow")).alias("verdict"))


def judge_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Judge every URL of ``pages``.

    The number in a page's path is the document taken from it, so ``labels`` of low quality
    or toxic documents mark the URL as unwanted.
    """
    pages = read_source(spark, source_dir, "pages")
    document = F.regexp_extract(url_path(F.col("url")), r"/(\d{1,18})(?:\.\w+)?/?$", 1)
    marks = pages.select("page_id", F.when(document != "", document.cast("long")).alias("doc_id"))
    labels = read_source(spark, source_dir, "labels").select(
        "doc_id", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("unwanted"))
    return judge(pages, marks.join(labels, "doc_id").select("page_id", "unwanted"))

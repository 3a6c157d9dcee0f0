"""Allow and block rules for URLs, matched by a sort-merge range join.

A canonical key puts the host's labels in reverse, so that a rule covers an
interval of keys, and intervals either nest or lie apart. Keys and rules are
dealt into ranges and swept in order; the last rule passed brings its stack of
enclosing rules, and the innermost that still covers the key decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Distinct keys in one range, about.
RANGE_ROWS = 200_000
#: Ranges at most; each is one sorted window.
MOST_RANGES = 2000
_LAST = "\U0010ffff"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host with A-Z in lower case, and the path; both empty without ``://``."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), _UPPER, _LOWER)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def _reversed_host(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``rule_host``, ``rule_path`` and ``action`` of the longest rule that fits, else NULL.

    ``urls`` has ``host`` and ``path``. ``rules`` has ``host``, ``path`` and
    ``action``; a rule fits its host and all subdomains where the path starts
    with the rule's. Longer hosts win, then longer paths; of equal rules the
    smallest action. Rules with a NULL or an empty host fit nothing.
    """
    spark = urls.sparkSession
    rules = (
        rules.where("length(host) > 0 AND path IS NOT NULL")
        .groupBy("host", "path").agg(F.min("action").alias("action"))
        .select(
            F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), "action",
            F.length("path").alias("size"),
            F.concat("path", F.lit("\0"), _reversed_host(F.col("host"))).alias("key"),
        )
    ).checkpoint()
    sizes = [r[0] for r in rules.select("size").distinct().collect()]
    # one key for each length of a rule's path: its start, then the host
    start = F.array_distinct(F.array(*[F.substring(F.col("path"), 1, n) for n in sizes])) if sizes else F.array().cast("array<string>")
    places = urls.select("host", start.alias("starts")).distinct()
    wanted = places.select(F.explode(F.transform("starts", lambda s: F.concat(s, F.lit("\0"), _reversed_host(F.col("host"))))).alias("key")).distinct().checkpoint()

    # range bounds from a sample of bounded size
    n_keys = wanted.count()
    n_ranges = min(MOST_RANGES, 1 + n_keys // RANGE_ROWS)
    drawn = F.pmod(F.xxhash64("key"), F.lit(1 << 30)) < int(min(1.0, 20 * n_ranges / max(n_keys, 1)) * (1 << 30))
    sample = sorted(r[0] for r in wanted.where(drawn).limit(40 * n_ranges).collect()) if n_ranges > 1 else []
    bounds = [sample[len(sample) * k // n_ranges] for k in range(1, n_ranges)] if sample else []
    bounds = F.array(*map(F.lit, bounds)).cast("array<string>")
    range_of = lambda key: F.size(F.filter(bounds, lambda b: b <= key))

    # each rule's stack: the rules whose host encloses its own, outermost first, then itself
    labels = F.split("rule_host", r"\.")
    outer = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.concat_ws(".", F.slice(labels, i, F.size(labels))))
    enclosing = rules.select(F.col("rule_host").alias("outer"), "rule_path", F.struct(
        F.length("key").alias("depth"), "key", "rule_host", "rule_path", "action").alias("entry"))
    stacks = (
        rules.select("key", "rule_path", F.explode(outer).alias("outer")).join(enclosing, ["outer", "rule_path"])
        .groupBy("key").agg(F.array_sort(F.collect_list("entry")).alias("stack"))
    )
    passed = stacks.select(
        F.explode(F.sequence(range_of(F.col("key")), range_of(F.concat("key", F.lit(_LAST))))).alias("range"), "key", "stack"
    )
    events = passed.unionByName(wanted.select(range_of(F.col("key")).alias("range"), "key"), allowMissingColumns=True)
    sweep = Window.partitionBy("range").orderBy("key", F.col("stack").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    judged = (
        events.withColumn("active", F.last("stack", ignorenulls=True).over(sweep)).where("stack IS NULL")
        .select("key", F.try_element_at(F.filter("active", lambda r: F.startswith(F.col("key"), r["key"])), F.lit(-1)).alias("rule"))
        .where("rule IS NOT NULL")
    )
    # the longest of the rules found for the starts of one path
    best = (
        places.select("host", "starts", F.explode("starts").alias("start"))
        .withColumn("key", F.concat("start", F.lit("\0"), _reversed_host(F.col("host"))))
        .join(judged, "key")
        .groupBy("host", "starts")
        .agg(F.max(F.struct(F.length("rule.rule_host").alias("a"), F.length("rule.rule_path").alias("b"), "rule")).alias("best"))
        .select("host", "starts", "best.rule")
    )
    return (
        urls.withColumn("starts", start).join(best, ["host", "starts"], "left")
        .select(*[urls[c] for c in urls.columns], "rule.rule_host", "rule.rule_path", "rule.action")
    )


#: Host, path and action of the default rules.
RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the rules allow each page's URL; a URL that no rule fits is allowed."""
    host, path = host_and_path(F.col("url"))
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", host.alias("host"), path.alias("path"))
    judged = match_rules(pages, spark.createDataFrame(RULES, "host string, path string, action string"))
    return judged.select(
        "page_id", "host", "path", F.concat("rule_host", "rule_path").alias("rule"),
        F.coalesce("action", F.lit("allow")).alias("verdict"),
    )

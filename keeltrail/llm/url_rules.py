"""URL filtering by host and path rules.

Each distinct URL is expanded into host-suffix + path-prefix expressions, joined
to the rules on a short hash prefix, confirmed by the full digest, and judged by
the longest matching rule. Only expression shapes (label count, path length)
that occur among the rules are built, so the expansion is as small as the rule
set allows and no URL is cut short.

Defined cases: a null URL, or one without ``://``, has an empty host and path and
gets the default verdict; among equally long rules ``block`` wins; repeated URLs
are judged once and every input row is returned; columns of the input named like
a result column are replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from keeltrail.session import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SHORT_HEX = 8

#: host, path prefix, verdict
SITE_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def _host_path(url):
    rest = F.when(F.instr(url, "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), UPPER, LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def judge_urls(urls: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``urls`` (column ``url``) with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` (prefix) and ``verdict``. A rule fits its host
    and all subdomains when the URL's path starts with the rule's.
    """
    rules = rules.select("host", "path", "verdict").dropna()
    shapes = rules.select(F.size(F.split("host", r"\.")).alias("k"), F.length("path").alias("n")).distinct().collect()
    host, path = _host_path(F.col("url"))
    seen = urls.select("url").where("url is not null").distinct().select("url", host.alias("h"), path.alias("p"))
    labels = F.size(F.split("h", r"\."))
    made = [
        F.when((labels >= s.k) & (F.length("p") >= s.n), F.concat(F.substring_index("h", ".", -s.k), F.substring("p", 1, s.n)))
        for s in shapes
    ]
    made = F.array(*made) if made else F.array().cast("array<string>")
    tried = seen.select("url", F.explode(F.array_compact(made)).alias("e")).select("url", F.sha2("e", 256).alias("digest"))
    known = rules.select(F.concat("host", "path").alias("rule"), (F.col("verdict") == "block").cast("int").alias("blocks"))
    known = known.select("rule", "blocks", F.sha2("rule", 256).alias("full"))
    hit = tried.join(known, F.substring("digest", 1, SHORT_HEX) == F.substring("full", 1, SHORT_HEX)).where("digest = full")
    best = hit.groupBy("url").agg(F.max(F.struct(F.length("rule").alias("n"), "blocks", "rule")).alias("won"))
    out = urls.drop("host", "path", "rule", "verdict", "won").join(best, "url", "left")
    verdict = F.when(F.col("won").isNull(), default).when(F.col("won.blocks") == 1, "block").otherwise("allow")
    host, path = _host_path(F.col("url"))
    return out.withColumns({
        "host": F.coalesce(host, F.lit("")), "path": F.coalesce(path, F.lit("")), "rule": F.col("won.rule"), "verdict": verdict,
    }).drop("won")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every page's URL judged by the site rules."""
    rules = spark.createDataFrame(SITE_RULES, "host string, path string, verdict string")
    pages = read_table(spark, root, "pages").select("page_id", "url")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")

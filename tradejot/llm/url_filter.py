"""Allow or block web pages by lists of URL rules.

A rule is a canonical URL: a lower-case host and the start of a path. It fits
its host and all subdomains. Every URL is spelled out into the rules that could
fit it; a blocked Bloom filter over the listed rules drops almost all of them
before an exact hash join finds the real hits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: verdict, host, start of the path
DEFAULT_RULES = """
SELECT * FROM VALUES
  ('allow', 'com', '/'),
  ('block', 'example.com', '/en/'),
  ('allow', 'www.example.com', '/en/'),
  ('block', 'net', '/es/'),
  ('block', 'net', '/fr/')
AS rules(verdict, host, path)
"""


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1), F.lit(""))


def _after_scheme(url: Column) -> Column:
    return F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))


def _bloom_place(key: Column, blocks: int) -> tuple[Column, Column]:
    """The block of a key and its four bits in that block's 64-bit word."""
    hashed = F.xxhash64(key)
    bits = [F.call_function("shiftleft", F.lit(1).cast("bigint"), F.shiftrightunsigned(hashed, 6 * i).bitwiseAND(63).cast("int")) for i in range(4)]
    mask = bits[0].bitwiseOR(bits[1]).bitwiseOR(bits[2]).bitwiseOR(bits[3])
    return F.pmod(F.shiftrightunsigned(hashed, 24), F.lit(blocks)), mask


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", blocks: int = 1 << 16) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    ``rules(verdict, host, path)`` fit URLs of their host or a subdomain whose
    path starts with theirs. The longest rule wins; of equal ones ``block``
    does. A URL that no rule lists is allowed, with a null rule. A URL that is
    null or has no ``://`` has an empty host and path. Rules with a null field
    are ignored, columns of the same names are replaced, and every row of
    ``pages`` comes back once. ``blocks`` bounds the Bloom filter, which is
    broadcast, to that many 64-bit words; give one for every eight rules.
    """
    added = ("host", "path", "rule", "verdict")
    pages = pages.withColumns({"_host": url_host(F.col(url_col)), "_path": url_path(F.col(url_col))})
    rules = rules.dropna().select(F.concat("host", "path").alias("key"), "verdict", F.length("path").alias("length"))
    rules = rules.groupBy("key", "length").agg(F.max("verdict").alias("verdict"))
    block, mask = _bloom_place(F.col("key"), blocks)
    bloom = F.broadcast(rules.groupBy(block.alias("block")).agg(F.bit_or(mask).alias("bits")))
    lengths = sorted(r.length for r in rules.select("length").distinct().collect())  # at most one for each path length

    labels = F.split("_host", "\\.")
    parents = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    starts = F.filter(F.array(*map(F.lit, lengths)).cast("array<int>"), lambda n: n <= F.length("_path"))
    possible = (
        pages.select("_host", "_path", F.explode(parents).alias("parent"))
        .withColumn("length", F.explode(starts))
        .select("_host", "_path", F.concat("parent", F.col("_path").substr(F.lit(1), F.col("length"))).alias("key"), "length")
        .withColumns({"block": block, "mask": mask})
        .join(bloom, "block")
        .filter(F.col("mask").bitwiseAND(F.col("bits")) == F.col("mask"))
    )
    hits = (
        possible.join(rules, ["key", "length"])
        .groupBy("_host", "_path")
        .agg(F.max(F.struct(F.length("key").alias("n"), "verdict", "key")).alias("_hit"))
    )
    return pages.join(hits, ["_host", "_path"], "left").select(
        *(c for c in pages.columns if c not in (*added, "_host", "_path")),
        F.col("_host").alias("host"),
        F.col("_path").alias("path"),
        F.col("_hit.key").alias("rule"),
        F.coalesce("_hit.verdict", F.lit("allow")).alias("verdict"),
    )


def judged_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Judge every URL of ``pages`` by the default rules."""
    pages = spark.read.parquet(f"{tables}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, spark.sql(DEFAULT_RULES)).drop("url")


#: The same as one DuckDB statement, trying every rule on every URL.
JUDGED_PAGES = """
WITH parts AS (
  SELECT page_id,
    CASE WHEN contains(url, '://') THEN substr(url, instr(url, '://') + 3) ELSE '' END AS rest
  FROM pages
), split AS (
  SELECT page_id,
    translate(regexp_extract(rest, '^[^/?#]*'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
    regexp_extract(rest, '^[^/?#]*([^?#]*)', 1) AS path
  FROM parts
), rules(verdict, host, path) AS (
  VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
    ('block', 'net', '/es/'), ('block', 'net', '/fr/')
)
SELECT s.page_id, s.host, s.path,
  arg_max(r.host || r.path, length(r.host || r.path)) AS rule,
  coalesce(arg_max(r.verdict, length(r.host || r.path)), 'allow') AS verdict
FROM split s LEFT JOIN rules r
  ON (s.host = r.host OR ends_with(s.host, '.' || r.host)) AND starts_with(s.path, r.path)
GROUP BY s.page_id, s.host, s.path
"""

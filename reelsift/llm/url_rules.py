"""Allow and block rules for page addresses, applied by a sorted sweep.

A host read from its last label to its first (`com.example.www.`) turns "this
host and all its subdomains" into an interval of sorted keys, and intervals
nest. Sorting pages and interval bounds together lets one sweep carry the
stack of rules that are active at each key; a page then takes the longest
active rule whose path starts its own.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_STACK = "array<struct<rule: string, path: string, verdict: string>>"


class Rule(NamedTuple):
    """`verdict` for pages of `host` and its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"


#: Keep .com and .net except for the sections that duplicate others.
DEFAULT_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case (ASCII letters) and path of an address; both empty where it has no `://`."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substr(url, start + 3)).otherwise("")
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def active_rules(rules: Iterable[Rule]) -> list[tuple[str, list[tuple[str, str, str]]]]:
    """Keys at which the set of active rules changes, with the rules active from there, longest first."""
    by_host: dict[str, list[tuple[str, str, str]]] = {}
    for rule in rules:
        key = ".".join(reversed(rule.host.lower().split("."))) + "."
        by_host.setdefault(key, []).append((rule.host.lower() + rule.path, rule.path, rule.verdict))
    bounds = [(key, True) for key in by_host] + [(key[:-1] + "/", False) for key in by_host]
    stack: list[list[tuple[str, str, str]]] = [[]]
    found = [("", [])]
    for key, opens in sorted(bounds, key=lambda b: b[0].encode()):
        if opens:
            stack.append(sorted(stack[-1] + by_host[key], key=lambda r: (-len(r[0]), r[0])))
        else:
            stack.pop()
        found.append((key, stack[-1]))
    return found


def judge_urls(pages: DataFrame, rules: Iterable[Rule] = DEFAULT_RULES, otherwise: str = "allow") -> DataFrame:
    """page_id, host, path, rule and verdict of every page.

    The longest fitting rule decides; pages that none fits get `otherwise` and
    a NULL rule. A NULL url has an empty host and path. Repeated rows are judged
    each. Columns other than page_id and url are not read.

    Rows are dealt out by a hash of id and address, so a repeated task deals
    them alike, and each share is swept with its own copy of the rules' bounds.
    Pages of one host go to all shares, so a host with most
    of the pages takes no longer than others. The rules are a list given by the
    caller; each page carries those of its own host and the domains above it.
    """
    spark = pages.sparkSession
    shares = 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    host, path = host_and_path(F.col("url"))
    rows = pages.select(
        (F.xxhash64("page_id", "url") % shares).alias("share"), "page_id", host.alias("host"), path.alias("path")
    ).select(
        F.abs("share").cast("int").alias("share"),
        F.concat(F.array_join(F.reverse(F.split("host", r"\.")), "."), F.lit(".")).alias("key"),
        F.lit(True).alias("page"),
        "page_id",
        "host",
        "path",
        F.lit(None).cast(_STACK).alias("active"),
    )
    bounds = spark.createDataFrame(active_rules(rules), f"key string, active {_STACK}").select(
        F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias("share"), "key", F.lit(False).alias("page"), "active"
    )
    sweep = Window.partitionBy("share").orderBy("key", "page").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    swept = (
        rows.unionByName(bounds, allowMissingColumns=True)
        .withColumn("active", F.last("active", ignorenulls=True).over(sweep))
        .where("page")
        .withColumn("fit", F.get(F.filter("active", lambda r: F.startswith(F.col("path"), r["path"])), F.lit(0)))
    )
    return swept.select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"), F.coalesce("fit.verdict", F.lit(otherwise)).alias("verdict")
    )


#: The verdicts of DEFAULT_RULES, each rule compared with each page.
URL_VERDICTS_SQL = r"""
WITH rules(verdict, host, path) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
           ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), parts AS (
    SELECT row_number() OVER () AS n, page_id,
           CASE WHEN url LIKE '%://%' THEN substr(url, instr(url, '://') + 3) ELSE '' END AS rest
    FROM pages
), addresses AS (
    SELECT n, page_id, translate(regexp_extract(rest, '^[^/?#]*'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(rest, '^[^/?#]*([^?#]*)', 1) AS path
    FROM parts
)
SELECT page_id, any_value(a.host) AS host, any_value(a.path) AS path,
       max_by(r.host || r.path, length(r.host || r.path)) AS rule,
       coalesce(max_by(r.verdict, length(r.host || r.path)), 'allow') AS verdict
FROM addresses a LEFT JOIN rules r
  ON (a.host = r.host OR a.host LIKE '%.' || r.host) AND starts_with(a.path, r.path)
GROUP BY n, page_id
"""

"""Allow and block decisions for page addresses, shared by all addresses of one page."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cohortspark.llm.components import connected_components
from cohortspark.session import ensure_checkpoint_dir

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def host_of(url: Column) -> Column:
    """The part after ``://`` up to the path, query or fragment, in small letters; empty without ``://``."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), CAPITALS, SMALL)


def path_of(url: Column) -> Column:
    """The part after the host up to the query or fragment."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def resolved(target: Column, url: Column) -> Column:
    """The full address that a link ``target`` on the page at ``url`` leads to; null for an empty target."""
    origin = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^(.*?://[^/?#]*)", 1)
    own, tail = path_of(url), F.regexp_extract(target, r"(?s)^[^?#]*([?#].*)$", 1)
    path = F.regexp_extract(target, r"(?s)^([^?#]*)", 1)
    full = F.when(path == "", own).when(path.startswith("/"), path).otherwise(F.concat(F.regexp_replace(own, r"[^/]*$", ""), path))
    # "." stands for the folder itself and ".." for the one above; at the end of a path both name a folder.
    parts = F.split(F.regexp_replace(F.regexp_replace(full, r"^/", ""), r"(^|/)(\.\.?)$", "$1$2/"), "/")
    walked = F.aggregate(parts, F.array().cast("array<string>"), lambda done, part: F.when(part == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))))
                         .when(part == ".", done).otherwise(F.concat(done, F.array(part))))
    return (F.when(target == "", None).when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.\-]*:"), target)
            .when(target.startswith("//"), F.concat(F.regexp_extract(origin, "^([^/]*)", 1), target))
            .when(origin != "", F.concat(origin, F.lit("/"), F.array_join(walked, "/"), tail)))


def matching_rule(rules: tuple[tuple[str, str, str], ...]) -> Column:
    """The longest (verdict, host, path) rule that fits ``host``, or a parent domain of it, and the start of ``path``."""
    longest_first = sorted(rules, key=lambda rule: -len(rule[1] + rule[2]))
    fits = [F.when(((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(path),
                   F.struct(F.lit(verdict).alias("verdict"), F.lit(host + path).alias("rule"))) for verdict, host, path in longest_first]
    return F.coalesce(*fits)


def judge_pages(pages: DataFrame, rules: tuple[tuple[str, str, str], ...] = RULES) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to pages (url, html).

    A rule that fits an address decides it.  Other addresses take the decision of their aliases: addresses joined, over
    any number of steps, by canonical links, refresh redirects, or the usual redirect from a mobile or ``www`` host
    to the plain one.  Link targets count by their address alone, whether or not they are among the pages, and relative
    ones start from the page's address.  One allowed alias is enough to allow; otherwise a blocked one blocks; without any, pages
    are allowed.  Null urls have an empty host and path and are no one's alias.  ``rules`` is a short list.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    names = [name for name in pages.columns if name not in ("host", "path", "rule", "verdict")]
    address = F.when(F.col("host") != "", F.xxhash64("host", F.regexp_replace("path", "/$", "")))
    plain = F.regexp_replace(F.col("host"), r"^(www|m|mobile|amp)\.(?=[^.]+\.)", "")
    judged = pages.select(*names, host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path")).withColumn("_rule", matching_rule(rules))
    judged = judged.withColumn("_address", address)
    leads = F.array(*[resolved(F.regexp_extract("html", link, 1), F.col("url")) for link in (CANONICAL, REFRESH)])
    targets = F.concat(F.array(F.struct(plain.alias("host"), F.col("path"))),
                       F.coalesce(F.transform(F.array_compact(leads), lambda to: F.struct(host_of(to).alias("host"), path_of(to).alias("path"))), F.array()))
    links = judged.where("_address is not null").select(F.col("_address").alias("a"), F.explode(targets).alias("to")).select("a", "to.*")
    links = links.select("a", address.alias("b"), matching_rule(rules)["verdict"].alias("verdict")).where("b is not null").distinct().checkpoint()
    component = connected_components(links.select("a", "b")).select(F.col("node").alias("_address"), F.col("component").alias("_component"))
    known = judged.where("_address is not null").select("_address", "_rule.verdict").union(links.select("b", "verdict")).groupBy("_address").agg(F.min("verdict").alias("_known"))
    shared = known.join(component, "_address", "left").withColumn("_component", F.coalesce("_component", "_address"))
    decided = shared.groupBy("_component").agg(F.min("_known").alias("_shared"))  # "allow" sorts before "block"
    aliases = shared.join(decided.where("_shared is not null"), "_component").select("_address", "_shared")
    return (judged.join(aliases, "_address", "left")
            .select(*names, "host", "path", F.col("_rule.rule").alias("rule"), F.coalesce("_rule.verdict", "_shared", F.lit("allow")).alias("verdict")))


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each page may be used, and the rule that says so."""
    return judge_pages(spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url", "html")).select("page_id", "host", "path", "rule", "verdict")

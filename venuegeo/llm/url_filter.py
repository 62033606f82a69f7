"""URL filter: rules on hosts and paths, carried over to redirect-equivalent pages.

Pages are the same resource if their addresses share one plain form, or if one
names the other by a canonical link or a redirecting ``refresh`` tag.  The rules hold for
named addresses too, crawled or not.  Connected components over those links carry a block to every alias.  Everything is
DataFrame work; no Python runs on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuegeo.llm.components import connected_components
from venuegeo.llm.storage import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    """``action`` (``allow`` or ``block``) for ``host``, its subdomains, and paths
    that start with ``path``."""

    action: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and ``/``, ``?``, ``#`` or the end, in
    ASCII lower case; empty for null and for text without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def plain_form(url: Column) -> Column:
    """An address without what does not change the page: scheme, fragment, the host's
    ``www.`` or ``m.``, campaign parameters, a closing slash or ``.html``.  Null where
    there is no host."""
    host = F.regexp_replace(url_host(url), r"^(www|m)\.", "")
    path = F.regexp_replace(url_path(url), r"(/|/index\.html?|\.html?)$", "")
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    kept = F.array_sort(F.filter(F.split(query, "&"), lambda x: (x != "") & ~x.rlike("^(utm_[a-z]+|ref|fbclid|gclid)=")))
    return F.when(host != "", F.concat(host, path, F.lit("?"), F.array_join(kept, "&")))


def fitting_rule(host: Column, path: Column, rules: list[UrlRule]) -> Column:
    """Name of the longest rule that fits, or null."""
    ordered = sorted(rules, key=lambda r: (-len(r.name), r.name))
    fits = [F.when(((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path), F.lit(r.name))
            for r in ordered]
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _tag_targets(html: Column, tag: str, mark: str, value: str) -> Column:
    """``value`` of every ``tag`` that carries ``mark``; both orders are read."""
    pattern = rf"(?is)<{tag}\b(?=[^>]*{mark})[^>]*?{value}"
    found = F.regexp_extract_all(F.coalesce(html, F.lit("")), F.lit(pattern), F.lit(1))
    return F.transform(found, lambda x: F.replace(x, F.lit("&amp;"), F.lit("&")))


def full_address(target: Column, url: Column) -> Column:
    """``target`` as the page at ``url`` means it: relative addresses are completed, dot segments resolved."""
    origin = F.regexp_extract(url, r"(?s)^(.*?://[^/?#]*)", 1)
    path = F.when(url_path(url) == "", "/").otherwise(url_path(url))
    whole = (F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.\-]*:"), target)
             .when(origin == "", F.lit(None))
             .when(target.startswith("//"), F.concat(F.regexp_extract(origin, r"(?s)^(.*?:)//", 1), target))
             .when(target.startswith("/"), F.concat(origin, target))
             .when(target.startswith("#"), url)
             .when(target.startswith("?"), F.concat(origin, path, target))
             .otherwise(F.concat(origin, F.regexp_extract(path, r"(?s)^(.*/)", 1), target)))
    parts = F.split(F.regexp_replace(url_path(whole), r"(/\.\.?)$", "$1/"), "/")
    kept = F.aggregate(parts, F.array().cast("array<string>"), lambda done, x: F.when(
        x == "..", F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(1)))).when(x == ".", done).otherwise(
            F.concat(done, F.array(x))))
    return F.concat(F.regexp_extract(whole, r"(?s)^(.*?://[^/?#]*)", 1), F.array_join(kept, "/"),
                    F.regexp_extract(whole, r"(?s)^[^?#]*(\?[^#]*)", 1))


def judge_urls(pages: DataFrame, rules: list[UrlRule], key: str = "page_id", url: str = "url",
               html: str = "html") -> DataFrame:
    """``key``, ``host``, ``path``, ``rule`` and ``verdict`` for every page.

    A page that a rule fits gets that rule's action.  Any other page takes over
    the decision of its aliases: allowed if one of them is explicitly allowed,
    else blocked if one is blocked, else allowed.  Pages without a usable address
    have no aliases and are allowed; repeated rows are each judged.
    """
    targets = F.concat(
        _tag_targets(F.col(html), "link", r"""\brel\s*=\s*["']?canonical\b""", r"""\bhref\s*=\s*["']?([^"'\s>]+)"""),
        _tag_targets(F.col(html), "meta", r"""\bhttp-equiv\s*=\s*["']?refresh\b""", r"""\burl\s*=\s*["']?([^"'\s>]+)"""))
    df = pages.select(F.col(key).alias("key"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"),
                      plain_form(F.col(url)).alias("form"),
                      F.transform(targets, lambda x: full_address(x, F.col(url))).alias("targets"))
    df = stored(df.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules)), "judged-urls")
    actions = {r.name: r.action for r in rules}
    allowed = F.coalesce(F.col("rule").isin([n for n, a in actions.items() if a == "allow"]), F.lit(False))
    blocked = F.coalesce(F.col("rule").isin([n for n, a in actions.items() if a == "block"]), F.lit(False))

    named = df.where("form is not null").select("form", F.explode("targets").alias("address")).select(
        F.col("form").alias("a"), plain_form(F.col("address")).alias("b"),
        fitting_rule(url_host(F.col("address")), url_path(F.col("address")), rules).alias("rule"))
    named = stored(named.where("b is not null"), "named-urls")
    links = named.where("a <> b").select("a", "b")
    groups = connected_components(links)
    judged = df.where("form is not null").select("form", "rule").unionByName(named.select(F.col("b").alias("form"), "rule"))
    forms = judged.groupBy("form").agg(
        F.max(allowed).alias("allowed"), F.max(blocked).alias("blocked"))
    forms = forms.join(groups, forms.form == groups.id, "left").select(
        "form", F.coalesce("component_id", "form").alias("resource"), "allowed", "blocked")
    decided = forms.groupBy("resource").agg(F.max("allowed").alias("allowed"), F.max("blocked").alias("blocked"))
    # Only blocks change a verdict, so the forms to look up are those of blocked resources.
    barred = forms.select("form", "resource").join(decided.where("blocked and not allowed"), "resource").select(
        F.col("form").alias("barred"))
    judged = df.join(barred, df.form == F.col("barred"), "left")
    return judged.select(
        F.col("key").alias(key), "host", "path", "rule",
        F.when(allowed, "allow").when(blocked | F.col("barred").isNotNull(), "block").otherwise("allow")
        .alias("verdict"))

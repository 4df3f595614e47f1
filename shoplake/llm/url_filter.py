"""Judging URLs by host and path rules, with decisions carried over to aliases.

A URL is first judged by the longest rule that fits it.  Pages name their
aliases through redirects and canonical links; URLs joined by such links form
one component, found by distributed connected components.  A URL without a
rule of its own is blocked if its component holds a blocked URL and no
explicitly allowed one.  Everything else is allowed.  Only DataFrame
functions are used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.operators.components import connected_components

ALLOW, BLOCK = "allow", "block"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# A tag that names another address of the page, and the address in it.
_CANONICAL = r"""(?i)<link\b[^>]*\brel\s*=\s*["']?canonical\b[^>]*>"""
_REFRESH = r"""(?i)<meta\b[^>]*\bhttp-equiv\s*=\s*["']?refresh\b[^>]*>"""
_HREF = r"""(?i)\bhref\s*=\s*["']?([^"'\s>]+)"""
_TARGET = r"""(?i)\burl\s*=\s*["']?([^"'\s>]+)"""
# Character references and what stands between them.
_PIECES = r"(?i)&amp;|&#x[0-9a-f]+;|&#[0-9]+;|&|[^&]+"


@dataclass(frozen=True)
class Rule:
    """A decision on a host with its subdomains, for paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty without ``://``."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _decided(host: Column, path: Column, rules: list[Rule], what: str) -> Column:
    """``what`` of the longest rule that fits; of equally long ones, an allowing one."""
    first = sorted(rules, key=lambda r: (-len(r.name), r.verdict != ALLOW))
    fits = [((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path) for r in first]
    return F.coalesce(F.lit(None).cast("string"), *(F.when(fit, F.lit(getattr(r, what))) for fit, r in zip(fits, first)))


def _character(piece: Column) -> Column:
    """The character that a reference stands for; other pieces, and numbers of no character, as they are."""
    digits = F.regexp_extract(piece, r"(?i)^&#x?0*([0-9a-f]{1,7});$", 1)
    number = F.when(F.lower(piece).startswith("&#x"), F.conv(digits, 16, 10)).otherwise(digits).try_cast("long")
    valid = number.between(1, 0xD7FF) | number.between(0xE000, 0x10FFFF)
    # Always a valid code, so that decoding can't fail whichever branch is evaluated.
    code = F.lpad(F.hex(F.when(valid, number).otherwise(F.lit(32).cast("long"))), 8, "0")
    return F.when(F.lower(piece) == "&amp;", "&").when(valid, F.decode(F.unhex(code), "UTF-32")).otherwise(piece)


def _addresses(tag: str, address: str) -> Column:
    """The decoded address in each tag of a kind."""
    found = F.transform(F.regexp_extract_all("html", F.lit(tag), F.lit(0)), lambda t: F.regexp_extract(t, address, 1))
    return F.transform(found, lambda a: F.array_join(F.transform(F.regexp_extract_all(a, F.lit(_PIECES), F.lit(0)), _character), ""))


def page_links(pages: DataFrame) -> DataFrame:
    """(source, target): the addresses that pages give as their own, from all their redirects and canonical links."""
    tags = F.concat(_addresses(_CANONICAL, _HREF), _addresses(_REFRESH, _TARGET))
    found = pages.where(F.col("html").rlike("(?i)canonical|http-equiv")).select(F.col("url").alias("source"), F.explode(tags).alias("to")).where("to <> ''")
    site = F.regexp_extract("source", r"(?s)^.*?://[^/?#]*", 0)
    target = (
        F.when(F.col("to").startswith("//"), F.concat(F.regexp_extract("source", r"(?s)^.*?:", 0), "to"))
        .when(F.col("to").startswith("/"), F.concat(site, "to"))
        .when(F.col("to").contains("://"), F.col("to"))
        .otherwise(F.concat(F.regexp_extract("source", r"(?s)^.*?://[^?#]*/", 0), "to"))
    )
    return found.select("source", target.alias("target"))


def _bare(url: Column) -> Column:
    return F.regexp_extract(url, r"(?s)^[^#]*", 0)


def judge_urls(pages: DataFrame, links: DataFrame, rules: list[Rule]) -> DataFrame:
    """``pages`` with host, path, rule and verdict.

    ``links`` (source, target) joins URLs that lead to the same page.  What
    follows ``#`` doesn't tell URLs apart there.  A null or malformed URL has
    an empty host and path, no rule and no aliases, and is allowed.  The rules
    are configuration and become part of the plan.
    """
    # Without "://" there is no address that two pages could share.
    proper = links.where(F.col("source").contains("://") & F.col("target").contains("://"))
    groups = connected_components(proper.select(_bare(F.col("source")).alias("source"), _bare(F.col("target")).alias("target")), "source", "target")
    own = _decided(host_of(F.col("node")), path_of(F.col("node")), rules, "verdict")
    whole = groups.groupBy("component").agg(F.max(own == ALLOW).alias("allowed"), F.max(own == BLOCK).alias("blocked"))
    spread = groups.join(whole.where("blocked and not coalesce(allowed, false)"), "component").select(F.col("node").alias("_alias"), F.lit(BLOCK).alias("_inherited"))
    # Other URLs get keys of their own, so that they match nothing and don't all meet in one task.
    key = F.coalesce(F.when(F.col("url").contains("://"), _bare(F.col("url"))), F.concat(F.lit("#"), F.monotonically_increasing_id().cast("string")))
    url = F.col("url")
    judged = pages.withColumns({"host": host_of(url), "path": path_of(url), "_alias": key})
    host, path = F.col("host"), F.col("path")
    judged = judged.withColumns({"rule": _decided(host, path, rules, "name"), "_own": _decided(host, path, rules, "verdict")})
    return judged.join(spread, "_alias", "left").withColumn("verdict", F.coalesce("_own", "_inherited", F.lit(ALLOW))).drop("_alias", "_own", "_inherited")

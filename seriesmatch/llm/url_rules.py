"""Allow and block rules for URLs, extended to redirects and canonical links.

Addresses that lead to each other are aliases of one page. A block decision for
one of them holds for all, unless an allow rule names one of them.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from html import unescape
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesmatch.llm.graph import connected_components

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_CANONICAL = r"(?is)<link\b(?=[^>]*\brel\s*=\s*[\"']?canonical\b)[^>]*\bhref\s*=\s*[\"']?([^\"'\s>]+)"
_REFRESH = r"(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b)[^>]*\burl\s*=\s*[\"']?([^\"'\s>]+)"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, _PARTS, 1), string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def fitting_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``url``, ``rule`` and ``verdict`` of each distinct url that a rule fits; the longest rule decides.

    ``rules`` has ``rule`` (a host and the start of a path, such as
    ``example.net/en/``) and ``verdict``, without two verdicts for one rule. A
    rule also fits all subdomains of its host. Joined by host ending, so a
    long rule list costs no more than its matches.
    """
    split = rules.select(F.substring_index("rule", "/", 1).alias("ending"), F.expr("substr(rule, instr(rule, '/'))").alias("start"), "rule", "verdict")
    endings = urls.select("url").where("url IS NOT NULL").distinct() \
        .select("url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path")) \
        .select("url", "path", F.explode(F.expr("transform(sequence(1, size(split(host, '[.]'))), n -> substring_index(host, '.', -n))")).alias("ending"))
    return endings.join(split, "ending").where(F.col("path").startswith(F.col("start"))) \
        .groupBy("url").agg(F.max_by(F.struct("rule", "verdict"), F.struct(F.length("rule"), "rule")).alias("best")).select("url", "best.*")


def plain_form(url: Column) -> Column:
    """The address without scheme, ``www.`` or ``m.`` (unless one label would be left), tracking parameters, fragment, ``.html`` and closing slash."""
    plain = F.concat(F.lit("any://"), F.regexp_replace(host_of(url), r"^(www|m)\.(?=[^.]+\.[^.])", ""), F.regexp_replace(path_of(url), r"(/|\.html?)$", ""))
    query = F.regexp_extract(url, r"(?s)\?([^#]*)", 1)
    wanted = F.array_join(F.array_sort(F.filter(F.split(query, "&"), lambda part: (part != "") & ~part.rlike("^(utm_[a-z]+|ref|fbclid|gclid)="))), "&")
    return F.concat_ws("?", plain, F.when(wanted != "", wanted))


def resolved(url: str, target: str) -> str:
    """The whole address that ``target``, as written in the page at ``url``, leads to."""
    target = unescape(target).strip()
    if re.match(r"[A-Za-z][A-Za-z0-9+.-]*:", target):
        return target
    try:
        return urljoin(url, target)
    except ValueError:  # no valid address
        return target


def _resolved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch([batch.column(0), pa.array(map(resolved, batch.column(0).to_pylist(), batch.column(1).to_pylist()), pa.string())], names=["url", "alias"])


def page_links(pages: DataFrame) -> DataFrame:
    """Pairs of addresses that stand for one page: ``url`` and ``alias``.

    From each page its canonical link and its refresh target, and for pages and
    targets the plain address that sites redirect to (see ``plain_form``).
    """
    known = pages.where(F.col("url").contains("://"))
    targets = known.select("url", F.explode(F.array(F.regexp_extract("html", _CANONICAL, 1), F.regexp_extract("html", _REFRESH, 1))).alias("target")) \
        .where("target != ''").mapInArrow(_resolved, "url string, alias string").where(F.col("alias").contains("://"))
    alias = F.col("alias")
    return known.select("url", plain_form(F.col("url")).alias("alias")).union(targets.select(F.explode(F.array(
        F.struct("url", "alias"), F.struct(alias.alias("url"), plain_form(alias).alias("alias")))).alias("link")).select("link.*"))


def judge_urls(pages: DataFrame, rules: DataFrame, links: DataFrame) -> DataFrame:
    """Judge the url of every row of ``pages``.

    ``links`` has ``url`` and ``alias``. Returns ``page_id``, ``host``, ``path``,
    ``rule`` (the page's own, or null) and ``verdict``. An own rule decides.
    Else the aliases do: allow if a rule allows one of them, block if a rule
    blocks one. All others, also null urls and such without ``://``, are allowed.
    """
    members = connected_components(links, "aliases")
    decided = fitting_rules(pages.select("url").union(members.select("node")), rules)
    groups = members.join(decided, members["node"] == decided["url"]).groupBy("component").agg(
        F.when(F.bool_or(F.col("verdict") == "allow"), "allow").otherwise("block").alias("shared"))
    inherited = members.join(groups, "component").select(F.col("node").alias("url"), "shared")
    return pages.select("page_id", "url").join(decided, "url", "left").join(inherited, "url", "left").select(
        "page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "rule",
        F.coalesce("verdict", "shared", F.lit("allow")).alias("verdict"))

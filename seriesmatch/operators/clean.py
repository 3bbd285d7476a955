"""Parsing, deduplication, quarantine and conflict reports for raw rows.

Raw quote lines and page-view rows are redelivered, partly malformed and
sometimes contradictory. These operators turn text fields into typed ones
without dropping rows, remove exact repeats, set aside rows that cannot be
used (with the first reason that applies) and list keys whose rows disagree.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesmatch.functions.dates import quote_day, stamp_day, stamp_hour
from seriesmatch.operators.calendar import Calendar
from seriesmatch.sources.storage import save_table


PAGEVIEW_COLS = ["article", "stamp", "views", "shard"]


# --------------------------------------------------------------------- parse

def parse_quotes(raw: DataFrame) -> DataFrame:
    """``stock, day, price, volume``: one row per input line, the date parsed strictly."""
    return raw.select("stock", quote_day("quote_date").alias("day"), "price", "volume")


def parse_pageviews(raw: DataFrame) -> DataFrame:
    """``article, day, hour, views, shard``: one row per input row, the stamp split.

    Each distinct stamp is parsed once and looked up (see ``stamp_days``).
    """
    return with_stamp_day(raw, hour=True).select("article", "day", "hour", "views", "shard")


# -------------------------------------------------------------- page numbers

PAGES_HELD = 2_000_000


def by_page_number(raw: DataFrame, job: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``job(raw)``, with numbers in place of the texts in ``article`` while the rows are moved.

    Page titles make up most of a page-view row, so rows with numbers take far less
    room in a shuffle. ``job`` may only compare pages for equality. The titles and
    numbers are sent to every task; a table of more than ``PAGES_HELD`` pages keeps its titles.
    """
    titles = raw.select("article").where(F.col("article").isNotNull()).distinct()
    pages = save_table(titles.withColumn("_page", F.monotonically_increasing_id()), "page-numbers")
    if pages.count() > PAGES_HELD:
        return job(raw)
    done = job(raw.join(F.broadcast(pages), "article", "left").drop("article").withColumnRenamed("_page", "article"))
    back = done.withColumnRenamed("article", "_page").join(F.broadcast(pages), "_page", "left")
    return back.select(*done.columns)


# -------------------------------------------------------------------- dedupe

def dedupe(df: DataFrame) -> DataFrame:
    """Exact duplicate removal over all columns (NULL equals NULL).

    The shuffle is hashed on every column, so a hot key is spread over its
    many distinct rows rather than landing in one task.
    """
    return df.distinct()


def dedupe_quotes(raw: DataFrame) -> DataFrame:
    """Distinct ``stock, day, price, volume`` after strict date parsing."""
    return dedupe(parse_quotes(raw))


def dedupe_pageviews(raw: DataFrame) -> DataFrame:
    """Distinct raw page-view rows, compared as delivered.

    Redeliveries are rare (about one row in a hundred), so a map-side
    partial de-duplication would build a hash table of nearly every row only
    to remove almost nothing. The rows are hash-partitioned on all four
    columns first -- one shuffle, which also spreads a page counted on every
    shard -- and the distinct runs after it, where that partitioning
    already satisfies it.
    """
    return by_page_number(raw.select(*PAGEVIEW_COLS), distinct_pageviews)


def distinct_pageviews(raw: DataFrame) -> DataFrame:
    return raw.select(*PAGEVIEW_COLS).repartition(*PAGEVIEW_COLS).distinct()


# ---------------------------------------------------------------- quarantine

def _first_reason(checks: list[tuple[Column, str]]) -> Column:
    out = None
    for failed, reason in checks:
        out = F.when(failed, F.lit(reason)) if out is None else out.when(failed, F.lit(reason))
    return out


def quote_reason(raw: DataFrame) -> Column:
    """Why a quote line cannot serve as a price observation, or NULL if it can."""
    price = F.col("price")
    return _first_reason(
        [
            (F.col("stock").isNull(), "no_stock"),
            (quote_day("quote_date").isNull(), "bad_date"),
            (price.isNull(), "no_price"),
            ((price <= 0) | F.isnan(price), "bad_price"),
        ]
    )


def pageview_reason(raw: DataFrame) -> Column:
    """Why a page-view row cannot be counted, or NULL if it can."""
    return _first_reason(
        [
            (F.col("article").isNull(), "no_article"),
            (stamp_day("stamp").isNull(), "bad_stamp"),
            (F.col("views").isNull(), "no_views"),
            (F.col("views") < 0, "bad_views"),
        ]
    )


def judged_quotes(raw: DataFrame) -> DataFrame:
    """Every quote line as delivered, with its first failing ``reason`` or NULL."""
    return raw.select("stock", "quote_date", "price", "volume", quote_reason(raw).alias("reason"))


def quote_quarantine(raw: DataFrame) -> DataFrame:
    """Failing quote lines as delivered, each with its first failing reason."""
    return judged_quotes(raw).where(F.col("reason").isNotNull())


def pageview_quarantine(raw: DataFrame) -> DataFrame:
    """Failing page-view rows as delivered, each with its first failing reason."""
    return _reasons(raw, pageview_reason(raw)).where(F.col("reason").isNotNull())


def judged_pageviews(raw: DataFrame) -> DataFrame:
    """Every page-view row as delivered, with its first failing ``reason`` or NULL; each distinct stamp is parsed once.

    Rows that have their ``day`` already are taken as they are.
    """
    dated = raw if "day" in raw.columns else with_stamp_day(raw)
    reason = _first_reason(
        [
            (F.col("article").isNull(), "no_article"),
            (F.col("day").isNull(), "bad_stamp"),
            (F.col("views").isNull(), "no_views"),
            (F.col("views") < 0, "bad_views"),
        ]
    )
    return _reasons(dated, reason)


def _reasons(df: DataFrame, reason: Column) -> DataFrame:
    return df.select("article", "stamp", "views", "shard", reason.alias("reason"))


def valid_quotes(raw: DataFrame) -> DataFrame:
    """Parsed quote lines that pass every quarantine check."""
    return (
        raw.where(quote_reason(raw).isNull())
        .select("stock", quote_day("quote_date").alias("day"), "price", "volume")
    )


# ------------------------------------------------------------------ conflicts

def quote_conflicts(raw: DataFrame) -> DataFrame:
    """Stock days with at least two distinct prices among their lines."""
    q = parse_quotes(raw).where(
        F.col("stock").isNotNull() & F.col("day").isNotNull() & F.col("price").isNotNull()
    )
    return (
        q.groupBy("stock", "day")
        .agg(
            F.count_distinct("price").alias("prices"),
            F.count(F.lit(1)).alias("lines"),
            F.min("price").alias("low"),
            F.max("price").alias("high"),
        )
        .where(F.col("prices") >= 2)
    )


def pageview_conflicts(raw: DataFrame) -> DataFrame:
    """Article, stamp and shard combinations delivered with different counts."""
    v = raw.select(*PAGEVIEW_COLS).where(F.col("article").isNotNull() & F.col("views").isNotNull())
    return by_page_number(v, _conflicting_counts)


def _conflicting_counts(v: DataFrame) -> DataFrame:
    keys = ["article", "stamp", "shard"]
    # Dealt by key first: counting distinct values would otherwise move every row twice.
    return (
        v.repartition(*keys).groupBy(*keys)
        .agg(
            F.count_distinct("views").alias("counts"),
            F.min("views").alias("low"),
            F.max("views").alias("high"),
        )
        .where(F.col("counts") >= 2)
        .select("article", "stamp", "shard", "counts", "low", "high")
    )


# ------------------------------------------------------- daily observations

def stamp_days(raw: DataFrame) -> DataFrame:
    """``stamp, day, hour``: each distinct stamp of ``raw`` parsed once.

    Parsing a stamp costs far more than looking it up, and a table of
    hourly rows repeats each stamp many times, so jobs parse the distinct
    stamps and join the result back. The lookup is saved: its lineage is cut,
    so the optimizer cannot push the parse back onto every row, and it knows
    the table's size when it chooses the join.
    """
    stamps = raw.select("stamp").where(F.col("stamp").isNotNull()).distinct()
    return save_table(stamps.select("stamp", stamp_day("stamp").alias("day"), stamp_hour("stamp").alias("hour")), "stamps")


def window_rows(raw: DataFrame, cal: Calendar) -> DataFrame:
    """Rows of ``raw`` stamped on a position of ``cal``'s window, without a look at any other row.

    The range of valid stamps is pushed into the scan.
    """
    return raw.where(F.col("stamp").between(*(day.strftime("%Y%m%d") + hour for day, hour in (
        (cal.origin + dt.timedelta(days=cal.step), "00"), (cal.end, "23")))))


def with_position(rows: DataFrame, cal: Calendar) -> DataFrame:
    """Rows with a valid stamp in ``cal``'s window, plus their position ``rn``.

    The window's valid stamps are generated, 24 for each position, so no stamp
    is parsed and the table joined is as small as the calendar.
    """
    hours = rows.sparkSession.range(24 * cal.n)
    position = F.floor(F.col("id") / 24).cast("int") + 1
    stamps = hours.select(
        F.concat(F.date_format(cal.day(position), "yyyyMMdd"), F.lpad((F.col("id") % 24).cast("string"), 2, "0")).alias("stamp"),
        position.alias("rn"))
    return rows.join(F.broadcast(stamps), "stamp")


def with_stamp_day(rows: DataFrame, stamps_from: DataFrame | None = None, hour: bool = False) -> DataFrame:
    """``rows`` plus the parsed ``day`` (and ``hour``) of its stamp, NULL when malformed or NULL.

    ``stamps_from`` (default ``rows``) is the table whose stamps are parsed;
    pass the raw scan so the lookup reads a single column of it.
    """
    lookup = stamp_days(rows if stamps_from is None else stamps_from).withColumnRenamed("stamp", "_stamp")
    if not hour:
        lookup = lookup.drop("hour")
    return rows.join(lookup, rows["stamp"] == lookup["_stamp"], "left").drop("_stamp")


REDUCERS = {"max": F.max, "min": F.min, "avg": F.avg}


def reduce_observations(obs: DataFrame, keys: list[str], value: str, on_duplicate: str = "max") -> DataFrame:
    """One non-null value per ``keys``: equal values collapse, different ones are reduced.

    ``on_duplicate`` names the reducer (``max``, ``min``, ``avg``) or is
    ``"error"``, which fails the job when a key holds two different values.
    """
    v = obs.where(F.col(value).isNotNull())
    if on_duplicate == "error":
        agg = F.when(F.count_distinct(value) <= 1, F.max(value)).otherwise(
            F.raise_error(F.lit(f"conflicting values of {value} for one key")))
    else:
        agg = REDUCERS[on_duplicate](value)
    return v.groupBy(*keys).agg(agg.alias(value))


def daily_prices(raw: DataFrame) -> DataFrame:
    """One observed price per stock and day: the largest non-null price.

    Repeats do not change a maximum, so no deduplication shuffle is needed;
    the aggregate is computed partially on the map side.
    """
    q = parse_quotes(raw).where(
        F.col("stock").isNotNull() & F.col("day").isNotNull() & F.col("price").isNotNull()
    )
    return q.groupBy("stock", "day").agg(
        F.max("price").alias("price"), F.count(F.lit(1)).alias("lines")
    )


def daily_views(raw: DataFrame) -> DataFrame:
    """Views per article and day over distinct rows; null and negative counts add nothing.

    Two shuffles, both balanced under a hot page: the exact-repeat removal is
    hashed on the whole row, and the daily sum is combined map-side before
    its shuffle, so a page counted on every shard every hour sends one
    partial row per map task and day.
    """
    def totals(numbered: DataFrame) -> DataFrame:
        rows = with_stamp_day(distinct_pageviews(numbered), raw).select("article", "day", "views").where(
            F.col("article").isNotNull() & F.col("day").isNotNull()
        )
        return rows.groupBy("article", "day").agg(
            F.coalesce(F.sum(F.when(F.col("views") >= 0, F.col("views"))), F.lit(0)).cast("bigint").alias("views"),
            F.count(F.lit(1)).alias("rows"),
        )

    return by_page_number(raw, totals)

"""Jobs over the raw quote and page-view tables: parsing, cleaning, daily
reductions, key choices and data-quality reports.

Each job takes a Spark session and the folder holding the tables and
returns a DataFrame; quarantine jobs also write the failing rows to a
folder under the session's shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seriesmatch.functions.dates import quote_day
from seriesmatch.functions.text import canonical_title
from seriesmatch.operators import clean
from seriesmatch.operators.calendar import DEFAULT_CALENDAR
from seriesmatch.operators.fill import align, backward_fill, forward_fill
from seriesmatch.operators.calendar import grid
from seriesmatch.operators.selection import first_keys, keep_keys, market_filter, top_keys
from seriesmatch.plans import preparation as prep
from seriesmatch.sources import storage
from seriesmatch.sources.tables import read_pageviews, read_quotes


# ------------------------------------------------------------- selections

def market_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quote lines of the large-cap market, repeats included."""
    return market_filter(read_quotes(spark, tables_dir), prep.MARKET, "stock")


def first_n_stocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 1,000 smallest large-cap stock keys with their rank."""
    return prep.first_market_stocks(read_quotes(spark, tables_dir), rank_col="rank").select(
        "stock", F.col("rank").cast("int")
    )


def most_viewed_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 1,000 most viewed pages over the window, with totals and rank."""
    return prep.most_viewed(read_pageviews(spark, tables_dir)).select(
        "article", "total", F.col("rank").cast("int")
    )


def stock_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stock with its market, line count and number of priced days."""
    parsed = clean.parse_quotes(read_quotes(spark, tables_dir)).where(F.col("stock").isNotNull())
    parts = F.split(F.col("stock"), "_", 3)
    market = F.when(F.size(parts) >= 3, F.concat_ws("_", parts[0], parts[1]))
    priced_day = F.when(F.col("price").isNotNull(), F.col("day"))
    return parsed.groupBy("stock").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct(priced_day).alias("days")
    ).select("stock", market.alias("market"), "lines", "days")


# ---------------------------------------------------------------- parsing

def parse_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.parse_quotes(read_quotes(spark, tables_dir))


def parse_pageviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.parse_pageviews(read_pageviews(spark, tables_dir))


def dedupe_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.dedupe_quotes(read_quotes(spark, tables_dir))


def dedupe_pageviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.dedupe_pageviews(read_pageviews(spark, tables_dir))


def quote_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failing quote lines with reasons; the passing ones are kept beside them for preparation."""
    return prep.set_aside(clean.judged_quotes(read_quotes(spark, tables_dir)), "quotes")[1]


def pageview_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failing page-view rows with reasons; the passing ones are kept beside them for preparation."""
    return prep.set_aside(clean.judged_pageviews(read_pageviews(spark, tables_dir)), "pageviews")[1]


def quote_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.quote_conflicts(read_quotes(spark, tables_dir))


def pageview_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.pageview_conflicts(read_pageviews(spark, tables_dir))


def daily_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.daily_prices(read_quotes(spark, tables_dir))


def daily_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.daily_views(read_pageviews(spark, tables_dir))


# --------------------------------------------------------------- calendar

def _first_stock_obs(spark: SparkSession, tables_dir: str):
    raw = read_quotes(spark, tables_dir)
    keys = prep.first_market_stocks(raw)
    obs = prep.observed_prices(clean.parse_quotes(keep_keys(market_filter(raw, prep.MARKET), keys, "stock")))
    return keys, obs


def stock_day_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every first large-cap stock crossed with the padded calendar."""
    keys = prep.first_market_stocks(read_quotes(spark, tables_dir))
    return grid(keys, "stock", DEFAULT_CALENDAR, padded=True, with_day=True)


def align_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed prices of the first stocks on the padded calendar, NULL where missing."""
    keys, obs = _first_stock_obs(spark, tables_dir)
    return align(keys, obs, "stock", "price")


def forward_fill_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    keys, obs = _first_stock_obs(spark, tables_dir)
    return forward_fill(align(keys, obs, "stock", "price"), "stock", "price")


def backward_fill_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    keys, obs = _first_stock_obs(spark, tables_dir)
    return backward_fill(align(keys, obs, "stock", "price"), "stock", "price")


def interpolate_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interpolated prices on positions 1..1000 for every stock of the table."""
    return prep.interpolated_prices(read_quotes(spark, tables_dir))


# ---------------------------------------------------------------- reports

def longest_gap(positions: F.Column, n: int) -> F.Column:
    """Longest run of positions in 1..n absent from an array of distinct positions in 1..n.

    The positions are sorted once and bracketed by 0 and n + 1; the answer
    is the largest difference between neighbours, minus one.
    """
    s = F.array_sort(positions)
    upper = F.concat(s, F.array(F.lit(n + 1)))
    lower = F.concat(F.array(F.lit(0)), s)
    return F.array_max(F.zip_with(upper, lower, lambda u, lo: u - lo - 1))


def gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stock: observed positions in 1..1000 and the longest run without one."""
    cal = DEFAULT_CALENDAR
    parsed = clean.parse_quotes(read_quotes(spark, tables_dir)).where(F.col("stock").isNotNull())
    pos = cal.position("day")
    hit = F.when(F.col("price").isNotNull() & cal.in_window(pos), pos)
    per = parsed.groupBy("stock").agg(F.collect_set(hit).alias("seen"))
    return per.select(
        "stock",
        F.size("seen").cast("int").alias("observed"),
        longest_gap(F.col("seen"), cal.n).cast("int").alias("longest_gap"),
    )


def view_coverage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per prepared page: days with views, zero-filled days and the longest zero run.

    Computed from the non-zero days alone; the zero-filled grid is implied.
    """
    cal = DEFAULT_CALENDAR
    raw = read_pageviews(spark, tables_dir)
    keys = first_keys(raw, "article", prep.N_SERIES)
    points = prep.daily_view_points(keep_keys(raw, keys, "article"), cal)
    viewed = points.where(F.col("views") > 0).groupBy("article").agg(F.collect_list("rn").alias("seen"))
    per = keys.join(viewed, "article", "left").select(
        "article", F.coalesce("seen", F.array().cast("array<int>")).alias("seen")
    )
    return per.select(
        "article",
        F.size("seen").cast("int").alias("viewed"),
        (F.lit(cal.n) - F.size("seen")).cast("int").alias("zero"),
        longest_gap(F.col("seen"), cal.n).cast("int").alias("longest_zero_run"),
    )


def price_precision_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stock: priced lines and how many carry more than five decimals.

    A double's shortest decimal text has at most five decimals exactly when
    the double equals its own value rounded to five places, so the test is
    one built-in comparison.
    """
    q = read_quotes(spark, tables_dir).where(
        F.col("stock").isNotNull() & F.col("price").isNotNull() & ~F.isnan("price")
        & (F.abs("price") != F.lit(float("inf")))
    )
    over = F.round("price", 5) != F.col("price")
    return q.groupBy("stock").agg(
        F.count(F.lit(1)).alias("priced"),
        F.sum(F.when(over, 1).otherwise(0)).cast("bigint").alias("over_precise"),
    )


def variant_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page keys whose canonical spelling is shared with another key.

    Keys are reduced to distinct values with their row counts first, so the
    Python normalisation runs once per key, not once per row.
    """
    per_key = read_pageviews(spark, tables_dir).where(F.col("article").isNotNull()).groupBy("article").agg(
        F.count(F.lit(1)).alias("rows")
    )
    keyed = per_key.withColumn("canonical", canonical_title("article"))
    w = Window.partitionBy("canonical")
    return keyed.withColumn("_n", F.count(F.lit(1)).over(w)).where(F.col("_n") > 1).select(
        "article", "canonical", "rows"
    )


# ----------------------------------------------------------- approximate

def approx_distinct_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, an HyperLogLog++ estimate of the pages with views (1% relative s.d.)."""
    v = read_pageviews(spark, tables_dir)
    rows = clean.with_stamp_day(v).select("article", "day", "views").where(
        F.col("article").isNotNull() & F.col("day").isNotNull() & (F.col("views") > 0)
    )
    return rows.groupBy("day").agg(F.approx_count_distinct("article", rsd=0.01).alias("pages_est"))


def approx_most_viewed_articles(spark: SparkSession, tables_dir: str, n: int = prep.N_SERIES) -> DataFrame:
    """The ``n`` most viewed pages, deduplicating only the rows of pages that can qualify.

    Exact totals need every row deduplicated (a shuffle of the whole table).
    Instead, an upper bound per page -- the total with repeats counted,
    combined map-side -- prunes the pages: the ``n`` pages with the largest
    bounds get exact totals, the smallest of those is a lower bound on the
    ``n``-th largest exact total, and only pages whose bound reaches it can
    be in the answer. Only their rows are deduplicated. The totals returned
    are exact, well inside the allowed error.
    """
    cal = DEFAULT_CALENDAR
    raw = read_pageviews(spark, tables_dir).where(F.col("article").isNotNull())
    dated = clean.with_position(clean.window_rows(raw, cal), cal)
    upper = dated.groupBy("article").agg(
        F.coalesce(F.sum(F.when(F.col("views") >= 0, F.col("views"))), F.lit(0)).alias("upper")
    )
    # One row per page, used twice below: computed once and checkpointed.
    storage.ensure_checkpoint_dir(spark)
    upper = upper.checkpoint(eager=True)
    first = top_keys(upper, "article", "upper", n).select("article")
    exact_first = prep.view_totals(keep_keys(raw, first, "article"), cal)
    bound = exact_first.agg(F.count(F.lit(1)).alias("c"), F.min("total").alias("m")).first()
    floor = bound["m"] if bound["c"] >= n else 0
    candidates = upper.where(F.col("upper") >= F.lit(floor)).select("article")
    exact = prep.view_totals(raw.join(candidates, "article", "left_semi"), cal)
    return top_keys(exact, "article", "total", n).select("article", F.col("total").alias("total_est"))


def quote_late_lines(spark: SparkSession, tables_dir: str, max_behind: int = 3) -> DataFrame:
    """Quote lines delivered more than ``max_behind`` trading days behind earlier deliveries.

    Arrival order is the table's row order. For each line, the latest day
    delivered before it is a running maximum: per input split a running
    window, shifted by the maxima of all earlier splits (one row per split).
    Trading days are the distinct valid days of the table, numbered in order.

    Columns: stock, quote_date, price, volume, day, latest_before (the latest
    day already delivered), days_behind (trading days between the two).
    """
    parsed = read_quotes(spark, tables_dir).select(
        "*", quote_day("quote_date").alias("day"),
        F.spark_partition_id().alias("_split"), F.monotonically_increasing_id().alias("_pos"),
    )
    split_max = parsed.groupBy("_split").agg(F.max("day").alias("_m"))
    earlier = split_max.select(
        "_split",
        F.max("_m").over(Window.orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
    )
    within = Window.partitionBy("_split").orderBy("_pos").rowsBetween(Window.unboundedPreceding, -1)
    lines = parsed.withColumn("_run", F.max("day").over(within)).join(F.broadcast(earlier), "_split")
    lines = lines.withColumn("latest_before", F.greatest("_run", "_before"))
    days = parsed.select("day").where(F.col("day").isNotNull()).distinct()
    numbered = days.select("day", F.row_number().over(Window.orderBy("day")).alias("_i"))
    late = (
        lines.join(F.broadcast(numbered), "day")
        .join(F.broadcast(numbered.select(F.col("day").alias("latest_before"), F.col("_i").alias("_j"))),
              "latest_before")
        .withColumn("days_behind", (F.col("_j") - F.col("_i")).cast("int"))
        .where(F.col("days_behind") > max_behind)
    )
    return late.select("stock", "quote_date", "price", "volume", "day", "latest_before", "days_behind")

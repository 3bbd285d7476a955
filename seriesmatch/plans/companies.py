"""Stocks and the pages about their own companies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seriesmatch.operators import clean
from seriesmatch.operators.bursts import bursts
from seriesmatch.operators.calendar import DEFAULT_CALENDAR
from seriesmatch.operators.direction import rise_chances
from seriesmatch.plans import preparation as prep
from seriesmatch.sources.storage import save_table
from seriesmatch.sources.tables import read_pageviews, read_quotes

PAGE_ENDING = "_(company)"
# Calendar days from the start of a burst to the price it is judged by.
HORIZONS = (1, 5, 20)


def company_pages(stocks: DataFrame, articles: DataFrame) -> DataFrame:
    """``stock, article``: pages titled with the name of a stock's company, or with the first words of it.

    ``stocks`` has ``stock``, ``articles`` has ``article``. The company stands after
    the key's second underscore. Every beginning of its name that ends before a
    space or comma is looked up among the titles, so this is a plain equi-join.
    """
    name = F.split("stock", "_", 3)
    starts = F.filter(F.sequence(F.lit(1), F.char_length("company")), lambda end: (
        end == F.char_length("company")) | F.substring("company", end + 1, F.lit(1)).isin(" ", ","))
    companies = stocks.select("stock").distinct().where(F.size(name) == 3).select("stock", name[2].alias("company")) \
        .where("company != ''").select("stock", F.explode(F.transform(starts, lambda end: F.substring("company", F.lit(1), end))).alias("name"))
    titles = articles.select("article").distinct().where(
        F.col("article").endswith(PAGE_ENDING) & (F.char_length("article") > len(PAGE_ENDING))) \
        .select("article", F.translate(F.expr(f"left(article, char_length(article) - {len(PAGE_ENDING)})"), "_", " ").alias("name"))
    return companies.join(titles, "name").select("stock", "article")


def company_page_following(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How closely the daily views of each company's page follow the price of its stock (cosine similarity).

    Days without views add nothing to the products, so only observed days are joined.
    """
    quotes, views = read_quotes(spark, tables_dir), read_pageviews(spark, tables_dir)
    links = save_table(company_pages(quotes, views), "company-pages")
    prices = save_table(prep.interpolated_prices(quotes.join(links.select("stock").distinct(), "stock", "left_semi")), "company-prices")
    points = save_table(prep.daily_view_points(views.join(links.select("article").distinct(), "article", "left_semi")), "company-views")
    # A series with a gap or NaN has no length, and so no similarity.
    usable = (F.count("price") == DEFAULT_CALENDAR.n) & ~F.bool_or(F.isnan("price"))
    price_norms = prices.groupBy("stock").agg(F.when(usable, F.sqrt(F.sum(F.col("price") * F.col("price")))).alias("price_norm"))
    view_norms = points.groupBy("article").agg(F.sqrt(F.sum(F.col("views").cast("double") * F.col("views"))).alias("view_norm"))
    products = links.join(points, "article").join(prices, ["stock", "rn"]).groupBy("stock", "article").agg(
        F.sum(F.col("price") * F.col("views")).alias("product"))
    lengths = F.col("price_norm") * F.col("view_norm")
    return links.join(products, ["stock", "article"], "left").join(price_norms, "stock", "left").join(view_norms, "article", "left") \
        .select("stock", "article", F.when(lengths > 0, F.col("product") / lengths).alias("cos_sim"))


def moves_after(events: DataFrame, prices: DataFrame, horizons: tuple[int, ...] = HORIZONS) -> DataFrame:
    """``events`` with ``horizon``, ``move`` and ``market_move``: price changes after each event, one row per horizon.

    ``events`` has ``stock`` and ``first_day``, ``prices`` one positive ``price`` for each
    ``stock`` and ``day``. A move leads from the price on the day before ``first_day`` to
    the one ``horizon`` days after it; a day without a price has the latest earlier one,
    but none before a stock's first or after its last. ``market_move`` is the mean over
    all stocks of the market, which a key names before its second underscore. Each price
    is repeated up to the next one, so a move is the change over a number of rows.
    """
    market = F.substring_index("stock", "_", 2).alias("market")
    asked = events.select(market, "first_day").distinct()
    span = asked.agg(F.date_sub(F.min("first_day"), 1).alias("from"), F.date_add(F.max("first_day"), max(horizons)).alias("to"))
    by_day = Window.partitionBy("stock").orderBy("day")
    known = prices.where(F.size(F.split("stock", "_", 3)) == 3) \
        .select("stock", "day", "price", F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), "day").alias("until"))
    daily = known.join(F.broadcast(span), (F.col("day") <= F.col("to")) & (F.col("until") >= F.col("from"))) \
        .select("stock", "price", F.explode(F.sequence(F.greatest("day", "from"), F.least("until", "to"))).alias("day"))
    names = [f"move_{horizon}" for horizon in horizons]
    moves = [(F.lead("price", horizon + 1).over(by_day) / F.col("price") - 1).alias(name) for horizon, name in zip(horizons, names, strict=True)]
    by_stock = save_table(daily.select("stock", market, F.date_add("day", 1).alias("first_day"), *moves)
                          .join(F.broadcast(asked), ["market", "first_day"], "left_semi"), "price-moves")
    by_market = by_stock.groupBy("market", "first_day").agg(*(F.avg(name).alias(f"market_{name}") for name in names))
    each = F.array(*(F.struct(F.lit(horizon).alias("horizon"), F.col(name).alias("move"), F.col(f"market_{name}").alias("market_move"))
                     for horizon, name in zip(horizons, names, strict=True)))
    return events.withColumn("market", market).join(by_stock.drop("market"), ["stock", "first_day"], "left") \
        .join(by_market, ["market", "first_day"], "left").select(*events.columns, F.inline(each))


def price_moves_after_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How a company's share price moves after a burst of interest in its page, next to the rest of its market."""
    quotes, views = read_quotes(spark, tables_dir), read_pageviews(spark, tables_dir)
    links = save_table(company_pages(quotes, views), "company-pages")
    spells = bursts(clean.daily_views(views.join(links.select("article").distinct(), "article", "left_semi")))
    events = save_table(links.join(spells, "article").select("stock", "article", "first_day"), "company-bursts")
    return moves_after(events, clean.daily_prices(quotes).where("price > 0 AND price < double('infinity')"))


def price_direction_from_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each company's share price rose in each month from 2020 on, judged by its page's views, and whether it did."""
    quotes, views = read_quotes(spark, tables_dir), read_pageviews(spark, tables_dir)
    links = save_table(company_pages(quotes, views), "company-pages")
    prices = clean.daily_prices(quotes.join(links.select("stock").distinct(), "stock", "left_semi")).where("price > 0 AND price < double('infinity')")
    return rise_chances(links, prices, clean.daily_views(views.join(links.select("article").distinct(), "article", "left_semi")), "2020-01-01")

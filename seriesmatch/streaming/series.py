"""Streaming intake of quotes, and prepared series and matches that follow the raw data.

* ``stream_quote_intake``: distinct valid quote lines, and a quarantine of the others.
* ``incremental_price_series_upsert``: the prepared price series. A batch adds its daily prices and
  interpolates anew the parts of the table in which a stock changed.
* ``incremental_view_series_upsert``: the prepared view series, split by month. A batch counts anew the
  months it brings rows for; all of them only if the selection of pages changed.
* ``stream_match_refresh``: both, and the matches of each batch's changed series.

Only rows of selected keys are kept. The first n keys can only be pushed out by
smaller ones, so a key that is not selected when it first arrives never will be.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seriesmatch.functions.dates import quote_day
from seriesmatch.operators import search as S
from seriesmatch.operators.calendar import DEFAULT_CALENDAR as CALENDAR
from seriesmatch.operators.clean import judged_quotes, parse_quotes, window_rows, with_position
from seriesmatch.operators.fill import interpolate
from seriesmatch.operators.selection import first_keys, keep_keys, market_filter
from seriesmatch.operators.tile_kernel import Emit
from seriesmatch.operators.vectors import to_vectors
from seriesmatch.plans import preparation as prep
from seriesmatch.sources.storage import save_table
from seriesmatch.sources.tables import PAGEVIEWS_SCHEMA, QUOTES_SCHEMA
from seriesmatch.streaming.ledger import append_new, parts_of, read_epochs, read_parts, replace_parts, run_available, write_epoch
from seriesmatch.streaming.views import ROW_COLS, counted_views, read_stream

CLEAN = "stock string, day date, price double, volume double"
STOCK_PARTS = 8


def read_quote_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    return spark.readStream.schema(QUOTES_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)


def stream_quote_intake(spark: SparkSession, source_dir: str, state_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Distinct valid quotes (``stock, day, price, volume``) after the whole stream."""
    clean = os.path.join(state_dir, "clean")

    def handle(batch: DataFrame, epoch: int) -> None:
        # Saved with its day, so that each date is parsed once.
        judged = save_table(judged_quotes(batch).withColumn("day", quote_day("quote_date")), "judged-quotes")
        write_epoch(judged.where("reason IS NOT NULL").drop("day"), os.path.join(state_dir, "quarantine"), epoch)
        append_new(judged.where("reason IS NULL").select("stock", "day", "price", "volume"), clean, epoch, CLEAN, F.date_format("day", "yyyyMM"))

    run_available(read_quote_stream(spark, source_dir, files_per_batch), handle, os.path.join(state_dir, "checkpoint"))
    return read_epochs(spark, clean, CLEAN, parts=["*"]).drop("epoch")


# --------------------------------------------------------- series upkeep

def _selections(spark: SparkSession, state_dir: str, key: str, before: int | None = None) -> DataFrame:
    """``key, selected, arrived, known, changed, epoch``: what each batch did to the selection.

    A key is ``known`` if it was selected before the batch, and ``changed`` if the batch has rows for it or pushed it out.
    """
    stored = read_epochs(spark, os.path.join(state_dir, "keys"), f"{key} string, selected boolean, arrived boolean, known boolean", before)
    return stored.withColumn("changed", F.when(F.col("selected"), F.col("arrived")).otherwise(F.col("known")))


def _selected(selections: DataFrame, key: str) -> DataFrame:
    return first_keys(selections.where("selected"), key, prep.N_SERIES)


def _select(rows: DataFrame, key: str, state_dir: str, epoch: int) -> DataFrame:
    """Bring the selection of keys up to date with a batch; returns the batch's part of ``_selections``."""
    spark = rows.sparkSession
    arrived, known = first_keys(rows, key, prep.N_SERIES), _selected(_selections(spark, state_dir, key, epoch), key)
    both = arrived.withColumn("new", F.lit(True)).unionAll(known.withColumn("new", F.lit(False)))
    flags = both.groupBy(key).agg(F.bool_or("new").alias("arrived"), F.bool_or(~F.col("new")).alias("known"))
    # At most twice as many keys as are selected.
    selected = F.row_number().over(Window.orderBy(key)) <= prep.N_SERIES
    write_epoch(flags.select(key, selected.alias("selected"), "arrived", "known"), os.path.join(state_dir, "keys"), epoch)
    return _selections(spark, state_dir, key, epoch + 1).where(F.col("epoch") == epoch)


def _stock_part() -> Column:
    return F.pmod(F.xxhash64("stock"), F.lit(STOCK_PARTS)).cast("string")


def update_price_series(quotes: DataFrame, state_dir: str, epoch: int) -> None:
    """Bring the price series in ``state_dir`` up to date with the quote lines of a batch."""
    market, points = market_filter(quotes, prep.MARKET), os.path.join(state_dir, "points")
    selection = _select(market, "stock", state_dir, epoch)
    parts, now = parts_of(selection.where("changed").withColumn("part", _stock_part())), selection.where("selected")
    if not parts:
        return
    daily = prep.observed_prices(parse_quotes(keep_keys(market, now, "stock"))).where(CALENDAR.in_padded("rn"))
    write_epoch(daily.withColumn("part", _stock_part()), points, epoch, "part")
    stored = read_epochs(quotes.sparkSession, points, "stock string, rn int, price double", epoch + 1, parts)
    keys = now.where(_stock_part().isin(parts))
    series = interpolate(stored.groupBy("stock", "rn").agg(F.max("price").alias("price")), keys, "stock", "price", CALENDAR)
    replace_parts(series.withColumn("part", _stock_part()), os.path.join(state_dir, "series"))


def update_view_series(views: DataFrame, state_dir: str, epoch: int) -> None:
    """Bring the view series in ``state_dir`` up to date with the page-view rows of a batch."""
    spark, path, schema = views.sparkSession, os.path.join(state_dir, "rows"), "article string, stamp string, views long, shard long, rn int"
    selection = _select(views, "article", state_dir, epoch)
    if selection.where("changed").isEmpty():
        return
    now = selection.where("selected").select("article")
    month = F.date_format(CALENDAR.day("rn"), "yyyyMM")
    rows = save_table(with_position(window_rows(keep_keys(views.select(*ROW_COLS), now, "article"), CALENDAR), CALENDAR), "arrived-views")
    months = append_new(rows, path, epoch, schema, month)
    if not selection.where("selected AND NOT known").isEmpty():
        months = parts_of(spark.range(1, CALENDAR.n + 1).select(F.col("id").cast("int").alias("rn")).withColumn("part", month))
    stored = keep_keys(read_epochs(spark, path, schema, epoch + 1, months), now, "article")
    series = prep.zero_filled(now, stored.groupBy("article", "rn").agg(counted_views()), CALENDAR).withColumn("part", month)
    replace_parts(series.where(F.col("part").isin(months)), os.path.join(state_dir, "series"))


def _series(spark: SparkSession, state_dir: str, key: str, value: str) -> DataFrame:
    """The series kept in ``state_dir``. A part that has lost its last key is not rewritten, so keys are checked here."""
    keys = _selected(_selections(spark, state_dir, key), key)
    return keep_keys(read_parts(spark, os.path.join(state_dir, "series"), f"{key} string, rn int, {value}"), keys, key)


def price_series(spark: SparkSession, state_dir: str) -> DataFrame:
    return _series(spark, state_dir, "stock", "price double")


def view_series(spark: SparkSession, state_dir: str) -> DataFrame:
    return _series(spark, state_dir, "article", "views long")


def incremental_price_series_upsert(spark: SparkSession, source_dir: str, state_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Keep the prepared price series current batch by batch; returns the final table."""
    run_available(read_quote_stream(spark, source_dir, files_per_batch), lambda batch, epoch: update_price_series(batch, state_dir, epoch),
                  os.path.join(state_dir, "checkpoint"))
    return price_series(spark, state_dir)


def incremental_view_series_upsert(spark: SparkSession, source_dir: str, state_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Keep the prepared view series current batch by batch; returns the final table."""
    run_available(read_stream(spark, source_dir, files_per_batch), lambda batch, epoch: update_view_series(batch, state_dir, epoch),
                  os.path.join(state_dir, "checkpoint"))
    return view_series(spark, state_dir)


# -------------------------------------------------------- match refresh

def _last_changes(spark: SparkSession, state_dir: str, key: str) -> DataFrame:
    """``key, changed``: the last batch that changed each series."""
    return _selections(spark, state_dir, key).where("changed").groupBy(F.col(key).alias("key")).agg(F.max("epoch").alias("changed"))


def stream_match_refresh(spark: SparkSession, quotes_dir: str, views_dir: str, state_dir: str,
                         files_per_batch: int = 1, tau: float = 0.994) -> DataFrame:
    """Read both streams as one, keep both series sets current, and return the matches between them.

    Each batch scores only triples with a changed series and stores their matches.
    A stored match holds as long as none of its three series has changed since.
    """
    prices, pages, matches = (os.path.join(state_dir, name) for name in ("prices", "views", "matches"))

    def vectors(series: DataFrame, folder: str, key: str, value: str, epoch: int) -> DataFrame:
        last = _last_changes(spark, folder, key).select("key", (F.col("changed") == epoch).alias("changed"))
        return to_vectors(series, key, value).withColumnRenamed(key, "key").join(last, "key")

    def handle(batch: DataFrame, epoch: int) -> None:
        update_price_series(batch.where("is_quote").select(*QUOTES_SCHEMA.names), prices, epoch)
        update_view_series(batch.where("NOT is_quote").select(*PAGEVIEWS_SCHEMA.names), pages, epoch)
        found = S.tiled_scores(
            spark, vectors(price_series(spark, prices), prices, "stock", "price", epoch),
            vectors(view_series(spark, pages), pages, "article", "views", epoch), ("avg",),
            Emit("threshold", taus=(tau,), extra={"changed_only": True}), changed_col="changed")
        write_epoch(found.withColumnRenamed("s_avg", "cos_sim"), matches, epoch)

    quotes = read_quote_stream(spark, quotes_dir, files_per_batch).withColumn("is_quote", F.lit(True))
    views = read_stream(spark, views_dir, files_per_batch).withColumn("is_quote", F.lit(False))
    run_available(quotes.unionByName(views, allowMissingColumns=True), handle, os.path.join(state_dir, "checkpoint"))
    found = read_epochs(spark, matches, "x string, y1 string, y2 string, cos_sim double")
    for column, folder, key in (("x", prices, "stock"), ("y1", pages, "article"), ("y2", pages, "article")):
        found = found.join(_last_changes(spark, folder, key).withColumnRenamed("key", column), column).where("epoch >= changed").drop("changed")
    return found.select("x", "y1", "y2", "cos_sim")

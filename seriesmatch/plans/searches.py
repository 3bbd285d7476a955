"""Pair-similarity search jobs over the delivered series and over raw data.

Targets are price series, candidates page-view series. Every job validates
and packs both tables into vectors, then runs the tiled search (see
``operators.search``) in the output shape it needs: matches above a
threshold, all scores, best pairs, top-k lists, counts or thresholds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmatch.functions import vectors as V
from seriesmatch.functions.vectors import register_sql_functions
from seriesmatch.operators import search as S
from seriesmatch.operators.mixing import best_mixes
from seriesmatch.operators.tile_kernel import Emit
from seriesmatch.operators.vectors import to_vectors
from seriesmatch.plans import preparation as prep
from seriesmatch.plans.delivered import article_vectors, stock_vectors
from seriesmatch.sources import storage
from seriesmatch.sources.tables import read_article_points, read_pageviews, read_quotes, read_stock_points, read_table

# Thresholds tuned on the full-size workload, per combiner.
TUNED_TAUS = {"avg": 0.9946, "min": 0.9974, "max": 0.993555}
# Thresholds of the single-combiner searches.
SEARCH_TAUS = {"avg": 0.994, "min": 0.997, "max": 0.993555}
# Ladder of thresholds counted by the sweep.
SWEEP_TAUS = (0.99, 0.993, 0.993555, 0.994, 0.9946, 0.997, 0.9974)


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Target and candidate vectors, packed and saved once: a search counts them and then reads them."""
    return (storage.save_table(stock_vectors(spark, tables_dir), "targets"),
            storage.save_table(article_vectors(spark, tables_dir), "candidates"))


def _search(spark: SparkSession, tables_dir: str, agg: str, tau: float) -> DataFrame:
    t, c = _inputs(spark, tables_dir)
    return S.pair_search(spark, t, c, agg, tau)


def avg_pair_search(spark: SparkSession, tables_dir: str, tau: float = SEARCH_TAUS["avg"]) -> DataFrame:
    """Stock x page pairs whose averaged views have cosine above ``tau`` with the prices."""
    return _search(spark, tables_dir, "avg", tau)


def min_pair_search(spark: SparkSession, tables_dir: str, tau: float = SEARCH_TAUS["min"]) -> DataFrame:
    """Stock x page pairs whose element-wise minimum has cosine above ``tau``."""
    return _search(spark, tables_dir, "min", tau)


def max_pair_search(spark: SparkSession, tables_dir: str, tau: float = SEARCH_TAUS["max"]) -> DataFrame:
    """Stock x page pairs whose element-wise maximum has cosine above ``tau``."""
    return _search(spark, tables_dir, "max", tau)


def market_pair_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The average search for large-cap stocks only (targets filtered before tiling)."""
    t, c = _inputs(spark, tables_dir)
    t = t.where(F.col("key").contains(F.lit(prep.MARKET)))
    return S.pair_search(spark, t, c, "avg", SEARCH_TAUS["avg"])


def multi_aggregate_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Triples beating any tuned threshold, scored with all three combiners in one pass."""
    t, c = _inputs(spark, tables_dir)
    return S.multi_search(spark, t, c, TUNED_TAUS)


def triple_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every target against every candidate pair (average), no threshold."""
    t, c = _inputs(spark, tables_dir)
    return S.all_scores(spark, t, c, "avg")


def single_article_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock x page with cosine above 0.99: the single-candidate similarity join.

    Runs on the same tiles as the pair search, with each candidate taken
    alone, so the |X| x |Y| dot products are matrix products per tile.
    """
    t, c = _inputs(spark, tables_dir)
    out = S.tiled_scores(spark, t, c, ("first",), Emit("threshold", taus=(0.99,)), singles=True)
    return out.select("x", F.col("y1").alias("y"), F.col("s_first").alias("cos_sim"))


def best_pair_per_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, c = _inputs(spark, tables_dir)
    return S.best_pairs(spark, t, c, "avg")


def top_k_pairs_per_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, c = _inputs(spark, tables_dir)
    return S.top_pairs(spark, t, c, 10, "avg")


def best_pair_per_target_min(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stock's best pair by element-wise minimum, with the rarely viewed pages among the candidates."""
    t = storage.save_table(stock_vectors(spark, tables_dir), "targets")
    points = read_article_points(spark, tables_dir).unionByName(read_table(spark, tables_dir, "quiet_points"))
    c = storage.save_table(to_vectors(points, "article", "views").withColumnRenamed("article", "key"), "candidates")
    return S.best_pairs(spark, t, c, "min", decimals=9)


def related_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every page, the ten other pages whose daily views resemble its own most."""
    pages = storage.save_table(article_vectors(spark, tables_dir), "candidates")
    top = S.top_pairs(spark, pages, pages, 10, "first", decimals=9, others_only=True, singles=True)
    return top.select(F.col("x").alias("article"), "rank", F.col("y1").alias("partner"), "cos_sim")


def score_histogram_per_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each stock's average-pair scores are spread, in bins of a thousandth."""
    return S.score_histogram(spark, *_inputs(spark, tables_dir), "avg")


def lead_lag_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every stock, the page that resembles its prices most when moved by up to 30 days."""
    return S.best_shifts(spark, *_inputs(spark, tables_dir), reach=30)


def time_warped_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every stock, the page that follows its price most closely when time may stretch or shrink by up to 10 days."""
    return S.nearest_when_warped(spark, *_inputs(spark, tables_dir), reach=10)


def page_mix_per_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stock explained by a mix of pages, added one by one as long as their averaged views come closer to its price."""
    return best_mixes(*_inputs(spark, tables_dir))


def match_holdout_check(spark: SparkSession, tables_dir: str, seen: int = 800) -> DataFrame:
    """Average-pair matches on the first ``seen`` positions, and their score on the later ones.

    Only series that take part in a match are looked up again.
    """
    t, c = _inputs(spark, tables_dir)
    early = F.slice("vector", 1, seen).alias("vector")
    found = storage.save_table(S.pair_search(spark, t.select("key", early), c.select("key", early), "avg", SEARCH_TAUS["avg"]), "early-matches")

    def late(series: DataFrame, name: str) -> DataFrame:
        return series.select(F.col("key").alias(name), F.expr(f"slice(vector, {seen + 1}, size(vector))").alias(f"{name}_late"))

    both = found.join(late(t, "x"), "x").join(late(c, "y1"), "y1").join(late(c, "y2"), "y2") \
        .withColumn("pair_late", V.combine("y1_late", "y2_late", "avg"))
    return both.select("x", "y1", "y2", F.col("cos_sim").alias("fit_sim"), V.cosine("x_late", "pair_late").alias("test_sim"))


def match_summary_per_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stock: number of matching pairs, best score and pages involved."""
    m = avg_pair_search(spark, tables_dir)
    pages = F.size(F.array_union(F.collect_set("y1"), F.collect_set("y2")))
    return m.groupBy("x").agg(
        F.count(F.lit(1)).alias("matches"), F.max("cos_sim").alias("best"), pages.cast("bigint").alias("pages")
    )


def article_match_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page: matches naming it and distinct stocks among them."""
    m = avg_pair_search(spark, tables_dir)
    sides = m.select("x", F.explode(F.array("y1", "y2")).alias("article"))
    return sides.groupBy("article").agg(
        F.count(F.lit(1)).alias("matches"), F.count_distinct("x").alias("stocks")
    )


def market_match_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per market (the stock key's text before its second underscore): average-search
    matches, stocks with a match and distinct pages involved."""
    m = avg_pair_search(spark, tables_dir)
    parts = F.split(F.col("x"), "_", 3)
    market = F.when(F.size(parts) >= 3, F.concat_ws("_", parts[0], parts[1]))
    sides = m.select(market.alias("market"), "x", F.explode(F.array("y1", "y2")).alias("page"))
    return sides.groupBy("market").agg(
        (F.count(F.lit(1)) / 2).cast("bigint").alias("matches"),
        F.count_distinct("x").alias("stocks"),
        F.count_distinct("page").alias("pages"),
    )


def threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match counts for every combiner and a ladder of thresholds, in one pass over all triples."""
    t, c = _inputs(spark, tables_dir)
    return S.threshold_counts(spark, t, c, S.AGGS, SWEEP_TAUS)


def tune_threshold_for_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per combiner, the 1,000th largest score over all triples."""
    t, c = _inputs(spark, tables_dir)
    return S.kth_largest_scores(spark, t, c, S.AGGS, 1000)


def approx_pair_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The average search in single precision: scores within about 1e-6 of exact."""
    t, c = _inputs(spark, tables_dir)
    out = S.tiled_scores(spark, t, c, ("avg",), Emit("threshold", taus=(SEARCH_TAUS["avg"],),
                                                      extra={"dtype": "float32"}))
    return out.select("x", "y1", "y2", F.col("s_avg").alias("cos_sim"))


def approx_match_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stock, the number of average matches above 0.994, counted in single precision."""
    t, c = _inputs(spark, tables_dir)
    per_tile = S.tiled_scores(spark, t, c, ("avg",), Emit("target_counts", taus=(SEARCH_TAUS["avg"],),
                                                           extra={"dtype": "float32"}))
    counts = per_tile.groupBy("x").agg(F.sum("matches").alias("matches_est"))
    return t.select(F.col("key").alias("x")).join(counts, "x", "left").select(
        "x", F.coalesce("matches_est", F.lit(0)).cast("bigint").alias("matches_est")
    )


# --------------------------------------------------------------- SQL form

# Usable series of both tables, as SQL over the delivered tables.
_USABLE_SQL = """
sp AS (SELECT DISTINCT stock, rn, price FROM stock_points WHERE stock IS NOT NULL AND rn BETWEEN 1 AND 1000),
ap AS (SELECT DISTINCT article, rn, CAST(views AS DOUBLE) AS views FROM article_points
       WHERE article IS NOT NULL AND rn BETWEEN 1 AND 1000),
targets AS (
  SELECT stock AS x, transform(array_sort(collect_list(struct(rn, price))), p -> p.price) AS v
  FROM sp GROUP BY stock
  HAVING count(*) = 1000 AND count(DISTINCT rn) = 1000 AND count(price) = 1000 AND NOT bool_or(isnan(price))),
cands AS (
  SELECT article, transform(array_sort(collect_list(struct(rn, views))), p -> p.views) AS v
  FROM ap GROUP BY article
  HAVING count(*) = 1000 AND count(DISTINCT rn) = 1000 AND count(views) = 1000 AND NOT bool_or(isnan(views)))"""

# The search with the registered vector functions: pairs combined once,
# norms computed once, every triple scored by series_cosine. Candidates
# and targets are hash-blocked so that both joins are equi-joins.
PAIR_SEARCH_SQL = """
WITH""" + _USABLE_SQL + """,
blocked_targets AS (SELECT x, v, series_norm(v) AS nv, pmod(xxhash64(x), {tblocks}) AS tblock FROM targets),
blocked_cands AS (SELECT article, v, pmod(xxhash64(article), {cblocks}) AS cblock FROM cands),
cands_out AS (SELECT c.*, other FROM blocked_cands c LATERAL VIEW explode(sequence(0, {cblocks} - 1)) o AS other),
pairs AS (
  SELECT l.article AS y1, r.article AS y2, {combine}(l.v, r.v) AS v
  FROM cands_out l JOIN blocked_cands r ON r.cblock = l.other
  WHERE l.article < r.article),
scored_pairs AS (SELECT y1, y2, v, series_norm(v) AS nv, tblock
                 FROM pairs LATERAL VIEW explode(sequence(0, {tblocks} - 1)) b AS tblock)
SELECT x, y1, y2, cos_sim FROM (
  SELECT t.x, p.y1, p.y2, series_cosine(t.v, p.v, t.nv, p.nv) AS cos_sim
  FROM scored_pairs p JOIN blocked_targets t ON t.tblock = p.tblock)
WHERE cos_sim > {tau}
"""

# The same search through the tiled SQL table function: SQL builds the tile
# rows (each series copied into the tiles that need it) and series_pair_tiles
# scores each tile with matrix products.
TILED_PAIR_SEARCH_SQL = """
WITH""" + _USABLE_SQL + """,
tile_rows AS (
  SELECT CAST(((ba * {nb} + bb) * {tb} + pmod(xxhash64(x), {tb})) AS BIGINT) AS tile, 0 AS role, x AS key, v AS vec
  FROM targets LATERAL VIEW explode(sequence(0, {nb} - 1)) a AS ba LATERAL VIEW explode(sequence(ba, {nb} - 1)) b AS bb
  UNION ALL
  SELECT CAST(((least(cb, o) * {nb} + greatest(cb, o)) * {tb} + tb_) AS BIGINT) AS tile,
         CASE WHEN cb = o THEN 3 WHEN cb < o THEN 1 ELSE 2 END AS role, article AS key, v AS vec
  FROM (SELECT article, v, pmod(xxhash64(article), {nb}) AS cb FROM cands)
  LATERAL VIEW explode(sequence(0, {nb} - 1)) oo AS o LATERAL VIEW explode(sequence(0, {tb} - 1)) tt AS tb_)
SELECT x, y1, y2, cos_sim FROM series_pair_tiles('{agg}', {tau}, TABLE(tile_rows) PARTITION BY tile)
"""


def sql_pair_search(spark: SparkSession, tables_dir: str, agg: str = "min", tau: float = 0.997,
                    tiled: bool = True) -> DataFrame:
    """The minimum-combiner search posed as SQL text over the two delivered tables.

    Registers the vector SQL functions (``series_min/max/avg/norm/cosine``,
    which reject vectors of different lengths) and the tiled table function
    ``series_pair_tiles``. By default the SQL scores through the table
    function; ``tiled=False`` scores every triple with ``series_cosine``,
    which is exact too but interprets each element, so it suits small inputs.
    """
    register_sql_functions(spark)
    read_stock_points(spark, tables_dir).createOrReplaceTempView("stock_points")
    read_article_points(spark, tables_dir).createOrReplaceTempView("article_points")
    stocks = read_stock_points(spark, tables_dir).agg(F.approx_count_distinct("stock")).first()[0]
    pages = read_article_points(spark, tables_dir).agg(F.approx_count_distinct("article")).first()[0]
    nb, tb = S.choose_blocks(pages, stocks, spark.sparkContext.defaultParallelism)
    if not tiled:
        return spark.sql(PAIR_SEARCH_SQL.format(combine=f"series_{agg}", tau=repr(float(tau)), cblocks=nb,
                                                tblocks=max(tb, 8)))
    S.register_sql_search(spark)
    return spark.sql(TILED_PAIR_SEARCH_SQL.format(agg=agg, tau=repr(float(tau)), nb=nb, tb=tb))


# ---------------------------------------------------------- from raw data

def _raw_search(spark: SparkSession, tables_dir: str, agg: str, tau: float) -> DataFrame:
    """Prepare both series folders, read them back, search, write the matches and read them back."""
    stock_path = storage.output_dir(spark, "prepared", tables_dir, "stock")
    article_path = storage.output_dir(spark, "prepared", tables_dir, "article")
    prices = prep.write_price_series(spark, read_quotes(spark, tables_dir), stock_path)
    views = prep.write_view_series(spark, read_pageviews(spark, tables_dir), article_path)
    t = to_vectors(prices, "stock", "price").withColumnRenamed("stock", "key")
    c = to_vectors(views, "article", "views").withColumnRenamed("article", "key")
    matches = S.pair_search(spark, t, c, agg, tau)
    out = storage.output_dir(spark, "matches", tables_dir, agg)
    storage.write_parquet(matches, out)
    return spark.read.parquet(out)


def raw_to_matches(spark: SparkSession, tables_dir: str, tau: float = SEARCH_TAUS["avg"]) -> DataFrame:
    """Raw quotes and page views to average-pair matches above ``tau``."""
    return _raw_search(spark, tables_dir, "avg", tau)


def raw_min_search(spark: SparkSession, tables_dir: str, tau: float = SEARCH_TAUS["min"]) -> DataFrame:
    """Raw data to minimum-pair matches above ``tau``."""
    return _raw_search(spark, tables_dir, "min", tau)


def raw_max_search(spark: SparkSession, tables_dir: str, tau: float = SEARCH_TAUS["max"]) -> DataFrame:
    """Raw data to maximum-pair matches above ``tau``."""
    return _raw_search(spark, tables_dir, "max", tau)


"""Pair-aggregate similarity search.

For target series X and candidate series Y, score every target x against
every unordered pair of distinct candidates y1 < y2 (binary key order) by
``cos(x, f(y1, y2))`` with ``f`` an element-wise average, minimum or maximum.
The work is cubic (|X| |Y|^2 / 2 dot products), so two strategies exist:

* **Tiled** (default). Candidates are hashed into ``nb`` blocks and targets
  into ``tb`` blocks. Each candidate row is replicated into the ``nb * tb``
  tiles that involve its block and each target row into the
  ``nb (nb + 1) / 2`` tiles of its block; one shuffle groups the rows by
  tile and ``applyInPandas`` scores a tile with matrix products (see
  ``tile_kernel``). Pair vectors never leave the task that makes them, no
  side is broadcast, and only the requested output leaves a tile. Block
  counts are chosen from the series counts so that tiles stay bounded in
  memory (about ``cand_block`` candidates and ``target_block`` targets) and
  numerous enough to occupy the cluster.
* **Expression**. Pairs, combined vectors and scores as built-in Spark
  expressions (``zip_with`` / ``aggregate``). Any Column combiner works; it
  is the readable baseline the tiled strategy is tested against, and the
  form the SQL surface uses.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seriesmatch.functions import vectors as V
from seriesmatch.operators.pairs import candidate_pairs
from seriesmatch.operators.tile_kernel import ROLE_A, ROLE_B, ROLE_BOTH, ROLE_TARGET, Emit, best_shifts_in_tile, score_tile, scored_pieces
from seriesmatch.operators.warping import nearest_warped_in_tile

AGGS = ("avg", "min", "max")


# ------------------------------------------------------------------ tiling

def choose_blocks(n_candidates: int, n_targets: int, parallelism: int, cand_block: int = 128,
                  target_block: int = 1024, min_per_block: int = 8) -> tuple[int, int]:
    """Candidate and target block counts for the tiled search.

    Starts from the memory-bounded sizes, then splits candidate blocks
    further (down to ``min_per_block`` series) until there are at least two
    tiles per available core.
    """
    tb = max(1, math.ceil(n_targets / target_block))
    nb = max(1, math.ceil(n_candidates / cand_block))
    want = 2 * max(1, parallelism)
    while nb * (nb + 1) // 2 * tb < want and n_candidates / (nb + 1) >= min_per_block:
        nb += 1
    return nb, tb


def _block_pair(low: Column, high: Column, nb: int) -> Column:
    """Number of the block pair ``low <= high``, dense from 0."""
    return F.floor(low * (2 * nb + 1 - low) / 2) + high - low


def _tile_rows(targets: DataFrame, candidates: DataFrame, tkey: str, tvec: str, ckey: str, cvec: str,
               nb: int, tb: int, singles: bool = False, changed_col: str | None = None) -> DataFrame:
    """Rows ``tile, role, key, vec``: every series copied into each tile that needs it.

    With ``singles`` a tile is one candidate block against one target block
    (candidates scored alone); otherwise a tile is a pair of candidate
    blocks ``ba <= bb`` against one target block.
    """
    flag = (lambda: F.col(changed_col).cast("boolean")) if changed_col else (lambda: F.lit(False))
    targets = targets.withColumn("_changed", flag())
    candidates = candidates.withColumn("_changed", flag())
    if singles:
        t = targets.select(
            F.col(tkey).cast("string").alias("key"), F.col(tvec).alias("vec"), "_changed",
            F.pmod(F.xxhash64(F.col(tkey)), F.lit(tb)).alias("tblock"),
            F.explode(F.sequence(F.lit(0), F.lit(nb - 1))).alias("cb"),
        ).select((F.col("cb") * tb + F.col("tblock")).cast("int").alias("tile"),
                 F.lit(ROLE_TARGET).alias("role"), "key", "vec", "_changed")
        c = candidates.select(
            F.col(ckey).cast("string").alias("key"), F.col(cvec).alias("vec"), "_changed",
            F.pmod(F.xxhash64(F.col(ckey)), F.lit(nb)).alias("cb"),
            F.explode(F.sequence(F.lit(0), F.lit(tb - 1))).alias("tblock"),
        ).select((F.col("cb") * tb + F.col("tblock")).cast("int").alias("tile"),
                 F.lit(ROLE_BOTH).alias("role"), "key", "vec", "_changed")
        return t.unionByName(c)
    t = targets.select(
        F.col(tkey).cast("string").alias("key"), F.col(tvec).alias("vec"), "_changed",
        F.pmod(F.xxhash64(F.col(tkey)), F.lit(tb)).alias("tblock"),
    )
    t = t.select("key", "vec", "_changed", "tblock", F.explode(F.sequence(F.lit(0), F.lit(nb - 1))).alias("ba"))
    t = t.select("key", "vec", "_changed", "tblock", "ba",
                 F.explode(F.sequence(F.col("ba"), F.lit(nb - 1))).alias("bb"))
    t = t.select(
        (_block_pair(F.col("ba"), F.col("bb"), nb) * tb + F.col("tblock")).cast("int").alias("tile"),
        F.lit(ROLE_TARGET).alias("role"), "key", "vec", "_changed",
    )
    c = candidates.select(
        F.col(ckey).cast("string").alias("key"), F.col(cvec).alias("vec"), "_changed",
        F.pmod(F.xxhash64(F.col(ckey)), F.lit(nb)).alias("cb"),
    )
    c = c.select("key", "vec", "_changed", "cb", F.explode(F.sequence(F.lit(0), F.lit(nb - 1))).alias("other"))
    c = c.select("key", "vec", "_changed", "cb", "other",
                 F.explode(F.sequence(F.lit(0), F.lit(tb - 1))).alias("tblock"))
    lo, hi = F.least("cb", "other"), F.greatest("cb", "other")
    role = (F.when(F.col("cb") == F.col("other"), F.lit(ROLE_BOTH))
            .when(F.col("cb") < F.col("other"), F.lit(ROLE_A)).otherwise(F.lit(ROLE_B)))
    c = c.select((_block_pair(lo, hi, nb) * tb + F.col("tblock")).cast("int").alias("tile"), role.alias("role"), "key", "vec", "_changed")
    return t.unionByName(c)


def _counts(candidates: DataFrame, targets: DataFrame) -> tuple[int, int]:
    """Row counts of both inputs in one job."""
    both = candidates.select(F.lit(1).alias("side")).unionByName(targets.select(F.lit(0).alias("side")))
    got = {r["side"]: r["n"] for r in both.groupBy("side").agg(F.count(F.lit(1)).alias("n")).collect()}
    return got.get(1, 0), got.get(0, 0)


def _out_schema(emit: Emit, combines: Sequence[str]) -> T.StructType:
    if emit.mode in ("threshold", "all"):
        fields = [T.StructField(n, T.StringType()) for n in ("x", "y1", "y2")]
        fields += [T.StructField(f"s_{c}", T.DoubleType()) for c in combines]
    elif emit.mode == "top":
        fields = [T.StructField(n, T.StringType()) for n in ("x", "y1", "y2")]
        fields += [T.StructField(f"s_{combines[0]}", T.DoubleType())]
    elif emit.mode == "counts":
        fields = [T.StructField("agg", T.StringType()), T.StructField("tau", T.DoubleType()),
                  T.StructField("matches", T.LongType())]
    elif emit.mode == "target_counts":
        fields = [T.StructField("x", T.StringType()), T.StructField("matches", T.LongType())]
    elif emit.mode == "histogram":
        fields = [T.StructField("x", T.StringType()), T.StructField("bin", T.IntegerType()),
                  T.StructField("pairs", T.LongType())]
    elif emit.mode == "largest":
        fields = [T.StructField("agg", T.StringType()), T.StructField("score", T.DoubleType())]
    else:
        raise ValueError(emit.mode)
    return T.StructType(fields)


def tiled_scores(spark: SparkSession, targets: DataFrame, candidates: DataFrame, combines: Sequence[str],
                 emit: Emit, *, tkey: str = "key", tvec: str = "vector", ckey: str = "key",
                 cvec: str = "vector", cand_block: int = 128, target_block: int = 1024,
                 blocks: tuple[int, int] | None = None, funcs: dict | None = None,
                 singles: bool = False, changed_col: str | None = None) -> DataFrame:
    """Run the tile kernel over all (target, candidate pair) triples.

    ``targets`` and ``candidates`` hold one usable vector per key. The
    result's shape follows ``emit`` (see ``tile_kernel.Emit``); callers
    merge per-tile outputs (counts, top lists) with ordinary aggregations.
    With ``changed_col`` (a boolean column of both inputs) and
    ``emit.extra["changed_only"]``, only triples involving a changed series
    are emitted and tiles without one are skipped.
    """
    combines = tuple(combines)
    if blocks is None:
        n_c, n_t = _counts(candidates, targets)
        blocks = choose_blocks(n_c, n_t, spark.sparkContext.defaultParallelism, cand_block, target_block)
    nb, tb = blocks
    rows = _tile_rows(targets, candidates, tkey, tvec, ckey, cvec, nb, tb, singles, changed_col)
    if singles:
        emit = Emit(emit.mode, emit.taus, emit.k, {**emit.extra, "singles": True})
    schema = _out_schema(emit, combines)

    def kernel(tile: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return scored_pieces(pd.concat(tile, ignore_index=True), combines, emit, funcs)

    # One task per tile: tiles are few bytes but much work, so they are not to be merged by size.
    tiles = nb * tb if singles else nb * (nb + 1) // 2 * tb
    return rows.repartitionById(tiles, "tile").groupBy("tile").applyInPandas(kernel, schema)


# ------------------------------------------------------------ public search

def pair_search(spark: SparkSession, targets: DataFrame, candidates: DataFrame, agg: str = "avg",
                tau: float = 0.994, **kw) -> DataFrame:
    """``x, y1, y2, cos_sim`` for every triple scoring strictly above ``tau``.

    ``targets`` / ``candidates``: ``key, vector`` with one usable vector per key.
    """
    out = tiled_scores(spark, targets, candidates, (agg,), Emit("threshold", taus=(tau,)), **kw)
    return out.select("x", "y1", "y2", F.col(f"s_{agg}").alias("cos_sim"))


def multi_search(spark: SparkSession, targets: DataFrame, candidates: DataFrame,
                 taus: dict[str, float], **kw) -> DataFrame:
    """Triples beating any combiner's threshold, with every combiner's score."""
    aggs = tuple(taus)
    out = tiled_scores(spark, targets, candidates, aggs, Emit("threshold", taus=tuple(taus[a] for a in aggs)), **kw)
    return out.select("x", "y1", "y2", *[F.col(f"s_{a}").alias(f"{a}_sim") for a in aggs])


def all_scores(spark: SparkSession, targets: DataFrame, candidates: DataFrame, agg: str = "avg",
               **kw) -> DataFrame:
    """Every triple with its score (NULL for a zero vector)."""
    out = tiled_scores(spark, targets, candidates, (agg,), Emit("all"), **kw)
    return out.select("x", "y1", "y2", F.col(f"s_{agg}").alias("cos_sim"))


def top_pairs(spark: SparkSession, targets: DataFrame, candidates: DataFrame, k: int = 10,
              agg: str = "avg", decimals: int | None = None, others_only: bool = False, **kw) -> DataFrame:
    """``x, rank, y1, y2, cos_sim``: each target's ``k`` best pairs.

    Each tile keeps its own top ``k`` per target; the final ranking shuffles
    only those (``tiles x targets x k`` rows), never all scores. With
    ``decimals``, scores that are equal when rounded so far are ties, which go
    to the smaller keys. With ``singles`` each candidate is ranked alone, and
    ``others_only`` leaves out a target's own series.
    """
    extra = {"others_only": others_only} | ({} if decimals is None else {"decimals": decimals})
    per_tile = tiled_scores(spark, targets, candidates, (agg,), Emit("top", k=k, extra=extra), **kw)
    s = F.col(f"s_{agg}")
    by = s if decimals is None else F.round(s, decimals)
    w = Window.partitionBy("x").orderBy(by.desc(), F.col("y1").asc(), F.col("y2").asc())
    ranked = per_tile.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("x", F.col("rank").cast("int").alias("rank"), "y1", "y2", s.alias("cos_sim"))


def best_pairs(spark: SparkSession, targets: DataFrame, candidates: DataFrame, agg: str = "avg",
               **kw) -> DataFrame:
    """Each target's best pair; exact ties go to the smaller y1, then y2."""
    return top_pairs(spark, targets, candidates, 1, agg, **kw).drop("rank")


def threshold_counts(spark: SparkSession, targets: DataFrame, candidates: DataFrame,
                     aggs: Sequence[str], taus: Sequence[float], **kw) -> DataFrame:
    """``agg, tau, matches``: triples strictly above each tau, for each combiner."""
    per_tile = tiled_scores(spark, targets, candidates, tuple(aggs), Emit("counts", taus=tuple(taus)), **kw)
    grid = spark.createDataFrame([(a, float(t)) for a in aggs for t in taus], "agg string, tau double")
    sums = per_tile.groupBy("agg", "tau").agg(F.sum("matches").alias("matches"))
    return grid.join(sums, ["agg", "tau"], "left").select(
        "agg", "tau", F.coalesce("matches", F.lit(0)).cast("bigint").alias("matches")
    )


def score_histogram(spark: SparkSession, targets: DataFrame, candidates: DataFrame, agg: str = "avg",
                    **kw) -> DataFrame:
    """``x, bin, pairs``: how many of a target's scores lie in ``[bin, bin + 1) / 1000``.

    Bins 999 and -1000 also hold what lies beyond them. Tiles send counts only.
    """
    per_tile = tiled_scores(spark, targets, candidates, (agg,), Emit("histogram"), **kw)
    return per_tile.groupBy("x", "bin").agg(F.sum("pairs").alias("pairs"))


def best_shifts(spark: SparkSession, targets: DataFrame, candidates: DataFrame, reach: int = 30) -> DataFrame:
    """``x, y, shift, cos_sim``: the candidate that is most like each target when moved by up to ``reach`` positions.

    A positive shift means that the candidate comes first. Scores that are equal
    in 9 decimals go to the shift nearest 0, then the smaller shift, then the
    smaller key. Targets without any score are absent.
    """
    n_c, n_t = _counts(candidates, targets)
    nb, tb = choose_blocks(n_c, n_t, spark.sparkContext.defaultParallelism)
    rows = _tile_rows(targets, candidates, "key", "vector", "key", "vector", nb, tb, singles=True)
    per_tile = rows.repartitionById(nb * tb, "tile").groupBy("tile").applyInPandas(
        lambda tile: best_shifts_in_tile(tile, reach), "x string, y string, shift int, cos_sim double")
    order = F.struct(-F.round("cos_sim", 9), F.abs("shift"), "shift", "y")
    return per_tile.groupBy("x").agg(F.min_by(F.struct("y", "shift", "cos_sim"), order).alias("best")).select("x", "best.*")


def nearest_when_warped(spark: SparkSession, targets: DataFrame, candidates: DataFrame, reach: int = 10) -> DataFrame:
    """``x, y, distance``: the candidate nearest to each target when time may stretch or shrink by up to ``reach`` positions.

    Series are scaled to length 1 first; those of length 0 are left out. Distances
    equal in 9 decimals go to the smaller key.
    """
    n_c, n_t = _counts(candidates, targets)
    nb, tb = choose_blocks(n_c, n_t, spark.sparkContext.defaultParallelism, target_block=128)
    rows = _tile_rows(targets, candidates, "key", "vector", "key", "vector", nb, tb, singles=True)
    per_tile = rows.repartitionById(nb * tb, "tile").groupBy("tile").applyInPandas(
        lambda tile: nearest_warped_in_tile(tile, reach), "x string, y string, distance double")
    return per_tile.groupBy("x").agg(F.min_by(F.struct("y", "distance"), F.struct(F.round("distance", 9), "y")).alias("best")).select("x", "best.*")


def kth_largest_scores(spark: SparkSession, targets: DataFrame, candidates: DataFrame,
                       aggs: Sequence[str], k: int, **kw) -> DataFrame:
    """``agg, k, tau``: the k-th largest score of each combiner (NULL if fewer than k)."""
    per_tile = tiled_scores(spark, targets, candidates, tuple(aggs), Emit("largest", k=k), **kw)
    w = Window.partitionBy("agg").orderBy(F.col("score").desc())
    kth = per_tile.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == k)
    names = spark.createDataFrame([(a,) for a in aggs], "agg string")
    return names.join(kth, "agg", "left").select(
        "agg", F.lit(k).cast("int").alias("k"), F.col("score").alias("tau")
    )


# ------------------------------------------------------------ SQL surface

class PairTileScorer:
    """SQL table function: score the rows of one tile (``role, key, vec``).

    Called as ``series_pair_tiles(agg, tau, TABLE(rows) PARTITION BY tile)``;
    the rows of a tile are gathered in ``eval`` and scored with the tile
    kernel in ``terminate``, yielding ``x, y1, y2, cos_sim`` above ``tau``.
    """

    def __init__(self):
        self.rows: list[tuple] = []
        self.agg = "avg"
        self.tau = 0.0

    def eval(self, agg: str, tau: float, row):
        self.agg, self.tau = agg, float(tau)
        self.rows.append((int(row["role"]), row["key"], row["vec"]))

    def terminate(self):
        if not self.rows:
            return
        pdf = pd.DataFrame(self.rows, columns=["role", "key", "vec"])
        out = score_tile(pdf, (self.agg,), Emit("threshold", taus=(self.tau,)))
        for x, y1, y2, s in out.itertuples(index=False, name=None):
            yield x, y1, y2, float(s)


def register_sql_search(spark: SparkSession) -> str:
    """Register ``series_pair_tiles`` (see ``PairTileScorer``) for SQL text."""
    from pyspark.sql.functions import udtf

    # Arrow carries the tile rows to Python in batches rather than row by row.
    fn = udtf(PairTileScorer, returnType="x: string, y1: string, y2: string, cos_sim: double", useArrow=True)
    spark.udtf.register("series_pair_tiles", fn)
    return "series_pair_tiles"


# ------------------------------------------------------- expression strategy

def expression_scores(targets: DataFrame, candidates: DataFrame, agg="avg", *, tkey: str = "key",
                      tvec: str = "vector", ckey: str = "key", cvec: str = "vector",
                      target_blocks: int = 1) -> DataFrame:
    """All triples scored with built-in expressions: ``x, y1, y2, cos_sim``.

    Pairs are combined once and their norms computed once; target norms are
    computed once. Targets are spread over ``target_blocks`` hash blocks and
    each pair is copied into every block, so the scoring join is an equi-join.
    """
    pairs = candidate_pairs(candidates, ckey, cvec, combine=agg)
    pairs = pairs.withColumn("vnorm", V.norm("vector"))
    pairs = pairs.select("*", F.explode(F.sequence(F.lit(0), F.lit(target_blocks - 1))).alias("tblock"))
    t = targets.select(
        F.col(tkey).alias("x"), F.col(tvec).alias("xv"), V.norm(tvec).alias("xnorm"),
        F.pmod(F.xxhash64(F.col(tkey)), F.lit(target_blocks)).alias("tblock"),
    )
    scored = pairs.join(t, "tblock")
    return scored.select(
        "x", "y1", "y2", V.cosine("xv", "vector", F.col("xnorm"), F.col("vnorm")).alias("cos_sim")
    )

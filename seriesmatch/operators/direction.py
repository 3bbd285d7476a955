"""Whether a price rises in a month, as told by page views alone."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmatch.sources.storage import save_table

# Growth of views from month to month, for this month and the two before it.
MONTHS_BACK = 3
# Probabilities stay this far from 0 and 1, so that no outcome counts as impossible.
MARGIN = 1e-6


def monthly_rises(prices: DataFrame) -> DataFrame:
    """``stock, month, rose``: whether the mean of ``price`` over a month's days exceeds that of the month before.

    Months without a price in the month before are left out; a difference below a billionth is none.
    """
    means = prices.groupBy("stock", F.trunc("day", "month").alias("month")).agg(F.avg("price").alias("price"))
    before = means.select("stock", F.add_months("month", 1).alias("month"), F.col("price").alias("before"))
    return means.join(before, ["stock", "month"]).select("stock", "month", (F.col("price") > F.col("before") * (1 + 1e-9)).alias("rose"))


def view_growth(views: DataFrame) -> DataFrame:
    """``article, month, growth_0, growth_1, ...``: how views a day grew up to each month, from -1 to 1.

    ``views`` has one row for each ``article`` and ``day``. Later months have no part in a month's growth.
    """
    month = F.trunc("day", "month").alias("month")
    daily = views.groupBy("article", month).agg((F.sum("views") / F.dayofmonth(F.last_day(F.first("day")))).alias("daily"))
    # Every month's count is also the earlier count of the months after it.
    shared = daily.select("article", "daily", "month", F.explode(F.sequence(F.lit(0), F.lit(MONTHS_BACK))).alias("back")) \
        .withColumn("month", F.add_months("month", F.col("back")))
    count = [F.log1p(F.coalesce(F.sum(F.when(F.col("back") == back, F.col("daily"))), F.lit(0.0))) for back in range(MONTHS_BACK + 1)]
    # Very large jumps say little more than large ones.
    growth = [F.tanh(2 * (count[back] - count[back + 1])).alias(f"growth_{back}") for back in range(MONTHS_BACK)]
    return shared.groupBy("article", "month").agg(*growth)


def rise_chances(links: DataFrame, prices: DataFrame, views: DataFrame, start: str) -> DataFrame:
    """``stock, article, month, rose, p_rose`` for months from ``start`` on, with a model of the months before it.

    ``links`` pairs each ``stock`` with an ``article``. ``p_rose`` follows from the page's views up to the
    month's end. Where earlier months hold no rise or no fall, it is their smoothed share of rises.
    """
    names = [f"growth_{back}" for back in range(MONTHS_BACK)]
    rows = links.join(monthly_rises(prices), "stock").join(view_growth(views), ["article", "month"], "left").fillna(0.0, names)
    rows = save_table(VectorAssembler(inputCols=names, outputCol="features").transform(rows).withColumn("label", F.col("rose").cast("double")), "month-rises")
    earlier, asked = rows.where(F.col("month") < F.lit(start).cast("date")), rows.where(F.col("month") >= F.lit(start).cast("date"))
    known, rises = earlier.agg(F.count("*"), F.count_if("rose")).first()
    if 0 < rises < known:
        asked = LogisticRegression(regParam=0.001).fit(earlier).transform(asked)
        chance = vector_to_array("probability")[1]
    else:
        chance = F.lit((rises + 1) / (known + 2))
    return asked.select("stock", "article", "month", "rose", F.greatest(F.lit(MARGIN), F.least(F.lit(1 - MARGIN), chance)).alias("p_rose"))

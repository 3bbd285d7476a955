"""DuckDB SQL stating what each job returns, used to test the Spark jobs.

Each constant is one query over the tables registered as views under their
own names (``quotes``, ``pageviews``, ``stock_points``, ``article_points``).
The SQL is written for clarity, not speed: pairs are a self-join on
``a.key < b.key`` and every triple is scored by list arithmetic.
"""

from __future__ import annotations

# ------------------------------------------------------------- fragments

_QDAY = ("CASE WHEN regexp_full_match(quote_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') "
         "THEN CAST(try_strptime(quote_date, '%m/%d/%Y') AS DATE) END")
_SDAY = ("CASE WHEN regexp_full_match(stamp, '[0-9]{10}') AND TRY_CAST(substr(stamp, 9, 2) AS INTEGER) "
         "BETWEEN 0 AND 23 THEN CAST(try_strptime(substr(stamp, 1, 8), '%Y%m%d') AS DATE) END")
_ORIGIN = "DATE '2018-04-06'"
_MARKET = "'Nordam_USA-Big500'"


def _rn(day: str) -> str:
    return f"CAST(date_diff('day', {_ORIGIN}, {day}) AS INTEGER)"


def _round5(e: str) -> str:
    # Round the shortest decimal text half-up, as Spark does for doubles.
    return f"CAST(CAST(round(CAST(CAST({e} AS VARCHAR) AS DECIMAL(38, 20)), 5) AS VARCHAR) AS DOUBLE)"


_USABLE = """
usable_{side} AS (
  SELECT {key} AS key, list(CAST({value} AS DOUBLE) ORDER BY rn) AS v
  FROM (SELECT DISTINCT {key}, rn, {value} FROM {table} WHERE {key} IS NOT NULL AND rn BETWEEN 1 AND 1000)
  GROUP BY {key}
  HAVING count(*) = 1000 AND count(DISTINCT rn) = 1000 AND count({value}) = 1000
     AND NOT coalesce(bool_or(isnan(CAST({value} AS DOUBLE))), false))"""

USABLE_STOCKS = _USABLE.format(side="stock", key="stock", value="price", table="stock_points")
USABLE_ARTICLES = _USABLE.format(side="article", key="article", value="views", table="article_points")

_ELEM = {
    "avg": "(a.v[i] + b.v[i]) / 2.0",
    "min": "least(a.v[i], b.v[i])",
    "max": "greatest(a.v[i], b.v[i])",
}


def _pairs(agg: str, src: str = "usable_article") -> str:
    return f"""
pairs_{agg} AS (
  SELECT a.key AS y1, b.key AS y2,
         list_transform(range(1, len(a.v) + 1), lambda i: {_ELEM[agg]}) AS v
  FROM {src} a JOIN {src} b ON a.key < b.key)"""


def _cos(x: str, v: str) -> str:
    return (f"list_dot_product({x}, {v}) / NULLIF(sqrt(list_dot_product({x}, {x})) "
            f"* sqrt(list_dot_product({v}, {v})), 0)")


def _scores(agg: str, targets: str = "usable_stock") -> str:
    return f"""
scores_{agg} AS (
  SELECT t.key AS x, p.y1, p.y2, {_cos('t.v', 'p.v')} AS s
  FROM {targets} t, pairs_{agg} p)"""


def pair_search_sql(agg: str, tau: float, target_filter: str = "") -> str:
    return f"""WITH {USABLE_STOCKS}, {USABLE_ARTICLES}, {_pairs(agg)}, {_scores(agg)}
SELECT x, y1, y2, s AS cos_sim FROM scores_{agg} WHERE s > {tau} {target_filter}"""


# ---------------------------------------------------------- raw-table SQL

MARKET_QUOTES = f"SELECT stock, quote_date, price, volume FROM quotes WHERE contains(stock, {_MARKET})"

_FIRST_STOCKS = f"""
first_stocks AS (
  SELECT stock, CAST(row_number() OVER (ORDER BY stock) AS INTEGER) AS rank
  FROM (SELECT DISTINCT stock FROM quotes WHERE contains(stock, {_MARKET}))
  ORDER BY stock LIMIT 1000)"""

FIRST_N_STOCKS = f"WITH {_FIRST_STOCKS} SELECT stock, rank FROM first_stocks"

_VIEW_POINTS = f"""
view_points AS (
  SELECT article, rn, CAST(coalesce(sum(CASE WHEN views >= 0 THEN views END), 0) AS BIGINT) AS views
  FROM (SELECT article, {_rn(_SDAY)} AS rn, views
        FROM (SELECT DISTINCT article, stamp, views, shard FROM pageviews) WHERE article IS NOT NULL)
  WHERE rn BETWEEN 1 AND 1000
  GROUP BY article, rn)"""

_TOP_ARTICLES = f"""
{_VIEW_POINTS},
top_articles AS (
  SELECT article, total, CAST(row_number() OVER (ORDER BY total DESC, article) AS INTEGER) AS rank
  FROM (SELECT article, CAST(sum(views) AS BIGINT) AS total FROM view_points GROUP BY article)
  ORDER BY total DESC, article LIMIT 1000)"""

MOST_VIEWED_ARTICLES = f"WITH {_TOP_ARTICLES} SELECT article, total, rank FROM top_articles"

STOCK_KEYS = f"""
SELECT stock,
       CASE WHEN len(string_split(stock, '_')) >= 3
            THEN string_split(stock, '_')[1] || '_' || string_split(stock, '_')[2] END AS market,
       count(*) AS lines,
       count(DISTINCT CASE WHEN price IS NOT NULL THEN {_QDAY} END) AS days
FROM quotes WHERE stock IS NOT NULL GROUP BY stock"""

DAILY_PRICES = f"""
SELECT stock, day, max(price) AS price, count(*) AS lines
FROM (SELECT stock, {_QDAY} AS day, price FROM quotes)
WHERE stock IS NOT NULL AND day IS NOT NULL AND price IS NOT NULL
GROUP BY stock, day"""

DAILY_VIEWS = f"""
SELECT article, day, CAST(coalesce(sum(CASE WHEN views >= 0 THEN views END), 0) AS BIGINT) AS views,
       count(*) AS rows
FROM (SELECT article, {_SDAY} AS day, views FROM (SELECT DISTINCT article, stamp, views, shard FROM pageviews))
WHERE article IS NOT NULL AND day IS NOT NULL
GROUP BY article, day"""

_CAL = "(SELECT CAST(r AS INTEGER) AS rn FROM range(-5, 1007) t(r))"

STOCK_DAY_GRID = f"""WITH {_FIRST_STOCKS}
SELECT f.stock, c.rn, CAST({_ORIGIN} + c.rn AS DATE) AS day FROM first_stocks f, {_CAL} c"""

_OBSERVED = f"""
observed AS (
  SELECT stock, {_rn('day')} AS rn, max(price) AS price
  FROM (SELECT stock, {_QDAY} AS day, price FROM quotes)
  WHERE stock IS NOT NULL AND day IS NOT NULL AND price IS NOT NULL
  GROUP BY stock, day)"""

_ALIGNED = f"""{_FIRST_STOCKS}, {_OBSERVED},
aligned AS (
  SELECT f.stock, c.rn, o.price FROM first_stocks f CROSS JOIN {_CAL} c
  LEFT JOIN observed o ON o.stock = f.stock AND o.rn = c.rn)"""

ALIGN_QUOTES = f"WITH {_ALIGNED} SELECT stock, rn, price FROM aligned"

FORWARD_FILL_PRICES = f"""WITH {_ALIGNED}
SELECT stock, rn,
  last_value(price IGNORE NULLS) OVER w AS price,
  CAST(last_value(CASE WHEN price IS NOT NULL THEN rn END IGNORE NULLS) OVER w AS INTEGER) AS from_rn
FROM aligned
WINDOW w AS (PARTITION BY stock ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

BACKWARD_FILL_PRICES = f"""WITH {_ALIGNED}
SELECT stock, rn,
  first_value(price IGNORE NULLS) OVER w AS price,
  CAST(first_value(CASE WHEN price IS NOT NULL THEN rn END IGNORE NULLS) OVER w AS INTEGER) AS from_rn
FROM aligned
WINDOW w AS (PARTITION BY stock ORDER BY rn ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"""


def _interpolated(grid: str) -> str:
    """Interpolation over a ``stock, rn, price`` grid on the padded calendar."""
    line = "vp + (vq - vp) * (rn - p) / (q - p)"
    return f"""
filled AS (
  SELECT stock, rn, price,
    last_value(price IGNORE NULLS) OVER wf AS vp,
    last_value(CASE WHEN price IS NOT NULL THEN rn END IGNORE NULLS) OVER wf AS p,
    first_value(price IGNORE NULLS) OVER wb AS vq,
    first_value(CASE WHEN price IS NOT NULL THEN rn END IGNORE NULLS) OVER wb AS q
  FROM {grid}
  WINDOW wf AS (PARTITION BY stock ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         wb AS (PARTITION BY stock ORDER BY rn ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)),
interpolated AS (
  SELECT stock, rn,
    CASE WHEN price IS NOT NULL THEN price
         WHEN vp IS NULL THEN vq
         WHEN vq IS NULL THEN vp
         ELSE {_round5(line)} END AS price
  FROM filled WHERE rn BETWEEN 1 AND 1000)"""


INTERPOLATE_PRICES = f"""WITH {_OBSERVED},
all_stocks AS (SELECT DISTINCT stock FROM quotes WHERE stock IS NOT NULL),
grid AS (SELECT s.stock, c.rn, o.price FROM all_stocks s CROSS JOIN {_CAL} c
         LEFT JOIN observed o ON o.stock = s.stock AND o.rn = c.rn),
{_interpolated('grid')}
SELECT stock, rn, price FROM interpolated"""

PREPARE_PRICE_SERIES = f"""WITH {_ALIGNED}, {_interpolated('aligned')}
SELECT stock, rn, price FROM interpolated"""

_FIRST_ARTICLES = """
first_articles AS (
  SELECT DISTINCT article FROM pageviews WHERE article IS NOT NULL ORDER BY article LIMIT 1000)"""

_WINDOW = "(SELECT CAST(r AS INTEGER) AS rn FROM range(1, 1001) t(r))"

PREPARE_VIEW_SERIES = f"""WITH {_FIRST_ARTICLES}, {_VIEW_POINTS}
SELECT f.article, c.rn, CAST(coalesce(v.views, 0) AS BIGINT) AS views
FROM first_articles f CROSS JOIN {_WINDOW} c
LEFT JOIN view_points v ON v.article = f.article AND v.rn = c.rn"""

PREPARE_TOP_VIEW_SERIES = f"""WITH {_TOP_ARTICLES}
SELECT f.article, c.rn, CAST(coalesce(v.views, 0) AS BIGINT) AS views
FROM top_articles f CROSS JOIN {_WINDOW} c
LEFT JOIN view_points v ON v.article = f.article AND v.rn = c.rn"""

PREPARED_SERIES_ROUNDTRIP = f"""
SELECT 'stock' AS side, stock AS series, rn, price AS value FROM ({PREPARE_PRICE_SERIES})
UNION ALL
SELECT 'article' AS side, article AS series, rn, CAST(views AS DOUBLE) AS value FROM ({PREPARE_VIEW_SERIES})"""

GAP_REPORT = f"""WITH {_OBSERVED},
all_stocks AS (SELECT DISTINCT stock FROM quotes WHERE stock IS NOT NULL),
win AS (SELECT stock, rn FROM observed WHERE rn BETWEEN 1 AND 1000),
bounded AS (SELECT stock, rn FROM win UNION ALL SELECT stock, 0 FROM all_stocks
            UNION ALL SELECT stock, 1001 FROM all_stocks),
gaps AS (SELECT stock, lead(rn) OVER (PARTITION BY stock ORDER BY rn) - rn - 1 AS gap FROM bounded)
SELECT s.stock,
       CAST((SELECT count(*) FROM win w WHERE w.stock = s.stock) AS INTEGER) AS observed,
       CAST((SELECT max(gap) FROM gaps g WHERE g.stock = s.stock) AS INTEGER) AS longest_gap
FROM all_stocks s"""

VIEW_COVERAGE_REPORT = f"""WITH {_FIRST_ARTICLES}, {_VIEW_POINTS},
seen AS (SELECT article, rn FROM view_points WHERE views > 0),
bounded AS (SELECT f.article, s.rn FROM first_articles f JOIN seen s USING (article)
            UNION ALL SELECT article, 0 FROM first_articles UNION ALL SELECT article, 1001 FROM first_articles),
gaps AS (SELECT article, lead(rn) OVER (PARTITION BY article ORDER BY rn) - rn - 1 AS gap FROM bounded)
SELECT f.article,
       CAST((SELECT count(*) FROM seen s WHERE s.article = f.article) AS INTEGER) AS viewed,
       CAST(1000 - (SELECT count(*) FROM seen s WHERE s.article = f.article) AS INTEGER) AS zero,
       CAST((SELECT max(gap) FROM gaps g WHERE g.article = f.article) AS INTEGER) AS longest_zero_run
FROM first_articles f"""

PARSE_QUOTES = f"SELECT stock, {_QDAY} AS day, price, volume FROM quotes"

PARSE_PAGEVIEWS = f"""
SELECT article, {_SDAY} AS day,
       CASE WHEN {_SDAY} IS NOT NULL THEN CAST(substr(stamp, 9, 2) AS INTEGER) END AS hour, views, shard
FROM pageviews"""

QUOTE_QUARANTINE = f"""
SELECT * FROM (
  SELECT stock, quote_date, price, volume,
    CASE WHEN stock IS NULL THEN 'no_stock'
         WHEN ({_QDAY}) IS NULL THEN 'bad_date'
         WHEN price IS NULL THEN 'no_price'
         WHEN price <= 0 OR isnan(price) THEN 'bad_price' END AS reason
  FROM quotes) WHERE reason IS NOT NULL"""

PAGEVIEW_QUARANTINE = f"""
SELECT * FROM (
  SELECT article, stamp, views, shard,
    CASE WHEN article IS NULL THEN 'no_article'
         WHEN ({_SDAY}) IS NULL THEN 'bad_stamp'
         WHEN views IS NULL THEN 'no_views'
         WHEN views < 0 THEN 'bad_views' END AS reason
  FROM pageviews) WHERE reason IS NOT NULL"""

DEDUPE_QUOTES = f"SELECT DISTINCT stock, {_QDAY} AS day, price, volume FROM quotes"

DEDUPE_PAGEVIEWS = "SELECT DISTINCT article, stamp, views, shard FROM pageviews"

VALID_DISTINCT_QUOTES = f"""
SELECT DISTINCT stock, day, price, volume
FROM (SELECT stock, {_QDAY} AS day, price, volume FROM quotes)
WHERE stock IS NOT NULL AND day IS NOT NULL AND price IS NOT NULL AND price > 0 AND NOT isnan(price)"""

QUOTE_CONFLICTS = f"""
SELECT stock, day, count(DISTINCT price) AS prices, count(*) AS lines, min(price) AS low, max(price) AS high
FROM (SELECT stock, {_QDAY} AS day, price FROM quotes)
WHERE stock IS NOT NULL AND day IS NOT NULL AND price IS NOT NULL
GROUP BY stock, day HAVING count(DISTINCT price) >= 2"""

PAGEVIEW_CONFLICTS = """
SELECT article, stamp, shard, count(DISTINCT views) AS counts, min(views) AS low, max(views) AS high
FROM pageviews WHERE article IS NOT NULL AND views IS NOT NULL
GROUP BY article, stamp, shard HAVING count(DISTINCT views) >= 2"""

PRICE_PRECISION_CHECK = """
SELECT stock, count(*) AS priced,
       CAST(sum(CASE WHEN length(split_part(CAST(price AS VARCHAR), '.', 2)) > 5 THEN 1 ELSE 0 END) AS BIGINT)
         AS over_precise
FROM quotes WHERE stock IS NOT NULL AND price IS NOT NULL AND NOT isnan(price) AND NOT isinf(price)
GROUP BY stock"""

VARIANT_TITLES = r"""
WITH keys AS (
  SELECT article, count(*) AS rows FROM pageviews WHERE article IS NOT NULL GROUP BY article),
canon AS (
  SELECT article, rows,
         replace(regexp_replace(nfc_normalize(article), '^\s+|\s+$', '', 'g'), ' ', '_') AS t FROM keys),
named AS (SELECT article, rows, upper(substr(t, 1, 1)) || substr(t, 2) AS canonical FROM canon)
SELECT article, canonical, rows FROM named
WHERE canonical IN (SELECT canonical FROM named GROUP BY canonical HAVING count(*) > 1)"""

# --------------------------------------------------------- delivered series

PRICE_VECTORS = f"WITH {USABLE_STOCKS} SELECT key AS stock, v AS prices FROM usable_stock"

VIEW_VECTORS = f"WITH {USABLE_ARTICLES} SELECT key AS article, v AS views FROM usable_article"

PREFIX_PRICE_VECTORS = f"""WITH {USABLE_STOCKS}
SELECT key AS stock, CAST(r AS INTEGER) AS rn, v[1:r] AS prefix FROM usable_stock, range(1, 1001) t(r)"""

NUMBER_SERIES = f"""WITH {USABLE_ARTICLES}
SELECT key AS article, row_number() OVER (ORDER BY key) - 1 AS id FROM usable_article"""

PAIR_IDS = f"""WITH {USABLE_ARTICLES},
ids AS (SELECT key, row_number() OVER (ORDER BY key) - 1 AS id, count(*) OVER () AS n FROM usable_article)
SELECT a.key AS y1, b.key AS y2, CAST(a.id * (2 * a.n - a.id - 1) / 2 + (b.id - a.id - 1) AS BIGINT) AS pair_id
FROM ids a JOIN ids b ON a.id < b.id"""

SERIES_NORMS = f"""WITH {USABLE_STOCKS}, {USABLE_ARTICLES}
SELECT 'stock' AS side, key AS series, sqrt(list_dot_product(v, v)) AS norm FROM usable_stock
UNION ALL
SELECT 'article' AS side, key AS series, sqrt(list_dot_product(v, v)) AS norm FROM usable_article"""

ARTICLE_PAIRS = f"""WITH {USABLE_ARTICLES}
SELECT a.key AS y1, b.key AS y2 FROM usable_article a JOIN usable_article b ON a.key < b.key"""


def _pair_vectors(agg: str) -> str:
    return f"WITH {USABLE_ARTICLES}, {_pairs(agg)} SELECT y1, y2, v AS vector FROM pairs_{agg}"


PAIR_VECTORS_AVG = _pair_vectors("avg")
PAIR_VECTORS_MIN = _pair_vectors("min")
PAIR_VECTORS_MAX = _pair_vectors("max")

_INTAKE = """
SELECT '{side}' AS side, d.key AS series, d.rows,
       r.reason IS NULL AS usable, r.reason
FROM (SELECT {key} AS key, count(*) AS rows FROM {table} WHERE {key} IS NOT NULL GROUP BY {key}) d
LEFT JOIN (
  SELECT key,
    CASE WHEN count(*) > count(DISTINCT rn) THEN 'conflict'
         WHEN count(DISTINCT rn) < 1000 THEN 'missing'
         WHEN count(*) > count(value) THEN 'null'
         WHEN coalesce(bool_or(isnan(CAST(value AS DOUBLE))), false) THEN 'nan' END AS reason
  FROM (SELECT DISTINCT {key} AS key, rn, {value} AS value FROM {table}
        WHERE {key} IS NOT NULL AND rn BETWEEN 1 AND 1000)
  GROUP BY key) r ON r.key = d.key"""

DELIVERED_SERIES_INTAKE = (
    _INTAKE.format(side="stock", key="stock", value="price", table="stock_points")
    + "\nUNION ALL\n"
    + _INTAKE.format(side="article", key="article", value="views", table="article_points")
)

# ------------------------------------------------------------------ search

AVG_PAIR_SEARCH = pair_search_sql("avg", 0.994)
MIN_PAIR_SEARCH = pair_search_sql("min", 0.997)
MAX_PAIR_SEARCH = pair_search_sql("max", 0.993555)
SQL_PAIR_SEARCH = MIN_PAIR_SEARCH
MARKET_PAIR_SEARCH = pair_search_sql("avg", 0.994, f"AND contains(x, {_MARKET})")

TRIPLE_SCORES = f"""WITH {USABLE_STOCKS}, {USABLE_ARTICLES}, {_pairs('avg')}, {_scores('avg')}
SELECT x, y1, y2, s AS cos_sim FROM scores_avg"""

SINGLE_ARTICLE_SEARCH = f"""WITH {USABLE_STOCKS}, {USABLE_ARTICLES}
SELECT * FROM (SELECT t.key AS x, c.key AS y, {_cos('t.v', 'c.v')} AS cos_sim
               FROM usable_stock t, usable_article c) WHERE cos_sim > 0.99"""

MULTI_AGGREGATE_SEARCH = f"""WITH {USABLE_STOCKS}, {USABLE_ARTICLES},
{_pairs('avg')}, {_pairs('min')}, {_pairs('max')},
{_scores('avg')}, {_scores('min')}, {_scores('max')}
SELECT a.x, a.y1, a.y2, a.s AS avg_sim, mi.s AS min_sim, ma.s AS max_sim
FROM scores_avg a JOIN scores_min mi USING (x, y1, y2) JOIN scores_max ma USING (x, y1, y2)
WHERE a.s > 0.9946 OR mi.s > 0.9974 OR ma.s > 0.993555"""

_RANKED = f"""WITH {USABLE_STOCKS}, {USABLE_ARTICLES}, {_pairs('avg')}, {_scores('avg')},
ranked AS (SELECT x, y1, y2, s, row_number() OVER (PARTITION BY x ORDER BY s DESC, y1, y2) AS rank
           FROM scores_avg WHERE s IS NOT NULL)"""

BEST_PAIR_PER_TARGET = f"{_RANKED} SELECT x, y1, y2, s AS cos_sim FROM ranked WHERE rank = 1"

TOP_K_PAIRS_PER_TARGET = f"""{_RANKED}
SELECT x, CAST(rank AS INTEGER) AS rank, y1, y2, s AS cos_sim FROM ranked WHERE rank <= 10"""

MATCH_SUMMARY_PER_TARGET = f"""WITH m AS ({AVG_PAIR_SEARCH}),
sides AS (SELECT x, y1 AS y FROM m UNION SELECT x, y2 AS y FROM m)
SELECT x, count(*) AS matches, max(cos_sim) AS best,
       (SELECT count(DISTINCT y) FROM sides s WHERE s.x = m.x) AS pages
FROM m GROUP BY x"""

ARTICLE_MATCH_COUNTS = f"""WITH m AS ({AVG_PAIR_SEARCH}),
sides AS (SELECT x, y1 AS article FROM m UNION ALL SELECT x, y2 AS article FROM m)
SELECT article, count(*) AS matches, count(DISTINCT x) AS stocks FROM sides GROUP BY article"""

MARKET_MATCH_COUNTS = f"""WITH m AS ({AVG_PAIR_SEARCH}),
keyed AS (SELECT CASE WHEN len(string_split(x, '_')) >= 3
                      THEN string_split(x, '_')[1] || '_' || string_split(x, '_')[2] END AS market, * FROM m),
sides AS (SELECT market, x, y1 AS page FROM keyed UNION ALL SELECT market, x, y2 AS page FROM keyed)
SELECT market, CAST(count(*) / 2 AS BIGINT) AS matches, count(DISTINCT x) AS stocks,
       count(DISTINCT page) AS pages
FROM sides GROUP BY market"""

_ALL_SCORES = f"""WITH {USABLE_STOCKS}, {USABLE_ARTICLES},
{_pairs('avg')}, {_pairs('min')}, {_pairs('max')},
{_scores('avg')}, {_scores('min')}, {_scores('max')},
all_scores AS (SELECT 'avg' AS agg, s FROM scores_avg UNION ALL SELECT 'min', s FROM scores_min
               UNION ALL SELECT 'max', s FROM scores_max)"""

THRESHOLD_SWEEP = f"""{_ALL_SCORES},
taus AS (SELECT * FROM (VALUES (0.99), (0.993), (0.993555), (0.994), (0.9946), (0.997), (0.9974)) t(tau)),
aggs AS (SELECT * FROM (VALUES ('avg'), ('min'), ('max')) a(agg))
SELECT a.agg, CAST(t.tau AS DOUBLE) AS tau,
       (SELECT count(*) FROM all_scores s WHERE s.agg = a.agg AND s.s > t.tau) AS matches
FROM aggs a, taus t"""

TUNE_THRESHOLD_FOR_K = f"""{_ALL_SCORES},
ranked AS (SELECT agg, s, row_number() OVER (PARTITION BY agg ORDER BY s DESC) AS r
           FROM all_scores WHERE s IS NOT NULL),
aggs AS (SELECT * FROM (VALUES ('avg'), ('min'), ('max')) a(agg))
SELECT a.agg, 1000 AS k, r.s AS tau FROM aggs a LEFT JOIN ranked r ON r.agg = a.agg AND r.r = 1000"""

# -------------------------------------------------------- from raw data


def raw_search_sql(agg: str, tau: float) -> str:
    return f"""WITH
prices AS ({PREPARE_PRICE_SERIES}),
views AS ({PREPARE_VIEW_SERIES}),
usable_stock AS (SELECT stock AS key, list(price ORDER BY rn) AS v FROM prices GROUP BY stock
                 HAVING count(price) = 1000),
usable_article AS (SELECT article AS key, list(CAST(views AS DOUBLE) ORDER BY rn) AS v FROM views
                   GROUP BY article HAVING count(views) = 1000),
{_pairs(agg)}, {_scores(agg)}
SELECT x, y1, y2, s AS cos_sim FROM scores_{agg} WHERE s > {tau}"""


RAW_TO_MATCHES = raw_search_sql("avg", 0.994)
RAW_MIN_SEARCH = raw_search_sql("min", 0.997)
RAW_MAX_SEARCH = raw_search_sql("max", 0.993555)


# ------------------------------------------------- dated feeds and companies

_FEED = f"feed AS (SELECT delivered, stock, {_QDAY} AS day, price, volume FROM quote_feed WHERE stock IS NOT NULL AND {_QDAY} IS NOT NULL)"

PRICE_REVISION_HISTORY = f"""WITH {_FEED},
prices AS (SELECT stock, day, delivered, max(price) AS price FROM feed WHERE price IS NOT NULL AND NOT isnan(price) GROUP BY ALL),
changes AS (SELECT * FROM prices
            QUALIFY lag(price) OVER (PARTITION BY stock, day ORDER BY delivered) IS DISTINCT FROM price)
SELECT stock, day, price, delivered AS known_from,
       lead(delivered) OVER (PARTITION BY stock, day ORDER BY delivered) AS known_until FROM changes"""

LATE_FEED_LINES = f"""WITH {_FEED},
days AS (SELECT DISTINCT day AS d FROM feed),
deliveries AS (SELECT a.delivered, max(b.last) AS newest
               FROM (SELECT DISTINCT delivered FROM feed) a
               JOIN (SELECT delivered, max(day) AS last FROM feed GROUP BY delivered) b ON b.delivered < a.delivered
               GROUP BY a.delivered),
behind AS (SELECT delivered, day, newest, CAST(count(*) AS INTEGER) AS behind
           FROM (SELECT DISTINCT delivered, day FROM feed) JOIN deliveries USING (delivered)
           JOIN days ON d > day AND d <= newest GROUP BY ALL)
SELECT delivered, stock, day, price, volume, newest, behind FROM feed JOIN behind USING (delivered, day) WHERE behind > 3"""

COMPANY_PAGE_FOLLOWING = f"""WITH
companies AS (SELECT DISTINCT stock, array_to_string(string_split(stock, '_')[3:], '_') AS company FROM quotes
              WHERE len(string_split(stock, '_')) >= 3),
titles AS (SELECT DISTINCT article, replace(left(article, len(article) - 10), '_', ' ') AS name FROM pageviews
           WHERE suffix(article, '_(company)') AND len(article) > 10),
links AS (SELECT stock, article FROM companies JOIN titles
          ON company = name OR starts_with(company, name || ' ') OR starts_with(company, name || ',')),
prices AS ({INTERPOLATE_PRICES}), {_VIEW_POINTS},
x AS (SELECT stock, count(price) = 1000 AND NOT bool_or(isnan(price)) AS whole, sqrt(sum(price * price)) AS size FROM prices GROUP BY stock),
y AS (SELECT article, sqrt(sum(CAST(views AS DOUBLE) * views)) AS size FROM view_points GROUP BY article),
products AS (SELECT stock, article, sum(price * views) AS product
             FROM links JOIN view_points USING (article) JOIN prices USING (stock, rn) GROUP BY ALL)
SELECT stock, article, CASE WHEN x.whole AND x.size * y.size > 0 THEN product / (x.size * y.size) END AS cos_sim
FROM links LEFT JOIN products USING (stock, article) LEFT JOIN x USING (stock) LEFT JOIN y USING (article)"""

# ------------------------------------------------------- further searches

BEST_PAIR_PER_TARGET_MIN = f"""WITH {USABLE_STOCKS},
{USABLE_ARTICLES.replace("FROM article_points", "FROM (FROM article_points UNION ALL FROM quiet_points)")}, {_pairs('min')}, {_scores('min')}
SELECT x, y1, y2, s AS cos_sim FROM scores_min WHERE s IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY x ORDER BY round(s, 9) DESC, y1, y2) = 1"""

RELATED_PAGES = f"""WITH {USABLE_ARTICLES},
scored AS (SELECT a.key AS article, b.key AS partner, {_cos('a.v', 'b.v')} AS cos_sim
           FROM usable_article a JOIN usable_article b ON a.key != b.key)
SELECT article, CAST(row_number() OVER (PARTITION BY article ORDER BY round(cos_sim, 9) DESC, partner) AS INTEGER) AS rank, partner, cos_sim
FROM scored WHERE cos_sim IS NOT NULL QUALIFY rank <= 10"""

SCORE_HISTOGRAM_PER_TARGET = f"""WITH {USABLE_STOCKS}, {USABLE_ARTICLES}, {_pairs('avg')}, {_scores('avg')}
SELECT x, CAST(greatest(-1000, least(999, floor(s * 1000))) AS INTEGER) AS bin, count(*) AS pairs
FROM scores_avg WHERE s IS NOT NULL GROUP BY ALL"""

LEAD_LAG_SEARCH = f"""WITH {USABLE_STOCKS}, {USABLE_ARTICLES},
moved AS (SELECT x.key AS x, y.key AS y, CAST(shift AS INTEGER) AS shift, x.v[31:970] AS a, y.v[31 - shift:970 - shift] AS b
          FROM usable_stock x, usable_article y, range(-30, 31) t(shift)),
scored AS (SELECT x, y, shift, {_cos('a', 'b')} AS cos_sim FROM moved)
SELECT x, y, shift, cos_sim FROM scored WHERE cos_sim IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY x ORDER BY round(cos_sim, 9) DESC, abs(shift), shift, y) = 1"""

MATCH_HOLDOUT_CHECK = f"""WITH {USABLE_STOCKS}, {USABLE_ARTICLES}, {_pairs('avg')},
scored AS (SELECT x.key AS x, y1, y2, {_cos('x.v[1:800]', 'p.v[1:800]')} AS fit_sim, {_cos('x.v[801:1000]', 'p.v[801:1000]')} AS test_sim
           FROM usable_stock x, pairs_avg p)
SELECT x, y1, y2, fit_sim, test_sim FROM scored WHERE fit_sim > 0.994"""


# ---------------------------------------------------- reports over raw rows

PRICES_AS_KNOWN = f"""WITH history AS ({PRICE_REVISION_HISTORY}),
dates AS (SELECT CAST(unnest(generate_series(min(delivered), max(delivered), INTERVAL 1 DAY)) AS DATE) AS known_on FROM quote_feed)
SELECT stock, known_on, day, price FROM dates JOIN history
  ON day <= known_on AND known_from <= known_on AND coalesce(known_until > known_on, true)
QUALIFY row_number() OVER (PARTITION BY stock, known_on ORDER BY day DESC) = 1"""

VIEW_BURSTS = f"""WITH daily AS ({DAILY_VIEWS}),
past AS (SELECT *, min(day) OVER (PARTITION BY article) AS oldest,
                coalesce(sum(CAST(views AS HUGEINT)) OVER month, 0) AS s, coalesce(sum(CAST(views AS HUGEINT) * views) OVER month, 0) AS q
         FROM daily WINDOW month AS (PARTITION BY article ORDER BY day RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)),
hot AS (SELECT article, day FROM past
        WHERE day - oldest >= 28 AND 28 * views - s > 84 AND (28 * views - s) * (28 * views - s) > 9 * (28 * q - s * s)),
marked AS (SELECT *, coalesce(day - lag(day) OVER (PARTITION BY article ORDER BY day) > 7, true) AS starts FROM hot),
numbered AS (SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY article ORDER BY day) AS spell FROM marked),
spells AS (SELECT article, min(day) AS first_day, max(day) AS last_day, CAST(count(*) AS INTEGER) AS hot_days FROM numbered GROUP BY article, spell)
SELECT s.article, first_day, last_day, hot_days, CAST(sum(views) AS BIGINT) AS views,
       first(day ORDER BY views DESC, day) AS peak_day
FROM spells s JOIN daily d ON d.article = s.article AND day BETWEEN first_day AND last_day GROUP BY ALL"""

WEEKLY_VIEW_SHAPES = f"""WITH {_VIEW_POINTS},
weeks AS (SELECT article, (rn - 3) // 7 AS week, sum(views) AS total FROM view_points WHERE rn BETWEEN 3 AND 996 GROUP BY ALL HAVING total > 0),
days AS (SELECT article, week, d, total, coalesce(views, 0) AS views
         FROM weeks CROSS JOIN range(7) t(d) LEFT JOIN view_points USING (article) WHERE rn = 3 + 7 * week + d
         UNION ALL
         SELECT article, week, d, total, 0 FROM weeks CROSS JOIN range(7) t(d)
         WHERE NOT EXISTS (FROM view_points v WHERE v.article = weeks.article AND v.rn = 3 + 7 * week + d)),
shapes AS (SELECT article, week, string_agg(CASE WHEN 28 * views > 5 * total THEN 'H' WHEN 28 * views < 3 * total THEN 'L' ELSE 'M' END, '' ORDER BY d) AS shape
           FROM days GROUP BY ALL)
SELECT shape, count(*) AS weeks, count(DISTINCT article) AS pages FROM shapes GROUP BY shape HAVING pages >= 2"""

SITE_RELATED_PAGES = f"""WITH {_VIEW_POINTS},
sizes AS (SELECT article, sqrt(sum(CAST(views AS DOUBLE) * views)) AS size FROM view_points GROUP BY article),
products AS (SELECT a.article, b.article AS partner, sum(CAST(a.views AS DOUBLE) * b.views) AS product
             FROM view_points a JOIN view_points b ON a.rn = b.rn AND a.article != b.article WHERE a.views > 0 AND b.views > 0 GROUP BY ALL),
scored AS (SELECT p.article, partner, product / (a.size * b.size) AS cos_sim
           FROM products p JOIN sizes a ON a.article = p.article JOIN sizes b ON b.article = partner)
SELECT article, partner, CAST(row_number() OVER (PARTITION BY article ORDER BY round(cos_sim, 9) DESC, partner) AS INTEGER) AS rank, cos_sim
FROM scored QUALIFY rank <= 10"""


CLOSED_DAILY_VIEWS = f"""WITH feed AS (SELECT delivered, article, stamp, {_SDAY} AS day, views, shard FROM view_feed WHERE article IS NOT NULL AND {_SDAY} IS NOT NULL),
closed AS (SELECT d.day, min(f.delivered) AS closed FROM (SELECT DISTINCT day FROM feed) d JOIN (SELECT DISTINCT delivered, day FROM feed) f ON f.day >= d.day + 3 GROUP BY d.day)
SELECT article, day, CAST(coalesce(sum(views) FILTER (views >= 0), 0) AS BIGINT) AS views
FROM (SELECT DISTINCT article, stamp, day, views, shard FROM feed JOIN closed USING (day) WHERE delivered <= closed) GROUP BY article, day"""


def _view_run(name: str, rows: str) -> str:
    return f"""
{name} AS (
  WITH kept AS (SELECT DISTINCT article, stamp, views, shard FROM view_feed WHERE article IS NOT NULL AND {rows}),
  keys AS (SELECT DISTINCT article FROM kept ORDER BY article LIMIT 1000),
  days AS (SELECT DATE '2021-01-18' + CAST(d AS INTEGER) AS day FROM range(7) t(d))
  SELECT article, day, CAST(coalesce(sum(views) FILTER (views >= 0), 0) AS BIGINT) AS views
  FROM keys CROSS JOIN days LEFT JOIN (SELECT article, {_SDAY} AS day, views FROM kept) USING (article, day) GROUP BY ALL)"""


VIEW_RUN_CHANGES = f"""WITH {_view_run('early', "delivered <= DATE '2021-01-25'")}, {_view_run('late', 'true')}
SELECT article, day, CASE WHEN e.views IS NULL THEN 'added' WHEN l.views IS NULL THEN 'removed' ELSE 'changed' END AS change,
       e.views AS before, l.views AS after
FROM early e FULL JOIN late l USING (article, day) WHERE e.views IS DISTINCT FROM l.views"""

FILL_METHOD_CHECK = f"""WITH prices AS (SELECT *, row_number() OVER (PARTITION BY stock ORDER BY day) AS i
  FROM ({DAILY_PRICES.replace('price IS NOT NULL', 'price > 0 AND isfinite(price)')})),
found AS (SELECT CAST(n AS INTEGER) AS hidden, t.price, p.price AS earlier,
                 {_round5('p.price + (q.price - p.price) * (t.day - p.day) / (q.day - p.day)')} AS line
          FROM range(1, 6) r(n) JOIN prices p ON true JOIN prices q ON q.stock = p.stock AND q.i = p.i + n + 1
          JOIN prices t ON t.stock = p.stock AND t.i > p.i AND t.i < q.i)
SELECT hidden, method, count(*) AS estimates, avg(abs(estimate - price) / price) AS mean_error, max(abs(estimate - price) / price) AS max_error
FROM (SELECT hidden, price, 'linear' AS method, line AS estimate FROM found UNION ALL SELECT hidden, price, 'forward', earlier FROM found)
GROUP BY hidden, method"""


def oracle_queries() -> dict[str, str]:
    """Query name to DuckDB SQL, for every job whose result SQL can state."""
    return {
        "market_quotes": MARKET_QUOTES,
        "first_n_stocks": FIRST_N_STOCKS,
        "most_viewed_articles": MOST_VIEWED_ARTICLES,
        "stock_keys": STOCK_KEYS,
        "daily_prices": DAILY_PRICES,
        "daily_views": DAILY_VIEWS,
        "stock_day_grid": STOCK_DAY_GRID,
        "align_quotes": ALIGN_QUOTES,
        "gap_report": GAP_REPORT,
        "prepared_series_roundtrip": PREPARED_SERIES_ROUNDTRIP,
        "view_coverage_report": VIEW_COVERAGE_REPORT,
        "forward_fill_prices": FORWARD_FILL_PRICES,
        "backward_fill_prices": BACKWARD_FILL_PRICES,
        "interpolate_prices": INTERPOLATE_PRICES,
        "price_vectors": PRICE_VECTORS,
        "view_vectors": VIEW_VECTORS,
        "prefix_price_vectors": PREFIX_PRICE_VECTORS,
        "number_series": NUMBER_SERIES,
        "pair_ids": PAIR_IDS,
        "series_norms": SERIES_NORMS,
        "article_pairs": ARTICLE_PAIRS,
        "parse_quotes": PARSE_QUOTES,
        "parse_pageviews": PARSE_PAGEVIEWS,
        "quote_quarantine": QUOTE_QUARANTINE,
        "pageview_quarantine": PAGEVIEW_QUARANTINE,
        "dedupe_quotes": DEDUPE_QUOTES,
        "dedupe_pageviews": DEDUPE_PAGEVIEWS,
        "quote_conflicts": QUOTE_CONFLICTS,
        "pageview_conflicts": PAGEVIEW_CONFLICTS,
        "price_precision_check": PRICE_PRECISION_CHECK,
        "variant_titles": VARIANT_TITLES,
        "prepare_price_series": PREPARE_PRICE_SERIES,
        "prepare_view_series": PREPARE_VIEW_SERIES,
        "prepare_top_view_series": PREPARE_TOP_VIEW_SERIES,
        "avg_pair_search": AVG_PAIR_SEARCH,
        "min_pair_search": MIN_PAIR_SEARCH,
        "max_pair_search": MAX_PAIR_SEARCH,
        "raw_to_matches": RAW_TO_MATCHES,
        "raw_min_search": RAW_MIN_SEARCH,
        "raw_max_search": RAW_MAX_SEARCH,
        "delivered_series_intake": DELIVERED_SERIES_INTAKE,
        "sql_pair_search": SQL_PAIR_SEARCH,
        "pair_vectors_avg": PAIR_VECTORS_AVG,
        "pair_vectors_min": PAIR_VECTORS_MIN,
        "pair_vectors_max": PAIR_VECTORS_MAX,
        "triple_scores": TRIPLE_SCORES,
        "single_article_search": SINGLE_ARTICLE_SEARCH,
        "multi_aggregate_search": MULTI_AGGREGATE_SEARCH,
        "market_pair_search": MARKET_PAIR_SEARCH,
        "best_pair_per_target": BEST_PAIR_PER_TARGET,
        "top_k_pairs_per_target": TOP_K_PAIRS_PER_TARGET,
        "match_summary_per_target": MATCH_SUMMARY_PER_TARGET,
        "article_match_counts": ARTICLE_MATCH_COUNTS,
        "market_match_counts": MARKET_MATCH_COUNTS,
        "threshold_sweep": THRESHOLD_SWEEP,
        "tune_threshold_for_k": TUNE_THRESHOLD_FOR_K,
        "price_revision_history": PRICE_REVISION_HISTORY,
        "company_page_following": COMPANY_PAGE_FOLLOWING,
        "best_pair_per_target_min": BEST_PAIR_PER_TARGET_MIN,
        "related_pages": RELATED_PAGES,
        "score_histogram_per_target": SCORE_HISTOGRAM_PER_TARGET,
        "lead_lag_search": LEAD_LAG_SEARCH,
        "match_holdout_check": MATCH_HOLDOUT_CHECK,
        "prices_as_known": PRICES_AS_KNOWN,
        "fill_method_check": FILL_METHOD_CHECK,
    }

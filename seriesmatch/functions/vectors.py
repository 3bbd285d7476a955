"""Vector arithmetic as Spark Column expressions and as SQL functions.

Series vectors are ``array<double>`` columns. Everything here is a built-in
higher-order function, so it runs in the JVM next to the data: no Python
worker and no per-row serialisation. Two-vector functions refuse vectors of
different lengths instead of padding the shorter one with NULLs.

``register_sql_functions`` exposes the same expressions to SQL text as
temporary SQL functions, so a query written in SQL can combine and score
vectors without any Python UDF.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

Combiner = Callable[[Column, Column], Column]

# Element-wise combinations of two series, by name.
COMBINERS: dict[str, Combiner] = {
    "avg": lambda p, q: (p + q) / F.lit(2.0),
    "min": lambda p, q: F.least(p, q),
    "max": lambda p, q: F.greatest(p, q),
}


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _same_length(a: Column, b: Column, value: Column) -> Column:
    return F.when(F.size(a) == F.size(b), value).otherwise(
        F.raise_error(F.lit("vectors of different lengths"))
    )


def combine(a: Column | str, b: Column | str, how: str | Combiner = "avg") -> Column:
    """Element-wise combination of two equally long vectors."""
    fn = COMBINERS[how] if isinstance(how, str) else how
    a, b = _c(a), _c(b)
    return _same_length(a, b, F.zip_with(a, b, fn))


def dot(a: Column | str, b: Column | str) -> Column:
    """Dot product of two equally long vectors."""
    a, b = _c(a), _c(b)
    prods = F.zip_with(a, b, lambda p, q: p * q)
    return _same_length(a, b, F.aggregate(prods, F.lit(0.0), lambda s, e: s + e))


def norm(a: Column | str) -> Column:
    """Euclidean length."""
    a = _c(a)
    return F.sqrt(F.aggregate(a, F.lit(0.0), lambda s, e: s + e * e))


def cosine(a: Column | str, b: Column | str, norm_a: Column | None = None,
           norm_b: Column | None = None) -> Column:
    """``dot(a, b) / (|a| |b|)``; NULL when either vector is all zeros.

    Pass precomputed norms to avoid recomputing them per row.
    """
    na = norm(a) if norm_a is None else norm_a
    nb = norm(b) if norm_b is None else norm_b
    den = na * nb
    return F.when(den != 0, dot(a, b) / den)


# SQL functions over array<double>; each two-vector function raises on a
# length mismatch. Names are prefixed to avoid clashing with built-ins.
_SQL_FUNCTIONS = {
    "series_max": (
        "a ARRAY<DOUBLE>, b ARRAY<DOUBLE>", "ARRAY<DOUBLE>",
        "CASE WHEN size(a) = size(b) THEN zip_with(a, b, (p, q) -> greatest(p, q)) "
        "ELSE raise_error('vectors of different lengths') END",
    ),
    "series_min": (
        "a ARRAY<DOUBLE>, b ARRAY<DOUBLE>", "ARRAY<DOUBLE>",
        "CASE WHEN size(a) = size(b) THEN zip_with(a, b, (p, q) -> least(p, q)) "
        "ELSE raise_error('vectors of different lengths') END",
    ),
    "series_avg": (
        "a ARRAY<DOUBLE>, b ARRAY<DOUBLE>", "ARRAY<DOUBLE>",
        "CASE WHEN size(a) = size(b) THEN zip_with(a, b, (p, q) -> (p + q) / 2.0D) "
        "ELSE raise_error('vectors of different lengths') END",
    ),
    "series_norm": (
        "a ARRAY<DOUBLE>", "DOUBLE",
        "sqrt(aggregate(a, 0.0D, (s, e) -> s + e * e))",
    ),
    "series_dot": (
        "a ARRAY<DOUBLE>, b ARRAY<DOUBLE>", "DOUBLE",
        "CASE WHEN size(a) = size(b) THEN aggregate(zip_with(a, b, (p, q) -> p * q), 0.0D, (s, e) -> s + e) "
        "ELSE raise_error('vectors of different lengths') END",
    ),
    "series_cosine": (
        "a ARRAY<DOUBLE>, b ARRAY<DOUBLE>, norm_a DOUBLE, norm_b DOUBLE", "DOUBLE",
        "CASE WHEN norm_a * norm_b != 0 THEN series_dot(a, b) / (norm_a * norm_b) END",
    ),
}


def register_sql_functions(spark: SparkSession) -> list[str]:
    """Create the temporary SQL functions ``series_max/min/avg/norm/dot/cosine``."""
    for name, (params, returns, body) in _SQL_FUNCTIONS.items():
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {returns} RETURN {body}"
        )
    return list(_SQL_FUNCTIONS)

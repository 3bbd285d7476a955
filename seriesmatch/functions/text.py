"""Text helpers for page titles."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


def canonical(title: str | None) -> str | None:
    """NFC form, outer white space removed, spaces as underscores, first letter upper-cased."""
    if title is None:
        return None
    t = unicodedata.normalize("NFC", title).strip().replace(" ", "_")
    return t[:1].upper() + t[1:]


@pandas_udf(T.StringType())
def canonical_title(titles: pd.Series) -> pd.Series:
    """Vectorised ``canonical`` over Arrow batches (Spark has no NFC function)."""
    return titles.map(canonical)

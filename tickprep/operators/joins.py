"""Joins against small per-key tables, broadcast only behind a proven row bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickprep.session import broadcast_row_limit


def bounded_broadcast(df: DataFrame, row_bound: int | None) -> DataFrame:
    """Mark ``df`` for broadcast when ``row_bound`` proves it small enough.

    ``row_bound`` is an upper bound on the rows of ``df`` that the caller derives from
    cheap facts (symbols in the feed, pairs listed, days spanned).  Without a bound, or
    above the limit, ``df`` is returned as is and joins through a shuffle, where adaptive
    execution can still split skewed keys.
    """
    if row_bound is not None and row_bound <= broadcast_row_limit(df.sparkSession):
        return F.broadcast(df)
    return df

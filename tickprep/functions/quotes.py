"""Quote validity and price expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickprep.functions.time import col


def nan_as_null(c) -> Column:
    """NaN becomes NULL; other values pass through."""
    return F.nanvl(col(c), F.lit(None).cast("double"))


def has_both_sides(bid="bid", ask="ask") -> Column:
    """True when bid and ask are both present: not NULL and not NaN."""
    bid, ask = col(bid), col(ask)
    return (bid.isNotNull() & ask.isNotNull() & ~F.isnan(bid) & ~F.isnan(ask))


def positive_sides(bid="bid", ask="ask") -> Column:
    return (col(bid) > 0) & (col(ask) > 0)


def uncrossed(bid="bid", ask="ask") -> Column:
    """``ask >= bid``; a zero spread is a valid quote."""
    return col(ask) >= col(bid)


def is_valid_quote(bid="bid", ask="ask") -> Column:
    """Complete, positive and uncrossed.  NaN never passes, even where ``NaN > 0`` would."""
    return F.coalesce(has_both_sides(bid, ask) & positive_sides(bid, ask) & uncrossed(bid, ask),
                      F.lit(False))


def mid_price(bid="bid", ask="ask") -> Column:
    return (col(bid) + col(ask)) / 2


def spread(bid="bid", ask="ask") -> Column:
    """``ask - bid``, written as ``-bid + ask`` (the same double): bid is referenced first,
    as in every other use of a quote, so plans that need only the spread share their
    deduplication exchange with plans that need bid and ask."""
    return (-col(bid)) + col(ask)

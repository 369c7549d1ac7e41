"""The preparation of pair tables from a raw feed, as one set of lazy DataFrames.

``PairPrep`` wires the operators together once: clean ticks, bars, the strict table (bars
where both legs really traded), the session grid and the session table (grid slots with
short gaps forward-filled and both legs required).  Each property is a lazy DataFrame;
nothing runs until a caller acts on one, and shared parts are built once per instance.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickprep.functions.time import MS_PER_DAY, width_ms
from tickprep.operators.bars import ohlc_bars, rollup_bars
from tickprep.operators.clean import clean_ticks
from tickprep.operators.fill import (FILL_LIMIT, forward_fill, locate_slots, place_on_grid)
from tickprep.operators.pairs import align_bars, both_legs, pair_legs, side_by_side, tag_legs
from tickprep.operators.profile import FeedInfo, feed_info
from tickprep.operators.sessions import (SessionSpec, covered_days, feed_holidays, rank_days,
                                         session_grid, tick_spans, trading_days)
from tickprep.schema import BAR_FIELDS


class PairPrep:
    """Strict and session tables of every listed pair over one feed.

    ``raw`` is the raw quote feed, ``pairs`` the listed pairs (``pair_id, leg0, leg1``).
    ``strict_width`` is the bar width of the strict table; ``spec`` holds the session
    hours and the width of the session table.  ``fill_limit`` counts grid slots and
    ``fill_scope`` is ``"grid"`` (fill across days) or ``"session"`` (restart each day).
    ``bars`` may hold bars of width ``strict_width`` built earlier (for example read back
    from a persisted table); day spans then come from the bars, which is exact for widths
    that divide a day, unless ``spans`` (``symbol, first_day, last_day``) is given.
    ``raw`` may then be None, with ``info`` given.  ``closed_days`` (``day``) takes the place of
    the market holiday calendar.

    With ``persist_dir`` the base bars (width ``strict_width``) are written there once and
    read back, so every later branch - spans, strict table, grid - reads bars instead of
    recomputing them from ticks, and the lineage stops at the bar table.  Session bars of
    a coarser width are rolled up from the base bars whenever the base width divides both
    the session width and its anchor.
    """

    def __init__(self, raw: DataFrame, pairs: DataFrame, *, spec: SessionSpec = SessionSpec(),
                 strict_width: str = "1min", fill_limit: int = FILL_LIMIT,
                 fill_scope: str = "grid", accuracy: int | None = None,
                 info: FeedInfo | None = None, bars: DataFrame | None = None,
                 spans: DataFrame | None = None, persist_dir: str | None = None,
                 closed_days: DataFrame | None = None):
        self.raw = raw
        self.pairs = pairs
        self.spec = spec
        self.strict_width = strict_width
        self.fill_limit = fill_limit
        self.fill_scope = fill_scope
        self.accuracy = accuracy
        self._info = info
        self._bars = bars
        self._spans = spans
        self.persist_dir = persist_dir
        self.closed_days = closed_days
        self.spark = pairs.sparkSession

    @cached_property
    def info(self) -> FeedInfo:
        return self._info or feed_info(self.raw)

    @cached_property
    def pair_count(self) -> int:
        return self.pairs.count()

    @property
    def legs_bound(self) -> int:
        return 2 * self.pair_count

    @property
    def grid_days_bound(self) -> int:
        return self.pair_count * max(self.info.span_days, 1)

    @cached_property
    def legs(self) -> DataFrame:
        return pair_legs(self.pairs)

    @cached_property
    def clean(self) -> DataFrame:
        return clean_ticks(self.raw, self.info, accuracy=self.accuracy, with_seq=False)

    @cached_property
    def strict_bars(self) -> DataFrame:
        if self._bars is not None:
            return self._bars
        bars = ohlc_bars(self.clean, self.strict_width, "epoch")
        if self.persist_dir is None:
            return bars
        path = f"{self.persist_dir}/bars_{width_ms(self.strict_width)}ms"
        bars.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    @cached_property
    def session_bars(self) -> DataFrame:
        w, base = self.spec.width_ms, width_ms(self.strict_width)
        offset = self.spec.bucket_offset
        if w == base and offset == 0 and MS_PER_DAY % w == 0:
            return self.strict_bars
        if w % base == 0 and offset % base == 0 and MS_PER_DAY % base == 0:
            return rollup_bars(self.strict_bars, w, offset)
        return ohlc_bars(self.clean, self.spec.width, "session", self.spec.open)

    @cached_property
    def aligned(self) -> DataFrame:
        """Every bar of either leg, side by side: ``pair_id, bar_ms, leg0_*, leg1_*``."""
        return align_bars(self.strict_bars, self.legs, self.legs_bound, require_both=False)

    @cached_property
    def strict(self) -> DataFrame:
        """Bars where both legs traded: ``pair_id, bar_ms, leg0_*, leg1_*``."""
        return align_bars(self.strict_bars, self.legs, self.legs_bound, require_both=True)

    @cached_property
    def holidays(self) -> DataFrame:
        if self.closed_days is not None:
            return self.closed_days.select("day").distinct()
        return feed_holidays(self.spark, self.info.first_year, self.info.last_year)

    @cached_property
    def spans(self) -> DataFrame:
        if self._spans is not None:
            return self._spans
        if self._bars is not None or (self.persist_dir and MS_PER_DAY % width_ms(self.strict_width) == 0):
            return tick_spans(self.strict_bars.withColumnRenamed("bar_ms", "time_msc"))
        return tick_spans(self.clean)

    @cached_property
    def covered(self) -> DataFrame:
        return covered_days(self.spans, self.legs, self.info.symbols)

    @cached_property
    def grid_days(self) -> DataFrame:
        """``pair_id, day, day_rank`` for every covered non-holiday day."""
        return rank_days(trading_days(self.covered, self.holidays))

    @cached_property
    def grid(self) -> DataFrame:
        return session_grid(self.grid_days, self.spec)

    @cached_property
    def grid_bars(self) -> DataFrame:
        """Real bars on the grid, long: ``pair_id, leg, slot, fields``."""
        leg_bars = tag_legs(self.session_bars, self.legs, self.legs_bound)
        return place_on_grid(leg_bars, self.grid_days, self.spec, self.grid_days_bound)

    @cached_property
    def filled(self) -> DataFrame:
        """Slots holding a real or copied bar of either leg, with ``day`` and ``slot_ms``."""
        per_slot = forward_fill(self.grid_bars, self.spec, self.fill_limit, self.fill_scope)
        return locate_slots(per_slot, self.grid_days, self.spec, self.grid_days_bound)

    @cached_property
    def session(self) -> DataFrame:
        """The session table: filled slots where both legs have a close."""
        return both_legs(self.filled)

    @cached_property
    def reindexed(self) -> DataFrame:
        """Every grid slot with the legs' real bars at exactly that slot, else NULL."""
        wide = side_by_side(self.grid_bars, ["pair_id", "slot"], BAR_FIELDS)
        return self.grid.join(wide, ["pair_id", "slot"], "left")

    @cached_property
    def filled_grid(self) -> DataFrame:
        """Every grid slot after the fill, legs NULL where nothing reaches them."""
        cols = ["pair_id", "slot"] + [c for c in self.filled.columns
                                      if c.startswith("leg")]
        return self.grid.join(self.filled.select(*cols), ["pair_id", "slot"], "left")

    def pair_ids(self) -> DataFrame:
        return self.pairs.select("pair_id")

    def strict_keys(self) -> DataFrame:
        return self.strict.select("pair_id", F.col("bar_ms").alias("minute_ms"))

    def session_keys(self) -> DataFrame:
        return self.session.select("pair_id", F.col("slot_ms").alias("minute_ms"))

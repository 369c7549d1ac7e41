"""Plan shapes that matter at scale: pushed-down filters, pruned columns, shared
shuffles, no Python in the hot path and no window over ticks or bars."""

from __future__ import annotations

import re

from tests.builders import bar_ticks, pairs_df, ticks_df
from tickprep.operators.prep import PairPrep
from tickprep.plans import cleaning, pair_tables


def final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_clean_ticks_scans_the_feed_once_with_pruned_columns(spark, sf0001):
    plan = final_plan(cleaning.clean_ticks(spark, sf0001))
    scans = re.findall(r"FileScan parquet \[([^\]]*)\][^\n]*ticks\.parquet", plan)
    assert len(scans) == 1
    assert {re.sub(r"#\d+L?$", "", c) for c in scans[0].split(",")} == {"symbol", "bid", "ask", "time_msc", "seq"}
    assert "ReusedExchange" in plan
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_range_load_pushes_time_bounds_to_the_scan(spark, sf0001):
    plan = final_plan(cleaning.clean_ticks_range(spark, sf0001))
    assert "GreaterThanOrEqual(time_msc," in plan and "LessThan(time_msc," in plan


def test_session_table_reads_bars_not_ticks(spark, sf0001):
    plan = final_plan(pair_tables.sync_session(spark, sf0001))
    assert "ticks.parquet" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    windows = re.findall(r"Window \[[^\n]*", plan)
    assert windows and all("day" in w for w in windows)  # only the small day table is ranked


def test_bars_run_without_python_or_sort_aggregates(spark, sf0001):
    from tickprep.plans import bars

    plan = final_plan(bars.ohlc_bars(spark, sf0001))
    assert "SortAggregate" not in plan and "Python" not in plan
    assert "WholeStageCodegen" in plan or "*(" in plan


def test_pair_tables_are_shuffled_by_pair_alone(spark):
    rows = bar_ticks("A", ["2024-01-02 16:31"]) + bar_ticks("B", ["2024-01-02 16:32"], 10)
    prep = PairPrep(ticks_df(spark, rows), pairs_df(spark, [(1, "A", "B")]))
    for table in (prep.strict, prep.session):
        keys = re.findall(r"hashpartitioning\((pair_id[^)]*)\)", final_plan(table.repartition("pair_id")))
        assert keys and not any(k in key for key in keys for k in ("slot", "bar_ms", "leg"))

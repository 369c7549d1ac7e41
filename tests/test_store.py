"""The tick store, the daily-file layout, requests and the incremental load."""

from __future__ import annotations

import datetime as dt

from tests.builders import ms, tick, ticks_df
from tickprep.operators.requests import validate_requests
from tickprep.schema import FETCH_REQUESTS
from tickprep.sources.ingest import ingest_ticks

SYMBOLS = ["SPY.US", "EUR_USD", "0700"]


def odd_symbols(spark):
    rows = []
    for i, s in enumerate(SYMBOLS):
        rows += [tick(s, ms("2024-01-02 10:00") + i, 10.0, 10.5, 10 * i),
                 tick(s, ms("2024-01-03 00:00"), 10.0, 10.5, 10 * i + 1),  # exactly midnight
                 tick(s, ms("2024-01-03 00:00"), 10.0, 10.5, 10 * i + 1)]  # a redelivery
    return ticks_df(spark, rows)


def requests_df(spark, rows):
    at = dt.datetime(2024, 1, 10, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(i, s, a, b, at) for i, s, a, b in rows], FETCH_REQUESTS)


def test_request_validation(spark):
    rows = [(1, "A", "2024-01-01", "2024-01-03"), (2, "A", "2024-01-03", "2024-01-01"),
            (3, "A", " 2024-01-01", "2024-01-02"), (4, None, "2024-01-01", "2024-01-02"),
            (5, "A", "2024-02-30", "2024-03-01"), (6, "A", "2024-01-01", None), (1, "A", "2024-01-01", "2024-01-03")]
    got = {r["request_id"]: (r["valid"], r["days"]) for r in validate_requests(requests_df(spark, rows)).collect()}
    assert got == {1: (True, 3), 2: (False, None), 3: (False, None), 4: (False, None),
                   5: (False, None), 6: (False, None)}


def test_read_feeds_keeps_repeats(spark, tmp_dir):
    from tickprep.sources.tables import read_feeds

    raw = odd_symbols(spark)
    raw.write.parquet(f"{tmp_dir}/a")
    raw.write.parquet(f"{tmp_dir}/b")
    assert read_feeds(spark, [f"{tmp_dir}/a", f"{tmp_dir}/b"]).count() == 2 * raw.count()

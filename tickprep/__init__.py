"""tickprep: turn raw bid/ask quote feeds into clean, time-aligned bar tables on Spark.

The package is a set of lazy ``DataFrame -> DataFrame`` operators over one long table
holding every symbol, plus jobs that read and write the tick store:

* ``tickprep.functions`` - column expressions (quote validity, UTC day and bucket
  arithmetic, the market holiday rules).
* ``tickprep.operators`` - cleaning, bars, pair alignment, the trading-session grid with
  bounded forward fill, quality reports and pair models.
* ``tickprep.sources`` - table readers with declared schemas, the partitioned tick store,
  the one-file-per-day layout, fetch requests and exports.
* ``tickprep.streaming`` - Structured Streaming versions of ingest, dedup and minute bars.
* ``tickprep.plans`` - complete jobs taking ``(spark, data_dir)``.

All times are UTC; bucket and day arithmetic is done on epoch milliseconds, so results
do not depend on the session time zone.
"""

__version__ = "0.1.0"

"""Reading inputs and cutting lineage through the shared working folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickprep.session import run_dir

_FILTER_BITS = 25  # hash bits of ``roughly_in``: its table holds 4 MB, whatever it is made from
_PIECE_BITS = 9  # bits in a row of that table


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` as it is."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """``df`` written once to a new shared folder and read back.

    Later steps start from the files, so neither reuse nor a lost executor repeats the
    work before this point.
    """
    path = run_dir(df.sparkSession, name)
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def roughly_in(rows: DataFrame, column: str, wanted: DataFrame) -> DataFrame:
    """The ``rows`` whose ``column`` may occur in the one column of ``wanted``.

    None that does occur is lost; a few others stay, more as ``wanted`` grows past millions of
    values, so an exact join has to follow.  It then shuffles little: ``wanted`` becomes a
    bitmap of its values' hashes, whose broadcast has a fixed size.
    """
    def hashed(name: str) -> Column:
        return F.shiftrightunsigned(F.xxhash64(F.col(name)), 64 - _FILTER_BITS)

    value = hashed(wanted.columns[0])
    maps = wanted.groupBy(F.shiftright(value, 15).alias("_map")).agg(
        F.bitmap_construct_agg(value.bitwiseAND(F.lit((1 << 15) - 1))).alias("_bits"))
    width = (1 << _PIECE_BITS) // 8
    pieces = maps.select("_map", "_bits", F.explode(F.sequence(F.lit(0), F.lit(4096 // width - 1))).alias("_at")).select(
        (F.col("_map") * (4096 // width) + F.col("_at")).alias("_piece"),
        F.substring("_bits", F.col("_at") * width + 1, F.lit(width)).alias("_bits"))
    place = hashed(column).bitwiseAND(F.lit((1 << _PIECE_BITS) - 1)).cast("int")
    byte = F.conv(F.hex(F.substring(pieces["_bits"], F.shiftright(place, 3) + 1, F.lit(1))), 16, 10).cast("int")
    found = F.call_function("getbit", byte, place.bitwiseAND(F.lit(7))) == 1
    return rows.join(F.broadcast(pieces), F.shiftright(hashed(column), _PIECE_BITS) == pieces["_piece"]).where(
        found).select(*[rows[c] for c in rows.columns])

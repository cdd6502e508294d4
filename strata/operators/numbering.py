"""Consecutive row numbers in a total order, without funnelling rows through one task.

``row_number()`` over an unpartitioned window moves every row to one partition. Instead:

1. range-partition and sort within partitions on the order (one shuffle);
2. number rows inside each partition from ``monotonically_increasing_id`` (partition index in
   the high bits, position in the low bits);
3. materialise that with a reliable ``checkpoint`` so both uses below see the same partitions;
4. turn per-partition row counts (one row per partition, a proven size bound) into starting
   offsets and add them with a broadcast join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PID = "__num_pid"
_POS = "__num_pos"
_CNT = "__num_cnt"
_OFF = "__num_off"


def number_rows(
    df: DataFrame,
    order: Sequence[Column | str],
    name: str = "row_number",
    start: int = 0,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = start, start+1, ... following ``order`` (sort expressions allowed).

    Rows equal in every order expression are numbered in an arbitrary but consistent order.
    """
    spark = df.sparkSession
    n = int(partitions or int(spark.conf.get("spark.sql.shuffle.partitions")))
    order = [F.col(o) if isinstance(o, str) else o for o in order]
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    pid = F.spark_partition_id().cast("long")
    tagged = ranged.withColumn(_PID, pid).withColumn(
        _POS, F.monotonically_increasing_id() - F.shiftleft(pid, 33)
    )
    tagged = tagged.checkpoint(eager=True)
    counts = tagged.groupBy(_PID).agg(F.count(F.lit(1)).alias(_CNT))
    w = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn(_OFF, F.coalesce(F.sum(_CNT).over(w), F.lit(0))).select(_PID, _OFF)
    out = tagged.join(F.broadcast(offsets), on=_PID, how="inner")
    return out.withColumn(name, (F.col(_OFF) + F.col(_POS) + F.lit(int(start))).cast("long")).drop(_PID, _POS, _OFF)

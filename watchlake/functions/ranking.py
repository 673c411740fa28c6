"""Global 1-based ranks without a single-partition window.

``row_number().over(Window.orderBy(...))`` moves every row into one task. Here the
rows are range-partitioned and sorted on the ordering key instead (Spark samples
the key to balance partitions), each partition's row count is collected (one
number per partition, never rows), and a row's rank is its partition's offset
plus its position inside the partition.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_global_rank(df: DataFrame, order: list[Column | str], name: str = "rank",
                     partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order`` (keys must be unique)."""
    spark = df.sparkSession
    n = partitions or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ordered = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
               .withColumn("_part", F.spark_partition_id())
               .withColumn("_mono", F.monotonically_increasing_id()))
    ordered = ordered.persist()
    counts = dict(ordered.groupBy("_part").count().collect())
    sizes = [counts.get(p, 0) for p in range(max(counts, default=-1) + 1)]
    offsets = [0] + list(accumulate(sizes))[:-1]
    offset_map = F.create_map(*[x for p, o in enumerate(offsets) for x in (F.lit(p), F.lit(o))]) \
        if offsets else F.create_map().cast("map<int,bigint>")
    local = F.col("_mono") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    rank = (F.coalesce(F.try_element_at(offset_map, F.col("_part")), F.lit(0)).cast("bigint") + local + 1)
    return ordered.withColumn(name, rank).drop("_part", "_mono")

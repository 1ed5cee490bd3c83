"""Exact medians and other quantiles for any number of groups, without gathering a group.

``median`` and ``percentile`` keep all distinct values of a group in one
buffer, which fails when one group holds a large share of the rows. Here equal
values are counted first; the distinct ones are then dealt in sorted order, so
that a large group spans many partitions. The counts per group and partition
tell which partitions hold a group's quantiles, and only there are rows
ranked.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import materialize


def grouped_medians(df: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One row per group with the median of each of ``values``, as double; see ``grouped_quantiles``.

    For an even number of values the median is the mean of the middle two.
    """
    medians = grouped_quantiles(df, keys, values, {"median": 0.5})
    return medians.select(*keys, *[F.col(f"{v}_median").alias(v) for v in values])


def grouped_quantiles(df: DataFrame, keys: Sequence[str], values: Sequence[str], quantiles: Mapping[str, float]) -> DataFrame:
    """One row per group; column ``<value>_<name>`` holds the named quantile of a value, as double.

    The quantile q of n sorted values lies at position q * (n - 1), between two
    values in proportion. NULLs are left out; a group without any value in all
    columns has no row. Key columns may be NULL, which forms a group of its own.
    """
    measures = [F.struct(F.lit(v).alias("measure"), F.col(v).cast("double").alias("value")) for v in values]
    counted = (
        df.select(F.struct(*keys).alias("group"), F.inline(F.array(*measures)))
        .where("value is not null")
        .groupBy("group", "measure", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # Written out, as a value must be in the same partition each time it is read.
    dealt = materialize(
        counted.repartitionByRange("group", "measure", "value").withColumn("part", F.spark_partition_id()), "sorted_values"
    )
    group = Window.partitionBy("group", "measure")
    parts = dealt.groupBy("group", "measure", "part").agg(F.sum("n").alias("rows"))
    parts = parts.select(
        F.struct("group", "measure", "part").alias("place"),
        "rows",
        (F.sum("rows").over(group.orderBy("part")) - F.col("rows")).alias("before"),
        *[((F.sum("rows").over(group) - 1) * F.lit(float(q))).alias(name) for name, q in quantiles.items()],
    )
    held = [(F.col("before") <= F.ceil(name)) & (F.col("before") + F.col("rows") > F.floor(name)) for name in quantiles]
    parts = parts.where(reduce(or_, held))
    ranked = dealt.withColumn("place", F.struct("group", "measure", "part")).join(parts, "place")
    end = F.col("before") + F.sum("n").over(Window.partitionBy("place").orderBy("value"))
    ranked = ranked.withColumn("end", end).withColumn("start", F.col("end") - F.col("n"))

    def at(position: Column) -> Column:
        return F.max(F.when((F.col("start") <= position) & (position < F.col("end")), F.col("value")))

    def between(name: str) -> Column:
        share = F.max(F.col(name) - F.floor(name))
        return at(F.floor(name)) * (1 - share) + at(F.ceil(name)) * share

    found = ranked.groupBy("group", "measure").agg(*[between(name).alias(name) for name in quantiles])
    wide = [F.max(F.when(F.col("measure") == v, F.col(name))).alias(f"{v}_{name}") for v in values for name in quantiles]
    return found.groupBy("group").agg(*wide).select("group.*", *[f"{v}_{name}" for v in values for name in quantiles])

"""De-duplication that respects file order.

``dropDuplicates(keys)`` keeps an arbitrary row per key. Cleaning needs the
*first* row in file order, so ``keep_first`` ranks rows inside each key by an
explicit ordering and keeps rank 1. Spark plans ``row_number() == 1`` with a
partial ``WindowGroupLimit`` before the shuffle, so a key repeated millions of
times is reduced to one row per map task before it is exchanged: a hot key
never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.sources.raw import FILE_ORDER

_RANK = "_first_rank"


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column] = FILE_ORDER,
) -> DataFrame:
    """One row per distinct ``keys``: the first by ``order_by`` (file order by default).

    NULL key values are grouped together, as equal values.
    """
    order = [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order_by]
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)


def drop_exact(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows equal in every one of ``columns`` count once; other columns are dropped."""
    return df.select(*columns).dropDuplicates(list(columns))

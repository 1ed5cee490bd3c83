"""Shared plumbing: run a function over Arrow batches of whole texts, and split texts into words.

Texts are handled as UTF-8 bytes. Lower-casing bytes changes only A-Z, and
splitting them at white space splits at space and \\t to \\r only, so words are
the same on every platform and in every locale.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Texts handled at once inside a task; long documents make small groups.
GROUP_BYTES = 1 << 20


def byte_values(column: pa.Array) -> list[bytes]:
    """The strings of an Arrow column as UTF-8 bytes; NULL becomes empty."""
    return [v or b"" for v in column.cast(pa.binary()).to_pylist()]


def in_groups(batches: Iterable[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``GROUP_BYTES`` of ``text``, or a single longer row."""
    for batch in batches:
        sizes = np.asarray(pc.fill_null(pc.binary_length(batch[text]), 0), dtype=np.int64)
        group = (np.cumsum(sizes) - sizes) // GROUP_BYTES
        cuts = np.flatnonzero(np.diff(group)) + 1
        for start, end in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
            if end > start:
                yield batch.slice(start, end - start)
        # Let go before the next batch arrives, so that a task never holds two.
        del batch


def text_apart(docs: DataFrame) -> Column:
    """The columns of ``docs`` as a struct ``row``, without the text column, which should travel beside it.

    Texts then cross to Python once; ``whole_row`` puts them back. A text
    column that is no string stays inside, as it is.
    """
    return F.struct(*[F.col(f"`{c}`") for c, kind in docs.dtypes if (c, kind) != ("text", "string")]).alias("row")


def whole_row(docs: DataFrame) -> Column:
    """All columns of ``docs`` as a struct ``row`` again, from those of ``text_apart`` and ``text``."""
    return F.struct(
        *[F.col("text") if (c, kind) == ("text", "string") else F.col(f"row.`{c}`") for c, kind in docs.dtypes]
    ).alias("row")


def map_texts(df: DataFrame, fn: Callable[[pa.RecordBatch], dict], schema: str, text: str = "text", keep=None) -> DataFrame:
    """Add the columns named in ``schema``, which ``fn`` makes for a group of rows.

    The columns in ``keep`` (all by default) are carried along; one that has
    the name of an added column is replaced by it. ``fn`` may be a factory
    marked with ``per_task``: it is then called once per task and returns the
    function to apply, which may keep caches.
    """
    added = StructType.fromDDL(schema)
    carried = [f for f in df.schema if f.name not in added.names and (keep is None or f.name in keep)]
    types = to_arrow_schema(added)

    def run(batches):
        step = fn() if getattr(fn, "once_per_task", False) else fn
        for group in in_groups(batches, text):
            made = step(group)
            columns = {f.name: group[f.name] for f in carried} | {
                f.name: made[f.name] if isinstance(made[f.name], pa.Array) else pa.array(made[f.name], f.type)
                for f in types
            }
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))
            del group, made, columns

    return df.mapInArrow(run, StructType([*carried, *added]))


def per_task(factory: Callable) -> Callable:
    """Mark ``factory`` for ``map_texts`` as one that makes the function for each task."""
    factory.once_per_task = True
    return factory

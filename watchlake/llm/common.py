"""Steps that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType


def utf8(column: pa.Array) -> list[bytes | None]:
    """The values of a text column as UTF-8 bytes, without decoding them."""
    return column.cast(pa.binary()).to_pylist()


def append_columns(df: DataFrame, text: str, schema: str,
                   compute: Callable[[pa.Array], list]) -> DataFrame:
    """Add the columns of ``schema``, which ``compute`` derives from a batch of texts.

    All other columns pass through as they are; one that has the name of a new column
    is replaced.
    """
    added = StructType.fromDDL(schema)
    kept = [name for name in df.columns if name not in added.names]
    types = [to_arrow_type(field.dataType) for field in added]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = compute(batch.column(text))
            arrays = [batch.column(name) for name in kept]
            arrays += [pa.array(v, kind) for v, kind in zip(values, types)]
            yield pa.RecordBatch.from_arrays(arrays, names=kept + added.names)

    return df.mapInArrow(run, StructType(df.select(*kept).schema.fields + added.fields))


def spare_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` is called so."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def drop_ids(docs: DataFrame, dropped: DataFrame, key: str) -> DataFrame:
    """``docs`` without the rows whose ``key`` is in ``dropped``; rows without a key stay.

    The list grows with the documents, so it is never broadcast.
    """
    name = spare_name(docs, "_gone")
    gone = dropped.select(F.col(key).alias(name)).distinct().hint("merge")
    return docs.join(gone, docs[key] == gone[name], "left_anti")

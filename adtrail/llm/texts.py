"""Small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word is a run of characters other than ASCII white space (Java and Python syntax).
WORD = r"[^\x20\x09-\x0D]+"

#: Texts that a task holds as Python objects at a time.
TEXTS_AT_ONCE = 500


def few_at_once(batches: Iterator[pa.Array], most: int = TEXTS_AT_ONCE) -> Iterator[pa.Array]:
    """The texts of ``batches`` in slices of at most ``most``.

    Spark sends thousands of texts in a batch.  As Python objects, all of them
    together would take several times the memory of the batch.
    """
    for texts in batches:
        for start in range(0, max(len(texts), 1), most):
            yield texts.slice(start, most)


def utf8(texts: pa.Array) -> list[bytes | None]:
    """The texts as UTF-8 bytes.  ``bytes.split()`` cuts exactly at ASCII white space."""
    return texts.cast(pa.binary()).to_pylist()


def word_count(text: Column) -> Column:
    """Number of words; a NULL text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def packed(docs: DataFrame, **columns: Column) -> DataFrame:
    """Each whole row as the struct ``row`` beside computed columns.

    An operator then works on its own column names, whatever ``docs`` calls its columns.
    """
    return docs.select(F.struct("*").alias("row"), *(column.alias(name) for name, column in columns.items()))


def unpacked(frame: DataFrame, docs: DataFrame, *results: str) -> DataFrame:
    """The columns of ``docs`` again, followed by ``results``, which replace columns of the same name."""
    new = {name.lower() for name in results}
    return frame.select(*(F.col("row").getField(name).alias(name) for name in docs.columns if name.lower() not in new), *results)


def records(columns: dict[str, list], types: dict[str, pa.DataType]) -> pa.StructArray:
    """A struct array from one list per field."""
    return pa.StructArray.from_arrays([pa.array(columns[name], kind) for name, kind in types.items()], list(types))

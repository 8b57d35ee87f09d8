"""Remove passages that an earlier document already has.

A window of ``WINDOW`` words is a repeat when its words also stand together
in a document with a smaller id.  Comparing every window of a corpus would
move several times its size, so the search goes up in levels: windows of half
the length are compared first, and only those that two documents share are
extended to about twice that length.  The first level needs one half window
per full window, the one with the smallest hash, which equal windows choose
alike.  Most texts have no candidate left after it.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.llm.texts import packed, records, unpacked, utf8
from adtrail.tables import store_table

WINDOW = 13
#: Distinct words whose hashes a task remembers.
REMEMBERED = 400_000
FIELDS = {"n_words": pa.int64(), "n_removed": pa.int64(), "clean_text": pa.string()}
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class WordHashes(dict):
    """64-bit hashes of words, each computed once while remembered."""

    def __missing__(self, word: bytes) -> int:
        from xxhash import xxh64_intdigest

        self[word] = value = xxh64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        if len(self) > REMEMBERED:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def doubled(values: np.ndarray, size: int, join) -> np.ndarray:
    """``join`` over every run of ``size`` values, from runs of 1, 2, 4 ... values."""
    span = 1
    while span < size:
        step = min(span, size - span)
        values = join(values[: len(values) - step], values[step:])
        span += step
    return values


def _mix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = (left ^ (left >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + right
    return (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def windows_and_halves(values: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every window and of the half window that stands for it."""
    if len(values) < window:
        return values[:0], values[:0]
    half = (window + 1) // 2
    halves = doubled(values, half, _mix)
    return _mix(halves[: len(values) - window + 1], halves[window - half :]), doubled(halves, window - half + 1, np.minimum)


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, arrays)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate([*arrays, np.empty(0, np.uint64)]).view(np.int64)))


def half_keys(text: Column, window: int) -> Column:
    """Hashes of the half windows that stand for the windows of ``text``."""

    @F.arrow_udf("array<bigint>")
    def keys(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hashes = WordHashes()
        for texts in batches:
            yield _lists([np.unique(windows_and_halves(hashes.of(text.split() if text else []), window)[1]) for text in utf8(texts)])

    return keys(text)


def window_keys(text: Column, shared_halves: Column, window: int) -> Column:
    """Hashes of the windows of ``text`` whose half window is shared."""

    @F.arrow_udf("array<bigint>")
    def keys(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        hashes = WordHashes()
        for texts, shared in batches:
            found = []
            for text, own in zip(utf8(texts), shared, strict=True):
                windows, halves = windows_and_halves(hashes.of(text.split() if text else []), window)
                found.append(np.unique(windows[np.isin(halves, own.values.to_numpy().view(np.uint64))]))
            yield _lists(found)

    return keys(text, shared_halves)


def without_windows(text: Column, repeated: Column, window: int) -> Column:
    """``FIELDS`` of ``text`` after removing every word covered by a ``repeated`` window."""

    @F.arrow_udf("n_words bigint, n_removed bigint, clean_text string")
    def clean(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        hashes = WordHashes()
        for texts, removed in batches:
            columns: dict[str, list] = {name: [] for name in FIELDS}
            for text, own in zip(utf8(texts), removed, strict=True):
                words = text.split() if text else []
                kept = words
                if own.is_valid:
                    windows, _ = windows_and_halves(hashes.of(words), window)
                    starts = np.flatnonzero(np.isin(windows, own.values.to_numpy().view(np.uint64)))
                    edges = np.zeros(len(words) + 1, np.int64)
                    edges[starts] += 1
                    edges[starts + window] -= 1
                    kept = [words[at] for at in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
                columns["n_words"].append(len(words))
                columns["n_removed"].append(len(words) - len(kept))
                columns["clean_text"].append(b" ".join(kept).decode())
            yield records(columns, FIELDS)

    return clean(text, repeated)


@contextmanager
def shuffles_removed(spark: SparkSession):
    """Let Spark delete a query's shuffle files when it ends, not when the driver collects garbage."""
    before = spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(CLEANUP, before)


def shared_keys(keys: DataFrame, with_earlier: bool) -> DataFrame:
    """Per ``id`` the array ``shared``: its keys that another document has too.

    With ``with_earlier``, only keys that a smaller id has.  The keys of two
    documents or more are stored before the join: Spark then splits a key
    that very many documents share.
    """
    spark = keys.sparkSession
    holders = keys.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last")).filter("first < last")
    met = keys.join(store_table(spark, holders.select("key", "first"), "shared-keys"), "key")
    if with_earlier:
        met = met.filter("first < id")
    return store_table(spark, met.groupBy("id").agg(F.collect_set("key").alias("shared")), "shared-keys-by-document")


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """``docs`` with ``n_words``, ``n_removed`` and ``clean_text``, the words left joined by spaces.

    Windows are judged on the given texts, not on what is left of them.
    Repeats within a document stay, also when its row or id is repeated.
    Rows without an id are neither compared nor changed.  A missing text has
    no words.  An empty table gives an empty one; columns named like the new
    ones are replaced.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    with shuffles_removed(spark):
        known = texts.filter("id is not null")
        halves = store_table(spark, known.select("id", F.explode(half_keys(F.col("text"), window)).alias("key")), "half-windows")
        candidates = known.join(shared_keys(halves, with_earlier=False), "id")
        windows = store_table(spark, candidates.select("id", F.explode(window_keys(F.col("text"), F.col("shared"), window)).alias("key")), "windows")
        repeated = shared_keys(windows, with_earlier=True)
    rows = packed(docs, id=F.col(id_col), text=F.col(text_col)).join(repeated, "id", "left")
    cleaned = rows.withColumn("cleaned", without_windows(F.col("text"), F.col("shared"), window))
    return unpacked(cleaned.select("row", "cleaned.*"), docs, *FIELDS)

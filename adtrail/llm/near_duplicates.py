"""Groups of near-duplicate texts by SimHash fingerprints.

A fingerprint is the bitwise majority of the hashes of a text's shingles, so
texts with mostly equal shingles differ in few bits.  Fingerprints link when
they differ in at most ``max_bits``; linked texts form groups.

Equal fingerprints are merged first.  Two linked fingerprints agree on at
least three of ``max_bits + 3`` bands of bits, so they meet in a bucket that
has those three bands as its key.  Every fingerprint brings along a table of
its distances to many reference fingerprints, computed once.  Two fingerprints
can be no closer than their distances to any one reference differ, which
discards most pairs; the rest are compared bit by bit.  A bucket gives a tree of links
instead of all pairs, and one that grows too large is cut by further bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtrail.llm.texts import few_at_once, packed, unpacked, utf8
from adtrail.tables import store_table

BITS = 64
SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
#: Reference fingerprints of the distance tables.
REFERENCES = np.random.default_rng(7).integers(0, 2**64, 24, dtype=np.uint64)
#: A distance takes one byte, so a 64-bit column holds eight of them.
PER_COLUMN = 8
TABLE = [f"distances_{k}" for k in range(len(REFERENCES) // PER_COLUMN)]
#: A bucket with more fingerprints is cut by further bits.
BUCKET = 4096
#: Links of a group form a tree in which a node has so many children.
BRANCHES = 8
#: Rows with one fingerprint are spread over so many join keys.
SPREAD = 8


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """SimHash of ``text`` as a 64-bit integer.

    Words are runs without ASCII white space, A-Z in lower case; a shorter
    text is one shingle; no words (or NULL) give 0.
    """

    @F.arrow_udf("bigint")
    def fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        from xxhash import xxh64_intdigest

        for texts in few_at_once(batches):
            prints = np.zeros(len(texts), np.uint64)
            for at, text in enumerate(utf8(texts)):
                words = text.lower().split() if text else []
                if not words:
                    continue
                shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle_words)), strict=False)) if len(words) >= shingle_words else [b" ".join(words)]
                hashes = np.array([xxh64_intdigest(shingle, HASH_SEED) for shingle in shingles], ">u8")
                ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.uint32)
                prints[at] = np.packbits(2 * ones > len(hashes)).view(">u8")[0]
            yield pa.array(prints.view(np.int64))

    return fingerprints(text)


def _mask(positions: list[int]) -> int:
    return sum(1 << position for position in positions)


def first_masks(max_bits: int) -> list[int]:
    """Bit masks of which two fingerprints within ``max_bits`` share at least one part."""
    bands = [_mask(range(k * BITS // (max_bits + 3), (k + 1) * BITS // (max_bits + 3))) for k in range(max_bits + 3)]
    return [sum(three) for three in combinations(bands, 3)]


def finer_masks(mask: int, max_bits: int) -> list[int]:
    """``mask`` with each of ``max_bits + 1`` parts of the other bits: one part is equal for every link."""
    free = [position for position in range(BITS) if not mask >> position & 1]
    return [mask | _mask(free[k :: max_bits + 1]) for k in range(max_bits + 1)]


def with_distances(prints: DataFrame) -> DataFrame:
    """``prints`` with the columns ``TABLE``: the distances of ``fingerprint`` to all references."""

    def column(references: np.ndarray) -> Column:
        distances = (F.bit_count(F.col("fingerprint").bitwiseXOR(F.lit(_signed(int(reference))))).cast("long") for reference in references)
        return reduce(Column.bitwiseOR, (F.shiftleft(distance, 8 * k) for k, distance in enumerate(distances)))

    return prints.withColumns({name: column(REFERENCES[k * PER_COLUMN :][:PER_COLUMN]) for k, name in enumerate(TABLE)})


def within(prints: np.ndarray, table: np.ndarray, other: np.ndarray, other_table: np.ndarray, max_bits: int) -> np.ndarray:
    """Whether each of ``prints`` is within ``max_bits`` of ``other``; the tables spare most comparisons."""
    close = np.abs(table - other_table).max(axis=1) <= max_bits
    close[close] = np.bitwise_count(prints[close] ^ np.broadcast_to(other, prints.shape)[close]) <= max_bits
    return close


def bucket_links(prints: np.ndarray, table: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links that connect the fingerprints of one bucket as their distances do.

    ``table`` has a row of distances to the references for each fingerprint.
    """
    left = np.arange(len(prints))
    while len(left) > 1:
        group, left, at = [left[0]], left[1:], 0
        while at < len(group) and len(left):
            own = group[at]
            close = within(prints[left], table[left], prints[own], table[own], max_bits)
            group.extend(left[close])
            left, at = left[~close], at + 1
        for child in range(1, len(group)):
            yield int(prints[group[(child - 1) // BRANCHES]]), int(prints[group[child]])


def _signed(value: int) -> int:
    return value - 2**64 if value >= 2**63 else value


def _search_buckets(max_bits: int, bucket: int):
    """A function over batches of (mask, key, fingerprint, ``TABLE``), sorted by the first three.

    It returns links (a, b).  The fingerprints of a bucket larger than
    ``bucket`` are passed on instead, as (a, mask) with finer masks under
    which they have to meet again.
    """

    def parts(own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return own[:, 2].view(np.uint64), np.ascontiguousarray(own[:, 3:]).view(np.int8)

    def resolve(own: np.ndarray) -> list[tuple]:
        return [(_signed(a), _signed(b), None) for a, b in bucket_links(*parts(own), max_bits)]

    def resolve_pairs(first: np.ndarray, second: np.ndarray) -> list[tuple]:
        close = within(*parts(first), *parts(second), max_bits)
        return [(a, b, None) for a, b in zip(first[close, 2].tolist(), second[close, 2].tolist(), strict=True)]

    def pass_on(own: np.ndarray) -> list[tuple]:
        masks = [_signed(mask) for mask in finer_masks(int(own[0, 0]) % 2**64, max_bits)]
        return [(value, None, mask) for value in own[:, 2].tolist() for mask in masks]

    def batch(out: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([row[k] for row in out], pa.int64()) for k in range(3)], ["a", "b", "mask"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_rows = np.empty((0, 3 + len(TABLE)), np.int64)  # of the last bucket, which may go on in the next batch
        passing = None  # mask and key of the large bucket that is being passed on
        for part in batches:
            new = np.column_stack([part.column(k).to_numpy(zero_copy_only=False) for k in range(part.num_columns)])
            rows, out = np.ascontiguousarray(np.vstack([open_rows, new])), []
            starts = np.flatnonzero(np.r_[len(rows) > 0, (rows[1:, :2] != rows[:-1, :2]).any(axis=1)])
            ends = np.r_[starts[1:], len(rows)]
            if passing is not None and len(starts) and tuple(rows[0, :2]) == passing:
                out += pass_on(rows[: ends[0]])
                starts, ends = starts[1:], ends[1:]
            open_rows = rows[:0]
            sizes, complete = ends - starts, ends < len(rows)
            pairs = starts[(sizes == 2) & complete]
            out += resolve_pairs(rows[pairs], rows[pairs + 1])
            larger = sizes > 2
            for start, end in zip(starts[larger], ends[larger], strict=True):
                if end - start > bucket:
                    out += pass_on(rows[start:end])
                    passing = tuple(rows[start, :2])
                elif end < len(rows):
                    out += resolve(rows[start:end].copy())
            if len(starts) and ends[-1] - starts[-1] <= bucket:
                open_rows = rows[starts[-1] :].copy()
            yield batch(out)
        yield batch(resolve(open_rows) if len(open_rows) > 1 else [])

    return search


def linked_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS, bucket: int = BUCKET) -> DataFrame:
    """Links (a, b) that connect the distinct values of ``fingerprint`` as closeness does."""
    masks = F.array(*(F.lit(_signed(mask)) for mask in first_masks(max_bits)))
    known = store_table(prints.sparkSession, with_distances(prints.select("fingerprint")), "fingerprint-distances")
    waiting, links = known.withColumn("mask", F.explode(masks)), None
    while True:
        keyed = waiting.select("mask", F.col("mask").bitwiseAND(F.col("fingerprint")).alias("key"), "fingerprint", *TABLE)
        met = keyed.repartition("mask", "key").sortWithinPartitions("mask", "key", "fingerprint")
        found = store_table(prints.sparkSession, met.mapInArrow(_search_buckets(max_bits, bucket), "a long, b long, mask long"), "near-duplicate-links")
        new = found.filter("b is not null").select("a", "b")
        links = new if links is None else links.unionByName(new)
        waiting = found.filter("b is null").select(F.col("a").alias("fingerprint"), "mask").distinct()
        if waiting.isEmpty():
            return links.distinct()
        waiting = waiting.join(known, "fingerprint")


def connected(links: DataFrame) -> DataFrame:
    """Every linked ``node`` with ``root``, the smallest node it reaches.

    In each round a node takes the smallest root among its neighbours, then
    its root's root, so long chains shorten quickly.  Nodes have few links
    each; the roots, which many nodes may share, are spread over join keys.
    """
    spark = links.sparkSession
    edges = store_table(spark, links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "near-duplicate-edges")
    state = store_table(spark, edges.groupBy("a").agg(F.least("a", F.min("b")).alias("root")).withColumnRenamed("a", "node"), "near-duplicate-roots")
    while True:
        near = edges.join(state, F.col("b") == F.col("node")).groupBy("a").agg(F.min("root").alias("near"))
        stepped = state.join(near, F.col("node") == F.col("a")).select("node", F.least("root", "near").alias("next"), "root")
        above = state.select(F.col("node").alias("next"), F.col("root").alias("above"))
        jumped = spread_join(stepped, above, "next", F.col("node")).select("node", F.least("next", "above").alias("root"), (F.least("next", "above") < F.col("root")).alias("moved"))
        following = store_table(spark, jumped, "near-duplicate-roots")
        if following.filter("moved").isEmpty():
            return following.select("node", "root")
        state = following.select("node", "root")


def spread_join(rows: DataFrame, lookup: DataFrame, key: str, by: Column, how: str = "inner", spread: int = SPREAD) -> DataFrame:
    """Join ``rows`` to the single ``lookup`` row of their key.

    Rows sharing a key go to ``spread`` join keys by ``by``, so that a key
    held by a large share of all rows is not left to one task.
    """
    repeated = lookup.withColumn("spread", F.explode(F.sequence(F.lit(0), F.lit(spread - 1))))
    return rows.withColumn("spread", F.pmod(F.xxhash64(by), F.lit(spread)).cast("int")).join(repeated, [key, "spread"], how).drop("spread")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per row of ``docs``: its id, ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest id among all documents that links reach
    from it, itself included; documents without an id never name a group.
    Texts without words have fingerprint 0 and link like any other.  Other
    columns are not read; an empty table gives an empty one.
    """
    prints = store_table(docs.sparkSession, docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle_words).alias("fingerprint")), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    roots = connected(linked_fingerprints(distinct, max_bits))
    rooted = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    firsts = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = spread_join(rooted, firsts, "root", F.col("fingerprint")).select("fingerprint", "component_id")
    return spread_join(prints, groups, "fingerprint", F.col("id")).select(F.col("id").alias(id_col), "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs`` without near duplicates: the smallest id of each group stays.

    Rows that repeat an id are copies of one document, of which one row stays.
    Rows without an id cannot be told apart and all stay.
    """
    groups = near_duplicate_groups(docs, id_col, text_col, shingle_words, max_bits)
    kept = groups.filter(F.col(id_col) == F.col("component_id")).select(F.col(id_col).alias("id")).distinct()
    rows = packed(docs, id=F.col(id_col))
    first = F.row_number().over(Window.partitionBy("id").orderBy(F.xxhash64("row")))
    with_id = rows.join(kept, "id").withColumn("number", first).filter("number = 1").select("id", "row")
    return unpacked(with_id.unionByName(rows.filter("id is null").select("id", "row")), docs)

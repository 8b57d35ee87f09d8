"""Pack documents into shards of near-equal bytes by best-fit decreasing.

Documents with equal texts form a group that stays together.  The driver
packs a bounded number of pieces: every large group is one piece, and small
groups are bundled by hash.  Pieces enter, largest first, the fullest shard
that still has room for them.  A group larger than a whole shard cannot stay
together and is packed in parts.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtrail.llm.texts import packed, unpacked

#: Bytes a stored row takes besides its text.
ROW_BYTES = 16
#: Bundles of small groups.
BUNDLES = 20_000
#: A group is large from one such part of a shard, so there are at most ``shards`` times as many.
LARGE_PART = 500
#: Rows are numbered in cells of about one such part of all rows.
CELL_PART = 2_000


@dataclass
class _Node:
    """A node of a balanced search tree (treap) over (room, shard)."""

    key: tuple[int, int]
    priority: int
    left: _Node | None = None
    right: _Node | None = None


def _merge(low: _Node | None, high: _Node | None) -> _Node | None:
    if low is None or high is None:
        return low or high
    if low.priority > high.priority:
        low.right = _merge(low.right, high)
        return low
    high.left = _merge(low, high.left)
    return high


def _split(node: _Node | None, key: tuple[int, int]) -> tuple[_Node | None, _Node | None]:
    """The nodes below ``key`` and the others."""
    if node is None:
        return None, None
    if node.key < key:
        node.right, rest = _split(node.right, key)
        return node, rest
    rest, node.left = _split(node.left, key)
    return rest, node


class Rooms:
    """The shards by remaining room; each operation takes logarithmic time."""

    def __init__(self) -> None:
        self.root: _Node | None = None

    def add(self, room: int, shard: int) -> None:
        low, high = _split(self.root, (room, shard))
        node = _Node((room, shard), (shard * 2654435761 + room * 40503) % 2**32)
        self.root = _merge(_merge(low, node), high)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return the shard with the least room of at least ``size``."""
        low, high = _split(self.root, (size, -1))
        if high is None:
            self.root = low
            return None
        first = high
        while first.left:
            first = first.left
        _, high = _split(high, (first.key[0], first.key[1] + 1))
        self.root = _merge(low, high)
        return first.key

    def take_widest(self) -> tuple[int, int]:
        last = self.root
        while last.right:
            last = last.right
        self.root, _ = _split(self.root, last.key)
        return last.key


def pack(sizes: list[int], capacity: int, shards: int | None = None) -> list[int]:
    """The shard of each size by best-fit decreasing.

    With ``shards``, exactly these exist, and a size that fits nowhere goes
    where most room is left.  Otherwise a new shard opens for it, so few are used.
    """
    rooms, placed, opened = Rooms(), [0] * len(sizes), shards or 0
    for shard in range(opened):
        rooms.add(capacity, shard)
    for at in sorted(range(len(sizes)), key=lambda at: (-sizes[at], at)):
        found = rooms.take(sizes[at])
        if found is None and shards:
            found = rooms.take_widest()
        elif found is None:
            found, opened = (capacity, opened), opened + 1
        room, placed[at] = found
        rooms.add(room - sizes[at], placed[at])
    return placed


def stored_bytes(text: Column) -> Column:
    """UTF-8 bytes of the text (NULL: none) plus the fixed bytes of a row."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_BYTES


def text_crc(text: Column) -> Column:
    """Unsigned CRC-32 of the text's UTF-8 bytes; NULL counts as empty."""
    return F.crc32(F.encode(F.coalesce(text, F.lit("")), "UTF-8"))


def assign_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``size``, ``text_crc32``, ``shard`` and ``slot``.

    Shards are near equal in bytes; ``slot`` numbers the rows of a shard from
    0 without gaps, in no particular order.  Rows with equal texts share a
    shard unless together they exceed one; missing texts count as equal.
    Repeated rows and ids are ordinary rows.  An empty table gives an empty
    one; columns named like the new ones are replaced.
    """
    spark, text = docs.sparkSession, F.col(text_col)
    sized = packed(docs, id=F.col(id_col), size=stored_bytes(text), text_crc32=text_crc(text), text_hash=F.xxhash64(text))
    groups = sized.groupBy("text_hash", "text_crc32").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    total = groups.agg(F.coalesce(F.sum("bytes"), F.lit(0)), F.coalesce(F.sum("rows"), F.lit(0))).first()
    capacity = max(1, -(-total[0] // shards))
    large = groups.filter(F.col("bytes") * LARGE_PART > capacity).orderBy("text_hash", "text_crc32").collect()
    parted, large_units = set(), []
    for unit, (text_hash, crc, size, rows) in enumerate(large, BUNDLES):
        cells = -(-rows * CELL_PART // total[1])
        if size > capacity and rows > 1:
            parted.add(unit)
            cells = max(cells, -(-16 * size // capacity))
        large_units.append((text_hash, crc, unit, cells))
    located = (
        sized.join(F.broadcast(spark.createDataFrame(large_units, "text_hash long, text_crc32 long, unit int, cells int")), ["text_hash", "text_crc32"], "left")
        .withColumn("cell", F.coalesce(F.pmod(F.xxhash64(F.lit("cell"), "id"), "cells"), F.lit(0)).cast("int"))
        .withColumn("unit", F.coalesce("unit", F.pmod("text_hash", F.lit(BUNDLES)).cast("int")))
    )
    measured = located.groupBy("unit", "cell").agg(F.sum("size"), F.count("*")).collect()
    places = spark.createDataFrame(_places(measured, parted, capacity, shards), "unit int, cell int, shard int, start long")
    number = F.row_number().over(Window.partitionBy("unit", "cell").orderBy("id"))
    slotted = located.join(F.broadcast(places), ["unit", "cell"]).withColumn("slot", F.col("start") + number - 1)
    return unpacked(slotted, docs, "size", "text_crc32", "shard", "slot")


def _places(measured: list, parted: set[int], capacity: int, shards: int) -> list[tuple[int, int, int, int]]:
    """The shard and first slot of every cell, from its bytes and rows."""
    pieces = defaultdict(list)
    for unit, cell, size, rows in sorted(measured):
        pieces[(unit, cell if unit in parted else 0)].append((unit, cell, size, rows))
    chosen = pack([sum(cell[2] for cell in cells) for cells in pieces.values()], capacity, shards)
    places, filled = [], defaultdict(int)
    for cells, shard in zip(pieces.values(), chosen, strict=True):
        for unit, cell, _, rows in cells:
            places.append((unit, cell, shard, filled[shard]))
            filled[shard] += rows
    return places

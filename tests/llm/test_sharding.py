"""Best-fit-decreasing packing against a plain search, and whole assignments."""

import random
import zlib
from collections import Counter, defaultdict

import pytest

from adtrail.llm.sharding import assign_shards, pack
from tests.llm.samples import documents, frame


def packed_plainly(sizes, capacity, shards):
    rooms, placed = [capacity] * (shards or 0), [0] * len(sizes)
    for at in sorted(range(len(sizes)), key=lambda at: (-sizes[at], at)):
        fitting = [(room, shard) for shard, room in enumerate(rooms) if room >= sizes[at]]
        if fitting:
            shard = min(fitting)[1]
        elif shards:
            shard = max((room, shard) for shard, room in enumerate(rooms))[1]
        else:
            rooms.append(capacity)
            shard = len(rooms) - 1
        rooms[shard] -= sizes[at]
        placed[at] = shard
    return placed


@pytest.mark.parametrize("shards", [None, 7])
def test_tightest_shard_is_found(shards):
    choice = random.Random(3)
    for _ in range(30):
        sizes = [choice.randrange(1, 101) for _ in range(choice.randrange(200))]
        assert pack(sizes, 100, shards) == packed_plainly(sizes, 100, shards)


def test_shards_are_even_and_whole(spark):
    rows = documents(4, 3000)
    rows += [(9000 + k, "A much repeated text. " * 20, None, None, None) for k in range(2000)] + rows[:10] + [(None, None, None, None, None)] * 5
    docs = frame(spark, rows, clashing=True)
    found = assign_shards(docs, 10).collect()
    assert Counter(row["doc_id"] for row in found) == Counter(row[0] for row in rows)
    sizes, slots, where = Counter(), defaultdict(list), defaultdict(set)
    for row in found:
        text = (row["text"] or "").encode()
        assert row["size"] == len(text) + 16 and row["text_crc32"] == zlib.crc32(text)
        sizes[row["shard"]] += row["size"]
        slots[row["shard"]].append(row["slot"])
        where[row["text"]].add(row["shard"])
    assert set(sizes) == set(range(10)) and max(sizes.values()) - min(sizes.values()) < 0.02 * sum(sizes.values()) / 10
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert {text for text, shards in where.items() if len(shards) > 1} == {"A much repeated text. " * 20}


def test_empty_table(spark):
    assert assign_shards(frame(spark, []), 10).collect() == []

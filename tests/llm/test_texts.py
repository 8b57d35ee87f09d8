"""Tests of the helpers that the text operators share."""

from __future__ import annotations

import pyarrow as pa

from adtrail.llm.texts import few_at_once


def test_large_batches_are_cut_into_slices():
    batches = [pa.array(["a", None, "c", "d", "e"]), pa.array([], pa.string()), pa.array(["f"])]
    assert [texts.to_pylist() for texts in few_at_once(iter(batches), 2)] == [["a", None], ["c", "d"], ["e"], [], ["f"]]
    [first, *_] = few_at_once(iter([pa.array(["text"] * 10_000)]))
    assert len(first) <= 500

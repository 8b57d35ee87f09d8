"""Source targets against a step-by-step sharing, and the copies taken."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from adtrail.llm.mixing import mix_sources
from adtrail.llm.texts import word_count
from tests.llm.samples import documents, frame


def expected_targets(sizes):
    """Share the words by weight; whatever exceeds twice a source goes round again."""
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[k % 3] for k, name in enumerate(names)}
    targets, left, open_names = dict.fromkeys(names, 0.0), 1.5 * sum(sizes.values()), set(names)
    while left > 1e-6 and open_names:
        total = sum(weights[name] for name in open_names)
        share, left = left, 0.0
        for name in sorted(open_names, key=str):
            targets[name] += share * weights[name] / total
        for name in list(open_names):
            if targets[name] >= 2 * sizes[name]:
                left += targets[name] - 2 * sizes[name]
                targets[name] = 2.0 * sizes[name]
                open_names.discard(name)
    return targets


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_targets_and_copies(spark, seed):
    rows = documents(seed, 900)
    rows += rows[:20] + [(5000, None, None, "empty", None)]
    docs = frame(spark, rows, clashing=True)
    mix = mix_sources(docs, word_count(F.col("text")))
    assert set(docs.columns) | {"source_size"} == set(mix.columns)
    found = mix.select("doc_id", "source", "text", "size", "source_size", "target", "copies").collect()
    assert Counter(row["doc_id"] for row in found) == Counter(row[0] for row in rows)
    sizes, taken = defaultdict(int), defaultdict(int)
    for row in found:
        assert row["size"] == len((row["text"] or "").encode().split()) and 0 <= row["copies"] <= 2
        sizes[row["source"]] += row["size"]
        taken[row["source"]] += row["size"] * row["copies"]
    targets = expected_targets(sizes)
    for row in found:
        assert row["source_size"] == sizes[row["source"]] and row["target"] == pytest.approx(targets[row["source"]])
    longest = max(row["size"] for row in found)
    assert all(abs(taken[name] - targets[name]) <= longest for name in sizes)
    again = mix_sources(docs, word_count(F.col("text"))).select("doc_id", "copies").collect()
    assert sorted(map(tuple, again)) == sorted((row["doc_id"], row["copies"]) for row in found)


def test_empty_table(spark):
    assert mix_sources(frame(spark, []), word_count(F.col("text"))).collect() == []

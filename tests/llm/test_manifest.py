"""The manifest against one built in memory, with blocks small enough to need several tables."""

import hashlib
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from adtrail.llm import jobs, manifest
from tests.llm.samples import documents, frame


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(doc_id, text, lang, source, n_chars):
    return digest(*("-" if value is None else f"{len(str(value).encode())}:{value}" for value in (doc_id, source, lang, n_chars, text)))


def tree(nodes):
    """The root of ``nodes`` and each one's proof: (digest, left) per level, an empty digest where a node is alone."""
    proofs, own = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for proof, at in zip(proofs, own, strict=True):
            proof.append((nodes[at ^ 1] if at ^ 1 < len(nodes) else "", at % 2 == 1))
        nodes = [digest(*nodes[at : at + 2]) for at in range(0, len(nodes), 2)]
        own = [at // 2 for at in own]
    return nodes[0], proofs


def expected(rows):
    parts = {}
    for row in sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0, leaf_of(*row))):
        parts.setdefault(row[2], []).append(row)
    langs = sorted(parts, key=lambda lang: (lang is not None, (lang or "").encode()))
    below = {lang: tree([leaf_of(*row) for row in parts[lang]]) for lang in langs}
    root, above = tree([below[lang][0] for lang in langs])
    return root, [
        (row[0], leaf_of(*row), below[lang][0], root, [*own, *upper])
        for lang, upper in zip(langs, above, strict=True) for row, own in zip(parts[lang], below[lang][1], strict=True)
    ]


def odd_documents():
    """Languages with 1 to some 60 rows, one missing and one empty, repeated rows and missing ids."""
    langs = ["en", "en", "en", "de", "ü", "", None, "zz"]
    rows = [(row[0], row[1], langs[row[0] % 7], *row[3:]) for row in documents(6, 110)]
    return [*rows, *rows[:5], (None, "a", "en", None, None), (None, "b", "en", None, None), (None, None, None, None, None), (900, "alone", "zz", "a", 5)]


@pytest.mark.parametrize("levels", [2, 10])
def test_proofs_and_roots(spark, levels):
    rows = odd_documents()
    leaf = manifest.leaf_digest(*map(F.col, ("doc_id", "source", "lang", "n_chars", "text")))
    leaves = frame(spark, rows, clashing=True).withColumns({"leaf": leaf, "root": F.lit("old"), "block": F.lit("own")})
    proven = manifest.add_proofs(leaves, levels=levels)
    found = proven.select("doc_id", "leaf", "subroot", "root", "proof", manifest.fold(F.col("leaf"), F.col("proof")).alias("folded"), "block", "row").collect()
    as_rows = [(*tuple(row)[:4], [tuple(step) for step in row["proof"]]) for row in found]
    key = lambda row: (row[0] is None, row[0] or 0, row[1], row[4])
    assert sorted(as_rows, key=key) == sorted(expected(rows)[1], key=key)
    assert all(row["folded"] == row["root"] and row["block"] == row["row"] == "own" for row in found)


def test_every_node_has_its_own_address():
    for height in range(1, 12):
        places = np.concatenate([manifest.address(height, depth, np.arange(1 << depth)) for depth in range(height)])
        assert sorted(places) == list(range((1 << height) - 1))
    # Four levels: the root and its children first, then the four subtrees below them.
    assert [manifest.address(4, depth, np.arange(1 << depth)).tolist() for depth in range(4)] == [[0], [1, 2], [3, 6, 9, 12], [4, 5, 7, 8, 10, 11, 13, 14]]


def test_report_notices_altered_rows(spark, tmp_path):
    rows = [row for row in odd_documents()[:110]]
    frame(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    found = {row["doc_id"]: row for row in jobs.dataset_manifest(spark, str(tmp_path)).collect()}
    root, proven = expected(rows)
    assert len(found) == len(rows)
    for doc_id, leaf, subroot, _, proof in proven:
        row = found[doc_id]
        altered = zlib.crc32(str(doc_id).encode()) % 7 == 0
        assert (row["leaf"], row["subroot"], row["root"], row["verified"]) == (leaf, subroot, root, not altered)
        assert row["proof_sha256"] == digest(*(step[0] for step in proof))
        own = next(one for one in rows if one[0] == doc_id)
        folded = leaf_of(*own[:4], own[4] + 1) if altered else leaf
        for sibling, left in proof:
            folded = digest(sibling, folded) if left else digest(folded, sibling)
        assert row["folded_root"] == folded


def test_single_row_and_empty_table(spark):
    leaves = spark.createDataFrame([(1, "en", "ab" * 32)], "doc_id long, lang string, leaf string")
    assert manifest.add_proofs(leaves).collect() == [(1, "en", "ab" * 32, "ab" * 32, "ab" * 32, [])]
    assert manifest.add_proofs(leaves.limit(0)).collect() == []

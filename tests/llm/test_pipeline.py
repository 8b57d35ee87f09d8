"""The corpus pipeline over a small folder of made-up tables."""

from collections import Counter

import corpus_pipeline
from tests.llm.samples import documents, frame
from tests.llm.test_toxicity import graded

PASSAGE = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi"


def test_long_passages_are_cut_out_of_kept_documents(spark, tmp_path):
    item = " ".join(f"word{k}" for k in range(40))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = frame(spark, [(1, f"{'before ' * 1000}{item}", "en", "a", 7000 + len(item)), (2, "Nothing here.", "en", "a", 13)])
    found = corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path))
    assert found.columns == docs.columns
    assert sorted(map(tuple, found.collect())) == [(1, "before " * 1000, "en", "a", 7000), (2, "Nothing here.", "en", "a", 13)]


def test_each_stage_takes_effect(spark, tmp_path):
    graded_rows, grades = graded(300, 4)
    rows = [(row[0], row[1], "en", f"s{row[0] % 3}", None) for row in graded_rows]
    rows += [(1000 + row[0], *row[1:]) for row in documents(12)]
    rows += [(2000 + k, f"{PASSAGE} {k} and {k} more", "en", "s1", None) for k in range(5)]
    folder = str(tmp_path)
    frame(spark, rows).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(k, min(grade, 1)) for k, grade in grades], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, PASSAGE)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        result = stage(spark, docs, folder)
        assert result.columns[:5] == docs.columns and (number == 4 or result.columns == docs.columns)
        result.write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
        kept.append(Counter(row["doc_id"] for row in docs.select("doc_id").collect()))
    toxic = {k for k, grade in grades if grade}
    assert len(toxic & set(kept[0])) <= 0.03 * len(toxic) and len(set(kept[0])) >= len(rows) - len(toxic) - 3
    assert max(kept[1].values()) == 1 and len(kept[1]) < len(kept[0])
    assert set(kept[1]) - set(kept[2]) >= {k for k in kept[1] if k >= 2000}
    assert max(kept[3].values()) <= 2 and kept[3] == kept[4]
    assert Counter(row["doc_id"] for row in corpus_pipeline.run(spark, folder).collect()) == kept[4]


def test_odd_tables(spark, tmp_path):
    """An empty table, and repeated rows with columns named like the operators' own."""
    rows = documents(9, 30)
    spark.createDataFrame([(row[0], row[0] % 2) for row in rows], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, PASSAGE)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for given in ([], rows + rows[:12] + [(None, None, None, None, None)] * 2):
        docs = frame(spark, given, clashing=True)
        for _, stage in corpus_pipeline.STAGES[:-1]:
            result = stage(spark, docs, str(tmp_path))
            assert result.columns == docs.columns
            kept = result.collect()
            assert {row["doc_id"] for row in kept} <= {row[0] for row in given} and all(row["copies"] == "own" for row in kept)

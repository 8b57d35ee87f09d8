"""The severity model: its likelihood, and accuracy on documents it has not seen."""

import random

import numpy as np

from adtrail.llm.toxicity import fit, grade_toxicity, ordinal_fit
from tests.llm.samples import documents, frame, sentence

#: Invented insults with changing endings.
STEMS = ("grumbax", "snorfel", "quizzle")


def graded(n, seed):
    """Texts made up for the test: grade 1 has one invented insult, grade 2 has five."""
    choice = random.Random(seed)
    rows, grades = [], []
    for k in range(n):
        grade = choice.choice([0, 0, 1, 2])
        words = sentence(choice, choice.randrange(5, 200)).split()
        for _ in range((0, 1, 5)[grade]):
            words.insert(choice.randrange(len(words)), choice.choice(STEMS) + choice.choice(["", "a", "en", "ité", "os"]))
        rows.append((k, " ".join(words), None, None, None))
        grades.append((k, grade))
    return rows, grades


def test_unseen_documents(spark):
    rows, grades = graded(700, 1)
    model = fit(frame(spark, rows, clashing=True), spark.createDataFrame([*grades, (None, 1), (5000, None)], "doc_id long, grade int"))
    assert (np.diff(model.thresholds) > 0).all()
    unseen, truth = graded(400, 2)
    found = {row["doc_id"]: row for row in grade_toxicity(frame(spark, unseen, clashing=True), model).collect()}
    assert np.mean([found[k]["toxic"] == (grade > 0) for k, grade in truth]) > 0.98
    assert np.mean([found[k]["grade"] == grade for k, grade in truth]) > 0.9
    means = [np.mean([found[k]["severity"] for k, grade in truth if grade == wanted]) for wanted in range(3)]
    assert means[0] < 0.1 < 0.6 < means[1] < means[2]
    two = spark.createDataFrame([(k, min(grade, 1)) for k, grade in grades], "doc_id long, grade int")
    again = fit(frame(spark, rows), two)
    assert np.mean([row["toxic"] == (truth[row["doc_id"]][1] > 0) for row in grade_toxicity(frame(spark, unseen), again).collect()]) > 0.98


def test_rare_insults_count(spark):
    choice = random.Random(8)
    rows = []
    for k in range(4000):  # made up: of the toxic half, 1 in 143 has only the rare invented insult
        insult = "" if k % 2 == 0 else "vexlorp" if k // 2 % 143 == 0 else choice.choice(STEMS)
        rows.append((k, f"{sentence(choice, 12)} {insult}", None, None, None))
    model = fit(frame(spark, rows), spark.createDataFrame([(k, k % 2) for k in range(4000)], "doc_id long, grade int"))
    unseen = [(k, f"{sentence(choice, 12)} {'vexlorp' if k % 2 else ''}", None, None, None) for k in range(100)]
    found = grade_toxicity(frame(spark, unseen), model).collect()
    assert np.mean([row["toxic"] == (row["doc_id"] % 2 == 1) for row in found]) > 0.95


def test_fit_finds_the_shared_weight():
    choice = np.random.default_rng(3)
    x = choice.random((4000, 2))
    grades = ((4 * x[:, 0] + choice.logistic(size=4000))[:, None] > [1.0, 3.0]).sum(axis=1)
    weights, thresholds = ordinal_fit(x, grades, penalty=1e-5, steps=3000)
    assert abs(weights[0] - 4) < 0.4 and weights[1] < 0.3 and np.abs(thresholds - [1, 3]).max() < 0.3


def test_odd_rows_and_missing_grades(spark):
    none = fit(frame(spark, documents()), spark.createDataFrame([], "doc_id long, grade int"))
    found = grade_toxicity(frame(spark, documents() * 2), none).collect()
    assert len(found) == 120 and not any(row["toxic"] for row in found)
    assert grade_toxicity(frame(spark, []), none).collect() == []

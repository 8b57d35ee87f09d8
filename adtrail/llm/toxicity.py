"""Severity of toxic language by cumulative-link ordinal regression.

Grades are ordered: 0 is clean, higher is worse.  One set of weights scores a
text, and increasing thresholds cut the score into grades:
``P(grade > k) = sigmoid(score - threshold[k])``.  The features are words and
their beginnings, which covers inflected forms of a stem.

The model is fitted on a bounded sample of graded documents
(``SAMPLE_PER_GRADE``).  Weights are never negative, so nothing makes up for an
insult, and a sparsity penalty leaves most words without any.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtrail.llm.texts import few_at_once, records

#: Most documents of one grade in the training sample.
SAMPLE_PER_GRADE = 2000
#: Lengths of word beginnings used as features beside whole words.
PREFIXES = (3, 4, 5, 6)
#: Features may enter the fit if they go with the grade by so many standard deviations.
LEAST_PULL = 3.0
#: The fit starts with so many of them, the strongest; others join when they would get a weight.
FIRST_FEATURES = 3000
LEAST_DOCUMENTS = 3
#: A feature counts up to so many times in a text.
MOST_COUNTED = 3
PENALTY = 0.0003
STEPS = 400
WORDS = re.compile(r"[^\W\d_]+")
#: Distinct words whose features a task remembers.
REMEMBERED = 400_000
FIELDS = {"severity": pa.float64(), "grade": pa.int32(), "toxic": pa.bool_()}


def features_of(word: str) -> list[int]:
    """Signed 64-bit hashes of a lower-case word and its beginnings."""
    from xxhash import xxh64_intdigest

    parts = [f"{word} ", *(word[:size] for size in PREFIXES if size <= len(word))]
    return [xxh64_intdigest(part) - 2**63 for part in parts]


@dataclass
class SeverityModel:
    """Weights by feature hash and the thresholds between grades."""

    weights: dict[int, float]
    thresholds: np.ndarray

    def judge(self, score: float) -> tuple[float, int, bool]:
        """Expected severity, most fitting grade, and whether it is above clean."""
        above = 1 / (1 + np.exp(np.clip(self.thresholds - score, -500, 500)))
        grade = int((above > 0.5).sum())
        return float(above.sum()), grade, grade > 0


@dataclass
class Sample:
    """Graded documents and how often features occur in them.

    Occurrence ``i`` says that document ``row[i]`` has feature
    ``features[at[i]]`` ``counts[i]`` times, ``MOST_COUNTED`` at most.
    """

    grades: np.ndarray
    features: np.ndarray
    row: np.ndarray
    at: np.ndarray
    counts: np.ndarray


def score_slopes(score: np.ndarray, thresholds: np.ndarray, grades: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How the mean negative log-likelihood changes with each document's score and with each threshold."""
    cuts = np.r_[-np.inf, thresholds, np.inf]
    with np.errstate(over="ignore"):
        upper, lower = (1 / (1 + np.exp(score - cuts[grades + side])) for side in (1, 0))
    slope_upper, slope_lower = upper * (1 - upper), lower * (1 - lower)
    chance = np.maximum(upper - lower, 1e-9)
    by_threshold = np.array([(slope_lower / chance)[grades == k + 1].sum() - (slope_upper / chance)[grades == k].sum() for k in range(len(thresholds))])
    return (slope_upper - slope_lower) / chance / len(grades), by_threshold / len(grades)


def ordinal_fit(x: np.ndarray, grades: np.ndarray, penalty: float = PENALTY, steps: int = STEPS) -> tuple[np.ndarray, np.ndarray]:
    """Weights and increasing thresholds of the cumulative-link model.

    Accelerated proximal gradient steps on the mean log-likelihood with a
    penalty on the sum of the weights, which stay at 0 or above.
    """
    n_thresholds = int(grades.max(initial=0))
    if not len(x) or not n_thresholds:
        return np.zeros(x.shape[1]), np.full(max(n_thresholds, 1), 50.0)
    share_above = np.array([(grades > k).mean() for k in range(n_thresholds)]).clip(1e-3, 1 - 1e-3)
    thresholds = np.log(1 / share_above - 1)
    weights, ahead, ahead_thresholds, pace = np.zeros(x.shape[1]), np.zeros(x.shape[1]), thresholds.copy(), 1.0
    direction = np.ones(x.shape[1], x.dtype)
    for _ in range(20):  # the largest curvature limits the step
        direction = x.T @ (x @ (direction / max(np.linalg.norm(direction), 1e-12)))
    rate = 2 / (1.1 * np.linalg.norm(direction) / len(x) + 1)
    for _ in range(steps):
        by_score, by_threshold = score_slopes((x @ ahead.astype(x.dtype)).astype(float), ahead_thresholds, grades)
        stepped = ahead - rate * (x.T @ by_score.astype(x.dtype))
        new = np.maximum(stepped - rate * penalty, 0)
        new_thresholds = np.maximum.accumulate(ahead_thresholds - rate * by_threshold + np.arange(n_thresholds) * 1e-6)
        new_pace = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead = new + (pace - 1) / new_pace * (new - weights)
        ahead_thresholds = np.maximum.accumulate(new_thresholds + (pace - 1) / new_pace * (new_thresholds - thresholds) + np.arange(n_thresholds) * 1e-6)
        weights, thresholds, pace = new, new_thresholds, new_pace
    return weights, thresholds


def training_sample(docs: DataFrame, grades: DataFrame, id_col: str, text_col: str, per_grade: int) -> Sample | None:
    """At most ``per_grade`` documents a grade, None without graded ones.

    Features of fewer than ``LEAST_DOCUMENTS`` of them never enter the fit.
    Most features are that rare, so they are dropped before the rest is
    collected.
    """
    graded = grades.select(F.col(id_col).alias("id"), F.col("grade").cast("int")).dropna()
    known = [row["grade"] for row in graded.groupBy("grade").count().orderBy("grade").collect()]
    chosen = None
    for grade in known:
        part = graded.filter(F.col("grade") == grade).orderBy(F.xxhash64("id"), "id").limit(per_grade)
        chosen = part if chosen is None else chosen.unionByName(part)
    if chosen is None:
        return None

    @F.arrow_udf("array<struct<feature: bigint, n: int>>")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in few_at_once(batches):
            ends, features, counts = [0], [], []
            for text in texts.to_pylist():
                found = Counter()
                for word, n in Counter(WORDS.findall((text or "").lower())).items():
                    for feature in features_of(word):
                        found[feature] += n
                features += found
                counts += (min(n, MOST_COUNTED) for n in found.values())
                ends.append(len(features))
            found = pa.StructArray.from_arrays([pa.array(features, pa.int64()), pa.array(counts, pa.int32())], ["feature", "n"])
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), found)

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")
    document = F.array(F.struct(F.lit(None).cast("long").alias("feature"), F.col("grade").alias("n")))  # lists the documents under no feature
    found = texts.select("grade", counted("text").alias("found"), F.monotonically_increasing_id().alias("row")).select("row", F.inline(F.concat(document, "found")))
    by_feature = found.groupBy("feature").agg(F.collect_list("row").alias("rows"), F.collect_list("n").alias("counts"))
    table = by_feature.filter((F.size("rows") >= LEAST_DOCUMENTS) | F.col("feature").isNull()).toArrow().sort_by("feature").combine_chunks()
    if not len(table):
        return None
    rows, counts = (table[name].combine_chunks() for name in ("rows", "counts"))
    sizes = rows.value_lengths().to_numpy()
    rows, counts = rows.flatten().to_numpy(), counts.flatten().to_numpy()
    n_entries = len(rows) - sizes[-1]  # NULL is sorted last
    order = np.argsort(rows[n_entries:])
    places, levels = rows[n_entries:][order], counts[n_entries:][order].astype(np.int64)
    row, at = np.searchsorted(places, rows[:n_entries]), np.repeat(np.arange(len(sizes) - 1), sizes[:-1])
    order = np.lexsort((at, row))
    return Sample(levels, table["feature"].slice(0, len(sizes) - 1).to_numpy(), row[order], at[order], counts[:n_entries][order])


def split_by_amount(sample: Sample) -> np.ndarray:
    """Grades of the sample; where it has only 0 and 1, the heavier half of grade 1 becomes 2.

    Heavier means more occurrences of features that several documents of
    grade 1 and none of grade 0 have.
    """
    grades = sample.grades.copy()
    if set(grades) != {0, 1}:
        return grades
    toxic = grades == 1
    in_clean, in_toxic = (np.bincount(sample.at[chosen[sample.row]], minlength=len(sample.features)) for chosen in (~toxic, toxic))
    telling = ((in_toxic >= LEAST_DOCUMENTS) & (in_clean == 0))[sample.at]
    amount = np.bincount(sample.row[telling], sample.counts[telling], len(grades))
    grades[toxic & (amount > np.median(amount[toxic]))] = 2
    return grades


def fit(docs: DataFrame, grades: DataFrame, id_col: str = "doc_id", text_col: str = "text", per_grade: int = SAMPLE_PER_GRADE) -> SeverityModel:
    """Fit the model on documents with a row (id, ``grade``) in ``grades``.

    Rows without an id or grade are left out.  Without graded documents, or
    with one grade only, the model finds everything clean.
    """
    sample = training_sample(docs, grades, id_col, text_col, per_grade)
    if sample is None or len(set(sample.grades)) < 2:
        return SeverityModel({}, np.array([50.0]))
    levels = split_by_amount(sample)
    features, at, row = sample.features, sample.at, sample.row
    value = np.log1p(sample.counts)
    pull = np.bincount(at, value * (levels - levels.mean())[row], len(features)) / np.sqrt(np.bincount(at, value * value, len(features)) * levels.var())
    telling = np.flatnonzero(pull > LEAST_PULL)
    chosen = telling[np.argsort(-pull[telling], kind="stable")][:FIRST_FEATURES]
    while True:
        column = np.full(len(features), -1)
        column[chosen] = np.arange(len(chosen))
        used = column[at] >= 0
        x = np.zeros((len(levels), len(chosen)), np.float32)
        x[row[used], column[at[used]]] = value[used]
        weights, thresholds = ordinal_fit(x, levels)
        by_score, _ = score_slopes(x @ weights, thresholds, levels)
        gain = -np.bincount(at, value * by_score[row], len(features))  # of a first small weight, to be held against its penalty
        joining = telling[(column[telling] < 0) & (gain[telling] > PENALTY)]
        if not len(joining):
            break
        chosen = np.concatenate((chosen, joining))
    return SeverityModel({int(features[chosen[k]]): float(weights[k]) for k in np.flatnonzero(weights)}, thresholds)


def severity(text: Column, model: SeverityModel) -> Column:
    """``FIELDS`` of ``text``: expected severity, grade and whether it is toxic."""

    @F.arrow_udf("severity double, grade int, toxic boolean")
    def judged(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known: dict[str, tuple] = {}
        for texts in few_at_once(batches):
            rows = []
            for text in texts.to_pylist():
                counts = Counter()
                for word in WORDS.findall((text or "").lower()):
                    own = known.get(word)
                    if own is None:
                        if len(known) > REMEMBERED:
                            known.clear()
                        own = known[word] = tuple(feature for feature in features_of(word) if feature in model.weights)
                    if own:
                        counts.update(own)
                rows.append(model.judge(sum(model.weights[feature] * np.log1p(min(n, MOST_COUNTED)) for feature, n in counts.items())))
            yield records(dict(zip(FIELDS, map(list, zip(*rows, strict=True)), strict=True)) if rows else dict.fromkeys(FIELDS, []), FIELDS)

    return judged(text)


def grade_toxicity(docs: DataFrame, model: SeverityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``severity``, ``grade`` and ``toxic``.

    A missing or empty text is clean.  Each row is judged by itself, whatever
    its id; other columns are not read.
    """
    return docs.select(F.col(id_col), severity(F.col(text_col), model).alias("judged")).select(id_col, "judged.*")

"""Text quality without labelled data: heuristic votes, then a linear scorer.

Several simple rules look at a text and vote good, bad or not at all.  Their
votes overlap and err in different ways.  Expectation-maximisation estimates
how each rule votes on good and on bad texts; the data it needs are the
counts of all vote patterns in each script, a table bounded by the number of
rules.  The posterior of a document's votes is its weak label.  Rules are made
with some writing in mind: Japanese, say, has no spaces and thus very long
"words".  A rule that objects to most texts in a script does not fit it and
is not heard there.

A hashed linear scorer is then trained on the weak labels of a bounded sample
(``SAMPLE``).  It sees the shapes of words instead of the rules' figures and
gives every text a score, also where the rules abstain.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtrail.llm.texts import records

#: Most documents in the scorer's training sample.
SAMPLE = 4000
#: Hashed features of the scorer.
DIMENSIONS = 2048
PENALTY = 1e-4
STEPS = 300
#: The rules are strict: where they fit, each objects to at most such a share of good texts.
FALSE_ALARMS = 0.002
#: A rule does not fit a script if it objects to such a share of the texts it judges there.
UNFIT = 0.5
#: Scripts by the first byte of their characters in UTF-8: Latin, Greek and Cyrillic, Hebrew and
#: Arabic, Indic and others, Chinese and Japanese, Korean.  Other bytes belong to none.
FIRST_BYTES = ((0xC3, 0xCA), (0xCD, 0xD5), (0xD6, 0xE0), (0xE0, 0xE2), (0xE3, 0xEA), (0xEA, 0xEE))
SCRIPT_OF_BYTE = np.full(256, len(FIRST_BYTES))
for _script, (_first, _end) in enumerate(FIRST_BYTES):
    SCRIPT_OF_BYTE[_first:_end] = _script
SCRIPT_OF_BYTE[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = 0
#: Words in a block whose variety is taken.
BLOCK = 200
#: Distinct words whose features a task remembers.
REMEMBERED = 400_000
WORDS = re.compile(r"[^\x20\x09-\x0D]+")
LETTER_RUNS = re.compile(r"[^\W\d_]+|\d+")
BAD, NONE, GOOD = 0, 1, 2
FIELDS = {"weak_label": pa.float64(), "score": pa.float64(), "kept": pa.bool_()}


def votes(text: str, words: list[str]) -> tuple[int, ...]:
    """One vote per rule; a text without words gets only bad ones where it counts."""
    n = len(words)
    some = max(n, 1)
    again = sum(one == following for one, following in pairwise(words)) / some
    variety = len(set(words)) / some
    upper = sum(word.isupper() and len(word) > 1 for word in words) / some
    signs = sum(text.count(sign) for sign in "#*$%&|<>{}=") / some
    stops = sum(text.count(mark) for mark in ".?!…。") / some
    lines = [line for line in text.split("\n") if line.strip()]
    repeated_lines = 1 - len(set(lines)) / max(len(lines), 1)
    length = sum(map(len, words)) / some
    rules = (
        (n == 0, n >= 20),
        (again > 0.1, again < 0.02 and n >= 20),
        (n >= 50 and variety < 0.25, n >= 50 and variety > 0.35),
        (upper > 0.3, upper < 0.05 and n >= 5),
        (signs > 0.1, signs < 0.01 and n >= 5),
        (n >= 20 and not 0.01 < stops < 0.5, 0.02 < stops < 0.35),
        (repeated_lines > 0.3, len(lines) > 2 and repeated_lines < 0.05),
        (not 2 <= length <= 15, 3 <= length <= 10),
    )
    return tuple(BAD if bad else GOOD if good else NONE for bad, good in rules)


def pattern_of(own: tuple[int, ...]) -> int:
    """The votes as one number in base 3."""
    return sum(vote * 3**place for place, vote in enumerate(own))


N_RULES = len(votes("", []))


def script_of(text: str) -> int:
    """The script of most letters in the text; Latin where there are none."""
    data = np.frombuffer(text.encode(errors="replace"), np.uint8)
    return int(np.bincount(SCRIPT_OF_BYTE[data], minlength=len(FIRST_BYTES) + 1)[: len(FIRST_BYTES)].argmax())


def described_by(text: str, words: list[str]) -> int:
    """Votes and script of a text as one number."""
    return pattern_of(votes(text, words)) + 3**N_RULES * script_of(text)


def vote_table(patterns: np.ndarray) -> np.ndarray:
    return patterns[:, None] // 3 ** np.arange(N_RULES) % 3


def heard(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The vote table without the votes of rules that do not fit a pattern's script."""
    table, scripts = vote_table(patterns), patterns // 3**N_RULES
    for script in np.unique(scripts):
        own = scripts == script
        objections, agreements = (counts[own] @ (table[own] == vote) for vote in (BAD, GOOD))
        table[np.ix_(own, objections > UNFIT * (objections + agreements))] = NONE
    return table


def posteriors(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The chance that a text with each vote pattern is good.

    Starts from "good unless a rule objects", as most faults trip only one
    rule.  Then it alternates between estimating how often every rule objects
    to good and to bad texts and the patterns' posteriors until they settle.
    A rule that abstains says nothing.
    """
    table = heard(patterns, counts)
    objects, agrees = (table == BAD).astype(float), (table == GOOD).astype(float)
    good = np.where(objects.any(axis=1), 0.1, 0.9)
    while True:
        logs = []
        for share, most in ((good, FALSE_ALARMS), (1 - good, 1.0)):
            weight = share * counts
            objections, agreements = weight @ objects, weight @ agrees
            rate = np.minimum((objections + 0.1) / (objections + agreements + 0.2), most)
            logs.append(np.log((weight.sum() + 1) / (counts.sum() + 2)) + objects @ np.log(rate) + agrees @ np.log(1 - rate))
        new = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -50, 50)))
        if np.abs(new - good).max(initial=0) < 1e-6:
            return new
        good = new


def variety(words: list[str]) -> float:
    """Mean share of distinct words in blocks of ``BLOCK`` words over the whole text.

    Blocks of one size make long and short texts comparable.  The last block
    reaches back to be full and counts by the words it adds.
    """
    n = len(words)
    if n <= BLOCK:
        return len(set(words)) / max(n, 1)
    distinct = sum(len(set(words[end - BLOCK : end])) for end in range(BLOCK, n + 1, BLOCK))
    return (distinct + len(set(words[-BLOCK:])) * (n % BLOCK) / BLOCK) / n


class Shapes(dict):
    """The hashed shape of a word: runs of letters by case, digits and signs as they are."""

    def __missing__(self, word: str) -> int:
        from xxhash import xxh32_intdigest

        if len(self) > REMEMBERED:
            self.clear()
        shape = LETTER_RUNS.sub(lambda run: "0" if run[0][0].isdigit() else "A" if run[0].isupper() and len(run[0]) > 1 else "Aa" if run[0][0].isupper() else "a", word)
        self[word] = value = xxh32_intdigest(shape) % (DIMENSIONS - 4) + 4
        return value

    def features(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Feature numbers and values: root shares of the words, repeated words and variety."""
        n = max(len(words), 1)
        counts = Counter(map(self.__getitem__, words))
        counts[0] = sum(one == following for one, following in pairwise(words))
        counts[1] = sum(one == later for one, later in zip(words, words[2:], strict=False))
        counts[2] = variety(words) * n
        counts[3] = n if not words else 0
        return np.fromiter(counts, np.int64, len(counts)), np.sqrt(np.fromiter(counts.values(), float, len(counts)) / n)


def vote_patterns(text: Column) -> Column:
    """The rules' votes on ``text`` and its script as one number; NULL counts as empty."""

    @F.arrow_udf("int")
    def voted(texts: pa.Array) -> pa.Array:
        return pa.array([described_by(text or "", WORDS.findall(text or "")) for text in texts.to_pylist()], pa.int32())

    return voted(text)


def linear_fit(x: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Weights and intercept of a logistic scorer for labels between 0 and 1."""
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    labels = labels.astype(x.dtype)
    weights = ahead = np.zeros(x.shape[1], x.dtype)
    rate = x.dtype.type(4 / (np.square(x).sum(axis=1).max(initial=1) + PENALTY))
    for step in range(STEPS):
        slope = x.T @ (1 / (1 + np.exp(-np.clip(x @ ahead, -50, 50))) - labels) / max(len(x), 1) + x.dtype.type(PENALTY) * ahead
        new = ahead - rate * slope
        ahead = new + x.dtype.type(step / (step + 3)) * (new - weights)
        weights = new
    return weights


def score_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample: int = SAMPLE) -> DataFrame:
    """One row per row of ``docs``: its id, ``weak_label``, ``score`` and ``kept``.

    ``weak_label`` is the posterior of the rules' votes, ``score`` the trained
    scorer's chance that the text is good, ``kept`` whether that is at least
    one half.  A missing text is an empty one.  Each row is judged by itself,
    whatever its id; other columns are not read.  An empty table gives an
    empty one.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    counted = texts.groupBy(vote_patterns(F.col("text")).alias("pattern")).count().orderBy("pattern").collect()
    patterns = np.array([row["pattern"] for row in counted], np.int64)
    good = posteriors(patterns, np.array([row["count"] for row in counted], float))
    labels = dict(zip(patterns.tolist(), good.tolist(), strict=True))
    weights = _train(texts, labels, sample)

    @F.arrow_udf("weak_label double, score double, kept boolean")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        shapes = Shapes()
        for part in batches:
            columns: dict[str, list] = {name: [] for name in FIELDS}
            for text in part.to_pylist():
                words = WORDS.findall(text or "")
                at, values = shapes.features(words)
                score = float(1 / (1 + np.exp(-np.clip(values @ weights[at] + weights[-1], -50, 50))))
                columns["weak_label"].append(labels[described_by(text or "", words)])
                columns["score"].append(score)
                columns["kept"].append(score >= 0.5)
            yield records(columns, FIELDS)

    return texts.select(F.col("id").alias(id_col), scored("text").alias("scored")).select(id_col, "scored.*")


def _train(texts: DataFrame, labels: dict[int, float], sample: int) -> np.ndarray:
    """Fit the scorer on the ``sample`` documents with the smallest id hashes."""
    chosen = texts.select("id").filter("id is not null").distinct().orderBy(F.xxhash64("id"), "id").limit(sample)

    @F.arrow_udf("pattern int, at binary, share binary")
    def described(part: pa.Array) -> pa.Array:
        shapes, rows = Shapes(), []
        for text in part.to_pylist():
            words = WORDS.findall(text or "")
            at, values = shapes.features(words)
            rows.append({"pattern": described_by(text or "", words), "at": at.tobytes(), "share": values.tobytes()})
        return pa.array(rows, pa.struct([("pattern", pa.int32()), ("at", pa.binary()), ("share", pa.binary())]))

    rows = texts.join(F.broadcast(chosen), "id").select("id", described("text").alias("found")).select("id", "found.*").collect()
    rows.sort(key=lambda row: (row["id"], row["pattern"], bytes(row["share"])))
    x = np.zeros((len(rows), DIMENSIONS), np.float32)
    for row, own in zip(x, rows, strict=True):
        row[np.frombuffer(own["at"], np.int64)] = np.frombuffer(own["share"])
    return linear_fit(x, np.array([labels[row["pattern"]] for row in rows]))

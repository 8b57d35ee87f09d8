"""Small documents made up for the tests, with odd rows among them."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
#: Column names that operators use themselves.
CLASHING = ("size", "row", "shard", "slot", "id", "copies", "target", "fingerprint", "found", "hash", "unit", "words", "severity")


VOCABULARY = "the of and river stone cloud Größe été мир walks 42 under light, tree. winter; a Garden song road? BRIGHT moon's field".split()


def sentence(choice: random.Random, n: int) -> str:
    return " ".join(choice.choice(VOCABULARY) for _ in range(n))


def documents(seed: int = 1, n: int = 60) -> list[tuple]:
    """Texts of 0 to 300 words with exact and near copies, shared passages and NULLs."""
    choice = random.Random(seed)
    passage = sentence(choice, 60)
    texts: list[str | None] = [None, "", " \n\t ", "one", "two words", passage, "word " * 5000, "x" * 3000]
    while len(texts) < n:
        kind = choice.randrange(6)
        own = sentence(choice, choice.randrange(1, 300))
        if kind == 0:
            own = choice.choice([text for text in texts if text]) or own
        elif kind == 1:
            own = f"{sentence(choice, 20)}\n{passage}\t{own}"
        elif kind == 2:
            own = choice.choice([text for text in texts if text]) + " end"
        texts.append(own)
    return [(at, text, "en", choice.choice(["a", "b", "ü", None]), len(text or "")) for at, text in enumerate(texts)]


def frame(spark, rows: list[tuple], clashing: bool = False):
    """The rows over several partitions, on request with columns named like the operators' own."""
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    if clashing:
        docs = docs.selectExpr("*", *(f"'own' AS {name}" for name in CLASHING))
    return docs

"""The weak-label model: estimated posteriors, and accuracy on made-up texts."""

import random

import numpy as np

from adtrail.llm.quality import BAD, GOOD, N_RULES, NONE, posteriors, score_quality, variety, vote_table
from tests.llm.samples import documents, frame


def test_posteriors_tell_good_from_bad():
    choice = np.random.default_rng(5)
    good = choice.random(20_000) < 0.8
    objects = choice.random((20_000, N_RULES)) < np.where(good[:, None], 0.001, 0.35)
    votes = np.where(objects, BAD, np.where(choice.random(objects.shape) < 0.2, NONE, GOOD))
    patterns, at, counts = np.unique(votes @ 3 ** np.arange(N_RULES), return_inverse=True, return_counts=True)
    assert (vote_table(patterns)[at] == votes).all()
    assert ((posteriors(patterns, counts.astype(float))[at] > 0.5) == good).mean() > 0.98


def test_junk_scores_low(spark):
    choice = random.Random(6)
    words = ["".join(choice.choice(["ri", "ver", "sto", "ne", "cla", "ud", "wal", "ter"]) for _ in range(choice.randrange(1, 5))) for _ in range(3000)]
    rows, good = [], {}
    for k in range(400):
        lines = [" ".join(choice.choices(words, k=choice.randrange(8, 30))).capitalize() + "." for _ in range(choice.randrange(2, 9))]
        text, good[k] = "\n".join(lines), k % 4 > 0
        if not good[k]:
            text = choice.choice([text.replace(" ", "### "), " | ".join(text.split()), " ".join(word for word in text.split() for _ in range(6)), text.upper().replace(" ", "!! ")])
        rows.append((k, text, None, None, None))
    found = score_quality(frame(spark, rows, clashing=True)).collect()
    assert np.mean([row["kept"] == good[row["doc_id"]] for row in found]) > 0.95
    assert np.mean([(row["weak_label"] > 0.5) == good[row["doc_id"]] for row in found]) > 0.95


def test_rules_do_not_condemn_a_script(spark):
    """Made-up Japanese and Russian texts are a part of the documents; junk in any script is still found."""
    choice = random.Random(8)
    japanese = lambda n: "".join("".join(choice.choices("川の水は静かに流れ人々が町を歩く春になると花咲いて", k=choice.randrange(12, 40))) + choice.choice(["。", "。\n", "、"]) for _ in range(n))
    words = {"en": "the river ran past old mill and nobody walked there for years".split(), "ru": "река текла мимо старой мельницы и никто не ходил туда много лет".split()}
    prose = lambda lang, n: "\n".join(f"{choice.choice(words[lang]).capitalize()} {' '.join(''.join(choice.sample(word, len(word))) for word in choices)}." for choices in (choice.choices(words[lang], k=12) for _ in range(n)))
    rows, good = [], {}
    for k in range(600):
        text = japanese(choice.randrange(5, 60)) if k % 5 == 0 else prose("ru" if k % 5 == 1 else "en", choice.randrange(2, 12))
        good[k] = k % 7 > 0
        rows.append((k, text if good[k] else " ".join(text.split()[0][:6] for _ in range(80)), None, None, None))
    found = {row["doc_id"]: row for row in score_quality(frame(spark, rows)).collect()}
    assert np.mean([found[k]["kept"] and found[k]["weak_label"] > 0.5 for k in range(600) if good[k] and k % 5 == 0]) > 0.95
    assert np.mean([found[k]["kept"] == good[k] for k in range(600)]) > 0.95


def test_variety_covers_the_whole_text():
    prose = [f"word{k % 150}" for k in range(200)]
    assert variety(prose) == variety(prose * 30) == 0.75
    assert abs(variety(prose + ["one", "two", "three", "four"] * 500) - (150 + 2000 * 0.02) / 2200) < 1e-9
    assert variety([]) == 0 and variety(["one"]) == 1


def test_odd_rows(spark):
    rows = documents() * 2 + [(None, "No id here.", None, None, None)]
    found = score_quality(frame(spark, rows)).collect()
    assert len(found) == len(rows) and all(0 <= row["score"] <= 1 for row in found)
    assert score_quality(frame(spark, [])).collect() == []

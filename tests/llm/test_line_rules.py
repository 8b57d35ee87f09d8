"""Line-first cleaning: counts against a plain count, verdicts on typical lines."""

import re

from adtrail.llm.line_rules import clean_lines
from tests.llm.samples import documents, frame

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PROSE = "The river ran past the old mill, and nobody had walked there for years. It was quiet."


def expected(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
    repeated = {k + j for k, window in enumerate(windows) if windows.count(window) > 1 for j in range(5)} if len(words) < 1000 else range(len(words))
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), sum(line in lines[:k] for k, line in enumerate(lines)), len(repeated)


def test_counts(spark):
    rows = [row for row in documents(2) if row[1] != "x" * 3000]
    rows += [(200, "a b c d e a b c d e\na b c d e\n\n \na b c d e", None, None, None), (201, "# | <a> $5\r\n# | <a> $5\r", None, None, None)] * 2
    found = clean_lines(frame(spark, rows, clashing=True)).collect()
    counts = sorted(tuple(row)[:6] for row in found)
    assert counts == sorted((row[0], *expected(row[1])) for row in rows)
    for row in found:
        assert row["base_failed"] == (row["n_words"] < 10 or 100 * row["n_repeat_words"] > 20 * row["n_words"])
        assert not (row["base_failed"] and row["kept"]) and (row["clean_text"] is not None) == row["kept"]


def test_lines_fall_before_documents(spark):
    menu = "Home | News | Sport | Weather | Shop | Contact | Jobs"
    texts = [PROSE, f"{menu}\n{PROSE}\nAll rights reserved.", "\n".join(f"{menu} {k}" for k in range(4)) + "\nA short sentence ends it.", "WIN!! BIG!! MONEY!! NOW!! CALL!! US!! TODAY!! OR!! NEVER!! AGAIN!! EVER!!"]
    found = {row["doc_id"]: row for row in clean_lines(frame(spark, [(k, text, None, None, None) for k, text in enumerate(texts)])).collect()}
    assert [found[k]["kept"] for k in range(4)] == [True, True, False, False]
    assert found[1]["clean_text"] == PROSE


def test_menus_with_one_entry_a_line(spark):
    menu = "Home\nAbout us\n\nOur products\nNews\nJobs and careers\nContact\nSite map"
    verse = "The river ran,\nthe mill stood still.\nNobody came,\nnobody will."
    texts = [menu, verse, f"{menu}\n{PROSE}\n{PROSE[::-1]}"]
    found = {row["doc_id"]: row for row in clean_lines(frame(spark, [(k, text, None, None, None) for k, text in enumerate(texts)])).collect()}
    assert [found[k]["kept"] for k in range(3)] == [False, True, True]
    assert found[1]["clean_text"] == verse and found[2]["clean_text"].strip() == f"{PROSE}\n{PROSE[::-1]}"


def test_empty_table(spark):
    assert clean_lines(frame(spark, [])).collect() == []


def test_prose_and_lists_are_no_menus(spark):
    recipe = "Pancakes for four\n- 200 g flour\n- 2 eggs\n- milk\n* salt\n- butter\nStir everything and fry it until both sides are brown."
    plain = "Simple bread\nIngredients:\nFlour\nWater\nYeast\nSalt\nOlive oil\nKnead it all well, let it rest for an hour, then bake it."
    texts = [
        "She started a blog in 2010 and never looked back. It is read by many.", "Good design in the city needs patience. It takes many years to grow.", recipe, plain,
        "2 eggs\n200 g flour\n1 pinch of salt\n100 ml milk\n50 g butter\nMix and fry.",
    ]
    found = {row["doc_id"]: row for row in clean_lines(frame(spark, [(k, text, None, None, None) for k, text in enumerate(texts)])).collect()}
    assert all(found[k]["kept"] and found[k]["clean_text"] == text for k, text in enumerate(texts))


def test_lines_of_a_whole_source_are_boilerplate(spark):
    """Made-up pages of two sites with notices in other languages; one text of the second site has 40 near copies."""
    notice = "Alle Rechte liegen beim Verlag Beispiel, Nachdruck verboten"
    own = lambda k: f"Page {k} tells how the {k} mills of that valley were built, by whom, and what became of them."
    copied = "Diese Zeile steht nur in Kopien eines Textes\n" + own(999)
    rows = [(k, f"{notice}\n{own(k)}", None, "a", None) for k in range(60)]
    rows += [(100 + k, f"{copied}\nCopy {k} of it.", None, "b", None) for k in range(40)] + [(200, f"{notice}\n{own(200)}", None, "b", None), (201, f"{notice}\nNothing else here.", None, "a", None)]
    found = {row["doc_id"]: row for row in clean_lines(frame(spark, rows)).collect()}
    assert all(found[k]["clean_text"].strip() == own(k) for k in range(60))
    assert all(found[100 + k]["clean_text"] == f"{copied}\nCopy {k} of it." for k in range(40))
    assert found[200]["clean_text"] == f"{notice}\n{own(200)}" and not found[201]["kept"]

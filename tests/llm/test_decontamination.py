"""Benchmark passages against a search for every window in every text."""

import random
import re

from adtrail.llm.decontamination import BLOCK_WORDS, find_contamination, matches
from tests.llm.samples import documents, frame, sentence

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))


def expected(text, items):
    words, hit, found = words_of(text), set(), set()
    for item_id, item in items:
        own = words_of(item)
        size = min(13, len(own))
        windows = {tuple(own[k : k + size]) for k in range(len(own) - size + 1)} if own else set()
        for k in range(len(words) - size + 1 if own else 0):
            if tuple(words[k : k + size]) in windows:
                hit |= set(range(k, k + size))
                found.add(str(item_id))
    return len(words), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(words)


def made_up():
    choice = random.Random(5)
    items = [(k, sentence(choice, choice.choice([1, 2, 5, 12, 13, 14, 30, 60]))) for k in range(12)]
    items += [(50, None), (51, " ,;"), (52, items[7][1]), (7, items[7][1]), (53, "zebra"), (54, "zebra quagga")]
    rows = documents(3)
    for k in range(30):
        item = choice.choice(items)[1] or ""
        part = item.split()[choice.randrange(3) :]
        rows.append((100 + k, f"{sentence(choice, choice.randrange(90))}, {'-'.join(part).upper()} {sentence(choice, choice.randrange(400))} Zebra!quagga", None, None, None))
    return rows, items


def test_every_window_is_found(spark):
    rows, items = made_up()
    long_items = [item for item in items if len(words_of(item[1])) > 4]
    for chosen in (items, long_items):
        table = spark.createDataFrame(chosen, "item_id long, text string")
        found = find_contamination(frame(spark, rows, clashing=True), table, with_text=False).collect()
        assert sorted((row["doc_id"], row["n_words"], row["n_hit"], row["item_ids"], row["contaminated"]) for row in found) == sorted((row[0], *expected(row[1], chosen)) for row in rows)


def test_blocks_of_items_give_the_same(spark):
    rows, items = made_up()
    table, docs = spark.createDataFrame(items, "item_id long, text string"), frame(spark, rows)
    by_block = [{row["doc_id"]: row["found"] for row in docs.select("doc_id", matches(docs["text"], table, block_words=size).alias("found")).collect()} for size in (20, BLOCK_WORDS)]
    assert by_block[0] == by_block[1]


def test_passages_are_cut_out(spark):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu"
    texts = [f"Before it: {item.title()}! After it.", item, f"{'other ' * 400}{item}", "Nothing here.", None]
    table = spark.createDataFrame([(1, item)], "item_id long, text string")
    found = find_contamination(frame(spark, [(k, text, None, None, None) for k, text in enumerate(texts)]), table).collect()
    assert {row["doc_id"]: row["clean_text"] for row in found} == {0: "Before it: ! After it.", 1: "", 2: texts[2], 3: texts[3], 4: None}


def test_long_passages_leave_long_texts(spark):
    item = " ".join(f"word{k}" for k in range(400))
    text = f"{'before ' * 5000}{item}{' after' * 5000}"
    table = spark.createDataFrame([(1, item)], "item_id long, text string")
    row = find_contamination(frame(spark, [(1, text, None, None, None)]), table).first()
    assert not row["contaminated"] and row["n_hit"] == 400 and row["clean_text"] == text.replace(item, "")


def test_no_items_and_no_documents(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    assert not any(row["contaminated"] for row in find_contamination(frame(spark, documents()), none).collect())
    assert find_contamination(frame(spark, []), none).collect() == []


def test_each_automaton_is_built_once_for_many_batches(monkeypatch):
    from types import SimpleNamespace

    from adtrail.llm import decontamination

    built = []

    class Counted(decontamination.ItemAutomaton):
        def __init__(self, items, window):
            built.append(len(items))
            super().__init__(items, window)

    monkeypatch.setattr(decontamination, "ItemAutomaton", Counted)
    item = lambda k: (str(k), [b"w%d" % (k * 20 + at) for at in range(15)])
    blocks = [SimpleNamespace(value=[item(k)]) for k in range(3)]
    batches = [[b" ".join(item(k)[1]), None, b"nothing here"] for k in range(3)] * 4
    for chosen, builds, text_bytes in ((blocks, 3, 10**6), (blocks, 36, 1), (blocks[:1], 1, 1)):
        built.clear()
        rows = [row for part in decontamination.search_texts(iter(batches), chosen, 13, text_bytes) for row in zip(*part, strict=True)]
        assert len(built) == builds and [row[0] for row in rows] == [text for batch in batches for text in batch]
        assert [row[2] for row in rows[::3]] == [{str(k)} if k < len(chosen) else set() for k in range(3)] * 4

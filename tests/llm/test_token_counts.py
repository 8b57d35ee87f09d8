"""Token counts against the tokenizer library itself."""

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from adtrail.llm.token_counts import PieceCounter, count_tokens
from tests.llm.samples import documents, frame

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEXTS = ["a<|endoftext|>b", "<|endoftext|>", "it's  three   spaces\n\n x", "\x1c\x85　 tab\t\t", "ﬀ ½ ²x 中文字 🙂🙂", "ٱՠ ࢏ \U000107bb 1\U00011de1"]


@pytest.fixture(scope="module")
def both():
    with open(FILE, encoding="utf-8") as file:
        return PieceCounter(file.read()), Tokenizer.from_file(FILE)


@settings(max_examples=300, deadline=None)
@given(text=st.text(max_size=60))
def test_any_text_counts_like_the_library(both, text):
    counter, library = both
    assert counter.count(text) == len(library.encode(text, add_special_tokens=False).ids)


def test_characters_of_every_block(both):
    counter, library = both
    texts = [f"a{chr(code)}1 {chr(code)}{chr(code)}x" for code in range(1, 0x20000, 7) if not 0xD800 <= code < 0xE000]
    expected = library.encode_batch(texts, add_special_tokens=False)
    assert [counter.count(text) for text in texts] == [len(one.ids) for one in expected]


def test_documents(spark, both):
    rows = documents() + [(100 + at, text, None, None, None) for at, text in enumerate(TEXTS)]
    rows += rows[:9]
    found = count_tokens(frame(spark, rows, clashing=True), FILE, limit=100).collect()
    expected = [(row[0], len((row[1] or "").encode()), len(both[1].encode(row[1] or "", add_special_tokens=False).ids)) for row in rows]
    assert sorted(map(tuple, found)) == sorted((*row, row[2] > 100) for row in expected)


def test_empty_table(spark):
    assert count_tokens(frame(spark, []), FILE, limit=1).collect() == []

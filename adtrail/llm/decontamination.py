"""Find and remove passages of benchmark items in training texts.

The items, lower-cased and cut into words, form a generalised suffix
automaton.  A text is streamed through it once; the automaton tells, after
every word, how many of the last words stand together in some item.  Once
that length reaches a whole window, the covered words are marked.

Benchmarks are small beside a corpus, but nothing limits them: the items are
split into blocks of at most ``BLOCK_WORDS`` words, each block becomes one
automaton of bounded size, and a task holds one at a time.  With several
blocks a task takes in many texts before it goes through the automata, so
building these costs little beside the search.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtrail.llm.texts import few_at_once, records, utf8

#: Words in a window; an item with fewer words is one window as a whole.
WINDOW = 13
#: Most words in one automaton (about 1 KB of memory per word).
BLOCK_WORDS = 100_000
#: Bytes of text that a task searches with one automaton before it builds the next.
TEXT_BYTES = 64_000_000
#: Covered share of a text, in percent, from which it counts as contaminated.
COVERAGE_PERCENT = 5
#: A run of so many covered words (two windows) is cut out even of a text that is not contaminated.
SPAN_WORDS = 2 * WINDOW
#: Lower-cases A-Z, keeps digits, letters and everything beyond ASCII, and blanks the rest.
FOLD = bytes(
    byte + 32 if 0x41 <= byte <= 0x5A else byte if byte >= 0x80 or 0x30 <= byte <= 0x39 or 0x61 <= byte <= 0x7A else 0x20
    for byte in range(256)
)
FIELDS = {"n_words": pa.int64(), "n_hit": pa.int64(), "item_ids": pa.list_(pa.string()), "clean_text": pa.string()}


def words_of(text: bytes | None) -> list[bytes]:
    return text.translate(FOLD).split() if text else []


class ItemAutomaton:
    """Suffix automaton over the word sequences of several items."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int = WINDOW):
        self.steps: list[dict[bytes, int]] = [{}]
        self.links, self.lengths = [-1], [0]
        self.windows: dict[tuple[bytes, ...], set[str]] = {}
        ends = []
        for item_id, words in items:
            state = 0
            for word in words:
                state = self._extend(state, word)
            size = min(window, len(words))
            for start in range(len(words) - size + 1 if words else 0):
                self.windows.setdefault(tuple(words[start : start + size]), set()).add(item_id)
            if 0 < len(words) < window:
                ends.append(words)
        self.sizes = sorted({len(key) for key in self.windows})
        self._mark(window, ends)

    def _extend(self, last: int, word: bytes) -> int:
        """The state after ``word`` follows state ``last``; adds what is missing."""
        steps, links, lengths = self.steps, self.links, self.lengths
        known = steps[last].get(word)
        if known is not None:
            return known if lengths[known] == lengths[last] + 1 else self._split(last, word, known)
        new = len(steps)
        steps.append({})
        lengths.append(lengths[last] + 1)
        links.append(0)
        while last != -1 and word not in steps[last]:
            steps[last][word] = new
            last = links[last]
        if last != -1:
            known = steps[last][word]
            links[new] = known if lengths[known] == lengths[last] + 1 else self._split(last, word, known)
        return new

    def _split(self, last: int, word: bytes, known: int) -> int:
        """Give the shorter sequences of state ``known`` a state of their own."""
        copy = len(self.steps)
        self.steps.append(dict(self.steps[known]))
        self.lengths.append(self.lengths[last] + 1)
        self.links.append(self.links[known])
        self.links[known] = copy
        while last != -1 and self.steps[last].get(word) == known:
            self.steps[last][word] = copy
            last = self.links[last]
        return copy

    def _mark(self, window: int, short_items: list[list[bytes]]) -> None:
        """``enough[state]``: the matching length from which a window ends in that state."""
        self.enough = [window] * len(self.steps)
        for words in short_items:
            state = 0
            for word in words:
                state = self.steps[state][word]
            self.enough[state] = min(self.enough[state], len(words))
        for state in sorted(range(1, len(self.steps)), key=self.lengths.__getitem__):
            parent = self.links[state]
            if self.enough[parent] <= self.lengths[parent]:
                self.enough[state] = 0  # a window is a suffix of every sequence here

    def search(self, words: list[bytes], hit: bytearray, items: set[str]) -> None:
        """Mark the words covered by windows and collect the items these come from."""
        steps, links, lengths, enough = self.steps, self.links, self.lengths, self.enough
        start, state, length = steps[0], 0, 0
        for at, word in enumerate(words):
            following = steps[state].get(word)
            if following is None:
                if word not in start:
                    state = length = 0
                    continue
                while following is None:
                    state = links[state]
                    following = steps[state].get(word)
                length = lengths[state]
            state = following
            length += 1
            if length >= enough[state]:
                for size in self.sizes:
                    if size <= length and (found := self.windows.get(tuple(words[at + 1 - size : at + 1]))):
                        hit[at + 1 - size : at + 1] = b"\x01" * size
                        items |= found


def long_runs(hit: bytearray, least: int = SPAN_WORDS) -> bytearray:
    """``hit`` with only its runs of at least ``least`` marked words."""
    runs = bytearray(len(hit))
    for run in re.finditer(b"\x01{%d,}" % least, hit):
        runs[run.start() : run.end()] = run[0]
    return runs


def without_hits(text: bytes, hit: bytearray) -> str:
    """The text without the hit words and what stands between them."""
    folded, kept, at, start = text.translate(FOLD), [], 0, 0
    previous = 0
    for flag in hit:
        while folded[at] == 0x20:
            at += 1
        end = folded.find(b" ", at)
        end = len(folded) if end < 0 else end
        if flag and not previous:
            kept.append(text[start:at])
        if flag:
            start = end
        previous, at = flag, end
    kept.append(text[start:])
    return b"".join(kept).decode(errors="ignore")


def item_blocks(items: DataFrame, id_col: str, text_col: str, block_words: int) -> Iterator[list[tuple[str, list[bytes]]]]:
    """The items with words, in blocks of at most ``block_words`` (or one longer item)."""
    block, size = [], 0
    rows = items.select(F.col(id_col).cast("string").alias("id"), F.encode(text_col, "UTF-8").alias("text"))
    for row in rows.toLocalIterator():
        words = words_of(row["text"] and bytes(row["text"]))
        if not words:
            continue
        if block and size + len(words) > block_words:
            yield block
            block, size = [], 0
        block.append((row["id"] or "", words))
        size += len(words)
    if block:
        yield block


def in_chunks(batches: Iterator[list[bytes | None]], least_bytes: int) -> Iterator[list[bytes | None]]:
    """The texts of ``batches`` in lists of at least ``least_bytes``, but for the last one."""
    chunk, size = [], 0
    for texts in batches:
        chunk += texts
        size += sum(len(text) for text in texts if text)
        if size >= least_bytes:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def search_texts(batches: Iterator[list[bytes | None]], blocks: list, window: int, text_bytes: int = TEXT_BYTES) -> Iterator[tuple[list, list[bytearray], list[set[str]]]]:
    """Lists of texts with the hit words and found items of each.

    ``blocks`` are broadcast lists of items.  A single automaton is built once
    and searches every batch as it comes.
    """
    only = ItemAutomaton(blocks[0].value if blocks else [], window) if len(blocks) < 2 else None
    for texts in in_chunks(batches, 0 if only else text_bytes):
        hits: list[bytearray | None] = [None] * len(texts)
        found: list[set[str]] = [set() for _ in texts]
        for automaton in [only] if only else (ItemAutomaton(block.value, window) for block in blocks):
            for at, text in enumerate(texts):
                words = words_of(text)
                if hits[at] is None:
                    hits[at] = bytearray(len(words))
                automaton.search(words, hits[at], found[at])
        yield texts, hits, found


def matches(text: Column, items: DataFrame, item_id_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW, coverage_percent: int = COVERAGE_PERCENT, with_text: bool = True, block_words: int = BLOCK_WORDS) -> Column:
    """What ``text`` shares with the items: a struct of ``FIELDS``.

    ``clean_text`` is the text with its hit passages cut out: all of them where
    they cover at least ``coverage_percent`` of the words, and otherwise those
    of at least ``SPAN_WORDS`` words.  The driver reads and sends out one block
    of items at a time.
    """
    spark = items.sparkSession
    blocks = [spark.sparkContext.broadcast(block) for block in item_blocks(items, item_id_col, item_text_col, block_words)]
    fields = {name: kind for name, kind in FIELDS.items() if with_text or name != "clean_text"}
    types = "n_words bigint, n_hit bigint, item_ids array<string>" + ", clean_text string" * with_text

    @F.arrow_udf(types)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts, hits, found in search_texts(map(utf8, few_at_once(batches)), blocks, window):
            n_hit = [sum(hit) for hit in hits]
            columns = {"n_words": [len(hit) for hit in hits], "n_hit": n_hit, "item_ids": [sorted(own) for own in found]}
            if with_text:
                columns["clean_text"] = [
                    without_hits(text, hit if 100 * n >= coverage_percent * len(hit) else long_runs(hit)) if n else text and text.decode()
                    for text, hit, n in zip(texts, hits, n_hit, strict=True)
                ]
            yield records(columns, fields)

    return search(text)


def is_contaminated(found: str, coverage_percent: int = COVERAGE_PERCENT) -> Column:
    """Whether the windows in struct column ``found`` cover enough of the text."""
    n_hit, n_words = F.col(f"{found}.n_hit"), F.col(f"{found}.n_words")
    return (n_hit > 0) & (100 * n_hit >= coverage_percent * n_words)


def find_contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", with_text: bool = True) -> DataFrame:
    """One row per document: word counts, the items found, the verdict and the cleaned text.

    A NULL or empty text has no words and is clean; so is every text when
    there are no items.  Items without words are ignored, repeated items
    count once per id.  Each row is judged by itself, whatever its id, and
    other columns are not read.  An empty table gives an empty one.
    """
    found = docs.select(F.col(id_col), matches(F.col(text_col), items, with_text=with_text).alias("found"))
    return found.select(id_col, "found.*", is_contaminated("found").alias("contaminated"))

"""Line-first cleaning: judge every line, drop the failing ones, then the text.

A page often mixes prose with menus, notices and decoration.  Judging lines
first keeps the prose; a document is rejected only when the failing lines
held too much of its text, or when it is too short or repeats itself.

What belongs to a site rather than to a page shows in the other pages: a
short line that many different documents of one source share is
boilerplate, in any language.  Copies of one document do not count as
different.  A few rules also know menus and notices by their looks.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtrail.llm.texts import records

#: Notices that can be told without other pages.
NOTICES = re.compile(
    r"\b(?:all rights reserved|privacy policy|cookie policy|terms of use|terms of service|enable javascript|accept cookies|sign in to|log in to|subscribe to our"
    r"|click here|lorem ipsum|powered by|back to top)\b",
    re.IGNORECASE,
)
#: A notice is a short line; longer lines that merely mention one are prose.
NOTICE_WORDS = 20
#: A line is boilerplate if such a share of its source's documents have it, but no fewer than so many.
SHARED, LEAST_SHARING = 0.02, 10
#: It must also be in one of so many documents of the whole table.  The shared lines are
#: thus at most so many times the mean number of short lines in a document.
RAREST = 10_000
WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOLS = re.compile(r"[#*$%&|<>]")
#: Marks that separate the entries of a menu or bread-crumb trail.
SEPARATORS = frozenset(("|", ">", "<", "/", "»", "·", "•", "::", "-", "*"))
SENTENCE_END = re.compile(r"[.!?…。！？;:]")
SHOUTED = re.compile(r"[!?]{2,}$|[#*$%&<>]{2,}")
#: Share of a line's words that separators or decorated words may make up.
MOST_MARKS = 0.2
#: Lines of this many words need a sentence mark somewhere.
UNBROKEN_WORDS = 60
BULLETS = frozenset(("-", "*", "•", "·", ">"))
#: So many lines in a row, each of few words and characters and without any mark of a sentence, are a menu.
#: Amounts, bullets and small first letters make a list of things, such as the ingredients of a recipe.
MENU_LINES, ENTRY_WORDS, ENTRY_CHARS = 4, 4, 30
NO_ENTRY = re.compile(r"[.!?…。！？;:,，、0-9]|^\s*[-*•·>]")
#: Share of the text (characters in words) that may go with failing lines.
MOST_LOST = 0.5
WINDOW = 5

FIELDS = {
    "n_words": pa.int64(), "word_chars": pa.int64(), "n_symbols": pa.int64(), "n_dup_lines": pa.int64(),
    "n_repeat_words": pa.int64(), "base_failed": pa.bool_(), "kept": pa.bool_(), "clean_text": pa.string(),
}


def line_fails(line: str, words: list[str]) -> bool:
    """Whether a line with ``words`` is a menu, a notice or badly punctuated."""
    if words[0] in BULLETS:
        words = words[1:]
    n = len(words)
    if sum(word in SEPARATORS for word in words) > MOST_MARKS * n and n > 2:
        return True
    if n <= NOTICE_WORDS and NOTICES.search(line):
        return True
    if n > 2 and sum(SHOUTED.search(word) is not None for word in words) > MOST_MARKS * n:
        return True
    return n >= UNBROKEN_WORDS and not SENTENCE_END.search(line)


def menu_lines(lines: list[tuple[str, list[str]]]) -> set[int]:
    """Places of the lines that form menus with one entry a line.

    Blank lines do not end a menu; a line that ends with a colon announces a list instead.
    """
    found, run, announced = set(), [], False
    for at, (line, words) in enumerate([*lines, (".", ["."])]):
        if words and len(words) <= ENTRY_WORDS and len(line.strip()) <= ENTRY_CHARS and not words[0][0].islower() and not NO_ENTRY.search(line):
            run.append(at)
        elif words:
            if len(run) >= MENU_LINES and not announced:
                found.update(run)
            run, announced = [], words[-1].endswith(":")
    return found


def line_key(line: str) -> int:
    from xxhash import xxh64_intdigest

    return xxh64_intdigest(line.strip()) - 2**63


def line_keys(text: Column) -> Column:
    """The keys of a text's distinct short lines, and ``body``, the key of its longest line, which tells documents apart."""

    @F.arrow_udf("struct<body: bigint, lines: array<bigint>>")
    def keys(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts.to_pylist():
            lines = (text or "").split("\n")
            short = {line_key(line) for line in lines if len(line) < 20 * NOTICE_WORDS and 0 < len(WORDS.findall(line)) <= NOTICE_WORDS}
            rows.append({"body": line_key(max(lines, key=len)), "lines": sorted(short)})
        return pa.array(rows, pa.struct([("body", pa.int64()), ("lines", pa.list_(pa.int64()))]))

    return keys(text)


def shared_lines(docs: DataFrame, source: Column, text: Column) -> dict[str | None, frozenset[int]]:
    """Per source the keys of its boilerplate lines; ``RAREST`` bounds how many there are."""
    keyed = docs.select(source.cast("string").alias("source"), line_keys(text).alias("keys"))
    sizes = docs.groupBy(source.cast("string").alias("of")).count().withColumnRenamed("count", "size")
    total = docs.count()
    counted = keyed.select("source", "keys.body", F.explode("keys.lines").alias("line")).distinct().groupBy("source", "line").count()
    frequent = counted.filter(F.col("count") >= max(LEAST_SHARING, total / RAREST))
    found: dict[str | None, set[int]] = {}
    for row in frequent.join(sizes, F.col("source").eqNullSafe(F.col("of"))).filter(F.col("count") >= SHARED * F.col("size")).collect():
        found.setdefault(row["source"], set()).add(row["line"])
    return {name: frozenset(lines) for name, lines in found.items()}


def repeated_words(words: list[str]) -> int:
    """Words inside windows of five words that the text holds twice or more."""
    windows = list(zip(*(words[k:] for k in range(WINDOW)), strict=False))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    covered, end = 0, 0
    for start, window in enumerate(windows):
        if counts[window] > 1:
            covered += start + WINDOW - max(start, end)
            end = start + WINDOW
    return covered


def judge(text: str | None, shared: frozenset[int] = frozenset()) -> tuple:
    """The fields of ``FIELDS`` for one text; NULL counts as empty.  ``shared`` has the keys of its source's boilerplate."""
    kept_lines, seen = [], set()
    words, word_chars, lost, n_dup_lines = [], 0, 0, 0
    lines = [(line, WORDS.findall(line)) for line in (text or "").split("\n")]
    menus = menu_lines(lines)
    for at, (line, own) in enumerate(lines):
        if own:
            chars = sum(map(len, own))
            word_chars += chars
            words += own
            n_dup_lines += line in seen
            seen.add(line)
            if at in menus or line_fails(line, own) or (shared and len(own) <= NOTICE_WORDS and line_key(line) in shared):
                lost += chars
                continue
        kept_lines.append(line)
    n_repeat = repeated_words(words)
    failed = len(words) < 10 or 100 * n_repeat > 20 * len(words)
    kept = not failed and lost <= MOST_LOST * word_chars
    n_symbols = len(SYMBOLS.findall(text or ""))
    return len(words), word_chars, n_symbols, n_dup_lines, n_repeat, failed, kept, "\n".join(kept_lines) if kept else None


def judged(text: Column, source: Column, shared: dict[str | None, frozenset[int]], with_text: bool = True) -> Column:
    """The verdict on ``text`` as a struct; ``clean_text`` only on request."""
    fields = {name: kind for name, kind in FIELDS.items() if with_text or name != "clean_text"}
    types = {pa.int64(): "bigint", pa.bool_(): "boolean", pa.string(): "string"}

    @F.arrow_udf(", ".join(f"{name} {types[kind]}" for name, kind in fields.items()))
    def judge_texts(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        none = frozenset()
        for texts, sources in batches:
            rows = [judge(text, shared.get(name, none))[: len(fields)] for text, name in zip(texts.to_pylist(), sources.to_pylist(), strict=True)]
            yield records(dict(zip(fields, map(list, zip(*rows, strict=True)), strict=True)) if rows else dict.fromkeys(fields, []), fields)

    return judge_texts(text, source.cast("string"))


def clean_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", with_text: bool = True) -> DataFrame:
    """One row per document with its counts, the verdict ``kept`` and the cleaned text.

    ``clean_text`` is the text without its failing lines, NULL for a rejected
    document.  A NULL or empty text has no words and is rejected.  Documents
    without a source form one.  Repeated rows and ids are judged like any
    other, and columns other than the three named are not read.  An empty
    table gives an empty one.  A task holds a batch of texts and the words of
    one text at a time.
    """
    shared = shared_lines(docs, F.col(source_col), F.col(text_col))
    return docs.select(F.col(id_col), judged(F.col(text_col), F.col(source_col), shared, with_text).alias("verdict")).select(id_col, "verdict.*")

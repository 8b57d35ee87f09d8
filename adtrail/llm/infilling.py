"""Rearrange texts so that a model learns to fill in their middle.

A text is cut at two random places into prefix, middle and suffix, and the
middle moves to the end behind markers.  Cuts fall between units (a word or
a single other character), so they are known in characters, while texts are
stored as UTF-8 bytes.  :class:`ByteIndex` converts between the two.  It only
records characters of several bytes; between them an offset is plain
arithmetic, so an English text needs next to no index.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtrail.llm.texts import records, utf8

#: Markers before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
#: Percentages of texts that are rearranged, and of those that start with the suffix.
REARRANGED, SUFFIX_FIRST_SHARE = 90, 20
#: Units between which a text is cut: words and single other characters, or characters alone.
WORDS, CHARACTERS = "words", "characters"
#: Bytes searched at once for a unit's place.
BLOCK = 1 << 16
FIELDS = {"n": pa.int64(), "form": pa.string(), "prefix_chars": pa.int64(), "middle_chars": pa.int64(), "output": pa.string()}
RESULT = "n long, form string, prefix_chars long, middle_chars long, output string"


class ByteIndex:
    """Converts places in one UTF-8 text between characters and bytes."""

    def __init__(self, data: np.ndarray):
        self.byte_at = np.flatnonzero(data >= 0xC0)  # first bytes of characters of several bytes
        first = data[self.byte_at]
        excess = np.cumsum(1 + (first >= 0xE0) + (first >= 0xF0))
        self.excess = np.concatenate(([0], excess))  # bytes beyond one per character, up to each exception
        self.char_at = self.byte_at - self.excess[:-1]
        self.chars = len(data) - int(self.excess[-1])

    def to_bytes(self, char: int) -> int:
        return char + int(self.excess[np.searchsorted(self.char_at, char)])

    def to_chars(self, byte: int) -> int:
        return byte - int(self.excess[np.searchsorted(self.byte_at, byte)])


def unit_starts(data: np.ndarray) -> np.ndarray:
    """Whether each byte starts a unit: a run of ASCII letters or any other character."""
    letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    starts = (data & 0xC0) != 0x80
    starts[1:] &= ~(letter[1:] & letter[:-1])
    return starts


def nth_start(starts: np.ndarray, number: int) -> int:
    """The place of start ``number`` (from 0), or the end if there are only so many."""
    counts = np.cumsum(np.add.reduceat(starts, np.arange(0, len(starts), BLOCK), dtype=np.int64))
    if number >= counts[-1]:
        return len(starts)
    block = int(np.searchsorted(counts, number, "right"))
    before = int(counts[block - 1]) if block else 0
    return block * BLOCK + int(np.flatnonzero(starts[block * BLOCK : (block + 1) * BLOCK])[number - before])


def rearrange(text: bytes, draws: tuple[int, int, int, int], unit: str = WORDS) -> tuple[int, str, int | None, int | None, bytes]:
    """One row of ``RESULT`` for ``text``: the draws choose both cuts, whether to rearrange, and the form."""
    data = np.frombuffer(text, np.uint8)
    index = ByteIndex(data)
    starts = unit_starts(data) if unit == WORDS else None
    n = index.chars if starts is None else int(np.count_nonzero(starts))
    if not text or any(marker.encode() in text for marker in (PREFIX, SUFFIX, MIDDLE)) or draws[2] % 100 >= REARRANGED:
        return n, PLAIN, None, None, text
    cuts = sorted(draw % (n + 1) for draw in draws[:2])
    first, second = (index.to_bytes(cut) if starts is None else nth_start(starts, cut) for cut in cuts)
    prefix, middle, suffix = PREFIX.encode() + text[:first], MIDDLE.encode() + text[first:second], SUFFIX.encode() + text[second:]
    prefix_chars = index.to_chars(first)
    middle_chars = index.to_chars(second) - prefix_chars
    if draws[3] % 100 < SUFFIX_FIRST_SHARE:
        return n, SUFFIX_FIRST, prefix_chars, middle_chars, suffix + prefix + middle
    return n, PREFIX_FIRST, prefix_chars, middle_chars, prefix + suffix + middle


def rearranged(text: Column, digest: Column, unit: str = WORDS) -> Column:
    """``text`` as a struct of ``RESULT``; the first 32 hexadecimal digits of ``digest`` are its four draws."""

    @F.arrow_udf(RESULT)
    def rows(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, digests in batches:
            made = [
                rearrange(own or b"", tuple(int(hexes[at : at + 8], 16) for at in range(0, 32, 8)), unit)
                for own, hexes in zip(utf8(texts), digests.to_pylist(), strict=True)
            ]
            columns = dict(zip(FIELDS, map(list, zip(*made, strict=True)), strict=True)) if made else {name: [] for name in FIELDS}
            yield records(columns, FIELDS)

    return rows(text, digest)


def restored(output: Column, form: Column) -> Column:
    """The text that :func:`rearranged` turned into ``output``.

    Texts with a marker of their own stay plain, so the markers of the other
    outputs are the only ones in them.
    """
    parts = F.split(output, "<[PSM]>", -1)
    first, second, middle = (F.get(parts, F.lit(at)) for at in (1, 2, 3))
    return F.when(form == PLAIN, output).when(form == PREFIX_FIRST, F.concat(first, middle, second)).otherwise(F.concat(second, middle, first))


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1, unit: str = WORDS) -> DataFrame:
    """One row per row of ``docs``: its id, ``n`` units, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) or
    ``plain``, with the text unchanged and no lengths: a share of all texts,
    empty ones and those that contain a marker.  A missing text is an empty
    one.  The cuts depend on the seed and the id alone, so repeated ids are
    cut alike where their texts are as long; rows without an id share one
    draw.  Other columns are not read; an empty table gives an empty one.  A
    task holds one batch of texts and, for one text at a time, two bytes a
    byte and 24 bytes a character outside ASCII.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    made = docs.select(F.col(id_col).alias("id"), rearranged(F.col(text_col), digest, unit).alias("made"))
    return made.select(F.col("id").alias(id_col), "made.*")

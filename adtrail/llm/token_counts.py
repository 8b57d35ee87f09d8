"""Token counts of whole texts without producing token ids.

Byte-level BPE never merges across white space, so a text has as many tokens
as its pre-tokens have together.  A pre-token here is a word with the space
before it; the tokenizer cuts it further by itself.  Every task cuts its texts
into pre-tokens, has the tokenizer split each distinct one once, joins those
piece counts to the pre-token frequencies of each text and sums.  Nothing is
shuffled, and the piece counts a task keeps are bounded.
"""

from __future__ import annotations

import json
import os
import re
from collections import Counter
from collections.abc import Iterator
from itertools import filterfalse
from operator import mul

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtrail.llm.texts import utf8

#: A word with the space before it, or white space that belongs to no word.
PRE_TOKEN = re.compile(r" ?\S+|\s+(?!\S)|\s+")
#: Python takes these control characters for white space, tokenizers do not,
#: so the tokenizer itself counts whole texts that hold them.
UNSETTLED = re.compile(r"[\x1C-\x1F]")
#: Characters of the distinct pre-tokens whose piece counts one task remembers.
REMEMBERED = 8_000_000


class PieceCounter:
    """Counts the tokens of texts with one tokenizer file, given as its JSON text."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        special = [token["content"] for token in json.loads(tokenizer_json).get("added_tokens", [])]
        self.special = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True)))) if special else None
        self.pieces: dict[str, int] = {}
        self.remembered = 0

    def count(self, text: str) -> int:
        if UNSETTLED.search(text):
            return len(self.tokenizer.encode(text, add_special_tokens=False).ids)
        parts, n_special = [text], 0
        if self.special and self.special.search(text):
            parts = self.special.split(text)
            n_special = len(parts) - 1
        frequencies = Counter()
        for part in parts:
            frequencies.update(PRE_TOKEN.findall(part))
        if self.remembered > REMEMBERED:
            self.pieces.clear()
            self.remembered = 0
        if new := list(filterfalse(self.pieces.__contains__, frequencies)):
            encoded = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
            self.pieces.update(zip(new, map(len, encoded), strict=True))
            self.remembered += sum(map(len, new))
        return n_special + sum(map(mul, map(self.pieces.__getitem__, frequencies), frequencies.values()))


def check_supported(tokenizer_json: str) -> None:
    """Raise ValueError unless the tokenizer is byte-level BPE without a normalizer."""
    spec = json.loads(tokenizer_json)
    pre = spec.get("pre_tokenizer") or {}
    plain = all(not (token["single_word"] or token["lstrip"] or token["rstrip"]) for token in spec.get("added_tokens", []))
    if spec["model"]["type"] != "BPE" or spec.get("normalizer") or pre.get("type") != "ByteLevel" or pre.get("add_prefix_space") or not pre.get("use_regex", True) or not plain:
        raise ValueError("token counts need a byte-level BPE tokenizer without normalizer or prefix space")


def n_tokens(text: Column, tokenizer_file: str) -> Column:
    """Tokens of ``text``, as the tokenizer of ``tokenizer_file`` encodes it whole.

    No begin or end tokens are added; the strings of special tokens inside a
    text count as that token.  A NULL or empty text has 0 tokens.  The driver
    reads the file and ships its content with the function.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()
    check_supported(tokenizer_json)

    @F.arrow_udf("bigint")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        counter = PieceCounter(tokenizer_json)
        for texts in batches:
            yield pa.array([counter.count(text.decode()) if text else 0 for text in utf8(texts)], pa.int64())

    return count(text)


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_bytes``, ``n_tokens`` and ``over_limit``.

    ``over_limit`` tells whether the text has more than ``limit`` tokens.
    Repeated rows and rows without an id are counted like any other; other
    columns are not read.
    """
    counted = docs.select(
        F.col(id_col),
        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
        n_tokens(F.col(text_col), tokenizer_file).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)

"""Rearranged texts against cuts made with Python's regular expressions, and back."""

import hashlib
import re

import numpy as np
from pyspark.sql import functions as F

from adtrail.llm import infilling, jobs
from tests.llm.samples import documents, frame


def expected(doc_id, text, unit):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]" if unit == infilling.WORDS else r"(?s).", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, other, plain, order = (int(digest[at : at + 8], 16) for at in range(0, 32, 8))
    if not text or re.search("<[PSM]>", text) or plain % 100 >= 90:
        return doc_id, len(units), "plain", None, None, text
    first, second = sorted((one % (len(units) + 1), other % (len(units) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:first], units[first:second], units[second:]))
    if order % 100 < 20:
        return doc_id, len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


ODD = [
    (500, "has <S> in it", None, None, 1), (501, "<P", None, None, 1), (502, "<P<M", None, None, 1), (503, "é", None, None, 1), (504, "🙂🙂a🙂b ü漢字", None, None, 1),
    (None, "no id here", None, None, 1), (None, "nor here", None, None, 1), (505, "漢a" * 60_000, None, None, 1), (506, "M>x<S", None, None, 1), (507, "\x00[{@`", None, None, 1),
]


def test_cuts_and_round_trip(spark):
    rows = documents(4, 120) + ODD + ODD[:3]
    for unit in (infilling.WORDS, infilling.CHARACTERS):
        made = infilling.fill_in_middle(frame(spark, rows, clashing=True), unit=unit)
        found = made.withColumn("back", infilling.restored(F.col("output"), F.col("form"))).collect()
        key = lambda row: (row[0] is None, row[0] or 0, row[-1])
        assert sorted((tuple(row)[:-1] for row in found), key=key) == sorted((expected(row[0], row[1], unit) for row in rows), key=key)
        assert sorted(row["back"] for row in found) == sorted(row[1] or "" for row in rows)
        assert {row["form"] for row in found} == {"plain", "psm", "spm"}


def test_places_convert_both_ways():
    text = "aé漢🙂b" * 3 + "plain" + "ü"
    index = infilling.ByteIndex(np.frombuffer(text.encode(), np.uint8))
    for char in range(len(text) + 1):
        byte = len(text[:char].encode())
        assert (index.to_bytes(char), index.to_chars(byte)) == (byte, char)
    assert index.chars == len(text) and len(index.byte_at) == 10


def test_empty_table_and_report(spark, tmp_path):
    assert infilling.fill_in_middle(frame(spark, [])).collect() == []
    rows = [row for row in documents(4, 40) if row[0] is not None]
    frame(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = {row[0]: (*expected(*row[:2], infilling.WORDS)[1:5], digest(expected(*row[:2], infilling.WORDS)[5]), digest(row[1] or "")) for row in rows}
    assert {row[0]: tuple(row)[1:] for row in jobs.infilled_texts(spark, str(tmp_path)).collect()} == want

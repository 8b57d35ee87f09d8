"""Personal data: the plain kinds against Python's regular expressions, names and numbers against planted ones.

All persons, addresses and numbers here are made up for the tests.
"""

import hashlib
import random
import re
import time

import numpy as np

from adtrail.llm import jobs, personal_data
from tests.llm.samples import documents, frame, sentence


def luhn(digits):
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 if value > 9 else value
    return total % 10 == 0


def expected(text):
    found = [(0, *match.span()) for match in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(1, *match.span()) for match in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(part) <= 255 for part in match[0].split("."))]
    digits = lambda match: re.sub("[^0-9]", "", match[0])
    found += [(2, *match.span()) for match in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 16 <= len(digits(match)) <= 19 and luhn(digits(match))]
    found += [(3, *match.span()) for match in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= len(digits(match)) <= 15]
    return found


def odd_texts():
    choice = random.Random(5)
    parts = [
        "a@b.co", "a@b", "x@y@z.com", "a@b.c@d.e", "@a.b", "é.u+v@mail-1.example.org.", "1.2.3.4", "1.2.3.4.5.6.7.8", "300.1.1.1", "001.02.255.0", "1.2.3", "4539578763621486", "4539 5787-6362 1486",
        "4539578763621487", "4539  578763621486", "0000000000000000000", "+1 (555) 010-7788", "+49 30 1234", "+1234567", "+1 234 567 890 123 45 6", "++12345678", "+1(2) ", "٣٤٥", " ", "\n", "-", "🙂",
    ]
    return ["".join(choice.choice(parts) + choice.choice(["", " ", "é"]) for _ in range(choice.randrange(1, 9))) for _ in range(600)]


def test_plain_spans():
    for text in odd_texts():
        assert personal_data.plain_spans(text) == expected(text), text


def test_long_runs_take_linear_time():
    finder, began = personal_data.Finder(), time.monotonic()
    for text in ("x" * 10**6, "1" * 10**6, "1." * 10**6, "a@" * 10**6, "+" * 10**6, "+1 " * 10**6, "A" * 10**6, "Ab " * 3 * 10**5, "12 " * 10**6):
        finder.candidates(text, personal_data.plain_spans(text))
    assert time.monotonic() - began < 60


def planted(seed, n):
    """Texts with one made-up person or number each, and texts with lookalikes; with the span's text or None."""
    choice = random.Random(seed)
    surname = lambda: choice.choice(["Vorlitz", "Hemsworthy", "Okonedo", "Brannigan", "Castellano", "Lindqvist", "Dufresne", "Amsel"])
    digits = lambda n: "".join(choice.choice("0123456789") for _ in range(n))
    rows = []
    for _ in range(n):
        given = choice.choice(["Maria", "Thomas", "Laura", "Pierre", "Anna", "Karl", "Javier", "Emily"])
        name, number = f"{given} {surname()}", f"{digits(3)}-{digits(2)}-{digits(4)}"
        text, secret = choice.choice([
            (f"yesterday {name} said that it was fine", name), (f"we met Dr. {name} after lunch", name), (f"a letter from Mrs {name} arrived", name), (f"then {name} told us", name),
            (f"her security number is {number} as stated", number), (f"his passport {number} was lost", number), (f"please call ({digits(3)}) {digits(3)}-{digits(4)} today", None),
            ("they live in New York now", None), ("the White House said no", None), (f"see order {digits(8)} for that", None), (f"built on 12.05.{choice.randrange(1900, 2020)} by hand", None),
            (f"about {digits(7)} people came", None), ("at Green River Park in May", None), (f"the museum has 20{digits(2)} 30{digits(2)} items", None),
        ])
        if "call" in text:
            secret = re.search(r"\(.*-\d+", text)[0]
        rows.append((f"{sentence(choice, 12)} {text}. {sentence(choice, 12)}", secret))
    return rows


def test_names_and_numbers_are_told_from_lookalikes(spark):
    rows = planted(3, 700)
    found = personal_data.find_personal_data(frame(spark, [(at, text, None, None, None) for at, (text, _) in enumerate(rows)], clashing=True)).collect()
    assert len(found) == len(rows)
    hits = misses = false = 0
    for row in found:
        text, secret = rows[row["doc_id"]]
        spans = [text[span["start"] : span["end"]] for span in row["found"]]
        hits, misses = hits + (secret is not None and secret in spans), misses + (secret is not None and secret not in spans)
        false += sum(span != secret for span in spans)
    assert hits >= 0.95 * (hits + misses) and false <= 0.02 * len(rows), (hits, misses, false)


def test_an_unreliable_labeler_loses_its_say():
    """The form labeler votes for everything, two others for the personal candidates only."""
    number = lambda *votes: sum(vote * 3**place for place, vote in enumerate(votes))
    patterns = np.array([number(2, 2, 2, 1, 1), number(2, 0, 0, 1, 1), number(2, 1, 1, 1, 1), number(1, 2, 2, 1, 1), number(1, 1, 1, 1, 1)])
    personal = personal_data.posteriors(patterns, np.array([300.0, 5000.0, 2000.0, 50.0, 100.0]))
    assert personal[0] > 0.9 and personal[3] > 0.9 and personal[1] < 0.01 and personal[2] < 0.5 and personal[4] == 0


def test_report_and_odd_rows(spark, tmp_path):
    assert personal_data.find_personal_data(frame(spark, [])).collect() == []
    rows = [*documents(7, 60), *((100 + at, text, None, None, None) for at, text in enumerate(odd_texts()[:200])), (None, "a@b.co", None, None, None), (None, None, None, None, None)]
    frame(spark, rows + rows[:9]).write.parquet(f"{tmp_path}/documents.parquet")
    got = jobs.personal_spans(spark, str(tmp_path)).collect()
    key = lambda row: (row[0] is None, row[0] or 0, row[5])
    want = []
    for row in rows + rows[:9]:
        spans = expected(row[1] or "")
        text = ",".join(f"{personal_data.KINDS[kind]}:{start}:{end}" for kind, start, end in spans)
        want.append((row[0], *(sum(kind == own for kind, *_ in spans) for own in range(4)), hashlib.sha256(text.encode()).hexdigest()))
    assert sorted((tuple(row)[:6] for row in got), key=key) == sorted(want, key=key)
    plain = [",".join(span for span in row["spans"].split(",") if span.split(":")[0] not in ("name", "number")) for row in got]
    assert [hashlib.sha256(text.encode()).hexdigest() for text in plain] == [row["base_sha256"] for row in got]

"""Find personal data in texts: by form where that is enough, else by weak supervision.

E-mail and IP addresses, card numbers and international phone numbers have a
telling form and are always reported.  Names of persons and other numbers
(national phone numbers, accounts, passports) do not, so several labelers
look at every candidate and vote for it, against it or not at all: a pattern
for its form, a gazetteer, the words before it, the words after it and the
rest of the text.  Expectation-maximisation estimates from the votes alone how
reliable each labeler is.  The posteriors then train a classifier that sees
the votes, the shape of the candidate and its neighbouring words.

Texts are read once.  Only counts of vote patterns and a bounded sample of
candidates (``SAMPLE`` per pattern) reach the driver.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtrail.llm.quality import linear_fit
from adtrail.tables import store_table

KINDS = ("email", "ip", "card", "phone", "name", "number")
NAME, NUMBER = KINDS.index("name"), KINDS.index("number")
LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: No match starts inside a number, so the look-behind only saves time.
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: Two to four capitalised words in a row.
FULL_NAME = r"(?<![\p{L}\p{N}])\p{Lu}\p{Ll}+(?:[\x20-]\p{Lu}\p{Ll}+){1,3}(?![\p{L}\p{N}])"
#: Words that introduce a name, by which a single word can be one.
INTRODUCTIONS = frozenset("mr mrs ms miss dr prof dear hello name called herr frau lieber liebe hallo monsieur madame cher señor señora hola".split())
INTRODUCED = rf"(?<![\p{{L}}\p{{N}}])(?i:{'|'.join(sorted(INTRODUCTIONS))})\.?(?:\x20is)?\x20(\p{{Lu}}\p{{Ll}}+)(?![\p{{L}}\p{{N}}])"
#: Frequent given names in English, German, French and Spanish.
GIVEN_NAMES = frozenset(
    """James John Robert Michael William David Richard Joseph Thomas Charles Christopher Daniel Matthew Anthony Andrew Steven Paul Kevin Brian George
    Edward Peter Frank Mary Maria Patricia Jennifer Linda Elizabeth Barbara Susan Jessica Sarah Karen Nancy Lisa Margaret Sandra Ashley Emily Michelle Laura
    Emma Olivia Sophia Anna Hans Klaus Wolfgang Jürgen Stefan Andreas Uwe Karl Heinz Sabine Monika Petra Ursula Claudia Katrin Birgit Jean Pierre
    Jacques Philippe Nicolas François Louis Marie Nathalie Isabelle Sylvie Catherine Camille Chloé José Antonio Manuel Francisco Juan Javier Carlos
    Miguel Luis Jesús Carmen María Ana Isabel Dolores Pilar Cristina Marta Lucía Sofía Elena""".split()
)
#: Capitalised words that names do not contain.
NOT_NAMES = frozenset(
    """the a an of and in on at to for is was this that these with from by as it he she they we you i new north south east west university street
    avenue road company inc ltd bank city river park monday tuesday wednesday thursday friday saturday sunday january february march april june july
    august september october november december der die das und in den von mit ein eine le la les des et du une el los las y del una""".split()
)
BEFORE_PLACES = frozenset("the a an of in at near to der die das im la le les el los las en".split())
AFTER_NAMES = frozenset("said says wrote writes told asked born lives lived works sagte schrieb wohnt dit habite dijo vive".split())
AFTER_PLACES = frozenset("university street avenue road company inc ltd river park museum hotel bank gmbh".split())

#: Numbers that may identify somebody: accounts, grouped digits and plain ones.
NUMBERS = re.compile(
    r"(?<![\w.,+/-])(?:[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?|\(?[0-9]{2,4}\)?(?:[\x20./-][0-9]{2,4}){1,5}|[A-Z]{0,2}[0-9]{6,12})(?![\w/-]|[.,][0-9])"
)
PERSONAL_FORM = re.compile(r"[0-9]{3}-[0-9]{2}-[0-9]{4}|\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}|0[0-9](?:[\x20.-][0-9]{2}){4}|[A-Z]{2}[0-9]{2}[A-Z0-9\x20]{11,}")
DATE_FORM = re.compile(r"(?:19|20)[0-9]{2}(?:[\x20./-][0-9]{2,4})*|[0-9]{1,2}[./-][0-9]{1,2}[./-](?:[0-9]{2}){1,2}|97[89][\x20-]?[0-9].*")
ACCOUNT = re.compile(r"[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}")
BEFORE_NUMBERS = frozenset(
    """phone tel telephone mobile cell fax call ssn security passport account iban insurance licence license patient telefon handy konto ausweis
    téléphone portable passeport compte teléfono móvil pasaporte cuenta dni""".split()
)
BEFORE_COUNTS = frozenset("order invoice isbn page pages version article section ticket item model figure table chapter population about over".split())
AFTER_COUNTS = frozenset("km kg m people percent euros dollars years pages times items units copies men women votes users".split())

AGAINST, SILENT, FOR = 0, 1, 2
LABELERS = ("form", "gazetteer", "before", "after", "elsewhere")
#: A labeler starts as right in such a share of its votes, which counts like so many votes.
TRUST, TRUST_VOTES = 0.8, 20.0
#: Candidates that are personal before any vote counts.
PERSONAL = 0.1
#: Most candidates of each kind and vote pattern the classifier is trained on.
SAMPLE = 100
DIMENSIONS = 1024
#: Characters before and after a candidate whose words count as its neighbours.
NEAR = 40
WORD = re.compile(r"[^\W_]+")
SPAN = "struct<kind_no: int, start: int, end: int>"
CANDIDATE = "struct<kind_no: int, start: int, end: int, votes: int, features: array<int>>"
SPAN_TYPE = pa.struct([("kind_no", pa.int32()), ("start", pa.int32()), ("end", pa.int32())])
CANDIDATE_TYPE = pa.struct([*SPAN_TYPE, ("votes", pa.int32()), ("features", pa.list_(pa.int32()))])


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right, in linear time: every ``@`` looks back to where its name starts."""
    since, at = 0, text.find("@")
    while at >= 0:
        start = since + len(text[since:at].rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        since, at = domain.end() if domain else at + 1, text.find("@", at + 1)


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    """Kind, start and end of everything that its form gives away, by kind, then start."""
    found = [(0, *span) for span in emails(text)]
    found += [(1, *match.span()) for match in IP.finditer(text) if all(len(part.lstrip("0")) < 4 and int(part.lstrip("0") or 0) <= 255 for part in match[0].split("."))]
    for match in CARD.finditer(text):
        if match.end() - match.start() >= 16:
            digits = match[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((2, *match.span()))
    found += [(3, *match.span()) for match in PHONE.finditer(text) if 8 <= sum(map(str.isdigit, match[0])) <= 15]
    return found


def vote(in_favour: bool, against: bool) -> int:
    return AGAINST if against else FOR if in_favour else SILENT


def name_votes(words: list[str], before: list[str], after: list[str], mid_sentence: bool, plain_words: set[str]) -> tuple[int, ...]:
    lower = [word.lower() for word in words]
    return (
        vote(len(words) > 1 and mid_sentence, len(set(lower)) < len(lower)),
        vote(words[0] in GIVEN_NAMES, any(word in NOT_NAMES for word in lower)),
        vote(bool(INTRODUCTIONS.intersection(before[-2:])), before[-1:] != [] and before[-1] in BEFORE_PLACES),
        vote(after[:1] != [] and after[0] in AFTER_NAMES, after[:1] != [] and after[0] in AFTER_PLACES),
        vote(False, any(word in plain_words for word in lower)),
    )


def valid_account(text: str) -> bool:
    """Whether the check digits of an international bank account number are right."""
    return int("".join(str(int(char, 36)) for char in text[4:] + text[:4])) % 97 == 1


def number_votes(text: str, before: list[str], after: list[str]) -> tuple[int, ...]:
    compact = text.replace(" ", "")
    account = ACCOUNT.fullmatch(compact)
    return (
        vote(bool(PERSONAL_FORM.fullmatch(text)), bool(DATE_FORM.fullmatch(text))),
        vote(bool(account) and valid_account(compact), bool(account) and not valid_account(compact)),
        vote(bool(BEFORE_NUMBERS.intersection(before[-3:])), bool(BEFORE_COUNTS.intersection(before[-2:]))),
        vote(False, after[:1] != [] and after[0] in AFTER_COUNTS),
        vote(False, any(words and words[0].isdigit() for words in (before[-1:], after[:1]))),
    )


def features(kind_no: int, text: str, votes: tuple[int, ...], before: list[str], after: list[str]) -> list[int]:
    """Hashed features of a candidate: votes, shape and neighbouring words."""
    shape = re.sub(r"(.)\1+", r"\1+", "".join("9" if char.isdigit() else "A" if char.isupper() else "a" if char.isalpha() else char for char in text))
    named = [f"{labeler}={value}" for labeler, value in zip(LABELERS, votes, strict=True)]
    named += [f"shape={shape}", *(f"before={word}" for word in before[-2:]), *(f"after={word}" for word in after[:1])]
    return sorted({crc32(f"{kind_no} {name}".encode()) % DIMENSIONS for name in named})


class Finder:
    """Finds the candidates of a text that their form alone does not settle."""

    def __init__(self) -> None:
        import regex

        self.full_name, self.introduced = regex.compile(FULL_NAME), regex.compile(INTRODUCED)

    def spans(self, text: str, settled: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
        """Candidates from left to right that overlap neither settled spans nor each other."""
        names = [match.span() for match in self.full_name.finditer(text)] + [match.span(1) for match in self.introduced.finditer(text)]
        found = [(*self.without_lead(text, *span), NAME) for span in names] + [(*match.span(), NUMBER) for match in NUMBERS.finditer(text)]
        taken, rows = sorted((start, end) for _, start, end in settled), []
        until = at = 0
        for start, end, kind_no in sorted(found, key=lambda one: (one[0], -one[1])):
            while at < len(taken) and taken[at][0] < end:
                until, at = max(until, taken[at][1]), at + 1
            if start >= until:
                rows.append((kind_no, start, end))
                until = end
        return rows

    @staticmethod
    def without_lead(text: str, start: int, end: int) -> tuple[int, int]:
        """Leave out a title, or the capitalised first word of a sentence before a given name."""
        first, _, rest = text[start:end].partition(" ")
        following, _, surname = rest.partition(" ")
        leads = first.lower() in INTRODUCTIONS or (first not in GIVEN_NAMES and following in GIVEN_NAMES and surname)
        return (start + len(first) + 1, end) if rest and leads else (start, end)

    def candidates(self, text: str, settled: list[tuple[int, int, int]]) -> list[tuple]:
        """One row of ``CANDIDATE`` for each."""
        rows, plain_words = [], None
        for kind_no, start, end in self.spans(text, settled):
            ahead, own = text[max(0, start - NEAR) : start], text[start:end]
            before, after = ([word.lower() for word in WORD.findall(near)] for near in (ahead, text[end : end + NEAR]))
            if kind_no == NUMBER:
                votes = number_votes(own, before, after)
            else:
                if plain_words is None:
                    plain_words = {word.strip(".,;:!?") for word in text.split()}
                mid_sentence = ahead.rstrip(" ")[-1:] not in ("", ".", "!", "?", "\n", ":")
                votes = name_votes(re.split("[ -]", own), before, after, mid_sentence, plain_words)
            rows.append((kind_no, start, end, sum(own_vote * 3**place for place, own_vote in enumerate(votes)), features(kind_no, own, votes, before, after)))
        return rows


def searched(text: Column) -> Column:
    """``plain`` spans and ``open`` candidates of a text; NULL counts as empty."""

    @F.arrow_udf(f"struct<plain: array<{SPAN}>, open: array<{CANDIDATE}>>")
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        finder = Finder()
        for texts in batches:
            given = [own or "" for own in texts.to_pylist()]
            plain = list(map(plain_spans, given))
            found = list(map(finder.candidates, given, plain))
            as_rows = lambda rows, kind: pa.array([[dict(zip(kind.names, row, strict=True)) for row in own] for own in rows], pa.list_(kind))
            yield pa.StructArray.from_arrays([as_rows(plain, SPAN_TYPE), as_rows(found, CANDIDATE_TYPE)], ["plain", "open"])

    return search(text)


def posteriors(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The chance that a candidate with each vote pattern is personal.

    Alternates between the labelers' reliabilities and the patterns'
    posteriors until they settle.  Labelers start as mostly right, which many
    votes can overrule; a silent one says nothing.  A candidate that at most
    its form speaks for is not personal.
    """
    table = patterns[:, None] // 3 ** np.arange(len(LABELERS)) % 3
    yes, no = (table == FOR).astype(float), (table == AGAINST).astype(float)
    supported = yes[:, 1:].any(axis=1)
    right, wrong = np.full(len(LABELERS), TRUST), np.full(len(LABELERS), 1 - TRUST)
    share, personal = PERSONAL, np.zeros(len(patterns))
    while True:
        odds = np.log(share / (1 - share)) + yes @ np.log(right / wrong) + no @ np.log((1 - right) / (1 - wrong))
        new = np.where(supported, 1 / (1 + np.exp(-np.clip(odds, -50, 50))), 0.0)
        if np.abs(new - personal).max(initial=0) < 1e-6:
            return new
        personal = new
        rates = []
        for weight, start in ((personal * counts, TRUST), ((1 - personal) * counts, 1 - TRUST)):
            in_favour, against = weight @ yes, weight @ no
            rates.append((in_favour + start * TRUST_VOTES) / (in_favour + against + TRUST_VOTES))
        right, wrong = rates
        share = (personal @ counts + PERSONAL * TRUST_VOTES) / (counts.sum() + TRUST_VOTES)


def train(candidates: DataFrame) -> np.ndarray:
    """Weights of the classifier, from columns ``kind_no``, ``votes`` and ``features``."""
    pattern = ["kind_no", "votes"]
    counted = candidates.groupBy(pattern).count().orderBy(pattern).collect()
    labels = {}
    for kind_no in {row["kind_no"] for row in counted}:
        own = [row for row in counted if row["kind_no"] == kind_no]
        votes = np.array([row["votes"] for row in own], np.int64)
        labels |= dict(zip(((kind_no, vote) for vote in votes.tolist()), posteriors(votes, np.array([row["count"] for row in own], float)), strict=True))
    first = F.row_number().over(Window.partitionBy(pattern).orderBy(F.xxhash64("features"), "features"))
    sample = candidates.withColumn("number", first).filter(F.col("number") <= SAMPLE).orderBy(*pattern, "number").collect()
    x = np.zeros((len(sample), DIMENSIONS), np.float32)
    for row, own in zip(x, sample, strict=True):
        row[own["features"]] = 1
    return linear_fit(x, np.array([labels[own["kind_no"], own["votes"]] for own in sample]))


def accepted(candidates: Column, weights: np.ndarray) -> Column:
    """The spans of the candidates that the classifier takes for personal data."""

    @F.arrow_udf(f"array<{SPAN}>")
    def judge(part: pa.Array) -> pa.Array:
        personal = lambda own: weights[own["features"]].sum() + weights[-1] > 0
        return pa.array([[{name: own[name] for name in SPAN_TYPE.names} for own in rows if personal(own)] for rows in part.to_pylist()], pa.list_(SPAN_TYPE))

    return judge(candidates)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id and ``found``, an array of spans.

    A span has ``kind_no`` (the place in ``KINDS``), ``start`` and ``end``
    (characters, end exclusive); spans are ordered by kind, then start.  The
    first four kinds are searched by form, each by itself, so they may
    overlap; names and numbers overlap nothing.  A missing or empty text has
    no spans.  Repeated rows and ids are searched like any other; other
    columns are not read; an empty table gives an empty one.  A task holds a
    batch of texts and the distinct words of one text at a time.
    """
    found = docs.select(F.col(id_col).alias("id"), searched(F.col(text_col)).alias("found")).select("id", "found.*")
    found = store_table(docs.sparkSession, found, "personal-data")
    weights = train(found.select(F.inline("open")).select("kind_no", "votes", "features"))
    return found.select(F.col("id").alias(id_col), F.sort_array(F.concat("plain", accepted(F.col("open"), weights))).alias("found"))


def listed(found: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(found, lambda span: F.concat_ws(":", F.get(kinds, span["kind_no"]), span["start"], span["end"])), ",")

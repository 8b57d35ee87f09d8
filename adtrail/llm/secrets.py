"""Find credentials in texts, by their form and by their randomness.

Three patterns find assignments such as ``password = ...``, access keys and
long hexadecimal strings.  Other secrets have no telling form but look
random.  Every long unbroken string is a candidate; its characters show
which encoding it may have, and a battery of tests judges it:

- chi-squared uniformity over the encoding's alphabet,
- the number of runs in the lower and upper half of the alphabet,
- the correlation of neighbouring characters.

A secret passes all three.  Short ordinary strings may pass as well, so three
figures of the same kinds are also held against what words and identifiers of
that length give: how evenly characters occur, how many runs of digits, words
and capitals there are, and how often consonants are neighbours.  Together they
give the chance of such a string in ordinary text.  Among all candidates of
like length and encoding, only so many are reported that the expected share of
ordinary ones stays below a limit (Benjamini-Hochberg).  All of it runs as
Spark SQL functions.
"""

from __future__ import annotations

from math import pi, sqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtrail.tables import store_table

#: Patterns of the plain kinds, in their order within a result.
ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGNED_CHARS = 6
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX_STRING = r"[0-9a-f]{24,}"
KINDS = ("assign", "access", "hex", "random")
#: Unbroken strings of base-64 characters that are long enough to be judged.
CANDIDATE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"
UPPER, LOWER, DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"
#: Encodings from narrow to wide: pattern, alphabet, and the chance that two
#: characters of ordinary text in that alphabet are equal.
ENCODINGS = (
    (r"^[0-9]+$", DIGITS, 0.16),
    (r"^[0-9a-f]+$", DIGITS + "abcdef", 0.12),
    (r"^[0-9A-F]+$", DIGITS + "ABCDEF", 0.12),
    (r"^[a-z]+$", LOWER, 0.066),
    (r"^[A-Z2-7]+$", UPPER + "234567", 0.066),
    (r"^[a-z0-9]+$", DIGITS + LOWER, 0.06),
    (r"^[A-Za-z0-9]+$", DIGITS + UPPER + LOWER, 0.06),
    (r"", DIGITS + UPPER + LOWER + "+/_-", 0.055),
)
#: Characters by kind: digits, capital and small vowels and consonants, signs.
KINDS_OF_CHARS = str.maketrans(
    DIGITS + UPPER + LOWER + "+/_-",
    "0" * 10 + "".join("A" if char in "AEIOUY" else "B" for char in UPPER) + "".join("a" if char in "aeiouy" else "b" for char in LOWER) + "____",
)
#: Where a run ends, over kinds of characters.  A capital belongs to the word it starts, and signs separate words.
RUN_END = r"0(?=[ABab])|[ab](?=[0AB])|[AB](?=0)"
LETTER_PAIR, CONSONANT_PAIR = r"[ABab](?=[ABab])", r"[Bb](?=[Bb])"
#: Share of neighbours in ordinary identifiers between which a run ends, and of letter pairs without a vowel.
ORDINARY_RUN_ENDS, ORDINARY_CONSONANTS = 0.16, 0.3
#: A candidate fails a randomness test below this probability.
RANDOM_LEVEL = 0.001
#: Expected share of ordinary strings among those reported.
FALSE_SHARE = 0.01
SPAN = "struct<start: int, end: int>"
FOUND = "struct<start: int, kind_no: int, end: int>"
PATTERNS = {"assign": ASSIGNMENT, "access": ACCESS_KEY, "hex": HEX_STRING, "strings": CANDIDATE}


def spans(text: Column, pattern: str, found: Column) -> Column:
    """Start and end of the matches ``found``, in characters, end exclusive.

    The text between the matches gives the distances, as Spark has no
    function for the positions of all matches.
    """
    gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))
    steps = F.zip_with(gaps, found, lambda gap, match: F.struct(F.length(gap).alias("gap"), F.length(match).alias("length")))
    summed = F.aggregate(
        steps,
        F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans")),
        lambda done, step: F.struct(
            (done["at"] + step["gap"] + step["length"]).alias("at"),
            F.array_append(done["spans"], F.struct((done["at"] + step["gap"]).alias("start"), (done["at"] + step["gap"] + step["length"]).alias("end"))).alias("spans"),
        ),
        lambda done: done["spans"],
    )
    return F.when(F.size(found) > 0, summed).otherwise(F.array().cast(f"array<{SPAN}>"))


def of_kind(where: Column, kind_no: int) -> Column:
    return F.transform(where, lambda span: F.struct(span["start"].alias("start"), F.lit(kind_no).alias("kind_no"), span["end"].alias("end")))


def below(z: Column) -> Column:
    """Probability that a standard normal value lies below ``z`` (Page's approximation)."""
    return 1 / (1 + F.exp(-1.5976 * z - 0.070566 * z * z * z))


def either_side(z: Column) -> Column:
    return 2 * below(-F.abs(z))


def above(z: Column) -> Column:
    """Probability that a standard normal value exceeds ``z``, never too small (Birnbaum's bound); 0.5 below 0."""
    z = F.greatest(z, F.lit(0.0))
    return sqrt(2 / pi) * F.exp(-z * z / 2) / (z + F.sqrt(z * z + 8 / pi))


def neighbour_gaps(alphabet: str) -> tuple[float, float]:
    """How far random strings exceed ordinary ones in run ends and consonant pairs.

    In standard deviations of ordinary text for one pair of neighbours.
    """
    kinds = alphabet.translate(KINDS_OF_CHARS)
    digits, upper, lower = (sum(kind in own for kind in kinds) / len(kinds) for own in ("0", "AB", "ab"))
    letters = upper + lower
    ends = 2 * digits * letters + upper * lower
    consonants = (sum(kind in "Bb" for kind in kinds) / len(kinds) / letters) ** 2 if letters else 0.0
    return tuple(
        max(share - ordinary, 0.0) * weight / sqrt(ordinary * (1 - ordinary))
        for share, ordinary, weight in ((ends, ORDINARY_RUN_ENDS, 1.0), (consonants, ORDINARY_CONSONANTS, letters))
    )


def by_encoding(string: Column, value) -> Column:
    """``value(alphabet, repeat rate, number)`` of the narrowest encoding that fits ``string``."""
    chosen = value(*ENCODINGS[-1][1:], len(ENCODINGS) - 1)
    for number, (pattern, alphabet, rate) in reversed(list(enumerate(ENCODINGS[:-1]))):
        chosen = F.when(string.rlike(pattern), value(alphabet, rate, number)).otherwise(chosen)
    return chosen


def judged(candidates: DataFrame) -> DataFrame:
    """``candidates`` (column ``string``) with ``encoding``, ``random`` and ``p``.

    ``random`` tells whether no test speaks against a random string; ``p`` is
    the chance that ordinary text gives a string as even and mixed.  Its three
    figures count by how well each tells random strings of that encoding.
    """
    string, n = F.col("string"), F.length("string")
    symbols = F.array(*map(F.lit, DIGITS + UPPER + LOWER + "+/_-"))
    counted = candidates.withColumns({
        "n": n.cast("double"),
        "encoding": by_encoding(string, lambda alphabet, rate, number: F.lit(number)),
        "k": by_encoding(string, lambda alphabet, rate, number: F.lit(float(len(alphabet)))),
        "rate": by_encoding(string, lambda alphabet, rate, number: F.lit(rate)),
        "squares": F.aggregate(symbols, F.lit(0.0), lambda total, symbol: total + F.pow(n - F.length(F.replace(string, symbol, F.lit(""))), F.lit(2.0))),
        "kinds": F.translate(string, "".join(map(chr, KINDS_OF_CHARS)), "".join(map(chr, KINDS_OF_CHARS.values()))),
        "run_gap": by_encoding(string, lambda alphabet, rate, number: F.lit(neighbour_gaps(alphabet)[0])),
        "consonant_gap": by_encoding(string, lambda alphabet, rate, number: F.lit(neighbour_gaps(alphabet)[1])),
        "halves": by_encoding(string, lambda alphabet, rate, number: F.translate(string, alphabet, "0" * (len(alphabet) // 2) + "1" * (len(alphabet) - len(alphabet) // 2))),
        "codes": F.transform(F.filter(F.split(string, ""), lambda char: char != ""), lambda char: F.ascii(char).cast("double")),
    })
    n, k = F.col("n"), F.col("k")
    chi = k / n * F.col("squares") - n
    free = k - 1
    excess = n * (k * F.col("rate") - 1)
    ones = F.length(F.replace("halves", F.lit("0"), F.lit(""))).cast("double")
    expected_runs = 2 * ones * (n - ones) / n + 1
    runs = F.regexp_count("halves", F.lit("0+|1+"))
    runs_z = (runs - expected_runs) / F.sqrt(F.greatest((expected_runs - 1) * (expected_runs - 2) / (n - 1), F.lit(1e-9)))
    mean = F.aggregate("codes", F.lit(0.0), lambda total, code: total + code) / n
    spread = F.aggregate("codes", F.lit(0.0), lambda total, code: total + (code - F.col("mean")) * (code - F.col("mean")))
    lagged = F.aggregate(
        F.zip_with("codes", F.slice("codes", F.lit(2), F.size("codes")), lambda one, following: (one - F.col("mean")) * (following - F.col("mean"))),
        F.lit(0.0), lambda total, product: total + F.coalesce(product, F.lit(0.0)),
    )
    serial_z = lagged / F.greatest(spread, F.lit(1e-9)) * F.sqrt(n)
    uniform = below(-(chi - free) / F.sqrt(2 * free)) >= RANDOM_LEVEL
    pairs, letter_pairs = n - 1, F.regexp_count("kinds", F.lit(LETTER_PAIR))
    deviation = F.sqrt(2 * (free + 2 * excess))
    even_z = (free + excess - chi) / deviation
    mixed_z = (F.regexp_count("kinds", F.lit(RUN_END)) - ORDINARY_RUN_ENDS * pairs) / F.sqrt(ORDINARY_RUN_ENDS * (1 - ORDINARY_RUN_ENDS) * pairs)
    consonant_z = (F.regexp_count("kinds", F.lit(CONSONANT_PAIR)) - ORDINARY_CONSONANTS * letter_pairs) / F.sqrt(ORDINARY_CONSONANTS * (1 - ORDINARY_CONSONANTS) * F.greatest(letter_pairs, F.lit(1)))
    weights = (excess / deviation, F.col("run_gap") * F.sqrt(pairs), F.col("consonant_gap") * F.sqrt(pairs))
    ordinary_z = sum(weight * z for weight, z in zip(weights, (even_z, mixed_z, consonant_z), strict=True)) / F.sqrt(sum(weight * weight for weight in weights))
    tested = counted.withColumn("mean", mean).withColumns({
        "random": uniform & (either_side(runs_z) >= RANDOM_LEVEL) & (either_side(serial_z) >= RANDOM_LEVEL),
        "p": above(ordinary_z),
    })
    return tested.select(*candidates.columns, "encoding", "random", "p")


def p_step(p: Column) -> Column:
    """``p`` rounded up to a tenth of a power of ten, as a whole number from 0."""
    return F.least(F.floor(-10 * F.log10(F.greatest(p, F.lit(1e-30)))), F.lit(300)).cast("int")


def report(candidates: DataFrame, false_share: float) -> DataFrame:
    """The ``candidates`` to report, so that few of them are ordinary strings.

    A candidate is held against all of like length and encoding.  The limits
    have one row per encoding and power of two in length.
    """
    group = ["encoding", "length_class"]
    stepped = candidates.withColumns({
        "length_class": F.floor(F.log2(F.length("string"))).cast("int"),
        "step": F.when(F.col("random"), p_step(F.col("p"))).otherwise(0),
    })
    counts = stepped.groupBy(*group, "step").agg(F.count("*").alias("n"))
    reported = F.sum("n").over(Window.partitionBy(group).orderBy(F.desc("step")))
    tests = F.sum("n").over(Window.partitionBy(group))
    few_false = F.pow(F.lit(10.0), -F.col("step") / 10) * F.col("tests") <= false_share * F.col("reported")
    limits = counts.withColumns({"reported": reported, "tests": tests}).filter(few_false & (F.col("step") > 0)).groupBy(group).agg(F.min("step").alias("limit"))
    return stepped.join(F.broadcast(limits), group).filter(F.col("random") & (F.col("step") >= F.col("limit")))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", false_share: float = FALSE_SHARE) -> DataFrame:
    """One row per row of ``docs``: its id and ``found``, an array of spans.

    A span has ``start``, ``end`` (characters, end exclusive) and ``kind_no``
    (the place in ``KINDS``), ordered by start, then kind.  The three plain
    kinds are searched without overlaps within a kind; random strings that
    are already a plain span are not repeated.  A NULL or empty text has no
    spans.  Repeated rows and ids are searched like any other; other columns
    are not read.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    matched = docs.select(F.col(id_col).alias("id"), text.alias("text")).select(
        "id", "text", *(F.regexp_extract_all("text", F.lit(pattern), F.lit(0)).alias(name) for name, pattern in PATTERNS.items())
    )
    values = F.when(F.size("assign") > 0, F.regexp_extract_all("text", F.lit(ASSIGNMENT), F.lit(2))).otherwise(F.array().cast("array<string>"))
    located = matched.select(
        "id", F.transform(values, F.length).alias("assigned"), "strings",
        *(spans(F.col("text"), pattern, F.col(name)).alias(f"{name}_spans") for name, pattern in PATTERNS.items()),
    )
    assignments = F.filter("assign_spans", lambda span, at: F.get("assigned", at) >= ASSIGNED_CHARS)
    plain = F.sort_array(F.concat(of_kind(assignments, 0), of_kind(F.col("access_spans"), 1), of_kind(F.col("hex_spans"), 2)))
    strings = F.zip_with("strings_spans", "strings", lambda span, string: F.struct(span["start"].alias("start"), span["end"].alias("end"), string.alias("string")))
    new = F.filter(strings, lambda one: ~F.exists("plain", lambda span: (span["start"] <= one["start"]) & (one["end"] <= span["end"])))
    searched = located.withColumn("plain", plain).select("id", "plain", new.alias("strings"), F.monotonically_increasing_id().alias("row"))
    searched = store_table(docs.sparkSession, searched, "secret-matches")  # the row numbers hold from here on

    random = report(judged(searched.select("row", F.inline("strings"))), false_share)
    random_spans = random.groupBy("row").agg(F.collect_list(F.struct("start", F.lit(3).alias("kind_no"), "end")).alias("random"))
    found = F.sort_array(F.concat("plain", F.coalesce("random", F.array().cast(f"array<{FOUND}>"))))
    return searched.join(random_spans, "row", "left").select(F.col("id").alias(id_col), found.alias("found"))


def listed(found: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(found, lambda span: F.concat_ws(":", F.get(kinds, span["kind_no"]), span["start"], span["end"])), ",")

"""Personal data in texts: patterns propose, checksums confirm, context scores.

Each kind of personal data has a pattern that proposes spans, a test that a
true value must pass (digit counts, Luhn for payment cards, mod 97 for bank
account numbers) and words that, shortly before a span, make it more or less
likely.  Kinds with an unmistakable form are always reported; the others only
from a minimum score on.

Everything runs as DataFrame functions inside one pass over each row, and all
patterns are written so that they cannot backtrack over long texts.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.text import bind, running_starts

MIN_SCORE = 0.5
CONTEXT_CHARS = 48


def digits_of(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def digit_count(low: int, high: int) -> Callable[[Column], Column]:
    return lambda value: F.length(digits_of(value)).between(low, high)


def passes_luhn(value: Column) -> Column:
    """13 to 19 digits whose Luhn sum ends in 0: from the right, every second
    digit counts double, less 9 where that exceeds 9."""

    def weight(digit: Column, i: Column) -> Column:
        d = digit.cast("int")
        return F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d)

    digits = F.split(F.reverse(digits_of(value)), "", 19)
    total = F.aggregate(F.transform(digits, weight), F.lit(0), lambda acc, x: acc + x)
    return F.when(digit_count(13, 19)(value), total % 10 == 0).otherwise(False)


def passes_mod_97(value: Column) -> Column:
    """Bank account check: first four characters moved to the end, letters
    read as 10 to 35, the number leaves 1 when divided by 97."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    moved = F.split(F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4)), "", 40)

    def read(acc: Column, char: Column) -> Column:
        return F.when(char.rlike("^[0-9]$"), (acc * 10 + char.cast("int")) % 97).otherwise((acc * 100 + F.ascii(char) - 55) % 97)

    return F.length(plain).between(15, 34) & (F.aggregate(F.filter(moved, lambda c: c != ""), F.lit(0), read) == 1)


def at_most_255(value: Column) -> Column:
    return value.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(?:\.|$)){4}$")


def always(value: Column) -> Column:
    return F.lit(True)


@dataclass(frozen=True)
class Kind:
    name: str
    pattern: str
    hint: str  # a text without this pattern holds no such span
    confirm: Callable[[Column], Column]
    score: float  # without any context
    supports: str  # words that add 0.3
    opposes: str = r"order|invoice|version|isbn|article"  # words that take 0.3 away
    certain: bool = True  # reported whatever its score


# Characters of an account number by country.  A match of fixed length ends where
# the number ends, whatever capitals or digits follow.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "AO|CV|GW|LY|MZ|PT|ST", 26: "DZ|IR|IS|TR", 27: "BI|CF|CG|CM|DJ|FR|GA|GQ|GR|IT|KM|MC|MG|MR|SM|TD",
    28: "AL|AZ|BF|BJ|BY|CI|CY|DO|GT|HN|HU|LB|MA|ML|NE|NI|PL|SN|SV|TG", 29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU|YE",
    31: "MT|SC", 32: "LC", 33: "RU",
}
IBAN = "|".join(rf"(?:{codes})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}" for length, codes in IBAN_COUNTRIES.items())

# The local part of an address starts where its run of characters starts, or
# where the previous address ended; a number starts where its digits start.
# Possessive quantifiers (++) keep the patterns linear.
KINDS = (
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@", always, 0.9, r"mail|contact|write|schreib|correo|courriel",
    ),
    Kind(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        r"[0-9]\.[0-9]", at_most_255, 0.6, r"\bip\b|address|adresse|host|login|server",
    ),
    Kind(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        r"[0-9][\x20-]?[0-9]", passes_luhn, 0.7, r"card|karte|tarjeta|carte|visa|master|credit|pay",
    ),
    Kind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        r"\+[0-9]", digit_count(9, 15), 0.7, r"phone|call|tel|mobil|fax|t[ée]l[ée]|anruf|llama",
    ),
    Kind(
        "iban",
        rf"(?<![A-Za-z0-9])(?:{IBAN})(?![A-Za-z0-9])",
        r"[A-Z]{2}[0-9]{2}", passes_mod_97, 0.8, r"iban|account|konto|cuenta|compte|bank", certain=False,
    ),
    Kind(
        "ssn",
        r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
        r"[0-9]-[0-9]", always, 0.3, r"ssn|social|security|tax|steuer", certain=False,
    ),
)
BASE_KINDS = ("email", "ip", "card", "phone")


def score_of(kind: Kind, before: Column) -> Column:
    """Score of a span given the text before it."""
    near = F.lower(F.right(before, F.lit(CONTEXT_CHARS)))
    changed = F.lit(kind.score) + F.when(near.rlike(kind.supports), 0.3).otherwise(0.0) - F.when(near.rlike(kind.opposes), 0.3).otherwise(0.0)
    return F.least(F.lit(1.0), F.greatest(F.lit(0.0), changed))


def spans_of(kind: Kind, text: Column) -> Column:
    """Confirmed spans of one kind in order: kind, start, end (code points, end
    exclusive) and score.

    Positions come from the lengths of the matches and of the text between.
    """
    none = F.array().cast("array<struct<kind:string,start:bigint,end:bigint,score:double>>")

    def located(parts: Column) -> Column:
        gaps, found = parts["gaps"], parts["found"]
        lengths = F.zip_with(F.slice(gaps, 1, F.size(found)), found, lambda g, f: F.length(g) + F.length(f))

        def spans(starts: Column) -> Column:
            def span(value: Column, i: Column) -> Column:
                start = F.get(starts, i) + F.length(F.get(gaps, i))
                return F.struct(
                    F.lit(kind.name).alias("kind"), start.alias("start"), (start + F.length(value)).alias("end"),
                    F.when(kind.confirm(value), score_of(kind, F.get(gaps, i))).alias("score"),
                )

            least = 0.0 if kind.certain else MIN_SCORE
            return F.filter(F.transform(found, span), lambda s: s["score"] >= least)

        return bind(running_starts(lengths), spans)

    parts = F.struct(
        F.split(text, kind.pattern, -1).alias("gaps"),
        F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)).alias("found"),
    )
    return F.when(text.rlike(kind.hint), F.when(text.rlike(kind.pattern), bind(parts, located))).otherwise(none)


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add one array column of spans per kind, named ``<kind>_spans``.

    A null or empty text has no spans.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    empty = F.array().cast("array<struct<kind:string,start:bigint,end:bigint,score:double>>")
    return docs.withColumns({f"{k.name}_spans": F.coalesce(spans_of(k, whole), empty) for k in KINDS})


def mask(kind: Kind, text: Column) -> Column:
    """The text with each confirmed span of one kind replaced by its name."""

    def masked(parts: Column) -> Column:
        gaps, found = parts["gaps"], parts["found"]
        least = 0.0 if kind.certain else MIN_SCORE

        def piece(value: Column, i: Column) -> Column:
            sure = kind.confirm(value) & (score_of(kind, F.get(gaps, i)) >= least)
            return F.concat(F.get(gaps, i), F.when(sure, F.lit(f"<{kind.name.upper()}>")).otherwise(value))

        return F.concat(F.array_join(F.transform(found, piece), ""), F.element_at(gaps, -1))

    parts = F.struct(
        F.split(text, kind.pattern, -1).alias("gaps"),
        F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)).alias("found"),
    )
    return F.when(text.rlike(kind.hint) & text.rlike(kind.pattern), bind(parts, masked)).otherwise(text)


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace personal data in a text column, kind by kind, by placeholders
    such as ``<EMAIL>``.  All rows stay; null and empty texts stay as they are,
    and so do all other columns."""
    for kind in KINDS:
        docs = docs.withColumn(text, mask(kind, F.col(text)))
    return docs


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, positions and scores of personal data in every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")

    def listed(kinds: tuple[str, ...]) -> Column:
        spans = F.concat(*(F.col(f"{k}_spans") for k in kinds))
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    found = find_personal_data(docs)
    scores = F.transform(F.concat(*(F.col(f"{k.name}_spans") for k in KINDS)), lambda s: s["score"])
    return found.select(
        "doc_id",
        *(F.size(f"{k}_spans").cast("long").alias(f"n_{k}") for k in BASE_KINDS),
        F.sha2(listed(BASE_KINDS), 256).alias("base_sha256"),
        listed(tuple(k.name for k in KINDS)).alias("spans"),
        scores.alias("scores"),
    )

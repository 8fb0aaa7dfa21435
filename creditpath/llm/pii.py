"""Personal data in texts, found with Spark expressions only.

Patterns propose spans, checksums confirm them, and words nearby move the score. Spark
has no function for the places of matches, so each match is put between two marks; the
lengths of the parts between marks give the places.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE, OTHER = "\x01", "\x02", "\x03"
LOCAL = "[A-Za-z0-9._%+-]"
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})"
FOUND = "array<struct<start:int,end:int,value:string>>"

#: Kinds whose spans need no context. Repetitions never give back what they took, so long runs cost linear time.
BASE = {
    "email": rf"(?:(?<!{LOCAL})|\G){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Kinds that need a checksum or words nearby.
MORE = {
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    "national_phone": r"(?<![0-9+(] |[0-9+(.-])\(?[0-9]{3}\)?[ -][0-9]{3}-[0-9]{4}(?![0-9-])",
}
#: A text without this has no match of the kind.
NEEDS = {"email": "@", "phone": "+"}
#: Score of a confirmed match alone, and words nearby that add to it.
SCORES = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.8, "national_phone": 0.4}
CONTEXT = {
    "email": "mail|contact|write|address",
    "ip": "ip|host|server|address|login",
    "card": "card|visa|credit|payment|karte|tarjeta|carte",
    "phone": "phone|tel|call|mobile|fax|anruf",
    "iban": "iban|bank|account|konto|cuenta|compte",
    "national_phone": "phone|tel|call|mobile|fax",
}
REACH, BONUS, LEAST = 40, 0.3, 0.5


def _matches(text: Column, pattern: str) -> Column:
    """Start, end (exclusive, in characters) and value of all matches, from left to right."""
    parts = F.split(F.regexp_replace(text, f"({pattern})", f"{OPEN}$1{CLOSE}"), OPEN)

    def add(state: Column, part: Column) -> Column:
        value = F.substring_index(part, CLOSE, 1)
        span = F.struct(state["at"].alias("start"), (state["at"] + F.length(value)).alias("end"), value.alias("value"))
        return F.struct((state["at"] + F.length(part) - 1).alias("at"), F.concat(state["found"], F.array(span)).alias("found"))

    start = F.struct(F.length(parts[0]).alias("at"), F.array().cast(FOUND).alias("found"))
    return F.aggregate(F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))), start, add, lambda state: state["found"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(value: Column) -> Column:
    """Whether a string's digits pass the Luhn checksum."""
    digits = F.split(F.reverse(_digits(value)), "")

    def weigh(digit: Column, place: Column) -> Column:
        twice = digit.cast("int") * (1 + place % 2)
        return F.when(twice > 9, twice - 9).otherwise(twice)

    return F.aggregate(F.transform(digits, weigh), F.lit(0), lambda a, b: a + b) % 10 == 0


def mod_97(value: Column) -> Column:
    """Whether an account number passes its checksum: letters count as 10 to 35, the first four characters go last."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    moved = F.split(F.concat(F.substr(plain, F.lit(5)), F.substring(plain, 1, 4)), "")

    def step(rest: Column, sign: Column) -> Column:
        return F.when(sign.between("0", "9"), rest * 10 + sign.cast("int")).otherwise(rest * 100 + F.ascii(sign) - 55) % 97

    return F.aggregate(moved, F.lit(0), step) == 1


def _confirmed(kind: str, value: Column) -> Column:
    count = F.length(_digits(value))
    return {
        "email": F.lit(True),
        "ip": value.rlike(rf"^(?:{BYTE}\.){{3}}{BYTE}$"),
        "card": F.when(count.between(13, 19), luhn(value)).otherwise(False),
        "phone": count.between(9, 15),
        "iban": mod_97(value),
        "national_phone": F.lit(True),
    }[kind]


def personal_data(docs: DataFrame) -> DataFrame:
    """All columns of ``docs`` and ``found``: its spans of personal data.

    ``docs`` needs text; a column called found is replaced. A span has its kind, start and end in characters,
    value and score, in the order of BASE and MORE and then of the text. Spans of the base
    kinds stay whatever the context says; the others need a score of LEAST. Null and empty
    texts have an empty list. Rows are independent, so repeated ones get the same spans.
    """
    text = F.translate(F.coalesce("text", F.lit("")), OPEN + CLOSE, OTHER + OTHER)

    def spans(kind: str, pattern: str) -> Column:
        def scored(span: Column) -> Column:
            start = F.greatest(span["start"] - REACH, F.lit(0))
            near = F.lower(F.substr(text, start + 1, span["end"] - start + REACH))
            score = F.lit(SCORES[kind]) + F.when(near.rlike(rf"\b(?:{CONTEXT[kind]})"), BONUS).otherwise(0.0)
            return F.struct(F.lit(kind).alias("kind"), span["start"].alias("start"), span["end"].alias("end"), span["value"].alias("value"), F.least(score, F.lit(1.0)).alias("score"))

        found = F.transform(F.filter(_matches(text, pattern), lambda span: _confirmed(kind, span["value"])), scored)
        found = found if kind in BASE else F.filter(found, lambda span: span["score"] >= LEAST)
        possible = text.contains(NEEDS[kind]) if kind in NEEDS else text.rlike("[0-9]")
        return F.when(possible, found).otherwise(F.array())

    return docs.withColumn("found", reduce(F.concat, [spans(kind, pattern) for kind, pattern in (BASE | MORE).items()]))


def span_digest(docs: DataFrame) -> DataFrame:
    """For each document its number of spans of each base kind, the hash of their places, and all places as text."""
    found = personal_data(docs.select("doc_id", "text")).select("doc_id", "found")
    place = lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    base = F.filter("found", lambda span: span["kind"].isin(*BASE))
    counts = [F.size(F.filter(F.col("found.kind"), F.lit(kind).__eq__)).cast("long").alias(f"n_{kind}") for kind in BASE]
    return found.select("doc_id", *counts, F.sha2(F.array_join(F.transform(base, place), ","), 256).alias("base_sha256"), F.array_join(F.transform("found", place), ",").alias("spans"))

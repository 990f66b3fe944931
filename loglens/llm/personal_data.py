"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust their score.

Everything is built from column expressions. A text is split at the matches of
each kind's pattern, so positions follow from the lengths of the parts.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CONTEXT_CHARS = 50
LEAST_SCORE = 0.5
SPANS = "array<struct<start:int,kind:int,end:int,score:double>>"
#: Adding to an array copies it, so long ones are put together from blocks of this size.
BLOCK = 256


@dataclass(frozen=True)
class Kind:
    """``hint`` is a cheap test that every text with a match passes; ``always`` keeps spans whatever their score."""

    name: str
    pattern: str
    hint: str
    valid: Callable[[Column], Column]
    context: str
    score: float
    always: bool = True


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _characters(value: Column) -> Column:
    return F.filter(F.split(value, ""), lambda c: c != "")


def luhn(digits: Column) -> Column:
    """Whether the digits pass the Luhn check."""
    doubled = F.transform(_characters(F.reverse(digits)), lambda c, i: c.cast("int") * (1 + i % 2))
    total = F.aggregate(doubled, F.lit(0), lambda total, d: total + F.when(d > 9, d - 9).otherwise(d))
    return total % 10 == 0


def mod_97(value: Column) -> Column:
    """Whether an account number passes the ISO 7064 mod 97 check, its first four characters moved to the end."""
    compact = F.replace(value, F.lit(" "), F.lit(""))
    moved = F.concat(F.substr(compact, F.lit(5)), F.substr(compact, F.lit(1), F.lit(4)))
    rest = F.aggregate(
        _characters(moved),
        F.lit(0),
        lambda rest, c: F.when(c <= "9", (rest * 10 + F.ascii(c) - 48) % 97).otherwise((rest * 100 + F.ascii(c) - 55) % 97),
    )
    return (rest == 1) & F.length(compact).between(15, 34)


def _ip(value: Column) -> Column:
    """Whether all parts are at most 255; they may be long and have leading zeros."""
    parts = F.transform(F.split(value, "[.]"), lambda p: F.regexp_replace(p, "^0+(?=[0-9])", ""))
    return F.forall(parts, lambda p: (F.length(p) <= 3) & (p.try_cast("int") <= 255))


def _card(value: Column) -> Column:
    return F.length(_digits(value)).between(12, 19) & luhn(_digits(value))


#: Quantifiers with a second + give nothing back; the matches are the same and long texts need no deep recursion.
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@", lambda v: F.lit(True), "e-?mail|contact|write to", 0.8),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]", _ip, r"\bip\b|address|server|host", 0.6),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", "[0-9][0-9 -][0-9]", _card, "card|visa|credit|karte|carte|tarjeta", 0.6),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]", lambda v: F.length(_digits(v)).between(9, 15), "phone|call|tel|fax|mobile", 0.6),
    Kind(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b",
        "[A-Z]{2}[0-9]{2}[ A-Z0-9]",
        mod_97,
        "iban|account|konto|compte|cuenta|bank",
        0.6,
        always=False,
    ),
    Kind(
        "ssn",
        r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
        "[0-9]-[0-9]{2}-[0-9]",
        lambda v: F.lit(True),
        r"\bssn\b|social security",
        0.3,
        always=False,
    ),
)


def _blocks(items: Column) -> Column:
    """An array that isn't empty, cut into arrays of at most ``BLOCK`` items."""

    def cut(held: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(held), F.lit(BLOCK)), lambda i: F.slice(held, i, F.lit(BLOCK)))

    # as the element of an array, the items are worked out once and not for each block
    return F.flatten(F.transform(F.array(items), cut))


def _spans(kind: int) -> Column:
    """Spans of one kind from the columns with its matches and the text between them."""
    k = KINDS[kind]
    found, between = F.col(f"_found{kind}"), F.col(f"_between{kind}")
    n = F.size(found)
    nothing = F.expr(f"cast(array() as {SPANS})")

    def add(state: Column, part: Column) -> Column:
        at = state["at"] + F.length(part["before"])
        end = at + F.length(part["value"])
        near = F.concat_ws(" ", F.right(part["before"], F.lit(CONTEXT_CHARS)), F.left(part["after"], F.lit(CONTEXT_CHARS)))
        score = F.lit(k.score) + F.when(F.lower(near).rlike(k.context), 0.2 if k.always else 0.3).otherwise(0.0)
        good = k.valid(part["value"]) if k.always else k.valid(part["value"]) & (score >= LEAST_SCORE)
        span = F.struct(at.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), score.alias("score"))
        return F.struct(end.alias("at"), F.when(good, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    parts = F.arrays_zip(
        found.alias("value"), F.slice(between, F.lit(1), n).alias("before"), F.slice(between, F.lit(2), n).alias("after")
    )
    parts = F.transform(parts, lambda p: F.struct(p["value"].alias("value"), p["before"].alias("before"), p["after"].alias("after")))

    def add_block(state: Column, block: Column) -> Column:
        done = F.aggregate(block, F.struct(state["at"].alias("at"), nothing.alias("spans")), add)
        return F.struct(done["at"].alias("at"), F.concat(state["spans"], F.array(done["spans"])).alias("spans"))

    start = F.expr(f"named_struct('at', 0, 'spans', cast(array() as array<{SPANS}>))")
    return F.when(n > 0, F.aggregate(_blocks(parts), start, add_block, lambda s: F.flatten(s["spans"]))).otherwise(nothing)


def with_personal_data(documents: DataFrame, spans: str = "spans") -> DataFrame:
    """Adds an array of ``start, kind, end, score``, by start, then kind; ``kind`` is a position in ``KINDS``.

    Positions count characters; ends are exclusive. A null or empty text has
    no spans. Other columns stay, whatever their names; a column named like
    the new one is replaced.
    """
    text = F.coalesce("text", F.lit(""))
    held = documents.select(F.struct("*").alias("_row"), text.alias("_text"))
    for i, kind in enumerate(KINDS):
        there = F.col("_text").contains(kind.hint) if kind.hint == "@" else F.col("_text").rlike(kind.hint)
        pattern = F.lit(kind.pattern)
        held = held.withColumn(f"_found{i}", F.when(there, F.regexp_extract_all("_text", pattern, F.lit(0))).otherwise(F.array().cast("array<string>")))
        held = held.withColumn(f"_between{i}", F.when(F.size(f"_found{i}") > 0, F.split("_text", kind.pattern, -1)))
    found = held.select("_row", F.array_sort(F.concat(*(_spans(i) for i in range(len(KINDS))))).alias("_spans"))
    others = [F.col("_row")[c].alias(c) for c in documents.columns if c != spans]
    return found.select(*others, F.col("_spans").alias(spans))


def mask_personal_data(documents: DataFrame) -> DataFrame:
    """The same columns, with each span in ``text`` replaced by its kind in angle brackets.

    Overlapping spans are replaced together. Null texts stay null; a column
    ``n_chars`` is set anew.
    """
    names = F.array(*(F.lit(f"<{k.name}>") for k in KINDS))

    def cut_block(state: Column, block: Column) -> Column:
        """Cuts the text from the last span before the block to the last of the block, which is only looked up once."""
        end = F.greatest(state["at"], F.array_max(F.transform(block, lambda s: s["end"])))
        held = F.substr("text", state["at"] + 1, end - state["at"])

        def cut(inner: Column, span: Column) -> Column:
            start, stop = span["start"] - state["at"], span["end"] - state["at"]
            before = F.substr(inner["text"], inner["at"] + 1, F.greatest(start - inner["at"], F.lit(0)))
            parts = F.when(start >= inner["at"], F.concat(inner["parts"], F.array(before, F.get(names, span["kind"])))).otherwise(inner["parts"])
            return F.struct(F.greatest(inner["at"], stop).alias("at"), parts.alias("parts"), inner["text"].alias("text"))

        nothing = F.expr("cast(array() as array<string>)")
        done = F.aggregate(block, F.struct(F.lit(0).alias("at"), nothing.alias("parts"), held.alias("text")), cut, lambda s: F.array_join(s["parts"], ""))
        return F.struct(end.alias("at"), F.concat(state["parts"], F.array(done)).alias("parts"))

    start = F.expr("named_struct('at', 0, 'parts', cast(array() as array<string>))")
    masked = F.aggregate(_blocks(F.col("_personal")), start, cut_block, lambda s: F.concat(F.array_join(s["parts"], ""), F.substr("text", s["at"] + 1)))
    found = with_personal_data(documents, "_personal")
    found = found.withColumn("text", F.when(F.size("_personal") > 0, masked).otherwise(F.col("text"))).drop("_personal")
    return found.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in documents.columns else found


def personal_data_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and positions of personal data in every document."""
    found = with_personal_data(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text"))
    names = F.array(*(F.lit(k.name) for k in KINDS))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    def count(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind].name}")

    base = F.sha2(written(F.filter("spans", lambda s: s["kind"] < 4)), 256)
    return found.select("doc_id", *(count(kind) for kind in range(4)), base.alias("base_sha256"), written(F.col("spans")).alias("spans"))

"""Finding and masking personal data with patterns, checksums and context words.

Patterns propose spans, validators confirm them (Luhn for cards, mod-97 for bank accounts,
ranges for addresses), and words standing just before a span raise or lower its score.
Everything is built from Spark's own column functions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ACCEPTED = 0.5
NEARBY = 40  # characters before a span in which context words count
LISTED = r"^[\s,;/|&]*(?:(?:or|and|oder|und|ou|et|o|y)\b)?[\s,;/|&]*$"  # between the items of a list


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _has_digits(low: int, high: int) -> Callable[[Column], Column]:
    return lambda m: F.length(_digits(m)).between(low, high)


def luhn(number: Column) -> Column:
    """Whether up to 19 digits, other characters left out, pass the Luhn check."""
    digits = F.lpad(_digits(number), 20, "0")
    doubled = F.translate(digits, "0123456789", "0246813579")
    total = F.lit(0)
    for i in range(1, 21):
        total = total + F.substring(doubled if i % 2 else digits, i, 1).cast("int")
    return total % 10 == 0


def mod97(account: Column) -> Column:
    """Whether an IBAN leaves 1 when divided by 97.

    Its first four characters move to the end and letters count as 10 to 35.  The remainder
    is carried over pieces of six digits.
    """
    plain = F.regexp_replace(account, " ", "")
    digits = F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4))
    for i in range(26):
        digits = F.replace(digits, F.lit(chr(65 + i)), F.lit(str(10 + i)))
    digits = F.lpad(digits, 72, "0")
    rest = F.lit(0).cast("long")
    for i in range(12):
        rest = (rest * 1_000_000 + F.substring(digits, 6 * i + 1, 6).cast("long")) % 97
    return rest == 1


@dataclass(frozen=True)
class Kind:
    """A kind of personal data.

    ``pattern`` only starts where an earlier start could not have matched, which keeps long
    runs of letters or digits linear; ``needs`` is a character every match holds.  A
    confirmed span scores ``score``, plus 0.3 after a word of ``context``, minus 0.3 after a
    word of ``against``.
    """

    name: str
    pattern: str
    needs: str
    confirmed: Callable[[Column], Column]
    score: float = 0.9
    context: str = ""
    against: str = ""


_LOCAL = r"[A-Za-z0-9._%+-]"

KINDS = (
    Kind("email", rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@", lambda m: F.lit(True)),
    Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", ".",
         lambda m: m.rlike(r"^(?:(?:^|\.)0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(?=\.|$)){4}$")),
    Kind("card", r"(?=[0-9][ -]?[0-9])[0-9]++(?:[ -][0-9]++)*+", "", lambda m: _has_digits(12, 19)(m) & luhn(m)),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", "+", _has_digits(9, 15)),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])", "",
         lambda m: F.length(F.regexp_replace(m, " ", "")).between(15, 34) & mod97(m),
         score=0.7, context="iban|account|konto|compte|cuenta|bank", against="sample|order|ref"),
    Kind("local_phone", r"(?<![0-9A-Za-z+(.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9A-Za-z-])", "",
         lambda m: F.lit(True), score=0.3, context="phone|mobile|call|tel|fax|telefon|téléphone|teléfono",
         against="order|invoice|ref"),
)
BASE = KINDS[:4]


def _kind_spans(text: Column, kind: Kind, rank: int) -> Column:
    """The accepted spans of one kind: start, rank, end and score, in characters.

    The texts between matches give the positions: each match starts where the pieces and
    matches before it end.  The end of the text read so far is carried along for the context
    words; the items of a list share the context of its first.  Words that speak against a
    span count since the last match only, since they belong to that.
    """
    state = "struct<at:int,tail:string,near:string,spans:array<struct<start:int,rank:int,end:int,score:double>>>"
    matches = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    steps = F.arrays_zip(F.split(text, kind.pattern, -1).alias("before"), matches.alias("match"))

    def step(acc: Column, x: Column) -> Column:
        start = acc["at"] + F.length(x["before"])
        end = start + F.coalesce(F.length(x["match"]), F.lit(0))
        score = F.lit(kind.score)
        near = tail = F.lit("")
        if kind.context or kind.against:
            read = F.right(F.concat(acc["tail"], F.right(x["before"], F.lit(NEARBY))), F.lit(NEARBY))
            near = F.when((acc["near"] != "") & x["before"].rlike(LISTED), acc["near"]).otherwise(F.lower(read))
            tail = F.right(F.concat(read, F.coalesce(x["match"], F.lit(""))), F.lit(NEARBY))
        if kind.context:
            score = score + F.when(near.rlike(rf"\b(?:{kind.context})\b"), 0.3).otherwise(0.0)
        if kind.against:
            score = score - F.when(F.lower(F.right(x["before"], F.lit(NEARBY))).rlike(rf"\b(?:{kind.against})\b"), 0.3).otherwise(0.0)
        found = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), score.alias("score"))
        kept = x["match"].isNotNull() & kind.confirmed(x["match"]) & (score >= ACCEPTED)
        return F.struct(end.alias("at"), tail.alias("tail"), F.when(kept, near).otherwise("").alias("near"),
                        F.when(kept, F.concat(acc["spans"], F.array(found))).otherwise(acc["spans"]).alias("spans")
                        ).cast(state)

    none = F.from_json(F.lit('{"at":0,"tail":"","near":"","spans":[]}'), state)
    spans = F.aggregate(steps, none, step, lambda acc: acc["spans"])
    likely = F.contains(text, F.lit(kind.needs)) if kind.needs else text.rlike("[0-9]{2}|[0-9][ -][0-9]")
    return F.when(likely & text.rlike(kind.pattern), spans).otherwise(none["spans"])


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Add ``spans``: an array of ``start, rank, end, score`` by start, then kind.

    ``rank`` is the kind's place in ``KINDS``; positions count characters, the end is
    exclusive.  Spans of different kinds may overlap.  A NULL or empty text has none.  A
    column named ``spans`` is replaced; all others are kept.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    found = F.concat(*[_kind_spans(text, kind, i) for i, kind in enumerate(KINDS)])
    return documents.withColumn("spans", F.array_sort(found))


def personal_data_report(documents: DataFrame) -> DataFrame:
    """Per document, the counts of the four base kinds, a checksum of their positions, and
    every span as ``kind:start:end``."""
    names = F.array(*[F.lit(k.name) for k in KINDS])

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.element_at(names, s["rank"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(rank: int) -> Column:
        return F.size(F.filter(spans, lambda s: s["rank"] == rank)).cast("long")

    spans = F.col("spans")
    base = F.filter(spans, lambda s: s["rank"] < len(BASE))
    return find_personal_data(documents.select("doc_id", "text")).select(
        "doc_id", *[count(i).alias(f"n_{k.name}") for i, k in enumerate(BASE)],
        F.sha2(joined(base), 256).alias("base_sha256"), joined(spans).alias("spans"))


def mask_personal_data(documents: DataFrame) -> DataFrame:
    """``documents`` with every span in ``text`` replaced by its kind, such as ``<email>``.

    Overlapping spans become one mask, named after the first.  Texts without personal data,
    NULL included, stay as they are, and so do all other columns.
    """
    names = F.array(*[F.lit(f"<{k.name}>") for k in KINDS])
    text, spans = F.col("text"), F.col("_found.spans")
    state = "struct<at:int,parts:array<string>>"

    def step(acc: Column, s: Column) -> Column:
        between = F.substring(text, acc["at"] + 1, s["start"] - acc["at"])
        parts = F.when(s["start"] >= acc["at"], F.concat(acc["parts"], F.array(between, F.element_at(names, s["rank"] + 1))))
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"),
                        F.coalesce(parts, acc["parts"]).alias("parts")).cast(state)

    masked = F.aggregate(spans, F.from_json(F.lit('{"at":0,"parts":[]}'), state), step,
                         lambda acc: F.concat(F.array_join(acc["parts"], ""), F.substring(text, acc["at"] + 1, F.length(text))))
    columns = documents.columns
    found = find_personal_data(documents.select("text", F.struct(*columns).alias("_row"))).select(
        "_row", "text", F.struct("spans").alias("_found"))
    return found.select("_row", F.when(F.size(spans) > 0, masked).otherwise(text).alias("_masked")).select(
        *[F.col("_masked").alias(c) if c == "text" else F.col(f"_row.`{c}`").alias(c) for c in columns])

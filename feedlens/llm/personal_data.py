"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words set the score.

A span is ``kind``, ``start`` and ``end`` in characters (the end is exclusive), the matched text and a
score from 0 to 1. E-mail addresses, IP addresses, payment cards and international phone numbers are
always reported; kinds whose pattern alone says little (bank accounts, social security numbers) need
a passing checksum or a telling word just before them. Everything is a built-in column expression.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Kind:
    """One sort of personal data.

    ``check`` is SQL over the match ``x.m`` and its digits ``x.d``. ``base`` is the score of a match that
    passes; a word of ``context`` in the 40 characters before it adds 0.3. Below 0.5 it is dropped.
    """

    name: str
    pattern: str
    check: str
    base: float
    context: str


#: Sum of the digits from the right, every second one doubled and its digits added.
LUHN_SUM = "aggregate(sequence(1, length(x.d)), 0, (s, i) -> s + int(substr(x.d, -i, 1)) * (1 + (i + 1) % 2) - if(i % 2 = 0 and int(substr(x.d, -i, 1)) > 4, 9, 0))"
#: The account number with its first four characters moved to the end, letters read as 10 to 35, modulo 97.
IBAN_REST = (
    "aggregate(split(concat(substr(replace(x.m, ' ', ''), 5), substr(x.m, 1, 4)), ''), 0, "
    "(r, c) -> if(c = '', r, if(c <= '9', (r * 10 + ascii(c) - 48) % 97, (r * 100 + ascii(c) - 55) % 97)))"
)

# Possessive repeats and look-behinds keep each search linear in the text: a run of characters that
# leads to no match is tried once, not again from each of its characters. A card starts at 13 digits
# in the pattern, as shorter runs can never pass.
KINDS = (
    Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "true", 0.7, "mail|contact|write to"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", "forall(split(x.m, '[.]'), p -> length(ltrim('0', p)) <= 3 and int(right(p, 3)) <= 255)", 0.6, "ip|host|address|server"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9]){12,}+", f"length(x.d) between 13 and 19 and {LUHN_SUM} % 10 = 0", 0.7, "card|visa|credit|payment"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "length(x.d) between 9 and 15", 0.6, "phone|call|tel|mobile|fax"),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}+|(?:\x20[A-Z0-9]{4}){2,7}(?:\x20[A-Z0-9]{1,3})?)(?![A-Za-z0-9])", f"{IBAN_REST} = 1", 0.7, "iban|account|bank"),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", "substr(x.m, 1, 3) not in ('000', '666') and substr(x.m, 1, 1) < '9'", 0.3, "ssn|social security"),
)
BASE_KINDS = ("email", "ip", "card", "phone")


def _spans(text: str, kind: Kind) -> Column:
    """The spans of one kind in the non-null text column ``text``.

    The text between matches and the matches themselves alternate, so lengths add up to positions.
    """
    pattern = kind.pattern.replace("\\", "\\\\").replace("'", "\\'")
    none = "cast(array() as array<struct<start: int, end: int, m: string, d: string, before: string>>)"
    found = f"""
      aggregate(
        zip_with(split({text}, '{pattern}', -1), regexp_extract_all({text}, '{pattern}', 0), (g, m) -> named_struct('gap', g, 'm', m)),
        named_struct('at', 0, 'all', {none}),
        (a, x) -> named_struct(
          'at', a.at + length(x.gap) + coalesce(length(x.m), 0),
          'all', if(x.m is null, a.all, array_append(a.all, named_struct(
            'start', a.at + length(x.gap), 'end', a.at + length(x.gap) + length(x.m), 'm', x.m, 'd', regexp_replace(x.m, '[^0-9]', ''), 'before', lower(right(x.gap, 40)))))),
        a -> a.all)"""
    passing = f"filter({found}, x -> {kind.check})"
    scored = f"transform({passing}, x -> named_struct('kind', '{kind.name}', 'start', x.start, 'end', x.end, 'text', x.m, 'score', {kind.base}D + if(x.before rlike '\\\\b({kind.context})', 0.3D, 0D)))"
    kept = f"filter({scored}, x -> x.score >= 0.5D)"
    return F.expr(f"if({text} rlike '{pattern}', {kept}, cast(array() as array<struct<kind: string, start: int, end: int, text: string, score: double>>))")


def find(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row's id and ``spans``, ordered by kind, then start. A null text has none."""
    rows = docs.select(F.col(f"`{id}`").alias("doc_id"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    return rows.select("doc_id", F.concat(*(_spans("text", k) for k in KINDS)).alias("spans"))


def redact(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row's id and its text with every span replaced by its kind in angle brackets."""
    rows = docs.select(F.col(f"`{id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    for kind in KINDS:
        spans = _spans("coalesce(text, '')", kind)
        cut = F.aggregate(
            spans,
            F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
            lambda a, s: F.struct(s["end"].alias("at"), F.concat(a["out"], F.expr("text").substr(a["at"] + 1, s["start"] - a["at"]), F.lit(f"<{kind.name}>")).alias("out")),
            lambda a: F.concat(a["out"], F.expr("text").substr(a["at"] + 1, F.length("text"))),
        )
        rows = rows.select("doc_id", cut.alias("text"))
    return rows

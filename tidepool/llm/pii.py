"""Find personal data in texts and mask it.

Patterns propose spans, checksums and value ranges confirm them, and words
nearby adjust the score of kinds that a pattern alone cannot tell.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.sources.tables import read_table


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


# Lookbehinds and possessive repeats keep long runs of digits linear.  They do
# not change the matches: a match that fails at the start of a run of digits
# fails at every later digit of it too.
_ADDRESS_HOST = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_NAME_CHARACTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++)(?:\.[0-9]++)(?:\.[0-9]++)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
_LOCAL_PHONE = re.compile(r"(?<![\w+.-])\(?0?[0-9]{2,4}\)?[\x20/-][0-9]{3,4}[\x20-][0-9]{3,4}(?![\w-])")

#: Characters of an account number in each country that issues them.
IBAN_LENGTHS = {country: length for length, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}.items() for country in countries.split()}

#: Words that make a nearby number likelier to be of that kind.
CONTEXT = {
    "card": re.compile(r"\b(card|credit|debit|visa|mastercard|carte|karte|tarjeta)\b", re.I),
    "phone": re.compile(r"\b(phone|tel|call|mobile|fax|telefon|téléphone|teléfono)\b", re.I),
    "email": re.compile(r"\b(e-?mail|contact|write|kontakt|correo|courriel)\b", re.I),
    "ip": re.compile(r"\b(ip|address|host|server|client)\b", re.I),
    "iban": re.compile(r"\b(iban|account|bank|konto|cuenta|compte)\b", re.I),
}
#: The score of a confirmed span without context, and what context adds.
SCORES = {"email": 0.9, "ip": 0.7, "card": 0.8, "phone": 0.7, "iban": 0.8, "local_phone": 0.3}
CONTEXT_BONUS = 0.3
LEAST_SCORE = 0.5
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "local_phone")


def luhn_valid(digits: str) -> bool:
    """The check digit of payment cards."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def iban_valid(text: str) -> bool:
    """The mod-97 check of international bank account numbers."""
    packed = text.replace(" ", "")
    return 15 <= len(packed) <= 34 and int("".join(str(int(c, 36)) for c in packed[4:] + packed[:4])) % 97 == 1


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    """Account numbers from left to right.  A match may run on into upper-case
    words behind the number, so it is also cut at each of its spaces.  The part
    must have its country's length, if that is known, and pass the check."""
    at = 0
    while match := _IBAN.search(text, at):
        start, at = match.start(), match.start() + 1
        length = IBAN_LENGTHS.get(match[0][:2])
        ends = [match.end(), *(i for i in range(match.end() - 1, start, -1) if text[i] == " ")]
        for end in ends:
            if length in (None, end - start - text.count(" ", start, end)) and iban_valid(text[start:end]):
                yield start, end
                at = end
                break


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right, found from each ``@`` outwards, since
    names can be long and most have no ``@`` behind them."""
    last, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _NAME_CHARACTERS:
            start -= 1
        host = _ADDRESS_HOST.match(text, at) if start < at else None
        if host:
            yield start, host.end()
            last = host.end()
        at = text.find("@", max(at + 1, last))


def _matches(pattern: re.Pattern, confirm: Callable[[str], bool]) -> Callable[[str], Iterator[tuple[int, int]]]:
    return lambda text: (m.span() for m in pattern.finditer(text) if confirm(m[0]))


_FINDERS: dict[str, Callable[[str], Iterator[tuple[int, int]]]] = {
    "email": _emails,
    "ip": _matches(_IP, lambda s: all(len(part := p.lstrip("0")) <= 3 and int(part or 0) <= 255 for p in s.split("."))),
    "card": _matches(_CARD, lambda s: 12 <= len(d := _digits(s)) <= 19 and luhn_valid(d)),
    "phone": _matches(_PHONE, lambda s: 9 <= len(_digits(s)) <= 15),
    "iban": _ibans,
    "local_phone": _matches(_LOCAL_PHONE, lambda s: 9 <= len(_digits(s)) <= 12),
}
_DIGIT = re.compile("[0-9]")


def find_personal_data(text: str | None) -> list[Span]:
    """All spans in code points, by start and then by kind; none in a null text.

    Base kinds are searched apart, so their spans may overlap, and those that
    pass their check always stay.  Spans of other kinds must reach the least
    score with their context and overlap no base span.
    """
    if not text:
        return []
    spans, covered = [], bytearray(len(text))
    has_digit = _DIGIT.search(text) is not None
    for kind in KINDS:
        if kind != "email" and not has_digit:
            continue
        context = CONTEXT["phone" if kind == "local_phone" else kind]
        for start, end in _FINDERS[kind](text):
            near = context.search(text, max(0, start - 40), min(len(text), end + 20))
            score = min(1.0, SCORES[kind] + CONTEXT_BONUS * (near is not None))
            if kind in BASE_KINDS or (score >= LEAST_SCORE and covered.find(1, start, end) < 0):
                spans.append(Span(kind, start, end, score))
                covered[start:end] = b"\1" * (end - start)
    return sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind)))


def mask_text(text: str | None) -> str | None:
    """Replace each span by its kind in brackets; overlapping spans become one
    mark.  Other text stays as it is."""
    spans = find_personal_data(text)
    if not spans:
        return text
    parts, at = [], 0
    for span in spans:
        if span.start >= at:
            parts += [text[at:span.start], f"[{span.kind.upper()}]"]
        at = max(at, span.end)
    return "".join([*parts, text[at:]])


def mask_documents(documents: DataFrame, text: str = "text") -> DataFrame:
    """Mask personal data in a text column and leave all other columns alone."""

    @F.pandas_udf("string")
    def mask(texts: pd.Series) -> pd.Series:
        return texts.map(mask_text, na_action="ignore")

    return documents.withColumn(text, mask(documents[text]))


def span_documents(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans``, an array of kind, start, end and score, for
    every row; null and empty texts get an empty array."""
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[s._asdict() for s in find_personal_data(text.as_py())] for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(span))], ["doc_id", "spans"])

    return documents.select("doc_id", "text").mapInArrow(
        find, "doc_id long, spans array<struct<kind string, start int, end int, score double>>")


def personal_data_in_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in every document: counts of the base kinds, a SHA-256 of
    their spans and the list of all spans (``kind:start:end``)."""
    found = span_documents(read_table(spark, tables, "documents"))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds):
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    base = of(*BASE_KINDS)
    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))

"""Personal data in texts: patterns propose spans, validators confirm them, and the words around them count.

Every kind has a pattern, which is worth a base score, and most have a validator: the checksum of
Luhn for payment cards and modulo 97 for bank accounts, and value ranges for the others. What
fails its validator is dropped. Words that stand near a span, such as "phone" or "invoice",
raise or lower its score. Addresses, cards and international phone numbers are telling enough
on their own. The other kinds need a checksum or a word that speaks for them.

Texts are read to their end, in time proportional to their length.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Spans with at least this score are personal data.
LEAST_SCORE = 0.5
#: Characters before and after a span whose words count.
NEAR = 50
#: Words that say a number is something else.
AGAINST = frozenset("invoice order version isbn part serial article ticket build rechnung bestellung facture pedido".split())

LOCAL_PART = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
WORD = re.compile(r"[^\W\d_]+")


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Spans of addresses. Starting from each ``@`` keeps long runs of letters from being read over and over."""
    done, at = 0, text.find("@")
    while at >= 0:
        domain, start = DOMAIN.match(text, at + 1), at
        while domain and start > done and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < at:
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def matches(pattern: str) -> Callable[[str], Iterator[tuple[int, int]]]:
    compiled = re.compile(pattern)
    return lambda text: (m.span() for m in compiled.finditer(text))


def digits(span: str) -> str:
    return "".join(c for c in span if "0" <= c <= "9")


def luhn(number: str) -> bool:
    """Whether the last digit is the checksum of the others: every second digit from the right counts double."""
    return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(number))) % 10 == 0


def is_card(span: str) -> bool:
    number = digits(span)
    return 13 <= len(number) <= 19 and luhn(number)


def is_address(span: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in span.split("."))


def is_bank_account(span: str) -> bool:
    """Modulo 97 of the digits, letters read as 10 to 35, with the first four characters moved to the end."""
    account = span.replace(" ", "")
    return 15 <= len(account) <= 34 and int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def is_social_security(span: str) -> bool:
    area, group, serial = span.split("-")
    return area not in ("000", "666") and area < "900" and group != "00" and serial != "0000"


class Kind(NamedTuple):
    """How spans are found and checked, their score, and words that speak for them."""

    spans: Callable[[str], Iterator[tuple[int, int]]]
    valid: Callable[[str], bool]
    score: float
    words: frozenset = frozenset()


KINDS = {
    "email": Kind(emails, lambda span: True, 0.9),
    # A match can only begin where a run of digits does; looking back says so before a long run is read again.
    "ip": Kind(matches(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"), is_address, 0.8),
    "card": Kind(matches(r"[0-9](?:[ -]?[0-9])+"), is_card, 0.9),
    "phone": Kind(matches(r"\+[0-9][ ().0-9-]+[0-9]"), lambda span: 9 <= len(digits(span)) <= 15, 0.8),
    "bank_account": Kind(matches(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"), is_bank_account, 0.7,
                         frozenset("iban account bank konto compte cuenta".split())),
    "local_phone": Kind(matches(r"(?<![+0-9.-])(?:\([0-9]{2,5}\) ?|0[0-9]{1,4}[ /-])[0-9]{3,4}[ -]?[0-9]{3,5}(?![0-9.-])"),
                        lambda span: 9 <= len(digits(span)) <= 12, 0.3,
                        frozenset("phone tel telephone mobile cell call fax telefon handy téléphone portable teléfono móvil".split())),
    "social_security": Kind(matches(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"), is_social_security, 0.3,
                            frozenset("ssn social security".split())),
}
#: Kinds that are personal data wherever they stand.
CERTAIN = ("email", "ip", "card", "phone")


def find(text: str) -> list[dict]:
    """The personal data of a text, by kind as listed in ``KINDS``, then by place."""
    found = []
    for name, kind in KINDS.items():
        for start, end in kind.spans(text):
            if kind.valid(text[start:end]):
                near = {w.lower() for part in (text[max(0, start - NEAR):start], text[end:end + NEAR]) for w in WORD.findall(part)}
                score = kind.score + 0.3 * bool(near & kind.words) - 0.3 * bool(near & AGAINST)
                if name in CERTAIN:
                    score = max(score, LEAST_SCORE)
                if score >= LEAST_SCORE:
                    found.append({"kind": name, "start": start, "end": end, "score": round(min(score, 1.0), 2)})
    # A local number within an international one, say, is the same datum.
    certain = [(x["start"], x["end"]) for x in found if x["kind"] in CERTAIN]
    return [x for x in found if x["kind"] in CERTAIN or not any(a < x["end"] and x["start"] < b for a, b in certain)]


SPANS = "array<struct<kind: string, start: long, end: long, score: double>>"


def _spans(texts: pa.Array) -> pa.Array:
    kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])
    return pa.array((find(text.as_py() or "") for text in texts), pa.list_(kind), size=len(texts))


def _masked(texts: pa.Array) -> pa.Array:
    return pa.array((mask(text.as_py()) for text in texts), pa.string(), size=len(texts))


def personal_data(text: Column) -> Column:
    """Spans of personal data in a text: ``kind``, ``start`` and ``end`` in code points (end exclusive)
    and ``score``. Null and empty texts have none."""
    return F.arrow_udf(_spans, SPANS)(text.cast("string"))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with each span of personal data in ``text`` replaced by its kind in brackets, such as ``[email]``.
    Of overlapping spans, the first one names the replacement. Null texts stay null."""
    return docs.withColumn("text", F.arrow_udf(_masked, "string")(F.col("text").cast("string")))


def mask(text: str | None) -> str | None:
    if not text:
        return text
    parts, done = [], 0
    for x in sorted(find(text), key=lambda x: (x["start"], -x["end"])):
        if x["start"] >= done:
            parts += [text[done:x["start"]], f"[{x['kind']}]"]
        done = max(done, x["end"])
    return "".join([*parts, text[done:]])

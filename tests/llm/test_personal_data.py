"""Spans of personal data. All addresses, names and numbers here are made up for the tests."""

import random
import re
import time

from haulkit.llm.personal_data import CERTAIN, find, luhn, mask, mask_personal_data, personal_data
from pyspark.sql import functions as F

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain(text):
    out = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            number = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else False,
                    "card": 13 <= len(number) <= 19 and luhn(number), "phone": 9 <= len(number) <= 15}[kind]:
                out.append((kind, m.start(), m.end()))
    return out


def certain(text):
    return [(x["kind"], x["start"], x["end"]) for x in find(text) if x["kind"] in CERTAIN]


def test_certain_kinds_equal_their_plain_patterns():
    draw = random.Random(4)
    pieces = ["@", ".", "-", " ", "+", "a", "é", "_", "(", ")", "1", "25", "256", "4111111111111111", "x@y.z", "1.2.3.4", "+1 (555) 555-0100"]
    texts = ["".join(draw.choices(pieces, k=draw.randint(1, 14))) for _ in range(20_000)]
    assert [certain(t) for t in texts] == [plain(t) for t in texts]
    assert sum(map(len, map(certain, texts))) > 5000


def test_validators_and_context():
    kinds = lambda text: [x["kind"] for x in find(text)]
    assert kinds("card 4111 1111 1111 1111") == ["card"] and kinds("card 4111 1111 1111 1112") == []
    assert kinds("GB82 WEST 1234 5698 7654 32") == ["bank_account"] and kinds("GB82 WEST 1234 5698 7654 33") == []
    assert kinds("Call (030) 123-45678 today") == ["local_phone"] and kinds("Size (030) 123-45678 today") == []
    assert kinds("my SSN is 123-45-6789") == ["social_security"] and kinds("part 123-45-6789") == []
    assert kinds("my SSN is 000-45-6789") == [] and kinds("invoice GB82WEST12345698765432") == []
    assert kinds("phone +49 (030) 123-45678") == ["phone"]


def test_long_runs_take_linear_time():
    begun = time.monotonic()
    for text in ("a" * 1_000_000, "1" * 1_000_000, "1." * 500_000, "a@" * 500_000, "+1 " * 300_000, "é" * 1_000_000 + "x@y.zz"):
        find(text)
    assert time.monotonic() - begun < 20


def test_tables_with_odd_rows(docs_of):
    rows = [(1, "É x@y.org"), (1, "É x@y.org"), (2, None), (3, ""), (None, "word " * 50_000 + "10.0.0.1")]
    got = [(r.doc_id, [(x.kind, x.start, x.end) for x in r.found]) for r in
           docs_of(rows).select("doc_id", personal_data(F.col("text")).alias("found")).collect()]
    assert sorted(got, key=str) == sorted([(1, [("email", 2, 9)]), (1, [("email", 2, 9)]), (2, []), (3, []),
                                           (None, [("ip", 250_000, 250_008)])], key=str)
    assert [r.text for r in mask_personal_data(docs_of(rows[1:4])).orderBy("doc_id").collect()] == ["É [email]", None, ""]
    assert docs_of([]).select(personal_data(F.col("text"))).count() == 0
    assert mask("a@b.cc, +1 (555) 555-0100!") == "[email], [phone]!"

"""Spans equal those of plain searches in Python. All personal data here is made up for the tests."""

from __future__ import annotations

import random
import re
import time

from pyspark.sql import functions as F

from starloom.llm import pii

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text):
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if kind == "ip" and any(int(p) > 255 for p in m[0].split(".")) or kind == "phone" and not 8 <= len(digits) <= 15 \
                    or kind == "card" and not (16 <= len(digits) <= 19 and luhn(digits)):
                continue
            yield kind, m.start(), m.end()


TEXTS = [None, "", "a.b@c.d_e@f.gh ü𝄞 x@y.z", "@@a@b", "1.2.3.4.5.6.7.8 300.1.1.1 0001.002.3.255 1.2.3", "4111 1111 1111 1111",
         "4111-1111-1111-1111 0", "x4111111111111111x 41111111111111112", "+1 (017) 555-7713, +1+4915112345678 +1 2",
         "4111111111111111 4111111111111111", "a" * 60000, "1" * 60000, "1.2.3.4 " * 300, "a." * 20000 + "a@b" + ".c" * 20000]


def test_base_spans_equal_plain_search(spark):
    rng = random.Random(5)
    texts = TEXTS + ["".join(rng.choice(["1", "2", "0", ".", "-", " ", "+", "@", "a", "é", "(", "255", "4111111111111111"])
                             for _ in range(rng.randrange(120))) for _ in range(400)]
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id int, text string, spans int")
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans if s.kind in PLAIN]
           for r in pii.find_personal_data(df).collect()}
    for i, text in enumerate(texts):
        assert got[i] == list(plain_spans(text)), (text or "")[:200]


def test_account_numbers_and_context(spark):
    rows = [("IBAN GB82 WEST 1234 5698 7654 32 and GB82WEST12345698765432",), ("GB83WEST12345698765432",),
            ("her SSN is 123-45-6789",), ("part 123-45-6789",), ("mail to x@y.zz",), ("x@y.zz",)]
    got = [[(s.kind, s.start, round(s.score, 1)) for s in r.spans]
           for r in pii.find_personal_data(spark.createDataFrame(rows, "text string")).collect()]
    assert got == [[("iban", 5, 0.9), ("iban", 37, 0.9)], [], [("tax_id", 11, 0.6)], [], [("email", 8, 1.0)], [("email", 0, 0.7)]]


def test_context_after_a_span(spark):
    rows = [("123-45-6789 is my social security number",), ("123-45-6789" + " " * 60 + "ssn",)]
    got = [[(s.kind, s.start, s.end) for s in r.spans] for r in pii.find_personal_data(spark.createDataFrame(rows, "text string")).collect()]
    assert got == [[("tax_id", 0, 11)], []]


def test_redaction_leaves_the_rest(spark):
    rows = [(1, "ü a@b.cd, 1.2.3.4!"), (2, None), (3, "nothing"), (4, "+4111111111111111 x")]
    got = {r.doc_id: r.text for r in pii.redact_personal_data(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert got == {1: "ü [email], [ip]!", 2: None, 3: "nothing", 4: "+[card] x"}


def test_long_texts_take_time_in_proportion(spark):
    """Twice the addresses take about twice the time, and all are found and redacted."""
    def seconds(n):
        df = spark.createDataFrame([("ü " + "a@b.cd 1.2.3.4 " * n,)], "text string")
        start = time.perf_counter()
        assert pii.find_personal_data(df).select(F.size("spans")).first()[0] == 2 * n
        assert pii.redact_personal_data(df).first().text == "ü " + "[email] [ip] " * n
        return time.perf_counter() - start
    seconds(1000)
    assert seconds(40000) < 3.2 * seconds(20000)


def test_no_rows(spark):
    none = spark.createDataFrame([], "doc_id int, text string")
    assert pii.find_personal_data(none).collect() == pii.redact_personal_data(none).collect() == []

"""Personal data against the same patterns in Python.  All addresses and
numbers are made up for the tests."""

import random
import re

from shelfline.llm import personal_data

KINDS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(x) <= 255 for x in v.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 13 <= len(digits(v)) <= 19 and luhn(digits(v))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= len(digits(v)) <= 15),
}


def digits(value):
    return re.sub("[^0-9]", "", value)


def luhn(number):
    total = 0
    for i, d in enumerate(map(int, reversed(number))):
        total += d if i % 2 == 0 else sum(divmod(2 * d, 10))
    return total % 10 == 0


def made_up_texts():
    draw = random.Random(4)
    parts = ["1", "23", "255", "0", ".", "-", " ", "+", "@", "a", "b.c", "_", "é", "(", ")", "😀", "\n", "4111111111111111"]
    texts = ["".join(draw.choices(parts, k=draw.randint(1, 60))) for _ in range(1500)]
    return [None, "", "a@b.c@d.e f@g.h_i@j.k.", "1.2.3.4.5.6.7.8 300.1.1.1 0001.002.3.4", "😀 x@y.zz 4111-1111-1111-1111", *texts]


def test_spans_equal_python(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    for row in personal_data.find_personal_data(docs).collect():
        for kind, (pattern, holds) in KINDS.items():
            want = [(m.start(), m.end()) for m in re.finditer(pattern, texts[row.id] or "") if holds(m[0])]
            assert [(s.start, s.end) for s in row[f"{kind}_spans"]] == want


def test_checksums_and_context_decide(spark):
    text = "iban DE89 3704 0044 0532 0130 00, DE88 3704 0044 0532 0130 00; my ssn 123-45-6789, part 123-45-6780"
    row = personal_data.find_personal_data(spark.createDataFrame([(text,)], "text string")).first()
    assert [text[s.start : s.end] for s in row.iban_spans] == ["DE89 3704 0044 0532 0130 00"]
    assert [text[s.start : s.end] for s in row.ssn_spans] == ["123-45-6789"]


def test_account_numbers_end_before_following_capitals(spark):
    texts = ["IBAN DE89 3704 0044 0532 0130 00 BIC COBADEFFXXX", "DE89370400440532013000 I will", "FR14 2004 1010 0505 0001 3M02 606 2024"]
    got = personal_data.mask_personal_data(spark.createDataFrame(list(enumerate(texts)), "id long, text string")).orderBy("id")
    assert [r.text for r in got.collect()] == ["IBAN <IBAN> BIC COBADEFFXXX", "<IBAN> I will", "<IBAN> 2024"]


def test_masking_leaves_other_text_alone(spark):
    rows = [("write a@b.cc or +1 (555) 555-0100, not 4111111111111112", 1), (None, 2), ("", None), ("plain", 3)]
    got = personal_data.mask_personal_data(spark.createDataFrame(rows, "text string, email_spans long"))
    assert [tuple(r) for r in got.collect()] == [("write <EMAIL> or <PHONE>, not 4111111111111112", 1), *rows[1:]]


def test_very_long_texts_do_not_backtrack(spark):
    texts = ["a" * 1_000_000, "1 " * 300_000, "1." * 300_000, "x@" + "a." * 300_000, "ab@cd.ef " * 30_000]
    got = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "id long, text string"))
    assert [len(r.email_spans) for r in got.orderBy("id").collect()] == [0, 0, 0, 1, 30_000]

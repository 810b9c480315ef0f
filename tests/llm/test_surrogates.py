"""Stand-ins keep type, format, identity and distinctness.  All personal data
here is made up for the test."""

from __future__ import annotations

import re

from arcmirror.llm import surrogates
from arcmirror.llm.surrogates import replace_personal_data

SCHEMA = "doc_id long, text string, row string, swaps int"


def luhn(digits):
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10


def test_consistent_and_distinct(spark):
    texts = {
        1: "Mail ann.b@mail3.example.com or +1 (327) 555-3642, from 77.103.43.247.",
        2: "Cards 4548 1234 5678 9018 and 4548123456789018. Again ANN.B@MAIL3.EXAMPLE.COM",
        3: "Mary Walker met Иван Петров; Mary Walker left. Tel. +1-327-555-3642.",
        4: "Version 2.0 of 12 files, 1234 words. The Mary of old.", 5: None, 6: "", 7: "ann.b@mail3.example.com",
    }
    documents = spark.createDataFrame([(k, t, "x", 1) for k, t in texts.items()] + [(1, texts[1], "y", 2)], SCHEMA)
    out = replace_personal_data(documents).collect()
    assert len(out) == 8
    got, counts = {r.doc.doc_id: r.doc.text for r in out}, {r.doc.doc_id: r.n_replaced for r in out}
    assert counts == {1: 3, 2: 3, 3: 4, 4: 0, 5: 0, 6: 0, 7: 1}
    assert (got[4], got[5], got[6]) == (texts[4], None, "")
    mail, phone, address = re.fullmatch(r"Mail (\w+\.\w@\w+\.example\.com) or (\+1 \(\d{3}\) \d{3}-\d{4}), from ([\d.]+)\.", got[1]).groups()
    assert mail != "ann.b@mail3.example.com" and got[7] == mail and got[2].endswith(" " + mail.upper())
    assert re.sub(r"\D", "", phone) == re.sub(r"\D", "", got[3].split("Tel. ")[1]) != "13275553642"
    assert address != "77.103.43.247" and all(int(x) < 256 for x in address.split("."))
    spaced, plain = re.fullmatch(r"Cards ([\d ]{19}) and (\d{16})\..*", got[2]).groups()
    assert spaced.replace(" ", "") == plain != "4548123456789018" and luhn(plain) == luhn("4548123456789018")
    first, other, again = re.fullmatch(r"(\w+ \w+) met (\w+ \w+); (\w+ \w+) left\..*", got[3]).groups()
    assert first == again and first.split()[0] in surrogates.FIRST_NAMES["female latin"].split()
    assert other.split()[0] in surrogates.FIRST_NAMES["male cyrillic"].split()


def test_other_forms(spark):
    texts = [
        "Emma Brown met Mary McDonald. Mr. Brown and McDonald left; Brownies stayed.",
        "Anna Brown and Emma Brown",
        "+14155550123 or +49 30 12345678", "Card 3782 822463 10005.", "From 2001:db8:0:1:1:1:1:1 and fe80::12 at 12:30:45.",
        "josé.m@acme.com, ann@acme.com",
    ]
    table = spark.createDataFrame([(k, t, "", 0) for k, t in enumerate(texts)], SCHEMA)
    rows = {r.doc.doc_id: (r.doc.text, r.n_replaced) for r in replace_personal_data(table).collect()}
    first, other, title, alone = re.fullmatch(r"(\w+ \w+) met (\w+ \w+)\. Mr\. (\w+) and (\w+) left; Brownies stayed\.", rows[0][0]).groups()
    assert first.split()[1] == title != "Brown" and other.split()[1] == alone != "McDonald" and rows[0][1] == 4
    anna, emma = rows[1][0].split(" and ")
    assert emma == first and anna != emma and anna.split()[1] == title
    assert re.fullmatch(r"\+1\d{10} or \+4\d \d\d \d{8}", rows[2][0]) and rows[2][1] == 2
    assert re.fullmatch(r"Card 3\d{3} \d{6} \d{5}\.", rows[3][0]) and luhn(re.sub(r"\D", "", rows[3][0])) == luhn("378282246310005")
    assert re.fullmatch(r"From [\da-f]{4}(:[\da-f]+){7} and [\da-f]{4}::[\da-f]{2} at 12:30:45\.", rows[4][0]) and rows[4][1] == 2
    one, two = rows[5][0].split(", ")
    assert one.split("@")[1] == two.split("@")[1] != "acme.com" and "josé" not in one and not set(texts) & {t for t, _ in rows.values()}


def test_many_entities_stay_distinct(spark):
    """Short addresses clash often, so some need a second draw."""
    rows = [(k, f"{chr(97 + k // 26)}{chr(97 + k % 26)}@b.org", "", 0) for k in range(400)]
    got = [r.doc.text for r in replace_personal_data(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert len(set(got)) == 400 and not {r[1] for r in rows} & set(got)


def test_empty_table(spark):
    assert replace_personal_data(spark.createDataFrame([], SCHEMA)).count() == 0

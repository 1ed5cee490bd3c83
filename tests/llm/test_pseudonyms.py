from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from ledgerline.llm.pseudonyms import permute_number, permute_text, pseudonymise

KEY = "test key"
# Personal data made up for the test.
TEXTS = [
    "Mail bosbt.42@mail8.example.com or +1 (988) 555-2485, card 4111 1111 1111 1111.",
    "bosbt.42@mail8.example.com called 988-555-2485 from 10.20.30.40; born 1984-02-29.",
    "Version 3.0.1, order 4111111111111112, room 999.1.1.1, on 2001-02-30 and 31/12/1999",
    None,
    "",
    "nothing to see, 12 apples",
]


def luhn(number):
    digits = [int(d) for d in re.sub(r"\D", "", number)][::-1]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


def shape(text):
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "9", text)))


def test_values_change_within_their_format(make_docs):
    rows = {r.doc_id: r.text for r in pseudonymise(make_docs(TEXTS), KEY).collect()}
    first, second, third = rows[0], rows[1], rows[2]
    assert shape(first) == shape(TEXTS[0])
    for old in ("bosbt.42", "555-2485", "4111 1111", "10.20.30.40", "1984-02-29"):
        assert old not in first + second
    assert "@mail8.example.com or +1 (" in first
    assert luhn(re.search(r"card ([\d ]+)", first)[1])
    assert first.split()[1] == second.split()[0]
    assert all(int(p) < 256 for p in re.search(r"from ([\d.]+);", second)[1].split("."))
    dt.date.fromisoformat(second[-11:-1])
    assert third[:-10] == TEXTS[2][:-10] and third != TEXTS[2]
    dt.datetime.strptime(third[-10:], "%d/%m/%Y")
    assert [rows[i] for i in (3, 4, 5)] == TEXTS[3:]


def test_permutations_map_no_two_values_to_one(spark):
    numbers = spark.range(17 * 43).select(permute_number(F.floor(F.col("id") / 43), F.col("id") % 43, (17, 43), KEY).alias("p"))
    found = {(r.p.l, r.p.r) for r in numbers.collect()}
    assert found == {(a, b) for a in range(17) for b in range(43)}
    texts = spark.range(10_000).select(permute_text(F.concat(F.lit("a-"), F.lpad(F.col("id").cast("string"), 4, "0")), KEY).alias("p"))
    shapes = [r.p for r in texts.distinct().collect()]
    assert len(shapes) == 10_000 and all(re.fullmatch(r"[a-z]-\d{4}", p) for p in shapes)


def test_long_values_and_extra_columns(make_docs):
    address = "x" * 60 + "@example.org"
    row = pseudonymise(make_docs([f"to {address}"]).withColumn("l", F.lit(1)), KEY).first()
    assert row.l == 1 and re.fullmatch(r"to [a-z]{60}@example\.org", row.text) and address not in row.text
    assert pseudonymise(make_docs([]), KEY).count() == 0


def test_cards_beside_other_numbers(make_docs):
    # Card numbers made up for the test, beside a security code, an expiry date, a count, a birthday and another card.
    texts = [
        "4111 1111 1111 1111 123",
        "4111 1111 1111 1111 12/27",
        "12 4111111111111111",
        "12 1984-02-29 4111 1111 1111 1111",
        "7 5500-0000-0000-0004 4111 1111 1111 1111 3rd",
    ]
    rows = {r.doc_id: r.text for r in pseudonymise(make_docs(texts), KEY).collect()}
    assert [shape(rows[i]) for i in range(5)] == [shape(t) for t in texts]
    cards = [rows[0][:19], rows[1][:19], rows[2][3:], rows[3][14:], rows[4][2:21], rows[4][22:41]]
    assert all(luhn(card) for card in cards)
    assert cards[0] == cards[1] == cards[3] == cards[5] != "4111 1111 1111 1111"
    assert cards[2] != "4111111111111111" and cards[4] != "5500-0000-0000-0004"
    assert (rows[0][19:], rows[1][19:], rows[2][:3], rows[4][:2], rows[4][41:]) == (" 123", " 12/27", "12 ", "7 ", " 3rd")
    assert "1984-02-29" not in rows[3]


def test_rows_of_numbers_without_a_card_stay(make_docs):
    texts = ["12 15 18 20 22 30 41 44 51 60 62 70 " * 50, "4111 1111 1111 1112 12", "1234567890123456-A 12"]
    assert [r.text for r in pseudonymise(make_docs(texts), KEY).orderBy("doc_id").collect()] == texts


def test_international_phone_numbers(make_docs):
    # Phone and card numbers made up for the test.
    numbers = ["+33 1 42 68 53 00", "+49 30 1234567", "+49 (0)30 1234567", "+34912345678", "+1 988 555 2485", "+352 26 12 34 56"]
    texts = [f"Tel. {n}, 12 apples" for n in numbers] + ["+45 12 34 56 78 4111 1111 1111 1111", "a +5 b, 3+4 1234567, +33 1 42"]
    rows = [r.text for r in pseudonymise(make_docs(texts), KEY).orderBy("doc_id").collect()]
    assert [shape(r) for r in rows] == [shape(t) for t in texts]
    for number, text, row in zip(numbers, texts, rows, strict=False):
        assert number not in row and row.endswith(", 12 apples") and row[:7] == text[:7]
    assert rows[2].startswith("Tel. +49 (0)")
    assert "12 34 56 78" not in rows[6] and luhn(rows[6][-19:]) and rows[6][-19:] != "4111 1111 1111 1111"
    assert rows[7] == texts[7]


def test_numbers_are_linked_across_layouts(make_docs):
    # Made-up numbers, each in several layouts.
    same = [
        ["4111 1111 1111 1111", "4111111111111111", "4111-1111-1111-1111"],
        ["(415) 555-0132", "415-555-0132", "415.555.0132", "+1 415 555 0132", "+1 (415) 555-0132"],
        ["+33 1 42 68 53 00", "+33 142685300", "+33-1-42-68-53-00"],
    ]
    for values in same:
        rows = pseudonymise(make_docs(values), "secret").orderBy("doc_id").collect()
        found = [r.text for r in rows]
        assert [re.sub("[0-9]", "0", t) for t in found] == [re.sub("[0-9]", "0", v) for v in values]
        assert len({re.sub("[^0-9]", "", t)[-9:] for t in found}) == 1
        assert not set(found) & set(values)

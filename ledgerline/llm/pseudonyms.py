"""Keyed, format-preserving pseudonyms for personal data in texts.

Validated numbers and dates, and the local part of e-mail addresses, are
replaced by values of the same format: digits stay digits, letters keep their
case, separators stay in place, card numbers keep a right check digit and
dates stay dates. Each replacement is a Feistel permutation under a secret
key, so equal values get equal pseudonyms in every document, and different
values of one layout never share one. Numbers are permuted without their
separators, which links them across layouts. Dates with slashes are read day
first, or month first where that is the only way. Everything is built from
Spark's own functions.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KEY_CONF = "spark.ledgerline.pseudonymKey"
ROUNDS = 8

EMAIL = r"[A-Za-z0-9][A-Za-z0-9._%+-]{0,63}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}"
ADDRESS = r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w]|\.\d)"
DATE = r"(?<![\w./-])(?:\d{4}-\d{2}-\d{2}|\d{2}/\d{2}/\d{4}|\d{2}\.\d{2}\.\d{4})(?![\w/-]|\.\d)"
PHONE = r"(?:(?<![\w+])\+\d{1,3}[ .-]?)?(?<![\w.])(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\w)"
COUNTRY = r"(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[2-9]\d\d)"
# 7 to 12 digits after the country code. A card number or date that follows the phone number is not part of it.
NUMBER = rf"(?:\(0\) ?)?\(?\d(?:\)?(?:[ ./-](?!{DATE}))?\(?\d){{6,11}}"
INTERNATIONAL = (
    rf"(?<![\w+])\+(?!1[ .-]?(?:\(\d{{3}}\) ?|\d{{3}}[ .-])\d{{3}}[ .-]\d{{4}}(?!\w)){COUNTRY}[ .-]?"
    rf"(?:{NUMBER}(?=[ -]\d{{4}}(?:[ -]?\d{{4}}){{3}}(?!\w))|{NUMBER}(?!\w))"
)
SOCIAL = r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])"
# Digit groups in a row, 13 digits or more; a group that starts a value of another kind ends the row.
GROUP = r"\d++(?!\w|-[A-Za-z_])"
CARD = rf"(?<![\w-])(?=\d(?:[ -]?\d){{12}}){GROUP}(?:[ -](?!{DATE}|{SOCIAL}|{PHONE}|{ADDRESS}){GROUP})*+"
# How a card number is written beside other numbers: four digits or more, then groups of three or more, the last of any size.
CARD_GROUPS, MOST_GROUPS = r"^\d{4,}(?:[ -]\d{3,})*(?:[ -]\d+)?$", 6
ANY = "|".join([EMAIL, DATE, SOCIAL, INTERNATIONAL, PHONE, ADDRESS, CARD])

# Dates from 1900-01-01 to 2099-12-31 are permuted among themselves: 17 * 4297 days.
FIRST_DAY, DATE_SIDES = "1900-01-01", (17, 4297)


def _digest(key: str, *parts: Column) -> Column:
    return F.sha2(F.concat_ws(":", F.lit(key), *[p.cast("string") for p in parts]), 256)


def permute_number(left: Column, right: Column, sides: tuple[int, int], key: str) -> Column:
    """A keyed permutation of pairs (left, right) below ``sides``; gives a struct l, r."""

    def mixed(side: int, i: Column, own: Column, other: Column) -> Column:
        number = F.conv(F.substring(_digest(key, i, other), 1, 13), 16, 10).cast("long")
        return (own + number) % side

    def step(s: Column, i: Column) -> Column:
        return F.when(i % 2 == 0, F.struct(mixed(sides[0], i, s["l"], s["r"]).alias("l"), s["r"].alias("r"))).otherwise(
            F.struct(s["l"].alias("l"), mixed(sides[1], i, s["r"], s["l"]).alias("r"))
        )

    start = F.struct(left.cast("long").alias("l"), right.cast("long").alias("r"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step)


def permute_text(value: Column, key: str) -> Column:
    """A keyed permutation of the texts that have the same places for digits, capitals, small letters and other characters."""

    def shifted(character: Column, by: Column) -> Column:
        code = F.ascii(character)

        def among(first: int, size: int) -> Column:
            return F.char(F.lit(first) + (code - first + by) % size)

        return (
            F.when(code.between(48, 57), among(48, 10))
            .when(code.between(65, 90), among(65, 26))
            .when(code.between(97, 122), among(97, 26))
            .otherwise(character)
        )

    def mixed(i: Column, own: Column, other: Column) -> Column:
        stream = _digest(key, i, other)

        def change(character: Column, at: Column) -> Column:
            # Three hexadecimal digits for each character, from a digest for every 21 of them.
            part = F.when(at < 21, stream).otherwise(_digest(key, i, other, F.floor(at / 21)))
            return shifted(character, F.conv(F.substr(part, at % 21 * 3 + 1, F.lit(3)), 16, 10).cast("int"))

        return F.array_join(F.transform(F.split(own, ""), change), "")

    def step(s: Column, i: Column) -> Column:
        return F.when(i % 2 == 0, F.struct(mixed(i, s["l"], s["r"]).alias("l"), s["r"].alias("r"))).otherwise(
            F.struct(s["l"].alias("l"), mixed(i, s["r"], s["l"]).alias("r"))
        )

    half = F.floor(F.length(value) / 2).cast("int")
    start = F.struct(F.substr(value, F.lit(1), half).alias("l"), F.substr(value, half + 1).alias("r"))
    mixed_halves = F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step)
    return F.concat(mixed_halves["l"], mixed_halves["r"])


def in_layout(digits: Column, layout: Column) -> Column:
    """``digits`` in the places that the digits of ``layout`` take, with all other characters of it."""

    def step(s: Column, character: Column) -> Column:
        return F.when(
            character.rlike("[0-9]"),
            F.struct(F.concat(s["done"], F.substr(s["left"], F.lit(1), F.lit(1))).alias("done"), F.substr(s["left"], F.lit(2)).alias("left")),
        ).otherwise(F.struct(F.concat(s["done"], character).alias("done"), s["left"].alias("left")))

    start = F.struct(F.lit("").alias("done"), digits.alias("left"))
    return F.aggregate(F.split(layout, ""), start, step, lambda s: s["done"])


def permute_digits(value: Column, key: str) -> Column:
    """A keyed permutation of the digits of ``value``, the same for every layout that they are written in."""
    return in_layout(permute_text(F.regexp_replace(value, "[^0-9]", ""), key), value)


def luhn_sum(digits: Column, doubled: int) -> Column:
    """Luhn sum of a digit string, doubling the places whose distance from the right end is ``doubled`` modulo 2."""

    def add(total: Column, item: Column) -> Column:
        digit = item["d"] * F.when(item["i"] % 2 == doubled, 2).otherwise(1)
        return total + F.when(digit > 9, digit - 9).otherwise(digit)

    places = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.struct(d.cast("int").alias("d"), i.alias("i")))
    return F.aggregate(places, F.lit(0), add)


def _is_card(value: Column) -> Column:
    digits = F.regexp_replace(value, "[ -]", "")
    return F.when(F.length(digits).between(13, 19), luhn_sum(digits, 1) % 10 == 0).otherwise(False)


def _card_parts(row: Column) -> Column:
    """Cut a row of digit groups into an array where each card number stands alone; the leftmost and longest ones win."""
    # Groups and separators in turn, so that groups have even places.
    tokens = F.regexp_extract_all(row, F.lit(r"\d+|[ -]"), F.lit(0))

    def joined(start: Column, length: Column) -> Column:
        return F.array_join(F.slice(tokens, start + 1, length), "")

    def step(s: Column, group: Column) -> Column:
        start = group * 2
        sizes = F.sequence(F.least(F.lit(MOST_GROUPS), F.floor((F.size(tokens) - start + 1) / 2).cast("int")), F.lit(1), F.lit(-1))
        cards = F.filter(sizes, lambda n: joined(start, n * 2 - 1).rlike(CARD_GROUPS) & _is_card(joined(start, n * 2 - 1)))

        def with_card(n: Column) -> Column:
            parts = F.array(joined(s["next"], start - s["next"]), joined(start, n * 2 - 1))
            return F.struct(F.concat(s["parts"], parts).alias("parts"), (start + n * 2 - 1).alias("next"))

        # At most one element, so that the search is worked out once.
        return F.when(start < s["next"], s).otherwise(F.coalesce(F.get(F.transform(F.slice(cards, 1, 1), with_card), F.lit(0)), s))

    groups = F.sequence(F.lit(0), F.floor(F.size(tokens) / 2).cast("int"))
    none = F.struct(F.array().cast("array<string>").alias("parts"), F.lit(0).alias("next"))
    return F.aggregate(groups, none, step, lambda s: F.concat(s["parts"], F.array(joined(s["next"], F.size(tokens)))))


def _card(value: Column, key: str) -> Column:
    def renumbered(card: Column) -> Column:
        # The last digit is the check digit; it follows from the permuted others.
        digits = F.regexp_replace(card, "[ -]", "")
        body = F.array(permute_text(F.substr(digits, F.lit(1), F.length(digits) - 1), key))
        checked = F.transform(body, lambda b: F.concat(b, ((10 - luhn_sum(b, 0) % 10) % 10).cast("string")))[0]
        return in_layout(checked, card)

    parts = F.when(_is_card(value), F.array(value)).otherwise(_card_parts(value))
    return F.array_join(F.transform(parts, lambda p: F.when(_is_card(p), renumbered(p)).otherwise(p)), "")


def _address(value: Column, key: str) -> Column:
    parts = F.transform(F.split(value, r"\."), lambda p: p.cast("int"))
    moved = permute_number(parts[0] * 256 + parts[1], parts[2] * 256 + parts[3], (65536, 65536), key)
    # A struct in a one-element array, so that the permutation is worked out once.
    text = F.transform(
        F.array(moved),
        lambda m: F.concat_ws(".", F.floor(m["l"] / 256), m["l"] % 256, F.floor(m["r"] / 256), m["r"] % 256),
    )[0]
    return F.when(F.forall(parts, lambda p: p < 256), text).otherwise(value)


def _date(value: Column, key: str) -> Column:
    def moved(pattern: str) -> Column:
        days = F.date_diff(F.try_to_timestamp(value, F.lit(pattern)).cast("date"), F.lit(FIRST_DAY).cast("date"))
        sides = permute_number(F.floor(days / DATE_SIDES[1]), days % DATE_SIDES[1], DATE_SIDES, key)
        number = F.transform(F.array(sides), lambda m: m["l"] * DATE_SIDES[1] + m["r"])[0].cast("int")
        new = F.date_format(F.date_add(F.lit(FIRST_DAY).cast("date"), number), pattern)
        return F.when(days.between(0, DATE_SIDES[0] * DATE_SIDES[1] - 1), new)

    slashed = F.coalesce(moved("dd/MM/yyyy"), moved("MM/dd/yyyy"))
    found = F.when(value.contains("-"), moved("yyyy-MM-dd")).when(value.contains("/"), slashed).otherwise(moved("dd.MM.yyyy"))
    return F.coalesce(found, value)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one matched value; a value that fails its validation is returned as it is."""
    country = F.regexp_extract(value, rf"^\+{COUNTRY}[ .-]?(?:\(0\) ?)?", 0)
    return (
        F.when(value.contains("@"), F.concat(permute_text(F.substring_index(value, "@", 1), key), F.lit("@"), F.substring_index(value, "@", -1)))
        .when(value.rlike(f"^(?:{DATE})$"), _date(value, key))
        .when(value.rlike(f"^(?:{ADDRESS})$"), _address(value, key))
        .when(value.startswith("+") | value.rlike(f"^(?:{PHONE}|{SOCIAL})$"), F.concat(country, permute_digits(F.substr(value, F.length(country) + 1), key)))
        .otherwise(_card(value, key))
    )


def pseudonymise(docs: DataFrame, key: str, column: str = "text") -> DataFrame:
    """Replace personal data in ``column``; all columns and rows stay.

    Replaced are e-mail addresses (the part before the @), phone numbers with
    a country code (which stays) or in North American groups, US social
    security numbers, IPv4 addresses, card numbers with a right check digit,
    also beside other numbers, and dates from 1900 to 2099. NULL stays NULL,
    and texts without such values stay as they are.
    """
    text = F.col(f"`{column}`").cast("string")
    gaps = F.split(text, ANY, -1)
    found = F.regexp_extract_all(text, F.lit(ANY), F.lit(0))
    joined = F.zip_with(gaps, F.transform(found, lambda v: pseudonym(v, key)), lambda g, v: F.concat(g, F.coalesce(v, F.lit(""))))
    return docs.withColumn(column, F.when(text.rlike("[0-9@]") & text.rlike(ANY), F.array_join(joined, "")).otherwise(text))


def session_key(spark: SparkSession) -> str:
    """The key that the session names, or a new random one, whose pseudonyms no later run repeats."""
    return spark.conf.get(KEY_CONF, None) or secrets.token_hex(32)


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with the personal data in their texts replaced by pseudonyms."""
    return pseudonymise(spark.read.parquet(f"{data_dir}/documents.parquet"), session_key(spark))

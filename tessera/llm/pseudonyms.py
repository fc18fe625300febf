"""Format-preserving pseudonyms for personal data in text.

Card, phone and social-security numbers, IPv4 addresses and dates are found,
validated and replaced by another value of the same format, chosen by a keyed
Feistel permutation.  A permutation never maps two values to one, and a value
gets the same pseudonym wherever it occurs, so records stay linked across
documents.  Mail addresses have no finite format to permute; their local part
becomes a keyed digest.

Everything is a column expression; nothing leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
ADDRESS = rf"(?<![\d.])(?:{OCTET}\.){{3}}{OCTET}(?!\d|\.\d)"
DATE = r"(?<![\d./-])(?:\d{4}-\d{2}-\d{2}|\d{2}\.\d{2}\.\d{4}|\d{2}/\d{2}/\d{4})(?![\d/-])"
SOCIAL = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
PHONE = r"(?<![\d+-])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)"
OTHERS = "|".join((ADDRESS, DATE, SOCIAL, PHONE))
# Numbers in a row, up to the next value of another kind; some may form cards.
ROW = rf"(?<![\d-])\d(?:(?:[ -](?!{OTHERS}))?+\d){{12,}}+"
NUMBERS = f"{OTHERS}|{ROW}"
CARD = (
    r"^[ -]?(?:\d{13,19}|\d{4}(?:[ -]?\d{4}){3}(?:[ -]?\d{3})?|\d{4}[ -]?\d{6}[ -]?\d{4,5}"
    r"|\d{4}(?:[ -]?\d{3}){3}|\d{6}[ -]?\d{13})$"
)
CARD_GROUPS = 5  # groups of digits in a card, at most
ODD_CARD = r"^\d(?:[ -]?\d){12,18}(?!\d)"
# A domain has 127 labels at most; the regex engine recurses for each.
MAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@(?:[A-Za-z0-9-]++\.){1,126}[A-Za-z]{2,}"

# Dates from 1900-01-01 to 2099-12-31: 73,049 days = 17 * 4,297.
FIRST_DAY, DAY_BLOCKS, DAY_BLOCK = "1900-01-01", 17, 4297
# Of a date that two formats can read, the later one does.
DATE_FORMATS = (("-", "yyyy-MM-dd"), (".", "dd.MM.yyyy"), ("/", "dd/MM/yyyy"), ("/", "MM/dd/yyyy"))


def keyed_number(key: str, *parts: Column) -> Column:
    """60 pseudo-random bits from the key and some values."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), *[p.cast("string") for p in parts], F.lit(key)), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def feistel(left: Column, right: Column, size_left: Column, size_right: Column, key: str, kind: Column) -> Column:
    """Permute the pairs (left, right) with left < size_left and right <
    size_right: each round shifts one half by a keyed function of the other.
    Returns a struct of both halves."""

    def one_round(pair: Column, i: Column) -> Column:
        a, b = pair["l"], pair["r"]
        return F.when(
            i % 2 == 0, F.struct(((a + keyed_number(key, kind, i, b) % size_left) % size_left).alias("l"), b.alias("r"))
        ).otherwise(F.struct(a.alias("l"), ((b + keyed_number(key, kind, i, a) % size_right) % size_right).alias("r")))

    start = F.struct(left.cast("long").alias("l"), right.cast("long").alias("r"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, one_round)


def permute_digits(digits: Column, key: str, kind: str) -> Column:
    """Another digit string of the same length (2 to 36 digits)."""
    n = F.length(digits)
    half = F.floor(n / 2).cast("int")
    power = lambda k: F.round(F.pow(F.lit(10.0), k)).cast("long")
    pair = feistel(
        digits.substr(F.lit(1), half), digits.substr(half + 1, n), power(half), power(n - half), key, F.concat(F.lit(kind), n)
    )
    return F.transform(
        F.array(pair), lambda p: F.concat(F.lpad(p["l"].cast("string"), half, "0"), F.lpad(p["r"].cast("string"), n - half, "0"))
    )[0]


def only_digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def lay_digits(template: Column, digits: Column) -> Column:
    """The template with its digits replaced in order."""
    return F.aggregate(
        F.split(template, ""),
        F.struct(F.lit("").alias("text"), F.lit(1).alias("next")),
        lambda a, c: F.when(
            c.between("0", "9"), F.struct(F.concat(a["text"], digits.substr(a["next"], F.lit(1))).alias("text"), (a["next"] + 1).alias("next"))
        ).otherwise(F.struct(F.concat(a["text"], c).alias("text"), a["next"].alias("next"))),
        lambda a: a["text"],
    )


def luhn_sum(digits: Column) -> Column:
    """Luhn checksum; a valid number has a multiple of 10."""
    return F.aggregate(
        F.transform(
            F.split(F.reverse(digits), ""),
            lambda c, i: F.when(i % 2 == 0, c.cast("int")).otherwise(F.floor(c.cast("int") / 5).cast("int") + c.cast("int") * 2 % 10),
        ),
        F.lit(0),
        lambda a, d: a + d,
    )


def card_pseudonym(value: Column, key: str) -> Column:
    """Permute all digits but the last and set that one to pass the check."""

    def permuted(digits: Column) -> Column:
        body = permute_digits(digits.substr(F.lit(1), F.length(digits) - 1), key, "card")
        return F.transform(F.array(body), lambda b: F.concat(b, ((10 - luhn_sum(F.concat(b, F.lit("0"))) % 10) % 10).cast("string")))[0]

    digits = only_digits(value)
    return F.when(luhn_sum(digits) % 10 == 0, lay_digits(value, permuted(digits))).otherwise(value)


def row_pseudonym(row: Column, key: str) -> Column:
    """Replace the cards among numbers in a row.  A card is made of whole
    groups of digits in a usual layout, so numbers next to it stay apart from
    it.  Only a row without such a card is tried as one in another layout."""

    def replaced(groups: Column, sizes: Column) -> Column:
        walked = F.aggregate(
            F.sequence(F.lit(0), F.size(groups) - 1),
            F.struct(F.lit("").alias("text"), F.lit(0).alias("next")),
            lambda a, i: F.when(i < a["next"], a)
            .when(
                sizes[i] > 0,
                F.struct(
                    F.concat(a["text"], card_pseudonym(F.array_join(F.slice(groups, i + 1, sizes[i]), ""), key)).alias("text"),
                    (i + sizes[i]).alias("next"),
                ),
            )
            .otherwise(F.struct(F.concat(a["text"], groups[i]).alias("text"), (i + 1).alias("next"))),
            lambda a: a["text"],
        )
        odd = F.regexp_extract(row, ODD_CARD, 0)
        whole = F.when(odd == "", row).otherwise(F.concat(card_pseudonym(odd, key), row.substr(F.length(odd) + 1, F.length(row))))
        return F.when(F.exists(sizes, lambda n: n > 0), walked).otherwise(whole)

    def card_sizes(groups: Column) -> Column:
        """How many groups the card that begins at each group has, or 0."""

        def size_at(_: Column, i: Column) -> Column:
            part = lambda n: F.array_join(F.slice(groups, i + 1, F.lit(n)), "")
            valid = lambda n: part(n).rlike(CARD) & (luhn_sum(only_digits(part(n))) % 10 == 0)
            return F.coalesce(*[F.when(valid(n), F.lit(n)) for n in range(1, CARD_GROUPS + 1)], F.lit(0))

        return F.transform(groups, size_at)

    groups = F.regexp_extract_all(row, F.lit(r"[ -]?\d+"), F.lit(0))
    both = F.transform(F.array(groups), lambda g: F.struct(g.alias("groups"), card_sizes(g).alias("sizes")))
    return F.transform(both, lambda b: replaced(b["groups"], b["sizes"]))[0]


def address_pseudonym(value: Column, key: str) -> Column:
    """Permute the 2^32 IPv4 addresses."""
    parts = F.transform(F.split(value, r"\."), lambda p: p.cast("long"))
    pair = feistel(parts[0] * 256 + parts[1], parts[2] * 256 + parts[3], F.lit(65536), F.lit(65536), key, F.lit("address"))
    octets = lambda h: [F.floor(h / 256).cast("string"), (h % 256).cast("string")]
    return F.transform(F.array(pair), lambda p: F.concat_ws(".", *octets(p["l"]), *octets(p["r"])))[0]


def date_pseudonym(value: Column, key: str) -> Column:
    """Permute the days of two centuries; other days and impossible dates stay."""

    read = lambda layout: F.try_to_timestamp(value, F.lit(layout))

    def moved(layout: str) -> Column:
        day = F.datediff(F.to_date(read(layout)), F.lit(FIRST_DAY).cast("date"))
        pair = feistel(F.floor(day / DAY_BLOCK), day % DAY_BLOCK, F.lit(DAY_BLOCKS), F.lit(DAY_BLOCK), key, F.lit("date"))
        new = F.transform(F.array(pair), lambda p: (p["l"] * DAY_BLOCK + p["r"]).cast("int"))[0]
        text = F.date_format(F.date_add(F.lit(FIRST_DAY).cast("date"), new), layout)
        return F.when(day.between(0, DAY_BLOCKS * DAY_BLOCK - 1), text).otherwise(value)

    out = value
    for mark, layout in DATE_FORMATS:
        out = F.when(F.contains(value, F.lit(mark)) & read(layout).isNotNull(), moved(layout)).otherwise(out)
    return out


def phone_pseudonym(value: Column, key: str) -> Column:
    """Permute the national digits; the country code stays."""
    code = F.regexp_extract(value, r"^\+\d{1,3}(?=[ .(-])", 0)
    rest = value.substr(F.length(code) + 1, F.length(value))
    return F.concat(code, lay_digits(rest, permute_digits(only_digits(rest), key, "phone")))


def number_pseudonym(value: Column, key: str) -> Column:
    """Pseudonym of one match of ``NUMBERS``; itself if it is not valid."""
    social = F.when(value.rlike(r"^(?:000|666|9)"), value).otherwise(lay_digits(value, permute_digits(only_digits(value), key, "social")))
    return (
        F.when(value.rlike(f"^{ADDRESS}$"), address_pseudonym(value, key))
        .when(value.rlike(f"^{DATE}$"), date_pseudonym(value, key))
        .when(value.rlike(f"^{SOCIAL}$"), social)
        .when(value.rlike(f"^{PHONE}$"), phone_pseudonym(value, key))
        .otherwise(row_pseudonym(value, key))
    )


def mail_pseudonym(value: Column, key: str) -> Column:
    """Keyed digest of the address in front of its domain; case is ignored."""
    return F.concat(F.lit("u"), F.substring(F.sha2(F.concat(F.lit(key), F.lower(value), F.lit(key)), 256), 1, 12), F.lit("@"), F.substring_index(value, "@", -1))


def replace_matches(text: Column, pattern: str, new: Callable[[Column], Column]) -> Column:
    """Replace every match of a pattern by a function of it."""
    found = F.concat(F.array(F.lit("")), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))
    between = F.split(text, pattern, -1)
    return F.array_join(
        F.zip_with(found, between, lambda m, b: F.concat(F.when(m == "", F.lit("")).otherwise(new(m)), b)), ""
    )


def pseudonymize(docs: DataFrame, key: str, column: str = "text") -> DataFrame:
    """``docs`` with all personal data in ``column`` replaced.

    Whoever holds the key can link values to earlier runs; without it the
    pseudonyms cannot be traced back by enumerating all values.  Numbers that
    fail validation (card checksum, octets above 255, impossible dates or
    social-security areas) stay as they are, as do texts without any match.
    Null stays null and an empty text empty; all other columns and rows,
    repeated ones included, pass through.
    """
    text = F.col(column)
    no_mail = F.when(F.contains(text, F.lit("@")), replace_matches(text, MAIL, lambda m: mail_pseudonym(m, key))).otherwise(text)
    docs = docs.withColumn(column, no_mail)
    numbers = F.when(text.rlike(r"\d"), replace_matches(text, NUMBERS, lambda m: number_pseudonym(m, key))).otherwise(text)
    return docs.withColumn(column, numbers)

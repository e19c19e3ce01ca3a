"""Pseudonyms for personal data that keep its format, in built-in Spark expressions.

Validated numbers and dates are permuted by a keyed Feistel network within their own format:
a card number stays a number with a right check digit, an address stays four octets, a date
stays a day of its year.  Equal values get equal pseudonyms in every document, and different
values never meet.  E-mail addresses keep their domain and get a keyed local part.

Defined results: a null text stays null and an empty one empty; numbers that fail their
check stay as they are; texts of any length are handled whole; repeated rows stay repeated;
an empty table gives no rows; other columns keep their values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lastro.sources.tables import read_table

ROUNDS = 8

# Java patterns, tried in this order at every position.
EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
ADDRESS = rf"(?<![0-9.])(?:{OCTET}\.){{3}}{OCTET}(?!\.?[0-9])"
DATE = r"(?<![0-9/.-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}/[0-9]{2}/[0-9]{4}|[0-9]{2}\.[0-9]{2}\.[0-9]{4})(?![/.-]?[0-9])"
SOCIAL = r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])"
CARD = r"(?<![0-9])(?:[0-9]{4}(?:-[0-9]{4}){3}|[0-9]{4}(?: [0-9]{4}){3}|[0-9]{13,19})(?![0-9])"
PHONE = (
    r"(?<![0-9+])(?:\+[0-9]{1,3}[ .-]?(?:\([0-9]{1,4}\)|[0-9]{1,4})(?:[ .-]?[0-9]{2,5}){2,4}"
    r"|(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4})(?![0-9])"
)
# Country codes have one digit (1, 7), two (those listed) or three.
COUNTRY_CODE = r"^\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{1,3})"
PERSONAL = "|".join((EMAIL, ADDRESS, DATE, SOCIAL, CARD, PHONE))


def let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), lambda x: use(x)), 1)


def digest(*parts: Column) -> Column:
    """A keyed 60-bit number from the given parts."""
    return F.conv(F.substring(F.sha2(F.concat_ws("|", *parts), 256), 1, 15), 16, 10).cast("long")


def permute(left: Column, left_size: Column, right: Column, right_size: Column, key: str, kind: Column) -> Column:
    """A keyed permutation of the pairs ``(left, right)`` below their sizes, as a struct.

    In turn, each half is shifted by a keyed function of the other; every round can be undone,
    so no two pairs get the same image.
    """

    def shifted(pair: Column, turn: Column) -> Column:
        by_right = F.pmod(pair["left"] + F.pmod(digest(F.lit(key), kind, turn, pair["right"]), left_size), left_size)
        by_left = F.pmod(pair["right"] + F.pmod(digest(F.lit(key), kind, turn, pair["left"]), right_size), right_size)
        return F.when(turn % 2 == 0, F.struct(by_right.alias("left"), pair["right"].alias("right"))).otherwise(
            F.struct(pair["left"].alias("left"), by_left.alias("right"))
        )

    start = F.struct(left.cast("long").alias("left"), right.cast("long").alias("right"))
    return F.aggregate(F.array(*map(F.lit, range(ROUNDS))), start, shifted)


def permute_digits(digits: Column, key: str, kind: str) -> Column:
    """Digits of the same number, permuted within that number of digits (2 to 36)."""

    def power(count: Column) -> Column:
        return F.rpad(F.lit("1"), count + 1, "0").cast("long")

    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    pair = permute(
        F.substr(digits, F.lit(1), half).cast("long"), power(half), F.substr(digits, half + 1).cast("long"), power(rest),
        key, F.concat(F.lit(kind), F.length(digits)),
    )
    return let(pair, lambda p: F.concat(F.lpad(p["left"].cast("string"), half, "0"), F.lpad(p["right"].cast("string"), rest, "0")))


def digits_of(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def in_format(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced in order, everything else kept."""
    letters = F.transform(
        F.sequence(F.lit(1), F.length(value)),
        lambda at: F.when(
            F.substr(value, at, F.lit(1)).between("0", "9"), F.substr(digits, F.length(digits_of(F.substr(value, F.lit(1), at))), F.lit(1))
        ).otherwise(F.substr(value, at, F.lit(1))),
    )
    return F.array_join(letters, "")


def with_check_digit(body: Column) -> Column:
    """``body`` followed by its Luhn check digit."""
    doubled = F.transform(
        F.sequence(F.lit(1), F.length(body)),
        lambda at: let(
            F.substr(body, at, F.lit(1)).cast("int"),
            lambda digit: F.when((F.length(body) - at) % 2 == 0, digit * 2 - F.when(digit > 4, 9).otherwise(0)).otherwise(digit),
        ),
    )
    total = F.aggregate(doubled, F.lit(0), lambda sum_, digit: sum_ + digit)
    return F.concat(body, ((10 - total % 10) % 10).cast("string"))


def card_pseudonym(value: Column, key: str) -> Column:
    def renumbered(digits: Column) -> Column:
        body = F.substr(digits, F.lit(1), F.length(digits) - 1)
        return F.when(with_check_digit(body) == digits, in_format(value, let(permute_digits(body, key, "card"), with_check_digit))).otherwise(value)

    return let(digits_of(value), renumbered)


def phone_pseudonym(value: Column, key: str) -> Column:
    country = F.regexp_extract(value, COUNTRY_CODE, 0)
    rest = F.substr(value, F.length(country) + 1)
    return F.concat(country, in_format(rest, permute_digits(digits_of(rest), key, "phone")))


def address_pseudonym(value: Column, key: str) -> Column:
    def renumbered(octets: Column) -> Column:
        halves = (F.get(octets, at) .cast("long") * 256 + F.get(octets, at + 1).cast("long") for at in (0, 2))
        left, right = halves
        pair = permute(left, F.lit(65536), right, F.lit(65536), key, F.lit("address"))
        return let(pair, lambda p: F.concat_ws(".", *(part for half in (p["left"], p["right"]) for part in (F.floor(half / 256), half % 256))))

    return let(F.split(value, r"\."), renumbered)


def social_pseudonym(value: Column, key: str) -> Column:
    area, group, serial = F.substr(value, F.lit(1), F.lit(3)).cast("int"), F.substr(value, F.lit(5), F.lit(2)).cast("int"), F.substr(value, F.lit(8)).cast("int")
    # Valid areas are 001 to 899 without 666; groups and serials start at 1.
    place = F.when(area > 666, area - 2).otherwise(area - 1)
    pair = permute(place, F.lit(898), (group - 1) * 9999 + serial - 1, F.lit(99 * 9999), key, F.lit("social"))

    def written(p: Column) -> Column:
        new_area = F.when(p["left"] >= 665, p["left"] + 2).otherwise(p["left"] + 1)
        return F.concat_ws("-", *(F.lpad(part.cast("string"), size, "0") for part, size in (
            (new_area, 3), (F.floor(p["right"] / 9999) + 1, 2), (p["right"] % 9999 + 1, 4))))

    return let(pair, written)


def date_pseudonym(value: Column, key: str) -> Column:
    """Another day of the same year; the year itself does not identify a person."""

    def of_format(pattern: str) -> Column:
        def moved(day: Column) -> Column:
            leap = F.dayofyear(F.make_date(F.year(day), F.lit(12), F.lit(31))) == 366
            columns, rows = F.when(leap, 6).otherwise(5), F.when(leap, 61).otherwise(73)  # 366 and 365 days
            at = F.dayofyear(day) - 1
            pair = permute(F.floor(at / rows), columns, at % rows, rows, key, F.concat(F.lit("date"), F.year(day)))
            return let(pair, lambda p: F.date_format(
                F.date_add(F.make_date(F.year(day), F.lit(1), F.lit(1)), (p["left"] * rows + p["right"]).cast("int")), pattern))

        return F.coalesce(let(F.try_to_date(value, pattern), moved), value)

    return F.when(value.contains("/"), of_format("dd/MM/yyyy")).when(value.contains("."), of_format("dd.MM.yyyy")).otherwise(of_format("yyyy-MM-dd"))


def email_pseudonym(value: Column, key: str) -> Column:
    local, domain = F.substring_index(value, "@", 1), F.substring_index(value, "@", -1)
    return F.concat(F.lit("u"), F.substring(F.sha2(F.concat_ws("|", F.lit(key), F.lit("email"), F.lower(local), F.lower(domain)), 256), 1, 16), F.lit("@"), domain)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value that ``PERSONAL`` found."""

    def whole(pattern: str) -> Column:
        return value.rlike(f"^(?:{pattern})$")

    return (
        F.when(value.contains("@"), email_pseudonym(value, key))
        .when(whole(ADDRESS), address_pseudonym(value, key))
        .when(whole(DATE), date_pseudonym(value, key))
        .when(whole(SOCIAL), social_pseudonym(value, key))
        .when(whole(CARD), card_pseudonym(value, key))
        .otherwise(phone_pseudonym(value, key))
    )


def pseudonymise(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text`` replaced; ``key`` keeps the mapping secret."""
    column = F.col(text)

    def rewritten(found: Column) -> Column:
        def woven(new: Column) -> Column:
            between = F.split(column, PERSONAL, -1)
            return F.array_join(F.transform(between, lambda part, at: F.concat(part, F.coalesce(F.get(new, at), F.lit("")))), "")

        return let(F.transform(found, lambda value: pseudonym(value, key)), woven)

    # A cheap test spares most texts the full pattern.
    found = F.when(column.rlike("[0-9@]"), F.regexp_extract_all(column, F.lit(PERSONAL), F.lit(0))).otherwise(F.array().cast("array<string>"))
    return docs.withColumn(text, let(found, lambda values: F.when(F.size(values) > 0, rewritten(values)).otherwise(column)))


def document_pseudonyms(spark: SparkSession, folder: str, key: str = "corpus") -> DataFrame:
    """The documents with personal data replaced by pseudonyms; set ``key`` to a secret of your own."""
    return pseudonymise(read_table(spark, folder, "documents"), key).select("doc_id", "text")

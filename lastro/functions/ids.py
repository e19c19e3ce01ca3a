"""Company tax-ID (CNPJ) expressions.

A CNPJ is an 8-digit root, a 4-digit branch number and two mod-11 check digits.
The check digits are computed with plain column arithmetic so the expression
compiles into generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weights of the first and second check digit over the 12 and 13 leading digits.
FIRST_DIGIT_WEIGHTS = (5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)
SECOND_DIGIT_WEIGHTS = (6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)

HEAD_OFFICE_BRANCH = "0001"


def digits_only(c: Column, min_len: int, max_len: int) -> Column:
    """True when the value is made of ``min_len`` to ``max_len`` ASCII digits."""
    return c.rlike(f"^[0-9]{{{min_len},{max_len}}}\\z")


def zero_pad(c: Column, width: int) -> Column:
    """Left-pad a digit string to ``width``; NULL for anything but 1 to ``width`` digits.

    ``lpad`` alone would silently cut longer input, so the guard is part of the rule.
    """
    return F.when(digits_only(c, 1, width), F.lpad(c, width, "0"))


def padded_root(c: Column) -> Column:
    """Trimmed root of 1 to 8 digits, left-padded to 8; NULL otherwise."""
    return zero_pad(F.trim(c), 8)


def cnpj_root(c: Column) -> Column:
    """Root of a head-office ``cnpj`` column that holds a root or a full ID.

    The trimmed value gives its first 8 digits when it is a 14-digit ID, is
    left-padded when it has 1 to 8 digits, and is NULL otherwise.
    """
    t = F.trim(c)
    return (
        F.when(digits_only(t, 14, 14), F.substring(t, 1, 8))
        .when(digits_only(t, 1, 8), F.lpad(t, 8, "0"))
    )


def _weighted_sum(digits: Column, weights: tuple[int, ...]) -> Column:
    """Sum of ``digits[i] * weights[i]`` over an int array."""
    w = F.array(*[F.lit(x) for x in weights])
    return F.aggregate(F.zip_with(digits, w, lambda d, k: d * k), F.lit(0), lambda acc, x: acc + x)


def _mod11_digit(total: Column) -> Column:
    """Check digit of a weighted sum: 0 when ``total % 11 < 2``, else ``11 - total % 11``.

    ``(11 - r) % 11 % 10`` gives the same without repeating ``total`` in two branches.
    """
    return F.pmod(F.pmod(F.lit(11) - F.pmod(total, F.lit(11)), F.lit(11)), F.lit(10))


def check_digits(twelve: Column) -> Column:
    """The two mod-11 check digits of a 12-digit root + branch string.

    The digits are taken once into an array, so the expression stays small when the
    input is itself a large expression.
    """
    digits = F.transform(F.sequence(F.lit(1), F.lit(12)), lambda i: twelve.substr(i, F.lit(1)).cast("int"))
    both = F.aggregate(
        F.array(F.lit(0)),
        F.struct(digits.alias("d"), F.lit(0).alias("first")),
        lambda acc, _: F.struct(
            acc["d"].alias("d"),
            _mod11_digit(_weighted_sum(acc["d"], FIRST_DIGIT_WEIGHTS)).alias("first"),
        ),
        lambda acc: F.concat(
            acc["first"].cast("string"),
            _mod11_digit(_weighted_sum(acc["d"], SECOND_DIGIT_WEIGHTS[:12])
                         + acc["first"] * F.lit(SECOND_DIGIT_WEIGHTS[12])).cast("string"),
        ),
    )
    return both


def cnpj_complete(root: Column) -> Column:
    """14-digit head-office CNPJ of a root; NULL unless the root is 1 to 8 digits."""
    padded = zero_pad(root, 8)
    twelve = F.concat(padded, F.lit(HEAD_OFFICE_BRANCH))
    return F.when(padded.isNotNull(), F.concat(twelve, check_digits(twelve)))


def check_digits_sql(twelve: str) -> str:
    """The two check digits of a 12-digit text as a DuckDB SQL expression (for checks).

    Generated from the same weights as the Spark expression.
    """
    def digit(expr_digits: list[str], weights) -> str:
        total = " + ".join(f"{d} * {w}" for d, w in zip(expr_digits, weights))
        return f"(((11 - (({total}) % 11)) % 11) % 10)"

    digits = [f"CAST(substr({twelve}, {i}, 1) AS INTEGER)" for i in range(1, 13)]
    first = digit(digits, FIRST_DIGIT_WEIGHTS)
    second = digit(digits + [first], SECOND_DIGIT_WEIGHTS)
    return f"(CAST({first} AS VARCHAR) || CAST({second} AS VARCHAR))"

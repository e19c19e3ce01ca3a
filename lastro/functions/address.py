"""Free-text street lines to (street, house number, complement).

The rules are ordered heuristics for Brazilian registry addresses.  Matching is
case-sensitive and runs on the raw line before any upper-casing:

1. A leading ``R``/``R.``, ``AV``/``AV.``, ``TV``/``TV.`` or ``PC`` followed by a
   space is expanded to ``RUA``, ``AVENIDA``, ``TRAVESSA`` or ``PRACA``.
2. The first rule that applies picks the house number:

   * ``no_number``: highways (``BR ``, ``BR/``, ``RODOVIA``), a street type
     directly followed by a digit (``RUA 7 DE SETEMBRO``), ``QUADRA`` without
     ``LOTE``, or a number range such as ``100-120``;
   * ``quadra_lote``: the digits after ``LOTE `` (where ``LOTE`` does not start
     the line);
   * ``n_marker``: the line holds ``N `` or ends in ``N.`` / ``Nº``: the first
     digits that follow an ``N`` and at most one space, dot or ``º``;
   * ``first_digits``: the first run of digits, with an optional ``.ddd`` part
     that is a thousands separator.

3. The line is split once, at the matched number: the text before it is the
   street, the text after it is put in front of the complement.

Each step is a native expression, and the intermediate columns are named by the
callers so the regular expressions are evaluated once per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lastro.functions.text import blank_to_null, fold_upper

# Street types that, directly followed by a digit, mean the digit is part of the name.
STREET_TYPES = [
    "AREA", "ACESSO", "ACAMPAMENTO", "AEROPORTO", "ALAMEDA", "AVENIDA", "BLOCO",
    "CANAL", "CONDOMINIO", "DISTRITO", "ESTRADA", "RUA", "VIA", "TRAVESSA",
]

# Abbreviated street types at the start of a line and their expansions.
STREET_PREFIXES = [
    (r"^R\.? ", "RUA "),
    (r"^AV\.? ", "AVENIDA "),
    (r"^TV\.? ", "TRAVESSA "),
    (r"^PC ", "PRACA "),
]

RULE_NO_ADDRESS = "no_address"
RULE_NO_NUMBER = "no_number"
RULE_QUADRA_LOTE = "quadra_lote"
RULE_N_MARKER = "n_marker"
RULE_FIRST_DIGITS = "first_digits"

# The number pattern of each rule; group 1 is the number.  The leftmost match
# decides, and the text before the number is everything up to the start of group 1.
_NUMBER_PATTERNS = {
    RULE_QUADRA_LOTE: r"(?s).LOTE ([0-9]+)",
    RULE_N_MARKER: r"N[ .º]?([0-9]+)",
    RULE_FIRST_DIGITS: r"([0-9]+(?:\.[0-9]+)?)",
}

# Letters (any script) and digits are word characters; the ordinal indicators count as symbols.
_NOT_ALNUM = r"(?:[^\p{L}\p{M}\p{Nd}]|[ºª])"
_TRAILING_SYMBOL = r"(?:[^\p{L}\p{M}\p{Nd}_\s]|[ºª])$"


def expand_street_type(c: Column) -> Column:
    """Expand an abbreviated street type at the start of the line."""
    out = c
    for pattern, replacement in STREET_PREFIXES:
        out = F.regexp_replace(out, pattern, replacement)
    return out


def house_number_rule(line: Column) -> Column:
    """Name of the house-number rule that decides this (expanded) line."""
    types = "|".join(STREET_TYPES)
    no_number = (
        line.like("%BR %")
        | line.like("%BR/%")
        | line.like("%RODOVIA%")
        | line.rlike(rf"^({types}) [0-9]")
        | (line.like("%QUADRA%") & ~line.like("%LOTE%"))
        | line.rlike(r"[0-9]-[0-9]")
    )
    quadra_lote = line.like("%QUADRA%") & line.like("%LOTE%")
    n_marker = line.like("%N %") | line.endswith("N.") | line.endswith("Nº")
    return (
        F.when(F.coalesce(F.trim(line), F.lit("")) == "", F.lit(RULE_NO_ADDRESS))
        .when(no_number, F.lit(RULE_NO_NUMBER))
        .when(quadra_lote, F.lit(RULE_QUADRA_LOTE))
        .when(n_marker, F.lit(RULE_N_MARKER))
        .otherwise(F.lit(RULE_FIRST_DIGITS))
    )


def _pick(rule: Column, make) -> Column:
    out = None
    for name, pattern in _NUMBER_PATTERNS.items():
        branch = make(pattern)
        out = F.when(rule == name, branch) if out is None else out.when(rule == name, branch)
    return out


def number_text(line: Column, rule: Column) -> Column:
    """The house number as written (digits, maybe with thousands dots); NULL when the
    rule finds none."""
    return blank_to_null(_pick(rule, lambda p: F.regexp_extract(line, p, 1)))


def text_before_number(line: Column, rule: Column, number: Column) -> Column:
    """The text in front of the matched number (may be empty); NULL without a number.

    The match starts at ``regexp_instr``; the number ends the match, so the text
    before it is the match start plus the length of the match minus the number.
    """
    start = _pick(rule, lambda p: F.regexp_instr(line, F.lit(p)))
    whole = _pick(rule, lambda p: F.regexp_extract(line, p, 0))
    length = start - F.lit(1) + F.length(whole) - F.length(number)
    return F.when(number.isNotNull(), line.substr(F.lit(1), length))


def number_to_int(text: Column) -> Column:
    """House-number text to int; the dot is a thousands separator, overflow gives NULL."""
    return F.replace(text, F.lit("."), F.lit("")).try_cast("int")


def street_part(line: Column, number_text: Column, before: Column) -> Column:
    """Street text: the part before the number (or the whole line without one), trimmed,
    minus one trailing symbol, trimmed again."""
    raw = F.when(number_text.isNotNull(), before).otherwise(line)
    return F.trim(F.regexp_replace(F.trim(raw), _TRAILING_SYMBOL, ""))


def tail_part(line: Column, number_text: Column, before: Column) -> Column:
    """Text after the number, without its leading symbols and spaces; NULL if none."""
    start = F.length(before) + F.length(number_text) + 1
    rest = F.when(number_text.isNotNull(), line.substr(start, F.lit(1 << 30)))
    return blank_to_null(F.regexp_replace(rest, f"^{_NOT_ALNUM}+", ""))


def complement_merge(tail: Column, complement: Column) -> Column:
    """Tail and complement joined by `` - ``, skipping empty parts; NULL if both are empty."""
    return blank_to_null(F.concat_ws(" - ", blank_to_null(tail), blank_to_null(complement)))


def clean_street(street: Column) -> Column:
    """Final street value: folded and upper-cased, NULL when empty."""
    return fold_upper(street)

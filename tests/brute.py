"""Plain-Python versions of the address rules and the type-2 version rules.

They are written procedurally, character by character, so that they check the
regular-expression implementation rather than repeat it.
"""

from __future__ import annotations

import datetime as dt
import unicodedata

from lastro.functions.address import STREET_TYPES
from lastro.functions.text import FOLD_FROM, FOLD_MULTI, FOLD_TO

_FOLD = {ord(a): b for a, b in zip(FOLD_FROM, FOLD_TO)}
_FOLD.update({ord(a): b for a, b in FOLD_MULTI.items()})
_ASCII_SPACE = set(" \t\n\x0b\f\r")
INT_MAX = 2**31 - 1


def fold_upper(s):
    if s is None:
        return None
    s = "".join(ch for ch in s if not (0x300 <= ord(ch) <= 0x36F)).translate(_FOLD).upper()
    return s or None


def _is_word(ch):
    cat = unicodedata.category(ch)
    return ch not in "ºª" and (cat[0] in "LM" or cat == "Nd")


def spark_trim(s):
    return s.strip(" ")


def expand(s):
    for short, full in (("R. ", "RUA "), ("R ", "RUA "), ("AV. ", "AVENIDA "), ("AV ", "AVENIDA "),
                        ("TV. ", "TRAVESSA "), ("TV ", "TRAVESSA "), ("PC ", "PRACA ")):
        if s.startswith(short):
            return full + s[len(short):]
    return s


def _digits_at(s, i):
    j = i
    while j < len(s) and s[j] in "0123456789":
        j += 1
    return s[i:j]


def rule_of(s):
    if s is None or spark_trim(s) == "":
        return "no_address"
    starts_type_digit = any(
        s.startswith(t + " ") and len(s) > len(t) + 1 and s[len(t) + 1] in "0123456789" for t in STREET_TYPES)
    range_ = any(s[i] == "-" and s[i - 1].isdigit() and s[i + 1].isdigit() and s[i - 1] in "0123456789"
                 and s[i + 1] in "0123456789" for i in range(1, len(s) - 1))
    if ("BR " in s or "BR/" in s or "RODOVIA" in s or starts_type_digit
            or ("QUADRA" in s and "LOTE" not in s) or range_):
        return "no_number"
    if "QUADRA" in s and "LOTE" in s:
        return "quadra_lote"
    if "N " in s or s.endswith("N.") or s.endswith("Nº"):
        return "n_marker"
    return "first_digits"


def find_number(s, rule):
    """(start index, number text) or None."""
    if rule == "quadra_lote":
        for i in range(1, len(s)):
            if s.startswith("LOTE ", i):
                d = _digits_at(s, i + 5)
                if d:
                    return i + 5, d
        return None
    if rule == "n_marker":
        for i in range(len(s)):
            if s[i] != "N":
                continue
            if i + 1 < len(s) and s[i + 1] in " .º":
                d = _digits_at(s, i + 2)
                if d:
                    return i + 2, d
            d = _digits_at(s, i + 1)
            if d:
                return i + 1, d
        return None
    if rule == "first_digits":
        for i in range(len(s)):
            d = _digits_at(s, i)
            if d:
                j = i + len(d)
                if j + 1 < len(s) and s[j] == "." and s[j + 1] in "0123456789":
                    d = d + "." + _digits_at(s, j + 1)
                return i, d
        return None
    return None


def clean_address(endereco, complemento):
    """(street, number, complement, rule) for one raw line."""
    if endereco is None:
        line, rule, found = None, "no_address", None
    else:
        line = expand(endereco)
        rule = rule_of(line)
        found = find_number(line, rule)
    if found is None:
        before, number, tail = line, None, None
    else:
        start, text = found
        before, tail = line[:start], line[start + len(text):]
        value = int(text.replace(".", ""))
        number = value if value <= INT_MAX else None
    street = None
    if before is not None:
        st = spark_trim(before)
        if st and (not _is_word(st[-1]) and st[-1] != "_" and st[-1] not in _ASCII_SPACE):
            st = st[:-1]
        street = fold_upper(spark_trim(st))
    if tail is not None:
        k = 0
        while k < len(tail) and not _is_word(tail[k]):
            k += 1
        tail = tail[k:] or None
    parts = [p for p in (tail, complemento) if p]
    complement = fold_upper(" - ".join(parts)) if parts else None
    return street, number, complement, rule


def cnpj_root(c):
    if c is None:
        return None
    t = c.strip(" ")
    if t.isdigit() and t.isascii():
        if len(t) == 14:
            return t[:8]
        if 1 <= len(t) <= 8:
            return t.zfill(8)
    return None


def _key(v):
    return (0,) if v is None else (1, v)


def versions(observations):
    """observations: iterable of (key, day, ts, attrs tuple) -> list of
    (key, start, end, attrs) following the type-2 rules."""
    best = {}
    for key, day, ts, attrs in observations:
        if day is None:
            continue
        rank = (_key(ts), tuple(_key(a) for a in attrs))
        cur = best.get((key, day))
        if cur is None or rank > cur[0]:
            best[(key, day)] = (rank, attrs)
    by_key = {}
    for (key, day), (_, attrs) in best.items():
        by_key.setdefault(key, []).append((day, attrs))
    out = []
    for key, days in by_key.items():
        days.sort()
        kept = []
        for day, attrs in days:
            if not kept or kept[-1][1] != attrs:
                kept.append((day, attrs))
        for i, (day, attrs) in enumerate(kept):
            end = kept[i + 1][0] - dt.timedelta(days=1) if i + 1 < len(kept) else None
            out.append((key, day, end, attrs))
    return out


def normalize(s):
    """Fold, trim spaces, upper-case; blank gives None."""
    if s is None:
        return None
    s = "".join(ch for ch in s if not (0x300 <= ord(ch) <= 0x36F)).translate(_FOLD)
    s = s.strip(" ").upper()
    return s or None


def head_office_cnpj(root):
    """Full head-office ID of a 1-to-8-digit root, or None."""
    if root is None:
        return None
    t = root.strip(" ")
    if not (t.isascii() and t.isdigit() and 1 <= len(t) <= 8):
        return None
    base = t.zfill(8) + "0001"
    for weights in ((5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2), (6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)):
        r = sum(int(d) * w for d, w in zip(base, weights)) % 11
        base += "0" if r < 2 else str(11 - r)
    return base


def iso_day(s):
    if s is None or len(s) != 10 or s[4] != "-" or s[7] != "-" or not (s[:4] + s[5:7] + s[8:]).isdigit():
        return None
    try:
        return dt.date.fromisoformat(s)
    except ValueError:
        return None


def parse_measure(v):
    """Brazilian-format decimal text to Decimal(…, 2), or None."""
    import decimal
    import re

    if v is None or not re.fullmatch(r"-?([0-9]{1,3}(\.[0-9]{3})*|[0-9]+)(,[0-9]{1,2})?", v):
        return None
    return decimal.Decimal(v.replace(".", "").replace(",", ".")).quantize(decimal.Decimal("0.01"))


def report_rows(file_path, content):
    """Statement rows of one report file, as (file_path, line_no, fields...) tuples."""
    import csv
    import re

    name = file_path.rsplit("/", 1)[-1]
    m = re.fullmatch(r"dados_([0-9]{2})-([0-9]{4})\.csv", name)
    if not m or not 1 <= int(m.group(1)) <= 12:
        return []
    period = dt.date(int(m.group(2)), int(m.group(1)), 1)
    text = re.sub(r"(\r\n|\r|\n)$", "", content)
    lines = re.split(r"\r\n|\r|\n", text) if content else []
    out = []
    for i, raw in enumerate(lines, start=1):
        if raw.startswith("TCB - Tipo de Consolidado Bancário"):
            break
        line = raw.strip(" \t\n\x0b\f\r")
        if i <= 3 or line == "":
            continue
        fields = next(csv.reader([line], delimiter=";", quotechar='"'))
        fields = (fields + [None] * 41)[:41]
        desc = [f if f is not None and f.strip(" ") != "" else None for f in fields[:11]]
        measures = [parse_measure(f) for f in fields[11:]]
        out.append((file_path, i, period, *desc, *measures))
    return out

"""Text normalisation as native Spark expressions.

Accent folding is a fixed character map applied with ``translate`` and a few
``replace`` calls, so it stays inside whole-stage code generation instead of a
per-row Python codec.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Letters of Latin-1 and Latin Extended-A that have no canonical decomposition,
# with their ASCII spelling; the ordinal indicators fold to the letter they show.
_SPECIAL_FOLDS = {
    "Æ": "AE", "æ": "ae", "Ð": "D", "ð": "d", "Ø": "O", "ø": "o", "Þ": "TH", "þ": "th",
    "ß": "ss", "Đ": "D", "đ": "d", "Ħ": "H", "ħ": "h", "ı": "i", "Ĳ": "IJ", "ĳ": "ij",
    "ĸ": "k", "Ŀ": "L", "ŀ": "l", "Ł": "L", "ł": "l", "ŉ": "n", "Ŋ": "N", "ŋ": "n",
    "Œ": "OE", "œ": "oe", "Ŧ": "T", "ŧ": "t", "ſ": "s", "º": "o", "ª": "a",
}

def _build_fold_map() -> tuple[str, str, dict[str, str]]:
    """Derive the one-to-one folds of U+00C0..U+017F from their canonical decomposition."""
    src, dst = [], []
    multi: dict[str, str] = {}
    for code in range(0x00C0, 0x0180):
        ch = chr(code)
        if ch in _SPECIAL_FOLDS:
            target = _SPECIAL_FOLDS[ch]
        else:
            base = unicodedata.normalize("NFD", ch)[0]
            if base == ch or not base.isascii():
                continue
            target = base
        if len(target) == 1:
            src.append(ch)
            dst.append(target)
        else:
            multi[ch] = target
    for ch in ("º", "ª"):
        src.append(ch)
        dst.append(_SPECIAL_FOLDS[ch])
    return "".join(src), "".join(dst), multi


FOLD_FROM, FOLD_TO, FOLD_MULTI = _build_fold_map()

# ``translate`` deletes characters that have no counterpart, so the combining marks
# go after the folded letters and are removed in the same pass.
FOLD_MARKS = "".join(chr(c) for c in range(0x0300, 0x0370))


def fold_accents(c: Column) -> Column:
    """Transliterate Latin accented letters to ASCII and drop combining marks.

    Characters outside the map pass through unchanged; NULL stays NULL.
    """
    out = F.translate(c, FOLD_FROM + FOLD_MARKS, FOLD_TO)
    for ch, target in FOLD_MULTI.items():
        out = F.replace(out, F.lit(ch), F.lit(target))
    return out


def blank_to_null(c: Column) -> Column:
    """NULL for an empty string, else the value."""
    return F.nullif(c, F.lit(""))


def fold_upper(c: Column) -> Column:
    """Fold accents and upper-case, without trimming; empty gives NULL."""
    return blank_to_null(F.upper(fold_accents(c)))


def normalize_text(c: Column) -> Column:
    """Fold accents, trim and upper-case; blank gives NULL."""
    return blank_to_null(F.upper(F.trim(fold_accents(c))))


def is_blank(c: Column) -> Column:
    """True for NULL or a value that is empty after trimming spaces."""
    return F.coalesce(F.trim(c), F.lit("")) == ""


def trimmed_or_null(c: Column) -> Column:
    """Trimmed value, NULL when blank."""
    return blank_to_null(F.trim(c))

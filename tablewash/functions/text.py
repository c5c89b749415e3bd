"""Column expressions for text, dates and numbers.

Everything here builds a plain Spark ``Column`` from built-in functions, so it runs inside
whole-stage code generation (or, for the higher-order array functions, in the JVM) and never
calls back into Python.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as white space when a value is stripped: exactly those for which
# Python's ``str.isspace`` is true. Written with ``\x{..}`` escapes, which the Java and RE2
# regex engines both accept, so the same class serves Spark and DuckDB.
WHITESPACE_CLASS = (
    r"[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)

# The same characters as one string, the character set that ``btrim`` removes.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Letters that ASCII folding expands or replaces although Unicode gives them no decomposition:
# sharp s, ligatures, thorn, stroked and barred letters, eth and dotless i.
FOLD_EXPANSIONS = {
    "ß": "ss", "ẞ": "SS",
    "æ": "ae", "Æ": "AE",
    "œ": "oe", "Œ": "OE",
    "þ": "th", "Þ": "TH",
}
FOLD_SINGLE = {
    "ø": "o", "Ø": "O",
    "ł": "l", "Ł": "L",
    "đ": "d", "Đ": "D",
    "ð": "d", "Ð": "D",
    "ı": "i",
}

# Unicode blocks whose precomposed letters are folded by dropping their combining marks:
# Latin-1 Supplement, Latin Extended-A and -B, and Latin Extended Additional.
_LATIN_BLOCKS = ((0x00C0, 0x024F), (0x1E00, 0x1EFF))
# Combining diacritical marks after a Latin letter, deleted when text arrives already decomposed.
_LATIN_MARKS = r"(?<=\p{IsLatin})[\x{300}-\x{36f}]+"


@lru_cache(maxsize=1)
def _fold_translation() -> tuple[str, str]:
    """(from, to) strings for ``translate``."""
    src: list[str] = []
    dst: list[str] = []
    for lo, hi in _LATIN_BLOCKS:
        for code in range(lo, hi + 1):
            ch = chr(code)
            if ch in FOLD_EXPANSIONS or ch in FOLD_SINGLE:
                continue
            parts = unicodedata.normalize("NFD", ch)
            base, marks = parts[0], parts[1:]
            if (
                len(parts) > 1
                and (base.isascii() and base.isalpha() or base in FOLD_SINGLE or base in FOLD_EXPANSIONS)
                and all(unicodedata.combining(m) for m in marks)
            ):
                src.append(ch)
                dst.append(FOLD_SINGLE.get(base, base))  # a base such as "æ" is expanded later
    for ch, rep in FOLD_SINGLE.items():
        src.append(ch)
        dst.append(rep)
    return "".join(src), "".join(dst)


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space (Unicode-aware, unlike Spark's ``trim``)."""
    return F.btrim(col_of(c), F.lit(WHITESPACE_CHARS))


def collapse_ws(c: Column | str) -> Column:
    """Replace every run of white space with a single space."""
    return F.regexp_replace(col_of(c), f"{WHITESPACE_CLASS}+", " ")


def fold_ascii(c: Column | str) -> Column:
    """Fold accented Latin letters to ASCII; other characters are left alone.

    Precomposed letters lose their marks through one ``translate``; letters that expand to
    two characters (``ß`` -> ``ss``) need a ``replace`` each. Both are JVM string kernels.
    """
    src, dst = _fold_translation()
    out = F.translate(F.regexp_replace(col_of(c), _LATIN_MARKS, ""), src, dst)
    for ch, rep in FOLD_EXPANSIONS.items():
        out = F.replace(out, F.lit(ch), F.lit(rep))
    return out


_LOWER_ASCII = "abcdefghijklmnopqrstuvwxyz"
_UPPER_ASCII = _LOWER_ASCII.upper()


def title_case_ascii(c: Column | str) -> Column:
    """Capitalise every maximal run of ASCII letters: ``o'brien 3rd`` -> ``O'Brien 3Rd``.

    Spark's ``initcap`` only starts words after spaces, so the value is cut after every
    character that is not an ASCII letter; each piece then starts a run. Case changes use
    ``translate`` over ASCII only, so letters of other scripts keep their case.
    """
    pieces = F.split(col_of(c), "(?<=[^A-Za-z])")

    def cap(p: Column) -> Column:
        head = F.translate(F.substring(p, 1, 1), _LOWER_ASCII, _UPPER_ASCII)
        tail = F.translate(F.substring(p, 2, 1 << 30), _UPPER_ASCII, _LOWER_ASCII)
        return F.concat(head, tail)

    return F.array_join(F.transform(pieces, cap), "")


def split_trimmed(c: Column | str, sep: str = ",") -> Column:
    """Split on a literal separator and strip each element; order, repeats and empties stay."""
    return F.transform(F.split(col_of(c), _regex_literal(sep)), strip_ws)


def canonical_set(c: Column | str, delimiters: str = ",&") -> Column:
    """Canonical set of a multi-valued cell as a sorted, distinct ``array<string>``.

    Every delimiter acts like the first one; elements are stripped, repeats dropped and the
    rest sorted by code point (Spark compares UTF-8 bytes, which orders by code point).
    Empty elements are kept, so ``'a,'`` gives ``['', 'a']``. A null cell stays null.
    """
    first, rest = delimiters[0], delimiters[1:]
    text = col_of(c)
    if rest:
        text = F.regexp_replace(text, "[" + "".join(_regex_class_char(d) for d in rest) + "]", first)
    return F.sort_array(F.array_distinct(split_trimmed(text, first)))


def nan_to_null(c: Column | str) -> Column:
    """Turn a floating-point NaN into SQL NULL, which aggregates then skip."""
    return F.nanvl(col_of(c), F.lit(None).cast("double"))


# A four-digit year, one- or two-digit month and day, joined by hyphens and nothing else.
_YMD_SHAPE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def parse_ymd_date(c: Column | str) -> Column:
    """Parse ``yyyy-M-d`` text to a date; anything else, or an impossible day, gives null."""
    text = col_of(c)
    return F.when(text.rlike(_YMD_SHAPE), F.try_to_date(text, "yyyy-M-d"))


def _regex_literal(s: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in s)


def _regex_class_char(ch: str) -> str:
    return "\\" + ch if not ch.isalnum() else ch

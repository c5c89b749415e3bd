"""DuckDB expressions shared by the reference SQL of the catalog queries.

The reference SQL states independently, in DuckDB, what each query returns; tests run it
over the same Parquet tables (registered as views under their table names) and compare.
DuckDB's regex engine accepts the same ``\\x{..}`` white-space class as Java's.
"""

from tablewash.functions.text import WHITESPACE_CLASS

WS = WHITESPACE_CLASS


def strip_sql(x: str) -> str:
    """Remove leading and trailing Unicode white space."""
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def fold_sql(x: str) -> str:
    """Fold Latin letters to ASCII: drop accents, then expand or replace the special letters."""
    out = f"strip_accents({x})"
    for src, dst in (
        ("ß", "ss"), ("ẞ", "SS"), ("æ", "ae"), ("Æ", "AE"), ("œ", "oe"), ("Œ", "OE"),
        ("þ", "th"), ("Þ", "TH"), ("ø", "o"), ("Ø", "O"), ("ł", "l"), ("Ł", "L"),
        ("đ", "d"), ("Đ", "D"), ("ð", "d"), ("Ð", "D"), ("ı", "i"),
    ):
        out = f"replace({out}, '{src}', '{dst}')"
    return out


def title_sql(x: str) -> str:
    """Upper-case the first letter of every run of ASCII letters, lower-case the rest."""
    return (
        f"array_to_string(list_transform(regexp_extract_all({x}, '[A-Za-z]+|[^A-Za-z]+'), "
        "lambda r: CASE WHEN regexp_matches(r, '^[A-Za-z]') THEN upper(r[1]) || lower(r[2:]) ELSE r END), '')"
    )


def split_strip_sql(x: str, sep: str = ",") -> str:
    """Split on a literal separator and strip each element."""
    return f"list_transform(string_split({x}, '{sep}'), lambda e: {strip_sql('e')})"


def canonical_set_sql(x: str) -> str:
    """Sorted distinct stripped elements, with '&' acting as ','."""
    commas = f"replace({x}, '&', ',')"
    return f"list_sort(list_distinct({split_strip_sql(commas)}))"


def canonical_string_sql(x: str) -> str:
    return f"array_to_string({canonical_set_sql(x)}, ', ')"


def nan_null_sql(x: str) -> str:
    return f"CASE WHEN isnan({x}) THEN NULL ELSE {x} END"


def parse_date_sql(x: str) -> str:
    """yyyy-M-d with a four-digit year and nothing else, as a real date; else null."""
    return (
        f"CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
        f"THEN try_cast({x} AS DATE) END"
    )


def normalized_name_sql(x: str, stop_terms: str) -> str:
    """Lowercase and strip; drop words found in the list ``stop_terms``; keep only letters,
    digits, '_' and white space; collapse white space; strip.

    Words and the runs between them are cut apart and stop words are looked up in the list,
    rather than deleted by a pattern.
    """
    runs = f"regexp_extract_all({strip_sql(f'lower({x})')}, '[\\p{{L}}\\p{{N}}_]+|[^\\p{{L}}\\p{{N}}_]+')"
    kept = f"array_to_string(list_transform({runs}, lambda r: CASE WHEN list_contains({stop_terms}, r) THEN '' ELSE r END), '')"
    cleaned = f"regexp_replace({kept}, '[^\\p{{L}}\\p{{N}}_{WS[1:-1]}]', '', 'g')"
    return strip_sql(f"regexp_replace({cleaned}, '{WS}+', ' ', 'g')")

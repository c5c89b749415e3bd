"""Column expressions shared by the operators."""

from tablewash.functions.text import (
    WHITESPACE_CLASS,
    canonical_set,
    fold_ascii,
    nan_to_null,
    parse_ymd_date,
    split_trimmed,
    strip_ws,
    title_case_ascii,
)

__all__ = [
    "WHITESPACE_CLASS",
    "canonical_set",
    "fold_ascii",
    "nan_to_null",
    "parse_ymd_date",
    "split_trimmed",
    "strip_ws",
    "title_case_ascii",
]

"""Normalize manually entered labels and names for matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    length,
    lit,
    lower,
    octet_length,
    reflect,
    regexp_replace,
    trim,
    when,
)

# Spark has no Unicode normalization function, but it bundles ICU for collation support.
ICU_NORMALIZER_CLASS = "com.ibm.icu.text.Normalizer"
COMBINING_MARKS = r"[̀-ͯ]"
ASCII_WHITESPACE_PATTERN = r"[ \t\n\x0B\f\r]+"


def _normalize_unicode(text: Column, method: str) -> Column:
    use_compatibility_forms = lit(False)
    normalized = reflect(
        lit(ICU_NORMALIZER_CLASS), lit(method), text, use_compatibility_forms
    )
    is_ascii = octet_length(text) == length(text)
    return when(~is_ascii, normalized).otherwise(text)


def folded_label(text: Column) -> Column:
    """Normalize a label by stripping accents, lowercasing and trimming."""
    return trim(
        lower(
            regexp_replace(_normalize_unicode(text, "decompose"), COMBINING_MARKS, "")
        )
    )


def name_key(text: Column) -> Column:
    """Normalize a name to lowercase NFC with whitespace collapsed and trimmed. Accents are preserved."""
    return trim(
        regexp_replace(
            lower(_normalize_unicode(text, "compose")), ASCII_WHITESPACE_PATTERN, " "
        )
    )

"""PII detection and masking using only built-in Spark expressions.

For each PII type, a regex finds candidate spans, a validator checks them, and context words raise or lower
their score. The patterns use possessive quantifiers and only match from the start of a character run, which
avoids quadratic backtracking and stack overflows on long words and numbers.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_prepend,
    ceil,
    coalesce,
    concat,
    concat_ws,
    conv,
    decode,
    element_at,
    encode,
    forall,
    get,
    greatest,
    isnotnull,
    least,
    left,
    length,
    lit,
    log2,
    regexp_count,
    regexp_replace,
    replace,
    reverse,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from tallystar.llm.columns import bind_once, sanitize_text

CONTEXT_LENGTH = 40
SUPPORT, DOUBT, MIN_SCORE = 0.3, 0.2, 0.4
# Delimiter inserted around each match, so a single split yields both the matches and the text between them.
MARK, MARK_STAND_IN = "\x01", "\x02"
# A fixed-width encoding allows constant-time access by position. Its decoder strips one byte-order mark.
FIXED_WIDTH = "UTF-32"
POINT_BYTES = 4
BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def is_card_number(value: Column) -> Column:
    """Check that the value has 12 to 19 digits and a valid Luhn checksum."""

    def luhn_term(digit: Column, position: Column) -> Column:
        weighted = digit.cast("int") * (position % 2 + 1)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(split(reverse(_extract_digits(value)), ""), luhn_term)
    checksum = aggregate(terms, lit(0), lambda total, term: total + term)
    return length(_extract_digits(value)).between(12, 19) & (checksum % 10 == 0)


def is_iban(value: Column) -> Column:
    """Check that the account number passes the ISO 13616 mod-97 check, which maps A-Z to 10-35."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        number = conv(character, 36, 10).cast("int")
        return (remainder * when(number < 10, 10).otherwise(100) + number) % 97

    rotated = regexp_replace(replace(value, lit(" ")), "^(.{4})(.*)$", "$2$1")
    return length(rotated).between(15, 34) & (
        aggregate(split(rotated, ""), lit(0), update_remainder) == 1
    )


def is_ip_address(value: Column) -> Column:
    """Check that every octet is at most 255."""
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def is_ipv6_address(value: Column) -> Column:
    """Check that the value has eight groups of hex digits, or three to seven groups and one `::`."""
    groups_pattern = "[0-9A-Fa-f]{1,4}(:[0-9A-Fa-f]{1,4})*"
    group_count = regexp_count(value, lit("[^:]+"))
    is_full_form = value.rlike(f"^{groups_pattern}$") & (group_count == 8)
    return value.rlike("[0-9]") & (
        is_full_form
        | value.rlike(f"^{groups_pattern}::({groups_pattern})?$")
        & group_count.between(3, 7)
    )


def is_phone_number(value: Column) -> Column:
    """Check that the value has 9 to 15 digits."""
    return length(_extract_digits(value)).between(9, 15)


def is_social_security_number(value: Column) -> Column:
    """Check that the area, group and serial numbers are valid for a US SSN."""
    return ~value.rlike("^(000|666|9)|-00-|-0000$")


@dataclass(frozen=True)
class PiiRecognizer:
    """Recognizer for one PII type. The pattern must require a digit or `@`, and must not match U+0001 or U+0002."""

    kind: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    supporting_words: str
    doubting_words: str


PHONE_CONTEXT_WORDS = (
    "phone telephone tel mobile cell call fax telefon téléphone teléfono"
)
REFERENCE_CONTEXT_WORDS = "order invoice serial tracking isbn sku part"
# These four recognizers meet the default score threshold regardless of context.
BASE_RECOGNIZERS = (
    PiiRecognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        isnotnull,
        0.9,
        "email mail contact write courriel correo",
        "example placeholder",
    ),
    PiiRecognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        is_ip_address,
        0.65,
        "ip address host client",
        "version section",
    ),
    PiiRecognizer(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        is_card_number,
        0.7,
        "card credit debit visa mastercard amex karte carte tarjeta",
        REFERENCE_CONTEXT_WORDS,
    ),
    PiiRecognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        is_phone_number,
        0.7,
        PHONE_CONTEXT_WORDS,
        REFERENCE_CONTEXT_WORDS,
    ),
)
RECOGNIZERS = (
    *BASE_RECOGNIZERS,
    PiiRecognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b",
        is_iban,
        0.9,
        "iban account bank konto compte cuenta",
        REFERENCE_CONTEXT_WORDS,
    ),
    PiiRecognizer(
        "ipv6",
        r"(?<![\w:])[0-9A-Fa-f]{1,4}+:[0-9A-Fa-f:]{3,37}+(?![\w:])",
        is_ipv6_address,
        0.65,
        "ip ipv6 address host client",
        "fingerprint",
    ),
    PiiRecognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        is_social_security_number,
        0.45,
        "ssn social security",
        REFERENCE_CONTEXT_WORDS,
    ),
    PiiRecognizer(
        "local_phone",
        r"(?=[(0-9])(?<![\w+(]|[0-9)][ .-])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ .-])[0-9]{2,8}+(?:[ .-][0-9]++)*+",
        is_phone_number,
        0.25,
        PHONE_CONTEXT_WORDS,
        REFERENCE_CONTEXT_WORDS,
    ),
)


def detect_pii(
    text: Column | str,
    recognizers: Sequence[PiiRecognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return the PII spans in the full text as an array of `kind`, `start`, `end`, `value` and `score` structs.

    Each recognizer finds leftmost non-overlapping matches; a match that fails validation is not retried.
    Offsets are zero-based code point positions, with `end` exclusive. Spans are sorted by `start`, then by
    recognizer order, and spans of different types may overlap. Null or empty text yields an empty array. The
    result depends only on the text, not on IDs, duplicate rows or other columns. Empty input yields no rows.
    """

    def collect_spans(escaped_text: Column) -> Column:
        entries = concat(
            *(
                _find_spans(escaped_text, recognizer, rank)
                for rank, recognizer in enumerate(recognizers)
            )
        )
        sorted_spans = transform(sort_array(entries), lambda entry: entry["span"])
        return F.filter(sorted_spans, lambda span: span["score"] >= min_score)

    text = sanitize_text(text)
    escaped_text = replace(text, lit(MARK), lit(MARK_STAND_IN))
    return when(text.rlike("[0-9@]"), bind_once(escaped_text, collect_spans)).otherwise(
        array()
    )


def mask_pii(
    text: Column | str,
    recognizers: Sequence[PiiRecognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Replace each span found by `detect_pii` with a placeholder for its type, such as `[email]`.

    Overlapping spans are merged into one placeholder, which uses the first span's type. All other text is
    unchanged, and null text becomes an empty string.
    """

    def replace_spans(encoded: Column, spans: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            chunk = substring(
                encoded, POINT_BYTES * start + 1, POINT_BYTES * (end - start)
            )
            return decode(concat(lit(BYTE_ORDER_MARK), chunk), FIXED_WIDTH)

        def build_masked_segment(span: Column, index: Column) -> Column:
            segment = concat(
                slice_text(max_ends[index], span["start"]),
                lit("["),
                span["kind"],
                lit("]"),
            )
            return when(span["start"] >= max_ends[index], segment)

        suffix = slice_text(element_at(max_ends, -1), length(text))
        return concat(array_join(transform(spans, build_masked_segment), ""), suffix)

    def apply_masks(spans: Column) -> Column:
        max_ends = _prefix_scan(greatest, array_prepend(spans["end"], 0))
        masked = bind_once(
            encode(text, FIXED_WIDTH),
            lambda encoded: bind_once(
                max_ends, lambda ends: replace_spans(encoded, spans, ends)
            ),
        )
        return when(size(spans) > 0, masked).otherwise(text)

    pii_spans, text = detect_pii(text, recognizers, min_score), sanitize_text(text)
    return bind_once(pii_spans, apply_masks)


def _find_spans(text: Column, recognizer: PiiRecognizer, rank: int) -> Column:
    """Return one recognizer's validated spans, each wrapped in a struct with the sort key (`start`, `rank`)."""

    def build_valid_entries(segments: Column, ends: Column) -> Column:
        def build_entry(index: Column) -> Column:
            context_length = lit(CONTEXT_LENGTH)
            context = concat_ws(
                " ",
                right(segments[index - 1], context_length),
                left(segments[index + 1], context_length),
            )
            span = struct(
                lit(recognizer.kind).alias("kind"),
                ends[index - 1].alias("start"),
                ends[index].alias("end"),
                segments[index].alias("value"),
                bind_once(
                    context, lambda context_text: _score_match(context_text, recognizer)
                ).alias("score"),
            )
            return struct(
                ends[index - 1].alias("start"),
                lit(rank).alias("rank"),
                span.alias("span"),
            )

        def build_entry_if_valid(segment: Column, index: Column) -> Column:
            return when(
                index % 2 == 1, when(recognizer.confirm(segment), build_entry(index))
            )

        return array_compact(transform(segments, build_entry_if_valid))

    def locate_matches(segments: Column) -> Column:
        ends = _prefix_scan(
            operator.add, transform(segments, lambda segment: length(segment))
        )
        return bind_once(
            ends, lambda segment_ends: build_valid_entries(segments, segment_ends)
        )

    return bind_once(
        split(regexp_replace(text, recognizer.pattern, f"{MARK}$0{MARK}"), MARK),
        locate_matches,
    )


def _score_match(context: Column, recognizer: PiiRecognizer) -> Column:
    def contains_any(words: str) -> Column:
        return context.rlike(rf"(?iU)\b({'|'.join(words.split())})\b").cast("int")

    adjustment = SUPPORT * contains_any(
        recognizer.supporting_words
    ) - DOUBT * contains_any(recognizer.doubting_words)
    return F.round(least(recognizer.score + adjustment, lit(1.0)), 2)


def _prefix_scan(combine: Callable[[Column, Column], Column], values: Column) -> Column:
    """Compute prefix sums or maxima with a Hillis-Steele scan. Appending one by one would copy the array each time."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return transform(
            acc,
            lambda value, index: combine(
                value, coalesce(get(acc, index - stride), lit(0))
            ),
        )

    return aggregate(sequence(lit(0), ceil(log2(size(values)))), values, scan_step)

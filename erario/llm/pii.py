"""Detect and redact personally identifiable information (PII) and credentials.

A regular expression finds a candidate span, a checksum or range check validates it, and context
words raise or lower its score. ``find_pii`` and ``redact_pii`` return column expressions, so they
need no shuffle and do not affect other columns, duplicate rows or empty tables. A null or empty
text has no spans, and texts of any length are searched in full, in linear time.
"""

import ipaddress
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

_SPAN_FIELDS = {
    "kind": pa.string(),
    "start": pa.int64(),
    "end": pa.int64(),
    "score": pa.float64(),
}
_SPANS_TYPE = pa.list_(pa.struct(_SPAN_FIELDS))
Span = tuple[str, int, int, float]

_CONTEXT_CHARACTERS = 40
_CONTEXT_WEIGHT = 0.35
_ALPHANUMERIC_PATTERN = re.compile("[0-9A-Za-z]+")


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one kind of PII.

    ``pattern`` must be valid in both RE2, which prefilters the texts, and ``re``. If it has a group
    named ``value``, the span covers only that group. ``supporting`` and ``opposing`` are
    space-separated, lower-case context words. A ``core`` kind is reported regardless of its score.

    If the pattern starts with an unbounded run of a character class, ``leading_run`` names that
    class, so that a failed match is not retried from every character of the run.

    A ``grouped`` kind is written in character groups, so a match can absorb an adjacent number or
    word. A match that fails validation is retried without its trailing groups, and then from its
    next group. The pattern of a ``grouped`` kind must have a bounded length.
    """

    kind: str
    pattern: str
    score: float
    confirms: Callable[[str], bool] = bool
    supporting: str = ""
    opposing: str = ""
    core: bool = False
    leading_run: str = ""
    grouped: bool = False


def passes_luhn(number: str) -> bool:
    """Return whether a card number has a valid Luhn check digit."""
    digits = [int(digit) for digit in reversed(_digits(number))]
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return (sum(digits[::2]) + sum(doubled)) % 10 == 0


def passes_mod_97(account: str) -> bool:
    """Return whether an IBAN has a valid length and mod-97 checksum."""
    iban = account.replace(" ", "")
    number = "".join(str(int(character, 36)) for character in iban[4:] + iban[:4])
    return 15 <= len(iban) <= 34 and int(number) % 97 == 1


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_ipv4_address(address: str) -> bool:
    octets = (octet.lstrip("0") for octet in address.split("."))
    return all(len(octet) <= 3 and int(octet or "0") <= 255 for octet in octets)


def _is_ipv6_address(address: str) -> bool:
    try:
        ipaddress.IPv6Address(address)
    except ValueError:
        return False
    return bool(_digits(address))


def _is_card(number: str) -> bool:
    return 16 <= len(_digits(number)) <= 19 and passes_luhn(number)


def _is_short_card(number: str) -> bool:
    return 13 <= len(_digits(number)) <= 15 and passes_luhn(number)


def _is_embedded_card(number: str) -> bool:
    return len(_digits(number)) >= 15 and passes_luhn(number)


def _is_phone(number: str) -> bool:
    return 8 <= len(_digits(number)) <= 15


def _is_valid_ssn(social_security_number: str) -> bool:
    area, group, serial = map(int, social_security_number.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


# Context words shared by several recognizers.
_HOST_WORDS = "ip address host server client login"
_CARD_WORDS = "card credit debit visa mastercard amex payment carte karte tarjeta"
_PHONE_WORDS = "phone telephone tel call mobile cell fax téléphone telefon teléfono"
_SERIAL_WORDS = "isbn serial order invoice tracking sku part"

RECOGNIZERS = (
    Recognizer(
        "email",
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        score=0.8,
        supporting="email mail contact write courriel correo",
        opposing="placeholder sample",
        core=True,
        leading_run="[A-Za-z0-9._%+-]",
    ),
    Recognizer(
        "ip",
        r"[0-9]+(?:\.[0-9]+){3}",
        score=0.6,
        confirms=_is_ipv4_address,
        supporting=_HOST_WORDS,
        opposing="version release section build",
        core=True,
        leading_run="[0-9]",
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])+",
        0.7,
        _is_card,
        _CARD_WORDS,
        _SERIAL_WORDS,
        core=True,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.6,
        _is_phone,
        _PHONE_WORDS,
        _SERIAL_WORDS,
        core=True,
    ),
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        score=0.8,
        confirms=passes_mod_97,
        supporting="iban account bank transfer compte konto cuenta",
        opposing=_SERIAL_WORDS,
        grouped=True,
    ),
    Recognizer(
        "short_card",
        r"[0-9](?:[ -]?[0-9]){12,}",
        0.3,
        _is_short_card,
        _CARD_WORDS,
        _SERIAL_WORDS,
    ),
    # The core patterns greedily match digits next to a card or phone number, then fail validation.
    Recognizer(
        "embedded_card",
        r"\b[2-6][0-9]{15}\b",
        0.5,
        passes_luhn,
        _CARD_WORDS,
        _SERIAL_WORDS,
    ),
    Recognizer(
        "grouped_card",
        r"\b(?:[2-6][0-9]{3}(?:[ -][0-9]{4}){3}|3[47][0-9]{2}[ -]?[0-9]{6}[ -]?[0-9]{5})\b",
        score=0.3,
        confirms=_is_embedded_card,
        supporting=_CARD_WORDS,
        opposing=_SERIAL_WORDS,
        grouped=True,
    ),
    Recognizer(
        "embedded_phone",
        r"\+[0-9][ ().0-9-]{6,22}[0-9]\b",
        score=0.3,
        confirms=_is_phone,
        supporting=_PHONE_WORDS,
        opposing=_SERIAL_WORDS,
        grouped=True,
    ),
    Recognizer(
        "ipv6",
        r"\b[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,}\b",
        score=0.6,
        confirms=_is_ipv6_address,
        supporting=_HOST_WORDS,
    ),
    Recognizer(
        "ssn",
        r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b",
        score=0.3,
        confirms=_is_valid_ssn,
        supporting="ssn social security taxpayer",
        opposing=_SERIAL_WORDS,
    ),
    Recognizer(
        "local_phone",
        r"(?:\([0-9]{3}\) ?|\b[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b",
        score=0.3,
        supporting=_PHONE_WORDS,
        opposing=_SERIAL_WORDS,
    ),
    Recognizer(
        "access_key", r"\bA[KS]IA[A-Z0-9]{16}\b", 0.8, supporting="key access secret"
    ),
    Recognizer(
        "secret",
        r"(?i:password|passwd|secret|token|(?:api|access|secret|private)[_-]?key)"
        r"[\"']?[ \t]*[=:][ \t]*[\"']?(?P<value>[^\s\"']{8,})",
        score=0.7,
        confirms=lambda value: bool(_digits(value)),
        opposing="placeholder sample",
    ),
)


def find_pii(
    text: Column | str,
    min_score: float = 0.5,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> Column:
    """Return PII spans: ``kind``, ``start`` and exclusive ``end`` in code points, and ``score``.

    Spans are ordered by recognizer, then by start. Matches of one kind are leftmost and
    non-overlapping, and a core match that fails validation is not retried in a shorter form.
    Non-core matches must score at least ``min_score`` and not be fully covered by earlier spans.
    """

    @arrow_udf(from_arrow_type(_SPANS_TYPE))
    def find(texts: pa.Array) -> pa.Array:
        spans_by_row = [[] for _ in range(len(texts))]
        for row, row_text, matched_recognizers in _prefilter_texts(texts, recognizers):
            spans_by_row[row] = _find_spans(row_text, matched_recognizers, min_score)
        return pa.array(spans_by_row, _SPANS_TYPE)

    return find(text)


def redact_pii(
    text: Column | str,
    min_score: float = 0.5,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> Column:
    """Replace each PII span with a tag such as ``[EMAIL]``. Overlapping spans become one tag.

    A null text stays null.
    """

    @arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        redacted = [None] * len(texts)
        for row, row_text, matched_recognizers in _prefilter_texts(texts, recognizers):
            redacted[row] = _redact_spans(
                row_text, _find_spans(row_text, matched_recognizers, min_score)
            )
        return pc.coalesce(pa.array(redacted, texts.type), texts)

    return redact(text)


def _prefilter_texts(
    texts: pa.Array, recognizers: Sequence[Recognizer]
) -> Iterator[tuple[int, str, list[Recognizer]]]:
    """Yield the row index, text and matching recognizers for each text that matches any pattern."""
    combined_pattern = "|".join(
        f"(?:{recognizer.pattern})" for recognizer in recognizers
    )
    rows = pc.indices_nonzero(
        pc.match_substring_regex(texts, combined_pattern.replace("?P<value>", ""))
    )
    texts = texts.take(rows)
    match_masks = [
        pc.match_substring_regex(texts, recognizer.pattern).to_pylist()
        for recognizer in recognizers
    ]
    for row, text, *match_flags in zip(rows.to_pylist(), texts, *match_masks):
        yield row, text.as_py(), [
            recognizer
            for recognizer, is_match in zip(recognizers, match_flags)
            if is_match
        ]


def _find_spans(
    text: str, recognizers: Sequence[Recognizer], min_score: float
) -> list[Span]:
    spans, covered_mask = [], bytearray(len(text))
    for recognizer in recognizers:
        for start, end in _iter_validated_matches(text, recognizer):
            score = _score_span(text, start, end, recognizer)
            if recognizer.core or (
                score >= min_score and not all(covered_mask[start:end])
            ):
                spans.append((recognizer.kind, start, end, score))
                covered_mask[start:end] = b"\1" * (end - start)
    return spans


def _iter_validated_matches(
    text: str, recognizer: Recognizer
) -> Iterator[tuple[int, int]]:
    lookbehind = f"(?<!{recognizer.leading_run})" if recognizer.leading_run else ""
    pattern = re.compile(recognizer.pattern, re.ASCII)
    run_start_pattern = re.compile(f"{lookbehind}(?:{recognizer.pattern})", re.ASCII)
    position = 0
    while match := pattern.match(text, position) or run_start_pattern.search(
        text, position
    ):
        start, span_end = match.span(match.lastgroup or 0)
        candidate_ends, position = [span_end], match.end()
        if recognizer.grouped:
            candidate_ends = [
                group.end()
                for group in _ALPHANUMERIC_PATTERN.finditer(text, start, span_end)
            ]
            position = start + 1
        for end in reversed(candidate_ends):
            if recognizer.confirms(text[start:end]):
                yield start, end
                position = max(position, end)
                break


def _score_span(text: str, start: int, end: int, recognizer: Recognizer) -> float:
    left_context = text[max(0, start - _CONTEXT_CHARACTERS) : start]
    context_words = set(
        re.findall(
            r"\w+", f"{left_context} {text[end : end + _CONTEXT_CHARACTERS]}".lower()
        )
    )
    has_supporting = not context_words.isdisjoint(recognizer.supporting.split())
    has_opposing = not context_words.isdisjoint(recognizer.opposing.split())
    return round(
        min(
            1.0,
            max(
                0.0,
                recognizer.score + _CONTEXT_WEIGHT * (has_supporting - has_opposing),
            ),
        ),
        6,
    )


def _redact_spans(text: str, spans: Sequence[Span]) -> str:
    parts, position = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= position:
            parts += [text[position:start], f"[{kind.upper()}]"]
        position = max(position, end)
    return "".join(parts) + text[position:]

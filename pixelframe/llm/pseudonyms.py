"""Replace PII with format-preserving pseudonyms generated by a keyed Feistel permutation.

Each valid value is encoded as an integer, permuted, and decoded back into its original format. Pseudonyms therefore
pass the same validation, are consistent across documents and runs, and never collide, with no lookup table or shuffle.
The construction is modelled on NIST FF1 format-preserving encryption but does not implement that standard.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import date, timedelta
from string import ascii_lowercase, digits

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from pixelframe.llm.texts import map_texts

FIRST_DAY = date(1900, 1, 1)
LAST_DAY = date(2099, 12, 31)

_FEISTEL_ROUNDS = 10
_PERMUTED_CHAR_PATTERN = re.compile("[A-Za-z0-9]")
_MONTHS = "January February March April May June July August September October November December".split()
# Valid IPv4 octet values by digit count, and valid values for each part of a social security number.
_OCTET_RANGES = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
_SSN_PART_RANGES = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
)

_MONTH = "|".join(_MONTHS)
_DATE_FORMATS = {
    r"(?P<year>\d{4})-(?P<month>\d\d)-(?P<day>\d\d)": "{year}-{month:02}-{day:02}",
    r"(?P<year>\d{4})/(?P<month>\d\d)/(?P<day>\d\d)": "{year}/{month:02}/{day:02}",
    r"(?P<day>\d\d)\.(?P<month>\d\d)\.(?P<year>\d{4})": "{day:02}.{month:02}.{year}",
    r"(?P<month>\d\d)/(?P<day>\d\d)/(?P<year>\d{4})": "{month:02}/{day:02}/{year}",
    rf"(?P<day>[1-9]\d?) (?P<month>{_MONTH}) (?P<year>\d{{4}})": "{day} {name} {year}",
    rf"(?P<month>{_MONTH}) (?P<day>[1-9]\d?), (?P<year>\d{{4}})": "{name} {day}, {year}",
}

# Candidate patterns for each PII type, before validation. If several match at one position, the first valid one is used.
_PII_REGEXES = {
    "email": r"[A-Za-zÀ-ž0-9][\wÀ-ž.%+-]{0,63}+@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}",
    "iban": r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: \d{1,3})?)",
    "phone": r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"
    r"|\+[1-9]\d{0,2}(?:[ .-]?\(\d{1,4}\))?(?:[ .-]?\d){6,12}(?![./-]\d)",
    "card": r"[2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})",
    "ssn": r"\d{3}-\d\d-\d{4}",
    "ipv4": r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.\d)",
    "date": "|".join(re.sub(r"\?P<\w+>", "?:", regex) for regex in _DATE_FORMATS),
}
# A match must not be adjacent to a letter or digit, except for the T separator between a date and its time.
_BOUNDARY_TEMPLATE = r"(?<![A-Za-z0-9])(?:{})(?=T\d\d:|[^A-Za-z0-9]|\Z)"
_PII_PATTERNS = {
    kind: re.compile(_BOUNDARY_TEMPLATE.format(regex), re.ASCII)
    for kind, regex in _PII_REGEXES.items()
}
_ANY_PII_PATTERN = re.compile(
    _BOUNDARY_TEMPLATE.format("|".join(_PII_REGEXES.values())), re.ASCII
)
# Prefilter: every PII match contains one of these characters within this distance of its start.
_CLUE, _CLUE_REACH = re.compile("[0-9@]"), 64

_RESULT_TYPE = (
    "struct<text string, spans array<struct<kind string, start int, end int>>>"
)
_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})


@dataclass(frozen=True)
class Permutation:
    """A keyed permutation over integer ranges of any size. ``step=-1`` gives the inverse of ``step=1``."""

    key: bytes = field(repr=False)
    step: int = 1

    def number(self, value: int, size: int, tweak: str) -> int:
        """Return the successor of ``value`` in a keyed cyclic order of ``range(size)``, which avoids fixed points."""
        keyed_hash = hashlib.shake_256(
            hashlib.sha256(self.key).digest() + f"{tweak}/{size:x}/".encode()
        )
        modulus = math.isqrt(size - 1) + 1
        n_bytes = modulus.bit_length() // 8 + 16

        def round_function(round_index: int, half: int) -> int:
            hasher = keyed_hash.copy()
            hasher.update(bytes([round_index]) + half.to_bytes(n_bytes))
            return int.from_bytes(hasher.digest(n_bytes))

        def cycle_walk(number: int, direction: int) -> int:
            """Apply the Feistel network or its inverse on ``range(modulus**2)`` until the result is below ``size``."""
            while True:
                halves = list(divmod(number, modulus))
                for i in range(_FEISTEL_ROUNDS)[::direction]:
                    halves[i % 2] = (
                        halves[i % 2] + direction * round_function(i, halves[1 - i % 2])
                    ) % modulus
                if (number := halves[0] * modulus + halves[1]) < size:
                    return number

        return cycle_walk((cycle_walk(value, 1) + self.step) % size, -1)

    def parts(self, values: Sequence, domains: Sequence[Sequence], tweak: str) -> list:
        """Permute ``values`` jointly as one mixed-radix integer, keeping each within its own domain."""
        number = 0
        for value, domain in zip(values, domains):
            number = number * len(domain) + domain.index(value)
        number = self.number(number, math.prod(map(len, domains)), tweak)
        result = []
        for domain in reversed(domains):
            number, index = divmod(number, len(domain))
            result.append(domain[index])
        return result[::-1]

    def characters(self, value: str, tweak: str) -> str:
        """Map digits to digits and ASCII letters to letters, ignoring but preserving case and other characters."""
        original = [
            character.lower() for character in _PERMUTED_CHAR_PATTERN.findall(value)
        ]
        permuted = iter(
            self.parts(
                original,
                [
                    digits if character in digits else ascii_lowercase
                    for character in original
                ],
                tweak,
            )
        )
        return _PERMUTED_CHAR_PATTERN.sub(
            lambda match: (
                next(permuted).upper() if match[0].isupper() else next(permuted)
            ),
            value,
        )


def pseudonymise(text: Column | str, key: bytes | str) -> Column:
    """Return a struct of the ``text`` with PII replaced and the ``spans(kind, start, end)`` of the pseudonyms.

    Replaces card numbers and IBANs with valid check digits, social security numbers, IPv4 addresses, valid dates from
    1900 to 2099, phone numbers and email addresses. Values that fail validation are unchanged. Spans are character
    offsets into the output text. Null input yields an empty text with no spans. Rows are processed independently.
    """
    return _replace_pii_column(text, key, 1)


def restore(text: Column | str, key: bytes | str) -> Column:
    """Reverse :func:`pseudonymise` using the same key. The result has the same schema."""
    return _replace_pii_column(text, key, -1)


def replace_pii(
    text: str, permutation: Permutation
) -> tuple[str, list[tuple[str, int, int]]]:
    segments = []
    spans = []
    n_consumed = 0
    n_written = 0
    position = 0
    while (prefilter_match := _CLUE.search(text, position)) and (
        candidate := _ANY_PII_PATTERN.search(
            text, max(position, prefilter_match.start() - _CLUE_REACH)
        )
    ):
        position = candidate.start() + 1
        for kind, pattern in _PII_PATTERNS.items():
            match = pattern.match(text, candidate.start())
            if match and (pseudonym := _PII_HANDLERS[kind](match[0], permutation)):
                segments += [text[n_consumed : match.start()], pseudonym]
                n_written += match.start() - n_consumed + len(pseudonym)
                spans.append((kind, n_written - len(pseudonym), n_written))
                position = n_consumed = match.end()
                break
    return "".join([*segments, text[n_consumed:]]), spans


def _replace_pii_column(text: Column | str, key: bytes | str, step: int) -> Column:
    if not key:
        raise ValueError("Pseudonyms need a key")
    permutation = Permutation(key.encode() if isinstance(key, str) else key, step)

    def replace_pii_batch(texts: pa.Array) -> pa.Array:
        is_candidate = pc.match_substring_regex(texts, _CLUE.pattern)
        results = [
            replace_pii(value, permutation)
            for value in texts.filter(is_candidate).to_pylist()
        ]
        result_spans = (spans for _, spans in results)
        spans = pa.array(
            [next(result_spans) if flag else [] for flag in is_candidate.to_pylist()],
            pa.list_(_SPAN_TYPE),
        )
        texts = pc.replace_with_mask(
            texts, is_candidate, pa.array([value for value, _ in results], texts.type)
        )
        return pa.StructArray.from_arrays([texts, spans], ["text", "spans"])

    return map_texts(replace_pii_batch, _RESULT_TYPE, text)


def _permute_email(value: str, permutation: Permutation) -> str:
    """Permute an email address, preserving only the top-level domain. Equal domains get the same pseudonym."""
    local_part, domain = value.split("@")
    host, _, tld = domain.rpartition(".")
    return f"{permutation.characters(local_part, 'mailbox')}@{permutation.characters(host, 'host')}.{tld}"


def _permute_iban(value: str, permutation: Permutation) -> str | None:
    def with_check_digits(account: str) -> str:
        number = int(
            "".join(
                str(int(character, 36))
                for character in f"{account}{value[:2]}00".replace(" ", "")
            )
        )
        return f"{value[:2]}{98 - number % 97:02}{account}"

    if len(value.replace(" ", "")) < 15 or with_check_digits(value[4:]) != value:
        return None
    return with_check_digits(permutation.characters(value[4:], f"iban {value[:2]}"))


def _permute_phone(value: str, permutation: Permutation) -> str | None:
    """Permute a phone number, preserving the world numbering zone (the first digit after ``+``)."""
    if sum(map(str.isdigit, value)) < 8:
        return None
    prefix_length = 2 if value.startswith("+") else 0
    return value[:prefix_length] + permutation.characters(
        value[prefix_length:], "phone"
    )


def _permute_card(value: str, permutation: Permutation) -> str | None:
    """Permute a card number, preserving the leading industry identifier and recomputing the Luhn check digit."""

    def with_check_digit(payload: str) -> str:
        reversed_digits = [
            int(character) for character in reversed(payload) if character in digits
        ]
        total = sum(sum(divmod(2 * digit, 10)) for digit in reversed_digits[::2]) + sum(
            reversed_digits[1::2]
        )
        return f"{payload}{-total % 10}"

    if with_check_digit(value[:-1]) != value:
        return None
    return with_check_digit(
        value[0] + permutation.characters(value[1:-1], f"card {value[0]}")
    )


def _permute_ssn(value: str, permutation: Permutation) -> str | None:
    parts = [int(part) for part in value.split("-")]
    if not all(part in domain for part, domain in zip(parts, _SSN_PART_RANGES)):
        return None
    return "{:03}-{:02}-{:04}".format(
        *permutation.parts(parts, _SSN_PART_RANGES, "ssn")
    )


def _permute_ipv4(value: str, permutation: Permutation) -> str | None:
    octets, domains = zip(
        *((int(part), _OCTET_RANGES[len(part)]) for part in value.split("."))
    )
    if not all(octet in domain for octet, domain in zip(octets, domains)):
        return None
    return ".".join(map(str, permutation.parts(octets, domains, "ipv4")))


def _permute_date(value: str, permutation: Permutation) -> str | None:
    """Permute a date, preserving its format. A given date maps to the same date in every format."""
    match = next(filter(None, (re.fullmatch(regex, value) for regex in _DATE_FORMATS)))
    month = (
        _MONTHS.index(match["month"]) + 1
        if match["month"] in _MONTHS
        else int(match["month"])
    )
    try:
        day = date(int(match["year"]), month, int(match["day"]))
    except ValueError:
        return None
    if not FIRST_DAY <= day <= LAST_DAY:
        return None
    day = FIRST_DAY + timedelta(
        permutation.number(
            (day - FIRST_DAY).days, (LAST_DAY - FIRST_DAY).days + 1, "date"
        )
    )
    date_format = _DATE_FORMATS[match.re.pattern]
    return date_format.format(
        year=day.year, month=day.month, day=day.day, name=_MONTHS[day.month - 1]
    )


_PII_HANDLERS = {
    "email": _permute_email,
    "iban": _permute_iban,
    "phone": _permute_phone,
    "card": _permute_card,
    "ssn": _permute_ssn,
    "ipv4": _permute_ipv4,
    "date": _permute_date,
}

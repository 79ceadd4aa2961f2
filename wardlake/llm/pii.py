"""Format-preserving pseudonymization of personally identifiable information (PII).

Each detected and validated value is replaced using a keyed permutation of all valid values of its format. Equal
values therefore get the same pseudonym across documents and runs, distinct values never collide, and no mapping
table is stored or shuffled. Separators are preserved and check digits are recomputed.
"""

import re
import string
import unicodedata
from collections.abc import Callable, Iterable
from datetime import date
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wardlake.llm.batches import make_byte_mask, count_bytes, make_text_udf
from wardlake.llm.corpus import text_or_empty
from wardlake.llm.feistel import FeistelPermutation

MONTHS = "January February March April May June July August September October November December".split()

_DATE_ORDINALS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())
# Area numbers 000, 666 and 900 to 999 are not valid in Social Security numbers.
_SSN_FIELDS = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
)
_OCTETS_BY_WIDTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
# Country codes by IBAN length, from the ISO 13616 registry.
_IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
_MONTH_PATTERN = "|".join(MONTHS)
_DATE_LAYOUTS = {
    r"(?P<year>\d{4})-(?P<month>\d\d)-(?P<day>\d\d)": "{year}-{month:02}-{day:02}",
    r"(?P<year>\d{4})/(?P<month>\d\d)/(?P<day>\d\d)": "{year}/{month:02}/{day:02}",
    r"(?P<day>1[3-9]|[23]\d)-(?P<month>\d\d)-(?P<year>\d{4})": "{day}-{month:02}-{year}",
    r"(?P<day>1[3-9]|[23]\d)/(?P<month>\d\d)/(?P<year>\d{4})": "{day}/{month:02}/{year}",
    r"(?P<day>1[3-9]|[23]\d)/(?P<month>\d\d?)/(?P<year>\d{4})": "{day}/{month}/{year}",
    r"(?P<month>\d\d)-(?P<day>\d\d)-(?P<year>\d{4})": "{month:02}-{day:02}-{year}",
    r"(?P<month>\d\d)/(?P<day>\d\d)/(?P<year>\d{4})": "{month:02}/{day:02}/{year}",
    r"(?P<month>\d\d?)/(?P<day>\d\d?)/(?P<year>\d{4})": "{month}/{day}/{year}",
    r"(?P<day>\d\d)\.(?P<month>\d\d)\.(?P<year>\d{4})": "{day:02}.{month:02}.{year}",
    r"(?P<day>\d\d?)\.(?P<month>\d\d?)\.(?P<year>\d{4})": "{day}.{month}.{year}",
    rf"(?P<month>{_MONTH_PATTERN}) (?P<day>\d\d?), (?P<year>\d{{4}})": "{name} {day}, {year}",
    rf"(?P<day>\d\d?) (?P<month>{_MONTH_PATTERN}) (?P<year>\d{{4}})": "{day} {name} {year}",
}
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
_RESULT_SCHEMA = "text string, spans array<struct<kind string, start long, end long>>"


def pseudonymize(docs: DataFrame, key: bytes) -> DataFrame:
    """Return each row's ``doc_id``, its pseudonymized ``text``, and the ``spans`` of the pseudonyms in that text.

    A span has ``kind``, ``start`` and ``end``, as code point offsets with an exclusive end. The kinds are:

    - ``email``: letters map to letters and digits to digits; the top-level domain is preserved
    - ``iban``, if its checksum is valid: the country code is preserved
    - ``card``, if its length, first digit and Luhn checksum are valid: the first digit is preserved
    - ``ssn``, ``phone`` and ``ipv4``, if their fields are in range: a phone's first digit after the plus is preserved
    - ``date``, if it is a valid date from 1900 to 2099: a date maps to the same date in every format, with one
      exception. 05/06/1980 and 05-06-1980 are parsed month first. 17/05/1980 can only be parsed day first, so its
      pseudonym also has a day after the 12th and is never mistaken for the pseudonym of another date.

    When candidates overlap, the leftmost takes precedence, with ties broken in the order above. Null text stays null,
    and other texts are never truncated. Rows are processed independently, so ids may be null or duplicated.
    """
    return _permute_documents(docs, FeistelPermutation(key))


def depseudonymize(docs: DataFrame, key: bytes) -> DataFrame:
    """Reverse ``pseudonymize`` using the same key. A restored day or month may gain a leading zero."""
    return _permute_documents(docs, FeistelPermutation(key, inverse=True))


def replace_pii_values(
    text: str, permutation: FeistelPermutation
) -> tuple[str, list[tuple[str, int, int]]]:
    """Return ``text`` with valid PII values permuted, and the kind, start and end of each replacement in the output."""
    parts = []
    spans = []
    last_end = 0
    length_delta = 0
    position = 0
    while match := _CANDIDATE_PATTERN.search(text, position):
        replacement = _PII_FORMATS[match.lastgroup][1](match[0], permutation)
        position = match.start() + 1 if replacement is None else match.end()
        if replacement is not None:
            parts += [text[last_end : match.start()], replacement]
            spans.append(
                (
                    match.lastgroup,
                    match.start() + length_delta,
                    match.start() + length_delta + len(replacement),
                )
            )
            last_end = match.end()
            length_delta = length_delta + len(replacement) - len(match[0])
    return "".join([*parts, text[last_end:]]), spans


def luhn_remainder(digits: str) -> int:
    """Return the Luhn sum modulo 10, which is 0 for a valid card number."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10


def _permute_documents(docs: DataFrame, permutation: FeistelPermutation) -> DataFrame:
    if not permutation.key:
        raise ValueError("pseudonyms need a secret key")
    result = make_text_udf(partial(_replace_in_batch, permutation), _RESULT_SCHEMA)(
        text_or_empty()
    )
    result_df = docs.select(
        "doc_id", docs["text"].isNull().alias("missing"), result.alias("result")
    )
    return result_df.selectExpr(
        "doc_id", "if(missing, NULL, result.text) AS text", "result.spans"
    )


def _replace_in_batch(permutation: FeistelPermutation, texts: pa.Array) -> pa.Array:
    may_contain_pii = count_bytes(texts, make_byte_mask(string.digits + "@")) > 0
    spans = [[] for _ in range(len(texts))]
    replaced_texts = []
    for row_index in np.flatnonzero(may_contain_pii):
        text, spans[row_index] = replace_pii_values(
            texts[row_index].as_py(), permutation
        )
        replaced_texts.append(text)
    texts = pc.replace_with_mask(
        texts, may_contain_pii, pa.array(replaced_texts, texts.type)
    )
    return pa.StructArray.from_arrays(
        [texts, pa.array(spans, _SPANS_ARROW_TYPE)], ["text", "spans"]
    )


def _extract_digits(value: str) -> str:
    return re.sub(r"[^0-9]", "", value)


def _substitute_fields(value: str, pattern: str, fields: Iterable) -> str:
    """Replace each match of ``pattern`` in ``value`` with the next field, zero-padded to the width of the match."""
    fields = iter(fields)
    return re.sub(pattern, lambda match: str(next(fields)).zfill(len(match[0])), value)


def _get_replacement_alphabet(character: str) -> str:
    """Return the letters or digits in the same Unicode category and block, or the character if not alphanumeric."""
    for alphabet in (string.ascii_lowercase, string.ascii_uppercase, string.digits):
        if character in alphabet:
            return alphabet
    if not character.isalnum():
        return character
    block = map(chr, range(ord(character) & ~0x7F, (ord(character) | 0x7F) + 1))
    return "".join(
        candidate
        for candidate in block
        if unicodedata.category(candidate) == unicodedata.category(character)
    )


def _permute_email(value: str, permutation: FeistelPermutation) -> str:
    prefix, tld = value.rsplit(".", 1)
    upper_mask = [character in string.ascii_uppercase for character in prefix]
    lowercased = [
        character.lower() if is_upper else character
        for character, is_upper in zip(prefix, upper_mask)
    ]
    permuted = permutation.fields(
        lowercased, list(map(_get_replacement_alphabet, lowercased)), "email"
    )
    return (
        "".join(
            character.upper() if is_upper else character
            for character, is_upper in zip(permuted, upper_mask)
        )
        + "."
        + tld
    )


def _permute_iban(value: str, permutation: FeistelPermutation) -> str | None:
    def compute_check_digits(account: Iterable[str]) -> str:
        number = int(
            "".join(
                str(int(character, 36)) for character in [*account, *value[:2], *"00"]
            )
        )
        return f"{98 - number % 97:02}"

    account = value[4:].replace(" ", "")
    if not 11 <= len(account) <= 30 or value[2:4] != compute_check_digits(account):
        return None
    permuted = permutation.fields(
        account, list(map(_get_replacement_alphabet, account)), f"iban {value[:2]}"
    )
    return (
        value[:2]
        + compute_check_digits(permuted)
        + _substitute_fields(value[4:], r"[^ ]", permuted)
    )


def _permute_card(value: str, permutation: FeistelPermutation) -> str | None:
    digits = _extract_digits(value)
    if luhn_remainder(digits):
        return None
    payload = digits[0] + "".join(
        permutation.fields(
            digits[1:-1],
            list(map(_get_replacement_alphabet, digits[1:-1])),
            f"card {digits[0]}",
        )
    )
    return _substitute_fields(
        value, r"\d", payload + str(-luhn_remainder(payload + "0") % 10)
    )


def _permute_ssn(value: str, permutation: FeistelPermutation) -> str | None:
    return _permute_numeric_fields(value, _SSN_FIELDS, permutation, "ssn")


def _permute_ipv4(value: str, permutation: FeistelPermutation) -> str | None:
    return _permute_numeric_fields(
        value,
        [_OCTETS_BY_WIDTH[len(octet)] for octet in value.split(".")],
        permutation,
        "ipv4",
    )


def _permute_numeric_fields(
    value: str, domains: Iterable, permutation: FeistelPermutation, tweak: str
) -> str | None:
    fields = list(map(int, re.findall(r"\d+", value)))
    if all(field in domain for field, domain in zip(fields, domains)):
        return _substitute_fields(
            value, r"\d+", permutation.fields(fields, domains, tweak)
        )
    return None


def _permute_phone(value: str, permutation: FeistelPermutation) -> str | None:
    """Permute a phone number. North American numbers map to the same digits with or without the country code."""
    digits = _extract_digits(value)
    if not 8 <= len(digits) <= 15:
        return None
    zone = digits[0] if value[0] == "+" or len(digits) == 11 else ""
    number = digits[len(zone) :]
    return _substitute_fields(
        value,
        r"\d",
        [
            *zone,
            *permutation.fields(
                number,
                list(map(_get_replacement_alphabet, number)),
                f"phone {zone or 1}",
            ),
        ],
    )


def _permute_date(value: str, permutation: FeistelPermutation) -> str | None:
    pattern = next(pattern for pattern in _DATE_LAYOUTS if re.fullmatch(pattern, value))
    year, month, day = re.fullmatch(pattern, value).group("year", "month", "day")
    try:
        ordinal = date(
            int(year),
            int(month) if month.isdigit() else MONTHS.index(month) + 1,
            int(day),
        ).toordinal()
    except ValueError:
        return None
    if ordinal not in _DATE_ORDINALS:
        return None
    layout = _DATE_LAYOUTS[pattern]
    while True:
        (ordinal,) = permutation.fields([ordinal], [_DATE_ORDINALS], "date")
        permuted = date.fromordinal(ordinal)
        formatted = layout.format(
            year=permuted.year,
            month=permuted.month,
            day=permuted.day,
            name=MONTHS[permuted.month - 1],
        )
        if re.fullmatch(pattern, formatted):
            return formatted


def _build_iban_pattern() -> str:
    """Build the IBAN regex. Space-separated IBANs end at their country's length, to exclude any trailing number."""
    account_patterns = []
    for length, countries in _IBAN_COUNTRIES_BY_LENGTH.items():
        groups = "".join(
            rf" [A-Z\d]{{{min(4, length - start)}}}" for start in range(4, length, 4)
        )
        account_patterns.append(rf"(?<=(?:{'|'.join(countries.split())})\d\d){groups}")
    account_patterns += [r"[A-Z\d]{11,30}", r"(?: [A-Z\d]{4}){2,7}(?: \d[A-Z\d]{0,2})?"]
    return rf"[A-Z]{{2}}\d\d(?:{'|'.join(account_patterns)})"


def _with_word_boundaries(pattern: str) -> str:
    """Wrap a pattern so that it cannot match inside a longer word or number. An ISO 8601 time may still follow."""
    return rf"(?a:(?<!\w)(?<!\d[.-])(?:{pattern})(?:(?=T\d\d:)|(?!\w|[.-]\d)))"


# Maps each PII kind to its candidate regex and a function that returns the replacement, or None for an invalid value.
_PII_FORMATS: dict[str, tuple[str, Callable[[str, FeistelPermutation], str | None]]] = {
    "email": (
        r"(?<![\w%+-])[\w%+-][\w.%+-]{0,63}+@(?:[\w-]{1,63}\.){1,8}[A-Za-z]{2,24}\b",
        _permute_email,
    ),
    "iban": (_with_word_boundaries(_build_iban_pattern()), _permute_iban),
    "card": (
        _with_word_boundaries(
            r"[2-6]\d{13,18}|[2-6]\d{3}(?:[ -]\d{4}){3}|3\d{3}[ -]\d{6}[ -]\d{4,5}"
        ),
        _permute_card,
    ),
    "ssn": (_with_word_boundaries(r"\d{3}-\d\d-\d{4}"), _permute_ssn),
    "phone": (
        _with_word_boundaries(
            r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+[1-9](?:(?:[ .-]| ?\(|\) ?)?\d){7,14}"
        ),
        _permute_phone,
    ),
    "ipv4": (_with_word_boundaries(r"\d{1,3}(?:\.\d{1,3}){3}"), _permute_ipv4),
    "date": (
        _with_word_boundaries(re.sub(r"\?P<\w+>", "?:", "|".join(_DATE_LAYOUTS))),
        _permute_date,
    ),
}
_CANDIDATE_PATTERN = re.compile(
    "|".join(f"(?P<{kind}>{pattern})" for kind, (pattern, _) in _PII_FORMATS.items())
)

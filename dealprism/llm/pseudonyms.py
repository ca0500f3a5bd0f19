"""Format-preserving pseudonymization of PII using only Spark SQL functions.

Each valid value is encoded as mixed-radix digits, passed through a keyed Feistel network and
rendered in its original format. The network is a permutation: equal values get equal pseudonyms
across documents, distinct values get distinct ones, and no lookup table is needed. See
Bellare, Rogaway and Spies, "The FFX Mode of Operation for Format-Preserving Encryption" (2010).
"""

import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    datediff,
    floor,
    format_string,
    greatest,
    least,
    length,
    lit,
    lpad,
    pmod,
    regexp_extract_all,
    reverse,
    sequence,
    sha2,
    size,
    split,
    struct,
    substring_index,
    transform,
    try_make_timestamp_ntz,
    when,
    zeroifnull,
    zip_with,
)

from dealprism.llm.columns import with_fields

FEISTEL_STEPS = 10

# Encode the 73,049 days from 1900 through 2099 as two mixed-radix digits.
FIRST_DAY = date(1900, 1, 1)
DAY_RADICES = (17, 4297)

# Characters in an email's local part are substituted within their alphabet. Others are unchanged.
_ALPHABETS = (
    string.digits,
    string.ascii_lowercase,
    string.ascii_uppercase,
    "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ",
    "ÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÐÑÒÓÔÕÖØÙÚÛÜÝÞ",
)
_EMAIL_PATTERN = (
    r"(?<![\p{L}\d._%+-])[\p{L}\d._%+-]++@[\p{L}\d-]++(?:\.[\p{L}\d-]++){1,126}"
)
# Match only numbers that are not part of a word or a longer number.
_NUMBER_PATTERN_TEMPLATE = (
    r"(?=[\d+(])(?<![\p{L}\d_])(?<!\d[.-])(?:%s)(?![.-]?\d)(?!(?!T\d)[\p{L}_])"
)


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """Replace PII in `text` and add an `n_<type>` count column for each PII type.

    `PII_TYPES` covers email local parts, Luhn-valid card numbers, dates from 1900 to 2099, US
    Social Security numbers, phone numbers and IPv4 addresses. Pseudonyms are valid values of the
    same format and length; invalid values are unchanged. A value with few digits may map to itself
    by chance. The key appears in the query plan, so restrict access to plans and event logs.

    Null and empty texts are unchanged, with counts of 0. Long texts are processed in full. Rows
    are processed independently, without a shuffle. Existing count columns are overwritten.
    """
    if not key:
        raise ValueError("pseudonyms need a key")
    pattern = (
        _EMAIL_PATTERN
        + "|"
        + _NUMBER_PATTERN_TEMPLATE % "|".join(fmt.pattern for fmt in _NUMBER_FORMATS)
    )
    candidates = regexp_extract_all("text", lit(pattern), 0)

    def apply_replacements(matches: Column) -> Column:
        text = when(
            size(matches) > 0, _interleave(split("text", pattern), matches["text"])
        )
        matches_by_type = (
            F.filter(matches["kind"], lit(pii_type).eqNullSafe)
            for pii_type in PII_TYPES
        )
        counts = (
            zeroifnull(array_size(type_matches)).cast("long")
            for type_matches in matches_by_type
        )
        count_cols = (
            count.alias(name) for count, name in zip(counts, PII_COUNT_COLUMNS)
        )
        return struct(text.otherwise(col("text")).alias("text"), *count_cols)

    replacements = transform(candidates, lambda value: _build_replacement(value, key))
    return with_fields(
        docs,
        _evaluate_once(replacements, apply_replacements),
        "text",
        *PII_COUNT_COLUMNS,
    )


def feistel_permute(digits: Column, radices: Column, key: str) -> Column:
    """Apply a keyed permutation to a digit array. Each digit must be less than its radix.

    The even and odd positions form the two halves. Rounds alternate between them, shifting each
    digit in one half by a keyed SHA-256 hash of the other half.
    """

    def apply_round(state: Column, radix: Column, round_index: Column) -> Column:
        other_half = F.filter(state, lambda _, i: (i + round_index) % 2 == 1)
        message = concat_ws(
            ":", lit(key), round_index, size(state), other_half.cast("string")
        )

        def shift_digit(digest: Column, digit: Column, position: Column) -> Column:
            shift = conv(
                sha2(concat_ws(":", digest, position), 256).substr(1, 14), 16, 10
            )
            shifted = ((digit + shift.cast("long")) % radix[position]).cast("int")
            return when((position + round_index) % 2 == 0, shifted).otherwise(digit)

        return _evaluate_once(
            sha2(message, 256),
            lambda digest: transform(
                state, lambda digit, i: shift_digit(digest, digit, i)
            ),
        )

    rounds = sequence(lit(0), lit(FEISTEL_STEPS - 1))
    return _evaluate_once(
        radices,
        lambda radix: aggregate(
            rounds,
            digits.cast("array<int>"),
            lambda state, round_index: apply_round(state, radix, round_index),
        ),
    )


def _build_replacement(value: Column, key: str) -> Column:
    """Return a candidate's PII type (`kind`) and replacement `text`. `kind` is null if invalid."""
    replacement = when(
        value.contains("@"),
        _tag_with_pii_type("email", _pseudonymize_email(value, f"{key}:email")),
    )
    for fmt in _NUMBER_FORMATS:
        replacement = replacement.when(
            value.rlike(f"^(?:{fmt.pattern})$"),
            _tag_with_pii_type(fmt.kind, fmt.pseudonym(value, f"{key}:{fmt.kind}")),
        )
    unchanged = struct(lit(None).cast("string").alias("kind"), value.alias("text"))
    return coalesce(replacement, unchanged)


def _tag_with_pii_type(pii_type: str, pseudonym: Column) -> Column:
    def add_tag(text: Column) -> Column:
        return when(
            text.isNotNull(), struct(lit(pii_type).alias("kind"), text.alias("text"))
        )

    return _evaluate_once(pseudonym, add_tag)


@dataclass(frozen=True)
class _NumberFormat:
    """A numeric PII format. `permute` maps its digit groups to new digits, or null if invalid."""

    kind: str
    pattern: str
    permute: Callable[[Column, str], Column]

    def pseudonym(self, value: Column, key: str) -> Column:
        def restore_format(digits: Column) -> Column:
            return _interleave(split(value, r"\d"), split(digits, ""))

        digit_groups = regexp_extract_all(value, lit(r"\d+"), 0)
        return _evaluate_once(
            digit_groups, lambda groups: restore_format(self.permute(groups, key))
        )


def _pseudonymize_email(value: Column, key: str) -> Column:
    def get_alphabet(char: Column) -> Column:
        matches = [
            when(lit(alphabet).contains(char), alphabet) for alphabet in _ALPHABETS
        ]
        return coalesce(*matches, char)

    local_part = _permute_text(substring_index(value, "@", 1), get_alphabet, key)
    return concat_ws("@", local_part, substring_index(value, "@", -1))


def _pseudonymize_card(digit_groups: Column, key: str) -> Column:
    """Permute a card number, keeping its network digit and recomputing the Luhn check digit."""
    digits = array_join(digit_groups, "")
    account = digits.substr(lit(2), length(digits) - 2)
    with_check_digit = _evaluate_once(
        concat(digits.substr(1, 1), _permute_digits(account, key)),
        lambda payload: concat(
            payload, pmod(-_luhn_sum(concat(payload, lit("0"))), 10)
        ),
    )
    return when(_luhn_sum(digits) % 10 == 0, with_check_digit)


def _luhn_sum(digits: Column) -> Column:
    reversed_digits = split(reverse(digits), "").cast("array<int>")
    weighted = transform(reversed_digits, lambda digit, i: digit * (1 + i % 2))
    return aggregate(weighted, lit(0), lambda acc, x: acc + x - (x > 9).cast("int") * 9)


def _date(field_order: str, digit_groups: Column, key: str) -> Column:
    """Permute a date. `field_order` gives the order of year, month and day, such as "dmy"."""
    year, month, day = (
        digit_groups[field_order.index(field)].cast("int") for field in "ymd"
    )
    timestamp = try_make_timestamp_ntz(year, month, day, lit(0), lit(0), lit(0))
    day_offset = datediff(timestamp.cast("date"), lit(FIRST_DAY))
    high_radix, low_radix = DAY_RADICES

    def format_date(digits: Column) -> Column:
        new_date = date_add(lit(FIRST_DAY), digits[0] * low_radix + digits[1])
        parts = split(new_date.cast("string"), "-")
        return concat(*(parts["ymd".index(field)] for field in field_order))

    permuted = _permute_within_ranges(
        [floor(day_offset / low_radix), day_offset % low_radix],
        [(0, high_radix), (0, low_radix)],
        key,
    )
    return when(
        day_offset.between(0, high_radix * low_radix - 1),
        _evaluate_once(permuted, format_date),
    )


def _pseudonymize_ssn(digit_groups: Column, key: str) -> Column:
    """Permute a valid SSN: the area is 1 to 899, excluding 666, and no part is zero."""
    area, group, serial = (digit_groups[i].cast("int") for i in range(3))
    parts = [area - (area > 666).cast("int"), group, serial]
    formatted = _evaluate_once(
        _permute_within_ranges(parts, [(1, 899), (1, 100), (1, 10_000)], key),
        lambda permuted: format_string(
            "%03d%02d%04d",
            permuted[0] + (permuted[0] >= 666).cast("int"),
            permuted[1],
            permuted[2],
        ),
    )
    return when(
        area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0), formatted
    )


def _pseudonymize_north_american_phone(digit_groups: Column, key: str) -> Column:
    """Permute a North American number, whose area and exchange codes start with 2 to 9.

    Codes below 200 are accepted only after country code 1, and remain below 200.
    """
    digits = array_join(digit_groups, "")
    prefix = digits.substr(lit(1), length(digits) - 10)
    area, exchange, line = (
        digits.substr(*span).cast("int") for span in ((-10, 3), (-7, 3), (-4, 4))
    )
    ranges = [_find_enclosing_range(code, (0, 200, 1000)) for code in (area, exchange)]
    formatted = _evaluate_once(
        _permute_within_ranges([area, exchange, line], [*ranges, (0, 10_000)], key),
        lambda permuted: format_string(
            "%s%03d%03d%04d", prefix, permuted[0], permuted[1], permuted[2]
        ),
    )
    return when((prefix == "1") | (least(area, exchange) >= 200), formatted)


def _pseudonymize_international_phone(digit_groups: Column, key: str) -> Column:
    """Permute a number of 8 to 15 digits, keeping the first two, which identify its region."""
    digits = array_join(digit_groups, "")
    permuted = concat(digits.substr(1, 2), _permute_digits(digits.substr(3, 13), key))
    return when(length(digits).between(8, 15), permuted)


def _pseudonymize_ip_address(digit_groups: Column, key: str) -> Column:
    """Permute an IPv4 address, preserving each octet's digit count and leading zeros."""
    octets = [digit_groups[i].cast("int") for i in range(4)]
    permuted = _permute_within_ranges(
        octets,
        [_find_enclosing_range(octet, (0, 10, 100, 256)) for octet in octets],
        key,
    )
    padded = zip_with(
        permuted, digit_groups, lambda new, old: lpad(new, length(old), "0")
    )
    return when(greatest(*octets) <= 255, array_join(padded, ""))


_NUMBER_FORMATS = (
    _NumberFormat(
        "card",
        r"[2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})",
        _pseudonymize_card,
    ),
    _NumberFormat("date", r"\d{4}[-/]\d\d[-/]\d\d", partial(_date, "ymd")),
    _NumberFormat("date", r"\d\d\.\d\d\.\d{4}", partial(_date, "dmy")),
    _NumberFormat("date", r"\d\d/\d\d/\d{4}", partial(_date, "mdy")),
    _NumberFormat("ssn", r"\d{3}-\d\d-\d{4}", _pseudonymize_ssn),
    _NumberFormat(
        "phone",
        r"(?:\+1[ .-]?|1[.-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+1 ?\d{10}",
        _pseudonymize_north_american_phone,
    ),
    _NumberFormat(
        "phone", r"\+[2-9](?:[ .-]?\d){7,14}", _pseudonymize_international_phone
    ),
    _NumberFormat("ip", r"\d{1,3}(?:\.\d{1,3}){3}", _pseudonymize_ip_address),
)
PII_TYPES = ("email", *dict.fromkeys(fmt.kind for fmt in _NUMBER_FORMATS))
PII_COUNT_COLUMNS = tuple(f"n_{pii_type}" for pii_type in PII_TYPES)


def _find_enclosing_range(
    value: Column, boundaries: Sequence[int]
) -> tuple[Column, Column]:
    """Return the adjacent boundaries such that lower <= `value` < upper."""
    lower_bounds = [when(value >= bound, bound) for bound in boundaries]
    upper_bounds = [when(value < bound, bound) for bound in boundaries]
    return greatest(*lower_bounds), least(*upper_bounds)


def _permute_within_ranges(
    values: Sequence[Column], ranges: Sequence[tuple], key: str
) -> Column:
    """Permute values jointly, keeping each within its [start, end) range."""
    starts = array(*(lit(start) for start, _ in ranges))
    radices = array(*(lit(end - start) for start, end in ranges))
    digits = array(*(value - start for value, (start, _) in zip(values, ranges)))
    return zip_with(
        feistel_permute(digits, radices, key),
        starts,
        lambda digit, start: digit + start,
    )


def _permute_digits(digits: Column, key: str) -> Column:
    return _permute_text(digits, lambda _: lit(string.digits), key)


def _permute_text(
    text: Column, get_alphabet: Callable[[Column], Column], key: str
) -> Column:
    """Apply a keyed permutation to text, keeping each character within its alphabet."""
    characters = split(text, "")
    alphabets = transform(characters, get_alphabet)
    digits = zip_with(
        characters, alphabets, lambda char, alphabet: F.position(char, alphabet) - 1
    )
    permuted = feistel_permute(digits, transform(alphabets, length), key)
    new_characters = zip_with(
        alphabets, permuted, lambda alphabet, i: alphabet.substr(i + 1, lit(1))
    )
    return array_join(new_characters, "")


def _interleave(segments: Column, replacements: Column) -> Column:
    """Concatenate segments with a replacement between each pair; null if either array is null."""
    return array_join(
        zip_with(segments, replacements, lambda a, b: concat_ws("", a, b)), ""
    )


def _evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `expr`, evaluating `expr` once however often `func` references it."""
    return transform(array(expr), func)[0]

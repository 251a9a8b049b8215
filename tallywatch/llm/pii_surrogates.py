"""Column expressions that generate keyed, format-preserving surrogates for PII."""

from __future__ import annotations

import hashlib
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    concat_ws,
    conv,
    floor,
    get,
    greatest,
    initcap,
    left,
    length,
    lit,
    lpad,
    pmod,
    reduce,
    regexp_extract_all,
    regexp_replace,
    repeat,
    reverse,
    right,
    sequence,
    sha2,
    shiftright,
    split,
    substr,
    substring,
    substring_index,
    transform,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from tallywatch.llm.pii_entities import bind_once

# After this many consecutive collisions, a format's value space is considered exhausted and surrogates get longer.
FORMAT_PRESERVING_ATTEMPTS = 8


@dataclass(frozen=True)
class _Script:
    """A script's alphabet and its suffixes for synthetic female names, male names and surnames."""

    name: str
    letters: str
    consonants: str
    vowels: str
    female: str
    male: str
    family: str
    female_family: str


_SCRIPTS = (
    _Script(
        "Cyrillic",
        letters="абвгдежзиклмнопрстуфхцчшэюя",
        consonants="бвгдзклмнрст",
        vowels="аеиоу",
        female="на ла ра",
        male="н р слав",
        family="нов рин",
        female_family="нова рина",
    ),
    _Script(
        "Greek",
        letters="αβγδεζηθικλμνξοπρστυφχψω",
        consonants="βγδθκλμνπρστ",
        vowels="αειου",
        female="νη ρα λια",
        male="νος ρης",
        family="κης πουλος",
        female_family="κη πουλου",
    ),
    _Script(
        "Latin",
        letters=string.ascii_lowercase,
        consonants="bdfgklmnprstv",
        vowels="aeiou",
        female="na lia ssa",
        male="n rik lo",
        family="son ner rez",
        female_family="son ner rez",
    ),
)
# Suffixes of the feminine forms of Slavic and Greek surnames.
_FEMALE_SURNAME_SUFFIX = "(а|ая|ου|η|α)$"


def hmac_sha256(key: str, message: Column) -> Column:
    """Return the hex-encoded HMAC-SHA-256 of ``message``."""
    padded_key = hashlib.sha256(key.encode()).digest().ljust(64, b"\0")
    inner_key, outer_key = (
        lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    return sha2(
        concat(outer_key, unhex(sha2(concat(inner_key, message.cast("binary")), 256))),
        256,
    )


def generate_surrogate(entity: Column, attempt: Column, key: str) -> Column:
    """Generate a surrogate for the entity's ``value``, determined only by the key, entity and attempt."""
    kind, value = entity["kind"], entity["value"]
    extra_attempts = greatest(attempt - FORMAT_PRESERVING_ATTEMPTS + 1, lit(0))
    padding = repeat(lit("0"), extra_attempts)
    template = concat(padding, value)

    def generate_from_seed(seed: Column) -> Column:
        return (
            when(kind == "email", _generate_email(template, seed, key))
            .when(kind == "ip", _generate_ip_address(value, seed, extra_attempts))
            .when(kind == "card", _generate_card_number(template, seed))
            .when(kind == "iban", _generate_iban(concat(value, padding), seed))
            .when(kind.endswith("_name"), _name(kind, value, seed, attempt))
            .otherwise(_randomize_characters(template, seed))
        )

    return bind_once(
        hmac_sha256(key, concat_ws(":", kind, attempt, value)), generate_from_seed
    )


def apply_mention_format(mention: Column, entity: Column, surrogate: Column) -> Column:
    """Apply the mention's prefix, separators and capitalization to the surrogate."""
    kind = entity["kind"]
    value_length = length(entity["value"])
    return (
        when(
            kind.isin("phone", "card", "ssn"),
            _replace_trailing_digits(mention, value_length, surrogate),
        )
        .when(
            kind == "secret",
            concat(left(mention, length(mention) - value_length), surrogate),
        )
        .when(
            (kind == "iban") & mention.contains(" "),
            regexp_replace(surrogate, "(.{4})(?=.)", "$1 "),
        )
        .when(kind.endswith("_name"), initcap(surrogate))
        .when(mention == upper(mention), upper(surrogate))
        .otherwise(surrogate)
    )


def _seeded_int(
    seed: Column, position: Column | int, upper_bound: Column | int
) -> Column:
    return pmod(xxhash64(seed, lit(position)), lit(upper_bound)).cast("int")


def _seeded_choice(
    options: Sequence[str], seed: Column, position: Column | int
) -> Column:
    return get(
        split(lit(" ".join(options)), " "), _seeded_int(seed, position, len(options))
    )


def _randomize_characters(value: Column, seed: Column) -> Column:
    """Randomize digits and letters, preserving character type, script and case. Hex strings remain valid hex."""

    def replace_char(char: Column, position: Column, is_hex: Column) -> Column:
        letter = coalesce(
            when(is_hex, _seeded_choice("abcdef", seed, position)),
            *(
                when(
                    char.rlike(rf"\p{{Is{s.name}}}"),
                    _seeded_choice(s.letters, seed, position),
                )
                for s in _SCRIPTS[:-1]
            ),
            _seeded_choice(_SCRIPTS[-1].letters, seed, position),
        )
        cased_letter = bind_once(
            letter, lambda c: when(char.rlike(r"\p{Lu}"), upper(c)).otherwise(c)
        )
        digit = _seeded_choice(string.digits, seed, position)
        return (
            when(char.rlike(r"\d"), digit)
            .when(char.rlike(r"\p{L}"), cased_letter)
            .otherwise(char)
        )

    def replace_all(is_hex: Column) -> Column:
        return array_join(
            transform(
                split(value, ""),
                lambda char, position: replace_char(char, position, is_hex),
            ),
            "",
        )

    return bind_once(
        value.rlike(r"^(?:\p{XDigit}{16,}|\p{XDigit}++:[\p{XDigit}:]+)$"), replace_all
    )


def _generate_email(address: Column, seed: Column, key: str) -> Column:
    """Generate an email with the same TLD. The host is seeded separately so that each domain maps consistently."""
    domain = substring_index(address, "@", -1)
    tld = substring_index(address, ".", -1)
    host = left(domain, length(domain) - length(tld))
    parts = zip_with(
        array(substring_index(address, "@", 1), host),
        array(seed, hmac_sha256(key, domain)),
        _randomize_characters,
    )
    return concat(array_join(parts, "@"), tld)


def _generate_ip_address(
    address: Column, seed: Column, extra_attempts: Column
) -> Column:
    """Generate an IPv4 address with the same digit count per octet. Extra attempts allow 0-255, then larger values."""

    def generate_octet(digits: Column, position: Column) -> Column:
        return (
            when(
                extra_attempts > 0,
                _seeded_int(
                    seed,
                    position,
                    256 * (floor(extra_attempts / FORMAT_PRESERVING_ATTEMPTS) + 1),
                ),
            )
            .when(length(digits) == 1, 1 + _seeded_int(seed, position, 9))
            .when(length(digits) == 2, 10 + _seeded_int(seed, position, 90))
            .otherwise(100 + _seeded_int(seed, position, 155))
        )

    return array_join(
        transform(split(address, r"\."), generate_octet).cast("array<string>"), "."
    )


def _generate_card_number(card_number: Column, seed: Column) -> Column:
    """Generate a card number with the same network digit and length that passes the Luhn check."""

    def append_check_digit(payload: Column) -> Column:
        digits = split(reverse(payload), "").cast("array<int>")
        weighted_digits = transform(
            digits, lambda digit, position: digit * (2 - position % 2)
        )
        luhn_sum = reduce(
            weighted_digits,
            lit(0),
            lambda acc, x: acc + when(x > 9, x - 9).otherwise(x),
        )
        return concat(payload, pmod(-luhn_sum, lit(10)).cast("string"))

    middle_digits = substring(card_number, 2, length(card_number) - 2)
    return bind_once(
        concat(left(card_number, lit(1)), _randomize_characters(middle_digits, seed)),
        append_check_digit,
    )


def _generate_iban(iban: Column, seed: Column) -> Column:
    """Generate an IBAN with the same country code and layout, and valid mod-97 check digits."""

    def build_iban(bban: Column) -> Column:
        def accumulate_mod97(acc: Column, value: Column) -> Column:
            return (acc * when(value > 9, 100).otherwise(10) + value) % 97

        country_code = left(iban, lit(2))
        values = transform(
            split(concat(bban, country_code, lit("00")), ""),
            lambda char: conv(char, 36, 10),
        )
        check_digits = 98 - reduce(values.cast("array<int>"), lit(0), accumulate_mod97)
        return concat(country_code, lpad(check_digits.cast("string"), 2, "0"), bban)

    return bind_once(_randomize_characters(substr(iban, lit(5)), seed), build_iban)


def _name(kind: Column, name: Column, seed: Column, attempt: Column) -> Column:
    """Generate a name from syllables and a suffix in the original script. Every second collision adds a syllable."""

    def generate_name(script: _Script) -> Column:
        def generate_syllable(position: Column) -> Column:
            return concat(
                _seeded_choice(script.consonants, seed, position),
                _seeded_choice(script.vowels, seed, -position),
            )

        suffix = (
            when(kind == "female_name", _seeded_choice(script.female.split(), seed, 0))
            .when(kind == "male_name", _seeded_choice(script.male.split(), seed, 0))
            .when(
                name.rlike(_FEMALE_SURNAME_SUFFIX),
                _seeded_choice(script.female_family.split(), seed, 0),
            )
            .otherwise(_seeded_choice(script.family.split(), seed, 0))
        )
        syllables = transform(
            sequence(lit(1), 2 + shiftright(attempt, 1)), generate_syllable
        )
        return concat(array_join(syllables, ""), suffix)

    non_latin_names = (
        when(name.rlike(rf"^\p{{Is{script.name}}}"), generate_name(script))
        for script in _SCRIPTS[:-1]
    )
    return coalesce(*non_latin_names, generate_name(_SCRIPTS[-1]))


def _replace_trailing_digits(
    mention: Column, n_digits: Column, replacement: Column
) -> Column:
    """Replace the mention's last ``n_digits`` digits. Any extra digits go in the first replaced position."""

    def replace_digit(segment: Column, reverse_index: Column) -> Column:
        prefix = left(replacement, length(replacement) - reverse_index)
        new_digits = when(reverse_index == n_digits - 1, prefix).otherwise(
            right(prefix, lit(1))
        )
        return when(
            reverse_index < n_digits,
            concat(left(segment, length(segment) - 1), new_digits),
        ).otherwise(segment)

    segments = regexp_extract_all(mention, lit(r"\D*\d"), 0)
    return array_join(reverse(transform(reverse(segments), replace_digit)), "")

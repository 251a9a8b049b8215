"""PII detection patterns and normalization of mentions to canonical entities.

Detection uses regular expressions with Spark's built-in functions. Every quantifier is bounded or can
start only once in a run of letters, so matching takes linear time on any input.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    concat,
    concat_ws,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    right,
    sort_array,
    struct,
    transform,
    when,
)

# Common given names in Latin, Cyrillic and Greek script that are not also ordinary words.
FEMALE_NAMES = """
    Alice Ana Anna Barbara Camille Carmen Claire Claudia Elena Elizabeth Emily Emma Fatima Hannah Isabel Jane
    Jennifer Jessica Julia Laura Linda Lucía Maria Marie Mary María Monika Olivia Patricia Sarah Sofia Sophie Susan
    Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна Αικατερίνη Ελένη Μαρία Σοφία
""".split()
MALE_NAMES = """
    Ahmed Andreas Antonio Carlos Charles Daniel David François Hans Jacques James Javier John Joseph José Juan
    Klaus Luis Manuel Michael Miguel Mohammed Nicolas Paul Peter Pierre Richard Robert Stefan Thomas William
    Александр Алексей Андрей Владимир Дмитрий Иван Михаил Сергей Γεώργιος Δημήτριος Ιωάννης Νικόλαος
""".split()
# Honorifics that mark the next capitalized word as a name.
TITLES = (
    "Dr Frau Herr Madame Miss Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra".split()
)

_OPENS = r"(?<![\p{L}\p{N}])"
_CLOSES = r"(?![\p{L}\p{N}])"
_CAPITALISED_WORD = r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}\p{L}{0,30}(?:-\p{Lu}\p{Ll}{1,30})?"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = r"\p{XDigit}{1,4}"
_EMAIL_CHARACTERS = r"\p{Lu}\p{Ll}\d"
SECRET_PREFIX = r"""(?:(?i:token|secret|password|passwd|api[_-]?key)["']? {0,3}[:=] {0,3}["']?|AKIA|ASIA|gh[pousr]_|sk-)"""

# Patterns for entities identifiable by format, keyed by kind. If several match, the first takes precedence.
ENTITY_PATTERNS = {
    "email": rf"[{_EMAIL_CHARACTERS}][{_EMAIL_CHARACTERS}._%+-]{{0,63}}+@"
    rf"(?:[{_EMAIL_CHARACTERS}-]{{1,63}}\.){{1,8}}[\p{{Lu}}\p{{Ll}}]{{2,24}}",
    "secret": rf"(?:AKIA|ASIA)[A-Z\d]{{16}}|{SECRET_PREFIX}(?=[\w/+-]{{0,255}}\d)[\w/+-]{{8,256}}",
    "ip": rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.?\d)",
    "mac": rf"(?<!\p{{XDigit}}{{2}}:)\p{{XDigit}}{{2}}(?::\p{{XDigit}}{{2}}){{5}}(?!:\p{{XDigit}}){_CLOSES}",
    # Global, unique local and link-local addresses only; others, such as loopback, are not identifying.
    "ipv6": r"(?:[23]\p{XDigit}{3}|(?i:f[cd])\p{XDigit}{2}|(?i:fe80))"
    rf"(?:(?::{_HEXTET}){{7}}|(?::{_HEXTET}){{0,5}}:(?::{_HEXTET}){{1,6}}){_CLOSES}",
    "iban": rf"[A-Z]{{2}}\d\d ?[A-Z\d]{{4}}(?: ?(?=[A-Z]{{0,3}}\d)[A-Z\d]{{4}}){{2,6}}(?: ?\d{{1,3}})?{_CLOSES}",
    "card": r"(?<!\d\.)(?:[2-6]\d{12,18}|\d{16}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?!\d)",
    "ssn": r"\d{3}-\d{2}-\d{4}(?!\d)",
    "phone": r"(?:(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}|\+\d(?:[ .-]?\d){7,14})(?!\d)",
}
# Phone numbers are matched on their trailing digits, with or without a country code.
PHONE_DIGITS = 10


@dataclass(frozen=True)
class GivenNames:
    """Given names used to detect person names. Pass larger lists to improve recall."""

    female: Sequence[str] = tuple(FEMALE_NAMES)
    male: Sequence[str] = tuple(MALE_NAMES)

    @property
    def given(self) -> str:
        """A regex matching any of the given names."""
        return (
            "(?:"
            + "|".join(rf"\Q{name}\E" for name in (*self.female, *self.male) or ["\n"])
            + ")"
            + _CLOSES
        )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often ``func`` references it."""
    return transform(array(value), func)[0]


def build_mention_pattern(text: Column, given_names: GivenNames) -> Column:
    """Build a regex matching all PII mentions in ``text``, or null if a cheap prefilter rules them out.

    A capitalized word following a given name or title is treated as a surname throughout that text.
    """
    uppercase_start = rf"(?=\p{{Lu}}){_OPENS}"
    name_or_title = (
        rf"{uppercase_start}(?:{given_names.given}|(?:{'|'.join(TITLES)})\.?(?= ))"
    )
    surnames = array_distinct(
        regexp_extract_all(
            text, lit(rf"{name_or_title} (?=({_CAPITALISED_WORD}){_CLOSES})"), 1
        )
    )
    numeric_pattern = "|".join(
        ENTITY_PATTERNS[kind] for kind in ("ip", "card", "ssn", "phone")
    )
    alternatives = concat_ws(
        "|",
        when(text.contains("@"), ENTITY_PATTERNS["email"]),
        when(text.contains(":"), f"{ENTITY_PATTERNS['mac']}|{ENTITY_PATTERNS['ipv6']}"),
        lit(
            rf"{ENTITY_PATTERNS['secret']}|(?=[\d+(])(?:{numeric_pattern})|{uppercase_start}(?:{ENTITY_PATTERNS['iban']}|{given_names.given}"
        ),
        # Sort descending so that a hyphenated surname is tried before its first part.
        sort_array(surnames, asc=False),
    )
    pattern = concat(
        lit(rf"(?<![{_EMAIL_CHARACTERS}])(?:"), alternatives, lit(f"){_CLOSES})")
    )
    return when(text.rlike(rf"[\d@:]|AKIA|ASIA|{name_or_title}"), pattern)


def normalize_mention(mention: Column, given_names: GivenNames) -> Column:
    """Return a struct of the mention's ``kind`` and the canonical ``value`` shared by all variants of the entity."""
    kind = coalesce(
        *(
            when(mention.rlike(f"^(?:{pattern})$"), entity_kind)
            for entity_kind, pattern in ENTITY_PATTERNS.items()
        ),
        when(mention.isin(*given_names.female), "female_name").when(
            mention.isin(*given_names.male), "male_name"
        ),
        lit("family_name"),
    )
    digits = regexp_replace(mention, r"\D", "")

    def build_entity(kind: Column) -> Column:
        value = (
            when(kind == "phone", right(digits, lit(PHONE_DIGITS)))
            .when(kind.isin("card", "ssn"), digits)
            .when(kind == "iban", replace(mention, lit(" ")))
            .when(kind == "secret", regexp_replace(mention, f"^{SECRET_PREFIX}+", ""))
            .otherwise(lower(mention))
        )
        return struct(kind.alias("kind"), value.alias("value"))

    return bind_once(kind, build_entity)

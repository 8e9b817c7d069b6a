"""Detect personal data (PII) and generate format-preserving surrogates for it.

Everything here is a column expression. A *mention* is a match in a text. Its *identity* is the
normalized value shared by all mentions of an entity, such as a phone number's digits. A *surrogate*
replaces an identity and is rendered in the format of each mention.

Each word of a person's name is a separate mention. A surname is detected when it follows a given
name or title, and is then matched everywhere else in the same text.
"""

import hmac

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_except,
    array_join,
    coalesce,
    concat,
    concat_ws,
    conv,
    left,
    length,
    lit,
    lower,
    lpad,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    reverse,
    right,
    split,
    str_to_map,
    substr,
    substring,
    transform,
    translate,
    try_element_at,
    upper,
    when,
    xxhash64,
)

# Common given names that are not also ordinary words, keyed by script and gender.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): """Alice Barbara Beatriz Camila Catherine Claudia Elizabeth Emily Fernanda
        Gabriela Isabel Jennifer Jessica Julia Linda Margaret Maria Mary Patricia Sarah Sophie
        Susan""".split(),
    (
        "Latin",
        "male",
    ): """Andrew Antonio Carlos Charles Daniel David Francisco George James John
        Jorge Joseph Luis Matthew Michael Paulo Pedro Peter Richard Robert Thomas
        William""".split(),
    (
        "Cyrillic",
        "female",
    ): "Анна Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Дмитрий Иван Михаил Николай Сергей".split(),
    ("Greek", "female"): "Αικατερίνη Βασιλική Δήμητρα Ελένη Ιωάννα Μαρία".split(),
    (
        "Greek",
        "male",
    ): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης".split(),
}
_ALL_GIVEN_NAMES = [name for names in GIVEN_NAMES.values() for name in names]
_TITLES = "Mr Mrs Ms Miss Dr Prof Sr Sra Herr Frau Mme".split()
# Lower-case particles that may precede a surname.
_PARTICLES = "da das de del della der di do dos du la le van von".split()
# Surname suffixes that indicate gender.
_GENDERED_ENDINGS = "ова ева ина ская ов ев ин ский ος ης ας ου ska ski ová".split()

# (pattern, alphabet) pairs: a character is replaced from the alphabet of the first matching pattern.
# Separate vowel and consonant alphabets keep names pronounceable.
_DIGITS = ((r"[0-9]", "0123456789"),)
_HEX_DIGITS = (*_DIGITS, (r"[a-f]", "abcdef"))
_ALPHABETS = (
    *_DIGITS,
    (r"[аеёиоуыэюя]", "аеиоу"),
    (r"\p{IsCyrillic}", "бвгдзклмнпрстфхш"),
    (r"[αεηιουωάέήίόύώ]", "αεηιο"),
    (r"\p{IsGreek}", "βγδζθκλμνπρτφχ"),
    (r"[aeiouà-æè-ïò-öù-ü]", "aeiou"),
    (r"\p{L}", "bcdfghjklmnprstvwz"),
)
# After this many collisions, a format is considered saturated and longer surrogates are allowed.
_MAX_FORMAT_PRESERVING_ATTEMPTS = 6

_WORD_CHARACTERS = r"\p{LC}0-9"
_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET_PATTERN = r"[0-9a-f]{1,4}+"
# Kinds of PII that can be detected by format alone.
_PII_PATTERNS = {
    "email": rf"[{_WORD_CHARACTERS}][{_WORD_CHARACTERS}._%+-]{{0,63}}+"
    rf"@(?:[{_WORD_CHARACTERS}-]{{1,63}}+\.){{1,8}}\p{{LC}}{{2,24}}+",
    "iban": r"[A-Z]{2}\d{2}(?:[A-Z\d]{4}\d{7}[A-Z\d]{0,19}+"
    r"| [A-Z\d]{4} \d{4}(?= \d)(?: (?![A-Z]{4})[A-Z\d]{4}){0,5}(?: [A-Z\d]{0,2}\d)?)",
    "card": r"\d{15,16}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
    "ssn": r"\d{3}-\d{2}-\d{4}",
    "ip": rf"(?<!\d\.){_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}(?!\.\d)",
    "ipv6": r"(?i:(?:[23][0-9a-f]|f[c-e])[0-9a-f]{2}"
    rf"(?:(?::{_HEXTET_PATTERN}){{7}}|(?::{_HEXTET_PATTERN}){{0,5}}:(?::{_HEXTET_PATTERN}){{1,6}}))(?!\.\d)",
    "phone": r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,3}\) ?\d{3,5}|\d{3}[ .-]\d{3})[ .-]\d{4}"
    r"|\+\d(?:[ .()-]{0,2}\d){7,14}",
}
_BEFORE = rf"(?<![{_WORD_CHARACTERS}])"
_AFTER = rf"(?![{_WORD_CHARACTERS}])"
_GIVEN_NAME_PATTERN = f"(?:{'|'.join(_ALL_GIVEN_NAMES)})"
_TITLE_PATTERN = f"(?:{'|'.join(_TITLES)})"
_NAME_WORD_PATTERN = (
    rf"(?!{_TITLE_PATTERN}{_AFTER})(?:\p{{Lu}}['’]|Ma?c)?\p{{Lu}}\p{{Ll}}{{1,30}}+"
)
_INITIALS_AND_PARTICLES_PATTERN = (
    rf"(?:\p{{Lu}}\. ?){{0,3}}(?:(?:{'|'.join(_PARTICLES)}) ){{0,2}}"
)
_FULL_NAME_PATTERN = rf"(?:{_GIVEN_NAME_PATTERN}|{_TITLE_PATTERN}\.?)(?: {_INITIALS_AND_PARTICLES_PATTERN}{_NAME_WORD_PATTERN}(?:-{_NAME_WORD_PATTERN})?){{1,4}}"


def _whole_word_pattern(*patterns: str) -> str:
    return f"{_BEFORE}(?:{'|'.join(patterns)}){_AFTER}"


def _capitalised_word_pattern(*patterns: str) -> str:
    """Build a :func:`_whole_word_pattern` that first checks for a leading capital letter."""
    return r"(?=\p{Lu})" + _whole_word_pattern(*patterns)


def has_mention(text: Column) -> Column:
    """Return whether ``text`` contains PII (false for null), running cheap checks first."""
    numeric_patterns = (
        pattern for kind, pattern in _PII_PATTERNS.items() if kind != "email"
    )
    has_match = (
        (text.contains("@") & text.rlike(_whole_word_pattern(_PII_PATTERNS["email"])))
        | (text.rlike(r"[\d:]") & text.rlike(_whole_word_pattern(*numeric_patterns)))
        | text.rlike(_capitalised_word_pattern(_GIVEN_NAME_PATTERN, _FULL_NAME_PATTERN))
    )
    return coalesce(has_match, lit(False))


def extract_name_words(text: Column) -> Column:
    """Extract distinct name words that follow a given name or title, excluding known given names."""
    full_names = regexp_extract_all(
        text, lit(_capitalised_word_pattern(_FULL_NAME_PATTERN)), 0
    )
    word_pattern = lit(_whole_word_pattern(_NAME_WORD_PATTERN))
    name_words = regexp_extract_all(array_join(full_names, " "), word_pattern, 0)
    return array_except(name_words, split(lit(" ".join(_ALL_GIVEN_NAMES)), " "))


def mention_pattern(names: Column) -> Column:
    """Build a regex matching all mentions, including ``names`` and their upper-case forms."""
    name_variants = concat(names, transform(names, lambda name: upper(name)))
    pii_pattern = _whole_word_pattern(*_PII_PATTERNS.values())
    pattern_prefix = lit(
        rf"{pii_pattern}|(?=\p{{Lu}}){_BEFORE}(?:{_GIVEN_NAME_PATTERN}"
    )
    return concat(concat_ws("|", pattern_prefix, name_variants), lit(f"){_AFTER}"))


def classify_mention(mention: Column) -> Column:
    """Return the kind of PII for a match of :func:`mention_pattern`."""
    matched_kinds = (
        when(mention.rlike(f"^(?:{pattern})$"), kind)
        for kind, pattern in _PII_PATTERNS.items()
    )
    return coalesce(*matched_kinds, lit("person"))


def normalize_mention(kind: Column, mention: Column) -> Column:
    """Normalize a mention to its identity, or return null for a known given name."""
    national_digits = regexp_replace(mention, r"^\+\d{1,3}(?=\D)|\D", "")
    return (
        when(kind == "person", when(~mention.isin(_ALL_GIVEN_NAMES), lower(mention)))
        .when(kind.isin("email", "ip", "ipv6"), lower(mention))
        .when(kind == "iban", F.replace(mention, lit(" "), lit("")))
        .when(kind == "phone", right(national_digits, lit(10)))
        .otherwise(national_digits)
    )


def generate_surrogate(
    kind: Column, identity: Column, seed: Column, attempt: Column
) -> Column:
    """Generate a format-preserving surrogate for ``identity`` from the secret ``seed``.

    An email address keeps its top-level domain, an IPv6 address its first group and a surname its
    gendered suffix. A card keeps its network and an IBAN its letters, both with valid check digits.
    """
    saturation_level = (attempt / _MAX_FORMAT_PRESERVING_ATTEMPTS).cast("int")
    suffix = (
        when(kind == "email", regexp_extract(identity, r"\.[^.]+$", 0))
        .when(
            kind == "person",
            regexp_extract(identity, f"(?<=..)(?:{'|'.join(_GENDERED_ENDINGS)})$", 0),
        )
        .otherwise("")
    )
    padding_length = when(kind.isin("email", "person"), saturation_level).otherwise(0)
    stem = left(identity, length(identity) - length(suffix))
    stem = concat(repeat(substring(identity, 1, 1), padding_length), stem)
    account = _scramble_text(substr(identity, lit(3)), seed)
    return (
        when(kind == "ip", _ipv4_surrogate(identity, seed, saturation_level > 0))
        .when(kind == "ipv6", _ipv6_surrogate(identity, seed, saturation_level > 0))
        .when(kind == "iban", _iban_surrogate(identity, seed))
        .when(
            kind == "card",
            _append_luhn_digit(concat(substring(identity, 1, 1), account)),
        )
        .otherwise(concat(_scramble_text(stem, seed), suffix))
    )


def render_surrogate(
    kind: Column, mention: Column, surrogate: Column, key: bytes
) -> Column:
    """Replace a mention with its surrogate, preserving the original case and punctuation."""
    given_name_map = str_to_map(
        lit(",".join(map(":".join, _build_given_name_mapping(key))))
    )
    text_replacement = coalesce(
        try_element_at(given_name_map, mention), _match_case(mention, surrogate)
    )
    numeric_replacement = _replace_trailing_digits(
        mention, regexp_replace(surrogate, r"\D", "")
    )
    return when(kind.isin("person", "email", "ip", "ipv6"), text_replacement).otherwise(
        numeric_replacement
    )


def _build_given_name_mapping(key: bytes) -> list[tuple[str, str]]:
    """Build a keyed cyclic permutation of the given names within each script and gender.

    The mapping is one-to-one, and no name maps to itself.
    """
    name_pairs = []
    for names in GIVEN_NAMES.values():
        cycle = sorted(
            names, key=lambda name: hmac.digest(key, name.encode(), "sha256")
        )
        name_pairs += zip(cycle, [*cycle[1:], cycle[0]])
    return name_pairs


def _map_characters(text: Column, replace) -> Column:
    return array_join(transform(split(text, ""), replace), "")


def _seeded_index(seed: Column, position: Column, num_choices: Column | int) -> Column:
    return pmod(xxhash64(seed, position), num_choices).cast("int")


def _scramble_text(text: Column, seed: Column, alphabets: tuple = _ALPHABETS) -> Column:
    def replace(character: Column, position: Column) -> Column:
        matched_alphabets = (
            when(character.rlike(pattern), letters) for pattern, letters in alphabets
        )
        alphabet = coalesce(*matched_alphabets, character)
        return substring(
            alphabet, _seeded_index(seed, position, length(alphabet)) + 1, 1
        )

    return _map_characters(text, replace)


def _ipv4_surrogate(address: Column, seed: Column, allow_any_width: Column) -> Column:
    """Generate an IPv4 surrogate, preserving each octet's digit count unless ``allow_any_width``."""

    def replace(octet: Column, position: Column) -> Column:
        return (
            when(allow_any_width, _seeded_index(seed, position, 256))
            .when(length(octet) == 1, 1 + _seeded_index(seed, position, 9))
            .when(length(octet) == 2, 10 + _seeded_index(seed, position, 90))
            .otherwise(100 + _seeded_index(seed, position, 155))
        ).cast("string")

    return array_join(transform(split(address, r"\."), replace), ".")


def _ipv6_surrogate(address: Column, seed: Column, allow_any_width: Column) -> Column:
    """Generate an IPv6 surrogate with the same digit/letter/colon layout unless ``allow_any_width``."""
    suffix = when(allow_any_width, "::0000:0000:0000:0000").otherwise(
        substr(address, lit(5))
    )
    return concat(substring(address, 1, 4), _scramble_text(suffix, seed, _HEX_DIGITS))


def _iban_surrogate(iban: Column, seed: Column) -> Column:
    """Generate an IBAN surrogate with the same country code and a valid mod-97 checksum."""

    def update_remainder(acc: Column, character: Column) -> Column:
        return concat(acc.cast("string"), conv(character, 36, 10)).cast("int") % 97

    country = substring(iban, 1, 2)
    account = _scramble_text(substr(iban, lit(5)), seed, _DIGITS)
    remainder = aggregate(
        split(concat(account, country, lit("00")), ""), lit(0), update_remainder
    )
    return concat(country, lpad((98 - remainder).cast("string"), 2, "0"), account)


def _append_luhn_digit(digits: Column) -> Column:
    """Append the Luhn check digit."""

    def luhn_term(digit: Column, position: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(position % 2 == 0, doubled).otherwise(digit).cast("int")

    terms = transform(split(reverse(digits), ""), luhn_term)
    total = aggregate(terms, lit(0), lambda acc, term: acc + term)
    return concat(digits, pmod(-total, 10).cast("string"))


def _match_case(template: Column, text: Column) -> Column:
    def replace(character: Column, position: Column) -> Column:
        is_upper = substring(template, position + 1, 1).rlike(r"\p{Lu}")
        return when(is_upper, upper(character)).otherwise(character)

    return _map_characters(text, replace)


def _replace_trailing_digits(mention: Column, digits: Column) -> Column:
    def replace(character: Column, position: Column) -> Column:
        digits_remaining = regexp_count(substr(mention, position + 1), lit(r"\d"))
        should_replace = character.rlike(r"\d") & (digits_remaining <= length(digits))
        return when(should_replace, substring(digits, -digits_remaining, 1)).otherwise(
            character
        )

    return _map_characters(mention, replace)

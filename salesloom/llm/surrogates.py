"""Keyed stand-ins for personal data that keep its type, gender, script and format. Built-in functions only."""

import hmac
from collections.abc import Sequence
from string import digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesloom.llm.entities import (
    CASE_INSENSITIVE_KINDS,
    GIVEN_NAMES,
    SEPARATOR_INSENSITIVE_KINDS,
    STREET_WORDS,
)


def _block(first: str, count: int, step: int = 1) -> str:
    return "".join(chr(ord(first) + step * index) for index in range(count))


# Classes of characters, and the alphabet from which a stand-in for each is drawn. The first that fits applies.
# Vowels stay vowels, so that words can still be pronounced.
_ALPHABETS = (
    (r"\p{N}", digits),
    ("[aeiouà-æè-ïò-öø-ü]", "aeiou"),
    ("[AEIOU]", "AEIOU"),
    ("[A-Z]", "BCDFGHJKLMNPRSTVWZ"),
    ("[аеёиоуыэюя]", "аеиоуя"),
    (r"\p{IsCyrillic}", "бвгдзклмнпрстф"),
    ("[αάεέηήιίοόυύωώ]", "αεηιου"),
    (r"\p{IsGreek}", "βγδθκλμνπρτφχ"),
    (r"\p{IsArabic}", _block("ت", 17)),
    (r"\p{IsHebrew}", _block("א", 10)),
    (r"\p{IsDevanagari}", _block("क", 20)),
    (r"\p{IsThai}", _block("ก", 35)),
    (r"\p{IsHiragana}", _block("か", 24)),
    (r"\p{IsKatakana}", _block("カ", 24)),
    (r"\p{IsHangul}", _block("가", 100, 28)),
    (r"\p{IsHan}", _block("一", 200)),
    (r"\p{L}", "bcdfghjklmnprstvwz"),
)
_HEX_ALPHABETS = (("[0-9]", digits), ("[a-f]", "abcdef"), ("[A-F]", "ABCDEF"))
# A house number never begins with a zero.
_ADDRESS_ALPHABETS = (("[1-9]", digits[1:]), *_ALPHABETS)

# Endings of Slavic, Greek and Icelandic surnames that show the bearer's gender.
_GENDERED_ENDING = (
    r"(?<=..)(?:[ое]ва?|ина?|ская|ский|[oe]va?|ová|sk[ia]|ος|ου|ης|dóttir|sson)\z"
)
# The lowest value of an address's octet and the number of values, by its number of digits.
_OCTET_RANGES = {1: (0, 10), 2: (10, 90), 3: (100, 156)}


def surrogate(kind: Column, identity: Column, seed: Column, key: str) -> Column:
    """A stand-in for an entity's ``identity``, drawn from a ``seed`` that only the holder of the key can compute."""
    is_hex = (kind == "ipv6") | (kind == "secret") & identity.rlike(
        r"\A[0-9A-Fa-f-]+\z"
    )
    ending = F.regexp_extract(identity, _GENDERED_ENDING, 0)
    stem = F.regexp_replace(identity, _GENDERED_ENDING, "")
    return (
        F.when(kind == "given_name", _substitute_given_name(identity, key))
        .when(
            kind == "surname",
            F.concat(_randomise_characters(stem, seed, _ALPHABETS), ending),
        )
        .when(kind == "address", _randomise_address(identity, seed))
        .when(kind == "ipv4", _randomise_octets(identity, seed))
        .when(kind == "card", _randomise_card(identity, seed))
        .when(kind == "iban", _randomise_iban(identity, seed))
        .when(is_hex, _randomise_characters(identity, seed, _HEX_ALPHABETS))
        .otherwise(_randomise_characters(identity, seed, _ALPHABETS))
    )


def derive_keyed_seed(key: str, *parts: Column) -> Column:
    """SHA-256 of the parts, nested under two values derived from the key. Query plans show those, not the key."""
    inner, outer = (
        hmac.digest(key.encode(), label, "sha256").hex()
        for label in (b"inner", b"outer")
    )
    return F.sha2(
        F.concat(F.lit(outer), F.sha2(F.concat_ws("\n", F.lit(inner), *parts), 256)),
        256,
    )


def match_formatting(kind: Column, value: Column, stand_in: Column) -> Column:
    """Write a stand-in with the separators or capitals of the ``value`` that it replaces."""
    characters = _split_characters(stand_in)
    spaced = F.zip_with(
        F.split(value, "[A-Z0-9]"),
        characters,
        lambda gap, new: F.concat_ws("", gap, new),
    )
    cased = F.zip_with(
        _split_characters(value),
        characters,
        lambda old, new: F.when(
            (old != F.lower(old)) | (value == F.upper(value)), F.upper(new)
        ).otherwise(new),
    )
    spelled = (
        F.when(kind.isin(*SEPARATOR_INSENSITIVE_KINDS), spaced)
        .when(kind.isin(*CASE_INSENSITIVE_KINDS), cased)
        .otherwise(characters)
    )
    return F.array_join(spelled, "")


def _substitute_given_name(name: Column, key: str) -> Column:
    """The next name in a keyed cycle through those of the same gender and script, so no two get the same one."""
    old, new = [], []
    for names in GIVEN_NAMES.values():
        cycle = sorted(
            names, key=lambda given: hmac.digest(key.encode(), given.encode(), "sha256")
        )
        old += cycle
        new += cycle[1:] + cycle[:1]
    old_names, new_names = (
        F.split(F.lit(" ".join(names).lower()), " ") for names in (old, new)
    )
    return F.map_from_arrays(old_names, new_names)[name]


def _randomise_characters(
    value: Column, seed: Column, alphabets: Sequence[tuple[str, str]]
) -> Column:
    """Replace each character by one of its class. Characters of no class stay."""

    def redraw(character: Column, position: Column) -> Column:
        alphabet = F.coalesce(
            *(F.when(character.rlike(fits), letters) for fits, letters in alphabets),
            character
        )
        return F.substr(
            alphabet, _hash_to_index(seed, position, F.length(alphabet)) + 1, F.lit(1)
        )

    return F.array_join(F.transform(_split_characters(value), redraw), "")


def _randomise_address(address: Column, seed: Column) -> Column:
    """Give the house a new number and the street a new name, and keep the kind of street."""

    def redraw(part: Column, position: Column) -> Column:
        return _randomise_characters(
            part, F.xxhash64(seed, position), _ADDRESS_ALPHABETS
        )

    parts = F.transform(F.split(address, STREET_WORDS), redraw)
    kept = F.regexp_extract_all(address, F.lit(STREET_WORDS), 0)
    return F.array_join(
        F.zip_with(parts, kept, lambda part, word: F.concat_ws("", part, word)), ""
    )


def _randomise_octets(address: Column, seed: Column) -> Column:
    def redraw(octet: Column, position: Column) -> Column:
        choices = (
            F.when(
                F.length(octet) == length,
                lowest + _hash_to_index(seed, position, F.lit(count)),
            )
            for length, (lowest, count) in _OCTET_RANGES.items()
        )
        return F.coalesce(*choices).cast("string")

    return F.array_join(F.transform(F.split(address, r"\."), redraw), ".")


def _randomise_card(number: Column, seed: Column) -> Column:
    """Keep the network's digit, and end so that the new number passes the Luhn check if the old one did."""
    middle = _randomise_characters(
        F.substr(number, F.lit(2), F.length(number) - 2), seed, _HEX_ALPHABETS
    )
    body = F.concat(F.left(number, F.lit(1)), middle)
    return F.concat(
        body,
        F.pmod(
            _luhn_sum(number) - _luhn_sum(F.concat(body, F.lit("0"))), F.lit(10)
        ).cast("string"),
    )


def _luhn_sum(number: Column) -> Column:
    def weigh(digit: Column, position: Column) -> Column:
        return (
            F.when(position % 2 == 1, F.translate(digit, digits, "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    return F.aggregate(
        F.transform(_split_characters(F.reverse(number)), weigh),
        F.lit(0),
        lambda total, term: total + term,
    )


def _randomise_iban(number: Column, seed: Column) -> Column:
    """Keep the country, and give the new account valid check digits."""

    def append(remainder: Column, character: Column) -> Column:
        return (
            F.concat(remainder.cast("string"), F.conv(character, 36, 10)).cast("int")
            % 97
        )

    country = F.left(number, F.lit(2))
    account = _randomise_characters(F.substr(number, F.lit(5)), seed, _ALPHABETS[:4])
    check = 98 - F.aggregate(
        _split_characters(F.concat(account, country, F.lit("00"))), F.lit(0), append
    )
    return F.concat(country, F.lpad(check.cast("string"), 2, "0"), account)


def _hash_to_index(seed: Column, position: Column, count: Column) -> Column:
    return F.pmod(F.xxhash64(seed, position), count).cast("int")


def _split_characters(text: Column) -> Column:
    return F.array_remove(F.split(text, ""), "")

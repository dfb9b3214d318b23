"""Column functions that generate format-preserving replacement values.

`seed` is a secret string, unique to each entity and attempt, that determines all pseudorandom choices.
"""

from __future__ import annotations

import hashlib
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pairs of character class and replacement alphabet; the first matching class is used. Vowels and
# consonants are separate classes where the script has them, so generated names are pronounceable.
ALPHABETS = (
    (r"\p{N}", string.digits),
    ("[aeiouà-æè-ïò-öø-ü]", "aeiou"),
    ("[аеёиоуыэюяєії]", "аеиоу"),
    (r"\p{IsCyrillic}", "бвгдзклмнпрстфх"),
    ("[αάεέηήιίοόυύωώ]", "αεηιο"),
    (r"\p{IsGreek}", "βγδθκλμνπρτφχ"),
    (r"\p{IsArabic}", "ابتجحدرزسعفقكلمنهوي"),
    (r"\p{IsHebrew}", "אבגדהוזחטילסעקרשת"),
    (r"[\p{IsDevanagari}&&\p{L}]", "कगचजतदनपबमयरलवसह"),
    (r"\p{IsHan}", "一人大小山川天月水火木金林田石花"),
    (r"\p{IsHiragana}", "あいうえおかきくけこさしすせそ"),
    (r"\p{IsKatakana}", "アイウエオカキクケコサシスセソ"),
    (r"\p{IsHangul}", "가나다라마바사아자차카타파하"),
    (r"\p{L}", "bcdfghjklmnprstvwz"),
)
HEX_DIGITS = "0123456789abcdef"


def keyed_hash(key: str, message: Column) -> Column:
    """Return the hex HMAC-SHA-256 of `message`, using the SHA-256 digest of `key` as the HMAC key."""
    padded_key = hashlib.sha256(key.encode()).digest().ljust(64, b"\0")
    inner, outer = (
        F.lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    return F.sha2(
        F.concat(outer, F.unhex(F.sha2(F.concat(inner, message.cast("binary")), 256))),
        256,
    )


def scramble(value: Column, seed: Column) -> Column:
    """Replace each letter and digit with a pseudorandom lowercase character of the same class."""

    def replace(character: Column, position: Column) -> Column:
        alphabet = F.coalesce(
            *[
                F.when(character.rlike(pattern), letters)
                for pattern, letters in ALPHABETS
            ],
            character,
        )
        return _pick_character(alphabet, seed, position)

    return _map_characters(F.lower(value), replace)


def scramble_code(value: Column, seed: Column) -> Column:
    """Like `scramble`, but hexadecimal values remain hexadecimal."""

    def replace(character: Column, position: Column) -> Column:
        return F.when(character.isin(":", "-"), character).otherwise(
            _pick_character(F.lit(HEX_DIGITS), seed, position)
        )

    return F.when(
        value.rlike(r"^[\p{XDigit}:-]+$"), _map_characters(value, replace)
    ).otherwise(scramble(value, seed))


def generate_card_number(digits: Column, seed: Column) -> Column:
    """Generate a card number with the same network and length and a valid Luhn check digit."""
    payload = F.concat(
        F.left(digits, F.lit(2)), scramble(F.substr(digits, F.lit(4)), seed)
    )
    return F.concat(
        payload,
        F.pmod(-luhn_sum(F.concat(payload, F.lit("0"))), F.lit(10)).cast("string"),
    )


def generate_iban(iban: Column, seed: Column) -> Column:
    """Generate an IBAN with the same country and format and valid check digits."""
    country = F.left(iban, F.lit(2))
    bban = scramble(F.substr(iban, F.lit(5)), seed)
    check_digits = 98 - iban_remainder(F.concat(country, F.lit("00"), bban))
    return F.concat(country, F.lpad(check_digits.cast("string"), 2, "0"), bban)


def generate_ipv4_address(address: Column, seed: Column, keep_widths: bool) -> Column:
    """Generate an IPv4 address, preserving each octet's digit count if `keep_widths` is set."""

    def replace(octet: Column, position: Column) -> Column:
        width = F.length(octet) if keep_widths else F.lit(0)
        min_value = F.lit([1, 1, 10, 100])[width]
        n_values = F.lit([254, 9, 90, 155])[width]
        return (min_value + F.pmod(F.xxhash64(seed, position), n_values)).cast("string")

    return F.array_join(F.transform(F.split(address, r"\."), replace), ".")


def match_case(value: Column, template: Column) -> Column:
    """Uppercase `value` wherever `template` is uppercase; extra characters follow the template's last character."""

    def apply_case(character: Column, position: Column) -> Column:
        is_upper = F.substr(
            template, F.least(position + 1, F.length(template)), F.lit(1)
        ).rlike(r"\p{Lu}")
        return F.when(is_upper, F.upper(character)).otherwise(character)

    return _map_characters(value, apply_case)


def match_format(value: Column, template: Column) -> Column:
    """Overwrite the trailing digits and uppercase letters of `template` with `value`, preserving punctuation."""
    old = strip_punctuation(template)
    new = F.concat(F.left(old, F.length(old) - F.length(value)), F.upper(value))
    parts = F.zip_with(
        F.split(template, "[0-9A-Z]"),
        F.split(new, ""),
        lambda sep, char: F.concat_ws("", sep, char),
    )
    return F.array_join(parts, "")


def strip_punctuation(number: Column) -> Column:
    """Remove everything except ASCII digits and uppercase letters."""
    return F.regexp_replace(number, "[^0-9A-Z]", "")


def luhn_sum(digits: Column) -> Column:
    def apply_weight(digit: Column, position: Column) -> Column:
        doubled = F.translate(digit, string.digits, "0246813579")
        return F.when(position % 2 == 1, doubled).otherwise(digit).try_cast("int")

    return F.aggregate(
        F.transform(F.split(F.reverse(digits), ""), apply_weight),
        F.lit(0),
        lambda acc, x: acc + x,
    )


def iban_remainder(iban: Column) -> Column:
    """Compute the mod-97 checksum, which is 1 for a valid IBAN."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).try_cast("int")
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    return F.aggregate(
        F.split(F.concat(F.substr(iban, F.lit(5)), F.left(iban, F.lit(4))), ""),
        F.lit(0),
        update_remainder,
    )


def _pick_character(alphabet: Column, seed: Column, position: Column) -> Column:
    return F.substr(
        alphabet,
        F.pmod(F.xxhash64(seed, position), F.length(alphabet)).cast("int") + 1,
        F.lit(1),
    )


def _map_characters(value: Column, func) -> Column:
    return F.array_join(F.transform(F.split(value, ""), func), "")

"""Checksum and format validators that distinguish real identifiers from other digit sequences."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    conv,
    forall,
    length,
    lit,
    regexp_replace,
    replace,
    reverse,
    split,
    transform,
    when,
)

# Luhn lookup table: entry d is the digit sum of 2 * d.
_LUHN_DOUBLED_DIGITS = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]


def extract_digits(value: Column) -> Column:
    """Return only the ASCII digits of ``value``."""
    return regexp_replace(value, "[^0-9]+", "")


def is_card_number(value: Column) -> Column:
    """Return whether ``value`` has 13 to 19 digits that pass the Luhn check."""

    def to_luhn_term(character: Column, index: Column) -> Column:
        digit = F.ascii(character) - ord("0")
        return when(index % 2 == 0, digit).otherwise(lit(_LUHN_DOUBLED_DIGITS)[digit])

    luhn_terms = transform(
        _split_characters(reverse(extract_digits(value))), to_luhn_term
    )
    checksum_valid = (
        aggregate(luhn_terms, lit(0), lambda acc, term: acc + term) % 10 == 0
    )
    return when(
        length(extract_digits(value)).between(13, 19), checksum_valid
    ).otherwise(False)


def is_phone_number(value: Column) -> Column:
    """Return whether ``value`` has 9 to 15 digits."""
    return length(extract_digits(value)).between(9, 15)


def is_ip_address(value: Column) -> Column:
    """Return whether every dot-separated octet of ``value`` is at most 255."""
    return forall(split(value, r"\."), lambda octet: octet.try_cast("double") <= 255)


def is_iban(value: Column) -> Column:
    """Return whether ``value`` is an IBAN with a valid mod-97 checksum."""

    def update_remainder(acc: Column, character: Column) -> Column:
        char_value = conv(character, 36, 10).cast("int")
        return (acc * when(char_value < 10, 10).otherwise(100) + char_value) % 97

    compact = replace(value, lit(" "))
    rotated = regexp_replace(compact, "^(....)(.*)", "$2$1")
    checksum_valid = (
        aggregate(_split_characters(rotated), lit(0), update_remainder) == 1
    )
    return when(
        compact.rlike("^[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}$"), checksum_valid
    ).otherwise(False)


def _split_characters(value: Column) -> Column:
    return split(value, "")

"""Column expressions for cleaning client-reported free text."""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property. Spark's default trim removes only U+0020.
WHITE_SPACE = "\t\n\v\f\r " + "".join(
    map(
        chr,
        [
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ],
    )
)

# Unicode combining diacritical mark blocks, and the upper code point bound of the scripts that use them.
_ACCENTS = r"[\u0300-\u036F\u1AB0-\u1AFF\u1DC0-\u1DFF\uFE20-\uFE2F]"
_END_OF_ACCENTED_LETTERS = 0x2000


def trim_space(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.trim(text, F.lit(WHITE_SPACE))


def trim_trailing_space(text: Column | str) -> Column:
    """Trim trailing Unicode whitespace."""
    return F.rtrim(text, F.lit(WHITE_SPACE))


def or_blank(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def lower_or_blank(text: Column | str) -> Column:
    """Lowercase the text, replacing null with an empty string."""
    return F.lower(or_blank(text))


def null_if_blank(text: Column | str) -> Column:
    """Replace empty strings with null so that counts and sketches skip them."""
    return F.nullif(text, F.lit(""))


def leading_int(text: Column | str) -> Column:
    """Parse leading ASCII digits as a 32-bit integer, or return null if there are none or they overflow."""
    return F.regexp_substr(text, F.lit("^[0-9]+")).try_cast("int")


def collation_key(text: Column | str) -> Column:
    """Build a case- and accent-insensitive grouping key.

    Ligatures, full-width letters, hiragana and katakana, and whitespace variants remain distinct.
    """
    letters = (
        chr(code_point)
        for code_point in range(_END_OF_ACCENTED_LETTERS)
        if chr(code_point).islower()
    )
    base_letters = {
        letter: re.sub(_ACCENTS, "", unicodedata.normalize("NFD", letter))
        for letter in letters
    }
    # Uppercase sigma has two lowercase forms.
    base_letters = {
        letter: base
        for letter, base in base_letters.items()
        if base != letter and len(base) == 1
    } | {"ς": "σ"}
    folded = F.translate(
        F.regexp_replace(F.lower(text), _ACCENTS, ""),
        "".join(base_letters),
        "".join(base_letters.values()),
    )
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        folded
    )


def ipv4_network(address: Column | str, num_octets: int) -> Column:
    """Return the first ``num_octets`` octets of a dotted IPv4 address, or null for any other text."""
    is_ipv4 = F.regexp_like(address, F.lit(r"^[0-9]{1,3}(\.[0-9]{1,3}){3}\z"))
    return F.when(is_ipv4, F.substring_index(address, ".", num_octets))

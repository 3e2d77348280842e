"""Transliterate text in any script to lowercase ASCII, using built-in functions only.

Identical words get the same readable romanization so they can be counted. Each character is mapped
through a constant lookup table. For context-dependent characters, the table emits an uppercase
marker that regex rules resolve afterwards:

``A``  the inherent vowel of a Devanagari consonant, dropped at the end of a word;
``X``  removes the preceding vowel (vowel signs, the virama, small kana);
``Q``  doubles the following consonant (the small tsu).
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Collection, Mapping
from functools import reduce

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from skyreckon.functions import alphabets
from skyreckon.functions.columns import let
from skyreckon.functions.text import ASCII_SPELLINGS, is_ascii

_LETTERS = {
    **ASCII_SPELLINGS,
    **alphabets.LATIN,
    **alphabets.GREEK,
    **alphabets.CYRILLIC,
    **alphabets.ARMENIAN,
    **alphabets.GEORGIAN,
    **alphabets.HEBREW,
    **alphabets.ARABIC,
    **alphabets.THAI,
    **alphabets.HANGUL,
    **alphabets.DEVANAGARI_VOWELS,
    **{
        letter: f"{latin}A" for letter, latin in alphabets.DEVANAGARI_CONSONANTS.items()
    },
    **{sign: f"X{latin}" for sign, latin in alphabets.DEVANAGARI_SIGNS.items()},
}
# Five Thai vowels are written before their consonant but pronounced after it.
_THAI_REORDER_RULE = ("([เ-ไ])([ก-ฮ])", "$2$1")
_MARKER_RULES = (
    ("(sh|ch|j)iXy", "$1"),
    ("(?<=[a-z&&[^aeiou]])[Aaeiou]X|X", ""),
    ("A(?![a-z])", ""),
    ("A", "a"),
    ("Q(?=ch)", "t"),
    ("Q(?=([a-z&&[^aeiou]])?)", "$1"),
)


def transliterate(lowered: Column, char_map: Mapping[str, str]) -> Column:
    """Transliterate lowercase text. Every non-ASCII character must be in ``char_map``."""
    # Map characters to consecutive code points, skipping surrogates, to index the lookup table.
    code_points = [
        n if n < 0xD800 else n + 0x800 for n in range(128, 128 + len(char_map))
    ]
    replacements = dict(zip(code_points, char_map.values())) | {
        n: chr(n) for n in range(128)
    }
    lookup = _json_literal(
        [replacements.get(n) for n in range(max(replacements) + 1)], "array<string>"
    )

    def romanize(text: Column) -> Column:
        reordered = F.regexp_replace(
            _compose_marks(text, char_map), *_THAI_REORDER_RULE
        )
        encoded = F.translate(
            reordered, "".join(char_map), "".join(map(chr, code_points))
        )
        parts = F.transform(
            F.split(encoded, ""), lambda char: F.get(lookup, F.ascii(char))
        )
        with_markers = F.array_join(parts, "")
        resolved = reduce(
            lambda acc, rule: F.regexp_replace(acc, *rule), _MARKER_RULES, with_markers
        )
        return F.when(is_ascii(text), text).otherwise(resolved)

    return let(lowered, romanize)


def build_transliteration_map(
    spark: SparkSession, characters: Collection[str]
) -> dict[str, str]:
    """Map each non-ASCII character, and each NFC composition of two of them, to ASCII.

    Letters missing from the library's tables, including Han, fall back to ICU, which ships with
    Spark. Letters ICU cannot romanize are written as their code point, so a word in any script
    remains one token. Symbols become a space; accents and invisible marks are removed.
    """
    marks = [mark for mark in characters if unicodedata.combining(mark)]
    composed = {
        unicodedata.normalize("NFC", base + mark)
        for base in characters
        for mark in marks
    }
    char_map = {
        char: _transliterate_char(char)
        for char in sorted({*characters, *composed})
        if len(char) == 1
    }
    unmapped = sorted(
        {
            char
            for replacement in char_map.values()
            for char in replacement
            if not char.isascii()
        }
    )
    fallback_map = str.maketrans(
        dict(zip(unmapped, _lookup_romanizations(spark, unmapped)))
    )
    return {
        char: replacement.translate(fallback_map)
        for char, replacement in char_map.items()
    }


def _transliterate_char(character: str) -> str:
    """Transliterate one character, returning unmapped letters unchanged."""
    if character.isascii() or character in _LETTERS:
        return _LETTERS.get(character, character)
    category = unicodedata.category(character)
    name = unicodedata.name(character, "").lower()
    if name.startswith(("hiragana letter", "katakana letter")):
        syllable = name.split()[-1]
        if "small" in name:
            return "Q" if syllable == "tu" else f"X{syllable}"
        return alphabets.HEPBURN.get(syllable, syllable)
    if (decomposed := unicodedata.normalize("NFKD", character)) != character:
        return "".join(map(_transliterate_char, decomposed.lower()))
    if category == "Nd":
        return str(unicodedata.digit(character))
    if category[0] == "M" or category in ("Cf", "Lm"):
        return "" if "vowel sign" not in name else character
    return character if category[0] == "L" else " "


def _lookup_romanizations(spark: SparkSession, letters: list[str]) -> list[str]:
    if not letters:
        return []
    transliterator = spark._jvm.com.ibm.icu.text.Transliterator.getInstance(
        "Any-Latin; Latin-ASCII; Lower"
    )
    lines = transliterator.transliterate("\n".join(letters)).split("\n")
    cleaned = (
        "".join(char for char in line if char.isascii() and char.isalnum())
        for line in lines
    )
    return [
        latin or f"u{ord(letter):x}"
        for letter, latin in zip(letters, cleaned, strict=True)
    ]


def _compose_marks(text: Column, char_map: Mapping[str, str]) -> Column:
    """Compose a letter and combining mark if that changes the romanization, as in й or ガ."""
    compositions = [
        {"parts": decomposed, "letter": letter}
        for letter in char_map
        if _transliterate_char(letter)
        != "".join(
            map(_transliterate_char, decomposed := unicodedata.normalize("NFD", letter))
        )
    ]
    rules = _json_literal(compositions, "array<struct<parts: string, letter: string>>")
    composed = F.aggregate(
        rules, text, lambda acc, x: F.replace(acc, x["parts"], x["letter"])
    )
    return F.when(text.rlike(r"\p{Mn}"), composed).otherwise(text)


def _json_literal(values: list, schema: str) -> Column:
    return F.from_json(F.lit(json.dumps(values)), schema)

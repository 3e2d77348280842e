"""Column expressions for text normalisation and tokenization."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyreckon.functions.columns import let, quoted

# ASCII replacements for typographic quotes and letters without a canonical decomposition.
ASCII_SPELLINGS = {
    "ß": "ss",
    "æ": "ae",
    "œ": "oe",
    "ø": "o",
    "‘": "'",
    "’": "'",
    "“": '"',
    "”": '"',
}


@cache
def _build_accent_mapping() -> tuple[str, str]:
    """Build ``translate`` arguments that strip accents using Unicode canonical decomposition."""
    mapping = {old: new for old, new in ASCII_SPELLINGS.items() if len(new) == 1}
    for character in map(chr, range(0x80, 0x3000)):
        base = unicodedata.normalize("NFD", character)[0]
        if (
            base != character
            and not base.isupper()
            and (base.isascii() or base in ASCII_SPELLINGS)
        ):
            mapping[character] = mapping.get(base, base)
    return "".join(mapping), "".join(mapping.values())


def is_ascii(text: Column) -> Column:
    return F.octet_length(text) == F.length(text)


def fold_to_ascii(text: Column) -> Column:
    """Lowercase, strip accents, expand ligatures and replace remaining non-ASCII with spaces."""

    def fold(lowered: Column) -> Column:
        folded = F.translate(
            F.regexp_replace(lowered, r"\p{M}", ""), *_build_accent_mapping()
        )
        for letter, replacement in ASCII_SPELLINGS.items():
            if len(replacement) > 1:
                folded = F.replace(folded, F.lit(letter), F.lit(replacement))
        folded = F.regexp_replace(folded, r"[^\x00-\x7f]", " ")
        return F.when(is_ascii(lowered), lowered).otherwise(folded)

    return let(F.lower(text), fold)


def rewrite(
    text: Column, pattern: str, replacement: str = " ", clue: str | None = None
) -> Column:
    """Replace every match of ``pattern``.

    ``clue`` is a prefilter: a literal substring that every match contains. Rows without it skip
    the regex, which speeds up patterns that have no literal prefix.
    """
    if clue is None:
        return F.regexp_replace(text, pattern, replacement)

    def replace_if_present(value: Column) -> Column:
        replaced = F.regexp_replace(value, pattern, replacement)
        return F.when(value.contains(clue), replaced).otherwise(value)

    return let(text, replace_if_present)


def scrub_text(text: Column) -> Column:
    """Remove URLs and email addresses, then keep ``[a-z0-9]`` runs separated by single spaces."""
    text = rewrite(text, r"https?://\S+")
    # Anchor at the start of a token to keep the search linear in the token's length.
    text = rewrite(text, r"(?<!\S)\S+@\S+", clue="@")
    return F.trim(rewrite(text, r"[^a-z0-9]+"))


def split_words(col_name: str, stop_words: Iterable[str]) -> Column:
    """Split scrubbed text into words, in order, dropping single characters and stop words."""
    valid_stop_words = sorted(
        {word for word in stop_words if re.fullmatch("[a-z0-9]{2,}", word)}
    )
    excluded_sql = ", ".join(f"'{word}'" for word in ["", *valid_stop_words])
    return F.expr(
        f"filter(split({quoted(col_name)}, ' '), w -> octet_length(w) > 1 AND w NOT IN ({excluded_sql}))"
    )


def make_bigrams(words: Column, separator: str = " ") -> Column:
    """Build bigrams by joining adjacent words with ``separator``."""

    def join_adjacent(tokens: Column) -> Column:
        next_tokens = F.slice(tokens, 2, F.size(tokens))
        return F.transform(
            next_tokens,
            lambda word, i: F.concat(F.get(tokens, i), F.lit(separator), word),
        )

    return let(words, join_adjacent)


def count_term_occurrences(terms: Column) -> Column:
    """Count each distinct term in an array, returning structs of ``term`` and ``occurrences``."""

    def run_length_encode(sorted_terms: Column) -> Column:
        def build_term_counts(starts: Column) -> Column:
            ends = F.slice(
                F.array_append(starts, F.size(sorted_terms)), 2, F.size(starts)
            )
            return F.zip_with(
                starts,
                ends,
                lambda start, end: F.struct(
                    F.get(sorted_terms, start).alias("term"),
                    (end - start).alias("occurrences"),
                ),
            )

        run_starts = F.transform(
            sorted_terms,
            lambda term, i: F.when(~F.equal_null(term, F.get(sorted_terms, i - 1)), i),
        )
        return let(F.filter(run_starts, F.isnotnull), build_term_counts)

    return let(F.sort_array(terms), run_length_encode)

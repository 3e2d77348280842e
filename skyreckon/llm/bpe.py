"""Byte-level BPE encoding and decoding using a tokenization automaton.

The merges in a ``tokenizer.json`` file are compiled once on the driver, and the automaton is
shipped with the tasks. Each task pre-tokenizes its texts into words, encodes each distinct word
with the automaton, and concatenates the token ids. Decoding concatenates the bytes of each token.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers

from skyreckon.functions.columns import quoted, require_columns
from skyreckon.llm import ragged
from skyreckon.llm.bpe_automaton import TokenAutomaton
from skyreckon.llm.frames import add_columns_from_text, column

_OTHER, _LETTER, _NUMBER, _BLANK = range(4)
# Contraction suffixes that, with their leading apostrophe, are split off as a separate word.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_ID_BATCH_SIZE = 1 << 20


def encode(
    df: DataFrame,
    tokenizer_file: str,
    text_col: str = "text",
    into: str = "ids",
    verify: bool = False,
) -> DataFrame:
    """Add a column of token ids, without inserting special tokens, truncating or padding.

    Special token strings in the text map to their ids. Null and empty texts produce no ids,
    duplicate rows are encoded identically, and empty input gives empty output. With ``verify``, the
    ids are decoded in the same pass, and ``lossless`` flags whether the text round-trips.
    """
    require_columns(df, [text_col])
    encoder = load_encoder(tokenizer_file)

    def encode_batch(texts: pa.Array) -> Iterator[pa.Array]:
        yield (token_ids := encoder.encode(texts))
        if verify:
            yield pc.equal(decode_token_ids(token_ids, encoder.labels), texts)

    schema = f"{quoted(into)} array<int>" + (", lossless boolean" if verify else "")
    return add_columns_from_text(df, text_col, encode_batch, schema, 4 << 20)


def decode(
    df: DataFrame, tokenizer_file: str, ids_col: str = "ids", into: str = "decoded"
) -> DataFrame:
    """Add a column with the text decoded from each row's token ids, including special tokens.

    A null or empty list decodes to an empty string, null and unknown ids are skipped, and invalid
    UTF-8 is replaced with U+FFFD. Long lists are never truncated, duplicate rows are decoded
    identically, and empty input gives empty output.
    """
    require_columns(df, [ids_col])
    labels = load_encoder(tokenizer_file).labels

    def decode_batch(token_ids: pa.Array) -> pa.Array:
        return decode_token_ids(token_ids, labels)

    return df.withColumn(into, F.arrow_udf(decode_batch, "string")(column(ids_col)))


def encode_and_decode(
    df: DataFrame, tokenizer_file: str, text_col: str = "text"
) -> DataFrame:
    """Add ``packed_ids`` and the round-tripped ``decoded`` text in a single pass through Python.

    The ids match :func:`encode`, including edge cases, and are packed as little-endian unsigned
    32-bit integers, the format that training jobs read.
    """
    require_columns(df, [text_col])
    encoder = load_encoder(tokenizer_file)

    def round_trip_batch(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        token_ids = encoder.encode(texts)
        packed = ragged.to_binary(
            token_ids.values.to_numpy().astype("<u4"), token_ids.offsets.to_numpy()
        )
        return packed, decode_token_ids(token_ids, encoder.labels)

    return add_columns_from_text(
        df, text_col, round_trip_batch, "packed_ids binary, decoded string", 4 << 20
    )


def decode_token_ids(token_ids: pa.ListArray, labels: pa.Array) -> pa.Array:
    """Concatenate the token bytes for each list of ids and decode them as UTF-8."""
    offsets = ragged.lengths_to_offsets(
        token_ids.value_lengths().fill_null(0).to_numpy()
    )
    texts = [pa.array([], pa.string())]
    for rows in ragged.iter_row_chunks(offsets, _ID_BATCH_SIZE):
        ids = token_ids[rows].flatten()
        in_vocab = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(labels)))
        data, byte_offsets = ragged.from_arrow(
            labels.take(pc.if_else(in_vocab, ids, None))
        )
        row_offsets = offsets[rows.start : rows.stop + 1]
        row_bytes = ragged.to_binary(
            data, byte_offsets[row_offsets - row_offsets[0]]
        ).to_pylist()
        texts.append(
            pa.array([text.decode(errors="replace") for text in row_bytes], pa.string())
        )
    return pa.concat_arrays(texts)


@dataclass
class Encoder:
    """A compiled tokenizer. ``labels`` maps every id to its bytes, including special tokens."""

    automaton: TokenAutomaton
    labels: pa.Array
    special: dict[bytes, int]
    classes: np.ndarray
    separable: np.ndarray

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = ragged.from_arrow(texts)
        data, offsets, special_positions, special_rows, special_ids = (
            self._without_special(data, offsets)
        )
        is_split = self._word_starts(data, np.concatenate([offsets, special_positions]))
        # Break up long runs of noisy text. No token spans these splits, so the output is unchanged.
        is_split[1:-1] |= self.separable[ragged.byte_pair_indices(data)]
        splits = np.flatnonzero(is_split)

        words, word_indices = ragged.dictionary_encode_segments(data, splits)
        tokens, token_offsets = self.automaton.encode(*ragged.from_arrow(words))
        ids_per_word = pa.ListArray.from_arrays(token_offsets, tokens).take(
            word_indices
        )
        ids = ids_per_word.values.to_numpy()
        id_offsets = ids_per_word.offsets.to_numpy()
        ids = np.insert(
            ids, id_offsets[splits.searchsorted(special_positions)], special_ids
        )
        special_offsets = ragged.lengths_to_offsets(
            np.bincount(special_rows, minlength=len(texts))
        )
        return pa.ListArray.from_arrays(
            id_offsets[splits.searchsorted(offsets)] + special_offsets, ids
        )

    def _without_special(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Strip special tokens from the texts, also returning each one's new position, row and id."""
        pattern = re.compile(
            b"|".join(map(re.escape, sorted(self.special, key=len, reverse=True)))
        )
        if not self.special or not pattern.search(data):
            return data, offsets, *np.zeros((3, 0), np.int64)
        matches = [
            (match.start(), len(match[0]), row, self.special[bytes(match[0])])
            for row in range(len(offsets) - 1)
            for match in pattern.finditer(
                memoryview(data), offsets[row], offsets[row + 1]
            )
        ]
        starts, lengths, rows, ids = np.array(matches, np.int64).reshape(-1, 4).T
        bytes_removed = ragged.lengths_to_offsets(lengths)
        data = np.delete(data, ragged.concat_ranges(starts, lengths))
        offsets = offsets - bytes_removed[starts.searchsorted(offsets)]
        return data, offsets, starts - bytes_removed[:-1], rows, ids

    def _word_starts(self, data: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
        """Return a mask of GPT-2 pre-tokenizer word starts in the segments between ``boundaries``.

        A word is a run of letters, of numbers or of other symbols, with an optional leading space;
        a contraction; or a run of whitespace, excluding its last character if more text follows.
        """
        char_classes = self.classes[data]
        non_ascii_idx = np.flatnonzero(data >= 0x80)
        char_idx = np.cumsum(ragged.is_char_start(data[non_ascii_idx])) - 1
        char_classes[non_ascii_idx] = self.classes[
            ragged.decode_code_points(data[non_ascii_idx])
        ][char_idx]

        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[boundaries] = True
        is_start = is_boundary.copy()
        is_start[1:-1] |= (char_classes[1:] != char_classes[:-1]) & (
            data[:-1] != ord(" ")
        )
        is_space = char_classes == _BLANK
        last_space_idx = np.flatnonzero(
            is_space[:-1] & ~is_space[1:] & ~is_boundary[1:-1]
        )
        for _ in range(2):
            last_space_idx -= ~ragged.is_char_start(data[last_space_idx])
        is_start[last_space_idx] = True

        apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1])
        for suffix in _CONTRACTIONS:
            positions = apostrophes
            for offset, byte in enumerate(suffix, 1):
                positions = positions[~is_boundary[positions + offset]]
                positions = positions[data[positions + offset] == byte]
            is_start[positions + 1], is_start[positions + 1 + len(suffix)] = False, True
        return is_start


def load_encoder(tokenizer_file: str) -> Encoder:
    return _compile_encoder(Path(tokenizer_file).read_text(encoding="utf-8"))


@lru_cache(maxsize=2)
def _compile_encoder(definition: str) -> Encoder:
    spec = json.loads(definition)
    _require_byte_level(spec)
    vocabulary = spec["model"]["vocab"]
    byte_decoder = _unicode_to_bytes()
    special_tokens = {
        token["content"].encode(): token["id"] for token in spec["added_tokens"]
    }
    labels = {
        token_id: bytes(byte_decoder[char] for char in token)
        for token, token_id in vocabulary.items()
        if token.encode() not in special_tokens
    }
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair
        for pair in spec["model"]["merges"]
    )
    merges = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
    all_labels = labels | {
        token_id: label for label, token_id in special_tokens.items()
    }
    return Encoder(
        automaton=TokenAutomaton.compile(labels, merges),
        labels=pa.array(
            [all_labels.get(token_id, b"") for token_id in range(max(all_labels) + 1)]
        ),
        special=special_tokens,
        classes=_character_classes(),
        separable=ragged.build_separable_pair_table(labels.values()),
    )


def _require_byte_level(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or spec.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in model_options)
        or any(
            token.get(option)
            for token in spec["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError(
            "Only plain byte-level BPE with GPT-2's word splitting is supported"
        )


def _unicode_to_bytes() -> dict[str, int]:
    """Map vocabulary characters to bytes: visible Latin-1 maps to itself, the rest start at U+0100."""
    non_printable = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    printable = {chr(byte): byte for byte in range(256) if byte not in non_printable}
    return printable | {
        chr(code_point): byte for code_point, byte in enumerate(non_printable, 256)
    }


@cache
def _character_classes() -> np.ndarray:
    """Return each code point's character class, using the tokenizers library's Unicode version."""
    classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for plane in np.arange(len(classes), dtype="<u4").reshape(-1, 1 << 16):
        characters = plane.tobytes().decode("utf-32-le", errors="ignore")
        for char_class, exclude_pattern in (
            (_LETTER, r"\P{L}+"),
            (_NUMBER, r"\P{N}+"),
            (_BLANK, r"\S+"),
        ):
            members = normalizers.Replace(Regex(exclude_pattern), "").normalize_str(
                characters
            )
            classes[np.frombuffer(members.encode("utf-32-le"), "<u4")] = char_class
    return classes

import hashlib
import random
import struct
from itertools import pairwise, product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from skyreckon.llm import bpe, queries, ragged
from skyreckon.llm.bpe_automaton import TokenAutomaton
from skyreckon.llm.token_counts import MergeTable, count_tokens
from tests.llm.helpers import LONG_TEXTS, tricky_texts
from tests.support import assert_same_rows

PIECE_MODEL_PATH = queries.tokenizer_path(queries.SENTENCEPIECE_MODEL)
BYTE_TOKENIZER_PATH = queries.tokenizer_path(queries.BYTE_TOKENIZER)
EDGE_CASE_TEXTS = [None, "", " ", "same", "same", "<s>a<|endoftext|>", *LONG_TEXTS]


@pytest.fixture(scope="module")
def piece_library():
    return SentencePieceProcessor(model_file=PIECE_MODEL_PATH)


@pytest.fixture(scope="module")
def byte_library():
    return Tokenizer.from_file(BYTE_TOKENIZER_PATH)


@pytest.fixture(scope="module")
def merge_table():
    return MergeTable.load(PIECE_MODEL_PATH)


@settings(deadline=None, max_examples=200)
@given(st.lists(tricky_texts, min_size=1, max_size=12))
def test_token_counts_match_sentencepiece(merge_table, piece_library, texts):
    _, counts = merge_table.count(pa.array(texts))
    assert list(counts) == [len(piece_library.encode(text)) for text in texts]


@settings(deadline=None, max_examples=200)
@given(st.lists(tricky_texts, min_size=1, max_size=12))
def test_token_ids_match_reference_tokenizer_and_round_trip(byte_library, texts):
    encoder = bpe.load_encoder(BYTE_TOKENIZER_PATH)
    token_ids = encoder.encode(pa.array(texts))
    assert token_ids.to_pylist() == [byte_library.encode(text).ids for text in texts]
    assert bpe.decode_token_ids(token_ids, encoder.labels).to_pylist() == texts


def apply_bpe_merges(word: bytes, merges) -> list[int]:
    tokens = list(word)
    for left, right, merged in merges:
        i = 0
        while i < len(tokens) - 1:
            if tokens[i : i + 2] == [left, right]:
                tokens[i : i + 2] = [merged]
            i += 1
    return tokens


@pytest.mark.parametrize("seed", range(25))
def test_automaton_matches_reference_bpe_on_random_merges(seed):
    """Use a two-letter alphabet so random merges often overlap and many are unreachable."""
    rng = random.Random(seed)
    vocab = {byte: bytes([byte]) for byte in range(256)}
    merges = []
    for _ in range(30):
        left, right = rng.choices([*b"abab", *range(256, len(vocab))], k=2)
        if (token := vocab[left] + vocab[right]) not in vocab.values() and len(
            token
        ) < 8:
            merges.append((left, right, len(vocab)))
            vocab[len(vocab)] = token
    words = [
        bytes(word) for length in range(1, 10) for word in product(b"ab", repeat=length)
    ]
    automaton = TokenAutomaton.compile(vocab, merges)
    flat_ids, offsets = automaton.encode(*ragged.from_arrow(pa.array(words)))
    token_ids = [flat_ids[start:end].tolist() for start, end in pairwise(offsets)]
    assert token_ids == [apply_bpe_merges(word, merges) for word in words]


def test_encodes_one_megabyte_word(byte_library):
    word = "ab" * 500_000
    token_ids = bpe.load_encoder(BYTE_TOKENIZER_PATH).encode(pa.array([word]))
    assert token_ids.to_pylist() == [byte_library.encode(word).ids]


def test_count_tokens_handles_edge_cases(table, piece_library):
    df = table(
        "text string, n_tokens string", *[(text, "old") for text in EDGE_CASE_TEXTS]
    )
    expected = [
        (t, len(piece_library.encode(t or "")), len((t or "").encode()))
        for t in EDGE_CASE_TEXTS
    ]
    assert_same_rows(count_tokens(df, PIECE_MODEL_PATH), expected)
    assert count_tokens(table("text string"), PIECE_MODEL_PATH).isEmpty()


def test_encoding_handles_edge_cases(table, byte_library):
    df = table(
        "text string, ids string, decoded int",
        *[(text, "old", 0) for text in EDGE_CASE_TEXTS],
    )
    expected = [
        (text, byte_library.encode(text or "").ids, text or "")
        for text in EDGE_CASE_TEXTS
    ]
    assert_same_rows(
        bpe.decode(bpe.encode(df, BYTE_TOKENIZER_PATH), BYTE_TOKENIZER_PATH), expected
    )
    assert bpe.decode(
        bpe.encode(table("text string"), BYTE_TOKENIZER_PATH), BYTE_TOKENIZER_PATH
    ).isEmpty()
    packed = [
        (struct.pack(f"<{len(ids)}I", *ids), decoded) for _, ids, decoded in expected
    ]
    assert_same_rows(
        bpe.encode_and_decode(df, BYTE_TOKENIZER_PATH).select("packed_ids", "decoded"),
        packed,
    )
    null_result_df = bpe.encode_and_decode(
        table("text string", None), BYTE_TOKENIZER_PATH
    )
    assert_same_rows(null_result_df, [(None, b"", "")])


def test_handles_invalid_bytes_and_token_ids(spark, table, byte_library):
    # Deliberately corrupted input: a truncated emoji, unknown token IDs, and an invalid UTF-8 byte.
    truncated_ids = byte_library.encode("a😀").ids[:-1]
    ids_df = table(
        "ids array<int>", (truncated_ids,), (None,), ([64, None, -1, 999_999, 65],)
    )
    decoded_df = bpe.decode(ids_df, BYTE_TOKENIZER_PATH).select("decoded")
    assert_same_rows(
        decoded_df, [(byte_library.decode(truncated_ids),), ("",), ("ab",)]
    )
    encoded_df = bpe.encode(
        spark.sql("SELECT string(X'61FF') AS text"), BYTE_TOKENIZER_PATH
    )
    assert encoded_df.first().ids == byte_library.encode("a\ufffd").ids


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.load_encoder(queries.tokenizer_path("word_bpe_49k.json"))


def test_token_count_query_matches_sentencepiece(
    spark, corpus_dir, corpus, piece_library
):
    expected = [
        (
            doc_id,
            len(text.encode()),
            count := len(piece_library.encode(text)),
            count > 4096,
        )
        for doc_id, text in corpus("documents")[["doc_id", "text"]].itertuples(
            index=False
        )
    ]
    assert_same_rows(queries.document_token_counts(spark, corpus_dir), expected)


def test_encoding_query_matches_reference_tokenizer(
    spark, corpus_dir, corpus, byte_library
):
    expected = []
    for doc_id, text in corpus("documents")[["doc_id", "text"]].itertuples(index=False):
        ids = byte_library.encode(text, add_special_tokens=False).ids
        decoded = byte_library.decode(ids, skip_special_tokens=False).encode()
        hash_inputs = struct.pack(f"<{len(ids)}I", *ids), decoded
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(data).hexdigest() for data in hash_inputs),
            )
        )
    assert_same_rows(queries.encoding_digests(spark, corpus_dir), expected)

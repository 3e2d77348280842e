"""Language identification with a byte-level bidirectional GRU.

The network predicts language probabilities for every byte and averages them over the document.
Texts are split into fixed-length sequences and processed in batches, so one very long text needs no
more steps or hidden state memory than many short ones.

A closed-set classifier assigns every text to one of its training languages. To reject other
languages, the model can also learn a background class from synthetic noise, generated from the
training examples to resemble unknown languages.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from skyreckon.functions.columns import require_columns
from skyreckon.llm import gru, ragged
from skyreckon.llm.examples import sample_examples
from skyreckon.llm.frames import add_columns_from_text

UNDETERMINED = "und"
_LETTER_RE = regex.compile(r"\p{L}")
_SEQUENCE_LENGTH = 64
_BYTE_EMBEDDING_DIM = 12
_TRAIN_BATCH_SIZE = 64
_INFERENCE_BATCH_SIZE = 1024
_LEARNING_RATE = 0.03
# Code point ranges of non-Latin scripts: two-byte UTF-8, three-byte UTF-8, and East Asian.
_SCRIPT_RANGES = ((0x380, 0x780), (0x900, 0x1D00), (0x3000, 0xD700))
_SCRIPT_SIZE = 128
# Minimum probability to predict background, since names, code and quotations also score as such.
_BACKGROUND_FRACTION = 2 / 3


def fit_language_model(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "lang",
    max_rows: int = 4000,
    max_bytes: int = 16 << 20,
    units: int = 8,
    steps: int = 300,
    background: bool = False,
) -> LanguageModel:
    """Train on a sample of at most ``max_rows`` labelled texts and ``max_bytes`` bytes.

    The sample is split equally across languages, and null labels are excluded. ``units`` is the
    hidden size per direction; increase it and ``steps`` for more than a handful of languages. With
    ``background``, the model also learns to predict ``und`` for text in none of its languages.
    """
    require_columns(documents, [key, text, label])
    examples = sample_examples(
        documents, documents, key, text, label, max_rows, max_bytes
    )
    background_texts = (
        list(generate_background_texts(examples.texts)) if background else []
    )
    labels = examples.labels + [UNDETERMINED] * len(background_texts)
    return LanguageModel.train(examples.texts + background_texts, labels, units, steps)


def generate_background_texts(texts: Sequence[str]) -> Iterator[str]:
    """Generate a synthetic negative example from every third text.

    Each passage has its letters mapped to an unused script, has a-z permuted, or is replaced with
    a few letters repeated many times.
    """
    rng = np.random.default_rng(0)
    passages = [
        text[rng.integers(max(1, len(text) - 256)) :][:256].lower()
        for text in texts[::3]
    ]
    script_counts = Counter(
        ord(character) // _SCRIPT_SIZE for character in "".join(passages)
    )
    for i, passage in enumerate(passages):
        letters = sorted(set(_LETTER_RE.findall(passage)))
        script = (
            rng.integers(*_SCRIPT_RANGES[rng.integers(len(_SCRIPT_RANGES))])
            // _SCRIPT_SIZE
        )
        if i % 2 and 1000 * script_counts[script] <= script_counts.total():
            code_points = script * _SCRIPT_SIZE + rng.integers(
                _SCRIPT_SIZE, size=len(letters)
            )
            yield passage.translate(dict(zip(map(ord, letters), code_points.tolist())))
        elif i % 4:
            shuffled = "".join(rng.permutation(list(ascii_lowercase)))
            yield passage.translate(str.maketrans(ascii_lowercase, shuffled))
        else:
            yield "".join(
                rng.choice([*ascii_lowercase, *letters], rng.integers(1, 4))
            ) * 100


def identify_language(
    df: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add the predicted language as ``lang_pred`` and its probability as ``score``.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model had
    no training examples. A model with a background class also predicts ``und`` when that class has
    a probability of at least 2/3. Ties go to the language that sorts first. Very long texts are not
    truncated, duplicate rows get the same label, and empty input returns no rows.
    """
    require_columns(df, [text])
    return add_columns_from_text(
        df, text, model.predict, "lang_pred string, score double"
    )


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    weights: gru.Weights

    @classmethod
    def train(
        cls,
        texts: Sequence[str],
        labels: Sequence[str],
        units: int,
        steps: int,
        seed: int = 0,
    ) -> LanguageModel:
        """Train on random windows of non-empty texts, labelling each byte with its text's language."""
        rng = np.random.default_rng(seed)
        languages, targets = np.unique(np.array(labels, str), return_inverse=True)
        weights = gru.initial_weights(rng, _BYTE_EMBEDDING_DIM, units) | {
            "bytes": gru.random_weights(rng, 0.3, 257, _BYTE_EMBEDDING_DIM),
            "output": gru.random_weights(rng, units**-0.5, 2, len(languages), units),
            "bias": np.zeros((len(languages), 1), np.float32),
        }
        model = cls(tuple(languages.tolist()), weights)
        if len(languages) < 2:
            return model

        data, offsets = ragged.from_arrow(pa.array(texts))
        # Oversample rare languages, but not so much that a spurious label weighs as much as a real one.
        sample_weights = np.bincount(targets)[targets] ** -0.5
        batches = rng.choice(
            len(texts),
            (steps, _TRAIN_BATCH_SIZE),
            p=sample_weights / sample_weights.sum(),
        )
        optimiser = gru.Adam(weights, _LEARNING_RATE, steps)
        for row_indices in batches:
            text_starts = offsets[row_indices]
            text_ends = offsets[row_indices + 1]
            starts = rng.integers(
                text_starts,
                np.maximum(text_starts, text_ends - _SEQUENCE_LENGTH),
                endpoint=True,
            )
            optimiser.step(
                model.gradients(
                    _encode_sequences(data, starts, text_ends), targets[row_indices]
                )
            )
        return model

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        probabilities = self.probabilities(texts)
        is_background = np.array(self.languages) == UNDETERMINED
        probabilities[is_background & (probabilities < _BACKGROUND_FRACTION)] = 0
        has_letters = np.array(
            [bool(_LETTER_RE.search(text)) for text in texts.to_pylist()]
        )
        predictions = np.array(self.languages)[probabilities.argmax(axis=1)]
        return (
            np.where(has_letters, predictions, UNDETERMINED),
            probabilities.max(axis=1).clip(0, 1) * has_letters,
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return each text's language probabilities, averaged over all of its bytes."""
        data, offsets = ragged.from_arrow(texts)
        sequence_counts = -(-np.diff(offsets) // _SEQUENCE_LENGTH)
        row_indices = np.repeat(np.arange(len(texts)), sequence_counts)
        starts = offsets[row_indices] + _SEQUENCE_LENGTH * ragged.concat_ranges(
            0, sequence_counts
        )
        ends = offsets[row_indices + 1]

        layer = gru.BidirectionalGRU(self.weights, self.weights["bytes"])
        sums = np.empty((len(row_indices), len(self.languages)))
        for batch_start in range(0, len(row_indices), _INFERENCE_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _INFERENCE_BATCH_SIZE)
            token_ids = _encode_sequences(data, starts[batch], ends[batch])
            sums[batch] = (
                self.label_positions(layer.states(token_ids), token_ids).sum(axis=0).T
            )
        return (
            gru.scatter_add(row_indices, sums, len(texts))
            / np.diff(offsets).clip(1)[:, None]
        )

    def label_positions(self, states: np.ndarray, token_ids: np.ndarray) -> np.ndarray:
        """Return probabilities with shape (step, language, sequence), masked to 0 at padding."""
        logits = self.weights["output"] @ states.swapaxes(2, 3)
        probabilities = gru.softmax(
            logits[:, 0] + logits[:, 1] + self.weights["bias"], axis=1
        )
        return (
            probabilities
            * (token_ids != gru.PADDING_ID).astype(probabilities.dtype)[:, None]
        )

    def gradients(self, token_ids: np.ndarray, targets: np.ndarray) -> gru.Weights:
        """Compute the gradients of the mean cross-entropy loss over all non-padding positions."""
        layer = gru.BidirectionalGRU(self.weights, self.weights["bytes"])
        cache = []
        states = layer.states(token_ids, cache)
        mask = token_ids != gru.PADDING_ID
        grad_logits = self.label_positions(states, token_ids)
        grad_logits[:, targets, np.arange(len(targets))] -= mask
        grad_logits /= int(mask.sum())
        grad_states = grad_logits.swapaxes(1, 2)[:, None] @ self.weights["output"]
        grad_weights, grad_embeddings = layer.gradients(token_ids, cache, grad_states)
        return grad_weights | {
            "bytes": grad_embeddings,
            "output": (grad_logits[:, None] @ states).sum(axis=0),
            "bias": grad_logits.sum(axis=(0, 2))[:, None],
        }


def _encode_sequences(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Encode bytes as padded token ids (byte + 1, A-Z lowercased) with shape (step, sequence)."""
    positions = starts + np.arange(_SEQUENCE_LENGTH)[:, None]
    byte_values = ragged.lower_ascii(data.take(positions, mode="clip")).astype(np.intp)
    return (byte_values + 1) * (positions < ends)

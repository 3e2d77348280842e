"""Toxicity scoring using a bidirectional GRU with attention pooling.

Each word is represented by its word embedding concatenated with a pooled character n-gram
embedding, so out-of-vocabulary words still have subword features. The network processes overlapping
windows of words, attention pools each window's hidden states into one score, and a text's score is
the maximum over its windows. Labels exist only at the text level, so training uses the same max
pooling: the loss for each text is backpropagated through its highest-scoring window.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from skyreckon.functions.columns import require_columns
from skyreckon.llm import gru, ragged
from skyreckon.llm.examples import sample_examples
from skyreckon.llm.frames import add_columns_from_text, column
from skyreckon.llm.word_features import Vocabulary, TokenizedTexts

WINDOW, STRIDE = 32, 24
_VECTOR, _SPREAD = 4, 0.01
_TEXTS_PER_CLASS = 16
_WINDOW_BATCH_SIZE = 1024
_LEARNING_RATE = 0.03
_CHUNK_BYTES = 1 << 19
# Embeddings decay towards their initial values, faster when there are few examples relative to
# these pseudo-counts. The many shared embeddings need a much stronger prior to avoid overfitting.
_PRIOR_TEXTS, _PRIOR_TEXTS_IF_SHARED = 2, 2000


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    max_rows: int = 4000,
    max_bytes: int = 16 << 20,
    units: int = 8,
    steps: int = 160,
) -> ToxicityModel:
    """Train on a sample of at most ``max_rows`` labelled texts and ``max_bytes`` bytes.

    ``labels`` covers a subset of the ids, with 1 or true meaning toxic; null labels are ignored.
    The sample is class-balanced, and scores are corrected for the class prior across all labels.
    """
    require_columns(documents, [key, text])
    require_columns(labels, [key, label], "The table of labels")
    bool_labels = labels.select(column(key), column(label).cast("boolean").alias(label))
    examples = sample_examples(
        documents, bool_labels, key, text, label, max_rows, max_bytes
    )
    odds = (examples.totals.get(True, 0) + 0.1) / (examples.totals.get(False, 0) + 0.9)
    return ToxicityModel.train(examples.texts, examples.labels, odds, units, steps)


def score_toxicity(
    df: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add ``score``, the probability that the text is toxic, computed over all of its windows.

    Null texts and texts without words score 0. A model that was not trained on both classes scores
    all other texts with the smoothed fraction of toxic labels. Duplicate rows get the same score,
    and empty input produces empty output.
    """
    require_columns(df, [text])
    return add_columns_from_text(
        df, text, lambda texts: [model.score(texts)], "score double", _CHUNK_BYTES
    )


@dataclass(frozen=True)
class Batch:
    """Encoded network input: ragged ``symbols`` per text and ragged ``features`` per input row.

    A symbol is the id of a distinct word. Input row ``2 * s`` is the word embedding of symbol ``s``
    and row ``2 * s + 1`` sums its character n-gram embeddings. ``sizes`` counts features per row.
    """

    symbols: np.ndarray
    offsets: np.ndarray
    features: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, vocabulary: Vocabulary) -> Batch:
        symbols = []
        lengths = []
        features = []
        sizes = [np.zeros(2, np.int64)]
        for chunk in ragged.iter_row_chunks(ragged.from_arrow(texts)[1], _CHUNK_BYTES):
            tokens = TokenizedTexts.of(texts[chunk])
            rows = 2 * tokens.owners + (np.arange(len(tokens.owners)) >= tokens.count)
            symbols.append(
                (tokens.sequence + sum(map(len, sizes)) // 2).astype(np.int32)
            )
            lengths.append(np.diff(tokens.offsets))
            features.append(
                vocabulary.vectors_of(tokens)[np.argsort(rows, stable=True)]
            )
            sizes.append(np.bincount(rows, minlength=2 * tokens.count))
        symbols, lengths, features, sizes = map(
            np.concatenate, (symbols, lengths, features, sizes)
        )
        return cls(symbols, ragged.lengths_to_offsets(lengths), features, sizes)

    @cached_property
    def firsts(self) -> np.ndarray:
        return ragged.lengths_to_offsets(self.sizes)

    @cached_property
    def rows(self) -> np.ndarray:
        return ragged.offsets_to_row_indices(self.firsts)

    def select(self, starts: np.ndarray, ends: np.ndarray) -> Batch:
        """Return a batch with one text per word span, keeping only the symbols in those spans."""
        symbols, used = pd.factorize(
            self.symbols[ragged.concat_ranges(starts, ends - starts)]
        )
        rows = (2 * np.append(gru.PADDING_ID, used)[:, None] + [0, 1]).ravel()
        features = self.features[
            ragged.concat_ranges(self.firsts[rows], self.sizes[rows])
        ]
        return Batch(
            symbols + 1,
            ragged.lengths_to_offsets(ends - starts),
            features,
            self.sizes[rows],
        )

    def window_starts(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and start offset of each window. The windows cover every word."""
        lengths = np.diff(self.offsets)
        counts = np.where(lengths > 0, 1 - (WINDOW - lengths).clip(max=0) // STRIDE, 0)
        text_ids = np.repeat(np.arange(len(lengths)), counts)
        return text_ids, self.offsets[text_ids] + STRIDE * ragged.concat_ranges(
            0, counts
        )

    def windows(self, text_ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
        pos = starts + np.arange(WINDOW)[:, None]
        return self.symbols.take(pos, mode="clip").astype(np.intp) * (
            pos < self.offsets[text_ids + 1]
        )

    def shares(self) -> np.ndarray:
        """Return each row's normalization factor, so long words do not outweigh short ones."""
        return self.sizes.clip(1).astype(np.float32)[:, None] ** -0.5


@dataclass(frozen=True)
class ToxicityModel:
    """A classifier trained on balanced classes, with the prior ``log_odds`` added to its logits."""

    vocabulary: Vocabulary
    weights: gru.Weights
    log_odds: float

    @classmethod
    def train(
        cls,
        texts: Sequence[str],
        labels: Sequence[bool],
        odds: float,
        units: int,
        steps: int,
    ) -> ToxicityModel:
        """Train a model, seeding one component of each feature's embedding from its log ratio."""
        rng = np.random.default_rng(0)
        texts = pa.array(texts, "str")
        labels = np.array(labels, bool)
        vocabulary = Vocabulary.select(texts, labels)
        weights = gru.initial_weights(rng, 2 * _VECTOR, units) | {
            "features": gru.random_weights(rng, _SPREAD, len(vocabulary), _VECTOR),
            "attention": np.zeros((2, units, 1), np.float32),
            "output": np.zeros((2, units, 1), np.float32),
            "bias": np.zeros(1, np.float32),
        }
        weights["features"][: len(vocabulary.features), 0] += (
            vocabulary.log_ratios / 4
        ) ** 2
        initial_embeddings = weights["features"].copy()
        model = cls(vocabulary, weights, float(np.log(odds)))
        if labels.all() or not labels.any():
            return model

        optimiser = gru.Adam(weights, _LEARNING_RATE, steps, floor=1e-3)
        class_indices = np.flatnonzero(labels), np.flatnonzero(~labels)
        priors = np.full((len(vocabulary), 1), _PRIOR_TEXTS_IF_SHARED, np.float32)
        priors[: len(vocabulary.features)] = _PRIOR_TEXTS
        decay_rates = priors / (priors + min(map(len, class_indices)))
        for _ in range(steps):
            sampled = np.concatenate(
                [rng.choice(idx, _TEXTS_PER_CLASS) for idx in class_indices]
            )
            batch = Batch.of(texts.take(sampled), vocabulary)
            optimiser.step(model.gradients(batch, labels[sampled]))
            weights["features"] -= (
                weights["features"] - initial_embeddings
            ) * decay_rates
        return model

    def score(self, texts: pa.Array) -> np.ndarray:
        batch = Batch.of(texts, self.vocabulary)
        text_ids, starts = batch.window_starts()
        max_logits = np.full(len(texts), -np.inf)
        np.maximum.at(
            max_logits, text_ids, self._window_logits(batch, text_ids, starts)
        )
        return _sigmoid(max_logits + self.log_odds)

    def gradients(self, batch: Batch, labels: np.ndarray) -> gru.Weights:
        """Compute gradients of the mean cross-entropy, using each text's highest-scoring window."""
        text_ids, starts = batch.window_starts()
        if not len(text_ids):
            return {}
        logit_order = np.argsort(
            -self._window_logits(batch, text_ids, starts), kind="stable"
        )
        top_idx = logit_order[np.unique(text_ids[logit_order], return_index=True)[1]]
        ends = np.minimum(
            starts[top_idx] + WINDOW, batch.offsets[text_ids[top_idx] + 1]
        )
        batch = batch.select(starts[top_idx], ends)
        layer = self._layer(batch)
        symbols = batch.windows(*batch.window_starts())
        trace = []
        states = layer.states(symbols, trace)
        attention, values, pooled = self._attend(states, symbols)

        d_logits = (
            _sigmoid(pooled + self.weights["bias"]) - labels[text_ids[top_idx]]
        ) / len(top_idx)
        d_values = (d_logits * attention)[:, None, :, None]
        d_scores = d_values * (values - pooled)[:, None, :, None]
        d_heads = {"output": d_values, "attention": d_scores}
        d_states = sum(
            grad * self.weights[name].swapaxes(1, 2) for name, grad in d_heads.items()
        )
        d_weights, d_inputs = layer.gradients(symbols, trace, d_states)
        d_embeddings = (d_inputs.reshape(-1, _VECTOR) * batch.shares())[batch.rows]
        return {
            **d_weights,
            **{
                name: (grad * states).sum(axis=(0, 2))[..., None]
                for name, grad in d_heads.items()
            },
            "features": gru.scatter_add(
                batch.features, d_embeddings, len(self.vocabulary)
            ),
            "bias": d_logits.sum(keepdims=True),
        }

    def _layer(self, batch: Batch) -> gru.BidirectionalGRU:
        embeddings = self.weights["features"].take(batch.features, axis=0)
        inputs = (
            gru.scatter_add(batch.rows, embeddings, len(batch.sizes)) * batch.shares()
        )
        return gru.BidirectionalGRU(self.weights, inputs.reshape(-1, 2 * _VECTOR))

    def _window_logits(
        self, batch: Batch, text_ids: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        layer = self._layer(batch)
        logits = np.empty(len(starts))
        for offset in range(0, len(starts), _WINDOW_BATCH_SIZE):
            chunk = slice(offset, offset + _WINDOW_BATCH_SIZE)
            symbols = batch.windows(text_ids[chunk], starts[chunk])
            logits[chunk] = (
                self._attend(layer.states(symbols), symbols)[2] + self.weights["bias"]
            )
        return logits

    def _attend(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return attention weights and values per step and window, and pooled values per window."""
        heads = states @ np.concatenate(
            [self.weights["attention"], self.weights["output"]], axis=2
        )
        scores, values = np.moveaxis(heads[:, 0] + heads[:, 1], 2, 0)
        attention = gru.softmax(
            np.where(symbols == gru.PADDING_ID, -np.inf, scores), axis=0
        )
        return attention, values, (attention * values).sum(axis=0)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from skyreckon.llm import gru, language, queries, toxicity
from skyreckon.llm.examples import sample_examples
from skyreckon.llm.word_features import TokenizedTexts
from skyreckon.sources.tables import read_table
from tests.llm.helpers import generate_random_words
from tests.support import assert_same_rows

# Synthetic insults and the syllables of two synthetic languages.
INSULTS = ["grubsnout", "vilewort", "muckbrain"]
SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ür", "ng", "ei"]}
FILLER_WORDS = generate_random_words(300, seed=0)


def generate_sentence(rng: random.Random, length: int, insults: int = 0) -> str:
    words = rng.choices(FILLER_WORDS, k=length) + rng.choices(INSULTS, k=insults)
    return " ".join(rng.sample(words, len(words)))


def generate_language_sample(rng: random.Random, lang: str, length: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(length))


@pytest.fixture(scope="module")
def insult_model():
    rng = random.Random(0)
    labels = [index % 4 == 0 for index in range(400)]
    texts = [
        generate_sentence(rng, rng.randint(5, 90), is_toxic * rng.randint(1, 2))
        for is_toxic in labels
    ]
    return toxicity.ToxicityModel.train(texts, labels, odds=1 / 3, units=8, steps=120)


@pytest.fixture(scope="module")
def tongue_model():
    rng, labels = random.Random(0), ["aa", "bb"] * 20
    texts = [
        generate_language_sample(rng, label, rng.randint(2, 30)) for label in labels
    ]
    return language.LanguageModel.train(texts, labels, units=4, steps=60)


def assert_gradients(weights: dict, loss_fn, gradient_fn) -> None:
    """Check gradients against central differences along a random direction, in double precision."""
    rng = np.random.default_rng(0)
    for name, values in weights.items():
        weights[name] = values + rng.normal(0, 0.3, values.shape)
    analytic = gradient_fn()
    assert set(analytic) == set(weights)
    for name, values in dict(weights).items():
        direction = rng.normal(size=values.shape)
        losses = []
        for step in (1e-6, -1e-6, 0):
            weights[name] = values + step * direction
            losses.append(loss_fn())
        numeric = (losses[0] - losses[1]) / 2e-6
        assert (analytic[name] * direction).sum() == pytest.approx(
            numeric, rel=1e-4
        ), name


def test_backpropagation_through_time_over_bytes():
    model = language.LanguageModel.train(
        ["a", "b", "c"], ["x", "y", "z"], units=3, steps=1
    )
    symbols = np.array([[5, 9], [7, 5], [5, 0], [8, 0]])
    labels = np.array([2, 0])

    def compute_loss():
        states = gru.BidirectionalGRU(model.weights, model.weights["bytes"]).states(
            symbols
        )
        probs = model.label_positions(states, symbols)[:, labels, [0, 1]]
        return -np.log(probs[symbols > 0]).mean()

    assert_gradients(
        model.weights, compute_loss, lambda: model.gradients(symbols, labels)
    )


def test_backpropagation_through_attention_and_window_max_pooling():
    rng = random.Random(0)
    labels = np.arange(40) % 2 == 0
    texts = [
        generate_sentence(rng, rng.randint(3, 70), 2 * is_toxic) for is_toxic in labels
    ]
    model = toxicity.ToxicityModel.train(texts, labels, odds=1, units=3, steps=1)
    batch = toxicity.Batch.of(pa.array(texts), model.vocabulary)

    def compute_loss():
        scores = model.score(pa.array(texts))
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    assert_gradients(
        model.weights, compute_loss, lambda: model.gradients(batch, labels)
    )


def compute_reference_states(weights: dict, inputs: np.ndarray) -> np.ndarray:
    """Compute bidirectional GRU states step by step, with shape (position, direction, unit)."""
    states = np.zeros((len(inputs), 2, weights["recurrent"].shape[-1]))
    for direction, order in enumerate(
        [range(len(inputs)), reversed(range(len(inputs)))]
    ):
        state = np.zeros(states.shape[-1])
        w_input, w_hidden, bias = (
            weights[w][:, direction] for w in ("input", "recurrent", "gate_bias")
        )
        for pos in order:
            input_proj = inputs[pos] @ w_input + bias[:, 0]
            hidden_proj = state @ w_hidden
            update, reset = 1 / (1 + np.exp(-input_proj[:2] - hidden_proj[:2]))
            state = (1 - update) * state + update * np.tanh(
                input_proj[2] + reset * hidden_proj[2]
            )
            states[pos, direction] = state
    return states


def test_language_probabilities_match_reference(tongue_model):
    rng = random.Random(5)
    weights = tongue_model.weights
    probs = []
    data = f"{generate_language_sample(rng, 'aa', 9)} {generate_language_sample(rng, 'bb', 12)}".encode()
    for start in range(0, len(data), 64):
        inputs = weights["bytes"][[byte + 1 for byte in data[start : start + 64]]]
        scores = np.einsum(
            "pdu,dlu->pl", compute_reference_states(weights, inputs), weights["output"]
        )
        probs += [row / row.sum() for row in np.exp(scores + weights["bias"][:, 0])]
    pooled = tongue_model.probabilities(pa.array([data.decode()]))[0]
    assert pooled == pytest.approx(np.mean(probs, axis=0), abs=1e-5)


def test_toxicity_matches_reference_and_word_embeddings_are_nonzero(insult_model):
    words = [
        "a",
        "é",
        "unheardof",
        *generate_sentence(random.Random(5), 70, insults=1).split(),
    ]
    weights = insult_model.weights
    inputs = []
    logits = []
    for word in words:
        features = insult_model.vocabulary.vectors_of(
            TokenizedTexts.of(pa.array([word]))
        )
        word_vector, *ngram_vectors = weights["features"][features]
        inputs.append((*word_vector, *sum(ngram_vectors) / len(ngram_vectors) ** 0.5))
    assert len(set(inputs)) == len(set(words)) and np.all(inputs)
    for start in (0, 24, 48):
        states = compute_reference_states(weights, np.array(inputs[start : start + 32]))
        heads = (weights[name][..., 0] for name in ("attention", "output"))
        attention_scores, values = (
            np.einsum("pdu,du->p", states, head) for head in heads
        )
        logits.append(
            np.average(values, weights=np.exp(attention_scores)) + weights["bias"][0]
        )
    (score,) = insult_model.score(pa.array([" ".join(words)]))
    assert np.log(score / (1 - score)) == pytest.approx(
        max(logits) + np.log(1 / 3), abs=1e-3
    )


def test_language_ties_are_broken_alphabetically():
    model = language.LanguageModel.train(["a", "b"], ["zz", "aa"], units=2, steps=0)
    model.weights["output"][:] = 0
    assert list(zip(*model.predict(pa.array(["ab"])))) == [("aa", 0.5)]


def test_background_class_separates_unknown_from_known_languages(
    spark, corpus_dir, corpus
):
    train_df = read_table(spark, corpus_dir, "documents").where("doc_id % 2 = 0")
    model = language.fit_language_model(train_df, background=True)
    holdout = corpus("documents").query("doc_id % 2 == 1")
    assert (model.predict(pa.array(holdout.text))[0] == holdout.lang).mean() >= 0.99
    # Synthetic test sentences.
    unknown_texts = [
        "Αυτή είναι μια ελληνική πρόταση.",
        "To zdanie napisano po polsku",
        "qw" * 90,
    ]
    assert set(model.predict(pa.array(unknown_texts))[0]) == {"und"}


def test_detects_insult_at_every_position(insult_model):
    words = generate_sentence(random.Random(1), 100).split()
    texts = [" ".join([*words[:pos], "Vilewort!", *words[pos:]]) for pos in range(101)]
    assert insult_model.score(pa.array(texts)).min() > 0.3
    assert insult_model.score(pa.array([" ".join(words)]))[0] < 0.3


def test_character_ngrams_generalize_to_unseen_word_forms(insult_model):
    assert insult_model.score(pa.array(["such muckbrained grubsnouts"]))[0] > 0.3


def test_score_toxicity_handles_edge_cases(table, insult_model):
    long_text = generate_sentence(random.Random(2), 300_000)
    cases = [
        (None, 0),
        ("", 0),
        ("?!", 0),
        (long_text, 0),
        (f"{long_text} grubsnout", 1),
    ]
    cases += [("vilewort", 1)] * 2
    df = table(
        "text string, toxic int, score string", *[(*case, "old") for case in cases]
    )
    scored = toxicity.score_toxicity(df, insult_model).collect()
    assert [int(row.score >= 0.3) for row in scored] == [row.toxic for row in scored]
    assert [row.score for row in scored if row.text in (None, "", "?!")] == [0, 0, 0]
    assert toxicity.score_toxicity(table("text string"), insult_model).isEmpty()


def test_identify_language_handles_edge_cases_and_uses_full_text(table, tongue_model):
    rng = random.Random(3)
    mostly_bb_text = generate_language_sample(
        rng, "aa", 20_000
    ) + generate_language_sample(rng, "bb", 30_000)
    cases = [(None, "und"), ("", "und"), ("12 + 3 😀", "und"), (mostly_bb_text, "bb")]
    cases += [("KALOMI TUKA", "aa")] * 2
    df = table("text string, lang_pred int", *[(text, 0) for text, _ in cases])
    labelled_df = language.identify_language(df, tongue_model)
    assert_same_rows(labelled_df.select("text", "lang_pred"), cases)
    assert labelled_df.where(
        "if(lang_pred = 'und', score != 0, score < 0.5 OR score > 1)"
    ).isEmpty()
    assert language.identify_language(table("text string"), tongue_model).isEmpty()


def test_predictions_are_independent_of_batching(insult_model, tongue_model):
    texts = [
        generate_sentence(random.Random(seed), 7 * seed, seed % 2) for seed in range(12)
    ]
    for predict in (insult_model.score, tongue_model.probabilities):
        unbatched = np.concatenate([predict(pa.array([text])) for text in texts])
        assert predict(pa.array(texts)) == pytest.approx(unbatched, abs=1e-5)


@pytest.mark.parametrize("rows", [[], [(1, None, None, None), (None, "x", "aa", 1)]])
def test_fitting_without_examples(table, rows):
    documents_df = table("doc_id long, text string, lang string, toxic int", *rows)
    text_df = table("text string", "some words")
    scored_df = toxicity.score_toxicity(
        text_df, toxicity.fit_toxicity_model(documents_df, documents_df)
    )
    assert scored_df.first().score == pytest.approx(0.1)
    labelled_df = language.identify_language(
        text_df, language.fit_language_model(documents_df)
    )
    assert labelled_df.first().lang_pred == "und"


def test_samples_are_bounded_balanced_and_independent_of_partitioning(spark):
    documents_df = spark.range(5000).selectExpr(
        "id", "repeat(id, 20) AS text", "id % 50 = 0 AS rare"
    )
    sample, repartitioned_sample = (
        sample_examples(df, df, "id", "text", "rare", rows=100, size=6000)
        for df in (documents_df, documents_df.repartition(7))
    )
    assert sample == repartitioned_sample
    assert sample.totals == {True: 100, False: 4900}
    assert sum(map(len, sample.texts)) <= 6000
    assert 30 <= sum(sample.labels) <= 50 and 60 <= len(sample.labels) <= 100


def get_fold_mask(ids, fold: int, of: int) -> list[bool]:
    return [zlib.crc32(str(key).encode()) % of == fold for key in ids]


def test_held_out_toxicity(spark, corpus_dir, corpus):
    scores = queries.toxicity_scores(spark, corpus_dir).toPandas()
    assert sorted(scores.doc_id) == sorted(corpus("documents").doc_id)
    assert list(scores.held_out) == get_fold_mask(scores.doc_id, 2, of=4)
    assert (scores.predicted == (scores.score >= 0.3)).all()
    holdout = scores[scores.held_out].merge(corpus("labels"))
    assert holdout[holdout.toxic == 1].predicted.mean() >= 0.6
    assert holdout[holdout.toxic == 0].predicted.mean() <= 0.03


def test_held_out_languages(spark, corpus_dir, corpus):
    labelled = (
        queries.predicted_languages(spark, corpus_dir)
        .toPandas()
        .merge(corpus("documents"))
    )
    assert len(labelled) == len(corpus("documents"))
    assert list(labelled.held_out) == get_fold_mask(labelled.doc_id, 1, of=3)
    assert (labelled.lang_pred == labelled.lang)[labelled.held_out].mean() >= 0.98

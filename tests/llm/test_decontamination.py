import random
import re

import pytest

from skyreckon.llm import decontamination, queries
from skyreckon.llm.decontamination import find_contamination
from tests.llm.helpers import generate_random_words
from tests.support import assert_same_rows

BENCHMARK_SCHEMA = "item_id long, text string"
# Synthetic test questions.
APPLES_TEMPLATE = (
    "{a} buys {n} {u} of apples at the market and gives {m} {u} to {b}. Then {c} sells {k} {v} to a"
    " neighbour. How much of the {n} {u} does {d} still have?"
)
DEFAULT_SLOTS = dict(
    a="Maria", b="Tom", c="Tom", d="Maria", n="12", m="5", k="2", u="kg", v="kg"
)
RIVER_QUESTION = (
    "Which of the following rivers flows north through three different countries?"
)
ITEMS = [
    (1, APPLES_TEMPLATE.format(**DEFAULT_SLOTS)),
    (2, RIVER_QUESTION),
    (3, RIVER_QUESTION),
    (3, RIVER_QUESTION),
    (4, "Yes or no?"),
]
ITEMS += [(5, None), (6, ""), (7, "Sum 11, 23, 35, 47, 59, 61 and 73")]
SLOT_VALUES = {
    "name": ["Maria", "Tom", "Li Wei", "Ana Sofia Ruiz"],
    "number": ["7", "1,250.5", "twelve", "two hundred"],
    "unit": ["kg", "miles", "%"],
}


def render_variant(**overrides) -> str:
    return APPLES_TEMPLATE.format(**DEFAULT_SLOTS | overrides)


@pytest.mark.parametrize("large", [False, True])
def test_classifies_contaminated_and_clean_documents(table, spark, cramped, large):
    filler = " ".join(generate_random_words(40_000, 0))
    question = render_variant()
    variant = render_variant(
        a="Li", d="Li", b="Omar", c="Omar", n="1,250.5", m="seven", u="lbs", v="lbs"
    )
    conflicting_slots = dict(a="Li", b="Omar", c="Ana", d="Omar", v="miles")
    cases = [
        ("verbatim", f"{filler} {question}", 1, False),
        ("shouted", question.upper().replace(" ", "!!\n"), 1, False),
        ("lower", question.lower(), 1, False),
        ("titled", question.title(), 1, False),
        ("edited", question.replace("the market", "a little old market"), 1, False),
        ("half", " ".join(question.split()[:14]), 1, False),
        ("renamed", f"Try this: {variant}", 1, True),
        ("consistent", variant.split(" How")[0], 1, True),
        (
            "inconsistent",
            render_variant(**conflicting_slots, n="9", m="4").split(" How")[0],
            None,
            None,
        ),
        ("inconsistent around a quote", render_variant(**conflicting_slots), 1, False),
        ("phrase", "She gave 3 kg of apples at the market and left.", None, None),
        ("tie", RIVER_QUESTION, 2, False),
        ("tie", RIVER_QUESTION, 2, False),
        ("numbers", "Sum 11 23 35 47 59 61 and 73", 7, False),
        ("other numbers", "Sum 1, 2, 3, 4, 5, 6 and 7", 7, True),
        ("bare numbers", "1, 2, 3, 4, 5, 6, 7, 8 and 9", None, None),
        ("short item", "Yes or no?", 4, False),
        ("clean", filler, None, None),
        ("empty", "", None, None),
        (None, None, None, None),
    ]
    session = cramped if large else spark
    schema = "key string, text string, contaminated string"
    documents_df = table(
        schema, *[(name, text, "old") for name, text, *_ in cases], session=session
    )
    result_df = find_contamination(
        documents_df, table(BENCHMARK_SCHEMA, *ITEMS, session=session)
    )
    assert_same_rows(
        result_df.select(
            "key", "contaminated", "n_items", "item_id", "reparameterised"
        ),
        [
            (
                name,
                item_id is not None,
                (item_id is not None) + (name == "tie"),
                item_id,
                reparameterised,
            )
            for name, _, item_id, reparameterised in cases
        ],
    )


def assert_matches(table, items: list[str], cases: list[tuple]) -> None:
    """Check results against (text, item index, matched token count, reparameterised) cases."""
    documents_df = table("text string", *[text for text, *_ in cases])
    result_df = find_contamination(
        documents_df, table(BENCHMARK_SCHEMA, *enumerate(items))
    )
    assert_same_rows(
        result_df.select("text", "item_id", "matched_tokens", "reparameterised"), cases
    )


def test_detects_verbatim_match_next_to_slot_conflict(table):
    # Synthetic test sentence.
    quote = (
        "Nora walked down to the old harbour and asked the ferryman to wait there for"
    )
    words = render_variant().split()
    cases = [
        (f"{quote}. Nobody came.", 1, 15, False),
        (" ".join([*words[:16], "Nobody came."]), 0, 16, False),
        (" ".join(["Tom", *words[1:16]]), 0, 15, False),
        (" ".join([*words[4:16], "Nobody came."]), None, None, None),
    ]
    assert_matches(table, [render_variant(), f"{quote} Nora until dusk."], cases)


def test_detects_reparameterised_questions_with_many_slots(table):
    # Synthetic test questions.
    items = [
        "Tom ran 5 km in 20 minutes. Ann ran 7 km in 30 minutes. Who was faster?",
        "Convert 5 hours 20 minutes to seconds.",
        "Calculate 12 + 7 + 30 + 4 + 2",
        "What is the median of the values that are given in this list: 2, 4, 6, 8, 8, 8?",
    ]
    race_text = "Li ran 3 miles in 25 minutes. Omar ran 4 miles in 40 minutes."
    cases = [
        (f"{race_text} Who was faster?", 0, 17, True),
        (f"{race_text[3:]} Who was faster?", 0, 16, True),
        (f"we heard that {race_text} so they say", 0, 14, True),
        (
            "Li ran 3 miles in 25 days. Li ran 4 feet in 40 hours. Who was faster?",
            None,
            None,
            None,
        ),
        ("Convert 3 hours 45 minutes to seconds.", 1, 7, True),
        ("try this: Convert 2 days 6 hours to minutes, and be quick", 1, 7, True),
        ("About 3 hours 10 minutes to go.", None, None, None),
        ("Calculate 1 + 2 + 3 + 4 + 5", 2, 6, True),
        ("Pages 1, 2, 3, 4, 5", None, None, None),
        (items[3].replace("2, 4, 6, 8, 8, 8", "1, 3, 5, 7, 9, 11"), 3, 16, True),
    ]
    assert_matches(table, items, cases)


def test_items_shorter_than_window_match_as_whole_sentences(table):
    # Synthetic test questions.
    items = [
        "Who wrote Pride and Prejudice?",
        "Define entropy.",
        "Photosynthesis",
        "?!",
    ]
    items += ["True", "Rain. Why? Explain."]
    cases = [
        (items[0], 0, 5, False),
        (
            f"The quiz began with: {items[0].upper()} Nobody in the room knew.",
            0,
            5,
            False,
        ),
        ("The last task of the day\ndefine entropy", 1, 2, False),
        ("The last task of the day was to define entropy", None, None, None),
        ("It is true that the weather was fine all week.", None, None, None),
        ("enabled: true", None, None, None),
        ("It was a wet week all over the land. Rain! Why? Explain.", 5, 3, False),
        ("photosynthesis", 2, 1, False),
        ("Who wrote Romeo and Juliet?", None, None, None),
        ("Who wrote Pride and", None, None, None),
        ("?!", None, None, None),
    ]
    assert_matches(table, items, cases)


def test_multiword_name_or_number_fills_one_slot(table):
    # Synthetic test questions.
    race_template = (
        "{} ran {} km in 20 minutes. {} ran 7 km in 30 minutes. Who was faster?"
    )
    sale_template = (
        "{0} sold {1} tickets on the first day. How many did {0} sell after that?"
    )
    cases = [
        (
            race_template.format("Li Wei", 3, "Omar Khan").replace("km", "miles"),
            0,
            17,
            True,
        ),
        (race_template.format("Jean-Luc", "twenty-five", "Ann"), 0, 17, True),
        (f"Question: {sale_template.format('Ida', 9)}", 1, 18, True),
    ]
    items = [
        race_template.format("Tom", 5, "Ann"),
        sale_template.format("Mary Lou", "3 million"),
    ]
    assert_matches(table, items, cases)


def test_short_question_requires_all_words_to_match(table):
    # Synthetic test questions.
    cases = [
        ("Which of the following is not a prime number?", None, None, None),
        ("So which of the following is not a mammal, then?", 0, 8, False),
    ]
    assert_matches(table, ["Which of the following is not a mammal?"], cases)


def test_alignment_count_does_not_grow_with_items_sharing_a_prefix(table, monkeypatch):
    stem = "which of the following statements is true about"
    long_stem = generate_random_words(14, "stem")
    alignment_counts = []
    original_alignments = decontamination._alignments

    def spy_alignments(passages_df, window):
        alignment_counts.append(passages_df.count())
        return original_alignments(passages_df, window)

    def generate_question(prefix: str, seed) -> str:
        return " ".join([prefix, *generate_random_words(6, seed)])

    monkeypatch.setattr(decontamination, "_alignments", spy_alignments)
    cases = [
        (generate_question(stem, f"text {seed}"), None, None, None)
        for seed in range(50)
    ]
    cases += [
        (generate_question(stem, 6), 6, 14, False),
        (generate_question(" ".join(long_stem), "x"), 1, 14, False),
    ]
    for count in (20, 400):
        prefixes = [stem, " ".join(long_stem)] * (count // 2)
        assert_matches(
            table, list(map(generate_question, prefixes, range(count))), cases
        )
    assert alignment_counts == [4, 4]


def find_aligned_words(item: list[tuple], text: list[tuple]) -> set[int]:
    """Align (kind, value) tokens at every offset and return the item's matched word positions."""
    covered = set()
    for offset in range(-len(item), len(text)):
        overlap = {
            pos: text[pos + offset]
            for pos in range(len(item))
            if 0 <= pos + offset < len(text)
        }
        matched = {pos for pos, token in overlap.items() if token[0] == item[pos][0]}
        windows = [set(range(pos, pos + 6)) for pos in matched]
        aligned = set().union(*[window for window in windows if window <= matched])
        slots = [
            (*item[pos], overlap[pos][1])
            for pos in aligned
            if item[pos][0] in SLOT_VALUES
        ]
        name_slots = {slot for slot in slots if slot[0] == "name"}
        conflicts = len(set(slots)) - len({slot[1] for slot in slots})
        conflicts += len(name_slots) - len({slot[2] for slot in name_slots})
        if conflicts <= 0.1 * len(slots):
            covered |= aligned
    word_to_token = [pos for pos, (_, value) in enumerate(item) for _ in value.split()]
    return {word_pos for word_pos, pos in enumerate(word_to_token) if pos in covered}


def template_matches(item: list[tuple], text: list[tuple]) -> bool:
    literals = [
        [(word, word) for _, value in tokens for word in value.split()]
        for tokens in (item, text)
    ]
    return len(find_aligned_words(item, text) | find_aligned_words(*literals)) >= 13


def test_contamination_matches_reference_on_random_variants(table):
    rng = random.Random(0)

    def generate_filler(count: int) -> list[tuple]:
        return [(word, word) for word in generate_random_words(count, rng.random())]

    def generate_question() -> list[tuple]:
        kinds = rng.choices(list(SLOT_VALUES), k=rng.randint(5, 9))
        slots = [(kind, rng.choice(SLOT_VALUES[kind])) for kind in kinds]
        return [
            token
            for slot in slots
            for token in [*generate_filler(rng.randint(2, 3)), slot]
        ]

    def generate_variant(item: list[tuple]) -> list[tuple]:
        substitutions = {
            k: dict(zip(old, rng.sample(old, len(old))))
            for k, old in SLOT_VALUES.items()
        }
        noise_rate, tokens = rng.choice([0, 0.6]), []
        for kind, value in item[rng.choice([0, 0, 6]) :]:
            if kind in substitutions:
                source_value = (
                    rng.choice(SLOT_VALUES[kind])
                    if rng.random() < noise_rate
                    else value
                )
                value = substitutions[kind][source_value]
            tokens += [(kind, value), *generate_filler(rng.random() < 0.05)]
        return [
            *generate_filler(rng.randint(0, 9)),
            *tokens,
            *generate_filler(rng.randint(0, 9)),
        ]

    def to_rows(token_lists: list[list]) -> list[tuple]:
        return [
            (key, " ".join(value for _, value in tokens))
            for key, tokens in enumerate(token_lists)
        ]

    items = [generate_question() for _ in range(20)]
    texts = [generate_variant(items[key % 20]) for key in range(400)]
    expected = [
        (key, template_matches(items[key % 20], text)) for key, text in enumerate(texts)
    ]
    documents_df = table("key long, text string", *to_rows(texts))
    result_df = find_contamination(
        documents_df, table(BENCHMARK_SCHEMA, *to_rows(items))
    )
    assert_same_rows(result_df.select("key", "contaminated"), expected)
    assert 100 < sum(is_contaminated for _, is_contaminated in expected) < 300


def test_query_uses_only_builtin_functions(spark, corpus_dir, monkeypatch, capsys):
    monkeypatch.setattr(type(spark.range(0)), "rdd", None)
    queries.benchmark_contamination(spark, corpus_dir).explain("formatted")
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def test_empty_tables(table):
    assert find_contamination(
        table("text string"), table(BENCHMARK_SCHEMA, *ITEMS)
    ).isEmpty()
    result_df = find_contamination(
        table("text string", RIVER_QUESTION), table(BENCHMARK_SCHEMA)
    )
    assert not result_df.first().contaminated


def test_query_flags_only_documents_with_benchmark_ngram_overlap(
    spark, corpus_dir, corpus
):
    def extract_ngrams(text: str, n: int) -> set:
        words = re.findall(r"\w+", text.casefold())
        return set(zip(*[words[offset:] for offset in range(n)]))

    documents = corpus("documents")
    overlapping_ids = {}
    for n in (6, 13):
        benchmark_ngrams = set().union(
            *[extract_ngrams(text, n) for text in corpus("benchmark").text]
        )
        has_overlap = [
            not benchmark_ngrams.isdisjoint(extract_ngrams(text, n))
            for text in documents.text
        ]
        overlapping_ids[n] = set(documents.doc_id[has_overlap])
    result = queries.benchmark_contamination(spark, corpus_dir).toPandas()
    assert sorted(result.doc_id) == sorted(documents.doc_id)
    assert (
        set()
        < overlapping_ids[13]
        <= set(result.doc_id[result.contaminated])
        <= overlapping_ids[6]
    )

"""Detect benchmark items in a corpus, even if their numbers, names or units have been changed.

Documents and items are converted to templates, with a typed placeholder in each such slot, and
joined on the hashes of sliding token windows. Each hit seeds an alignment of the document with the
whole item, which shows how values were substituted. In a re-parameterised question, substitutions
are consistent: a name always maps to the same replacement. In a coincidental match they are not.
Texts are also matched verbatim, which detects quotes regardless of case. Only built-in Spark
functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyreckon.functions.columns import require_columns
from skyreckon.llm.bloom import BloomFilter
from skyreckon.llm.frames import (
    skew_safe_left_join,
    broadcast_if_small,
    column,
    temp_column_name,
    sanitize_text,
)
from skyreckon.llm.verdicts import join_verdicts
from skyreckon.runtime import materialize_with_size, materialize

NUMBER, NAME, UNIT, PRONOUN = 1, 2, 3, 4

# Numbers that are written as words.
NUMBER_WORDS = (
    """zero one two three four five six seven eight nine ten eleven twelve thirteen
    fourteen fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy
    eighty ninety hundred thousand million billion dozen""".split()
)
# Currency, percentage, length, speed, weight, volume, time and angle units; _UNITS adds plurals.
UNIT_WORDS = """$ € £ ¥ dollar euro cent yen % percent mm cm m km millimeter millimetre centimeter
    centimetre meter metre kilometer kilometre inch inches foot feet ft yard mile mph kph mg g kg
    gram kilogram ton tonne ounce oz pound lb ml liter litre cup pint gallon second minute hour day
    week month year degree""".split()
# Pronouns, which change along with names.
GENDERED_PRONOUNS = "he she him her his hers himself herself".split()
# Words that are capitalised at the start of a sentence but never treated as names.
SENTENCE_OPENERS = (
    """a after all an and as at before but by each every find for from how if in
    is it of on that the then there these they this to we what when where which who why
    you""".split()
)

_UNITS = [*UNIT_WORDS, *(f"{unit}s" for unit in UNIT_WORDS if len(unit) > 1)]
_SLOT_WORDS = [*NUMBER_WORDS, *_UNITS, *GENDERED_PRONOUNS]

_LETTER_PATTERN = r"[\p{L}\p{M}&&[^\x{3040}-\x{9FFF}]]"
_DIGITS_PATTERN = r"[0-9]++(?:,[0-9]{3}){0,6}+(?:\.[0-9]++)?"


def _build_word_pattern(words: list[str]) -> str:
    """Build a whole-word regex with a two-letter lookahead that rejects most other words early."""
    words = list(filter(str.isalpha, words))
    first_chars, second_chars = (
        "".join(sorted({word[i : i + 1] for word in words})) for i in (0, 1)
    )
    return f"(?i:(?=[{first_chars}](?:[{second_chars}]|(?![a-z])))(?:{'|'.join(words)}))(?!{_LETTER_PATTERN})"


_NUMBER_WORD_PATTERN = _build_word_pattern(NUMBER_WORDS)
_NAME_PATTERN = rf"(?=\p{{Lu}}\p{{Ll}})(?!{_build_word_pattern(_SLOT_WORDS + SENTENCE_OPENERS)}){_LETTER_PATTERN}++"
# A word, a number, or a single ideograph, kana, percent or currency sign.
_WORD_PATTERN = rf"[a-zA-Z]++{_LETTER_PATTERN}*+|{_LETTER_PATTERN}++|{_DIGITS_PATTERN}|[\p{{L}}%\p{{Sc}}]"
# In a template, a multi-word number or name fills a single slot.
_WORD_OR_RUN_PATTERN = (
    rf" ?+((?:{_DIGITS_PATTERN}|{_NUMBER_WORD_PATTERN})(?:[ -]{_NUMBER_WORD_PATTERN})++"
    rf"|(?=\p{{Lu}}{_LETTER_PATTERN}++[ -]\p{{Lu}}){_NAME_PATTERN}(?:[ -]{_NAME_PATTERN})++|{_WORD_PATTERN})"
)
# A colon ends a sentence only if at least three words follow it.
_SENTENCE_END_PATTERN = r"[\n\r!?。！？]|\.(?![0-9])|:(?=(?: ++[^\s.!?]++){3})"
_FILTER_BITS_PER_WINDOW = 64
_MOST_FILTER_BITS = 1 << 26
_FILTER_HASHES = 4


def find_contamination(
    df: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    window: int = 6,
    min_tokens: int = 13,
    max_conflicts: float = 0.1,
    stock_uses: int = 8,
) -> DataFrame:
    """Add ``contaminated``, the number of matched items (``n_items``), and the best match.

    An item matches if consistent alignments cover ``min_tokens`` of its words, or all if it has
    fewer. An alignment is consistent if its ratio of conflicts to slots is at most
    ``max_conflicts``. Verbatim windows always count, regardless of surrounding conflicts. The best
    match is the longest, with ties going to an unchanged match and then the smallest ``item_id``;
    ``matched_tokens``, ``coverage`` and ``reparameterised`` describe it. Verbatim matching ignores
    case and punctuation.

    A window that occurs more than ``stock_uses`` times in the benchmark is boilerplate. It counts
    only when aligned with a rarer window of the item, or within a span long enough to be a match.
    Items that share such a span in full are reported once, under the smallest id. An item shorter
    than a window must match a whole text, line or sentence verbatim.

    Null and empty texts are never flagged, and an empty benchmark flags nothing. Long texts are not
    truncated. The result depends only on the text, so duplicate rows and rows with null ids are
    treated like any other. Empty input produces empty output.
    """
    require_columns(df, [text])
    require_columns(benchmark, [item, item_text], "The benchmark")
    if not 1 <= window <= min_tokens:
        raise ValueError("A window must have between 1 and min_tokens words")
    items = materialize_with_size(_tokenize_items(benchmark, item, item_text))
    seeds = materialize_with_size(
        _build_seeds(items.frame, window, min_tokens, stock_uses)
    )
    lengths = sorted(seeds.frame.agg(F.collect_set("length")).first()[0])
    num_bits = min(_FILTER_BITS_PER_WINDOW * seeds.rows, _MOST_FILTER_BITS)
    seed_keys = seeds.frame.selectExpr("explode(array(head, key)) AS key")
    bloom_filter = BloomFilter.build(seed_keys, num_bits, _FILTER_HASHES)

    texts = df.select(
        _fingerprint(text).alias("document"), sanitize_text(text).alias("text")
    )
    hits = _build_document_keys(texts, bloom_filter, window, lengths).join(
        broadcast_if_small(seeds), "key"
    )
    passages = join_verdicts(
        _extract_aligned_passages(texts, hits), items, ["item", "verbatim"], "inner"
    )
    alignments = _alignments(passages, window).filter(
        f"conflicts <= {max_conflicts} * slots"
    )
    if lengths and lengths[0] < window:
        short_alignments = _align_short_items(
            texts, seeds.frame.filter(f"length < {window}"), window
        )
        alignments = alignments.unionByName(short_alignments, allowMissingColumns=True)
    matches = _compute_coverage(alignments).filter(
        f"matched_tokens >= least({min_tokens}, item_tokens)"
    )

    match_cols = ["item_id", "matched_tokens", "coverage", "reparameterised"]
    sort_key = F.expr("struct(-matched_tokens, reparameterised) AS order")
    best_match = F.min(F.struct(sort_key, *match_cols))
    fingerprint_col = temp_column_name()
    report_col = temp_column_name()
    reports = matches.groupBy(F.col("document").alias(fingerprint_col)).agg(
        F.struct(F.count("*").alias("n_items"), best_match.alias("best")).alias(
            report_col
        )
    )
    keyed_df = df.withColumn(fingerprint_col, _fingerprint(text))
    return (
        join_verdicts(keyed_df, reports, [fingerprint_col], "left")
        .withColumns(
            {
                "contaminated": F.col(report_col).isNotNull(),
                "n_items": F.coalesce(F.col(report_col)["n_items"], F.lit(0)),
                **{name: F.col(report_col)["best"][name] for name in match_cols},
            }
        )
        .drop(fingerprint_col, report_col)
    )


def _fingerprint(text: str) -> Column:
    """Return a 96-bit hash of the text, so that duplicate texts are evaluated once."""
    return F.struct(
        F.xxhash64(column(text)).alias("high"), F.hash(column(text)).alias("low")
    )


def _in_word_list_sql(word: str, word_list: list[str]) -> str:
    hashes = ", ".join(f"xxhash64('{entry}')" for entry in word_list)
    return f"{word} IN ({hashes})"


def _tokenize_variants(texts: DataFrame) -> DataFrame:
    """Tokenize each text ``verbatim`` and as a template, into ``tokens``, ``values`` and ``kinds``.

    A value is the token's hash. A kind is the slot type for template slots, otherwise the value.
    """
    slot_kind_sql = f"""CASE
        WHEN {_in_word_list_sql("value", NUMBER_WORDS)} THEN {NUMBER}
        WHEN {_in_word_list_sql("value", _UNITS)} THEN {UNIT}
        ELSE {PRONOUN} END"""
    first_word_hash = "xxhash64(lower(split(token, '[ -]')[0]))"
    kind_sql = f"""CASE
        WHEN {_in_word_list_sql("value", _SLOT_WORDS)} THEN {slot_kind_sql}
        WHEN token < ':' THEN {NUMBER}
        WHEN contains(token, ' ') OR contains(token, '-')
            THEN if({_in_word_list_sql(first_word_hash, NUMBER_WORDS)}, {NUMBER}, {NAME})
        WHEN xxhash64(token) = value OR {_in_word_list_sql("value", SENTENCE_OPENERS)} THEN value
        WHEN token = upper(token) THEN value
        ELSE {NAME} END"""
    kinds_sql = (
        f"if(verbatim, values, zip_with(tokens, values, (token, value) -> {kind_sql}))"
    )
    words_sql = "split(replace(array_join(text, ' '), '-', ' '), ' ')"
    return (
        texts.withColumn(
            "text", F.regexp_extract_all("text", F.lit(_WORD_OR_RUN_PATTERN), 1)
        )
        .withColumn("verbatim", F.explode(F.lit([True, False])))
        .withColumn(
            "tokens", F.expr(f"if(verbatim AND size(text) > 0, {words_sql}, text)")
        )
        .withColumn(
            "values", F.expr("transform(tokens, token -> xxhash64(lower(token)))")
        )
        .withColumn("kinds", F.expr(kinds_sql))
        .drop("text")
    )


def _window_key_sql(kinds_col: str, window: int) -> str:
    """Return SQL that hashes the window at ``start`` without allocating a slice."""
    tokens_sql = ", ".join(
        f"get({kinds_col}, start + {offset})" for offset in range(window)
    )
    return f"xxhash64(verbatim, {tokens_sql})"


def _positions_sql(length: int | str) -> str:
    return f"sequence(start, start + {length} - 1)"


def _has_enough_literals_sql(length: int | str, window: int) -> str:
    """Return SQL requiring ``window / 2`` literals in the ``length`` item tokens from ``start``."""
    is_literal = f"i -> item_kinds[i] NOT BETWEEN {NUMBER} AND {PRONOUN}"
    return f"2 * size(filter({_positions_sql(length)}, {is_literal})) >= {window}"


def _tokenize_items(benchmark: DataFrame, item: str, text: str) -> DataFrame:
    """Tokenize each benchmark item verbatim and as a template.

    ``firsts`` holds the word offset of each token, followed by the end offset.
    """
    items = benchmark.select(
        column(item).alias("item_id"), sanitize_text(text).alias("text")
    )
    items = items.distinct().withColumn("item", F.xxhash64("item_id", "text"))
    word_indices_sql = (
        "flatten(transform(tokens, token -> sequence(0, regexp_count(token, '[ -]'))))"
    )
    offsets_sql = f"transform(array_append({word_indices_sql}, 0), (step, word) -> if(step = 0, word, null))"
    return _tokenize_variants(items).selectExpr(
        "item",
        "verbatim",
        "item_id",
        f"size({word_indices_sql}) AS item_tokens",
        "size(tokens) AS span",
        "values AS item_values",
        "kinds AS item_kinds",
        f"array_compact({offsets_sql}) AS firsts",
    )


def _build_seeds(
    items: DataFrame, window: int, min_tokens: int, stock_uses: int
) -> DataFrame:
    """Build seeds, where ``head`` hashes a window and ``key`` the ``length`` tokens from its start.

    A window that is mostly slots would match every numeric table, and boilerplate would join many
    texts to many items. Such windows are extended to the item's minimum match length. If there are
    still too few literals, the first window is extended to the whole item. Extended seeds with the
    same key and pattern of repeated values are equivalent, so only the first is kept.
    """
    min_length_sql = f"least({min_tokens}, span)"
    length_sql = f"""CASE
        WHEN start + {min_length_sql} <= span AND {_has_enough_literals_sql(min_length_sql, window)} THEN {min_length_sql}
        WHEN start = 0 THEN span END"""
    values_sql = f"transform({_positions_sql('length')}, i -> item_values[i])"
    repeats_sql = f"xxhash64(transform({values_sql}, value -> array_position({values_sql}, value)))"
    windows = materialize(
        items.filter(f"span >= if(verbatim, 1, {window})")
        .withColumn(
            "start", F.expr(f"explode(sequence(0, greatest(span - {window}, 0)))")
        )
        .withColumn("length", F.expr(length_sql))
        .selectExpr(
            "struct(item_id, item, start AS item_start, verbatim, span) AS owner",
            "length",
            f"{_window_key_sql('item_kinds', window)} AS head",
            f"xxhash64(verbatim, transform({_positions_sql('length')}, i -> item_kinds[i])) AS key",
            f"if(length <= {min_tokens}, {repeats_sql}, item) AS repeats",
            f"span >= {window} AND {_has_enough_literals_sql(window, window)} AS wordy",
        )
    )
    frequent_windows = windows.groupBy("head").count().filter(f"count > {stock_uses}")
    is_selective = F.expr("wordy AND count IS NULL")
    unextended = {
        "length": F.lit(window),
        "key": F.col("head"),
        "repeats": F.xxhash64("owner"),
    }
    return (
        skew_safe_left_join(windows, frequent_windows, ["head"])
        .withColumns(
            {
                name: F.when(is_selective, unextended[name]).otherwise(F.col(name))
                for name in unextended
            }
        )
        .filter("length IS NOT NULL")
        .groupBy("head", "key", "length", "repeats")
        .agg(F.min("owner").alias("owner"))
        .select("head", "key", "length", "owner.*")
    )


def _build_document_keys(
    texts: DataFrame, bloom_filter: BloomFilter, window: int, lengths: list[int]
) -> DataFrame:
    """Build join keys for document windows, pruning nearly all of them with the Bloom filter.

    Keys are exploded before they are probed. Otherwise Spark inlines the hash into every probe,
    and the generated method becomes too large for the JVM to compile. Only windows that pass the
    filter are extended to the longer seed ``lengths``.
    """
    last_start_sql = f"size(kinds) - {window}"
    extended_lengths = [length for length in lengths if length > window]
    return (
        _tokenize_variants(texts)
        .withColumn(
            "start",
            F.expr(
                f"explode(if({last_start_sql} < 0, null, sequence(0, {last_start_sql})))"
            ),
        )
        .withColumn(
            "key", F.expr(f"explode(array({_window_key_sql('kinds', window)}))")
        )
        .filter(bloom_filter.might_contain(F.col("key")))
        .withColumn("length", F.explode(F.lit([window, *extended_lengths])))
        .withColumn(
            "key", F.expr("xxhash64(verbatim, slice(kinds, start + 1, length))")
        )
        .withColumn("key", F.explode(F.array("key")))
        .filter(bloom_filter.might_contain(F.col("key")))
        .select("document", "start", "key")
    )


def _extract_aligned_passages(texts: DataFrame, hits: DataFrame) -> DataFrame:
    """Extract the document tokens aligned with an item, once for each offset that has a hit.

    Documents with hits are tokenized again to avoid carrying the text through a join for each hit.
    """
    location_sql = "struct(item, verbatim, span, start - item_start AS shift)"
    hit_locations = hits.groupBy("document").agg(
        F.expr(f"collect_set({location_sql}) AS places")
    )

    def aligned_slice_sql(array_col: str) -> str:
        slice_sql = (
            f"slice({array_col}, greatest(shift, 0) + 1, span + least(shift, 0))"
        )
        return f"concat(array_repeat(0L, -shift), {slice_sql}) AS {array_col}"

    return (
        _tokenize_variants(join_verdicts(texts, hit_locations, ["document"], "inner"))
        .selectExpr(
            "document", "values", "kinds", "verbatim AS reading", "inline(places)"
        )
        .filter("verbatim = reading")
        .selectExpr(
            "document",
            "item",
            "verbatim",
            aligned_slice_sql("values"),
            aligned_slice_sql("kinds"),
        )
    )


def _alignments(passages: DataFrame, window: int) -> DataFrame:
    """Align each passage twice: on windows with enough literals, and on all matching windows.

    The two are scored separately, so a conflict in the wider alignment does not affect the narrower
    one. Verbatim alignments cannot have conflicts. ``conflicts`` counts values with more than one
    replacement, and names that replace more than one name. An alignment with substitutions is
    dropped unless at least one non-numeric token is unchanged.
    """
    same_kind = "item_kinds[i] <=> get(kinds, i)"
    is_match = f"forall({_positions_sql(window)}, i -> {same_kind} OR item_values[i] <=> get(values, i))"
    is_strict_match = f"forall({_positions_sql(window)}, i -> {same_kind}) AND {_has_enough_literals_sql(window, window)}"
    match_starts_sql = f"filter(sequence(0, span - {window}), start -> {is_match})"
    start_sets_sql = (
        f"array_distinct(array(filter(starts, start -> {is_strict_match}), starts))"
    )
    token_positions_sql = (
        f"array_distinct(flatten(transform(starts, start -> {_positions_sql(window)})))"
    )
    token_sql = "struct(i AS place, item_kinds[i] AS kind, item_values[i] AS old, values[i] AS new)"
    word_positions_sql = "flatten(transform(tokens, t -> sequence(firsts[t.place], firsts[t.place + 1] - 1)))"
    is_anchored = f"""forall(tokens, t -> t.old = t.new)
        OR exists(tokens, t -> t.old = t.new AND t.kind != {NUMBER})"""

    def count_distinct_sql(slots_col: str, value_sql: str) -> str:
        return f"size(array_distinct(transform({slots_col}, slot -> {value_sql})))"

    pair_hash = "xxhash64(slot.old, slot.new)"
    return (
        passages.withColumn("starts", F.expr(match_starts_sql))
        .withColumn("starts", F.explode(F.expr(start_sets_sql)))
        # Explode so that Spark does not recompute the tokens for each reference in a filter.
        .withColumn(
            "tokens",
            F.expr(
                f"explode(array(transform({token_positions_sql}, i -> {token_sql})))"
            ),
        )
        .filter(is_anchored)
        .withColumn(
            "filled",
            F.expr(f"filter(tokens, t -> t.kind IN ({NUMBER}, {NAME}, {UNIT}))"),
        )
        .withColumn("names", F.expr(f"filter(filled, slot -> slot.kind = {NAME})"))
        .selectExpr(
            "document",
            "item",
            "item_id",
            "item_tokens",
            f"{word_positions_sql} AS positions",
            "exists(filled, slot -> slot.old != slot.new) AS changed",
            "size(filled) AS slots",
            f"""{count_distinct_sql("filled", pair_hash)} - {count_distinct_sql("filled", "slot.old")}
            + {count_distinct_sql("names", pair_hash)} - {count_distinct_sql("names", "slot.new")} AS conflicts""",
        )
    )


def _align_short_items(texts: DataFrame, seeds: DataFrame, window: int) -> DataFrame:
    """Match items shorter than a window verbatim against runs of whole sentences."""
    sentence_words = F.transform(
        F.split("text", _SENTENCE_END_PATTERN),
        lambda sentence: F.regexp_extract_all(sentence, F.lit(_WORD_PATTERN), 0),
    )
    hashes_sql = f"""transform(filter(sentences, words -> size(words) > 0), words ->
        if(size(words) < {window}, transform(words, word -> xxhash64(lower(word))), array(0L)))"""
    sentence_exprs = [f"get(sentences, first + {offset})" for offset in range(window)]
    run_hashes_sql = ", ".join(
        f"xxhash64(true, {', '.join(sentence_exprs[:n])})" for n in range(1, window)
    )
    keys_sql = f"array_distinct(flatten(transform(sentences, (words, first) -> array({run_hashes_sql}))))"
    sentences = texts.withColumn("sentences", sentence_words).withColumn(
        "sentences", F.expr(hashes_sql)
    )
    keyed_df = sentences.selectExpr("document", f"explode_outer({keys_sql}) AS key")
    return join_verdicts(keyed_df, seeds, ["key"], "inner").selectExpr(
        "document",
        "item",
        "item_id",
        "span AS item_tokens",
        "sequence(0, span - 1) AS positions",
        "false AS changed",
    )


def _compute_coverage(alignments: DataFrame) -> DataFrame:
    """Compute coverage per document and item across all of their alignments.

    An item that was edited, or is quoted in parts, aligns at several offsets.
    """
    return (
        alignments.withColumn("position", F.explode("positions"))
        .groupBy("document", "item", "item_id", "item_tokens")
        .agg(
            F.size(F.collect_set("position")).alias("matched_tokens"),
            F.max("changed").alias("reparameterised"),
        )
        .withColumn("coverage", F.expr("matched_tokens / item_tokens"))
    )

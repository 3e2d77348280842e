"""DuckDB reference SQL for the narrative queries."""

from functools import reduce

from skyreckon.aviation import BOILERPLATE_PATTERNS, NORMALIZATION_RULES
from skyreckon.functions.text import ASCII_SPELLINGS

# Split on NUL first, because strip_accents truncates a string at its first NUL character.
_UNACCENTED = """array_to_string([strip_accents(piece)
    FOR piece IN string_split(lower(coalesce(narr_cause, 'missing')), chr(0))], chr(0))"""
_ASCII_FOLDING_RULES = [*ASCII_SPELLINGS.items(), (r"[^\x00-\x7f]", " ")]
_BOILERPLATE_RULES = [(pattern, " ") for pattern in BOILERPLATE_PATTERNS]
_CANONICALIZATION_RULES = [
    (pattern, replacement.replace("$", "\\"))
    for pattern, replacement, _ in NORMALIZATION_RULES
]
_SCRUB_RULES = [
    (r"https?://\S+", " "),
    (r"\S+@\S+", " "),
    ("[^a-z0-9]+", " "),
    ("^ | $", ""),
]


def _apply_rules_sql(rules: list[tuple[str, str]]) -> str:
    def apply_rule(expr: str, rule: tuple[str, str]) -> str:
        pattern, replacement = (part.replace("'", "''") for part in rule)
        # DuckDB does not treat the vertical tab as whitespace.
        pattern = pattern.replace(r"\s", r"[\s\v]").replace(r"\S", r"[^\s\v]")
        return f"regexp_replace({expr}, '{pattern}', '{replacement}', 'g')"

    return reduce(apply_rule, _ASCII_FOLDING_RULES + rules, _UNACCENTED)


def _narratives_sql(rules: list[tuple[str, str]], alias: str = "narr_cause") -> str:
    return (
        f"SELECT record_no, {_apply_rules_sql(rules)} AS {alias} FROM accident_records"
    )


def term_ctes(source_table: str = "accident_records") -> str:
    """Build the ``words`` and ``pairs`` (bigram) CTEs, with one row per occurrence."""
    return f"""
    WITH cleaned AS (SELECT *, {_apply_rules_sql(_BOILERPLATE_RULES + _CANONICALIZATION_RULES + _SCRUB_RULES)} AS clean FROM {source_table}),
    pieces AS (
        SELECT * EXCLUDE (narr_cause, clean), unnest(string_split(clean, ' ')) AS term,
            generate_subscripts(string_split(clean, ' '), 1) AS place
        FROM cleaned WHERE clean != 'missing'
    ),
    words AS (
        SELECT * FROM pieces WHERE length(term) > 1 AND term NOT IN (SELECT word FROM stop_words)
    ),
    pairs AS (
        SELECT * FROM (
            SELECT record_no,
                term || ' ' || lead(term) OVER (PARTITION BY record_no ORDER BY place) AS term
            FROM words
        ) WHERE term IS NOT NULL
    )"""


FOLDED_NARRATIVES = _narratives_sql([])

NARRATIVES_WITHOUT_BOILERPLATE = _narratives_sql(_BOILERPLATE_RULES)

CANONICAL_NARRATIVES = _narratives_sql(_BOILERPLATE_RULES + _CANONICALIZATION_RULES)

SCRUBBED_NARRATIVES = _narratives_sql(_SCRUB_RULES)

CLEAN_NARRATIVES = _narratives_sql(
    _BOILERPLATE_RULES + _CANONICALIZATION_RULES + _SCRUB_RULES, "narr_clean"
)

NARRATIVE_WORDS = f"""{term_ctes()}
SELECT record_no, (row_number() OVER (PARTITION BY record_no ORDER BY place) - 1)::INT AS position,
    term AS word
FROM words"""

WORD_COUNTS = f"""{term_ctes()}
SELECT term AS word, count(*) AS occurrences, count(DISTINCT record_no) AS document_count,
    min(record_no) AS first_record_no
FROM words GROUP BY term"""

BIGRAM_COUNTS = f"""{term_ctes()}
SELECT term AS bigram, count(*) AS occurrences, count(DISTINCT record_no) AS document_count
FROM pairs GROUP BY term HAVING document_count >= 3"""

TOP_WORDS = f"""{term_ctes()}
SELECT (row_number() OVER (ORDER BY count(*) DESC, min([record_no, place])))::INT AS term_rank,
    term, count(*) AS occurrences
FROM words GROUP BY term QUALIFY term_rank <= 200"""

TOP_WORD_PAIRS = f"""
SELECT (row_number() OVER (ORDER BY occurrences DESC, bigram))::INT AS term_rank, bigram AS term,
    occurrences
FROM ({BIGRAM_COUNTS}) QUALIFY term_rank <= 200"""

NARRATIVE_TERM_REPORT = f"""
SELECT 'word' AS kind, * FROM ({TOP_WORDS}) UNION ALL SELECT 'bigram', * FROM ({TOP_WORD_PAIRS})"""


def _weights(term_counts_sql: str) -> str:
    return f"""
    WITH terms(term, occurrences) AS ({term_counts_sql})
    SELECT coalesce(singular.term, terms.term) AS term, sum(terms.occurrences)::BIGINT occurrences,
        sum(terms.occurrences) / max(sum(terms.occurrences)) OVER () AS weight
    FROM terms LEFT JOIN terms singular
        ON terms.term = singular.term || 's' AND NOT suffix(terms.term, 'ss')
    GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 200"""


WORD_CLOUD_WEIGHTS = _weights(
    f"SELECT word, occurrences FROM ({WORD_COUNTS}) WHERE regexp_matches(word, '[a-z]')"
)

_PAIR_WEIGHTS = _weights(
    f"SELECT replace(bigram, ' ', '_'), occurrences FROM ({BIGRAM_COUNTS})"
)

CLOUD_TERM_WEIGHTS = f"""
SELECT 'word' AS kind, * FROM ({WORD_CLOUD_WEIGHTS})
UNION ALL SELECT 'bigram', * FROM ({_PAIR_WEIGHTS})"""

TOP_WORDS_BY_MAKE = f"""{term_ctes()}
SELECT acft_make, (row_number() OVER (
        PARTITION BY acft_make ORDER BY count(*) DESC, min([record_no, place])))::INT AS term_rank,
    term AS word, count(*) AS occurrences,
    count(*) / sum(count(*)) OVER (PARTITION BY acft_make) AS share
FROM words WHERE acft_make IS NOT NULL GROUP BY acft_make, term QUALIFY term_rank <= 10"""

WORD_TRENDS = f"""{term_ctes()},
seen AS (SELECT DISTINCT term, record_no, year(ev_date)::INT AS y FROM words WHERE y IS NOT NULL),
years AS (SELECT y, count(DISTINCT record_no) AS documents FROM seen GROUP BY y),
grid AS (
    SELECT term, count(*) AS document_count, min(y) AS first_year, max(y) AS last_year,
        unnest((SELECT list(y) FROM years)) AS y
    FROM seen GROUP BY term HAVING count(*) >= 3
)
SELECT term AS word, document_count, first_year, last_year,
    if(count(*) > 1, regr_slope(coalesce(n, 0) / documents, y), NULL) AS slope
FROM grid JOIN years USING (y)
LEFT JOIN (SELECT term, y, count(*) AS n FROM seen GROUP BY 1, 2) USING (term, y)
GROUP BY 1, 2, 3, 4"""

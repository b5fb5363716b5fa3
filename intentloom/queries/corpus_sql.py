"""DuckDB reference queries for :mod:`intentloom.queries.corpus`."""

from intentloom.queries.shared_sql import (
    SLOT_PATTERN,
    WHITESPACE_CHARS,
    clean_rows_sql,
    strip_sql,
)

_CLEAN_CORPUS = clean_rows_sql("corpus_rows")
_DISTINCT_TEXTS = f"(SELECT DISTINCT instruction FROM {_CLEAN_CORPUS})"
_WORD_COUNTS = f"(SELECT len(regexp_extract_all(instruction, '[^{WHITESPACE_CHARS}]+'))::INT AS words FROM {_DISTINCT_TEXTS})"
_SLOT_MARKERS = "(SELECT coalesce(list('{{' || slot_name || '}}'), []) FROM template_slots) AS markers"
_MASKED_TEXT = (
    "list_reduce(markers, lambda text, marker: replace(text, marker, '#'), instruction)"
)


def _column_profile_sql(column: str) -> str:
    return f"""
    SELECT '{column}' AS column_name, count(*) AS n_rows, count(*) - count({column}) AS n_missing,
           count(*) FILTER (coalesce({strip_sql(column)}, '') = '') AS n_blank, count(DISTINCT {column}) AS n_distinct
    FROM corpus_rows
    """


def _column_state_sql(column: str) -> str:
    return f"CASE WHEN {column} IS NULL THEN 'missing' WHEN {strip_sql(column)} = '' THEN 'blank' ELSE 'ok' END"


CORPUS_PREVIEW = f"""
(SELECT 'corpus' AS view_name, row_id, instruction, intent FROM corpus_rows ORDER BY row_id LIMIT 5)
UNION ALL
(SELECT 'templated', row_id, instruction, intent FROM corpus_rows
 WHERE regexp_matches(instruction, {SLOT_PATTERN}) ORDER BY row_id LIMIT 5)
"""

CORPUS_QUALITY_PROFILE = (
    f"{_column_profile_sql('instruction')} UNION ALL {_column_profile_sql('intent')}"
)

INCOMPLETE_MESSAGES = f"""
SELECT row_id, {_column_state_sql("instruction")} AS instruction_state, {_column_state_sql("intent")} AS intent_state
FROM corpus_rows
WHERE instruction_state <> 'ok' OR intent_state <> 'ok'
"""

LABEL_CONFLICTS = f"""
WITH clean AS {_CLEAN_CORPUS},
conflicts AS (SELECT instruction, count(DISTINCT intent) AS n_intents FROM clean GROUP BY ALL HAVING n_intents > 1)
SELECT instruction, intent, count(*) AS n_rows, min(row_id) AS first_row_id, n_intents
FROM clean JOIN conflicts USING (instruction)
GROUP BY ALL
"""

PREPARE_CORPUS_GATES = f"""
WITH clean AS {_CLEAN_CORPUS},
gates(gate, violations) AS (
    SELECT 'missing', count(*) FROM corpus_rows WHERE instruction IS NULL OR intent IS NULL
    UNION ALL
    SELECT 'blank', count(instruction || intent) - (SELECT count(*) FROM clean) FROM corpus_rows
    UNION ALL
    SELECT 'conflict', count(*) FROM (SELECT 1 FROM clean GROUP BY instruction HAVING count(DISTINCT intent) > 1)
    UNION ALL
    SELECT 'unfilled', count(DISTINCT instruction) FROM (SELECT *, {_SLOT_MARKERS} FROM clean)
    WHERE regexp_matches({_MASKED_TEXT}, {SLOT_PATTERN})
    UNION ALL
    SELECT 'small_class', count(*) FROM (SELECT 1 FROM clean GROUP BY intent HAVING count(DISTINCT instruction) < 2)
)
SELECT gate, violations, violations = 0 AS passed FROM gates
"""

DEDUP_FIRST_TEXT = f"""
SELECT row_id, instruction, intent FROM {_CLEAN_CORPUS}
QUALIFY row_number() OVER (PARTITION BY instruction ORDER BY row_id) = 1
"""

TEMPLATED_MESSAGES = f"""
SELECT row_id, instruction, len(regexp_extract_all(instruction, {SLOT_PATTERN}))::INT AS n_slots
FROM corpus_rows
WHERE n_slots > 0
"""

UNFILLED_SLOTS = f"""
SELECT slot, count(*) AS n_occurrences, count(DISTINCT row_id) AS n_rows, min(row_id) AS first_row_id
FROM (
    SELECT row_id, unnest(regexp_extract_all({_MASKED_TEXT}, {SLOT_PATTERN})) AS slot
    FROM (SELECT *, {_SLOT_MARKERS} FROM corpus_rows)
)
GROUP BY slot
"""

INTENT_CLASS_BALANCE = f"""
SELECT intent, n_rows, (row_number() OVER (ORDER BY n_rows, intent))::INT AS size_rank,
       max(n_rows) OVER () / min(n_rows) OVER () AS imbalance_ratio
FROM (SELECT intent, count(*) AS n_rows FROM ({DEDUP_FIRST_TEXT}) GROUP BY intent)
"""

WORD_LENGTH_SUMMARY = f"""
SELECT count(*) AS n_messages, avg(words) AS mean_words, stddev_samp(words) AS std_words, min(words) AS min_words,
       quantile_cont(words, 0.05) AS p05, quantile_cont(words, 0.5) AS p50, quantile_cont(words, 0.95) AS p95,
       max(words) AS max_words
FROM {_WORD_COUNTS}
"""

WORD_LENGTH_HISTOGRAM = f"""
WITH lengths AS {_WORD_COUNTS},
ends AS (
    SELECT if(min(words) = max(words), 0.5, 0)::DOUBLE AS pad, min(words) - pad AS low, max(words) + pad AS high
    FROM lengths HAVING count(*) > 0
),
bins AS (
    SELECT bin_no::INT AS bin_no, low + (high - low) * bin_no / 16 AS lower_edge,
           low + (high - low) * (bin_no + 1) / 16 AS upper_edge
    FROM (SELECT *, unnest(range(16)) AS bin_no FROM ends)
)
SELECT bin_no, lower_edge, upper_edge, count(words) AS n_messages
FROM bins LEFT JOIN lengths ON words >= lower_edge AND (words < upper_edge OR bin_no = 15)
GROUP BY ALL
"""

TEXT_FLAG_COUNTS = rf"""
SELECT count(*) AS n_messages,
       count(*) FILTER (regexp_matches(instruction, {SLOT_PATTERN})) AS with_slot,
       count(*) FILTER (regexp_matches(instruction, '\p{{Nd}}')) AS with_digit,
       count(*) FILTER (regexp_matches(instruction, '[^\x00-\x7F]')) AS with_non_ascii
FROM {_DISTINCT_TEXTS}
"""

SPLIT_COUNTS_BY_INTENT = f"""
WITH classes AS (
    SELECT intent, count(*) AS n_total, sum(count(*)) OVER () AS n, (n + 4) // 5 AS held
    FROM ({DEDUP_FIRST_TEXT}) GROUP BY intent
),
tested AS (
    SELECT intent, n_total,
           n_total * held // n + (
               row_number() OVER (ORDER BY n_total * held % n DESC, intent) <= held - sum(n_total * held // n) OVER ()
           )::INT AS n_test,
           n - held AS rest, (n - held + 7) // 8 AS second
    FROM classes
),
validated AS (
    SELECT intent, n_total, n_test::BIGINT AS n_test,
           (product // rest + (
               row_number() OVER (ORDER BY product % rest DESC, intent) <= second - sum(product // rest) OVER ()
           )::INT)::BIGINT AS n_validation
    FROM (SELECT * REPLACE (greatest(rest, 1) AS rest), (n_total - n_test) * second AS product FROM tested)
)
SELECT intent, n_total - n_test - n_validation AS n_train, n_validation, n_test, n_total,
       n_train > 0 AND n_validation > 0 AND n_test > 0 AS covered
FROM validated
"""

"""DuckDB reference queries for :mod:`intentloom.queries.batches`."""

from intentloom.queries.shared_sql import clean_rows_sql

_CLEAN_BATCHES = clean_rows_sql("retrain_batches")

DROP_INVALID_MESSAGES = f"SELECT batch_id, instruction, intent FROM {_CLEAN_BATCHES}"

DEDUP_BATCH_PAIRS = f"SELECT batch_id, instruction, intent, count(*) AS n_copies FROM {_CLEAN_BATCHES} GROUP BY ALL"

UNKNOWN_BATCH_LABELS = f"""
SELECT batch_id, intent, count(*) AS n_rows FROM {_CLEAN_BATCHES} ANTI JOIN intent_labels USING (intent) GROUP BY ALL
"""

UNDERSIZED_BATCH_LABELS = f"""
SELECT batch_id, intent, any_value(clean.instruction) AS instruction, count(*) AS n_rows
FROM {_CLEAN_BATCHES} clean
GROUP BY batch_id, intent
HAVING count(DISTINCT clean.instruction) = 1
"""

VALIDATE_RETRAIN_BATCHES = f"""
WITH valid AS (
    SELECT batch_id, count(*) AS n_valid, count(DISTINCT (instruction, intent)) AS n_pairs,
           count(DISTINCT intent) AS n_intents
    FROM {_CLEAN_BATCHES} GROUP BY batch_id
)
SELECT batch_id, n_rows, coalesce(n_valid, 0) AS n_valid, coalesce(n_pairs, 0) AS n_pairs,
       coalesce(n_intents, 0) AS n_intents,
       CASE WHEN valid.n_valid IS NULL THEN 'empty'
            WHEN batch_id IN (SELECT batch_id FROM ({UNKNOWN_BATCH_LABELS})) THEN 'unknown_label'
            WHEN batch_id IN (SELECT batch_id FROM ({UNDERSIZED_BATCH_LABELS})) THEN 'small_class'
            ELSE 'accepted' END AS verdict
FROM (SELECT batch_id, count(*) AS n_rows FROM retrain_batches GROUP BY batch_id) LEFT JOIN valid USING (batch_id)
"""

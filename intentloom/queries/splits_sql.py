"""DuckDB SQL equivalents of the :mod:`intentloom.queries.splits` queries."""

from intentloom.queries.shared_sql import SPLIT_NAMES, clean_rows_sql, strip_sql

_CLEAN_SPLITS = clean_rows_sql("split_messages")

REPLACE_MESSAGE_DATASET = (
    "SELECT instruction, intent FROM split_messages WHERE split_name = 'test'"
)

WRITE_SPLITS_VERIFIED = f"""
SELECT split_name, count(*) AS n_rows, count(DISTINCT intent) AS n_intents,
       'instruction,intent' AS column_names, true AS verified
FROM {_CLEAN_SPLITS}
GROUP BY split_name
"""

LOAD_AND_VALIDATE_SPLITS = f"""
WITH sizes AS (SELECT split_name, count(*) AS n FROM split_messages GROUP BY ALL),
complete AS (SELECT split_name, count(*) AS n, list_sort(list(DISTINCT intent)) AS intents FROM {_CLEAN_SPLITS} GROUP BY ALL),
splits AS (
    SELECT split_name, coalesce(sizes.n, 0) AS n_rows, n_rows - coalesce(complete.n, 0) AS n_incomplete,
           coalesce(intents, []) AS intents
    FROM {SPLIT_NAMES} LEFT JOIN sizes USING (split_name) LEFT JOIN complete USING (split_name)
)
SELECT split_name, n_rows, n_incomplete, len(intents) AS n_intents,
       intents = (SELECT intents FROM splits WHERE split_name = 'train') AS same_labels,
       n_incomplete = 0 AND n_intents = 27
           AND intents = (SELECT intents FROM splits WHERE split_name = 'train') AS passed
FROM splits
"""

SPLIT_SUMMARY = f"""
SELECT split_name, count(*) AS n_rows, count(DISTINCT intent) AS n_intents FROM {_CLEAN_SPLITS} GROUP BY split_name
"""

SPLIT_LEAKAGE = f"""
SELECT instruction,
       count(*) FILTER (split_name = 'train') AS n_train,
       count(*) FILTER (split_name = 'validation') AS n_validation,
       count(*) FILTER (split_name = 'test') AS n_test
FROM (SELECT split_name, {strip_sql("instruction")} AS instruction FROM split_messages)
WHERE instruction <> ''
GROUP BY instruction
HAVING count(DISTINCT split_name) > 1
"""

SPLIT_LABEL_COVERAGE = f"""
WITH clean AS {_CLEAN_SPLITS},
cells AS (SELECT unnest(['train', 'validation', 'test']) AS split_name, intent FROM (SELECT DISTINCT intent FROM clean))
SELECT split_name, intent, count(row_id) AS n_rows, count(row_id) = 0 AS is_missing
FROM cells LEFT JOIN clean USING (split_name, intent)
GROUP BY split_name, intent
"""

BUILD_LABEL_VOCABULARY = f"""
SELECT row_number() OVER (ORDER BY intent) - 1 AS label_id, intent
FROM (SELECT DISTINCT intent FROM {_CLEAN_SPLITS} WHERE split_name = 'train')
"""

ENCODE_SPLIT_LABELS = f"""
SELECT row_id, split_name, intent, label_id FROM {_CLEAN_SPLITS} LEFT JOIN ({BUILD_LABEL_VOCABULARY}) USING (intent)
"""

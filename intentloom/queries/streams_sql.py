"""DuckDB SQL that reproduces the final results of the :mod:`intentloom.queries.streams` queries."""

from intentloom.queries.shared_sql import LABELED_MESSAGES
from intentloom.queries.topics_sql import INGEST_TOPIC_TO_LAKEHOUSE

STREAM_UNLABELED_RECORDS = """
SELECT 'commands-stream' AS topic, 'unknown_intent' AS record_key,
       coalesce('{"instruction":' || to_json(instruction) || '}', '{}') AS record_value
FROM split_messages
WHERE split_name = 'test'
"""

STREAM_INGEST_LAKEHOUSE = INGEST_TOPIC_TO_LAKEHOUSE

STREAM_INTENT_COUNTS = f"""
SELECT make_timestamp(epoch_us(record_ts))::DATE AS record_day, intent, count(*) AS n_records
FROM {LABELED_MESSAGES}
GROUP BY ALL
"""

STREAM_DEDUP_PAIRS = f"SELECT DISTINCT instruction, intent FROM {LABELED_MESSAGES}"

STREAM_LABEL_CONFLICTS = f"""
SELECT instruction, count(DISTINCT intent) AS n_intents, count(*) AS n_records
FROM {LABELED_MESSAGES}
GROUP BY instruction
HAVING n_intents > 1
"""

"""DuckDB SQL equivalents of the :mod:`intentloom.queries.topics` queries."""

from intentloom.queries.shared_sql import LABELED_MESSAGES, PARSED_RECORDS

_TABLE_COLUMNS = "command_key, instruction, intent, record_ts AS kafka_timestamp"

PUBLISH_LABELED_RECORDS = """
SELECT 'commands-batch' AS topic, intent AS record_key,
       '{' || concat_ws(',', '"instruction":' || to_json(instruction), '"intent":' || to_json(intent)) || '}'
           AS record_value
FROM split_messages
WHERE split_name = 'test'
"""

INGEST_TOPIC_TO_LAKEHOUSE = (
    f"SELECT {_TABLE_COLUMNS} FROM {PARSED_RECORDS} WHERE topic = 'commands-batch'"
)

LAKEHOUSE_APPEND_EXISTING = f"""
SELECT {_TABLE_COLUMNS} FROM {PARSED_RECORDS} WHERE topic IN ('commands-batch', 'commands-stream')
"""

LAKEHOUSE_PREVIEW = f"""
{INGEST_TOPIC_TO_LAKEHOUSE}
ORDER BY kafka_timestamp, command_key NULLS FIRST, instruction NULLS FIRST, intent NULLS FIRST
LIMIT 10
"""

INCREMENTAL_TOPIC_INGEST = f"""
SELECT partition_no, record_offset,
       if(2 * record_offset <= min(record_offset) OVER part + max(record_offset) OVER part, 1, 2) AS run_no,
       {_TABLE_COLUMNS}
FROM {PARSED_RECORDS}
WHERE topic = 'commands-batch'
WINDOW part AS (PARTITION BY partition_no)
"""

LAKEHOUSE_INGEST_AUDIT = f"""
SELECT topic, partition_no, count(*) AS n_records, min(record_offset) AS first_offset,
       max(record_offset) AS last_offset,
       count(*) FILTER (instruction IS NULL AND intent IS NULL) AS n_empty,
       count(*) FILTER (intent IS NOT NULL AND command_key IS DISTINCT FROM intent) AS n_key_mismatch,
       count(*) - count(DISTINCT [record_key, record_value]) AS n_repeats
FROM {PARSED_RECORDS}
GROUP BY topic, partition_no
"""

TOPIC_TO_RETRAIN_BATCH = f"""
SELECT instruction, intent
FROM (SELECT DISTINCT instruction, intent FROM {LABELED_MESSAGES} SEMI JOIN intent_labels USING (intent))
QUALIFY count(*) OVER (PARTITION BY intent) >= 2
"""

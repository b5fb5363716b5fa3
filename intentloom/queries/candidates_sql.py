"""DuckDB reference queries for :mod:`intentloom.queries.candidates`."""

from intentloom.queries.shared_sql import class_report_sql, metrics

_PREDICTIONS = (
    "(SELECT DISTINCT * FROM epoch_predictions WHERE predicted_id IS NOT NULL)"
)
_KNOWN_PREDICTIONS = f"""(
    SELECT * FROM {_PREDICTIONS}
    WHERE actual_id IN (SELECT label_id FROM intent_labels) AND predicted_id IN (SELECT label_id FROM intent_labels)
)"""
_CHECKPOINTS = f"(SELECT DISTINCT model_name, epoch FROM {_KNOWN_PREDICTIONS})"

EPOCH_METRICS = f"SELECT * FROM {metrics(_PREDICTIONS, 'model_name, epoch')}"

_HISTORY = f"""(
    WITH judged AS (
        SELECT *, coalesce(macro_f1 > max(macro_f1) OVER earlier + 0.000001, true) AS improved
        FROM ({EPOCH_METRICS})
        WINDOW earlier AS (PARTITION BY model_name ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    ),
    run AS (
        SELECT * FROM judged j
        WHERE NOT EXISTS (FROM judged e WHERE e.model_name = j.model_name AND e.epoch < j.epoch AND NOT e.improved)
    )
    SELECT *, epoch = max(epoch) FILTER (improved) OVER (PARTITION BY model_name) AS kept FROM run
)"""

EARLY_STOP_HISTORY = (
    f"SELECT model_name, epoch, macro_f1, improved, kept FROM {_HISTORY}"
)

BEST_EPOCH_CHECKPOINT = f"""
SELECT model_name, min(epoch) AS epoch, arg_min(macro_f1, epoch) AS macro_f1, n_epochs::INT AS n_epochs
FROM (
    SELECT *, count(*) OVER (PARTITION BY model_name) AS n_epochs
    FROM ({EPOCH_METRICS})
    QUALIFY macro_f1 >= max(macro_f1) OVER (PARTITION BY model_name) - 1e-12
)
GROUP BY model_name, n_epochs
"""

CANDIDATE_LEADERBOARD = f"""
SELECT (row_number() OVER (ORDER BY macro_f1 DESC, latency_1_ms, model_name))::INT AS place,
       model_name, epoch, accuracy, macro_f1, weighted_f1, latency_1_ms, model_size_mb
FROM {_HISTORY} JOIN candidate_models USING (model_name)
WHERE kept
"""

SELECT_WINNING_CANDIDATE = f"""
SELECT model_name, epoch, macro_f1, latency_1_ms, max(macro_f1) OVER () AS best_macro_f1
FROM ({CANDIDATE_LEADERBOARD})
QUALIFY macro_f1 >= best_macro_f1 - 0.005
ORDER BY latency_1_ms, model_name
LIMIT 1
"""

CANDIDATE_CONFUSION_COUNTS = f"""
WITH ids AS (SELECT list(label_id) FROM intent_labels),
cells AS (
    SELECT *, unnest((FROM ids)) AS predicted_id FROM (SELECT *, unnest((FROM ids)) AS actual_id FROM {_CHECKPOINTS})
)
SELECT model_name, epoch, a.intent AS actual, p.intent AS predicted, count(row_id) AS n_rows
FROM cells
LEFT JOIN {_KNOWN_PREDICTIONS} USING (model_name, epoch, actual_id, predicted_id)
JOIN intent_labels a ON a.label_id = actual_id
JOIN intent_labels p ON p.label_id = predicted_id
GROUP BY ALL
"""

CANDIDATE_CLASS_REPORT = f"SELECT * FROM {class_report_sql(_KNOWN_PREDICTIONS, _CHECKPOINTS, 'model_name, epoch')}"

WINNER_CLASS_REPORT = f"""
SELECT * FROM ({CANDIDATE_CLASS_REPORT}) SEMI JOIN ({SELECT_WINNING_CANDIDATE}) USING (model_name, epoch)
"""

"""DuckDB SQL equivalents of the :mod:`intentloom.queries.exports` queries that use stored logits."""

from intentloom.queries.shared_sql import class_report_sql, metrics

_OUTPUTS = """(
    SELECT *,
           CASE WHEN len(logits) = 27 AND len(list_filter(logits, lambda x: isfinite(x))) = 27
                THEN list_position(logits, list_max(logits))::BIGINT - 1 END AS predicted_id
    FROM (SELECT DISTINCT * FROM export_logits)
)"""
_VALIDATION = f"(SELECT * FROM {_OUTPUTS} WHERE split_name = 'validation')"
_USABLE_VALIDATION = f"(SELECT * FROM {_VALIDATION} WHERE predicted_id IS NOT NULL)"


def _variant_state_sql(variant: str) -> str:
    state = "if(predicted_id IS NULL, 'unusable', 'ok')"
    return f"coalesce(max({state}) FILTER (model_form = '{variant}'), 'absent') AS {variant}_state"


def _comparison_sql(outputs: str, baseline: str, variant: str) -> str:
    return f"""(
        SELECT '{baseline}' AS baseline_form, '{variant}' AS variant_form, count(*) AS n_pairs,
               avg((b.predicted_id = v.predicted_id)::INT) AS agreement,
               max(list_max(list_transform(list_zip(b.logits, v.logits), lambda x: abs(x[1]::DOUBLE - x[2]::DOUBLE))))
                   AS max_logit_difference
        FROM {outputs} b JOIN {outputs} v USING (row_id)
        WHERE b.model_form = '{baseline}' AND v.model_form = '{variant}'
    )"""


_INT8_METRICS = f"""
    (SELECT agreement FROM {_comparison_sql("shared", "fp32", "int8")}) AS int8_agreement,
    (SELECT macro_f1 FROM {metrics("shared", "model_form")} WHERE model_form = 'fp32') AS fp32_macro_f1,
    (SELECT macro_f1 FROM {metrics("shared", "model_form")} WHERE model_form = 'int8') AS int8_macro_f1
"""
_SELECTED_PRECISION = "if(int8_agreement >= 0.99 AND fp32_macro_f1 - int8_macro_f1 <= 0.005, 'int8', 'fp32')"

DECODE_LOGIT_LABELS = f"""
SELECT row_id, model_form, predicted_id, intent AS predicted
FROM {_OUTPUTS} LEFT JOIN intent_labels ON label_id = predicted_id
"""

EXPORT_ALIGNMENT_GAPS = f"""
SELECT row_id, {_variant_state_sql("source")}, {_variant_state_sql("fp32")}, {_variant_state_sql("int8")}
FROM {_VALIDATION}
GROUP BY row_id
HAVING source_state <> 'ok' OR fp32_state <> 'ok' OR int8_state <> 'ok'
"""

EXPORT_AGREEMENT = f"""
{_comparison_sql(_USABLE_VALIDATION, "source", "fp32")} UNION ALL {_comparison_sql(_USABLE_VALIDATION, "fp32", "int8")}
"""

EXPORT_ACCEPTANCE_GATE = f"""
WITH shared AS (
    SELECT * FROM {_USABLE_VALIDATION}
    WHERE model_form IN ('source', 'fp32', 'int8')
    QUALIFY count(*) OVER (PARTITION BY row_id) = 3
),
measures AS (
    SELECT n_pairs AS n_messages, agreement AS fp32_agreement, {_INT8_METRICS}
    FROM {_comparison_sql("shared", "source", "fp32")}
)
SELECT *, if(fp32_agreement = 1, {_SELECTED_PRECISION}, 'reject') AS decision FROM measures
"""

FINAL_TEST_REPORT = f"""
WITH usable AS (
    SELECT * FROM {_OUTPUTS} WHERE predicted_id IS NOT NULL AND actual_id IN (SELECT label_id FROM intent_labels)
),
shared AS (
    SELECT * FROM usable
    WHERE split_name = 'validation' AND model_form IN ('fp32', 'int8')
    QUALIFY count(*) OVER (PARTITION BY row_id) = 2
),
chosen AS (SELECT {_SELECTED_PRECISION} AS model_form FROM (SELECT {_INT8_METRICS}))
SELECT * FROM {class_report_sql("(SELECT * FROM usable WHERE split_name = 'test')", "chosen", "model_form")}
"""

MISCLASSIFIED_TEST_MESSAGES = f"""
SELECT row_id, m.instruction, a.intent AS actual, p.intent AS predicted
FROM {_OUTPUTS} o
LEFT JOIN split_messages m USING (row_id)
LEFT JOIN intent_labels a ON a.label_id = actual_id
LEFT JOIN intent_labels p ON p.label_id = predicted_id
WHERE o.split_name = 'test' AND model_form = 'int8' AND predicted_id <> actual_id
"""

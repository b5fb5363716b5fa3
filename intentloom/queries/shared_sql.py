"""DuckDB SQL fragments shared by the other ``*_sql`` modules."""

WHITESPACE_CHARS = r"\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
SLOT_PATTERN = r"'\{\{[^\n]*?\}\}'"
SPLIT_NAMES = "(VALUES ('train'), ('validation'), ('test')) names(split_name)"


def strip_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$', '', 'g')"


def clean_rows_sql(source: str) -> str:
    """Build a subquery that trims the text and label in ``source`` and drops rows where either is null or blank."""
    return f"""(
        SELECT *
        FROM (
            SELECT * REPLACE ({strip_sql("instruction")} AS instruction, {strip_sql("intent")} AS intent) FROM {source}
        )
        WHERE instruction <> '' AND intent <> ''
    )"""


def metrics(predictions: str, group_by: str) -> str:
    """Build a subquery for accuracy, macro F1 and weighted F1 per group, over the labels present in that group."""
    return f"""(
        WITH p AS (SELECT * FROM {predictions}),
        seen AS (SELECT {group_by}, actual_id AS label_id FROM p UNION SELECT {group_by}, predicted_id FROM p),
        tallies AS (
            SELECT {group_by},
                   count(*) FILTER (actual_id = label_id AND predicted_id = label_id) AS tp,
                   count(*) FILTER (actual_id <> label_id AND predicted_id = label_id) AS fp,
                   count(*) FILTER (actual_id = label_id AND predicted_id <> label_id) AS fn
            FROM seen JOIN p USING ({group_by})
            GROUP BY {group_by}, label_id
        ),
        scores AS (SELECT *, 2 * tp / (2 * tp + fp + fn) AS f1 FROM tallies)
        SELECT {group_by},
               sum(tp + fn)::BIGINT AS n_rows,
               sum(tp) / sum(tp + fn) AS accuracy,
               avg(f1 ORDER BY f1) AS macro_f1,
               sum(f1 * (tp + fn)) / sum(tp + fn) AS weighted_f1
        FROM scores
        GROUP BY {group_by}
    )"""


def class_report_sql(predictions: str, groups: str, group_by: str) -> str:
    """Build a subquery for per-intent metrics, macro and weighted averages, and accuracy for each row of ``groups``."""
    return f"""(
        WITH tallies AS (
            SELECT {group_by}, intent AS row_name,
                   count(*) FILTER (actual_id = label_id AND predicted_id = label_id) AS tp,
                   count(*) FILTER (predicted_id = label_id) AS n_predicted,
                   count(*) FILTER (actual_id = label_id) AS support
            FROM (SELECT *, unnest((SELECT list(l) FROM intent_labels l), recursive := true) FROM {groups})
            LEFT JOIN {predictions} USING ({group_by})
            GROUP BY ALL
        ),
        scores AS (
            SELECT *,
                   if(n_predicted = 0, 0, tp / n_predicted) AS p,
                   if(support = 0, 0, tp / support) AS r,
                   if(tp = 0, 0, 2 * tp / (support + n_predicted)) AS f
            FROM tallies
        )
        SELECT {group_by}, row_name, p AS precision_score, r AS recall_score, f AS f1, support FROM scores
        UNION ALL
        SELECT {group_by}, 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT FROM scores GROUP BY {group_by}
        UNION ALL
        SELECT {group_by}, 'weighted avg', sum(p * support) / greatest(sum(support), 1),
               sum(r * support) / greatest(sum(support), 1), sum(f * support) / greatest(sum(support), 1),
               sum(support)::BIGINT
        FROM scores GROUP BY {group_by}
        UNION ALL
        SELECT {group_by}, 'accuracy', sum(tp) / greatest(sum(support), 1) AS hits, hits, hits, sum(support)::BIGINT
        FROM scores GROUP BY {group_by}
    )"""


def _json_field_sql(name: str) -> str:
    return f"CASE WHEN json_valid(payload) THEN json_extract_string(payload, '$.{name}') END AS {name}"


PARSED_RECORDS = f"""(
    SELECT *, decode(record_key) AS command_key, {_json_field_sql("instruction")}, {_json_field_sql("intent")}
    FROM (SELECT *, try(decode(record_value)) AS payload FROM topic_records)
)"""

LABELED_MESSAGES = clean_rows_sql(
    f"(SELECT * FROM {PARSED_RECORDS} WHERE topic = 'commands-batch')"
)

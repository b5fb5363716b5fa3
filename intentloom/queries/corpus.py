"""Read, validate, profile and prepare the raw corpus."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intentloom.names import LABEL, ROW_ID, SPLIT, TEXT
from intentloom.operators import gates, profile
from intentloom.operators.cleaning import dedup_text, drop_invalid
from intentloom.operators.findings import require_no_violations, report
from intentloom.operators.splitting import assign_splits, split_quotas
from intentloom.operators.templates import fill_templates, templated_rows
from intentloom.plans.prepare import (
    CONFLICT,
    SOURCE_TEXT,
    UNFILLED,
    compute_validated_quotas,
    get_accepted_messages,
    prepare_corpus,
)
from intentloom.queries.tables import table, table_path, template_slots
from intentloom.sources.csv import LITERAL, NA_TOKENS, CsvSource
from intentloom.workspace import materialize, make_unique_path

PREVIEW_ROWS = 5


def _read_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "corpus_rows")


def _read_corpus_inferred_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus with schema inference, since an explicit schema would fill a missing column with nulls."""
    return spark.read.parquet(table_path(data_dir, "corpus_rows"))


def _distinct_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_invalid(_read_corpus(spark, data_dir)).select(TEXT).distinct()


def _read_csv_messages(
    spark: SparkSession, data_dir: str, na_tokens: tuple[str, ...]
) -> DataFrame:
    source = CsvSource.of_documents(table(spark, data_dir, "corpus_files"))
    report(
        source.headers().where("NOT accepted").select("file_name"),
        "Files without the required columns were skipped",
    )
    return source.messages(na_tokens).select("file_id", TEXT, LABEL)


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each input CSV file's header for the required columns."""
    return CsvSource.of_documents(table(spark, data_dir, "corpus_files")).headers()


def read_corpus_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each CSV record's text and label, parsing tokens such as ``NA`` as null, as in corpus preparation."""
    return _read_csv_messages(spark, data_dir, NA_TOKENS)


def read_csv_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each CSV record's text and label as literal strings, as in training, since ``None`` is a valid message."""
    return _read_csv_messages(spark, data_dir, LITERAL)


def corpus_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first rows of the corpus and the first rows that contain template slots."""
    corpus = _read_corpus(spark, data_dir)

    def build_preview(view_name: str, df: DataFrame) -> DataFrame:
        return profile.preview(
            df.select(F.lit(view_name).alias("view_name"), *corpus.columns),
            PREVIEW_ROWS,
            [ROW_ID],
        )

    return build_preview("corpus", corpus).union(
        build_preview("templated", templated_rows(corpus))
    )


def corpus_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, blank and distinct values in the text and label columns."""
    return profile.quality_profile(_read_corpus(spark, data_dir))


def approx_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quality profile in a single scan, using approximate distinct counts."""
    return profile.approx_quality_profile(_read_corpus(spark, data_dir))


def incomplete_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows with a null or blank text or label so that they can be corrected."""
    return gates.check_complete(_read_corpus_inferred_schema(spark, data_dir)).select(
        ROW_ID, f"{TEXT}_state", f"{LABEL}_state"
    )


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the texts with conflicting labels, with the row count and first row id for each label."""
    return gates.label_conflicts(drop_invalid(_read_corpus(spark, data_dir)))


def prepare_corpus_gates(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Count violations of the pre-split quality gates. With ``strict``, raise an error naming any failed gates."""
    corpus = _read_corpus_inferred_schema(spark, data_dir)
    slots = template_slots(spark, data_dir)
    if strict:
        gates.enforce_corpus_gates(corpus, slots)
    return gates.corpus_gates(corpus, slots)


def dedup_first_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the valid rows by text, keeping the first occurrence."""
    return dedup_text(drop_invalid(_read_corpus(spark, data_dir)))


def templated_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages that contain template slots, with their slot counts."""
    return templated_rows(_read_corpus(spark, data_dir)).select(ROW_ID, TEXT, "n_slots")


def fill_template_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill known slots with seeded values and return each message's original and filled text."""
    filled = fill_templates(
        _read_corpus(spark, data_dir).dropna(subset=TEXT),
        template_slots(spark, data_dir),
    )
    return filled.select(ROW_ID, F.col(TEXT).alias("original"), "filled", "n_replaced")


def unfilled_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the slots that would remain unfilled so that they can be added to the slot list."""
    return gates.check_unfilled_slots(
        _read_corpus(spark, data_dir), template_slots(spark, data_dir)
    )


def preparation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped or modified at each preparation stage."""
    return profile.preparation_report(
        _read_corpus(spark, data_dir), template_slots(spark, data_dir)
    )


def intent_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct messages per intent and compute the class imbalance ratio."""
    return profile.class_balance(dedup_first_text(spark, data_dir))


def word_length_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact word count statistics for the distinct messages."""
    return profile.length_summary(_distinct_texts(spark, data_dir))


def word_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a word count histogram of the distinct messages, with 16 equal-width bins."""
    return profile.length_histogram(_distinct_texts(spark, data_dir))


def approx_length_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate word count percentiles per intent, without shuffling the text column."""
    return profile.approx_length_percentiles(
        drop_invalid(_read_corpus(spark, data_dir))
    )


def text_flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct messages that contain a slot, a digit or a non-ASCII character."""
    return profile.text_flags(_distinct_texts(spark, data_dir))


def prepared_corpus_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the lengths and flags of the model's input messages after slot filling, which adds words and digits."""
    return profile.message_profile(
        get_accepted_messages(
            _read_corpus(spark, data_dir), template_slots(spark, data_dir)
        )
    )


def split_counts_by_intent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid, deduplicated messages per intent and split, and flag the intents present in all three splits."""
    quotas = split_quotas(dedup_first_text(spark, data_dir)).frame
    return quotas.selectExpr(
        LABEL,
        "n_train",
        "n_validation",
        "n_test",
        "n_total",
        "least(n_train, n_validation, n_test) > 0 AS covered",
    )


def stratified_three_way_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the valid, deduplicated messages 70/10/20, stratified by intent, and verify the totals."""
    messages = materialize(dedup_first_text(spark, data_dir).select(ROW_ID, LABEL))
    splits = materialize(
        assign_splits(messages, compute_validated_quotas(messages), key=ROW_ID)
    )
    require_no_violations(
        gates.check_split_totals(messages, splits), "The splits do not add up"
    )
    return splits


def prepare_corpus_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare and write the three splits from the CSV corpus, and return each usable source text's split assignment."""
    source = CsvSource.of_documents(table(spark, data_dir, "corpus_files"))
    prepared = prepare_corpus(
        source, make_unique_path(spark, "prepared"), template_slots(spark, data_dir)
    )
    return prepared.texts.where(~F.col("status").isin(CONFLICT, UNFILLED)).select(
        SOURCE_TEXT, LABEL, TEXT, SPLIT
    )

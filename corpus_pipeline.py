"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Every stage except the
last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intentloom.llm.columns import DOC_ID, TEXT, text_or_empty
from intentloom.llm.language import fit_language_model, is_held_out, filter_by_language
from intentloom.llm.lines import drop_repeated_lines
from intentloom.llm.queries import read_table, plan_training_mix, with_tokens
from intentloom.llm.simhash import drop_near_duplicates
from intentloom.workspace import materialize_with_cleanup


def filter_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are null, have no letters, or do not clearly match a labelled language in the corpus."""
    return filter_by_language(docs, fit_language_model(docs.where(~is_held_out())))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate long lines shared by five or more documents. Keeps all rows and recomputes ``n_chars``."""
    cleaned = drop_repeated_lines(
        docs, min_documents=5, min_length=40, with_counts=False
    )
    return cleaned.withColumn("n_chars", F.length(TEXT).cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest id per SimHash cluster. Texts without words form a single cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero, one or two times according to the training mix. Null counts as a separate source."""
    return plan_training_mix(docs).apply(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's packed token ids and whether they decode to its text. Null or empty texts have no tokens."""
    round_trip = F.col("decoded").eqNullSafe(text_or_empty(TEXT).cast("binary"))
    return with_tokens(docs).select(
        DOC_ID,
        "lang",
        "source",
        "n_tokens",
        "token_ids",
        round_trip.alias("round_trip"),
    )


STAGES = [
    ("language_id", filter_known_languages),
    ("line_dedup", remove_boilerplate),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mix", mix_sources),
    ("bpe_round_trip", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Intermediate results are written as Parquet to the shared folder and deleted once the next stage is materialized.
    """

    def run_stages(n_stages: int) -> DataFrame:
        docs = (
            materialize_with_cleanup(spark, lambda: run_stages(n_stages - 1))
            if n_stages > 1
            else read_table(spark, sf_dir, "documents")
        )
        _, stage = STAGES[n_stages - 1]
        return stage(spark, docs, sf_dir)

    return run_stages(len(STAGES))

"""Queries that write, validate, label-encode and tokenize the prepared splits."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from intentloom.functions.text import has_text
from intentloom.models.wordpiece import WordPiece
from intentloom.names import LABEL, LABEL_ID, ROW_ID, SPLIT, TEST, TEXT, TRAIN
from intentloom.operators import gates, profile, tokens
from intentloom.operators.cleaning import drop_invalid
from intentloom.operators.findings import report
from intentloom.operators.labels import Labels, encode_labels, label_vocabulary
from intentloom.operators.selection import MODEL
from intentloom.operators.sizing import collect_at_most, ensure_parallelism
from intentloom.queries.tables import N_INTENTS, read_split, table
from intentloom.sources.datasets import (
    read_messages,
    read_split_folder,
    store_splits,
    write_messages,
    write_splits,
)
from intentloom.sources.storage import StoragePath
from intentloom.workspace import checkpoint, make_unique_path

MAX_TOKENIZERS = 100
DEPLOYED_TOKENIZER = "pieces-a"
DEPLOYED_MAX_LENGTH = 24


def _read_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "split_messages")


def replace_message_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all messages, overwrite them with the test split, and read the dataset back."""
    path = make_unique_path(spark, "messages")
    write_messages(_read_splits(spark, data_dir).select(TEXT, LABEL), path)
    write_messages(read_split(spark, data_dir, TEST).select(TEXT, LABEL), path)
    return read_messages(spark, path)


def write_splits_verified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each cleaned split separately, then read it back and summarize it."""
    return write_splits(
        drop_invalid(_read_splits(spark, data_dir)), make_unique_path(spark, "splits")
    )


def load_and_validate_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the splits as three datasets, load them as one DataFrame, and validate each split for training."""
    splits_dir = make_unique_path(spark, "splits")
    store_splits(_read_splits(spark, data_dir), splits_dir)
    return gates.validate_splits(
        gates.count_split_labels(read_split_folder(spark, splits_dir)), N_INTENTS
    )


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid rows and distinct intents in each split."""
    return profile.split_summary(drop_invalid(_read_splits(spark, data_dir)))


def split_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return texts that appear in multiple splits. This leakage inflates evaluation metrics."""
    return gates.split_leakage(drop_invalid(_read_splits(spark, data_dir), [TEXT]))


def split_label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per split and intent, flagging missing combinations."""
    return gates.label_coverage(gates.count_split_labels(_read_splits(spark, data_dir)))


def build_label_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign ids to the training labels and write the labels file that ships with a model."""
    vocabulary = label_vocabulary(
        drop_invalid(read_split(spark, data_dir, TRAIN))
    ).frame
    labels_file = StoragePath(spark, make_unique_path(spark, "labels")) / "labels.json"
    labels_file.write_json(Labels.from_table(vocabulary).to_json())
    return vocabulary.select(LABEL_ID, LABEL)


def encode_split_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each message's label with the training vocabulary and report out-of-vocabulary labels."""
    counts = checkpoint(gates.count_split_labels(_read_splits(spark, data_dir)))
    report(
        gates.labels_missing_from_train(counts), "Intents are outside the vocabulary"
    )
    encoded = encode_labels(
        drop_invalid(_read_splits(spark, data_dir)),
        label_vocabulary(gates.labels_in_train(counts)),
    )
    return encoded.select(ROW_ID, SPLIT, LABEL, LABEL_ID)


def tokenize_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize non-blank messages into input ids and attention masks for the deployed model."""
    tokenizer = WordPiece.from_table(
        table(spark, data_dir, "token_vocab"), [DEPLOYED_TOKENIZER]
    )[DEPLOYED_TOKENIZER]
    messages = ensure_parallelism(_read_splits(spark, data_dir).where(has_text(TEXT)))
    encoded = tokens.tokenize(messages, tokenizer, DEPLOYED_MAX_LENGTH)
    return encoded.select(ROW_ID, "input_ids", "attention_mask", "full_length")


def token_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate's max sequence length, covering 99.9% of training messages, and its truncation rate."""
    budgets = _candidate_budgets(spark, data_dir, tokens.token_budget)
    return budgets.select(
        MODEL, "n_messages", "length_p999", "max_length", "truncation_rate"
    )


def approx_token_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each candidate's max sequence length from a percentile sketch."""
    budgets = _candidate_budgets(spark, data_dir, tokens.approx_token_budget)
    return budgets.select(MODEL, "n_messages", "length_p999", "max_length")


def _candidate_budgets(
    spark: SparkSession,
    data_dir: str,
    budget_fn: Callable[[DataFrame, Mapping[str, WordPiece]], DataFrame],
) -> DataFrame:
    """Compute each candidate's token budget, tokenizing the training split once per distinct tokenizer."""
    candidates = table(spark, data_dir, "candidate_models")
    names = [
        row[0]
        for row in collect_at_most(
            candidates.select("tokenizer").distinct(), MAX_TOKENIZERS, "tokenizers"
        )
    ]
    tokenizers = WordPiece.from_table(table(spark, data_dir, "token_vocab"), names)
    train = drop_invalid(ensure_parallelism(read_split(spark, data_dir, TRAIN)))
    return budget_fn(train, tokenizers).join(candidates, "tokenizer")

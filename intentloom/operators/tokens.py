"""Tokenization and maximum sequence length selection for encoder models."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from intentloom.errors import ConfigurationError
from intentloom.models.wordpiece import CLS, N_SPECIAL_TOKENS, PAD, SEP, WordPiece
from intentloom.names import TEXT

LENGTH_COVERAGE = 0.999
LENGTH_STEP = 8
MAX_SEQUENCE_LENGTH = 64


def tokenize(
    messages: DataFrame,
    tokenizer: WordPiece,
    max_length: int,
    pad_multiple: int = LENGTH_STEP,
    text: str = TEXT,
) -> DataFrame:
    """Add the model inputs ``input_ids`` and ``attention_mask``, plus the ``full_length`` before truncation.

    Each row is padded independently to a multiple of ``pad_multiple``, so the result does not depend on partitioning.
    """
    if max_length < N_SPECIAL_TOKENS:
        raise ConfigurationError(
            f"A limit of {max_length} tokens leaves no room for {CLS} and {SEP}"
        )
    cls_id, sep_id, pad_id = (tokenizer.vocabulary[token] for token in (CLS, SEP, PAD))
    seq_length = f"least(size(_pieces) + {N_SPECIAL_TOKENS}, {max_length})"
    pad_length = f"pmod(-{seq_length}, {pad_multiple})"
    token_ids = f"slice(_pieces, 1, {max_length - N_SPECIAL_TOKENS})"
    encoded = messages.withColumn("_pieces", tokenizer.ids(text)).selectExpr(
        "*",
        f"concat(array({cls_id}L), {token_ids}, array({sep_id}L), array_repeat({pad_id}L, {pad_length})) AS input_ids",
        f"concat(array_repeat(1, {seq_length}), array_repeat(0, {pad_length})) AS attention_mask",
        f"size(_pieces) + {N_SPECIAL_TOKENS} AS full_length",
    )
    return encoded.drop("_pieces")


def token_budget(
    train: DataFrame, tokenizers: Mapping[str, WordPiece], text: str = TEXT
) -> DataFrame:
    """Compute, per ``tokenizer``, ``n_messages``, the exact ``length_p999``, the ``max_length`` derived from it, and
    ``truncation_rate``, the fraction of messages longer than ``max_length``.
    """
    # Pre-aggregate so the window processes only one row per distinct length.
    length_counts = (
        _token_lengths(train, tokenizers, text).groupBy("tokenizer", "length").count()
    )
    percentile = F.percentile("length", LENGTH_COVERAGE, F.col("count")).over(
        Window.partitionBy("tokenizer")
    )
    return (
        length_counts.withColumn("length_p999", percentile)
        .withColumn("max_length", _round_up_max_length("length_p999"))
        .groupBy("tokenizer", "length_p999", "max_length")
        .agg(
            F.sum("count").alias("n_messages"),
            F.expr(
                "sum(IF(length > max_length, count, 0)) / sum(count) AS truncation_rate"
            ),
        )
    )


def approx_token_budget(
    train: DataFrame,
    tokenizers: Mapping[str, WordPiece],
    rank_error: float = 0.0001,
    text: str = TEXT,
) -> DataFrame:
    """Approximate :func:`token_budget` with one mergeable quantile sketch per tokenizer. Omits the truncation rate."""
    percentile = F.percentile_approx("length", LENGTH_COVERAGE, round(1 / rank_error))
    return (
        _token_lengths(train, tokenizers, text)
        .groupBy("tokenizer")
        .agg(F.count("*").alias("n_messages"), percentile.alias("length_p999"))
        .withColumn("max_length", _round_up_max_length("length_p999"))
    )


def _token_lengths(
    messages: DataFrame, tokenizers: Mapping[str, WordPiece], text: str
) -> DataFrame:
    """Compute sequence lengths for all tokenizers with a single scan and a single transfer of the texts to Python."""
    lengths = [
        F.struct(F.lit(name), tokenizer.length(text))
        for name, tokenizer in tokenizers.items()
    ]
    return messages.select(
        F.inline(F.array(*lengths).cast("array<struct<tokenizer string, length int>>"))
    )


def _round_up_max_length(length_col: str) -> Column:
    # Round first so that floating-point error from percentile interpolation does not add an extra step.
    n_steps = F.ceil(F.round(length_col, 6) / LENGTH_STEP)
    return F.least(
        F.greatest(n_steps, F.lit(1)) * LENGTH_STEP, F.lit(MAX_SEQUENCE_LENGTH)
    ).cast("int")

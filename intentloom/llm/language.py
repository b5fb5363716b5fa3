"""Compression-based language identification: predict the language whose PPM model encodes a text in the fewest bits."""

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from intentloom.errors import ConfigurationError
from intentloom.llm.arrays import limit_batch_bytes, map_texts
from intentloom.llm.columns import (
    DOC_ID,
    TEXT,
    unique_column_name,
    text_or_empty,
    with_struct_fields,
)
from intentloom.llm.ppm import MAX_ORDER, ContextTree, ngram_mask, iter_ngram_windows
from intentloom.models.sharing import broadcast_model
from intentloom.operators.sizing import SizedTable
from intentloom.workspace import materialize

UNDETERMINED = "und"

_RESULT_COLUMNS = ["lang_pred", "score", "bits_per_byte"]
_BYTES_PER_GRAM = 48


@dataclass(frozen=True)
class LanguageModel:
    """One frozen context tree per language, sorted by language name."""

    order: int
    trees: dict[str, ContextTree]
    n_grams: int

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the total code length in bits of each text (rows) under each language (columns)."""
        bits = np.zeros((len(texts), len(self.trees)))
        for ngrams, offsets in iter_ngram_windows(texts, self.order):
            encoded = pa.array(ngrams).dictionary_encode()
            unique_ngrams = encoded.dictionary.to_numpy()
            indices = encoded.indices.to_numpy().astype(np.intp)
            nonempty_rows = np.flatnonzero(np.diff(offsets))
            for column, tree in enumerate(self.trees.values()):
                bits[nonempty_rows, column] += np.add.reduceat(
                    tree.code_lengths(unique_ngrams).take(indices),
                    offsets[nonempty_rows],
                )
        return bits

    def predict(self, texts: pa.Array) -> pa.Array:
        bits = self.code_lengths(texts)
        min_bits = bits.min(axis=1)
        languages = pa.array(list(self.trees)).take(bits.argmin(axis=1))
        posterior = 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
        bits_per_byte = min_bits / np.maximum(pc.binary_length(texts).to_numpy(), 1)
        return pa.StructArray.from_arrays(
            [languages, posterior, bits_per_byte], _RESULT_COLUMNS
        )


def is_held_out(id_column: str = DOC_ID) -> Column:
    """Flag a deterministic 25% of ids as a holdout set for measuring accuracy. Null ids are never held out."""
    return (F.crc32(F.col(id_column).cast("string").cast("binary")) % 4).eqNullSafe(2)


def fit_language_model(
    docs: DataFrame,
    order: int = 3,
    max_grams: int = 2_000_000,
    lang_column: str = "lang",
    text_column: str = TEXT,
) -> LanguageModel:
    """Fit a model by counting byte n-grams in all labelled texts, with contexts of up to ``order`` bytes.

    ``max_grams`` caps the model size regardless of corpus size. The budget is split equally between languages, and any
    unused share is redistributed. A language still over budget keeps its most frequent n-grams and backs off to
    shorter contexts for the rest, whose counts are added to the escape mass. Rows without a language or text are
    ignored, and duplicate rows are counted each time. If there are no valid rows, the model has no languages.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ConfigurationError(f"The order must be from 0 to {MAX_ORDER}")
    limit_batch_bytes(docs.sparkSession)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                for window, _ in iter_ngram_windows(
                    batch["text"].filter(pc.equal(batch["lang"], lang)), order
                ):
                    ngrams, counts = pc.value_counts(window).flatten()
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(lang, len(ngrams)),
                            "gram": ngrams,
                            "n": counts,
                        }
                    )

    labelled = docs.where(F.col(lang_column).isNotNull()).select(
        F.col(lang_column).cast("string").alias("lang"),
        text_or_empty(text_column).cast("binary").alias("text"),
    )
    max_order_counts = labelled.mapInArrow(
        count_ngrams, "lang string, gram long, n long"
    )
    suffixes = F.array(
        *(F.col("gram").bitwiseAND(ngram_mask(length)) for length in range(order + 1))
    )
    counts = (
        max_order_counts.groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .select("lang", "n", F.posexplode(suffixes).alias("order", "gram"))
        .groupBy("lang", "order", "gram")
        .agg(F.sum("n").alias("n"))
    )
    pruned_counts = _prune_ngrams(materialize(counts), max_grams).toArrow()
    columns = [
        name
        for name in ("order", "gram", "n", "mass")
        if name in pruned_counts.column_names
    ]
    trees = {}
    for lang in sorted(pruned_counts["lang"].unique().to_pylist()):
        lang_counts = pruned_counts.filter(pc.equal(pruned_counts["lang"], lang))
        trees[lang] = ContextTree(*(lang_counts[name].to_numpy() for name in columns))
    return LanguageModel(order, trees, len(pruned_counts))


def _prune_ngrams(counts: DataFrame, max_grams: int) -> DataFrame:
    """If over budget, keep each language's most frequent n-grams and add the ``mass`` of their unpruned contexts.

    An n-gram's suffix is at least as frequent and ranks first on ties, so the trees have no orphaned nodes.
    """
    if counts.count() <= max_grams:
        return counts
    context_window = Window.partitionBy("lang", "order", F.shiftright("gram", 8))
    counts_with_mass = SizedTable.of(
        counts.withColumn("mass", F.sum(F.col("n") + 1).over(context_window))
    )
    ranked = counts_with_mass.with_rank(
        "rank", [F.desc("n"), "order", "gram"], by=["lang"]
    ).frame
    return ranked.where(
        F.col("rank") <= _max_ngrams_per_language(counts, max_grams)
    ).drop("rank")


def _max_ngrams_per_language(counts: DataFrame, max_grams: int) -> int:
    """Return the per-language n-gram limit after redistributing the budget that smaller languages do not use."""
    sizes = sorted(
        counts.groupBy("lang")
        .agg(F.count("*").alias("size"))
        .groupBy("size")
        .count()
        .collect()
    )
    remaining_budget = max_grams
    remaining_languages = sum(n_languages for _, n_languages in sizes)
    for size, n_languages in sizes:
        if size * remaining_languages > remaining_budget:
            return remaining_budget // remaining_languages
        remaining_budget = remaining_budget - size * n_languages
        remaining_languages = remaining_languages - n_languages
    return max_grams


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_column: str = TEXT
) -> DataFrame:
    """Add ``lang_pred``, ``score`` (the posterior under uniform priors) and ``bits_per_byte`` columns.

    Prediction uses the full text, reads no other column and needs no shuffle. Ties go to the first language by name.
    The result is ``und`` with score 0 and null bits if the text is null or has no letters, or if the model is empty.
    """
    return with_struct_fields(
        docs, _predict_language(docs, model, text_column), _RESULT_COLUMNS
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.65,
    text_column: str = TEXT,
) -> DataFrame:
    """Keep rows that :func:`identify_languages` assigns to one of ``languages`` with at least ``min_score``.

    If ``languages`` is None, any identified language is accepted. Rows are returned unchanged.
    """
    prediction_column = unique_column_name(docs, "language")
    allowed_languages = [
        lang
        for lang in model.trees
        if lang != UNDETERMINED and (languages is None or lang in languages)
    ]
    is_accepted = F.col(prediction_column)["lang_pred"].isin(allowed_languages) & (
        F.col(prediction_column)["score"] >= min_score
    )
    return (
        docs.withColumn(prediction_column, _predict_language(docs, model, text_column))
        .where(is_accepted)
        .drop(prediction_column)
    )


def _predict_language(
    docs: DataFrame, model: LanguageModel, text_column: str
) -> Column:
    defaults = (F.lit(UNDETERMINED), F.lit(0.0), F.lit(None).cast("double"))
    undetermined = F.struct(
        *(value.alias(name) for value, name in zip(defaults, _RESULT_COLUMNS))
    )
    if not model.trees:
        return undetermined
    model_broadcast = broadcast_model(
        model, model.n_grams * _BYTES_PER_GRAM, "The language model"
    )
    result_type = "lang_pred string, score double, bits_per_byte double"
    prediction = map_texts(
        docs,
        text_column,
        lambda texts: model_broadcast.value.predict(texts),
        result_type,
    )
    return F.when(text_or_empty(text_column).rlike(r"\p{L}"), prediction).otherwise(
        undetermined
    )

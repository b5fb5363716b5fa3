"""Small test corpora. All texts and vectors, including the corrupted ones, are synthetic."""

import math
import random
from collections import defaultdict
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import frame

DOC_SCHEMA = "doc_id long, text string"
VECTOR_SCHEMA = "vec_id long, embedding array<double>"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "\n",
    "one",
    "One\xa0two\x1cthree\x85four",
    "\xc9COLE \N{KELVIN SIGN} \N{LATIN CAPITAL LETTER I WITH DOT ABOVE} \xe9cole",
    "\N{GRINNING FACE}\0\N{REPLACEMENT CHARACTER} \u4e2d\u6587 \N{ARABIC-INDIC DIGIT THREE}",
    "123 456 !!!",
]

INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0, 0.0],
    [1, None, 0],
    [1, math.nan, 0],
    [-math.inf, 1, 0],
    [1, 0],
]

_SYLLABLES = {
    "aa": "th ing er an sh ly ed ou wh",
    "bb": "sch ung ei \xfc ich ge ver \xdf au",
    "cc": "eau \xe9 que oi elle ment \xe7 ier ai",
}

# Names that the operators use for temporary or output columns.
_CONFLICTING_COLUMNS = "id key count hash slot rule line lines size draw depth score host tokens positions n_words fields turn"


def generate_text(rng: random.Random, n_words: int, lang: str = "aa") -> str:
    syllables = _SYLLABLES[lang].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return frame(spark, enumerate(texts), DOC_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    names = [
        *_CONFLICTING_COLUMNS.split(),
        *(f"_{name.upper()}" for name in _CONFLICTING_COLUMNS.split()),
        "with.dot",
    ]
    return df.withColumns({name: F.lit("mine") for name in names})


def assert_preserves_other_columns(
    input_df: DataFrame, output_df: DataFrame, result_columns: Iterable[str] = ()
) -> None:
    """Assert that columns added by :func:`with_conflicting_columns` are unchanged, except for ``result_columns``."""
    assert set(output_df.columns) == {*input_df.columns, *result_columns}
    passthrough_columns = [
        name
        for name, value in input_df.first().asDict().items()
        if value == "mine" and name not in result_columns
    ]
    assert {
        row[name] for row in output_df.collect() for name in passthrough_columns
    } == {"mine"}


def cosine_similarity_matrix(vectors: np.ndarray) -> np.ndarray:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T


def find_connected_components(
    node_ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    neighbours = defaultdict(list)
    component_by_node = {}
    for left, right in edges:
        neighbours[left].append(right)
        neighbours[right].append(left)
    for root in sorted(node_ids):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_by_node:
                component_by_node[node] = root
                stack += neighbours[node]
    return component_by_node

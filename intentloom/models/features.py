"""Feature extraction for the classifiers trained in Spark."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Intercept feature, added once to every message.
BIAS_FEATURE = 0

_ALL = 2**31 - 2


@dataclass(frozen=True)
class HashedNgrams:
    """Feature extractor for hashed unigrams and, optionally, bigrams.

    Each feature is a 32-bit hash. Models store only observed features, so the hash space stays sparse and an n-gram
    that first appears in a later batch gets its own weights.
    """

    bigrams: bool = True

    def of(self, terms: Column) -> Column:
        """Build a text's features, including duplicates, from its :func:`~intentloom.functions.text.term_hashes`."""
        bigrams = F.zip_with(
            terms,
            F.slice(terms, 2, _ALL),
            lambda term, next_term: F.hash(term, next_term),
        )
        return F.concat(
            terms, *([bigrams] if self.bigrams else []), F.array(F.lit(BIAS_FEATURE))
        )

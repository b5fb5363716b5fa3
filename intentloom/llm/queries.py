"""Queries that run the corpus operators with production settings on a directory of Parquet tables."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intentloom.llm.bpe import Vocabulary, encode_texts
from intentloom.llm.columns import DOC_ID, TEXT, text_or_empty
from intentloom.llm.embedding_dedup import find_near_duplicate_vectors
from intentloom.llm.language import fit_language_model, identify_languages, is_held_out
from intentloom.llm.license_signatures import PHRASE
from intentloom.llm.licenses import distinct_labels, scan_licenses
from intentloom.llm.lines import drop_repeated_lines
from intentloom.llm.mixing import MixPlan, plan_mix
from intentloom.llm.neighbours import nearest_neighbours
from intentloom.llm.sharding import assign_shards
from intentloom.llm.simhash import find_near_duplicate_groups
from intentloom.llm.urls import ALLOW, BLOCK, ListedRule, classify_urls, mine_url_rules
from intentloom.llm.vectors import VEC_ID

URL_RULES = (
    ListedRule(ALLOW, "org", "/"),
    ListedRule(BLOCK, "example.org", "/es/"),
    ListedRule(BLOCK, "example.org", "/en/1"),
    ListedRule(ALLOW, "com", "/fr/"),
    ListedRule(BLOCK, "com", "/de/"),
)

LINE_DEDUP_SQL = r"""
WITH cut AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS all_lines FROM documents),
lines AS (SELECT doc_id, unnest(all_lines) AS line, generate_subscripts(all_lines, 1) AS place FROM cut),
keyed AS (
    SELECT *, translate(
        trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS line_key
    FROM lines
),
repeated AS (
    SELECT line_key, max(doc_id) AS keeper FROM keyed
    WHERE length(line_key) >= 40 GROUP BY line_key HAVING count(DISTINCT doc_id) >= 5
),
judged AS (SELECT *, coalesce(doc_id <> keeper, false) AS dropped FROM keyed LEFT JOIN repeated USING (line_key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def plan_training_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix with source weights cycling through 3, 1, 2, a budget of 1.5x total words and a two-epoch cap."""
    return plan_mix(docs, weights=(3, 1, 2), budget_ratio=1.5, max_epochs=2)


def with_tokens(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize with the 50k vocabulary in ``tokenizer_dir`` (default ``$TOKENIZER_DIR``), then decode the token ids."""
    vocabulary_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    vocabulary = Vocabulary.from_rank_file(
        os.path.join(vocabulary_dir, "byte_bpe_50k.tiktoken")
    )
    return encode_texts(docs, vocabulary, packed=True, round_trip=True)


def multiprobe_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each embedding whose id is divisible by 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.where(F.col(VEC_ID) % 50 == 0), k=5
    )


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count, group and keep flag at a cosine similarity threshold of 0.95."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.95
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's line count, number of boilerplate lines dropped and a hash of the remaining text."""
    cleaned = drop_repeated_lines(
        read_table(spark, data_dir, "documents"), min_documents=5, min_length=40
    )
    return cleaned.select(
        DOC_ID,
        "n_lines",
        "n_dropped",
        F.sha2(text_or_empty(TEXT), 256).alias("kept_sha256"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with hashes of its token ids and decoded text."""
    return with_tokens(read_table(spark, data_dir, "documents")).select(
        DOC_ID,
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page. Rules are mined from labelled pages, treating toxic or low-quality ones as blocked."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    is_blocked = (F.col("toxic") == 1) | (F.col("quality") == 0)
    labels = read_table(spark, data_dir, "labels").select(
        F.col(DOC_ID).alias("page_id"), is_blocked.alias("blocked")
    )
    return classify_urls(
        pages, URL_RULES, mine_url_rules(pages.join(labels, "page_id"))
    ).drop("url")


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of four-word shingles and its near-duplicate group at Hamming distance <= 4."""
    groups = find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=4, max_distance=4
    )
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a shard of at most 16 MiB of text, and add the shard's hash prefix and totals."""
    return assign_shards(
        read_table(spark, data_dir, "documents").select(DOC_ID, TEXT)
    ).drop(TEXT)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licences.

    Plain phrase matches are reported as base detections even where a more specific signature covers them.
    """
    scanned = scan_licenses(
        read_table(spark, data_dir, "documents").select(DOC_ID, TEXT)
    )
    base = F.col("base")
    return scanned.withColumn(
        "base",
        F.filter("detections", lambda detection: detection["priority"] == PHRASE),
    ).select(
        DOC_ID,
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(base["first_word"]).alias("first_word"),
        F.array_max(base["first_word"]).alias("last_word"),
        F.array_join(distinct_labels(base), ",").alias("base_labels"),
        F.array_join(
            F.array_sort(F.array_union(distinct_labels(base), "licenses")), ","
        ).alias("labels"),
        "score",
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and whether it was held out of training."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs, fit_language_model(docs.where(~is_held_out()))
    )
    return predictions.select(
        DOC_ID, is_held_out().alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, with its source's size and target."""
    decisions = plan_training_mix(read_table(spark, data_dir, "documents")).decisions()
    return decisions.select(
        DOC_ID, "size", "source_size", "target", "taken", "copies", "source"
    )

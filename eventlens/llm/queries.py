"""Corpus operators configured with production settings. Each query takes a SparkSession and a data directory."""

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm import (
    decontamination,
    embedding_dedup,
    language_id,
    lm_scoring,
    packing,
    pii,
    quality,
    simhash,
    token_counts,
    toxicity,
)
from eventlens.llm.documents import in_fold
from eventlens.llm.shard_search import SearchConfig
from eventlens.llm.tasks import use_small_batches

TOKEN_LIMIT = 4096
DECISION_THRESHOLD = 0.3
SIMHASH_SHINGLE, SIMHASH_DISTANCE = 3, 2
BENCHMARK_OVERLAP = decontamination.OverlapConfig(window=10)
PSEUDONYM_KEY_CONF = "spark.eventlens.pseudonyms.secret"

_PUBLIC_FALLBACK_KEY = "a public key for trial runs"
_log = logging.getLogger(__name__)


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the bytes and tokens in each document, and flag those that exceed a 4,096-token context window."""
    model_file = resolve_tokenizer_file("piece_bpe_32k.model", tokenizer_dir)
    counts_df = token_counts.count_tokens(
        table(spark, data_dir, "documents"), model_file
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its PII pseudonymized, along with the replacements made."""
    pseudonymized_df = pii.pseudonymize(
        table(spark, data_dir, "documents"), get_pseudonym_key(spark)
    )
    return pseudonymized_df.select(
        "doc_id",
        "text",
        F.size("replaced").cast("long").alias("n_replaced"),
        "replaced",
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate links, its connected component, and whether deduplication keeps it.

    Vectors are linked within a label at a cosine similarity threshold of 0.98. ``audited_recall`` is the minimum
    recall of any search, measured against brute force.
    """
    result = embedding_dedup.find_near_duplicates(
        table(spark, data_dir, "embeddings"), SearchConfig(threshold=0.98)
    )
    min_recall = (
        F.lit(result.audits.agg(F.min("recall")).first()[0])
        .cast("double")
        .alias("audited_recall")
    )
    return result.vectors.select(
        "*", F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"), min_recall
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a benchmark 10-gram, and summarize the matched items."""
    docs_df = table(spark, data_dir, "documents")
    benchmark_df = table(spark, data_dir, "benchmark")
    item_ids_csv = F.array_join(
        F.array_sort(F.col("item_ids").cast("array<string>")), ","
    )
    return decontamination.detect_contamination(
        docs_df, benchmark_df, BENCHMARK_OVERLAP
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and toxic passages. A quarter of the labels are held out."""
    docs_df = table(spark, data_dir, "documents")
    is_held_out = in_fold(4, 2)
    model = toxicity.fit(docs_df, table(spark, data_dir, "labels").filter(~is_held_out))
    return toxicity.score(docs_df, model).select(
        *_prediction_columns(is_held_out), "passages"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is high quality. A fifth of the labels are held out."""
    docs_df = table(spark, data_dir, "documents")
    is_held_out = in_fold(5, 0)
    model = quality.fit(docs_df, table(spark, data_dir, "labels").filter(~is_held_out))
    return quality.score(docs_df, model).select(*_prediction_columns(is_held_out))


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the lowest id in its connected component (Hamming distance <= 2 per edge)."""
    components_df = simhash.near_duplicates(
        table(spark, data_dir, "documents"), SIMHASH_SHINGLE, SIMHASH_DISTANCE
    )
    return components_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's perplexity under a leave-one-out trigram backoff model."""
    scores_df = lm_scoring.score(
        table(spark, data_dir, "documents"),
        lm_scoring.BackoffConfig(order=3, penalty=0.4),
    )
    col_names = ("n_unknown", "n_unigram", "n_bigram", "n_trigram")
    match_cols = [
        F.col("matches")[order].alias(name) for order, name in enumerate(col_names)
    ]
    return scores_df.select(
        "doc_id", "n_words", "log10_score", "perplexity", *match_cols
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the 1,024-token sequences, with a checksum instead of its token ids."""
    return build_training_pieces(
        table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out from training."""
    docs_df = table(spark, data_dir, "documents")
    predictions_df = language_id.identify_language(
        docs_df, train_language_model(docs_df)
    )
    return predictions_df.select(
        "doc_id", in_fold(4, 2).alias("held_out"), "lang_pred", "score"
    )


def train_language_model(docs_df: DataFrame) -> language_id.LanguageModel:
    """Train the language identification model, excluding the held-out fold."""
    return language_id.fit(docs_df.filter(~in_fold(4, 2)))


def build_training_pieces(
    docs_df: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token sequences by language, returning pieces with token ids and their CRC-32."""
    use_small_batches(docs_df.sparkSession)
    tokenizer_file = resolve_tokenizer_file("byte_bpe_50k.json", tokenizer_dir)
    pieces_df = packing.pack_documents(
        docs_df,
        tokenizer_file,
        packing.PackingConfig(window=1024, end_id=0),
        related_by=["lang"],
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def resolve_tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer file's path in ``tokenizer_dir``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the pseudonymization key from the Spark config. If unset, warn and fall back to a publicly known key."""
    if key := spark.conf.get(PSEUDONYM_KEY_CONF, None):
        return key
    _log.warning(
        "%s is not set, so anybody can undo these pseudonyms", PSEUDONYM_KEY_CONF
    )
    return _PUBLIC_FALLBACK_KEY


def _prediction_columns(is_held_out: Column) -> list[Column | str]:
    predicted = (F.col("score") >= DECISION_THRESHOLD).cast("int")
    return [
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
    ]

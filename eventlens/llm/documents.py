"""Join keys, training splits and label sampling for document tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def document_key(docs_df: DataFrame) -> Column:
    """Build a non-null join key ``doc`` that identifies a row by its id and a hash of its text."""
    # Stored fields are all nullable. A non-nullable key would be cast in the join, causing an extra shuffle.
    digest = F.when(docs_df["text"].isNotNull(), F.xxhash64(docs_df["text"]))
    return F.struct(docs_df["doc_id"].alias("doc_id"), digest.alias("digest")).alias(
        "doc"
    )


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the ``doc_id`` string, modulo ``num_folds``, equals ``fold``. False for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def sample_labels(labels_df: DataFrame, label_col: str, max_docs: int) -> DataFrame:
    """Return ``doc_id, label`` for up to ``max_docs`` documents, sampled by a hash of the id.

    Rows with a null id or a label other than 0 or 1 are ignored. Conflicting labels for an id resolve to 1.
    """
    valid_df = labels_df.select("doc_id", F.col(label_col).cast("int").alias("label"))
    valid_df = valid_df.filter(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
    deduplicated_df = valid_df.groupBy("doc_id").agg(F.max("label").alias("label"))
    # Downsample before the limit, or every task would send its own ``max_docs`` rows to a single partition.
    hash_bucket = F.pmod(F.xxhash64("doc_id"), F.lit(max(deduplicated_df.count(), 1)))
    return (
        deduplicated_df.filter(hash_bucket < max_docs)
        .orderBy(hash_bucket, "doc_id")
        .limit(max_docs)
    )

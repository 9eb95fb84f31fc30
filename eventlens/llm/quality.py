"""An interpretable quality classifier: a few weighted rules over text statistics, evaluated as column expressions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm import rule_ensemble
from eventlens.llm.documents import sample_labels
from eventlens.llm.rule_ensemble import RuleEnsemble
from eventlens.llm.text_statistics import STATISTIC_NAMES, compute_text_statistics


def fit(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_samples: int = 20_000,
    trees: int = 40,
    depth: int = 3,
    sparsity: float = 0.05,
) -> RuleEnsemble:
    """Train on up to ``max_samples`` documents whose ``quality`` label in ``labels_df`` is 0 or 1.

    Executors compute statistics over the full text, and the model is fitted locally on one feature row per id.
    Duplicate ids are resolved by keeping the minimum statistics struct. With no labels, or only one class, the model
    has no rules and predicts the smoothed positive rate for every text.
    """
    sample_df = F.broadcast(sample_labels(labels_df, "quality", max_samples))
    features_df = (
        docs_df.select("doc_id", "text")
        .join(sample_df, "doc_id")
        .withColumn("measures", compute_text_statistics("text"))
    )
    deduplicated_df = features_df.groupBy("doc_id", "label").agg(
        F.min("measures").alias("measures")
    )
    training_table = (
        deduplicated_df.select("doc_id", "label", "measures.*")
        .toArrow()
        .sort_by("doc_id")
    )
    features = {name: training_table[name].to_numpy() for name in STATISTIC_NAMES}
    return rule_ensemble.fit(
        features, training_table["label"].to_numpy(), trees, depth, sparsity
    )


def score(docs_df: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Score each row independently on its full text, without a shuffle, and return ``doc_id, score, reasons``.

    ``score`` is the probability of quality 1 and ``reasons`` lists the matching rules. Null text is scored as empty
    text, whose statistics are all zero. A value equal to a threshold does not count as exceeding it. Duplicate rows
    get identical results.
    """
    features_df = docs_df.select(
        "doc_id", compute_text_statistics("text").alias("measures")
    )
    features = F.col("measures")
    output_cols = model.probability(features).alias("score"), model.reasons(
        features
    ).alias("reasons")
    return features_df.select("doc_id", *output_cols)

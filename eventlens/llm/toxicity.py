"""Toxic passage detection using maximal-scoring segments of per-word log-odds.

In clean text of n words, about K n exp(-lambda s) segments reach a score s by chance (the E-value), so the top score
follows an extreme value distribution (Karlin and Altschul, 1990). A passage is significant if its E-value is below
one. A document's evidence is the sum of the negative log E-values of its significant passages, so one short passage
is detectable in a long text and chance matches do not accumulate. Logistic calibration maps evidence to a probability.

In inflected languages, an insult is spread over many rare word forms. The first five to eight bytes of each word are
therefore also counted as stems, and an out-of-vocabulary word falls back to its longest stem in the lexicon.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.arrays import to_list_array
from eventlens.llm.documents import sample_labels
from eventlens.llm.segments import find_maximal_segments
from eventlens.llm.tasks import make_text_udf
from eventlens.llm.words import Words
from eventlens.scratch import materialize_summary

_NUM_FOLDS = 5
_UNITS_PER_NAT = 1000
_MILDEST_PENALTY = -0.005
_DEDUP_SHINGLE_SIZE = 5
# The low bits of a term hash store the stem length in bytes, or zero for a whole word.
_STEM_BYTES, _STEM_BITS = (5, 6, 7, 8), 0xF
_CALIBRATION_PRIOR = np.array([-3.0, 2.0])
_PASSAGE_ARROW_TYPE = pa.struct(
    {"start": pa.int64(), "length": pa.int64(), "log_odds": pa.float64()}
)
_SCAN_ARROW_TYPE = pa.struct(
    {"n_words": pa.int64(), "passages": pa.list_(_PASSAGE_ARROW_TYPE)}
)
_SCAN_SCHEMA = (
    "n_words long, passages array<struct<start: long, length: long, log_odds: double>>"
)


@dataclass(frozen=True)
class Lexicon:
    """Per-term log-odds, sorted by ascending term hash. ``others`` is the negative default for unlisted terms."""

    terms: np.ndarray
    log_odds: np.ndarray
    others: float

    def scan(self, text: Column) -> Column:
        """Return a struct of ``n_words`` and all maximal ``passages``, each with its start, length and log-odds."""
        return make_text_udf(self._scan, _SCAN_SCHEMA)(text)

    def _scan(self, texts: list[bytes]) -> pa.Array:
        words = Words.caseless(texts)
        term_idx = np.full(len(words.hashes), len(self.terms))
        for word_idx, terms in _iter_terms(words):
            positions = np.searchsorted(self.terms, terms)
            in_lexicon = np.append(self.terms, np.uint64(0))[positions] == terms
            term_idx[word_idx[in_lexicon]] = positions[in_lexicon]
        scores = np.rint(np.append(self.log_odds, self.others) * _UNITS_PER_NAT).astype(
            np.int64
        )[term_idx]
        scans = [
            (
                len(doc),
                [
                    (start, length, score / _UNITS_PER_NAT)
                    for start, length, score in find_maximal_segments(doc)
                ],
            )
            for doc in np.split(scores, words.offsets[1:-1])
        ]
        return pa.array(scans, _SCAN_ARROW_TYPE)


@dataclass(frozen=True)
class NullDistribution:
    """Extreme value distribution of passage scores in clean text. ``log_rate`` is ln K and ``decay`` is lambda."""

    log_rate: float
    decay: float

    def significant(self, scan: Column) -> Column:
        """Return the significant passages of a scan, each with its negative log E-value as ``surprise``."""

        def add_surprise(passage: Column) -> Column:
            return passage.withField(
                "surprise",
                self.decay * passage.log_odds - self.log_rate - F.log(scan.n_words),
            )

        return F.filter(
            F.transform(scan.passages, add_surprise),
            lambda passage: passage.surprise > 0,
        )


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    chance: NullDistribution
    intercept: float
    slope: float


def fit(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = 200_000,
    max_terms: int = 100_000,
    prior: float = 2.0,
    significance: float = 12.0,
) -> ToxicityModel:
    """Train a model on up to ``max_labelled`` documents that ``labels`` marks as ``toxic`` 0 or 1.

    Each class has a symmetric Dirichlet prior, with a combined pseudocount of ``prior`` documents per word. A word
    enters the lexicon if its likelihood-ratio statistic reaches ``significance``, limited to the top ``max_terms``.
    The threshold is doubled for stems, as one document may contribute several forms of a stem. Near-duplicates count
    once. The null distribution and the calibration curve are both fitted on out-of-fold scores. Without labels, the
    model finds no passages and gives every text a low score.
    """
    examples = _build_training_examples(docs, labels, max_labelled)
    *fold_lexicons, lexicon = _fit_lexicons(examples, max_terms, prior, significance)
    scans = [
        lex.scan(F.when(F.col("fold") == fold, F.col("text")))
        for fold, lex in enumerate(fold_lexicons)
    ]
    scanned = materialize_summary(
        examples.select("label", F.array(*scans)[F.col("fold")].alias("scan"))
    )
    null_dist = _fit_null_distribution(
        scanned.filter(F.col("label") == 0).select("scan.*")
    )
    strength = F.round(
        _toxicity_strength(null_dist.significant(F.col("scan"))), 2
    ).alias("strength")
    histogram = scanned.groupBy(strength).agg(F.count("*"), F.sum("label")).collect()
    return ToxicityModel(
        lexicon,
        null_dist,
        *_fit_calibration_curve(np.array(sorted(histogram), float).reshape(-1, 3)),
    )


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id, score, passages``, scoring each row's full text independently and without a shuffle.

    ``passages`` lists the significant passages with ``start`` (zero-based) and ``length`` in words, ``log_odds`` and
    ``surprise``. Texts with none, including null and empty texts, get the minimum score. Tied passages are all
    listed, and duplicate rows get identical results.
    """
    scanned = docs.select("doc_id", model.lexicon.scan(F.col("text")).alias("scan"))
    passages_df = scanned.select(
        "doc_id", model.chance.significant(F.col("scan")).alias("passages")
    )
    logit = model.intercept + model.slope * _toxicity_strength(F.col("passages"))
    return passages_df.select(
        "doc_id", (1 / (1 + F.exp(-logit))).alias("score"), "passages"
    )


def _iter_terms(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield word indices and term hashes for each stem length, shortest first, and then for whole words."""
    for size in _STEM_BYTES:
        word_idx, stems = words.stems(size)
        yield word_idx, stems | np.uint64(size)
    yield np.arange(len(words.hashes)), words.terms()


def _toxicity_strength(passages: Column) -> Column:
    return F.log1p(
        F.aggregate(passages, F.lit(0.0), lambda acc, passage: acc + passage.surprise)
    )


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, max_labelled: int
) -> DataFrame:
    """Return ``text, label, fold`` for the labelled documents, deduplicated by shingle MinHash and label."""

    def compute_minhashes(texts: list[bytes]) -> pa.Array:
        words = Words.caseless(texts)
        start_idx, hashes = words.shingles(_DEDUP_SHINGLE_SIZE)
        minhashes = np.full(len(texts), np.iinfo(np.int64).max)
        np.minimum.at(minhashes, words.owners[start_idx], hashes.view(np.int64))
        return pa.array(minhashes, mask=words.counts < _DEDUP_SHINGLE_SIZE)

    dedup_key = F.coalesce(
        make_text_udf(compute_minhashes, "long")("text"), F.xxhash64("text")
    )
    labelled = docs.select("doc_id", "text").join(
        F.broadcast(sample_labels(labels, "toxic", max_labelled)), "doc_id"
    )
    labelled = materialize_summary(labelled.withColumn("family", dedup_key))
    canonical_ids = materialize_summary(
        labelled.groupBy("family", "label").agg(F.min("doc_id").alias("doc_id"))
    )
    examples = labelled.join(
        F.broadcast(canonical_ids.select("doc_id").distinct()), "doc_id"
    )
    return examples.select(
        "text", "label", F.pmod("family", F.lit(_NUM_FOLDS)).cast("int").alias("fold")
    )


def _fit_lexicons(
    examples: DataFrame, max_terms: int, prior: float, significance: float
) -> list[Lexicon]:
    """Fit one lexicon per held-out fold, then a final one on all examples. Each word counts once per document."""

    def extract_terms(texts: list[bytes]) -> pa.Array:
        words = Words.caseless(texts)
        word_idx, terms = map(np.concatenate, zip(*_iter_terms(words)))
        is_first = words.first_uses()[word_idx]
        text_idx = words.owners[word_idx[is_first]]
        terms_by_text = terms[is_first][np.argsort(text_idx, kind="stable")]
        return to_list_array(
            np.bincount(text_idx, minlength=len(texts)), terms_by_text.view(np.int64)
        )

    def count_per_split(label: int) -> Column:
        counts = [
            F.count_if((F.col("label") == label) & (F.col("fold") != fold))
            for fold in range(_NUM_FOLDS + 1)
        ]
        return F.array(*counts)

    terms = F.explode_outer(make_text_udf(extract_terms, "array<long>")("text")).alias(
        "term"
    )
    by_term = (
        examples.select("label", "fold", terms)
        .filter(F.col("term").isNotNull())
        .groupBy("term")
    )
    counts = materialize_summary(
        by_term.agg(
            count_per_split(1).alias("toxic"), count_per_split(0).alias("clean")
        )
    )
    counts = counts.select(
        "term", F.posexplode(F.arrays_zip("toxic", "clean")).alias("fold", "n")
    )
    toxic, clean = F.col("n.toxic"), F.col("n.clean")
    is_word = F.col("term").bitwiseAND(_STEM_BITS) == 0
    class_totals = np.ones((_NUM_FOLDS + 1, 2))
    for fold, *sums in (
        counts.filter(is_word).groupBy("fold").agg(F.sum(toxic), F.sum(clean)).collect()
    ):
        class_totals[fold] += sums

    toxic_share = F.lit((class_totals[:, 0] / class_totals.sum(axis=1)).tolist())[
        F.col("fold")
    ]
    statistic = sum(
        F.when(
            observed > 0,
            2 * observed * F.log(observed / ((toxic + clean) * expected_share)),
        ).otherwise(0.0)
        for observed, expected_share in ((toxic, toxic_share), (clean, 1 - toxic_share))
    )
    log_odds = F.log(
        (toxic / toxic_share + prior) / (clean / (1 - toxic_share) + prior)
    )
    term_stats = counts.select(
        "fold",
        "term",
        toxic,
        clean,
        log_odds.alias("log_odds"),
        statistic.alias("statistic"),
    )
    threshold = F.when(is_word, significance).otherwise(2 * significance)
    candidates = materialize_summary(
        term_stats.filter((F.col("statistic") >= threshold) & (F.col("log_odds") >= 1))
    )

    def build_lexicon(fold: int) -> Lexicon:
        top = (
            candidates.filter(F.col("fold") == fold)
            .orderBy(F.desc("statistic"), "term")
            .limit(max_terms)
            .toArrow()
        )
        stem_sizes = top["term"].to_numpy() & _STEM_BITS
        lexicon_counts = [
            np.bincount(stem_sizes, top[name].to_numpy(), minlength=1)
            for name in ("toxic", "clean")
        ]
        toxic_oov_rate, clean_oov_rate = (
            1 - lexicon_counts / class_totals[fold, :, None]
        )
        hashes = top["term"].to_numpy().view(np.uint64)
        order = np.argsort(hashes)
        oov_log_odds = min(
            math.log(min(toxic_oov_rate / clean_oov_rate)), _MILDEST_PENALTY
        )
        return Lexicon(hashes[order], top["log_odds"].to_numpy()[order], oov_log_odds)

    return [build_lexicon(fold) for fold in range(_NUM_FOLDS + 1)]


def _fit_null_distribution(clean_scans: DataFrame) -> NullDistribution:
    """Fit a peaks-over-threshold model to clean text: constant passage rate, exponential excess over the minimum score.

    One pseudo-observation with an excess of one nat acts as a prior, since theory gives lambda = 1 for true log-odds.
    """
    scores = F.col("passages.log_odds")
    stats = clean_scans.agg(
        F.sum("n_words"),
        F.sum(F.size(scores)),
        F.sum(
            F.aggregate(scores, F.lit(0.0), lambda acc, x: acc + x).cast(
                "decimal(28, 3)"
            )
        ),
        F.min(F.array_min(scores)),
    )
    n_words, n_passages, total_score, min_score = (
        float(value or 0) for value in stats.first()
    )
    decay = (n_passages + 1) / (total_score - n_passages * min_score + 1)
    return NullDistribution(
        math.log((n_passages + 1) / (n_words + 1)) + decay * min_score, decay
    )


def _fit_calibration_curve(histogram: np.ndarray) -> tuple[float, float]:
    """Fit a logistic intercept and slope to (strength, count, toxic count) rows, weakly regularized towards a prior."""
    strengths, doc_counts, toxic_counts = histogram.T
    design = np.stack([np.ones_like(strengths), strengths], axis=1)
    # The second derivative of the logistic loss is at most 1/4, so steps using this Hessian bound cannot overshoot.
    inv_hessian_bound = np.linalg.inv(
        design.T * doc_counts @ design / 4 + np.eye(2) / 4
    )
    coefs = _CALIBRATION_PRIOR.copy()
    for _ in range(2000):
        expected = doc_counts / (1 + np.exp(-design @ coefs))
        coefs += inv_hessian_bound @ (
            design.T @ (toxic_counts - expected) - (coefs - _CALIBRATION_PRIOR) / 4
        )
    return float(coefs[0]), max(float(coefs[1]), 0.0)

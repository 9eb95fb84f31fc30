"""Language identification with a byte-level GRU whose predictions are mean-pooled per document."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm import gru
from eventlens.llm.arrays import records
from eventlens.llm.tasks import make_text_udf

UNDETERMINED = "und"

_WINDOW_BYTES = 64
_WINDOWS_PER_BATCH = 768


@dataclass(frozen=True)
class LanguageModel:
    """Language labels in alphabetical order, and the GRU weights (``None`` if there was no training data)."""

    languages: tuple[str, ...]
    weights: gru.Weights | None

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Return probabilities of shape (text, language), averaged over all bytes of each text."""
        windows, text_indices = _build_byte_windows(texts)
        totals = np.zeros((len(texts), len(self.languages)))
        for start in range(0, len(text_indices), _WINDOWS_PER_BATCH):
            batch_slice = slice(start, start + _WINDOWS_PER_BATCH)
            byte_values = windows[:, batch_slice].astype(np.intp, order="C")
            position_probs = gru.predict_position_probabilities(
                self.weights, byte_values
            )
            position_probs *= byte_values != gru.PAD
            np.add.at(totals, text_indices[batch_slice], position_probs.sum(axis=1).T)
        return totals / np.maximum(totals.sum(axis=1, keepdims=True), 1e-9)

    def guess(self, text: Column) -> Column:
        """Return a struct of the predicted language ``lang_pred`` and its pooled probability ``score``."""
        return make_text_udf(self._guesses, "lang_pred string, score double")(
            F.when(_has_letter(text), text)
        )

    def _guesses(self, texts: list[bytes]) -> pa.Array:
        pooled_probs = np.zeros((len(texts), 1 + len(self.languages)))
        if self.languages:
            pooled_probs[:, 1:] = self.probabilities(texts)
        labels = pa.array([UNDETERMINED, *self.languages])
        return records(
            lang_pred=labels.take(pooled_probs.argmax(axis=1)),
            score=pooled_probs.max(axis=1).round(6),
        )


def fit(
    labelled_docs: DataFrame,
    samples_per_language: int = 1000,
    max_examples: int = 50_000,
    excerpt_chars: int = 512,
    hidden_size: int = 12,
    steps: int = 400,
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, ignoring rows with a null language or no letters.

    Training runs on the driver, using a sample of about ``samples_per_language`` documents per language and at most
    ``max_examples`` in total. Each document contributes ``excerpt_chars`` characters from a pseudorandom offset.
    """
    text = F.col("text")
    excerpt_start = (
        F.pmod(
            F.hash(text), F.greatest(F.length(text) - excerpt_chars + 1, F.lit(1))
        ).cast("int")
        + 1
    )
    sampled_docs = _sample_per_language(
        labelled_docs, samples_per_language, max_examples
    ).filter(_has_letter(text))
    excerpts = sampled_docs.select(
        "lang", "draw", F.substring(text, excerpt_start, excerpt_chars).alias("excerpt")
    ).distinct()
    sample = excerpts.orderBy("draw", "lang", "excerpt").limit(max_examples).collect()
    if not sample:
        return LanguageModel((), None)
    languages = sorted({row.lang for row in sample})
    language_to_index = {language: index for index, language in enumerate(languages)}
    windows, text_indices = _build_byte_windows(
        [row.excerpt.encode() for row in sample]
    )
    labels = np.array([language_to_index[row.lang] for row in sample])[text_indices]
    return LanguageModel(
        tuple(languages), gru.train(windows, labels, len(languages), hidden_size, steps)
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id, lang_pred, score`` for each row, based only on its full text and without a shuffle.

    Texts are split into consecutive 64-byte windows that are processed independently. A text that is null or has
    no letters gets ``und`` with score 0, as does every text if the model has no languages. Ties are broken
    alphabetically. Duplicate rows are preserved.
    """
    return docs.select("doc_id", model.guess(F.col("text")).alias("guess")).select(
        "doc_id", "guess.*"
    )


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows whose predicted language scores at least ``min_score``, leaving their columns unchanged.

    If the model has no languages, only texts without letters are dropped.
    """
    text = F.col("text")
    return docs.filter(
        model.guess(text)["score"] >= min_score
        if model.languages
        else _has_letter(text)
    )


def _sample_per_language(
    labelled_docs: DataFrame, samples_per_language: int, max_languages: int
) -> DataFrame:
    """Return a stratified sample of ``lang, text, draw`` with about ``samples_per_language`` rows per language.

    ``draw`` is the row's hash modulo its language's row count, and rows with the lowest values are kept. This avoids
    shuffling the rows by language.
    """
    rows = labelled_docs.select("doc_id", "lang", "text").filter(
        F.col("lang").isNotNull()
    )
    language_counts = (
        rows.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .limit(max_languages)
    )
    hash_bucket = F.pmod(F.xxhash64("doc_id", "text"), F.col("count")).alias("draw")
    return (
        rows.join(F.broadcast(language_counts), "lang")
        .select("lang", "text", hash_bucket)
        .filter(F.col("draw") < samples_per_language)
    )


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _build_byte_windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return padded byte windows of shape (position, window), and the source text index of each window."""
    window_counts = [-(-len(text) // _WINDOW_BYTES) for text in texts]
    padded = b"".join(
        text.ljust(count * _WINDOW_BYTES, bytes([gru.PAD]))
        for text, count in zip(texts, window_counts)
    )
    return np.frombuffer(padded, np.uint8).reshape(-1, _WINDOW_BYTES).T, np.repeat(
        np.arange(len(texts)), window_counts
    )

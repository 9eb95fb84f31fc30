"""Language-agnostic, document-level text statistics that require no word lists."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from eventlens.llm.arrays import records
from eventlens.llm.tasks import make_text_udf
from eventlens.llm.words import Words

# The byte values that each statistic counts, as a fraction of the text's total bytes.
_BYTE_CLASSES = {
    "capital_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "blank_share": string.whitespace.encode(),
    "stop_and_comma_share": b".,",
    "exclamation_share": b"!?",
    "symbol_share": b"#$%&*+/<=>@[\\]^_`{|}~",
    "non_ascii_share": bytes(range(0x80, 0x100)),
}
_BYTE_CLASS_MATRIX = np.array(
    [[byte in members for members in _BYTE_CLASSES.values()] for byte in range(256)],
    float,
)
_SENTENCE_ENDS = (b".", b"!", b"?", b'"')

STATISTIC_NAMES = (
    "words",
    "mean_word_bytes",
    "short_word_share",
    "distinct_word_share",
    "top_word_share",
    "echo_share",
    "repeated_trigram_share",
    "top_trigram_share",
    "mean_line_bytes",
    "repeated_line_share",
    "finished_line_share",
    *_BYTE_CLASSES,
)


def compute_text_statistics(text: Column | str) -> Column:
    """Return a struct with one double field for each of ``STATISTIC_NAMES``.

    Ratios with a zero denominator are 0, so a null or empty text returns all zeros.
    """
    return make_text_udf(
        _compute_batch_statistics,
        ", ".join(f"{name} double" for name in STATISTIC_NAMES),
    )(text)


def _compute_batch_statistics(texts: list[bytes]) -> pa.Array:
    words = Words.caseless(texts)
    lengths = words.ends - words.starts
    unigrams = words.tallies()
    trigrams = words.tallies(3)
    repeats_previous = (words.hashes[1:] == words.hashes[:-1]) & (
        words.owners[1:] == words.owners[:-1]
    )

    def average_per_word(
        text_idx: np.ndarray, values: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_idx, values, len(texts)) / np.maximum(words.counts, 1)

    def compute_top_ngram_share(text_idx: np.ndarray, counts: np.ndarray) -> np.ndarray:
        max_repeats = np.zeros(len(texts), np.int64)
        np.maximum.at(max_repeats, text_idx, counts - 1)
        return max_repeats / np.maximum(words.counts, 1)

    histograms = np.stack(
        [
            np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            @ _BYTE_CLASS_MATRIX
            for text in texts
        ]
    )
    columns = [
        words.counts.astype(float),
        average_per_word(words.owners, lengths),
        average_per_word(words.owners[lengths <= 3]),
        average_per_word(unigrams.texts),
        compute_top_ngram_share(unigrams.texts, unigrams.counts),
        average_per_word(words.owners[1:][repeats_previous]),
        average_per_word(trigrams.texts, trigrams.counts - 1),
        compute_top_ngram_share(trigrams.texts, trigrams.counts),
        *np.array([_compute_line_statistics(text) for text in texts]).T,
        *(histograms.T / [max(len(text), 1) for text in texts]),
    ]
    return records(**dict(zip(STATISTIC_NAMES, columns, strict=True)))


def _compute_line_statistics(text: bytes) -> tuple[float, float, float]:
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    n_lines = max(len(lines), 1)
    n_punctuated = sum([line.endswith(_SENTENCE_ENDS) for line in lines])
    return (
        sum(map(len, lines)) / n_lines,
        (len(lines) - len(set(lines))) / n_lines,
        n_punctuated / n_lines,
    )

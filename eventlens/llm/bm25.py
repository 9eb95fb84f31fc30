"""BM25 retrieval within and between subsets of a corpus, using corpus-wide statistics."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.arrays import (
    slice_by_weight,
    find_equal_runs,
    lengths_to_offsets,
    pack_binary_array,
    concat_ranges,
    unpack_binary_array,
)
from eventlens.llm.tasks import iter_text_chunks
from eventlens.llm.words import Words

SATURATION, LENGTH_WEIGHT = 1.2, 0.75

_SLOT_BITS = 20
_DOCUMENTS = 1 << _SLOT_BITS
_WORDS = (1 << _SLOT_BITS) + 1
_POSTING_DTYPE = np.dtype([("text", np.uint32), ("weight", np.float32)])
_BYTES_PER_BATCH = 1 << 20
_SCORES_PER_BATCH = 1 << 18
_POSTINGS_PER_BATCH = 1 << 18
# A term in more than this fraction of documents is cheaper to score as a dense matrix row than from its posting list.
_COMMON_SHARE = 0.07
# The same threshold for the fraction of document pairs across two sets, where one posting scores both directions.
_COMMON_PAIRS = 0.015


class CorpusStatistics(NamedTuple):
    """Inverse document frequencies in a fixed number of hash slots (4 MiB), and the mean document length in words."""

    rarity: np.ndarray
    mean_length: float


def compute_corpus_statistics(docs_df: DataFrame) -> CorpusStatistics:
    """Compute BM25 statistics over the ``text`` column, pre-aggregating each partition before the shuffle."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(_WORDS + 1, np.int64)
        for batch in batches:
            for _, texts in iter_text_chunks(batch["text"]):
                words = Words.caseless(texts)
                np.add.at(counters, _terms_to_slots(words.tallies().terms), 1)
                counters[_DOCUMENTS:] += len(texts), len(words.hashes)
        used_slots = np.flatnonzero(counters)
        yield pa.record_batch({"slot": used_slots, "n": counters[used_slots]})

    partial_counts_df = docs_df.select("text").mapInArrow(
        count_partition, "slot long, n long"
    )
    slot_counts = partial_counts_df.groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros(_WORDS + 1)
    totals[slot_counts["slot"].to_numpy()] = slot_counts["n"].to_numpy()
    num_docs = totals[_DOCUMENTS]
    doc_freqs = np.minimum(totals[:_DOCUMENTS], num_docs)
    idf = np.log1p((num_docs - doc_freqs + 0.5) / (doc_freqs + 0.5))
    return CorpusStatistics(
        idf.astype(np.float32), max(totals[_WORDS], 1) / max(num_docs, 1)
    )


class Postings(NamedTuple):
    """Posting lists for the sorted ``terms`` of ``size`` documents.

    ``holders`` is each term's document frequency, which is the length of its segment in ``texts`` and ``weights``.
    """

    size: int
    terms: np.ndarray
    holders: np.ndarray
    texts: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes], statistics: CorpusStatistics) -> "Postings":
        batches = []
        for rows in slice_by_weight(
            [len(text) + 1 for text in texts], _BYTES_PER_BATCH
        ):
            words = Words.caseless(texts[rows])
            terms, doc_indices, term_freqs = words.tallies()
            length_norm = SATURATION * (
                1
                - LENGTH_WEIGHT
                + LENGTH_WEIGHT * words.counts / statistics.mean_length
            )
            saturated_tf = (
                term_freqs * (SATURATION + 1) / (term_freqs + length_norm[doc_indices])
            )
            weights = (statistics.rarity[_terms_to_slots(terms)] * saturated_tf).astype(
                np.float32
            )
            batches.append(
                (
                    terms,
                    (doc_indices + rows.start).astype(np.min_scalar_type(len(texts))),
                    weights,
                )
            )
        terms, doc_indices, weights = map(np.concatenate, zip(*batches))
        order = np.argsort(terms, kind="stable")
        starts, doc_freqs = find_equal_runs(terms[order])
        return cls(
            len(texts),
            terms[order[starts]],
            doc_freqs.astype(np.int32),
            doc_indices[order],
            weights[order],
        )

    def matrix(self, term_indices: np.ndarray) -> np.ndarray:
        """Build a dense weight matrix with one row per selected term and one column per document."""
        matrix = np.zeros((len(term_indices), self.size), np.float32)
        offsets = lengths_to_offsets(self.holders)
        for row, start, end in zip(
            matrix, offsets[term_indices].tolist(), offsets[term_indices + 1].tolist()
        ):
            row[self.texts[start:end].astype(np.intp)] = self.weights[start:end]
        return matrix

    def only(self, indices: np.ndarray) -> "Postings":
        """Return the postings for the terms at ``indices``, which must be in ascending order."""
        is_selected = np.zeros(len(self.terms), bool)
        is_selected[indices] = True
        mask = np.repeat(is_selected, self.holders)
        return Postings(
            self.size,
            self.terms[indices],
            self.holders[indices],
            self.texts[mask],
            self.weights[mask],
        )

    def by_term(self) -> pa.Array:
        """Pack each term's posting list into a single binary value."""
        entries = np.empty(len(self.texts), _POSTING_DTYPE)
        entries["text"], entries["weight"] = self.texts, self.weights
        return pack_binary_array(lengths_to_offsets(self.holders), entries)

    def by_text(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a forward index: per-document offsets, and the term indices and weights they point into."""
        order = np.argsort(self.texts, kind="stable")
        term_indices = np.repeat(
            np.arange(len(self.terms), dtype=np.int32), self.holders
        )[order]
        return (
            lengths_to_offsets(np.bincount(self.texts, minlength=self.size)),
            term_indices,
            self.weights[order],
        )


class Matches(NamedTuple):
    """The top document and its score for each query, using all query terms. Ties go to the first document."""

    texts: np.ndarray
    scores: np.ndarray


def find_best_matches(left: Postings, right: Postings) -> tuple[Matches, Matches]:
    """Find the best match in ``right`` for each document in ``left``, and vice versa, excluding self-matches."""
    if left.size < right.size:
        return find_best_matches(right, left)[::-1]
    forward, reverse = (
        Matches(np.zeros(side.size, np.int64), np.zeros(side.size, np.float32))
        for side in (left, right)
    )
    for rows, scores in _iter_pairwise_scores(left, right):
        if left is right:
            np.fill_diagonal(scores[:, rows], 0)
        forward.texts[rows] = [row.argmax() for row in scores.real]
        forward.scores[rows] = scores.real[np.arange(len(scores)), forward.texts[rows]]
        col_max = scores.view(np.float32).max(0)[1::2]
        improved = np.flatnonzero(col_max > reverse.scores)
        reverse.texts[improved], reverse.scores[improved] = (
            rows.start + scores.imag[:, improved].argmax(0),
            col_max[improved],
        )
    return forward, reverse


def _iter_pairwise_scores(
    left: Postings, right: Postings
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield slices of ``left`` with their score matrix against ``right``. Each iteration overwrites the matrix.

    Two documents share the same terms whichever is the query, so one pass over the posting lists scores both
    directions. A score's real part uses the left document as the query, and its imaginary part uses the right.
    """
    _, left_indices, right_indices = np.intersect1d(
        left.terms, right.terms, assume_unique=True, return_indices=True
    )
    is_common = (
        left.holders[left_indices]
        / left.size
        * right.holders[right_indices]
        / right.size
        > _COMMON_PAIRS
    )
    common_offsets, common_terms, common_weights = left.only(
        left_indices[is_common]
    ).by_text()
    offsets, terms, weights = left.only(left_indices[~is_common]).by_text()
    posting_counts = np.diff(
        lengths_to_offsets(right.holders[right_indices[~is_common]][terms])[offsets]
    )
    posting_lists = right.only(right_indices[~is_common]).by_term()
    right_matrix = right.matrix(right_indices[is_common])
    right_mask = (right_matrix > 0).astype(np.float32)

    batch_size = max(_SCORES_PER_BATCH // max(right_matrix.shape), 1)
    score_buffer = np.empty((min(batch_size, left.size), right.size), np.complex64)
    for start, end in pairwise([*range(0, left.size, batch_size), left.size]):
        scores = score_buffer[: end - start]
        left_matrix = np.zeros((end - start, len(right_matrix)), np.float32)
        doc_indices = np.repeat(
            np.arange(end - start), np.diff(common_offsets[start : end + 1])
        )
        term_slice = slice(common_offsets[start], common_offsets[end])
        left_matrix[doc_indices, common_terms[term_slice]] = common_weights[term_slice]
        scores.real = (left_matrix > 0).astype(np.float32) @ right_matrix
        scores.imag = left_matrix @ right_mask
        for rows in slice_by_weight(posting_counts[start:end], _POSTINGS_PER_BATCH):
            bounds = offsets[start + rows.start : start + rows.stop + 1]
            term_slice = slice(bounds[0], bounds[-1])
            _accumulate_postings(
                scores[rows],
                bounds - bounds[0],
                posting_lists.take(terms[term_slice]),
                weights[term_slice],
            )
        yield slice(start, end), scores


def _accumulate_postings(
    scores: np.ndarray,
    offsets: np.ndarray,
    posting_lists: pa.Array,
    weights: np.ndarray,
) -> None:
    """Add each row's segment of ``posting_lists`` to ``scores`` in place.

    ``weights`` gives the weight of each posting list's term in that row's document.
    """
    list_offsets, entries = unpack_binary_array(posting_lists, _POSTING_DTYPE)
    contributions = np.repeat(weights * 1j, np.diff(list_offsets))
    contributions.real, doc_indices = entries["weight"], entries["text"]
    for row, (start, end) in zip(scores, pairwise(list_offsets[offsets].tolist())):
        np.add.at(row, doc_indices[start:end].astype(np.intp), contributions[start:end])


class InvertedIndex:
    """An inverted index in which any indexed document can serve as the query, using all of its terms."""

    def __init__(self, texts: list[bytes], statistics: CorpusStatistics):
        postings = Postings.of(texts, statistics)
        is_common = postings.holders > _COMMON_SHARE * postings.size
        common_terms = np.flatnonzero(is_common)
        self._rare = postings.only(np.flatnonzero(~is_common))
        self._starts = lengths_to_offsets(self._rare.holders)
        self._matrix = postings.matrix(common_terms)
        self._queries = (
            postings.only(common_terms).by_text()[:2],
            self._rare.by_text()[:2],
        )

    def scores(self, query_idx: int) -> np.ndarray:
        """Return the BM25 score of every document, using the document at ``query_idx`` as the query."""
        size, _, doc_freqs, doc_indices, weights = self._rare
        common_terms, rare_terms = (
            terms[offsets[query_idx] : offsets[query_idx + 1]]
            for offsets, terms in self._queries
        )
        entries = concat_ranges(self._starts[rare_terms], doc_freqs[rare_terms])
        return self._matrix[common_terms].sum(0, np.float64) + np.bincount(
            doc_indices[entries], weights[entries], size
        )


def _terms_to_slots(terms: np.ndarray) -> np.ndarray:
    return (terms >> np.uint64(64 - _SLOT_BITS)).view(np.int64)

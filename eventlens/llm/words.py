"""Vectorized tokenization of text batches into word offsets and 64-bit hashes."""

from typing import NamedTuple

import numpy as np

from eventlens.llm.arrays import lengths_to_offsets, concat_ranges

_SPACE = 0x20
_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else _SPACE for byte in range(256)
).lower()
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_TEXT_INDEX_MASK = np.uint64((1 << 20) - 1)

# The increment and the two multipliers of the SplitMix64 generator.
_HASH_STEP = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


class TermFrequencies(NamedTuple):
    """Occurrence counts per (term, text) pair, sorted by term and then by text."""

    terms: np.ndarray
    texts: np.ndarray
    counts: np.ndarray


class Words:
    """A tokenized batch of texts. Words are runs of ASCII alphanumerics and non-ASCII characters, with A-Z lowercased.

    Word ``i`` is ``data[starts[i]:ends[i]]`` and belongs to text ``owners[i]``. Text ``t`` has ``counts[t]`` words
    starting at word index ``offsets[t]``, and begins at ``data[origins[t]]``. All bytes between words are spaces.
    """

    def __init__(self, texts: list[bytes]):
        self.data = b" ".join([b"", *texts, b" " * 7]).translate(_NORMALIZATION_TABLE)
        in_word = np.frombuffer(self.data, np.uint8) != _SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.origins = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
        self.offsets = np.searchsorted(self.starts, self.origins)
        self.counts = np.diff(self.offsets)
        self.owners = np.repeat(np.arange(len(texts)), self.counts)
        self.hashes = _hash_spans(self.data, self.starts, self.ends - self.starts)

    @classmethod
    def caseless(cls, texts: list[bytes]) -> "Words":
        """Tokenize with full Unicode lowercasing."""
        return cls(
            [
                (
                    text
                    if text.isascii()
                    else text.decode(errors="replace").lower().encode()
                )
                for text in texts
            ]
        )

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and hash of each ``width``-word shingle. Shingles never span texts."""
        count = max(len(self.hashes) - width + 1, 0)
        combined = self.hashes[:count]
        for shift in range(1, width):
            combined = combined * _HASH_STEP + self.hashes[shift : shift + count]
        start_idx = np.flatnonzero(self.owners[:count] == self.owners[width - 1 :])
        return start_idx, mix64(combined[start_idx])

    def tallies(self, width: int = 1) -> TermFrequencies:
        """Count the ``width``-word shingles in each of up to 2^20 texts. A term is the high 44 bits of a hash."""
        start_idx, hashes = self.shingles(width)
        pairs, counts = np.unique(
            hashes & ~_TEXT_INDEX_MASK | self.owners[start_idx].view(np.uint64),
            return_counts=True,
        )
        return TermFrequencies(
            pairs & ~_TEXT_INDEX_MASK, (pairs & _TEXT_INDEX_MASK).view(np.int64), counts
        )

    def terms(self) -> np.ndarray:
        """Return the term hash of each word, encoded as in ``tallies``."""
        return mix64(self.hashes) & ~_TEXT_INDEX_MASK

    def stems(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return word indices and term hashes of ``size``-byte prefixes (at most 8), skipping shorter words."""
        word_idx = np.flatnonzero(self.ends - self.starts >= size)
        return (
            word_idx,
            mix64(
                _sliding_uint64_view(self.data)[self.starts[word_idx]]
                & _LOW_BYTE_MASKS[size]
            )
            & ~_TEXT_INDEX_MASK,
        )

    def first_uses(self) -> np.ndarray:
        """Return a mask of the first occurrence of each word within its text."""
        is_first = np.zeros(len(self.hashes), bool)
        is_first[
            np.unique(self.terms() | self.owners.view(np.uint64), return_index=True)[1]
        ] = True
        return is_first


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a uint64 bijection in which each output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * _FIRST_MULTIPLIER
    values = (values ^ (values >> np.uint64(27))) * _SECOND_MULTIPLIER
    return values ^ (values >> np.uint64(31))


def _sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return a view of the eight bytes at each offset as a little-endian uint64."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def _hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash spans in eight-byte chunks. ``data`` must have seven bytes of padding after the last span."""
    uint64_view = _sliding_uint64_view(data)
    hashes = mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_spans = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_spans] - 1) // 8
    span = np.repeat(long_spans, n_extra_chunks)
    chunk_idx = concat_ranges(1, n_extra_chunks)
    chunks = (
        uint64_view[starts[span] + 8 * chunk_idx]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span] - 8 * chunk_idx, 8)]
    )
    np.add.at(
        hashes, span, mix64(mix64(chunks) + chunk_idx.astype(np.uint64) * _HASH_STEP)
    )
    return hashes

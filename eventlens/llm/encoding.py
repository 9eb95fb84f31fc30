"""Encode text to token ids with the ``tokenizers`` library, caching the ids of frequent words."""

import json
import os
import re
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from eventlens.llm.arrays import (
    slice_by_weight,
    lengths_to_offsets,
    pack_binary_array,
    unpack_binary_array,
)

TOKEN_ID_DTYPE = np.dtype("<u4")

_MAX_CACHE_BYTES = 32 << 20
_BYTES_PER_BATCH = 1 << 18
_WORDS_PER_TEXT = 128
_SPACE = 0x20


class Encoder:
    """Encodes text using a JSON tokenizer definition, without added special tokens, truncation or padding.

    A byte-level tokenizer never merges a space with the preceding non-whitespace character, or a period or comma
    with a letter. Texts can therefore be split at those boundaries and the token ids cached per word. All other
    tokenizers encode whole texts.
    """

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _splits_at_spaces(json.loads(tokenizer_json))
        self._known = pa.schema(
            {"word": pa.large_binary(), "ids": pa.large_binary()}
        ).empty_table()
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Return the token ids of each UTF-8 text, packed as little-endian uint32 values."""
        texts = [
            text if text.isascii() else text.decode(errors="replace").encode()
            for text in texts
        ]
        if not self._by_word:
            return [self._ids([text]).tobytes() for text in texts]
        data = np.frombuffer(b"".join(texts), np.uint8)
        text_offsets = lengths_to_offsets(list(map(len, texts)))
        is_split_point = _split_point_mask(data)
        is_split_point[text_offsets] = True
        split_points = np.flatnonzero(is_split_point)
        words = pack_binary_array(split_points, data).dictionary_encode()
        offsets, ids = unpack_binary_array(
            self._recalled(words.dictionary).take(words.indices), TOKEN_ID_DTYPE
        )
        return pack_binary_array(
            offsets[np.searchsorted(split_points, text_offsets)], ids
        ).to_pylist()

    def _recalled(self, words: pa.Array) -> pa.Array:
        """Look up the token ids of distinct words in the cache, encoding and caching any misses."""
        if self._known.nbytes > _MAX_CACHE_BYTES:
            # Evict the newest entries, since frequent words tend to be cached first.
            self._known = self._known.slice(0, len(self._known) * 3 // 4)
        word_indices = pc.index_in(self._known["word"], words)
        hits = word_indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(words)), hits)
        new_entries = pa.table(
            {"word": words.take(misses), "ids": self._of_words(words.take(misses))}
        )
        ids = pa.concat_arrays(
            [
                *self._known["ids"].filter(word_indices.is_valid()).chunks,
                *new_entries["ids"].chunks,
            ]
        )
        if len(new_entries):
            self._known = pa.concat_tables([self._known, new_entries])
        return ids.take(np.argsort(np.concatenate([hits, misses])))

    def _of_words(self, words: pa.Array) -> pa.Array:
        """Encode words as concatenated texts, then split the ids back into words using each token's byte length."""
        offsets, data = unpack_binary_array(words, np.uint8)
        is_text_boundary = ~_split_point_mask(data)[offsets] | (
            np.arange(len(offsets)) % _WORDS_PER_TEXT == 0
        )
        ids = self._ids(
            [
                data[start:end].tobytes()
                for start, end in pairwise(offsets[is_text_boundary])
            ]
        )
        return pack_binary_array(
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets), ids
        )

    def _ids(self, texts: list[bytes]) -> np.ndarray:
        slices = slice_by_weight(list(map(len, texts)), _BYTES_PER_BATCH)
        text_batches = (list(map(bytes.decode, texts[rows])) for rows in slices)
        encoded_batches = (
            self._tokenizer.encode_batch_fast(text_batch, add_special_tokens=False)
            for text_batch in text_batches
        )
        return np.fromiter(
            chain.from_iterable(
                encoding.ids for batch in encoded_batches for encoding in batch
            ),
            TOKEN_ID_DTYPE,
        )


def _split_point_mask(data: np.ndarray) -> np.ndarray:
    """Mark each space that follows non-whitespace, and each period or comma that follows a-z.

    The mask has one entry per byte, plus one for the end offset. In UTF-8, non-ASCII whitespace is either two bytes
    starting with C2 or three bytes starting with E1 to E3.
    """
    padded = np.pad(data, (3, 1))
    byte, prev_byte = padded[3:], padded[2:-1]
    after_whitespace = (
        (prev_byte <= _SPACE)
        | (padded[1:-2] == 0xC2)
        | ((padded[:-3] >= 0xE1) & (padded[:-3] <= 0xE3))
    )
    after_letter = (prev_byte >= ord("a")) & (prev_byte <= ord("z"))
    return (byte == _SPACE) & ~after_whitespace | (
        (byte == ord(".")) | (byte == ord(","))
    ) & after_letter


def _splits_at_spaces(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens_are_safe = all(
        re.fullmatch("((?![.,])[!-~])+", token["content"])
        and not (token["lstrip"] or token["rstrip"])
        for token in config["added_tokens"]
    )
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    return (
        is_byte_level
        and not pre_tokenizer["add_prefix_space"]
        and config["normalizer"] is None
        and added_tokens_are_safe
    )

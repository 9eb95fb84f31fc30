"""Count byte-pair encoding (BPE) tokens using a heap and a linked list, without producing token ids."""

import re
from functools import partial
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from eventlens.llm.tasks import WordCache, cache_per_worker, make_text_udf

_SPACE_MARK = "▁"
_REPEATED_SPACE = re.compile("(?<= ) ")


def count_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """Return ``doc_id, n_bytes, n_tokens`` for every row, using the SentencePiece BPE model in ``model_file``.

    BOS and EOS tokens are not counted, and special token strings are treated as plain text. A null or empty text
    has zero bytes and tokens, and duplicate rows are counted separately. No shuffle is needed, and only the
    vocabulary is broadcast. A text of n characters takes O(n log n) time, even if it is a single word.
    """
    get_cache = cache_per_worker(
        docs.sparkSession, _build_token_count_cache, load_merge_ranks(model_file)
    )

    def count_batch_tokens(texts: list[bytes]) -> pa.Array:
        get_token_count = get_cache().__getitem__
        return pa.array(
            [sum(map(get_token_count, _split_words(text))) for text in texts],
            pa.int64(),
        )

    return docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        make_text_udf(count_batch_tokens, "long")("text").alias("n_tokens"),
    )


def load_merge_ranks(model_file: str) -> dict[str, int]:
    """Load the merge rank of every non-reserved piece. Lower ranks merge first, and equal scores share a rank."""
    model = SentencePieceProcessor(model_file=model_file)
    reserved_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    normal_ids = [
        piece_id
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in reserved_checks)
    ]
    scores = {
        model.id_to_piece(piece_id): model.get_score(piece_id)
        for piece_id in normal_ids
    }

    probe = " ﬁ  A\t "
    if model.normalize(probe) != f" {probe}".replace(
        " ", _SPACE_MARK
    ) or not model.is_byte(model["<0x00>"]):
        raise ValueError(
            f"{model_file} must keep text unchanged, add a leading space and fall back to bytes"
        )
    if any(_SPACE_MARK in piece.lstrip(_SPACE_MARK) for piece in scores):
        raise ValueError(f"{model_file} has pieces that span words")
    ranks = {
        score: rank
        for rank, score in enumerate(sorted(set(scores.values()), reverse=True))
    }
    return {piece: ranks[score] for piece, score in scores.items()}


def count_bpe_tokens(word: str, ranks: dict[str, int]) -> int:
    """Count the tokens in ``word`` as its initial symbols minus its merges. On tied ranks, the leftmost merges first.

    Symbols are indexed by their start position, and ``next_pos`` and ``prev_pos`` form a doubly linked list of the
    remaining ones. An out-of-vocabulary character counts as one symbol per byte (byte fallback).
    """
    n_chars = len(word)
    next_pos = [*range(1, n_chars + 1), -1]
    prev_pos = list(range(-1, n_chars))
    get_rank = ranks.get
    heap = [
        (rank, i, i + 2)
        for i in range(n_chars - 1)
        if (rank := get_rank(word[i : i + 2])) is not None
    ]
    heapify(heap)
    n_merges = 0
    while heap:
        _, left, end = heappop(heap)
        right = next_pos[left]
        if next_pos[right] != end:
            continue
        n_merges += 1
        next_pos[left], next_pos[right], prev_pos[end] = end, n_chars, left
        if left > 0 and (rank := get_rank(word[prev_pos[left] : end])) is not None:
            heappush(heap, (rank, prev_pos[left], end))
        if end < n_chars and (rank := get_rank(word[left : next_pos[end]])) is not None:
            heappush(heap, (rank, left, next_pos[end]))
    extra_bytes = sum(
        [len(character.encode()) - 1 for character in word if character not in ranks]
    )
    return n_chars + extra_bytes - n_merges


def _build_token_count_cache(ranks: dict[str, int]) -> WordCache:
    return WordCache(partial(_count_tokens_after_space, ranks))


def _count_tokens_after_space(ranks: dict[str, int], word: str) -> int:
    return count_bpe_tokens(_SPACE_MARK + word, ranks)


def _split_words(raw: bytes) -> list[str]:
    """Split on the first space of each run of spaces, dropping that space. No piece can span these boundaries."""
    if not raw:
        return []
    text = " " + raw.decode(errors="replace").replace(_SPACE_MARK, " ")
    if "  " in text:
        text = _REPEATED_SPACE.sub(_SPACE_MARK, text)
    return text[1:].split(" ")

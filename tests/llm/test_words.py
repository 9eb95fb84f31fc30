"""Tests for the vectorized word splitter against a regex reference."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from eventlens.llm.words import Words

_TEXT_FRAGMENTS = st.sampled_from(
    [
        "abcdefgh",
        "ijklmnop",
        "A",
        "a",
        "é",
        "0",
        " ",
        "_",
        "\x00",
        "\x7f",
        "`",
        "{",
        "/",
        ":",
    ]
)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(_TEXT_FRAGMENTS, max_size=25).map("".join), min_size=1, max_size=5
    ),
    st.integers(1, 4),
)
def test_shingle_hashes_match_iff_words_match(texts, width):
    tokenized_texts = [
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower())
        for text in texts
    ]
    words = Words([text.encode() for text in texts])
    assert words.counts.tolist() == list(map(len, tokenized_texts))
    assert [
        words.data[start:end] for start, end in zip(words.starts, words.ends)
    ] == sum(tokenized_texts, [])

    expected = [
        tuple(tokens[start : start + width])
        for tokens in tokenized_texts
        for start in range(len(tokens) - width + 1)
    ]
    _, hashes = words.shingles(width)
    assert (
        len(set(zip(expected, hashes, strict=True)))
        == len(set(expected))
        == len(set(hashes))
    )

"""Tests for the array helpers shared by all text operators, using plain Python as the reference."""

import re

import hypothesis
import numpy as np
import pyarrow as pa
from hypothesis import strategies as st

from tierwatch.llm.batches import iter_chunk_slices
from tierwatch.llm.words import Words

TEXT_FRAGMENTS = [
    "a",
    "B",
    "É",
    "é",
    " ",
    "\t",
    "\n",
    "\x0b",
    "\xa0",
    "\0",
    "字",
    "abcdefgh",
    "😀",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
    min_size=1,
    max_size=6,
)


@hypothesis.given(TEXTS, st.integers(1, 4))
@hypothesis.settings(deadline=None, derandomize=True)
def test_shingle_hashes_match_iff_tokens_match(texts, width):
    hashes = Words.between_white_space(pa.array(["skipped", *texts])[1:]).shingles(
        width
    )
    tokens_by_doc = [text.encode().lower().split() for text in texts]
    shingles_by_doc = [
        [
            tuple(tokens[i : i + width])
            for i in range(max(len(tokens) - width + 1, bool(tokens)))
        ]
        for tokens in tokens_by_doc
    ]
    assert hashes.lengths.tolist() == list(map(len, shingles_by_doc))
    assert hashes.distinct().lengths.tolist() == [
        len(set(shingles)) for shingles in shingles_by_doc
    ]
    all_shingles = [shingle for shingles in shingles_by_doc for shingle in shingles]
    assert (
        len(set(all_shingles))
        == len(set(hashes.values))
        == len(set(zip(all_shingles, hashes.values)))
    )


def test_alphanumeric_tokenizer_lowercases_strips_punctuation_and_preserves_letters():
    text = "“Ünï”—ça\xa0VA? a_b 12,5 。x字アy\u3000«Ωx»…"
    words = Words.alphanumeric(pa.array([text]))
    actual = [
        words.text.values[start : start + length].tobytes().decode()
        for start, length in zip(words.starts, words.lengths)
    ]
    assert actual == re.findall(r"[字ア]|[^\W_字ア]+", text.lower())


def test_chunks_cover_all_values_and_fit_size_limit_excluding_first_value():
    lengths = np.array([0, 3, 500, 0, 0, 40, 40, 40, 1])
    chunks = list(iter_chunk_slices(pa.array(["x" * length for length in lengths]), 64))
    assert (
        np.concatenate([lengths[chunk] for chunk in chunks]).tolist()
        == lengths.tolist()
    )
    assert all(lengths[chunk][1:].sum() < 64 for chunk in chunks)

import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from lakemirror.llm.bloom import BloomFilter
from lakemirror.llm.tasks import chunk_batches
from lakemirror.llm.words import PUNCTUATION_AND_SPACE, TokenizedTexts, mix64

TEXTS = st.lists(
    st.text("aAbÉé \t\n\x0b\x1c\x00\u00a0.-", max_size=60).map(str.encode), max_size=6
)


@given(TEXTS)
def test_tokenization_matches_reference_regex(texts):
    for tokens, pattern in (TokenizedTexts(texts), rb"\S+"), (
        TokenizedTexts(texts, PUNCTUATION_AND_SPACE),
        rb"[0-9a-z\x80-\xff]+",
    ):
        actual = [
            tokens.phrase(position, position + 1)
            for position in range(len(tokens.starts))
        ]
        expected = [re.findall(pattern, text.lower()) for text in texts]
        assert actual == sum(expected, [])
        assert tokens.counts.tolist() == list(map(len, expected))


@given(TEXTS, st.integers(1, 4))
def test_shingle_hashes_are_equal_iff_tokens_are_equal(texts, width):
    tokens = TokenizedTexts(
        [*texts, b"abcdefgh12345678 12345678abcdefgh", b"x" * 70 + b"y " + b"X" * 71]
    )
    starts, hashes = tokens.shingles(width)
    phrases = [tokens.phrase(start, start + width) for start in starts]
    assert len(starts) == np.maximum(tokens.counts - width + 1, 0).sum()
    assert (
        len(set(phrases))
        == len(set(hashes))
        == len(set(zip(phrases, hashes, strict=True)))
    )


def test_chunk_batches_bounds_chunk_size_and_preserves_rows():
    texts = [b"x" * size for size in (0, 5000, 10, 10, 900, 900, 0)]
    chunks = [
        chunk["text"].to_pylist()
        for chunk in chunk_batches(iter([pa.record_batch({"text": texts})]), 1000)
    ]
    assert sum(chunks, []) == texts
    assert all(sum(map(len, chunk[1:])) < 1000 for chunk in chunks)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(frame):
    hashes = mix64(np.arange(100_000, dtype=np.uint64))
    bloom = BloomFilter.of(
        frame([(key,) for key in hashes[:9000].view(np.int64).tolist()], "key bigint"),
        "key",
    )
    matched_indices = bloom.matches(hashes)
    assert matched_indices[:9000].tolist() == list(range(9000))
    assert len(matched_indices) < 9050

"""Suffix array construction and detection of token sequences repeated across pages."""

from __future__ import annotations

import numpy as np


def build_suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Return the start offsets of the sorted suffixes, using prefix doubling. Each round re-sorts only the ties."""
    num_tokens = len(tokens)
    suffixes = np.argsort(tokens)
    keys = tokens[suffixes]
    positions = np.arange(num_tokens)
    rank = np.zeros(num_tokens + 1, np.int64)
    prefix_length = 1
    while positions.size:
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        rank[suffixes[positions]] = (
            np.maximum.accumulate(positions * is_group_start) + 1
        )
        positions = positions[~(is_group_start & np.append(is_group_start[1:], True))]
        tied_suffixes = suffixes[positions]
        keys = (
            rank[tied_suffixes] * (num_tokens + 1)
            + rank[np.minimum(tied_suffixes + prefix_length, num_tokens)]
        )
        sort_order = np.argsort(keys)
        keys, suffixes[positions] = keys[sort_order], tied_suffixes[sort_order]
        prefix_length *= 2
    return suffixes


def count_sharing_pages(
    tokens: np.ndarray, page_indices: np.ndarray, min_run: int
) -> np.ndarray:
    """Return, per token, the maximum number of distinct pages sharing a covering sequence of at least `min_run` tokens.

    Tokens outside any shared sequence get a count of 1. `page_indices` holds each token's page index, in ascending
    order. Sequences do not cross page boundaries.
    """
    shared_counts = np.ones(len(tokens), np.int64)
    suffixes = build_suffix_array(tokens)
    suffixes = suffixes[suffixes <= len(tokens) - min_run]
    suffixes = suffixes[page_indices[suffixes] == page_indices[suffixes + min_run - 1]]

    # Suffixes with a long common prefix are adjacent. Comparing the last token first eliminates most pairs early.
    candidates = np.arange(1, len(suffixes))
    for offset in reversed(range(min_run)):
        candidates = candidates[
            tokens[suffixes[candidates] + offset]
            == tokens[suffixes[candidates - 1] + offset]
        ]
    matches_previous = np.zeros(len(suffixes) + 1, bool)
    matches_previous[candidates] = True
    repeat_positions = np.flatnonzero(matches_previous[:-1] | matches_previous[1:])
    starts = suffixes[repeat_positions]
    ngram_ids = np.cumsum(~matches_previous[repeat_positions])

    occurrences = np.sort(ngram_ids << 32 | page_indices[starts])
    page_counts = np.bincount(occurrences[np.diff(occurrences, prepend=-1) != 0] >> 32)[
        ngram_ids
    ]
    for offset in range(min_run):
        shared_counts[starts + offset] = np.maximum(
            shared_counts[starts + offset], page_counts
        )
    return shared_counts

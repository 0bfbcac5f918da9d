"""Build a word-level suffix array over one shard of texts and search it for matches with other texts."""

import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Lowercases A-Z and replaces every non-alphanumeric ASCII character with a space.
WORD_TRANSLATION_TABLE = bytes(
    (
        byte
        if byte > 127 or chr(byte) in string.ascii_letters + string.digits
        else ord(" ")
    )
    for byte in range(256)
).lower()
END_OF_TEXT = "|"

OCCURRENCE_BATCH_SIZE = 2**19


class TokenizedTexts(NamedTuple):
    """Concatenated texts as indices into ``vocabulary``. Each text ends with a unique sentinel token at ``ends``."""

    tokens: np.ndarray
    ends: np.ndarray
    vocabulary: pa.Array

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.ends, prepend=-1) - 1

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each token position to a text index and a word offset within that text."""
        text_indices = np.searchsorted(self.ends, positions)
        return text_indices, positions - (self.ends - self.lengths)[text_indices]


def tokenize_texts(texts: Sequence[bytes]) -> TokenizedTexts:
    """Tokenize one or more texts into words, defined as runs of digits, letters and non-ASCII characters."""
    terminator = f" {END_OF_TEXT}".encode()
    joined = b" ".join(
        text.translate(WORD_TRANSLATION_TABLE) + terminator for text in texts
    ).lstrip()
    words = pc.ascii_split_whitespace(
        pa.array([joined], pa.large_binary()).view(pa.large_string())
    ).flatten()
    encoded = words.dictionary_encode()
    tokens = encoded.indices.to_numpy().astype(np.int64)
    ends = np.flatnonzero(tokens == encoded.dictionary.index(END_OF_TEXT).as_py())
    tokens[ends] = len(encoded.dictionary) + np.arange(len(ends))
    return TokenizedTexts(tokens, ends, encoded.dictionary)


def build_suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Return all token positions sorted by suffix. The last token must be unique.

    Uses prefix doubling: each pass compares twice as many tokens and re-sorts only the suffixes that are still tied.
    """
    base = max(len(tokens), int(tokens.max()) + 1)
    step = 1
    dtype = np.int32 if 2 * base <= np.iinfo(np.int32).max else np.int64
    order = np.arange(len(tokens), dtype=dtype)
    tied = np.arange(len(tokens), dtype=dtype)
    rank = tokens.astype(dtype)
    while tied.size:
        suffixes, is_group_start = _sort_by_rank_pairs(order[tied], rank, step, base)
        order[tied] = suffixes
        rank[suffixes] = np.maximum.accumulate(tied * is_group_start)
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        step *= 2
    return order


def find_maximal_matches(
    shard: TokenizedTexts,
    suffix_array: np.ndarray,
    items: TokenizedTexts,
    min_length: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the position in ``shard``, position in ``items`` and length of every maximal match.

    ``suffix_array`` must index ``shard``. A match must cover at least ``min_length`` words, or all of a shorter item.
    """
    vocab_mapping = (
        pc.index_in(items.vocabulary, shard.vocabulary).fill_null(-1).to_numpy()
    )
    query_tokens = np.append(vocab_mapping, np.full(len(items.ends), -1))[items.tokens]
    window_sizes = np.repeat(np.clip(items.lengths, 1, min_length), items.lengths + 1)
    suffixes = np.flatnonzero(
        np.arange(len(query_tokens)) + window_sizes
        <= np.repeat(items.ends, items.lengths + 1)
    )
    low, high = _find_prefix_ranges(
        shard.tokens, suffix_array, query_tokens, suffixes, window_sizes[suffixes]
    )

    # Consecutive windows of a match share a diagonal (shard position minus item position); keep only the first and last.
    starts = [np.empty((2, 0), np.int64)]
    ends = [np.empty((2, 0), np.int64)]
    for range_ids, indices in _expand_ranges(low, high):
        shard_pos = suffix_array[indices]
        item_pos = suffixes[range_ids]
        diagonal = shard_pos - item_pos
        item_end = item_pos + window_sizes[item_pos]
        starts.append(
            np.stack([item_pos, diagonal])[
                :, shard.tokens[shard_pos - 1] != query_tokens[item_pos - 1]
            ]
        )
        ends.append(
            np.stack([item_end, diagonal])[
                :, shard.tokens[diagonal + item_end] != query_tokens[item_end]
            ]
        )
    (start, diagonal), (stop, _) = (
        bounds[:, np.lexsort(bounds)] for bounds in map(np.hstack, (starts, ends))
    )
    return diagonal + start, start, stop - start


def _sort_by_rank_pairs(
    suffixes: np.ndarray, rank: np.ndarray, step: int, base: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by ``(rank[i], rank[i + step])`` and flag each one whose key differs from the previous key."""
    keys = rank.take(suffixes + step, mode="clip").astype(np.int64)
    keys += rank[suffixes] * np.int64(base)
    sort_order = np.argsort(keys)
    keys = keys[sort_order]
    return suffixes[sort_order], np.append(True, keys[1:] != keys[:-1])


def _find_prefix_ranges(
    tokens: np.ndarray,
    suffix_array: np.ndarray,
    query_tokens: np.ndarray,
    suffixes: np.ndarray,
    lengths: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """For each suffix of ``query_tokens``, find the suffix array range that matches its first ``lengths`` words."""
    low = np.zeros(len(suffixes), np.int64)
    high = np.full(len(suffixes), len(suffix_array))
    for depth in range(lengths.max(initial=0)):
        active = np.flatnonzero((low < high) & (depth < lengths))
        targets = query_tokens[suffixes[active] + depth]
        low[active] = _bisect(
            tokens[depth:], suffix_array, targets, low[active], high[active]
        )
        high[active] = _bisect(
            tokens[depth:], suffix_array, targets + 1, low[active], high[active]
        )
    return low, high


def _bisect(
    tokens: np.ndarray,
    suffix_array: np.ndarray,
    targets: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
) -> np.ndarray:
    """Binary search each suffix array range for the first index whose token is not less than the target."""
    while (is_active := low < high).any():
        mid = (low + high) // 2
        is_less = is_active & (
            tokens.take(suffix_array.take(mid, mode="clip"), mode="clip") < targets
        )
        low = np.where(is_less, mid + 1, low)
        high = np.where(is_less, high, mid)
    return low


def _expand_ranges(
    low: np.ndarray, high: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the range id and index of every element in the ranges, in batches of bounded size."""
    cumulative_sizes = np.cumsum(high - low)
    for offset in range(0, int(cumulative_sizes.max(initial=0)), OCCURRENCE_BATCH_SIZE):
        flat_indices = np.arange(
            offset, min(offset + OCCURRENCE_BATCH_SIZE, cumulative_sizes[-1])
        )
        range_ids = np.searchsorted(cumulative_sizes, flat_indices, side="right")
        yield range_ids, high[range_ids] - (cumulative_sizes[range_ids] - flat_indices)

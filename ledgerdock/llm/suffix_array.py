"""Repeated substring detection using a suffix array over concatenated page token streams."""

import numpy as np
import pandas as pd
import pyarrow as pa

from ledgerdock.llm.arrays import (
    RollingHasher,
    texts_to_buffers,
    lengths_to_offsets,
    mix64,
)
from ledgerdock.llm.html_blocks import Block

_RUNS_PER_WINDOW = 4


def build_suffix_array(
    symbols: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build a suffix array sorted by the first ``depth`` symbols and then by position.

    Also returns each suffix's interval id: adjacent suffixes have the same id if they share a
    prefix of ``depth`` symbols. Uses prefix doubling (Manber and Myers, 1993).
    """
    ranks = pd.factorize(symbols)[0] + 1
    prefix_length = 1
    while prefix_length < depth:
        step = min(prefix_length, depth - prefix_length)
        shifted_ranks = np.append(ranks, np.zeros(step, np.int64))[step:]
        ranks = np.unique(ranks << 32 | shifted_ranks, return_inverse=True)[1] + 1
        prefix_length += step
    sorted_keys = np.sort(ranks << 32 | np.arange(len(ranks)))
    return sorted_keys & 0xFFFFFFFF, sorted_keys >> 32


def encode_page_tallies(page_hashes: np.ndarray) -> np.ndarray:
    """Encode page hashes so that their sum, a *tally*, both counts and identifies a set of pages.

    The low 32 bits of a tally hold the page count, and the high 32 bits a wrapping sum of hashes.
    """
    return page_hashes << 32 | 1


def pages_in(tally: np.ndarray | int) -> np.ndarray | int:
    return tally & 0xFFFFFFFF


class PageTokenStreams:
    """Concatenated tag and word tokens for a set of pages.

    A *stretch* is an n-gram of ``length`` tokens within one page. A substring of at least that
    length counts as repeated if and only if all its stretches are, so stretches represent long
    repeats. They are identified by a hash that is stable across tasks. A stretch's *anchor* is its
    minimizer: the slightly shorter n-gram within it that has the lowest hash.
    """

    def __init__(self, pages: list[list[Block]], length: int):
        fragments = [
            f"{fragment} "
            for page in pages
            for block in page
            for fragment in (block.markup, block.text)
        ]
        data, fragment_offsets = texts_to_buffers(
            pa.array(fragments, pa.large_string())
        )
        self._length = length
        self._hasher = RollingHasher(data)
        self._offsets = np.append(0, np.flatnonzero(data == ord(" ")) + 1)
        fragment_starts = np.searchsorted(self._offsets, fragment_offsets)
        self._words = fragment_starts[1::2], fragment_starts[2::2]
        page_starts = fragment_starts[
            2 * lengths_to_offsets([len(page) for page in pages])
        ]
        self._page = np.repeat(np.arange(len(pages)), np.diff(page_starts))
        self._fits = np.arange(len(self._page)) + length <= page_starts[1:][self._page]

    def stretch_tallies(
        self, page_tallies: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each distinct stretch's hash, its anchor, and the tally of pages containing it.

        Results are in text order, where adjacent tallies are usually equal and compress well.
        """
        token_hashes = self._hasher.hashes(self._offsets[:-1], self._offsets[1:])
        suffixes, intervals = build_suffix_array(token_hashes, self._length)
        fits_in_page = self._fits[suffixes]
        suffixes = suffixes[fits_in_page]
        intervals = intervals[fits_in_page]
        is_interval_start = np.diff(intervals, prepend=-1) != 0
        page_ids = self._page[suffixes]
        is_new_page = is_interval_start | (np.diff(page_ids, prepend=-1) != 0)
        tallies = np.add.reduceat(
            page_tallies[page_ids] * is_new_page, np.flatnonzero(is_interval_start)
        )
        order = np.argsort(suffixes[is_interval_start])
        starts = suffixes[is_interval_start][order]
        return self._stretches(starts), self._anchors(starts), tallies[order]

    def anchors(self) -> np.ndarray:
        """Return the anchor of the stretch at every valid start position."""
        return self._anchors(np.flatnonzero(self._fits))

    def block_tallies(
        self, stretch_hashes: np.ndarray, tallies: np.ndarray, coverage_threshold: float
    ) -> np.ndarray:
        """Return, per block, the tally of the rarest stretch needed to exceed ``coverage_threshold``.

        ``stretch_hashes`` must be distinct. Blocks with insufficient coverage get a tally of 0.
        """
        order = np.lexsort((tallies, pages_in(tallies)))
        starts, frequency_ranks = self._occurrences(stretch_hashes[order])
        max_ranks = np.full(len(self._page), -1)
        for offset in range(self._length):
            max_ranks[starts + offset] = np.maximum(
                max_ranks[starts + offset], frequency_ranks
            )
        block_starts, block_ends = self._words
        min_covered = (coverage_threshold * (block_ends - block_starts)).astype(
            np.int64
        ) + 1
        cumulative_covered = lengths_to_offsets(max_ranks >= 0)
        block_tallies = np.zeros(len(block_starts), np.int64)
        for i in np.flatnonzero(
            cumulative_covered[block_ends] - cumulative_covered[block_starts]
            >= min_covered
        ):
            block_tallies[i] = tallies[
                order[
                    np.sort(max_ranks[block_starts[i] : block_ends[i]])[-min_covered[i]]
                ]
            ]
        return block_tallies

    def _occurrences(self, stretch_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts = np.flatnonzero(self._fits)
        match_indices = pd.Index(stretch_hashes).get_indexer(self._stretches(starts))
        return starts[match_indices >= 0], match_indices[match_indices >= 0]

    def _stretches(self, starts: np.ndarray) -> np.ndarray:
        ends = self._offsets[starts + self._length]
        return self._hasher.hashes(self._offsets[starts], ends).view(np.int64)

    def _anchors(self, starts: np.ndarray) -> np.ndarray:
        num_candidates = min(_RUNS_PER_WINDOW, self._length)
        anchor_length = self._length - num_candidates + 1
        candidate_hashes = self._hasher.hashes(
            self._offsets[:-anchor_length], self._offsets[anchor_length:]
        )
        min_hashes = np.minimum.reduce(
            [candidate_hashes[starts + offset] for offset in range(num_candidates)]
        )
        return mix64(min_hashes).view(np.int64)

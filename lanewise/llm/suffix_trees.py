"""Per-task steps of substring deduplication: selecting suffixes and searching their subtree for repeats.

A window's *stem* is its minimizer: the shorter word n-gram with the smallest hash. Its *anchor* is where the stem
starts. Equal windows have the same anchor and consecutive windows usually share one, so only the suffixes at
anchors are needed, about one in eighteen. Each such *leaf* holds the words of all its windows: those before
the anchor, and the suffix up to the end of the last window.
"""

from __future__ import annotations

import numpy as np

from lanewise.llm.texts import GOLDEN_GAMMA, Words, mix64, run_starts

GOLDEN_GAMMA_INVERSE = np.uint64(pow(int(GOLDEN_GAMMA), -1, 2**64))
LOW_32_BITS_MASK = np.uint64(2**32 - 1)


class Leaves:
    """Suffix tree leaves for a chunk of texts. Leaf ``n`` spans ``lengths[n]`` words from chunk index ``firsts[n]``."""

    def __init__(self, words: Words, window: int, stem: int) -> None:
        n_words = len(words.starts)
        text_idx = words.owners
        # Polynomial rolling hash: prefix sums give the hash of any passage with one subtraction.
        self._sums = np.zeros(n_words + 1, np.uint64)
        np.cumsum(
            words.hashes() * np.cumprod(np.full(n_words, GOLDEN_GAMMA)),
            out=self._sums[1:],
        )
        self._scales = np.cumprod(np.full(n_words, GOLDEN_GAMMA_INVERSE))

        positions = np.arange(max(n_words - stem + 1, 0))
        minimizers = self.fingerprints(positions, stem).view(
            np.uint64
        ) & ~LOW_32_BITS_MASK | positions.view(np.uint64)
        n_compared, n_candidates = 1, window - stem + 1
        while n_compared < n_candidates:
            step = min(n_compared, n_candidates - n_compared)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            n_compared = n_compared + step

        window_starts = np.flatnonzero(
            np.arange(n_words) + window <= words.bounds[text_idx + 1]
        )
        anchors = (minimizers[window_starts] & LOW_32_BITS_MASK).view(np.int64)
        anchor_changes = run_starts(anchors)
        self.firsts = window_starts[anchor_changes]
        self.anchors = anchors[anchor_changes]
        self.lengths = np.diff(anchor_changes, append=len(window_starts)) + window - 1
        self.owners = text_idx[self.firsts]

    def fingerprints(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Hash the passages of ``lengths`` words that begin at the word indices ``starts``."""
        return mix64(
            (self._sums[starts + lengths] - self._sums[starts]) * self._scales[starts]
        ).view(np.int64)


class Subtree:
    """A compact trie of word sequences, stored as sorted leaves and their longest common prefix (LCP) array.

    An internal node at depth d is a maximal run of leaves with an LCP of at least d. Its leaves share the
    first d words, but do not all share the next one.
    """

    def __init__(self, paths: np.ndarray) -> None:
        self.order = np.lexsort(paths.T[::-1])
        sorted_paths = paths[self.order]
        self.parting = np.logical_and.accumulate(
            sorted_paths[1:] == sorted_paths[:-1], axis=1
        ).sum(axis=1)

    def nodes(self, depth: int) -> np.ndarray:
        """Return, for each leaf, an id for its shallowest ancestor at ``depth`` or deeper."""
        node_ids = np.zeros(len(self.order), np.int64)
        node_ids[self.order[1:]] = np.cumsum(self.parting < depth)
        return node_ids


def find_first_documents(
    words: Words, anchors: np.ndarray, doc_ids: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """Find the smallest document id containing each window in a group of leaves, passed as one text per leaf.

    A deep node in the suffix subtree is a repeat that cannot be extended to the right. A second tree
    over the reversed words before the anchors gives how far it extends to the left. Two leaves
    share the window starting ``left_offset`` words before their anchors if and only if they share a node at
    that depth in the second tree, and at the remaining window length in the first.

    Returns runs of windows with the same source as four arrays: leaf index, first window, last window and document id.
    """
    hashes = words.hashes()
    suffix_lengths = words.counts - anchors
    anchor_positions = (words.bounds[:-1] + anchors)[:, None]
    offsets = np.arange(window)
    left_offsets = offsets[: anchors.max() + 1]
    right_tree = Subtree(
        hashes.take(anchor_positions + offsets, mode="clip")
        * (offsets < suffix_lengths[:, None])
    )
    left_tree = Subtree(
        hashes.take(anchor_positions - 1 - left_offsets, mode="clip")
        * (left_offsets < anchors[:, None])
    )

    source_ids = np.zeros((len(anchors), len(left_offsets)), np.int64)
    for left_offset in left_offsets:
        eligible_idx = np.flatnonzero(
            (anchors >= left_offset) & (suffix_lengths >= window - left_offset)
        )
        window_keys = right_tree.nodes(window - left_offset) * len(
            anchors
        ) + left_tree.nodes(left_offset)
        distinct_keys, group_idx = np.unique(
            window_keys[eligible_idx], return_inverse=True
        )
        min_doc_ids = np.full(len(distinct_keys), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, group_idx, doc_ids[eligible_idx])
        source_ids[eligible_idx, anchors[eligible_idx] - left_offset] = min_doc_ids[
            group_idx
        ]

    leaf_idx, window_idx = np.nonzero(left_offsets <= (words.counts - window)[:, None])
    source_ids = source_ids[leaf_idx, window_idx]
    starts = run_starts(leaf_idx, source_ids)
    return (
        leaf_idx[starts],
        window_idx[starts],
        window_idx[np.append(starts[1:], len(window_idx)) - 1],
        source_ids[starts],
    )

"""Apply a vocabulary's BPE merges to a batch of distinct words."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tapeworks.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    find_run_offsets,
    flatten_bytes,
    sum_segments,
)
from tapeworks.llm.tokenizer.vocabulary import NO_MERGE, Vocabulary

_GAP = -1
_POSITION_BATCH_SIZE = 1 << 18


class MergeReplay:
    """Applies each BPE merge once, in rank order, across all ``words``.

    Words are stored contiguously as linked lists of tokens, initially one token per byte. An
    inverted index maps each token pair (keyed by merge rank) to the positions where it occurs. A
    merge visits only those positions, then indexes the new pairs on either side. A new pair always
    ranks after the merge that created it, so the result matches encoding each word separately.
    """

    def __init__(self, words: pa.Array, vocabulary: Vocabulary):
        data, self._edges = flatten_bytes(words)
        sentinel_idx = len(data)
        self._vocabulary = vocabulary
        self._ids = np.append(vocabulary.byte_ids[data], np.int32(_GAP))
        self._next = np.arange(1, sentinel_idx + 2, dtype=np.int32)
        self._previous = np.arange(-1, sentinel_idx, dtype=np.int32)
        self._next[self._edges - 1] = self._previous[self._edges] = sentinel_idx
        self._ranks = np.full(sentinel_idx + 1, NO_MERGE, np.int32)
        self._index: dict[int, list[np.ndarray]] = defaultdict(list)

        self._settle_specials(words)
        for start in range(0, sentinel_idx, _POSITION_BATCH_SIZE):
            self._file(
                np.arange(
                    start,
                    min(start + _POSITION_BATCH_SIZE, sentinel_idx),
                    dtype=np.int32,
                )
            )
        for rank in range(len(vocabulary.merged)):
            if rank in self._index:
                self._merge(rank, np.concatenate(self._index.pop(rank)))

    def piece_counts(self) -> np.ndarray:
        """Return the number of tokens in each word."""
        return sum_segments(self._ids[:-1] != _GAP, self._edges, np.int64)

    def packed_ids(self) -> pa.BinaryArray:
        """Return each word's token ids, packed as little-endian unsigned 32-bit integers."""
        ids = self._ids[self._ids != _GAP].astype("<u4")
        return to_binary_array(ids, lengths_to_offsets(self.piece_counts()))

    def _settle_specials(self, words: pa.Array) -> None:
        specials = self._vocabulary.specials
        is_special = pc.is_in(words, pa.array(specials, words.type))
        for word_idx in pc.indices_nonzero(is_special).to_pylist():
            start, end = self._edges[word_idx : word_idx + 2]
            self._ids[start:end] = _GAP
            self._ids[start] = specials[words[word_idx].as_py()]

    def _file(self, positions: np.ndarray) -> None:
        """Add the mergeable pairs that start at ``positions`` to the inverted index."""
        ranks = self._vocabulary.rank_of(
            self._ids[positions], self._ids[self._next[positions]]
        )
        self._ranks[positions] = ranks
        order = ranks.argsort()[np.count_nonzero(ranks == NO_MERGE) :]
        if len(order):
            ranks, positions = ranks[order], positions[order]
            offsets = find_run_offsets(ranks).tolist()
            for rank, start, end in zip(
                ranks[offsets[:-1]].tolist(), offsets, offsets[1:]
            ):
                self._index[rank].append(positions[start:end])

    def _merge(self, rank: int, candidates: np.ndarray) -> None:
        positions = candidates[self._ranks[candidates] == rank]
        if not len(positions):
            return
        if self._vocabulary.lefts[rank] == self._vocabulary.rights[rank]:
            positions = self._without_overlaps(np.unique(positions))
        right_positions = self._next[positions]
        successors = self._next[right_positions]
        self._ids[positions] = self._vocabulary.merged[rank]
        self._ids[right_positions], self._ranks[right_positions] = _GAP, NO_MERGE
        self._next[positions], self._previous[successors] = successors, positions
        self._file(np.concatenate([self._previous[positions], positions]))

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs in runs of one token, keeping every other pair from the left."""
        indices = np.arange(len(positions))
        overlaps_previous = np.append(
            False, self._next[positions[:-1]] == positions[1:]
        )
        run_starts = np.maximum.accumulate(np.where(overlaps_previous, 0, indices))
        return positions[(indices - run_starts) % 2 == 0]

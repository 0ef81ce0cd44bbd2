"""Top-k search within per-anchor score windows, for one block of anchors and one block of rows.

The angles give lower and upper bounds on each pair's score. The exact integer score is computed
only if those bounds overlap one of the anchor's windows. Once a window has k hits, its lower bound
is raised, so more pairs are pruned as the search proceeds.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

import numpy as np

from walkshed.llm import arrays
from walkshed.llm.angles import score_bounds

_ANCHORS_PER_STEP = 128
# Start with small batches, because the windows are still wide and prune few pairs.
_FIRST_ROWS, _MOST_ROWS = 256, 8192

# Parallel arrays: flat window index across all anchors, row index within the block, and score.
Hits = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class VectorBlock:
    """Rows by ascending id, with numeric labels, integer vectors and ``decode_angles`` output."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    angles: np.ndarray

    def __len__(self) -> int:
        return len(self.ids)

    def __getitem__(self, rows: slice) -> VectorBlock:
        return VectorBlock(*(getattr(self, field.name)[rows] for field in fields(self)))


def top_k_in_windows(
    anchors: VectorBlock,
    lows: np.ndarray,
    highs: np.ndarray,
    rows: VectorBlock,
    same_label: bool,
    count: int,
) -> Hits:
    """Return the ``count`` highest-scoring rows in each window, breaking ties by smallest id.

    Window ``w`` of anchor ``a`` spans ``lows[a, w]`` to ``highs[a, w]`` inclusive. Windows are
    indexed in row-major order. Candidates must share the anchor's label if ``same_label`` is true,
    and have a different label otherwise. An anchor never matches itself.
    """
    results = []
    for start in range(0, len(anchors), _ANCHORS_PER_STEP):
        batch = slice(start, start + _ANCHORS_PER_STEP)
        windows, *hits = _search(
            anchors[batch], lows[batch], highs[batch], rows, same_label, count
        )
        results.append((windows + start * lows.shape[1], *hits))
    return _joined(*results)


def _search(
    anchors: VectorBlock,
    lows: np.ndarray,
    highs: np.ndarray,
    rows: VectorBlock,
    same_label: bool,
    count: int,
) -> Hits:
    lows, top_hits, start = lows.copy(), _joined(), 0
    while start < len(rows):
        batch = rows[start : start + min(start + _FIRST_ROWS, _MOST_ROWS)]
        is_candidate = _overlaps_window(
            *score_bounds(anchors.angles, batch.angles), lows, highs
        )
        is_candidate &= (anchors.labels[:, None] == batch.labels) == same_label
        is_candidate &= anchors.ids[:, None] != batch.ids
        anchor_idx, row_idx = np.nonzero(is_candidate)
        scores = integer_scores(anchors.vectors, batch.vectors, anchor_idx, row_idx)

        in_window = (lows[anchor_idx] <= scores[:, None]) & (
            scores[:, None] <= highs[anchor_idx]
        )
        pair_idx, window_idx = np.nonzero(in_window)
        hits = (
            anchor_idx[pair_idx] * lows.shape[1] + window_idx,
            row_idx[pair_idx] + start,
            scores[pair_idx],
        )
        top_hits, is_kth = _top_k_hits(_joined(top_hits, hits), count)
        # Later rows have larger ids and lose ties, so they must exceed a full window's k-th score.
        lows.flat[top_hits[0][is_kth]] = top_hits[2][is_kth] + 1
        start += len(batch)
    return top_hits


def _overlaps_window(
    lower: np.ndarray, upper: np.ndarray, lows: np.ndarray, highs: np.ndarray
) -> np.ndarray:
    """Return a mask of the pairs whose score bounds overlap a non-empty window of their anchor."""
    overlaps = np.zeros(lower.shape, bool)
    lows = np.where(lows <= highs, lows, np.inf)
    for low, high in zip(lows.T.astype(lower.dtype), highs.T.astype(lower.dtype)):
        overlaps |= (upper >= low[:, None]) & (lower <= high[:, None])
    return overlaps


def integer_scores(
    anchors: np.ndarray, rows: np.ndarray, anchor: np.ndarray, row: np.ndarray
) -> np.ndarray:
    """Compute exact inner products for (anchor, row) index pairs, which must be in anchor order."""
    scores = np.empty(len(row), np.int64)
    offsets = np.searchsorted(anchor, np.arange(len(anchors) + 1))
    for vector, start, end in zip(anchors, offsets, offsets[1:]):
        scores[start:end] = rows[row[start:end]] @ vector
    return scores


def _top_k_hits(hits: Hits, count: int) -> tuple[Hits, np.ndarray]:
    """Return the top ``count`` hits per window and a mask marking each full window's last hit."""
    windows, rows, scores = hits
    order = np.lexsort((rows, -scores, windows))
    ranks = arrays.concat_ranges(1, arrays.value_counts(windows)[1])
    top_idx = order[ranks <= count]
    return (windows[top_idx], rows[top_idx], scores[top_idx]), ranks[
        ranks <= count
    ] == count


def _joined(*hits: Hits) -> Hits:
    return tuple(map(np.concatenate, zip([np.empty(0, np.int64)] * 3, *hits)))

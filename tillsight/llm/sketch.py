"""Fast similarity sketches of sets of 64-bit hashes.

Elements are thrown into the sketch's bins in rounds; a later round never
beats an earlier one, and rounds beyond the number of bins send every element
to one fixed bin each.  So every coordinate fills, also for tiny sets, and the
share of equal coordinates of two sketches concentrates around the sets'
Jaccard similarity as tightly as for fully independent coordinates.
"""

from __future__ import annotations

import numpy as np

from tillsight.llm.words import mix

_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def similarity_sketches(hashes: np.ndarray, offsets: np.ndarray, bins: int) -> np.ndarray:
    """One row of ``bins`` values for each set; set i owns
    ``hashes[offsets[i]:offsets[i + 1]]``.  Rows of empty sets stay empty."""
    n = len(offsets) - 1
    sizes = np.diff(offsets)
    sketch = np.full(n * bins, _EMPTY, dtype=np.uint64)
    owner = np.repeat(np.arange(n), sizes)
    element = hashes
    for turn in range(2 * bins):
        if not len(element):
            break
        thrown = mix(element + np.uint64((0x9E3779B97F4A7C15 * (turn + 1)) & 0xFFFFFFFFFFFFFFFF))
        column = (thrown % np.uint64(bins)).astype(np.int64) if turn < bins else turn - bins
        # the turn in the top bits: earlier turns win
        value = (np.uint64(turn) << np.uint64(48)) | (thrown >> np.uint64(16))
        np.minimum.at(sketch, owner * bins + column, value)
        full = (sketch.reshape(n, bins) != _EMPTY).all(axis=1)
        open_ = ~full[owner]
        owner, element = owner[open_], element[open_]
    return sketch.reshape(n, bins)


def band_keys(sketch: np.ndarray, rows: int) -> np.ndarray:
    """A 64-bit key for each band of ``rows`` neighbouring coordinates."""
    n, bins = sketch.shape
    parts = sketch.reshape(n, bins // rows, rows)
    keys = np.broadcast_to(mix(np.arange(1, bins // rows + 1, dtype=np.uint64)), (n, bins // rows)).copy()
    for k in range(rows):
        keys = mix(keys * np.uint64(31) + parts[:, :, k])
    return keys

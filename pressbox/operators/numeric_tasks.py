"""Array arithmetic on blocks of checked size, which runs inside tasks.

The module imports nothing from the package and travels with the task: executors need only
pyarrow and numpy.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Distances are computed for about this many pairs at a time.
_PAIRS_AT_ONCE = 2**18


def nearest_in_cell(seekers: pa.Table, residents: pa.Table, count: int) -> pa.Table:
    """For each seeking ``point``, its ``count`` nearest residents by ``distance``, then ``id``."""
    if not seekers.num_rows or not residents.num_rows:
        seeker = resident = np.empty(0, dtype=np.int64)
        distance = np.empty(0)
    else:
        residents = residents.sort_by("id")
        sought = _to_matrix(seekers["point"])
        present = _to_matrix(residents["point"])
        stride = max(1, _PAIRS_AT_ONCE // len(present))
        blocks = [
            _find_k_nearest(
                sought[start : start + stride], present, min(count, len(present)), start
            )
            for start in range(0, len(sought), stride)
        ]
        seeker, resident, distance = map(np.concatenate, zip(*blocks))
    return pa.table(
        {
            "point": seekers["point"].take(seeker),
            "cell": seekers["cell"].take(seeker),
            "distance": distance,
            "id": residents["id"].take(resident),
        }
    )


def _find_k_nearest(
    sought: np.ndarray, present: np.ndarray, count: int, offset: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    squares = sum(
        np.subtract.outer(mine, theirs) ** 2
        for mine, theirs in zip(sought.T, present.T)
    )
    distances = np.sqrt(squares)
    reach = np.partition(distances, count - 1, axis=1)[:, [count - 1]]
    seeker, resident = np.nonzero(distances <= reach)
    order = np.lexsort((resident, distances[seeker, resident], seeker))
    seeker, resident = seeker[order], resident[order]
    kept = np.arange(len(seeker)) - np.searchsorted(seeker, seeker) < count
    return (
        seeker[kept] + offset,
        resident[kept],
        distances[seeker[kept], resident[kept]],
    )


def _to_matrix(points: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(points).to_numpy().reshape(len(points), -1)

"""Build the posting lists of a permutation index segment and search them with a query block."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.pandas.types import from_arrow_schema

from sitewatch.llm.arrays import to_list_array, sizes_to_offsets

SEGMENT_SCHEMA = """cell int, segment int, ids array<long>, vectors binary,
    file_sizes array<int>, members binary, places binary"""

_EMPTY_HITS = pa.schema(
    dict(
        query_id="int64",
        vec_id="int64",
        score="double",
        footrule="int32",
        probe="int32",
    )
).empty_table()
HITS_SCHEMA = from_arrow_schema(_EMPTY_HITS.schema)

_PAIR_BATCH_SIZE = 4096


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix."""
    return pc.list_flatten(column).to_numpy().reshape(len(column), -1)


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, length: int) -> np.ndarray:
    """Return each vector's permutation prefix: its ``length`` nearest pivots, nearest first."""
    center = pivots.mean(axis=0)
    pivots = pivots - center
    relative_distances = (pivots**2).sum(axis=1) - 2 * (vectors - center) @ pivots.T
    return np.argsort(relative_distances, axis=1, kind="stable")[:, :length].astype(
        np.int16
    )


def build_segment(pivot_count: int, entries: pa.Table) -> pa.Table:
    """Build one segment row holding the vectors, sorted by id, and a posting list per pivot."""
    entries = entries.sort_by("vec_id")
    sizes, members, positions = _build_posting_lists(
        to_matrix(entries["prefix"]), pivot_count
    )
    return pa.table(
        {
            "cell": entries["cell"][:1],
            "segment": entries["segment"][:1],
            "ids": to_list_array(entries["vec_id"].to_numpy(), [0, len(entries)]),
            "vectors": [to_matrix(entries["vector"]).tobytes()],
            "file_sizes": to_list_array(sizes.astype(np.int32), [0, pivot_count]),
            "members": [members.astype(np.uint16).tobytes()],
            "places": [positions.astype(np.uint8).tobytes()],
        }
    )


def search_segment(
    k: int, radius: float, segments: pa.Table, queries: pa.Table
) -> pa.Table:
    """Return each query's ``k`` nearest segment vectors within the footrule ``radius``."""
    if not (len(segments) and len(queries)):
        return _EMPTY_HITS
    segment = segments.to_pylist()[0]
    ids = np.array(segment["ids"])
    query_ids = queries["vec_id"].to_numpy()
    vectors = np.frombuffer(segment["vectors"]).reshape(len(ids), -1)
    query_vectors = to_matrix(queries["vector"])
    prefixes = to_matrix(queries["prefix"])
    footrules = footrule_distances(segment, prefixes)

    query_idx, member_idx = np.nonzero(
        (footrules <= radius) & (query_ids[:, None] != ids)
    )
    distances = np.empty(len(query_idx))
    for start in range(0, len(query_idx), _PAIR_BATCH_SIZE):
        batch = slice(start, start + _PAIR_BATCH_SIZE)
        distances[batch] = np.sqrt(
            ((query_vectors[query_idx[batch]] - vectors[member_idx[batch]]) ** 2).sum(
                axis=1
            )
        )

    ranks = np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx)
    nearest = np.lexsort((distances, query_idx))[ranks < k]
    query_idx = query_idx[nearest]
    member_idx = member_idx[nearest]
    probes = 1 + (prefixes == segment["cell"]).argmax(axis=1).astype(np.int32)
    probes[(prefixes != segment["cell"]).all(axis=1)] = len(segment["file_sizes"])
    return pa.table(
        {
            "query_id": query_ids[query_idx],
            "vec_id": ids[member_idx],
            "score": distances[nearest],
            "footrule": footrules[query_idx, member_idx],
            "probe": probes[query_idx],
        }
    )


def footrule_distances(segment: dict, prefixes: np.ndarray) -> np.ndarray:
    """Compute Spearman footrule distances between queries and segment vectors from posting lists.

    A pivot missing from a prefix is ranked just past its end. Disjoint prefixes have the maximum
    distance, and each shared pivot reduces it by ``2 * (length - position)``, where ``position``
    is the larger of the pivot's two zero-based positions.
    """
    length = prefixes.shape[1]
    members = np.frombuffer(segment["members"], np.uint16)
    positions = np.frombuffer(segment["places"], np.uint8)
    offsets = sizes_to_offsets(segment["file_sizes"])
    query_sizes, query_idx, query_positions = _build_posting_lists(
        prefixes, len(offsets) - 1
    )
    query_offsets = sizes_to_offsets(query_sizes)
    query_weights = (length - query_positions).astype(np.uint16)
    overlap = np.zeros((len(prefixes), len(segment["ids"])), np.uint16)
    for pivot in np.flatnonzero(query_sizes * np.diff(offsets)):
        member_slice = slice(*offsets[pivot : pivot + 2])
        query_slice = slice(*query_offsets[pivot : pivot + 2])
        member_weights = np.zeros(overlap.shape[1], np.uint16)
        member_weights[members[member_slice]] = length - positions[member_slice].astype(
            np.uint16
        )
        pair_weights = np.repeat(
            query_weights[query_slice, None], len(member_weights), axis=1
        )
        overlap[query_idx[query_slice]] += np.minimum(
            pair_weights, member_weights, out=pair_weights
        )
    return length * (length + 1) - 2 * overlap.astype(np.int32)


def _build_posting_lists(
    prefixes: np.ndarray, pivot_count: int
) -> tuple[np.ndarray, ...]:
    """Return the posting list sizes, plus the row indices and prefix positions ordered by pivot."""
    order = np.argsort(prefixes, axis=None, kind="stable").astype(np.int32)
    sizes = np.bincount(prefixes.ravel(), minlength=pivot_count)
    return sizes, *np.divmod(order, prefixes.shape[1])

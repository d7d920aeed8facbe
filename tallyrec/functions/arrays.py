"""NumPy helpers for the tasks that score a single search tile."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def sort_with_indices(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort integers in ascending order and return them with their original indices."""
    values, index_bits = values.astype(np.int64, copy=False), len(values).bit_length()
    if (
        int(values.max(initial=0)) - int(values.min(initial=0))
    ).bit_length() + index_bits > 63:
        order = np.argsort(values)
        return values[order], order
    # When the index fits in each value's low bits, one in-place sort yields both values and indices.
    packed = values << index_bits
    packed |= np.arange(len(packed))
    packed.sort()
    order = packed & (1 << index_bits) - 1
    packed >>= index_bits
    return packed, order


def encode(ids: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode ``ids``, returning the sorted distinct ids and each entry's index into them."""
    if pa.types.is_signed_integer(ids.type):
        # For high-cardinality ids, a hash table uses several times the memory of a sort.
        sorted_ids, order = sort_with_indices(ids.to_numpy())
        starts = find_run_starts(sorted_ids)
        codes = np.empty(len(order), dtype=np.int64)
        codes[order] = np.repeat(
            np.arange(len(starts)), np.diff(starts, append=len(order))
        )
        return pa.array(sorted_ids[starts], ids.type), codes
    encoded = ids.dictionary_encode()
    order = pc.sort_indices(encoded.dictionary).to_numpy()
    codes = np.empty(len(order), dtype=np.int64)
    codes[order] = np.arange(len(order))
    return encoded.dictionary.take(order), codes[encoded.indices.to_numpy()]


def factorize_keys(keys: pa.Table) -> np.ndarray:
    """Return a compact integer code per row. Rows share a code if and only if all their columns are equal."""
    codes = np.zeros(keys.num_rows, dtype=np.int64)
    for column in keys.columns:
        encoded = column.combine_chunks().dictionary_encode(null_encoding="encode")
        if len(encoded.dictionary) > 1:
            combined = pa.array(
                codes * len(encoded.dictionary) + encoded.indices.to_numpy()
            )
            codes = (
                (combined.dictionary_encode().indices if codes.any() else combined)
                .to_numpy()
                .astype(np.int64)
            )
    return codes


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert an Arrow column of length-``dim`` vectors to a matrix with one row per vector."""
    return np.asarray(pc.list_flatten(vectors), dtype=np.float64).reshape(-1, dim)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), dtype=bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def top_k_per_group(
    group_ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and 1-based ranks of the top ``k`` scores per group. Ties are broken by input order."""
    order = np.lexsort((-scores, group_ids))
    starts = find_run_starts(group_ids[order])
    rank = np.arange(1, len(order) + 1) - np.repeat(
        starts, np.diff(starts, append=len(order))
    )
    return order[rank <= k], rank[rank <= k].astype(np.int32)

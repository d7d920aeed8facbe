"""Pack posting lists for the shuffle to the tiles of a sparse matrix product.

Each posting list is replicated to every tile that needs it, so these copies dominate the shuffle size. A packed block
(the ``parcel`` column) is one row holding posting lists for one tile. Numeric fields are losslessly encoded so that
most bytes are zero, then compressed by *byte plane*: all first bytes, all second bytes, and so on. Other columns, such
as string ids, are shuffled as plain arrays.
"""

from collections.abc import Callable, Iterator
from copy import copy
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyrec.functions.arrays import factorize_keys, find_run_starts, sort_with_indices

POSTING_LIST_KEYS = ["feature", "chunk"]
PACKED_BLOCK_COLUMN = "parcel"

_ENTRIES_PER_STEP = 200_000
_WORDS, _WORD_BYTES = 4, 8

# Byte planes shorter than this aren't worth compressing individually.
_MIN_PLANE_LENGTH = 500


def pack_posting_lists(rows: pa.Table, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Pack posting lists into per-tile blocks. Rows with a ``tile`` request a list; rows with an ``id`` are entries."""
    list_ids = factorize_keys(rows.select(POSTING_LIST_KEYS).flatten())
    is_request = rows["tile"].is_valid().to_numpy()
    is_entry = rows["id"].is_valid().to_numpy()
    list_lengths = np.bincount(list_ids[is_entry], minlength=list_ids.max() + 1)
    list_starts = np.cumsum(list_lengths) - list_lengths
    rows = rows.append_column("list", pa.array(list_ids))
    requests = rows.select(["tile", "list", *POSTING_LIST_KEYS]).filter(
        is_request & (list_lengths[list_ids] > 0)
    )
    if not requests:
        return
    request_keys, order = sort_with_indices(
        requests["tile"].to_numpy() * np.int64(len(list_lengths))
        + requests["list"].to_numpy()
    )
    requests = requests.take(order[find_run_starts(request_keys)])
    rows = (
        rows.drop_columns(["tile", *POSTING_LIST_KEYS])
        .filter(is_entry)
        .sort_by([("list", "ascending"), ("id", "ascending")])
    )
    plane_mask, planes = _to_planes(_encode_words(rows, list_starts[list_lengths > 0]))
    unencoded = rows.select(
        [name for name in rows.column_names if name in schema.names]
    )

    requested_ids = requests["list"].to_numpy()
    batch_starts = find_run_starts(
        np.cumsum(list_lengths[requested_ids]) // _ENTRIES_PER_STEP
    )
    for batch_slice in map(
        slice, batch_starts, [*batch_starts[1:], len(requested_ids)]
    ):
        tile_ids = requests["tile"][batch_slice].to_numpy()
        lengths = list_lengths[requested_ids[batch_slice]]
        offsets, entry_indices = _lengths_to_offsets(lengths), _expand_ranges(
            list_starts[requested_ids[batch_slice]], lengths
        )
        tile_bounds = np.append(find_run_starts(tile_ids), len(tile_ids))
        columns = {
            "tile": tile_ids[tile_bounds[:-1]],
            "planes": np.full(len(tile_bounds) - 1, plane_mask),
            "numbers": [
                _compress(planes.take(entry_indices[start:end], axis=1))
                for start, end in pairwise(offsets[tile_bounds])
            ],
            **_to_list_arrays(
                requests[batch_slice]
                .select(POSTING_LIST_KEYS)
                .append_column("length", pa.array(lengths)),
                tile_bounds,
            ),
            **_to_list_arrays(
                unencoded.take(entry_indices) if unencoded.num_columns else unencoded,
                offsets[tile_bounds],
            ),
        }
        yield pa.record_batch(columns).select(schema.names).cast(schema)


def split_probes_and_blocks(
    batches: Iterator[pa.RecordBatch],
) -> tuple[pa.Table, pa.Table]:
    """Split a tile's rows into probe entries and packed blocks. Rows with a null ``parcel.numbers`` are probes."""
    probes, blocks = [], []
    for batch in batches:
        payload = batch[PACKED_BLOCK_COLUMN].field("numbers")
        probes.append(
            batch.drop_columns(["tile", PACKED_BLOCK_COLUMN]).filter(payload.is_null())
        )
        blocks.append(
            pa.RecordBatch.from_struct_array(
                batch[PACKED_BLOCK_COLUMN].filter(payload.is_valid())
            )
        )
    return pa.Table.from_batches(probes), pa.Table.from_batches(blocks)


class Lists:
    """Posting lists in packed blocks. Exposes each list's ``keys`` and ``length``, and decompresses entries lazily."""

    def __init__(self, blocks: pa.Table, fields: pa.Schema):
        self.keys = pa.table(
            {name: pc.list_flatten(blocks[name]) for name in POSTING_LIST_KEYS}
        )
        self.length = pc.list_flatten(blocks["length"]).to_numpy()
        self._fields = fields
        self._numbers = blocks["numbers"]
        self._planes = None
        unencoded_names = [name for name in fields.names if name in blocks.column_names]
        self._plain = {name: pc.list_flatten(blocks[name]) for name in unencoded_names}

        plane_masks = (
            blocks["planes"].to_numpy()[:, None] >> np.arange(_WORDS * _WORD_BYTES) & 1
            == 1
        )
        self._places = np.flatnonzero(plane_masks.any(axis=0))
        self._used, offsets = plane_masks[:, self._places], _lengths_to_offsets(
            self.length
        )
        self._start = offsets[:-1]
        self._cuts = offsets[
            _lengths_to_offsets(pc.list_value_length(blocks["length"]).to_numpy())
        ]

    def only(self, list_indices: np.ndarray) -> "Lists":
        """Select the lists at ``list_indices`` (ascending). Only the selected lists are cached on decompression."""
        subset = copy(self)
        subset.keys, subset.length = (
            self.keys.take(list_indices),
            self.length[list_indices],
        )
        subset._start, subset._planes = self._start[list_indices], None
        return subset

    def entries(self, list_indices: np.ndarray) -> pa.Table:
        """Return the concatenated entries of the lists at ``list_indices``. The first call decompresses all lists."""
        if self._planes is None:
            self._planes = self._open()
        lengths = self.length[list_indices]
        entry_indices = _expand_ranges(
            _lengths_to_offsets(self.length)[list_indices], lengths
        )
        columns = _decode_words(
            partial(self._word, entry_indices), lengths, "norm" in self._fields.names
        )
        for name, values in self._plain.items():
            columns[name] = _take_chunked(
                values, _expand_ranges(self._start[list_indices], lengths)
            )
        columns["id"] = pa.array(columns["id"], self._fields.field("id").type)
        return pa.table(columns).select(self._fields.names)

    def _word(self, entry_indices: np.ndarray, word_index: int) -> np.ndarray:
        """Reassemble one 64-bit word for each entry at ``entry_indices`` from the decompressed byte planes."""
        word_bytes = np.zeros((len(entry_indices), _WORD_BYTES), dtype=np.uint8)
        for plane in np.flatnonzero(self._places // _WORD_BYTES == word_index):
            word_bytes[:, self._places[plane] % _WORD_BYTES] = self._planes[plane].take(
                entry_indices
            )
        return word_bytes.view(np.int64)[:, 0]

    def _open(self) -> np.ndarray:
        """Decompress one block at a time and extract the byte planes for these lists."""
        offsets = _lengths_to_offsets(self.length)
        list_bounds = np.searchsorted(self._start, self._cuts)
        planes = np.zeros((len(self._places), offsets[-1]), dtype=np.uint8)
        for block in np.flatnonzero(np.diff(list_bounds)):
            start = list_bounds[block]
            end = list_bounds[block + 1]
            plane_mask = self._used[block]
            num_entries = self._cuts[block + 1] - self._cuts[block]
            decompressed = np.frombuffer(
                pa.decompress(
                    self._numbers[block].as_buffer(),
                    plane_mask.sum() * num_entries,
                    "zstd",
                ),
                np.uint8,
            )
            entry_indices = _expand_ranges(
                self._start[start:end] - self._cuts[block], self.length[start:end]
            )
            planes[plane_mask, offsets[start] : offsets[end]] = decompressed.reshape(
                plane_mask.sum(), num_entries
            ).take(entry_indices, axis=1)
        return planes


def _lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths)])


def _expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges defined by ``starts`` and ``lengths``."""
    offsets = _lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def _take_chunked(values: pa.ChunkedArray, indices: np.ndarray) -> pa.Array:
    """Take the values at ``indices`` chunk by chunk. Arrow's ``take`` would first concatenate all chunks."""
    sorted_indices, order = sort_with_indices(indices)
    offsets = _lengths_to_offsets([len(chunk) for chunk in values.chunks])
    indices_by_chunk = np.split(
        sorted_indices, np.searchsorted(sorted_indices, offsets[1:-1])
    )
    selected = pa.concat_arrays(
        [
            chunk.take(idx - offset)
            for chunk, idx, offset in zip(values.chunks, indices_by_chunk, offsets)
        ]
    )
    return selected.take(sort_with_indices(order)[1])


def _encode_words(entries: pa.Table, starts: np.ndarray) -> np.ndarray:
    """Encode each entry as four 64-bit words: id delta, value, float32 squared norm and the norm's XOR residual."""
    words = np.zeros((_WORDS, len(entries)), dtype=np.int64)
    if pa.types.is_integer(entries["id"].type):
        ids = entries["id"].to_numpy().astype(np.int64)
        words[0] = np.diff(ids, prepend=0)
        words[0, starts] = ids[starts]
    words[1] = entries["value"].to_numpy().astype(np.float64).view(np.int64)
    if "norm" in entries.column_names:
        norm = entries["norm"].to_numpy().astype(np.float64)
        with np.errstate(over="ignore"):
            words[2] = np.square(norm).astype(np.float32).view(np.uint32)
        words[3] = norm.view(np.int64) ^ _sqrt_bits(words[2])
    return words


def _decode_words(
    get_word: Callable[[int], np.ndarray], lengths: np.ndarray, with_norm: bool
) -> dict[str, np.ndarray]:
    """Decode words into posting list columns, fetching one word at a time to limit memory use."""
    columns = (
        {"norm": (_sqrt_bits(get_word(2)) ^ get_word(3)).view(np.float64)}
        if with_norm
        else {}
    )
    ids = get_word(0)
    starts = np.cumsum(lengths) - lengths
    # Subtract each list's last id from the next list's first id so that one cumulative sum delta-decodes all lists.
    ids[starts[1:]] -= np.add.reduceat(ids, starts)[:-1]
    return columns | {
        "id": np.cumsum(ids, out=ids),
        "value": get_word(1).view(np.float64),
    }


def _sqrt_bits(square_bits: np.ndarray) -> np.ndarray:
    return np.sqrt(
        square_bits.astype(np.uint32).view(np.float32), dtype=np.float64
    ).view(np.int64)


def _to_planes(words: np.ndarray) -> tuple[int, np.ndarray]:
    """Split words into byte planes and return a bitmask of the nonzero planes along with those planes."""
    plane_indices = np.flatnonzero(np.bitwise_or.reduce(words, axis=1).view(np.uint8))
    word_indices, byte_indices = np.divmod(plane_indices, _WORD_BYTES)
    planes = words.view(np.uint8).reshape(_WORDS, -1, _WORD_BYTES)[
        word_indices, :, byte_indices
    ]
    return sum(1 << index for index in plane_indices.tolist()), np.ascontiguousarray(
        planes
    )


def _compress(planes: np.ndarray) -> bytes:
    buffers = (
        planes
        if len(planes) and planes.shape[1] >= _MIN_PLANE_LENGTH
        else [planes.ravel()]
    )
    return b"".join(pa.compress(buffer, "zstd", asbytes=True) for buffer in buffers)


def _to_list_arrays(rows: pa.Table, offsets: np.ndarray) -> dict[str, pa.Array]:
    return {
        name: pa.ListArray.from_arrays(offsets, rows[name].combine_chunks())
        for name in rows.column_names
    }

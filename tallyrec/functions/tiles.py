"""Task-local computation of one tile of a sparse matrix product."""

from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyrec.functions.arrays import (
    top_k_per_group,
    encode,
    factorize_keys,
    find_run_starts,
    sort_with_indices,
)
from tallyrec.functions.numeric import RANK_SCALE
from tallyrec.functions.parcels import POSTING_LIST_KEYS, Lists

CARRIED_COLUMN = "carried"

# Small enough for the working arrays to fit in the CPU cache.
_PRODUCTS_PER_STEP = 50_000

# An unpacked entry takes several times the memory of a packed one, so only about this many are unpacked at once.
_ENTRIES_PER_PART = 125_000

# Posting lists that fit in this many parts are unpacked once, rather than again for each part that uses them.
_MAX_BUFFERED_PARTS = 8

# Number of entries kept decompressed and shared across parts. Each section costs one scan of the tile's packed data.
_ENTRIES_PER_SECTION = 4_000_000


class VectorPairs(NamedTuple):
    """Sorted pairs of tile-local vector indices, with their shared feature counts and dot products."""

    probe: np.ndarray
    partner: np.ndarray
    n_common: np.ndarray
    dot: np.ndarray


class _TileEntries:
    """The probe or index entries of a tile. ``vector`` maps each entry to its vector index, assigned in id order."""

    def __init__(self, entries: pa.Table):
        self.ids, self.vector = encode(entries["id"].combine_chunks())
        self.value = entries["value"].to_numpy()
        representative_idx = np.empty(len(self.ids), dtype=np.int64)
        representative_idx[self.vector] = np.arange(len(self.vector))
        self.norm = (
            entries["norm"].to_numpy()[representative_idx]
            if "norm" in entries.column_names
            else np.ones(len(self.ids))
        )
        self.carried = None
        if CARRIED_COLUMN in entries.column_names:
            carried_lists = (
                entries[CARRIED_COLUMN].take(representative_idx).combine_chunks()
            )
            vector_idx = pc.list_parent_indices(carried_lists)
            self.carried = pa.RecordBatch.from_struct_array(
                carried_lists.flatten()
            ).append_column("vector", vector_idx)


def _slice_by_probe(
    probe: np.ndarray, product_offsets: np.ndarray, size: int
) -> Iterator[slice]:
    """Split entries sorted by probe into slices of about ``size`` products, never splitting a probe."""
    probe_starts = find_run_starts(probe)
    slice_starts = probe_starts[find_run_starts(product_offsets[probe_starts] // size)]
    return map(slice, slice_starts, [*slice_starts[1:], len(probe)])


def _lookup_posting_lists(entries: pa.Table, posting_lists: Lists) -> np.ndarray:
    """Return the index of each probe entry's posting list, or -1 if there is none."""
    key_tables = [
        side.select(POSTING_LIST_KEYS).flatten()
        for side in (entries, posting_lists.keys)
    ]
    key_codes = factorize_keys(
        pa.concat_tables(key_tables, promote_options="permissive")
    )
    list_idx_by_key = np.full(key_codes.max() + 1, -1)
    list_idx_by_key[key_codes[len(entries) :]] = np.arange(len(posting_lists.length))
    return list_idx_by_key[key_codes[: len(entries)]]


def _match_and_sort_probes(
    entries: pa.Table, posting_lists: Lists
) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Return the matched entries, sorted by probe and without key columns, plus their probe and list indices."""
    list_idx = _lookup_posting_lists(entries, posting_lists)
    probe, order = sort_with_indices(encode(entries["id"].combine_chunks())[1])
    is_matched = list_idx[order] >= 0
    probe = probe[is_matched]
    order = order[is_matched]
    fields = [
        name
        for name in entries.column_names
        if name not in ("tile", *POSTING_LIST_KEYS)
    ]
    return entries.select(fields).take(order), probe, list_idx[order]


def _iter_product_batches(
    probe: np.ndarray, list_idx: np.ndarray, length: np.ndarray, size: float
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Split entries sorted by probe into batches of about ``size`` products with their posting lists.

    Yields each batch's slice, its distinct posting list indices, and each entry's position among those indices.
    """
    for batch in _slice_by_probe(
        probe, np.cumsum(length[list_idx]) - length[list_idx], size
    ):
        unique_lists, inverse = encode(pa.array(list_idx[batch]))
        yield batch, unique_lists.to_numpy(), inverse


class Tile:
    """Probe entries in id order, and the concatenated entries of their matching posting lists.

    :param length: the length of each posting list.
    :param list_idx: the index of each probe entry's posting list.
    """

    def __init__(
        self,
        entries: pa.Table,
        postings: pa.Table,
        length: np.ndarray,
        list_idx: np.ndarray,
        same_ids: bool,
    ):
        self.probes = _TileEntries(entries)
        self.index = _TileEntries(postings)
        self._itself = (
            pc.index_in(self.index.ids, self.probes.ids).fill_null(-1).to_numpy()
            if same_ids
            else None
        )
        self._list_start = (np.cumsum(length) - length)[list_idx]
        self._list_length = length[list_idx].astype(np.int64)

    @classmethod
    def in_parts(
        cls, entries: pa.Table, posting_lists: Lists, same_ids: bool
    ) -> Iterator["Tile"]:
        """Yield sub-tiles split on probe boundaries, unpacking only the posting lists that each one needs."""
        entries, probe, list_idx = _match_and_sort_probes(entries, posting_lists)
        section_size = (
            _ENTRIES_PER_SECTION
            if posting_lists.length.sum() > _ENTRIES_PER_SECTION
            else np.inf
        )
        for section, section_list_ids, section_list_idx in _iter_product_batches(
            probe, list_idx, posting_lists.length, section_size
        ):
            section_lists = posting_lists.only(section_list_ids)
            part_size = (
                _ENTRIES_PER_PART
                if section_lists.length.sum() > _MAX_BUFFERED_PARTS * _ENTRIES_PER_PART
                else np.inf
            )
            for part, part_list_ids, part_list_idx in _iter_product_batches(
                probe[section], section_list_idx, section_lists.length, part_size
            ):
                yield cls(
                    entries[section][part],
                    section_lists.entries(part_list_ids),
                    section_lists.length[part_list_ids],
                    part_list_idx,
                    same_ids,
                )

    def sums(self) -> Iterator[VectorPairs]:
        """Compute the dot products of all pairs that share a feature, in batches of whole probes."""
        probe = self.probes.vector
        value = self.probes.value
        list_start = self._list_start
        list_length = self._list_length
        product_offsets = np.cumsum(list_length) - list_length
        index_bits = len(self.index.ids).bit_length()

        def compute_products(batch: slice) -> tuple[np.ndarray, np.ndarray]:
            repeats = list_length[batch]
            entry_idx = np.repeat(
                list_start[batch]
                - product_offsets[batch]
                + product_offsets[batch.start],
                repeats,
            )
            entry_idx += np.arange(len(entry_idx))
            probe_prefix = (probe[batch] - probe[batch.start]) << index_bits
            pair_keys, order = sort_with_indices(
                np.repeat(probe_prefix, repeats) | self.index.vector[entry_idx]
            )
            return (
                pair_keys,
                (np.repeat(value[batch], repeats) * self.index.value[entry_idx])[order],
            )

        def sum_by_pair(batch: slice) -> VectorPairs:
            pair_keys, products = compute_products(batch)
            run_starts = find_run_starts(pair_keys)
            pair_keys = pair_keys[run_starts]
            n_common = np.diff(run_starts, append=len(products))
            probe_idx = (pair_keys >> index_bits) + probe[batch.start]
            partner_idx = pair_keys & (1 << index_bits) - 1
            return VectorPairs(
                probe_idx, partner_idx, n_common, np.add.reduceat(products, run_starts)
            )

        return map(
            sum_by_pair, _slice_by_probe(probe, product_offsets, _PRODUCTS_PER_STEP)
        )

    def are_different(self, pairs: VectorPairs) -> np.ndarray:
        return (
            np.full(len(pairs.dot), True)
            if self._itself is None
            else pairs.probe != self._itself[pairs.partner]
        )

    def carried_dot(self, pairs: VectorPairs) -> np.ndarray:
        """Return each pair's partial dot product over the features in both vectors' ``carried`` lists."""
        if not self.probes.carried or not self.index.carried:
            return np.zeros(len(pairs.dot))
        offsets, probe_features, probe_values, index_keys, index_values = self._carried
        counts = offsets[pairs.probe + 1] - offsets[pairs.probe]
        pair_idx = np.repeat(np.arange(len(counts)), counts)
        entry_idx = (
            np.arange(len(pair_idx))
            + (offsets[pairs.probe] - np.cumsum(counts) + counts)[pair_idx]
        )
        keys = pairs.partner[pair_idx] << 32 | probe_features[entry_idx]
        positions = np.searchsorted(index_keys, keys) % len(index_keys)
        return (
            np.bincount(
                pair_idx,
                probe_values[entry_idx]
                * index_values[positions]
                * (index_keys[positions] == keys),
                len(counts),
            )
            + 0.0
        )

    @cached_property
    def _carried(self) -> tuple[np.ndarray, ...]:
        """Lookup arrays for ``carried_dot``: probe offsets, features and values, then sorted index keys and values."""
        probe_entries = self.probes.carried
        index_entries = self.index.carried
        probe_features, index_features = np.split(
            encode(
                pa.concat_arrays([probe_entries["feature"], index_entries["feature"]])
            )[1],
            [len(probe_entries)],
        )
        index_keys = index_entries["vector"].to_numpy() << 32 | index_features
        order = np.argsort(index_keys)
        offsets = np.searchsorted(
            probe_entries["vector"].to_numpy(), np.arange(len(self.probes.ids) + 1)
        )
        return (
            offsets,
            probe_features,
            probe_entries["value"].to_numpy(),
            index_keys[order],
            index_entries["value"].to_numpy()[order],
        )

    def norms(self, pairs: VectorPairs) -> np.ndarray:
        return self.probes.norm[pairs.probe] * self.index.norm[pairs.partner]

    def rows(
        self, pairs: VectorPairs, indices: np.ndarray, **columns: np.ndarray
    ) -> pa.RecordBatch:
        """Return the pairs at ``indices`` with their original ids, followed by the extra ``columns``."""
        ids = {
            "id": self.probes.ids.take(pairs.probe[indices]),
            "other": self.index.ids.take(pairs.partner[indices]),
        }
        return pa.record_batch(
            {
                **ids,
                "n_common": pairs.n_common[indices],
                "dot": pairs.dot[indices],
                **columns,
            }
        )


def top_k_per_probe(
    probe: np.ndarray, score: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Apply ``top_k_per_group`` to sorted probes, after pruning most entries with one fast sort of quantised scores."""
    rounded_scores = np.rint(score * RANK_SCALE)
    coarse_keys = (probe << 32) - (
        rounded_scores * (2**30 / np.abs(rounded_scores).max(initial=1))
    ).astype(np.int64)
    starts = find_run_starts(probe)
    sizes = np.diff(starts, append=len(probe))
    thresholds = np.sort(coarse_keys)[starts + np.minimum(sizes, k) - 1]
    candidates = np.flatnonzero(coarse_keys <= np.repeat(thresholds, sizes))
    top_idx, rank = top_k_per_group(probe[candidates], rounded_scores[candidates], k)
    return candidates[top_idx], rank

"""Context-tree weighting (Willems, Shtarkov and Tjalkens, 1995) over a distributed table of byte n-gram counts.

Each byte is decomposed into eight binary *decisions*, identified by the preceding bits. Every decision has its own
context tree, which branches on the preceding bytes. A node mixes its Krichevsky-Trofimov (KT) estimate with its
children's prediction, weighted by how well each encodes the training text. The result depends only on the counts, not
on the order of the text.

A *gram* is an integer that packs a byte in the bits above its context, with more recent context bytes in more
significant positions. The subtrees below the two most recent bytes are independent and are weighted in parallel. Only
the top two levels, which have at most 257 * 255 nodes for any corpus, are weighted on the driver.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, shiftright

from tallyrec.functions.arrays import find_run_starts
from tallyrec.functions.numeric import hash_bucket
from tallyrec.limits import LimitConfig
from tallyrec.session import get_task_slots

# Target number of grams a task processes at a time. A single subtree has at most 256 ** (depth - 1).
GROUP_GRAMS = LimitConfig("spark.tallyrec.llm.groupGrams", 200_000)

DEPTHS = range(2, 7)

# This byte never occurs in UTF-8. It pads the context before a text and serves as the end-of-text symbol.
BOUNDARY = b"\xff"

_EXACT_BELOW = 64
_LOG_GAMMA_OF_HALVES = np.array(
    [math.inf, *(math.lgamma(n / 2) for n in range(1, 2 * _EXACT_BELOW + 1))]
)


class _Nodes(NamedTuple):
    """Nodes at one tree depth: packed (decision, context) keys, zero and one counts, and weighted log probabilities."""

    key: np.ndarray
    seen: np.ndarray
    log_weighted: np.ndarray


def extract_grams(texts: pa.Array, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return one gram per byte and end-of-text symbol, along with the offsets where each text's grams start."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    padded = b"".join(BOUNDARY * depth + text + BOUNDARY for text in encoded)
    windows = np.ndarray(len(padded), "<i8", padded + bytes(8), strides=1)
    offsets = np.cumsum([0, *(len(text) + 1 for text in encoded)])
    is_valid = np.ones(len(padded), bool)
    is_valid[
        (offsets[1:] + depth * np.arange(len(encoded)))[:, None] + np.arange(depth)
    ] = False
    return (windows & (256 ** (depth + 1) - 1))[is_valid], offsets


def log10_probabilities(counts: DataFrame, depth: int) -> DataFrame:
    """Fit the model on all counts and return each ``gram`` with ``log10_p``, the log10 of P(byte | context).

    :param counts: a materialized table of distinct ``gram`` values and their ``count``. Grams with a count of 0 are
        scored but don't affect training.
    """
    spark = counts.sparkSession
    n_groups = max(
        get_task_slots(spark), math.ceil(counts.count() / GROUP_GRAMS.of(spark))
    )
    subtree_key = shiftright("gram", 8 * (depth - 2)).bitwiseAND(0xFFFF)
    subtrees = counts.withColumn(
        "group", hash_bucket(lit(n_groups), subtree_key)
    ).groupBy("group")

    def summarize_subtrees(grams: pa.Table) -> pa.Table:
        parent_nodes = [
            _aggregate_to_parents(nodes)[0]
            for _, _, _, nodes in _weight_subtrees(grams, depth)
        ]
        key, bit_counts, log_children = (
            np.concatenate(field) for field in zip(*parent_nodes)
        )
        return pa.table(
            {
                "key": key,
                "zeros": bit_counts[:, 0],
                "ones": bit_counts[:, 1],
                "log_children": log_children,
            }
        )

    summaries = subtrees.applyInArrow(
        summarize_subtrees, "key long, zeros long, ones long, log_children double"
    )
    top_contribution, subtree_weight = _weight_top_levels(
        summaries.groupBy("key").sum("zeros", "ones", "log_children").toArrow()
    )

    def predict(grams: pa.Table) -> pa.Table:
        prev_byte = grams["gram"].to_numpy() >> 8 * (depth - 1) & 0xFF
        log10_p = sum(
            np.log10(
                top_contribution[decision, prev_byte, bit]
                + subtree_weight[decision, prev_byte] * subtree_prob
            )
            for decision, bit, subtree_prob, _ in _weight_subtrees(grams, depth)
        )
        return pa.table({"gram": grams["gram"], "log10_p": log10_p})

    return subtrees.applyInArrow(predict, "gram long, log10_p double")


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Compute log-gamma for positive multiples of 0.5, by table lookup if small and Stirling's series otherwise."""
    series = (
        (x - 0.5) * np.log(x)
        - x
        + 0.5 * math.log(2 * math.pi)
        + (1 - 1 / (30 * x * x)) / (12 * x)
    )
    return np.where(
        x < _EXACT_BELOW,
        _LOG_GAMMA_OF_HALVES[(2 * np.minimum(x, _EXACT_BELOW)).astype(int)],
        series,
    )


def _kt_log_probability(bit_counts: np.ndarray) -> np.ndarray:
    """Return the Krichevsky-Trofimov log probability of a sequence with the given counts of zeros and ones."""
    return (
        _log_gamma(bit_counts + 0.5).sum(axis=-1)
        - _log_gamma(bit_counts.sum(axis=-1) + 1.0)
        - math.log(math.pi)
    )


def _kt_next_bit_probabilities(bit_counts: np.ndarray) -> np.ndarray:
    """Return the Krichevsky-Trofimov probabilities of the next bit being zero and being one."""
    return (bit_counts + 0.5) / (bit_counts.sum(axis=-1, keepdims=True) + 1)


def _compute_ctw_mixture(
    bit_counts: np.ndarray, log_children: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each internal node's weighted log probability and the mixture weight of its KT estimate."""
    log_kt = _kt_log_probability(bit_counts)
    log_total = np.logaddexp(log_kt, log_children)
    return log_total - math.log(2), np.exp(log_kt - log_total)


def _aggregate_to_parents(nodes: _Nodes, shift: int = 8) -> tuple[_Nodes, np.ndarray]:
    """Sum sorted nodes by parent key. Return the parent nodes and each input node's parent index."""
    starts = find_run_starts(nodes.key >> shift)
    parents = _Nodes(
        nodes.key[starts] >> shift,
        *(np.add.reduceat(field, starts) for field in nodes[1:]),
    )
    return parents, np.repeat(
        np.arange(len(starts)), np.diff(starts, append=len(nodes.key))
    )


def _weight_subtrees(
    grams: pa.Table, depth: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, _Nodes]]:
    """For each bit position, yield the grams' decisions, bits and bit probabilities at depth 2, and the depth-2 nodes."""
    symbol, context = np.divmod(grams["gram"].to_numpy(), 256**depth)
    count = grams["count"].to_numpy()
    for bit_position in reversed(range(8)):
        decision, bit = np.divmod((symbol | 0x100) >> bit_position, 2)
        key = decision << 8 * depth | context
        order = np.argsort(key)
        bit_counts = np.column_stack([count * (1 - bit), count * bit])
        nodes, node_idx = _aggregate_to_parents(
            _Nodes(key[order], bit_counts[order], np.zeros(len(key))), shift=0
        )
        nodes = nodes._replace(log_weighted=_kt_log_probability(nodes.seen))
        node_idx[order] = node_idx.copy()
        probability = _kt_next_bit_probabilities(nodes.seen)[node_idx, bit]
        for _ in range(depth - 2):
            nodes, parent_idx = _aggregate_to_parents(nodes)
            log_weighted, kt_weight = _compute_ctw_mixture(
                nodes.seen, nodes.log_weighted
            )
            nodes = nodes._replace(log_weighted=log_weighted)
            node_idx = parent_idx[node_idx]
            probability += kt_weight[node_idx] * (
                _kt_next_bit_probabilities(nodes.seen)[node_idx, bit] - probability
            )
        yield decision, bit, probability, nodes


def _weight_top_levels(summaries: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the contribution of depths 0 and 1 to each bit's probability, and the mixture weight of depth 2.

    Both arrays are indexed by decision and previous byte.
    """
    key, zeros, ones, log_sum = (column.to_numpy() for column in summaries.columns)
    bit_counts = np.zeros((256, 256, 2))
    log_children = np.zeros((256, 256))
    bit_counts[np.divmod(key, 256)] = np.column_stack([zeros, ones])
    log_children[np.divmod(key, 256)] = log_sum

    log_weighted, kt_weight = _compute_ctw_mixture(bit_counts, log_children)
    root_counts = bit_counts.sum(axis=1, keepdims=True)
    _, root_weight = _compute_ctw_mixture(
        root_counts, log_weighted.sum(axis=1, keepdims=True)
    )
    top_contribution = root_weight[..., None] * _kt_next_bit_probabilities(
        root_counts
    ) + ((1 - root_weight) * kt_weight)[..., None] * _kt_next_bit_probabilities(
        bit_counts
    )
    return top_contribution, (1 - root_weight) * (1 - kt_weight)

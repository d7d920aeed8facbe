"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each iteration merges every node into the minimum of itself and its neighbours, until no edges remain. Odd iterations
order the nodes by hash, which shrinks the graph by a constant factor regardless of its shape, so even a long chain
takes only O(log n) iterations. Even iterations order them by id, which contracts cliques, and stars centred on their
smallest id, in a single step.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from tallyrec.operators.skew import skew_join
from tallyrec.scratch import materialize


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` that has an edge to ``target``, the representative node of its component.

    :param edges: the undirected edges, as columns ``a`` and ``b``.
    """
    mappings = []
    edges = materialize(edges.select("a", "b"))
    while not edges.isEmpty():
        mappings.append(materialize(_merge_targets(edges, len(mappings))))
        remapped = remap_nodes(
            remap_nodes(edges, "a", mappings[-1]), "b", mappings[-1], keys_like=edges
        )
        remapped = remapped.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        )
        edges = materialize(remapped.filter(col("a") != col("b")).distinct())

    # Compose the mappings from the smallest graph to the largest, so each iteration's nodes are joined only once.
    roots = mappings.pop() if mappings else edges.toDF("node", "target")
    for mapping in reversed(mappings):
        roots = materialize(remap_nodes(mapping, "target", roots))
    return roots


def find_connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each node with ``group_id``, the smallest id in its component, and the component's ``group_size``.

    :param nodes: a single column of distinct ids. An isolated node forms its own component.
    :param edges: the undirected edges, as columns ``a`` and ``b``.
    """
    (id_col,) = nodes.columns
    members = remap_nodes(
        nodes.withColumn("root", col(id_col)), "root", find_component_roots(edges)
    )
    components = members.groupBy("root").agg(
        F.min(id_col).alias("group_id"), count("*").alias("group_size")
    )
    return skew_join(members, components, "root").drop("root")


def remap_nodes(
    df: DataFrame, column: str, mapping: DataFrame, keys_like: DataFrame | None = None
) -> DataFrame:
    """Replace each value of ``column`` that matches a ``node`` in ``mapping`` with its ``target``."""
    lookup = mapping.select(col("node").alias(column), col("target").alias("_moved"))
    joined = skew_join(df, lookup, column, "left", keys_like=keys_like)
    return joined.withColumn(column, coalesce("_moved", column)).drop("_moved")


def _merge_targets(edges: DataFrame, iteration: int) -> DataFrame:
    priorities = {
        endpoint: xxhash64(lit(iteration), endpoint) if iteration % 2 else lit(0)
        for endpoint in ("a", "b")
    }
    sort_keys = [
        struct(priority.alias("draw"), col(endpoint).alias("id"))
        for endpoint, priority in priorities.items()
    ]
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), least(*sort_keys).alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["id"].alias("target"))

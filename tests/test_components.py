import random

from tallyrec.operators.components import find_connected_components
from tests.support import assert_rows, table


def test_finds_components_for_chain_star_pair_and_isolated_node(spark, any_limits):
    chain = random.Random(2).sample(range(10, 70), 60)
    edges = [
        *zip(chain, chain[1:]),
        *[(130, leaf) for leaf in range(100, 130)],
        (201, 200),
        (200, 201),
    ]
    components = [chain, range(100, 131), [200, 201], [300]]
    nodes_df = table(
        spark,
        [(node,) for component in components for node in component],
        "item_id bigint",
    )
    result_df = find_connected_components(
        nodes_df, table(spark, edges, "a bigint, b bigint")
    )
    assert_rows(
        result_df,
        [
            (node, min(component), len(component))
            for component in components
            for node in component
        ],
    )


def test_graph_without_edges_has_singleton_components(spark):
    result_df = find_connected_components(
        table(spark, [("x",), ("y",)], "name string"),
        table(spark, [], "a string, b string"),
    )
    assert_rows(result_df, [("x", "x", 1), ("y", "y", 1)])

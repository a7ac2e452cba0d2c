"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, min_by, xxhash64

from syntaxmill.llm.tables import broadcast_if_small, stage


def relabel(df: DataFrame, labels_df: DataFrame, *columns: str) -> DataFrame:
    """Replace node ids in `columns` with their `label`, if any, from the materialized `labels_df`."""
    labels_df = broadcast_if_small(labels_df)
    for column in columns:
        lookup_df = labels_df.select(
            col("node").alias(column), col("label").alias("new_label")
        )
        joined_df = df.join(lookup_df, column, "left")
        df = joined_df.withColumn(column, coalesce("new_label", column)).select(
            *df.columns
        )
    return df


def _contract(edges_df: DataFrame, iteration: int) -> DataFrame:
    """Label each node with the lowest-hashing node among itself and its neighbours.

    Each hash seed is used for two iterations, which is enough to contract a star graph of any size.
    """
    adjacency_df = edges_df.selectExpr(
        "stack(4, a, a, a, b, b, a, b, b) AS (node, other)"
    )
    representative = min_by("other", xxhash64(lit(iteration // 2), "other"))
    return stage(adjacency_df.groupBy("node").agg(representative.alias("label")))


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each `node` in the materialized edges `(a, b)` to a component representative (`label`).

    Each iteration merges neighbours and shrinks the graph by a constant factor in expectation, so
    even a long chain takes O(log n) iterations. No task needs to hold all neighbours of a node.
    """
    label_history = [_contract(edges_df, 0)]
    while True:
        contracted_df = relabel(edges_df, label_history[-1], "a", "b").filter("a != b")
        edges_df = stage(
            contracted_df.selectExpr(
                "least(a, b) AS a", "greatest(a, b) AS b"
            ).distinct()
        )
        if edges_df.isEmpty():
            break
        label_history.append(_contract(edges_df, len(label_history)))
    labels_df = label_history.pop()
    for prev_labels_df in reversed(label_history):
        labels_df = stage(relabel(prev_labels_df, labels_df, "label"))
    return labels_df

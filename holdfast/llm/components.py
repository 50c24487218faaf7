"""Large-star/small-star connected components (Kiveris et al., "Connected components in MapReduce and beyond", 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, greatest, least

from holdfast.operators.skew import join_group_values
from holdfast.session import materialize, parallelism

EDGES_PER_PARTITION = 2_000_000


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Return ``doc_id, component_id`` for the nodes of a two-column edge list, using the smallest reachable ID.

    The iteration count grows logarithmically with the longest path, and the edge count never increases. Skew from
    high-degree nodes is handled by map-side aggregation and salted joins.
    """
    endpoint_cols = [col(name) for name in pairs_df.columns]
    edges_df = pairs_df.select(
        greatest(*endpoint_cols).alias("high"), least(*endpoint_cols).alias("low")
    ).filter("high != low")
    num_partitions = max(
        parallelism(pairs_df.sparkSession), pairs_df.count() // EDGES_PER_PARTITION
    )

    def coalesce_and_materialize(df: DataFrame) -> DataFrame:
        return materialize(df.coalesce(num_partitions))

    while True:
        edges_df = coalesce_and_materialize(edges_df.distinct())
        nodes_df = coalesce_and_materialize(
            edges_df.select(explode(array("high", "low")).alias("node"), "low")
            .groupBy("node")
            .agg(F.min("low").alias("lowest"), count("*").alias("degree"))
        )
        node_count, unconverged_count = nodes_df.selectExpr(
            "count(*)", "count_if(lowest < node AND degree > 1)"
        ).first()
        if not unconverged_count:
            return nodes_df.select(
                col("node").alias("doc_id"), col("lowest").alias("component_id")
            )

        # Large-star: connect each node's larger neighbours to the minimum of the node and its neighbours.
        large_star_df = join_group_values(
            edges_df,
            nodes_df.withColumnRenamed("node", "low"),
            ["low"],
            "degree",
            node_count,
        )
        edges_df = large_star_df.select("high", col("lowest").alias("low"))
        # Small-star: connect each node and its smaller neighbours to the minimum of those neighbours.
        min_neighbour_df = coalesce_and_materialize(
            edges_df.groupBy("high").agg(
                F.min("low").alias("lowest"), count("*").alias("degree")
            )
        )
        small_star_df = join_group_values(
            edges_df, min_neighbour_df, ["high"], "degree", node_count
        )
        edges_df = small_star_df.selectExpr(
            "if(low = lowest, high, low) AS high", "lowest AS low"
        )

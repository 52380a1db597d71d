"""Connected components for grouping ids that are transitively linked by shared values."""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from bateia.operators.skew import MIN_HOT_ROWS, with_group_aggregates
from bateia.session import new_scratch_path
from bateia.sources.files import Folder

_HOT_TASK_SHARES = 4


def link_by_shared_values(
    df: DataFrame, id_column: str, value_columns: Sequence[str]
) -> DataFrame:
    """Group ids that match on `value_columns`, directly or transitively.

    Returns `id_column` and `group_id`, the minimum id in the group, for every id except that minimum.
    `df` must be deduplicated and contain no nulls. Each id is linked only to the minimum id with the
    same value, so a value shared by n ids produces n edges rather than all pairs.
    """
    linked = with_group_aggregates(
        df.select(id_column, *value_columns),
        value_columns,
        {"_smallest": F.min(id_column)},
    )
    components = connected_components(linked.select(id_column, "_smallest"))
    return components.toDF(id_column, "group_id")


def connected_components(
    edges: DataFrame, *, min_hot_edges: int = MIN_HOT_ROWS
) -> DataFrame:
    """Map each non-root `node` in a two-column edge list to its `component` root, the minimum connected node.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The edge list never grows, and a path of n edges takes about log n
    iterations. Each iteration is written to shared storage to truncate the lineage and survive executor loss.

    A node is hot if its degree reaches `min_hot_edges` or several times the average edge count per task. Its
    minimum neighbour is then computed by partial aggregation, and its edges are distributed across tasks.
    """
    spark = edges.sparkSession
    scratch = Folder(spark, new_scratch_path(spark))
    left, right = edges.columns
    edges = _normalise_edges(
        edges.select(F.greatest(left, right), F.least(left, right))
    )
    for iteration in count():
        path = scratch.child(f"pass-{iteration}").path
        edges.write.parquet(path)
        edges = spark.read.schema(edges.schema).parquet(path)
        if iteration > 0:
            scratch.child(f"pass-{iteration - 1}").remove()
        num_unconverged, max_degree, total_degree = _compute_graph_stats(edges)
        if not num_unconverged:
            return edges.toDF("node", "component")
        edges_per_task = total_degree // int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )
        hot_threshold = min(min_hot_edges, _HOT_TASK_SHARES * (edges_per_task + 1))
        edges = _run_star_iteration(
            edges, hot_threshold if max_degree >= hot_threshold else None
        )


def _run_star_iteration(edges: DataFrame, hot_threshold: int | None) -> DataFrame:
    """Run one large-star and one small-star step. Group sizes in both are bounded by the maximum node degree."""

    def with_min_neighbour(df: DataFrame, node: str, neighbour: str) -> DataFrame:
        if hot_threshold:
            return with_group_aggregates(
                df.distinct(),
                [node],
                {"smallest": F.min(neighbour)},
                min_hot_rows=hot_threshold,
            )
        return df.withColumn(
            "smallest", F.min(neighbour).over(Window.partitionBy(node))
        )

    # Large-star: link each node's larger neighbours to the minimum of that node and its neighbours.
    larger = with_min_neighbour(_symmetrise_edges(edges), "node", "neighbour").filter(
        F.col("neighbour") > F.col("node")
    )
    edges = larger.select(
        F.col("neighbour").alias("child"), F.least("smallest", "node").alias("parent")
    )

    # Small-star: link each node and its smaller neighbours to their minimum.
    new_child = F.when(F.col("parent") == F.col("smallest"), F.col("child")).otherwise(
        F.col("parent")
    )
    return _normalise_edges(
        with_min_neighbour(edges, "child", "parent").select(new_child, "smallest")
    )


def _normalise_edges(pairs: DataFrame) -> DataFrame:
    """Convert (larger, smaller) pairs to (`child`, `parent`) edges, dropping self-loops and duplicates."""
    return (
        pairs.toDF("child", "parent")
        .filter(F.col("child") != F.col("parent"))
        .distinct()
    )


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    forward = F.struct(F.col("child").alias("node"), F.col("parent").alias("neighbour"))
    backward = F.struct(
        F.col("parent").alias("node"), F.col("child").alias("neighbour")
    )
    return edges.select(F.inline(F.array(forward, backward)))


def _compute_graph_stats(edges: DataFrame) -> Row:
    """Return the number of unconverged nodes, the maximum degree and the total degree.

    A node is unconverged if it has a parent and at least one other edge. Once none remain, each component
    is a star centred on its minimum node.
    """
    nodes = (
        _symmetrise_edges(edges)
        .groupBy("node")
        .agg(F.count("*").alias("edges"), F.min("neighbour").alias("least"))
    )
    is_unconverged = (F.col("least") < F.col("node")) & (F.col("edges") > 1)
    return nodes.agg(F.count_if(is_unconverged), F.max("edges"), F.sum("edges")).first()

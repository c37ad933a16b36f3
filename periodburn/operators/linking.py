"""Group proposals that are connected through shared contracts or life payments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from periodburn.operators.components import connected_components
from periodburn.operators.joins import skew_join_lookup
from periodburn.sources.folders import materialize


def find_linked_groups(links: DataFrame, allocations: DataFrame) -> DataFrame:
    """Return each non-null proposal ID with the minimum ID and size of its connected component."""
    edges = _build_star_edges(links, "contract_id").unionByName(
        _build_star_edges(allocations, "payment_id")
    )
    edges = materialize(edges.distinct())
    roots = connected_components(edges)
    group_sizes = roots.groupBy(col("root").alias("group_id")).agg(
        (count("*") + 1).alias("group_size")
    )
    members = (
        edges.select("node")
        .distinct()
        .join(roots, "node", "left")
        .selectExpr("node AS proposal_id", "coalesce(root, node) AS group_id")
    )
    joined = skew_join_lookup(
        members, group_sizes, "group_id", keys_from=roots.selectExpr("root AS group_id")
    )
    return joined.selectExpr(
        "proposal_id", "group_id", "coalesce(group_size, 1) AS group_size"
    )


def _build_star_edges(df: DataFrame, shared_key: str) -> DataFrame:
    """Connect proposals sharing a key to their minimum ID, producing n edges instead of all pairs."""
    members = df.filter("proposal_id IS NOT NULL").selectExpr(
        "proposal_id AS node", shared_key
    )
    hubs = members.groupBy(shared_key).agg(
        F.min("node").alias("other"), F.max("node").alias("last")
    )
    return skew_join_lookup(members, hubs.filter("other <> last"), shared_key).select(
        "node", "other"
    )

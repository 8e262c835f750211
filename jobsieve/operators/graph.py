"""Connected components of employers that share a website domain or parent.

Employers and their attributes form a bipartite graph. Labels start as the
employer's own name and shrink to the smallest name reachable; each round is
two grouped minimums and two joins, all distributed. Rounds stop when no
label changes. Lineage is cut every round when a checkpoint folder is set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsieve.session import cut_lineage

def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, label) with label = smallest node of its component.

    ``nodes`` has column ``node``; ``edges`` has ``node`` and ``attr``: nodes
    sharing an attribute value are linked.
    """
    edges = edges.select("node", "attr").dropDuplicates()
    labels = nodes.select("node", F.col("node").alias("label")).dropDuplicates(["node"])
    # Labels only decrease, so the rounds end; their number follows the
    # longest chain of shared attributes, not the data size.
    while True:
        attr_min = edges.join(labels, "node").groupBy("attr").agg(F.min("label").alias("al"))
        pushed = edges.join(attr_min, "attr").groupBy("node").agg(F.min("al").alias("nl"))
        new = labels.join(pushed, "node", "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("nl"), F.col("label"))).alias("label"))
        new = cut_lineage(new)
        changed = new.join(labels.withColumnRenamed("label", "old"), "node") \
            .where(F.col("label") != F.col("old")).limit(1).count()
        labels = new
        if changed == 0:
            break
    return labels

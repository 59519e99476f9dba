"""Connected components of a graph held as DataFrames of long ids.

Every vertex that has a link starts labelled with the smallest id among itself
and its neighbours. In each round, every edge
offers the smaller of its two ends' labels to both ends and also to the
vertices that those labels name, so whole labelled groups merge at once;
then every vertex takes the label of its label. The rounds therefore grow
with the logarithm of the longest chain, not with its length. Offers are
combined per task before they are shuffled. Each round's labels are
checkpointed to the shared folder, so lineage stays short and a lost
executor costs only the current round. Labels only ever decrease, so a
round changed nothing exactly when the sum of all labels (an exact decimal)
did not move; the loop then ends, and every vertex holds the smallest id of
its component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairprep.workspace import ensure_checkpoint_dir


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``(id, component)``: the smallest vertex id reachable from each vertex.

    ``vertices`` holds column ``id``; ``edges`` holds ``src`` and ``dst``
    (direction is ignored). Ends of edges count as vertices.
    """
    ensure_checkpoint_dir(vertices.sparkSession)
    low, high = F.least("src", "dst"), F.greatest("src", "dst")
    links = edges.select(low.alias("src"), high.alias("dst")).where("src < dst").distinct().checkpoint()
    labels = links.select(F.explode(F.array("src", "dst")).alias("id"), F.col("src").alias("label")).groupBy("id").agg(F.min("label").alias("label")).checkpoint()
    total, settled = _label_sum(labels), None
    while total != settled:
        labels = _next_labels(labels, links).checkpoint()
        total, settled = _label_sum(labels), total
    # The other vertices are components of their own.
    own = vertices.select("id", F.col("id").alias("label")).where("id is not null")
    return labels.unionByName(own).groupBy("id").agg(F.min("label").alias("component"))


def _next_labels(labels: DataFrame, links: DataFrame) -> DataFrame:
    """One round: offers along every link, then the label of each label."""
    of_src = labels.select(F.col("id").alias("src"), F.col("label").alias("src_label"))
    of_dst = labels.select(F.col("id").alias("dst"), F.col("label").alias("dst_label"))
    offers = (
        links.join(of_src, "src")
        .join(of_dst, "dst")
        .where("src_label != dst_label")
        .select(
            F.explode(F.array("src", "dst", "src_label", "dst_label")).alias("id"),
            F.least("src_label", "dst_label").alias("label"),
        )
    )
    nearer = labels.unionByName(offers).groupBy("id").agg(F.min("label").alias("label"))
    of_label = nearer.select(F.col("id").alias("label"), F.col("label").alias("next"))
    return nearer.join(of_label, "label").select("id", F.col("next").alias("label"))


def _label_sum(labels: DataFrame):
    return labels.agg(F.sum(F.col("label").cast("decimal(38,0)"))).first()[0]

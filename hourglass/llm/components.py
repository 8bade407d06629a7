"""Connected components of a link table, by label propagation with shortcuts.

Each pass gives every node the smallest label among itself and its neighbours,
then replaces that label by the label's own label, so long chains halve with
every pass.  Only keyed joins and partial minimums run; neighbour lists are never
gathered, so a node may have any number of links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.llm.common import written


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node, component`` for every node of ``links``; component: its smallest node.

    Links have no direction; repeated links and links of a node to itself are allowed,
    rows with a null end are ignored.  An empty table gives an empty result.
    """
    links = links.where(F.col(a).isNotNull() & F.col(b).isNotNull())
    both = links.select(F.col(a).alias("node"), F.col(b).alias("other")).union(
        links.select(F.col(b).alias("node"), F.col(a).alias("other"))
    )
    both = written(both.distinct(), "components", "links")
    labels = both.groupBy("node").agg(F.least(F.col("node"), F.min("other")).alias("component"))
    labels = written(labels, "components", "labels")
    while True:
        near = (
            both.join(labels.withColumnRenamed("node", "other"), "other")
            .groupBy("node")
            .agg(F.min("component").alias("near"))
        )
        lower = labels.join(near, "node").select(
            "node", "component", F.least("component", "near").alias("lower")
        )
        roots = labels.select(F.col("node").alias("lower"), F.col("component").alias("root"))
        passed = lower.join(roots, "lower").select(
            "node",
            F.least("lower", "root").alias("component"),
            (F.least("lower", "root") < F.col("component")).alias("moved"),
        )
        passed = written(passed, "components", "labels")
        labels = passed.select("node", "component")
        if passed.where("moved").isEmpty():
            return labels

"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hsledger.sources.tables import results_only, written


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); the component is its smallest node.

    Each round, every node takes the smallest label around it and then its
    label's own label, so chains shorten by more than half per round. Rounds end
    when no label changes; each writes its labels to the shared checkpoint folder.
    Only the last ones stay there.
    """
    return results_only(links.sparkSession, lambda: (_labelled(links),), "components")[0]


def _labelled(links: DataFrame) -> DataFrame:
    both = written(links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct(), "links")
    labels = written(both.groupBy("a").agg(F.least("a", F.min("b")).alias("label")).withColumnRenamed("a", "node"), "labels")
    while True:
        near = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near"))
        nearer = labels.join(near, "node").select("node", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        above = labels.select(F.col("node").alias("label"), F.col("label").alias("above"))
        new = written(nearer.join(above, "label", "left").select("node", "old", F.least("label", F.coalesce("above", "label")).alias("label")), "labels")
        labels = new.select("node", "label")
        if new.where("label != old").isEmpty():
            return labels.withColumnRenamed("label", "component")

"""Intermediate tables and connected components shared by the text operators."""

from __future__ import annotations

import gc

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.session import output_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under the shared folder and read back.

    This cuts the lineage and lets several consumers use one computation; the
    files survive the loss of an executor.
    """
    path = output_path(df.sparkSession, name)
    df.write.parquet(path)
    # Spark deletes the shuffle files of earlier steps once the driver has collected their plans.
    gc.collect()
    df.sparkSession.sparkContext._jvm.System.gc()
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, label)`` for every node of ``edges(node, root)``; the label is the smallest node of the component.

    Labels spread along the edges by joins and minima and then jump to the
    label of their label, so long chains shrink by half or more in each round.
    """
    both = stored(
        edges.filter("node <> root").select("node", F.col("root").alias("other"))
        .unionByName(edges.filter("node <> root").select(F.col("root").alias("node"), F.col("node").alias("other")))
        .distinct(),
        "component_edges",
    )
    labels = stored(
        both.groupBy("node").agg(F.min("other").alias("label"))
        .select("node", F.least("node", "label").alias("label")),
        "component_labels",
    )
    while True:
        around = both.join(labels.withColumnRenamed("node", "other"), "other").groupBy("node").agg(F.min("label").alias("near"))
        spread = labels.join(around, "node").select("node", F.col("label").alias("was"), F.least("label", "near").alias("label"))
        jump = labels.select(F.col("node").alias("label"), F.col("label").alias("further"))
        now = stored(
            spread.join(jump, "label", "left")
            .select("node", "was", F.least("label", F.coalesce("further", "label")).alias("label")),
            "component_labels",
        )
        labels = now.select("node", "label")
        if now.filter("was <> label").isEmpty():
            return labels

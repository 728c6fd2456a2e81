"""Connected components of a table of links, for groups of any size and chains of any length."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repolens.session import stored


def contract(labels: DataFrame, links: DataFrame) -> DataFrame:
    """Merges the groups of ``labels`` (id, label) that ``links`` (a, b: labels) join. A merged group takes
    its smallest label.

    In each pass every label moves to the smallest one linked with it, and on to where that one moves, and the links
    follow. Links that have become loops go, so passes are few and the work shrinks. Every pass is stored.
    """
    links = stored(links.where("a != b"))
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        moves = both.groupBy(F.col("a").alias("old")).agg(F.least("old", F.min("b")).alias("new"))
        onward = moves.select(F.col("old").alias("new"), F.col("new").alias("next"))
        moves = stored(moves.join(onward, "new").select("old", F.col("next").alias("new")))

        def moved(rows: DataFrame, column: str, moves: DataFrame = moves) -> DataFrame:
            return rows.join(moves, F.col(column) == F.col("old"), "left").withColumn(column, F.coalesce("new", column)).drop("old", "new")

        labels = stored(moved(labels, "label"))
        links = stored(moved(moved(links, "a"), "b").where("a != b").distinct())
    return labels

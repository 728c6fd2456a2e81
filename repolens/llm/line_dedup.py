"""Removes passages of several lines that an earlier document, or the same one, has.

Every window of consecutive lines is hashed, the first place of each repeated hash is
found over the whole corpus, and the lines that later occurrences cover are merged into
runs and removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_repeated_lines(docs: DataFrame, row_id: str = "doc_id", text: str = "text", window: int = 3) -> DataFrame:
    """Documents without the lines of windows that occur earlier: in a smaller id, or further
    up. Adds ``lines_removed``; a column of that name is replaced.

    A window is ``window`` consecutive lines of one document, compared exactly. Windows of
    blank lines don't count, and documents with fewer lines have none. Windows are judged on the
    input, so an occurrence counts even where its own lines go. A null text stays null. Rows
    equal in id and text count as one document: all keep what the first keeps. Null ids sort first.
    """
    rows = docs.drop("lines_removed").withColumns(
        {"_id": F.col(row_id), "_text": F.xxhash64(text), "_lines": F.split(text, "\n", -1)}
    )
    hashes = F.transform(
        F.sequence(F.lit(1), F.size("_lines") - (window - 1)),
        lambda at: F.when(
            F.exists(F.slice("_lines", at, window), lambda line: F.trim(line) != ""),
            F.struct(at.alias("at"), F.xxhash64(F.slice("_lines", at, window)).alias("h"), F.hash(F.slice("_lines", at, window)).alias("g")),
        ),
    )
    windows = (
        rows.where(F.size("_lines") >= window)
        .select("_id", "_text", F.explode(hashes).alias("w"))
        .where("w IS NOT NULL")
        .select("w.h", "w.g", F.struct("_id", "_text", "w.at").alias("place"))
    )
    first = windows.groupBy("h", "g").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    repeats = (
        windows.join(first, ["h", "g"])
        .where("place > first")
        .groupBy(F.col("place._id").alias("_id2"), F.col("place._text").alias("_text2"))
        .agg(F.sort_array(F.collect_set("place.at")).alias("_at"))
    )

    # Windows that touch or overlap make one run of covered lines.
    at = F.col("_at")
    starts = F.filter(at, lambda x, i: (i == 0) | (F.get(at, i - 1) < x - window))
    stops = F.filter(at, lambda x, i: (i == F.size(at) - 1) | (F.get(at, i + 1) > x + window))
    runs = repeats.select("_id2", "_text2", starts.alias("_starts"), F.transform(stops, lambda x: x + (window - 1)).alias("_stops"))

    def kept(i):
        """The lines between run i - 1 and run i."""
        begin = F.when(i > 0, F.get("_stops", i - 1)).otherwise(0) + 1
        return F.slice("_lines", begin, F.coalesce(F.get("_starts", i), F.size("_lines") + 1) - begin)

    left = F.flatten(F.transform(F.sequence(F.lit(0), F.size("_starts")), kept))
    return (
        rows.join(runs, F.col("_id").eqNullSafe(F.col("_id2")) & (F.col("_text") == F.col("_text2")), "left")
        .withColumn("_left", F.when(F.col("_starts").isNotNull(), left))
        .withColumn("lines_removed", F.when(F.col("_left").isNotNull(), F.size("_lines") - F.size("_left")).otherwise(0))
        .withColumn(text, F.when(F.col("_left").isNotNull(), F.array_join("_left", "\n")).otherwise(F.col(text)))
        .select(*[c for c in docs.columns if c != "lines_removed"], "lines_removed")
    )

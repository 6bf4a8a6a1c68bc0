"""Losses of the producer connection and the numbers around them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillet.functions.text import parse_long, tokens


def edge_numbers(lines: DataFrame) -> DataFrame:
    """The first and last valid number of each connection; lines that a drop may have cut short are left out."""
    valid = F.filter(F.transform(tokens(F.col("line")), parse_long), lambda n: n.isNotNull())
    numbers = lines.where("ended").select("conn_id", "line_no", valid.alias("numbers")).where(F.size("numbers") > 0)
    return numbers.select(
        "conn_id", "line_no", F.get("numbers", F.lit(0)).alias("first"), F.element_at("numbers", -1).alias("last")
    ).groupBy("conn_id").agg(F.min_by("first", "line_no").alias("first_number"), F.max_by("last", "line_no").alias("last_number"))


def feed_outages(connections: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per connection that its run tried to replace, whether or not it succeeded.

    `connections` has conn_id, run_id, opened_at, closed_at and ended; an attempt that ended as
    'refused' never was a connection. `lines` is `sockets.socket_lines`. Columns: conn_id, run_id,
    down_at, up_at (null if no later attempt connected), n_refused, and last_number and next_number,
    the valid numbers right before and after the loss (null if there is none).

    Lines shrink to two numbers per connection before the windows, which see one row per attempt.
    """
    refused = F.col("ended").eqNullSafe("refused")
    attempts = Window.partitionBy("run_id").orderBy("opened_at", "conn_id")
    upto = attempts.rowsBetween(Window.unboundedPreceding, 0)
    later = attempts.rowsBetween(1, Window.unboundedFollowing)
    placed = connections.join(edge_numbers(lines), "conn_id", "left").withColumn("refused_so_far", F.count_if(refused).over(upto))
    connected = F.when(~refused, F.struct("opened_at", "refused_so_far"))
    return (
        placed.select(
            "conn_id", "run_id", F.col("closed_at").alias("down_at"), refused.alias("refused"), "refused_so_far",
            F.first(connected, ignorenulls=True).over(later).alias("next"),
            F.last("refused_so_far").over(later).alias("refused_in_all"),
            F.last("last_number", ignorenulls=True).over(upto).alias("last_number"),
            F.first("first_number", ignorenulls=True).over(later).alias("next_number"),
        )
        # The last attempt of a run has no later one to count to.
        .where(~F.col("refused") & F.col("refused_in_all").isNotNull())
        .select(
            "conn_id", "run_id", "down_at", F.col("next.opened_at").alias("up_at"),
            (F.coalesce("next.refused_so_far", "refused_in_all") - F.col("refused_so_far")).alias("n_refused"),
            "last_number", "next_number",
        )
    )

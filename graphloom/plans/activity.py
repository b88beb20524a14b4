"""What accounts did and when: visits with the home of the time, edge volumes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.functions.ordering import aggregation_tasks
from graphloom.operators.as_of import as_of_join
from graphloom.sources.tables import read_table


def visits_with_home_city(spark: SparkSession, folder: str) -> DataFrame:
    """Every visit with the city where the account lived on that day, and
    since when.  Moves to unknown cities don't count."""
    cities = read_table(spark, folder, "nodes_city").select(F.col("id").alias("home_city"))
    moves = read_table(spark, folder, "edges_lives_in").select(
        "source", F.col("target").alias("home_city"), F.col("since").alias("home_since")).join(cities, "home_city", "left_semi")
    visits = read_table(spark, folder, "edges_attended")
    dated = visits.withColumn("__gl_day", F.to_date("attended_at"))
    return as_of_join(dated, moves, "source", "__gl_day", "home_since", ["home_city"]).drop("__gl_day")


def edge_volume_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Edges and distinct sources per type, day and channel, with subtotals.

    ``level`` is the number of columns grouped by, which tells the subtotal
    of a type from its edges without a day.  Rows are counted once per source
    first, so all levels together read far fewer rows than there are edges.
    The number of tasks follows the size of the tables, so what one task has
    to remember stays the same as they grow."""
    days = {"follows": "created_at", "lives_in": "since", "attended": "attended_at"}
    edges = None
    for kind, day in days.items():
        rows = read_table(spark, folder, f"edges_{kind}")
        channel = F.col("channel") if "channel" in rows.columns and kind == "follows" else F.lit(None).cast("string")
        rows = rows.select(F.lit(kind).alias("edge_type"), F.to_date(day).alias("day"), channel.alias("channel"), "source")
        edges = rows if edges is None else edges.unionByName(rows)
    tasks = aggregation_tasks(edges)
    columns = ["edge_type", "day", "channel"]
    per_source = edges.repartition(tasks, *columns, "source").groupBy(*columns, "source").agg(F.count(F.lit(1)).alias("n"))
    levels = F.explode(F.array(*[
        F.struct(F.lit(k).alias("level"), *[(F.col(c) if i < k else F.lit(None).cast(edges.schema[c].dataType)).alias(c)
                                            for i, c in enumerate(columns)])
        for k in range(len(columns) + 1)]))
    group = ["level", *columns]
    counted = per_source.select(levels.alias("g"), "source", "n").select("g.*", "source", "n").repartition(
        2 * tasks, *group, "source").groupBy(*group, "source").agg(F.sum("n").alias("n"))
    return counted.groupBy(*group).agg(F.sum("n").alias("edges"), F.count("source").alias("sources")).select(
        *group, "edges", "sources")

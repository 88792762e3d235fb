"""Shards by a consistent-hash ring with virtual nodes and bounded loads.

Every shard owns many points of a ring. A document goes to the next shard
clockwise from its own point, and if that shard is full, on to the next one
with room. Without ``slack`` all shards fill exactly, so their row counts differ
by one at most; with some slack a change of the shard count moves fewer rows.

Only row counts of ring sections decide how full a shard gets. There are
``shards * nodes`` sections at any table size, so one small ordered fold places
them, and each document then finds its place by its rank within its section.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tradelens.llm.tables import stored


def ring(spark, shards: int, nodes: int, points: int) -> DataFrame:
    """Every ``point`` of the ring with the ``section`` it lies in, and at a section's end its ``shard``."""
    ends = (spark.range(shards).withColumn("node", F.explode(F.sequence(F.lit(1), F.lit(nodes))))
            .groupBy(F.pmod(F.xxhash64(F.lit("node"), "id", "node"), F.lit(points)).alias("point"))
            .agg(F.min("id").cast("int").alias("shard")))
    earlier = Window.orderBy("point").rowsBetween(Window.unboundedPreceding, -1)
    return (spark.range(points).withColumnRenamed("id", "point").join(ends, "point", "left")
            .withColumn("passed", F.count("shard").over(earlier))
            # Beyond the last end the ring closes at the first section.
            .withColumn("section", (F.col("passed") % F.count("shard").over(Window.partitionBy())).cast("int"))
            .select("point", "section", "shard"))


def fill(sections: DataFrame, shards: int, slack: float) -> DataFrame:
    """Place each section's rows, in clockwise order, on the first shards with room.

    Returns runs of rows: ``section``, ``first`` (rank within the section), ``n``,
    ``shard`` and ``slot`` of the first row in that shard.
    """
    ordered = sections.agg(F.array_sort(F.collect_list(F.struct("section", "shard", "n"))).alias("ring"))
    total = F.aggregate("ring", F.lit(0).cast("long"), lambda sum_, s: sum_ + s["n"])
    owners = F.transform("ring", lambda s: s["shard"])
    spare = F.ceil(total * slack / shards).cast("long")
    room = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)),
                       lambda i: F.floor(total / shards) + (i < total % shards).cast("long") + spare)
    # Shards in the order in which they come clockwise from each section.
    sections = ordered.select(total.alias("total"), room.alias("room"), F.transform("ring", lambda s: F.struct(
        s["section"].alias("section"), s["n"].alias("n"), F.array_distinct(F.concat(
            F.slice(owners, s["section"] + 1, F.size(owners)), owners,
            F.sequence(F.lit(0), F.lit(shards - 1)))).alias("order"))).alias("ring"))
    run = "array<struct<section:int,first:bigint,n:bigint,shard:int,slot:bigint>>"

    def place(state, section):
        def take(at, shard):
            here = F.least(at["left"], F.col("room")[shard] - at["loads"][shard])
            return F.when(here <= 0, at).otherwise(F.struct(
                (at["left"] - here).alias("left"),
                F.transform(at["loads"], lambda load, i: F.when(i == shard, load + here).otherwise(load)).alias("loads"),
                F.concat(at["runs"], F.array(F.struct(
                    section["section"].alias("section"), (section["n"] - at["left"]).alias("first"), here.alias("n"),
                    shard.alias("shard"), at["loads"][shard].alias("slot")))).alias("runs")))

        start = F.struct(section["n"].alias("left"), state["loads"].alias("loads"), state["runs"].alias("runs"))
        return F.aggregate(section["order"], start, take)

    empty = F.struct(F.lit(0).cast("long").alias("left"), F.transform("room", lambda r: r * 0).alias("loads"),
                     F.array().cast(run).alias("runs"))
    return sections.select(F.inline(F.aggregate("ring", empty, place)["runs"]))


def assign_shards(docs: DataFrame, shards: int = 40, nodes: int = 64, slack: float = 0.0, points: int = 1 << 16) -> DataFrame:
    """Add ``shard`` and ``slot`` (gapless from 0 in each shard) to every row of ``docs``.

    ``docs`` needs ``doc_id``; its other columns stay, but for any named
    ``shard`` or ``slot``, which are replaced. Rows take their place on the ring from a hash of the
    doc_id, so texts play no part; only rows without a doc_id are spread by their other columns. Repeated rows
    have the same place and take slots side by side. An empty table gives no rows.

    ``points`` bounds the rows that are ranked together to about one in so many.
    """
    given = [F.col(f"`{name}`") for name in docs.drop("shard", "slot").columns]
    others = [F.col(f"`{f.name}`") for f in docs.drop("doc_id", "shard", "slot").schema if "map<" not in f.dataType.simpleString()]
    place = F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id")).otherwise(F.xxhash64(F.lit("none"), *others))
    # The given columns travel in one, so none of their names can clash.
    rows = docs.select(F.pmod(place, F.lit(points)).alias("_point"), F.struct(*given).alias("row"))
    counts = rows.groupBy(F.col("_point").alias("point")).agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("section").orderBy("point").rowsBetween(Window.unboundedPreceding, -1)
    located = stored(ring(docs.sparkSession, shards, nodes, points).join(counts, "point", "left").fillna(0, ["n"])
                     .withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))), "ring")
    sections = located.groupBy("section").agg(F.max("shard").alias("shard"), F.sum("n").alias("n"))
    runs = stored(fill(sections, shards, slack), "runs").groupBy("section").agg(
        F.array_sort(F.collect_list(F.struct("first", "shard", "slot"))).alias("_runs"))
    # One row per point of the ring, whatever the size of the table.
    places = located.filter("n > 0").join(runs, "section").select(F.col("point").alias("_point"), F.col("before").alias("_before"), "_runs")
    ranked = rows.withColumn("_rank", F.row_number().over(Window.partitionBy("_point").orderBy("row.doc_id")))
    placed = (ranked.join(F.broadcast(places), "_point").withColumn("_rank", F.col("_before") + F.col("_rank") - 1)
              .withColumn("_run", F.element_at(F.filter("_runs", lambda run: run["first"] <= F.col("_rank")), -1)))
    return placed.select("row.*", F.col("_run.shard").alias("shard"),
                         (F.col("_run.slot") + F.col("_rank") - F.col("_run.first")).alias("slot"))

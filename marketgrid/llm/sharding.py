"""Sharding by a consistent-hash ring with virtual nodes and bounded loads.

Every row hashes to a cell of the ring and belongs to the shard of the next virtual node
clockwise. Shards have room for equal numbers of rows, at most one apart. Rows beyond a
shard's room go on clockwise to the next shard with room left, so only these rows move.

Rows are counted per cell first. Where overflowing rows go is settled on these counts, whose
number is fixed, and rows then find their place by their rank in a cell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

CELLS = 1 << 14
VIRTUAL_NODES = 128


def ring(spark: SparkSession, shards: int, virtual_nodes: int = VIRTUAL_NODES, cells: int = CELLS) -> DataFrame:
    """Shard of every cell: that of the next virtual node clockwise. The table has ``cells`` rows."""
    nodes = spark.range(shards * virtual_nodes).select((F.col("id") % shards).cast("int").alias("shard"), F.pmod(F.xxhash64(F.lit("node"), "id"), F.lit(cells)).alias("cell"))
    at = nodes.groupBy("cell").agg(F.min("shard").alias("node"))
    backwards = Window.orderBy(F.desc("cell")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.orderBy("cell").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return spark.range(cells).withColumnRenamed("id", "cell").join(at, "cell", "left").select(
        F.col("cell").cast("int").alias("cell"),
        F.coalesce(F.last("node", ignorenulls=True).over(backwards), F.first("node", ignorenulls=True).over(whole)).alias("home"),
    )


def _moves(cells: DataFrame, shards: int) -> DataFrame:
    """Where the overflow of each cell goes: runs of its rows, each with a shard and the first slot there.

    Folds over the cells that overflow, in ring order. Each one passes the shards in the order
    in which they follow clockwise and fills what room they have.
    """
    start = F.struct(F.col("used").alias("used"), F.array().cast("array<struct<cell:int,skip:bigint,n:bigint,shard:int,slot:bigint>>").alias("runs"), F.lit(0).cast("bigint").alias("left"), F.lit(0).cast("bigint").alias("skip"))

    def pour(state, cell):
        def into(s, shard):
            room = F.element_at(F.col("room"), shard + 1) - F.element_at(s.used, shard + 1)
            n = F.least(s.left, room)
            run = F.struct(cell.cell.alias("cell"), s.skip.alias("skip"), n.alias("n"), shard.alias("shard"), F.element_at(s.used, shard + 1).alias("slot"))
            used = F.transform(s.used, lambda u, i: F.when(i == shard, u + n).otherwise(u))
            return F.when(n > 0, F.struct(used.alias("used"), F.concat(s.runs, F.array(run)).alias("runs"), (s.left - n).alias("left"), (s.skip + n).alias("skip"))).otherwise(s)

        return F.aggregate(cell["order"], F.struct(state.used.alias("used"), state.runs.alias("runs"), cell["over"].alias("left"), cell.kept.alias("skip")), into)

    return cells.select(F.inline(F.aggregate("overflow", start, pour).runs))


def assign_shards(rows: DataFrame, key: list[str], shards: int, virtual_nodes: int = VIRTUAL_NODES, cells: int = CELLS) -> DataFrame:
    """One row per input row with ``key``, ``home``, ``shard`` and ``slot``; slots of a shard run from 0 without gaps.

    ``key`` names the columns that decide a row's place on the ring. Rows equal in all of them
    are counted before they are shuffled, and interchangeable. Nulls are values like any other.
    An empty table gives an empty result.
    """
    spark = rows.sparkSession
    homes = F.broadcast(ring(spark, shards, virtual_nodes, cells).checkpoint())  # of fixed size
    cell = F.pmod(F.xxhash64(F.lit("row"), *key), F.lit(cells)).cast("int")
    groups = rows.select(*key).groupBy(*key).agg(F.count("*").alias("_n")).withColumn("_cell", cell)
    loads = groups.groupBy(F.col("_cell").alias("cell")).agg(F.sum("_n").alias("n")).join(homes, "cell")
    loads = loads.withColumn("before", F.sum("n").over(Window.partitionBy("home").orderBy("cell")) - F.col("n")).checkpoint()

    total = loads.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("total"))
    room = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: F.floor(F.col("total") / shards) + (s < F.col("total") % shards).cast("bigint"))
    totals = total.select(room.alias("room"))
    kept = F.greatest(F.lit(0), F.least(F.col("n"), F.element_at("room", F.col("home") + 1) - F.col("before")))
    placed = loads.join(F.broadcast(totals)).withColumn("kept", kept)

    # Shards in clockwise order from each overflowing cell on, by their first virtual node there.
    nodes = homes.groupBy("home").agg(F.sort_array(F.collect_list("cell")).alias("at"))
    nodes = nodes.agg(F.collect_list(F.struct("home", "at")).alias("nodes"))
    distance = lambda node: F.coalesce(F.array_min(F.filter(node.at, lambda c: c > F.col("cell"))) - F.col("cell"), F.array_min(node.at) + cells - F.col("cell"))
    order = F.transform(F.array_sort(F.transform("nodes", lambda node: F.struct(distance(node).alias("d"), node.home.alias("shard")))), lambda x: x.shard)
    over = placed.where("kept < n").join(F.broadcast(nodes)).select(F.struct("cell", (F.col("n") - F.col("kept")).alias("over"), "kept", order.alias("order")).alias("o"))
    used = placed.groupBy("home").agg(F.sum("kept").alias("kept")).agg(F.map_from_entries(F.collect_list(F.struct("home", "kept"))).alias("kept"))
    state = over.agg(F.array_sort(F.collect_list("o")).alias("overflow")).join(totals).join(used)
    state = state.withColumn("used", F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: F.coalesce(F.element_at("kept", s), F.lit(0).cast("bigint"))))
    moved = _moves(state, shards)

    stays = placed.where("kept > 0").select("cell", F.lit(0).cast("bigint").alias("skip"), F.col("kept").alias("n"), F.col("home").alias("shard"), F.col("before").alias("slot"))
    runs = stays.unionByName(moved).groupBy("cell").agg(F.collect_list(F.struct("skip", "n", "shard", "slot")).alias("runs")).join(homes, "cell")
    runs = runs.select(F.col("cell").alias("_cell"), "home", "runs").checkpoint()

    rank = F.sum("_n").over(Window.partitionBy("_cell").orderBy(*key)) - F.col("_n")
    ranked = groups.withColumn("_first", rank).join(F.broadcast(runs), "_cell")  # one row a cell
    every = ranked.select(*key, "home", "runs", F.explode(F.sequence(F.col("_first"), F.col("_first") + F.col("_n") - 1)).alias("_rank"))
    run = F.filter("runs", lambda r: (r.skip <= F.col("_rank")) & (F.col("_rank") < r.skip + r.n))[0]
    return every.withColumn("_run", run).select(*key, "home", F.col("_run.shard").alias("shard"), (F.col("_run.slot") + F.col("_rank") - F.col("_run.skip")).alias("slot"))

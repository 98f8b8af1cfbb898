"""Dealing rows to shards by a consistent-hash ring with bounded loads.

Every shard stands at many places of a ring. A key hashes to a cell of the
ring and belongs to the shard that comes next clockwise, as long as that
shard has room; keys beyond a shard's room continue clockwise to the next
shard that still has some. Room is shared out so that shard sizes differ by
one row at most. When shards are added or rows change, a key moves only if
its stretch of the ring changes hands or lies at the edge of a full shard.

How many rows each shard keeps and where the others go is worked out on the
row counts of the ring's cells. Their number is fixed, so that part is as
small for a huge table as for a tiny one; the rows themselves are shuffled
once, by cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

CELLS = 8192
PLACES_PER_SHARD = 100


def ring(spark: SparkSession, shards: int, places: int = PLACES_PER_SHARD, cells: int = CELLS) -> DataFrame:
    """The shard that owns each cell: the one whose place comes next clockwise.

    The first place of each shard is evenly spaced, so every shard owns a cell.
    """
    if not 1 <= shards <= cells:
        raise ValueError(f"a ring of {cells} cells can't hold {shards} shards")
    place = spark.range(shards * places).select(
        (F.col("id") % shards).cast("int").alias("shard"),
        F.floor(F.col("id") / shards).alias("copy"),
    )
    hashed = F.pmod(F.xxhash64("copy", "shard"), F.lit(cells))
    evenly = F.floor(F.col("shard") * F.lit(cells) / shards)
    taken = (
        place.select(F.when(F.col("copy") == 0, evenly).otherwise(hashed).alias("cell"), "copy", "shard")
        .groupBy("cell")
        .agg(F.min(F.struct("copy", "shard"))["shard"].alias("placed"))
    )
    onward = Window.orderBy("cell").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    start = Window.orderBy("cell").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    owner = F.coalesce(F.first("placed", ignorenulls=True).over(onward), F.first("placed", ignorenulls=True).over(start))
    return spark.range(cells).withColumnRenamed("id", "cell").join(taken, "cell", "left").select("cell", owner.alias("owner"))


def _room(shard: Column, total: Column, shards: int) -> Column:
    """Rows a shard may hold: an equal share, the first shards taking one of the remainder each."""
    return F.floor(total / shards) + F.when(shard < total % shards, 1).otherwise(0)


def _moves(cells: DataFrame, shards: int) -> DataFrame:
    """Where rows without room at home go: from which of them on, in ring order, which shard.

    Goes round the ring twice with the rows still waiting: each cell's
    owner takes as many as it has room for. The second round places those
    that reach the end of the first.
    """
    line = F.array_sort(F.collect_list(F.struct("cell", "owner", "kept", "over", "total")))
    kept_by = lambda shard: F.aggregate("line", F.lit(0).cast("long"), lambda sum_, c: sum_ + F.when(c["owner"] == shard, c["kept"]).otherwise(0))
    free = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: _room(s, F.col("line")[0]["total"], shards) - kept_by(s))
    again = F.transform("line", lambda c: c.withField("over", F.lit(0).cast("long")))
    zero = F.lit(0).cast("long")
    start = F.struct(
        zero.alias("waiting"), zero.alias("placed"), F.col("free"),
        F.array().cast("array<struct<rank:bigint,shard:int>>").alias("moves"),
    )

    def step(state: Column, cell: Column) -> Column:
        waiting = state["waiting"] + cell["over"]
        taken = F.least(waiting, F.element_at(state["free"], cell["owner"] + 1))
        move = F.array(F.struct(state["placed"].alias("rank"), cell["owner"].alias("shard")))
        after = F.struct(
            (waiting - taken).alias("waiting"),
            (state["placed"] + taken).alias("placed"),
            F.transform(state["free"], lambda room, shard: F.when(shard == cell["owner"], room - taken).otherwise(room)).alias("free"),
            F.concat(state["moves"], move).alias("moves"),
        )
        return F.when(taken > 0, after).otherwise(state.withField("waiting", waiting))

    laps = cells.agg(line.alias("line")).select("line", free.alias("free"))
    return laps.select(F.explode(F.aggregate(F.concat("line", again), start, step)["moves"]).alias("move")).select("move.*")


def _stretches(counts: DataFrame, owners: DataFrame, shards: int) -> DataFrame:
    """For each cell, which of its rows go to which shard, and to which slots there."""
    everywhere, in_shard, in_ring = Window.partitionBy(), Window.partitionBy("owner").orderBy("cell"), Window.orderBy("cell")
    n = F.coalesce("n", F.lit(0))
    cells = owners.join(counts, "cell", "left").select("cell", "owner", n.alias("n"), F.sum(n).over(everywhere).alias("total"))
    before = F.sum("n").over(in_shard) - F.col("n")
    kept = F.greatest(F.lit(0), F.least("n", _room(F.col("owner"), F.col("total"), shards) - before))
    cells = cells.withColumn("kept", kept).withColumn("over", F.col("n") - F.col("kept"))
    cells = cells.withColumn("rank", F.sum("over").over(in_ring) - F.col("over"))
    home = cells.select("cell", F.lit(0).cast("long").alias("low"), F.col("kept").alias("high"), F.col("owner").alias("shard"), F.lit(False).alias("moved"))

    source = F.struct("cell", "rank", "kept")
    leaving = cells.filter("over > 0").select("rank", (F.col("rank") + F.col("over")).alias("end"), source.alias("source"), F.lit(None).cast("int").alias("shard"))
    arriving = _moves(cells, shards).select("rank", F.lit(None).cast("long").alias("end"), F.lit(None).cast(leaving.schema["source"].dataType).alias("source"), "shard")
    order = Window.orderBy("rank", F.col("shard").isNotNull())
    last = lambda name: F.last(name, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    end = F.coalesce(F.lead("rank").over(order), last("end"))
    parts = leaving.unionByName(arriving).select("rank", end.alias("end"), last("source").alias("source"), last("shard").alias("shard")).filter("end > rank")
    low = F.col("source.kept") + F.col("rank") - F.col("source.rank")
    moved = parts.select("source.cell", low.alias("low"), (low + F.col("end") - F.col("rank")).alias("high"), "shard", F.lit(True).alias("moved"))

    size = F.col("high") - F.col("low")
    filled = Window.partitionBy("shard").orderBy("moved", "cell", "low")
    return home.unionByName(moved).filter("high > low").withColumn("first_slot", F.sum(size).over(filled) - size)


def assign(rows: DataFrame, shards: int, key: str, order: list[str] | None = None) -> DataFrame:
    """Add ``shard`` and ``slot`` (gapless from 0 in each shard) to every row.

    Rows without a key share one cell, as do repeated keys; they get slots
    of their own. ``order`` names columns that tell such rows apart, so that
    a repeated task deals them alike.
    """
    celled = rows.withColumn("_cell", F.pmod(F.xxhash64(key), F.lit(CELLS)))
    counts = celled.groupBy(F.col("_cell").alias("cell")).agg(F.count("*").alias("n"))
    stretches = _stretches(counts, ring(rows.sparkSession, shards), shards)
    placed = stretches.select(F.col("cell").alias("_cell"), F.col("low").alias("_low"), F.col("high").alias("_high"), "shard", F.col("first_slot").alias("_first"))
    nth = F.row_number().over(Window.partitionBy("_cell").orderBy(key, *(order or []))) - 1
    here = (F.col("_nth") >= F.col("_low")) & (F.col("_nth") < F.col("_high"))
    # The ring's size bounds this side: a stretch for each cell, and one for each move.
    joined = celled.withColumn("_nth", nth).join(F.broadcast(placed), "_cell").filter(here)
    return joined.withColumn("slot", F.col("_first") + F.col("_nth") - F.col("_low")).drop("_cell", "_nth", "_low", "_high", "_first")


def shard_documents(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Deal documents to shards of equal row counts: key, size, text checksum, shard and slot.

    A document's size is its text's UTF-8 bytes (none for a null text) and 8 for its key.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    sized = docs.select(key, (F.octet_length(content) + 8).cast("long").alias("size"), F.crc32(content.cast("binary")).alias("text_crc32"))
    return assign(sized, shards, key, ["size", "text_crc32"])

"""Training shards of even size that keep linked documents together.

Balanced label propagation: every document starts in a shard given by a hash of
its id. In each step a link group (here: documents with one text) asks to gather
in the shard where most of its members are, and each shard accepts as many
documents as its quota leaves room for; unlinked documents make way for them. A
last pass over the order (shard, group, id) levels what is left, so that shard
sizes differ by one at most and only groups at a border are cut.

All steps are DataFrame operations on narrow rows; texts are read once. Requests
and quotas are sums by shard, and which documents of a group move is decided by
a hash, so neither a shard nor a large group is ever gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bankpulse.llm.components import connected_components
from bankpulse.llm.store import store
from bankpulse.sources.tables import read_table

SHARDS = 40
STEPS = 3


def _share(salt: int) -> Column:
    """A number in [0, 1) that a document keeps within one step."""
    return F.pmod(F.xxhash64("row_hash", F.lit(salt)), F.lit(1 << 30)) / (1 << 30)


def _propagate(rows: DataFrame, shards: int, step: int) -> DataFrame:
    """One step: groups gather where most members are, as far as quotas allow; then loose documents level the shards."""
    linked = rows.filter("grouped")
    by_shard = linked.groupBy("link", "shard").agg(F.count("*").alias("members"))
    wishes = by_shard.groupBy("link").agg(F.max_by("shard", F.struct("members", F.xxhash64("link", "shard"))).alias("wish"))
    asked = rows.join(wishes, "link", "left").withColumn("wish", F.when(F.col("grouped"), F.col("wish")).otherwise(F.col("shard")))

    quota = rows.agg((F.count("*") / shards).alias("quota"))
    wanting = asked.filter("wish <> shard").groupBy(F.col("wish").alias("to")).agg(F.count("*").alias("asking"))
    settled = asked.filter("grouped AND wish = shard").groupBy(F.col("shard").alias("to")).agg(F.count("*").alias("held"))
    room = wanting.join(settled, "to", "left").join(F.broadcast(quota)).select(
        "to", (F.greatest(F.col("quota") - F.coalesce("held", F.lit(0)), F.lit(0)) / F.col("asking")).alias("accepted")
    )
    moved = asked.join(F.broadcast(room), asked["wish"] == room["to"], "left").withColumn(
        "shard", F.when((F.col("wish") != F.col("shard")) & (_share(step) < F.col("accepted")), F.col("wish")).otherwise(F.col("shard"))
    )
    return moved.select("row_hash", "key", "size", "text_crc32", "link", "grouped", "shard")


def _level(rows: DataFrame, shards: int, step: int) -> DataFrame:
    """Loose documents leave shards above the quota for those below it."""
    loads = rows.groupBy("shard").agg(F.count("*").alias("load"), F.count(F.when(~F.col("grouped"), 1)).alias("loose"))
    everywhere = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # One row a shard.
    every = rows.sparkSession.range(shards).select(F.col("id").cast("int").alias("shard")).join(loads, "shard", "left").fillna(0)
    flows = every.withColumn("over", F.col("load") - F.sum("load").over(everywhere) / shards).withColumn(
        "leave", F.when(F.col("loose") > 0, F.least(F.greatest("over", F.lit(0)), "loose") / F.col("loose")).otherwise(0.0)
    )
    free = F.greatest(-F.col("over"), F.lit(0))
    upto = F.sum(free).over(Window.orderBy("shard")) / F.greatest(F.sum(free).over(everywhere), F.lit(1e-9))
    places = flows.withColumn("upto", upto).agg(F.array_sort(F.collect_list(F.struct("upto", "shard", free.alias("free")))).alias("places"))
    leaving = flows.select("shard", "leave").join(places)
    joined = rows.join(F.broadcast(leaving), "shard")
    leaves = ~F.col("grouped") & (_share(500 + step) < F.col("leave"))
    target = F.try_element_at(F.filter("places", lambda p: (p["free"] > 0) & (p["upto"] >= _share(1000 + step))), F.lit(1))["shard"]
    return joined.withColumn("shard", F.when(leaves, F.coalesce(target, F.col("shard"))).otherwise(F.col("shard"))).drop("leave", "places")


def assign_shards(
    documents: DataFrame, shards: int = SHARDS, key: str = "doc_id", text: str = "text",
    link: str | None = None, edges: DataFrame | None = None, steps: int = STEPS,
) -> DataFrame:
    """Put every row into a shard: (key, size, text_crc32, shard, slot).

    Shards hold equal numbers of rows, one more or less at most. Rows with equal
    values of ``link`` (equal texts, if not given) are kept together where sizes
    allow. ``edges`` (a, b) link documents by key instead: what they connect, directly
    or over others, is one group. ``size`` is the UTF-8 length plus 16; slots number a shard's rows from
    0 without gaps. Null and empty texts, null keys and repeated rows take a place
    like any row; rows with a null link are unlinked. An empty table stays empty.
    """
    if edges is not None:
        groups = connected_components(edges.select(F.col("a").cast("long"), F.col("b").cast("long")))
        documents = documents.select(key, text).join(groups.select(F.col("node").alias(key), F.col("component").alias("_group")), key, "left")
        link = "_group"
    body = F.coalesce(F.col(text), F.lit(""))
    tie = F.xxhash64(body, F.lit(1)) if link is None else F.when(F.col(link).isNotNull(), F.xxhash64(F.col(link)))
    rows = documents.select(
        F.col(key).alias("key"),
        (F.octet_length(body) + 16).cast("long").alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"),
        tie.alias("link"),
    )
    rows = store(rows.withColumn("row_hash", F.xxhash64("key", "link", F.monotonically_increasing_id())), "rows")
    groups = rows.filter("link IS NOT NULL").groupBy("link").agg(F.count("*").alias("n")).filter("n > 1").select("link", F.lit(True).alias("grouped"))
    rows = rows.join(groups, "link", "left").select(
        "row_hash", "key", "size", "text_crc32", "link", F.coalesce("grouped", F.lit(False)).alias("grouped"),
        F.pmod("row_hash", F.lit(shards)).cast("int").alias("shard"),
    )
    for step in range(steps):
        rows = store(_level(_propagate(rows, shards, step), shards, step), "step")
    return _number(rows, shards).withColumnRenamed("key", key)


def _number(rows: DataFrame, shards: int) -> DataFrame:
    """Cut the order (shard, group, id) into equal parts and number the rows of each."""
    order = ["shard", F.when(F.col("grouped"), F.col("link")), "key", "row_hash"]
    # The id counts a partition's rows from 0 below bit 33 and holds the partition above.
    ordered = store(rows.orderBy(*order).withColumn("place", F.monotonically_increasing_id()), "ordered")
    part, row = F.shiftright("place", 33), F.col("place").bitwiseAND((1 << 33) - 1)
    sizes = ordered.groupBy(part.alias("part")).agg(F.count("*").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("n").over(Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    # One row for each partition of the sort.
    bases = sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"), total.alias("total"))
    ranked = ordered.withColumn("part", part).withColumn("row", row).join(F.broadcast(bases), "part").withColumn("rank", F.col("base") + F.col("row"))
    # Shard s holds the ranks from floor(s * total / shards) on.
    shard = F.expr(f"CAST(((rank + 1) * {shards} - 1) DIV total AS INT)")
    first = F.expr(f"(shard * total) DIV {shards}")
    return (
        ranked.withColumn("shard", shard)
        .withColumn("slot", (F.col("rank") - first).cast("long"))
        .select("key", "size", "text_crc32", "shard", "slot")
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forty shards with equal numbers of documents; copies of a text stay together."""
    placed = assign_shards(read_table(spark, data_dir, "documents"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )

"""Resharding that moves as few bytes as it can.

Rows lie in old shards of known size; the new shards have given capacities. A
minimum-cost flow from old sizes to capacities says how many bytes go from each
old shard to each new one. In an old shard the rows are put in order of falling
size, and each transfer takes the next stretch of that order, so a stretch ends
between small rows and the new sizes come out near their capacities. The order
is kept as a short table of first rows, which is enough to tell every row's new
shard. Files that keep all their rows stay as they are; the rows of the others
are written anew by shard, and a list names the files that make up each shard.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetline.llm.tables import saved
from fleetline.session import work_folder

SHARDS = 8
#: Files of a table are taken as at most so many old shards.
OLD_SHARDS = 64
ROWS_PER_BLOCK = 100_000


def transfers(sizes: list[int], capacities: list[int], costs: np.ndarray | None = None) -> np.ndarray:
    """Bytes from each old shard to each new one at the least total cost.

    A byte that stays (same number) costs nothing and one that moves costs 1,
    unless ``costs`` says otherwise. Capacities must hold all bytes. Flow is sent
    along shortest paths of the residual network until no old shard has any left.
    """
    n, m = len(sizes), len(capacities)
    if sum(capacities) < sum(sizes):
        raise ValueError("the new shards can't hold all bytes")
    costs = np.ones((n, m)) - np.eye(n, m) if costs is None else costs
    flow, left, room = np.zeros((n, m), np.int64), np.array(sizes, np.int64), np.array(capacities, np.int64)
    while left.any():
        old, new = np.where(left > 0, 0.0, np.inf), np.full(m, np.inf)
        from_old, from_new = np.zeros(m, np.int64), np.full(n, -1)
        while True:
            there = old[:, None] + costs
            better = there.min(0) < new - 1e-9
            from_old[better], new[better] = there.argmin(0)[better], there.min(0)[better]
            back = np.where(flow > 0, new[None, :] - costs, np.inf)
            worse = back.min(1) < old - 1e-9
            from_new[worse], old[worse] = back.argmin(1)[worse], back.min(1)[worse]
            if not worse.any():
                break
        end = j = int(np.where(room > 0, new, np.inf).argmin())
        path = []
        while True:
            i = int(from_old[j])
            path.append((i, j, 1))
            if from_new[i] < 0:
                break
            j = int(from_new[i])
            path.append((i, j, -1))
        amount = min(int(left[i]), int(room[end]), *(int(flow[a, b]) for a, b, way in path if way < 0), 1 << 62)
        for a, b, way in path:
            flow[a, b] += way * amount
        left[i] -= amount
        room[end] -= amount
    return flow


def row_columns() -> dict[str, Column]:
    """size (UTF-8 bytes of the text and 1; NULL has none) and text_crc32 of a document."""
    return {"size": F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1, "text_crc32": F.crc32(F.col("text").cast("binary"))}


def plan_moves(rows: DataFrame, capacities: list[int]) -> DataFrame:
    """First row of each stretch, from rows of (doc_id, size, text_crc32, old_shard).

    Columns: old_shard, from_place and to_place (places as ``place`` gives them;
    no to_place for the last stretch), shard. It has at most as many rows as
    there are old and new shards together.
    """
    spark, blocks = rows.sparkSession, _blocks(rows.count())
    sizes = dict(rows.groupBy("old_shard").agg(F.sum("size")).collect())
    flow = transfers([sizes.get(k, 0) for k in range(max(sizes, default=-1) + 1)], capacities)
    stretches = []
    for old, amounts in enumerate(flow.tolist()):
        start = 0
        # What stays comes first: it has the largest rows.
        for new in sorted(np.flatnonzero(amounts).tolist(), key=lambda j: (j != old, j)):
            stretches.append((old, start, start + amounts[new], new))
            start += amounts[new]
    table = spark.createDataFrame(stretches, "old_shard int, from_byte long, to_byte long, shard int")
    block = ["old_shard", "level", "part"]
    placed = rows.withColumn("place", place(blocks)).select("old_shard", "size", "place", "place.level", "place.part")
    before = Window.partitionBy("old_shard").orderBy("level", "part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy(block).agg(F.sum("size").alias("bytes")).select(*block, F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy(block).orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("start") + F.sum("size").over(within) - F.floor(F.col("size") / 2) - 1
    firsts = (
        placed.join(starts, block)
        .withColumn("middle", middle)
        .join(F.broadcast(table), "old_shard")
        .where("middle >= from_byte and middle < to_byte")
        .groupBy("old_shard", "shard")
        .agg(F.min("place").alias("from_place"))
    )
    following = Window.partitionBy("old_shard").orderBy("from_place")
    return firsts.select("old_shard", "from_place", F.lead("from_place").over(following).alias("to_place"), "shard")


def place(blocks: int) -> Column:
    """A row's place in its old shard: by falling size in steps, then by block, then by row."""
    level = -F.floor(4 * F.log2("size")).cast("int")
    part = F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int")
    return F.struct(level.alias("level"), part.alias("part"), (-F.col("size")).alias("size"), F.col("doc_id").alias("doc_id"), F.col("text_crc32").alias("crc"))


def with_new_shard(rows: DataFrame, moves: DataFrame, n_rows: int) -> DataFrame:
    """Add shard to rows of (old_shard, doc_id, size, text_crc32, ...) by the planned stretches."""
    rows = rows.withColumn("_place", place(_blocks(n_rows)))
    moves = moves.withColumnRenamed("old_shard", "_old")
    found = (rows.old_shard == moves._old) & (rows._place >= moves.from_place) & (moves.to_place.isNull() | (rows._place < moves.to_place))
    return rows.join(F.broadcast(moves), found).drop("_old", "from_place", "to_place", "_place")


def with_slots(rows: DataFrame, n_rows: int) -> DataFrame:
    """Number the rows of each shard from 0 without gaps, block by block."""
    block = ["shard", "block"]
    rows = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(_blocks(n_rows))))
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(block).count().select(*block, F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    number = F.row_number().over(Window.partitionBy(block).orderBy("doc_id", "text_crc32", "size"))
    return rows.withColumn("number", number).join(starts, block).withColumn("slot", F.col("start") + F.col("number") - 1).drop("block", "start", "number")


def write_shards(documents: DataFrame, moves: DataFrame, n_rows: int, folder: str) -> DataFrame:
    """Write the rows of old shards that lose any, those that stay too, and list the files of each new shard: shard and path.

    ``documents`` is read from files and has old_shard. Written rows keep their
    columns; files of an old shard that loses none are listed where they lie.
    """
    losing = F.col("old_shard").isin([r.old_shard for r in moves.where("shard != old_shard").select("old_shard").distinct().collect()])
    columns = [c for c in documents.columns if c != "old_shard"]
    rows = documents.where(losing).select(F.struct(*columns).alias("row"), "old_shard", "doc_id", "text").withColumns(row_columns()).drop("text")
    rows = with_new_shard(rows, moves, n_rows).select("row.*", F.col("shard").alias("_shard"))
    rows.write.partitionBy("_shard").parquet(folder)
    written = documents.sparkSession.read.schema(rows.schema).parquet(folder)
    # Spark gives paths in URL form, in which a plus sign stands for itself.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))).alias("path")
    return written.select(F.col("_shard").alias("shard"), path).union(documents.where(~losing).select("old_shard", path)).distinct()


def by_file(documents: DataFrame) -> DataFrame:
    """Add old_shard: the table's files in name order, more than 64 of them folded together by a hash."""
    name = F.substring_index(F.col("_metadata.file_path"), "/", -1)
    files = documents.select(name.alias("name")).distinct()
    folded = F.pmod(F.xxhash64("name"), F.lit(OLD_SHARDS))
    names = files.select(folded.alias("key")).distinct().orderBy("key").collect()
    number = F.create_map(*(x for k, r in enumerate(names) for x in (F.lit(r.key), F.lit(k)))) if names else F.create_map().cast("map<bigint,int>")
    return documents.withColumn("old_shard", number[F.pmod(F.xxhash64(name), F.lit(OLD_SHARDS))])


def balanced_shards(spark: SparkSession, data_dir: str, shards: int = SHARDS) -> DataFrame:
    """Deal the documents table, from its present files, to shards of nearly equal bytes, and write the shards.

    The list of each shard's files is saved as ``shard-files`` in the work folder.
    """
    documents = by_file(spark.read.parquet(f"{data_dir}/documents.parquet"))
    rows = saved(documents.withColumns(row_columns()).select("doc_id", "size", "text_crc32", "old_shard"), "document-sizes")
    n_rows, total = rows.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    moves = saved(plan_moves(rows, [(total + k) // shards for k in range(shards)]), "shard-moves")
    saved(write_shards(documents, moves, n_rows, work_folder(spark, "sharded-documents")), "shard-files")
    return with_slots(with_new_shard(rows, moves, n_rows), n_rows).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "old_shard"
    )


def _blocks(n_rows: int) -> int:
    return -(-max(1, n_rows) // ROWS_PER_BLOCK)

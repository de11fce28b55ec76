"""Resharding: the files of the new shards hold every row once."""

from collections import Counter

from pyspark.sql import functions as F

from fleetline.llm import sharding


def test_shards_hold_every_row_once(spark, tmp_path):
    # Made-up texts in files of unlike sizes, in a folder whose name needs care in URLs.
    folder = f"{tmp_path}/a + b"
    rows = [(k, "x" * (k * 37 % 101)) for k in range(300)] + [(7, "twice"), (7, "twice"), (None, None), (None, "y")]
    documents = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    for k, part in enumerate((F.col("doc_id") < 100, F.col("doc_id").between(100, 129), F.coalesce(F.col("doc_id") >= 130, F.lit(True)))):
        documents.where(part).write.mode("append").parquet(folder)
    documents = sharding.by_file(spark.read.parquet(folder))
    sized = documents.withColumns(sharding.row_columns())
    sizes = dict(sized.groupBy("old_shard").agg(F.sum("size")).collect())
    # The first shard keeps what it has; the others are shared out anew.
    capacities = [sizes[0], *[(sum(sizes.values()) - sizes[0]) // 3 + 1] * 3]
    moves = sharding.plan_moves(sized, capacities)
    files = sharding.write_shards(documents, moves, len(rows), f"{tmp_path}/new").collect()
    assert [f.path for f in files if f.shard == 0 and "/a + b/" in f.path]
    wanted = {s: Counter() for s in range(4)}
    for r in sharding.with_new_shard(sized, moves, len(rows)).collect():
        wanted[r.shard][r.doc_id, r.text] += 1
    got = {s: Counter(map(tuple, spark.read.parquet(*(f.path for f in files if f.shard == s)).collect())) for s in range(4)}
    assert got == wanted and sum(got.values(), Counter()) == Counter(rows)

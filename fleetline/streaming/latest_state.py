"""Latest vehicle row per plate, maintained by Structured Streaming.

Raw vehicle runs arrive as files. A streaming aggregation keyed by plate
keeps, in Spark's checkpointed state store, the row of the latest run seen
for each plate (``max_by`` over the run instant, so late or out-of-order
files still resolve to the latest run). Each micro-batch emits the plates
it changed, and ``foreachBatch`` upserts them into a versioned table. The
sink records the last batch id it published, so a restart that replays a
batch neither skips nor repeats it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetline.operators.incremental import delete_insert
from fleetline.sources.register import PLATE, RUN_COL
from fleetline.sources.store import TableStore

STATE_COLUMNS = (
    PLATE, "row_id", "merk", "datum_tenaamstelling", "vervaldatum_apk", "wam_verzekerd", "export_indicator", RUN_COL,
)
TABLE = "latest_vehicle_state"


def latest_rows(stream: DataFrame, columns=STATE_COLUMNS) -> DataFrame:
    """Streaming aggregate: per plate, the row of the latest run (NULL plates ignored)."""
    values = [c for c in columns if c != PLATE]
    latest = F.max_by(F.struct(*[F.col(c) for c in values]), F.col(RUN_COL))
    return (
        stream.where(F.col(PLATE).isNotNull())
        .groupBy(PLATE)
        .agg(latest.alias("_latest"))
        .select(PLATE, *[F.col(f"_latest.{c}").alias(c) for c in values])
    )


class UpsertSink:
    """``foreachBatch`` target: replace the stored rows of the batch's plates, once per batch id.

    The table is kept in ``buckets`` hash buckets of the plate, one store part
    each. A micro-batch is staged to files once, then only the buckets its
    plates fall in are rewritten, in one write, and published with its batch
    id in one commit.
    """

    def __init__(self, store: TableStore, table: str = TABLE, key: str = PLATE, buckets: int = 64):
        self.store = store
        self.table = table
        self.key = key
        self.buckets = buckets

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(F.col(self.key)), F.lit(self.buckets)).cast("int")

    @staticmethod
    def part(bucket: int) -> str:
        return f"bucket={bucket:05d}"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        done = self.store.meta(f"{self.table}_batch", -1)
        if batch_id <= done:
            return
        staged = self.store.write(f"{self.table}_batches", batch, f"batch={batch_id}")
        batch = self.store.spark.read.parquet(staged)
        touched = sorted(r[0] for r in batch.select(self.bucket().alias("_b")).distinct().collect())
        parts = self.store.parts(self.table)
        paths = [parts[self.part(b)] for b in touched if self.part(b) in parts]
        current = self.store.spark.read.parquet(*paths) if paths else None
        merged = batch if current is None else delete_insert(current, batch, [self.key])
        changes = {}
        if touched:
            bucketed = merged.withColumn("_bucket", self.bucket()).repartition("_bucket")
            path = self.store.write(self.table, bucketed, f"batch={batch_id}", partition_by="_bucket")
            changes = {self.table: {self.part(b): f"{path}/_bucket={b}" for b in touched}}
        self.store.commit(changes, meta={f"{self.table}_batch": batch_id})


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isFile())


def start_latest_state_stream(
    spark: SparkSession,
    source: str,
    schema: StructType,
    store: TableStore,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the stream over Parquet files under ``source``; returns the running query."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_file(spark, source):
        folder, name = source.rstrip("/").rsplit("/", 1)
        stream = reader.option("pathGlobFilter", name).parquet(folder)
    else:
        stream = reader.parquet(source)
    writer = (
        latest_rows(stream).writeStream.outputMode("update").option("checkpointLocation", checkpoint)
        .foreachBatch(UpsertSink(store))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_latest_state_stream(
    spark: SparkSession,
    source: str,
    store: TableStore,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process every file available under ``source`` and return the upserted table."""
    schema = spark.read.parquet(source).schema
    query = start_latest_state_stream(spark, source, schema, store, checkpoint, max_files_per_trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return store.read(TABLE)

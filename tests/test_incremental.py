import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

import rows as R
from fleetline.plans import build
from fleetline.session import work_folder
from fleetline.sources import register
from fleetline.sources.store import TableStore


def rows_of(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.select(*cols).collect()), key=lambda t: tuple((x is None, str(x)) for x in t))


def test_incremental_fact_equals_latest_row_per_key(spark, data_root):
    from fleetline import jobs

    r = jobs.Register(spark, str(data_root / "sf0.001"))
    store = TableStore(spark, work_folder(spark, "test-fact"))
    got = build.incremental_fact(store, r.vehicles, r.fuel, r.body)
    versions = store.meta("fact_versions")
    batches = None
    for micros in register.run_instants(r.vehicles):
        b = build.fact_batch(register.rows_of_run(r.vehicles, micros), register.rows_of_run(r.fuel, micros), register.rows_of_run(r.body, micros))
        batches = b if batches is None else batches.unionByName(b)
    w = Window.partitionBy("vehicle_sk").orderBy(F.col("_extracted_at").desc())
    want = batches.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")
    cols = list(want.columns)
    assert rows_of(got, cols) == rows_of(want, cols)
    assert got.groupBy("vehicle_sk").count().where("count > 1").count() == 0
    last = register.rows_of_run(r.vehicles, register.run_instants(r.vehicles)[-1])
    assert not build.incremental_fact_step(store, build.fact_batch(last, r.fuel.where("false"), r.body.where("false")))
    assert store.meta("fact_versions") == versions

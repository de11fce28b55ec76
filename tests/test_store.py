from fleetline.session import checkpoint_root, work_folder
from fleetline.sources.store import TableStore


def test_writes_stay_invisible_until_committed(spark):
    store = TableStore(spark, work_folder(spark, "test-store"))
    assert store.read("t") is None and store.manifest() == {"tables": {}, "meta": {}}
    path = store.write("t", spark.range(3), "run=1")
    assert store.read("t") is None
    assert store.commit({"t": {"run=1": path}}, meta={"last": "run=1"}) == 1
    assert store.read("t").count() == 3
    second = store.write("t", spark.range(5), "run=2")
    store.commit({"t": {"run=2": second}})
    assert store.read("t").count() == 8 and store.meta("last") == "run=1"
    again = store.write("t", spark.range(1), "run=2")
    store.commit({"t": {"run=2": again}})
    assert store.read("t").count() == 4
    store.commit({"t": {"current": again}}, replace=True)
    assert store.read("t").count() == 1 and set(store.parts("t")) == {"current"}


def test_work_folders_live_under_the_session_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    assert root == spark.sparkContext.getCheckpointDir().rstrip("/")
    a, b = work_folder(spark, "x"), work_folder(spark, "x")
    assert a.startswith(root) and b.startswith(root) and a != b


def test_command_line_lists_every_job():
    from fleetline import __main__ as cli
    from fleetline import jobs

    names = cli.job_names()
    assert "mart_fleet_electrification" in names and "stream_latest_vehicle_state" in names
    assert "Register" not in names and "new_store" not in names
    assert all(callable(getattr(jobs, n)) for n in names)

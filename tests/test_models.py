import datetime as dt
from decimal import Decimal


import rows as R
from fleetline.operators.relational import exact_median
from fleetline.plans import staging


def by_plate(df, key="licence_plate"):
    return {r[key]: r for r in df.collect()}


def test_exact_median_matches_brute_force(spark):
    import random

    rnd = random.Random(7)
    data = []
    for g in range(5):
        n = rnd.randint(1, 60)
        data += [(g, Decimal(rnd.randint(0, 30)) / 2) for _ in range(n)]
    data += [(9, None)]
    df = spark.createDataFrame(data, "g int, v decimal(12,2)")
    got = {r["g"]: r["median"] for r in exact_median(df, ["g"], "v").collect()}
    for g in range(5):
        vals = sorted(v for k, v in data if k == g)
        n = len(vals)
        want = (vals[(n - 1) // 2] + vals[n // 2]) / 2
        assert Decimal(got[g]) == want
    assert 9 not in got

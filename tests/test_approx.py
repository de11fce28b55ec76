from pyspark.sql import functions as F

from fleetline import jobs
from fleetline.plans import analyses


def test_approximate_median_within_one_percent_rank(spark, data_root):
    enriched = jobs.Register(spark, str(data_root / "sf0.01")).enriched()
    approx = {r["brand"]: r for r in analyses.approx_brand_price_median(enriched).collect()}
    prices = {}
    for r in enriched.where(F.col("brand").isNotNull()).select("brand", "catalogue_price_eur").collect():
        prices.setdefault(r["brand"], []).append(r["catalogue_price_eur"])
    for brand, values in prices.items():
        got = approx[brand]
        vals = [float(v) for v in values if v is not None]
        assert got["vehicles"] == len(values) and got["priced"] == len(vals)
        if not vals:
            assert got["approx_median_price"] is None
            continue
        m = got["approx_median_price"]
        n = len(vals)
        assert sum(v <= m for v in vals) >= 0.49 * n and sum(v >= m for v in vals) >= 0.49 * n


def test_approximate_distinct_models_within_five_percent(spark, data_root):
    enriched = jobs.Register(spark, str(data_root / "sf0.01")).enriched()
    approx = {r["brand"]: r["approx_models"] for r in analyses.approx_distinct_models(enriched).collect()}
    exact = {r["brand"]: r["n"] for r in enriched.where(F.col("brand").isNotNull()).groupBy("brand").agg(F.count_distinct("trade_name").alias("n")).collect()}
    for brand, n in exact.items():
        assert abs(approx[brand] - n) <= 0.05 * n

"""Market alerts from made-up deliveries, worked out by hand, and the dashboard's refresh."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from pricelens.operators.cleaning import clean_price_sheets
from pricelens.plans import storage
from pricelens.plans.refresh import refresh_dashboard
from tests.sheets import tables_from_csv

HEADER = ",date,unit,buying,selling,quantity,market,region,type"


def sheet(*rows):
    return "\n".join([HEADER, *(f",{day},,,{price},,{market},R,{egg}" for day, market, egg, price in rows)])


def at(month, day):
    return dt.datetime(2024, month, day, 12)


def test_a_refresh_replaces_the_one_before(spark):
    sheets, lines = tables_from_csv(spark, [
        (1, "a.csv", at(1, 1), sheet(("2023-12-01", "Hue", "Duck", 3000))),
        (2, "b.csv", at(1, 2), sheet(("2023-12-01", "Hue", "Duck", 5000)))])
    selections = spark.createDataFrame(
        [(7, None, None, None, None)], "selection_id bigint, window_days int, region string, egg_type string, market string")
    base = tempfile.mkdtemp(prefix="refresh-test-")
    for known, price in ((sheets.where("sheet_id = 1"), 3000.0), (sheets, 4000.0), (sheets, 4000.0)):
        report = refresh_dashboard(spark, clean_price_sheets(known, lines), selections, base)
        assert [tuple(r) for r in report.collect()] == [(7, True, 1, 1, 1, 1)]
        means = storage.read_current(spark, f"{base}/selection_region_means")
        assert [r.avg_price for r in means.collect()] == [price]
    # A table that is only half written is not read.
    means.withColumn("avg_price", F.lit(0.0)).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{base}/selection_region_means/written-9")
    assert storage.read_current(spark, f"{base}/selection_region_means").first().avg_price == 4000.0

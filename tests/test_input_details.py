"""File names, long cells, clock changes and new deliveries."""

import shutil

from pyspark.sql import functions as F

from pricelens.functions.dates import parse_with_format
from pricelens.plans import catalog
from pricelens.plans.cleaning_job import clean_csv_folder, load_csv_folder


def test_csv_folder_to_observations(spark, tmp_path):
    # Made-up files: a second header row and slashed dates; named dates; a line longer than its header.
    head = "no,Date,Unit,Buying,Selling,Quantity,Market,Region,Egg type\n"
    (tmp_path / "north").mkdir()
    (tmp_path / "north" / "a+b, 1%.csv").write_text(
        head + ",date,,,selling_price,,,region,\n\n1,25/12/2023,tray,2,3.5,10,Hanoi,North,nan\n2,not a day,tray,2,3,x,Hanoi,North,Duck\n"
    )
    (tmp_path / "c.csv").write_text(head + "1,05-Jan-2024,tray,2,4,10,Hue,Central,Duck\n2,06-Jan-2024,tray,2,,10,Hue,Central,Duck\n")
    (tmp_path / "long.csv").write_text("no,Date\n1,2024-01-01,tray,2,9\n")
    rows = load_csv_folder(spark, str(tmp_path)).orderBy("file_path", "line_no")
    assert rows.columns[:2] == ["file_path", "line_no"]
    got = [(r.file_path, r.line_no, str(r.date)[:10], r.egg_type, r.price_vnd) for r in rows.collect()]
    assert got == [
        ("c.csv", 1, "2024-01-05", "Duck", 4000.0),
        ("north/a+b, 1%.csv", 3, "2023-12-25", "General egg prices", 3500.0),
        ("north/a+b, 1%.csv", 4, "None", "Duck", 3000.0),
    ]
    report = clean_csv_folder(spark, str(tmp_path)).read(spark, "load_report")
    assert [r.file_path for r in report.where("rejected").collect()] == ["long.csv"]


def test_clock_changes_do_not_move_dates(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Santiago")
    try:
        row = spark.range(1).select(
            parse_with_format(F.lit("2022-09-11"), "yyyy-MM-dd").cast("string").alias("day"),
            parse_with_format(F.lit("2022-09-11 00:30:00"), "yyyy-MM-dd HH:mm:ss").cast("string").alias("time"),
            parse_with_format(F.lit("2022-13-11"), "yyyy-MM-dd").cast("string").alias("bad"),
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert tuple(row) == ("2022-09-11 00:00:00", "2022-09-11 00:30:00", None)


def test_new_deliveries_are_cleaned_again(spark, sf_small, tmp_path):
    for name in ("price_sheets", "price_lines", "saved_selections"):
        shutil.copy(f"{sf_small}/{name}.parquet", tmp_path)
        (tmp_path / f"{name}.parquet").chmod(0o644)
    first = catalog.cleaned(spark, str(tmp_path))
    assert catalog.cleaned(spark, str(tmp_path)) is first
    half = spark.read.parquet(f"{sf_small}/price_sheets.parquet").toPandas().iloc[::2]
    half.to_parquet(tmp_path / "price_sheets.parquet", coerce_timestamps="us")
    assert catalog.cleaned(spark, str(tmp_path)) is not first

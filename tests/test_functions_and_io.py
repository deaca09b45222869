"""Exact rounding, strict dates, Unicode trimming, price text and CSV round trips."""

import datetime as dt
import random
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from conftest import data_root
from vitrina.functions.dates import date_prefix, strict_datetime
from vitrina.functions.money import price_text, ratio2
from vitrina.functions.text import strip_space
from vitrina.operators import reports
from vitrina.sources.csv_export import export_csv, read_export
from vitrina.sources.tables import load_shop


def _half_away(n: int, d: int):
    if d == 0:
        return None
    q = Decimal(Fraction(n, d).numerator) / Decimal(Fraction(n, d).denominator)
    return float(q.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def test_ratio2_rounds_exactly_half_away_from_zero(spark):
    rng = random.Random(7)
    pairs = [(rng.randint(-10**6, 10**6), rng.randint(-5000, 5000)) for _ in range(3000)]
    pairs += [(1, 8), (-1, 8), (5, 200), (-5, 200), (12345, 1000), (0, 3), (7, 0),
              (10**20, 3), (2, 3 * 10**18)]
    frame = spark.createDataFrame([(Decimal(n), Decimal(d)) for n, d in pairs],
                                  "n decimal(38,0), d decimal(38,0)")
    got = [r.r for r in frame.select(ratio2(F.col("n"), F.col("d")).alias("r")).collect()]
    assert got == [_half_away(int(n), int(d)) for n, d in pairs]


def test_dates_need_iso_prefix_and_real_calendar_day(spark):
    texts = ["2024-01-05", "2024-01-05 10:11:12", "2024-02-30", "2024-2-1", "10.01.2024",
             "2024/01/05", "", None, "2024-02-29x"]
    frame = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d for r in frame.select(date_prefix(F.col("t")).alias("d")).collect()]
    assert got == [dt.date(2024, 1, 5), dt.date(2024, 1, 5), None, None, None, None, None,
                   None, dt.date(2024, 2, 29)]
    stamps = ["2024-01-05 10:11:12", "2024-01-05 10:11", "2024-01-05T10:11:12", None,
              "2024-13-01 00:00:00"]
    frame = spark.createDataFrame([(t,) for t in stamps], "t string")
    got = [r.ts for r in frame.select(strict_datetime(F.col("t")).alias("ts")).collect()]
    assert got == [dt.datetime(2024, 1, 5, 10, 11, 12), None, None, None, None]


def test_strip_removes_unicode_space_and_price_text(spark):
    frame = spark.createDataFrame([(" a b\t",), (" x　",), ("",), (None,)], "s string")
    assert [r.s for r in frame.select(strip_space(F.col("s")).alias("s")).collect()] == \
        ["a b", "x", "", None]
    prices = spark.createDataFrame([(Decimal("900.00"),), (Decimal("900.10"),),
                                    (Decimal("1299.99"),), (Decimal("0.00"),), (None,),
                                    (Decimal("10000000.00"),)], "p decimal(18,2)")
    assert [r.t for r in prices.select(price_text(F.col("p")).alias("t")).collect()] == \
        ["900.0", "900.1", "1299.99", "0.0", "None", "10000000.0"]


def test_csv_round_trip_keeps_awkward_values(spark, scratch):
    # Made-up values chosen to need quoting.
    rows = [("a,b", 'he said "hi"', "line1\nline2", Decimal("1.50")),
            ("  padded  ", None, "", Decimal("-2.00"))]
    frame = spark.createDataFrame(rows, "a string, b string, c string, d decimal(18,2)")
    now = datetime(2025, 3, 4, 5, 6, 7)
    path = export_csv(frame, scratch, "report", now)
    assert path.endswith("/report_20250304_050607")
    back = read_export(spark, path, frame.columns).collect()
    assert sorted(map(tuple, back)) == sorted([
        ("a,b", 'he said "hi"', "line1\nline2", "1.50"),
        ("  padded  ", None, None, "-2.00")])
    try:
        export_csv(frame, scratch, "report", now)
        raise AssertionError("an existing export was overwritten")
    except Exception as err:
        assert "already exists" in str(err) or "PATH_ALREADY_EXISTS" in str(err)


def test_exported_report_reads_back_as_its_text(spark, scratch):
    report = reports.revenue_by_month(load_shop(spark, data_root("sf0.001")))
    path = export_csv(report, scratch, "revenue_by_month", datetime(2025, 1, 1))
    header = open(next(p for p in __import__("glob").glob(f"{path}/part-*.csv")),
                  encoding="utf-8").readline().strip()
    assert header == "month,order_count,revenue,growth_pct,cumulative_revenue"
    text = report.select([F.col(c).cast("string") for c in report.columns])
    assert sorted(map(repr, read_export(spark, path, report.columns).collect())) == \
        sorted(map(repr, text.collect()))


def test_export_with_the_shops_headings(spark, scratch):
    import glob
    from vitrina.sources.csv_export import REPORT_LABELS
    report = reports.revenue_by_month(load_shop(spark, data_root("sf0.001")))
    path = export_csv(report, scratch, "revenue_by_month", datetime(2025, 1, 2),
                      labels=REPORT_LABELS["revenue_by_month"])
    header = open(glob.glob(f"{path}/part-*.csv")[0], encoding="utf-8").readline().strip()
    assert header == "Месяц,Заказов,Выручка,Рост (%),Накоп. выручка"


def test_missing_discount_column_loads_as_zero(spark, scratch):
    from vitrina.sources.schemas import RAW
    from vitrina.sources.tables import load_table
    with_discount = spark.createDataFrame(
        [("A1", "x", None, None, None, 1.0, None, 1, None, None, None)], RAW["products"])
    with_discount.write.parquet(f"{scratch}/with/products.parquet")
    without = with_discount.drop("discount")
    without.write.parquet(f"{scratch}/without/products.parquet")
    assert load_table(spark, f"{scratch}/with", "products").first().discount is None
    row = load_table(spark, f"{scratch}/without", "products").first()
    assert row.discount == 0 and row.price == Decimal("1.00")


def test_console_export_counts_every_report_row(spark, scratch):
    from vitrina.plans.tables import console_reports, export_all_reports
    shop = load_shop(spark, data_root("sf0.001"))
    counts = {r.report_name: r.row_count for r in
              export_all_reports(spark, shop, scratch, datetime(2025, 5, 6, 7, 8, 9)).collect()}
    fresh = load_shop(spark, data_root("sf0.001"))
    assert counts == {name: report.count() for name, report in console_reports(fresh).items()}
    import glob
    assert len(glob.glob(f"{scratch}/*_20250506_070809")) == 8

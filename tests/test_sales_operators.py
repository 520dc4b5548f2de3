"""Sales cleaning on small hand-built settlements, including odd rows."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marquee.operators import sales as S
from marquee.plans import sales_jobs
from marquee.sources.snapshots import current_commit
from marquee.sources.tables import SCHEMAS

T0 = dt.datetime(2024, 1, 1, 22, 0)


def sale(sid, cinema=1, day=dt.date(2024, 1, 1), typ="Adult", qty=2, amount="20.00", at=T0):
    return (sid, cinema, day, typ, qty, None if amount is None else Decimal(amount), at)


@pytest.fixture()
def cinemas(spark):
    return spark.createDataFrame([(1, "One", "Town", "North", 3, None), (2, "Two", "Town", None, 1, None)],
                                 SCHEMAS["cinemas"])


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["ticket_sales"])


def test_latest_version_wins_and_repeats_count_once(spark, cinemas):
    later = T0 + dt.timedelta(days=3)
    raw = frame(spark, [sale(1), sale(1), sale(1, qty=5, amount="50.00", at=later), sale(2, typ=" adult"),
                        sale(3, typ="SENIOR\t"), sale(4, qty=-1, amount="-10.00")])
    clean, rejects = S.ingest(raw, cinemas)
    got = {r["sale_id"]: (r["ticket_type"], r["qty"]) for r in clean.collect()}
    assert got == {1: ("Adult", 5), 2: ("Adult", 2), 3: ("Senior", 2), 4: ("Adult", -1)}
    assert rejects.count() == 0


def test_invalid_latest_version_quarantines_the_sale(spark, cinemas):
    later = T0 + dt.timedelta(hours=1)
    raw = frame(spark, [sale(1), sale(1, qty=None, at=later), sale(2, cinema=None), sale(3, cinema=9),
                        sale(4, day=None), sale(5, typ="Student"), sale(6, typ=None), sale(7, amount=None)])
    clean, rejects = S.ingest(raw, cinemas)
    assert clean.count() == 0
    reasons = {r["sale_id"]: r["reason"] for r in rejects.collect()}
    assert reasons == {1: "missing_qty", 2: "missing_cinema", 3: "unknown_cinema", 4: "missing_date",
                       5: "bad_type", 6: "bad_type", 7: "missing_amount"}


def test_merge_equals_full_ingest_and_is_idempotent(spark, cinemas, scratch):
    later = T0 + dt.timedelta(days=10)
    base = [sale(1), sale(2), sale(3, typ="Student")]
    batch = [sale(1, qty=9, amount="90.00", at=later), sale(2, qty=None, at=later),
             sale(3, typ="Child", at=later), sale(4, at=later), sale(4, at=later)]
    sales_jobs.store_ingest(spark, frame(spark, base), cinemas, scratch)
    sales_jobs.merge_into_store(spark, scratch, frame(spark, batch), cinemas)
    first = sorted(sales_jobs.stored_sales(spark, scratch).collect())
    version = current_commit(spark, scratch)["version"]
    assert sales_jobs.merge_into_store(spark, scratch, frame(spark, batch), cinemas) is None
    assert current_commit(spark, scratch)["version"] == version
    second = sorted(sales_jobs.stored_sales(spark, scratch).collect())
    full, _ = S.ingest(frame(spark, base + batch), cinemas)
    assert first == second == sorted(full.collect())
    assert {r["sale_id"] for r in sales_jobs.stored_rejects(spark, scratch).collect()} == {2}


def test_uncommitted_version_stays_invisible(spark, cinemas, scratch):
    sales_jobs.store_ingest(spark, frame(spark, [sale(1)]), cinemas, scratch)
    before = current_commit(spark, scratch)["version"]
    # a version folder without its commit row, as a stopped run leaves it
    frame(spark, [sale(2)]).write.parquet(f"{scratch}/99999999999999999999-deadbeef/sales/part=clean")
    assert current_commit(spark, scratch)["version"] == before
    assert [r["sale_id"] for r in sales_jobs.stored_sales(spark, scratch).collect()] == [1]


def test_cleaning_aggregates_by_hash(spark, cinemas):
    clean, _ = S.ingest(frame(spark, [sale(1)]), cinemas)
    plan = S.daily_totals(clean)._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_empty_settlements_make_an_empty_store(spark, cinemas, scratch):
    sales_jobs.store_ingest(spark, frame(spark, []), cinemas, scratch)
    assert sales_jobs.stored_sales(spark, scratch).count() == 0
    sales_jobs.merge_into_store(spark, scratch, frame(spark, [sale(1)]), cinemas)
    assert [r["sale_id"] for r in sales_jobs.stored_sales(spark, scratch).collect()] == [1]


def test_daily_totals_keep_refunds_and_non_positive_days(spark, cinemas):
    raw = frame(spark, [sale(1, qty=2, amount="20.00"), sale(2, qty=-2, amount="-20.00"), sale(3, cinema=2)])
    clean, _ = S.ingest(raw, cinemas)
    rows = {(r["cinema_id"], r["ticket_date"]): (r["qty"], r["total_amount"], r["settlements"])
            for r in S.daily_totals(clean).collect()}
    assert rows[(1, dt.date(2024, 1, 1))] == (0, Decimal("0.00"), 2)
    assert rows[(2, dt.date(2024, 1, 1))] == (2, Decimal("20.00"), 1)


def test_calendar_spine_counts(spark):
    from marquee.operators.calendar import calendar_spine
    cal = calendar_spine(spark)
    assert cal.count() == 7665
    assert cal.filter("is_school_holiday_week = 1").count() == 2673
    sunday = cal.filter(F.col("date_value") == dt.date(2021, 1, 3)).select(
        "day_of_week", "week_of_year", "is_school_holiday_week", "day_name").distinct().collect()
    assert [tuple(r) for r in sunday] == [(7, 53, 1, "Sun")]


def test_sales_on_calendar_keeps_nulls_not_zeros(spark, cinemas):
    from marquee.operators.calendar import sales_on_calendar
    clean, _ = S.ingest(frame(spark, [sale(1, day=dt.date(2020, 1, 2))]), cinemas)
    dense = sales_on_calendar(clean, cinemas, first_day=dt.date(2020, 1, 1), last_day=dt.date(2020, 1, 3))
    assert dense.count() == 2 * 3 * 3
    assert dense.filter(F.col("qty").isNotNull()).count() == 1
    assert dense.filter(F.col("qty") == 0).count() == 0


def test_restatement_counts_the_version_current_at_the_cutoff(spark, cinemas, scratch):
    import os

    day = dt.date(2024, 1, 1)
    cut = dt.datetime(2024, 1, 3)
    raw = frame(spark, [
        sale(1, qty=2, amount="20.00", at=dt.datetime(2024, 1, 1, 22)),   # on time, corrected before the cutoff
        sale(1, qty=3, amount="30.00", at=dt.datetime(2024, 1, 2, 9)),
        sale(2, qty=1, amount="10.00", at=dt.datetime(2024, 1, 1, 23)),   # on time, corrected after it
        sale(2, qty=4, amount="40.00", at=cut + dt.timedelta(days=1)),
        sale(3, qty=5, amount="50.00", at=cut + dt.timedelta(days=5)),    # late row
        sale(4, day=dt.date(2024, 1, 2), at=dt.datetime(2024, 1, 2, 22)),  # a day that never changes
    ])
    data = os.path.join(scratch, "tables")
    raw.write.parquet(os.path.join(data, "ticket_sales.parquet"))
    cinemas.write.parquet(os.path.join(data, "cinemas.parquet"))
    rows = sales_jobs.sales_restatement(spark, data).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.ticket_date, r.first_qty, r.final_qty) == (day, 3 + 1, 3 + 4 + 5)
    assert (r.first_amount, r.final_amount) == (Decimal("40.00"), Decimal("120.00"))
    assert r.late_sales == 2


def test_sales_are_dealt_out_before_they_are_grouped(spark, capsys):
    raw = spark.createDataFrame([], SCHEMAS["ticket_sales"])
    S.latest_versions(S.settlements(raw)).explain()
    before_shuffle = capsys.readouterr().out.split("Exchange hashpartitioning")
    assert len(before_shuffle) == 2 and "Aggregate" not in before_shuffle[1]


def test_more_settlements_make_more_tasks_not_larger_ones(spark, cinemas, monkeypatch):
    monkeypatch.setattr(S, "SETTLEMENTS_PER_TASK", 10)
    clean, _ = S.ingest(frame(spark, [sale(i) for i in range(1000)]), cinemas)
    sizes = [r["count"] for r in clean.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 1000 and max(sizes) <= 40

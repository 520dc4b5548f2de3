"""Streams over arrival files written by the test, with a stop and a restart."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from marquee.operators import sales as S
from marquee.sources.tables import SCHEMAS
from marquee.streaming import sales_stream

T0 = dt.datetime(2024, 3, 1, 22, 0)


def sale(sid, qty, at, day=dt.date(2024, 3, 1), typ="Adult", cinema=1):
    return (sid, cinema, day, typ, qty, Decimal(qty * 10), at)


def test_stream_totals_survive_a_restart(spark, scratch):
    cinemas = spark.createDataFrame([(1, "One", "T", "N", 2, None)], SCHEMAS["cinemas"])
    files = [
        [sale(1, 2, T0), sale(2, 3, T0), sale(2, 3, T0)],
        [sale(1, 5, T0 + dt.timedelta(days=1)), sale(3, 1, T0 + dt.timedelta(days=40), day=dt.date(2024, 2, 1))],
        [sale(2, 3, T0 + dt.timedelta(days=2), typ="Student"), sale(1, 5, T0 + dt.timedelta(days=1))],
    ]
    src = f"{scratch}/incoming"
    state = f"{scratch}/state"
    all_rows = []
    for i, part in enumerate(files):
        spark.createDataFrame(part, SCHEMAS["ticket_sales"]).coalesce(1).write.parquet(f"{src}/batch={i}")
        all_rows += part
        # each call processes what has arrived and stops, as after a restart
        sales_stream.run(spark, src, cinemas, state, max_files_per_trigger=1)
    clean, _ = S.ingest(spark.createDataFrame(all_rows, SCHEMAS["ticket_sales"]), cinemas)
    want = sorted(S.daily_totals(clean).collect())
    got = sorted(sales_stream.daily_totals(spark, state).collect())
    assert got == want
    assert [r.sale_id for r in sales_stream.quarantine(spark, state).collect()] == [2]
    # running again with nothing new changes nothing
    sales_stream.run(spark, src, cinemas, state)
    assert sorted(sales_stream.daily_totals(spark, state).collect()) == want


def test_replayed_batch_is_skipped(spark, scratch):
    cinemas = spark.createDataFrame([(1, "One", "T", "N", 2, None)], SCHEMAS["cinemas"])
    batch = spark.createDataFrame([sale(1, 2, T0)], SCHEMAS["ticket_sales"])
    state = f"{scratch}/state"
    sales_stream.apply_batch(spark, batch, 0, cinemas, state)
    sales_stream.apply_batch(spark, batch, 0, cinemas, state)
    rows = sales_stream.daily_totals(spark, state).collect()
    assert [(r.qty, r.settlements) for r in rows] == [(2, 1)]


def test_review_stream_enriches_each_review_once(spark, scratch):
    from marquee.operators import reviews as R
    from marquee.streaming import review_stream
    lexicon = spark.createDataFrame([("good", "positive"), ("not", "negator")], "word string, kind string")
    glossary = spark.createDataFrame([("fr", "bon", "good")], "src_lang string, word string, word_en string")
    t = dt.datetime(2024, 1, 1, 10)
    # made-up reviews for the test
    parts = [
        [(1, 1, t, "A", None, "en", "Good. Not good.", None), (2, 1, t, "B", None, "fr", "Très bon.", None)],
        [(2, 1, t, "B", None, "fr", "Très bon.", None), (3, 2, t, None, None, None, "No language", None)],
    ]
    src, state = f"{scratch}/reviews", f"{scratch}/state"
    for i, part in enumerate(parts):
        spark.createDataFrame(part, SCHEMAS["customer_reviews"]).coalesce(1).write.parquet(f"{src}/batch={i}")
        review_stream.run(spark, src, glossary, lexicon, state, max_files_per_trigger=1)
    review_stream.run(spark, src, glossary, lexicon, state)
    got = {r.review_id: r for r in review_stream.review_table(spark, state).collect()}
    assert sorted(got) == [1, 2, 3]
    batch = R.enrich(R.to_review_table(spark.createDataFrame(parts[0] + parts[1], SCHEMAS["customer_reviews"])),
                     glossary, lexicon, checkpoint=False)
    assert sorted(tuple(r) for r in batch.collect()) == sorted(tuple(r) for r in got.values())
    assert got[2].review_en == "Très good." and got[2].sentiment == 1.0
    assert got[3].review_en is None and got[3].sentiment is None

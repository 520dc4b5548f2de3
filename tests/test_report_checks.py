"""Offer terms and approximate quantiles against exact computations."""

import math
import re

from marquee.plans import review_jobs, sales_jobs
from marquee.plans.reference_sql import DAILY_SALES_SQL, REVIEW_ENRICHMENT_SQL
from tests.compare import duckdb_rows


def test_offer_terms_follow_sentiment_and_review_time(spark, sf001):
    got = {r.review_id: r for r in review_jobs.offer_terms(spark, sf001).collect()}
    cols, rows = duckdb_rows(sf001, REVIEW_ENRICHMENT_SQL.replace(
        "SELECT * FROM enriched",
        "SELECT review_id, sentiment, CAST(epoch(review_date) AS BIGINT) AS e FROM enriched"))
    assert len(got) == len(rows)
    for review_id, sentiment, epoch_seconds in rows:
        r = got[review_id]
        assert r.discount_pct == (10 if sentiment is not None and sentiment > 0 else 25)
        assert r.epoch_seconds == epoch_seconds
        m = re.fullmatch(r"<([A-Z0-9]{1,4})(\d+)>", r.offer_code)
        assert m and m.group(2).endswith(str(epoch_seconds))
    again = {r.review_id: r.offer_code for r in review_jobs.offer_terms(spark, sf001).collect()}
    assert again == {k: v.offer_code for k, v in got.items()}


def test_approximate_quantiles_stay_within_the_rank_bound(spark, sf001):
    _, rows = duckdb_rows(sf001, DAILY_SALES_SQL)
    values: dict[tuple, list[int]] = {}
    for cinema_id, ticket_type, _day, qty, _amount, _n in rows:
        values.setdefault((cinema_id, ticket_type), []).append(qty)
    got = sales_jobs.series_quantiles_approx(spark, sf001).collect()
    assert len(got) == len(values)
    for r in got:
        vals = sorted(values[(r.cinema_id, r.ticket_type)])
        n = len(vals)
        assert r.n_days == n
        for q, v in ((0.5, r.p50_qty), (0.95, r.p95_qty)):
            assert v in vals
            exact = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert min(abs(k - exact) for k in ranks) <= max(1, 0.01 * n)


def test_review_detail_formats_like_python_and_ignores_unknown_ids(spark):
    import datetime as dt

    from marquee.operators import reviews as R
    scores = [0.125, -1.0, 1234.565, 0.135, None, 2.675, -0.005]
    # made-up enriched reviews for the test
    rows = [(i, 1, dt.datetime(2024, 1, 1), None if i == 3 else f"N{i}", f"n{i}@example.invalid", "en",
             f"text {i}", None, None, "offer" if i == 2 else None, s) for i, s in enumerate(scores)]
    table = spark.createDataFrame(rows, ", ".join(f"{c} {t}" for c, t in R.REVIEW_TABLE))
    got = {r.review_id: r for r in R.review_details(table, [0, 1, 2, 3, 4, 5, 6, 1, 99]).collect()}
    assert sorted(got) == list(range(7))
    for i, s in enumerate(scores):
        assert got[i].score_text == (None if s is None else "{:,.2f}".format(s))
    assert got[0].score_text == "0.12" and got[1].score_text == "-1.00"
    assert got[3].heading is None and got[0].heading == "N0 (n0@example.invalid)"
    assert got[2].has_offer and not got[0].has_offer

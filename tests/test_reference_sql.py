"""Each exactly specified job against its reference SQL, on the sf0.01 tables."""

import os

import pytest

from marquee.plans import forecast_jobs, review_jobs, sales_jobs, stream_jobs
from marquee.plans.reference_sql import reference_sql
from tests.compare import assert_same
from tests.conftest import data_root

JOBS = {
    "sales_ingest": sales_jobs.sales_ingest,
    "sales_rejects": sales_jobs.sales_rejects,
    "sales_as_known_at": sales_jobs.sales_as_known_at,
    "daily_sales": sales_jobs.daily_sales,
    "sales_stream_daily_totals": stream_jobs.sales_stream_daily_totals,
    "sales_enriched": sales_jobs.sales_enriched,
    "sales_recent": sales_jobs.sales_recent,
    "senior_series": sales_jobs.senior_series,
    "training_set": sales_jobs.training_set,
    "scoring_set": sales_jobs.scoring_set,
    "latest_training_rows": sales_jobs.latest_training_rows,
    "sales_monthly_by_region": sales_jobs.sales_monthly_by_region,
    "holiday_uplift": sales_jobs.holiday_uplift,
    "series_gaps": sales_jobs.series_gaps_report,
    "forecast_frequency": sales_jobs.forecast_frequency,
    "forecast_fit_status": forecast_jobs.forecast_fit_status,
    "seasonal_mean_fit": forecast_jobs.seasonal_mean_fit,
    "seasonal_mean_forecast": forecast_jobs.seasonal_mean_forecast,
    "forecast_exogenous": forecast_jobs.forecast_exogenous,
    "forecast_overlay": forecast_jobs.forecast_overlay,
    "forecast_accuracy_report": forecast_jobs.forecast_accuracy_report,
    "forecast_evaluate": forecast_jobs.forecast_evaluate,
    "forecast_horizon": forecast_jobs.forecast_horizon,
    "sales_quality_report": sales_jobs.sales_quality_report,
    "sales_restatement": sales_jobs.sales_restatement,
    "model_store": forecast_jobs.model_store,
    "review_load": review_jobs.review_load,
    "review_resubmissions": review_jobs.review_resubmissions,
    "text_sentiment": review_jobs.text_sentiment,
    "text_translate": review_jobs.text_translate,
    "review_translation_gaps": review_jobs.review_translation_gaps,
    "chat_conversation": review_jobs.chat_conversation,
    "prompt_template": review_jobs.prompt_template,
    "text_summarize": review_jobs.text_summarize,
    "review_enrichment": review_jobs.review_enrichment,
    "review_stream_enrichment": stream_jobs.review_stream_enrichment,
    "review_labels": review_jobs.review_labels,
    "review_sentiment_by_cinema": review_jobs.review_sentiment_by_cinema,
    "text_extract_answer": review_jobs.text_extract_answer,
    "review_translate_to": review_jobs.review_translate_to,
    "review_complaint_words": review_jobs.review_complaint_words,
    "declared_sales_load": sales_jobs.declared_sales_load,
    "sales_price_per_ticket": sales_jobs.sales_price_per_ticket,
}


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("tables", ["sf0.01", "sf0.001", "odd"])
def test_matches_reference_sql(spark, name, tables):
    folder = os.path.join(data_root(), tables)
    assert_same(JOBS[name](spark, folder), folder, reference_sql()[name])

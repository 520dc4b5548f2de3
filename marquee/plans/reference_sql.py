"""Reference SQL (DuckDB dialect) stating what the exactly specified jobs return.

Each constant is an independent, plain SQL statement of one job's result over
the input tables registered as views under their own names. The tests run
both and compare the rows; the SQL is written directly from the rules, not
from the Spark code, so the two check each other.
"""

from __future__ import annotations

from marquee.plans.review_jobs import OFFER_INSTRUCTION

# Latest version of each sale with the first failing check (null when valid).
_CHECKED = r"""
latest AS (
  SELECT * FROM ticket_sales
  QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
),
checked AS (
  SELECT l.*,
    lower(regexp_replace(l.ticket_type, '^\s+|\s+$', '', 'g')) AS tk,
    CASE WHEN l.cinema_id IS NULL THEN 'missing_cinema'
         WHEN c.cinema_id IS NULL THEN 'unknown_cinema'
         WHEN l.ticket_date IS NULL THEN 'missing_date'
         WHEN l.ticket_type IS NULL
           OR lower(regexp_replace(l.ticket_type, '^\s+|\s+$', '', 'g')) NOT IN ('adult', 'child', 'senior')
           THEN 'bad_type'
         WHEN l.qty IS NULL THEN 'missing_qty'
         WHEN l.total_amount IS NULL THEN 'missing_amount' END AS reason
  FROM latest l LEFT JOIN cinemas c ON l.cinema_id = c.cinema_id
),
clean AS (
  SELECT sale_id, cinema_id, ticket_date, upper(substr(tk, 1, 1)) || substr(tk, 2) AS ticket_type,
         qty, total_amount, loaded_at
  FROM checked WHERE reason IS NULL
)"""

_DAILY = r"""
daily AS (
  SELECT cinema_id, ticket_type, ticket_date, CAST(sum(qty) AS BIGINT) AS qty,
         CAST(sum(total_amount) AS DECIMAL(20,2)) AS total_amount, count(*) AS settlements
  FROM clean GROUP BY ALL
)"""

_CALENDAR = r"""
cal AS (
  SELECT CAST(d AS DATE) AS date_value
  FROM range(TIMESTAMP '2020-01-01', TIMESTAMP '2020-01-01' + INTERVAL 2555 DAY, INTERVAL 1 DAY) t(d)
),
types AS (SELECT * FROM (VALUES ('Adult'), ('Child'), ('Senior')) v(ticket_type)),
enriched AS (
  SELECT c.cinema_id, d.qty, d.total_amount, cal.date_value,
         CAST(year(cal.date_value) AS INT) AS year, CAST(month(cal.date_value) AS INT) AS month,
         strftime(cal.date_value, '%b') AS month_name, CAST(dayofmonth(cal.date_value) AS INT) AS day_of_month,
         CAST(isodow(cal.date_value) AS INT) AS day_of_week, strftime(cal.date_value, '%a') AS day_name,
         CAST(weekofyear(cal.date_value) AS INT) AS week_of_year, CAST(dayofyear(cal.date_value) AS INT) AS day_of_year,
         CASE WHEN weekofyear(cal.date_value) IN (8, 9, 14, 15, 16, 17, 22, 23, 31, 32, 33, 34, 35, 36, 44, 45, 51, 52, 53)
              THEN 1 ELSE 0 END AS is_school_holiday_week,
         t.ticket_type
  FROM cinemas c CROSS JOIN cal CROSS JOIN types t
  LEFT JOIN daily d ON d.cinema_id = c.cinema_id AND d.ticket_date = cal.date_value AND d.ticket_type = t.ticket_type
)"""

_MODEL_ROWS = r"""
model_rows AS (
  SELECT CAST(date_value AS TIMESTAMP) AS ml_date_point, cinema_id, qty, year, month, month_name, day_of_month,
         day_of_week, day_name, week_of_year, day_of_year, is_school_holiday_week, ticket_type, date_value
  FROM enriched
),
training AS (SELECT * FROM model_rows WHERE date_value BETWEEN DATE '2023-03-01' AND DATE '2025-01-30'),
scoring AS (SELECT * FROM model_rows WHERE date_value BETWEEN DATE '2025-01-31' AND DATE '2025-03-31')"""

_TRAINING_COLUMNS = ("ml_date_point, cinema_id, qty, year, month, month_name, day_of_month, day_of_week, "
                     "day_name, week_of_year, day_of_year, is_school_holiday_week, ticket_type")

_ENRICHED_COLUMNS = ("cinema_id, qty, total_amount, date_value, year, month, month_name, day_of_month, "
                     "day_of_week, day_name, week_of_year, day_of_year, is_school_holiday_week, ticket_type")

# Seasonal-mean fit on the training window: status, weekday means and residual spread.
_SEASONAL = r"""
status AS (
  SELECT cinema_id, ticket_type, count(qty) AS n_obs,
         max(dup) AS dup
  FROM (SELECT cinema_id, ticket_type, qty,
               CASE WHEN qty IS NOT NULL AND count(qty) OVER (PARTITION BY cinema_id, ticket_type, ml_date_point) > 1
                    THEN 1 ELSE 0 END AS dup
        FROM training) GROUP BY ALL
),
fitted AS (SELECT cinema_id, ticket_type FROM status WHERE n_obs >= 2 AND dup = 0),
obs AS (SELECT t.* FROM training t JOIN fitted f USING (cinema_id, ticket_type) WHERE t.qty IS NOT NULL),
wd AS (SELECT cinema_id, ticket_type, day_of_week, avg(qty) AS mean_qty FROM obs GROUP BY ALL),
ser AS (
  SELECT o.cinema_id, o.ticket_type, avg(o.qty) AS series_mean, stddev_samp(o.qty - w.mean_qty) AS sigma,
         count(*) AS n_obs
  FROM obs o JOIN wd w USING (cinema_id, ticket_type, day_of_week) GROUP BY ALL
)"""

SALES_INGEST_SQL = "WITH" + _CHECKED + "\nSELECT * FROM clean"

SALES_REJECTS_SQL = ("WITH" + _CHECKED + "\nSELECT sale_id, reason, ticket_type AS raw_ticket_type, loaded_at "
                     "FROM checked WHERE reason IS NOT NULL")

SALES_AS_KNOWN_AT_SQL = SALES_INGEST_SQL.replace(
    "SELECT * FROM ticket_sales\n", "SELECT * FROM ticket_sales WHERE loaded_at < TIMESTAMP '2024-07-01 00:00:00'\n")

DAILY_SALES_SQL = "WITH" + _CHECKED + "," + _DAILY + "\nSELECT * FROM daily"

SALES_ENRICHED_SQL = "WITH" + _CHECKED + "," + _DAILY + "," + _CALENDAR + f"\nSELECT {_ENRICHED_COLUMNS} FROM enriched"

SALES_RECENT_SQL = SALES_ENRICHED_SQL + " WHERE date_value >= DATE '2024-12-31'"

SENIOR_SERIES_SQL = ("WITH" + _CHECKED + "," + _DAILY + "," + _CALENDAR +
                     "\nSELECT CAST(date_value AS TIMESTAMP) AS ml_date_point, CAST(sum(qty) AS BIGINT) AS qty "
                     "FROM enriched WHERE ticket_type = 'Senior' AND qty IS NOT NULL GROUP BY ALL")

_WITH_MODEL_ROWS = "WITH" + _CHECKED + "," + _DAILY + "," + _CALENDAR + "," + _MODEL_ROWS

TRAINING_SET_SQL = _WITH_MODEL_ROWS + f"\nSELECT {_TRAINING_COLUMNS} FROM training"

SCORING_SET_SQL = _WITH_MODEL_ROWS + f"\nSELECT {_TRAINING_COLUMNS} FROM scoring"

LATEST_TRAINING_ROWS_SQL = (_WITH_MODEL_ROWS + f"\nSELECT {_TRAINING_COLUMNS} FROM training "
                            "ORDER BY ml_date_point DESC, cinema_id ASC, ticket_type ASC LIMIT 10")

SALES_MONTHLY_BY_REGION_SQL = ("WITH" + _CHECKED + r"""
SELECT c.region, CAST(date_trunc('month', s.ticket_date) AS DATE) AS month, s.ticket_type,
       CAST(sum(s.qty) AS BIGINT) AS qty, CAST(sum(s.total_amount) AS DECIMAL(20,2)) AS total_amount,
       count(DISTINCT s.cinema_id) AS n_cinemas
FROM clean s LEFT JOIN cinemas c USING (cinema_id) GROUP BY ALL""")

HOLIDAY_UPLIFT_SQL = ("WITH" + _CHECKED + "," + _DAILY + "," + _CALENDAR + r""",
chain AS (
  SELECT ticket_type, date_value, is_school_holiday_week, day_of_week IN (6, 7) AS weekend, sum(qty) AS total
  FROM enriched WHERE date_value < DATE '2025-03-01' AND qty IS NOT NULL GROUP BY ALL
),
cells AS (
  SELECT ticket_type, is_school_holiday_week, weekend, count(*) AS n_days, avg(total) AS mean_qty
  FROM chain GROUP BY ALL
)
SELECT c.*, CASE WHEN b.mean_qty <> 0 THEN c.mean_qty / b.mean_qty END AS uplift
FROM cells c LEFT JOIN cells b ON b.ticket_type = c.ticket_type AND b.is_school_holiday_week = 0 AND NOT b.weekend""")

SERIES_GAPS_SQL = (_WITH_MODEL_ROWS + r""",
marked AS (
  SELECT cinema_id, ticket_type, date_value, qty,
         date_value - CAST(row_number() OVER (PARTITION BY cinema_id, ticket_type, qty IS NULL ORDER BY date_value) AS INT) AS grp
  FROM training
),
runs AS (
  SELECT cinema_id, ticket_type, max(n) AS longest_gap FROM (
    SELECT cinema_id, ticket_type, grp, count(*) AS n FROM marked WHERE qty IS NULL GROUP BY ALL) GROUP BY ALL
)
SELECT m.cinema_id, m.ticket_type, count(*) AS n_days, count(*) - count(m.qty) AS n_missing,
       CAST(coalesce(max(r.longest_gap), 0) AS INT) AS longest_gap,
       min(CASE WHEN m.qty IS NOT NULL THEN m.date_value END) AS first_day,
       max(CASE WHEN m.qty IS NOT NULL THEN m.date_value END) AS last_day
FROM marked m LEFT JOIN runs r USING (cinema_id, ticket_type) GROUP BY m.cinema_id, m.ticket_type""")

FORECAST_FREQUENCY_SQL = ("WITH" + _CHECKED + "," + _DAILY + r""",
gaps AS (
  SELECT cinema_id, ticket_type,
         datediff('day', lag(ticket_date) OVER (PARTITION BY cinema_id, ticket_type ORDER BY ticket_date), ticket_date) AS gap
  FROM daily
),
counts AS (SELECT cinema_id, ticket_type, gap, count(*) AS n FROM gaps WHERE gap IS NOT NULL GROUP BY ALL),
best AS (
  SELECT cinema_id, ticket_type, CAST(gap AS INT) AS step_days FROM counts
  QUALIFY row_number() OVER (PARTITION BY cinema_id, ticket_type ORDER BY n DESC, gap ASC) = 1
)
SELECT d.cinema_id, d.ticket_type, b.step_days, count(*) AS n_days
FROM daily d LEFT JOIN best b USING (cinema_id, ticket_type) GROUP BY d.cinema_id, d.ticket_type, b.step_days""")

FORECAST_FIT_STATUS_SQL = (_WITH_MODEL_ROWS + "," + _SEASONAL + r"""
SELECT cinema_id, ticket_type, n_obs,
       CASE WHEN n_obs >= 2 AND dup = 0 THEN 'ok' ELSE 'skipped' END AS status,
       CASE WHEN dup = 1 THEN 'duplicate_timestamps' WHEN n_obs < 2 THEN 'too_few_observations' END AS message
FROM status""")

SEASONAL_MEAN_FIT_SQL = (_WITH_MODEL_ROWS + "," + _SEASONAL + r"""
SELECT w.cinema_id, w.ticket_type, CAST(w.day_of_week AS INT) AS day_of_week, w.mean_qty, s.series_mean, s.sigma, s.n_obs
FROM wd w JOIN ser s USING (cinema_id, ticket_type)""")

_SEASONAL_FORECAST = r""",
pred AS (
  SELECT r.cinema_id, r.ticket_type, r.ml_date_point AS ts, coalesce(w.mean_qty, s.series_mean) AS forecast, s.sigma
  FROM scoring r JOIN ser s USING (cinema_id, ticket_type)
  LEFT JOIN wd w USING (cinema_id, ticket_type, day_of_week)
)"""

SEASONAL_MEAN_FORECAST_SQL = (_WITH_MODEL_ROWS + "," + _SEASONAL + _SEASONAL_FORECAST + r"""
SELECT cinema_id, ticket_type, ts, forecast, forecast - 1.959963984540054 * sigma AS lower_bound,
       forecast + 1.959963984540054 * sigma AS upper_bound FROM pred""")

FORECAST_EXOGENOUS_SQL = (_WITH_MODEL_ROWS + "," + _SEASONAL + r""",
cell AS (SELECT cinema_id, ticket_type, day_of_week, is_school_holiday_week, avg(qty) AS cell_mean FROM obs GROUP BY ALL),
ser2 AS (
  SELECT o.cinema_id, o.ticket_type, stddev_samp(o.qty - c.cell_mean) AS sigma
  FROM obs o JOIN cell c USING (cinema_id, ticket_type, day_of_week, is_school_holiday_week) GROUP BY ALL
),
pred AS (
  SELECT r.cinema_id, r.ticket_type, r.ml_date_point AS ts,
         coalesce(c.cell_mean, w.mean_qty, s.series_mean) AS forecast, x.sigma
  FROM scoring r JOIN ser s USING (cinema_id, ticket_type) JOIN ser2 x USING (cinema_id, ticket_type)
  LEFT JOIN wd w USING (cinema_id, ticket_type, day_of_week)
  LEFT JOIN cell c USING (cinema_id, ticket_type, day_of_week, is_school_holiday_week)
)
SELECT cinema_id, ticket_type, ts, forecast, forecast - 1.959963984540054 * sigma AS lower_bound,
       forecast + 1.959963984540054 * sigma AS upper_bound FROM pred""")

FORECAST_OVERLAY_SQL = (_WITH_MODEL_ROWS + "," + _SEASONAL + _SEASONAL_FORECAST + r"""
SELECT 'Actual' AS kind, cinema_id, ticket_type, date_value, qty AS actual, CAST(NULL AS DOUBLE) AS forecast,
       CAST(NULL AS DOUBLE) AS lower_bound, CAST(NULL AS DOUBLE) AS upper_bound
FROM enriched WHERE date_value BETWEEN DATE '2025-01-01' AND DATE '2025-03-01'
UNION ALL
SELECT 'Forecast', cinema_id, ticket_type, CAST(ts AS DATE), CAST(NULL AS BIGINT), forecast,
       forecast - 1.959963984540054 * sigma, forecast + 1.959963984540054 * sigma
FROM pred WHERE ts >= TIMESTAMP '2025-02-22 00:00:00'""")

FORECAST_ACCURACY_REPORT_SQL = (_WITH_MODEL_ROWS + "," + _SEASONAL + _SEASONAL_FORECAST + r""",
scored AS (
  SELECT p.*, r.qty AS actual, p.forecast - 1.959963984540054 * p.sigma AS lo,
         p.forecast + 1.959963984540054 * p.sigma AS hi
  FROM pred p JOIN scoring r ON r.cinema_id = p.cinema_id AND r.ticket_type = p.ticket_type AND r.ml_date_point = p.ts
)
SELECT cinema_id, ticket_type, count(actual) AS n_actual,
       avg(CASE WHEN actual IS NOT NULL AND actual <> 0 THEN abs(forecast - actual) / abs(actual) END) AS mape,
       avg(CASE WHEN actual IS NOT NULL THEN abs(forecast - actual) END) AS mae,
       avg(CASE WHEN actual IS NOT NULL THEN forecast - actual END) AS bias,
       avg(CASE WHEN actual IS NOT NULL THEN CASE WHEN lo <= actual AND actual <= hi THEN 1.0 ELSE 0.0 END END) AS coverage
FROM scored GROUP BY ALL""")

FORECAST_EVALUATE_SQL = (_WITH_MODEL_ROWS + r""",
folds AS (SELECT * FROM (VALUES (1, DATE '2024-11-02', DATE '2024-12-01'), (2, DATE '2024-12-02', DATE '2024-12-31'),
                                (3, DATE '2025-01-01', DATE '2025-01-30')) v(fold, test_start, test_end)),
tr AS (SELECT t.*, f.fold FROM training t JOIN folds f ON t.date_value < f.test_start),
te AS (SELECT t.*, f.fold, f.test_start FROM training t JOIN folds f ON t.date_value BETWEEN f.test_start AND f.test_end),
st AS (
  SELECT cinema_id, ticket_type, fold, count(qty) AS n_obs, max(dup) AS dup FROM (
    SELECT cinema_id, ticket_type, fold, qty,
           CASE WHEN qty IS NOT NULL AND count(qty) OVER (PARTITION BY cinema_id, ticket_type, fold, ml_date_point) > 1
                THEN 1 ELSE 0 END AS dup FROM tr) GROUP BY ALL
),
ok AS (SELECT cinema_id, ticket_type, fold FROM st WHERE n_obs >= 2 AND dup = 0),
obs AS (SELECT t.* FROM tr t JOIN ok USING (cinema_id, ticket_type, fold) WHERE t.qty IS NOT NULL),
wd AS (SELECT cinema_id, ticket_type, fold, day_of_week, avg(qty) AS mean_qty FROM obs GROUP BY ALL),
ser AS (
  SELECT o.cinema_id, o.ticket_type, o.fold, avg(o.qty) AS series_mean, stddev_samp(o.qty - w.mean_qty) AS sigma
  FROM obs o JOIN wd w USING (cinema_id, ticket_type, fold, day_of_week) GROUP BY ALL
),
pred AS (
  SELECT e.cinema_id, e.ticket_type, e.fold, e.test_start, e.qty AS actual,
         coalesce(w.mean_qty, s.series_mean) AS forecast, s.sigma
  FROM te e JOIN ser s USING (cinema_id, ticket_type, fold)
  LEFT JOIN wd w USING (cinema_id, ticket_type, fold, day_of_week)
)
SELECT cinema_id, ticket_type, fold, test_start, count(actual) AS n_test,
       avg(CASE WHEN actual IS NOT NULL AND actual <> 0 THEN abs(forecast - actual) / abs(actual) END) AS mape,
       avg(CASE WHEN actual IS NOT NULL THEN abs(forecast - actual) END) AS mae,
       sqrt(avg(CASE WHEN actual IS NOT NULL THEN (forecast - actual) * (forecast - actual) END)) AS rmse,
       avg(CASE WHEN actual IS NOT NULL THEN
             CASE WHEN forecast - 1.959963984540054 * sigma <= actual AND actual <= forecast + 1.959963984540054 * sigma
                  THEN 1.0 ELSE 0.0 END END) AS coverage
FROM pred GROUP BY ALL""")

FORECAST_HORIZON_SQL = ("WITH" + _CHECKED + "," + _DAILY + "," + _CALENDAR + r""",
s AS (SELECT date_value AS d, sum(qty) AS qty FROM enriched WHERE ticket_type = 'Senior' AND qty IS NOT NULL GROUP BY ALL),
wd AS (SELECT isodow(d) AS dow, avg(qty) AS mean_qty FROM s GROUP BY ALL),
ser AS (SELECT avg(s.qty) AS series_mean, stddev_samp(s.qty - wd.mean_qty) AS sigma, max(d) AS last
        FROM s JOIN wd ON isodow(s.d) = wd.dow),
steps AS (SELECT CAST(h AS INT) AS step, CAST(last + CAST(h AS INT) AS TIMESTAMP) AS ts, series_mean, sigma
          FROM ser, range(1, 61) r(h))
SELECT step, ts, coalesce(wd.mean_qty, series_mean) AS forecast,
       coalesce(wd.mean_qty, series_mean) - 0.31863936396437515 * sigma AS lower_bound,
       coalesce(wd.mean_qty, series_mean) + 0.31863936396437515 * sigma AS upper_bound
FROM steps LEFT JOIN wd ON wd.dow = isodow(steps.ts)""")

SALES_QUALITY_REPORT_SQL = ("WITH" + _CHECKED + r""",
raw_rows AS (
  SELECT cinema_id, count(*) AS raw_rows,
         sum(CASE WHEN ticket_date IS NOT NULL AND loaded_at >= CAST(ticket_date + INTERVAL 2 DAY AS TIMESTAMP) THEN 1 ELSE 0 END) AS late_rows
  FROM ticket_sales GROUP BY ALL
),
distinct_rows AS (SELECT cinema_id, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM ticket_sales) GROUP BY ALL),
loads AS (SELECT sale_id, count(DISTINCT loaded_at) AS n_loads FROM ticket_sales GROUP BY ALL),
sales AS (
  SELECT c.cinema_id, count(*) AS sales, count(*) FILTER (WHERE l.n_loads > 1) AS corrected_sales,
         count(*) FILTER (WHERE c.reason IS NOT NULL) AS rejected_sales
  FROM checked c JOIN loads l USING (sale_id) GROUP BY ALL
)
SELECT r.cinema_id, r.raw_rows, r.raw_rows - d.n_distinct AS repeated_rows, CAST(r.late_rows AS BIGINT) AS late_rows,
       coalesce(s.sales, 0) AS sales, coalesce(s.corrected_sales, 0) AS corrected_sales,
       coalesce(s.rejected_sales, 0) AS rejected_sales
FROM raw_rows r JOIN distinct_rows d ON r.cinema_id IS NOT DISTINCT FROM d.cinema_id
LEFT JOIN sales s ON r.cinema_id IS NOT DISTINCT FROM s.cinema_id""")

SALES_RESTATEMENT_SQL = r"""
WITH versions AS (
  SELECT DISTINCT ON (sale_id, loaded_at) * FROM ticket_sales ORDER BY sale_id, loaded_at
),
v AS (SELECT *, lead(loaded_at) OVER (PARTITION BY sale_id ORDER BY loaded_at) AS next_at FROM versions),
checked AS (
  SELECT v.*, lower(regexp_replace(v.ticket_type, '^\s+|\s+$', '', 'g')) AS tk,
    (v.cinema_id IS NOT NULL AND c.cinema_id IS NOT NULL AND v.ticket_date IS NOT NULL
     AND lower(regexp_replace(v.ticket_type, '^\s+|\s+$', '', 'g')) IN ('adult', 'child', 'senior')
     AND v.qty IS NOT NULL AND v.total_amount IS NOT NULL) AS valid,
    CAST(v.ticket_date + INTERVAL 2 DAY AS TIMESTAMP) AS cutoff
  FROM v LEFT JOIN cinemas c ON v.cinema_id = c.cinema_id
),
first_fig AS (
  SELECT cinema_id, upper(substr(tk, 1, 1)) || substr(tk, 2) AS ticket_type, ticket_date,
         CAST(sum(qty) AS BIGINT) AS q, CAST(sum(total_amount) AS DECIMAL(20,2)) AS a
  FROM checked WHERE valid AND loaded_at < cutoff AND (next_at IS NULL OR next_at >= cutoff) GROUP BY ALL
),
final_fig AS (
  SELECT cinema_id, upper(substr(tk, 1, 1)) || substr(tk, 2) AS ticket_type, ticket_date,
         CAST(sum(qty) AS BIGINT) AS q, CAST(sum(total_amount) AS DECIMAL(20,2)) AS a,
         count(*) FILTER (WHERE loaded_at >= cutoff) AS late_sales
  FROM checked WHERE valid AND next_at IS NULL GROUP BY ALL
)
SELECT coalesce(f.cinema_id, l.cinema_id) AS cinema_id, coalesce(f.ticket_type, l.ticket_type) AS ticket_type,
       coalesce(f.ticket_date, l.ticket_date) AS ticket_date, f.q AS first_qty, l.q AS final_qty,
       f.a AS first_amount, l.a AS final_amount, coalesce(l.late_sales, 0) AS late_sales
FROM first_fig f FULL OUTER JOIN final_fig l
  ON f.cinema_id = l.cinema_id AND f.ticket_type = l.ticket_type AND f.ticket_date = l.ticket_date
WHERE f.q IS DISTINCT FROM l.q OR f.a IS DISTINCT FROM l.a"""

REVIEW_LOAD_SQL = r"""
SELECT review_id, cinema_id, review_date, name, email, lang, review, CAST(NULL AS VARCHAR) AS review_en,
       CAST(NULL AS VARCHAR) AS review_en_summary, offer, CAST(NULL AS DOUBLE) AS sentiment
FROM (SELECT DISTINCT * FROM customer_reviews)"""

REVIEW_WRITE_BACK_SQL = r"""
SELECT review_id, CASE WHEN cinema_id = 1 AND offer IS NULL THEN 'pending-' || CAST(review_id AS VARCHAR) ELSE offer END AS offer
FROM (SELECT DISTINCT * FROM customer_reviews)"""

REVIEW_RESUBMISSIONS_SQL = r"""
WITH r AS (
  SELECT DISTINCT * FROM customer_reviews
  WHERE name IS NOT NULL AND review IS NOT NULL AND regexp_replace(review, '^\s+|\s+$', '', 'g') <> ''
),
g AS (
  SELECT review_id, count(*) OVER w AS copies,
         first_value(review_id) OVER (PARTITION BY cinema_id, name, email, review ORDER BY review_date, review_id) AS kept
  FROM r WINDOW w AS (PARTITION BY cinema_id, name, email, review)
)
SELECT review_id, kept AS kept_review_id, CAST(copies AS INT) AS copies FROM g WHERE copies >= 2"""

TEXT_SENTIMENT_SQL = r"""
WITH r AS (SELECT DISTINCT review_id, review FROM customer_reviews),
lex AS (SELECT DISTINCT lower(word) AS word, kind FROM lexicon),
w AS (
  SELECT review_id, list_transform(regexp_extract_all(review, '\p{L}+'), lambda x: lower(x)) AS ws FROM r
),
t AS (
  SELECT review_id, ws[i] AS word, CASE WHEN i > 1 THEN ws[i - 1] END AS prev
  FROM w, range(1, len(ws) + 1) g(i)
),
s AS (
  SELECT t.review_id,
         sum(CASE WHEN n.word IS NOT NULL THEN -1 ELSE 1 END * CASE WHEN p.kind = 'positive' THEN 1 ELSE -1 END) AS total,
         count(*) AS hits
  FROM t JOIN lex p ON p.word = t.word AND p.kind IN ('positive', 'negative')
  LEFT JOIN lex n ON n.word = t.prev AND n.kind = 'negator'
  GROUP BY ALL
)
SELECT r.review_id,
       CAST(CASE WHEN r.review IS NULL THEN NULL ELSE coalesce(s.hits, 0) END AS INT) AS hits,
       CASE WHEN r.review IS NULL THEN NULL WHEN s.hits > 0 THEN s.total / s.hits ELSE 0.0 END AS sentiment
FROM r LEFT JOIN s USING (review_id)"""

TEXT_TRANSLATE_SQL = r"""
WITH r AS (SELECT DISTINCT review_id, review, lower(regexp_replace(lang, '^\s+|\s+$', '', 'g')) AS lang_code
           FROM customer_reviews),
g AS (SELECT DISTINCT lower(src_lang) AS lang, word, word_en FROM glossary),
langs AS (SELECT DISTINCT lang FROM g),
todo AS (SELECT r.* FROM r JOIN langs l ON l.lang = r.lang_code WHERE r.lang_code <> 'en' AND r.review IS NOT NULL),
toks AS (
  SELECT review_id, lang_code, i, tok[i] AS t FROM (
    SELECT review_id, lang_code, regexp_extract_all(review, '\p{L}+|\P{L}+') AS tok FROM todo), range(1, len(tok) + 1) s(i)
),
rebuilt AS (
  SELECT toks.review_id, string_agg(coalesce(g.word_en, toks.t), '' ORDER BY toks.i) AS review_en
  FROM toks LEFT JOIN g ON g.lang = toks.lang_code AND g.word = lower(toks.t) GROUP BY ALL
)
SELECT r.review_id, r.lang_code,
       CASE WHEN r.review IS NULL OR r.lang_code IS NULL THEN NULL
            WHEN t.review_id IS NOT NULL THEN coalesce(b.review_en, r.review)
            ELSE r.review END AS review_en
FROM r LEFT JOIN todo t USING (review_id) LEFT JOIN rebuilt b USING (review_id)"""

REVIEW_TRANSLATION_GAPS_SQL = r"""
WITH r AS (SELECT DISTINCT review_id, review, lower(regexp_replace(lang, '^\s+|\s+$', '', 'g')) AS lang_code
           FROM customer_reviews),
g AS (SELECT DISTINCT lower(src_lang) AS lang_code, word FROM glossary),
toks AS (
  SELECT r.review_id, r.lang_code, lower(unnest(regexp_extract_all(r.review, '\p{L}+'))) AS word
  FROM r WHERE r.lang_code IN (SELECT lang_code FROM g)
)
SELECT t.lang_code, t.word, count(*) AS occurrences, count(DISTINCT t.review_id) AS n_reviews
FROM toks t LEFT JOIN g ON g.lang_code = t.lang_code AND g.word = t.word
WHERE g.word IS NULL GROUP BY ALL"""

CHAT_CONVERSATION_SQL = r"""
WITH c AS (SELECT DISTINCT * FROM support_chats),
m AS (
  SELECT chat_id,
         list({'role': lower(role), 'content': content} ORDER BY turn, sent_at, content NULLS FIRST) AS messages
  FROM c GROUP BY ALL
)
SELECT chat_id, messages, CAST(len(messages) AS INT) AS n_turns, messages[-1].role AS last_role,
       messages[-1].role = 'user' AS needs_reply
FROM m"""

PROMPT_TEMPLATE_SQL = rf"""
SELECT review_id,
       '{OFFER_INSTRUCTION.replace("'", "''")}' || chr(10) || '<review>'
       || replace(replace(replace(review, '&', '&amp;'), '<', '&lt;'), '>', '&gt;') || '</review>' AS prompt
FROM (SELECT DISTINCT review_id, review FROM customer_reviews) WHERE review IS NOT NULL"""

MODEL_STORE_SQL = (_WITH_MODEL_ROWS + "," + _SEASONAL + r""",
senior AS (SELECT date_value, sum(qty) AS qty FROM enriched WHERE ticket_type = 'Senior' AND qty IS NOT NULL GROUP BY ALL)
SELECT 'ticket_sales_forecast' AS model_name, 'seasonal_mean' AS method,
       count(*) FILTER (WHERE n_obs >= 2 AND dup = 0) AS n_series,
       count(*) FILTER (WHERE NOT (n_obs >= 2 AND dup = 0)) AS n_skipped,
       CAST(coalesce(sum(n_obs) FILTER (WHERE n_obs >= 2 AND dup = 0), 0) AS BIGINT) AS n_rows
FROM status
UNION ALL
SELECT 'ticket_sales_seniors', 'seasonal_mean', CASE WHEN count(*) >= 2 THEN 1 ELSE 0 END,
       CASE WHEN count(*) >= 2 THEN 0 ELSE 1 END, CASE WHEN count(*) >= 2 THEN count(*) ELSE 0 END
FROM senior""")


def reference_sql() -> dict[str, str]:
    """Query name to reference SQL, for every job whose result the rules fix exactly."""
    return {
        "sales_ingest": SALES_INGEST_SQL,
        "sales_rejects": SALES_REJECTS_SQL,
        "sales_upsert_merge": SALES_INGEST_SQL,
        "sales_as_known_at": SALES_AS_KNOWN_AT_SQL,
        "daily_sales": DAILY_SALES_SQL,
        "sales_stream_daily_totals": DAILY_SALES_SQL,
        "sales_enriched": SALES_ENRICHED_SQL,
        "sales_recent": SALES_RECENT_SQL,
        "senior_series": SENIOR_SERIES_SQL,
        "training_set": TRAINING_SET_SQL,
        "scoring_set": SCORING_SET_SQL,
        "latest_training_rows": LATEST_TRAINING_ROWS_SQL,
        "sales_monthly_by_region": SALES_MONTHLY_BY_REGION_SQL,
        "holiday_uplift": HOLIDAY_UPLIFT_SQL,
        "series_gaps": SERIES_GAPS_SQL,
        "forecast_frequency": FORECAST_FREQUENCY_SQL,
        "forecast_fit_status": FORECAST_FIT_STATUS_SQL,
        "seasonal_mean_fit": SEASONAL_MEAN_FIT_SQL,
        "seasonal_mean_forecast": SEASONAL_MEAN_FORECAST_SQL,
        "forecast_exogenous": FORECAST_EXOGENOUS_SQL,
        "forecast_overlay": FORECAST_OVERLAY_SQL,
        "forecast_accuracy_report": FORECAST_ACCURACY_REPORT_SQL,
        "forecast_evaluate": FORECAST_EVALUATE_SQL,
        "forecast_horizon": FORECAST_HORIZON_SQL,
        "sales_quality_report": SALES_QUALITY_REPORT_SQL,
        "sales_restatement": SALES_RESTATEMENT_SQL,
        "model_store": MODEL_STORE_SQL,
        "review_load": REVIEW_LOAD_SQL,
        "review_write_back": REVIEW_WRITE_BACK_SQL,
        "review_resubmissions": REVIEW_RESUBMISSIONS_SQL,
        "text_sentiment": TEXT_SENTIMENT_SQL,
        "text_translate": TEXT_TRANSLATE_SQL,
        "review_translation_gaps": REVIEW_TRANSLATION_GAPS_SQL,
        "chat_conversation": CHAT_CONVERSATION_SQL,
        "prompt_template": PROMPT_TEMPLATE_SQL,
        **_EXTRA,
    }


# ------------------------------------------------------- text and enrichment
# The pieces below are SQL builders over a relation ``src(id, text, ...)``.

# A sentence is the shortest run ending in '.', '!' or '?' followed by white
# space or the end of the text; whatever follows the last one is a sentence too.
_SENTENCE_RE = r"(?s).*?[.!?](?:\s|$)|(?s).+"


def _summary_sql(src: str, id_col: str, text_col: str, k: int = 2) -> str:
    """SQL CTEs ``summ_out(id, summary, n_sentences, summary_chars)`` over ``src``."""
    return rf"""
summ_s AS (
  SELECT {id_col} AS id, i AS si, regexp_replace(p[i], '^\s+|\s+$', '', 'g') AS sent
  FROM (SELECT {id_col}, regexp_extract_all({text_col}, '{_SENTENCE_RE}') AS p FROM {src} WHERE {text_col} IS NOT NULL),
       range(1, len(p) + 1) r(i)
),
summ_k AS (SELECT id, row_number() OVER (PARTITION BY id ORDER BY si) AS si, sent FROM summ_s WHERE sent <> ''),
summ_w AS (
  SELECT id, si, lower(unnest(regexp_extract_all(sent, '\p{{L}}+'))) AS w FROM summ_k
),
summ_f AS (SELECT id, w, count(*) AS f FROM summ_w GROUP BY ALL),
summ_score AS (
  SELECT k.id, k.si, k.sent, coalesce(avg(f.f), 0) AS score
  FROM summ_k k LEFT JOIN summ_w w ON w.id = k.id AND w.si = k.si LEFT JOIN summ_f f ON f.id = w.id AND f.w = w.w
  GROUP BY ALL
),
summ_rank AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY score DESC, si ASC) AS rk,
         count(*) OVER (PARTITION BY id) AS n FROM summ_score
),
summ_out AS (
  SELECT s.{id_col} AS id,
         CASE WHEN s.{text_col} IS NULL THEN NULL ELSE coalesce(t.summary, '') END AS summary,
         CASE WHEN s.{text_col} IS NULL THEN NULL ELSE coalesce(t.n, 0) END AS n_sentences
  FROM {src} s LEFT JOIN (
    SELECT id, string_agg(sent, ' ' ORDER BY si) AS summary, max(n) AS n FROM summ_rank WHERE rk <= {k} GROUP BY id
  ) t ON t.id = s.{id_col}
)"""


def _sentiment_sql(src: str, id_col: str, text_col: str) -> str:
    """SQL CTEs ``sent_out(id, hits, sentiment)`` over ``src``."""
    return rf"""
sent_lex AS (SELECT DISTINCT lower(word) AS word, kind FROM lexicon),
sent_w AS (
  SELECT {id_col} AS id, list_transform(regexp_extract_all({text_col}, '\p{{L}}+'), lambda x: lower(x)) AS ws
  FROM {src} WHERE {text_col} IS NOT NULL
),
sent_t AS (
  SELECT id, ws[i] AS word, CASE WHEN i > 1 THEN ws[i - 1] END AS prev FROM sent_w, range(1, len(ws) + 1) g(i)
),
sent_s AS (
  SELECT t.id,
         sum(CASE WHEN n.word IS NOT NULL THEN -1 ELSE 1 END * CASE WHEN p.kind = 'positive' THEN 1 ELSE -1 END) AS total,
         count(*) AS hits
  FROM sent_t t JOIN sent_lex p ON p.word = t.word AND p.kind IN ('positive', 'negative')
  LEFT JOIN sent_lex n ON n.word = t.prev AND n.kind = 'negator'
  GROUP BY ALL
),
sent_out AS (
  SELECT s.{id_col} AS id,
         CAST(CASE WHEN s.{text_col} IS NULL THEN NULL ELSE coalesce(x.hits, 0) END AS INT) AS hits,
         CASE WHEN s.{text_col} IS NULL THEN NULL WHEN x.hits > 0 THEN x.total / x.hits ELSE 0.0 END AS sentiment
  FROM {src} s LEFT JOIN sent_s x ON x.id = s.{id_col}
)"""


_TRANSLATED = r"""
loaded AS (SELECT DISTINCT * FROM customer_reviews),
tr_r AS (SELECT review_id, review, lower(regexp_replace(lang, '^\s+|\s+$', '', 'g')) AS lang_code FROM loaded),
tr_g AS (SELECT DISTINCT lower(src_lang) AS lang, word, word_en FROM glossary),
tr_langs AS (SELECT DISTINCT lang FROM tr_g),
tr_todo AS (SELECT r.* FROM tr_r r JOIN tr_langs l ON l.lang = r.lang_code WHERE r.lang_code <> 'en' AND r.review IS NOT NULL),
tr_toks AS (
  SELECT review_id, lang_code, i, tok[i] AS t FROM (
    SELECT review_id, lang_code, regexp_extract_all(review, '\p{L}+|\P{L}+') AS tok FROM tr_todo), range(1, len(tok) + 1) s(i)
),
tr_rebuilt AS (
  SELECT k.review_id, string_agg(coalesce(g.word_en, k.t), '' ORDER BY k.i) AS review_en
  FROM tr_toks k LEFT JOIN tr_g g ON g.lang = k.lang_code AND g.word = lower(k.t) GROUP BY ALL
),
translated AS (
  SELECT l.*, CASE WHEN r.review IS NULL OR r.lang_code IS NULL THEN NULL
                   WHEN t.review_id IS NOT NULL THEN coalesce(b.review_en, r.review)
                   ELSE r.review END AS review_en
  FROM loaded l JOIN tr_r r USING (review_id) LEFT JOIN tr_todo t USING (review_id) LEFT JOIN tr_rebuilt b USING (review_id)
)"""

_ENRICHED = ("WITH" + _TRANSLATED + "," + _sentiment_sql("translated", "review_id", "review_en") + ","
             + _summary_sql("translated", "review_id", "review_en") + r""",
enriched AS (
  SELECT t.review_id, t.cinema_id, t.review_date, t.name, t.email, t.lang, t.review, t.review_en,
         m.summary AS review_en_summary, t.offer, s.sentiment
  FROM translated t JOIN sent_out s ON s.id = t.review_id JOIN summ_out m ON m.id = t.review_id
)""")

TEXT_SUMMARIZE_SQL = ("WITH loaded AS (SELECT DISTINCT review_id, review FROM customer_reviews),"
                      + _summary_sql("loaded", "review_id", "review") + r"""
SELECT id AS review_id, summary, CAST(n_sentences AS INT) AS n_sentences, CAST(length(summary) AS INT) AS summary_chars
FROM summ_out""")

REVIEW_ENRICHMENT_SQL = _ENRICHED + "\nSELECT * FROM enriched"

REVIEW_LABELS_SQL = _ENRICHED + r"""
SELECT review_id,
       CASE WHEN sentiment > 0.5 THEN 'happy' WHEN sentiment > 0 THEN 'mixed' ELSE 'unhappy' END AS mood,
       CASE WHEN lang = 'en' THEN 'en' WHEN lang = 'fr' THEN 'fr' ELSE 'other' END AS lang_band,
       strftime(review_date, '%Y-%m-%d %H:%M:%S') || ' | ' || substr(review, 1, 40) || ' ... '
         || CASE WHEN sentiment > 0.5 THEN ' 😊 ' WHEN sentiment > 0 THEN ' 🤨 ' ELSE ' 🤬 ' END
         || CASE WHEN lang = 'en' THEN ' 🇬🇧 ' WHEN lang = 'fr' THEN ' 🇫🇷 ' ELSE ' 🏴 ' END AS review_title
FROM enriched"""

REVIEW_SENTIMENT_BY_CINEMA_SQL = _ENRICHED + r"""
SELECT cinema_id, CAST(date_trunc('month', review_date) AS DATE) AS month, count(*) AS n_reviews,
       count(sentiment) AS n_scored, avg(sentiment) AS mean_sentiment,
       avg(CASE WHEN sentiment IS NOT NULL THEN CASE WHEN sentiment > 0 THEN 1.0 ELSE 0.0 END END) AS share_happy
FROM enriched GROUP BY ALL"""

REVIEW_COMPLAINT_WORDS_SQL = _ENRICHED + r""",
scored AS (SELECT review_id, cinema_id, sentiment > 0 AS happy, review_en FROM enriched WHERE sentiment IS NOT NULL),
totals AS (SELECT cinema_id, count(*) FILTER (WHERE NOT happy) AS u_all, count(*) FILTER (WHERE happy) AS h_all FROM scored GROUP BY ALL),
used AS (SELECT cinema_id, word, count(*) FILTER (WHERE NOT happy) AS u, count(*) FILTER (WHERE happy) AS h
         FROM (SELECT DISTINCT review_id, cinema_id, happy, lower(unnest(regexp_extract_all(review_en, '\p{L}+'))) AS word FROM scored)
         WHERE word NOT IN (SELECT lower(word) FROM lexicon) GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY cinema_id ORDER BY u * greatest(h_all, 1) - h * greatest(u_all, 1) DESC, word) AS rank
           FROM used JOIN totals USING (cinema_id) WHERE u * greatest(h_all, 1) > h * greatest(u_all, 1))
SELECT cinema_id, CAST(rank AS INT) AS rank, word, u AS unhappy_reviews, h AS happy_reviews,
       u / greatest(u_all, 1) - h / greatest(h_all, 1) AS gap
FROM ranked WHERE rank <= 10"""

REVIEW_TRANSLATE_TO_SQL = "WITH" + _TRANSLATED + r""",
back AS (SELECT lower(word_en) AS en, min(word) AS word FROM glossary WHERE src_lang = 'fr' GROUP BY ALL),
own AS (SELECT DISTINCT review_id, lower(regexp_replace(lang, '^\s+|\s+$', '', 'g')) AS lang_code, review FROM customer_reviews),
runs AS (SELECT review_id, generate_subscripts(p, 1) AS i, unnest(p) AS run
         FROM (SELECT review_id, regexp_extract_all(review_en, '\p{L}+|\P{L}+') AS p FROM translated WHERE review_en IS NOT NULL)),
french AS (SELECT review_id, string_agg(coalesce(word, run), '' ORDER BY i) AS text FROM runs LEFT JOIN back ON lower(run) = en GROUP BY ALL)
SELECT o.review_id, o.lang_code, CASE WHEN o.lang_code = 'fr' THEN o.review WHEN t.review_en = '' THEN '' ELSE f.text END AS translated
FROM own o LEFT JOIN translated t USING (review_id) LEFT JOIN french f USING (review_id)"""

DECLARED_SALES_LOAD_SQL = "WITH" + _CHECKED + r""",
loads AS (SELECT 'clean' AS load_name, * FROM clean UNION ALL BY NAME SELECT 'raw' AS load_name, * FROM ticket_sales),
nulls AS (SELECT load_name, count(*) - count(sale_id) AS sale_id, count(*) - count(cinema_id) AS cinema_id,
                 count(*) - count(ticket_date) AS ticket_date, count(*) - count(ticket_type) AS ticket_type, count(*) - count(qty) AS qty,
                 count(*) - count(total_amount) AS total_amount, count(*) - count(loaded_at) AS loaded_at
          FROM loads GROUP BY load_name),
long AS (UNPIVOT nulls ON COLUMNS(* EXCLUDE load_name) INTO NAME column_name VALUE null_rows),
verdict AS (SELECT load_name, sum(null_rows) = 0 AS accepted FROM long GROUP BY ALL)
SELECT load_name, column_name, null_rows, accepted,
       (SELECT count(*) FROM loads WHERE load_name = CASE WHEN v.accepted THEN v.load_name ELSE 'clean' END) AS stored_rows
FROM long JOIN verdict v USING (load_name)"""

TEXT_EXTRACT_ANSWER_SQL = rf"""
WITH loaded AS (SELECT DISTINCT review_id, review FROM customer_reviews),
q AS (
  SELECT question_id, review_id,
         list_distinct(list_filter(list_transform(regexp_extract_all(question, '\p{{L}}+'), lambda x: lower(x)),
           lambda w: NOT list_contains(['the', 'a', 'an', 'was', 'were', 'is', 'are', 'did', 'do', 'does', 'what',
             'how', 'they', 'about', 'say', 'said', 'like', 'of', 'to', 'in', 'on', 'at'], w))) AS qw
  FROM review_questions
),
s AS (
  SELECT review_id, row_number() OVER (PARTITION BY review_id ORDER BY i) AS si, sent FROM (
    SELECT review_id, i, regexp_replace(p[i], '^\s+|\s+$', '', 'g') AS sent
    FROM (SELECT review_id, regexp_extract_all(review, '{_SENTENCE_RE}') AS p FROM loaded WHERE review IS NOT NULL),
         range(1, len(p) + 1) r(i)) WHERE sent <> ''
),
scored AS (
  SELECT q.question_id, s.si, s.sent, len(q.qw) AS nq,
         len(list_intersect(q.qw, list_transform(regexp_extract_all(s.sent, '\p{{L}}+'), lambda x: lower(x)))) AS c
  FROM q JOIN s USING (review_id)
),
best AS (
  SELECT question_id, sent, c, nq FROM scored
  QUALIFY row_number() OVER (PARTITION BY question_id ORDER BY c DESC, si ASC) = 1
)
SELECT q.question_id, q.review_id,
       CASE WHEN b.c > 0 AND b.nq > 0 THEN b.sent END AS answer,
       CASE WHEN b.c > 0 AND b.nq > 0 THEN b.c / b.nq END AS score
FROM q LEFT JOIN best b USING (question_id)"""

SALES_PRICE_PER_TICKET_SQL = ("WITH" + _CHECKED + r"""
SELECT cinema_id, ticket_type, CAST(date_trunc('month', ticket_date) AS DATE) AS month,
       CAST(sum(qty) AS BIGINT) AS tickets, CAST(sum(total_amount) AS DECIMAL(20,2)) AS revenue,
       count(*) FILTER (WHERE qty < 0) AS refunds,
       CASE WHEN sum(qty) > 0 THEN CAST(sum(total_amount) AS DOUBLE) / sum(qty) END AS price_per_ticket
FROM clean GROUP BY ALL""")

_EXTRA = {
    "review_translate_to": REVIEW_TRANSLATE_TO_SQL,
    "review_complaint_words": REVIEW_COMPLAINT_WORDS_SQL,
    "declared_sales_load": DECLARED_SALES_LOAD_SQL,
    "sales_price_per_ticket": SALES_PRICE_PER_TICKET_SQL,
    "text_summarize": TEXT_SUMMARIZE_SQL,
    "review_enrichment": REVIEW_ENRICHMENT_SQL,
    "review_stream_enrichment": REVIEW_ENRICHMENT_SQL,
    "review_labels": REVIEW_LABELS_SQL,
    "review_sentiment_by_cinema": REVIEW_SENTIMENT_BY_CINEMA_SQL,
    "text_extract_answer": TEXT_EXTRACT_ANSWER_SQL,
}

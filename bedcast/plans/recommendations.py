"""Jobs of the over-capacity recommendation family."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bedcast.operators.enrich import enrich_with_generator
from bedcast.operators.metrics import regression_metrics
from bedcast.operators.metrics import residual_histogram as histogram
from bedcast.operators.recommend import (
    ACTION_ITEMS,
    BRIEFING_TEMPLATE,
    DEFAULT_REASONING,
    PLAN_ACTIONS,
    PLAN_TIMELINE,
    REASON_SENTENCES,
    RECOMMENDATION_COLUMNS,
    patterns,
    recommendation_table,
    with_messages,
)
from bedcast.operators.recommend import briefing_prompts as render_briefings
from bedcast.operators.recommend import response_plans as plans_of
from bedcast.operators.series import scored_lines
from bedcast.plans.common import occupancy_lines
from bedcast.plans.sql import LINES_CTE, RECS_CTE, SCORED_CTE
from bedcast.plans.common import recommendation_rows
from bedcast.session import fresh_folder
from bedcast.sources.files import read_json, save_table, write_json


def over_capacity_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which programs will be over capacity in the test period, when, and how badly.

    Forecast = mean of the previous seven rows of the series; recommendations are the test
    rows of eligible series whose forecast is above the capacity of the series' first test
    row, graded LOW / MEDIUM / HIGH and carrying the series' historical profile. The table is
    written to the shared folder and returned as read back.
    """
    recs = recommendation_table(recommendation_rows(spark, tables_dir))
    return save_table(spark, recs, "recommendations")


# What over_capacity_recommendations returns, in DuckDB SQL over the input tables.
OVER_CAPACITY_RECOMMENDATIONS_SQL = (
    "WITH " + LINES_CTE + "," + SCORED_CTE + "," + RECS_CTE + """
SELECT shelter_name, program_name, date, predicted_occupancy, capacity, excess, severity,
  avg_occupancy, max_occupancy, occupancy_volatility, avg_daily_influx, max_daily_influx,
  seasonal_peak_factor, capacity_utilization_rate, excess_percentage
FROM graded
""")


def _recs_with_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_messages(recommendation_rows(spark, tables_dir))


def recommendation_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered reason codes, reason sentences, severity-specific actions and a readable message."""
    return _recs_with_messages(spark, tables_dir).select(
        "shelter_name", "program_name", "date", "severity", "excess", "reason_codes", "reasoning",
        "action_items", "message")


def recommendation_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recommendation counts by severity, season, shelter and overall, with HIGH counts."""
    return patterns(recommendation_rows(spark, tables_dir))


def _scorecard_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per eligible series: test rows, scored rows, MAE, RMSE and recommendation count.

    The scored lines are already partitioned by series, so this aggregate adds no shuffle, and
    the recommendation count is a conditional count in the same pass.
    """
    scored = scored_lines(occupancy_lines(spark, tables_dir))
    test = scored.where(F.col("eligible") & F.col("is_test"))
    ok = F.col("forecast").isNotNull() & F.col("occupancy").isNotNull()
    err = F.when(ok, F.col("occupancy") - F.col("forecast"))
    return test.groupBy("shelter_name", "program_name").agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.count_if(ok).alias("scored_rows"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.count_if(F.col("forecast") > F.col("ref_capacity")).alias("recommendations"),
    )


def series_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-series forecast error and recommendation count, plus one overall row (keys NULL)."""
    per = _scorecard_series(spark, tables_dir)
    total = per.agg(
        F.sum("test_rows").cast("bigint").alias("test_rows"),
        F.sum("scored_rows").cast("bigint").alias("scored_rows"),
        F.avg("mae").alias("mae"),
        F.avg("rmse").alias("rmse"),
        F.sum("recommendations").cast("bigint").alias("recommendations"),
    ).select(F.lit(None).cast("string").alias("shelter_name"), F.lit(None).cast("string").alias("program_name"), "*")
    return per.unionByName(total)


def _ranked(df: DataFrame, order: list, cols: list[str], k: int = 5) -> DataFrame:
    """The first ``k`` rows in ``order`` with ``rank`` 1..k (a top-k, then a window over k rows)."""
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *cols)


def best_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five series with the lowest test RMSE of the seven-row-mean forecast."""
    per = _scorecard_series(spark, tables_dir).where(F.col("rmse").isNotNull())
    return _ranked(per, [F.col("rmse").asc(), F.col("shelter_name").asc(), F.col("program_name").asc()],
                   ["shelter_name", "program_name", "rmse", "mae"])


def most_flagged_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five series with the most recommendations, with their HIGH counts."""
    recs = recommendation_rows(spark, tables_dir)
    per = recs.groupBy("shelter_name", "program_name").agg(
        F.count(F.lit(1)).alias("recommendations"), F.count_if(F.col("severity") == "HIGH").alias("high"))
    return _ranked(per, [F.col("recommendations").desc(), F.col("shelter_name").asc(), F.col("program_name").asc()],
                   ["shelter_name", "program_name", "recommendations", "high"])


def high_risk_shelters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five shelters with the most HIGH recommendations (at least one)."""
    recs = recommendation_rows(spark, tables_dir)
    per = recs.groupBy("shelter_name").agg(
        F.count_if(F.col("severity") == "HIGH").alias("high"), F.count(F.lit(1)).alias("recommendations"))
    return _ranked(per.where(F.col("high") >= 1), [F.col("high").desc(), F.col("shelter_name").asc()],
                   ["shelter_name", "high", "recommendations"])


def response_plans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule-based response plan per recommendation."""
    return plans_of(recommendation_rows(spark, tables_dir))


def briefing_prompts(spark: SparkSession, tables_dir: str, template: str = BRIEFING_TEMPLATE) -> DataFrame:
    """Each recommendation rendered as a planning briefing (template is a parameter)."""
    return render_briefings(_recs_with_messages(spark, tables_dir), template)


EXPORT_COLUMNS = RECOMMENDATION_COLUMNS + ["reasoning", "action_items", "message"]


def recommendations_json_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write recommendations with their messages as JSON records to a fresh folder; return them read back."""
    recs = _recs_with_messages(spark, tables_dir).select(*EXPORT_COLUMNS)
    path = write_json(recs, fresh_folder(spark, "recommendations-json"))
    return read_json(spark, path, recs.schema).select(*EXPORT_COLUMNS)


def enrich_recommendations(spark: SparkSession, tables_dir: str, generator=None,
                           max_concurrent_calls: int = 8) -> DataFrame:
    """Every recommendation with generated planning advice from its briefing, failures kept per row.

    Without a generator the advice is the row's response plan rendered as text, computed as a
    column expression. The enriched rows are written as JSON records and returned read back.
    """
    recs = _recs_with_messages(spark, tables_dir)
    with_prompt = render_briefings(recs, BRIEFING_TEMPLATE, keep=["excess", "capacity"])
    enriched = enrich_with_generator(with_prompt, generator, max_concurrent_calls)
    out = enriched.select("shelter_name", "program_name", "date", "severity", "excess", "prompt", "llm_feedback",
                          "feedback_error")
    path = write_json(out, fresh_folder(spark, "enriched-recommendations"))
    return read_json(spark, path, out.schema).select(*out.columns)


def baseline_forecast_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MAE, MSE, RMSE, R² and MAPE of the seven-row-mean forecast over eligible test lines."""
    scored = scored_lines(occupancy_lines(spark, tables_dir)).where(F.col("eligible") & F.col("is_test"))
    return regression_metrics(scored, "occupancy", "forecast")


def residual_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fifty equal-width bins of the seven-row-mean forecast residuals (occupancy - forecast)."""
    scored = scored_lines(occupancy_lines(spark, tables_dir)).where(
        F.col("eligible") & F.col("is_test") & F.col("forecast").isNotNull() & F.col("occupancy").isNotNull())
    residuals = save_table(spark, scored.select((F.col("occupancy") - F.col("forecast")).alias("residual")),
                           "residuals")
    return histogram(spark, residuals, "residual", 50)


def _sql_text(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _sql_list(items: list[str]) -> str:
    return "[" + ", ".join(_sql_text(x) for x in items) + "]"


_REC_BASE = "WITH " + LINES_CTE + "," + SCORED_CTE + "," + RECS_CTE

RECOMMENDATION_MESSAGES_SQL = _REC_BASE + f""",
c AS (
  SELECT *, list_filter([
      CASE WHEN month(date) IN (12, 1, 2) THEN 'winter' WHEN month(date) IN (6, 7, 8) THEN 'summer' END,
      CASE WHEN forecast > s_max * 1.1 THEN 'above_max' WHEN forecast > s_mean * 1.2 THEN 'above_average' END,
      CASE WHEN s_std > s_mean * 0.3 THEN 'volatile' END], lambda x: x IS NOT NULL) AS reason_codes
  FROM graded
),
m AS (
  SELECT *, list_transform(reason_codes, lambda x: CASE x
      {' '.join(f"WHEN {_sql_text(k)} THEN {_sql_text(v)}" for k, v in REASON_SENTENCES.items())} END) AS reasoning,
    CASE severity {' '.join(f"WHEN {_sql_text(k)} THEN {_sql_list(v)}" for k, v in ACTION_ITEMS.items())} END
      AS action_items
  FROM c
)
SELECT shelter_name, program_name, date, severity, excess, reason_codes, reasoning, action_items,
  shelter_name || ', ' || program_name || ': short of ' || excess || ' beds on the night of '
  || strftime(date, '%Y-%m-%d') || '. '
  || CASE WHEN len(reasoning) > 0 THEN array_to_string(reasoning, ' ') ELSE {_sql_text(DEFAULT_REASONING)} END
  || ' Next steps: ' || array_to_string(action_items, '; ') AS message
FROM m
"""

RECOMMENDATION_PATTERNS_SQL = _REC_BASE + """,
s AS (SELECT severity, shelter_name,
        CASE WHEN month(date) IN (12, 1, 2) THEN 'Winter' WHEN month(date) IN (3, 4, 5) THEN 'Spring'
             WHEN month(date) IN (6, 7, 8) THEN 'Summer' ELSE 'Fall' END AS season FROM graded)
SELECT 'severity' AS dimension, severity AS value, count(*) AS recommendations, count_if(severity = 'HIGH') AS high
FROM s GROUP BY severity
UNION ALL SELECT 'season', season, count(*), count_if(severity = 'HIGH') FROM s GROUP BY season
UNION ALL SELECT 'shelter', shelter_name, count(*), count_if(severity = 'HIGH') FROM s GROUP BY shelter_name
UNION ALL SELECT 'all', 'all', count(*), count_if(severity = 'HIGH') FROM s HAVING count(*) > 0
"""

_SCORECARD_BASE = "WITH " + LINES_CTE + "," + SCORED_CTE + """,
per AS (
  SELECT shelter_name, program_name, count(*) AS test_rows,
    count_if(forecast IS NOT NULL AND occupancy IS NOT NULL) AS scored_rows,
    avg(abs(occupancy - forecast)) AS mae, sqrt(avg((occupancy - forecast) * (occupancy - forecast))) AS rmse,
    count_if(coalesce(forecast > ref_capacity, false)) AS recommendations
  FROM scored WHERE eligible AND is_test GROUP BY shelter_name, program_name
)
"""

SERIES_SCORECARD_SQL = _SCORECARD_BASE + """
SELECT * FROM per
UNION ALL
SELECT NULL, NULL, CAST(sum(test_rows) AS BIGINT), CAST(sum(scored_rows) AS BIGINT), avg(mae), avg(rmse),
  CAST(sum(recommendations) AS BIGINT) FROM per
"""

BEST_SERIES_SQL = _SCORECARD_BASE + """
SELECT CAST(row_number() OVER (ORDER BY rmse, shelter_name, program_name) AS INTEGER) AS rank,
  shelter_name, program_name, rmse, mae
FROM per WHERE rmse IS NOT NULL ORDER BY rank LIMIT 5
"""

MOST_FLAGGED_SERIES_SQL = _REC_BASE + """,
per AS (SELECT shelter_name, program_name, count(*) AS recommendations, count_if(severity = 'HIGH') AS high
        FROM graded GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY recommendations DESC, shelter_name, program_name) AS INTEGER) AS rank,
  shelter_name, program_name, recommendations, high
FROM per ORDER BY rank LIMIT 5
"""

HIGH_RISK_SHELTERS_SQL = _REC_BASE + """,
per AS (SELECT shelter_name, count_if(severity = 'HIGH') AS high, count(*) AS recommendations
        FROM graded GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY high DESC, shelter_name) AS INTEGER) AS rank,
  shelter_name, high, recommendations
FROM per WHERE high >= 1 ORDER BY rank LIMIT 5
"""

RESPONSE_PLANS_SQL = _REC_BASE + f"""
SELECT shelter_name, program_name, date, excess,
  CASE WHEN excess > 5 THEN 'HIGH' WHEN excess > 2 THEN 'MEDIUM' ELSE 'LOW' END AS risk_assessment,
  capacity + excess AS predicted_total,
  (capacity + excess) || ' guests are expected, ' || excess || ' more than there are funded beds.' AS root_cause,
  {_sql_list(PLAN_ACTIONS)} AS recommendations,
  [excess || ' additional beds', 'Staff for ' || excess || ' more clients',
   'Emergency funding for temporary accommodation'] AS resources_needed,
  {_sql_text(PLAN_TIMELINE)} AS timeline
FROM graded
"""

BASELINE_FORECAST_METRICS_SQL = "WITH " + LINES_CTE + "," + SCORED_CTE + """,
s AS (SELECT occupancy::DOUBLE AS y, forecast AS p FROM scored
      WHERE eligible AND is_test AND occupancy IS NOT NULL AND forecast IS NOT NULL)
SELECT count(*) AS rows, avg(abs(y - p)) AS mae, avg((y - p) * (y - p)) AS mse,
  sqrt(avg((y - p) * (y - p))) AS rmse,
  CASE WHEN var_pop(y) <> 0 THEN 1 - avg((y - p) * (y - p)) / var_pop(y) END AS r2,
  avg(abs((y - p) / (y + 1e-8))) * 100 AS mape
FROM s
"""

RESIDUAL_HISTOGRAM_SQL = "WITH " + LINES_CTE + "," + SCORED_CTE + """,
r AS (SELECT occupancy - forecast AS residual FROM scored
      WHERE eligible AND is_test AND occupancy IS NOT NULL AND forecast IS NOT NULL),
rng AS (SELECT min(residual) AS lo, max(residual) AS hi, (max(residual) - min(residual)) / 50 AS w FROM r),
b AS (SELECT CASE WHEN w > 0 THEN least(CAST(floor((residual - lo) / w) AS BIGINT) + 1, 50) ELSE 1 END AS bin
      FROM r, rng),
c AS (SELECT bin, count(*) AS n FROM b GROUP BY bin),
spine AS (SELECT CAST(i AS INTEGER) AS bin FROM range(1, 51) t(i), rng WHERE rng.lo IS NOT NULL)
SELECT spine.bin, lo + (spine.bin - 1) * w AS lower, lo + spine.bin * w AS upper, coalesce(c.n, 0) AS count
FROM spine CROSS JOIN rng LEFT JOIN c ON c.bin = spine.bin
"""

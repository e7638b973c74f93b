"""Repeat purchase prediction."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, exp, expr, inline

from salesmart.functions.days import CALENDAR_START_DATE
from salesmart.learning.linear import fit_linear
from salesmart.plans.dimensions import DIRECT_AGENT
from salesmart.plans.sales import (
    BUYER_ID_COLUMNS,
    get_current_sales,
    has_identified_buyer,
)
from salesmart.sources.feeds import Feeds
from salesmart.storage.scratch import materialize
from salesmart.storage.table import publish

FEATURES = {
    "log_sales": "ln(prior_sales)",
    "log_quarter_sales": "log1p(quarter_sales)",
    "log_year_sales": "log1p(year_sales)",
    "log_silence": "log1p(silent_days)",
    "log_tenure": "log1p(known_days)",
    # Expected number of purchases since the last one, at the buyer's historical purchase rate.
    "log_missed": "log1p(silent_days * prior_sales / (known_days - silent_days + 90))",
    "is_direct": f"CAST(agent_id = {DIRECT_AGENT} AS int)",
}


def predict_repeat_purchases(
    spark: SparkSession,
    feed_dir: str,
    output_dir: str | None = None,
    as_of: date = date(2024, 6, 30),
    horizon_days: int = 90,
) -> DataFrame:
    """Return each buyer's probability of buying again within the horizon after `as_of`, with the actual outcome.

    A logistic regression is trained on buyer snapshots from one horizon earlier and, to capture seasonality,
    one year earlier. Training uses no sales after `as_of`. The weights are written to `repeat_purchase_model`.
    """
    training_dates = {
        as_of - timedelta(days=days) for days in (horizon_days, max(horizon_days, 365))
    }
    feeds = Feeds(spark, feed_dir, strict=True)
    snapshots = materialize(
        build_buyer_snapshots(feeds, sorted({as_of, *training_dates}), horizon_days),
        "buyers",
    )
    training_data = snapshots.filter(col("as_of") < as_of).withColumn(
        "label", col("bought_again").cast("int")
    )
    model = fit_linear(training_data, list(FEATURES), "label", "binomial")
    publish(model.to_frame(spark), output_dir, "repeat_purchase_model")
    probability = (1 / (1 + exp(-model.score()))).alias("probability")
    return snapshots.filter(col("as_of") == as_of).select(
        *BUYER_ID_COLUMNS, "prior_sales", "bought_again", probability
    )


def build_buyer_snapshots(
    feeds: Feeds, days: list[date], horizon_days: int
) -> DataFrame:
    """Build end-of-day snapshots of the identified buyers with a sale on or before each date, in one aggregation."""
    sales = get_current_sales(feeds).filter(
        has_identified_buyer() & (col("bought_date") >= CALENDAR_START_DATE)
    )
    snapshot_exprs = []
    for day in days:
        age_days = f"datediff(DATE '{day}', bought_date)"
        snapshot_exprs.append(f"""struct(
                DATE '{day}' AS as_of,
                count_if({age_days} >= 0) AS prior_sales,
                count_if({age_days} BETWEEN 0 AND 89) AS quarter_sales,
                count_if({age_days} BETWEEN 0 AND 364) AS year_sales,
                min({age_days}) FILTER (WHERE {age_days} >= 0) AS silent_days,
                max({age_days}) AS known_days,
                bool_or({age_days} BETWEEN -{horizon_days} AND -1) AS bought_again
            )""")
    return (
        sales.groupBy(*BUYER_ID_COLUMNS)
        .agg(array(*map(expr, snapshot_exprs)).alias("states"))
        .select(*BUYER_ID_COLUMNS, inline("states"))
        .filter(col("prior_sales") > 0)
        .withColumns({name: expr(formula) for name, formula in FEATURES.items()})
    )

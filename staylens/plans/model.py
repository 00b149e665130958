"""Predicting whether an active subscription will deliver its promised uplift.

Each active subscription of a live hotel with an offer at its rate gets one
row of features describing what was promised and what the hotel earned
before the boost:

* ``f_rate``: the take-rate increase the hotel pays,
* ``f_uplift``: the promised revenue uplift as a fraction,
* ``f_log_baseline``: log of the offer's baseline revenue per day,
* ``f_log_history``: log of the hotel's mean nightly revenue in the history
  weeks before the baseline week,
* ``f_history_gap``: how far that history already is above or below the
  promised revenue per day (difference of logs),
* ``f_booked_share``: the share of history nights with revenue,
* ``f_trend``: the trend forecast of the baseline week against the history
  level (difference of logs),
* ``f_attributed_gap``: the hotel's history revenue from the attributed
  channels alone (the revenue the label counts) against the promised revenue
  per day (difference of logs).

The label ``delivered`` is 1 when the subscription's own attributed revenue
per boosted day exceeds the promised revenue per day by the report's
threshold (the "overdelivered" status), and 0 otherwise.  It is known only for
subscriptions that ran at least a full baseline week by the report date and
whose promise is positive; the others are ``unlabelled`` and only scored.
Labelled rows are split by a hash of the subscription id into ``train`` and
``holdout``, so the split is stable across runs and data volumes.

The classifier is Spark ML's logistic regression, trained distributed over
the training rows.  The feature table is checkpointed to the shared
checkpoint folder before fitting, so the iterations and the scoring read
stored rows instead of recomputing the joins.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.config import DEFAULT_PARAMS, ReportParams
from staylens.functions.dates import clamp_date
from staylens.functions.expressions import percent_ratio
from staylens.session import checkpoint_root

FEATURES = (
    "f_rate", "f_uplift", "f_log_baseline", "f_log_history", "f_history_gap",
    "f_booked_share", "f_trend", "f_attributed_gap",
)
MODEL_COLUMNS = (
    "subscription_id", "hotel_id", "city_name", "start_date", "boosted_days", *FEATURES,
    "delivered", "sample", "probability", "predicted",
)
HOLDOUT_BUCKETS = 5  # one bucket of five is held out


def _log1p_pos(c):
    return F.log1p(F.greatest(F.coalesce(c, F.lit(0.0)), F.lit(0.0)))


def delivery_features(
    matched: DataFrame,
    attributed: DataFrame,
    forecast: DataFrame,
    attributed_forecast: DataFrame,
    params: ReportParams = DEFAULT_PARAMS,
    history_weeks: int = 4,
) -> DataFrame:
    """One feature row per matched active subscription, with label and sample.

    ``matched`` may hold several offers per subscription; their baseline and
    uplift are averaged.  ``attributed`` has the subscription's own attributed
    revenue (absent means none), ``forecast`` the baseline-week forecast and
    ``attributed_forecast`` the same forecast over attributed-channel bookings.
    """
    per_sub = matched.groupBy("subscription_id", "hotel_id", "city_name", "start_date", "end_date").agg(
        F.max("take_rate_increase").alias("take_rate_increase"),
        F.avg("current_revenue").alias("current_revenue"),
        F.avg("revenue_delta").alias("revenue_delta"),
    )
    own = attributed.select("subscription_id", F.col("rev").alias("own_rev"))
    fc = forecast.select("subscription_id", "history_rev", "history_nights", "trend_forecast_rev")
    nights = float(7 * history_weeks)
    week = float(params.baseline_days)
    afc = attributed_forecast.select("subscription_id", F.col("history_rev").alias("attributed_history_rev"))
    df = (
        per_sub.join(own, "subscription_id", "left")
        .join(fc, "subscription_id", "left")
        .join(afc, "subscription_id", "left")
    )

    boosted = F.datediff(clamp_date(F.col("end_date"), params.as_of), F.col("start_date")).cast("int")
    base = F.col("current_revenue") / F.lit(week)
    promised = base * (F.lit(1.0) + F.col("revenue_delta") / F.lit(100.0))
    actual = F.coalesce(F.col("own_rev"), F.lit(0.0)) / F.col("boosted_days").cast("double")
    percent = percent_ratio(actual, F.col("_promised"))
    known = (F.col("boosted_days") >= F.lit(params.baseline_days)) & (F.col("_promised") > 0)
    label = F.when(known, (percent > F.lit(params.delivered_high)).cast("int"))
    history_level = _log1p_pos(F.col("history_rev") / F.lit(nights))

    bucket = F.pmod(F.xxhash64(F.col("subscription_id")), F.lit(HOLDOUT_BUCKETS))
    out = (
        df.withColumn("boosted_days", boosted)
        .withColumn("_promised", promised)
        .withColumn("delivered", label)
        .withColumn(
            "sample",
            F.when(F.col("delivered").isNull(), F.lit("unlabelled"))
            .when(bucket == 0, F.lit("holdout"))
            .otherwise(F.lit("train")),
        )
        .withColumn("f_rate", F.coalesce(F.col("take_rate_increase"), F.lit(0.0)))
        .withColumn("f_uplift", F.coalesce(F.col("revenue_delta"), F.lit(0.0)) / F.lit(100.0))
        .withColumn("f_log_baseline", _log1p_pos(base))
        .withColumn("f_log_history", history_level)
        .withColumn("f_history_gap", history_level - _log1p_pos(F.col("_promised")))
        .withColumn(
            "f_booked_share",
            F.coalesce(F.col("history_nights").cast("double"), F.lit(0.0)) / F.lit(nights),
        )
        .withColumn("f_trend", _log1p_pos(F.col("trend_forecast_rev") / F.lit(week)) - history_level)
        .withColumn(
            "f_attributed_gap",
            _log1p_pos(F.col("attributed_history_rev") / F.lit(nights)) - _log1p_pos(F.col("_promised")),
        )
    )
    return out.select(
        "subscription_id", "hotel_id", "city_name", "start_date", "boosted_days", *FEATURES,
        "delivered", "sample",
    )


def fit_and_score(
    features: DataFrame, reg_param: float = 0.01, max_iter: int = 100, columns: tuple[str, ...] = FEATURES
) -> DataFrame:
    """Train on the ``train`` rows and score every row.

    ``features`` needs the feature ``columns`` (non-NULL doubles),
    ``delivered`` and ``sample``.  Adds ``probability`` (of delivering) and
    ``predicted`` (0/1); both are NULL when there is nothing to train on.
    """
    spark = features.sparkSession
    checkpoint_root(spark)
    stored = features.checkpoint(eager=True)
    train = stored.where(F.col("sample") == "train").withColumn(
        "_label", F.col("delivered").cast("double")
    )
    if train.isEmpty():
        return stored.withColumn("probability", F.lit(None).cast("double")).withColumn(
            "predicted", F.lit(None).cast("int")
        )
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=list(columns), outputCol="_features"),
        LogisticRegression(
            featuresCol="_features", labelCol="_label", regParam=reg_param, maxIter=max_iter,
            probabilityCol="_probability", rawPredictionCol="_raw", predictionCol="_prediction",
        ),
    ])
    fitted = pipeline.fit(train)
    scored = fitted.transform(stored)
    return scored.withColumn(
        "probability", vector_to_array(F.col("_probability")).getItem(1)
    ).withColumn("predicted", F.col("_prediction").cast("int")).drop(
        "_features", "_probability", "_raw", "_prediction"
    )


def delivery_status_model(
    matched: DataFrame,
    attributed: DataFrame,
    forecast: DataFrame,
    attributed_forecast: DataFrame,
    params: ReportParams = DEFAULT_PARAMS,
) -> DataFrame:
    """Features, label, sample, predicted probability and class per subscription."""
    scored = fit_and_score(delivery_features(matched, attributed, forecast, attributed_forecast, params))
    return scored.select(*MODEL_COLUMNS)


def model_quality(scored: DataFrame) -> DataFrame:
    """Per labelled sample: rows, accuracy and the accuracy of always guessing the majority."""
    return (
        scored.where(F.col("delivered").isNotNull())
        .groupBy("sample")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg((F.col("predicted") == F.col("delivered")).cast("double")).alias("accuracy"),
            F.avg(F.col("delivered").cast("double")).alias("positive_rate"),
        )
        .withColumn("majority_accuracy", F.greatest(F.col("positive_rate"), 1 - F.col("positive_rate")))
    )

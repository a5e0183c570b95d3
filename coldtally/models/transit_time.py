"""Regression model for shipment transit time."""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coldtally import defaults
from coldtally.functions.text import normalize_key
from coldtally.functions.times import hours_between, timestamp_ntz_literal
from coldtally.models.artifacts import report_quality, store_and_reload
from coldtally.models.features import build_hashing_pipeline
from coldtally.operators.grouping import create_literal_df
from coldtally.operators.joins import union_all
from coldtally.operators.reconcile import reconcile
from coldtally.sources.tables import Source
from coldtally.storage.scratch import output_folder, pin
from coldtally.vocabulary import PAIR_KEYS

#: Regularization strength: roughly the number of trips a category needs to outweigh the prior.
_PRIOR_TRIPS = 10.0

#: Fraction of trips clipped at each tail, so outliers such as a mistyped year do not bias the fit.
_OUTLIER_QUANTILE = 0.01

#: Fallback prediction when there are no completed trips to train on.
_DEFAULT_TRANSIT_HOURS = 48.0


def transit_time_model(
    spark: SparkSession,
    source: Source,
    *,
    holdout_from: date = defaults.HOLDOUT_FROM,
    output: str | None = None,
) -> DataFrame:
    """Predict transit hours for every pair collected on or after ``holdout_from``.

    Trains a ridge regression on hashed categorical features, using trips completed before that
    date. The target is log hours, so effects are multiplicative and predictions are positive.
    """
    state = F.upper(normalize_key("state"))
    features = {
        "site_id": F.col("site_id"),
        "state": state,
        "mode_label": F.col("mode_label"),
        "thermal_type": F.col("thermal_type"),
        "lane": F.concat_ws("/", state, "mode_label"),
        "weekday": F.weekday(F.to_date("collected_at")),
    }
    hours = hours_between("collected_at", "delivery_time")
    cutoff = timestamp_ntz_literal(holdout_from)
    trips = pin(
        reconcile(spark, source)
        .main_rows("collected_at", "site_id", "state", "mode_label", "thermal_type")
        .withColumns({**features, "actual_hours": F.when(hours > 0, hours)})
    )
    completed = trips.filter(
        F.isnotnull("actual_hours") & (F.col("delivery_time") < cutoff)
    )
    quantiles = completed.approxQuantile(
        "actual_hours", [_OUTLIER_QUANTILE, 0.5, 1 - _OUTLIER_QUANTILE], 0.001
    )
    lower_bound, median, upper_bound = quantiles or [_DEFAULT_TRANSIT_HOURS] * 3

    def clip(value: Column | str) -> Column:
        return F.least(F.greatest(value, F.lit(lower_bound)), F.lit(upper_bound))

    # Add one row with null features so the model can be fit with little or no history.
    prior_df = create_literal_df(spark, [(median,)], "actual_hours double").coalesce(1)
    train_df = union_all([completed, prior_df])
    stages = [
        build_hashing_pipeline(train_df, list(features)),
        LinearRegression(
            regParam=_PRIOR_TRIPS / train_df.count(),
            standardization=False,
            solver="l-bfgs",
            maxIter=30,
            tol=1e-4,
        ),
    ]
    label = F.log(clip("actual_hours"))
    model = Pipeline(stages=stages).fit(train_df.withColumn("label", label))

    output_dir = output_folder(spark, output)
    predictions = (
        store_and_reload(model, output_dir)
        .transform(trips.filter(F.col("collected_at") >= cutoff))
        .select(
            *PAIR_KEYS,
            "actual_hours",
            clip(F.exp("prediction")).alias("predicted_hours"),
        )
    )

    def median_absolute_error(prediction: Column) -> Column:
        return F.percentile_approx(F.abs(F.col("actual_hours") - prediction), 0.5)

    metrics = predictions.agg(
        F.count("actual_hours").alias("trips"),
        median_absolute_error(F.col("predicted_hours")).alias("median_error_hours"),
        median_absolute_error(F.lit(median)).alias("baseline_error_hours"),
    )
    report_quality(metrics, output_dir)
    return predictions

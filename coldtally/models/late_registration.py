"""Model that predicts at delivery time which loggers will be registered late."""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldtally import defaults
from coldtally.functions.text import normalize_key
from coldtally.functions.times import timestamp_ntz_literal
from coldtally.models.artifacts import report_quality, store_and_reload
from coldtally.models.features import build_hashing_pipeline
from coldtally.operators.grouping import create_literal_df
from coldtally.operators.joins import union_all
from coldtally.operators.reconcile import reconcile
from coldtally.sources.tables import Source
from coldtally.storage.scratch import output_folder, pin

#: Strength of the zero-effect prior (L2 regularization), which stabilizes small sites and clients.
_PRIOR_WEIGHT = 5.0

#: Number of score histogram bins used to compute ROC AUC.
_SCORE_BINS = 10_000


def late_registration_model(
    spark: SparkSession,
    source: Source,
    *,
    holdout_from: date = defaults.HOLDOUT_FROM,
    deadline_days: int = defaults.DEADLINE_DAYS,
    output: str | None = None,
) -> DataFrame:
    """Predict the late registration probability of items delivered on or after ``holdout_from``.

    Trains a logistic regression on earlier items. Features are limited to what is known at
    delivery, to avoid leakage: site, client, equipment and mode labels, weekday and hour.
    """
    source_cols = ("site_id", "equipment", "mode_label")
    features = {
        **{name: F.col(name) for name in source_cols},
        "client": normalize_key("client"),
        "weekday": F.weekday(F.to_date("delivery_time")),
        "hour": F.hour("delivery_time"),
    }
    items = pin(
        reconcile(spark, source)
        .sla_items(*source_cols, deadline_days=deadline_days)
        .filter(F.isnotnull("days"))
        .withColumns(features)
        .select(
            "item_id",
            (~F.col("on_time")).alias("is_late"),
            (F.col("delivery_time") >= timestamp_ntz_literal(holdout_from)).alias(
                "held_out"
            ),
            *features,
        )
    )
    # Add one row with null features per class so the model can be fit with little or no history.
    prior_df = create_literal_df(
        spark, [(True,), (False,)], "is_late boolean"
    ).coalesce(1)
    train_df = union_all([items.filter("NOT held_out"), prior_df])
    stages = [
        build_hashing_pipeline(train_df, list(features)),
        LogisticRegression(
            regParam=_PRIOR_WEIGHT / train_df.count(),
            standardization=False,
            maxIter=30,
            tol=1e-4,
        ),
    ]
    model = Pipeline(stages=stages).fit(
        train_df.withColumn("label", F.col("is_late").cast("int"))
    )

    output_dir = output_folder(spark, output)
    predictions = store_and_reload(model, output_dir).transform(
        items.filter("held_out")
    )
    score = vector_to_array("probability")[1].alias("late_score")
    predictions = predictions.select("item_id", "is_late", score)
    report_quality(compute_roc_auc(predictions), output_dir)
    return predictions


def compute_roc_auc(predictions: DataFrame) -> DataFrame:
    """Compute the item count and the area under the ROC curve from a histogram of the scores."""
    histogram = predictions.groupBy(
        F.floor(F.col("late_score") * _SCORE_BINS).alias("step")
    ).agg(
        F.count_if("is_late").cast("double").alias("late"),
        F.count_if(~F.col("is_late")).cast("double").alias("timely"),
    )
    # Mann-Whitney U: for each late item, count the on-time items in lower bins plus half the ties.
    rank_stats = F.aggregate(
        F.sort_array(F.collect_list(F.struct("step", "late", "timely"))),
        F.expr("struct(0d AS passed, 0d AS wins)"),
        lambda acc, score_bin: F.struct(
            (acc.passed + score_bin.timely).alias("passed"),
            (acc.wins + score_bin.late * (acc.passed + score_bin.timely / 2)).alias(
                "wins"
            ),
        ),
    )
    return histogram.agg(
        F.zeroifnull(F.sum(F.col("late") + F.col("timely")))
        .cast("bigint")
        .alias("items"),
        F.try_divide(rank_stats.wins, F.sum("late") * F.sum("timely")).alias(
            "area_under_roc"
        ),
    )

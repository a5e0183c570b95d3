"""Equipment type classifier trained on sender-labelled logger serials."""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coldtally import defaults
from coldtally.functions.times import timestamp_ntz_literal
from coldtally.models.artifacts import report_quality, store_and_reload
from coldtally.models.features import MAX_WEIGHTS
from coldtally.operators.reconcile import reconcile
from coldtally.sources.tables import Source
from coldtally.storage.scratch import output_folder, pin

#: Hashed features per class. Reduced when there are many classes, to limit the model size.
_NUM_FEATURES = 2**14


def equipment_model(
    spark: SparkSession,
    source: Source,
    *,
    holdout_from: date = defaults.HOLDOUT_FROM,
    max_labelled: int = 1_000_000,
    output: str | None = None,
) -> DataFrame:
    """Predict each logger's equipment type from its serial, even where no prefix rule applies.

    Trains a single-pass Naive Bayes classifier on loggers first collected before ``holdout_from``,
    with one class per declared type. If more than ``max_labelled`` of them have a declared type,
    a random sample of that size is used.
    """
    output_dir = output_folder(spark, output)
    loggers = pin(_label_loggers(reconcile(spark, source).stage, holdout_from))
    features_df = loggers.withColumn("serial", F.upper("logger_key")).withColumn(
        "traits", _serial_features()
    )
    labelled = features_df.filter("declared IS NOT NULL AND NOT held_out")
    # Downsample first so that each task does not send ``max_labelled`` rows to the global limit.
    sample_hash = F.xxhash64("logger_key")
    sample_modulus = max(labelled.count() // (2 * max_labelled), 1)
    train_df = pin(
        labelled.filter(sample_hash % sample_modulus == 0)
        .orderBy(sample_hash)
        .limit(max_labelled)
    )
    if not train_df.isEmpty():
        indexer = StringIndexer(inputCol="declared", outputCol="label").fit(train_df)
        labels = indexer.labels
        num_features = min(_NUM_FEATURES, max(MAX_WEIGHTS // len(labels), 1))
        stages = [
            HashingTF(
                inputCol="traits", outputCol="features", numFeatures=num_features
            ),
            NaiveBayes(smoothing=0.1),
            IndexToString(inputCol="prediction", outputCol="predicted", labels=labels),
        ]
        model = Pipeline(stages=stages).fit(indexer.transform(train_df))
        predictions = store_and_reload(model, output_dir).transform(features_df)
    else:
        predictions = loggers.withColumn("predicted", F.lit(None).cast("string"))
    predictions = predictions.select(*loggers.columns, "predicted")
    holdout_df = predictions.filter("held_out AND declared IS NOT NULL")
    report_quality(
        holdout_df.selectExpr(
            "count(*) loggers", "avg(int(predicted = declared)) accuracy"
        ),
        output_dir,
    )
    return predictions


def _label_loggers(stage: DataFrame, holdout_from: date) -> DataFrame:
    """Return each logger's most frequently ``declared`` equipment type and a ``held_out`` flag."""
    frequency_rank = F.when(
        F.isnotnull("declared"), F.struct(-F.col("rows"), "declared")
    )
    is_held_out = F.min("first_seen") >= timestamp_ntz_literal(holdout_from)
    return (
        stage.filter(F.isnotnull("logger_key"))
        .groupBy(
            "logger_key", F.nullif("declared_equipment", F.lit("")).alias("declared")
        )
        .agg(F.count("*").alias("rows"), F.min("collected_at").alias("first_seen"))
        .groupBy("logger_key")
        .agg(
            F.min(frequency_rank)["declared"].alias("declared"),
            F.coalesce(is_held_out, F.lit(False)).alias("held_out"),
        )
    )


def _serial_features() -> Column:
    """Return the serial's positional character bigrams and its digit-masked pattern."""
    padded = F.concat(F.lit("^"), "serial", F.lit("$"))
    positions = F.sequence(F.lit(1), F.length("serial") + 1)
    bigrams = F.transform(
        positions, lambda pos: F.concat_ws(":", pos, F.substr(padded, pos, F.lit(2)))
    )
    return F.array_append(bigrams, F.regexp_replace("serial", r"\d", "9"))

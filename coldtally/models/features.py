"""Feature hashing for categorical columns."""

from pyspark.ml import Pipeline, Transformer
from pyspark.ml.feature import CountVectorizer, FeatureHasher
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hash slots per distinct category, to keep collisions rare, and the maximum weights per model.
_SLOTS_PER_CATEGORY = 4
MAX_WEIGHTS = 2**22


class SlotNameTransformer(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Converts the active indices of ``hashed`` to ``slots`` tokens, each repeated by its count.

    Every row also gets an empty-string token. It is constant and so gets no weight, but it
    guarantees at least one feature even if no row has a category.
    """

    def _transform(self, dataset: DataFrame) -> DataFrame:
        def repeat_slot(slot: Column, count: Column) -> Column:
            return F.array_repeat(slot.cast("string"), count.cast("int"))

        vector = F.unwrap_udt("hashed")
        tokens = F.flatten(F.zip_with(vector["indices"], vector["values"], repeat_slot))
        return dataset.withColumn("slots", F.concat(F.array(F.lit("")), tokens))


def build_hashing_pipeline(df: DataFrame, columns: list[str]) -> Pipeline:
    """Build a pipeline that hashes ``columns`` into ``features``, sized by their cardinality.

    Hashing needs no vocabulary of sites or clients, so the model size is bounded regardless of
    cardinality and unseen categories do not raise an error.

    Most slots are unused and would always have zero weight. They are dropped from ``features``
    because every training iteration collects one value per feature.
    """
    num_categories = sum(
        df.agg(*(F.approx_count_distinct(name, 0.1) for name in columns)).first()
    )
    num_slots = min(
        2 ** (_SLOTS_PER_CATEGORY * num_categories).bit_length(), MAX_WEIGHTS
    )
    hasher = FeatureHasher(
        inputCols=columns,
        categoricalCols=columns,
        outputCol="hashed",
        numFeatures=num_slots,
    )
    vectorizer = CountVectorizer(
        inputCol="slots", outputCol="features", vocabSize=num_slots + 1
    )
    return Pipeline(stages=[hasher, SlotNameTransformer(), vectorizer])

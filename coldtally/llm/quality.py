"""Score documents for quality and toxicity with co-trained classifiers."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldtally.llm.co_training import TrainingConfig, CoTrainingModel, co_train
from coldtally.llm.columns import with_struct_fields
from coldtally.llm.views import encode_metadata, iter_view_slices, extract_views
from coldtally.operators.tasks import run_concurrently
from coldtally.storage.scratch import pin, unpin

_SCORE_COLUMN_TYPES = {
    "content_score": "double",
    "page_score": "double",
    "quality_score": "double",
    "toxic_score": "double",
    "kept": "boolean",
}


@dataclass(frozen=True)
class QualityClassifier:
    """Two co-trained classifier pairs: one for text quality and one for toxicity."""

    quality: CoTrainingModel
    toxic: CoTrainingModel

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        config: TrainingConfig = TrainingConfig(),
    ) -> "QualityClassifier":
        """Train on (``doc_id``, ``quality``, ``toxic``) labels and unlabelled documents.

        Null, conflicting and unmatched labels are handled as in ``co_train``. A classifier trained
        without labels scores every document 0.5, which passes the default thresholds.
        """
        corpus = pin(
            docs.select("doc_id", extract_views("text", config.metadata).alias("views"))
        )
        label_dfs = (
            labels.selectExpr("doc_id", f"int({name}) AS label")
            for name in ("quality", "toxic")
        )
        tasks = [partial(co_train, corpus, label_df, config) for label_df in label_dfs]
        classifier = cls(*run_concurrently(docs.sparkSession, tasks))
        unpin(corpus)
        return classifier

    def score(
        self, docs: DataFrame, min_quality: float = 0.5, max_toxic: float = 0.5
    ) -> DataFrame:
        """Add ``quality_score``, ``toxic_score`` and a ``kept`` flag for passing both thresholds.

        ``content_score`` and ``page_score`` are the per-view quality scores. All scores are
        probabilities. Null text is scored as an empty string. No shuffle is required.
        """
        return with_struct_fields(
            docs, self._scores(min_quality, max_toxic), list(_SCORE_COLUMN_TYPES)
        )

    def filter(
        self, docs: DataFrame, min_quality: float = 0.5, max_toxic: float = 0.5
    ) -> DataFrame:
        """Return the rows that ``score`` flags as ``kept``, without adding score columns."""
        return docs.filter(self._scores(min_quality, max_toxic)["kept"])

    def _scores(self, min_quality: float, max_toxic: float) -> Column:
        quality_model = self.quality
        toxicity_model = self.toxic

        @F.arrow_udf(", ".join(map(" ".join, _SCORE_COLUMN_TYPES.items())))
        def score_batches(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            for views in iter_view_slices(batches):
                content, page, quality = quality_model.probabilities(views).values()
                toxicity = toxicity_model.probabilities(views)["both"]
                keep_mask = (quality >= min_quality) & (toxicity <= max_toxic)
                yield pa.StructArray.from_arrays(
                    [content, page, quality, toxicity, keep_mask], _SCORE_COLUMN_TYPES
                )

        return score_batches("text", encode_metadata(self.quality.metadata))

"""Co-training (Blum and Mitchell, 1998): two classifiers that label documents for each other."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldtally.llm.logistic import Features, Logistic, sigmoid
from coldtally.llm.views import build_page_matrix, build_term_matrix
from coldtally.operators.joins import union_all
from coldtally.storage.scratch import pin, unpin

_CONTENT = "content"
_PAGE = "page"
_BOTH = "both"
_HELD_OUT = "held_out"
_HOLDOUT_MODULUS = 5

# The training set is bounded, so a fixed partition count suffices regardless of corpus size.
_EXAMPLE_TASKS = 8

# Critical value of the G statistic at a significance level of 0.001.
_MIN_G_STATISTIC = 10.83


@dataclass(frozen=True)
class TrainingConfig:
    """Co-training settings. Both classifiers are fitted on a bounded training set:

    - up to ``max_labelled`` labelled rows, sampled with ``seed``; 20% are held out for calibration;
    - up to ``taught`` more pseudo-labelled rows per classifier and class in each of ``exchanges``
      rounds, sampled from remaining documents where the other classifier reaches ``confidence``.

    The content classifier uses every term that is significantly associated with the label.
    """

    metadata: tuple[str, ...] = ("lang", "source")
    max_labelled: int = 10_000
    exchanges: int = 2
    taught: int = 500
    confidence: float = 0.95
    seed: int = 0


@dataclass(frozen=True)
class CoTrainingModel:
    """One calibrated classifier per view, with the number of pseudo-labels used to fit each."""

    vocabulary: np.ndarray
    content: Logistic
    metadata: tuple[str, ...]
    page: Logistic
    base_log_odds: float
    pseudo_labels: dict[str, int]

    def probabilities(self, views: pa.StructArray) -> dict[str, np.ndarray]:
        """Predict the probability of label 1 from the ``content`` view, ``page`` view and ``both``.

        Each view adds its evidence to the prior log-odds, so an uninformative view has no effect.
        """
        content = self.content(build_term_matrix(views.field("terms"), self.vocabulary))
        page = self.page(build_page_matrix(views, self.metadata))
        log_odds = {
            _CONTENT: content,
            _PAGE: page,
            _BOTH: content + page - self.base_log_odds,
        }
        return {name: sigmoid(value) for name, value in log_odds.items()}


def co_train(
    corpus: DataFrame, labels: DataFrame, training: TrainingConfig
) -> CoTrainingModel:
    """Fit binary (``doc_id``, ``label``) labels on a materialized (``doc_id``, ``views``) corpus.

    Each document is labelled by majority vote. Ties, nulls and labels for documents not in the
    corpus are ignored. With no labels, every predicted probability is 0.5.
    """
    sample_hash = F.xxhash64(F.lit(training.seed), "doc_id")
    role = F.when(
        F.pmod(sample_hash, F.lit(_HOLDOUT_MODULUS)) == 0, _HELD_OUT
    ).otherwise(_BOTH)
    seed_labels_df = pin(
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("label").alias("mean"))
        .filter("mean != 0.5")
        .join(corpus.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(sample_hash, "doc_id")
        .limit(training.max_labelled)
        .select(
            "doc_id", role.alias("role"), F.round("mean").cast("int").alias("label")
        )
    )
    labelled_df = _sample_examples(corpus, seed_labels_df)
    unlabelled_df = corpus.join(
        F.broadcast(seed_labels_df), "doc_id", "left_anti"
    ).dropna(subset="doc_id")
    model = _fit(labelled_df, training)
    for round_num in range(1, training.exchanges + 1):
        # Regenerate pseudo-labels each round so an improved classifier can correct earlier errors.
        candidates_df = pin(
            _generate_pseudo_labels(unlabelled_df, model, training.confidence)
        )
        samples = (
            candidates_df.filter(
                (F.col("role") == target_view) & (F.col("label") == label)
            )
            .orderBy(sample_hash, "doc_id")
            .limit(round_num * training.taught)
            for target_view, label in product([_CONTENT, _PAGE], [0, 1])
        )
        pseudo_labelled_df = _sample_examples(corpus, union_all(samples))
        model = _fit(labelled_df.unionByName(pseudo_labelled_df), training)
        unpin(candidates_df, pseudo_labelled_df)
    unpin(seed_labels_df, labelled_df)
    return model


def _sample_examples(corpus: DataFrame, sampled_labels_df: DataFrame) -> DataFrame:
    """Join a bounded label sample to its views. Deduplicate by ID and text per role and label."""
    joined_df = corpus.join(F.broadcast(sampled_labels_df), "doc_id")
    per_id_df = joined_df.groupBy("doc_id", "role", "label").agg(
        F.max("views").alias("views")
    )
    text_groups = per_id_df.coalesce(_EXAMPLE_TASKS).groupBy(
        F.xxhash64("views.terms"), "role", "label"
    )
    deduplicated_df = text_groups.agg(F.max("views").alias("views")).select(
        "role", "label", "views"
    )
    return pin(deduplicated_df.coalesce(_EXAMPLE_TASKS))


def _generate_pseudo_labels(
    corpus: DataFrame, model: CoTrainingModel, min_confidence: float
) -> DataFrame:
    """Return each view's confident predictions, with ``role`` naming the other view to train."""

    @F.arrow_udf(f"{_CONTENT} double, {_PAGE} double, {_BOTH} double")
    def predict_proba(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for views in batches:
            yield pa.record_batch(model.probabilities(views)).to_struct_array()

    def build_pseudo_label(source_view: str, target_view: str) -> Column:
        probability = F.col("chances")[source_view]
        label = F.when(probability >= min_confidence, 1).when(
            probability <= 1 - min_confidence, 0
        )
        return F.struct(F.lit(target_view).alias("role"), label.alias("label"))

    pseudo_labels = F.inline(
        F.array(
            build_pseudo_label(_CONTENT, _PAGE), build_pseudo_label(_PAGE, _CONTENT)
        )
    )
    scored_df = corpus.select("doc_id", predict_proba("views").alias("chances"))
    return scored_df.select("doc_id", pseudo_labels).dropna()


def _fit(examples_df: DataFrame, training: TrainingConfig) -> CoTrainingModel:
    vocabulary = _select_significant_terms(
        examples_df.filter(F.col("role").isin(_BOTH, _CONTENT))
    )
    vocabulary_col = F.from_json(F.lit(str(vocabulary.tolist())), "array<int>")
    pruned_views = F.col("views").withField(
        "terms", F.array_intersect("views.terms", vocabulary_col)
    )
    table = examples_df.select(
        "role", "label", pruned_views.alias("views"), F.xxhash64("*").alias("lot")
    )
    table = table.toArrow().sort_by("lot")
    roles, labels = (table[name].to_numpy() for name in ("role", "label"))
    views = table["views"].combine_chunks()
    holdout_mask = roles == _HELD_OUT

    def fit_view(view: str, features: Features, penalty: float) -> Logistic:
        train_mask = np.isin(roles, [_BOTH, view])
        classifier = Logistic.fit(features[train_mask], labels[train_mask], penalty)
        return classifier.calibrated(features[holdout_mask], labels[holdout_mask])

    num_negatives, num_positives = np.bincount(labels[holdout_mask], minlength=2)
    return CoTrainingModel(
        vocabulary=vocabulary,
        content=fit_view(
            _CONTENT, build_term_matrix(views.field("terms"), vocabulary), penalty=0.3
        ),
        metadata=training.metadata,
        page=fit_view(_PAGE, build_page_matrix(views, training.metadata), penalty=0.1),
        base_log_odds=np.log((num_positives + 1) / (num_negatives + 1)),
        pseudo_labels={view: int(np.sum(roles == view)) for view in (_CONTENT, _PAGE)},
    )


def _select_significant_terms(examples_df: DataFrame) -> np.ndarray:
    """Select all terms significantly associated with the label according to the G-test."""
    num_rows, num_positives = examples_df.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()

    def log_likelihood(successes: Column, trials: Column) -> Column:
        outcomes = (successes, trials - successes)
        return sum(F.zeroifnull(n * F.log(F.try_divide(n, trials))) for n in outcomes)

    successes, trials = F.sum("label"), F.count("*")
    alt_log_likelihood = log_likelihood(successes, trials) + log_likelihood(
        num_positives - successes, num_rows - trials
    )
    g_statistic = 2 * (
        alt_log_likelihood - log_likelihood(F.lit(num_positives), F.lit(num_rows))
    )
    terms_df = (
        examples_df.select("label", F.explode("views.terms").alias("term"))
        .groupBy("term")
        .agg(g_statistic.alias("evidence"))
        .filter(F.col("evidence") >= _MIN_G_STATISTIC)
        .coalesce(_EXAMPLE_TASKS)
    )
    return np.array(sorted(row.term for row in terms_df.collect()), np.int32)

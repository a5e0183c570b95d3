"""Extract two feature views of a document: its text content, and its page layout and metadata."""

from collections.abc import Iterator, Sequence
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from coldtally.llm.batches import (
    Words,
    build_distinct_list_array,
    hash_strings,
    build_list_array,
    offsets_to_parent_indices,
    iter_text_slices,
    to_utf8_buffers,
)
from coldtally.llm.columns import SPACES
from coldtally.llm.logistic import Indicators

#: Number of hash buckets per metadata column.
NUM_CODES = 32

_NUM_MEASURES = 9

# A word form combines case (4), surrounding punctuation count (0 to 3) and whether the word
# repeats the previous one (2).
_NUM_WORD_FORMS = 4 * 4 * 2

# A word form adds one term for each of these thresholds that its share of a text's words exceeds.
_FORM_SHARE_THRESHOLDS = np.array([0.02, 0.1, 0.25, 0.5])


def extract_views(text: Column | str, metadata_columns: Sequence[str]) -> Column:
    """Return a struct of the content view (``terms``) and page view (``measures``, ``codes``).

    Terms are hashes of the distinct words plus word form features. Measures are layout sizes and
    ratios that do not depend on vocabulary. Codes are the hashed values of ``metadata_columns``,
    with null treated as an ordinary value.
    """

    @F.arrow_udf("terms array<int>, measures array<float>, codes array<int>")
    def views(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        return iter_view_slices(batches)

    return views(text, encode_metadata(metadata_columns))


def encode_metadata(metadata_columns: Sequence[str]) -> Column:
    """Hash the value of each metadata column to a feature index."""
    codes = (
        NUM_CODES * i + F.pmod(F.xxhash64(name), F.lit(NUM_CODES))
        for i, name in enumerate(metadata_columns)
    )
    return F.array(*codes).cast("array<int>")


def iter_view_slices(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.StructArray]:
    """Yield views for batches of texts and their ``encode_metadata`` codes. Runs inside a task."""
    for batch, codes in batches:
        for texts in iter_text_slices([batch]):
            yield _extract_features(texts, codes[: len(texts)])
            codes = codes[len(texts) :]


def build_term_matrix(terms: pa.ListArray, vocabulary: np.ndarray) -> Indicators:
    """Build a sparse binary document-term matrix over ``vocabulary``."""
    indices = (
        pc.index_in(terms.flatten(), pa.array(vocabulary)).fill_null(-1).to_numpy()
    )
    rows = offsets_to_parent_indices(terms.offsets.to_numpy())[indices >= 0]
    columns = indices[indices >= 0]
    return Indicators(rows, columns.astype(np.intp), (len(terms), len(vocabulary)))


def build_page_matrix(
    views: pa.StructArray, metadata_columns: Sequence[str]
) -> np.ndarray:
    """Build a matrix with one row per document: its measures, then its one-hot encoded codes."""
    measures = views.field("measures").flatten().to_numpy().reshape(-1, _NUM_MEASURES)
    all_codes = np.arange(NUM_CODES * len(metadata_columns), dtype=np.int32)
    indicators = build_term_matrix(views.field("codes"), all_codes)
    one_hot = np.zeros(indicators.shape, np.uint8)
    one_hot[indicators.rows, indicators.columns] = 1
    return np.hstack([measures, one_hot])


def _extract_features(texts: pa.Array, codes: pa.Array) -> pa.StructArray:
    words = Words.of(texts, SPACES, lower=False)
    n_docs = len(texts)
    doc_indices = offsets_to_parent_indices(words.offsets)
    n_words = np.diff(words.offsets)
    stripped = pc.utf8_trim(words.vocabulary, punctuation)
    word_lengths = np.asarray(pc.utf8_length(stripped))
    punct_counts = np.minimum(
        np.asarray(pc.utf8_length(words.vocabulary)) - word_lengths, 3
    )
    case_masks = [
        np.asarray(fn(stripped))
        for fn in (pc.utf8_is_lower, pc.utf8_is_title, pc.utf8_is_upper)
    ]

    def mean_per_doc(word_values: np.ndarray) -> np.ndarray:
        return np.bincount(doc_indices, word_values, n_docs) / np.maximum(n_words, 1)

    is_repeat = (words.ids == np.roll(words.ids, 1)) & (
        np.diff(doc_indices, prepend=-1) == 0
    )
    forms = (np.select(case_masks, [1, 2, 3]) * 4 + punct_counts)[
        words.ids
    ] * 2 + is_repeat
    form_counts = np.bincount(
        doc_indices * _NUM_WORD_FORMS + forms, minlength=n_docs * _NUM_WORD_FORMS
    ).reshape(n_docs, -1, 1)
    above_threshold = form_counts > _FORM_SHARE_THRESHOLDS * n_words[:, None, None]
    form_doc_indices, form_terms = np.nonzero(above_threshold.reshape(n_docs, -1))
    word_terms = (hash_strings(pc.utf8_lower(stripped)) >> 33).astype(np.int64)[
        words.ids
    ]
    terms = build_distinct_list_array(
        np.r_[doc_indices, form_doc_indices], np.r_[word_terms, form_terms], n_docs
    )

    data, text_starts = to_utf8_buffers(texts)
    n_lines = (
        np.diff(np.searchsorted(np.flatnonzero(data == ord("\n")), text_starts)) + 1
    )
    n_distinct = terms.value_lengths().to_numpy() - above_threshold.sum(axis=(1, 2))
    measures = np.column_stack(
        [
            *map(np.log1p, (np.diff(text_starts), n_lines, n_words)),
            (n_distinct + 1) / (n_words + 1),
            np.log1p(mean_per_doc(word_lengths[words.ids])),
            *(
                mean_per_doc(mask[words.ids])
                for mask in (case_masks[2], punct_counts > 1, word_lengths == 0)
            ),
            mean_per_doc(is_repeat),
        ]
    )
    measure_lists = build_list_array(
        np.arange(n_docs + 1) * _NUM_MEASURES, measures.astype(np.float32).ravel()
    )
    return pa.StructArray.from_arrays(
        [terms, measure_lists, codes], ["terms", "measures", "codes"]
    )

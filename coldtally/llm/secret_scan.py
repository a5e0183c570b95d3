"""Detect credentials in text, using regex patterns for known formats and entropy for the rest.

The scan is a single row-level expression of built-in functions, so it requires no shuffle.
"""

from collections.abc import Callable, Sequence
from math import log2
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldtally.functions.text import or_empty
from coldtally.llm.columns import let, replace_spans, running_sums, with_struct_fields


class SecretPattern(NamedTuple):
    """Regex rule matching ``pattern`` when ``group`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


class CharacterClass(NamedTuple):
    """Entropy rule matching ``window`` consecutive ASCII ``characters`` that reach ``min_bits``."""

    kind: str
    characters: str
    window: int
    min_bits: float


_SECRET_KEYWORDS = "password|passwd|secret|token|api_?key"

#: Assignments to credential keywords, cloud access key IDs, and long lowercase hex strings.
SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        rf"""(?i)({_SECRET_KEYWORDS})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", "[0-9a-f]{24,}"),
)

#: Each threshold is met by at least 99.5% of random windows over the class's typical alphabet:
#: 16 hex digits, 62 alphanumerics, any 32 uppercase alphanumerics, and 36 lowercase alphanumerics.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", "0123456789ABCDEFabcdef", 24, 2.99),
    CharacterClass(
        "entropy_base64",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_",
        24,
        3.82,
    ),
    CharacterClass("entropy_base32", "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", 24, 3.48),
    CharacterClass("entropy_base36", "abcdefghijklmnopqrstuvwxyz0123456789", 24, 3.55),
)

#: High-entropy false positives: placeholders, alphabets, integrity hashes, UUIDs, and identifiers
#: or paths made of words. Lowercase strings with embedded digits and no separators are not treated
#: as words, since many random keys have that form.
ALLOW_LIST = (
    "(?i:example|placeholder|redacted|changeme)",
    "(?i:abcdefgh|0123456789)",
    "^sha(256|384|512)-",
    "(?i:[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12})",
    "^(?![a-z]*+[0-9]++[a-z][a-z0-9]*+$)(?:[A-Za-z][a-z]{2,}+|[a-z]{1,2}+[/_-]|[0-9]++|[/_-])++$",
    "^[A-Z]++(?:_[A-Z]++)++$",
)

_SPANS_SCHEMA = "array<struct<start: int, end: int>>"


def scan_secrets(
    docs: DataFrame,
    patterns: Sequence[SecretPattern] = SECRET_PATTERNS,
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Add ``secrets``: the (``kind``, ``start``, ``end``) spans of potential secrets in ``text``.

    Offsets are zero-based, in code points, with an exclusive end. Spans are sorted by start, then
    by kind in the order given. Spans of different kinds may overlap.

    Pattern matches are found left to right without overlap and are always reported. An entropy
    candidate is a maximal run of characters from one class. Unless it contains an ``allow_list``
    match, its high-entropy windows are reported, with overlapping or adjacent windows merged. Null
    or empty text produces no spans.
    """
    text = or_empty("text")
    spans_by_rule = [_find_pattern_spans(text, rule) for rule in patterns]
    spans_by_rule += [
        _find_entropy_spans(text, char_class, allow_list) for char_class in char_classes
    ]
    kinds = F.lit([rule.kind for rule in (*patterns, *char_classes)])

    def build_sort_keys(rule_index: int) -> Column:
        return F.transform(
            spans_by_rule[rule_index],
            lambda span: F.array(span.start, F.lit(rule_index), span.end),
        )

    def to_span_struct(span: Column) -> Column:
        return F.struct(
            kinds[span[1]].alias("kind"), span[0].alias("start"), span[2].alias("end")
        )

    spans = F.sort_array(F.concat(*map(build_sort_keys, range(len(spans_by_rule)))))
    return with_struct_fields(
        docs, F.struct(F.transform(spans, to_span_struct)), ["secrets"]
    )


def redact_secrets(mask: str = "[SECRET]") -> Column:
    """Return ``text`` with each merged span from ``scan_secrets`` replaced by ``mask``."""
    starts = F.transform("secrets", lambda span: span.start)
    ends = F.sort_array(F.transform("secrets", lambda span: span.end))
    merged_spans = let(
        F.array(starts, ends), lambda bounds: _merge_spans(bounds[0], bounds[1])
    )
    masked = let(merged_spans, lambda spans: replace_spans(F.col("text"), spans, mask))
    return F.when(F.size("secrets") > 0, masked).otherwise(F.col("text"))


def _span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


def _merge_spans(starts: Column, ends: Column) -> Column:
    """Merge overlapping or adjacent spans, given independently sorted start and end offsets."""
    merged_starts = F.filter(
        starts, lambda start, i: (i == 0) | (start > F.get(ends, i - 1))
    )
    merged_ends = F.filter(
        ends, lambda end, i: F.ifnull(F.get(starts, i + 1) > end, F.lit(True))
    )
    return F.zip_with(merged_starts, merged_ends, _span)


def _find_spans_per_match(
    text: Column, pattern: str, find_spans: Callable[[Column], Column]
) -> Column:
    """Apply ``find_spans`` to each regex match and convert the spans to offsets in the full text.

    A match's start offset is the total length of all preceding matches and gaps.
    """

    def locate_spans(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        spans = F.flatten(
            F.zip_with(matches, let(lengths, running_sums), to_absolute_spans)
        )
        return F.when(F.size(matches) > 0, spans).otherwise(
            F.array().cast(_SPANS_SCHEMA)
        )

    def to_absolute_spans(match: Column, end: Column) -> Column:
        def shift_spans(start: Column) -> Column:
            return F.transform(
                find_spans(match), lambda s: _span(start + s.start, start + s.end)
            )

        return let(end - F.length(match), shift_spans)

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_spans)


def _find_pattern_spans(text: Column, rule: SecretPattern) -> Column:
    def match_to_spans(match: Column) -> Column:
        meets_min_length = (
            F.length(F.regexp_extract(match, rule.pattern, rule.group))
            >= rule.min_length
        )
        return F.filter(
            F.array(_span(F.lit(0), F.length(match))), lambda _: meets_min_length
        )

    return _find_spans_per_match(text, rule.pattern, match_to_spans)


def _find_entropy_spans(
    text: Column, char_class: CharacterClass, allow_list: Sequence[str]
) -> Column:
    allow_pattern = "|".join(f"(?:{pattern})" for pattern in allow_list) or "(?!)"

    def scan_candidate(candidate: Column) -> Column:
        entropies = window_entropies(
            candidate, char_class.characters, char_class.window
        )
        # Allow for floating-point error so that windows exactly at the threshold are included.
        flagged_starts = F.transform(
            entropies, lambda bits, i: F.when(bits >= char_class.min_bits - 1e-9, i)
        )
        spans = let(
            F.array_compact(flagged_starts),
            lambda starts: _merge_spans(
                starts, F.transform(starts, lambda start: start + char_class.window)
            ),
        )
        return F.when(
            candidate.rlike(allow_pattern), F.array().cast(_SPANS_SCHEMA)
        ).otherwise(spans)

    escaped_chars = "".join(
        rf"\x{ord(character):02x}" for character in char_class.characters
    )
    return _find_spans_per_match(
        text,
        f"(?<![{escaped_chars}])[{escaped_chars}]{{{char_class.window},}}",
        scan_candidate,
    )


def window_entropies(candidate: Column, alphabet: str, window_size: int) -> Column:
    """Compute sliding-window Shannon entropy, in bits, for a string at least one window long.

    For character counts c and window size n, the entropy is log2(n) - sum(c log2 c) / n. Sliding
    the window changes two counts, so only two terms of the sum need updating. The aggregation
    restarts every few window lengths because its result array is copied at every step.
    """
    stride = 8 * window_size
    entropy_terms = F.lit(
        [count * log2(max(count, 1)) for count in range(window_size + 2)]
    )

    def update_count(state: Column, symbol: Column, delta: int) -> Column:
        count = state.counts[symbol]
        before = F.slice(state.counts, 1, symbol)
        after = F.slice(state.counts, symbol + 2, 128)
        return F.struct(
            F.concat(before, F.array(count + delta), after).alias("counts"),
            (state.total + entropy_terms[count + delta] - entropy_terms[count]).alias(
                "total"
            ),
            state.entropies.alias("entropies"),
        )

    def compute_chunk_entropies(symbols: Column) -> Column:
        def advance_window(state: Column, i: Column) -> Column:
            def emit_and_evict(full_window: Column) -> Column:
                entropies = F.array_append(
                    full_window.entropies,
                    log2(window_size) - full_window.total / window_size,
                )
                return update_count(
                    full_window, symbols[i - window_size + 1], -1
                ).withField("entropies", entropies)

            updated = update_count(state, symbols[i], 1)
            return F.when(i + 1 >= window_size, let(updated, emit_and_evict)).otherwise(
                updated
            )

        empty = F.struct(F.array_repeat(F.lit(0), len(alphabet)), F.lit(0.0), F.array())
        initial_state = empty.cast(
            "struct<counts: array<int>, total: double, entropies: array<double>>"
        )
        return F.aggregate(
            F.sequence(F.lit(0), F.size(symbols) - 1), initial_state, advance_window
        ).entropies

    def compute_in_chunks(symbols: Column) -> Column:
        chunk_starts = F.sequence(
            F.lit(1), F.size(symbols) - window_size + 1, F.lit(stride)
        )
        chunks = F.transform(
            chunk_starts, lambda pos: F.slice(symbols, pos, stride + window_size - 1)
        )
        return F.flatten(F.transform(chunks, compute_chunk_entropies))

    symbols = F.transform(
        F.split(candidate, ""), lambda char: F.instr(F.lit(alphabet), char) - 1
    )
    return let(symbols, compute_in_chunks)

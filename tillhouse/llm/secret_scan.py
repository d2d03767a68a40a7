"""Secret detection and redaction using only built-in Spark expressions.

Three regexes match known secret formats. In addition, every long token is a candidate and is
flagged as a key unless the tests in :mod:`tillhouse.llm.randomness` clear it as non-random.

A corpus has many candidates, so some real keys fail the tests by chance. The Benjamini-Hochberg
procedure bounds their share of the cleared tokens. It is applied per encoding and length bucket
(Sun et al., "Stratified false discovery control"): short tokens are mostly words and need little
evidence to be cleared, while long tokens are mostly keys and need strong evidence.
"""

import math
from collections import Counter
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import let, extract_span_texts, find_match_spans, prefix_scan
from tillhouse.llm.frames import unique_column_name, sanitize_text
from tillhouse.llm.randomness import (
    run_randomness_tests,
    combine_p_values,
    infer_encoding,
)

# This order breaks ties between spans with the same start offset.
SECRET_KINDS = ("assign", "access", "hex", "random")

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_VALUE_LENGTH = 6
_ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{16,}"
_HEX_PATTERN = "[0-9a-f]{24,}"
_CANDIDATE_TOKEN_PATTERN = "[A-Za-z0-9+/_-]{20,}"
# Base62, base64 and base64url. All smaller alphabets are subsets of base62.
_SUBTOKEN_PATTERNS = ("[A-Za-z0-9]{20,}", "[A-Za-z0-9+/]{20,}", "[A-Za-z0-9_-]{20,}")

# Evidence is a p-value quantised on a log scale: evidence e means p <= 2 ** (-e / 8).
_EVIDENCE_STEPS_PER_BIT = 8
_MAX_EVIDENCE = 400

# Minimum evidence to clear a token, by stratum (encoding and length bucket, e.g. "base64/5").
Thresholds = Mapping[str, int]


def fit_thresholds(
    docs: DataFrame, false_discovery_rate: float = 0.01, text_col: str = "text"
) -> Thresholds:
    """Test all candidate tokens and fit an evidence threshold per encoding and length bucket.

    Tokens are deduplicated because repeats are the same test. Only a histogram is collected to the
    driver: at most 8 encodings x 27 log2 length buckets x 401 evidence levels.
    """
    if not 0 < false_discovery_rate < 1:
        raise ValueError("the false discovery rate lies between 0 and 1")
    candidate = F.col("run")
    matches = F.regexp_extract_all(
        sanitize_text(text_col), F.lit(_CANDIDATE_TOKEN_PATTERN), 0
    )
    subtokens = F.concat(
        *(
            F.regexp_extract_all(candidate, F.lit(pattern), 0)
            for pattern in _SUBTOKEN_PATTERNS
        )
    )
    token = F.explode(
        F.when(_has_mixed_alphabets(candidate), subtokens).otherwise(F.array(candidate))
    )
    tokens = (
        docs.select(F.explode(matches).alias("run"))
        .select(token.alias("token"))
        .distinct()
    )
    scores = tokens.select(F.inline(F.array(_score_token(F.col("token")))))
    histogram = scores.groupBy("stratum", "evidence").count().collect()

    stratum_sizes = Counter()
    cumulative_counts = Counter()
    for stratum, _, count in histogram:
        stratum_sizes[stratum] += count

    def required_evidence(stratum: str, n_cleared: int) -> int:
        p_value = false_discovery_rate * n_cleared / stratum_sizes[stratum]
        return math.ceil(-math.log2(p_value) * _EVIDENCE_STEPS_PER_BIT)

    thresholds = {stratum: required_evidence(stratum, 1) for stratum in stratum_sizes}
    for stratum, evidence, count in sorted(histogram, reverse=True):
        cumulative_counts[stratum] += count
        if evidence >= required_evidence(stratum, cumulative_counts[stratum]):
            thresholds[stratum] = required_evidence(stratum, cumulative_counts[stratum])
    return thresholds


def find_secrets(
    docs: DataFrame, thresholds: Thresholds, text_col: str = "text"
) -> DataFrame:
    """Add ``spans`` with each secret's ``kind``, ``start`` and ``end`` (0-based code points).

    - ``assign``: a password, secret, token or API key assigned a value of 6 or more characters
    - ``access``: ``AKIA`` followed by 16 or more uppercase letters or digits
    - ``hex``: 24 or more lowercase hexadecimal digits
    - ``random``: a token of 20 or more characters not cleared as non-random by ``thresholds``

    A candidate that fits no single alphabet, such as a URL with a hyphen, is split into its maximal
    base62, base64 and base64url subtokens. Overlapping ``random`` tokens are merged into one span.

    Spans are sorted by start, then kind, and spans of different kinds may overlap. Null text has no
    spans. No shuffle is needed; duplicate rows are preserved and empty input gives empty output.
    Other columns pass through, except that an existing ``spans`` column is replaced.
    """
    key_spans_col = unique_column_name(docs, "_keys")
    spans = let(
        sanitize_text(text_col), lambda text: _secret_spans(text, F.col(key_spans_col))
    )
    return (
        _with_key_spans(docs, key_spans_col, thresholds, text_col)
        .withColumn("spans", spans)
        .drop(key_spans_col)
    )


def redact_secrets(
    docs: DataFrame,
    thresholds: Thresholds,
    marker: str = "[SECRET]",
    text_col: str = "text",
) -> DataFrame:
    """Replace each span from :func:`find_secrets` with ``marker``, merging overlapping spans.

    All other text and columns are unchanged, and null text stays null.
    """
    key_spans_col = unique_column_name(docs, "_keys")

    def redact_text(text: Column) -> Column:
        def replace_spans(spans: Column) -> Column:
            redacted = F.array_join(
                extract_span_texts(text, _span_gaps(spans, F.length(text))), marker
            )
            return F.when(F.size(spans) > 0, redacted).otherwise(F.col(text_col))

        return let(_secret_spans(text, F.col(key_spans_col)), replace_spans)

    scanned_docs = _with_key_spans(docs, key_spans_col, thresholds, text_col)
    return scanned_docs.withColumn(
        text_col, let(sanitize_text(text_col), redact_text)
    ).drop(key_spans_col)


def _with_key_spans(
    docs: DataFrame, output_col: str, thresholds: Thresholds, text_col: str
) -> DataFrame:
    """Add ``output_col`` with the merged spans of tokens flagged as keys.

    Built in stages because a single expression would nest more lambdas than Spark can resolve.
    """
    tokens = F.col(output_col)
    return (
        docs.withColumn(
            output_col, let(sanitize_text(text_col), _extract_candidate_tokens)
        )
        .withColumn(
            output_col,
            F.filter(tokens, lambda token: _is_key(token["text"], thresholds)),
        )
        .withColumn(output_col, let(tokens, _merge_spans))
    )


def _secret_spans(text: Column, key_spans: Column) -> Column:
    def has_min_value_length(match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match["text"], _ASSIGNMENT_PATTERN, 2))
            >= _MIN_VALUE_LENGTH
        )

    matches_by_kind = (
        F.filter(find_match_spans(text, _ASSIGNMENT_PATTERN), has_min_value_length),
        find_match_spans(text, _ACCESS_KEY_PATTERN),
        find_match_spans(text, _HEX_PATTERN),
        key_spans,
    )

    def to_sort_keys(kind_index: int, matches: Column) -> Column:
        return F.transform(
            matches,
            lambda match: F.array(match["start"], F.lit(kind_index), match["end"]),
        )

    def to_span_struct(sort_key: Column) -> Column:
        kind = F.lit(list(SECRET_KINDS))[sort_key[1]]
        return F.struct(
            kind.alias("kind"), sort_key[0].alias("start"), sort_key[2].alias("end")
        )

    sort_keys = F.concat(
        *(to_sort_keys(i, matches) for i, matches in enumerate(matches_by_kind))
    )
    return F.transform(F.sort_array(sort_keys), to_span_struct)


def _has_mixed_alphabets(candidate: Column) -> Column:
    return candidate.rlike("[+/]") & candidate.rlike("[_-]")


def _extract_candidate_tokens(text: Column) -> Column:
    """Return tokens as ``(start, end, text)``, sorted by start. Each matches a known encoding."""

    def split_candidate(candidate: Column) -> Column:
        def to_absolute_span(subtoken: Column) -> Column:
            offsets = (
                (candidate["start"] + subtoken[field]).alias(field)
                for field in ("start", "end")
            )
            return F.struct(*offsets, subtoken["text"].alias("text"))

        subtokens = F.concat(
            *(
                find_match_spans(candidate["text"], pattern)
                for pattern in _SUBTOKEN_PATTERNS
            )
        )
        sorted_subtokens = F.transform(F.sort_array(subtokens), to_absolute_span)
        return F.when(
            _has_mixed_alphabets(candidate["text"]), sorted_subtokens
        ).otherwise(F.array(candidate))

    return F.flatten(
        F.transform(find_match_spans(text, _CANDIDATE_TOKEN_PATTERN), split_candidate)
    )


def _score_token(token: Column) -> Column:
    """Return a token's ``stratum`` and its ``evidence`` against randomness."""

    def score_with_encoding(encoding: Column) -> Column:
        length_bucket = F.floor(F.log2(F.length(token) + 0.5)).cast("string")
        min_p_value = F.lit(2 ** (-(_MAX_EVIDENCE + 0.5) / _EVIDENCE_STEPS_PER_BIT))
        p_value = F.least(
            F.greatest(
                combine_p_values(run_randomness_tests(token, encoding)), min_p_value
            ),
            F.lit(1.0),
        )
        return F.struct(
            F.concat(encoding, F.lit("/"), length_bucket).alias("stratum"),
            F.floor(-F.log2(p_value) * _EVIDENCE_STEPS_PER_BIT).alias("evidence"),
        )

    return let(infer_encoding(token), score_with_encoding)


def _is_key(token: Column, thresholds: Thresholds) -> Column:
    """Check whether a token looks random. Unseen strata use a threshold of about p = 0.001."""
    strata = F.lit(list(thresholds)).cast("array<string>")
    threshold_map = F.map_from_arrays(
        strata, F.lit(list(thresholds.values())).cast("array<int>")
    )

    def is_below_threshold(score: Column) -> Column:
        threshold = F.coalesce(
            F.try_element_at(threshold_map, score.stratum),
            F.lit(10 * _EVIDENCE_STEPS_PER_BIT),
        )
        return score.evidence < threshold

    return let(_score_token(token), is_below_threshold)


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping spans. The input must be sorted by start."""

    def invert_gaps(gaps: Column) -> Column:
        def span_between(prev_gap: Column, next_gap: Column) -> Column:
            return F.struct(
                prev_gap["end"].alias("start"), next_gap["start"].alias("end")
            )

        n_spans = F.size(gaps) - 1
        return F.zip_with(
            F.slice(gaps, 1, n_spans), F.slice(gaps, 2, n_spans), span_between
        )

    merged = let(_span_gaps(spans, F.array_max(spans["end"])), invert_gaps)
    return F.when(F.size(spans) > 0, merged).otherwise(F.array())


def _span_gaps(spans: Column, length: Column) -> Column:
    """Return the possibly empty gaps before, between and after spans sorted by start."""
    gap_starts = F.concat(
        F.array(F.lit(0)), prefix_scan(spans["end"], lambda a, b: F.greatest(a, b))
    )
    gap_ends = F.concat(spans["start"], F.array(length))
    gaps = F.zip_with(
        gap_starts, gap_ends, lambda a, b: F.struct(a.alias("start"), b.alias("end"))
    )
    return F.filter(gaps, lambda gap: gap["start"] <= gap["end"])

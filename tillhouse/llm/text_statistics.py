"""Counts and ratios for text quality filtering, computed on batches of whole texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.ragged import Words, flatten_code_points, flatten_string_lists

SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 5

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
FEATURES = (
    "log_words",
    "mean_word_length",
    "words_per_line",
    "symbol_share",
    "letter_share",
    "capital_share",
    "digit_share",
    "short_word_share",
    "sentence_end_share",
    "distinct_word_share",
    "top_word_share",
    "dup_line_share",
    "repeat_word_share",
)

_SHORT_WORD_LENGTH = 3


def measure_texts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute ``COUNTS`` and ``FEATURES`` for each text. Ratios with a zero denominator are 0.

    ``word_chars`` counts the code points in words, and ``n_symbols`` counts those in ``SYMBOLS``.
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts
    words covered by n-grams of length ``WINDOW_WORDS`` that occur more than once in the text.
    """
    words = Words.of(texts)
    code_points, word_indices = flatten_code_points(words.vocabulary)
    characters = code_points.view("U1")

    def count_characters(mask: np.ndarray) -> np.ndarray:
        return words.total(
            np.bincount(word_indices[mask], minlength=len(words.vocabulary))
        )

    lengths = pc.utf8_length(words.vocabulary).to_numpy()
    ends_sentence = pc.ends_with(words.vocabulary, ".").to_numpy(zero_copy_only=False)
    n_words = words.per_text()
    word_chars = words.total(lengths).astype(np.int64)
    n_symbols = count_characters(np.isin(code_points, list(map(ord, SYMBOLS)))).astype(
        np.int64
    )
    n_distinct, top_word_counts = _distinct_and_mode_counts(
        words.owners, words.codes, len(texts)
    )
    n_lines, n_dup_lines = _line_counts(texts)
    n_repeat_words = _count_repeated_words(words)

    word_denom, char_denom, line_denom = (
        np.maximum(n, 1) for n in (n_words, word_chars, n_lines)
    )
    return {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": n_symbols,
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": n_repeat_words,
        "log_words": np.log1p(n_words),
        "mean_word_length": word_chars / word_denom,
        "words_per_line": n_words / line_denom,
        "symbol_share": n_symbols / char_denom,
        "letter_share": count_characters(np.char.isalpha(characters)) / char_denom,
        "capital_share": count_characters(np.char.isupper(characters)) / char_denom,
        "digit_share": count_characters(np.char.isdigit(characters)) / char_denom,
        "short_word_share": words.total(lengths <= _SHORT_WORD_LENGTH) / word_denom,
        "sentence_end_share": words.total(ends_sentence) / word_denom,
        "distinct_word_share": n_distinct / word_denom,
        "top_word_share": top_word_counts / word_denom,
        "dup_line_share": n_dup_lines / line_denom,
        "repeat_word_share": n_repeat_words / word_denom,
    }


def _distinct_and_mode_counts(
    text_indices: np.ndarray, codes: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's number of distinct codes and the count of its most frequent code."""
    pairs, counts = np.unique(text_indices << 32 | codes, return_counts=True)
    mode_counts = np.zeros(n_texts, np.int64)
    np.maximum.at(mode_counts, pairs >> 32, counts)
    return np.bincount(pairs >> 32, minlength=n_texts), mode_counts


def _line_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    lines, text_indices = flatten_string_lists(pc.split_pattern(texts, "\n"))
    has_word = pc.binary_length(pc.ascii_ltrim_whitespace(lines)).to_numpy() > 0
    codes = lines.dictionary_encode().indices.to_numpy()
    n_lines = np.bincount(text_indices[has_word], minlength=len(texts))
    return (
        n_lines,
        n_lines
        - _distinct_and_mode_counts(
            text_indices[has_word], codes[has_word], len(texts)
        )[0],
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count words in repeated n-grams, comparing n-grams as bytes of text index and word codes."""
    last_offset = WINDOW_WORDS - 1
    starts = np.flatnonzero(words.owners[:-last_offset] == words.owners[last_offset:])
    code_columns = [words.codes[starts + offset] for offset in range(WINDOW_WORDS)]
    keys = np.column_stack([words.owners[starts].astype(np.int32), *code_columns])
    key_type = pa.binary(keys.itemsize * keys.shape[1])
    ngrams = pa.Array.from_buffers(
        key_type, len(keys), [None, pa.py_buffer(keys.tobytes())]
    )
    ngram_codes = ngrams.dictionary_encode().indices.to_numpy()
    repeat_starts = starts[np.bincount(ngram_codes)[ngram_codes] > 1]

    is_covered = np.zeros(len(words.codes), bool)
    for offset in range(WINDOW_WORDS):
        is_covered[repeat_starts + offset] = True
    return np.bincount(words.owners[is_covered], minlength=words.n_texts)

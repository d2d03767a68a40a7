"""Encode whole texts as token ids using a ``tokenizers`` vocabulary file."""

import functools
import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tiktoken import Encoding
from tokenizers import Tokenizer

from tillhouse.llm.ragged import flatten_bytes, sizes_to_offsets

ID_TYPE = np.dtype("<u4")

_DEFAULT_FILE = "byte_bpe_50k.json"
# Splits text into pre-tokens. Byte-level BPE merges are applied within each pre-token.
_PRETOKENIZER_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_LAST_LATIN_LEAD_BYTE = 0xC9
# UTF-8 lead bytes of all characters that a tokenizer may treat as whitespace.
_MAY_START_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


class Vocabulary:
    """A broadcast tokenizer for use in Spark tasks. Only the driver needs the file.

    ``path`` defaults to ``byte_bpe_50k.json`` in the ``TOKENIZER_DIR`` directory.
    """

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], _DEFAULT_FILE)
        self._definition = spark.sparkContext.broadcast(
            Path(path).read_text(encoding="utf-8")
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and per-text offsets, without adding special tokens."""
        return _get_encoder(self._definition.value).encode(texts)


class _Encoder:
    """Encodes each distinct word in a batch once.

    A byte-level tokenizer always starts a new token at the space before a word, so a text's ids are
    the concatenation of its words' ids. Latin-script words use ``tiktoken``, which applies the same
    merges several times faster. Other tokenizer types fall back to encoding whole texts.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _is_plain_byte_level(config := json.loads(definition))
        if not self._by_word:
            return
        ranks = _build_merge_ranks(config["model"]["vocab"])
        self._fast = Encoding(
            "", pat_str=_PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._token_bytes = np.bincount(
            list(ranks.values()), list(map(len, ranks))
        ).astype(int)
        # The libraries may disagree on newer Unicode characters, and tiktoken lacks added tokens.
        self._is_unusual = np.arange(256) > _LAST_LATIN_LEAD_BYTE
        self._is_unusual[
            [token["content"].encode()[0] for token in config["added_tokens"]]
        ] = True

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not self._by_word:
            encoded = self._any_strings(texts)
            return encoded.values.to_numpy(), encoded.offsets.to_numpy()
        data, text_offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        space_offsets = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary[space_offsets] = ~_MAY_START_SPACE[data[space_offsets + 1]]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)

        buffers = pa.py_buffer(word_offsets), pa.py_buffer(data)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, *buffers
        ).dictionary_encode()
        encoded = self._words(words.dictionary).take(words.indices)
        offsets = encoded.offsets.to_numpy()[
            np.searchsorted(word_offsets, text_offsets)
        ]
        return encoded.values.to_numpy(), offsets

    def _words(self, words: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(words)
        use_fast_path = np.diff(offsets) > 1
        starts = offsets[:-1][use_fast_path]
        use_fast_path[use_fast_path] = (data[starts] == ord(" ")) & ~_MAY_START_SPACE[
            data[starts + 1]
        ]
        use_fast_path[
            np.searchsorted(offsets, np.flatnonzero(self._is_unusual[data]), "right")
            - 1
        ] = False
        parts = [
            self._any_strings(words.filter(~use_fast_path)),
            self._usual_words(words.filter(use_fast_path)),
        ]
        indices = (
            np.where(
                use_fast_path,
                len(parts[0]) + np.cumsum(use_fast_path),
                np.cumsum(~use_fast_path),
            )
            - 1
        )
        return pa.concat_arrays(parts).take(indices)

    def _usual_words(self, words: pa.Array) -> pa.Array:
        """Encode space-prefixed words as a single text, then split the ids by word byte length."""
        data, offsets = flatten_bytes(words)
        ids = self._fast.encode_to_numpy(data.tobytes().decode(), disallowed_special=())
        token_offsets = np.searchsorted(
            sizes_to_offsets(self._token_bytes[ids]), offsets
        )
        return pa.LargeListArray.from_arrays(token_offsets, ids)

    def _any_strings(self, strings: pa.Array) -> pa.Array:
        encode = functools.partial(self._tokenizer.encode, add_special_tokens=False)
        return pa.array(
            (encode(s).ids for s in strings.to_pylist()), pa.large_list(pa.uint32())
        )


@functools.lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _Encoder:
    return _Encoder(definition)


def _is_plain_byte_level(definition: dict) -> bool:
    """Check that text is split only by ``_PRETOKENIZER_PATTERN`` and ids follow merge order."""
    model = definition["model"]
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    added_tokens = definition["added_tokens"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or not pre_tokenizer.get("use_regex", True)
        or pre_tokenizer.get("add_prefix_space")
        or definition.get("normalizer")
        or any(map(model.get, unsupported_options))
        or any(
            " " in token["content"] or token["lstrip"] or token["rstrip"]
            for token in added_tokens
        )
    ):
        return False
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    return merged_ids == sorted(set(merged_ids))


def _build_merge_ranks(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """Convert a byte-level BPE vocabulary to ``tiktoken`` merge ranks.

    The vocabulary stores visible bytes as themselves and the rest as characters from U+0100 on.
    """
    remapped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    byte_decoder = dict(enumerate(remapped_bytes, 0x100))
    decoded = (
        (token.translate(byte_decoder), token_id)
        for token, token_id in vocabulary.items()
    )
    return {
        token.encode("latin-1"): token_id
        for token, token_id in decoded
        if max(token) <= "\xff"
    }

"""Variable-length texts and lists as flat numpy arrays, for vectorised processing in a task."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2**21


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the index of the parent item for each flattened element."""
    return np.repeat(np.arange(len(sizes)), sizes)


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``sizes``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices of items totalling at most ``limit``. An oversized item gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def chunk_texts(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of whole texts totalling a few megabytes, to bound intermediate memory use."""
    return chunk_by_size(pc.binary_length(texts).to_numpy(), CHUNK_BYTES)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and value offsets of a string or binary array that has no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points and their parent indices for a string array that has no nulls."""
    utf32_bytes = flatten_bytes(strings)[0].tobytes().decode().encode("utf-32-le")
    return np.frombuffer(utf32_bytes, np.uint32), sizes_to_parent_indices(
        pc.utf8_length(strings).to_numpy()
    )


def flatten_string_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Flatten lists of strings, returning the non-empty strings and their parent indices."""
    strings = lists.flatten()
    is_nonempty = pc.binary_length(strings).to_numpy() > 0
    return (
        strings.filter(is_nonempty),
        sizes_to_parent_indices(lists.value_lengths().to_numpy())[is_nonempty],
    )


def group_into_lists(
    values: pa.Array | np.ndarray, parent_indices: np.ndarray, n_lists: int
) -> pa.Array:
    """Group values into one list per parent. Values must be sorted by parent index."""
    offsets = sizes_to_offsets(np.bincount(parent_indices, minlength=n_lists))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words from a batch of texts, split on ASCII whitespace.

    Word-level features are computed once per distinct word.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    n_texts: int

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        words, text_indices = flatten_string_lists(pc.ascii_split_whitespace(texts))
        encoded = words.dictionary_encode()
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), text_indices, len(texts)
        )

    def per_text(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.bincount(self.owners, minlength=self.n_texts)

    def occurrences(self) -> np.ndarray:
        """Return the occurrence count of each vocabulary word."""
        return np.bincount(self.codes, minlength=len(self.vocabulary))

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over the words of each text, given one value per vocabulary word."""
        return np.bincount(self.owners, values.astype(float)[self.codes], self.n_texts)

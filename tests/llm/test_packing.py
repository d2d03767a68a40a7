"""Tests for tokenization and sum-of-squares bin packing."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.compare import bag
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    create_df,
    edge_case_documents,
    read_table_rows,
)
from tillhouse.llm import queries
from tillhouse.llm.packing import (
    OpenSequences,
    Piece,
    assemble_sequences,
    pack_sequences,
    pack_documents,
)
from tillhouse.llm.tokens import Vocabulary

FRAGMENTS = [*" \n\t\x1c\x85\xa0 　a'é1.漢😀", " ", "ll", "s", "<|endoftext|>"]


def make_piece(size, doc_id=None):
    return Piece(doc_id, 0, size, 0, np.arange(size))


def tokenize_texts(vocabulary, texts):
    ids, offsets = vocabulary.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


def get_sequence_lengths(pieces):
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    lengths = Counter()
    for row in sorted(pieces, key=lambda row: row.offset):
        assert row.offset == lengths[row.sequence_id] and row.length > 0
        lengths[row.sequence_id] += row.length
    return list(lengths.values())


@settings(database=None, deadline=None, max_examples=300)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), max_size=4))
def test_per_word_encoding_matches_full_text_encoding(vocabulary, encode, texts):
    assert tokenize_texts(vocabulary, texts) == list(map(encode, texts))


def test_supports_word_bpe_tokenizer(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    expected = [
        tokenizer.encode(text, add_special_tokens=False).ids
        for text in EDGE_CASE_TEXTS[1:]
    ]
    assert tokenize_texts(Vocabulary(spark, path), EDGE_CASE_TEXTS[1:]) == expected


def test_each_placement_minimises_sum_of_squares():
    open_sequences, levels, rng = OpenSequences(12), [], random.Random(0)
    for size in rng.choices(range(1, 13), [1, 1, 5, 5, 9, 1, 9, 3, 1, 1, 1, 1], k=500):
        candidates = {}
        for level in {0, *(level for level in levels if level + size <= 12)}:
            counts = Counter([*levels, level + size]) - Counter([level, 12])
            candidates[sum(count**2 for count in counts.values()), -level] = list(
                counts.elements()
            )
        levels = candidates[min(candidates)]
        open_sequences.place(make_piece(size))
        assert open_sequences.counts.tolist() == [
            levels.count(level) for level in range(13)
        ]


@pytest.mark.parametrize(("max_padding", "n_windows"), [(1, 100), (0.2, 74), (0, 60)])
def test_splits_documents_only_to_meet_padding_limit(max_padding, n_windows):
    sequences = list(
        pack_sequences((make_piece(6, n) for n in range(100)), 10, max_padding)
    )
    assert len(sequences) == n_windows
    assert (
        sum(len(piece.ids) == 6 for sequence in sequences for piece in sequence)
        == n_windows
    )
    assert sum(len(piece.ids) for sequence in sequences for piece in sequence) == 600


def test_limits_number_of_open_sequences():
    piece_iter = iter([make_piece(6)] * 100)
    next(pack_sequences(piece_iter, 10, 1, max_open=8))
    assert len(list(piece_iter)) == 92


def test_edge_case_token_ids_round_trip_regardless_of_row_order_and_plan(
    spark, large, vocabulary, encode
):
    rows = edge_case_documents()
    options = {"capacity": 100, "end_id": 7, "docs_per_shard": 5}
    docs = create_df(large, rows, clashing=["draw", "shard", "ids", "offset"])
    pieces = pack_documents(docs, vocabulary, **options).collect()
    assert bag(
        pack_documents(create_df(spark, rows[::-1]), vocabulary, **options)
    ) == bag(pieces)
    assert max(get_sequence_lengths(pieces)) == 100

    tokens_by_doc = defaultdict(list)
    for row in sorted(pieces, key=lambda row: row.start):
        token_ids = tokens_by_doc[row.doc_id, row.doc_tokens, row.occurrence]
        assert row.start == len(token_ids)
        token_ids += np.frombuffer(row.ids, "<u4").tolist()
    assert bag((key[0], *ids) for key, ids in tokens_by_doc.items()) == bag(
        (doc_id, *encode(text), 7) for doc_id, text in rows
    )
    assert pack_documents(create_df(spark, []), vocabulary).collect() == []


def test_distributes_duplicate_rows_across_shards(spark, vocabulary):
    docs = create_df(spark, [(1, "the same")] * 3000)
    pieces = (
        pack_documents(docs, vocabulary, docs_per_shard=500)
        .filter("start = 0")
        .collect()
    )
    assert sorted(row.occurrence for row in pieces) == list(range(3000))
    assert max(Counter(row.sequence_id >> 32 for row in pieces).values()) < 600


@pytest.mark.parametrize(("text", "padding"), [("a b", 5), ("a b c", 0)])
def test_pads_sequence_unless_length_is_power_of_two(
    spark, vocabulary, encode, text, padding
):
    pieces_df = pack_documents(create_df(spark, [(1, text)]), vocabulary, capacity=8)
    sequence = assemble_sequences(pieces_df, capacity=8, pad_id=9).first()
    assert np.frombuffer(sequence.ids, "<u4").tolist() == [
        *encode(text),
        0,
        *[9] * padding,
    ]


def test_packs_sample_documents_losslessly_with_high_utilization(
    spark, sample_data, encode
):
    rows = read_table_rows(sample_data, "documents", "doc_id", "text")
    tokens_by_doc = {
        doc_id: np.array([*encode(text), 0], "<u4") for doc_id, text in rows
    }
    pieces = queries.packed_sequences(spark, sample_data).collect()
    for row in pieces:
        assert row.doc_tokens == len(tokens_by_doc[row.doc_id])
        assert row.ids_crc32 == zlib.crc32(
            tokens_by_doc[row.doc_id][row.start : row.start + row.length]
        )
    lengths = get_sequence_lengths(pieces)
    assert (
        sum(map(len, tokens_by_doc.values()))
        == sum(lengths)
        > 0.99 * 1024 * len(lengths)
    )

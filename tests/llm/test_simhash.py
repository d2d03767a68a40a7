"""Tests for SimHash fingerprints, pigeonring search and near-duplicate removal."""

import itertools
import random

import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import bag
from tests.llm.samples import (
    ascii_lower,
    create_df,
    edge_case_documents,
    generate_prose,
    read_table_rows,
    split_words,
)
from tillhouse.llm import queries
from tillhouse.llm.pigeonring import ALL_BITS, Pigeonring, link_fingerprints
from tillhouse.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    find_near_duplicate_groups,
)


def reference_fingerprint(text):
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(nodes, edges):
    members = {node: {node} for node in nodes}
    for a, b in edges:
        if members[a] is not members[b]:
            members.update(dict.fromkeys(merged := members[a] | members[b], merged))
    return set(map(frozenset, members.values()))


def find_close_pairs(fingerprints, max_distance):
    pairs = itertools.combinations(fingerprints, 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


def reference_duplicate_groups(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    distinct = {simhash for _, simhash in fingerprints}
    for group in reference_components(distinct, find_close_pairs(distinct, 2)):
        members = [
            (doc_id, simhash) for doc_id, simhash in fingerprints if simhash in group
        ]
        min_doc_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        yield from ((doc_id, simhash, min_doc_id) for doc_id, simhash in members)


def test_fingerprint_matches_reference_across_shingle_batches():
    text = "a b c d " * 20_000 + generate_prose(0, 500)
    assert fingerprint(text.encode(), 3) == reference_fingerprint(text)


@settings(database=None, deadline=None)
@given(st.sets(st.integers(0, 63), max_size=7))
def test_at_least_one_chain_satisfies_distance_thresholds(positions):
    ring = Pigeonring(len(positions))
    diff_mask = sum(1 << bit for bit in positions)
    assert any(
        all(
            (diff_mask & mask).bit_count() <= threshold
            for mask, threshold in zip(chain, ring.budgets)
        )
        for chain in ring.chains(ALL_BITS).tolist()
    )


@pytest.mark.parametrize(
    ("distance", "max_bucket"), [(2, 1000), (2, 40), (0, 40), (3, 1000)]
)
def test_fingerprint_components_match_brute_force(spark, distance, max_bucket):
    rng = random.Random(0)
    fingerprints = [0, -(2**63) + 12345]
    while len(fingerprints) < 700:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        fingerprints.append(
            ((rng.choice(fingerprints) ^ flip_mask) + 2**63) % 2**64 - 2**63
        )
    fingerprints = set(fingerprints)
    df = create_df(spark, zip(fingerprints), "fingerprint long")
    edges = link_fingerprints(df, Pigeonring(distance), max_bucket).collect()
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, find_close_pairs(fingerprints, distance)
    )


def test_deduplicates_edge_cases_and_large_duplicate_group(any_size):
    original = generate_prose("copied", 1500)
    rows = [
        *edge_case_documents(),
        *((n, original + f" {n % 4}") for n in range(100, 110)),
    ]
    rows += [(None, original.upper()), (-5, "ONE")]
    docs = create_df(
        any_size, rows, clashing=["fingerprint", "key", "_key", "component_id"]
    )
    expected = list(reference_duplicate_groups(rows))
    actual = find_near_duplicate_groups(docs).collect()
    assert bag(
        (doc_id, simhash % 2**64, group) for doc_id, simhash, group in actual
    ) == bag(expected)
    assert sum(group == 100 for *_, group in expected) == 11

    deduplicated = drop_near_duplicates(docs).collect()
    # Two unrelated documents share doc_id 14, and both are retained.
    expected_ids = [*{group for *_, group in expected}, 14]
    assert bag(row[:1] for row in deduplicated) == bag(zip(expected_ids))
    assert {row[:2] for row in deduplicated} <= set(rows) and {
        row[2:] for row in deduplicated
    } == {("mine",) * 4}


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(create_df(spark, [])).collect() == []


def test_simhash_groups_on_sample_data(spark, sample_data):
    expected = reference_duplicate_groups(
        read_table_rows(sample_data, "documents", "doc_id", "text")
    )
    actual = queries.simhash_groups(spark, sample_data)
    assert bag(actual) == bag(
        (doc_id, f"{simhash:016x}", group) for doc_id, simhash, group in expected
    )

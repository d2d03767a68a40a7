"""Tests for source mixing with hierarchical token budgets."""

from collections import Counter, defaultdict
from dataclasses import replace

import pytest

from tests.compare import bag
from tests.llm.samples import create_df, edge_case_documents, generate_prose
from tillhouse.llm.mixing import (
    MixtureConfig,
    compute_leaf_budgets,
    mix_documents,
    plan_mixture,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
TOKENS_BY_LEAF = {
    "web/en/a": 10_000,
    "web/en/b": 50,
    "web/de/a": 10_000,
    "books/en/c": 10_000,
    "books/de/c": 30,
    "books/de/d": 20,
}


def budgets(spark, **settings):
    rows = [(path.split("/"), tokens) for path, tokens in TOKENS_BY_LEAF.items()]
    budgets_df = compute_leaf_budgets(
        create_df(spark, rows, "path array<string>, tokens long"),
        MixtureConfig(**settings),
    )
    budget_by_path = {"/".join(row.path): row.budget for row in budgets_df.collect()}
    return [budget_by_path.get(path) for path in TOKENS_BY_LEAF]


@pytest.mark.parametrize(
    ("settings", "expected"),
    [
        # b's unused budget is reallocated only to its sibling; German books' goes to English books.
        ({"total_tokens": 1000}, [200, 50, 250, 450, 30, 20]),
        ({"total_tokens": 1000, "max_epochs": 3}, [125, 125, 250, 350, 90, 60]),
        # Budget is reallocated to web only after the entire books subtree is exhausted.
        ({"total_tokens": 25_000}, [7425, 50, 7475, 10_000, 30, 20]),
        ({"corpus_share": 5.0}, list(TOKENS_BY_LEAF.values())),
        (
            {
                "total_tokens": 101,
                "weights": {("web",): 3, ("*", "de"): 0, ("web", "de"): 0.5},
            },
            [25, 25, 25, 26, None, None],
        ),
    ],
)
def test_leaf_budgets_match_hand_computed_values(spark, settings, expected):
    assert budgets(spark, **settings) == expected


def test_each_leaf_samples_a_prefix_of_its_shuffled_epochs(large, vocabulary, encode):
    rows = [
        (n, generate_prose(n, 5 + n % 40), "en", "hot" if n % 10 else "rare")
        for n in range(100, 500)
    ]
    rows += [(doc_id, text, None, None) for doc_id, text in edge_case_documents()]
    docs = create_df(
        large,
        rows,
        DOCUMENTS_SCHEMA,
        clashing=["key", "_key", "path", "epoch", "domain"],
    )
    config = MixtureConfig(
        {"odd": ["unused"]}, total_tokens=24_000, max_epochs=3, seed=1
    )
    plan = plan_mixture(docs, config, vocabulary).collect()

    plan_by_source = defaultdict(list)
    for row in sorted(plan, key=lambda row: row.token_start):
        plan_by_source[row.source].append(row)
    assert {
        source: samples[0].leaf_budget
        for source, samples in plan_by_source.items()
        if source
    } == {
        "hot": 6000,
        "rare": 6000,
    }
    token_counts = {(doc_id, len(encode(text)) + 1) for doc_id, text, *_ in rows}
    for source, samples in plan_by_source.items():
        end_offsets = [row.token_start + row.n_tokens for row in samples]
        assert [row.token_start for row in samples] == [0, *end_offsets[:-1]]
        assert {(row.doc_id, row.n_tokens) for row in samples} <= token_counts
        assert source is None or abs(end_offsets[-1] - 6000) <= 80
    ids_by_epoch = [
        [row.doc_id for row in plan_by_source["rare"] if row.epoch == epoch]
        for epoch in range(3)
    ]
    assert (
        sorted(ids_by_epoch[0]) == sorted(ids_by_epoch[1]) == list(range(100, 500, 10))
    )
    assert ids_by_epoch[0] != ids_by_epoch[1] and 0 < len(ids_by_epoch[2]) < 40

    mixed = mix_documents(docs.repartition(5), config, vocabulary)
    assert mixed.columns == docs.columns
    mixed = mixed.collect()
    assert Counter(row.doc_id for row in mixed) == Counter(row.doc_id for row in plan)
    assert {row[:4] for row in mixed} <= set(rows) and {row[4:] for row in mixed} == {
        ("mine",) * 5
    }
    assert bag(plan_mixture(docs, replace(config, seed=2), vocabulary)) != bag(plan)


def test_full_epoch_returns_each_distinct_row_once(spark, vocabulary):
    rows = [(doc_id, text, None, "s") for doc_id, text in edge_case_documents()] + [
        (0, None, "s", None)
    ]
    assert bag(
        mix_documents(
            create_df(spark, rows, DOCUMENTS_SCHEMA), MixtureConfig(), vocabulary
        )
    ) == bag(set(rows))


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        mix_documents(
            create_df(spark, [], DOCUMENTS_SCHEMA), MixtureConfig(), vocabulary
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    "settings", [{"max_epochs": 0}, {"weights": {(): 1}}, {"total_tokens": -1}]
)
def test_rejects_invalid_config(settings):
    with pytest.raises(ValueError):
        MixtureConfig(**settings)

"""Tests for secret detection and redaction. All credentials are synthetic."""

import hashlib
import math
import random
import re
from statistics import NormalDist

import pytest
from pyspark.sql import functions as F

from tests.compare import bag, get_executed_plan
from tests.llm.samples import create_df, edge_case_documents, read_table_rows
from tillhouse.llm import queries
from tillhouse.llm.randomness import ENCODINGS, run_randomness_tests, infer_encoding
from tillhouse.llm.secret_scan import find_secrets, fit_thresholds, redact_secrets

ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
HEX_SECRET = "0f" * 12
SECRET_EDGE_CASES = [
    f"😀 é Token = '{HEX_SECRET}' and API_KEY\":\"abcdef, passwd:abcde",
    "token=token : abcdefg; paſſword=abcdefg; toKen=abcdefg; secret\t=abcdefg",
    f"AKIA{'A' * 15} AKIAAKIA{'1' * 24}{HEX_SECRET} {HEX_SECRET[1:]}",
    f"{HEX_SECRET}x{HEX_SECRET}apikey={HEX_SECRET}",
]
NON_SECRET_TEXTS = [
    "Donaudampfschifffahrtsgesellschaft",
    "INTERNATIONALIZATIONS",
    "AbstractSingletonProxyFactoryBean",
    "usr/local/share/applications/editor",
    "a-rather-long-title-of-a-post-2024",
    "abcdefghijklmnopqrstuvwxyz0123456789",
    "12345678901234567890123",
    "A1" * 20,
    "-" * 30,
]


def reference_pattern_spans(text):
    text = text or ""
    matches = [
        (m, 0)
        for m in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
        if len(m[2]) >= 6
    ]
    matches += [(m, 1) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    matches += [(m, 2) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    spans = sorted((match.start(), kind, match.end()) for match, kind in matches)
    return [
        (("assign", "access", "hex")[kind], start, end) for start, kind, end in spans
    ]


def test_pattern_spans_match_reference_on_edge_cases(spark):
    rows = [
        *edge_case_documents(),
        *enumerate(SECRET_EDGE_CASES),
        (7, "é secret=abcdef " * 20_000),
    ]
    docs = create_df(spark, rows, clashing=["spans", "token", "evidence"])
    actual = find_secrets(docs, fit_thresholds(docs))
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(actual))
    assert bag(
        (row.doc_id, *(tuple(span) for span in row.spans if span.kind != "random"))
        for row in actual.collect()
    ) == bag((doc_id, *reference_pattern_spans(text)) for doc_id, text in rows)
    assert (
        find_secrets(
            create_df(spark, []), fit_thresholds(create_df(spark, []))
        ).collect()
        == []
    )


def test_randomness_p_values_match_hand_computed_values(spark):
    token = F.lit("0f" * 10)
    row = (
        spark.range(1)
        .select(infer_encoding(token), run_randomness_tests(token, F.lit("hex")))
        .first()
    )

    def upper_tail(z):
        return NormalDist().cdf(-z)

    # The bins are ead, cfb, 012, 345 and 6789. All 19 transitions switch halves of the alphabet
    # and jump between its lowest and highest symbols.
    chi_squared = 2 * 6.25**2 / 3.75 + 2 * 3.75 + 5
    p_uniformity = upper_tail((math.cbrt(chi_squared / 4) - 1 + 1 / 18) * math.sqrt(18))
    p_runs = 2 * upper_tail(9 / math.sqrt(19 / 4))
    p_serial = 2 * upper_tail(7.5**2 / 21.25 * math.sqrt(19))
    assert row[0] == "hex" and row[1] == pytest.approx(
        (p_uniformity, p_runs, p_serial), rel=0.004
    )


def test_flags_random_keys_but_not_long_words(spark):
    rng = random.Random(0)
    lengths = [*range(24, 65), 500] * 3
    keys = [
        "".join(rng.choices(alphabet, k=n))
        for alphabet in ENCODINGS.values()
        for n in lengths
    ]
    docs = create_df(
        spark, [(len(token), f"é {token}.") for token in keys + NON_SECRET_TEXTS]
    )
    actual = find_secrets(docs, fit_thresholds(docs)).collect()
    flagged = {
        row.text[2:-1] for row in actual if ("random", 2, 2 + row.doc_id) in row.spans
    }
    assert len(flagged) >= 0.99 * len(keys) and not flagged.intersection(
        NON_SECRET_TEXTS
    )


def test_detects_keys_inside_mixed_alphabet_tokens(spark):
    # The key and URLs are synthetic.
    key = "kX9fQ2mZp7LwB4tRc8VyN3hJ6sDg1aEu"
    cases = {
        f"😀 https://example.com/my-app/{key}?a": "😀 https://example.com/my-#?a",
        f"a_{key[:16]}+{key[16:]}_b": "a_#_b",
        f"a/{key[:16]}-{key[16:]}/b": "a/#/b",
        f"{key}-/-{key[::-1]} {key}": "#/# #",
        f"{NON_SECRET_TEXTS[3]}/{NON_SECRET_TEXTS[4]}": f"{NON_SECRET_TEXTS[3]}/{NON_SECRET_TEXTS[4]}",
        f"{'notes/' * 20}{key}{'-notes' * 20}": f"{'notes/' * 20}#{'-notes' * 20}",
    }
    docs = create_df(spark, enumerate(cases))
    thresholds = fit_thresholds(docs)
    assert bag(redact_secrets(docs, thresholds, marker="#")) == bag(
        enumerate(cases.values())
    )
    for row in find_secrets(docs, thresholds).collect():
        assert [span.kind for span in row.spans] == ["random"] * cases[row.text].count(
            "#"
        )
    assert {"base62/5", "base64/5", "base64url/5"} <= set(thresholds)


def test_evidence_threshold_is_lower_for_word_strata_than_key_strata(spark):
    rng = random.Random(0)
    words = ["".join(rng.choices("aeinrst", k=22)) for _ in range(200)]
    keys = ["".join(rng.choices(ENCODINGS["base62"], k=40)) for _ in range(200)]
    thresholds = fit_thresholds(
        create_df(spark, enumerate([*words, *keys, "e" * 40])), 0.01
    )
    p_values = {
        stratum: 2 ** (-evidence / 8) for stratum, evidence in thresholds.items()
    }
    assert p_values == pytest.approx(
        {"base62/4": 0.01, "base62/5": 0.01 / 201}, rel=0.1
    )


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    cases = {
        SECRET_EDGE_CASES[0]: "😀 é #' and #, passwd:abcde",
        SECRET_EDGE_CASES[3]: "#x#",
        "key kX9fQ2mZp7LwB4tRc8VyN3hJ6sDg1aEu here": "key # here",
        "é secret=abcdef " * 20_000: "é # " * 20_000,
    }
    rows = [*edge_case_documents(), *enumerate(cases)]
    redacted = redact_secrets(
        create_df(spark, rows, clashing=["spans"]), {}, marker="#"
    )
    assert bag(redacted) == bag(
        (doc_id, cases.get(text, text), "mine") for doc_id, text in rows
    )


def test_document_secrets_on_sample_data(spark, medium_data):
    texts = dict(read_table_rows(medium_data, "documents", "doc_id", "text"))
    actual = queries.document_secrets(spark, medium_data).collect()
    assert len(actual) == len(texts) and any("random" in row.spans for row in actual)
    for row in actual:
        expected = ",".join(
            ":".join(map(str, span))
            for span in reference_pattern_spans(texts[row.doc_id])
        )
        assert row[1:4] == (
            expected.count("assign"),
            expected.count("access"),
            expected.count("hex"),
        )
        assert row.base_sha256 == hashlib.sha256(expected.encode()).hexdigest()
        assert re.sub(r",random:\d+:\d+", "", row.spans) == expected

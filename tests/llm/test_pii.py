"""Test PII detection against reference regular expressions and hand-written examples.

All addresses, numbers and credentials in this module are synthetic.
"""

import random
import re

import numpy as np
import pytest

from shelfsignal.llm import pii
from shelfsignal.llm.boosting import BoostedTrees
from shelfsignal.llm.pii_candidates import find_candidate_spans
from shelfsignal.llm.pii_examples import generate_labeled_examples
from tests.llm.corpora import collect_by_id, make_corpus, make_dirty_input


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_digits = (
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(extract_digits(value)[::-1])
    )
    return 16 <= len(extract_digits(value)) <= 19 and sum(luhn_digits) % 10 == 0


HIGH_CONFIDENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def find_high_confidence_spans(text):
    """Return (kind, start, end) for each high-confidence span, grouped by kind and ordered by start."""
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in HIGH_CONFIDENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def model(spark):
    return pii.default_span_model(spark)


def test_high_confidence_spans_match_reference_regexes(spark, model):
    rng = random.Random(1)
    fragments = [*"a_@.-+ (😀\n", "b@c.d", "10.0.", "0255.", "256", "7"]
    fragments += ["4111 1111 1111 1111", "+1 555 0100"]
    texts = {doc_id: "".join(rng.choices(fragments, k=25)) for doc_id in range(1500)}
    result = collect_by_id(pii.detect_pii(make_corpus(spark, texts), model), "spans")
    for doc_id, (spans,) in result.items():
        detected_spans = [
            (span.kind, span.start, span.end) for span in spans if span.is_certain
        ]
        assert sorted(detected_spans) == sorted(
            find_high_confidence_spans(texts[doc_id])
        ), texts[doc_id]


def test_context_distinguishes_pii_from_false_positives(spark, model):
    redactions = {
        "Please call 4155550199 today": "Please call <phone> today",
        "Reach us on (415) 555-0199.": "Reach us on <phone>.",
        "Her SSN is 321-54-9876, I think": "Her SSN is <ssn>, I think",
        "pay DE89 3704 0044 0532 0130 00 now": "pay <iban> now",
        "amex 3782 822463 10005": "amex <card>",
        "+1 (415) 555-0199 4111111111111111": "<phone> <card>",
        "jo [at] mail [dot] example or jo@mail.example": "<email> or <email>",
        'token = "0a1b2c3d4e5f60718293a4b5c6d7e8f901234567"': 'token = "<secret>"',
        "from 2001:db8::8a2e:7334 and 192.0.2.1": "from <ip> and <ip>",
    }
    non_pii_texts = [
        "Your order 4155550199 has shipped",
        "commit 0a1b2c3d4e5f60718293a4b5c6d7e8f901234567",
        "at 12:30:45 on 2024-05-17",
        "password=changeme",
        "about 83 200 000 people",
    ]
    expected = redactions | dict(zip(non_pii_texts, non_pii_texts, strict=True))
    result_df = pii.detect_pii(make_corpus(spark, dict(enumerate(expected))), model)
    assert [row.redacted for row in result_df.orderBy("doc_id").collect()] == list(
        expected.values()
    )


def test_detects_held_out_examples_with_calibrated_probabilities(spark, model):
    held_out_df = generate_labeled_examples(spark, 9000).where("doc_id >= 6000")
    labeled_spans = {
        (r.doc_id, r.start, r.end, r.kind)
        for r in held_out_df.where("kind IS NOT NULL").collect()
    }
    rows = pii.detect_pii(held_out_df, model).collect()
    predictions = {
        (row.doc_id, *span[:3]): span.probability for row in rows for span in row.spans
    }
    true_positives = len(labeled_spans & predictions.keys())
    assert true_positives >= 0.95 * len(labeled_spans) and true_positives >= 0.93 * len(
        predictions
    )
    assert sum(predictions.values()) == pytest.approx(true_positives, rel=0.03)


def test_boosted_tree_margins_match_in_sql_and_numpy(spark):
    features = np.random.default_rng(0).integers(10, size=(400, 3))
    labels = (features[:, 0] > 3) ^ (features[:, 2] > 6)
    trees = BoostedTrees.fit(features[:300], labels[:300], trees=10, depth=3)
    features_df = spark.createDataFrame(
        [(row,) for row in features.tolist()], "features array<int>"
    )
    margins = np.ravel(features_df.select(trees.margin_column("features")).collect())
    assert (
        margins == pytest.approx(trees.margins(features))
        and ((margins > 0) == labels).all()
    )


def test_candidate_extraction_uses_no_python_udfs_or_rdds(spark):
    plan = (
        find_candidate_spans(generate_labeled_examples(spark))
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert not re.search("Python|Arrow|Pandas|RDD", plan.toString())


def test_handles_edge_case_rows(spark, model):
    long_prefix = "x" * 300_000 + " " + "1 " * 100_000 + "a." * 100_000 + " "
    texts = {0: None, 1: "", 3: f"{long_prefix}jo@mail{'.example' * 20_000}"}
    result = collect_by_id(
        pii.detect_pii(make_dirty_input(make_corpus(spark, texts)), model), "redacted"
    )
    assert result == {0: ("",), 1: ("",), 3: (f"{long_prefix}<email>",)}


def test_redacts_long_text_with_many_pii_spans(spark, model):
    text = "\ufeff😀 jo@mail.example" * 20_000 + "!"
    (row,) = (
        pii.detect_pii(make_corpus(spark, {1: text}), model)
        .select("redacted")
        .collect()
    )
    assert row.redacted == text.replace("jo@mail.example", "<email>")


def test_empty_input_returns_no_rows(spark, model):
    assert pii.detect_pii(make_corpus(spark, {}), model).collect() == []

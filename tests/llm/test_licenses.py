"""Tests for license name matching against brute-force search, and fuzzy matching of notices."""

import random
import re

from shelfsignal.llm.license_templates import TEMPLATES
from shelfsignal.llm.licenses import scan_licenses
from tests.llm.corpora import (
    ascii_lower,
    collect_by_id,
    make_corpus,
    generate_words,
    make_dirty_input,
)

NOTICES = {
    template.label: template.text.split()
    for template in TEMPLATES
    if template.is_notice
}


def tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def brute_force_license_matches(text):
    words = tokenize(text)
    names = {
        template_id: tokenize(t.text)
        for template_id, t in enumerate(TEMPLATES)
        if not t.is_notice
    }
    matches = [
        (template_id, TEMPLATES[template_id].label, start, start + len(name), 1)
        for start in range(len(words))
        for template_id, name in names.items()
        if words[start : start + len(name)] == name
    ]
    return len(words), matches


def test_finds_all_license_name_occurrences(spark):
    rng = random.Random(1)
    words = "MIT mit License licenseé apache General public lesser cc by nc x".split()
    texts = {
        doc_id: "".join(
            word + rng.choice(" _-\n\xa0") for word in rng.choices(words, k=doc_id)
        )
        for doc_id in range(300)
    }
    result = collect_by_id(
        scan_licenses(make_corpus(spark, texts)), "n_words", "matches"
    )
    assert result == {
        doc_id: brute_force_license_matches(text) for doc_id, text in texts.items()
    }


def test_matches_edited_notices_but_not_reordered_ones(spark):
    notice = NOTICES["bsd"]
    edited_notice = (
        notice[:10] + ["by", "anyone", "at", "all"] + notice[10:20] + notice[23:]
    )
    chunks = [notice[start : start + 4] for start in range(0, len(notice), 4)]
    texts = {
        1: ["so"] * 5 + edited_notice,
        2: notice * 2,
        3: sum(chunks[::-1], []),
        4: notice[:12],
    }
    docs = make_corpus(
        spark, {doc_id: " ".join(words) for doc_id, words in texts.items()}
    )
    result = collect_by_id(scan_licenses(docs), "matches")
    actual = {
        doc_id: [match[1:] for match in matches]
        for doc_id, (matches,) in result.items()
    }
    num_words = len(notice)
    assert actual == {
        1: [("bsd", 5, num_words + 6, (num_words - 3) / num_words)],
        2: [("bsd", 0, num_words, 1), ("bsd", num_words, 2 * num_words, 1)],
        3: [],
        4: [],
    }


def test_handles_edge_case_rows(spark):
    long_text = " ".join(generate_words(random.Random(1), 100_000))
    texts = {0: None, 1: "", 2: "MIT", 3: "License"}
    texts |= {4: f"{long_text} MIT license", 6: "mit license " * 3000}
    result = collect_by_id(
        scan_licenses(make_dirty_input(make_corpus(spark, texts))), "n_words", "matches"
    )
    assert result == {
        doc_id: brute_force_license_matches(text) for doc_id, text in texts.items()
    }


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(make_corpus(spark, {})).collect() == []

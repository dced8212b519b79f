import pytest

from starwright.llm.corpus import read_table
from starwright.llm.licences import fit_licence_classifier
from starwright.llm.queries import licence_scan
from tests.llm.made_up import read_corpus_rows
from tests.support import assert_same_rows, get_physical_plan

LICENCE_PHRASES = {
    "Apache": "apache license",
    "CC-BY-NC": "cc by nc",
    "GPL": "gnu general public license",
    "MIT": "mit license",
    "proprietary": "all rights reserved",
}


@pytest.fixture(scope="module")
def classifier(spark, sample):
    return fit_licence_classifier(read_table(spark, sample, "documents"))


def find_mentioned_licences(text):
    normalized_text = " ".join(
        "".join(
            char if char.isalnum() else " " for char in (text or "").lower()
        ).split()
    )
    return ",".join(
        family
        for family, phrase in LICENCE_PHRASES.items()
        if phrase in normalized_text
    )


def test_licence_scan_finds_mentioned_licences(spark, corpus):
    docs = {
        (doc_id, text or "")
        for doc_id, text, _ in read_corpus_rows(corpus, "documents")
    }
    expected = [(doc_id, find_mentioned_licences(text)) for doc_id, text in docs]
    assert_same_rows(licence_scan(spark, corpus).select("doc_id", "families"), expected)


def test_classifier_generalizes_to_unseen_text(classifier, docs_of):
    expected = {
        "You may use this code under the MIT license, see below.": "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated "
        'documentation files (the "Software"), to deal\nin the Software without restriction, including': "MIT",
        "Our tools come with an Apache 2.0 license.": "Apache",
        "// Made available under a BSD 3-Clause license": "BSD",
        "The plug-in is covered by the GNU General Public License, version 2 or later.": "GPL",
        "This library is covered by the GNU Lesser General Public License.": "LGPL",
        "The server is covered by the GNU Affero General Public License v3.": "AGPL",
        "Photo: Ann Example, CC BY-SA 4.0": "CC-BY-SA",
        "Photo: Ann Example, CC BY-NC-ND 3.0": "CC-BY-NC",
        "Shared under Creative Commons Attribution 4.0.": "CC-BY",
        "(C) 2031 SOMEONE ELSE. ALL RIGHTS RESERVED!": "proprietary",
        "He lost his fishing license last summer.": None,
        "Wir fahren mit dem Rad.": None,
        "An Apache helicopter flew over the public square.": None,
        "Licensed under the Imaginary Widget License.": None,
        "": None,
    }
    paragraphs = classifier.classify(docs_of(expected)).collect()
    assert {
        row.text: row.family if row.confirmed else None for row in paragraphs
    } == expected
    assert all(
        0 <= row.probability <= 1 and 0 <= row.containment <= 1 for row in paragraphs
    )


def test_prediction_without_template_match_is_not_confirmed(classifier, docs_of):
    row = classifier.classify(docs_of(["Licensed under the Apache terms."])).first()
    assert (row.family, row.confirmed) == ("Apache", False)


def test_paragraphs_split_on_blank_lines_and_sentence_ending_newlines(
    classifier, docs_of
):
    paragraphs = (
        classifier.classify(docs_of(["one\ntwo.\r\nthree\n \nfour"]))
        .orderBy("paragraph")
        .collect()
    )
    assert [row.text.strip() for row in paragraphs] == ["one\ntwo.", "three", "four"]


def test_model_is_sparse_and_classifies_without_python_udfs_or_shuffle(
    spark, classifier, sample
):
    assert len(classifier.weights) < 400
    plan = get_physical_plan(
        classifier.classify(read_table(spark, sample, "documents"))
    )
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))

"""Test the suffix automaton against substring search, and the licence scan on texts with known notices."""

import re
import string

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyloom.llm.licence_texts import LICENCE_PHRASES, LICENCE_TEMPLATES
from tallyloom.llm.licences import Match, chain_matches, scan_licences
from tallyloom.llm.queries import licence_report
from tallyloom.llm.suffix_automaton import SuffixAutomaton
from tallyloom.llm.tables import read_corpus_table
from tests.llm.corpus import EDGE_CASE_ROWS, prose
from tests.support import assert_rows

FULL_TEXTS = dict(reversed(LICENCE_TEMPLATES))


def reference_mentions(text):
    lowercased = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    tokens = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)
    phrases = [(label, phrase.lower().split()) for label, phrase in LICENCE_PHRASES]
    mentions = [
        (label, n)
        for n in range(len(tokens))
        for label, phrase in phrases
        if tokens[n : n + len(phrase)] == phrase
    ]
    return len(tokens), mentions


@given(st.lists(st.text("abc", max_size=9), max_size=4), st.text("abcd", max_size=20))
def test_matching_statistics_equal_substring_search(texts, query):
    automaton = SuffixAutomaton([text.encode() for text in texts])
    for end, (state, length) in enumerate(
        automaton.matching_statistics(query.encode()), 1
    ):
        assert length == max(
            [
                0,
                *(
                    n
                    for n in range(end + 1)
                    if any(query[end - n : end] in text for text in texts)
                ),
            ]
        )
        match = query[end - length : end]
        end_positions = [
            [n for n in range(len(text) + 1) if match and text[:n].endswith(match)]
            for text in texts
        ]
        assert automaton.places[state] == {
            index: ends for index, ends in enumerate(end_positions) if ends
        }


def test_chains_advance_in_both_text_and_template_and_count_overlaps_once():
    def get_best_chain(*matches):
        return max(
            chain_matches([Match(*match) for match in matches]),
            key=lambda chain: chain[2],
        )

    assert get_best_chain((10, 0, 5), (13, 4, 6)) == (10, 19, 9)
    assert get_best_chain((10, 20, 5), (16, 0, 6)) == (16, 22, 6)
    assert get_best_chain((10, 0, 5), (40, 5, 6)) == (40, 46, 6)


def test_each_licence_template_matches_only_its_own_label(documents):
    result_df = scan_licences(
        documents(
            f"{prose(1, 30)}\n{text}\n{prose(2)}" for _, text in LICENCE_TEMPLATES
        )
    )
    spans_df = result_df.selectExpr("doc_id", "inline(spans)").select(
        "doc_id", "label", "start", "coverage"
    )
    assert_rows(
        spans_df,
        [
            (doc_id, label, 30, 1.0)
            for doc_id, (label, _) in enumerate(LICENCE_TEMPLATES)
        ],
    )


def test_detects_edited_notice_at_end_of_long_text_and_ignores_scrambled_notice(
    documents,
):
    # The copyright holder is fictional, and the licence texts are modified for this test.
    edited = (
        FULL_TEXTS["bsd-3-clause"]
        .replace("the copyright holder", "Example Widget Works")
        .replace("\n", "\n * ")
    )
    scrambled = " ".join(reversed(FULL_TEXTS["mit"].splitlines()))
    texts = [
        prose(1, 200_000) + edited,
        scrambled,
        FULL_TEXTS["isc"] + prose(1) + FULL_TEXTS["isc"].upper(),
    ]
    edited_row, scrambled_row, repeated_row = (
        scan_licences(documents(texts)).orderBy("doc_id").collect()
    )
    assert edited_row.labels == ["bsd-3-clause"] and 0.9 < edited_row.score < 1
    assert [(span.start, span.stop) for span in edited_row.spans] == [
        (200_000, edited_row.n_words)
    ]
    assert (scrambled_row.labels, scrambled_row.score) == ([], 0)
    assert [span.label for span in repeated_row.spans] == ["isc", "isc"]


def test_finds_mentions_in_edge_case_rows(odd, documents):
    texts = [
        "CC_by cc-BY cc",
        "by mit",
        "license MIT\nlicense",
        "MİT license cc byé",
        "gnu gnu general public license",
    ]
    rows = scan_licences(
        odd.unionByName(documents(texts), allowMissingColumns=True)
    ).collect()
    expected = [
        (doc_id, *reference_mentions(text))
        for doc_id, text, *_ in [*EDGE_CASE_ROWS, *enumerate(texts)]
    ]
    assert_rows(
        [(row.doc_id, row.n_words, list(map(tuple, row.mentions))) for row in rows],
        expected,
    )
    assert scan_licences(documents([])).isEmpty()


def test_rejects_phrases_without_words(documents):
    with pytest.raises(ValueError):
        scan_licences(documents([]), phrases=[("none", "--")])


def test_report_matches_brute_force_search(spark, small):
    expected = []
    for row in read_corpus_table(spark, small, "documents").collect():
        word_count, mentions = reference_mentions(row.text)
        starts = [start for _, start in mentions] or [None]
        labels = ",".join(sorted({label for label, _ in mentions}))
        expected.append(
            (row.doc_id, word_count, len(mentions), starts[0], starts[-1], labels)
        )
    report = licence_report(spark, small).collect()
    assert_rows([row[:6] for row in report], expected)
    assert all(
        set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        for row in report
    )

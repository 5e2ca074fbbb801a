"""The copyright holders in these tests are fictional."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.helpers import assert_rows_equal, make_dataframe, collect_sorted_rows
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_conflicting_columns,
)
from wordmill.llm.license_templates import (
    STANDARD_TEMPLATES,
    LicenseTemplate,
    optional,
    variable,
)
from wordmill.llm.licenses import Automaton, Scanner, read_templates, scan_licenses
from wordmill.llm.queries import license_scan

LICENSE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

ISC_HEADER = """/* Copyright (c) 2031 Ada Example & Söhne
 * Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby
 * granted, provided that the above copyright notice and this permission notice appear in all copies.
 *
 * The software is provided "as is" and the authors disclaim all warranties with regard to this software including all
 * implied warranties of merchantability and fitness. In no event shall Ada Example be liable for any special, direct,
 * indirect, or consequential damages or any damages whatsoever resulting from loss of use, data or profits, whether
 * in an action of contract, negligence or other tortious action, arising out of or in connection with the use or
 * performance of this software. */"""


def split_license_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def find_license_names(text: str | None) -> tuple:
    words = split_license_words(text)
    candidates = [
        (i, LICENSE_PHRASES.get(" ".join(words[i : i + n])))
        for n in (2, 4)
        for i in range(len(words) - n + 1)
    ]
    starts = [i for i, label in candidates if label]
    labels = ",".join(sorted({label for _, label in candidates if label}))
    return (
        len(words),
        len(starts),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def generate_template_region(rng: random.Random) -> tuple[str, str]:
    """Return a random template region of single-letter words as markup and an equivalent regex."""
    match rng.randrange(6):
        case 0:
            (first_markup, first_pattern), (second_markup, second_pattern) = (
                generate_template_region(rng),
                generate_template_region(rng),
            )
            return (
                optional(f"{first_markup} {second_markup}"),
                f"(?:{first_pattern}{second_pattern})?",
            )
        case 1:
            return rng.choice(
                [(variable("any"), ".{1,3}"), (variable("any", ".{0,20}"), ".{0,3}")]
            )
        case 2:
            return rng.choice(
                [
                    (variable("choice", "a b|c"), "(?:ab|c)"),
                    (variable("choice", "b|"), "b?"),
                ]
            )
    return (rng.choice("abc"),) * 2


def reference_match_spans(pattern: str, text: str) -> list[tuple[int, int]]:
    spans = [
        (a, b)
        for a in range(len(text))
        for b in range(a, len(text))
        if re.fullmatch(pattern, text[a : b + 1])
    ]
    spans = [
        (a, b) for a, b in spans if a == min(start for start, end in spans if end == b)
    ]
    return [
        (a, b) for a, b in spans if b == max(end for start, end in spans if start == a)
    ]


def test_automata_match_same_spans_as_regex(spark):
    rng = random.Random(0)
    regions = [
        rng.sample([("a", "a"), *(generate_template_region(rng) for _ in range(3))], 4)
        for _ in range(40)
    ]
    markups = [" ".join(markup for markup, _ in parts) for parts in regions]
    patterns = {
        f"{i:02}": "".join(pattern for _, pattern in parts)
        for i, parts in enumerate(regions)
    }
    texts = ["".join(rng.choices("abcd", k=rng.randrange(14))) for _ in range(60)]
    templates = [
        LicenseTemplate(f"{i:02}", "text", markup) for i, markup in enumerate(markups)
    ]
    scanned_df = scan_licenses(
        make_documents_df(spark, [", ".join(text) for text in texts]),
        templates,
        variable_words=3,
    )
    for row in scanned_df.collect():
        text = texts[row.doc_id]
        expected_spans = sorted(
            (*span, label)
            for label in patterns
            for span in reference_match_spans(patterns[label], text)
        )
        assert [
            (match.first_word, match.last_word, match.label) for match in row.matches
        ] == expected_spans
        assert row.n_covered == len(
            {pos for first, last, _ in expected_spans for pos in range(first, last + 1)}
        )


def test_mandatory_wording_must_match_exactly(spark):
    cases = {
        ISC_HEADER: ["isc"],
        ISC_HEADER.split("\n", 1)[1].replace("and distribute", "and/or distribute"): [
            "isc"
        ],
        ISC_HEADER.replace("any purpose", "any noncommercial purpose"): [],
        ISC_HEADER.replace("shall Ada", "shall" + " very" * 30): [],
        "Licensed under CC BY-NC 4.0.": ["cc-by-nc-4.0", "cc-by"],
        "This work is licensed under a Creative Commons Attribution 4.0 International License.": [
            "cc-by-4.0"
        ],
        "Released under the terms of the GNU General Public License v2": [
            "gpl-2.0",
            "gpl",
        ],
        "We argued about the Apache License, Version 2.0.": ["apache"],
    }
    scanned_df = scan_licenses(make_documents_df(spark, list(cases)))
    assert_rows_equal(scanned_df.select("text", "matches.label"), cases.items())
    assert_rows_equal(
        scanned_df.filter("n_covered = n_words").select("doc_id"), zip([0, 1, 4, 5, 6])
    )


@pytest.mark.parametrize(
    "markup",
    [
        "",
        "...",
        optional("a"),
        variable("any"),
        "a <<endOptional>>",
        "<<beginOptional>> a",
        "a <<other>>",
    ],
)
def test_rejects_invalid_templates(markup):
    with pytest.raises(ValueError, match="template"):
        Automaton.compile(markup, 3)


def test_handles_edge_case_long_and_duplicate_documents(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "MIT",
        "license",
        "MİT LICENSE mit license",
        "CC_BY\x7fcc\x00by",
        "Copyright cc by " * 90_000,
    ]
    rows = [*enumerate(texts), (None, "Apache-License"), (10, texts[10])]
    docs_df = with_conflicting_columns(make_dataframe(spark, rows, DOCUMENTS_SCHEMA))
    assert scan_licenses(docs_df).columns == [
        *docs_df.columns,
        "n_words",
        "n_covered",
        "matches",
    ]
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    scanned_df = license_scan(spark, str(tmp_path))
    assert_rows_equal(
        scanned_df.drop("labels", "score"),
        [(doc_id, *find_license_names(text)) for doc_id, text in rows],
    )
    assert_rows_equal(
        scanned_df.filter("score != 0").select("doc_id", "score"),
        [(None, 1), (10, 1), (10, 1), (11, 2 / 3)],
    )


def test_empty_table_and_no_templates(spark):
    assert scan_licenses(make_dataframe(spark, [], DOCUMENTS_SCHEMA)).isEmpty()
    assert_rows_equal(
        scan_licenses(make_documents_df(spark, ["cc by"]), []), [(0, "cc by", 2, 0, [])]
    )


def test_license_scan_query_matches_reference(spark, data_root):
    rows = collect_sorted_rows(
        pq.read_table(
            f"{data_root}/sf0.01/documents.parquet", columns=["doc_id", "text"]
        )
    )
    scanned_df = license_scan(spark, f"{data_root}/sf0.01")
    assert_rows_equal(
        scanned_df.drop("labels", "score"),
        [(doc_id, *find_license_names(text)) for doc_id, text in rows],
    )
    notices = {
        "gpl-3.0": "licensed under the gnu general public license version 3",
        "apache-2.0": "licensed under the apache license version 2 0",
        "cc-by-nc-4.0": "licensed under cc by nc 4 0",
        "mit-notice": "released under the mit license",
        "all-rights-reserved": "all rights reserved",
    }
    notice_labels_df = scanned_df.selectExpr(
        "doc_id", "explode(array_except(split(labels, ','), split(base_labels, ',')))"
    )
    normalized_texts = {
        doc_id: " ".join(split_license_words(text)) for doc_id, text in rows
    }
    assert_rows_equal(
        notice_labels_df,
        [
            (doc_id, label)
            for doc_id in normalized_texts
            for label in notices
            if notices[label] in normalized_texts[doc_id]
        ],
    )


def test_mandatory_wording_is_common_to_all_alternatives():
    markup = f"a b {optional('c d')} e f {variable('any')} g h {variable('choice', 'i j k|i j')} l {optional('m')}"
    ngrams = Automaton.compile(markup, 3).mandatory_wording()
    assert {b"".join(ngram).decode() for ngram in ngrams} == {
        *"abefghijl",
        "ab",
        "ef",
        "gh",
        "hi",
        "ij",
    }


def test_scanner_prefilters_automata_by_mandatory_wording(monkeypatch):
    def spy_search(automaton, *args, original_search=Automaton.search):
        searched_labels.append(
            scanner.templates[scanner.automata.index(automaton)].label
        )
        return original_search(automaton, *args)

    scanner = Scanner.compile(STANDARD_TEMPLATES, 24)
    searched_labels = []
    monkeypatch.setattr(Automaton, "search", spy_search)
    results = scanner.scan(
        pa.array([ISC_HEADER, "An Apache", "license plate"])
    ).to_pylist()
    assert searched_labels == ["isc"] and [
        len(result["matches"]) for result in results
    ] == [1, 0, 0]


def test_reads_templates_from_directory(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_templates(spark, str(tmp_path))
    # This license is fictional.
    holder = '<<var;name="holder";original="<year> <owner>";match=".{0,5000}">>'
    markup = f"<<beginOptional>>Tea License<<endOptional>>\r\nCopyright {holder}\r\nShare your tea."
    (tmp_path / "Tea-1.0.template.txt").write_text(markup, "utf-8-sig")
    (tmp_path / "README.md").write_text("<<unknown>>")
    docs_df = make_documents_df(
        spark,
        [
            "Tea license. Copyright 2031 Ada: share your tea!",
            "Copyright Ada: share your cake",
        ],
    )
    scanned_df = scan_licenses(docs_df, read_templates(spark, str(tmp_path))).orderBy(
        "doc_id"
    )
    assert [row.matches for row in scanned_df.collect()] == [
        [("tea-1.0", "text", 0, 7)],
        [],
    ]

import math
import random
import re
import string
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tests.helpers import (
    assert_rows_equal,
    make_dataframe,
    collect_sorted_rows,
    override_spark_conf,
)
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    with_conflicting_columns,
    split_words,
)
from wordmill.llm.lines import drop_recurring_lines
from wordmill.llm.queries import line_dedup
from wordmill.runtime.joins import BROADCAST_LIMIT_SETTING

# Fictional names used as test data.
NAMES = "Ada Bo Cy Dee Eli Fay".split()


def extract_line_fields(line: str) -> list[tuple]:
    tokens = [
        "<*>" if re.search("[0-9@]|://", word) else word for word in split_words(line)
    ]
    tokens = split_words(line) if set(tokens) == {"<*>"} else tokens
    n_fields = max(len(tokens) - 2, 1)
    return [
        (len(tokens), *tokens[:2], pos, *tokens[pos : pos + 1])
        for pos in range(2, 2 + n_fields)
        if tokens
    ]


def reference_dedup_lines(rows):
    distinct_lines = {
        (doc_id, tuple(extract_line_fields(line)))
        for doc_id, text in rows
        for line in text.split("\n")
    }
    field_counts = Counter(field for _, fields in distinct_lines for field in fields)

    def infer_template(fields):
        support = (
            fields
            and sorted(map(field_counts.get, fields), reverse=True)[
                math.ceil(0.6 * len(fields)) - 1
            ]
        )
        constant_fields = frozenset(
            field for field in fields if field_counts[field] >= support
        )
        return constant_fields if fields and support >= 5 else None

    doc_ids_by_template = defaultdict(set)
    for doc_id, fields in distinct_lines:
        doc_ids_by_template[infer_template(fields)].add(doc_id)
    first_doc_ids = {
        template: min(ids)
        for template, ids in doc_ids_by_template.items()
        if template and len(ids) >= 5
    }
    for doc_id, text in rows:
        retained_lines = [
            line
            for line in text.split("\n")
            if first_doc_ids.get(infer_template(extract_line_fields(line)), doc_id)
            == doc_id
        ]
        yield doc_id, text.count("\n") + 1, text.count("\n") + 1 - len(
            retained_lines
        ), "\n".join(retained_lines)


def test_drops_templated_lines_and_preserves_prose(spark):
    rng = random.Random(0)
    bodies = [
        f"It is {generate_prose(rng, 6)}\n\n{n}\n{generate_prose(rng, 40)}"
        for n in range(6)
    ]
    texts = [
        f"Posted by {name} in the news section\n{body}\n  Page {n}  of 12\r\nWrite to {name}@example.org"
        for n, (name, body) in enumerate(zip(NAMES, bodies, strict=True))
    ]
    cleaned_df = drop_recurring_lines(make_documents_df(spark, texts), keep_first=False)
    assert_rows_equal(
        cleaned_df, [(n, body, 7, [0, 5, 6]) for n, body in enumerate(bodies)]
    )
    assert "Python" not in cleaned_df._jdf.queryExecution().executedPlan().toString()


def fill_template(template: str, n_texts: int) -> list[str]:
    """Return ``n_texts`` copies of the template with each placeholder replaced by a randomly generated name."""
    rng = random.Random(0)
    return [
        re.sub("_", lambda _: "".join(rng.choices(string.ascii_letters, k=8)), template)
        for _ in range(n_texts)
    ]


@pytest.mark.parametrize(
    "template",
    [
        "This article was written by _ and edited by _ for the _ desk of our office in _ "
        "and may not be copied without permission",
        "Posted by the user _ in _ under the _ heading",
    ],
)
def test_detects_variable_fields_throughout_long_lines(spark, template):
    cleaned_df = drop_recurring_lines(
        make_documents_df(spark, fill_template(template, 1000))
    )
    assert cleaned_df.filter("text != ''").select("doc_id").collect() == [(0,)]


def test_similarity_threshold_scales_with_token_count(spark):
    at_threshold = "Just enough" + " a _ b _ c" * 200
    below_threshold = "Too few" + " a _ b _ c" * 199 + " a _ b _ _"
    rows = list(
        enumerate(fill_template(at_threshold, 5) + fill_template(below_threshold, 5))
    )
    cleaned_df = drop_recurring_lines(
        make_dataframe(spark, [*rows, rows[1]], DOCUMENTS_SCHEMA)
    )
    assert_rows_equal(
        cleaned_df.select("doc_id", "dropped_lines"),
        [(n, [0] if 0 < n < 5 else []) for n in [*range(10), 1]],
    )


def test_detects_variable_fields_with_recurring_values(spark):
    texts = [
        f"Message from {sender} to {receiver} was sent by post"
        for sender in NAMES
        for receiver in NAMES
    ]
    with override_spark_conf(spark, {BROADCAST_LIMIT_SETTING: 0}):
        assert drop_recurring_lines(make_documents_df(spark, texts)).filter(
            "text != ''"
        ).select("doc_id").collect() == [(0,)]


@pytest.mark.parametrize("more_ids", [[0] * 4, [5, 6, 7, 8], range(5, 500)])
def test_duplicate_rows_and_skewed_values_do_not_prevent_deduplication(spark, more_ids):
    rows = [
        (n, f"Posted by {name} in the news section") for n, name in enumerate(NAMES[:5])
    ]
    rows += [(doc_id, rows[0][1]) for doc_id in more_ids]
    cleaned_df = drop_recurring_lines(make_dataframe(spark, rows, DOCUMENTS_SCHEMA))
    assert_rows_equal(
        cleaned_df.select("doc_id", "text"),
        [(doc_id, "" if doc_id else text) for doc_id, text in rows],
    )


def test_handles_edge_case_long_and_duplicate_documents(spark):
    long_text = "\n".join(f"word{'s' * (n % 50)} " * 3 for n in range(20_000))
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, long_text, "x" * 300_000 + "1"]),
        *[(20, "only in one document")] * 6,
    ]
    shared_line_rows = [(30 + n, "shared line") for n in range(5)]
    docs_df = with_conflicting_columns(
        make_dataframe(
            spark,
            [*rows, *shared_line_rows, shared_line_rows[-1], (None, "shared line")],
            DOCUMENTS_SCHEMA,
        )
    )
    cleaned_df = drop_recurring_lines(docs_df)
    assert cleaned_df.columns == [*docs_df.columns, "n_lines", "dropped_lines"]
    emptied_rows = [(n, "") for n in (31, 32, 33, 34, 34)]
    assert_rows_equal(
        cleaned_df.select("doc_id", "text"),
        [*rows, shared_line_rows[0], *emptied_rows, (None, "shared line")],
    )


def test_empty_table(spark):
    assert drop_recurring_lines(make_dataframe(spark, [], DOCUMENTS_SCHEMA)).isEmpty()


def test_line_dedup_query_matches_reference(spark, data_root):
    rows = collect_sorted_rows(
        pq.read_table(
            f"{data_root}/sf0.01/documents.parquet", columns=["doc_id", "text"]
        )
    )
    expected = list(reference_dedup_lines(rows))
    assert (
        0.02 < sum(row[2] for row in expected) / sum(row[1] for row in expected) < 0.2
    )
    assert_rows_equal(line_dedup(spark, f"{data_root}/sf0.01"), expected)

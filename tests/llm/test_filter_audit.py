import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tests.helpers import assert_rows_equal, make_dataframe, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_prose,
    with_conflicting_columns,
    split_words,
)
from wordmill.llm.filter_audit import FilterLattice, audit_filters
from wordmill.llm.queries import filter_audit

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


def run_filter_chain(rows: list[tuple], order) -> list[tuple]:
    """Apply the filters in order to ``(failed_filters, is_good, is_toxic)`` rows.

    Return one tuple per step: ``kept, removed, redundant, unique_fails``, then the good and toxic removal counts.
    """
    remaining, steps = rows, []
    for name in order:
        removed, remaining = [row for row in remaining if name in row[0]], [
            row for row in remaining if name not in row[0]
        ]
        n_redundant = sum(name in row[0] for row in rows) - len(removed)
        removed_by_label = (
            sum(row[label_index] for row in removed) for label_index in (1, 2)
        )
        steps.append(
            (
                len(remaining),
                len(removed),
                n_redundant,
                sum(row[0] == {name} for row in rows),
                *removed_by_label,
            )
        )
    return steps


def reference_filter_audit(docs: list[tuple], labels: list[tuple]):
    good_ids, toxic_ids = (
        {row[0] for row in labels if row[label_index] == 1} - {None}
        for label_index in (1, 2)
    )
    ids_by_text = defaultdict(list)
    rows_by_source = defaultdict(list)
    for doc_id, text, _ in docs:
        ids_by_text[text or ""] += [] if doc_id is None else [doc_id]
    for doc_id, text, source in docs:
        text, words = text or "", split_words(text)
        fails_filter = {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": set(text) & set("#$%&*|"),
            "E": doc_id is not None and min(ids_by_text[text]) < doc_id,
        }
        rows_by_source[source or ""].append(
            (
                {name for name in fails_filter if fails_filter[name]},
                doc_id in good_ids,
                doc_id in toxic_ids,
            )
        )
    for source_key, rows in rows_by_source.items():
        steps_by_order, shapley_totals = {
            order: run_filter_chain(rows, order) for order in permutations("ABCDE")
        }, Counter()
        for order, steps in steps_by_order.items():
            shapley_totals.update(
                {name: step[1] for name, step in zip(order, steps, strict=True)}
            )
        for order, steps in steps_by_order.items():
            yield from (
                (source_key, "".join(order), i + 1, *step, shapley_totals[order[i]])
                for i, step in enumerate(steps)
            )


def run_filter_audit(spark, data_dir, docs, labels):
    with_conflicting_columns(
        make_dataframe(spark, docs, DOCUMENTS_SCHEMA)
    ).write.parquet(f"{data_dir}/documents.parquet")
    with_conflicting_columns(
        make_dataframe(spark, labels, LABELS_SCHEMA)
    ).write.parquet(f"{data_dir}/labels.parquet")
    return filter_audit(spark, str(data_dir))


def test_handles_edge_case_long_and_duplicate_documents(spark, tmp_path):
    clean_text = generate_prose(random.Random(0), 60)
    texts = [
        *EDGE_CASE_TEXTS,
        clean_text,
        clean_text,
        clean_text.upper(),
        f"{clean_text} #",
        "again " * 100_000,
        "A" + "😀" * 19,
        "A" + "é" * 18,
    ]
    docs = [(n, text, ["a", None, ""][n % 3]) for n, text in enumerate(texts)]
    docs += [docs[7], docs[8], (None, clean_text, "b"), (None, "alone", "b")]
    labels = [
        (7, 1, 0),
        (7, 1, 0),
        (8, 1, None),
        (9, None, 1),
        (None, 1, 1),
        (99, 1, 1),
    ]
    assert_rows_equal(
        run_filter_audit(spark, tmp_path, docs, labels),
        reference_filter_audit(docs, labels),
    )


def test_empty_input_returns_empty_result(spark, tmp_path):
    assert run_filter_audit(spark, tmp_path, [], []).isEmpty()


def test_audit_respects_ordering_constraints(spark):
    rng = random.Random(0)
    names = "uvwxyz"
    constraints = [("u", "x"), ("v", "x"), ("x", "y")]
    allowed_orders = [
        order
        for order in permutations(names)
        if all(order.index(a) < order.index(b) for a, b in constraints)
    ]
    rows = [
        ({name for name in names if rng.random() < 0.3}, False, False)
        for _ in range(200)
    ]
    input_df = make_dataframe(
        spark,
        [("".join(failed_filters) or None,) for failed_filters, _, _ in rows],
        "failed string",
    )
    audit = audit_filters(
        input_df,
        {name: col("failed").contains(name) for name in names},
        before=constraints,
    )
    assert sorted(audit.lattice.orders()) == allowed_orders

    shapley_totals = Counter()
    for order in allowed_orders:
        shapley_totals.update(
            {
                name: step[1]
                for name, step in zip(order, run_filter_chain(rows, order), strict=True)
            }
        )
    shapley_df = audit.by_filter().select("part", "filter", "shapley_value")
    assert_rows_equal(
        shapley_df,
        [("", name, shapley_totals[name] / len(allowed_orders)) for name in names],
    )
    steps_df = audit.by_step([allowed_orders[5]]).select(
        "kept", "removed", "redundant", "unique_fails"
    )
    assert_rows_equal(
        steps_df, [step[:4] for step in run_filter_chain(rows, allowed_orders[5])]
    )
    with pytest.raises(ValueError, match="not an allowed order"):
        audit.by_step(["xuvwyz"])


def test_lattice_counts_orders_without_enumeration():
    assert FilterLattice(tuple("abcdefghij")).n_orders == 3_628_800
    with pytest.raises(ValueError, match="No order"):
        FilterLattice(("a", "b"), (("a", "b"), ("b", "a")))


def test_filter_audit_query_matches_reference(spark, data_root):
    docs = collect_sorted_rows(
        pq.read_table(
            f"{data_root}/sf0.01/documents.parquet",
            columns=["doc_id", "text", "source"],
        )
    )
    labels = collect_sorted_rows(pq.read_table(f"{data_root}/sf0.01/labels.parquet"))
    result_df = filter_audit(spark, f"{data_root}/sf0.01")
    assert [dtype for _, dtype in result_df.dtypes] == [
        "string",
        "string",
        "int",
        *["bigint"] * 7,
    ]
    assert_rows_equal(result_df, reference_filter_audit(docs, labels))

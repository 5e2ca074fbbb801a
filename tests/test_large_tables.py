"""Tests that word rows stay narrow when a learned lookup table is too large to broadcast."""

from tests.helpers import (
    assert_rows_equal,
    make_dataframe,
    collect_sorted_rows,
    override_spark_conf,
)
from wordmill.learning import learners
from wordmill.learning.learners import BackoffTable
from wordmill.runtime.joins import BROADCAST_LIMIT_SETTING
from wordmill.runtime.storage import materialize


def test_large_table_lookup_does_not_materialize_features_with_words(
    spark, monkeypatch
):
    templates = ("lang, form", "lang, right(form, 1)", "lang")
    entries = [
        ("0\ten\twas", "AUX"),
        ("1\ten\ts", "NOUN"),
        ("2\ten", "X"),
        ("0\tis", "VERB"),
    ]
    table = BackoffTable(
        materialize(
            make_dataframe(spark, entries, "feature string, label string"), "table"
        )
    )
    rows = [
        (1, "en", "was", "AUX"),
        (2, "en", "dogs", "NOUN"),
        (2, "en", "dogs", "NOUN"),
        (3, "en", None, "X"),
    ]
    rows += [(4, None, "is", "VERB"), (5, "fr", "was", None)]
    words_df = make_dataframe(
        spark, rows, "doc_key long, lang string, form string, label string"
    ).drop("label")
    materialized = {}
    monkeypatch.setattr(
        learners,
        "materialize",
        lambda *args: materialized.setdefault(args[1], materialize(*args)),
    )
    with override_spark_conf(spark, {BROADCAST_LIMIT_SETTING: 0}):
        assert_rows_equal(table.predict(words_df, templates, "label"), rows)
    assert collect_sorted_rows(materialized["cases"]) == collect_sorted_rows(words_df)
    assert materialized["answers"].select("case.*").columns == ["lang", "form"]

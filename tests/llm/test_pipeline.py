import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from corpus_pipeline import STAGES, dedup_lines, run
from tests.helpers import make_dataframe
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_prose, with_conflicting_columns
from tests.llm.test_quality import junk
from wordmill.runtime.storage import materialize

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
FOOTER = "All of the rights to it are reserved."


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(0)
    clean_texts = [
        f"{generate_prose(rng, rng.randint(40, 120))}\n{FOOTER}" for _ in range(200)
    ] + [generate_prose(rng, 30_000)]
    texts = [
        *clean_texts,
        clean_texts[7],
        f"{clean_texts[200]} more",
        *(junk(rng, kind) for kind in range(45)),
        *EDGE_CASE_TEXTS[:3],
    ]
    rows = [
        (n, text, None, ["a", None, "a", "a"][n % 4], len(text or ""))
        for n, text in enumerate(texts)
    ]
    stage_dfs = [
        with_conflicting_columns(
            make_dataframe(
                spark,
                [*rows, rows[9], (None, generate_prose(rng, 90), "en", "a", None)],
                SCHEMA,
            )
        )
    ]
    for _, stage in STAGES:
        stage_dfs.append(
            materialize(stage(spark, stage_dfs[-1], str(tmp_path)), "stage")
        )
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[1:-1])

    _, filtered_ids, line_deduped_ids, doc_deduped_ids, mixed_ids = (
        Counter(row.doc_id for row in df.collect()) for df in stage_dfs[:-1]
    )
    assert filtered_ids == line_deduped_ids == Counter([*range(203), 9, None])
    assert stage_dfs[2].filter(col("text").contains(FOOTER)).count() == 1
    assert stage_dfs[2].filter("n_chars != length(text)").isEmpty()
    assert doc_deduped_ids == Counter([*range(201), None])
    assert all(mixed_ids[n] >= 1 for n in range(1, 201, 4)) and set(mixed_ids) < set(
        doc_deduped_ids
    )
    assert (
        Counter(row.doc_id for row in stage_dfs[-1].filter("piece = 0").collect())
        == mixed_ids
    )


def test_empty_table(spark, tmp_path):
    make_dataframe(spark, [], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert run(spark, str(tmp_path)).isEmpty()


def test_drops_documents_with_only_recurring_lines(spark, tmp_path):
    docs_df = make_dataframe(
        spark, [(n, f"{FOOTER}\n\n", "en", "a", None) for n in range(6)], SCHEMA
    )
    assert [
        row.doc_id for row in dedup_lines(spark, docs_df, str(tmp_path)).collect()
    ] == [0]


@pytest.mark.parametrize(("name", "stage"), STAGES)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, tmp_path, name, stage):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS[:3],
        generate_prose(rng, 60_000),
        *(generate_prose(rng, 80) for _ in range(30)),
    ]
    rows = [(n, text, None, None, None) for n, text in enumerate(texts)]
    rows += [rows[5], (None, generate_prose(rng, 80), "en", None, None), (None,) * 5]
    docs_df = with_conflicting_columns(make_dataframe(spark, rows, SCHEMA))
    result_df = stage(spark, docs_df, str(tmp_path))
    input_counts = Counter(row[:2] for row in rows)
    if name == "sequence_packing":
        assert Counter(
            row.doc_id for row in result_df.filter("piece = 0").collect()
        ) == Counter(row[0] for row in rows)
        return
    non_blank_counts = Counter(row[:2] for row in rows if (row[1] or "").strip())
    expected_by_stage = {
        "quality_classifier": non_blank_counts,
        "simhash_dedup": Counter([*non_blank_counts, (0, None)]),
    }
    assert result_df.dtypes == docs_df.dtypes
    assert Counter(row[:2] for row in result_df.collect()) == expected_by_stage.get(
        name, input_counts
    )

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, collect_list, sort_array

from tests.helpers import (
    assert_rows_equal,
    make_dataframe,
    collect_sorted_rows,
    override_spark_conf,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, with_conflicting_columns, split_words
from wordmill.llm.mixing import mix_sources, named_weights, plan_mix, repeating_weights
from wordmill.llm.queries import source_mix

SCHEMA = "doc_id bigint, text string, source string"


def make_corpus() -> list[tuple]:
    rng = random.Random(0)
    sources = ["big"] * 900 + ["a"] * 150 + ["Z"] * 5 + ["é"] * 60 + [None] * 200
    rows = [(n, "w " * rng.randint(1, 30), source) for n, source in enumerate(sources)]
    rows += [
        (2000 + n, text, "big") for n, text in enumerate([*EDGE_CASE_TEXTS, "w " * 300])
    ]
    return [*rows, rows[0], rows[0], (None, "no id", "a"), (3000, None, "wordless")]


def reference_targets(sizes: Counter) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}
    capped_targets = {}
    while True:
        size_per_weight = (sizes.total() - sum(capped_targets.values())) / sum(
            weights.values()
        )
        sources_over_cap = [
            source
            for source in weights
            if weights[source] * size_per_weight > 3 * sizes[source]
        ]
        if not sources_over_cap:
            return capped_targets | {
                source: weight * size_per_weight for source, weight in weights.items()
            }
        for source in sources_over_cap:
            capped_targets[source] = 3 * sizes[source]
            del weights[source]


def pivotal_rounding(
    sizes: list[int], fraction: float, rng: random.Random
) -> tuple[int, ...]:
    """Return the sizes selected by pivotal sampling at rate ``fraction``, pairing them in random order."""
    masses, (pivot, *remaining) = {size: fraction * size for size in sizes}, rng.sample(
        sizes, len(sizes)
    )
    for candidate in remaining:
        total = masses[pivot] + masses[candidate]
        lower = max(total - candidate, 0)
        upper = min(total, pivot)
        masses[pivot] = (
            upper if rng.random() * (upper - lower) < masses[pivot] - lower else lower
        )
        masses[candidate] = total - masses[pivot]
        pivot = candidate if masses[pivot] in (0, pivot) else pivot
    return tuple(size for size in sizes if 2 * masses[size] >= size)


def test_sample_distribution_matches_reference_pivotal_rounding(spark):
    sizes = [2, 3, 7, 11]
    n_sources = 4000
    rng = random.Random(0)
    rows = [
        (20 * source + size, "w " * size, str(source))
        for source in range(n_sources)
        for size in sizes
    ]
    mixed_df = mix_sources(
        make_dataframe(spark, rows, SCHEMA), repeating_weights([1]), share=0.41
    )
    samples = (
        mixed_df.groupBy("source")
        .agg(sort_array(collect_list(col("doc_id") % 20)))
        .collect()
    )
    actual = Counter(tuple(sample) for _, sample in samples)
    expected = Counter(
        pivotal_rounding(sizes, 0.41, rng) for _ in range(10 * n_sources)
    )
    assert actual.keys() == expected.keys()
    assert all(
        abs(actual[sample] - count / 10) < 4 * (count / 10) ** 0.5
        for sample, count in expected.items()
    )


def test_computes_per_row_sizes_with_many_null_ids(spark):
    text_expr = "repeat(id || ' ', int(id % 7 + 1)) AS text"
    docs_df = spark.range(300_000).selectExpr(
        "bigint(NULL) AS doc_id", text_expr, "'s' AS source"
    )
    assert (
        plan_mix(docs_df, repeating_weights([1]))
        .where("size != regexp_count(text, ' ') OR copies != 1")
        .isEmpty()
    )


def test_targets_are_capped_and_met_within_half_a_document(spark):
    rows = make_corpus()
    docs_df = with_conflicting_columns(make_dataframe(spark, rows, SCHEMA))
    plan = plan_mix(docs_df, repeating_weights([1, 2, 3]), fan_in=16).collect()
    assert Counter(row[:3] for row in plan) == Counter(rows)
    assert all(
        row.size == len(split_words(row.text)) and row.key == "clash" for row in plan
    )

    sizes, sampled_sizes = Counter(), Counter()
    for row in plan:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.size * row.copies
    # Sources sort as Z, a, big, wordless, é, null. Three are capped; the others split the remainder 2:3:3.
    size_per_weight = (sizes.total() - 3 * sizes["Z"] - 3 * sizes["é"]) / 8
    targets = {"Z": 3 * sizes["Z"], "é": 3 * sizes["é"], "wordless": 0}
    targets |= {
        "a": 2 * size_per_weight,
        "big": 3 * size_per_weight,
        None: 3 * size_per_weight,
    }
    for row in plan:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert not row.size or abs(row.copies - row.target / row.source_size) < 1
    assert all(
        abs(sampled_sizes[source] - target) <= (150 if source == "big" else 15)
        for source, target in targets.items()
    )


def test_sampling_rate_is_independent_of_document_length(spark):
    docs_df = make_dataframe(
        spark, [(n, "w " * (40 if n % 2 else 1), "s") for n in range(6000)], SCHEMA
    )
    sampling_rates = dict(
        plan_mix(docs_df, named_weights({"s": 1}), share=0.3)
        .groupBy("size")
        .avg("copies")
        .collect()
    )
    assert sampling_rates == {
        1: pytest.approx(0.3, abs=0.03),
        40: pytest.approx(0.3, abs=0.01),
    }


def test_mix_matches_plan_regardless_of_partitioning(spark):
    docs_df = with_conflicting_columns(make_dataframe(spark, make_corpus(), SCHEMA))
    weights = named_weights({"big": 1, "a": 1, None: 2})
    expected = [
        (*row[:3], *["clash"] * 17)
        for row in plan_mix(docs_df, weights).collect()
        for _ in range(row.copies)
    ]
    assert {row[2] for row in expected} == {"big", "a", None}
    assert_rows_equal(mix_sources(docs_df.repartition(5), weights), expected)


def test_repeating_weights_cycle_across_partitions(spark):
    sources_df = make_dataframe(
        spark, [(f"s{n:03}",) for n in range(200)], "source string"
    )
    with override_spark_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert collect_sorted_rows(repeating_weights([1, 2, 3])(sources_df)) == [
            (f"s{n:03}", n % 3 + 1) for n in range(200)
        ]


def test_empty_table(spark):
    assert mix_sources(
        make_dataframe(spark, [], SCHEMA), repeating_weights([1])
    ).isEmpty()


def test_source_mix_query_meets_reference_targets(spark, data_root):
    mix_pdf = source_mix(spark, f"{data_root}/sf0.01").toPandas()
    source_stats = mix_pdf.groupby("source").agg(
        taken=("taken", "sum"), target=("target", "max"), longest=("size", "max")
    )
    assert source_stats.target.sum() == pytest.approx(mix_pdf["size"].sum())
    assert (
        (source_stats.taken - source_stats.target).abs() <= source_stats.longest / 2
    ).all()
    sizes = Counter()
    for text, source in collect_sorted_rows(
        pq.read_table(
            f"{data_root}/sf0.01/documents.parquet", columns=["text", "source"]
        )
    ):
        sizes[source] += len(split_words(text))
    assert source_stats.target.to_dict() == pytest.approx(reference_targets(sizes))

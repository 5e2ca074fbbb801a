import pytest
from pyspark.sql.functions import expr, left, lit, spark_partition_id, udf

from tests.helpers import (
    assert_rows_equal,
    documents,
    make_dataframe,
    collect_sorted_rows,
    override_spark_conf,
)
from wordmill.operators import segment
from wordmill.operators.ranking import MAX_RANK, top_per_group
from wordmill.plans.backends import RulesBackend
from wordmill.runtime.joins import (
    BROADCAST_LIMIT_SETTING,
    DEFAULT_BROADCAST_LIMIT,
    broadcast_if_small,
    can_broadcast,
    lookup,
    estimate_source_bytes,
)
from wordmill.runtime.storage import materialize

SHUFFLE_JOIN_CONF = {
    BROADCAST_LIMIT_SETTING: 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.enabled": False,
    "spark.sql.shuffle.partitions": 64,
}


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path):
    with override_spark_conf(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with override_spark_conf(spark, {"spark.checkpoint.dir": tmp_path}):
            materialized_df = materialize(spark.range(3), "numbers")
    assert materialized_df.count() == 3
    assert all(str(tmp_path) in path for path in materialized_df.inputFiles())


def test_only_tables_known_to_be_small_are_broadcast(spark):
    assert can_broadcast(spark.range(10))
    assert not can_broadcast(spark.range(10**9))
    assert not can_broadcast(spark.sparkContext.parallelize([(1,)]).toDF("id int"))


def test_table_with_large_uncompressed_size_is_not_broadcast(spark):
    lookup_df = materialize(
        spark.range(400_000).selectExpr("id", "repeat('a', 1200) AS value"),
        "repetitive",
    )
    assert estimate_source_bytes(lookup_df) < DEFAULT_BROADCAST_LIMIT // 2
    assert not can_broadcast(lookup_df) and can_broadcast(
        lookup_df.withColumn("value", left("value", lit(9)))
    )
    joined_df = spark.range(10**9).join(broadcast_if_small(lookup_df), "id")
    assert "Broadcast" not in joined_df._jdf.queryExecution().executedPlan().toString()


def count_rows_per_partition(df):
    return [count for _, count in df.groupBy(spark_partition_id()).count().collect()]


def test_lookup_salts_hot_key_when_table_is_too_large_to_broadcast(spark):
    words = spark.range(9000).withColumn(
        "form", expr("if(id < 8000, 'the', string(id))")
    )
    lookup_df = make_dataframe(spark, [("the", "DET")], "form string, upos string")
    with override_spark_conf(spark, SHUFFLE_JOIN_CONF):
        row_counts = count_rows_per_partition(
            lookup(words, lookup_df, ["form"], "inner", salt_by=["id"])
        )
    assert sum(row_counts) == 8000
    assert max(row_counts) < 1000


def test_salted_lookup_replicates_only_hot_keys(spark):
    df = spark.range(12_000).withColumn("key", expr("if(id < 8000, id, 0)"))
    with override_spark_conf(spark, SHUFFLE_JOIN_CONF):
        joined_df = lookup(
            df,
            spark.range(8000).selectExpr("int(id) AS key", "-id AS value"),
            ["key"],
            salt_by=["id"],
        )
        assert all(row.value == -row.key for row in joined_df.collect())
    plan_node = joined_df._jdf.queryExecution().executedPlan()
    while plan_node.nodeName() != "Generate":
        plan_node = plan_node.children().last()
    assert 8000 < plan_node.metrics().apply("numOutputRows").value() < 8200


def test_null_join_keys_are_distributed_across_all_partitions(spark):
    df = spark.range(6400).withColumn("form", expr("if(id < 10, 'the', NULL)"))
    with override_spark_conf(spark, SHUFFLE_JOIN_CONF):
        row_counts = count_rows_per_partition(
            lookup(
                df,
                make_dataframe(spark, [("the",)], "form string"),
                ["form"],
                salt_by=["id"],
            )
        )
    assert (len(row_counts), sum(row_counts)) == (64, 6400) and max(row_counts) < 150


@pytest.mark.parametrize("task", ["pos", "ner"])
def test_texts_are_split_once_when_no_resource_can_be_broadcast(
    spark, resources, monkeypatch, task
):
    def cut_spy(*args, original_cut=segment._cut, **kwargs):
        return original_cut(*args, **kwargs).filter(count_udf("doc_key"))

    docs = documents(
        spark, "Dr. Lee paid $5 in New York.", "The dogs walked. They left!"
    )
    expected = collect_sorted_rows(RulesBackend(resources).annotate(docs, task))
    n_chunks = segment.split_chunks(docs).count()
    n_processed = spark.sparkContext.accumulator(0)
    count_udf = udf(
        lambda key: n_processed.add(1) is None, "boolean"
    ).asNondeterministic()
    monkeypatch.setattr(segment, "_cut", cut_spy)
    with override_spark_conf(spark, {BROADCAST_LIMIT_SETTING: 0}):
        assert_rows_equal(RulesBackend(resources).annotate(docs, task), expected)
    assert expected and n_processed.value == n_chunks


def test_top_per_group_applies_window_group_limit_before_shuffle(spark, capsys):
    top_per_group(
        spark.range(10**6).selectExpr("id", "id < 0 AS kind"),
        ["kind"],
        ["id"],
        MAX_RANK,
    ).explain()
    plan = capsys.readouterr().out
    assert "WindowGroupLimit" in plan[plan.index("Exchange") :]

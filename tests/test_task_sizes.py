"""Test that work and memory per Spark task stay bounded as the corpus grows."""

import hashlib
import re
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from tests.helpers import (
    assert_rows_equal,
    documents,
    collect_sorted_rows,
    override_spark_conf,
)
from wordmill import RunSettings, Source, run
from wordmill.learning import sentiment
from wordmill.operators.documents import clean_documents, unique_documents
from wordmill.operators.segment import expand_contractions, segment_words
from wordmill.operators.sentiment import with_negation
from wordmill.plans.annotation import make_backend, read_source
from wordmill.plans.backends import RulesBackend
from wordmill.plans.learned import LearnedBackend, train_models, train_sentiment
from wordmill.plans.words import expand_corpus, train_language_detector
from wordmill.quality.agreement import head_agreement
from wordmill.quality.corpus import find_lexicon_gaps
from wordmill.runtime.joins import TASK_BYTES_SETTING, estimate_source_bytes
from wordmill.sources.catalog import Namespace
from wordmill.sources.tables import read_table


@pytest.fixture
def cores(spark):
    return spark.sparkContext.defaultParallelism


@pytest.fixture
def posts(spark, cores, tmp_path):
    """Yield a source of synthetic posts, with the task size set to produce five tasks per core."""
    path = str(tmp_path / "posts")
    df = spark.range(100 * cores).selectExpr(
        "id", "concat('Ada said ', id, ' good things. The dogs left!') AS body"
    )
    df.coalesce(1).write.parquet(path)
    with override_spark_conf(
        spark,
        {
            TASK_BYTES_SETTING: estimate_source_bytes(spark.read.parquet(path))
            // (5 * cores)
        },
    ):
        yield Source("posts", "id", "body", path=path)


def assert_run_in_small_tasks(spark, posts, resources, task, **options):
    """Assert that a run uses many small tasks (one file each) without changing the results or session config."""
    target = Namespace.scratch(spark)
    original_conf = spark.conf.getAll
    settings = RunSettings(
        posts, [task], target.name, target.location, resources=resources, **options
    )
    result_df = run(spark, settings).read(task)
    assert len(result_df.inputFiles()) > 2 * spark.sparkContext.defaultParallelism
    assert spark.conf.getAll == original_conf
    with override_spark_conf(spark, {TASK_BYTES_SETTING: 2**30}):
        expected_df = run(
            spark, replace(settings, source=replace(posts, name="again"))
        ).read(task)
    assert_rows_equal(result_df, collect_sorted_rows(expected_df))


def test_learned_parser_runs_in_small_tasks(
    spark, posts, resources, awkward_dir, tmp_path
):
    train_models(
        read_table(spark, awkward_dir, "treebank"), ["depparse"], str(tmp_path)
    )
    assert_run_in_small_tasks(
        spark, posts, resources, "depparse", backend="learned", model=str(tmp_path)
    )


def count_planned_tasks(df, key_pattern, capsys):
    """Return the largest partition count among hash exchanges whose first key column matches `key_pattern`."""
    df.explain()
    return max(
        map(
            int,
            re.findall(
                rf"Exchange hashpartitioning\({key_pattern}#[^()]*, (\d+)\)",
                capsys.readouterr().out,
            ),
        )
    )


def assert_tasks_grow_with_corpus(spark, transform, capsys):
    def count_tasks(n_documents):
        source = spark.range(n_documents).selectExpr(
            "id", "string(id) AS body", "if(id < 9, 'fr', 'en') AS lang"
        )
        return count_planned_tasks(
            transform(unique_documents(source, "id", "body", col("lang"))),
            "(?:doc_key|id)",
            capsys,
        )

    assert count_tasks(10**9) == pytest.approx(10 * count_tasks(10**8), rel=0.01)


def test_parser_task_count_scales_linearly(spark, resources, capsys):
    assert_tasks_grow_with_corpus(
        spark, lambda docs: RulesBackend(resources).annotate(docs, "depparse"), capsys
    )


def test_contraction_expansion_task_count_scales_linearly(spark, resources, capsys):
    def expand(docs):
        return expand_contractions(segment_words(docs, resources), resources)

    assert_tasks_grow_with_corpus(spark, expand, capsys)


def test_rule_based_parser_runs_in_small_tasks(spark, posts, resources):
    assert_run_in_small_tasks(spark, posts, resources, "depparse")


def test_learned_morphology_runs_in_small_tasks(
    spark, posts, resources, awkward_dir, tmp_path
):
    train_models(
        read_table(spark, awkward_dir, "treebank"), ["morphology"], str(tmp_path)
    )
    assert_run_in_small_tasks(
        spark, posts, resources, "morphology", backend="learned", model=str(tmp_path)
    )


def test_learned_sentiment_runs_in_small_tasks(
    spark, posts, resources, awkward_dir, tmp_path
):
    train_sentiment(
        read_table(spark, awkward_dir, "rated_posts"), resources, str(tmp_path)
    )
    assert_run_in_small_tasks(
        spark, posts, resources, "sentiment", backend="learned", model=str(tmp_path)
    )


def test_sort_input_has_text_hash_only_on_first_word(
    spark, resources, awkward_dir, tmp_path, monkeypatch
):
    train_sentiment(
        read_table(spark, awkward_dir, "rated_posts"), resources, str(tmp_path)
    )
    texts = ("Not a good day. A bad one!", "", " ", "Good")
    sort_inputs = []
    monkeypatch.setattr(
        sentiment,
        "with_negation",
        lambda words: sort_inputs.append(words) or with_negation(words),
    )
    result_df = LearnedBackend(spark, str(tmp_path), resources).annotate(
        documents(spark, *texts), "sentiment"
    )
    assert_rows_equal(
        sort_inputs[0].selectExpr(
            "count(*)", "count(identifier)", "count(text_sha256)"
        ),
        [(12, 4, 4)],
    )
    expected = [
        (f"d{doc_num}", hashlib.sha256(text.encode()).hexdigest())
        for doc_num, text in enumerate(texts, 1)
    ]
    assert_rows_equal(result_df.select("identifier", "text_sha256"), expected)


def test_find_lexicon_gaps_task_count_scales_linearly(spark, resources, capsys):
    assert_tasks_grow_with_corpus(
        spark, lambda docs: find_lexicon_gaps(docs, resources.table("lexicon")), capsys
    )


def test_tagging_by_detected_language_runs_in_small_tasks(
    spark, posts, resources, awkward_dir, tmp_path
):
    train_language_detector(read_table(spark, awkward_dir, "treebank"), str(tmp_path))
    options = {
        "backend": "detected",
        "model": str(tmp_path),
        "split_contractions": True,
    }
    assert_run_in_small_tasks(spark, posts, resources, "pos", **options)


def test_tagging_by_detected_language_shuffles_documents_once(
    spark, posts, resources, awkward_dir, tmp_path, monkeypatch, capsys
):
    train_language_detector(read_table(spark, awkward_dir, "treebank"), str(tmp_path))
    target = Namespace.scratch(spark)
    original_write = Namespace.write

    def explain_and_write(self, df, table, mode):
        if "word" in df.columns:
            df.explain()
        return original_write(self, df, table, mode)

    monkeypatch.setattr(Namespace, "write", explain_and_write)
    options = {"resources": resources, "backend": "detected", "model": str(tmp_path)}
    settings = RunSettings(posts, ["pos"], target.name, target.location, **options)
    result_df = run(spark, settings).read("pos")
    assert capsys.readouterr().out.count("Exchange hashpartitioning(doc_key") == 1
    expected_df = make_backend(spark, settings).annotate(
        clean_documents(read_source(spark, posts)), "pos"
    )
    assert_rows_equal(result_df, collect_sorted_rows(expected_df))


def test_word_table_is_less_than_half_the_size_of_default_parquet(spark, tmp_path):
    def get_size_bytes(df):
        return sum(
            Path(file.removeprefix("file:")).stat().st_size for file in df.inputFiles()
        )

    words = spark.range(0, 100_000, 1, 1).selectExpr(
        "concat('d1_1_', id) AS word_id", "5 * id + id % 3 AS start_char"
    )
    target = Namespace.scratch(spark)
    target.write(words, "words")
    words.write.parquet(str(tmp_path / "plain"))
    assert (
        get_size_bytes(target.read("words"))
        < get_size_bytes(spark.read.parquet(str(tmp_path / "plain"))) / 2
    )
    assert_rows_equal(target.read("words"), collect_sorted_rows(words))


def test_expand_corpus_runs_in_small_tasks(spark, posts, resources, cores):
    words = expand_corpus(posts, resources, Namespace.scratch(spark))
    assert len(words.inputFiles()) > 2 * cores
    assert words.count() == 100 * cores * 10


def test_head_agreement_respects_configured_task_size(
    spark, awkward_dir, cores, capsys
):
    docs, tokens = (
        read_table(spark, awkward_dir, name)
        for name in ("parsed_docs", "parsed_tokens")
    )
    expected = collect_sorted_rows(head_agreement(docs, tokens))
    with override_spark_conf(
        spark, {TASK_BYTES_SETTING: estimate_source_bytes(docs) // (5 * cores)}
    ):
        assert (
            count_planned_tasks(head_agreement(docs, tokens), "doc_id", capsys)
            >= 5 * cores
        )
        assert_rows_equal(head_agreement(docs, tokens), expected)

"""Tests for learning contractions from a few synthetic documents. The query is compared with SQL elsewhere."""

import pytest

from tests.awkward import write_table
from tests.helpers import assert_matches_sql, assert_rows_equal, documents
from wordmill import Resources
from wordmill.cli import main
from wordmill.plans import words as word_jobs
from wordmill.plans.backends import RulesBackend
from wordmill.queries.training import learn_contractions
from wordmill.sources.catalog import Namespace
from wordmill.sources.conllu import read_conllu, write_conllu
from wordmill.sources.tables import read_table

# (text, annotated words) pairs. "*" marks a word without character offsets, and " | " marks a sentence boundary.
ANNOTATED_TEXTS = [
    ("Il va au parc. Au lit", "Il va *à *le parc . | *À *le lit"),
    ("😀 au", "😀 *a *le"),
    ("du", "*de *le"),
    ("du", "*de *la"),
    ("des amis des amis", "*de *les amis des amis"),
    ("aux", "*à\n *_ * *%2B|"),
    ("va au au lit", "va *à *le *à *le lit"),
    ("va au lit", "va *à | *le | *x lit"),
    ("va  lit", "va *à *le lit"),
    ("va y", "va *y"),
]
LEARNED_CONTRACTIONS = [
    ("au", ["à", "le"], 3),
    ("du", ["de", "la"], 2),
    ("aux", ["à\n", "_", "", "%2b|"], 1),
]


def make_parsed_doc(doc_id: int, body: str, annotation: str, shift: int = 0) -> dict:
    sentences, end = [], 0
    for sentence in annotation.split(" | "):
        sentences.append([])
        for form in sentence.split(" "):
            word = {
                "form": form.removeprefix("*"),
                "upos": "X",
                "head": 0,
                "deprel": "root",
            }
            if not form.startswith("*"):
                end = body.index(form, end) + len(form)
                word |= {"start_char": end - len(form) + shift, "end_char": end + shift}
            sentences[-1].append(word)
    return {
        "doc_id": doc_id,
        "lang": "fr",
        "body": body,
        "sentences": sentences,
        "entities": [],
    }


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("annotated")
    docs = [make_parsed_doc(n, *pair) for n, pair in enumerate(ANNOTATED_TEXTS)]
    write_table(
        tables_dir,
        "parsed_docs",
        [*docs, make_parsed_doc(99, "au lit", "*à *le lit", shift=9)],
    )
    posts = [
        (1, "FR", "AU lit, au parc des amis"),
        (1, "fr", "aux"),
        (2, "en", "au pair"),
        (None, "fr", "au"),
    ]
    write_table(
        tables_dir,
        "posts",
        [
            dict(zip(("post_id", "lang", "message"), post, strict=True))
            for post in posts
        ],
    )
    write_table(tables_dir, "rated_posts", [])
    return str(tables_dir)


def test_learns_and_expands_forms_that_are_usually_contractions(spark, data_dir):
    result_df = learn_contractions(spark, data_dir)
    n_expanded = {"au": 2, "du": 0, "aux": 1}
    assert_rows_equal(
        result_df,
        [
            ("fr", form, " ".join(parts), count, n_expanded[form])
            for form, parts, count in LEARNED_CONTRACTIONS
        ],
    )
    assert_matches_sql(result_df, "learn_contractions", data_dir)


def test_multiword_token_ranges_round_trip_and_populate_language_pack(
    spark, data_dir, tmp_path
):
    namespace = Namespace.scratch(spark)
    docs_df = read_table(spark, data_dir, "parsed_docs")
    contractions_df = word_jobs.learn_contractions(
        docs_df, f"{tmp_path}/first", f"{tmp_path}/only", namespace
    )
    assert_rows_equal(contractions_df.drop("lang"), LEARNED_CONTRACTIONS)
    assert_rows_equal(
        namespace.read("unaligned_runs").select("doc_id", "word_num", "reason"),
        [
            (6, 2, "not_one_word"),
            (7, 2, "crosses_sentences"),
            (8, 2, "not_one_word"),
            (99, 1, "outside_text"),
        ],
    )
    exported_text = "".join(
        path.read_text() for path in tmp_path.glob("first/lang=fr/fold=train/part-*")
    )
    assert (
        "# text = Il va au parc.\n" in exported_text
        and "\n3-4\tau" + "\t_" * 8 + "\n3\tà\t" in exported_text
    )

    first_export_df = read_conllu(spark, f"{tmp_path}/first").filter("passage_id = 0")
    write_conllu(first_export_df, f"{tmp_path}/second")
    assert sorted(
        read_conllu(spark, f"{tmp_path}/second").drop("misc", "block").collect()
    ) == sorted(first_export_df.drop("misc", "block").collect())
    main(
        ["pack", data_dir, "--conllu", f"{tmp_path}/second", "--to", f"{tmp_path}/pack"]
    )
    backend = RulesBackend(
        Resources(spark, f"{tmp_path}/pack"), split_contractions=True
    )
    words_df = backend.annotate(documents(spark, "Au zoo", lang="fr"), "pos").select(
        "word_num", "word", "end_char"
    )
    assert_rows_equal(words_df, [(1, "à", 2), (2, "le", 2), (3, "zoo", 6)])

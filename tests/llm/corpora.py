"""Small synthetic corpora for testing the training-data operators."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.helpers import make_dataframe

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Two WORDS",
    "a\x0bb\x0cc\u00a0d \x1c İ 😀 ÄÖ\x00 end ",
    "\n\nlines\r\n\n",
]

_FUNCTION_WORDS = "the of and to a in is that for it".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_prose(rng: random.Random, n_words: int) -> str:
    """Generate random sentences from pseudowords and English function words."""
    words = []
    for _ in range(n_words):
        pseudoword = "".join(
            rng.choices(
                ["ka", "lo", "mir", "sen", "tu", "ve", "dra", "po", "é"],
                k=rng.randint(1, 4),
            )
        )
        word = rng.choice(_FUNCTION_WORDS) if rng.random() < 0.3 else pseudoword
        word = word.capitalize() if not words or words[-1].endswith(".") else word
        words.append(word + rng.choices(["", ".", ","], [17, 2, 1])[0])
    return " ".join(words)


def make_documents_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return make_dataframe(spark, enumerate(texts), DOCUMENTS_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' intermediate and output columns."""
    names = "row key id node size copies score kept cut dropped lines shard group vector content payload odd.name"
    return df.select("*", *(lit("clash").alias(name) for name in names.split()))

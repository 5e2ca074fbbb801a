"""Reading feature strings such as ``Number=Sing|PronType=Int,Rel``.

Items are separated by ``|`` and split at their first ``=``. Items without ``=`` are ignored, and of a
repeated key the last item counts.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    nullif,
    regexp_extract_all,
    substring_index,
    when,
)


def feature_value(feats: Column, key: str, first_only: bool = False) -> Column:
    """Return the value of ``key``, or null if missing or empty. ``first_only`` truncates it at the first comma."""
    after_key = substring_index(concat(lit("|"), feats), f"|{key}=", -1)
    raw_value = substring_index(after_key, "|", 1)
    value = nullif(
        substring_index(raw_value, ",", 1) if first_only else raw_value, lit("")
    )
    # Check for the key first: most keys are absent for any given word, and ``contains`` copies no text.
    return when(feats.contains(f"{key}="), value)


def parse_feature_items(feats: Column) -> Column:
    """Return the ``Key=Value`` items as an array of strings, keeping the last occurrence of each key."""
    not_repeated_later = r"(?!.*\|\2=)"
    return regexp_extract_all(
        feats, lit(rf"(?s)(?:\A|\|)(([^|=]*+)=[^|]*+){not_repeated_later}"), 1
    )


def has_feature_item(feats: Column, item: str) -> Column:
    """Return whether the exact ``Key=Value`` item is present, or false if ``feats`` is null."""
    return coalesce(concat(lit("|"), feats, lit("|")).contains(f"|{item}|"), lit(False))

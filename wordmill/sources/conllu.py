"""Read and write CoNLL-U, the format used by treebanks and annotation editors: a block per sentence, a line per word.

The entity tag and trailing-space flag are stored in the MISC field. A multiword token has a *range line* before its
words; a sentence's ``ranges`` are structs of the 1-based positions ``first`` and ``last`` and the surface ``form``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    format_string,
    get,
    lit,
    nullif,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    split,
    struct,
    substring_index,
    transform,
    translate,
    try_url_decode,
    url_encode,
    when,
    xxhash64,
)

from wordmill.functions.arrays import let

_N_FIELDS = 10
_UNSET = "_"
_NO_SPACE = "SpaceAfter=No"
_EXACT_FORM = "ExactForm"
# Matches consecutive non-empty lines, excluding a leading byte order mark.
_SENTENCE_BLOCK_PATTERN = r"[^\n\uFEFF][^\n]*+(?:\n[^\n]++)*+"
_RANGE_LINE_PATTERN = r"\A([0-9]+)-([0-9]+)\t([^\t]*)"

_FILE_GLOB = "{*.conllu,*.conll,part-*}"
# Universal Dependencies names its files like en_ewt-ud-train.conllu.
_UD_FILE_NAME_PATTERN = r"/([a-z]+)_[^/]*-ud-([a-z]+)\.conllu\z"
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def write_conllu(treebank: DataFrame, folder: str, exact_forms: bool = False) -> None:
    """Write sentences and their optional ``ranges`` to a new folder, partitioned as ``lang=<lang>/fold=<fold>``.

    Null and empty values become ``_``; tabs and line breaks become spaces. With ``exact_forms``, the original of any
    altered form is stored in MISC and restored on read. A word's ``misc`` field, if present, is also written to MISC.
    """
    word_fields = treebank.schema["words"].dataType.elementType.names

    def sanitize(value: Column) -> Column:
        return coalesce(nullif(translate(value, "\t\r\n", "   "), lit("")), lit(_UNSET))

    def format_word_line(word: Column, index: Column) -> Column:
        labels = (
            sanitize(word[name]) for name in ("form", "lemma", "upos", "xpos", "feats")
        )
        misc_items = (
            [concat(lit("NER="), sanitize(word.entity_tag))]
            if "entity_tag" in word_fields
            else []
        )
        misc_items += [
            when(~word.space_after, _NO_SPACE),
            *([word.misc] if "misc" in word_fields else []),
        ]
        if exact_forms:
            encoded = concat(lit(f"{_EXACT_FORM}="), url_encode(word.form))
            misc_items.append(when(sanitize(word.form) != word.form, encoded))
        last_fields = (
            sanitize(word.deprel),
            lit(_UNSET),
            sanitize(concat_ws("|", *misc_items)),
        )
        line = concat_ws("\t", index + 1, *labels, word.head, *last_fields)
        if "ranges" not in treebank.columns:
            return line
        starting_ranges = F.filter("ranges", lambda token: token["first"] == index + 1)
        return concat_ws("\n", transform(starting_ranges, format_range_line), line)

    def format_range_line(token: Column) -> Column:
        template = "\t".join(["%d-%d", "%s", *[_UNSET] * (_N_FIELDS - 2)])
        return format_string(
            template, token["first"], token["last"], sanitize(token.form)
        )

    def format_surface_text(word: Column, index: Column) -> Column:
        form = sanitize(word.form)
        space = when(word.space_after & (index + 1 < size("words")), " ").otherwise("")
        if "ranges" not in treebank.columns:
            return concat(form, space)
        token = get(
            F.filter(
                "ranges",
                lambda token: (index + 1).between(token["first"], token["last"]),
            ),
            0,
        )
        return concat(
            when(token.isNull(), form).when(
                token["last"] == index + 1, sanitize(token.form)
            ),
            space,
        )

    lines = [
        format_string("# sent_id = %d", "sentence_id"),
        format_string("# passage_id = %d", "passage_id"),
        concat_ws("", lit("# text = "), transform("words", format_surface_text)),
        transform("words", format_word_line),
        lit(""),
    ]
    treebank.select("lang", "fold", concat_ws("\n", *lines)).write.partitionBy(
        "lang", "fold"
    ).text(folder)


def read_conllu(
    spark: SparkSession, folder: str, lang: str = "und", fold: str = "train"
) -> DataFrame:
    """Recursively read sentences from a folder's exported part files and ``*.conllu`` or ``*.conll`` files.

    Returns the treebank columns plus ``ranges``, each word's MISC field in ``misc`` and the raw ``block``.
    ``lang`` and ``fold`` come from the partition folders ``lang=<lang>`` and ``fold=<fold>``, falling back to a file
    name like ``en_ewt-ud-train.conllu`` and then to the arguments. Large files are read in splits, with either LF or
    CRLF line endings. Empty nodes are skipped, non-numeric IDs are hashed, and ``passage_id`` defaults to the sentence
    ID. A word line without exactly ten fields fails the job.
    """
    block = col("block")
    lines = split("block", "\n")

    def parse_comment_id(name: str) -> Column:
        value = nullif(
            regexp_extract(block, rf"(?:\A|\n)# {name} = ([^\n]*)", 1), lit("")
        )
        return coalesce(
            value.try_cast("long"), when(value.isNotNull(), xxhash64(value))
        )

    def extract_from_path(name: str, group: int, default: str) -> Column:
        value = regexp_extract("path", rf".*/{name}=([^/]+)/", 1)
        # Decode twice: the value is escaped once in the partition folder name and again in the URI.
        for _ in range(2):
            value = coalesce(
                try_url_decode(replace(value, lit("+"), lit("%2B"))), value
            )
        choices = array(
            value, regexp_extract("path", _UD_FILE_NAME_PATTERN, group), lit(default)
        )
        return (
            when(value == _HIVE_DEFAULT_PARTITION, "")
            .otherwise(get(array_remove(choices, ""), 0))
            .alias(name)
        )

    sentence_id = coalesce(parse_comment_id("sent_id"), xxhash64(block))
    word_lines = F.filter(
        lines, lambda line: ~line.rlike(r"\A(?:#|[0-9]+[-.][0-9]+\t)")
    )
    blocks = explode(
        regexp_extract_all(replace("value", lit("\r")), lit(_SENTENCE_BLOCK_PATTERN), 0)
    )
    return (
        _read_sentence_blocks(spark, folder)
        .select("path", blocks.alias("block"))
        .select(
            sentence_id.alias("sentence_id"),
            coalesce(parse_comment_id("passage_id"), sentence_id).alias("passage_id"),
            extract_from_path("lang", 1, lang),
            extract_from_path("fold", 2, fold),
            transform(
                word_lines, lambda line: let(split(line, "\t"), _parse_word)
            ).alias("words"),
            transform(
                F.filter(lines, lambda line: line.rlike(_RANGE_LINE_PATTERN)),
                _parse_range,
            ).alias("ranges"),
            transform(word_lines, lambda line: substring_index(line, "\t", -1)).alias(
                "misc"
            ),
            block,
        )
    )


def _read_sentence_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Split files on blank lines into ``path, value`` rows. A first pass detects files with CRLF line endings."""

    def read_delimited(separator: str) -> DataFrame:
        files = spark.read.text(
            folder,
            lineSep=separator,
            recursiveFileLookup=True,
            pathGlobFilter=_FILE_GLOB,
        )
        return files.select(col("_metadata.file_path").alias("path"), "value")

    crlf_files = (
        read_delimited("\n")
        .filter(col("value") == "\r")
        .select("path")
        .distinct()
        .collect()
    )
    has_crlf = col("path").isin([path for (path,) in crlf_files])
    return (
        read_delimited("\n\n")
        .filter(~has_crlf)
        .union(read_delimited("\n\r\n").filter(has_crlf))
    )


def _parse_range(line: Column) -> Column:
    first, last, form = (
        regexp_extract(line, _RANGE_LINE_PATTERN, group) for group in (1, 2, 3)
    )
    return struct(
        first.cast("int").alias("first"),
        last.cast("int").alias("last"),
        form.alias("form"),
    )


def _parse_word(fields: Column) -> Column:
    def get_optional_field(index: int) -> Column:
        return when(fields[index] != _UNSET, fields[index])

    def get_misc_value(name: str) -> Column:
        return get(
            regexp_extract_all(fields[9], lit(rf"(?:\A|\|){name}=([^|]*)"), 1), 0
        )

    word = struct(
        coalesce(try_url_decode(get_misc_value(_EXACT_FORM)), fields[1]).alias("form"),
        (~array_contains(split(fields[9], r"\|"), _NO_SPACE)).alias("space_after"),
        get_optional_field(2).alias("lemma"),
        fields[3].alias("upos"),
        get_optional_field(4).alias("xpos"),
        get_optional_field(5).alias("feats"),
        fields[6].cast("int").alias("head"),
        fields[7].alias("deprel"),
        when(get_misc_value("NER") != "", get_misc_value("NER"))
        .otherwise("O")
        .alias("entity_tag"),
    )
    error_message = concat(
        lit("A word line does not have ten fields: "), array_join(fields, "\t")
    )
    return when(size(fields) == _N_FIELDS, word).otherwise(raise_error(error_message))

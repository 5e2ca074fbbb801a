"""Read and write folders of CSV files: input documents, staged results and exports.

Spark's CSV reader applies one header to all files and cannot distinguish a short record from one with empty
fields. External data needs per-file headers and field count validation, so it is parsed with regular expressions.

Parsing follows RFC 4180 and supports files of any size. A quote opens a quoted field only if it is the field's first
character and is closed later; otherwise it is treated as a literal character.
"""

import uuid
from collections.abc import Iterator, Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    exists,
    expr,
    get,
    inline,
    isnotnull,
    last,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    struct,
    substr,
    transform,
    try_url_decode,
    when,
)
from pyspark.sql.types import LongType, StructType

from wordmill.functions.arrays import once
from wordmill.runtime.joins import broadcast_if_small, lookup, estimate_source_bytes
from wordmill.runtime.storage import SharedPath, materialize

WHOLE_FILE_LIMIT_SETTING = "spark.wordmill.wholeFileLimitBytes"
DEFAULT_WHOLE_FILE_LIMIT = 32 * 1024 * 1024
# Maximum size of a Spark row.
LARGEST_ROW_BYTES = 2**31 - 16

_CSV_GLOB = "*.csv"
_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"

# Spark skips file names that start with _ or . and fails on colons. Such files are stored with this prefix.
_ESCAPED_NAME_PREFIX = "escaped-name-"
_FILE_NAME_ESCAPES = str.maketrans(
    {char: f"%{ord(char):02X}" for char in "%+:*?[]{}\\"}
)

_UP_TO_CLOSING_QUOTE = r'(?:[^"]++|"")*+"'
_UNQUOTED_TEXT = r"(?:[^,\r\n]++|\r(?!\n|\z))*+"
_FIELD = f'(?:"{_UP_TO_CLOSING_QUOTE})?+{_UNQUOTED_TEXT}'
_RECORD = rf"\G(?:\A\x{{FEFF}})?+({_FIELD}(?:,{_FIELD})*+)\r?(?:\n|\z)"

# Match a line that ends outside quotes, having started outside (_CLOSED_LINE) or inside (_CLOSING_LINE) them.
_CLOSED_FIELD = f'(?:"{_UP_TO_CLOSING_QUOTE}|(?!"))[^,]*+'
_CLOSED_LINE = rf"\A{_CLOSED_FIELD}(?:,{_CLOSED_FIELD})*+\z"
_CLOSING_LINE = rf"\A{_UP_TO_CLOSING_QUOTE}[^,]*+(?:,{_CLOSED_FIELD})*+\z"
_UNPAIRED_QUOTE = '(?<!")(?:"")*+"'

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(rows: DataFrame, folder: str) -> None:
    """Write rows to a new folder as UTF-8 CSV with headers. Whitespace is preserved and nulls become empty fields."""
    rows.write.options(**_CSV_OPTIONS).csv(folder)


def read_exported_csv(
    spark: SparkSession, folder: str, schema: StructType
) -> DataFrame:
    """Read a CSV export with the given schema. A header mismatch or malformed record fails the reading job."""
    return spark.read.options(**_CSV_OPTIONS).csv(
        folder, schema, multiLine=True, mode="FAILFAST", enforceSchema=False
    )


def unpack_files(files: DataFrame, folder: str) -> None:
    """Write each ``file_name, csv_text`` row to a file of that name in ``folder``, from the executors.

    Each file is written to a temporary path and then renamed, so failed or retried tasks leave no partial CSV files.
    File names that Spark cannot read are escaped; the readers in this module restore the originals.
    """
    target_uri = (
        SharedPath(files.sparkSession, folder)
        .uri.replace("s3a://", "s3://", 1)
        .removeprefix("file:")
    )

    def write_partition(rows: Iterator[Row]) -> None:
        file_system, root = arrow_fs.FileSystem.from_uri(target_uri)
        file_system.create_dir(root)
        for name, text in rows:
            if "/" in name:
                raise ValueError(f"{name!r} is not a plain file name")
            if (
                name.startswith(("_", ".", _ESCAPED_NAME_PREFIX))
                or name.translate(_FILE_NAME_ESCAPES) != name
            ):
                name = _ESCAPED_NAME_PREFIX + name.translate(_FILE_NAME_ESCAPES)
            temp_path = f"{root}/_draft-{uuid.uuid4().hex}"
            with file_system.open_output_stream(temp_path) as stream:
                stream.write(text.encode())
            file_system.move(temp_path, f"{root}/{name}")

    files.select("file_name", "csv_text").foreachPartition(write_partition)


def read_records(
    spark: SparkSession, folder: str, may_be_empty: bool = False
) -> DataFrame:
    """Read all CSV files in a folder as ``file_name, header, is_header, record, fields, fault``.

    ``header`` and ``fields`` are arrays of verbatim values, with empty values as null. ``fault`` is ``bad_quoting``
    if a field starts with a quote but is not a valid quoted field. An unreadable file yields one row with ``fault``
    set to ``empty_file`` or ``hidden_file``. Raises if the folder has no CSV files, unless ``may_be_empty`` is set.
    A record that exceeds Spark's row size limit raises an error that names its file.
    """
    if (
        not may_be_empty
        and not SharedPath(spark, f"{folder}/{_CSV_GLOB}").has_matches()
    ):
        raise FileNotFoundError(f"{folder} holds no CSV file")
    return append_file_errors(
        read_records_from_paths(spark, [folder]), find_unreadable_files(spark, folder)
    )


def read_records_from_paths(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read CSV records from the given files or folders, with the same schema as :func:`read_records`.

    Small files are parsed in the task that reads them. Files over the whole-file limit are read in parallel splits, so
    that a very large file is not processed by a single task.
    """
    files = (
        spark.read.format("binaryFile")
        .schema(_FILE_SCHEMA)
        .load(list(paths), pathGlobFilter=_CSV_GLOB)
    )
    limit_bytes = int(
        spark.conf.get(WHOLE_FILE_LIMIT_SETTING, str(DEFAULT_WHOLE_FILE_LIMIT))
    )
    if (
        estimate_source_bytes(files) <= limit_bytes
        or files.filter(col("length") > limit_bytes).isEmpty()
    ):
        return _parse_records_from_files(files)
    lines = spark.read.text(list(paths), lineSep="\n", pathGlobFilter=_CSV_GLOB)
    large_file_records = _parse_records_from_lines(
        lines.filter(f"_metadata.file_size > {limit_bytes}")
    )
    return _parse_records_from_files(
        files.filter(col("length") <= limit_bytes)
    ).unionByName(large_file_records)


def watch_folder(
    spark: SparkSession, folder: str, max_files_per_batch: int = 10_000
) -> DataFrame:
    """Stream the ``path`` of each CSV file that arrives in a folder, for use with :func:`read_records_from_paths`."""
    reader = spark.readStream.format("binaryFile").schema(_FILE_SCHEMA)
    files = reader.load(
        folder, pathGlobFilter=_CSV_GLOB, maxFilesPerTrigger=max_files_per_batch
    )
    return files.select(regexp_replace("path", r"[*?\[\]{}\\]", r"\\$0").alias("path"))


def find_unreadable_files(spark: SparkSession, folder: str) -> dict[str, str]:
    """Return a mapping of file name to error code for the hidden and empty CSV files that Spark skips."""
    errors = {}
    for name, size in (
        SharedPath(spark, f"{folder}/{_CSV_GLOB}").sizes_of_matches().items()
    ):
        if name.startswith(("_", ".")):
            errors[name] = "hidden_file"
        elif not size:
            errors[
                (
                    unquote(name.removeprefix(_ESCAPED_NAME_PREFIX))
                    if name.startswith(_ESCAPED_NAME_PREFIX)
                    else name
                )
            ] = "empty_file"
    return errors


def append_file_errors(records: DataFrame, errors: dict[str, str]) -> DataFrame:
    """Append an error row for each file reported by :func:`find_unreadable_files`."""
    if not errors:
        return records
    files = records.sparkSession.createDataFrame(
        pa.table({"file_name": list(errors), "fault": list(errors.values())})
    )
    return records.unionByName(
        files.withColumn("is_header", lit(False)), allowMissingColumns=True
    )


def select_columns_by_header(records: DataFrame, **columns: str) -> DataFrame:
    """Resolve columns against each file's header, returning ``file_name``, one column per keyword, and ``reason``.

    A file that lacks a column yields one row with the reason ``missing_column``. A malformed record uses its ``fault``
    as the reason, and one with too few or too many fields gets ``wrong_field_count``. All rows keep the raw ``record``.
    """
    positions = {
        alias: array_position("header", name).cast("int")
        for alias, name in columns.items()
    }
    with_positions = records.withColumn(
        "positions", struct(*(pos.alias(alias) for alias, pos in positions.items()))
    )
    has_missing_column = expr(
        " OR ".join(f"positions.{alias} <=> 0" for alias in columns)
    )
    field_count_error = when(F.size("fields") != F.size("header"), "wrong_field_count")
    reason = coalesce(
        when(has_missing_column, "missing_column"), "fault", field_count_error
    )
    values = [
        expr(f"get(fields, positions.{alias} - 1) AS {alias}") for alias in columns
    ]
    output_records = with_positions.filter(col("is_header") == has_missing_column)
    return output_records.select("file_name", *values, reason.alias("reason"), "record")


def validate_records(records: DataFrame, schema: StructType) -> DataFrame:
    """Validate records against a result schema, matching fields by position.

    Returns ``file_name``, the schema's columns, ``reason`` and ``record``. ``reason`` is null for valid records.
    Headers are skipped regardless of content, unless their quoting is malformed.
    """
    reason = when(isnotnull("fault"), col("fault")).when(
        F.size("fields") != len(schema), "wrong_field_count"
    )
    values = []
    for position, field in enumerate(schema):
        value = raw = get("fields", position)
        if field.name == "identifier":
            reason = reason.when(raw.isNull(), "null_id")
        if field.dataType == LongType():
            value = when(raw.rlike(r"\A[+-]?[0-9]++\z"), raw.try_cast("long"))
            reason = reason.when(raw.isNotNull() & value.isNull(), "not_an_integer")
        values.append(value.alias(field.name))
    output_records = records.filter("NOT is_header OR fault IS NOT NULL")
    return output_records.select("file_name", *values, reason.alias("reason"), "record")


def _split_records(content: Column) -> Column:
    return array_remove(regexp_extract_all(content, lit(_RECORD), 1), "")


def _split_raw_fields(record: Column) -> Column:
    return regexp_extract_all(concat(record, lit(",")), lit(rf"\G({_FIELD}),"), 1)


def _parse_field_value(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def _file_name() -> Column:
    stored = expr("url_decode(replace(_metadata.file_name, '+', '%2B'))")
    unescaped = when(
        stored.startswith(_ESCAPED_NAME_PREFIX),
        try_url_decode(substr(stored, lit(len(_ESCAPED_NAME_PREFIX) + 1))),
    )
    return coalesce(unescaped, stored).alias("file_name")


def _with_parsed_fields(records: DataFrame, is_header: str) -> DataFrame:
    has_bad_quoting = exists(
        "raw", lambda field: field.rlike(rf'\A"(?!{_UP_TO_CLOSING_QUOTE}\z)')
    )
    parsed = struct(
        transform("raw", _parse_field_value).alias("fields"),
        when(has_bad_quoting, "bad_quoting").alias("fault"),
    )
    return records.withColumn("raw", _split_raw_fields(col("record"))).select(
        "file_name",
        "header",
        expr(is_header).alias("is_header"),
        "record",
        inline(array(parsed)),
    )


def _parse_records_from_files(files: DataFrame) -> DataFrame:
    records = (
        files.select(
            _file_name(),
            once(_split_records(col("content").cast("string"))).alias("records"),
        )
        .withColumn(
            "header",
            transform(_split_raw_fields(get("records", 0)), _parse_field_value),
        )
        .select("file_name", "header", posexplode("records").alias("index", "record"))
    )
    return _with_parsed_fields(records, is_header="index = 0")


def _parse_records_from_lines(lines: DataFrame) -> DataFrame:
    """Reassemble and parse records from lines read across file splits."""
    lines = materialize(_with_record_starts(lines), "csv-lines").groupBy(
        "file_name", "record_start"
    )
    sizes = lines.agg(F.sum(octet_length("line") + 1).alias("n_bytes"))
    if oversized := sizes.filter(col("n_bytes") > LARGEST_ROW_BYTES).first():
        raise ValueError(
            f"{oversized.file_name} has a record of {oversized.n_bytes} bytes, more than Spark can hold"
        )
    joined_lines = concat_ws(
        "\n", sort_array(collect_list(struct("place", "line"))).line
    )
    records = lines.agg(regexp_replace(joined_lines, r"\r\z", "").alias("record"))
    records = materialize(records.filter("record != ''"), "csv-records")

    header = transform(
        _split_raw_fields(min_by("record", "record_start")), _parse_field_value
    )
    headers = records.groupBy("file_name").agg(
        F.min("record_start").alias("header_start"), header.alias("header")
    )
    with_headers = lookup(
        records,
        materialize(headers, "csv-headers"),
        ["file_name"],
        salt_by=["record_start"],
    )
    return _with_parsed_fields(with_headers, is_header="record_start = header_start")


def _with_record_starts(lines: DataFrame) -> DataFrame:
    """Return ``file_name, place, line`` and ``record_start``, the position of the record's first line.

    Each line either sets the quote state (inside or outside quotes), preserves it or flips it (after Ge et al.,
    2019). The same holds for a whole split. The state is therefore propagated within each split first and then across
    splits, so no window over lines spans more than one split.
    """
    split_keys = ["file_name", "split_start"]
    line = col("line")
    split_window = Window.partitionBy(*split_keys).orderBy("place")
    file_window = Window.partitionBy("file_name").orderBy("split_start")

    def preceding_rows(window: WindowSpec) -> WindowSpec:
        return window.rowsBetween(Window.unboundedPreceding, -1)

    def propagate_state(rows: DataFrame, window: WindowSpec) -> DataFrame:
        """Derive each row's starting quote state, ``begins``, from ``ends``. Both are pairs of in-quotes flags, for a
        start outside and inside quotes: the row's own start for ``ends``, the window's start for ``begins``.
        """
        n_flips = count(expr("if(ends[0] AND NOT ends[1], 1, NULL)")).over(
            preceding_rows(window)
        )
        rows = rows.withColumn("flipped", n_flips % 2 == 1)
        known_state = last(
            expr("if(ends[0] = ends[1], ends[0] != flipped, NULL)"), ignorenulls=True
        )
        begins = "array(coalesce(settled, false) != flipped, coalesce(settled, true) != flipped)"
        return rows.withColumn(
            "settled", known_state.over(preceding_rows(window))
        ).withColumn("begins", expr(begins))

    scanned = lines.select(
        _file_name(),
        col("_metadata.file_block_start").alias("split_start"),
        struct(
            "_metadata.file_block_start", monotonically_increasing_id().alias("line_id")
        ).alias("place"),
        col("value").alias("line"),
    ).withColumn("ends", array(~line.rlike(_CLOSED_LINE), ~line.rlike(_CLOSING_LINE)))
    line_states = materialize(
        propagate_state(scanned, split_window).select(*scanned.columns, "begins"),
        "csv-lines",
    )

    split_summaries = line_states.groupBy(*split_keys).agg(
        expr(
            "max_by(array(ends[int(begins[0])], ends[int(begins[1])]), place) AS ends"
        ),
        expr(
            "array(max(place) FILTER (WHERE NOT begins[0]), max(place) FILTER (WHERE NOT begins[1])) AS starts"
        ),
        F.max(when(line.rlike(_UNPAIRED_QUOTE), col("place"))).alias("last_quote"),
    )
    split_states = propagate_state(split_summaries, file_window).select(
        *split_keys,
        expr("int(begins[0]) AS entry"),
        F.max(expr("starts[int(begins[0])]"))
        .over(preceding_rows(file_window))
        .alias("open_record"),
        F.max("last_quote").over(Window.partitionBy("file_name")).alias("last_quote"),
    )
    # A quote still open after the file's last unpaired quote is never closed, so it does not start a quoted field.
    start = expr("if(NOT begins[entry] OR place > last_quote, place, NULL)")
    return line_states.join(
        broadcast_if_small(materialize(split_states, "csv-splits")), split_keys
    ).select(
        "file_name",
        "place",
        "line",
        coalesce(F.max(start).over(split_window), "open_record").alias("record_start"),
    )

"""Strict parsing of RFC 4180 CSV files into typed rows and quarantined records.

Spark's readers only find record boundaries. Fields are split and cast here under strict rules,
because Spark's CSV reader is lenient: it accepts stray quotes, parses ``1,5`` as a decimal and ``+7``
as an integer, and can drop a control character from quoted text.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    explode,
    expr,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from starmart.sources.schemas import SourceTable

# Regex for the accepted text format of each data type.
VALUE_PATTERNS = {
    "smallint": r"-?[0-9]+",
    "int": r"-?[0-9]+",
    "bigint": r"-?[0-9]+",
    "double": r"-?[0-9]+(\.[0-9]+)?",
    "decimal(18,2)": r"-?[0-9]+(\.[0-9]{1,2})?",
    "timestamp_ntz": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}",
}

# The quantifiers are possessive, so a field of any length matches without backtracking.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+)'
_BLANK_PATTERN = r"\A\s*+\z"
_DIALECT = {
    "quote": '"',
    "escape": '"',
    "unescapedQuoteHandling": "STOP_AT_CLOSING_QUOTE",
}
_FILE_POSITION_COLUMNS = (
    "_metadata.file_path",
    "_metadata.file_block_start AS split_start",
)
_READER_FIELD_LIMIT = 20_000
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

RECORDS_PER_FILE = 500_000


def _is_well_formed_record(text: Column, delimiter_quantifier: str = "*") -> Column:
    """Check that the text is correctly quoted and its delimiter count matches the regex quantifier."""
    return text.rlike(
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){delimiter_quantifier}+\z"
    )


def _quote_field(text: Column) -> Column:
    return concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))


def _unquote_field(field: Column) -> Column:
    """Unquote and unescape a field, returning null if it is empty."""
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def _split_record(record: Column) -> Column:
    """Split a well-formed record into an array of unquoted field values."""
    regex_fields = regexp_extract_all(
        concat(record, lit(",")), lit(f"({_FIELD_PATTERN}),")
    )
    return transform(
        when(record.contains('"'), regex_fields).otherwise(split(record, ",")),
        _unquote_field,
    )


def write_records(records_df: DataFrame, path: str, partition_by: str) -> None:
    """Append each row's ``record_text`` to CSV files under ``path``, partitioned by ``partition_by``.

    A record with an unbalanced quote would corrupt the records after it, so it is written as a
    single quoted field, which the reader quarantines with its original text. Files are kept
    small because a file with multiline records can only be read by a single task.
    """
    text = col("record_text")
    line = (
        when(
            ~_is_well_formed_record(text, f"{{0,{_READER_FIELD_LIMIT}}}"),
            _quote_field(text),
        )
        # Prepend a newline, since the reader would strip a BOM at the start of a file.
        .when(text.startswith(_BYTE_ORDER_MARK), concat(lit("\n"), text)).otherwise(
            text
        )
    )
    lines_df = records_df.filter(~text.rlike(_BLANK_PATTERN)).select(line, partition_by)
    lines_df.write.mode("append").option(
        "maxRecordsPerFile", RECORDS_PER_FILE
    ).partitionBy(partition_by).text(path)


def read_records(
    reader: DataFrameReader | DataStreamReader,
    path: str,
    table: SourceTable,
    multi_line: bool,
    line_sep: str = "\n",
    needs_key: bool = False,
) -> DataFrame:
    """Read CSV files in batch or streaming mode and parse them with the schema of ``table``.

    Blank and header records are skipped, and empty fields become null. Every other record yields one
    row, with its ``file_path`` and the offset of its input split, ``split_start``. If a record cannot
    be parsed, or has a null key column while ``needs_key`` is set, ``reason`` holds the error and
    ``record_text`` the raw record; otherwise both are null.

    Enable ``multi_line`` only if quoted fields can contain line breaks, because such files are
    not splittable. Their records must all end in ``line_sep``.
    """
    delimiter_quantifier = f"{{{len(table.columns) - 1}}}"
    raw_df = (
        _read_multiline_records(reader, path, delimiter_quantifier, line_sep)
        if multi_line
        else _read_single_line_records(reader, path)
    )
    text = col("text")
    # Unwrap records that consist of one quoted field, which is how ``write_records`` escapes malformed records.
    is_wrapped = text.startswith('"') & _is_well_formed_record(text, "{0}")
    unwrapped_text = when(
        is_wrapped, coalesce(_unquote_field(text), lit(""))
    ).otherwise(text)
    unwrapped_df = raw_df.withColumns(
        {"is_verbatim": ~is_wrapped, "text": unwrapped_text}
    )
    is_well_formed = col("is_verbatim") & _is_well_formed_record(
        text, delimiter_quantifier
    )
    fields = {name: get("fields", index) for index, name in enumerate(table.columns)}
    parse_error = when(
        isnull("fields"),
        when(_is_well_formed_record(text), "wrong_field_count").otherwise(
            "broken_quoting"
        ),
    )
    field_errors = [
        when(isnull(name) & fields[name].isNotNull(), f"bad_value: {name}")
        for name, data_type in table.columns.items()
        if data_type != "string"
    ]
    field_errors += [
        when(isnull(name), f"null_key: {name}") for name in table.key if needs_key
    ]
    return (
        unwrapped_df.filter(~(col("is_verbatim") & text.rlike(_BLANK_PATTERN)))
        # Wrapping the split in explode makes Spark evaluate it once, not again in each downstream filter.
        .withColumn("fields", explode(array(when(is_well_formed, _split_record(text)))))
        .filter(~col("fields").eqNullSafe(lit(list(table.columns))))
        .withColumns(
            {
                name: _try_cast(fields[name], data_type)
                for name, data_type in table.columns.items()
            }
        )
        .withColumn("reason", get(array_compact(array(parse_error, *field_errors)), 0))
        .withColumn("record_text", when(isnotnull("reason"), text))
        .select(*table.columns, "file_path", "split_start", "reason", "record_text")
    )


def get_valid_records(records_df: DataFrame) -> DataFrame:
    """Return the valid, typed rows from the output of ``read_records``."""
    return records_df.filter("reason IS NULL").drop(
        "file_path", "split_start", "reason", "record_text"
    )


def get_quarantined_records(records_df: DataFrame) -> DataFrame:
    """Return the rejected records from the output of ``read_records``."""
    return records_df.filter("reason IS NOT NULL").select(
        "file_path", "record_text", "reason"
    )


def _try_cast(text: Column, data_type: str) -> Column:
    """Cast text to ``data_type``, returning null if it is malformed or out of range."""
    if data_type == "string":
        return text
    value = when(
        text.rlike(rf"\A{VALUE_PATTERNS[data_type]}\z"), text.try_cast(data_type)
    )
    return when(F.abs(value) < math.inf, value) if data_type == "double" else value


def _read_single_line_records(
    reader: DataFrameReader | DataStreamReader, path: str
) -> DataFrame:
    return reader.text(path).selectExpr(*_FILE_POSITION_COLUMNS, "value AS text")


def _read_multiline_records(
    reader: DataFrameReader | DataStreamReader,
    path: str,
    delimiter_quantifier: str,
    line_sep: str,
) -> DataFrame:
    """Read the raw text of each record, including records that span multiple lines.

    A dummy schema of one boolean makes the CSV reader put every real record in the corrupt record column.
    An unclosed quote makes it read on to the next closing quote. That text is split again into its
    well-formed records and any remaining single lines, so one malformed record does not affect the others.
    """
    records_df = reader.csv(
        path,
        schema="only_field boolean, verbatim string",
        columnNameOfCorruptRecord="verbatim",
        multiLine=True,
        lineSep=line_sep,
        **_DIALECT,
    )
    text = coalesce("verbatim", col("only_field").cast("string"), lit('""'))
    recovered_records = regexp_extract_all(
        text,
        lit(
            rf"({_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){delimiter_quantifier}+|[^\n]+?)(?:\r?\n|\z)"
        ),
    )
    record_texts = when(
        ~text.contains("\n") | _is_well_formed_record(text), array(text)
    ).otherwise(recovered_records)
    return records_df.select(
        *map(expr, _FILE_POSITION_COLUMNS), explode(record_texts).alias("text")
    )

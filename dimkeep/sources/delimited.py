"""Strict CSV parsing against a declared schema.

Spark's CSV reader silently repairs stray quotes and accepts loosely formatted numbers. This reader
validates the format of each line and returns rejected lines along with the reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dimkeep.functions.logic import any_of
from dimkeep.functions.numbers import cast_value
from dimkeep.functions.text import literal
from dimkeep.plans.spec import TableSpec
from dimkeep.sources.files import HadoopFileSystem

# A field is either fully quoted, with inner quotes escaped by doubling, or has no commas or quotes.
FIELD_PATTERN = '"(?:[^"]++|"")*+"|[^,"]*+'


def write_partitioned_text(lines_df: DataFrame, folder: str) -> None:
    """Write (``file_name``, ``line_text``) rows as text, in no particular order.

    Each file becomes a ``file_name=<name>`` partition, so that a large one can be written in parallel.
    """
    # A byte order mark at the start of a part file is stripped on read, so prepend a newline to preserve it.
    value_sql = r"IF(startswith(line_text, '\uFEFF'), '\n' || line_text, line_text)"
    non_null_df = lines_df.filter("line_text IS NOT NULL").selectExpr(
        "file_name", f"{value_sql} AS value"
    )
    non_null_df.hint("rebalance", "file_name").write.partitionBy("file_name").text(
        folder
    )


def read_delimited(
    spark: SparkSession, folder: str, spec: TableSpec, in_parts: bool = False
) -> DataFrame:
    """Parse a folder of CSV files or the output of :func:`write_partitioned_text`; see :func:`parse_lines`."""
    if in_parts and HadoopFileSystem(spark, folder).size(folder) > 0:
        # Spark writes an empty partition value as null.
        schema = "value string, file_name string"
        file_name_sql = "coalesce(file_name, '')"
    else:
        # The file name is percent-encoded, but plus signs are literal and must not decode to spaces.
        schema = "value string"
        file_name_sql = "url_decode(replace(_metadata.file_name, '+', '%2B'))"
    text_df = spark.read.schema(schema).text(folder)
    return parse_lines(
        text_df.selectExpr(f"{file_name_sql} AS file_name", "value AS line"), spec
    )


def parse_lines(lines_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Parse (``file_name``, ``line``) into ``file_name``, ``status``, typed columns and ``raw_line``.

    Empty lines and headers, which start with the first column's name in uppercase, are skipped. The
    status is ok, malformed or bad_number. Only ok rows have values, and only rejected rows have
    ``raw_line``. Fields are not trimmed, and empty fields become null. The table's rules are not checked.
    """
    header = literal(spec.column_names[0].upper())
    split_df = lines_df.filter(
        f"line != '' AND NOT startswith(line, {header})"
    ).selectExpr(
        "file_name",
        "line",
        rf"regexp_extract_all(line || ',', r'\G({FIELD_PATTERN}),', 1) AS found",
    )
    # Matching stops at the first malformed field, in which case the rejoined fields differ from the line.
    is_well_formed = (
        f"size(found) = {len(spec.columns)} AND array_join(found, ',') = line"
    )
    split_df = split_df.selectExpr(
        "*",
        f"IF({is_well_formed}, transform(found, text -> {_unquote_sql('text')}), NULL) AS fields",
    )
    field_exprs = {
        name: f"fields[{position}]" for position, name in enumerate(spec.column_names)
    }
    typed_df = split_df.selectExpr(
        "*",
        *(
            f"{cast_value(field_exprs[name], 'string', data_type)} AS {name}"
            for name, data_type in spec.types.items()
        ),
    )
    cast_failed = any_of(
        f"{field_exprs[name]} IS NOT NULL AND {name} IS NULL"
        for name, data_type in spec.types.items()
        if data_type != "string"
    )
    status_sql = f"CASE WHEN fields IS NULL THEN 'malformed' WHEN {cast_failed} THEN 'bad_number' ELSE 'ok' END"
    return typed_df.selectExpr("*", f"{status_sql} AS status").selectExpr(
        "file_name",
        "status",
        *(f"IF(status = 'ok', {name}, NULL) AS {name}" for name in spec.column_names),
        "IF(status = 'ok', NULL, line) AS raw_line",
    )


def _unquote_sql(field: str) -> str:
    unquoted = f"""replace(substring({field}, 2, length({field}) - 2), '""', '"')"""
    return f"""CASE WHEN {field} IN ('', '""') THEN NULL
                    WHEN startswith({field}, '"') THEN {unquoted}
                    ELSE {field} END"""

"""Parse CSV and JSON Lines files against a schema and quarantine invalid records.

Files are read as text and each line is validated independently. Every non-blank, non-header line
produces exactly one valid or invalid record and never affects another line.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marketloom.functions.columns import aggregate
from marketloom.operators.lookups import Lookup
from marketloom.sources.files import Location
from marketloom.sources.scratch import ZSTD_OPTIONS, materialize

_FORMATS = ("json", "csv")
# Records that don't match the schema keep their raw text in the corrupt record column, `misfit`.
_PERMISSIVE_OPTIONS = "'mode', 'PERMISSIVE', 'columnNameOfCorruptRecord', 'misfit'"
# Matches a CSV field and its trailing comma, anchored to the previous match. Quotes are escaped by doubling.
_CSV_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|(?!")[^,]*+),'


class ParsedRecords(NamedTuple):
    # Valid records that match the schema.
    good: DataFrame
    # Rejected records, with columns file, raw_text and reason.
    broken: DataFrame


def find_text_files(spark: SparkSession, folder: str) -> dict[str, str]:
    """Return a glob for each format found in `folder`, matching files and subdirectories such as `a.csv.gz`."""
    patterns = {file_format: f"*.{file_format}*" for file_format in _FORMATS}
    paths_by_format = {
        name: f"{folder}/{pattern}"
        for name, pattern in patterns.items()
        if Location(spark, folder).count(pattern)
    }
    if not paths_by_format:
        raise FileNotFoundError(f"{folder} holds no CSV or JSON files")
    return paths_by_format


def read_records(
    spark: SparkSession, paths: Mapping[str, str], schema: str, required: Sequence[str]
) -> ParsedRecords:
    """Parse the files in `paths` (one path per format) into valid and rejected records.

    Rejected records keep their original line in `raw_text`. The reason is 'malformed' if the line isn't
    exactly one complete record, 'bad_value' if a field doesn't match its type, or 'missing_key' if a
    `required` field is null.

    CSV columns are matched by the names in the file's first line, ignoring order, case, spacing and extra
    columns. If the header is absent or is a prefix of the expected one, schema order is assumed. If a
    header is missing a column, or a later header differs from it, the column mapping is ambiguous and
    every line in the file is rejected as 'bad_header'.
    """
    parsers = {"json": _parse_json, "csv": _parse_csv}
    columns = StructType.fromDDL(schema).names
    is_missing_key = " OR ".join(
        ["false", *(f"record.{name} IS NULL" for name in required)]
    )

    def parse_and_validate(file_format: str, path: str) -> DataFrame:
        parsed = parsers[file_format](_read_lines(spark, path), schema)
        reason = f"coalesce(fault, if({is_missing_key}, 'missing_key', NULL)) AS reason"
        return parsed.selectExpr("*", reason).selectExpr(
            *(f"record.{name}" for name in columns),
            "file",
            "if(reason IS NULL, NULL, line) AS raw_text",
            "reason",
        )

    df = materialize(
        reduce(
            DataFrame.union, (parse_and_validate(*source) for source in paths.items())
        ),
        **ZSTD_OPTIONS,
    )
    return ParsedRecords(
        df.where("reason IS NULL").select(columns),
        df.where("reason IS NOT NULL").drop(*columns),
    )


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read non-blank lines with their source `file` and a `position` sort key within that file."""
    position = (
        "struct(_metadata.file_block_start, monotonically_increasing_id()) AS position"
    )
    lines = spark.read.text(path).selectExpr(
        "value AS line", "_metadata.file_path AS file", position
    )
    return lines.where(r"line RLIKE r'\S'")


def _parse_json(lines: DataFrame, schema: str) -> DataFrame:
    """Parse each JSON line into a `record` column, with any error code in `fault`.

    Spark stops parsing after a line's first value. Wrapping the line in an array followed by a sentinel key
    exposes trailing content, either as a second array element or as a missing sentinel.
    """
    wrapped = """concat('{"records":[', line, '],"line_ends":true}')"""

    def build_parse_expr(record_type: str) -> str:
        return f"from_json({wrapped}, 'records array<{record_type}>, line_ends boolean, misfit string', map({_PERMISSIVE_OPTIONS}))"

    def is_single_record(expr: str) -> str:
        is_well_formed = (
            f"{expr}.misfit IS NULL AND {expr}.line_ends AND size({expr}.records) = 1"
        )
        return f"{is_well_formed} AND get({expr}.records, 0) IS NOT NULL"

    parsed = lines.selectExpr(
        "*", f"{build_parse_expr(StructType.fromDDL(schema).simpleString())} AS typed"
    )
    return parsed.selectExpr(
        "*",
        "get(typed.records, 0) AS record",
        f"""CASE WHEN {is_single_record("typed")} THEN NULL
                 WHEN {is_single_record(build_parse_expr("map<string, string>"))} THEN 'bad_value' ELSE 'malformed' END AS fault""",
    )


def _parse_csv(lines: DataFrame, schema: str) -> DataFrame:
    """Drop valid headers and parse each remaining CSV line into a `record` column, with any error code in `fault`."""
    columns = StructType.fromDDL(schema).names
    with_headers = Lookup.store(_find_headers(lines, columns)).join_skewed(lines)
    is_header = f"position = header_position OR {_is_complete_header('line', columns)}"
    tokenized = with_headers.where(
        f"is_refused OR ({is_header}) IS NOT TRUE"
    ).selectExpr("*", f"{_split_csv_fields('line')} AS fields")
    reordered = "if(places IS NULL, line, array_join(transform(places, place -> get(fields, place)), ','))"
    record = f"""from_csv({reordered}, '{schema}, misfit string', map({_PERMISSIVE_OPTIONS}, 'escape', '"')) AS record"""
    return tokenized.selectExpr("*", record).selectExpr(
        "*",
        """CASE WHEN is_refused THEN 'bad_header'
                WHEN size(fields) != width OR array_join(fields, ',') != line THEN 'malformed'
                WHEN record.misfit IS NOT NULL THEN 'bad_value' END AS fault""",
    )


def _split_csv_fields(line: str) -> str:
    """Return SQL that splits a line into fields, preserving quotes and stopping at the first badly quoted field."""
    quoted_fields = f"regexp_extract_all(concat({line}, ','), r'{_CSV_FIELD_PATTERN}')"
    return f"""if(contains({line}, '"'), {quoted_fields}, split({line}, ','))"""


def _parse_header(line: str) -> str:
    return f"""transform({_split_csv_fields(line)}, field -> lower(translate(field, '"_ ', '')))"""


def _normalize_column_names(columns: Sequence[str]) -> list[str]:
    return [name.lower().replace("_", "") for name in columns]


def _array_literal(values: Sequence[str]) -> str:
    return f"array({', '.join(map(repr, values))})"


def _is_complete_header(line: str, columns: Sequence[str]) -> str:
    """Return a SQL predicate that checks whether the line contains every column name.

    A substring check runs first to avoid splitting lines that can't be headers.
    """
    longest_word = max(
        (word for name in columns for word in name.lower().split("_")), key=len
    )
    missing_columns = f"array_except({_array_literal(_normalize_column_names(columns))}, {_parse_header(line)})"
    return (
        f"(contains(lower({line}), '{longest_word}') AND size({missing_columns}) = 0)"
    )


def _find_headers(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return header metadata for each file.

    Includes the `header_position`, the column count (`width`), each schema column's index (`places`,
    null if the layout matches the schema) and whether the file is rejected (`is_refused`).
    """
    expected = _array_literal(_normalize_column_names(columns))
    expected_line = repr(",".join(_normalize_column_names(columns)))
    complete_header = f"if({_is_complete_header('line', columns)}, array_join({_parse_header('line')}, ','), NULL) AS whole_header"
    files = aggregate(
        lines.selectExpr("*", complete_header),
        ["file"],
        opening="min(struct(position, line))",
        one_header="min(whole_header)",
        other_header="max(whole_header)",
    )
    first_lines = files.selectExpr(
        "*", f"{_parse_header('opening.line')} AS named"
    ).selectExpr(
        "*",
        f"size(named) > 1 AND startswith({expected_line}, array_join(named, ',')) AS is_as_declared",
        f"size(named) > 0 AND 2 * size(array_intersect(named, {expected})) >= size(named) AS is_mostly_names",
    )
    has_header = f"(is_mostly_names OR {_is_complete_header('opening.line', columns)})"
    headers = first_lines.selectExpr(
        "*", f"if({has_header} AND NOT is_as_declared, named, {expected}) AS headings"
    )
    return headers.selectExpr(
        "file",
        f"if(is_as_declared OR {has_header}, opening.position, NULL) AS header_position",
        "size(headings) AS width",
        f"""if(headings = {expected}, NULL,
               transform({expected}, name -> int(array_position(headings, name)) - 1)) AS places""",
        f"""exists({expected}, name -> size(filter(headings, heading -> heading = name)) != 1)
            OR exists(array(one_header, other_header), text -> text != array_join(headings, ',')) IS TRUE
            AS is_refused""",
    )

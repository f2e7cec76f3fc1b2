"""Input tables, their declared schemas and the key columns required to store them."""

import logging
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marketloom.sources.files import Location
from marketloom.sources.scratch import ZSTD_OPTIONS, parquet_writer, scratch_path
from marketloom.sources.tables import conform_to_schema
from marketloom.sources.text_records import ParsedRecords, read_records

_QUOTE_FIELDS = (
    "date date, open double, high double, low double, close double, adj_close double, "
    "volume bigint, fetched_at timestamp"
)
_STATEMENT_TYPE = (
    "struct<headings: array<string>, "
    "lines: array<struct<label: string, cells: array<string>, reviewed: string>>>"
)

SCHEMAS = {
    "daily_quotes": f"ticker string, {_QUOTE_FIELDS}",
    "index_quotes": f"symbol string, {_QUOTE_FIELDS}",
    "quote_files": "file_id bigint, ticker string, landed_at timestamp, content string",
    "constituents": "ticker string, sector string",
    "constituent_pages": "page_id bigint, list_name string, saved_on date, html string",
    "sector_map": "sector string, symbol string",
    "treasury_yields": "date date, dgs10 string",
    "filings": (
        "filing_id bigint, ticker string, form string, filing_date date, landed_at timestamp, "
        f"balance_sheet {_STATEMENT_TYPE}, income_statement {_STATEMENT_TYPE}"
    ),
    "concepts": "concept string, statement string, phrase string",
    "word_vectors": "token string, vector array<float>",
    "model_replies": "filing_id bigint, concept string, replied_at timestamp, reply string, error string",
    "model_scores": "model_name string, ticker string, date date, pred_prob double, scored_at timestamp",
    "model_weights": "fold bigint, tensor string, shape array<int>, weights array<float>",
}

REQUIRED_KEYS = {
    "daily_quotes": ("ticker", "date"),
    "index_quotes": ("symbol", "date"),
    "treasury_yields": ("date",),
    "constituents": ("ticker",),
    "filings": ("filing_id",),
    "model_scores": ("model_name", "ticker", "date"),
}

# Accepted file formats, in order of preference.
_FORMATS = ("parquet", "json", "csv")
# Timestamps required in addition to the key, to distinguish versions of the same record.
_REQUIRED_TIMESTAMPS = ("fetched_at", "scored_at", "replied_at")

log = logging.getLogger(__name__)


def required_columns(name: str) -> list[str]:
    """Return the columns that must be non-null for a record of the table to be valid."""
    return [
        *REQUIRED_KEYS.get(name, ()),
        *(column for column in _REQUIRED_TIMESTAMPS if column in SCHEMAS[name]),
    ]


class Inputs:
    """Reader for input tables, each stored as a file or directory named `<table>.parquet`, `.json` or `.csv`.

    Text files are parsed once. Records that do not match the table's schema are excluded
    and made available through `broken_records`.
    """

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self._folder = Location(spark, data_dir)
        self._parsed: dict[str, ParsedRecords] = {}

    def __getitem__(self, name: str) -> DataFrame:
        """Read the table with its declared schema."""
        location, file_format = self._find(name)
        if file_format == "parquet":
            return self.spark.read.load(location.path, file_format, SCHEMAS[name])
        if name not in self._parsed:
            paths_by_format = {file_format: location.path}
            self._parsed[name] = read_records(
                self.spark, paths_by_format, SCHEMAS[name], required_columns(name)
            )
            if malformed_count := self._parsed[name].broken.count():
                log.warning("%s: %d broken records are left out", name, malformed_count)
        return self._parsed[name].good

    def stream(self, name: str) -> DataFrame:
        """Read the table as a stream with its declared schema. Parquet files are read in place."""
        location, file_format = self._find(name)
        if file_format != "parquet":
            location = Location(self.spark, scratch_path(self.spark))
            parquet_writer(self[name]).save(location.path, **ZSTD_OPTIONS)
        # A streaming file source requires a directory or a glob pattern.
        path = location.as_pattern() if location.is_file() else location.path
        return self.spark.readStream.schema(SCHEMAS[name]).parquet(path)

    def broken_records(self) -> DataFrame | None:
        """Return malformed records as (file, raw_text, reason), or None if no text table has been read yet."""
        malformed_dfs = [records.broken for records in self._parsed.values()]
        return reduce(DataFrame.union, malformed_dfs) if malformed_dfs else None

    def spread(self, name: str) -> DataFrame:
        """Read the table with at least one partition per core, to parallelize expensive text parsing."""
        df = self[name]
        parallelism = self.spark.sparkContext.defaultParallelism
        return (
            df.repartition(parallelism)
            if df.rdd.getNumPartitions() < parallelism
            else df
        )

    def checked(self, name: str) -> DataFrame:
        """Read the table after validating that its files have every declared column and type.

        Text formats are untyped, so their rows are validated on read.
        """
        location, file_format = self._find(name)
        if file_format == "parquet":
            expected_schema = StructType.fromDDL(SCHEMAS[name])
            source_df = self.spark.read.parquet(location.path)
            conform_to_schema(
                source_df.drop(*set(source_df.columns) - set(expected_schema.names)),
                expected_schema,
                name,
            )
        return self[name]

    def fingerprint(self, names: Iterable[str]) -> str:
        """Return a fingerprint that changes when any of the named tables is updated."""
        return " ".join(self._find(name)[0].fingerprint() for name in names)

    def _find(self, name: str) -> tuple[Location, str]:
        for file_format in _FORMATS:
            location = self._folder / f"{name}.{file_format}"
            if location.exists():
                return location, file_format
        raise FileNotFoundError(f"{self._folder.path} holds no table '{name}'")

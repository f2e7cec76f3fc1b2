"""Helpers for reading a corpus and for deduplicating, filtering and joining its documents by id."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_construct_agg,
    broadcast,
    coalesce,
    col,
    conv,
    desc,
    floor,
    getbit,
    lit,
    pmod,
    row_number,
    shiftright,
    struct,
    substring,
    to_json,
    xxhash64,
)

from marketloom.operators.lookups import Lookup
from marketloom.sources.files import Location
from marketloom.sources.scratch import materialize

# A table up to this size may be a single Parquet row group, which cannot be split across tasks.
_SINGLE_TASK_MAX_BYTES = 64 << 20
# The bitmap filter for a large id set takes 32 MB, split into pages of Spark's native bitmap size.
BITMAP_BITS = 1 << 28
_BITMAP_PAGE_BITS = 1 << 15


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory `<name>.parquet`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table, repartitioning a single small file so that all cores are used."""
    docs = read_table(spark, data_dir, "documents")
    if (
        len(docs.inputFiles()) == 1
        and Location(spark, f"{data_dir}/documents.parquet").size()
        <= _SINGLE_TASK_MAX_BYTES
    ):
        return docs.repartition(spark.sparkContext.defaultParallelism)
    return docs


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        coalesce("text", lit("")).alias("text"),
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Drop rows with a null id and keep one row per id, choosing the one whose text sorts last.

    Only the id column and the rows with duplicate ids are shuffled.
    """
    valid_docs = docs.where(col("doc_id").isNotNull())
    duplicate_ids = Lookup.store(
        valid_docs.groupBy("doc_id").count().where("count > 1").select("doc_id")
    )
    if not duplicate_ids.count:
        return valid_docs
    id_window = Window.partitionBy("row.doc_id").orderBy(
        desc("row.text"), to_json("row")
    )
    duplicates = join_by_id(valid_docs, duplicate_ids, "semi").select(
        struct("*").alias("row")
    )
    deduplicated = (
        duplicates.withColumn("rank", row_number().over(id_window))
        .where("rank = 1")
        .select("row.*")
    )
    return (
        join_by_id(valid_docs, duplicate_ids, "anti")
        .unionByName(deduplicated)
        .select(_columns(docs))
    )


def exclude_ids(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop rows whose `doc_id` is null or appears in `excluded`, leaving the rest unchanged."""
    ids = Lookup.store(excluded.select("doc_id"))
    return join_by_id(docs.where(col("doc_id").isNotNull()), ids, "anti").select(
        _columns(docs)
    )


def join_by_id(docs: DataFrame, ids: Lookup, how: str = "inner") -> DataFrame:
    """Join documents to a lookup keyed by integer id (inner, semi, left or anti), minimising shuffled text.

    A small lookup is broadcast. For a larger one, a fixed-size bitmap is broadcast and only rows whose bit is
    set are shuffled. If the ids would saturate the bitmap, all rows are shuffled. The result is always the same.
    """
    if ids.is_small or ids.count > BITMAP_BITS // 2:
        return ids.join(docs, how)
    page, position = _bitmap_position(ids.table[ids.key])
    pages = materialize(
        ids.table.groupBy(page.alias("page")).agg(
            bitmap_construct_agg(position).alias("bits")
        )
    )
    page, position = _bitmap_position(docs[ids.key])
    byte = conv(
        F.hex(substring(pages["bits"], shiftright(position, 3) + 1, 1)), 16, 10
    ).cast("int")
    is_set = (page == pages["page"]) & (getbit(byte, position % 8) == 1)
    candidates, unmatched = (
        docs.join(broadcast(pages), is_set, join_type) for join_type in ("semi", "anti")
    )
    joined = ids.join(candidates, how)
    return (
        joined
        if how in ("inner", "semi")
        else joined.unionByName(unmatched, allowMissingColumns=True)
    )


def _bitmap_position(doc_id: Column) -> tuple[Column, Column]:
    """Return the bitmap page for an id and its bit position within that page."""
    bit = pmod(xxhash64(doc_id.cast("long")), lit(BITMAP_BITS))
    return floor(bit / _BITMAP_PAGE_BITS), (bit % _BITMAP_PAGE_BITS).cast("int")


def _columns(docs: DataFrame) -> list[Column]:
    return [col(f"`{name.replace('`', '``')}`") for name in docs.columns]

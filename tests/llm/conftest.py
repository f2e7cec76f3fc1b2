from collections.abc import Callable, Iterable

import pytest
from pyspark.sql import DataFrame

# Extra columns whose names collide with the operators' intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "count",
        "row",
        "rank",
        "salt",
        "size",
        "item",
        "component",
        "content",
        "range",
        "start",
        "end",
        "spans",
    ),
    *(
        "score",
        "kept",
        "label",
        "labels",
        "piece",
        "length",
        "offset",
        "shard",
        "quality",
        "item_id",
        "a.b",
    ),
    *("page", "bits"),
)


@pytest.fixture(autouse=True)
def few_partitions(configure):
    configure("spark.sql.shuffle.partitions", 2)


@pytest.fixture(scope="session")
def corpus(frame) -> Callable[[Iterable[tuple[int | None, str | None]]], DataFrame]:
    """Return a factory that builds a two-partition DataFrame of (doc_id, text) pairs plus the conflicting columns."""

    def create_docs_df(pairs: Iterable[tuple[int | None, str | None]]) -> DataFrame:
        docs = frame(list(pairs), "doc_id long, text string").repartition(2)
        return docs.selectExpr(
            "*",
            *(
                f"nullif(doc_id % 3, 0) AS `{name}`"
                for name in CONFLICTING_COLUMN_NAMES
            ),
        )

    return create_docs_df

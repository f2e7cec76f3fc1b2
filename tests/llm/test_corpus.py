"""Test that joins on ID lookups too large to broadcast match a plain join without shuffling most texts."""

from collections import Counter

import pytest

from marketloom.llm.corpus import join_by_id
from marketloom.operators.lookups import Lookup


@pytest.fixture
def docs(corpus):
    return corpus(
        [
            *((i, f"text {i}") for i in range(-500, 500)),
            (7, "again"),
            (8, None),
            (None, "no id"),
        ]
    )


@pytest.fixture
def long_list(spark, monkeypatch, configure):
    monkeypatch.setattr("marketloom.operators.lookups.BROADCAST_BYTES", 0)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    return Lookup.store(
        spark.range(-700, 700, 7).selectExpr("int(id) AS doc_id", "id * 2 AS note")
    )


@pytest.mark.parametrize("how", ["inner", "semi", "left", "anti"])
def test_matches_plain_join_despite_bitmap_collisions(
    docs, long_list, monkeypatch, how
):
    monkeypatch.setattr("marketloom.llm.corpus.BITMAP_BITS", 512)
    expected = docs.join(long_list.table, "doc_id", how)
    joined = join_by_id(docs, long_list, how)
    assert joined.dtypes == expected.dtypes
    assert Counter(joined.collect()) == Counter(expected.collect())


def test_filters_unmatched_documents_before_shuffle(docs, long_list, monkeypatch):
    monkeypatch.setattr(Lookup, "join", lambda self, df, how: df)
    assert {row.doc_id for row in join_by_id(docs, long_list).collect()} == set(
        range(-497, 500, 7)
    )

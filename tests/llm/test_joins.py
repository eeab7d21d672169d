from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lanewise.llm import joins
from lanewise.sources.folders import materialize
from tests.llm.corpora import create_documents_df, get_executed_plan


@pytest.mark.parametrize(
    ("room", "strategy"), [(2**20, "ShuffledHashJoin"), (1, "SortMergeJoin")]
)
def test_edits_use_hash_join_only_if_partition_fits_in_memory(
    spark, spread_out, monkeypatch, room, strategy
):
    monkeypatch.setattr(joins, "HASHED_PARTITION_BYTES", room)
    docs = create_documents_df(spark, [(1, "a"), (1, "bb"), (None, "ccc"), (2, None)])
    edits = materialize(
        docs.where("length(text) > 1").select(
            *joins.row_key(), F.length("text").alias("edits")
        )
    )
    joined = joins.with_edits(docs, edits, "own")
    assert strategy in get_executed_plan(joined)
    assert set(joined.collect()) == {
        (1, "a", None),
        (1, "bb", 2),
        (None, "ccc", 3),
        (2, None, None),
    }

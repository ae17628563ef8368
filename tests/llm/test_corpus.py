from types import SimpleNamespace

import pyarrow as pa
import pytest

from certifeed.llm import corpus
from tests.support.compare import executed_plan


@pytest.mark.parametrize(
    ("rows", "join"),
    [(10, "BroadcastHashJoin"), (80, "ShuffledHashJoin"), (81, "SortMergeJoin")],
)
def test_join_strategy_depends_on_measured_table_size(
    spark, as_if_large, monkeypatch, rows, join
):
    monkeypatch.setattr(corpus, "BROADCAST_BYTES", 1000)
    assert join in executed_plan(
        spark.range(1000).join(
            corpus.materialize_join_side(spark.range(rows), payload_bytes=36), "id"
        )
    )


def test_map_texts_releases_memory_after_last_slice(monkeypatch):
    events = []
    monkeypatch.setattr(
        corpus,
        "spread",
        lambda *_args: SimpleNamespace(mapInArrow=lambda task, _schema: task),
    )
    monkeypatch.setattr(
        pa,
        "default_memory_pool",
        lambda: SimpleNamespace(release_unused=lambda: events.append("free")),
    )
    task = corpus.map_texts(
        None,
        lambda batch: events.extend(batch["text"].to_pylist()),
        "text string",
        limit=1,
    )
    list(task([pa.record_batch({"text": ["a", "b"]})]))
    assert events == ["a", "b", "free"]


def test_small_batches_preserves_session_batch_limit(spark):
    session = spark.newSession()
    session.conf.set(corpus.ARROW_BATCH_SETTING, "1m")
    with corpus.small_batches(session):
        assert session.conf.get(corpus.ARROW_BATCH_SETTING) == "1m"
    assert session.conf.get(corpus.ARROW_BATCH_SETTING) == "1m"

"""Looking for repeated passages takes little memory beside the texts of a task."""

from __future__ import annotations

import random
import tracemalloc

import pyarrow as pa
import pytest

from flowtally.llm import repeated_passages


@pytest.fixture(scope="module")
def shard() -> pa.Table:
    """Made-up texts of some 8 MB, of which a fifth share a passage."""
    rng = random.Random(3)
    vocabulary = [f"word{i}" for i in range(5000)]
    passage = rng.choices(vocabulary, k=60)
    texts = [" ".join(rng.choices(vocabulary, k=500) + passage * (i % 5 == 0)) for i in range(2000)]
    return pa.table({"doc_id": list(range(len(texts))), "text": texts})


@pytest.mark.parametrize(
    "step, columns",
    [(repeated_passages._report_edges(8), ["shard", "keys"]), (repeated_passages._compact_paths, ["shard", "keys", "docs", "places"])],
)
def test_a_step_takes_little_memory_beside_its_texts(shard, step, columns):
    received = pa.table({name: pa.array([], pa.int32() if name == "shard" else pa.binary()) for name in columns})
    tracemalloc.start()
    found = step((pa.scalar(0),), shard, received)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found.num_rows > 0
    assert peak < 13 * shard["text"].nbytes, peak / shard["text"].nbytes

"""Work on a batch of texts takes memory for a slice of it at a time."""

import tracemalloc

import pyarrow as pa
import pytest

from shipyard.llm.decontamination import template_windows
from shipyard.llm.simhash import with_fingerprints


class _Task:
    """Stands for a table of texts and gives back what a task would run on its batches."""

    def select(self, *columns):
        return self

    def mapInArrow(self, run, schema):
        return run


@pytest.mark.parametrize("run", [lambda t: template_windows(t, "doc_id", lengths=[]), with_fingerprints], ids=["windows", "fingerprints"])
def test_memory_of_a_large_batch(spark, run):
    text = "made up words of a plain text for this test " * 200
    batch = pa.RecordBatch.from_arrays([pa.array(range(480)), pa.array([text] * 480)], ["doc_id", "text"])
    work = run(_Task())([batch])
    tracemalloc.start()
    try:
        next(work)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 80 << 20

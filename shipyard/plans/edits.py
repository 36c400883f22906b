"""What each commit changed inside a script: lines removed and added between consecutive versions."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shipyard.functions import paths as P
from shipyard.functions.edits import line_edits, text_lines
from shipyard.operators import files as FO
from shipyard.sources.tables import read_table

_EDITS = pa.list_(pa.struct([("op", pa.string()), ("line", pa.int32()), ("text", pa.string())]))
KEPT = ["file_id", "previous_file_id", *FO.FILE_KEY]


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):  # two texts at a time
            row = batch.slice(i, 1)
            edits = line_edits(*(text_lines(row.column(c)[0].as_py()) for c in ("previous_text", "text")))
            removed = sum(op == "delete" for op, _, _ in edits)
            found = [{"op": op, "line": line, "text": text} for op, line, text in edits]
            yield pa.RecordBatch.from_arrays(
                [*(row.column(c) for c in KEPT), pa.array([removed], pa.int32()), pa.array([len(edits) - removed], pa.int32()), pa.array([found], _EDITS)],
                [*KEPT, "removed", "added", "edits"])


def line_changes(repo_files: DataFrame) -> DataFrame:
    """One row per version of a ``.sql`` file that has a predecessor on its branch, with the edits that lead to it.

    Versions that cannot be decoded, empty ones included, are passed over.
    """
    scripts = repo_files.where(F.col("file_path").isNotNull() & P.has_extension(F.col("file_path"), "sql")).dropDuplicates(["file_id"])
    texts = FO.with_encoding(scripts).where("error is null").select("file_id", *FO.FILE_KEY, "committed_at", "ingested_at", "text")
    in_order = Window.partitionBy(*FO.FILE_KEY).orderBy("committed_at", "ingested_at", "file_id")
    pairs = texts.withColumns({"previous_file_id": F.lag("file_id").over(in_order), "previous_text": F.lag("text").over(in_order)})
    return pairs.where("previous_file_id is not null").select(*KEPT, "previous_text", "text").mapInArrow(
        _compared, "file_id long, previous_file_id long, project string, branch string, file_path string, removed int, added int, "
                   "edits array<struct<op:string,line:int,text:string>>")


def script_line_changes(spark: SparkSession, root: str) -> DataFrame:
    """Lines removed and added between consecutive versions of every script."""
    return line_changes(read_table(spark, root, "repo_files"))

"""Token counts of documents in flat token files that have no index.

A token file is nothing but 16-bit ids, each document followed by the
end-of-document id. Tasks search blocks of the files for that id. A document
may begin in one block and end in another: a running maximum over the blocks'
last marks tells each block where its first document began.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripyard.llm.pieces import Encoder, Pieces
from tripyard.llm.texts import staged

#: The id that ends a document: the tokenizer's end mark, which no text encodes to.
END_OF_DOCUMENT = 2
#: Bytes that one step of a search task reads.
BLOCK_BYTES = 8 << 20


def _opened(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a shared folder and the path in it; Hadoop's name for S3 is understood."""
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def write_token_files(docs: DataFrame, folder: str, model_path: str) -> DataFrame:
    """Encode ``docs`` into token files below ``folder``; returns which document stands where.

    Columns: ``file``, ``number`` (of the document in the file) and ``doc_id``.
    Each attempt of a task writes a file of its own, and only files of finished
    tasks are listed. Null texts count as empty and leave just their end mark.
    """
    pieces = docs.sparkSession.sparkContext.broadcast(Pieces(model_path))
    if pieces.value.size > 1 << 16:
        raise ValueError("ids need to fit 16 bits")
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _opened(folder)
        store.create_dir(path, recursive=True)
        name, number, encoder = f"{uuid.uuid4().hex}.tokens", 0, Encoder(pieces.value)
        with store.open_output_stream(f"{path}/{name}") as out:
            for batch in batches:
                done = 0
                for found in encoder.encode(batch.column("text")):
                    ends = np.array(found.offsets)[1:] - found.offsets[0].as_py()
                    out.write(np.insert(np.array(found.flatten()), ends, END_OF_DOCUMENT).astype("<u2").tobytes())
                    ids = batch.column("doc_id").slice(done, len(found))
                    numbers = pa.array(np.arange(number, number + len(found)))
                    yield pa.RecordBatch.from_arrays([pa.array([name] * len(found)), numbers, ids], ["file", "number", "doc_id"])
                    done, number = done + len(found), number + len(found)

    rows = docs.select("doc_id", "text").mapInArrow(write, f"file string, number long, doc_id {id_type}")
    return staged(rows, "token-file-rows")


def document_lengths(spark: SparkSession, folder: str, files: DataFrame) -> DataFrame:
    """``(file, number, n_tokens)`` of every document in the token files named in the column ``file``."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _opened(folder)
        for batch in batches:
            for name in batch.column("file").to_pylist():
                starts = np.arange(0, store.get_file_info(f"{path}/{name}").size, BLOCK_BYTES)
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(starts), pa.string()), pa.array(starts, pa.int64())], ["file", "start"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _opened(folder)
        for batch in batches:
            for name, start in zip(batch.column("file").to_pylist(), batch.column("start").to_pylist()):
                with store.open_input_file(f"{path}/{name}") as source:
                    source.seek(start)
                    tokens = np.frombuffer(source.read(BLOCK_BYTES), "<u2")
                marks = np.flatnonzero(tokens == END_OF_DOCUMENT) + start // 2
                columns = [pa.array([name]), pa.array([start]), pa.array([marks], pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, ["file", "start", "marks"])

    parts = max(1, spark.sparkContext.defaultParallelism)
    listed = files.select("file").distinct().mapInArrow(blocks, "file string, start long")
    found = staged(listed.repartition(parts, "file", "start").mapInArrow(search, "file string, start long, marks array<long>"), "end-marks")
    before = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    ends = found.select("file", "start", F.size("marks").alias("n"), F.try_element_at("marks", F.lit(-1)).alias("last"))
    carried = ends.select(
        "file",
        "start",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first_number"),
        F.coalesce(F.max("last").over(before), F.lit(-1)).alias("mark_before"),
    )
    lengths = F.expr("transform(marks, (m, i) -> m - if(i = 0, mark_before, marks[greatest(i - 1, 0)]) - 1)")
    return (
        found.join(carried, ["file", "start"])
        .select("file", "first_number", F.posexplode(lengths).alias("at", "n_tokens"))
        .select("file", (F.col("first_number") + F.col("at")).alias("number"), "n_tokens")
    )


def token_counts(docs: DataFrame, folder: str, model_path: str) -> DataFrame:
    """``(doc_id, n_tokens)`` of each input row, counted in token files written below ``folder``.

    Repeated rows are counted each; null ids keep their rows; an empty table
    gives an empty result.
    """
    rows = write_token_files(docs, folder, model_path)
    return rows.join(document_lengths(docs.sparkSession, folder, rows), ["file", "number"]).select("doc_id", "n_tokens")

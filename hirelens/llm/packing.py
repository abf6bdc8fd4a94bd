"""Packing documents into training sequences by concatenating and cutting.

The first pass tokenizes and stores each document with the tokens before it in
its partition.  Prefix sums over the partitions' totals turn these into places
in one long stream, which is cut every ``length`` tokens.  A document then
finds its sequences by arithmetic alone, so no row moves between tasks.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from hirelens.llm.text_arrays import quoted
from hirelens.llm.tokens import encoder
from hirelens.session import cut_lineage

SEQUENCE_LENGTH = 2048
END_ID = 1


def tokenize(docs: DataFrame, tokenizer_file: str, end_id: int = END_ID, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, part, before, n_tokens, ids): each document's tokens and ``end_id``, stored in the shared folder.

    ``before`` counts the tokens of earlier documents in partition ``part``;
    ``ids`` holds unsigned integers of two or four bytes, as the vocabulary needs.
    """
    definition = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))
    schema = StructType([docs.schema[key], *[StructField(c, LongType()) for c in ("part", "before", "n_tokens")],
                         StructField("ids", BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, part, total = encoder(definition.value), TaskContext.get().partitionId(), 0
        end = array(codes.code, [end_id])
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                ids = [codes.encode(t or "") + end for t in rows.column(1).to_pylist()]
                sizes = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids))
                ends = total + np.cumsum(sizes)
                total = int(ends[-1])
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(np.full(len(ids), part)), pa.array(ends - sizes), pa.array(sizes),
                     pa.array([x.tobytes() for x in ids], type=pa.binary())], names=schema.names)

    return cut_lineage(docs.select(quoted(key), quoted(text).cast("string")).mapInArrow(run, schema), "tokens")


def pack(
    docs: DataFrame, tokenizer_file: str, length: int = SEQUENCE_LENGTH, end_id: int = END_ID, key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """(key, start, length, doc_tokens, sequence_id, offset, ids): every piece of every document.

    A piece holds tokens ``start`` to ``start + length`` of its document and
    lies at ``offset`` of its sequence; ``ids`` has them as little-endian
    unsigned 32-bit integers.  All sequences are full but the last.  A null or
    empty text has only its end token.  Repeated rows are packed each.
    """
    stored = tokenize(docs, tokenizer_file, end_id, key, text)
    totals = stored.groupBy("part").agg(F.max(F.col("before") + F.col("n_tokens")).alias("total"))
    # One row for each partition of the first pass.
    offsets = totals.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("shift"))
    placed = stored.join(F.broadcast(offsets), "part").select(
        quoted(key), (F.col("before") + F.col("shift")).alias("place"), "n_tokens", "ids")
    names = ("start", "length", "doc_tokens", "sequence_id", "offset")
    schema = StructType([docs.schema[key], *[StructField(c, LongType()) for c in names], StructField("ids", BinaryType())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                place, size = (rows.column(i).to_numpy() for i in (1, 2))
                first = place // length
                n_pieces = (place + size - 1) // length - first + 1
                row = np.repeat(np.arange(len(size)), n_pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(n_pieces) - n_pieces, n_pieces)
                sequence = first[row] + piece
                start = np.maximum(sequence * length - place[row], 0)
                stop = np.minimum((sequence + 1) * length - place[row], size[row])
                ids, cuts = [], np.cumsum(n_pieces)
                for raw, n, to in zip(rows.column(3), size.tolist(), cuts.tolist(), strict=True):
                    own = np.frombuffer(raw.as_buffer(), dtype=f"<u{raw.as_buffer().size // n}").astype("<u4")
                    ids += [own[start[i]: stop[i]].tobytes() for i in range(len(ids), to)]
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0).take(pa.array(row)), *map(pa.array, (
                        start, stop - start, size[row], sequence, (place[row] + start) % length)),
                     pa.array(ids, type=pa.binary())], names=schema.names)

    return placed.mapInArrow(cut, schema)

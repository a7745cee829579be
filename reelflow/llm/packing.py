"""Packing of tokenised documents into fixed-length training sequences."""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow.llm.arrow import utf8
from reelflow.llm.tokens import byte_bpe

SCHEMA = "doc_id bigint, start bigint, length bigint, tokens binary, doc_tokens bigint, sequence_id bigint, offset bigint"
BATCH_BYTES = 8 << 20


class Packer:
    """Places pieces of documents into windows of ``size`` tokens as they arrive.

    ``level[h]`` counts the open windows filled to ``h``. A piece goes where the sum of the squared
    counts ends lowest, which keeps many different fill levels at hand and so finds exact fits.
    """

    def __init__(self, size: int, first_id: int):
        self.size, self.next_id = size, first_id
        self.level = np.zeros(size + 1, dtype=np.int64)
        self.open: dict[int, list[list[tuple]]] = defaultdict(list)

    def _sequence(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset, sequence, self.next_id = 0, self.next_id, self.next_id + 1
        for doc_id, start, tokens, doc_tokens in pieces:
            yield doc_id, start, len(tokens) // 4, tokens, doc_tokens, sequence, offset
            offset += len(tokens) // 4

    def add(self, doc_id: int | None, tokens: bytes) -> Iterator[tuple]:
        """Take a document; yield the rows of the sequences that it completes."""
        n, size = len(tokens) // 4, self.size
        whole = n - n % size
        for start in range(0, whole, size):
            yield from self._sequence([(doc_id, start, tokens[4 * start : 4 * (start + size)], n)])
        if not (rest := n - whole):
            return
        # By starting level: what the sum of squares changes by; a full window is no longer open.
        change = 2 * (self.level[rest:] - self.level[: size + 1 - rest] + 1)
        change[-1] -= 2 * self.level[size] + 1
        change[self.level[: size + 1 - rest] == 0] = np.iinfo(np.int64).max
        change[0] = 2 * self.level[rest] + 1
        at = int(change.argmin())
        pieces = self.open[at].pop() if at else []
        self.level[at] -= at > 0
        pieces.append((doc_id, whole, tokens[4 * whole :], n))
        if at + rest == size:
            yield from self._sequence(pieces)
        else:
            self.level[at + rest] += 1
            self.open[at + rest].append(pieces)

    def close(self) -> Iterator[tuple]:
        """Cut what the open windows hold into full sequences, and the last tokens into powers of two."""
        pieces = [p for at in sorted(self.open, reverse=True) for window in self.open[at] for p in window]
        left = sum(len(p[2]) // 4 for p in pieces)
        room = min(self.size, 1 << max(left.bit_length() - 1, 0)) if left < self.size else self.size
        window: list[tuple] = []
        for doc_id, start, tokens, n in pieces:
            while tokens:
                cut = tokens[: 4 * room]
                window.append((doc_id, start, cut, n))
                start, tokens, room, left = start + len(cut) // 4, tokens[len(cut) :], room - len(cut) // 4, left - len(cut) // 4
                if not room:
                    yield from self._sequence(window)
                    window, room = [], self.size if left >= self.size else 1 << max(left.bit_length() - 1, 0)
        self.open.clear()
        self.level[:] = 0


def pack(docs: DataFrame, tokenizer_path: str, size: int = 2048, end_id: int = 1) -> DataFrame:
    """Tokenise ``docs`` (doc_id, text), end each with ``end_id``, and pack them into sequences of ``size`` tokens.

    One row per piece: where it starts in its document, its token ids (little-endian unsigned 32-bit),
    the document's length, and its sequence and offset there. Every id lies in exactly one piece and
    no sequence needs padding: the few tokens left at the end of a task form sequences whose lengths
    are powers of two. ``size`` must be one too. Each task packs the documents of its input split, so
    a lost task is repeated with the same result. A NULL or empty text is the end id alone. Repeated
    rows are packed each time; other columns are ignored.
    """
    if size & (size - 1):
        raise ValueError(f"size must be a power of two, not {size}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, end = byte_bpe(tokenizer_path), np.array([end_id], dtype="<u4").tobytes()
        packer = Packer(size, TaskContext.get().partitionId() << 33)
        rows: list[tuple] = []
        held = 0

        def batch_of(rows):
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], [f.split()[0] for f in SCHEMA.split(", ")])

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1)), strict=True):
                for row in packer.add(doc_id, bpe.encode(text.decode(), special=True).astype("<u4").tobytes() + end):
                    rows.append(row)
                    held += len(row[3])
                if held > BATCH_BYTES:
                    yield batch_of(rows)
                    rows, held = [], 0
        rows.extend(packer.close())
        if rows:
            yield batch_of(rows)

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, SCHEMA)


def pack_documents(spark, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens; each piece carries the CRC-32 of its ids."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = pack(spark.read.parquet(f"{data_dir}/documents.parquet"), path)
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")

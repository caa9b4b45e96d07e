"""Packing documents into fixed-length training sequences with an even mix of sources."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.storage import stored
from crashlens.llm.tokens import TokenIds

QUEUES = 1024
PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, queue int, ids binary"
NAMES = [part.split()[0] for part in PIECES.split(", ")]


class Windows:
    """Deficit round-robin over source queues.

    Every window adds each source's share of it to what the source is owed.
    The source owed most is served, ``grain`` tokens at a time, and pays for
    what it gets, so windows follow the target mix and rounding evens out
    over the next ones.
    """

    def __init__(self, shares: np.ndarray, window: int, grain: int):
        self.shares, self.window, self.grain = shares, window, grain
        self.owed = np.zeros(len(shares))
        self.queues = [deque() for _ in shares]
        self.waiting = np.zeros(len(shares), bool)
        self.tokens = 0

    def add(self, queue: int, doc_id: int | None, start: int, ids: bytes, doc_tokens: int) -> None:
        if ids:
            self.queues[queue].append([doc_id, start, ids, doc_tokens, 0])
            self.waiting[queue] = True
            self.tokens += len(ids) // 4

    def starved(self) -> bool:
        """Whether a source without documents is owed a whole window."""
        return bool((self.owed[~self.waiting] > self.window).any())

    def fill(self, size: int) -> list[tuple]:
        """One sequence: ``(doc_id, start, length, doc_tokens, offset, queue, ids)`` per piece."""
        self.owed += self.shares * size
        taken, free = [], size
        while free:
            queue = int(np.argmax(np.where(self.waiting, self.owed, -np.inf)))
            doc = self.queues[queue][0]
            length = min(free, self.grain, len(doc[2]) // 4 - doc[4])
            if taken and taken[-1][0] is doc:
                taken[-1][2] += length
            else:
                taken.append([doc, doc[4], length, size - free, queue])
            doc[4] += length
            free -= length
            self.owed[queue] -= length
            if doc[4] * 4 == len(doc[2]):
                self.queues[queue].popleft()
                self.waiting[queue] = bool(self.queues[queue])
        self.tokens -= size
        return [(doc[0], doc[1] + at, n, doc[3], offset, queue, doc[2][4 * at : 4 * (at + n)])
                for doc, at, n, offset, queue in taken]

    def rest(self) -> Iterator[tuple]:
        """What no window has taken, and last what each source is owed."""
        for queue, docs in enumerate(self.queues):
            for doc_id, start, ids, doc_tokens, at in docs:
                yield doc_id, start + at, len(ids) // 4 - at, doc_tokens, None, queue, ids[4 * at :]
            docs.clear()
        yield None, None, None, None, None, -1, self.owed.tobytes()
        self.waiting[:] = False
        self.owed[:] = 0
        self.tokens = 0


def _batches(rows: Iterable[tuple], most_bytes: int = 16_000_000) -> Iterator[pa.RecordBatch]:
    """Rows of ``(doc_id, start, length, doc_tokens, sequence_id, offset, queue, ids)`` in Arrow batches."""
    types = [pa.int64()] * 6 + [pa.int32(), pa.binary()]
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 80 + len(row[-1])
        if size > most_bytes:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held, strict=True), types, strict=True)], NAMES)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held, strict=True), types, strict=True)], NAMES)


def _numbered(sequences: Iterable[list[tuple]], step: int) -> Iterator[tuple]:
    """Pieces with a sequence id that no other task or step gives."""
    first = (2 * TaskContext.get().partitionId() + step) << 32
    for number, pieces in enumerate(sequences):
        for doc_id, start, length, doc_tokens, offset, queue, ids in pieces:
            yield doc_id, start, length, doc_tokens, None if offset is None else first + number, offset, queue, ids


def source_shares(docs: DataFrame, targets: dict[str, float] | None) -> np.ndarray:
    """Each queue's share of a window: the sources' target weights, or their shares of all text."""
    shares = np.zeros(QUEUES)
    if targets:
        spark = docs.sparkSession
        weighted = spark.createDataFrame([(k, float(v)) for k, v in targets.items()], "source string, size double")
        weighted = weighted.select(_queue().alias("queue"), "size")
    else:
        weighted = docs.select(_queue().alias("queue"), (1 + F.coalesce(F.octet_length("text"), F.lit(0))).alias("size"))
    for queue, size in weighted.groupBy("queue").agg(F.sum("size")).collect():
        shares[queue] = size
    return shares / max(shares.sum(), 1e-9)


def _queue():
    return F.pmod(F.xxhash64(F.coalesce("source", F.lit(""))), F.lit(QUEUES)).cast("int")


def pack(
    docs: DataFrame,
    tokenizer_file: str,
    targets: dict[str, float] | None = None,
    window: int = 1024,
    grain: int = 256,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    held_tokens: int = 8_000_000,
) -> DataFrame:
    """All of ``docs`` as pieces of sequences of at most ``window`` tokens.

    Returns ``doc_id, start, length, doc_tokens, sequence_id, offset, ids``:
    ``length`` tokens of a document from its token ``start`` lie in a sequence
    from ``offset`` on. ``ids`` holds them as little-endian unsigned 32-bit
    integers. Each document ends with ``end_id``; each of its tokens lies in
    one piece.

    ``targets`` gives sources their weights in the mix; by default each
    window mirrors the whole corpus. Sources share 1024 queues by hash. Each
    task tokenizes its documents and fills windows until a source that is owed
    a window runs dry. Documents left over are shuffled with the owed amounts
    and packed in random order in a second step, where all of them are placed. The last tokens
    of a task form sequences whose lengths are powers of two, so nothing is
    padded.

    A null or empty text is its end token alone. Null ids and sources are kept
    as they are, repeated rows are packed as often as they occur, and other
    columns are not read. An empty table gives no pieces.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(source_col).cast("string").alias("source"),
                       F.col(text_col).alias("text"))
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())
    shares = source_shares(docs, targets)
    end = np.array([end_id], "<u4").tobytes()

    def first_step(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, windows = _encoder(spec.value), Windows(shares, window, grain)

        def sequences() -> Iterator[list[tuple]]:
            for batch in batches:
                for doc_id, queue, text in zip(*[column.to_pylist() for column in batch.columns], strict=True):
                    ids = encoder.encode(text or "") + end
                    windows.add(queue, doc_id, 0, ids, len(ids) // 4)
                    if windows.tokens >= held_tokens:
                        while windows.tokens >= held_tokens // 2 and not windows.starved():
                            yield windows.fill(window)
                        if windows.tokens >= held_tokens // 2:
                            yield list(windows.rest())
            while windows.tokens >= window and not windows.starved():
                yield windows.fill(window)
            yield list(windows.rest())

        yield from _batches(_numbered(sequences(), 0))

    def second_step(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = Windows(shares, window, grain)

        def sequences() -> Iterator[list[tuple]]:
            for batch in batches:
                for doc_id, start, doc_tokens, queue, ids in zip(
                    *[batch.column(name).to_pylist() for name in ("doc_id", "start", "doc_tokens", "queue", "ids")], strict=True
                ):
                    if queue < 0:
                        windows.owed += np.frombuffer(ids)
                        continue
                    windows.add(queue, doc_id, start, ids, doc_tokens)
                    while windows.tokens >= held_tokens:
                        yield windows.fill(window)
            while windows.tokens >= window:
                yield windows.fill(window)
            while windows.tokens:
                yield windows.fill(1 << (windows.tokens.bit_length() - 1))

        yield from _batches(_numbered(sequences(), 1))

    packed = stored(docs.select("doc_id", _queue().alias("queue"), "text").mapInArrow(first_step, PIECES), "packed")
    left = packed.where("sequence_id is null")
    spread = F.xxhash64("doc_id", "start", F.when(F.col("queue") < 0, F.col("ids")))
    # In random order the held tokens are of all sources; the owed amounts (queue -1) come first.
    mixed = left.repartition(spread).sortWithinPartitions(F.col("queue") >= 0, F.xxhash64("start", "doc_id", "ids"))
    placed = mixed.mapInArrow(second_step, PIECES)
    return packed.where("sequence_id is not null").unionByName(placed).drop("queue")


_ENCODERS: dict[int, TokenIds] = {}


def _encoder(spec: str) -> TokenIds:
    """The worker process's encoder for a tokenizer file, kept between tasks."""
    key = hash(spec)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = TokenIds(spec)
    return _ENCODERS[key]

"""Documents packed into training sequences of a fixed number of tokens.

Only documents longer than a sequence are cut: into full pieces, the first of
which may be shorter.  Pieces are packed by best fit, longest first.  A local
search then moves pieces between sequences that are not full: it moves one, or
exchanges one for one or two for one, whenever that makes the fuller sequence
fuller still, until sequences run empty.

Lengths alone decide, so the texts stay where they are and only a short row for
each piece is shuffled.  Pieces are dealt over tasks with at least
``TASK_PIECES`` each; a task leaves one sequence partly filled at most, beside
what its pieces do not allow to fill.

A missing or empty text is one end token.  Rows that repeat an id are documents
of their own.  An empty table gives an empty result.  Other columns are not
read.
"""

from __future__ import annotations

import base64
import heapq
import os
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

LENGTH = 1024
END = 2
TASK_PIECES = 100_000
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = "<|endoftext|>"
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


@cache
def encoder(folder: str):
    """The byte-level vocabulary of 50,257 ids in the given folder; it encodes as that of byte_bpe_50k.json."""
    import tiktoken  # only packing needs it

    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={SPECIAL: len(ranks)})


def pack_documents(docs: DataFrame, length: int = LENGTH, tokenizers: str | None = None) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id and offset.

    ``tokenizers`` is the folder with the vocabulary on every executor, or
    TOKENIZER_DIR there.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    pieces = texts.mapInArrow(partial(_cut, length=length, tokenizers=tokenizers), PIECES)
    pieces = pieces.checkpoint()
    tasks = max(1, pieces.count() // TASK_PIECES)
    dealt = pieces.withColumn("task", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(tasks)).cast("int")).repartitionById(tasks, "task")
    return dealt.mapInArrow(partial(_pack, length=length), f"{PIECES}, sequence_id long, offset long")


def _cut(batches: Iterator[pa.RecordBatch], length: int, tokenizers: str | None) -> Iterator[pa.RecordBatch]:
    """Tokens of every document, cut where they do not fit; only lengths and checksums go on."""
    encode = encoder(tokenizers or os.environ["TOKENIZER_DIR"])
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
            text = text or ""
            ids = encode.encode(text, allowed_special="all") if SPECIAL in text else encode.encode_ordinary(text)
            ids.append(END)
            data = np.array(ids, "<u4").tobytes()
            start, piece = 0, 0
            stop = (len(ids) - 1) % length + 1
            while start < len(ids):
                rows.append((doc_id, piece, start, stop - start, zlib.crc32(data[4 * start : 4 * stop])))
                start, stop, piece = stop, stop + length, piece + 1
        columns = list(zip(*rows, strict=True)) or [()] * 5
        kinds = pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["doc_id", "piece", "start", "length", "ids_crc32"])


def _pack(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    rows = [b for b in batches if b.num_rows]
    if not rows:
        return
    table = pa.Table.from_batches(rows)
    bins = improve(best_fit(table["length"].to_pylist(), length), table["length"].to_numpy(), length)
    sequence, offset, lengths = np.zeros(len(table), np.int64), np.zeros(len(table), np.int64), table["length"].to_numpy()
    for k, members in enumerate(bins):
        sequence[members] = k
        offset[members] = np.cumsum(lengths[members]) - lengths[members]
    first = table["task"][0].as_py() << 40
    out = table.drop_columns("task").append_column("sequence_id", pa.array(sequence + first)).append_column("offset", pa.array(offset))
    yield from out.to_batches()


def best_fit(lengths: list[int], length: int) -> list[list[int]]:
    """Pieces by bin: longest first, each into the fullest bin that has room."""
    open_bins: dict[int, list[int]] = defaultdict(list)
    rooms: list[int] = []  # sorted, each once
    bins: list[list[int]] = []
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        at = bisect_left(rooms, lengths[i])
        if at == len(rooms):
            bins.append([i])
            k, room = len(bins) - 1, length
        else:
            room = rooms[at]
            k = open_bins[room].pop()
            bins[k].append(i)
            if not open_bins[room]:
                rooms.pop(at)
        room -= lengths[i]
        if room:
            if not open_bins[room]:
                insort(rooms, room)
            open_bins[room].append(k)
    return bins


def improve(bins: list[list[int]], lengths: np.ndarray, length: int) -> list[list[int]]:
    """Empty bins by moves and exchanges that raise the sum of squared fills.

    The emptiest bin gives.  Each of its pieces moves to a bin with room for it;
    failing that, it takes the place of one or two smaller pieces of another bin
    that is thereby filled further.  The giver keeps what comes back, so it gets
    emptier with each step, and a bin that no step helps is left as it is.
    """
    size = [int(lengths[b].sum()) for b in bins]
    heap = [(s, k) for k, s in enumerate(size) if s < length]
    heapq.heapify(heap)
    with_room = sorted((length - s, k) for s, k in heap)
    while len(heap) > 1:
        full, giver = heapq.heappop(heap)
        at = bisect_left(with_room, (length - full, giver))
        with_room.pop(at)
        if sum(room for room, _ in with_room) < full:
            break  # what is left can't take this bin's pieces
        moved = True
        while moved and bins[giver]:
            moved = False
            for piece in sorted(bins[giver], key=lambda i: -lengths[i]):
                step = _step(int(lengths[piece]), bins, lengths, with_room)
                if step:
                    taker, back = step
                    with_room.pop(bisect_left(with_room, (length - size[taker], taker)))
                    bins[giver].remove(piece)
                    bins[giver] += back
                    bins[taker] = [i for i in bins[taker] if i not in back] + [piece]
                    size[taker] += int(lengths[piece]) - sum(int(lengths[i]) for i in back)
                    if size[taker] < length:
                        insort(with_room, (length - size[taker], taker))
                    moved = True
                    break
        heap = [(length - room, k) for room, k in with_room]
        heapq.heapify(heap)
        if bins[giver]:
            break
    return [b for b in bins if b]


def _step(piece: int, bins: list[list[int]], lengths: np.ndarray, with_room: list[tuple[int, int]]) -> tuple[int, list[int]] | None:
    """Where a piece of this length can go, and what comes back for it."""
    at = bisect_left(with_room, (piece, -1))
    if at < len(with_room):
        return with_room[at][1], []
    for room, k in reversed(with_room):
        parts = sorted((int(lengths[i]), i) for i in bins[k])
        for a, i in parts:
            if piece - room <= a < piece:
                return k, [i]
        for x, (a, i) in enumerate(parts):
            for c, j in parts[x + 1 :]:
                if piece - room <= a + c < piece:
                    return k, [i, j]
    return None

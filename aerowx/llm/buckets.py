"""Documents dealt over buckets, and packed keys traded between them.

Several corpus operators ask the same kind of question: where else in the
corpus does this piece of text occur?  A row for every position of every text
would cost many times the corpus, so documents are dealt once over buckets (a
bucket is one shuffle partition), each bucket packs its sorted keys into one
binary value per key range, and the range that owns a key answers every bucket
that sent it.  All of it is one Spark plan: the shuffled documents are reused
by every step, and a lost executor only repeats its own tasks.

A bucket and a key range are each held by one task.  Their number follows the
size of the corpus, so neither grows with it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

PARCEL = "target int, source int, data binary"
PARCEL_ARROW = pa.schema([("target", pa.int32()), ("source", pa.int32()), ("data", pa.binary())])
#: Bytes of text that one bucket should hold.
BUCKET_BYTES = 24 << 20
#: Stands for a missing document id: it sorts before every other.
NO_ID = np.iinfo(np.int64).min


def bucket_count(docs: DataFrame, text: str = "text") -> int:
    """Buckets for these documents: the session's shuffle partitions, or more where texts need them."""
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // BUCKET_BYTES))


def deal(docs: DataFrame, count: int, carry: tuple[str, ...] = ()) -> DataFrame:
    """Columns doc_id, text, digest and bucket; copies of a text spread over the buckets by their ids.

    The columns named in ``carry`` go along in a struct, ``rest``.
    """
    body = F.coalesce("text", F.lit(""))
    rest = [F.struct(*carry).alias("rest")] if carry else []
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), body.alias("text"), digest("text").alias("digest"), *rest)
    return rows.withColumn("bucket", _slot(F.xxhash64("doc_id", "digest"), count)).repartitionById(count, "bucket")


def digest(text: str) -> Column:
    """Hash of a text column; a missing text counts as empty."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def _slot(hashed: Column, count: int) -> Column:
    return F.pmod(hashed, F.lit(count)).cast("int")


class Texts:
    """The documents of one bucket, ordered by id and digest, as one byte array with a line break after each text."""

    def __init__(self, table: pa.Table):
        ids = pc.fill_null(table["doc_id"], int(NO_ID)).to_numpy()
        digests = table["digest"].to_numpy()
        order = np.lexsort((digests, ids))
        self.digests = digests[order]
        self.ids, self.rest = ids[order], table["rest"].take(pa.array(order)) if "rest" in table.column_names else None
        texts = table["text"].cast(pa.binary()).to_pylist()
        parts = [texts[i] for i in order]
        lengths = np.fromiter(map(len, parts), np.int64, len(parts))
        self.ends = np.cumsum(lengths + 1) - 1
        self.starts = self.ends - lengths
        self.data = np.frombuffer(b"\n".join([*parts, b""]), np.uint8)

    def __len__(self) -> int:
        return len(self.ids)

    def id_column(self) -> pa.Array:
        return pa.array(self.ids, pa.int64(), mask=self.ids == NO_ID)


def whole(step: Callable[[pa.Table], Iterator[pa.RecordBatch | pa.Table]]) -> Callable:
    """mapInArrow function that hands a task all of its rows at once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [b for b in batches if b.num_rows]
        if rows:
            for out in step(pa.Table.from_batches(rows)):
                yield from out.to_batches() if isinstance(out, pa.Table) else [out]

    return run


def send(dealt: DataFrame, step: Callable, count: int) -> DataFrame:
    """Run ``step`` (a table of rows in, parcels out) in every task and take each parcel to its target."""
    return dealt.mapInArrow(whole(step), PARCEL).repartitionById(count, "target")


def visit(dealt: DataFrame, parcels: DataFrame, step: Callable, schema: str) -> DataFrame:
    """Run ``step(texts, parcels)`` once for every bucket of documents with the parcels sent to it."""

    def run(texts: pa.Table, sent: pa.Table) -> pa.Table:
        return step(texts, sent)

    return dealt.groupBy("bucket").cogroup(parcels.groupBy("target")).applyInArrow(run, schema)


def parcels(rows: list[tuple[int, int, bytes]]) -> pa.Table:
    """Rows of (target, source, data) as an Arrow table."""
    return pa.Table.from_pydict({name: [r[i] for r in rows] for i, name in enumerate(PARCEL_ARROW.names)}, schema=PARCEL_ARROW)


def pack(*arrays: np.ndarray) -> bytes:
    """Arrays as one binary value; ``unpack`` needs their dtypes."""
    sizes = np.array([len(a) for a in arrays], np.int64)
    return b"".join([sizes.tobytes(), *(np.ascontiguousarray(a).tobytes() for a in arrays)])


def unpack(data: bytes, *dtypes: type) -> list[np.ndarray]:
    sizes, at, out = np.frombuffer(data, np.int64, len(dtypes)), 8 * len(dtypes), []
    for size, dtype in zip(sizes, dtypes, strict=True):
        out.append(np.frombuffer(data, dtype, size, at))
        at += out[-1].nbytes
    return out


def owner(keys: np.ndarray, count: int) -> np.ndarray:
    """The key range that owns each unsigned 64-bit key; ranges follow the order of the keys."""
    return ((keys >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)).astype(np.int64)


def cuts(sorted_keys: np.ndarray, count: int) -> np.ndarray:
    """Where each key range begins and ends in sorted keys."""
    return np.searchsorted(owner(sorted_keys, count), np.arange(count + 1))


def lookup(rows: DataFrame, most: int = 1_000_000) -> DataFrame:
    """Short rows for a join: sent to every executor if there are at most ``most`` of them, else shuffled."""
    rows = rows.checkpoint()
    return F.broadcast(rows) if rows.count() <= most else rows

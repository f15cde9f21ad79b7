"""Blocks of documents that exchange keys.

A question such as "which other documents hold this key?" is asked once per
block of documents, not once per document: each block sends its distinct keys
to hash buckets, a bucket compares the keys of all blocks, and the answer goes
back to the blocks.  A key that every document holds is thus sent once per
block, and the texts are shuffled once and read again by later steps.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Documents per block.  A task holds one block at a time.
BLOCK_DOCUMENTS = 1000

KEYS_SCHEMA = "bucket long, block long, keys binary, documents binary"


def in_blocks(docs: DataFrame, *more: str, block_documents: int | None = None) -> tuple[DataFrame, int]:
    """``doc_id``, ``text``, ``more`` columns and a hash ``block``, and the number of blocks.

    The number grows with the table, so blocks keep their size.
    """
    count = max(16, -(-docs.count() // (block_documents or BLOCK_DOCUMENTS)))
    block = F.pmod(F.xxhash64("doc_id"), F.lit(count))
    return docs.select("doc_id", "text", *more, block.alias("block")), count


def to_buckets(block: int, keys: np.ndarray, documents: np.ndarray | None, buckets: int) -> pa.Table:
    """Rows that carry sorted distinct ``keys`` of a block to their buckets."""
    bucket = (keys % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    keys, bucket = keys[order], bucket[order]
    documents = None if documents is None else documents[order]
    found, first = np.unique(bucket, return_index=True)
    cuts = [*first.tolist(), len(keys)]
    return pa.table({
        "bucket": pa.array(found, pa.int64()),
        "block": pa.array(np.full(len(found), block), pa.int64()),
        "keys": pa.array([keys[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()),
        "documents": pa.array([None if documents is None else documents[a:b].tobytes()
                               for a, b in zip(cuts, cuts[1:])], pa.binary()),
    })


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=kind)


def _compare(table: pa.Table) -> pa.Table:
    """Keys of one bucket that several blocks hold, sent back to each of them
    with the smallest document that holds the key."""
    blobs = table["keys"].to_pylist()
    keys = np.frombuffer(b"".join(blobs), dtype=np.uint64)
    block = np.repeat(np.arange(len(blobs)), [len(x) // 8 for x in blobs])
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    first = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]]) if len(keys) else np.zeros(0, np.int64)
    size = np.diff(np.r_[first, len(keys)])
    shared = np.repeat(size > 1, size)
    with_documents = table["documents"].null_count == 0
    if with_documents:
        smallest = np.minimum.reduceat(_joined(table["documents"], np.int64)[order], first)
        smallest = np.repeat(smallest, size)[shared]
    order, ordered = order[shared], ordered[shared]
    back = np.argsort(block[order], kind="stable")
    ordered, origin = ordered[back], block[order][back]
    found, first = np.unique(origin, return_index=True)
    cuts = [*first.tolist(), len(ordered)]
    documents = smallest[back] if with_documents else None
    return pa.table({
        "block": table["block"].combine_chunks().take(pa.array(found)),
        "keys": pa.array([ordered[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()),
        "documents": pa.array([None if documents is None else documents[a:b].tobytes()
                               for a, b in zip(cuts, cuts[1:])], pa.binary()),
    })


def shared_keys(sent: DataFrame) -> DataFrame:
    """Of rows from ``to_buckets``: per block, the keys other blocks hold too."""
    return sent.groupBy("bucket").applyInArrow(
        _compare, "block long, keys binary, documents binary")


def received(answers: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys, and their smallest documents if sent, from ``shared_keys`` rows."""
    keys = _joined(answers["keys"], np.uint64)
    order = np.argsort(keys)
    documents = (_joined(answers["documents"], np.int64)[order]
                 if answers["documents"].null_count == 0 else np.zeros(0, np.int64))
    return keys[order], documents


def is_in(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Which ``values`` occur in the sorted array ``ordered``."""
    if not len(ordered):
        return np.zeros(len(values), dtype=bool)
    at = np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)
    return ordered[at] == values


def per_block(texts: DataFrame, work: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
    return texts.groupBy("block").applyInArrow(work, schema)


def per_block_with(texts: DataFrame, answers: DataFrame,
                   work: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    return texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(work, schema)

"""Packing of tokenised documents into training sequences.

Documents become pieces of at most one sequence length. Partitions first pack
their own pieces by best fit and emit every nearly full sequence; the underfull
ones travel on as single items, are merged in fewer partitions and packed again,
until one partition is left or merging no longer helps. A sequence holds at most
one piece for each token, so the list of pieces it carries is bounded."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .stored import stored

#: How the byte-pair vocabulary splits a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Id that ends every document.
END_ID = 0
#: Items that a task packs together, and unused tokens of a nearly full sequence.
POOL, SLACK = 200_000, 8

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
BIN = "filled int, members array<struct<doc_id: long, piece: int, start: long, length: long, ids_crc32: long>>"


@lru_cache(maxsize=1)
def _encoder(path: str):
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def token_pieces(docs: DataFrame, ranks_path: str, size: int) -> DataFrame:
    """doc_id, piece, start, length, ids_crc32 for every piece of every document.

    A document is its ids followed by the end id (a null text has that id
    alone). Only documents above ``size`` ids are cut, into pieces of ``size``;
    what is left over goes to the first piece."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(ranks_path).encode_to_numpy
        for batch in batches:
            out = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = np.append(encode(text.as_py() or "", disallowed_special=()), END_ID).astype("<u4")
                first = (len(ids) - 1) % size + 1
                cuts = [0, *range(first, len(ids) + 1, size)]
                out += [(doc_id, k, a, b - a, crc32(ids[a:b].tobytes()))
                        for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            columns = list(zip(*out, strict=True)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(columns, (pa.int64(), pa.int32(), *[pa.int64()] * 3),
                                                strict=True)],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


def best_fit(lengths: np.ndarray, size: int) -> list[list[int]]:
    """Best fit, longest item first: each item goes to the sequence that it
    leaves with the least room. Sequences are kept by the room they have, and one
    bit for each room that occurs finds the smallest that suffices."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(size + 1)]
    rooms = 0
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
            bins[at].append(item)
        else:
            room, at = size, len(bins)
            bins.append([item])
        if room > length:
            by_room[room - length].append(at)
            rooms |= 1 << (room - length)
    return bins


def _pack_partitions(items: DataFrame, size: int) -> DataFrame:
    """Best fit over the items of each partition, ``POOL`` at a time."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed(pool: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(pool).combine_chunks()
            bins = best_fit(table["filled"].to_numpy(), size)
            order = pa.array(np.fromiter((x for b in bins for x in b), "i8"))
            members = table["members"].combine_chunks().take(order)
            edges = members.offsets.to_numpy() - members.offsets[0].as_py()
            ends = edges[np.cumsum([0, *map(len, bins)])]
            filled = np.add.reduceat(table["filled"].to_numpy()[order.to_numpy()],
                                     np.cumsum([0, *map(len, bins[:-1])]))
            merged = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), members.flatten())
            whole = pa.RecordBatch.from_arrays([pa.array(filled, pa.int32()), merged],
                                               ["filled", "members"])
            for at in range(0, len(whole), 10_000):
                yield whole.slice(at, 10_000)

        pool, rows = [], 0
        for batch in batches:
            pool.append(batch)
            rows += len(batch)
            if rows >= POOL:
                yield from packed(pool)
                pool, rows = [], 0
        if rows:
            yield from packed(pool)

    return items.mapInArrow(pack, BIN)


def pack_pieces(pieces: DataFrame, size: int) -> DataFrame:
    """``pieces`` with sequence_id and offset: no sequence above ``size`` ids,
    no gap between its pieces, as few sequences as best fit finds. Each round is
    written before the next reads it, so a lost executor changes nothing."""
    members = F.array(F.struct("doc_id", "piece", "start", "length", "ids_crc32"))
    items = pieces.select(F.col("length").cast("int").alias("filled"), members.alias("members"))
    done, before = [], None
    while True:
        packed = stored(_pack_partitions(items, size), "sequences")
        done.append(packed.where(F.col("filled") >= size - SLACK))
        under = packed.where(F.col("filled") < size - SLACK)
        left = under.count()
        if left <= 1 or before is not None and (left > 0.99 * before or last):
            done.append(under)
            break
        parts = -(-left // POOL)
        last, before = parts == 1, left
        items = under.repartition(parts)
    sequences = done[0]
    for more in done[1:]:
        sequences = sequences.unionByName(more)
    numbered = sequences.select(F.monotonically_increasing_id().alias("sequence_id"), "members")
    spread = numbered.select("sequence_id", "members", F.posexplode("members").alias("at", "m"))
    offset = F.aggregate(F.slice("members", F.lit(1), F.col("at")), F.lit(0).cast("long"),
                         lambda total, m: total + m["length"])
    return spread.select("m.*", "sequence_id", offset.alias("offset"))


def pack_documents(docs: DataFrame, ranks_path: str | None = None, size: int = 2048) -> DataFrame:
    """Pack all ``docs`` (doc_id, text) into sequences of at most ``size`` ids.

    One row per piece: doc_id, piece, start, length, ids_crc32 (of the ids as
    little-endian 32-bit numbers), sequence_id, offset. ``ranks_path`` names the
    vocabulary as token ranks, by default ``byte_bpe_50k.tiktoken`` in the folder
    TOKENIZER_DIR. Repeated rows and null ids are packed like any other; an
    empty table gives an empty result."""
    ranks_path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack_pieces(token_pieces(docs, ranks_path, size), size)

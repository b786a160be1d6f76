"""Tokenize documents and keep the ids in compact binary files.

The ids are coded with one canonical Huffman code of limited length, made from
the counts of all ids.  A file is a Parquet table of blocks in ascending doc_id
order; a block holds the coded ids of some documents and the bit offset of every
LANE_IDS-th id, from which it is decoded with table lookups, all lanes at once
and independently of other blocks.  The code's lengths lie beside the blocks.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator
from hashlib import sha256 as hash_of
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pushyield.llm.batches import with_results
from pushyield.llm.segments import SegmentCodes, ragged, remembered
from pushyield.session import stored
from pushyield.llm.words import word_borders

#: Ids between two bit offsets, ids of a block, and the longest code (more only for more than 65,536 different ids).
LANE_IDS, BLOCK_IDS, CODE_BITS = 128, 1 << 16, 16

_KIND = np.full(256, 3, np.uint8)  # 0: unsafe to split beside, 1: letter, 2: digit, 3: other visible ASCII
_KIND[97:123] = _KIND[65:91] = 1
_KIND[48:58] = 2
_KIND[:33] = _KIND[127:] = _KIND[[ord("'"), ord("<")]] = 0


def visible_segments(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text with plain words in lower case, starts and ends of its segments, and the first segment of each row.

    For tokenizers that lower the case, drop white space and never join
    letters, digits and other characters.  Words of ASCII and Latin-1 letters
    are cut between the three kinds; words with an apostrophe, a `<` or other
    characters stay whole, since contractions, special tokens and combining
    marks reach over such borders.
    """
    start, end, first = word_borders(data, offsets)
    kind = _KIND[data]
    after = np.zeros(len(data), bool)
    after[1:] = data[:-1] == 0xC3
    latin = after & (data >= 0x80) & (data <= 0xBF) & (data != 0x97) & (data != 0xB7)
    kind[latin] = 1
    kind[np.flatnonzero(latin) - 1] = 1
    unsafe = np.concatenate([[0], np.cumsum(kind == 0)])
    whole = unsafe[end] > unsafe[start]
    lower = data + np.where(((data >= 65) & (data <= 90)) | (latin & (data <= 0x9E)), 32, 0).astype(np.uint8)
    cut = np.zeros(len(data), bool)
    cut[1:] = kind[1:] != kind[:-1]
    keep = ragged(start[whole], (end - start)[whole])
    cut[keep], lower[keep] = False, data[keep]
    cut[data <= 32] = False
    cut[start] = True
    starts = np.flatnonzero(cut)
    last = end[np.searchsorted(start, starts, "right") - 1] if len(starts) else starts
    return lower, starts, np.minimum(np.append(starts[1:], len(data))[:len(starts)], last), np.searchsorted(starts, offsets)


def code_lengths(counts: np.ndarray, limit: int) -> np.ndarray:
    """Lengths of the best prefix code with at most `limit` bits for positive counts, by merging packages."""
    if len(counts) < 2:
        return np.ones(len(counts), np.int64)
    order = np.argsort(counts, kind="stable")
    leaves = counts[order].astype(float)
    packages, levels = np.zeros(0), []
    for _ in range(limit):
        both = np.concatenate([leaves, packages])
        rank = np.argsort(both, kind="stable")
        levels.append(np.cumsum(rank < len(leaves)))
        both = both[rank]
        packages = both[:len(both) // 2 * 2].reshape(-1, 2).sum(axis=1)
    lengths, taken = np.zeros(len(counts), np.int64), 2 * len(counts) - 2
    for level in reversed(levels):
        own = level[taken - 1] if taken else 0
        lengths[order[:own]] += 1
        taken = 2 * (taken - own)
    return lengths


class CanonicalCode:
    """Codes by id, and the table that gives id and length for every next `limit` bits."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray) -> None:
        order = np.lexsort((ids, lengths))
        ids, lengths = ids[order], lengths[order]
        self.limit = int(lengths.max(initial=1))
        spans = 1 << (self.limit - lengths)
        size = int(ids.max(initial=0)) + 1
        self.codes, self.lengths = np.zeros(size, np.uint32), np.zeros(size, np.uint8)
        self.codes[ids] = (np.cumsum(spans) - spans) >> (self.limit - lengths)
        self.lengths[ids] = lengths
        # a single id leaves half of the table unused
        self.next_id = np.resize(np.repeat(ids, spans), 1 << self.limit).astype(np.uint32)
        self.next_length = np.resize(np.repeat(lengths, spans), 1 << self.limit).astype(np.int64)

    def encode(self, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Bytes of all rows, each from a new byte on; bytes of each row; each id's bit offset within its row."""
        lengths = self.lengths[ids].astype(np.int64)
        bits = np.concatenate([[0], np.cumsum(lengths)])
        bounds = np.concatenate([[0], np.cumsum(counts)])
        size = (bits[bounds[1:]] - bits[bounds[:-1]] + 7) // 8
        within = bits[:-1] - np.repeat(bits[bounds[:-1]], counts)
        at = within + np.repeat(8 * (np.cumsum(size) - size), counts)
        # a code reaches over so many bytes at most; codes share no bit, so adding them sets the bits of all
        reach = (self.limit + 14) // 8
        placed, first = self.codes[ids].astype(np.int64) << (8 * reach - lengths - (at & 7)), at >> 3
        data = sum(np.bincount(first + k, (placed >> 8 * (reach - 1 - k)) & 255, size.sum() + reach) for k in range(reach))
        return data[:size.sum()].astype(np.uint8), size, within

    def decode(self, data: bytes, offsets: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Ids of all lanes end to end, from the bit offset and number of ids of each lane."""
        wide = np.ndarray(len(data) + 1, ">u4", data + bytes(4), strides=(1,))
        order = np.argsort(-counts, kind="stable")
        at, place = offsets[order].copy(), (np.cumsum(counts) - counts)[order]
        ids, open_lanes = np.zeros(counts.sum(), np.uint32), np.searchsorted(-counts[order], -np.arange(counts.max(initial=0)), "left")
        for step, lanes in enumerate(open_lanes):
            now = at[:lanes]
            bits = (wide[now >> 3].astype(np.int64) >> (32 - self.limit - (now & 7))) & ((1 << self.limit) - 1)
            ids[place[:lanes] + step] = self.next_id[bits]
            at[:lanes] += self.next_length[bits]
        return ids


def tokenize(documents: DataFrame, vocabulary: str, end_id: int) -> DataFrame:
    """doc_id and ids (little-endian, two bytes each where the vocabulary allows it, otherwise four) with end_id last."""
    with open(vocabulary, encoding="utf-8") as file:
        definition = file.read()
    from tokenizers import Tokenizer
    width = "<u2" if max(Tokenizer.from_str(definition).get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"
    key = hash_of(definition.encode()).digest()

    def segment_codes() -> SegmentCodes:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(definition)

        def encode_segments(segments: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
            found = [x.ids for x in tokenizer.encode_batch_fast([s.decode() for s in segments], add_special_tokens=False)]
            return np.fromiter(chain.from_iterable(found), np.int32), np.array([len(ids) for ids in found], np.int64)

        return SegmentCodes(encode_segments)

    def encode(part: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
        lower, start, end, first = visible_segments(data, offsets)
        ids, lengths = remembered(key, segment_codes).lookup(lower, start, end)
        bounds = np.concatenate([[0], np.cumsum(lengths)])[first]
        return [pa.array([ids[a:b].astype(width).tobytes() + last for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())]

    last = np.array([end_id], width).tobytes()
    return with_results(documents, "text", ["doc_id"], f"{'short_ids' if width == '<u2' else 'ids'} binary", encode)


def write_token_files(documents: DataFrame, folder: str, vocabulary: str, end_id: int = 2) -> None:
    """Tokenize whole texts (null: empty), end each with end_id and write them to folder in ascending doc_id order."""
    spark = documents.sparkSession
    tokens = stored(tokenize(documents, vocabulary, end_id), "tokens", "zstd")
    column = tokens.columns[1]
    width = "<u2" if column == "short_ids" else "<u4"

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for batch in batches:
            found = np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), width))
            if len(found) > len(counts):
                counts = np.pad(counts, (0, len(found) - len(counts)))
            counts[:len(found)] += found
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(counts[some])], names=["id", "n"])

    # one row for each id of the vocabulary
    counts = tokens.select(column).mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas().sort_values("id")
    ids = counts["id"].to_numpy(np.int64)
    lengths = code_lengths(counts["n"].to_numpy(), max(CODE_BITS, int(len(ids) - 1).bit_length() if len(ids) else 0))
    code = CanonicalCode(ids, lengths)
    spark.createDataFrame([(int(i), int(n)) for i, n in zip(ids, lengths)], "id long, bits int").write.parquet(os.path.join(folder, "code"))
    files = int(spark.conf.get("spark.sql.shuffle.partitions"))
    quantiles = tokens.agg(F.percentile_approx("doc_id", [k / files for k in range(1, files)] or [0.5], 10 * files)).first()[0]
    borders = np.unique(np.array(quantiles or [], np.int64))

    def compress(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _by_size(batch, column):
                rows = [np.frombuffer(x.as_buffer(), width) for x in part.column(column)]
                sizes = np.array([len(x) for x in rows])
                data, size, within = code.encode(np.concatenate(rows), sizes)
                ends, raw, first = np.cumsum(size), data.tobytes(), np.cumsum(sizes) - sizes
                doc_ids = part.column("doc_id")
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.searchsorted(borders, doc_ids.to_numpy(), "left").astype(np.int32)), doc_ids, pa.array(sizes),
                    pa.array([raw[b - n:b] for n, b in zip(size, ends)], pa.binary()),
                    pa.array([within[a:a + n:LANE_IDS] for a, n in zip(first, sizes)], pa.list_(pa.int64()))],
                    names=["file", "doc_id", "n_tokens", "data", "lanes"])

    coded = tokens.mapInArrow(compress, "file int, doc_id long, n_tokens long, data binary, lanes array<long>")
    ordered = coded.repartitionById(files, F.col("file")).sortWithinPartitions("doc_id")
    blocks = ordered.mapInArrow(_blocks, "file int, block int, doc_ids array<long>, n_tokens array<long>, data binary, lanes array<long>")
    blocks.write.parquet(os.path.join(folder, "blocks"))


def _by_size(batch: pa.RecordBatch, column: str, most: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    sizes = np.cumsum(pa.compute.binary_length(batch.column(column)).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(batch):
        last = max(first + 1, int(np.searchsorted(sizes, (sizes[first - 1] if first else 0) + most, "right")))
        yield batch.slice(first, last - first)
        first = last


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the documents of one file into blocks of about BLOCK_IDS ids."""
    rows: list[tuple] = []
    number = total = 0

    def block() -> pa.RecordBatch:
        files, doc_ids, sizes, data, lanes = zip(*rows)
        ahead = np.cumsum([0, *map(len, data[:-1])]) * 8
        values = [files[:1], [number], [doc_ids], [sizes], [b"".join(data)], [np.concatenate([np.array(x) + a for x, a in zip(lanes, ahead)])]]
        kinds = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.list_(pa.int64())]
        return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(values, kinds)], names=["file", "block", "doc_ids", "n_tokens", "data", "lanes"])

    for batch in batches:
        for row in zip(*[column.to_pylist() for column in batch.columns]):
            rows.append(row)
            total += row[2]
            if total >= BLOCK_IDS:
                yield block()
                rows, number, total = [], number + 1, 0
    if rows:
        yield block()


def read_token_files(spark: SparkSession, folder: str, with_ids: bool = True) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens, ids_crc32 and, if asked for, ids of every document in the files.

    ids_crc32 is the CRC-32 of the ids as little-endian 32-bit numbers.
    """
    table = spark.read.parquet(os.path.join(folder, "code")).toPandas()
    code = CanonicalCode(table["id"].to_numpy(np.int64), table["bits"].to_numpy(np.int64))
    blocks = spark.read.parquet(os.path.join(folder, "blocks"))

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, number, doc_ids, sizes, data, lanes in zip(*[batch.column(c) for c in ("file", "block", "doc_ids", "n_tokens", "data", "lanes")]):
                sizes = np.array(sizes.as_py(), np.int64)
                lane_count = (sizes + LANE_IDS - 1) // LANE_IDS
                counts = np.full(lane_count.sum(), LANE_IDS)
                counts[np.cumsum(lane_count) - 1] = sizes - (lane_count - 1) * LANE_IDS
                ids = code.decode(data.as_py(), lanes.values.to_numpy(), counts).astype("<u4")
                ends = np.cumsum(sizes)
                own = [ids[b - n:b] for n, b in zip(sizes, ends)]
                yield pa.RecordBatch.from_arrays([
                    pa.array([file.as_py()] * len(own), pa.int32()), pa.array([number.as_py()] * len(own), pa.int32()), doc_ids.values,
                    pa.array(ends - sizes), pa.array(sizes), pa.array([zlib.crc32(x) for x in own], pa.int64()), pa.array(own if with_ids else [None] * len(own), pa.list_(pa.int64()))],
                    names=["file", "block", "doc_id", "ahead", "n_tokens", "ids_crc32", "ids"])

    # starts come from the sizes alone: one row for each file, then one for each block
    sizes = blocks.select("file", "block", F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, x: a + x).alias("n"))
    files, before = [], 0
    for row in sorted(sizes.groupBy("file").agg(F.sum("n").alias("n")).collect()):
        files.append((row["file"], before))
        before += row["n"]
    inside = F.sum("n").over(Window.partitionBy("file").orderBy("block")) - F.col("n")
    starts = sizes.withColumn("inside", inside).join(spark.createDataFrame(files, "file int, before long"), "file").select("file", "block", (F.col("before") + F.col("inside")).alias("base"))
    decoded = blocks.mapInArrow(decode, "file int, block int, doc_id long, ahead long, n_tokens long, ids_crc32 long, ids array<long>")
    return decoded.join(starts, ["file", "block"]).select("doc_id", (F.col("base") + F.col("ahead")).alias("start"), "n_tokens", "ids_crc32", *["ids"] * with_ids)

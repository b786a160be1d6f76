"""SentencePiece encoding by suffix-array matching, and decoding.

The new segments of a batch are joined into one text and indexed by a suffix
array.  Every piece of the vocabulary is looked up there by binary search; its
range of suffixes gives all its occurrences, which are the edges of a graph over
the text.  Sorted by position, the edges are relaxed from left to right.

The model joins pairs by priority (byte-pair encoding), so an edge is taken not
by its score but if its piece can follow the last piece of the text before it:
a pair of pieces can stand side by side if undoing their joins, latest first,
meets no join across their border that would have come earlier.  Exactly one
edge into each position passes, and the result equals that of joining in order.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pushyield.llm.batches import with_results
from pushyield.llm.segments import SegmentCodes, ragged, remembered

#: Compared characters of a suffix; no piece may be longer.
LONGEST = 16
#: Segments that are indexed at once; more take more memory, fewer repeat the search for all pieces.
INDEXED_SEGMENTS = 40_000
NEVER = np.int64(2**40)
_SPACE = "▁"


@dataclass(frozen=True)
class PieceModel:
    """Pieces of a model as tables; rank is the order in which joins happen (-1: a character), left and right undo them."""

    pieces: tuple[str, ...]
    byte_ids: np.ndarray
    rank: np.ndarray
    left: np.ndarray
    right: np.ndarray
    pairs: np.ndarray
    pair_ranks: np.ndarray
    edges: np.ndarray
    space_runs: tuple[tuple[int, int], ...]


def load_pieces(path: str) -> PieceModel:
    """Read a byte-pair model with byte fallback and without text normalization."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    size = model.get_piece_size()
    pieces = tuple(model.id_to_piece(i) for i in range(size))
    byte_ids = np.zeros(256, np.int64)
    for i in range(size):
        if model.is_byte(i):
            byte_ids[int(pieces[i][1:-1], 16)] = i
    normal = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    runs = tuple(sorted((len(pieces[i]), i) for i in normal if not pieces[i].strip(_SPACE)))
    by_text = {pieces[i]: i for i in normal if len(pieces[i]) == 1 or pieces[i].strip(_SPACE)}
    longer = sorted((i for i in by_text.values() if len(pieces[i]) > 1), key=lambda i: -model.get_score(i))
    if max(map(len, by_text)) > LONGEST or any(_SPACE in p[1:] for p in by_text) or any(c not in by_text for p in by_text for c in p):
        raise ValueError(f"{path}: pieces over {LONGEST} characters, with inner spaces or of unknown characters are not supported")
    rank = np.full(size, -1, np.int64)
    rank[longer] = np.arange(len(longer))
    left, right, edges = np.arange(size), np.arange(size), [i for p, i in by_text.items() if len(p) == 1]
    for i in longer:
        parts = list(pieces[i])
        while len(parts) > 2:
            joins = [rank[by_text[x]] if (x := a + b) in by_text else NEVER for a, b in zip(parts, parts[1:])]
            k = int(np.argmin(joins))
            if joins[k] == NEVER:
                break
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
        if len(parts) == 2:
            left[i], right[i] = by_text[parts[0]], by_text[parts[1]]
            edges.append(i)
    joined = {by_text[p[:k]] * size + by_text[p[k:]]: rank[i] for p, i in by_text.items() for k in range(1, len(p)) if p[:k] in by_text and p[k:] in by_text}
    pairs = np.array(sorted(joined), np.int64)
    return PieceModel(pieces, byte_ids, rank, left, right, pairs, np.array([joined[x] for x in pairs.tolist()], np.int64), np.array(sorted(edges)), runs)


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in order of their first LONGEST characters, doubling the compared length each round."""
    rank, length = text.astype(np.int64), 1
    while True:
        later = np.concatenate([rank[length:], np.zeros(min(length, len(rank)), np.int64)])
        keys = rank * (int(rank.max(initial=0)) + 1) + later
        order = np.argsort(keys, kind="stable")
        length *= 2
        if length >= LONGEST:
            return order
        ordered = keys[order]
        rank = np.empty(len(text), np.int64)
        rank[order] = np.concatenate([[1], 1 + np.cumsum(ordered[1:] != ordered[:-1])]) if len(text) else rank


class PieceEncoder:
    """Encodes segments that no piece reaches over; a run of spaces counts as single ones here."""

    def __init__(self, model: PieceModel) -> None:
        self.model, self.size = model, len(model.pieces)
        texts = [model.pieces[i].replace(_SPACE, " ") for i in model.edges]
        self.alphabet = np.unique(np.array([ord(c) for c in set("".join(texts))], np.int64))
        self.lengths = np.array([len(t) for t in texts])
        self.table = np.zeros((len(texts), LONGEST), np.int64)
        for row, text in zip(self.table, texts):
            row[:len(text)] = np.searchsorted(self.alphabet, [ord(c) for c in text]) + 1

    def _range(self, text: np.ndarray, order: np.ndarray, past: bool) -> np.ndarray:
        """For each piece the first suffix not before it, or with past=True the first one after all that begin with it."""
        low, high = np.zeros(len(self.table), np.int64), np.full(len(self.table), len(order))
        while (open_rows := np.flatnonzero(low < high)).size:
            middle = (low[open_rows] + high[open_rows]) // 2
            # order is -1, 0 or 1 by the first character that differs
            state, rows = np.zeros(len(open_rows), np.int64), np.arange(len(open_rows))
            for k in range(LONGEST):
                rows = rows[self.lengths[open_rows[rows]] > k]
                state[rows] = np.sign(text[order[middle[rows]] + k] - self.table[open_rows[rows], k])
                rows = rows[state[rows] == 0]
                if not len(rows):
                    break
            before = state <= 0 if past else state < 0
            low[open_rows[before]] = middle[before] + 1
            high[open_rows[~before]] = middle[~before]
        return low

    def fits(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether piece b can follow piece a; characters outside the vocabulary never join."""
        model, result, rows = self.model, np.ones(len(a), bool), np.flatnonzero((a < self.size) & (b < self.size))
        a, b, limit = a[rows], b[rows], np.full(len(rows), NEVER)
        while len(rows):
            keys = a * self.size + b
            at = np.minimum(np.searchsorted(model.pairs, keys), len(model.pairs) - 1)
            joins = (model.pairs[at] == keys) & (model.pair_ranks[at] < limit)
            result[rows[joins]] = False
            rank_a, rank_b = model.rank[a], model.rank[b]
            going = ~joins & ((rank_a >= 0) | (rank_b >= 0))
            # of equal joins the left one comes first, so the right one is undone first
            first = rank_a > rank_b
            limit = np.where(first, rank_a, rank_b + 1)[going]
            a, b = np.where(first, model.right[a], a)[going], np.where(first, b, model.left[b])[going]
            rows = rows[going]
        return result

    def encode(self, segments: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all segments end to end and each one's number of ids."""
        groups = [self._encode(segments[k:k + INDEXED_SEGMENTS]) for k in range(0, len(segments), INDEXED_SEGMENTS)]
        return tuple(np.concatenate(x) for x in zip(*groups))

    def _encode(self, segments: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        joined = np.frombuffer("\0".join(s.decode() for s in segments).encode("utf-32-le"), np.uint32).astype(np.int64)
        # the separator is no piece; a segment holds a null character only alone
        lengths = np.array([len(s.decode()) for s in segments])
        start = np.cumsum(lengths + 1) - lengths - 1
        at = np.minimum(np.searchsorted(self.alphabet, joined), len(self.alphabet) - 1)
        known = self.alphabet[at] == joined
        text = np.concatenate([np.where(known, at + 1, 0), np.zeros(LONGEST, np.int64)])
        order = suffix_array(text[:len(joined)])
        low, high = self._range(text, order, False), self._range(text, order, True)
        counts = high - low
        begin = np.concatenate([order[ragged(low, counts)], foreign := np.flatnonzero(~known)])
        piece = np.concatenate([np.repeat(self.model.edges, counts), self.size + joined[foreign]])
        stop = begin + np.concatenate([np.repeat(self.lengths, counts), np.ones(len(foreign), np.int64)])
        owner = np.searchsorted(start, begin, "right") - 1
        offset = stop - start[owner]
        inside = offset <= lengths[owner]
        begin, piece, stop, offset = begin[inside], piece[inside], stop[inside], offset[inside]
        by_position = np.argsort(offset.astype(np.uint16) if offset.max(initial=0) < 1 << 16 else offset, kind="stable")
        begin, piece, stop = begin[by_position], piece[by_position], stop[by_position]
        steps = np.concatenate([[0], np.cumsum(np.bincount(offset))])
        last, origin = np.full(len(joined) + 2, -1, np.int64), np.full(len(joined) + 2, -1, np.int64)
        head = np.zeros(len(joined) + 2, bool)
        head[start] = True
        for a, b in zip(steps[:-1], steps[1:]):
            x, p, y = begin[a:b], piece[a:b], stop[a:b]
            good = head[x].copy()
            rest = np.flatnonzero(~good & (last[x] >= 0))
            good[rest] = self.fits(last[x[rest]], p[rest])
            last[y[good]], origin[y[good]] = p[good], x[good]
        return self._trace(start, lengths, last, origin)

    def _trace(self, start: np.ndarray, lengths: np.ndarray, last: np.ndarray, origin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Follow the taken edges back from the end of every segment; bytes stand for characters without a piece."""
        at, owner, found = start + lengths, np.arange(len(start)), []
        while len(owner):
            going = at > start[owner]
            at, owner = at[going], owner[going]
            found.append((owner, at, last[at]))
            at = origin[at]
        owner, at, piece = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 3
        order = np.lexsort((at, owner))
        owner, piece = owner[order], piece[order]
        if (foreign := piece >= self.size).any():
            bytes_of = [self.model.byte_ids[list(chr(p - self.size).encode())] if p >= self.size else [p] for p in piece.tolist()]
            owner = np.repeat(owner, [len(x) for x in bytes_of])
            piece = np.concatenate(bytes_of)
        return piece, np.bincount(owner, minlength=len(start))


def joinable_bytes(model: PieceModel) -> np.ndarray:
    """Whether two bytes stand side by side in any piece (256 by 256); two spaces do not."""
    table = np.zeros((256, 256), bool)
    for i in model.edges:
        raw = np.frombuffer(model.pieces[i].replace(_SPACE, " ").encode(), np.uint8)
        table[raw[:-1], raw[1:]] = True
    table[:, 0x80:0xC0] = True  # never cut a character
    return table


def join_spaces(ids: np.ndarray, model: PieceModel) -> np.ndarray:
    """Join runs of single spaces, which the model does last and from the left."""
    single = dict(model.space_runs).get(1, -1)
    alone = np.concatenate([[False], ids == single, [False]])
    if not (alone[1:-1] & alone[2:]).any():
        return ids
    edges = np.flatnonzero(alone[1:] != alone[:-1])
    parts, done = [], 0
    for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()):
        parts += [ids[done:a], _space_run(b - a, dict(model.space_runs))]
        done = b
    return np.concatenate([*parts, ids[done:]])


def _space_run(length: int, pieces: dict[int, int]) -> np.ndarray:
    """Join the leftmost pair that forms a piece until none does."""
    parts: list[int] = []
    for _ in range(length):
        parts.append(1)
        # joins of equal priority happen from the left, so only the end can still change
        while len(parts) > 1 and parts[-2] + parts[-1] in pieces:
            parts[-2:] = [parts[-2] + parts[-1]]
    return np.array([pieces[n] for n in parts], np.int64)


class PieceDecoder:
    """Turns piece ids back into text."""

    def __init__(self, model: PieceModel) -> None:
        raw = [p.replace(_SPACE, " ").encode() for p in model.pieces]
        for value, i in enumerate(model.byte_ids):
            raw[i] = bytes([value])
        self.lengths, self.letters = np.array([len(x) for x in raw]), np.frombuffer(b"".join(raw), np.uint8)
        self.starts = np.cumsum(self.lengths) - self.lengths

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids, without the space that the model puts before it."""
        return self.letters[ragged(self.starts[ids], self.lengths[ids])].tobytes()[1:].decode(errors="replace")


def encode_pieces(documents: DataFrame, model: PieceModel, keep: Sequence[str] = ("doc_id",), decoded: bool = False) -> DataFrame:
    """Kept columns, ids (the piece ids of every whole text) and on request decoded, the text made from these ids.

    Null and empty texts have no ids and decode to an empty text.  The model
    cannot tell its own space mark from a space, so decoded has a space there.
    """
    joinable, decoder = joinable_bytes(model), PieceDecoder(model)
    key = sha256("\n".join(model.pieces).encode()).digest()

    def encode(part: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
        raw = data.tobytes()
        # the model puts a space before each text, and reads its own space mark as a space
        texts = [(b" " + raw[a:b]).replace(_SPACE.encode(), b" ") if b > a else b"" for a, b in zip(offsets[:-1], offsets[1:])]
        data, offsets = np.frombuffer(b"".join(texts), np.uint8), np.concatenate([[0], np.cumsum([len(t) for t in texts])])
        cut = np.ones(len(data), bool)
        cut[1:] = ~joinable[data[:-1], data[1:]]
        cut[offsets[:-1][offsets[:-1] < len(data)]] = True
        start = np.flatnonzero(cut)
        codes = remembered(key, lambda: SegmentCodes(PieceEncoder(model).encode))
        ids, lengths = codes.lookup(data, start, np.append(start[1:], len(data))[:len(start)])
        bounds = np.concatenate([[0], np.cumsum(lengths)])[np.searchsorted(start, offsets)]
        rows = [join_spaces(ids[a:b], model).astype(np.int32) for a, b in zip(bounds[:-1], bounds[1:])]
        results = [pa.array(rows, pa.list_(pa.int32()))]
        if decoded:
            results.append(pa.array([decoder.decode(row) for row in rows], pa.string()))
        return results

    return with_results(documents, "text", keep, "ids array<int>" + ", decoded string" * decoded, encode)

"""Byte-level BPE encoding and decoding.

Texts are cut into pieces without regular expressions. Every code point has a
class, every class is a transition function of a small automaton, and because
composing such functions is associative, one blocked scan over a whole chunk of
texts yields the automaton's state, and so the piece boundaries, at every
position. Pieces then go through a cached pair merge. The end offset of every
token in the text's UTF-8 bytes is kept beside the ids: decoding copies all
tokens of a batch to their places at once, and any token can be traced to its text.
"""

from __future__ import annotations

import base64
import heapq
from functools import lru_cache
from struct import pack

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from panelkit.llm.frames import map_batches, map_chunks, pick

# Symbols. Two need a look ahead: an apostrophe that would open a contraction of one or two
# letters, and the last white-space character before other text, which a blank joins to that text.
LETTER, NUMBER, OTHER, SHORT, LONG, SPACE, LAST_BLANK, LAST_SPACE, BREAK = range(9)
# States: what the piece that covers the previous character may still take in.
CLOSED, IN_LETTERS, IN_NUMBERS, IN_OTHER, IN_SPACE, AFTER_BLANK, ONE_MORE, TWO_MORE = range(8)

PIECES_KEPT = 200_000  # pieces whose ids a task remembers before it starts afresh
LONG_PIECE = 100  # bytes beyond which searching the list of pairs costs more than a heap
NONE = 1 << 32  # above every rank
CODE_POINTS = 0x110000


def _step(state: int, symbol: int) -> tuple[int, bool]:
    """Next state, and whether a piece starts at this character."""
    if symbol == BREAK:
        return CLOSED, True
    if state == TWO_MORE:
        return ONE_MORE, False
    if state == ONE_MORE:
        return CLOSED, False
    if symbol in (SHORT, LONG) and state not in (IN_OTHER, AFTER_BLANK):
        return (ONE_MORE if symbol == SHORT else TWO_MORE), True
    if symbol == SPACE:
        return IN_SPACE, state != IN_SPACE
    if symbol == LAST_BLANK:
        return AFTER_BLANK, True
    if symbol == LAST_SPACE:
        return CLOSED, True
    run = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS}.get(symbol, IN_OTHER)
    return run, state not in (run, AFTER_BLANK)


@lru_cache(maxsize=1)
def _automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Function id of each symbol, composition table, state images of each function, piece starts."""
    steps = [tuple(_step(s, c)[0] for s in range(8)) for c in range(9)]
    found = {tuple(range(8)): 0}
    queue = [*found]
    for f in queue:  # grows until no composition is new
        for g in steps:
            h = tuple(g[s] for s in f)
            if h not in found:
                found[h] = len(found)
                queue.append(h)
    compose = np.array([[found[tuple(g[s] for s in f)] for g in found] for f in found], np.uint16)
    starts = np.array([[_step(s, c)[1] for c in range(9)] for s in range(8)])
    return np.array([found[g] for g in steps], np.uint16), compose, np.array([*found], np.uint8), starts


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """Symbol of each code point, as the tokenizer library's own Unicode tables have it."""
    table = np.full(CODE_POINTS, OTHER, np.uint8)
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, CODE_POINTS)]))
    for pattern, symbol in ((r"\p{L}+", LETTER), (r"\p{N}+", NUMBER), (r"\s+", SPACE)):
        only = tiktoken.Encoding("class", pat_str=pattern, mergeable_ranks={bytes([i]): i for i in range(256)}, special_tokens={})
        members = bytes(only.encode_ordinary(every)).decode()
        table[np.frombuffer(members.encode("utf-32-le"), np.uint32)] = symbol
    return table


def _symbols(points: np.ndarray, breaks: np.ndarray) -> np.ndarray:
    symbols = _classes()[points]
    symbols[breaks] = BREAK
    following = np.append(symbols[1:], np.uint8(BREAK))
    last = np.flatnonzero((symbols == SPACE) & (following != SPACE) & (following != BREAK))
    symbols[last] = np.where(points[last] == ord(" "), LAST_BLANK, LAST_SPACE)
    marks = np.flatnonzero(points == ord("'"))
    padded = np.append(points, np.zeros(2, points.dtype))
    one, two = padded[marks + 1], padded[marks + 2]
    symbols[marks[np.isin(one, [*b"stmd"])]] = SHORT
    symbols[marks[np.isin(one * 256 + two, [a * 256 + b for a, b in (b"re", b"ve", b"ll")]) & (one < 128) & (two < 128)]] = LONG
    return symbols


def piece_starts(points: np.ndarray, breaks: np.ndarray, width: int = 256) -> np.ndarray:
    """Positions at which a piece starts; each of ``breaks`` is a separator and a piece of its own."""
    function, compose, images, starts = _automaton()
    symbols = _symbols(points, breaks)
    n = len(symbols)
    rows = -(-n // width)
    steps = np.zeros(rows * width, np.uint16)
    steps[:n] = function[symbols]
    scan = np.ascontiguousarray(steps.reshape(rows, width).T)
    for k in range(1, width):  # within all blocks at once
        scan[k] = compose[scan[k - 1], scan[k]]
    whole, reach = scan[-1].copy(), 1
    while reach < rows:  # across blocks, doubling the reach
        whole[reach:] = compose[whole[:-reach].copy(), whole[reach:]]
        reach *= 2
    entered = np.zeros(rows, np.uint8)
    entered[1:] = images[whole[:-1], CLOSED]
    after = images[scan, entered].T.reshape(-1)[:n]
    before = np.append(np.uint8(CLOSED), after[:-1])
    return np.flatnonzero(starts[before, symbols])


class Pieces(dict):
    """Packed token ids of each piece seen; a new piece is merged pair by pair, lowest rank first."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks

    def __missing__(self, piece: bytes) -> bytes:
        rank = self.ranks.get(piece)
        ids = [rank] if rank is not None else self.merge(piece)
        packed = self[piece] = pack(f"<{len(ids)}I", *ids)
        return packed

    def merge(self, piece: bytes) -> list[int]:
        if len(piece) > LONG_PIECE:
            return self.merge_long(piece)
        get, cuts = self.ranks.get, [*range(len(piece) + 1)]
        pairs = [get(piece[i : i + 2], NONE) for i in cuts[:-2]]
        while pairs and (r := min(pairs)) < NONE:
            i = pairs.index(r)
            del cuts[i + 1], pairs[i]
            if i < len(pairs):
                pairs[i] = get(piece[cuts[i] : cuts[i + 2]], NONE)
            if i:
                pairs[i - 1] = get(piece[cuts[i - 1] : cuts[i + 1]], NONE)
        return [self.ranks[piece[a:b]] for a, b in zip(cuts, cuts[1:])]

    def merge_long(self, piece: bytes) -> list[int]:
        """The same merges from a heap, in n log n steps."""
        get, n = self.ranks.get, len(piece)
        end, back = [*range(1, n + 1)], [*range(-1, n - 1)]  # of the part that starts here
        heap = [(r, i, i + 2) for i in range(n - 1) if (r := get(piece[i : i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, stop = heapq.heappop(heap)
            j = end[i]
            if j <= i or j >= n or end[j] != stop:
                continue  # one of the two parts has changed since
            end[i], end[j] = stop, 0
            if stop < n:
                back[stop] = i
                if (r := get(piece[i : end[stop]])) is not None:
                    heapq.heappush(heap, (r, i, end[stop]))
            if (h := back[i]) >= 0 and (r := get(piece[h:stop])) is not None:
                heapq.heappush(heap, (r, h, stop))
        ids, i = [], 0
        while i < n:
            ids.append(self.ranks[piece[i : end[i]]])
            i = end[i]
        return ids


class Codec:
    """Encoder and decoder for one table of ranks."""

    def __init__(self, rank_lines: bytes):
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, rank_lines.splitlines())}
        self.pieces = Pieces(ranks)
        self.lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, i in ranks.items():
            self.lengths[i] = len(token)
        self.begins = np.cumsum(self.lengths) - self.lengths
        self.letters = np.frombuffer(b"".join(sorted(ranks, key=ranks.get)), np.uint8)

    def encode(self, texts: list[str]) -> tuple[list[bytes], list[bytes]]:
        """Per text: its ids, and the end of each token in the text's UTF-8 bytes, as packed 32-bit integers."""
        joined = "\n".join([*texts, ""])
        points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        breaks = np.cumsum([len(t) + 1 for t in texts]) - 1
        starts = piece_starts(points, breaks)
        ends = np.cumsum(1 + (points >= 0x80) + (points >= 0x800) + (points >= 0x10000).astype(np.int64))
        cuts = np.where(starts > 0, ends[starts - 1], 0).tolist()
        raw, packed = joined.encode(), self.pieces
        if len(packed) > PIECES_KEPT:
            packed.clear()
        ids = [packed[raw[a:b]] for a, b in zip(cuts, [*cuts[1:], len(raw)], strict=True)]
        bounds = np.searchsorted(starts, breaks).tolist()  # the piece that is the separator after each text
        out = [b"".join(ids[a:b]) for a, b in zip([0, *(b + 1 for b in bounds)], bounds, strict=False)]
        return out, [np.cumsum(self.lengths[np.frombuffer(x, "<u4")]).astype("<u4").tobytes() for x in out]

    def decode(self, ids: list[bytes], ends: list[bytes]) -> list[bytes]:
        """The bytes of each text: every token is copied to the place that its end offset names."""
        out = []
        for x, y in zip(ids, ends, strict=True):
            token, end = np.frombuffer(x, "<u4"), np.frombuffer(y, "<u4").astype(np.int64)
            size = self.lengths[token]
            buffer = np.empty(end[-1] if len(end) else 0, np.uint8)
            for k in range(0, len(token), 1_000_000):
                t, n, e = token[k : k + 1_000_000], size[k : k + 1_000_000], end[k : k + 1_000_000]
                first = e[0] - n[0]
                buffer[first : e[-1]] = self.letters[np.repeat(self.begins[t] - (e - n), n) + np.arange(first, e[-1])]
            out.append(buffer.tobytes())
        return out


@lru_cache(maxsize=2)
def codec(rank_lines: bytes) -> Codec:
    return Codec(rank_lines)


def read_ranks(path: str) -> bytes:
    """The lines of a rank file. A vocabulary takes some hundred kB whatever the corpus, so it travels with each task."""
    with open(path, "rb") as file:
        return file.read()


def encode_documents(docs: DataFrame, rank_lines: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row of ``docs``: doc_id, n_tokens, ids and ends.

    ``ids`` holds the token ids and ``ends`` each token's end offset in the text's
    UTF-8 bytes, both as little-endian unsigned 32-bit integers. A null text
    encodes as an empty one, with no tokens. Repeated rows stay repeated, an
    empty table gives an empty result, and other columns are ignored.
    """

    def work(rows: pa.RecordBatch, texts: list[str]) -> dict:
        ids, ends = codec(rank_lines).encode(texts)
        return {"doc_id": rows.column("doc_id"), "n_tokens": pa.array([len(x) // 4 for x in ids], pa.int64()), "ids": pa.array(ids, pa.binary()), "ends": pa.array(ends, pa.binary())}

    kind = dict(docs.dtypes)[id_column]
    return map_chunks(pick(docs, doc_id=id_column, text=text_column), f"doc_id {kind}, n_tokens long, ids binary, ends binary", work, after=lambda: codec(rank_lines).pieces.clear())


def decode_documents(encoded: DataFrame, rank_lines: bytes) -> DataFrame:
    """The rows of ``encode_documents`` with ``decoded``, the bytes of each text, in place of ``ends``."""

    def task(batches):
        for batch in batches:
            for k in range(0, batch.num_rows, 256):
                rows = batch.slice(k, 256)
                decoded = codec(rank_lines).decode(rows.column("ids").to_pylist(), rows.column("ends").to_pylist())
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("n_tokens"), rows.column("ids"), pa.array(decoded, pa.binary())], names=["doc_id", "n_tokens", "ids", "decoded"])

    kind = dict(encoded.dtypes)["doc_id"]
    return map_batches(encoded.select("doc_id", "n_tokens", "ids", "ends"), task, f"doc_id {kind}, n_tokens long, ids binary, decoded binary")

"""Byte-level BPE encoding and decoding of whole documents.

Each partition opens an in-memory DuckDB database that holds the vocabulary
and its merge table.  The distinct pieces of a slice of texts become
token-position rows; a recursive query joins neighbouring tokens with the
merge table and contracts each piece's leftmost pair of minimum rank, until
no pair merges.  An ordered aggregation turns token rows back into bytes.
A piece that stays long (a million letters without a space) would take a round
for each of its tokens; it merges in the same order from a heap of its pairs.

A text splits into segments before white space.  No piece of the split pattern
crosses such a boundary, so each distinct segment is split once per slice, and
each distinct piece is merged and decoded once.  A document's ids are those of
its pieces in order.
"""

from __future__ import annotations

import base64
import heapq
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arcmirror.llm.arrays import SPACE, slices, span_hashes, text_buffer
from arcmirror.sources.tables import read_table

#: The split pattern of the rank files (contractions, words, numbers, other
#: signs, each with at most one space before it, and white space).
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Longer pieces are first cut where no token of the vocabulary holds both
#: neighbouring bytes: no merge crosses such a place.
SHORT_BYTES = 64
#: Bytes that merge in one query.  Its table keeps the tokens of every round, so
#: this bounds the memory of a task.
MERGE_BYTES = 100_000

#: One round: ``best`` finds each piece's leftmost pair of minimum rank, and
#: ``cut`` what follows that pair.  A row knows its right neighbour
#: (npos, ntok), so no window function is needed after the start.
MERGE_SQL = """
with recursive parts as (
  select piece, pos, tok, lead(pos) over w as npos, lead(tok) over w as ntok, 0 as round
  from start window w as (partition by piece order by pos)
  union all
  (with best as (
     select piece, min((m.id::bigint << 40) | (pos << 20) | npos) as code
     from parts join merges m on m.pair = (tok::bigint << 32) | ntok group by piece),
   cut as (
     select piece, (code >> 40)::int as id, ((code >> 20) & 1048575)::bigint as at, p.pos as gone, p.npos, p.ntok
     from best join parts p using (piece) where p.pos = code & 1048575)
   select piece, p.pos, case when p.pos = c.at then c.id else p.tok end,
          case when p.pos = c.at then c.npos else p.npos end,
          case when p.pos = c.at then c.ntok when p.npos = c.at then c.id else p.ntok end, p.round + 1
   from parts p join cut c using (piece) where p.pos <> c.gone)
)
select piece, pos, tok from parts join (select piece, max(round) as round from parts group by piece) using (piece, round)
order by piece, pos
"""

DECODE_SQL = """
select piece, unhex(string_agg(hex(bytes), '' order by pos)) as bytes
from tokens join vocabulary using (id) group by piece
"""


def parse_ranks(lines: bytes) -> dict[bytes, int]:
    """The tokens of a rank file (base64 token and rank on each line)."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of the rank file at ``path``."""
    with open(path, "rb") as file:
        return parse_ranks(file.read())


class Merger:
    """A DuckDB database with a vocabulary and the pairs that merge."""

    def __init__(self, ranks: dict[bytes, int]):
        import duckdb
        import regex

        self.find_pieces = regex.compile(PATTERN).findall
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "400MB"})
        self.ranks = ranks
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        data = np.frombuffer(b"".join(ranks), np.uint8)
        inner = np.ones(len(data), bool)
        inner[np.cumsum([len(token) for token in ranks]) - 1] = False
        self.adjoining = np.zeros((256, 256), bool)
        self.adjoining[data[:-1][inner[:-1]], data[1:][inner[:-1]]] = True
        pairs = [(ranks[token[:k]] << 32 | ranks[token[k:]], rank) for token, rank in ranks.items()
                 for k in range(1, len(token)) if token[:k] in ranks and token[k:] in ranks]
        self._table("merges", pair=np.array([p for p, _ in pairs], np.int64), id=np.array([i for _, i in pairs], np.int32))
        self._table("vocabulary", id=pa.array(ranks.values(), pa.int32()), bytes=pa.array(ranks.keys(), pa.binary()))

    def _table(self, name: str, **columns) -> None:
        self.db.register("given", pa.table(columns))
        self.db.execute(f"create or replace table {name} as select * from given")
        self.db.unregister("given")

    def cut(self, piece: bytes) -> list[bytes]:
        """``piece`` in parts that no merge joins."""
        data = np.frombuffer(piece, np.uint8)
        cuts = [0, *(np.flatnonzero(~self.adjoining[data[:-1], data[1:]]) + 1).tolist(), len(piece)]
        return [piece[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]

    def merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All tokens of ``pieces`` in order, and the number in each piece."""
        lengths = np.array([len(p) for p in pieces])
        data = np.frombuffer(b"".join(pieces), np.uint8)
        self._table("start", piece=np.repeat(np.arange(len(pieces)), lengths),
                    pos=np.arange(len(data)) - np.repeat(np.cumsum(lengths) - lengths, lengths), tok=self.byte_ids[data])
        rows = self.db.execute(MERGE_SQL).fetchnumpy()
        return np.asarray(rows["tok"], np.int32), np.bincount(rows["piece"], minlength=len(pieces))

    def merge_long(self, piece: bytes) -> np.ndarray:
        """The tokens of one piece of any length.

        ``ends`` holds where the token that starts at a byte ends (0: none does).
        A heap entry is a pair's rank and place; it is out of date when the pair
        there has another rank by now."""
        size = len(piece)
        ends, before = array("q", range(1, size + 1)), array("q", range(-1, size - 1))

        def rank(start: int) -> int | None:
            middle = ends[start]
            return self.ranks.get(piece[start:ends[middle]]) if 0 < middle < size else None

        heap = [r << 40 | k for k in range(size - 1) if (r := rank(k)) is not None]
        heapq.heapify(heap)
        while heap:
            code = heapq.heappop(heap)
            start = code & (1 << 40) - 1
            if rank(start) != code >> 40:
                continue
            middle = ends[start]
            ends[start], ends[middle] = ends[middle], 0
            if ends[start] < size:
                before[ends[start]] = start
            for k in (before[start], start):
                if k >= 0 and (r := rank(k)) is not None:
                    heapq.heappush(heap, r << 40 | k)
        return np.array([self.ranks[piece[k:end]] for k, end in enumerate(ends) if end], np.int32)

    def split(self, segments: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """The distinct pieces, each segment's pieces by their index, one
        segment after another, and the number of pieces in each segment."""
        pieces: dict[str, int] = {}
        order, counts = [], []
        for segment in segments:
            if segment[0] == " " and segment[1:].isalpha():
                order.append(pieces.setdefault(segment, len(pieces)))
                counts.append(1)
            else:
                found = self.find_pieces(segment)
                order += [pieces.setdefault(piece, len(pieces)) for piece in found]
                counts.append(len(found))
        return list(pieces), np.array(order, np.int64), np.array(counts, np.int64)

    def encode(self, pieces: list[str]) -> pa.ListArray:
        """The token ids of each piece."""
        parts, bounds, whole, short, long = [], [0], [], [], []
        for piece in map(str.encode, pieces):
            if piece in self.ranks:
                whole.append(len(parts))
                parts.append(piece)
            else:
                for part in self.cut(piece) if len(piece) > SHORT_BYTES else [piece]:
                    (short if len(part) <= SHORT_BYTES else long).append(len(parts))
                    parts.append(part)
            bounds.append(len(parts))
        tokens, sizes = [np.array([self.ranks[parts[k]] for k in whole], np.int32)], [np.ones(len(whole), np.int64)]
        groups = np.cumsum([len(parts[k]) for k in short]) // MERGE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), len(short)] if short else []
        for start, end in zip(cuts, cuts[1:], strict=False):
            merged, counts = self.merge([parts[k] for k in short[start:end]])
            tokens.append(merged)
            sizes.append(counts)
        for k in long:
            tokens.append(self.merge_long(parts[k]))
            sizes.append(np.array([len(tokens[-1])]))
        lists = pa.ListArray.from_arrays(_offsets(np.concatenate(sizes)), np.concatenate(tokens))
        place = np.empty(len(parts), np.int64)
        place[whole + short + long] = np.arange(len(parts))
        return _regroup(lists.take(pa.array(place)), np.array(bounds))

    def decode(self, tokens: pa.ListArray) -> pa.Array:
        """The bytes of each list of token ids (no ids: empty)."""
        sizes = np.diff(np.asarray(tokens.offsets))
        rows = np.repeat(np.arange(len(tokens)), sizes)
        self._table("tokens", piece=rows, pos=np.arange(len(rows)), id=tokens.flatten())
        found = self.db.sql(DECODE_SQL).to_arrow_table()
        place = np.full(len(tokens), -1)
        place[found["piece"].to_numpy()] = np.arange(found.num_rows)
        texts = found["bytes"].combine_chunks()
        return texts.take(pa.array(place, mask=place < 0)).fill_null(b"")


def _offsets(sizes: np.ndarray) -> pa.Array:
    return pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())


def _segments(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte spans that start at each document and where white space follows a
    sign that is surely none.  Bytes that can end a non-ASCII space don't count."""
    solid = ~SPACE
    solid[[28, 29, 30, 31, *range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF]] = False
    start = np.zeros(len(data) + 1, bool)
    start[1:-1] = solid[data[:-1]] & SPACE[data[1:]]
    start[offsets] = True
    start[-1] = False
    starts = np.flatnonzero(start)
    return starts, np.append(starts[1:], len(data))


def _regroup(lists: pa.Array, bounds: np.ndarray) -> pa.Array:
    """Joins the lists, or the binaries, between each two of ``bounds``."""
    offsets = np.frombuffer(lists.buffers()[1], np.int32)[:len(lists) + 1] if len(lists) else np.zeros(1, np.int32)
    ends = pa.array(offsets[bounds], pa.int32())
    if pa.types.is_list(lists.type):
        return pa.ListArray.from_arrays(ends, lists.values)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, ends.buffers()[1], lists.buffers()[2] or pa.py_buffer(b"")])


#: The open database of a Python worker, by its rank file.
_OPEN: dict[bytes, Merger] = {}


def open_merger(rank_lines: bytes) -> Merger:
    """The database of a rank file, kept for the worker's next tasks."""
    if rank_lines not in _OPEN:
        _OPEN.clear()
        _OPEN[rank_lines] = Merger(parse_ranks(rank_lines))
    return _OPEN[rank_lines]


def encode_batches(batches, rank_lines: bytes, key: str) -> Iterator[pa.RecordBatch]:
    merger = open_merger(rank_lines)
    for batch in slices(batches, max_bytes=4_000_000):
        data, offsets = text_buffer(batch.column("text"))
        starts, ends = _segments(data, offsets)
        step = 250_000
        hashes = np.concatenate([span_hashes(data, starts[k:k + step], ends[k:k + step])
                                 for k in range(0, max(len(starts), 1), step)])
        _, firsts, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        raw = data.tobytes()
        pieces, order, counts = merger.split([raw[starts[k]:ends[k]].decode() for k in firsts])
        ids = merger.encode(pieces)
        texts = merger.decode(ids)
        parts = pa.ListArray.from_arrays(_offsets(counts), pa.array(order))
        bounds = np.searchsorted(starts, offsets)
        for k in range(0, batch.num_rows, 1000):
            part = bounds[k:k + 1001]
            chosen = parts.take(pa.array(inverse[part[0]:part[-1]]))
            ends_of = np.asarray(chosen.offsets)[part - part[0]]
            yield pa.record_batch({
                key: batch.column(key)[k:k + 1000],
                "ids": _regroup(ids.take(chosen.values), ends_of),
                "decoded": _regroup(texts.take(chosen.values), ends_of)})


def encode_documents(documents: DataFrame, rank_file: str, key: str = "doc_id") -> DataFrame:
    """``key``, ``ids`` (token ids of the whole text) and ``decoded`` (the bytes
    that the ids stand for) of each row.

    A null or empty text has no ids; repeated rows stay repeated; other
    columns are left out.  ``rank_file`` is read by the caller's process and
    travels with the tasks (under a megabyte for 50,000 tokens).
    """
    with open(rank_file, "rb") as file:
        rank_lines = file.read()
    kind = documents.schema[key].dataType.simpleString()
    return (documents.select(key, "text")
            .mapInArrow(lambda batches: encode_batches(batches, rank_lines, key), f"{key} {kind}, ids array<int>, decoded binary"))


def token_digests(spark: SparkSession, tables_dir: str, rank_file: str | None = None) -> DataFrame:
    """Token count and digests of ids and decoded bytes of every document.

    ``rank_file`` defaults to the multilingual vocabulary in the folder that
    the environment variable TOKENIZER_DIR names."""
    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return encode_documents(read_table(spark, tables_dir, "documents"), rank_file).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))

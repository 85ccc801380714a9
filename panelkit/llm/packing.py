"""Packing documents into training sequences under several limits at once.

A sequence is a bin with three capacities: tokens, segments (documents or parts of them) and tokens that
bear loss. The next document for a bin is the one whose demand, taken as shares of the capacities, has the
largest dot product with what the bin has left: it goes where it uses the scarce capacity of that bin best.
When nothing fits any more, a document is cut to fill the gap. Which tokens bear loss is known by their place,
so both parts of a cut document count what they hold.

Every partition packs its own documents, a bounded pool of them at a time, so no row crosses the network
and no task holds more than its pool. What remains at the end of a partition forms sequences whose
lengths are powers of two, which need no padding. Only where the other limits end a sequence first is it shorter.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.tokens import word_tokenizer

PIECE = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
)


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 4096
    segments: int = 512
    loss_tokens: int = 4096


def loss_spans(ends: np.ndarray, ranges: Iterable) -> list[tuple[int, int]]:
    """The tokens, as ascending (begin, end), whose last character lies in one of the character ``ranges``.
    ``ends`` has where each token ends in the text."""
    spans, reach = [], 0
    for begin, end in sorted((r["begin"], r["end"]) for r in ranges):
        first, after = np.searchsorted(ends, [max(begin, reach), end], "right").tolist()
        if after > first:
            spans.append((first, after))
        reach = max(reach, end)
    return spans


def loss_within(spans: list[tuple[int, int]], begin: int, end: int) -> int:
    """How many tokens from ``begin`` to ``end`` bear loss."""
    return sum(max(0, min(b, end) - max(a, begin)) for a, b in spans)


def loss_reach(spans: list[tuple[int, int]], begin: int, end: int, most: int) -> int:
    """How far a piece from ``begin`` can go, up to ``end``, with at most ``most`` tokens that bear loss."""
    for a, b in spans:
        a = max(a, begin)
        if b - a > most:
            return min(a + most, end)
        most -= max(0, b - a)
    return end


def pack(
    lengths: np.ndarray, losses: list[list[tuple[int, int]]], limits: Limits, last: bool
) -> tuple[list[list[tuple[int, int, int]]], list[tuple[int, int]]]:
    """Pack items of ``lengths`` tokens, of which those in the spans ``losses`` bear loss.

    Returns the sequences, each a list of (item, start, length), and the items left over as (item, start):
    their tokens from ``start`` on fill no whole sequence. With ``last`` set, nothing is left over.
    """
    room = np.array([limits.tokens, limits.segments, limits.loss_tokens], dtype=float)
    start = np.zeros(len(lengths), dtype=np.int64)
    bearing = [loss_within(spans, 0, length) for spans, length in zip(losses, lengths.tolist())]
    need = np.stack([lengths, np.ones(len(lengths)), bearing], axis=1).astype(float)
    open_ = lengths > 0
    sequences: list[list[tuple[int, int, int]]] = []

    def take(item: int, length: int, left: np.ndarray) -> tuple[int, int, int]:
        piece = (item, int(start[item]), length)
        loss = loss_within(losses[item], piece[1], piece[1] + length)
        left -= (length, 1, loss)
        start[item] += length
        need[item, 0] -= length
        need[item, 2] -= loss
        open_[item] = need[item, 0] > 0
        return piece

    def reach(item: int, left: np.ndarray) -> int:
        begin = int(start[item])
        return loss_reach(losses[item], begin, begin + int(min(left[0], need[item, 0])), int(left[2])) - begin

    while open_.any():
        waiting = float(need[open_, 0].sum())
        if waiting < limits.tokens:
            if not last:
                break
            room[0] = 1 << (int(waiting).bit_length() - 1)
        left, sequence = room.copy(), []
        while left[0] > 0 and left[1] > 0:
            items = np.flatnonzero(open_)
            if not len(items):
                break
            fits = items[(need[items] <= left).all(axis=1)]
            if len(fits):
                best = fits[np.argmax((need[fits] / room) @ (left / room))]
                sequence.append(take(int(best), int(need[best, 0]), left))
                continue
            cut = int(items[np.argmax(need[items, 0])])
            length = reach(cut, left)
            if length < left[0]:  # loss ends its piece; another document may fill more of the gap
                length, cut = max((reach(item, left), item) for item in items.tolist())
            if not length:
                break
            sequence.append(take(cut, length, left))
        sequences.append(sequence)
    return sequences, [(int(i), int(start[i])) for i in np.flatnonzero(open_)]


def pack_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int = 2, limits: Limits = Limits(), pool: int = 1024,
    with_ids: bool = True, loss: str | None = None,
) -> DataFrame:
    """One row per piece of a document: doc_id, start (its ids before the piece), length, ids_crc32 (of the
    piece's little-endian unsigned 32-bit ids), doc_tokens, sequence_id, offset and, if wanted, ids.

    A document is its whole text's ids and ``end_id``. All of them bear loss, unless the column ``loss`` holds
    the ranges of the text that do, as an array of structs (begin, end) in code points. A token then bears loss
    if its last character does, and the end id if the last token does; a null array stands for the whole
    document. ``pool`` documents are packed at a time. Null and empty texts have the end id only. Repeated rows are packed each on its own. Other
    columns are ignored. An empty table gives no rows.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer, end = word_tokenizer(tokenizer_path), np.array([end_id], dtype="<u4").tobytes()
        sequence_id = TaskContext.get().partitionId() << 33
        waiting: list[tuple[object, np.ndarray, list, int]] = []  # doc_id, ids, spans with loss, where the rest starts
        tokens = 0  # of those that wait

        def emit(last: bool) -> pd.DataFrame:
            nonlocal waiting, sequence_id, tokens
            lengths = np.array([len(ids) - begin for _, ids, _, begin in waiting], dtype=np.int64)
            losses = [[(a - begin, b - begin) for a, b in spans if b > begin] for _, _, spans, begin in waiting]
            sequences, rest = pack(lengths, losses, limits, last)
            rows = []
            for sequence in sequences:
                offset = 0
                for item, start, length in sequence:
                    doc_id, ids, _, begin = waiting[item]
                    part = ids[begin + start : begin + start + length]
                    row = (doc_id, begin + start, length, zlib.crc32(part), len(ids), sequence_id, offset)
                    rows.append((*row, part.astype(np.int64)) if with_ids else row)
                    offset += length
                sequence_id += 1
            waiting = [(*waiting[i][:3], waiting[i][3] + start) for i, start in rest]
            tokens = sum(len(ids) - begin for _, ids, _, begin in waiting)
            out = pd.DataFrame(rows, columns=[c.split()[0] for c in schema.split(", ")])
            return out.astype({"doc_id": "Int64"})

        for batch in batches:
            for doc_id, text, ranges in zip(batch["doc_id"], batch["text"], batch["loss"] if loss else repeat(None)):
                ids = np.frombuffer(tokenizer.encode(text) + end, dtype="<u4")
                spans = [(0, len(ids))]
                if ranges is not None:
                    ends = tokenizer.token_ends(text)
                    spans = loss_spans(np.array(ends + ends[-1:], dtype=np.int64), ranges)
                waiting.append((None if pd.isna(doc_id) else int(doc_id), ids, spans, 0))
                tokens += len(ids)
                if len(waiting) >= pool and tokens >= limits.tokens:
                    yield emit(last=False)
        if waiting:
            yield emit(last=True)

    schema = PIECE + ", ids array<long>" * with_ids
    columns = ["doc_id", "text", *([F.col(loss).alias("loss")] if loss else [])]
    return docs.select(*columns).mapInPandas(run, schema)

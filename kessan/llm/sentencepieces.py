"""SentencePiece encoding and decoding by suffix-array matching.

A batch of texts is reduced to its distinct words, which are joined to one
string.  In its suffix array, the places where a piece occurs are a range that
two binary searches find; this is done for the whole vocabulary at once.  Each
place is an edge from the piece's start to its end.  Edges are sorted by the score
of their piece, then by position, and relaxed in that order: an edge that spans just
two pieces joins them.  That is how a vocabulary trained by merges splits a word.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kessan.llm.tables import read_table, tokenizer_file

SPACE = "▁"
CHUNK_CHARS = 1_000_000
MOST_WORDS = 500_000
COMMON = 1000  # pieces so frequent that all their places are worth merging together
WORD = re.compile(r" *[^ ]+| +")


@dataclass(frozen=True)
class PieceModel:
    """Pieces as bytes, a space for the word mark, and their scores.  Pieces that
    stand for one byte spell what the vocabulary lacks.  Control pieces are empty."""

    pieces: tuple[bytes, ...]
    scores: tuple[float, ...]
    byte_ids: tuple[int, ...]

    @cached_property
    def matchable(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids, lengths, and first and second eight bytes of the pieces to search for."""
        spelled = {*self.byte_ids}
        ids = np.array([i for i, p in enumerate(self.pieces) if p and i not in spelled], np.int64)
        padded = np.frombuffer(b"".join(self.pieces[i][:16].ljust(16, b"\0") for i in ids), ">u8").reshape(-1, 2)
        return ids, np.array([len(self.pieces[i]) for i in ids], np.int64), *padded.T.astype(np.uint64)

    @cached_property
    def lengths(self) -> np.ndarray:
        return np.array([len(piece) for piece in self.pieces])

    @cached_property
    def ranks(self) -> np.ndarray:
        """The order in which pieces are merged: that of their scores."""
        return np.unique(-np.array(self.scores), return_inverse=True)[1]

    @cached_property
    def eager(self) -> np.ndarray:
        """Which pieces score no worse than their own parts, such as long runs of spaces.
        They are merged as soon as two parts are there."""
        ranks, ready, eager = self.ranks.tolist(), {}, np.zeros(len(self.pieces), bool)
        for i in sorted(range(len(self.pieces)), key=lambda i: len(self.pieces[i])):
            piece = self.pieces[i]
            cuts = [at for at in range(1, len(piece)) if piece[at] & 0xC0 != 0x80]
            parts = [max(ready[piece[:at]], ready[piece[at:]]) for at in cuts if piece[:at] in ready and piece[at:] in ready]
            eager[i] = bool(parts) and min(parts) >= ranks[i]
            ready[piece] = max(ranks[i], min(parts, default=len(ranks))) if cuts else -1
        return eager


def read_model(path: str) -> PieceModel:
    """Read a SentencePiece model file with byte pieces."""
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces, bytes_at = [], {}
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            bytes_at[int(piece[3:5], 16)] = i
            pieces.append(bytes([int(piece[3:5], 16)]))
        else:
            special = model.is_control(i) or model.is_unknown(i) or model.is_unused(i)
            pieces.append(b"" if special else piece.replace(SPACE, " ").encode())
    return PieceModel(tuple(pieces), tuple(model.get_score(i) for i in range(len(pieces))),
                      tuple(bytes_at[b] for b in range(256)))


def _upto(value: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The largest eight bytes that start with the first ``length`` bytes of ``value``."""
    free = np.uint64(8) * (8 - np.clip(length, 0, 8)).astype(np.uint64)
    return np.where(free >= 64, ~np.uint64(0), value | ((np.uint64(1) << (free % np.uint64(64))) - np.uint64(1)))


def suffix_order(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Starts of all suffixes of ``text`` in the order of their first 16 bytes, the
    rank of each start's first eight bytes, the distinct eight bytes by rank, and
    the sorted pairs of ranks."""
    n = len(text)
    window = np.frombuffer(text + bytes(24), np.uint8).astype(np.uint64)
    for width in (1, 2, 4):
        window = (window[:-width] << np.uint64(8 * width)) | window[width:]
    distinct, rank = np.unique(window, return_inverse=True)
    pairs = rank[:n] * len(distinct) + rank[8:n + 8]
    order = np.argsort(pairs)
    return order, rank, distinct, pairs[order]


def find_edges(text: bytes, model: PieceModel) -> tuple[np.ndarray, np.ndarray]:
    """``start, piece`` for every place of every piece in ``text``."""
    order, _, distinct, sorted_pairs = suffix_order(text)
    ids, lengths, first, second = model.matchable
    size = len(distinct)
    low, high = np.searchsorted(distinct, first), np.searchsorted(distinct, _upto(first, lengths), "right")
    long = lengths > 8
    from_pair, to_pair = low * size, high * size
    from_pair[long] += np.searchsorted(distinct, second[long])
    to_pair[long] = low[long] * size + np.searchsorted(distinct, _upto(second[long], lengths[long] - 8), "right")
    to_pair[long & (low == high)] = 0
    begin, end = np.searchsorted(sorted_pairs, from_pair), np.searchsorted(sorted_pairs, to_pair)
    counts = np.maximum(end - begin, 0)
    at = np.repeat(begin - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    starts, found = order[at], np.repeat(ids, counts)
    for i in np.flatnonzero(np.repeat(lengths, counts) > 16)[::-1]:  # rare: compare what is beyond 16 bytes
        piece = model.pieces[found[i]]
        if text[starts[i]:starts[i] + len(piece)] != piece:
            found[i] = -1
    return starts[found >= 0], found[found >= 0]


def merge_common(starts: np.ndarray, pieces: np.ndarray, reach: np.ndarray, ranks: np.ndarray, stops: np.ndarray,
                 chosen: np.ndarray, below: int) -> int:
    """Relax the edges of the pieces ranked ``below`` some number, all places of a piece at
    once, and return how many edges these are.  Changes ``stops`` and ``chosen``."""
    bounds = np.searchsorted(ranks, np.arange(below + 1))
    for first, last in zip(bounds[:-1], bounds[1:]):
        start, end = starts[first:last], reach[first:last]
        middle = stops[start]
        fits = (middle > 0) & (middle < end) & (stops[middle] == end)
        start, middle, end = start[fits], middle[fits], end[fits]
        if (start[1:] < end[:-1]).any():  # as in "aaa": the first place goes first
            apart, free = [], 0
            for i, (s, e) in enumerate(zip(start.tolist(), end.tolist())):
                if s >= free:
                    apart.append(i)
                    free = e
            start, middle, end = start[apart], middle[apart], end[apart]
        stops[start], stops[middle] = end, -1
        chosen[start] = pieces[first:last][:1]
    return bounds[-1]


def encode_words(words: list[str], model: PieceModel) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all words one after the other, and where each word's begin."""
    parts = [w.encode("utf-8", "replace") for w in words]
    text = b"\0".join(parts) + b"\0"
    ends = np.cumsum([len(p) + 1 for p in parts]) - 1
    letters = np.flatnonzero(np.frombuffer(text, np.uint8) & 0xC0 != 0x80)
    stops = np.full(len(text) + 1, -1)  # where the piece that starts here stops, if one does
    stops[letters] = np.append(letters[1:], len(text))
    starts, pieces = find_edges(text, model)
    reach = starts + model.lengths[pieces]
    whole_letter = reach == stops[starts]
    chosen = np.full(len(text), -1)
    chosen[starts[whole_letter]] = pieces[whole_letter]
    starts, pieces, reach = (x[~whole_letter] for x in (starts, pieces, reach))
    ranks = model.ranks[pieces]
    order = np.argsort(ranks * len(text) + starts)
    starts, pieces, reach, ranks = starts[order], pieces[order], reach[order], ranks[order]
    open_from = merge_common(starts, pieces, reach, ranks, stops, chosen, min(COMMON, model.ranks[model.eager].min(initial=COMMON)))
    starts, pieces, reach, ranks = (x[open_from:] for x in (starts, pieces, reach, ranks))
    eager = np.flatnonzero(model.eager[pieces])
    at_once = {(s, e): (rank, s, i) for s, e, rank, i in zip(*(x[eager].tolist() for x in (starts, reach, ranks)), eager.tolist())}
    begun = np.flatnonzero(stops[:-1] >= 0)
    origin = dict(zip(stops[begun].tolist(), begun.tolist())) if at_once else {}
    stop, merged = stops.tolist(), []
    for edge, (start, end) in enumerate(zip(starts.tolist(), reach.tolist())):
        middle = stop[start]
        while 0 < middle < end and stop[middle] == end:
            stop[start], stop[middle] = end, -1
            merged.append(edge)
            if not at_once:
                break
            origin[end] = start
            following = [at_once[span] for span in ((start, stop[end]), (origin.get(start), end)) if span in at_once]
            if not following:
                break
            _, start, edge = min(following)
            middle, end = stop[start], int(reach[edge])
    chosen[starts[merged]] = pieces[merged]  # the last merge at a start made its piece
    stops = np.array(stop)
    begun = np.flatnonzero(stops[:-1] >= 0)
    spelled = np.repeat(chosen[begun] < 0, stops[begun] - begun)  # letters that the vocabulary lacks
    ids = np.where(spelled, np.array(model.byte_ids)[np.frombuffer(text, np.uint8)], chosen)
    given = spelled | (stops[:-1] >= 0)
    given[ends] = False
    return ids[given].astype(np.int32), np.concatenate([[0], np.cumsum(given)[ends]])


class WordEncoder:
    """Encodes texts and remembers their words, so that each is matched once.

    All words are forgotten once there are more than ``MOST_WORDS``.
    """

    def __init__(self, model: PieceModel) -> None:
        self.model = model
        self.forget()

    def forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.ids, self.bounds = np.empty(0, np.int32), np.zeros(1, np.int64)

    def texts(self, texts: list[str | None]) -> pa.ListArray:
        """Piece ids of each text; null for a null text, empty for an empty one."""
        chunks, chunk, size = [], [], 0
        for text in texts:
            chunk.append(text)
            size += len(text or "")
            if size >= CHUNK_CHARS:
                chunks.append(self._chunk(chunk))
                chunk, size = [], 0
        return pa.concat_arrays([*chunks, self._chunk(chunk)])

    def _chunk(self, texts: list[str | None]) -> pa.ListArray:
        if len(self.numbers) > MOST_WORDS:
            self.forget()
        numbers, codes, sizes = self.numbers, [], []
        known = len(numbers)
        for text in texts:
            words = []
            if text:
                words = WORD.findall(f" {text}") if text[0] == " " or text[-1] == " " or "  " in text else text.split(" ")
            codes += [numbers.setdefault(w, len(numbers)) for w in words]
            sizes.append(len(words))
        if len(numbers) > known:
            ids, bounds = encode_words([w if w[:1] == " " else f" {w}" for w in islice(numbers, known, None)], self.model)
            self.ids = np.concatenate([self.ids, ids])
            self.bounds = np.concatenate([self.bounds, bounds[1:] + self.bounds[-1]])
        codes = np.array(codes, np.int64)
        counts = np.diff(self.bounds)[codes]
        after = np.concatenate([[0], np.cumsum(counts)])
        flat = self.ids[np.repeat(self.bounds[codes] - after[:-1], counts) + np.arange(after[-1])]
        offsets = after[np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])]
        return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(flat, pa.int32()),
                                        mask=pa.array([t is None for t in texts], pa.bool_()))


@lru_cache(maxsize=1)
def _encoder(model: PieceModel) -> WordEncoder:
    return WordEncoder(model)


def encode(text: str | Column, model: PieceModel) -> Column:
    """Piece ids of a text column.  Texts are taken as they are, without Unicode
    normalisation, with a space put before the first word."""

    @F.arrow_udf("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        return _encoder(model).texts(texts.to_pylist())

    return encoded(text)


def decode(ids: str | Column, model: PieceModel) -> Column:
    """The text that piece ids spell; null for null."""

    @F.arrow_udf("string")
    def decoded(lists: pa.Array) -> pa.Array:
        piece = model.pieces.__getitem__
        return pa.array([None if x is None else b"".join(map(piece, x)).decode("utf-8", "replace")[1:]
                         for x in (lists.slice(i, 1).flatten().to_numpy(zero_copy_only=False).tolist() if lists[i].is_valid else None
                                   for i in range(len(lists)))], pa.string())

    return decoded(ids)


def encode_documents(docs: DataFrame, model: PieceModel) -> DataFrame:
    """``doc_id``, the piece ids, their number, and whether they spell the text again."""
    encoded = docs.select("doc_id", "text", encode("text", model).alias("piece_ids"))
    return encoded.select("doc_id", "piece_ids", F.coalesce(F.size("piece_ids"), F.lit(0)).alias("n_pieces"),
                          decode("piece_ids", model).eqNullSafe(F.col("text")).alias("restored"))


def document_pieces(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Encode every document and decode it again.  ``tokenizer`` is a model file,
    by default ``piece_bpe_32k.model`` in the folder that ``TOKENIZER_DIR`` names."""
    model = read_model(tokenizer or tokenizer_file("piece_bpe_32k.model"))
    return encode_documents(read_table(spark, folder, "documents"), model)

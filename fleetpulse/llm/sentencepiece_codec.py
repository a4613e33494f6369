"""Encoding and decoding with a unigram piece model.

A text is parted into the most likely pieces: a double-array trie over the
pieces' UTF-8 bytes finds all pieces that start at a byte, and a Viterbi search
takes the best sum of log scores.  A space is written as the marker U+2581, and
one marker is put before the text.  A character that no piece covers becomes one
byte piece for each of its bytes.  A marker character in the text itself is also
written in bytes, so that decoding always gives the text back.

Null texts have null ids; the empty text has none and decodes to itself.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARKER = "▁"
_SEGMENT = re.compile(f"{MARKER}*[^{MARKER}]+|{MARKER}+")
_MAX_SEGMENTS = 400_000
_GROUP = 1 << 18
_OWN_MARKER = ""  # stands for a marker character that the text itself has


class DoubleArrayTrie:
    """Byte trie in two arrays: the child of node s by byte b is base[s] + b + 1 if check holds s there."""

    def __init__(self, keys: dict[bytes, int]):
        self.base, self.check, self.value = [0], [0], [-1]
        ordered = sorted(keys)
        free = 257  # the lowest slot that may be free; every base below is then at least 0
        waiting = [(0, 0, len(ordered), 0)]  # node, its keys' range, depth
        while waiting:
            node, low, high, depth = waiting.pop()
            if low < high and len(ordered[low]) == depth:
                self.value[node] = keys[ordered[low]]
                low += 1
            children = []
            while low < high:
                byte, end = ordered[low][depth], low
                while end < high and ordered[end][depth] == byte:
                    end += 1
                children.append((byte + 1, low, end))
                low = end
            if not children:
                continue
            while free < len(self.check) and self.check[free] >= 0:
                free += 1
            base, tries = free - children[0][0], 0
            self._grow(base + 257)
            while any(self.check[base + c] >= 0 for c, _, _ in children):
                tries += 1
                base = base + 1 if tries < 50 else len(self.check)  # then behind all others
                self._grow(base + 257)
            self.base[node] = base
            for c, a, b in children:
                self.check[base + c] = node
                waiting.append((base + c, a, b, depth + 1))

    def _grow(self, size: int) -> None:
        more = size + 1 - len(self.check)
        if more > 0:
            self.base += [0] * more
            self.check += [-1] * more
            self.value += [-1] * more


class PieceModel:
    """Pieces with log scores, by id; ``byte_ids`` are the ids of the 256 byte pieces."""

    def __init__(self, pieces: dict[int, tuple[str, float]], byte_ids: list[int]):
        self.byte_ids = np.array(byte_ids)
        self.scores = {i: s for i, (_, s) in pieces.items()}
        self.bytes_of = {i: p.replace(MARKER, " ").encode() for i, (p, _) in pieces.items()}
        self.bytes_of |= {i: bytes([b]) for b, i in enumerate(byte_ids)}
        trie = DoubleArrayTrie({p.encode(): i for i, (p, _) in pieces.items()})
        self.base, self.check, self.value = (np.array(x, np.int32) for x in (trie.base, trie.check, trie.value))
        self.score_of = np.zeros(max(self.scores, default=0) + 2)
        self.score_of[list(self.scores)] = list(self.scores.values())
        self.score_of[-1] = min(self.scores.values(), default=0.0) - 10.0  # of a character that no piece covers
        # Unless a piece goes on past a space, the parts of a text between spaces are independent.
        self.parted = not any(re.search(f"[^{MARKER}]{MARKER}", p) for p, _ in pieces.values())
        self.seen: dict[str, bytes] = {}

    @classmethod
    def from_file(cls, path: str) -> "PieceModel":
        """Read a model file.  Files of merge ranks hold no probabilities: a piece of
        rank r then gets log(1 / (r + 2)), as word frequencies fall off with rank."""
        from sentencepiece import SentencePieceProcessor
        model = SentencePieceProcessor(model_file=path)
        plain = [i for i in range(model.vocab_size())
                 if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        scores = {i: model.get_score(i) for i in plain}
        if all(s == round(s) for s in scores.values()):
            scores = {i: -math.log(2.0 - s) for i, s in scores.items()}
        return cls({i: (model.id_to_piece(i), scores[i]) for i in plain},
                   [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])

    def encode(self, text: str) -> list[int]:
        return next(self.encode_all([text])).tolist()

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[np.ndarray | None]:
        """The ids of each text; the new segments of many texts are searched at once."""
        group, size = [], 0
        for text in texts:
            group.append(None if text is None else self._segments(text))
            size += len(text or "")
            if size >= _GROUP:
                yield from self._join(group)
                group, size = [], 0
        yield from self._join(group)

    def _segments(self, text: str) -> list[str]:
        """Parts of the marked text that are searched alone; a marker of the text itself is one by itself."""
        out = []
        for i, part in enumerate(text.split(MARKER)) if text else ():
            if i:
                out.append(_OWN_MARKER)
            marked = part.replace(" ", MARKER)
            marked = marked if i else MARKER + marked
            out += _SEGMENT.findall(marked) if self.parted else [marked] if marked else []
        return out

    def _join(self, group: list[list[str] | None]) -> Iterator[np.ndarray | None]:
        if len(self.seen) >= _MAX_SEGMENTS:
            self.seen.clear()
        seen = self.seen
        seen[_OWN_MARKER] = self.byte_ids[list(MARKER.encode())].astype(np.int32).tobytes()
        new = list(set().union(*(x for x in group if x)).difference(seen))
        seen.update(zip(new, self.best_pieces([x.encode() for x in new])))
        for segments in group:
            yield None if segments is None else np.frombuffer(b"".join(map(seen.__getitem__, segments)), np.int32)
        for x in new:
            if len(x) > 64:
                del seen[x]

    def best_pieces(self, segments: list[bytes]) -> list[bytes]:
        """Viterbi search in all segments at once; of equally good paths, the one whose last piece
        is longest.  The ids of each segment are given as 32-bit numbers."""
        if not segments:
            return []
        data = np.frombuffer(b"\0".join(segments) + b"\0", np.uint8)
        sizes = np.array([len(x) for x in segments])
        ends = np.cumsum(sizes + 1) - 1
        begins, owner = ends - sizes, np.repeat(np.arange(len(segments)), sizes + 1)
        starts = (data & 0xC0) != 0x80
        starts[ends] = False
        first = np.flatnonzero(starts).astype(np.int32)
        width = 1 + (data >= 0xC0).astype(np.int64) + (data >= 0xE0) + (data >= 0xF0)

        start, at, node, found = first, first, np.zeros(len(first), np.int32), []
        while len(at):  # from every character, one byte further down the trie
            child = self.base[node] + data[at] + 1
            known = child < len(self.check)
            known[known] = self.check[child[known]] == node[known]
            start, at, node = start[known], at[known] + 1, child[known]
            piece = self.value[node]
            found.append((start[piece >= 0], at[piece >= 0], piece[piece >= 0]))
            more = at < ends[owner[start]]
            start, at, node = start[more], at[more], node[more]
        start, end, piece = (np.concatenate(x) for x in zip(*found))
        starts[start[end == start + width[start]]] = False
        bare = np.flatnonzero(starts)  # characters that are no piece
        start, end, piece = np.append(start, bare), np.append(end, bare + width[bare]), np.append(piece, np.full(len(bare), -1))

        # Pieces that start equally far into their segments end in different places: one step for all.
        place = start - begins[owner[start]]
        order = np.argsort(place, kind="stable")
        start, end, piece, place = start[order], end[order], piece[order], place[order]
        best, came, by = np.full(len(data), -np.inf), np.zeros(len(data), np.int32), np.zeros(len(data), np.int32)
        best[begins] = 0.0
        edges = np.flatnonzero(np.diff(place, prepend=-1, append=-1))
        for a, b in zip(edges, edges[1:]):
            total = best[start[a:b]] + self.score_of[piece[a:b]]
            better = total > best[end[a:b]]
            to = end[a:b][better]
            best[to], came[to], by[to] = total[better], start[a:b][better], piece[a:b][better]

        at, live, taken = ends.copy(), np.arange(len(segments)), []
        while len(live):  # back from the ends
            here = at[live]
            at[live] = came[here]
            taken.append((came[here], by[here]))
            live = live[at[live] > begins[live]]
        start, piece = (np.concatenate(x) for x in zip(*taken))
        order = np.argsort(start)
        start, piece = start[order], piece[order]
        count = np.where(piece >= 0, 1, width[start])  # a bare character has an id for each byte
        each = np.repeat(np.arange(len(start)), count)
        byte = data[start[each] + np.arange(len(each)) - (np.cumsum(count) - count)[each]]
        ids = np.where(piece[each] >= 0, piece[each], self.byte_ids[byte]).astype(np.int32).tobytes()
        edges = 4 * np.searchsorted(owner[start[each]], np.arange(len(segments) + 1))
        return [ids[a:b] for a, b in zip(edges.tolist(), edges[1:].tolist())]

    def decode(self, ids: Iterable[int]) -> str:
        """The text of ids; without the marker that encoding put first."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace").removeprefix(" ")


_models: dict[str, PieceModel] = {}  # one for each file and Python process


def _model(path: str) -> PieceModel:
    if path not in _models:
        _models[path] = PieceModel.from_file(path)
    return _models[path]


def encode(docs: DataFrame, model_file: str, text: str = "text", output: str = "ids") -> DataFrame:
    """``docs`` with the piece ids of each text; a column named ``output`` is replaced."""
    @F.pandas_udf("array<int>")
    def ids(texts: pd.Series) -> pd.Series:
        model = _model(model_file)
        return pd.Series(list(model.encode_all(texts)), dtype=object)

    return docs.withColumn(output, ids(F.col(text)))


def decode(docs: DataFrame, model_file: str, ids: str = "ids", output: str = "text") -> DataFrame:
    """``docs`` with the text of each list of ids; a column named ``output`` is replaced."""
    @F.pandas_udf("string")
    def texts(lists: pd.Series) -> pd.Series:
        model = _model(model_file)
        return pd.Series([None if x is None else model.decode(x.tolist()) for x in lists], dtype=object)

    return docs.withColumn(output, texts(F.col(ids)))

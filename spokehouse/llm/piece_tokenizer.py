"""SentencePiece encoding and decoding with an Aho-Corasick automaton.

The automaton over all pieces reads a text once.  At each position it follows the
output links to every piece that ends there and relaxes the best score up to
that position, so one pass finds the segmentation with the highest sum of piece
scores.  Texts are cut where no piece can span, equal parts are solved once, and
all parts advance together, one byte at a time, as arrays.
"""

from __future__ import annotations

import os
from collections import deque

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.llm.hashing import WordHasher, slices, text_bytes
from spokehouse.session import join_path

#: Stands for the piece sign of a space; no UTF-8 text has this byte.
SPACE = 0xFF


def load_pieces(path: str) -> list[tuple[bytes, float, bool]]:
    """Bytes, score and whether it is a single-byte fallback, for each id of a model file."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = []
    for i in range(model.get_piece_size()):
        name = model.id_to_piece(i)
        if model.is_byte(i):
            pieces.append((bytes([int(name[3:5], 16)]), 0.0, True))
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            pieces.append((b"", 0.0, False))
        else:
            pieces.append((name.replace("▁", "\0").encode().replace(b"\0", bytes([SPACE])), model.get_score(i), False))
    return pieces


class Automaton:
    """Dense transitions over the bytes that pieces use, and output links."""

    def __init__(self, pieces: list[tuple[bytes, float, bool]]):
        scores = [s for p, s, fallback in pieces if p and not fallback]
        #: Worse than any piece, so that single bytes only fill gaps.
        self.gap = min(scores, default=0.0) - 10.0
        self.byte_id = np.full(256, -1, np.int32)
        children, piece = [{}], [-1]
        for i, (name, _, fallback) in enumerate(pieces):
            if fallback:
                self.byte_id[name[0]] = i
            elif name:
                at = 0
                for b in name:
                    if b not in children[at]:
                        children[at][b] = len(children)
                        children.append({})
                        piece.append(-1)
                    at = children[at][b]
                piece[at] = i
        if (self.byte_id[:SPACE] < 0).any():
            raise ValueError("the model has no fallback piece for some byte")
        used = sorted({b for node in children for b in node})
        self.column = np.zeros(256, np.uint8)
        self.column[used] = np.arange(1, len(used) + 1)
        self.next = np.zeros((len(children), len(used) + 1), np.uint16 if len(children) < 1 << 16 else np.uint32)
        fail, depth, link = (np.zeros(len(children), np.int32) for _ in range(3))
        queue = deque([0])
        while queue:
            node = queue.popleft()
            row = self.next[fail[node]].copy() if node else self.next[0].copy()
            for b, child in children[node].items():
                fail[child] = row[self.column[b]]
                row[self.column[b]] = child
                depth[child] = depth[node] + 1
                queue.append(child)
            self.next[node] = row
            link[node] = fail[node] if piece[fail[node]] >= 0 else link[fail[node]]
        self.piece, self.depth, self.link = np.array(piece, np.int32), depth, link
        self.first = np.where(self.piece >= 0, np.arange(len(children)), link).astype(np.int32)
        self.score = np.array([pieces[i][1] if i >= 0 else 0.0 for i in piece])
        #: Bytes that some piece has side by side; a text is cut anywhere else.
        self.joined = np.zeros((256, 256), bool)
        for name, _, fallback in pieces:
            for a, b in zip(name, name[1:]):
                self.joined[a, b] = True

    @classmethod
    def of(cls, parts: dict) -> "Automaton":
        """An automaton from the attributes of another, which travel as plain arrays."""
        own = cls.__new__(cls)
        vars(own).update(parts)
        return own

    def solve(self, data: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Best pieces of each part of ``data``: their number, and all ids in order."""
        order = np.argsort(-size, kind="stable")
        start, size = start[order], size[order]
        base = np.cumsum(size + 1) - size - 1
        best = np.zeros(int((size + 1).sum()))
        came = np.zeros(len(best), np.int32)
        step = np.ones(len(best), np.int32)
        state = np.zeros(len(size), np.int64)
        live = np.searchsorted(-size, -np.arange(int(size[0]) if len(size) else 0), side="left")
        for t, n in enumerate(live):
            byte, at = data[start[:n] + t], base[:n] + t
            state = self.next[state[:n], self.column[byte]].astype(np.int64)
            top, what, long = best[at] + self.gap, self.byte_id[byte], np.ones(n, np.int32)
            rows, node = np.arange(n), self.first[state]
            while True:
                found = node > 0
                if not found.all():
                    rows, node = rows[found], node[found]
                if not len(rows):
                    break
                length = self.depth[node]
                total = best[at[rows] + 1 - length] + self.score[node]
                better = total > top[rows]
                hit = rows[better]
                top[hit], what[hit], long[hit] = total[better], self.piece[node[better]], length[better]
                node = self.link[node]
            best[at + 1], came[at + 1], step[at + 1] = top, what, long
        where, rows, taken, whose = base + size, np.arange(len(size)), [], []
        counts = np.zeros(len(size), np.int64)
        while len(rows):
            left = where > base[rows]
            where, rows = where[left], rows[left]
            taken.append(came[where])
            whose.append(rows)
            counts[rows] += 1
            where = where - step[where]
        final = np.empty(len(size), np.int64)
        final[order] = counts
        end = np.cumsum(final)
        ids = np.empty(int(counts.sum()), np.int32)
        for k, (found, own) in enumerate(zip(taken, whose)):
            ids[end[order[own]] - 1 - k] = found
        return final, ids

    def encode(self, texts: pa.Array, hasher: WordHasher) -> pa.Array:
        """Ids of each text; null stays null."""
        data, bounds = text_bytes(texts)
        data, bounds = data[bounds[0]:bounds[-1]], bounds - bounds[0]
        filled = np.diff(bounds) > 0
        data = np.insert(np.where(data == 32, SPACE, data).astype(np.uint8), bounds[:-1][filled], SPACE)
        bounds = bounds + np.concatenate([[0], np.cumsum(filled)])
        cut = np.ones(len(data), bool)
        cut[1:] = ~self.joined[data[:-1], data[1:]]
        cut[bounds[:-1][filled]] = True
        start = np.flatnonzero(cut)
        size = np.diff(start, append=len(data))
        _, first, same = np.unique(hasher.parts(data, start), return_index=True, return_inverse=True)
        counts, ids = self.solve(data, start[first], size[first])
        begin = np.cumsum(counts) - counts
        n = counts[same]
        total = np.concatenate([[0], np.cumsum(n)])
        ids = ids[np.repeat(begin[same] - total[:-1], n) + np.arange(total[-1])]
        offsets = total[np.searchsorted(start, bounds)].astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids), mask=texts.is_null() if texts.null_count else None)


def encode(docs: DataFrame, model_file: str, column: str = "text", output: str = "ids") -> DataFrame:
    """Add the piece ids of a text column as ``output``, replacing a column of that name.

    A null text has null ids and an empty one none.  Characters without a piece
    become their UTF-8 bytes, so that ``decode`` restores every text exactly.
    """
    docs = docs.drop(output) if output != column else docs
    schema = docs.withColumn(output, F.lit(None).cast("array<int>")).schema
    shared = docs.sparkSession.sparkContext.broadcast(vars(Automaton(load_pieces(model_file))))

    def run(batches):
        automaton, hasher = Automaton.of(shared.value), WordHasher(b"", fold=False)
        for batch in batches:
            for part in slices(batch, column, 1 << 20):
                own = {name: part.column(name) for name in part.schema.names}
                own[output] = automaton.encode(part.column(column), hasher)
                yield pa.RecordBatch.from_arrays([own[name] for name in schema.names], names=schema.names)

    return docs.mapInArrow(run, schema)


def decode(encoded: DataFrame, model_file: str, column: str = "ids", output: str = "text") -> DataFrame:
    """Add the text of a column of piece ids as ``output``, replacing a column of that name."""
    encoded = encoded.drop(output) if output != column else encoded
    schema = encoded.withColumn(output, F.lit(None).cast("string")).schema
    pieces = [name for name, _, _ in load_pieces(model_file)]
    size = np.array([len(p) for p in pieces])
    shared = encoded.sparkSession.sparkContext.broadcast((np.frombuffer(b"".join(pieces), np.uint8), size, np.cumsum(size) - size))

    def run(batches):
        data, size, start = shared.value
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                column_ids = part.column(column)
                ids = column_ids.flatten().to_numpy(zero_copy_only=False)
                count = np.array([len(x) if x.is_valid else 0 for x in column_ids], np.int64)
                n = size[ids]
                total = np.concatenate([[0], np.cumsum(n)])
                text = data[np.repeat(start[ids] - total[:-1], n) + np.arange(total[-1])]
                text = np.where(text == SPACE, 32, text).astype(np.uint8).tobytes()
                ends = total[np.concatenate([[0], np.cumsum(count)])]
                own = {name: part.column(name) for name in part.schema.names}
                own[output] = pa.array([text[a + 1:b].decode() if ids.is_valid else None
                                        for a, b, ids in zip(ends[:-1], ends[1:], column_ids)], pa.string())
                yield pa.RecordBatch.from_arrays([own[name] for name in schema.names], names=schema.names)

    return encoded.mapInArrow(run, schema)


def default_model() -> str:
    """The model file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Piece ids of every text of ``documents``, and whether decoding them gives the text again."""
    docs = spark.read.parquet(join_path(tables, "documents.parquet")).select("doc_id", "text")
    both = decode(encode(docs, default_model()), default_model(), output="decoded")
    return both.select("doc_id", F.size("ids").alias("n_tokens"), "ids",
                       F.col("decoded").eqNullSafe(F.col("text")).alias("round_trip"))

"""SentencePiece encoding and decoding with an Aho-Corasick Viterbi search.

One automaton holds all pieces. A single pass over the text follows its output
links, which name every piece that ends at the current character, and keeps the
best score of each position; the way back gives the pieces. Characters without
a piece are written as bytes, so every text decodes to itself.
"""

from __future__ import annotations

import math
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from cityscope.llm.tables import read_table

SPACE = "▁"
MODEL = "piece_bpe_32k.model"
LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"
MARKS = ".,;:!?\"')]}%$&#*|+=<>/\n\t\r"
CACHED_CHUNKS = 500_000


class Vocabulary(NamedTuple):
    """Piece texts by id (bytes for byte pieces, empty for control ids), their
    scores, and the id of the piece of byte 0."""

    pieces: list[str | bytes]
    scores: list[float]


def read_vocabulary(path: str) -> Vocabulary:
    """Pieces of a SentencePiece model with byte pieces. The scores of a merge
    model are negative ranks; they become log-probabilities by Zipf's law."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces: list[str | bytes] = []
    for i in range(model.get_piece_size()):
        text = model.id_to_piece(i)
        if model.is_byte(i):
            pieces.append(bytes([int(text[3:-1], 16)]))
        else:
            pieces.append("" if model.is_control(i) or model.is_unknown(i) else text)
    scores = [model.get_score(i) for i in range(len(pieces))]
    if all(s == int(s) for s in scores):
        scores = [-math.log(2 - s) for s in scores]
    return Vocabulary(pieces, scores)


class Encoder:
    def __init__(self, vocabulary: Vocabulary):
        self.texts = [p if isinstance(p, bytes) else p.replace(SPACE, " ").encode() for p in vocabulary.pieces]
        self.bytes = {p[0]: i for i, p in enumerate(vocabulary.pieces) if isinstance(p, bytes)}
        self.automaton = ahocorasick.Automaton()
        self.lengths = [len(p) for p in vocabulary.pieces]
        named = [(p, i) for i, p in enumerate(vocabulary.pieces) if p and isinstance(p, str)]
        for piece, i in named:
            self.automaton.add_word(piece.replace(SPACE, " "), (len(piece), i, vocabulary.scores[i]))
        self.automaton.make_automaton()
        self.alphabet = {piece.replace(SPACE, " ") for piece, _ in named if len(piece) == 1}
        # Text can be cut where no piece reaches across: before a space, and
        # between a letter and a mark that follows no letter in any piece.
        pieces = "\0".join(piece for piece, _ in named)
        after = set(re.findall(f"[{LETTERS}]([{re.escape(MARKS)}])", pieces))
        cuts = re.escape("".join(m for m in MARKS if m not in after)) or "\0"
        self.chunks = re.compile(f" *[^ ](?:[^ {cuts}]++|(?<![{LETTERS}])[{cuts}])*+| +")
        if re.search(f"[^{SPACE}\0]{SPACE}", pieces):
            self.chunks = re.compile("(?s).+")
        self.unknown = min(vocabulary.scores) * 4
        self.cache: dict[str, array] = {}

    def best_pieces(self, chunk: str) -> array:
        best, last = [0.0] + [-math.inf] * len(chunk), [-1] * (len(chunk) + 1)
        settled = len(chunk) if self.alphabet.issuperset(chunk) else 0
        for end, (length, piece, score) in self.automaton.iter(chunk):
            while settled < end:  # characters without a piece are passed as bytes
                settled += 1
                if last[settled] < 0:
                    best[settled] = best[settled - 1] + self.unknown
            end += 1
            score += best[end - length]
            if score > best[end]:
                best[end], last[end] = score, piece
        ids, at = [], len(chunk)
        while at:
            piece = last[at]
            if piece >= 0:
                ids.append(piece)
                at -= self.lengths[piece]
            else:
                at -= 1
                ids.extend(self.bytes[b] for b in reversed(chunk[at].encode("utf-8", "surrogatepass")))
        ids.reverse()
        return array("i", ids)

    def encode(self, text: str) -> array:
        """Ids of the text after a leading space, which the model expects."""
        ids = array("i")
        for chunk in self.chunks.findall(f" {text}") if text else ():
            found = self.cache.get(chunk)
            if found is None:
                if len(self.cache) >= CACHED_CHUNKS:
                    self.cache.clear()
                found = self.best_pieces(chunk)
                if len(chunk) < 64:
                    self.cache[chunk] = found
            ids.extend(found)
        return ids

    def decode(self, ids: Iterable[int]) -> str:
        return b"".join(map(self.texts.__getitem__, ids)).decode("utf-8", "surrogatepass")[1:]


def encode_texts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """doc_id, n_pieces, pieces (ids) and restored of every row of ``docs``
    (doc_id, text): whether decoding the ids gives the whole text again.

    Null and empty texts have no pieces and count as restored. Repeated rows are
    encoded each; other columns are ignored."""

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                texts = [t or "" for t in part.column("text").to_pylist()]
                ids = [encoder.encode(text) for text in texts]
                lengths = np.fromiter(map(len, ids), np.int64, len(ids))
                offsets = np.concatenate(([0], np.cumsum(lengths))).astype(np.int32)
                flat = np.frombuffer(b"".join(i.tobytes() for i in ids), np.int32)
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), pa.array(lengths),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat)),
                    pa.array([encoder.decode(i) == text for i, text in zip(ids, texts)]),
                ], ["doc_id", "n_pieces", "pieces", "restored"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {kind}, n_pieces long, pieces array<int>, restored boolean"
    )


def encoded_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Every document as SentencePiece ids. The model lies in the folder
    ``tokenizers``, by default the one that TOKENIZER_DIR names."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return encode_texts(read_table(spark, root, "documents"), read_vocabulary(os.path.join(folder, MODEL)))

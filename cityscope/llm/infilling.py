"""Fill-in-the-middle training texts, made and undone with piece tables.

A document is a list of pieces, each a stretch of a buffer that never changes:
the text, or the sentinels. Cutting splits a piece, an arrangement puts the
pieces in another order, and the inverse order restores the document. No text
is copied before the result is written, and digests read piece by piece.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityscope.llm.tables import read_table

PREFIX, SUFFIX, MIDDLE = SENTINELS = ("<P>", "<S>", "<M>")
SEED = 42
INFILL_PERCENT = 50
SUFFIX_FIRST_PERCENT = 80
# A word with the white space before it, or white space at the end.
UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
# The order of the parts prefix, middle and suffix (0 to 2) in each form, each
# behind the sentinel that announces it.
ORDERS = {
    "psm": ((PREFIX, 0), (SUFFIX, 2), (MIDDLE, 1)),
    "spm": ((SUFFIX, 2), (PREFIX, 0), (MIDDLE, 1)),
}


class Piece(NamedTuple):
    buffer: str
    start: int
    end: int

    def text(self) -> str:
        return self.buffer[self.start:self.end]


def cut(piece: Piece, *places: int) -> list[Piece]:
    """The piece split at ascending places of its buffer."""
    ends = [piece.start, *places, piece.end]
    return [Piece(piece.buffer, a, b) for a, b in zip(ends, ends[1:])]


def written(pieces: Iterable[Piece]) -> str:
    return "".join(piece.text() for piece in pieces)


def digest(pieces: Iterable[Piece]) -> str:
    """Hex SHA-256 of the UTF-8 text that the pieces describe."""
    state = hashlib.sha256()
    for piece in pieces:
        state.update(piece.text().encode("utf-8", "surrogatepass"))
    return state.hexdigest()


def arrange(parts: list[Piece], form: str) -> list[Piece]:
    """Prefix, middle and suffix in the order of ``form``, with sentinels."""
    return [p for mark, part in ORDERS[form] for p in (Piece(mark, 0, len(mark)), parts[part])]


def restore(text: str, form: str) -> list[Piece]:
    """The original document as pieces of the arranged ``text``."""
    if form not in ORDERS:
        return [Piece(text, 0, len(text))]
    marks = [text.index(mark) for mark, _ in ORDERS[form]]
    stretches = cut(Piece(text, 0, len(text)), *marks)[1:]
    parts = {
        part: Piece(text, stretch.start + len(mark), stretch.end)
        for stretch, (mark, part) in zip(stretches, ORDERS[form])
    }
    return [parts[part] for part in sorted(parts)]


def draws(doc_id: object, seed: int) -> list[int]:
    """Four numbers below 2 ** 32 that depend on the document's id only."""
    name = "" if doc_id is None else str(doc_id)
    code = hashlib.sha256(f"{seed}:{name}".encode()).hexdigest()
    return [int(code[i:i + 8], 16) for i in range(0, 32, 8)]


def transform(doc_id: object, text: str, infill_percent: int, suffix_first_percent: int, seed: int) -> tuple:
    """Number of units, form, and the pieces of the result; for texts that stay
    plain, these are the text alone."""
    ends = [0, *(match.end() for match in UNIT.finditer(text))]
    one, two, chance, order = draws(doc_id, seed)
    whole = Piece(text, 0, len(text))
    if not text or chance % 100 >= infill_percent or any(mark in text for mark in SENTINELS):
        return len(ends) - 1, "plain", [whole]
    parts = cut(whole, *(ends[i] for i in sorted((one % len(ends), two % len(ends)))))
    form = "spm" if order % 100 < suffix_first_percent else "psm"
    return len(ends) - 1, form, arrange(parts, form)


def _rows(docs: DataFrame, names: list[str], each: Callable[..., tuple], added: str) -> DataFrame:
    """``docs`` with the columns ``names``, the last replaced by those of ``added``."""

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [each(*row) for row in zip(*(column.to_pylist() for column in batch.columns))]
            made = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *made], names[:-1] + new)

    types = {"string": pa.string(), "long": pa.int64()}
    new = [column.split()[0] for column in added.split(", ")]
    kinds = [types[column.split()[1]] for column in added.split(", ")]
    kept = "".join(f"`{name}` {docs.schema[name].dataType.simpleString()}, " for name in names[:-1])
    return docs.select(*names).mapInArrow(scan, kept + added)


def fill_in_middle(
    docs: DataFrame, infill_percent: int = INFILL_PERCENT,
    suffix_first_percent: int = SUFFIX_FIRST_PERCENT, seed: int = SEED,
) -> DataFrame:
    """doc_id, n (units of a word and the white space before it), form,
    prefix_chars, middle_chars, output and output_sha256 of every row of
    ``docs`` (doc_id, text).

    The form is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) or
    ``plain``, the text as it is. Texts that are empty or contain a sentinel stay
    plain; null texts are empty. Choice and cuts depend on ``seed`` and doc_id
    only, so repeated rows get the same result; a null doc_id counts as an empty
    one. Other columns are ignored."""

    def each(doc_id: object, text: str | None) -> tuple:
        n, form, pieces = transform(doc_id, text or "", infill_percent, suffix_first_percent, seed)
        sizes = {}
        if form != "plain":
            sizes = {part: pieces[2 * i + 1].end - pieces[2 * i + 1].start for i, (_, part) in enumerate(ORDERS[form])}
        return n, form, sizes.get(0), sizes.get(1), written(pieces), digest(pieces)

    return _rows(
        docs, ["doc_id", "text"], each,
        "n long, form string, prefix_chars long, middle_chars long, output string, output_sha256 string",
    )


def restored(arranged: DataFrame) -> DataFrame:
    """``arranged`` (form, output, other columns) with the original text and its
    digest, text_sha256, in the place of ``output``. Null outputs are empty."""

    def each(*row: object) -> tuple:
        pieces = restore(row[-1] or "", row[form])
        return written(pieces), digest(pieces)

    names = [name for name in arranged.columns if name != "output"]
    form = names.index("form")
    return _rows(arranged, [*names, "output"], each, "text string, text_sha256 string")


def infilling_documents(spark: SparkSession, root: str) -> DataFrame:
    """Form, cuts and digests of every document's fill-in-the-middle text, and
    the digest of the text restored from it."""
    return restored(fill_in_middle(read_table(spark, root, "documents"))).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256",
        F.col("text_sha256").alias("restored_sha256"),
    )

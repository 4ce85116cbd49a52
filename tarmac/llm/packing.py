"""Hierarchical packing of documents into training sequences of several lengths.

Every document is tokenized whole and ends with an end token.  Its full windows of the longest context become
sequences at once; the rest is routed to the shortest context tier that holds it.  Tiers are packed from the
longest down: the longest rest opens a window, whole shorter rests fill its gap, and the last gap is filled by
cutting one of them.  So no sequence needs padding; what is left over in a task at its end is cut at powers of
two.

Documents are packed inside the Spark task that reads them, in groups of bounded size: nothing is shuffled, a
lost task is simply run again with the same result, and sequences of different tasks never share a number.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_right, insort
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.tokens import encoder
from tarmac.llm.words import blocks

#: Context sizes that sequences are packed to.
TIERS = (2048, 1024, 512, 256)
#: Tokens of one training step's group of sequences.
STEP_TOKENS = 64 * 2048
#: Rests of documents that are packed together, each shorter than the longest tier.
GROUP = 4096

_SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long, sequence_length int, step_group long"
)


def fill_windows(
    rests: list[tuple[int, int, int]], tiers: tuple[int, ...], last: bool
) -> tuple[list[tuple[int, list[tuple[int, int, int]]]], list[tuple[int, int, int]]]:
    """Pack pieces ``(length, key, start)`` into full windows; return those and the pieces left over.

    A window of a tier is opened by a piece over half its size (any piece for the shortest tier).  Whole pieces
    fill it, the longest that fits first; if none fits, one is cut.  Pieces are left over when they cannot fill
    a window; if ``last``, they are cut at powers of two instead.
    """
    pieces, total, full = sorted(rests), sum(r[0] for r in rests), []

    def window(size: int) -> None:
        nonlocal total
        gap, inside = size, []
        while gap:
            at = bisect_right(pieces, (gap, float("inf"), 0))
            length, key, start = pieces.pop(at - 1 if at else 0)
            if length > gap:
                insort(pieces, (length - gap, key, start + gap))
                length = gap
            inside.append((key, start, length))
            gap -= length
        total -= size
        full.append((size, inside))

    for size, below in zip(tiers, (*tiers[1:], 0), strict=True):
        while total >= size and pieces[-1][0] > below:
            window(size)
    while last and total:
        window(1 << (total.bit_length() - 1))
    return full, pieces


def _packer(path: str, end_id: int, tiers: tuple[int, ...], step_tokens: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    longest = tiers[0]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context = TaskContext.get()
        first = (context.partitionId() if context else 0) << 33
        rests: list[tuple[int, int, int]] = []
        kept: dict[int, tuple[int | None, int, int, np.ndarray]] = {}  # doc_id, tokens before, all tokens, ids
        done: dict[int, int] = {}  # tokens by sequence length
        rows: list[tuple] = []
        sequences = documents = 0

        def add(size: int, inside: list[tuple[int | None, int, int, np.ndarray]]) -> None:
            nonlocal sequences
            tier = next((i for i, t in enumerate(tiers) if t == size), len(tiers))
            step = first | done.get(tier, 0) // step_tokens << 4 | tier
            done[tier] = done.get(tier, 0) + size
            offset = 0
            for doc_id, start, tokens, ids in inside:
                rows.append((doc_id, start, len(ids), zlib.crc32(ids), tokens, first | sequences, offset, size, step))
                offset += len(ids)
            sequences += 1

        def flush(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal rests
            full, rests = fill_windows(rests, tiers, last)
            for size, inside in full:
                add(size, [(kept[k][0], kept[k][1] + a, kept[k][2], kept[k][3][a : a + n]) for k, a, n in inside])
            left = {k for _, k, _ in rests}
            for k in kept.keys() - left:
                del kept[k]
            if rows:
                columns = [pa.array(c, pa.int32() if i == 7 else pa.int64()) for i, c in enumerate(zip(*rows, strict=True))]
                rows.clear()
                yield pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in _SCHEMA.split(", ")])

        encode = encoder(path).encode
        for batch in batches:
            for at, texts in blocks(batch.column(1)):
                found = encode(texts)
                for i, doc_id in enumerate(batch.column(0).slice(at, len(texts)).to_pylist()):
                    ids = np.append(found.ids[found.bounds[i] : found.bounds[i + 1]], np.uint32(end_id)).astype("<u4")
                    whole = len(ids) // longest * longest
                    for start in range(0, whole, longest):
                        add(longest, [(doc_id, start, len(ids), ids[start : start + longest])])
                    if whole < len(ids):
                        kept[documents] = (doc_id, whole, len(ids), ids[whole:].copy())
                        rests.append((len(ids) - whole, documents, 0))
                        documents += 1
                if len(rests) >= GROUP or len(rows) >= GROUP:
                    yield from flush(last=False)
        yield from flush(last=True)

    return pack


def pack_documents(
    docs: DataFrame,
    vocabulary: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    end_id: int = 1,
    tiers: tuple[int, ...] = TIERS,
    step_tokens: int = STEP_TOKENS,
) -> DataFrame:
    """Pack all documents into sequences; one row per piece of a document.

    ``vocabulary`` is the path of a byte-level BPE vocabulary for the ``tokenizers`` library that every machine
    can read (default: ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``).  ``tiers`` are powers of two, longest first.

    Returns ``doc_id, start`` (the document's tokens before the piece), ``length``, ``ids_crc32`` (of the ids as
    unsigned little-endian 32-bit numbers), ``doc_tokens``, ``sequence_id``, ``offset`` (the piece's place in its
    sequence), ``sequence_length`` and ``step_group``: sequences of one length that make one training step, with
    the same number of tokens in each but the last of a task.  Null and empty texts consist of the end token;
    repeated rows are packed once per row; other columns are ignored; no documents give no rows.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(_packer(path, end_id, tiers, step_tokens), _SCHEMA)

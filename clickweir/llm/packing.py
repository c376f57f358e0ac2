"""Pack documents into training sequences with bounded-space best-fit bin packing (Csirik and Johnson, 2001).

Each partition is packed in a streaming pass with a fixed number of open bins, so memory use is independent of
input size. Only the bins still open at the end of a partition are shuffled, in order to merge them.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial, reduce
from itertools import batched, count
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from clickweir.llm.arrays import iter_text_slices, limit_arrow_batch_size
from clickweir.llm.tokenizing import ID_TYPE, TextEncoder
from clickweir.session import materialize

ROWS_PER_BATCH = 1024
INTEGER_COLUMNS = (
    "doc_id",
    "start",
    "doc_tokens",
    "length",
    "sequence_id",
    "offset",
    "lane",
)
PIECE_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in INTEGER_COLUMNS), ("ids", pa.binary())]
)


@dataclass(frozen=True)
class PackingConfig:
    """Settings for packing sequences of at most ``capacity`` tokens, with up to ``open_windows`` open bins per task.

    A bin that must close with more than ``max_padding`` free slots is first filled with the start of the next
    document. Set ``max_padding`` to ``capacity`` to split only documents longer than a sequence. Each merge task
    repacks the open bins of ``fan_in`` upstream tasks.
    """

    capacity: int = 2048
    open_windows: int = 64
    max_padding: int = 16
    fan_in: int = 64

    def __post_init__(self):
        if self.capacity < 1 or self.open_windows < 1 or self.fan_in < 2:
            raise ValueError(
                "capacity and open_windows must be at least 1, and fan_in at least 2"
            )


class Piece(NamedTuple):
    """A contiguous span of a document's token ``ids``, beginning at token offset ``start``."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: memoryview

    @property
    def length(self) -> int:
        return len(self.ids) // ID_TYPE.itemsize


@dataclass
class PackingBin:
    free: int
    pieces: list[Piece] = field(default_factory=list)

    def take(self, piece: Piece) -> Piece:
        """Add as much of ``piece`` as fits and return the remainder."""
        n_tokens = min(self.free, piece.length)
        self.pieces.append(piece._replace(ids=piece.ids[: n_tokens * ID_TYPE.itemsize]))
        self.free -= n_tokens
        return piece._replace(
            start=piece.start + n_tokens, ids=piece.ids[n_tokens * ID_TYPE.itemsize :]
        )


def pack_documents(
    docs: DataFrame,
    encoder: TextEncoder,
    packing: PackingConfig = PackingConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize and pack all documents, returning one row per piece. Every token belongs to exactly one piece.

    Each row has ``doc_id``, ``start`` within the document, the document's ``doc_tokens``, the piece's ``length``,
    its ``sequence_id`` and ``offset`` in that sequence, and its ``ids`` as little-endian 32-bit integers. Sequence
    ids are unique but not consecutive, and the result depends on how ``docs`` is partitioned.

    A null or empty text yields only the end-of-document token. Every row is packed, including duplicates and
    rows with a null id. Other columns are ignored, and empty input produces no pieces.
    """
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(
        F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text")
    )
    schema = from_arrow_schema(PIECE_SCHEMA)
    is_leftover = F.col("sequence_id").isNull()
    # Each Python worker keeps its own copy of a broadcast value, so the word cache is reused across its tasks.
    word_cache = docs.sparkSession.sparkContext.broadcast(encoder.new_cache())
    pack_partition = partial(
        _pack_partition, encoder=encoder, known_words=word_cache, packing=packing
    )
    levels = [materialize(texts.mapInArrow(pack_partition, schema))]
    word_cache.destroy()
    while (
        max_lane := levels[-1].where(is_leftover).select(F.max("lane")).first()[0]
    ) is not None:
        repack = partial(
            _repack_open_bins,
            packing=packing,
            level=len(levels),
            last=max_lane < packing.fan_in,
        )
        leftovers = (
            levels[-1]
            .where(is_leftover)
            .withColumn("lane", F.floor(F.col("lane") / packing.fan_in))
        )
        levels.append(
            materialize(
                leftovers.groupBy("lane").applyInArrow(
                    lambda pieces: repack(pieces), schema
                )
            )
        )
    return reduce(DataFrame.union, levels).where(~is_leftover).drop("lane")


def build_sequences(
    pieces: DataFrame, capacity: int = PackingConfig.capacity, pad_id: int = 0
) -> DataFrame:
    """Assemble pieces into training rows: ``sequence_id``, ``ids`` padded to ``capacity``, and piece ``lengths``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "ids"))
    ).alias("pieces")
    concatenated = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded = F.rpad(
        concatenated,
        capacity * ID_TYPE.itemsize,
        F.lit(pad_id.to_bytes(ID_TYPE.itemsize, "little")),
    )
    grouped = pieces.groupBy("sequence_id").agg(sorted_pieces)
    return grouped.select(
        "sequence_id", padded.alias("ids"), F.col("pieces.length").alias("lengths")
    )


def pack_best_fit(
    pieces: Iterable[Piece], packing: PackingConfig
) -> Iterator[tuple[PackingBin, bool]]:
    """Yield ``(bin, is_closed)`` pairs: each bin as soon as it closes, then any bins still open at the end."""
    open_bins: list[PackingBin] = []
    free_space = attrgetter("free")
    for piece in pieces:
        while piece.length:
            best_fit_idx = bisect_left(open_bins, piece.length, key=free_space)
            if best_fit_idx < len(open_bins):
                current_bin = open_bins.pop(best_fit_idx)
            elif (
                piece.length >= packing.capacity
                or len(open_bins) < packing.open_windows
            ):
                current_bin = PackingBin(packing.capacity)
            elif (current_bin := open_bins.pop(0)).free <= packing.max_padding:
                yield current_bin, True
                continue
            piece = current_bin.take(piece)
            if current_bin.free:
                insort(open_bins, current_bin, key=free_space)
            else:
                yield current_bin, True
    yield from ((open_bin, False) for open_bin in open_bins)


def _pack_partition(
    batches: Iterator[pa.RecordBatch],
    encoder: TextEncoder,
    known_words: Broadcast,
    packing: PackingConfig,
) -> Iterator[pa.RecordBatch]:
    def tokenize_documents() -> Iterator[Piece]:
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_text_slices(batch["text"])
        ):
            encoded = encoder.encode(rows["text"], known_words.value)
            for doc_id, ids in zip(rows["doc_id"].to_pylist(), encoded, strict=True):
                yield Piece(doc_id, 0, len(ids) // ID_TYPE.itemsize, memoryview(ids))

    return _to_piece_batches(
        pack_best_fit(tokenize_documents(), packing),
        TaskContext.get().partitionId(),
        level=0,
        last=False,
    )


def _repack_open_bins(
    leftovers: pa.Table, packing: PackingConfig, level: int, last: bool
) -> pa.Table:
    """Repack the open bins of several partitions (``lane`` values), longest pieces first."""
    sort_keys = [
        ("length", "descending"),
        ("doc_id", "ascending"),
        ("start", "ascending"),
    ]
    rows = leftovers.sort_by(sort_keys).to_pylist()
    pieces = (
        Piece(row["doc_id"], row["start"], row["doc_tokens"], memoryview(row["ids"]))
        for row in rows
    )
    return pa.Table.from_batches(
        _to_piece_batches(pack_best_fit(pieces, packing), rows[0]["lane"], level, last),
        PIECE_SCHEMA,
    )


def _to_piece_batches(
    windows: Iterator[tuple[PackingBin, bool]],
    partition_id: int,
    level: int,
    last: bool,
) -> Iterator[pa.RecordBatch]:
    """Convert a partition's bins to piece batches. Open bins get a null sequence id, except on the ``last`` level."""
    sequence_ids = count((partition_id << 5 | level) << 32)

    def iter_rows() -> Iterator[tuple]:
        for current_bin, is_closed in windows:
            sequence_id = next(sequence_ids) if is_closed or last else None
            offset = 0
            for piece in current_bin.pieces:
                doc_fields = piece.doc_id, piece.start, piece.doc_tokens
                yield *doc_fields, piece.length, sequence_id, offset, partition_id, bytes(
                    piece.ids
                )
                offset += piece.length

    for batch in batched(iter_rows(), ROWS_PER_BATCH):
        yield pa.record_batch(list(zip(*batch, strict=True)), schema=PIECE_SCHEMA)

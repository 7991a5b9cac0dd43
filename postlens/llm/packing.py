"""Documents packed into as few token sequences of a fixed length as best-two-fit finds.

A sequence is filled greedily with the longest documents that fit.  If a gap
is left, its shortest document makes room for two unpacked ones that fill the
wider gap more tightly.

Only lengths matter for that, so the plan is made on the counts of each length
and not on documents: a filling is repeated for as many sequences as the counts
allow.  The plan has at most a few entries per length, however large the table
is.  Documents then find their place by their number among those of the same
length.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.tables import documents, number_within, written
from postlens.llm.text_arrays import text_blocks
from postlens.llm.token_ids import UnitEncoder

END_ID = 1
SEQUENCE_TOKENS = 4096
PIECES = "id long, piece int, start long, length int, ids_crc32 long"
PLAN = "length int, first long, last long, per_sequence int, sequence long, place long"


def token_pieces(docs: DataFrame, tokenizer: str, most: int = SEQUENCE_TOKENS, id_col: str = "doc_id",
                 text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """Documents as token ids, ended by id 1 and cut only where longer than ``most``.

    ``tokenizer`` is the path of a vocabulary file that every executor has.
    ``with_ids`` adds the ids themselves.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = UnitEncoder(tokenizer)
        for batch in batches:
            names = batch.column(0)
            for first, data, starts in text_blocks(batch.column(1)):
                ids, bounds = encoder.encode(data, starts)
                rows = []
                for i, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
                    own = np.append(ids[a:b], np.uint32(END_ID)).astype("<u4")
                    for piece, at in enumerate(range(0, len(own), most)):
                        part = own[at:at + most]
                        rows.append((first + i, piece, at, len(part), zlib.crc32(part.tobytes()), part))
                row, piece, at, length, crc, part = zip(*rows)
                out = [names.take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(at, pa.int64()),
                       pa.array(length, pa.int32()), pa.array(crc, pa.int64())]
                columns = ["id", "piece", "start", "length", "ids_crc32"]
                if with_ids:
                    out.append(pa.array(part, pa.list_(pa.int64())))
                    columns.append("ids")
                yield pa.RecordBatch.from_arrays(out, columns)

    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(cut, PIECES + ", ids array<long>" * with_ids))


def fillings(counts: dict[int, int], capacity: int) -> Iterator[tuple[int, list[tuple[int, int]]]]:
    """Yield (sequences, [(length, documents of that length in each)]) until all ``counts`` are used up."""
    left = np.zeros(capacity + 1, np.int64)
    for length, count in counts.items():
        left[length] = count
    lengths = sorted(counts)
    while lengths:
        bin_: dict[int, int] = {}
        gap, at = capacity, len(lengths)
        while at := bisect_right(lengths, gap, hi=at):
            length = lengths[at - 1]
            bin_[length] = min(gap // length, int(left[length]))
            gap -= length * bin_[length]
            at -= 1
        if gap and bin_:
            _swap_for_two(bin_, gap, left)
        times = min(int(left[length]) // number for length, number in bin_.items())
        for length, number in bin_.items():
            left[length] -= times * number
        lengths = [length for length in lengths if left[length]]
        yield times, sorted(bin_.items(), reverse=True)


def _swap_for_two(bin_: dict[int, int], gap: int, left: np.ndarray) -> None:
    """Replace the shortest document in ``bin_`` by the two unpacked ones that fit its widened gap best."""
    shortest = min(bin_)
    room = gap + shortest
    free = left[:room + 1].copy()
    for length, number in bin_.items():
        if length <= room:
            free[length] -= number
    lengths = np.flatnonzero(free)
    if not len(lengths):
        return
    upto = np.maximum.accumulate(np.where(free > 0, np.arange(room + 1), 0))
    partner = upto[room - lengths]
    alone = (partner == lengths) & (free[lengths] < 2)
    partner[alone] = upto[lengths[alone] - 1]
    both = np.where(partner > 0, lengths + partner, 0)
    best = int(both.argmax())
    if both[best] > shortest:
        bin_[shortest] -= 1
        if not bin_[shortest]:
            del bin_[shortest]
        for length in (int(lengths[best]), int(partner[best])):
            bin_[length] = bin_.get(length, 0) + 1


def plan(counts: dict[int, int], capacity: int) -> list[tuple]:
    """Rows of ``PLAN``: which documents of a length go where."""
    rows, used, sequence = [], dict.fromkeys(counts, 0), 0
    for times, filling in fillings(counts, capacity):
        place = 0
        for length, number in filling:
            first = used[length]
            used[length] += times * number
            rows.append((length, first, used[length], number, sequence, place))
            place += length * number
        sequence += times
    return rows


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity`` tokens.

    ``pieces`` is a written table with ``id``, ``piece`` and ``length``.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = pieces.sparkSession.createDataFrame(plan(counts, capacity), PLAN)
    number = F.col("number") - F.col("first")
    return (number_within(pieces, "length", ["id", "piece"], "number")
            .join(F.broadcast(places), "length")
            .where((F.col("number") >= F.col("first")) & (F.col("number") < F.col("last")))
            .withColumn("sequence_id", F.col("sequence") + F.floor(number / F.col("per_sequence")))
            .withColumn("offset", F.col("place") + number % F.col("per_sequence") * F.col("length"))
            .drop("number", "first", "last", "per_sequence", "sequence", "place"))


def packed(docs: DataFrame, tokenizer: str | None = None, with_ids: bool = False) -> DataFrame:
    """All documents as pieces with their place in a sequence of at most 4096 tokens.

    ``tokenizer`` defaults to ``word_bpe_49k.json`` in the folder named by the
    environment variable TOKENIZER_DIR.  Null and empty texts are the end id
    alone.  Repeated rows are packed like any others; an empty table gives no
    rows, and other columns are ignored.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(written(token_pieces(docs, path, with_ids=with_ids), "packing")).withColumnRenamed("id", "doc_id")


def document_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document with its sequence and its offset there."""
    return packed(documents(spark, folder)).select(
        "doc_id", "piece", "start", F.col("length").cast("long"), "ids_crc32", "sequence_id", "offset")

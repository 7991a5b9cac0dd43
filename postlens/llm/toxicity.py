"""Toxicity of whole texts: a recurrent network reads overlapping windows of words.

Windows of a document inherit its label in training.  A document's score is
that of its most toxic window, so an insult counts wherever it stands.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.labelled import in_fold, labelled_sample
from postlens.llm.recurrent import WindowNetwork, chance
from postlens.llm.tables import documents
from postlens.llm.text_arrays import lowered, span_hashes, text_blocks
from postlens.sources.tables import read_table

WINDOW_WORDS, WINDOW_STEP = 96, 72
WINDOWS_AT_ONCE = 1024
#: Inputs of a word: itself, its first four and six bytes, and its last four, each hashed to a number.
CHANNELS = 4
KEYS = 1 << 20
#: Embedding rows of a channel: 0 is no word, 1 any input that doesn't point to toxic text.
MOST_KNOWN = 1 << 12
#: How much more often than by chance a known input stands in toxic text, and in how many standard deviations.
LEAST_LIFT, LEAST_DEVIATIONS = 3, 4
FOLDS, HELD_OUT_FOLD = 4, 2
REJECTED_SCORE = 0.3
MOST_LABELLED, MOST_WINDOWS, TRAINING_STEPS = 8_000, 16_000, 200

WORD_BYTE = np.zeros(256, bool)
WORD_BYTE[[*b"0123456789abcdefghijklmnopqrstuvwxyz", *range(0x80, 0x100)]] = True


def windows(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (text of each window, the keys of its words' inputs) for a block of texts; 0 is no word.

    Windows begin every 72 words and hold 96, so each two neighbours share 24.
    """
    row = 0
    for _, data, starts in text_blocks(texts):
        data = lowered(data)
        word = WORD_BYTE[data]
        turns = np.flatnonzero(word[1:] != word[:-1]) + 1
        turns = np.concatenate(([0], turns)) if word[0] else turns
        first, last = turns[0::2], turns[1::2]
        spans = [(first, last), (first, np.minimum(first + 4, last)), (first, np.minimum(first + 6, last)), (np.maximum(last - 4, first), last)]
        keys = np.zeros((CHANNELS, len(first) + 1), np.int32)
        for channel, (a, b) in enumerate(spans):
            keys[channel, :-1] = span_hashes(data, a, b) % np.uint64(KEYS - 1) + np.uint64(1)
        bounds = np.searchsorted(first, starts)
        count = np.diff(bounds)
        number = np.where(count > 0, np.maximum(0, -(-(count - WINDOW_WORDS) // WINDOW_STEP)) + 1, 0)
        text = np.repeat(np.arange(len(count)), number)
        nth = np.arange(len(text)) - np.repeat(np.cumsum(number) - number, number)
        places = (bounds[:-1][text] + nth * WINDOW_STEP)[:, None] + np.arange(WINDOW_WORDS)
        places = np.where(places < bounds[1:][text][:, None], places, len(first))
        yield row + text, keys[:, places]
        row += len(count)


class ToxicityModel(NamedTuple):
    """The keys of each channel that point to toxic text, and the network that reads them."""

    telling: list[np.ndarray]
    network: WindowNetwork

    def scorer(self) -> Callable[[np.ndarray], np.ndarray]:
        """A function from the keys of windows to the probabilities that they are toxic."""
        known = [embedding_rows(keys) for keys in self.telling]
        return lambda keys: chance(self.network.logits(np.stack([rows[channel] for rows, channel in zip(known, keys)])))


def embedding_rows(telling: np.ndarray) -> np.ndarray:
    """The embedding row of every possible key."""
    rows = np.ones(KEYS, np.int16)
    rows[0] = 0
    rows[telling] = np.arange(2, len(telling) + 2)
    return rows


def telling_keys(keys: np.ndarray, following: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """The keys of one channel that stand in toxic windows far more often than by chance, the surest first.

    A key counts once with each word that follows it, so neither copies of a
    text nor a word repeated in a row add evidence.
    """
    places = keys.astype(np.int64) * KEYS + following
    counts = [np.bincount(np.unique(places[side]) // KEYS, minlength=KEYS).astype(float) for side in (toxic, ~toxic)]
    counts[0][0] = counts[1][0] = 0
    every = counts[0] + counts[1]
    share = counts[0].sum() / max(every.sum(), 1)
    deviations = (counts[0] - every * share) / np.sqrt(np.maximum(every * share * (1 - share), 1e-9))
    telling = np.flatnonzero((counts[0] >= LEAST_LIFT * share * every) & (deviations >= LEAST_DEVIATIONS) & (every > 2))
    return telling[np.argsort(-deviations[telling], kind="stable")][:MOST_KNOWN - 2]


def labelled_windows(docs: DataFrame, labels: DataFrame, label: str) -> tuple[np.ndarray, np.ndarray]:
    """The keys (channel, window, place) and labels of at most 16,000 windows of 8,000 labelled documents."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, keys in windows(batch.column(1)):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(text)), batch.column(2).take(pa.array(text)),
                     pa.array([k.tobytes() for k in keys.transpose(1, 0, 2)], pa.binary())], ["id", "label", "keys"])

    sample = labelled_sample(docs, labels, label, in_fold("doc_id", FOLDS, HELD_OUT_FOLD), MOST_LABELLED)
    found = (sample.select("id", "text", "label").mapInArrow(cut, "id long, label int, keys binary")
             .orderBy(F.xxhash64("keys", "id"), "label").limit(MOST_WINDOWS).select("label", "keys").toArrow())
    joined = found["keys"].combine_chunks().cast(pa.binary(CHANNELS * WINDOW_WORDS * 4)).buffers()[1]
    keys = np.frombuffer(joined, np.int32, found.num_rows * CHANNELS * WINDOW_WORDS) if found.num_rows else np.zeros(0, np.int32)
    return keys.reshape(-1, CHANNELS, WINDOW_WORDS).transpose(1, 0, 2).copy(), found["label"].to_numpy() == 1


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic") -> ToxicityModel:
    """Fit on a bounded sample of labelled documents; without any, every text scores alike."""
    keys, toxic = labelled_windows(docs, labels, label)
    pa.default_memory_pool().release_unused()  # else the process keeps what the sample took
    network = WindowNetwork([MOST_KNOWN] * CHANNELS)
    if not len(toxic):
        return ToxicityModel([np.zeros(0, np.int64)] * CHANNELS, network)
    following = np.pad(keys[0], ((0, 0), (0, 1)))[:, 1:]
    telling = [telling_keys(channel, following, toxic) for channel in keys]
    rows = np.stack([embedding_rows(own)[channel] for own, channel in zip(telling, keys)])
    network.fit(rows, toxic.astype(np.float32), TRAINING_STEPS)
    return ToxicityModel(telling, network)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """All columns of ``docs`` and ``toxicity_score``, that of the worst window of the whole text.

    Null texts and texts without words score 0.  Rows are scored apart, so
    repeated ones agree; a column named ``toxicity_score`` is replaced.
    """
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        worst, chances = np.zeros(len(texts)), model.scorer()
        for text, keys in windows(pa.array(texts, pa.string())):
            for at in range(0, len(text), WINDOWS_AT_ONCE):
                part = slice(at, at + WINDOWS_AT_ONCE)
                np.maximum.at(worst, text[part], chances(keys[:, part]))
        return pd.Series(worst)

    return docs.withColumn("toxicity_score", score("text"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document."""
    docs = documents(spark, folder)
    model = train(docs, read_table(spark, folder, "labels"))
    return score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", in_fold("doc_id", FOLDS, HELD_OUT_FOLD).alias("held_out"), F.col("toxicity_score").alias("score"),
        (F.col("toxicity_score") >= REJECTED_SCORE).cast("int").alias("predicted"))

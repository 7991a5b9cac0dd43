"""Near-duplicate documents by MinHash: equal runs of words in at least 80 % of the union.

1. Every text becomes its set of shingles; documents with equal sets form a
   class, and only one of each class goes on.
2. 160 universal hash minima of a set make 32 band keys of five.  Two sets with
   a similarity of 0.8 share no key three times in a million, whatever the
   length of a shingle.
3. In a bucket of equal keys each class is held against the smallest one there,
   its hub, so a bucket of any size gives no more pairs than it has members.
4. Pairs whose signatures rule out the threshold go; the others are confirmed on
   their full sets, and the links give components.
5. Documents with the same hub that are still in different components are tried
   among each other: as pairs where there are few, and in blocks that are
   compared as a whole, and report only what is linked, where there are many.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.components import connected_components
from postlens.llm.cover_tree import Links, record
from postlens.llm.tables import documents, written
from postlens.llm.text_arrays import lowered, mixed, span_hashes, text_blocks, word_bounds

BANDS, BAND_ROWS = 32, 5
MINIMA = BANDS * BAND_ROWS
#: Percent of the union that linked documents share at least.
LINKED_PERCENT = 80
#: Signatures that agree in less rule a link out: over five standard deviations below the threshold.
LEAST_AGREEMENT = 0.6
#: Pairs with the same first document that one task compares in a row.
PAIRS_TOGETHER = 200
#: Documents with one hub up to which their pairs are listed; beyond it they are compared in blocks.
MOST_LISTED = 32
BLOCK_DOCUMENTS = 256
SKETCH = "id long, n_shingles long, set_a long, set_b long, signature binary, bands array<long>"
PAIRED = "hub long, id long, linked boolean, distance double"

_random = np.random.default_rng(20)
MULTIPLIERS = (_random.integers(0, 1 << 32, MINIMA, np.uint32) | np.uint32(1))[:, None]
OFFSETS = _random.integers(0, 1 << 32, MINIMA, np.uint32)[:, None]
FACTOR = np.uint64(0xD6E8FEB86659FD93)


def shingle_sets(texts: pa.Array, length: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's runs of ``length`` neighbouring words.

    A text of fewer words is a shingle of its own; a text without words has none.
    """
    for _, data, starts in text_blocks(texts):
        data = lowered(data)
        first, last = word_bounds(data)
        words = span_hashes(data, first, last)
        n_runs = max(0, len(words) - length + 1)
        runs = words[:n_runs]
        for i in range(1, length):
            runs = mixed(runs * FACTOR + words[i:i + n_runs])
        bounds = np.searchsorted(first, starts).tolist()
        for a, b in zip(bounds[:-1], bounds[1:]):
            if b - a >= length:
                yield np.unique(runs[a:b - length + 1])
                continue
            short = mixed(words[a:min(a + 1, b)] ^ FACTOR)
            for i in range(a + 1, b):
                short = mixed(short * FACTOR + words[i:i + 1])
            yield short


def minima(shingles: np.ndarray) -> np.ndarray:
    """The least value of each hash function over the set, in slices of bounded memory."""
    keys = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(MINIMA, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(keys), 4096):
        np.minimum(least, (MULTIPLIERS * keys[at:at + 4096] + OFFSETS).min(1), out=least)
    return least


def sketches(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Per row of (id, text): set size, a 128-bit key of the set, signature and band keys."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, sums, signatures, bands = [], [], [], []
            for shingles in shingle_sets(batch.column(1), shingle_words):
                sizes.append(len(shingles))
                sums.append((shingles.sum(dtype=np.uint64), mixed(shingles * FACTOR).sum(dtype=np.uint64)))
                if not len(shingles):
                    signatures.append(None)
                    bands.append(None)
                    continue
                least = minima(shingles)
                keys = np.arange(BANDS, dtype=np.uint64)
                for column in least.reshape(BANDS, BAND_ROWS).T:
                    keys = mixed(keys * FACTOR + column)
                signatures.append(least.astype(np.uint8).tobytes())
                bands.append(keys.view(np.int64))
            set_a, set_b = np.array(sums, np.uint64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(set_a.astype(np.int64)), pa.array(set_b.astype(np.int64)),
                 pa.array(signatures, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                ["id", "n_shingles", "set_a", "set_b", "signature", "bands"])

    return docs.mapInArrow(sketch, SKETCH)


def plausible(pairs: DataFrame, signatures: DataFrame) -> DataFrame:
    """The pairs (hub, id) whose signatures allow a link."""
    def agree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint8).reshape(-1, MINIMA) for i in (2, 3))
                keep = pa.array((a == b).mean(1) >= LEAST_AGREEMENT)
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["hub", "id"]).filter(keep)

    return (pairs.join(signatures.select("id", F.col("signature").alias("own")), "id")
            .join(signatures.select(F.col("id").alias("hub"), "signature"), "hub")
            .select("hub", "id", "own", "signature").mapInArrow(agree, "hub long, id long"))


def confirmed(pairs: DataFrame, docs: DataFrame, shingle_words: int) -> DataFrame:
    """The pairs (hub, id) with their exact distance and whether they are linked.

    A hub's text goes to each task that compares some of its pairs, so a hub
    with any number of pairs is no burden to a single one.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = np.zeros(0, np.uint64)
        for batch in batches:
            rows = []
            hubs, ids = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for hub, id_, shingles in zip(hubs, ids, shingle_sets(batch.column(2), shingle_words), strict=True):
                if hub == id_:
                    own = shingles
                    continue
                both = len(np.intersect1d(own, shingles, assume_unique=True))
                union = len(own) + len(shingles) - both
                rows.append((hub, id_, 100 * both >= LINKED_PERCENT * union, 1 - both / union))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["hub", "id", "linked", "distance"])

    degrees = pairs.groupBy("hub").agg(F.ceil(F.count(F.lit(1)) / PAIRS_TOGETHER).alias("parts"))
    dealt = pairs.join(degrees, "hub").select("hub", "id", F.pmod(F.xxhash64("id"), "parts").alias("part"))
    own = degrees.select("hub", F.col("hub").alias("id"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    return (docs.join(dealt.union(own).hint("merge"), "id").repartition("hub", "part")
            .sortWithinPartitions("hub", "part", F.col("id") != F.col("hub"))
            .select("hub", "id", "text").mapInArrow(compare, PAIRED))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 2) -> DataFrame:
    """One row per document: ``n_shingles``, ``component_id`` and ``kept``.

    Documents are compared by their runs of ``shingle_words`` words; longer runs
    link fewer documents, as each changed word alters more of them.

    A document's component is the smallest id that links reach from it; that
    document is kept.  Null and empty texts have no shingles and are linked
    with nothing.  Rows that share an id count as one document.  A row with a
    null id is linked with nothing and kept.  An empty table gives no rows;
    other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    every = written(sketches(texts, shingle_words), "text-dedup")
    named = every.where("n_shingles > 0 and id is not null")
    classes = written(named.groupBy("set_a", "set_b").agg(F.min("id").alias("class_id")), "text-dedup")
    leaders = written(named.join(classes.select(F.col("class_id").alias("id"), "set_a", "set_b"), ["id", "set_a", "set_b"])
                      .dropDuplicates(["id"]).select("id", "signature", "bands"), "text-dedup")
    in_band = leaders.select("id", F.explode("bands").alias("band"))
    hubs = in_band.groupBy("band").agg(F.min("id").alias("hub"), F.max("id").alias("last")).where("hub < last")
    pairs = written(in_band.join(hubs.select("band", "hub"), "band").where("id != hub").select("hub", "id").distinct(), "text-dedup")
    found = written(confirmed(written(plausible(pairs, leaders), "text-dedup"), texts, shingle_words), "text-dedup")
    groups = written(connected_components(found.where("linked").select("hub", "id")), "text-dedup")
    few, many = apart(pairs, groups, found)
    more = written(confirmed(written(plausible(few, leaders), "text-dedup"), texts, shingle_words).where("linked").select("hub", "id")
                   .union(linked_in_blocks(many, texts, shingle_words)), "text-dedup")
    if not more.isEmpty():
        groups = connected_components(groups.union(more))
    # a class may be linked under one of its ids while its rows share other ids
    joined = classes.join(groups, classes["class_id"] == groups["node"], "left").select(
        "set_a", "set_b", F.coalesce("component", "class_id").alias("component_id"))
    component = F.when((F.col("n_shingles") > 0) & F.col("id").isNotNull(), F.col("component_id")).otherwise(F.col("id"))
    return every.select("id", "n_shingles", "set_a", "set_b").join(joined, ["set_a", "set_b"], "left").select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept"))


def apart(pairs: DataFrame, groups: DataFrame, found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What is left to compare among documents with one hub: pairs (hub, id), and members of the large groups.

    Two documents whose distances to their hub differ by more than a link
    allows can't be linked, and are no pair.
    """
    members = (pairs.join(groups.withColumnRenamed("node", "id"), "id", "left")
               .join(found.select("hub", "id", "distance"), ["hub", "id"], "left")
               .select("hub", "id", F.coalesce("component", "id").alias("component"), "distance"))
    sizes = (members.groupBy("hub").agg(F.count(F.lit(1)).alias("size"), F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low < high").select("hub", "size"))
    members = written(members.join(sizes, "hub"), "text-dedup")
    small = members.where(F.col("size") <= MOST_LISTED)
    other = small.select("hub", F.col("id").alias("other"), F.col("component").alias("away"), F.col("distance").alias("far"))
    near = F.coalesce(F.abs(F.col("distance") - F.col("far")) <= 1 - LINKED_PERCENT / 100 + 1e-9, F.lit(True))
    few = (small.join(other, "hub").where((F.col("component") < F.col("away")) & near)
           .select(F.least("id", "other").alias("hub"), F.greatest("id", "other").alias("id")).distinct())
    return few, members.where(F.col("size") > MOST_LISTED).select("hub", "id", "size")


def linked_in_blocks(members: DataFrame, docs: DataFrame, shingle_words: int) -> DataFrame:
    """(hub, id): each member with the smallest one that links within two blocks lead to.

    A group is dealt into blocks of bounded size, and each two of them meet in
    one task, so no task holds a whole group and no pair is listed.
    """
    def compare(rows: pa.Table) -> pa.Table:
        sets = list(shingle_sets(rows["text"].combine_chunks(), shingle_words))
        ids = rows["id"].to_numpy()
        shared, counts = np.unique(np.concatenate(sets), return_counts=True)
        shared = shared[counts > 1]
        holds = np.zeros((len(sets), len(shared)), np.float32)
        for row, own in zip(holds, sets):
            row[np.isin(shared, own, assume_unique=True)] = 1
        both = (holds @ holds.T).astype(np.int64)
        sizes = np.array([len(own) for own in sets])
        linked = (100 * both >= LINKED_PERCENT * (sizes[:, None] + sizes - both)) & (ids[:, None] != ids)
        links, every = Links(ids, np.ones(len(ids), np.int64)), np.arange(len(ids))
        if linked.any():
            record(linked, links, every, links, every, once=True)
        changed = links.least != ids
        return pa.table([links.least[changed], ids[changed]], ["hub", "id"])

    blocks = F.ceil(F.col("size") / BLOCK_DOCUMENTS)
    dealt = (members.withColumn("own", F.pmod(F.xxhash64("id"), blocks))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
             .select("hub", "id", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b")))
    return (docs.join(dealt.hint("merge"), "id").groupBy("hub", "a", "b")
            .applyInArrow(compare, "hub long, id long"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(documents(spark, folder))

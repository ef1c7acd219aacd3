"""Near-duplicate documents by b-bit MinHash, confirmed on their full shingle sets.

1. Each document's distinct five-word shingles are hashed, and HASHES minima
   kept. Documents with equal sets form one class from here on.
2. Three minima make a band. Documents that share a band are candidates: a
   pair at the threshold shares none of the 32 bands once in 40 million.
3. Of each minimum the low BITS bits stay, packed into 16 numbers. Counting
   equal places, less those expected by chance, estimates the similarity of
   candidates; those well under the threshold go no further.
4. The rest is confirmed on full sets. First each document meets the smallest
   id of its bands and one neighbour in each band only, which joins copies of
   one text without listing their pairs. Then the documents that still have a
   candidate in another group carry their sets to the bands they share. There,
   blocks of documents are compared by counting common shingles for all pairs
   at once, and only one link a document leaves a block.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.common import slices
from tidewater.llm.hashing import mix, powers
from tidewater.session import materialize
from tidewater.sources.tables import table_path

SHINGLE = 5
SIMILARITY = 0.75
BANDS, BAND = 32, 3
HASHES = 512
BITS = 2
WORDS = HASHES * BITS // 64
# A first look at QUICK of the minima spares most pairs the full count. Each limit lies more
# than four standard deviations of its estimate below the threshold.
QUICK, LEAST_QUICK, LEAST_ESTIMATE = 128, 0.56, 0.655
# Partners of a document that are confirmed before groups are formed.
FIRST_PARTNERS = 4
# Ids (8 bytes each) that are sent to all executors rather than shuffling every text.
MOST_SENT_IDS = 1_000_000
# Documents of one band that are compared with each other, or with as many more, in one group.
BLOCK = 1024
# Bytes of text that are cut into shingles at once. Each takes some 60 bytes of memory meanwhile.
SLICE = 1 << 18
# A shingle that at most this many documents of a group hold is counted pair by pair.
RARE = 32
_LOW_BITS = 0x5555555555555555
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_SIGNED = ("doc_id long, n_shingles long, digest array<long>, bits array<long>, "
           "bands array<long>")


def shingle_sets(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all texts, one after another, and their counts.

    A text with fewer than five words has its whole word sequence as its only
    shingle; one without words has none.
    """
    data = np.frombuffer(b" ".join([*texts, b""]).translate(_LOWER), np.uint8)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    up, down, numbers = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(numbers[data] * up[:len(data)], out=sums[1:])
    letter = np.concatenate([[False], (data != 32) & ((data < 9) | (data > 13)), [False]])
    edges = np.flatnonzero(letter[1:] != letter[:-1])
    starts, ends = edges[::2], edges[1::2]
    words = mix((sums[ends] - sums[starts]) * down[starts])
    bounds = np.cumsum([0, *(len(t) + 1 for t in texts)])
    first = np.searchsorted(starts, bounds)
    count = np.diff(first)
    owner = np.repeat(np.arange(len(texts)), count)
    place = np.arange(len(words)) - first[owner]
    whole = np.minimum(count, SHINGLE)[owner]
    use = np.flatnonzero(place <= count[owner] - whole)
    total = mix(whole[use].astype(np.uint64))
    padded = np.concatenate([words, np.zeros(SHINGLE, np.uint64)])
    for i in range(SHINGLE):
        total = np.where(i < whole[use], mix(total + padded[use + i]), total)
    owner = owner[use]
    order = np.lexsort((total, owner))
    total, owner = total[order], owner[order]
    new = np.concatenate([np.full(min(1, len(total)), True),
                          (total[1:] != total[:-1]) | (owner[1:] != owner[:-1])])
    return total[new], np.bincount(owner[new], minlength=len(texts))


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set size, set digest, packed low bits and band keys of each document."""
    factors = mix(np.arange(1, HASHES + 3, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) \
        | np.uint64(1)
    for batch in batches:
        for part in slices(batch, "text", SLICE):
            texts = [x or b"" for x in part["text"].to_pylist()]
            hashes, count = shingle_sets(texts)
            full = np.flatnonzero(count)
            minima = np.zeros((HASHES, len(texts)), np.uint64)
            digest = np.zeros((2, len(texts)), np.uint64)
            if len(full):
                first = (np.cumsum(count) - count)[full]
                for i in range(HASHES):
                    minima[i, full] = np.minimum.reduceat(hashes * factors[i], first)
                for i in range(2):
                    digest[i, full] = np.add.reduceat(mix(hashes * factors[HASHES + i]), first)
            low = mix(minima) & np.uint64((1 << BITS) - 1)
            shifts = (np.arange(64 // BITS, dtype=np.uint64) * np.uint64(BITS))[None, :, None]
            bits = (low.reshape(WORDS, -1, len(texts)) << shifts).sum(axis=1)
            bands = mix(np.arange(BANDS, dtype=np.uint64))[:, None]
            for i in range(BAND):
                bands = mix(bands + minima[i:BANDS * BAND:BAND])
            columns = [pa.FixedSizeListArray.from_arrays(
                np.ascontiguousarray(x.T).view(np.int64).ravel(), len(x)).cast(pa.list_(pa.int64()))
                for x in (digest, bits, bands)]
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(count, pa.int64()), *columns],
                ["doc_id", "n_shingles", "digest", "bits", "bands"])


def _list_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text", SLICE):
            hashes, count = shingle_sets([x or b"" for x in part["text"].to_pylist()])
            sets = pa.ListArray.from_arrays(np.cumsum([0, *count]).astype(np.int32),
                                            hashes.view(np.int64))
            yield pa.RecordBatch.from_arrays([part["doc_id"], sets], ["doc_id", "shingles"])


def _differing(a: Column, b: Column) -> Column:
    """How many of the 32 places in two packed numbers differ."""
    x = a.bitwiseXOR(b)
    x = x.bitwiseOR(F.shiftrightunsigned(x, 1))
    return F.bit_count(x.bitwiseAND(F.lit(_LOW_BITS)))


def _similarity(differing: Column, hashes: int) -> Column:
    """Similarity from differing places, corrected for places equal by chance."""
    return (1 - differing / F.lit(float(hashes)) - 2.0 ** -BITS) / (1 - 2.0 ** -BITS)


def unpacked(array: str, name: str) -> list[Column]:
    """The numbers of an array as columns name0, name1 and so on, which compare much faster."""
    return [F.coalesce(F.col(array)[i], F.lit(0)).alias(f"{name}{i}") for i in range(WORDS)]


def estimate(a: list[Column], b: list[Column]) -> Column:
    """Similarity of two documents from as many packed numbers as are given."""
    differing = functools.reduce(Column.__add__, map(_differing, a, b))
    return _similarity(differing, len(a) * 64 // BITS)


def look_similar(a: str, b: str) -> Column:
    """Whether the packed columns a0... and b0... leave a chance of reaching the threshold."""
    x, y = ([F.col(name.format(i)) for i in range(WORDS)] for name in (a, b))
    quick = QUICK * BITS // 64
    return ((estimate(x[:quick], y[:quick]) >= LEAST_QUICK)
            & (estimate(x, y) >= LEAST_ESTIMATE))


def sets_of(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The full shingle sets of the wanted ids: doc_id and shingles."""
    wanted = materialize(ids.toDF("doc_id").distinct())
    if wanted.count() <= MOST_SENT_IDS:
        wanted = F.broadcast(wanted)
    return texts.join(wanted, "doc_id", "left_semi").mapInArrow(
        _list_sets, "doc_id long, shingles array<long>")


def _common(owners: np.ndarray, shingles: np.ndarray, count: int) -> np.ndarray:
    """How many shingles each pair of ``count`` documents has in common."""
    order = np.lexsort((owners, shingles))
    owners, shingles = owners[order], shingles[order]
    first = np.flatnonzero(np.concatenate([[True], shingles[1:] != shingles[:-1]]))
    holders = np.diff(np.append(first, len(shingles)))
    often = np.repeat(holders > RARE, holders)
    both = np.zeros(count * count, np.int64)
    rare, group = owners[~often], np.repeat(np.arange(len(first)), holders)
    own = group[~often]
    for step in range(1, RARE):
        same = np.flatnonzero(own[step:] == own[:-step])
        if not len(same):
            break
        both += np.bincount(rare[same] * count + rare[same + step], minlength=count * count)
    both = both.reshape(count, count)
    both += both.T
    # Shingles that many hold: sums of products of 0 and 1, some thousand shingles at a time.
    column = np.cumsum(holders > RARE)[group[often]] - 1
    for at in range(0, int(column.max(initial=-1)) + 1, 4096):
        a, b = np.searchsorted(column, [at, at + 4096])
        held = np.zeros((count, 4096), np.float32)
        held[owners[often][a:b], column[a:b] - at] = 1
        both += (held @ held.T).astype(np.int64)
    return both


def link_block(heads: np.ndarray, sizes: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    """Pairs of documents that tie together all documents of a block that links connect.

    ``shingles`` holds the sets one after another, ``sizes`` their lengths. A
    pair of the result need not be linked itself, but both are in one component.
    """
    count = len(heads)
    both = _common(np.repeat(np.arange(count), sizes), shingles, count)
    linked = 100 * both >= round(100 * SIMILARITY) * (sizes[:, None] + sizes - both)
    np.fill_diagonal(linked, True)
    least = np.arange(count)
    while True:
        found = np.where(linked, least, count).min(axis=1)
        found = found[found]
        if (found == least).all():
            break
        least = found
    joined = np.flatnonzero(least != np.arange(count))
    return np.stack([heads[least[joined]], heads[joined]])


def _link_blocks(table: pa.Table) -> pa.Table:
    table = table.combine_chunks()
    heads, first = np.unique(table["head"].to_numpy(), return_index=True)
    sets = table["shingles"].combine_chunks().take(pa.array(first))
    sizes = pa.compute.list_value_length(sets).to_numpy().astype(np.int64)
    a, b = link_block(heads, sizes, sets.flatten().to_numpy())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def in_blocks(rows: DataFrame, blocks: DataFrame) -> DataFrame:
    """Deal each band's rows to groups that bring every two of its blocks together.

    ``blocks`` tells how many blocks a band has. Nearly all have one; a crowded
    band is spread over as many groups as it has pairs of blocks.
    """
    own = F.pmod(F.xxhash64("head"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    return (rows.join(blocks, "band").withColumns({"_own": own, "_other": other})
            .withColumns({"low": F.least("_own", "_other"), "high": F.greatest("_own", "_other")})
            .drop("_own", "_other", "blocks"))


def similar(x: Column, y: Column) -> Column:
    """Whether two full shingle sets reach the threshold, in whole numbers."""
    both = F.size(F.array_intersect(x, y))
    return 100 * both >= round(100 * SIMILARITY) * (F.size(x) + F.size(y) - both)


def confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    sets = sets_of(texts, pairs.select(F.explode(F.array("a", "b"))))
    return materialize(
        pairs.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b")
        .where(similar(F.col("x"), F.col("y"))).select("a", "b"))


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id reaches: columns doc_id and component_id.

    Every round links each id's larger neighbours, then its smaller ones, to
    the smallest id around it, until all links point to a component's smallest
    id. The number of rounds grows with the logarithm of a component's size.
    """
    links = materialize(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                        .where("u > v").distinct())
    seen = None
    while True:
        ends = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = ends.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        links = (ends.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m")
                                                             .alias("v")).distinct())
        least = links.groupBy("u").agg(F.min("v").alias("m"))
        moved = links.join(least, "u")
        links = materialize(moved.where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                            .unionByName(moved.select("u", F.col("m").alias("v"))).distinct())
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
                          ).first()
        if state == seen:
            return links.select(F.col("u").alias("doc_id"), F.col("v").alias("component_id"))
        seen = state


def _suffixed(df: DataFrame) -> DataFrame:
    return df.toDF(*(f"{c}_b" for c in df.columns))


def link_near_duplicates(docs: DataFrame, doc_id: str = "doc_id",
                         text: str = "text") -> DataFrame:
    """Set size and component of each document: doc_id, n_shingles, component_id.

    ``component_id`` is the smallest id reachable over links of similarity
    SIMILARITY or more, the document's own included. Documents without words
    link with nothing. Repeated rows stay, in one component; a null id has a
    null component.
    """
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"),
                        F.col(text).cast("binary").alias("text"))
    signed = materialize(texts.mapInArrow(_sign, _SIGNED))
    linked = signed.where("n_shingles > 0 and doc_id is not null")
    heads = materialize(linked.groupBy("digest").agg(F.min("doc_id").alias("head"), F.first("bits")
                                                     .alias("bits"), F.first("bands").alias("bands")))
    banded = heads.select("head", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("head").alias("a"), F.count(F.lit(1)).alias("n"))
    banded = materialize(banded.join(shared.where("n > 1"), "band").select("band", "head", "a"))

    # Each document with the most similar of its bands' smallest ids and neighbours.
    before = F.lag("head").over(Window.partitionBy("band").orderBy(F.xxhash64("head", "band")))
    met = banded.withColumn("before", before).select(
        F.explode(F.array("a", "before")).alias("a"), F.col("head").alias("b"))
    near = (met.where("a <> b").distinct()
            .join(heads.select(F.col("head").alias("a"), *unpacked("bits", "x")), "a")
            .join(heads.select(F.col("head").alias("b"), *unpacked("bits", "y")), "b")
            .where(look_similar("x{}", "y{}"))
            .select("a", "b", estimate(*([F.col(f"{c}{i}") for i in range(WORDS)] for c in "xy"))
                    .alias("e")))
    best = Window.partitionBy("b").orderBy(F.desc("e"), "a")
    first = near.withColumn("n", F.row_number().over(best)).where(F.col("n") <= FIRST_PARTNERS)
    links = confirmed(materialize(first.select("a", "b")), texts)
    groups = components(links)

    # Candidates that these links leave in different groups.
    placed = (banded.select("band", "head").join(groups.toDF("head", "group"), "head", "left")
              .withColumn("group", F.coalesce("group", "head")))
    count = F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks")
    split = placed.groupBy("band").agg(F.min("group").alias("low"), F.max("group").alias("high"),
                                       count).where("low < high").select("band", "blocks")
    placed = in_blocks(placed, split).join(heads.select("head", *unpacked("bits", "bits")), "head")
    met = functools.reduce(Column.__and__, (F.col(c) == F.col(f"{c}_b")
                                            for c in ("band", "low", "high")))
    torn = materialize(placed.join(
        _suffixed(placed), met & (F.col("group") != F.col("group_b"))
        & look_similar("bits{}", "bits{}_b"), "left_semi").select("band", "head").distinct())
    sets = sets_of(texts, torn.select("head")).withColumnRenamed("doc_id", "head")
    rest = (in_blocks(torn, torn.groupBy("band").agg(count)).join(sets, "head")
            .groupBy("band", "low", "high").applyInArrow(_link_blocks, "a long, b long"))
    groups = components(links.unionByName(rest))

    classes = (heads.select("digest", "head").join(groups.toDF("head", "component"), "head", "left")
               .select("digest", F.coalesce("component", "head").alias("component")))
    return (signed.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("digest"))
                          .alias("digest"))
            .join(classes, "digest", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
                    .alias("component_id")))


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's near-duplicate component; its smallest id is kept."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return link_near_duplicates(docs).withColumn("kept", F.col("doc_id") == F.col("component_id"))

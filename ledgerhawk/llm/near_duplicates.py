"""Near-duplicate documents by b-bit MinHash, confirmed on the full shingle sets.

1. Every text becomes its set of distinct five-word shingles. 128 minima give band
   keys of four minima each, and the low four bits of each minimum are packed into
   bit planes of 64 bytes per text. Texts with equal sets form one class, and only one
   representative per class goes on.
2. Classes that share a band key are compared by counting equal low bits, corrected
   for chance collisions. Pairs whose estimate is near or above the threshold join
   classes into families; one row per member leaves each comparison.
3. Inside a family, pairs are confirmed on full sets, best estimates first, and pairs
   that are already connected are skipped. Links that pass give the components.

Band keys and families of any size are handled: a group is cut into blocks and each
pair of blocks is one unit of work, so no task holds more than two blocks. A pair at the
threshold shares no band key with a probability of about 5 in a million.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerhawk.llm.graph import connected_components
from ledgerhawk.llm.storage import binary_matrix, prepare, sorted_groups, stored
from ledgerhawk.llm.words import mix, shingles, slices, split_words, string_column

SHINGLE_WORDS = 5
THRESHOLD_PERCENT = 75
HASHES, BAND_ROWS, LOW_BITS = 128, 4, 4
#: Pairs estimated this far below the threshold are still confirmed: four standard errors of 128 hashes.
ESTIMATE_CUT = THRESHOLD_PERCENT / 100 - 0.15
#: Members of a band key, and shingles of a family, that one block holds.
BLOCK_MEMBERS, BLOCK_SHINGLES = 2048, 4_000_000

_random = np.random.default_rng(11)
_FACTORS = _random.integers(0, 2**31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _random.integers(0, 2**32, HASHES, dtype=np.uint32)


def minima(shingle_set: np.ndarray) -> np.ndarray:
    """The 128 minima of a non-empty set of 64-bit shingle hashes."""
    low = np.full(HASHES, 2**32 - 1, dtype=np.uint32)
    values = (shingle_set >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(values), 2048):
        block = np.multiply.outer(_FACTORS, values[at:at + 2048]) + _SHIFTS[:, None]
        np.minimum(low, block.min(axis=1), out=low)
    return low


def bit_planes(low: np.ndarray) -> np.ndarray:
    """The low bits of the minima: plane k holds bit k of all of them."""
    bits = (low[None, :] >> np.arange(LOW_BITS, dtype=np.uint32)[:, None]) & np.uint32(1)
    return np.packbits(bits.astype(np.uint8), axis=1).view(np.uint64).ravel()


def band_keys(low: np.ndarray) -> np.ndarray:
    rows = low.reshape(-1, BAND_ROWS).astype(np.uint64)
    key = np.arange(len(rows), dtype=np.uint64)
    for k in range(BAND_ROWS):
        key = mix(key + rows[:, k] * np.uint64(0x9E3779B97F4A7C15))
    return key.view(np.int64)


def estimates(some: np.ndarray, all_: np.ndarray) -> np.ndarray:
    """Estimated similarity of each of ``some`` with each of ``all_``, from bit counts."""
    words = HASHES // 64
    differ = np.zeros((len(some), len(all_)), dtype=np.uint16)
    for w in range(words):
        unequal = np.zeros((len(some), len(all_)), dtype=np.uint64)
        for plane in range(LOW_BITS):
            k = plane * words + w
            unequal |= some[:, None, k] ^ all_[None, :, k]
        differ += np.bitwise_count(unequal)
    chance = 0.5**LOW_BITS
    return ((1 - differ / HASHES) - chance) / (1 - chance)


def near_pairs(planes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pairs ``i < j`` whose estimate reaches the cut, with the estimate."""
    found = []
    for at in range(0, len(planes), 128):
        similar = estimates(planes[at:at + 128], planes[at:])
        i, j = np.nonzero(similar >= ESTIMATE_CUT)
        keep = j > i
        i, j = i[keep], j[keep]
        found.append((i + at, j + at, similar[i, j].astype(np.float32)))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _root(parent: np.ndarray, i: int) -> int:
    while parent[i] != i:
        parent[i] = parent[parent[i]]
        i = parent[i]
    return i


def _joined(ids: pa.ChunkedArray, pairs: tuple[np.ndarray, np.ndarray, np.ndarray], confirm=None) -> pa.RecordBatch:
    """Join members over their pairs, best estimates first, and link each one with the smallest id of its part.

    Pairs whose ends are already joined need no confirmation.
    """
    i, j, similar = pairs
    order = np.argsort(-similar, kind="stable")
    i, j = i[order], j[order]
    parent = np.arange(len(ids))
    while len(i):
        for a, b in zip(i[:2048].tolist(), j[:2048].tolist(), strict=True):
            ra, rb = _root(parent, a), _root(parent, b)
            if ra != rb and (confirm is None or confirm(a, b)):
                parent[max(ra, rb)] = min(ra, rb)
        i, j = i[2048:], j[2048:]
        while (parent[parent] != parent).any():
            parent = parent[parent]
        apart = parent[i] != parent[j]
        i, j = i[apart], j[apart]
    ids = ids.to_numpy()
    least = np.full(len(ids), np.iinfo(np.int64).max)
    np.minimum.at(least, parent, ids)
    linked = ids != least[parent]
    return pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(least[parent[linked]])], schema=_LINK)


_LINK = pa.schema([("a", pa.int64()), ("b", pa.int64())])
_LINK_DDL = "a long, b long"


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = string_column(batch.column(1))
        for part in slices(texts):
            words = split_words(texts[part])
            hashes = words.hashes()
            rows = []
            for start, end in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
                own = shingles(hashes[start:end], SHINGLE_WORDS)
                if not len(own):
                    rows.append((0, None, None, None, None))
                    continue
                low = minima(own)
                same = (own.sum(dtype=np.uint64), mix(own ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64))
                same = np.array(same, dtype=np.uint64).view(np.int64)
                rows.append((len(own), int(same[0]), int(same[1]), bit_planes(low).tobytes(), band_keys(low)))
            n, one, two, planes, bands = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)[part], pa.array(n, pa.int64()), pa.array(one, pa.int64()), pa.array(two, pa.int64()),
                 pa.array(planes, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "set_a", "set_b", "planes", "bands"])


def _family_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for group in sorted_groups(batches, ["band", "left", "right"]):
        if group.num_rows > 1:
            pairs = near_pairs(binary_matrix(group["planes"], np.uint64))
            yield _joined(group["doc_id"], pairs)


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = string_column(batch.column(batch.num_columns - 1))
        for part in slices(texts):
            words = split_words(texts[part])
            hashes = words.hashes()
            sets = [shingles(hashes[a:b], SHINGLE_WORDS) for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(k)[part] for k in range(batch.num_columns - 1)]
                + [pa.array([s.tobytes() for s in sets], pa.binary())],
                names=[*batch.schema.names[:-1], "shingles"])


def _confirmed_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for group in sorted_groups(batches, ["family", "left", "right"]):
        sets = [np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in group["shingles"]]

        def linked(a: int, b: int) -> bool:
            small, large = sorted((len(sets[a]), len(sets[b])))
            if 100 * small < THRESHOLD_PERCENT * large:
                return False
            both = np.concatenate((sets[a], sets[b]))
            both.sort(kind="stable")
            common = int(np.count_nonzero(both[1:] == both[:-1]))
            return 100 * common >= THRESHOLD_PERCENT * (small + large - common)

        if len(sets) > 1:
            if len(sets) == 2:
                pairs = tuple(np.array([x]) for x in (0, 1, 1.0))
            else:
                pairs = near_pairs(np.array([bit_planes(minima(s)) for s in sets]))
            yield _joined(group["doc_id"], pairs, linked)


def _block_pairs(blocks: Column) -> Column:
    """The pairs of blocks in which a row of its own block takes part, as ``left`` and ``right``."""
    own = F.pmod(F.xxhash64("doc_id"), blocks)
    return F.explode(F.transform(F.sequence(F.lit(0).cast("long"), blocks - 1),
                                 lambda k: F.struct(F.least(k, own).alias("left"), F.greatest(k, own).alias("right"))))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose five-word shingle sets are at least 75% alike.

    ``docs`` needs ``doc_id`` (integer) and ``text``; other columns are ignored. Returns
    one row per input row: ``doc_id``, ``n_shingles`` (size of its set), ``component_id``
    (smallest doc_id it is linked with, directly or over others, itself included) and
    ``kept`` (``doc_id = component_id``). A text of fewer than five words is one shingle. NULL,
    empty and blank texts have none and are linked with nothing. Repeated rows of one doc_id
    count as one document and get the same decision. A row without doc_id gets the
    component of its equals, or NULL and ``kept`` if they have no doc_id either.
    """
    prepare(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = stored(docs.mapInArrow(_sketch, "doc_id long, n_shingles long, set_a long, set_b long, planes binary, bands array<long>"))
    classes = stored(rows.where("n_shingles > 0").groupBy("set_a", "set_b").agg(F.min("doc_id").alias("class_id")))
    first = rows.withColumnRenamed("doc_id", "class_id").join(classes, ["set_a", "set_b", "class_id"])
    first = first.withColumnRenamed("class_id", "doc_id")

    members = first.select("doc_id", F.explode("bands").alias("band"))
    shared = stored(members.groupBy("band").count().where("count > 1"))
    families = (
        members.join(shared, "band")
        .select("band", "doc_id", _block_pairs(F.ceil(F.col("count") / BLOCK_MEMBERS)).alias("at"))
        .join(first.select("doc_id", "planes"), "doc_id")
        .select("band", "at.left", "at.right", "doc_id", "planes")
        .repartition("band", "left", "right").sortWithinPartitions("band", "left", "right")
        .mapInArrow(_family_links, _LINK_DDL)
    )
    families = connected_components(families).withColumnRenamed("component", "family").withColumnRenamed("node", "doc_id")
    families = stored(families.join(first.select("doc_id", "n_shingles"), "doc_id").distinct())
    sizes = stored(families.groupBy("family").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks")))
    families = stored(families.join(sizes, "family").select("doc_id", "family", "blocks"))

    links = (
        docs.join(families.hint("shuffle_hash"), "doc_id").select("doc_id", "family", "blocks", "text")
        .mapInArrow(_full_sets, "doc_id long, family long, blocks long, shingles binary")
        .select("family", _block_pairs(F.col("blocks")).alias("at"), "doc_id", "shingles")
        .select("family", "at.left", "at.right", "doc_id", "shingles")
        .repartition("family", "left", "right").sortWithinPartitions("family", "left", "right")
        .mapInArrow(_confirmed_links, _LINK_DDL)
    )
    components = connected_components(links).withColumnRenamed("node", "class_id")
    classes = stored(classes.join(components, "class_id", "left")
                     .select("set_a", "set_b", F.coalesce("component", "class_id").alias("component_id")))
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return (
        rows.select("doc_id", "n_shingles", "set_a", "set_b").join(classes, ["set_a", "set_b"], "left")
        .select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))
    )

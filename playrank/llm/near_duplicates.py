"""Groups of near-duplicate texts by the similarity of their word shingles.

MinHash bands propose pairs of texts. An odd sketch then estimates each pair's similarity: the
smallest shingle hash in each of many bins, a MinHash sample, flips one bit of a bitmap, and the
number of bits in which two bitmaps differ tells how many samples do. It is precise for similar
texts and sorts out the others. What is left is decided on the full shingle sets.

Texts with equal sets are one text from the start. In a band's bucket, every text is first
compared with the bucket's smallest id, which joins most groups. Only texts that this left apart
from their bucket's largest group are then compared with the other groups in the bucket. So no
link that matters for the groups is lost, and a group of n copies costs about n comparisons.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playrank.llm import text as t
from playrank.llm.components import connected_components
from playrank.llm.stored import stored

#: 28 bands of 5 samples miss a pair of similarity 0.8 with a probability of 1.5e-5.
BANDS, BAND_SIZE = 28, 5
#: Bins that a text's shingles fall into, each giving one sample, and bits of an odd sketch.
BINS = BITS = 2048
#: Standard errors by which an estimate may exceed what is expected at the similarity asked for.
ERRORS = 5

_RANDOM = np.random.default_rng(15485863)
_FACTORS = _RANDOM.integers(0, 1 << 32, BANDS * BAND_SIZE, np.uint32, endpoint=False) | np.uint32(1)
_SHIFTS = _RANDOM.integers(0, 1 << 32, BANDS * BAND_SIZE, np.uint32, endpoint=False)
_WEIGHTS = _RANDOM.integers(0, 1 << 64, BANDS * BAND_SIZE, np.uint64, endpoint=False) | np.uint64(1)


def shingle_sets(texts: pa.Array, size: int, hasher: t.WordHasher) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``size`` words; a shorter text is one run."""
    found = t.words(texts)
    hashes = hasher(found)
    runs, at = t.windows(hashes, found.first, size)
    cuts = np.searchsorted(at, found.first)
    sets = []
    for a, b, first, last in zip(cuts[:-1], cuts[1:], found.first[:-1], found.first[1:]):
        if a < b:
            sets.append(np.unique(runs[a:b]))
        elif first < last:
            whole, _ = t.windows(hashes[first:last], np.array([0, last - first]), last - first, seed=last - first)
            sets.append(whole)
        else:
            sets.append(runs[:0])
    return sets


def minhashes(sets: list[np.ndarray]) -> np.ndarray:
    """MinHash samples, a row for each of the sets, none of them empty."""
    if not sets:
        return np.zeros((0, len(_FACTORS)), np.uint32)
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    out = np.empty((len(sets), len(_FACTORS)), np.uint32)
    for k, (factor, shift) in enumerate(zip(_FACTORS, _SHIFTS)):
        out[:, k] = np.minimum.reduceat(values * factor + shift, starts)
    return out


def band_keys(samples: np.ndarray) -> np.ndarray:
    """A 64-bit bucket key for each band."""
    mixed = t.mix(samples.astype(np.uint64) + _WEIGHTS) * _WEIGHTS
    return t.mix(mixed.reshape(len(samples), BANDS, BAND_SIZE).sum(axis=2, dtype=np.uint64))


def odd_sketches(sets: list[np.ndarray]) -> np.ndarray:
    """The smallest hash in each bin flips the bit that it hashes to; rows of 64-bit words."""
    if not sets:
        return np.zeros((0, BITS // 64), np.int64)
    values, row = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    bins = row * BINS + (values >> np.uint64(64 - BINS.bit_length() + 1)).astype(np.int64)
    first = np.flatnonzero(np.diff(bins, prepend=-1))  # sets are sorted, so a bin's smallest comes first
    bits = row[first] * BITS + (t.mix(values[first]) % np.uint64(BITS)).astype(np.int64)
    flips = np.bincount(bits, minlength=BITS * len(sets))
    return np.packbits((flips & 1).astype(bool).reshape(-1, BITS), axis=1).view(np.int64)


_WORDS = [f"o{k}" for k in range(BITS // 64)]


def improbable(left: str, right: str, similarity: float) -> Column:
    """Whether two texts' sizes or odd sketches rule out this similarity.

    ``left`` and ``right`` name structs of the set size ``n`` and the sketch. Of ``u`` distinct shingles
    in both texts, an expected number of bins is filled, in which a share of ``similarity`` of the
    samples agree; the others flip bits, of which some meet.
    """
    a, b = F.col(f"{left}.n"), F.col(f"{right}.n")

    def filled(n: Column) -> Column:
        return BINS * (1 - F.exp(-n / BINS))

    union = (a + b) / (1 + similarity)
    flips = filled(a) + filled(b) - 2 * similarity * filled(union)
    spread = similarity * (1 - similarity) * F.least(union * union / BINS, 4 * filled(union))
    fading = F.exp(-2 * flips / BITS)
    expected = BITS / 2 * (1 - fading)
    variance = fading * fading * (spread - flips) + BITS / 4 * (1 - fading * fading)
    differing = sum((F.bit_count(F.col(f"{left}.{w}").bitwiseXOR(F.col(f"{right}.{w}"))) for w in _WORDS), F.lit(0))
    return (F.least(a, b) < similarity * F.greatest(a, b) - 1e-9) | (
        differing > expected + ERRORS * F.sqrt(F.greatest(variance, F.lit(1.0))) + 1)


def signatures(docs: DataFrame, size: int, id_column: str, text_column: str) -> DataFrame:
    """Per row: set size, a 128-bit hash of the set, bucket keys and the odd sketch."""
    schema = "n bigint, set0 bigint, set1 bigint, bands array<bigint>, " + ", ".join(f"{w} bigint" for w in _WORDS)

    def results(texts: pa.Array) -> dict:
        sets = shingle_sets(texts, size, t.WordHasher(fold_case=True))
        filled = [s for s in sets if len(s)]
        keys, sketches = band_keys(minhashes(filled)).view(np.int64), odd_sketches(filled)
        place = np.cumsum([len(s) > 0 for s in sets]) - 1
        found = {"n": [len(s) for s in sets], "bands": [keys[i] if len(s) else None for i, s in zip(place, sets)]}
        for name, seed in (("set0", 1), ("set1", 2)):
            sums = [t.mix(s + np.uint64(seed)).sum(dtype=np.uint64) for s in sets]
            found[name] = np.array(sums, np.uint64).view(np.int64)
        for k, w in enumerate(_WORDS):
            found[w] = [int(sketches[i, k]) if len(s) else None for i, s in zip(place, sets)]
        return found

    return t.map_texts(docs, id_column, text_column, schema, results).withColumnRenamed(id_column, "id")


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) whose sets share at least ``percent`` of their union."""
    both = (pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
            .select("a", "b", F.size(F.array_intersect("set_a", "set_b")).alias("_common"),
                    (F.size("set_a") + F.size("set_b")).alias("_sum")))
    return both.where(100 * F.col("_common") >= percent * (F.col("_sum") - F.col("_common"))).select("a", "b")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    Two texts are linked if their sets of ``size``-word shingles (words between ASCII white space,
    A-Z as a-z) share at least ``percent`` of their union. A text of fewer words is one shingle. Its
    component is the smallest id reachable by links; ``kept`` tells whether that is its own.

    A null or empty text has no shingles and is linked with nothing. Repeated rows are copies and get
    the same result. A row without an id links nothing and is kept, with a null component.
    """
    sig = stored(signatures(docs, size, id_column, text_column), "near-duplicates")
    key = ["n", "set0", "set1"]
    copies = stored(sig.where("n > 0").groupBy(*key).agg(F.min("id").alias("same")), "near-duplicates")
    texts = stored(copies.select(F.col("same").alias("id")).join(sig, "id").dropDuplicates(["id"])
                   .select("id", "bands", F.struct("n", *_WORDS).alias("odd")), "near-duplicates")

    members = texts.select("id", F.explode("bands").alias("bucket"))
    hubs = stored(members.groupBy("bucket").agg(F.min("id").alias("hub"), F.max("id").alias("_last"))
                  .where("hub < _last").drop("_last"), "near-duplicates")
    members = stored(members.join(hubs, "bucket"), "near-duplicates")
    least = percent / 100
    odd = texts.select("id", "odd")
    pairs = members.where("id > hub").select(F.col("id").alias("a"), F.col("hub").alias("b")).distinct()
    pairs = (pairs.join(odd.toDF("a", "odd_a"), "a").join(odd.toDF("b", "odd_b"), "b")
             .where(~improbable("odd_a", "odd_b", least)).select("a", "b"))

    shared = members.select("id").distinct()
    sets = stored(t.map_texts(docs.join(shared.toDF("_shared"), F.col(id_column) == F.col("_shared")), id_column,
                              text_column, "shingles array<bigint>", _set_lists(size)).toDF("id", "shingles"),
                  "near-duplicates")
    links = stored(confirmed(pairs, sets, percent), "near-duplicates")
    groups = connected_components(links)

    rest = stored(confirmed(_left_apart(members, groups, texts, least), sets, percent), "near-duplicates")
    if not rest.isEmpty():
        groups = connected_components(links.union(rest))

    found = sig.select("id", *key).join(copies, key, "left").join(groups.toDF("same", "component"), "same", "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "same", "id"))
    return found.select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"), component.alias("component_id"),
                        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))


def keep_one_of_each(docs: DataFrame, size: int = 5, percent: int = 80, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one with the smallest id.

    Of repeated rows one stays. Rows without an id or without words all stay.
    """
    found = stored(near_duplicates(docs, size, percent, id_column, text_column), "near-duplicates")
    repeated = stored(found.where(F.col(id_column).isNotNull() & F.col("kept")).groupBy(id_column).count()
                      .where("count > 1").select(id_column), "near-duplicates")
    others = found.where("not kept").select(id_column).union(repeated)
    once = docs.join(repeated, id_column, "left_semi").dropDuplicates([id_column])
    return docs.join(others, id_column, "left_anti").union(once)


def _set_lists(size: int) -> Callable[[pa.Array], dict]:
    def results(texts: pa.Array) -> dict:
        return {"shingles": [s.view(np.int64) for s in shingle_sets(texts, size, t.WordHasher(fold_case=True))]}

    return results


def _left_apart(members: DataFrame, groups: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """Similar pairs of one bucket but of different groups, one of them outside the bucket's largest group."""
    placed = stored(members.join(groups, "id", "left").select("bucket", "id", F.coalesce("component", "id").alias("group")),
                    "near-duplicates")
    sizes = placed.groupBy("bucket", "group").agg(F.count("*").alias("_n"))
    largest = (sizes.groupBy("bucket").agg(F.max_by("group", F.struct("_n", "group")).alias("largest"), F.count("*").alias("_groups"))
               .where("_groups > 1").drop("_groups"))
    mixed = stored(placed.join(largest, "bucket").join(texts, "id"), "near-duplicates")
    apart = mixed.where("group != largest").select("bucket", F.struct("id", "group", "bands").alias("x"), F.col("odd").alias("odd_x"))
    others = mixed.select("bucket", F.struct("id", "group", "largest", "bands").alias("y"), F.col("odd").alias("odd_y"))
    met = apart.join(others, "bucket").where(
        F.expr("x.group != y.group and (y.group = y.largest or x.id > y.id)") & ~improbable("odd_x", "odd_y", least)
        & (F.array_min(F.array_intersect("x.bands", "y.bands")) == F.col("bucket")))  # once, however many buckets they share
    return met.select(F.greatest("x.id", "y.id").alias("a"), F.least("x.id", "y.id").alias("b"))

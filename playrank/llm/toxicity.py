"""Toxicity scores from the nearest labelled examples, with these as evidence.

Texts are compared by the cosine of their TF-IDF vectors over all their words, so copies and rare
insults find their like. Words that tell toxic from harmless examples weigh more, and so do telling
first letters of words, so that a stem counts in all its forms. A block-max index finds each text's
nearest examples exactly. Their votes count by similarity, and an isotonic fit on
the examples themselves, each scored by the others, turns vote shares into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from playrank.llm.block_index import BlockMaxIndex
from playrank.llm.stored import stored
from playrank.llm.text import WordHasher, map_texts, slices, words

#: Labelled examples used at most; those with the smallest hashes of their ids.
EXAMPLES = 20_000
#: Examples, roughly, whose votes calibrate the scores; those with certain hashes of their ids.
CALIBRATED = 2_000
#: What a word beginning needs to be a term of its own: one whose label shares are off by chance reaches
#: it with a probability of at most exp(-EVIDENCE), also if few texts have it.
EVIDENCE = 14.0
#: How much more a term weighs for each nat by which its label shares differ from the overall ones,
#: and the texts with overall shares that are added to those that have it.
TELLING, PRIOR = 2.0, 2.0
#: Lengths of word beginnings, in bytes, that may count as terms beside whole words.
STEMS = (4, 5, 6, 7, 8)
NEIGHBOURS = 15
#: Texts compared at once, and bytes of texts counted at once.
BATCH, COUNTED_BYTES = 64, 1 << 20

#: What stands between words: anything but letters and their marks.
BETWEEN = r"[^\pL\pM]+"


class Terms:
    """Words and word beginnings of a text column: for each, the row of its text and a 64-bit code."""

    def __init__(self, column: pa.Array, hasher: WordHasher):
        self.hasher = hasher
        self.found = words(pc.replace_substring_regex(pc.utf8_lower(column.fill_null("")), BETWEEN, " "))
        self.rows, self.sums = self.found.text_of(), hasher.sums(self.found.data)
        self.words = hasher.spans(self.found.data, self.sums, self.found.starts, self.found.ends).view(np.int64)

    def stems(self, size: int, of: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Which words, of all or some, have a beginning of ``size`` bytes, and its codes."""
        at = np.arange(len(self.rows)) if of is None else of
        at = at[self.found.ends[at] - self.found.starts[at] >= size]
        begin = self.found.starts[at]
        return at, ~self.hasher.spans(self.found.data, self.sums, begin, begin + size).view(np.int64)


def places(sought: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Where each number stands in sorted ``codes``, or -1."""
    if not len(codes):
        return np.full(len(sought), -1)
    at = np.minimum(np.searchsorted(codes, sought), len(codes) - 1)
    return np.where(codes[at] == sought, at, -1)


class Vocabulary:
    """Sorted codes of all terms, their weights, and which of them are word beginnings, by size."""

    def __init__(self, codes: np.ndarray, scales: np.ndarray, stems: dict[int, np.ndarray]):
        self.codes, self.scales, self.stems, self.hasher = codes, scales, stems, WordHasher()

    def vectors(self, texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
        """Term numbers and unit-length TF-IDF weights of each text; null counts as empty."""
        found = Terms(texts, self.hasher)
        distinct, of = np.unique(found.words, return_inverse=True)
        rows, terms = [found.rows], [places(distinct, self.codes)[of]]
        for size, telling in self.stems.items():
            at, codes = found.stems(size)
            at = at[has := places(codes, telling) >= 0]
            rows.append(found.rows[at])
            terms.append(places(codes[has], self.codes))
        rows, terms = np.concatenate(rows), np.concatenate(terms)
        entries, n = np.unique(rows[terms >= 0] * len(self.codes) + terms[terms >= 0], return_counts=True)
        rows, terms = np.divmod(entries, max(1, len(self.codes)))
        weights = (1 + np.log(n)) * self.scales[terms]
        weights /= np.sqrt(np.bincount(rows, weights * weights, len(texts)))[rows]
        ends = np.searchsorted(rows, np.arange(len(texts) + 1))
        return [(terms[a:b], weights[a:b]) for a, b in zip(ends, ends[1:])]


class Examples:
    """Labelled texts in a block-max index, and how their votes become probabilities. ``blank`` tells which texts have no term."""

    def __init__(self, vocabulary: Vocabulary, ids: list, labels: np.ndarray, blank: np.ndarray, index: BlockMaxIndex):
        self.vocabulary, self.ids, self.labels, self.index = vocabulary, ids, labels, index
        self.share = (labels.sum() + 1) / (len(labels) + 2)
        self.blank = float((labels[blank].sum() + self.share) / (blank.sum() + 1))
        self.steps = np.zeros(0), np.zeros(0)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "shared"}

    def share_with(self, spark: SparkSession) -> Broadcast:
        """Send the examples to the executors, once."""
        if "shared" not in self.__dict__:
            self.shared = spark.sparkContext.broadcast(self)
        return self.shared

    def nearest(self, texts: pa.Array, left_out: list[int] | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Numbers and cosines of the nearest examples of each text, nearest first."""
        for k in range(0, len(texts), BATCH):
            yield from self.index.nearest(self.vocabulary.vectors(texts.slice(k, BATCH)), NEIGHBOURS, left_out and left_out[k : k + BATCH])

    def vote(self, rows: np.ndarray, cosines: np.ndarray) -> float:
        """Share of toxic examples, weighted by cosine, with one faint vote for the overall share."""
        faint = 0.1
        return float((cosines @ self.labels[rows] + faint * self.share) / (cosines.sum() + faint))

    def calibrate(self, votes: np.ndarray, labels: np.ndarray) -> None:
        """Isotonic fit of labels to votes, by pooling adjacent violators."""
        order = np.lexsort((labels, votes))
        pools: list[list[float]] = []  # sum of labels, number, largest vote
        for vote, label in zip(votes[order], labels[order]):
            pools.append([label, 1.0, vote])
            while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
                total, n, last = pools.pop()
                pools[-1] = [pools[-1][0] + total, pools[-1][1] + n, last]
        self.steps = np.array([p[2] for p in pools]), np.array([(p[0] + self.share) / (p[1] + 1) for p in pools])

    def score(self, text: str) -> tuple[float, list]:
        """The probability that a text is toxic, and the ids of its nearest examples."""
        return self.scores(pa.array([text], pa.string()), self.steps)[0]

    def scores(self, texts: pa.Array, steps: tuple[np.ndarray, np.ndarray]) -> list[tuple[float, list]]:
        """``score`` of each text, by the ``steps`` of :meth:`calibrate`; null counts as empty."""
        out, (votes, chances) = [], steps
        for rows, cosines in self.nearest(texts):
            if not len(rows):
                out.append((self.blank, []))
                continue
            vote = self.vote(rows, cosines)
            calibrated = float(np.interp(vote, votes, chances)) if len(votes) else vote
            out.append(((calibrated + vote) / 2, [self.ids[r] for r in rows]))
        return out


def count_terms(texts: DataFrame, n0: int, n1: int) -> pa.Table:
    """``term`` (code), ``n0`` and ``n1`` (texts of each label) of all words, where ``size`` is 0, and of the word beginnings
    of ``size`` bytes whose label shares can't be off by chance."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for part in slices(batches, "text", COUNTED_BYTES):
            found, toxic = Terms(part.column("text"), hasher), part.column("label").to_numpy()
            for size in (0, *STEMS):
                at, codes = found.stems(size) if size else (slice(None), found.words)
                rows = found.rows[at]
                order = np.lexsort((rows, codes))
                rows, codes = rows[order], codes[order]
                once = np.ones(len(rows), bool)  # a text counts once for each term
                once[1:] = (rows[1:] != rows[:-1]) | (codes[1:] != codes[:-1])
                terms, of = np.unique(codes[once], return_inverse=True)
                n, of_toxic = np.bincount(of, minlength=len(terms)), np.bincount(of, toxic[rows[once]], len(terms)).astype(int)
                yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(np.full(len(terms), size, np.int32)), pa.array((n - of_toxic).astype(np.int32)),
                                                  pa.array(of_toxic.astype(np.int32))], names=["term", "size", "n0", "n1"])

    share = (n1 + 1) / (n0 + n1 + 2)

    def surprise(n: str, expected: float) -> Column:  # n times the log of observed over expected share
        return F.when(F.col(n) > 0, F.col(n) * F.log(F.col(n) / (F.col("n0") + F.col("n1")) / expected)).otherwise(0.0)

    counts = texts.select("text", "label").mapInArrow(count, "term bigint, size int, n0 int, n1 int")
    counts = counts.groupBy("term", "size").agg(F.sum("n0").cast("int").alias("n0"), F.sum("n1").cast("int").alias("n1"))
    return counts.where((F.col("size") == 0) | (surprise("n0", 1 - share) + surprise("n1", share) >= EVIDENCE)).toArrow()


def learn(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
          label_column: str = "toxic", examples: int = EXAMPLES, calibrated: int = CALIBRATED) -> Examples:
    """Index at most ``examples`` labelled texts. Rows without an id or label are left out.

    The driver only passes numbers on: codes of terms, and the texts' vectors.
    """
    spark = docs.sparkSession
    chosen = (labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label"))
              .where("id is not null and label in (0, 1)").groupBy("id").agg(F.max("label").alias("label"))
              .orderBy(F.xxhash64("id"), "id").limit(examples))
    texts = stored(docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
                   .join(F.broadcast(chosen), "id").dropDuplicates(["id"]), "toxicity")  # bounded by ``examples``
    totals = {r["label"]: r["count"] for r in texts.groupBy("label").count().collect()}
    n0, n1 = totals.get(0, 0), totals.get(1, 0)
    share, counts = (n1 + 1) / (n0 + n1 + 2), count_terms(texts, n0, n1)
    codes, of_label = counts.column("term").to_numpy(), [counts.column(c).to_numpy().astype(float) for c in ("n0", "n1")]
    having, order = of_label[0] + of_label[1], np.argsort(codes)
    toxic = (of_label[1] + PRIOR * share) / (having + PRIOR)
    differs = toxic * np.log(toxic / share) + (1 - toxic) * np.log((1 - toxic) / (1 - share))
    scales = np.log(1 + (n0 + n1) / having) * (1 + TELLING * differs)
    sizes = counts.column("size").to_numpy()
    vocabulary = Vocabulary(codes[order], scales[order], {k: np.sort(codes[sizes == k]) for k in STEMS if (sizes == k).any()})
    known_terms = spark.sparkContext.broadcast(vocabulary)

    def reduce(texts: pa.Array) -> dict:
        found = known_terms.value.vectors(texts)
        return {"terms": [at.astype(np.int32).tobytes() for at, _ in found], "weights": [w.astype(np.float32).tobytes() for _, w in found]}

    vectors = stored(map_texts(texts, ["id", "label"], "text", "terms binary, weights binary", reduce), "toxicity")
    n_terms, schema = len(codes), to_arrow_schema(vectors.schema)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = pa.Table.from_batches(batches, schema=schema).sort_by("id")  # the same index however rows come in
        sizes = pc.binary_length(entries.column("terms")).to_numpy() // 4
        terms, weights = (np.frombuffer(b"".join(entries.column(c).to_pylist()), kind) for c, kind in (("terms", np.int32), ("weights", np.float32)))
        del entries
        index = BlockMaxIndex(np.repeat(np.arange(len(sizes), dtype=np.int32), sizes), terms, weights, len(sizes), n_terms)
        for name, array in index.__getstate__().items():
            yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([array.dtype.str]), pa.array([array.tobytes()], pa.binary())],
                                             names=["name", "kind", "data"])

    # one task builds the index of all examples, of which there is a bounded number
    arrays = vectors.coalesce(1).mapInArrow(build, "name string, kind string, data binary").toArrow()
    index = BlockMaxIndex(*np.zeros((3, 0), np.int32), 0, n_terms)  # stays so without examples
    for name, kind, data in zip(*(arrays.column(c) for c in arrays.column_names)):
        setattr(index, name.as_py(), np.frombuffer(data.as_buffer(), kind.as_py()))
    listed = vectors.select("id", "label", F.length("terms").alias("size")).toArrow().sort_by("id")
    found = Examples(vocabulary, listed.column("id").to_pylist(), listed.column("label").to_numpy().astype(float),
                     listed.column("size").to_numpy() == 0, index)
    del arrays, index
    known_terms.unpersist()
    known = found.share_with(spark)

    def votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = known.value
        places = {of: k for k, of in enumerate(examples.ids)}
        for part in slices(batches, "text"):
            others = examples.nearest(part.column("text"), [places[of] for of in part.column("id").to_pylist()])
            yield pa.RecordBatch.from_arrays([pa.array([examples.vote(*near) if len(near[0]) else None for near in others], pa.float64()),
                                              part.column("label")], names=["vote", "label"])

    some = texts.where(F.pmod(F.xxhash64("id", F.lit(1)), F.lit(max(1, len(found.ids) // calibrated))) == 0)
    votes_of = some.select("id", "text", "label").mapInArrow(votes, "vote double, label int").where("vote is not null").toArrow()
    found.calibrate(votes_of.column("vote").to_numpy(), votes_of.column("label").to_numpy().astype(float))
    return found


def score_toxicity(docs: DataFrame, examples: Examples, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``score`` from 0 to 1 for every row, higher for toxic texts, and the nearest examples' ids (``evidence``).

    A text without any word of the examples, such as an empty or null one, gets the share of toxic
    examples among texts without words, and no evidence. Repeated rows get equal scores; a null id is kept.
    """
    known, steps = examples.share_with(docs.sparkSession), examples.steps
    kind = "bigint" if not examples.ids or isinstance(examples.ids[0], int) else "string"

    def results(texts: pa.Array) -> dict:
        found = known.value.scores(texts, steps)
        return {"score": [s for s, _ in found], "evidence": [e for _, e in found]}

    return map_texts(docs, id_column, text_column, f"score double, evidence array<{kind}>", results)


def drop_toxic(docs: DataFrame, examples: Examples, limit: float = 0.5, text_column: str = "text") -> DataFrame:
    """Rows of ``docs``, with all their columns, whose toxicity score is below ``limit``."""
    known, steps = examples.share_with(docs.sparkSession), examples.steps

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text_column):
            yield part.filter(pa.array([score < limit for score, _ in known.value.scores(part.column(text_column), steps)], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)

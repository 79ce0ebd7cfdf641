"""Draws the documents that look most like a target corpus, with random noise on their scores.

A regular expression splits lower-cased text into words with their offsets. Pairs of offsets bound
runs of one to three words, whose checksums fall into buckets. A bucket gains what it is commoner by
in the target than in the documents, and a document weighs the sum of its gains. With Gumbel noise
added, the highest scores are a sample without replacement in proportion to these weights.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import PreTokenizedString, Regex, pre_tokenizers

from flowtally.llm.components import saved

BUCKETS = 10_000
LONGEST_RUN = 3
LEAST_WORDS = 20
DRAWN_PERCENT = 5
SEED = 42
_PIECE_LETTERS = 1000  # the splitter is fastest on short texts
_WORDS = pre_tokenizers.Split(Regex(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "removed", invert=True)
_FEATURE_SCHEMA = "doc_id long, n_words long, buckets array<short>"
_SCORE_SCHEMA = "doc_id long, n_words long, n_features long, weight long, score long"


def pieces(text: str) -> Iterator[str]:
    """The text in short pieces, cut at spaces."""
    start = 0
    while start < len(text):
        end = text.find(" ", start + _PIECE_LETTERS)
        end = len(text) if end < 0 else end
        yield text[start:end]
        start = end


def feature_buckets(text: str) -> tuple[int, np.ndarray]:
    """The number of words, and the bucket of each run of up to LONGEST_RUN words joined by spaces."""
    words, sizes, count, found = [], [], 0, [np.zeros(0, np.int16)]
    for piece in pieces(text.encode().lower().decode()):
        split = PreTokenizedString(piece)
        _WORDS.pre_tokenize(split)
        new = split.get_splits(offset_referential="original", offset_type="byte")
        known = min(len(words), LONGEST_RUN - 1)  # runs go on across pieces
        words = words[len(words) - known :] + [word for word, _, _ in new]
        sizes = sizes[len(sizes) - known :] + [end - start for _, (start, end), _ in new]
        joined = " ".join(words).encode()
        ends = [end - 1 for end in accumulate(size + 1 for size in sizes)]
        starts = [end - size for end, size in zip(ends, sizes)]
        runs = [
            crc32(joined[start:end]) % BUCKETS
            for length in range(LONGEST_RUN)
            for start, end in zip(starts[max(known - length, 0) :], ends[max(known, length) :])
        ]
        found.append(np.array(runs, dtype=np.int16))
        count += len(new)
    return count, np.concatenate(found)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, buckets = zip(*(feature_buckets(text.as_py() or "") for text in batch.column("text"))) if len(batch) else ((), ())
        bounds = pa.array(np.cumsum([0, *map(len, buckets)]), pa.int32())
        lists = pa.ListArray.from_arrays(bounds, pa.array(np.concatenate([np.zeros(0, np.int16), *buckets])))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts, pa.int64()), lists], names=["doc_id", "n_words", "buckets"])


def bucket_counts(features: DataFrame) -> list[int]:
    """How many features of all texts fall into each bucket."""
    counts = dict(features.select(F.explode("buckets").alias("bucket")).groupBy("bucket").count().collect())
    return [counts.get(bucket, 0) for bucket in range(BUCKETS)]


def bucket_gains(documents: list[int], target: list[int]) -> np.ndarray:
    """Thousandths of the logarithm of how much commoner each bucket is in the target, smoothed by one."""
    all_documents, all_target = float(sum(documents) + BUCKETS), float(sum(target) + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1.0) * all_documents / ((s + 1.0) * all_target))) for s, t in zip(documents, target)], dtype=np.int64)


def noise(doc_id: int | None, seed: int) -> int:
    """Thousandths of a Gumbel variate that depends on the document's id and the seed only."""
    number = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((number + 0.5) / 4294967296)))


def _score(gains: np.ndarray, seed: int):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("buckets")
            bounds = lists.offsets.to_numpy()
            sums = np.concatenate([[0], np.cumsum(gains[lists.values.to_numpy()[bounds[0] : bounds[-1]]])])
            weights = sums[bounds[1:] - bounds[0]] - sums[bounds[:-1] - bounds[0]]
            scores = weights + np.array([noise(i, seed) for i in batch.column("doc_id").to_pylist()], dtype=np.int64)
            numbers = [np.diff(bounds).astype(np.int64), weights, scores]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_words"), *map(pa.array, numbers)], names=[f.split()[0] for f in _SCORE_SCHEMA.split(", ")])

    return score


def _ranked(scored: DataFrame, drawn: int) -> DataFrame:
    """Numbers the highest scores from 1 up to `drawn`, in as many tasks as the rows need.

    Rows are dealt by ranges of their order; a row's rank is its place within its range plus the rows
    of all ranges before it.
    """
    order = [F.col("n_words") < LEAST_WORDS, F.col("score").desc(), F.col("doc_id")]
    placed = scored.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
    placed = saved(placed, "ranked-texts").withColumn("part", F.shiftright("place", 33))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("part").count().select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    rank = F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1) + 1
    return placed.join(parts, "part").withColumn("rank", F.when(rank <= drawn, rank))


def rank_by_target(documents: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT, seed: int = SEED) -> DataFrame:
    """doc_id, n_features, weight, score and rank of every document; only those drawn have a rank.

    Drawn are `percent` of the documents with at least LEAST_WORDS words. Texts without words, null ones
    too, weigh nothing. Repeated rows count one by one, and rows without an id share their noise.
    """
    features = saved(documents.select("doc_id", "text").mapInArrow(_features, _FEATURE_SCHEMA), "text-features")
    wanted = target.select(F.lit(0).cast("long").alias("doc_id"), "text").mapInArrow(_features, _FEATURE_SCHEMA)
    gains = bucket_gains(bucket_counts(features), bucket_counts(wanted))
    scored = saved(features.mapInArrow(_score(gains, seed), _SCORE_SCHEMA), "text-scores")
    drawn = percent * scored.where(F.col("n_words") >= LEAST_WORDS).count() // 100
    return _ranked(scored, drawn).select("doc_id", "n_features", "weight", "score", "rank")


def draw_documents(documents: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT, seed: int = SEED) -> DataFrame:
    """The rows of the documents that `rank_by_target` draws; those without a doc_id are left out."""
    drawn = rank_by_target(documents, target, percent, seed).where("rank is not null").select("doc_id")
    return documents.join(drawn, "doc_id", "left_semi")


def benchmark_like_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All `documents`, ranked by how much they look like the texts of `benchmark`."""
    documents, benchmark = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return rank_by_target(documents, benchmark)

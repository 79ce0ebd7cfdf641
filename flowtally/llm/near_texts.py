"""Groups of texts whose five-word shingles mostly agree, by a join on adaptive prefixes.

Shingles have a global order, the rarest first, so texts that share 80 percent of their shingles
share one among the first fifth of them, and `m` of them if each prefix is `m - 1` longer. A text
whose prefix holds frequent shingles takes a longer one and asks for more matches in return. The
first fifth finds the candidates, so a pair isn't formed for each match, and the rest counts matches.

Texts with equal sets count once. A text is first compared with a few leaders of each of its
prefix shingles; what that leaves apart is then compared pair by pair, so a large group of near
copies never gives all its pairs, and no link between groups is missed.

Small bitmaps of the sets bound how much two texts can share. Only pairs within that bound have
their sets compared, so few texts are moved.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.llm.components import connected_components, saved
from flowtally.llm.wordhash import mix, text_blocks

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
SKETCH_BITS = 22
LEADERS = 3
_SKETCH_PARTS = 64
_MATCHES = (1, 2, 4, 8)
_SIGNATURE_SCHEMA = "doc_id long, n_shingles long, digest binary, matches int, prefix array<long>, bitmap binary"


def shingle_sets(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """(row, sorted distinct shingle hashes) of every text; a text of fewer words is one shingle."""
    for block in text_blocks(column, lower=True):
        grams = block.grams(SHINGLE_WORDS)
        for text in range(block.texts):
            start, end = int(block.word_bounds[text]), int(block.word_bounds[text + 1])
            if end - start >= SHINGLE_WORDS:
                yield block.first + text, np.unique(grams[start : end - SHINGLE_WORDS + 1])
            elif end > start:
                whole = np.uint64(end - start)
                for word in block.hashes[start:end]:
                    whole = mix(np.array([whole]))[0] ^ word
                yield block.first + text, mix(np.array([whole]))
            else:
                yield block.first + text, np.zeros(0, dtype=np.uint64)


def _count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << SKETCH_BITS, dtype=np.uint32)
    for batch in batches:
        for block in text_blocks(batch.column("text"), lower=True):
            grams = block.grams(SHINGLE_WORDS)[block.whole_grams(SHINGLE_WORDS)]
            np.add.at(counts, (grams >> np.uint64(64 - SKETCH_BITS)).astype(np.int64), np.uint32(1))
    parts = [p.tobytes() for p in np.split(counts, _SKETCH_PARTS)]
    yield pa.RecordBatch.from_arrays([pa.array(range(_SKETCH_PARTS), pa.int32()), pa.array(parts, pa.binary())], names=["part", "counts"])


def _add_counts(part: pa.Table) -> pa.Table:
    total = np.zeros((1 << SKETCH_BITS) // _SKETCH_PARTS, dtype=np.uint64)
    for counts in part["counts"]:
        total += np.frombuffer(counts.as_py(), dtype=np.uint32)
    levels = np.log2(total + np.uint64(1)).astype(np.uint8)
    return pa.table({"part": part["part"][:1], "levels": pa.array([levels.tobytes()], pa.binary())})


def frequency_levels(documents: DataFrame) -> np.ndarray:
    """Logarithm of how often shingles occur, by the first SKETCH_BITS bits of their hash.

    Counted over all texts. The table has the same size for any corpus.
    """
    parts = documents.select("text").mapInArrow(_count_shingles, "part int, counts binary")
    levels = parts.groupBy("part").applyInArrow(_add_counts, "part int, levels binary").collect()
    return np.frombuffer(b"".join(bytes(r.levels) for r in sorted(levels)), dtype=np.uint8) if levels else np.zeros(1 << SKETCH_BITS, np.uint8)


def choose_prefix(shingles: np.ndarray, levels: np.ndarray, usual: int) -> tuple[int, np.ndarray]:
    """How many matches to ask for, and the prefix that guarantees them between similar texts.

    A shingle's estimated candidates are the texts its level stands for beyond the usual one; asking
    for m matches leaves about a m-th of them to verify.
    """
    level = levels[(shingles >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)]
    order = np.lexsort((shingles, level))
    needed = -(-SIMILARITY_PERCENT * len(shingles) // 100)
    cost = np.cumsum(np.where(level[order] > usual, 2.0 ** level[order], 0))
    best, chosen = np.inf, (1, order[:0])
    for matches in _MATCHES:
        length = len(shingles) - needed + matches
        if matches > max(needed, 1) or not len(shingles):
            break
        if (estimate := length + cost[length - 1] / matches) < best:
            best, chosen = estimate, (matches, order[:length])
    return chosen[0], shingles[chosen[1]]


def bitmap(shingles: np.ndarray) -> bytes:
    """Which hash ranges hold a shingle: at least two ranges a shingle, their number a power of two."""
    bits = max(int(len(shingles) - 1).bit_length() + 1, 3)
    marks = np.zeros(1 << bits, dtype=bool)
    marks[(shingles >> np.uint64(64 - bits)).astype(np.int64)] = True
    return np.packbits(marks).tobytes()


def most_in_common(size: int, marks: bytes, other_size: int, other_marks: bytes) -> int:
    """A bound on the shingles two sets share: a range that only one of them fills holds none of these."""
    one, other = (np.unpackbits(np.frombuffer(m, dtype=np.uint8)).view(bool) for m in (marks, other_marks))
    ranges = min(len(one), len(other))
    one, other = (x.reshape(ranges, -1).any(axis=1) for x in (one, other))
    return min(size - int(np.count_nonzero(one & ~other)), other_size - int(np.count_nonzero(other & ~one)))


def _similar_enough(common: int, size: int, other_size: int) -> bool:
    return 100 * common >= SIMILARITY_PERCENT * (size + other_size - common)


def _sign(levels: np.ndarray):
    usual = int(np.percentile(levels, 99.9))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for _, shingles in shingle_sets(batch.column("text")):
                matches, prefix = choose_prefix(shingles, levels, usual)
                rows.append((len(shingles), hashlib.blake2b(shingles.tobytes(), digest_size=16).digest(), matches, prefix.view(np.int64), bitmap(shingles)))
            sizes, digests, matches, prefixes, bitmaps = zip(*rows) if rows else ((),) * 5
            bounds = np.concatenate([[0], np.cumsum([len(p) for p in prefixes])]).astype(np.int32)
            prefix = pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate([np.zeros(0, np.int64), *prefixes])))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(matches, pa.int32()), prefix, pa.array(bitmaps, pa.binary())],
                names=["doc_id", "n_shingles", "digest", "matches", "prefix", "bitmap"],
            )

    return sign


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [s.tobytes() for _, s in shingle_sets(batch.column("text"))]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sets, pa.binary())], names=["doc_id", "shingles"])


def _within_bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for size, marks, other_size, other_marks in zip(*(batch.column(c).to_pylist() for c in ("n", "bitmap", "other_n", "other_bitmap"))):
            keep.append(_similar_enough(most_in_common(size, marks, other_size, other_marks), size, other_size))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for a, b in zip(batch.column("shingles"), batch.column("other_shingles")):
            one, other = (np.frombuffer(x.as_py(), dtype=np.uint64) for x in (a, b))
            keep.append(_similar_enough(len(one) + len(other) - len(np.union1d(one, other)), len(one), len(other)))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _of_both(pairs: DataFrame, table: DataFrame, *columns: str) -> DataFrame:
    """The pairs (a, b) with these columns of text a, and those of b with `other_` before their names."""
    one = table.select(F.col("doc_id").alias("a"), *columns)
    other = table.select(F.col("doc_id").alias("b"), *(F.col(c).alias(f"other_{c}") for c in columns))
    return pairs.join(one, "a").join(other, "b")


def _verified(pairs: DataFrame, signed: DataFrame, documents: DataFrame) -> DataFrame:
    """The pairs (a, b) that are similar enough."""
    marked = signed.withColumnRenamed("n_shingles", "n")
    close = _of_both(pairs, marked, "n", "bitmap").mapInArrow(_within_bound, "a long, b long")
    met = F.size(F.array_intersect("prefix", "other_prefix"))
    close = saved(_of_both(close, signed, "prefix", "matches").where(met >= F.least("matches", "other_matches")).select("a", "b"), "close-texts")
    if close.isEmpty():
        return close
    wanted = close.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = documents.join(wanted, "doc_id", "left_semi").mapInArrow(_full_sets, "doc_id long, shingles binary")
    sets = saved(sets, "shingle-sets")
    return saved(_of_both(close, sets, "shingles").mapInArrow(_similar, "a long, b long"), "text-links")


def _may_be_similar(one: str, other: str) -> Column:
    """Whether two texts can be similar if this is the first shingle they share.

    All other common ones then follow it in both texts' orders. A similar pair passes at the first.
    """
    size, place, other_size, other_place = (F.col(f"{text}{c}") for text in (one, other) for c in ("n", "place"))
    most = F.least(size - place, other_size - other_place)
    return most * (100 + SIMILARITY_PERCENT) >= (size + other_size) * SIMILARITY_PERCENT


def _still_apart(postings: DataFrame, links: DataFrame) -> DataFrame:
    """Postings of the shingles that lie in several groups of linked texts, with each text's group."""
    groups = connected_components(links).withColumnRenamed("node", "doc_id")
    current = postings.join(groups, "doc_id", "left").withColumn("grp", F.coalesce("component_id", "doc_id")).drop("component_id")
    current = saved(current, "shingle-postings")
    apart = current.groupBy("shingle").agg(F.min("grp").alias("low"), F.max("grp").alias("high")).where("low < high").select("shingle")
    return current.join(apart, "shingle", "left_semi")


def near_text_groups(documents: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest doc_id that links lead to, of every document.

    Texts link when they share SIMILARITY_PERCENT of all their distinct shingles, A-Z in lower case.
    A text without words, or a null, has no shingles and links with nothing.
    """
    documents = documents.select("doc_id", "text")
    signed = saved(documents.mapInArrow(_sign(frequency_levels(documents)), _SIGNATURE_SCHEMA), "shingle-prefixes")
    classes = signed.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    first = F.slice("prefix", F.lit(1), F.greatest(F.size("prefix") - F.col("matches") + 1, F.lit(0)))
    shingles = signed.select("doc_id", F.col("n_shingles").alias("n"), F.size(first).alias("own"), F.posexplode(first).alias("place", "shingle"))
    shared = shingles.groupBy("shingle").count().where("count > 1").select("shingle")
    first_ids = classes.select(F.col("first_id").alias("doc_id"))
    postings = saved(shingles.join(shared, "shingle", "left_semi").join(first_ids, "doc_id", "left_semi"), "shingle-postings")

    # The text that others were copied from has the fewest shingles of its own, so it leads first.
    met = postings.groupBy("doc_id").agg(F.count("*").alias("met"))
    postings = postings.join(met, "doc_id").withColumn("own", (F.col("own") - F.col("met")) / F.col("n")).drop("met")
    leaders = [F.min_by(F.struct("doc_id", "n", "place"), F.struct(F.lit(0.0) if turn else F.col("own"), F.xxhash64("doc_id", F.lit(turn)))) for turn in range(LEADERS)]
    led = postings.join(postings.groupBy("shingle").agg(F.array_distinct(F.array(*leaders)).alias("leaders")), "shingle")
    led = led.select("doc_id", "n", "place", F.explode("leaders").alias("leader")).where(F.col("doc_id") != F.col("leader.doc_id")).where(_may_be_similar("", "leader."))
    pairs = led.select(F.greatest("doc_id", "leader.doc_id").alias("a"), F.least("doc_id", "leader.doc_id").alias("b")).distinct()
    links = _verified(pairs, signed, documents)

    postings = _still_apart(postings, links)
    one, other = postings.alias("x"), postings.alias("y")
    rest = one.join(other, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.grp") < F.col("y.grp")) & _may_be_similar("x.", "y."))
    rest = rest.select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")).distinct()
    groups = connected_components(links.union(_verified(rest, signed, documents)))
    whole = classes.join(groups, F.col("first_id") == F.col("node"), "left").select("digest", F.coalesce("component_id", "first_id").alias("component_id"))
    return signed.join(whole, "digest", "left").select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def text_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all rows of `documents`."""
    return near_text_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))

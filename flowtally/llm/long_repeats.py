"""Removes every string of 200 bytes that a corpus holds more than once, all its copies included.

Matching statistics of the text say where such strings start. They come from run-length indexes
(`run_length_index`) over the only text that needs one:

* An anchor is the least hash of 64 bytes among those in a window of 200. Equal windows have equal
  anchors, so an anchor found once settles all windows that it leads. These lie side by side, and the
  bytes they cover are a stretch.
* Equal stretches count as one class. All windows of a class with several members are repeated.
* Classes that share an anchor but differ may still share windows. One member of each goes into an
  index, together with all others of that anchor.

An anchor with more text than an index takes is split: into windows that begin well before it, and
those that begin close to it. Either half has more bytes in common, by which it is grouped anew, and
equal halves again count as one class. After eight such steps these are whole windows, so the
surroundings of a common line never meet in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.llm.components import saved
from flowtally.llm.run_length_index import repeated_starts
from flowtally.llm.wordhash import mix

WINDOW_BYTES = 200
ANCHOR_BYTES = 64
GROUP_BYTES = 1 << 20
_INDEX_BYTES = 1 << 17  # small indexes are faster, so groups share one only up to this size
_TASK_BYTES = 1 << 23
_BLOCK_BYTES = 1 << 17
_PLACE = np.uint64((1 << 24) - 1)
_OWNER = "doc_id long, fingerprint long"
_STRETCH_SCHEMA = f"{_OWNER}, stretch long, anchor long, digest long"
_GROUPED_SCHEMA = f"{_OWNER}, start long, copies long, grp long, low int, high int, place int, body binary"
_SPAN_SCHEMA = f"{_OWNER}, start long, stop long"


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and where each begins; a null is an empty text."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    bounds = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None else np.zeros(0, np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def _anchor_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ANCHOR_BYTES from each byte on."""
    hashes = data.astype(np.uint64)
    for step in (1, 2, 4):
        hashes = hashes[:-step] | (hashes[step:] << np.uint64(8 * step))
    for step in (8, 16, 32):
        hashes = mix(hashes[:-step]) + hashes[step:] * np.uint64(0x9E3779B97F4A7C15)
    return mix(hashes)


def find_stretches(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """First and last window, place and hash of the anchor of each stretch, block by block."""
    for begin in range(0, len(data) - WINDOW_BYTES + 1, _BLOCK_BYTES):
        hashes = _anchor_hashes(data[begin : begin + _BLOCK_BYTES + WINDOW_BYTES - 1])
        # The upper bits decide, and the leftmost of equal ones: the place lies in the lower bits.
        least = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)
        reach, wanted = 1, WINDOW_BYTES - ANCHOR_BYTES + 1
        while reach < wanted:
            step = min(reach, wanted - reach)
            least = np.minimum(least[:-step], least[step:])
            reach += step
        anchors = (least & _PLACE).astype(np.int64)
        text_ends = np.repeat(bounds[1:], np.diff(np.clip(bounds, begin, begin + len(anchors))))
        windows = np.flatnonzero(np.arange(begin + WINDOW_BYTES, begin + WINDOW_BYTES + len(anchors)) <= text_ends)
        if len(windows):
            change = np.flatnonzero((np.diff(anchors[windows]) != 0) | (np.diff(windows) != 1))
            first, last = windows[np.r_[0, change + 1]], windows[np.r_[change, len(windows) - 1]]
            yield first + begin, last + begin, anchors[first] + begin, hashes[anchors[first]].view(np.int64)


def _located() -> tuple[Column, Column, Column]:
    """First byte of a stretch in its text, how many windows it has, and where in it the anchor begins.

    The three make one number, since most of what is shuffled are stretches.
    """
    stretch = F.col("stretch")
    return F.shiftright(stretch, 16), F.shiftright(stretch, 8).bitwiseAND(255), stretch.bitwiseAND(255)


def _short_hash(data: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(data, digest_size=8).digest(), "little", signed=True)


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, bounds = text_bytes(batch.column("text"))
        raw = memoryview(data)
        for first, last, anchor, hashes in find_stretches(data, bounds):
            text = np.searchsorted(bounds, first, side="right") - 1
            digests = [_short_hash(raw[a : b + WINDOW_BYTES]) for a, b in zip(first.tolist(), last.tolist())]
            numbers = [((first - bounds[text]) << 16) | ((last - first + 1) << 8) | (anchor - first), hashes]
            owner = [batch.column(c).take(pa.array(text)) for c in ("doc_id", "fingerprint")]
            yield pa.RecordBatch.from_arrays([*owner, *map(pa.array, numbers), pa.array(digests, pa.int64())], names=[f.split()[0] for f in _STRETCH_SCHEMA.split(", ")])


def _grouped(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64()] * 5 + [pa.int32()] * 3 + [pa.binary()]
    columns = list(zip(*rows)) or [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=[f.split()[0] for f in _GROUPED_SCHEMA.split(", ")])


def _read_bodies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the stretches that are wanted from each text."""
    for batch in batches:
        for text, doc_id, fingerprint, wanted in zip(*(batch.column(c) for c in ("text", "doc_id", "fingerprint", "wanted"))):
            raw = text.as_py().encode()
            yield _grouped([
                (doc_id.as_py(), fingerprint.as_py(), s["start"], s["copies"], s["anchor"], 0, WINDOW_BYTES - ANCHOR_BYTES, s["place"], raw[s["start"] : s["start"] + s["windows"] + WINDOW_BYTES - 1])
                for s in wanted.as_py()
            ])


def _split_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parts the windows by how far before the anchor they begin: `low` to `high` bytes."""
    for batch in batches:
        rows = []
        for r in batch.to_pylist():
            middle = (r["low"] + r["high"]) // 2
            for low, high in ((r["low"], middle), (middle + 1, r["high"])):
                first, last = max(r["place"] - high, 0), min(r["place"] - low, len(r["body"]) - WINDOW_BYTES)
                if first <= last:
                    common = r["body"][r["place"] - low : r["place"] - high + WINDOW_BYTES]
                    group = _short_hash(b"%d %d " % (low, r["grp"]) + common)
                    rows.append((r["doc_id"], r["fingerprint"], r["start"] + first, r["copies"], group, low, high, r["place"] - first, r["body"][first : last + WINDOW_BYTES]))
        yield _grouped(rows)


def _match(bucket: pa.Table) -> pa.Table:
    """Where windows of the bucket's stretches are repeated, from one index for some groups at a time."""
    bucket = bucket.sort_by("grp")
    groups, sizes = bucket["grp"].to_numpy(), np.array([len(b) for b in bucket["body"].to_pylist()])
    cuts, held = [0], 0
    begins = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])
    for begin, size in zip(begins.tolist(), np.add.reduceat(sizes, begins).tolist()):
        if held + size > _INDEX_BYTES and held:
            cuts.append(begin)
            held = 0
        held += size
    rows = []
    for begin, end in zip(cuts, [*cuts[1:], len(groups)]):
        part = bucket.slice(begin, end - begin)
        found = repeated_starts(part["body"].to_pylist(), WINDOW_BYTES)
        for starts, copies, place, doc_id, fingerprint in zip(found, *(part[c].to_pylist() for c in ("copies", "start", "doc_id", "fingerprint"))):
            if copies == 1 and len(starts):
                gaps = np.flatnonzero(np.diff(starts) > 1)
                for first, last in zip(starts[np.r_[0, gaps + 1]].tolist(), starts[np.r_[gaps, len(starts) - 1]].tolist()):
                    rows.append((doc_id, fingerprint, place + first, place + last + WINDOW_BYTES))
    columns = list(zip(*rows)) or [()] * 4
    return pa.table([pa.array(c, pa.int64()) for c in columns], names=[f.split()[0] for f in _SPAN_SCHEMA.split(", ")])


def _of_texts(documents: DataFrame, table: DataFrame, column: str, how: str) -> DataFrame:
    """The documents with a column of the table that has one row for each different text of an id."""
    table = table.select(F.col("doc_id").alias("owner"), F.col("fingerprint").alias("owner_text"), column)
    same = F.col("doc_id").eqNullSafe(F.col("owner")) & (F.col("fingerprint") == F.col("owner_text"))
    return documents.join(table, same, how).select("doc_id", "fingerprint", "text", column)


def _whole_span(members: DataFrame) -> DataFrame:
    return members.select("doc_id", "fingerprint", "start", (F.col("start") + F.length("body")).alias("stop"))


def _matched_spans(grouped: DataFrame, group_bytes: int) -> DataFrame:
    """Repeated windows among different stretches of the same group, as spans of their texts."""
    spans = grouped.sparkSession.createDataFrame([], _SPAN_SCHEMA)
    while True:
        sizes = saved(grouped.groupBy("grp").agg(F.count("*").alias("members"), F.sum(F.length("body")).alias("bytes")).where("members > 1"), "group-sizes")
        small, large = sizes.where(F.col("bytes") <= group_bytes), sizes.where(F.col("bytes") > group_bytes)
        tasks = 1 + (small.agg(F.sum("bytes")).first()[0] or 0) // _TASK_BYTES
        ready = grouped.join(small, "grp", "left_semi").withColumn("bucket", F.pmod(F.xxhash64("grp"), F.lit(tasks)))
        spans = spans.union(saved(ready.groupBy("bucket").applyInArrow(_match, _SPAN_SCHEMA), "matched-spans"))
        if large.isEmpty():
            return spans
        halves = saved(grouped.join(large, "grp", "left_semi").mapInArrow(_split_groups, _GROUPED_SCHEMA).withColumn("digest", F.xxhash64("body")), "split-groups")
        member = [F.first(c).alias(c) for c in ("doc_id", "fingerprint", "start", "low", "high", "place", "body")]
        grouped = saved(halves.groupBy("grp", "digest").agg(F.sum("copies").alias("copies"), *member), "split-classes")
        equal = grouped.where("copies > 1").select("grp", "digest")
        spans = spans.union(_whole_span(halves.where("copies = 1").join(equal, ["grp", "digest"], "left_semi")))
        grouped = grouped.select([field.split()[0] for field in _GROUPED_SCHEMA.split(", ")])


def repeated_spans(documents: DataFrame, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """doc_id, fingerprint of the text, and all spans (start, stop) of its bytes to remove."""
    start, windows, place = _located()
    stretches = saved(documents.mapInArrow(_stretches, _STRETCH_SCHEMA), "stretches")
    member = [F.first(c).alias(c) for c in ("doc_id", "fingerprint", "stretch")]
    classes = saved(stretches.groupBy("anchor", "digest").agg(F.count("*").alias("copies"), *member), "stretch-classes")
    equal = stretches.join(classes.where("copies > 1").select("anchor", "digest"), ["anchor", "digest"], "left_semi")
    equal = equal.select("doc_id", "fingerprint", start.alias("start"), (start + windows + (WINDOW_BYTES - 1)).alias("stop"))

    shared = classes.groupBy("anchor").count().where("count > 1").select("anchor")
    parts = F.struct(start.alias("start"), windows.alias("windows"), place.alias("place"), "copies", "anchor")
    wanted = classes.join(shared, "anchor", "left_semi").groupBy("doc_id", "fingerprint").agg(F.collect_list(parts).alias("wanted"))
    bodies = _of_texts(documents, wanted, "wanted", "inner").mapInArrow(_read_bodies, _GROUPED_SCHEMA)
    bodies = saved(bodies.dropDuplicates(["doc_id", "fingerprint", "start"]), "stretch-bodies")  # rows may be repeated
    return equal.union(_matched_spans(bodies, group_bytes)).groupBy("doc_id", "fingerprint").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))


def _kept_parts(batch: pa.RecordBatch) -> Iterator[tuple[bytes, int, list[bytes]]]:
    """The bytes of each text, how many separate runs of them go, and the parts that stay."""
    lists = batch.column("spans")
    starts, stops = (lists.values.field(i).to_numpy() for i in range(2))
    bounds, empty = lists.offsets.to_pylist(), lists.is_null().to_pylist()
    for row, text in enumerate(batch.column("text")):
        raw = (text.as_py() or "").encode()
        if empty[row]:
            yield raw, 0, [raw]
            continue
        order = np.argsort(starts[bounds[row] : bounds[row + 1]]) + bounds[row]
        begins, ends = starts[order], np.maximum.accumulate(stops[order])
        gaps = np.flatnonzero(begins[1:] > ends[:-1])
        kept = zip([0, *ends[gaps].tolist(), int(ends[-1])], [int(begins[0]), *begins[gaps + 1].tolist(), len(raw)])
        yield raw, len(gaps) + 1, [raw[a:b] for a, b in kept]


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for raw, runs, parts in _kept_parts(batch):
            rows.append((len(raw), len(raw) - sum(map(len, parts)), runs, hashlib.sha256(b"".join(parts)).hexdigest()))
        columns = list(zip(*rows)) or [()] * 4
        arrays = [pa.array(c, k) for c, k in zip(columns, [pa.int64()] * 3 + [pa.string()])]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *arrays], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [None if text is None else b"".join(parts).decode(errors="ignore") for text, (_, _, parts) in zip(batch.column("text").to_pylist(), _kept_parts(batch))]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], names=["doc_id", "text"])


def _without_repeats(documents: DataFrame, finish: Callable, schema: str, group_bytes: int) -> DataFrame:
    documents = documents.select("doc_id", F.xxhash64("text").alias("fingerprint"), "text")
    return _of_texts(documents, repeated_spans(documents, group_bytes), "spans", "left").mapInArrow(finish, schema)


def cut_long_repeats(documents: DataFrame, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """doc_id and text of every row without the bytes that lie in a repeated string of WINDOW_BYTES.

    Such a string also starts elsewhere, in the same text or another one; strings don't cross texts.
    A letter that loses one of its bytes goes whole. Null texts stay null, rows without a doc_id or with
    a repeated one are treated like any other, and of equal rows each is the repeat of the others.
    """
    return _without_repeats(documents, _cut, "doc_id long, text string", group_bytes)


def measure_long_repeats(documents: DataFrame, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept_sha256 of every row: what `cut_long_repeats` finds.

    The digest covers all bytes left, those of damaged letters too. A null text counts as empty.
    """
    return _without_repeats(documents, _measure, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string", group_bytes)


def long_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What `cut_long_repeats` removes from every row of `documents`."""
    return measure_long_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet"))

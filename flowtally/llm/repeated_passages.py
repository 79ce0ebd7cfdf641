"""Removes passages that an earlier document already has.

Every run of 13 words is an edge of a De Bruijn graph over the corpus. An edge that several
documents have gets the coordinates of its first occurrence; edges that follow each other in a
document and in their source compact into one path, and each path's words are compared with those at
its source before it is cut.

Documents are dealt into shards by a hash of their id, and a shard reports each edge once however
many of its documents have it, so no edge is ever gathered from all its copies. Only edges around an
anchor that several documents share are looked up: the least hash among the five-word runs of an
edge, which equal edges have in common.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.llm.wordhash import WordBlock, text_blocks

EDGE_WORDS = 13
ANCHOR_WORDS = 5
_KEYS_SCHEMA = "bucket int, shard int, keys binary"
_EDGES_SCHEMA = f"{_KEYS_SCHEMA}, docs binary, places binary"
_PATH_SCHEMA = "shard int, doc_id long, start long, words long, source_doc long, source_start long, digest binary"


def _edges(block: WordBlock, doc_ids: np.ndarray, _: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, document and first word (its number in the block) of each edge."""
    whole = np.flatnonzero(block.whole_grams(EDGE_WORDS))
    least = block.grams(ANCHOR_WORDS)
    for step in (1, 2, 4, 1):  # least of 2, 4, 8 and 9 neighbouring runs
        least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
    return least[whole], doc_ids[block.first + block.text_of_word()[whole]], whole


def _first_places(shard: pa.Table, doc_ids: np.ndarray) -> np.ndarray:
    """The place of each text's first word: 0, or beyond the words of the other texts with its id.

    A shard holds all texts of an id, so the order of their letters numbers them alike in every step.
    """
    places = np.zeros(len(doc_ids), dtype=np.int64)
    order = np.argsort(doc_ids, kind="stable")
    again = doc_ids[order][1:] == doc_ids[order][:-1]
    texts: dict[int, list[tuple[str, int]]] = {}
    for row in order[np.r_[again, False] | np.r_[False, again]].tolist() if again.any() else ():
        texts.setdefault(int(doc_ids[row]), []).append((shard["text"][row].as_py() or "", row))
    for same in texts.values():
        place = 0
        for text, row in sorted(same):
            places[row] = place
            place += len(text) + 1
    return places


def _blocks(shard: pa.Table) -> Iterator[tuple[WordBlock, np.ndarray, np.ndarray]]:
    """Some texts at a time, with the ids and first places of all rows of the shard."""
    doc_ids = shard["doc_id"].to_numpy()
    first_places = _first_places(shard, doc_ids)
    for block in text_blocks(shard["text"]):
        yield block, doc_ids, first_places


def _places(block: WordBlock, first_places: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Where words of the block stand among those of their doc_id."""
    text = block.text_of_word()[at]
    return at - block.word_bounds[text] + first_places[block.first + text]


def _joined(parts: list[np.ndarray], kind: type) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *parts])


def _holds(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which of the values are among the sorted keys."""
    if not len(keys):
        return np.zeros(len(values), dtype=bool)
    return keys[np.minimum(np.searchsorted(keys, values), len(keys) - 1)] == values


def _by_bucket(shard: int, buckets: int, keys: np.ndarray, *more: np.ndarray) -> pa.Table:
    """A row for each range of the sorted keys, with what belongs to them."""
    bucket = ((keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    cuts = np.searchsorted(bucket, np.arange(buckets + 1, dtype=np.uint64))
    used = np.flatnonzero(np.diff(cuts))
    columns = [pa.array(used, pa.int32()), pa.array(np.full(len(used), shard), pa.int32())]
    columns += [pa.array([x[cuts[b] : cuts[b + 1]].tobytes() for b in used], pa.binary()) for x in (keys, *more)]
    return pa.table(columns, names=["bucket", "shard", "keys", "docs", "places"][: len(columns)])


def _shared_within(parts: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Sorted values that several documents have, of parts that hold values and their documents."""
    # Neighbours often repeat a value; only what is left and occurs again has to be sorted by document.
    news = [np.r_[True, (np.diff(values) != 0) | (np.diff(docs) != 0)][: len(values)] for values, docs in parts]
    parts = [(values[new], docs[new]) for new, (values, docs) in zip(news, parts)]
    every = _joined([values for values, _ in parts], np.uint64)
    every.sort()
    again = every[1:][every[1:] == every[:-1]]
    held = [_holds(again, values) for values, _ in parts]
    values = _joined([values[h] for h, (values, _) in zip(held, parts)], np.uint64)
    docs = _joined([docs[h] for h, (_, docs) in zip(held, parts)], np.int64)
    order = np.lexsort((docs, values))
    values, docs = values[order], docs[order]
    return np.unique(values[1:][(values[1:] == values[:-1]) & (docs[1:] != docs[:-1])])


def _report_anchors(buckets: int) -> Callable:
    def report(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        return _by_bucket(key[0].as_py(), buckets, np.unique(_joined([np.unique(_edges(*b)[0]) for b in _blocks(shard)], np.uint64)))

    return report


def _in_several_shards(bucket: pa.Table) -> pa.Table:
    """Each shard's keys that another one also has."""
    keys = [np.frombuffer(k.as_py(), dtype=np.uint64) for k in bucket["keys"]]
    every = np.sort(np.concatenate(keys))
    shared = np.unique(every[1:][every[1:] == every[:-1]])
    return pa.table({"shard": bucket["shard"], "keys": pa.array([k[_holds(shared, k)].tobytes() for k in keys], pa.binary())})


def _received(table: pa.Table, column: str, kind: type) -> np.ndarray:
    return _joined([np.frombuffer(x.as_py(), dtype=kind) for x in table[column]], kind)


def _report_edges(buckets: int) -> Callable:
    def report(key: tuple[pa.Scalar, ...], shard: pa.Table, anchors: pa.Table) -> pa.Table:
        found = []
        for block, doc_ids, first_places in _blocks(shard):
            anchor, doc, at = _edges(block, doc_ids, first_places)
            found.append((anchor, doc, block.grams(EDGE_WORDS)[at], _places(block, first_places, at).astype(np.int32)))
        shared = np.union1d(_received(anchors, "keys", np.uint64), _shared_within([f[:2] for f in found]))
        edges, docs, places = [], [], []
        while found:  # each part goes as soon as its shared edges are taken
            anchor, doc, edge, place = found.pop()
            known = _holds(shared, anchor)
            edges.append(edge[known])
            docs.append(doc[known])
            places.append(place[known])
        edges, docs, places = _joined(edges, np.uint64), _joined(docs, np.int64), _joined(places, np.int32)
        order = np.lexsort((places, docs, edges))
        order = order[np.r_[True, edges[order][1:] != edges[order][:-1]]] if len(order) else order
        return _by_bucket(key[0].as_py(), buckets, edges[order], docs[order], places[order])

    return report


def _find_sources(bucket: pa.Table) -> pa.Table:
    """For each shard its edges that a smaller document of another shard has, and where."""
    rows = [[np.frombuffer(x.as_py(), dtype=kind) for x in bucket[name]] for name, kind in (("keys", np.uint64), ("docs", np.int64), ("places", np.int32))]
    keys, docs, places = (np.concatenate(r) for r in rows)
    order = np.lexsort((docs, keys))
    order = order[np.r_[True, keys[order][1:] != keys[order][:-1]]]
    keys, docs, places = keys[order], docs[order], places[order]
    out = []
    for own, own_docs in zip(rows[0], rows[1]):
        at = np.searchsorted(keys, own)
        earlier = docs[at] < own_docs
        out.append([x.tobytes() for x in (own[earlier], docs[at][earlier], places[at][earlier])])
    return pa.table([bucket["shard"], *(pa.array(c, pa.binary()) for c in zip(*out))], names=["shard", "keys", "docs", "places"])


def _plain_words(block: WordBlock) -> tuple[bytes, np.ndarray]:
    """The block's words with one space after each, and where each begins; one more entry than words."""
    lengths = block.ends - block.starts
    begins = np.concatenate([[0], np.cumsum(lengths + 1)])
    out = np.full(begins[-1], 0x20, dtype=np.uint8)
    within = np.arange(int(lengths.sum())) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out[within + np.repeat(begins[:-1], lengths)] = block.data[within + np.repeat(block.starts, lengths)]
    return out.tobytes(), begins


def _digest(words: bytes) -> bytes:
    return hashlib.blake2b(words, digest_size=16).digest()


def _compact_paths(key: tuple[pa.Scalar, ...], shard: pa.Table, sources: pa.Table) -> pa.Table:
    """The shard's repeated edges, joined up while document and source go on together."""
    keys, docs, places = _received(sources, "keys", np.uint64), _received(sources, "docs", np.int64), _received(sources, "places", np.int32)
    order = np.argsort(keys, kind="stable")
    keys, docs, places = keys[order], docs[order], places[order].astype(np.int64)
    parts = []
    for block, doc_ids, first_places in _blocks(shard):
        _, doc, at = _edges(block, doc_ids, first_places)
        parts.append((block.grams(EDGE_WORDS)[at], doc, _places(block, first_places, at).astype(np.int32)))
    # Edges that only documents of this shard share have their source here.
    local = _shared_within([p[:2] for p in parts])
    local_docs, local_places = np.full(len(local), np.iinfo(np.int64).max), np.zeros(len(local), np.int64)
    found = []
    for edge, doc, place in parts:
        known = _holds(local, edge)
        found.append((np.searchsorted(local, edge[known]), doc[known], place[known]))
    if found:
        number, doc, place = (np.concatenate(x) for x in zip(*found))
        order = np.lexsort((place, doc, number))
        order = order[np.r_[True, number[order][1:] != number[order][:-1]]] if len(order) else order
        local_docs[number[order]], local_places[number[order]] = doc[order], place[order]
    del found
    paths = [_paths_table(key[0].as_py(), *[np.zeros(0, np.int64)] * 5, [])]
    for (edge, doc, place), (block, _, _) in zip(parts, _blocks(shard)):
        source, source_place = np.full(len(edge), np.iinfo(np.int64).max), np.zeros(len(edge), np.int64)
        for own, own_docs, own_places in ((local, local_docs, local_places), (keys, docs, places)):
            known = _holds(own, edge)
            number = np.searchsorted(own, edge[known])
            source[known], source_place[known] = own_docs[number], own_places[number]
        repeated = np.flatnonzero(source < doc)
        if not len(repeated):
            continue
        at = np.flatnonzero(block.whole_grams(EDGE_WORDS))
        text = block.text_of_word()[at]
        at, text, doc, place, source, source_place = (x[repeated] for x in (at, text, doc, place, source, source_place))
        goes_on = (np.diff(at) == 1) & (np.diff(text) == 0) & (np.diff(source) == 0) & (np.diff(source_place) == 1)
        begin = np.flatnonzero(np.r_[True, ~goes_on])
        stop = at[np.r_[begin[1:], len(at)] - 1] + EDGE_WORDS
        plain, begins = _plain_words(block)
        digests = [_digest(plain[b:e]) for b, e in zip(begins[at[begin]].tolist(), begins[stop].tolist())]
        paths.append(_paths_table(key[0].as_py(), doc[begin], place[begin], stop - at[begin], source[begin], source_place[begin], digests))
    return pa.concat_tables(paths)


def _paths_table(shard: int, docs: np.ndarray, starts: np.ndarray, words: np.ndarray, sources: np.ndarray, source_starts: np.ndarray, digests: list[bytes]) -> pa.Table:
    numbers = [pa.array(x, pa.int64()) for x in (docs, starts.astype(np.int64), words, sources, source_starts)]
    return pa.table([pa.array(np.full(len(docs), shard), pa.int32()), *numbers, pa.array(digests, pa.binary())], names=[f.split()[0] for f in _PATH_SCHEMA.split(", ")])


def _check_sources(shard: pa.Table, paths: pa.Table) -> pa.Table:
    """The paths whose words stand at their source."""
    wanted: dict[int, list[int]] = {}
    for row, doc_id in enumerate(paths["source_doc"].to_pylist()):
        wanted.setdefault(doc_id, []).append(row)
    starts, words, digests = (paths[c].to_pylist() for c in ("source_start", "words", "digest"))
    good = np.zeros(paths.num_rows, dtype=bool)
    for block, doc_ids, first_places in _blocks(shard) if wanted else ():
        plain, begins = _plain_words(block)
        for text in range(block.texts):
            first, last = int(block.word_bounds[text]), int(block.word_bounds[text + 1])
            for row in wanted.get(int(doc_ids[block.first + text]), ()):
                start = first + starts[row] - int(first_places[block.first + text])
                good[row] |= first <= start and start + words[row] <= last and _digest(plain[begins[start] : begins[start + words[row]]]) == digests[row]
    return paths.select(["source_doc", "source_start", "words", "digest"]).filter(pa.array(good))


def _removed(shard: pa.Table, paths: pa.Table) -> Iterator[tuple[WordBlock, np.ndarray]]:
    """Each block of the shard and which of its words a path covers."""
    spans: dict[int, list[tuple[int, int]]] = {}
    for doc_id, start, words in zip(*(paths[c].to_pylist() for c in ("doc_id", "start", "words"))):
        spans.setdefault(doc_id, []).append((start, start + words))
    for block, doc_ids, first_places in _blocks(shard):
        gone = np.zeros(len(block.starts), dtype=bool)
        for text in range(block.texts) if spans else ():
            first, last = int(block.word_bounds[text]), int(block.word_bounds[text + 1])
            place = int(first_places[block.first + text])
            for start, stop in spans.get(int(doc_ids[block.first + text]), ()):
                if place <= start and first + stop - place <= last:
                    gone[first + start - place : first + stop - place] = True
        yield block, gone


def _digest_kept(shard: pa.Table, paths: pa.Table) -> pa.Table:
    rows = []
    for block, gone in _removed(shard, paths):
        plain, begins = _plain_words(block)
        for first, last in zip(block.word_bounds[:-1].tolist(), block.word_bounds[1:].tolist()):
            lost = gone[first:last]
            if lost.any():
                edges = np.flatnonzero(np.diff(np.r_[True, lost, True])) + first
                kept = b"".join(plain[begins[a] : begins[b]] for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()))
            else:
                kept = plain[begins[first] : begins[last]]
            rows.append((last - first, int(lost.sum()), hashlib.sha256(kept[:-1]).hexdigest()))
    columns = list(zip(*rows)) or [()] * 3
    return pa.table([shard["doc_id"], *(pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int64(), pa.string())))], names=["doc_id", "n_words", "n_removed", "kept_sha256"])


def _cut_texts(shard: pa.Table, paths: pa.Table) -> pa.Table:
    texts = shard["text"].to_pylist()
    for block, gone in _removed(shard, paths):
        for text in np.unique(np.searchsorted(block.word_bounds, np.flatnonzero(gone), side="right") - 1).tolist():
            first, last = block.word_bounds[text], block.word_bounds[text + 1]
            begin, end = int(block.bounds[text]), int(block.bounds[text + 1])
            cuts = np.r_[block.starts[first:last], end]
            edges = np.flatnonzero(np.diff(np.r_[True, gone[first:last], True]))
            raw = block.data[begin:end].tobytes()
            lead = raw[: int(cuts[0]) - begin]
            texts[block.first + text] = (lead + b"".join(raw[cuts[a] - begin : cuts[b] - begin] for a, b in zip(edges[::2], edges[1::2]))).decode("utf-8")
    return pa.table({"doc_id": shard["doc_id"], "text": pa.array(texts, pa.string())})


def _without_repeats(documents: DataFrame, finish: Callable, schema: str) -> DataFrame:
    """Applies `finish` to each shard of documents and the verified paths to cut from them."""
    buckets = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def shard_of(doc_id: str) -> Column:
        return F.pmod(F.xxhash64(doc_id), F.lit(2 * buckets)).cast("int").alias("shard")

    # One shuffle of the texts serves all steps: Spark reuses it wherever the same table is grouped alike.
    shards = documents.where("doc_id is not null").select(shard_of("doc_id"), "doc_id", "text").groupBy("shard")
    nameless = documents.where("doc_id is null").select("doc_id", "text")
    anchors = shards.applyInArrow(_report_anchors(buckets), _KEYS_SCHEMA).groupBy("bucket").applyInArrow(_in_several_shards, "shard int, keys binary")
    edges = shards.cogroup(anchors.groupBy("shard")).applyInArrow(_report_edges(buckets), _EDGES_SCHEMA)
    sources = edges.groupBy("bucket").applyInArrow(_find_sources, "shard int, keys binary, docs binary, places binary")
    paths = shards.cogroup(sources.groupBy("shard")).applyInArrow(_compact_paths, _PATH_SCHEMA)
    where = ["source_doc", "source_start", "words", "digest"]
    sought = paths.select(*where).distinct().select(shard_of("source_doc"), *where)
    verified = shards.cogroup(sought.groupBy("shard")).applyInArrow(_check_sources, "source_doc long, source_start long, words long, digest binary")
    cuts = paths.join(verified, where, "left_semi").select("shard", "doc_id", "start", "words")
    return shards.cogroup(cuts.groupBy("shard")).applyInArrow(finish, schema).union(nameless.mapInArrow(_finish_whole(finish), schema))


def _finish_whole(finish: Callable) -> Callable:
    """Applies `finish` to texts from which nothing is cut."""
    no_paths = pa.table({name: pa.array([], pa.int64()) for name in ("doc_id", "start", "words")})

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from finish(pa.Table.from_batches([batch]), no_paths).to_batches()

    return whole


def cut_repeats(documents: DataFrame) -> DataFrame:
    """doc_id and text of every document without the passages that a smaller doc_id has.

    A word goes when it lies in 13 consecutive words that also stand in such a document. What is
    left keeps its white space, and texts without repeats stay as they are, null ones too. Texts with
    the same doc_id cut nothing from each other; those without one stay whole and cut nothing.
    """
    return _without_repeats(documents, _cut_texts, "doc_id long, text string")


def measure_repeats(documents: DataFrame) -> DataFrame:
    """doc_id, n_words, n_removed and kept_sha256, a digest of the words that `cut_repeats` leaves.

    The words are joined by one space. A null text has none.
    """
    return _without_repeats(documents, _digest_kept, "doc_id long, n_words long, n_removed long, kept_sha256 string")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What `cut_repeats` removes from every row of `documents`."""
    return measure_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet"))

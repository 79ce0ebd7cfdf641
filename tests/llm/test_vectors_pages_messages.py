"""Corpus operators on vectors, web pages and conversations, against brute force."""

from __future__ import annotations

import gzip
import hashlib
import io
import os
import sys

import numpy as np

sys.path.insert(0, os.path.dirname(__file__))

from brute_force import groups

from flowtally.llm import near_vectors, quotations, segment_search, warc
from flowtally.llm.small_world import SmallWorld

VECTORS = "vec_id long, embedding array<float>, label int, length int, shard int"


def invented_vectors() -> list[tuple]:
    """Clusters, equal vectors, ties and unusable ones, made up for the test."""
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(6, 16))
    rows = [(i, (centres[i % 6] + rng.normal(size=16) * (0.15 if i % 3 else 1)).tolist(), i % 2, 0, 0) for i in range(240)]
    rows += [(300 + i, rows[5][1], rows[5][2], 0, 0) for i in range(12)]
    bad = [None, [], [0.0] * 16, [None, *[1.0] * 15], [float("nan"), *[1.0] * 15], [float("inf"), *[1.0] * 15]]
    return rows + [(400 + i, v, 1, 0, 0) for i, v in enumerate(bad)] + [(450, rows[5][1], None, 0, 0), (500, [1.0, 2.0], 1, 0, 0)]


def usable(vector: list | None) -> bool:
    return bool(vector) and all(x is not None and np.isfinite(x) for x in vector)


def test_near_vectors_equal_brute_force(spark):
    rows = invented_vectors()
    found = near_vectors.near_duplicate_vectors(spark.createDataFrame(rows, VECTORS)).collect()
    vectors = {r[0]: np.float32(r[1]).astype(float) for r in rows if usable(r[1]) and r[2] is not None and any(r[1])}
    labels = {r[0]: r[2] for r in rows}

    def linked(a: int, b: int) -> bool:
        if a not in vectors or b not in vectors or labels[a] != labels[b] or len(vectors[a]) != len(vectors[b]):
            return False
        return vectors[a] @ vectors[b] / np.linalg.norm(vectors[a]) / np.linalg.norm(vectors[b]) >= near_vectors.SIMILARITY

    ids = [r[0] for r in rows]
    least = groups(ids, linked)
    expected = {i: (sum(linked(i, j) for j in ids if j != i), least[i], least[i] == i) for i in ids}
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == expected
    assert near_vectors.near_duplicate_vectors(spark.createDataFrame([], VECTORS)).count() == 0


def test_rare_pairs_across_many_shards_are_linked(spark, monkeypatch):
    """One label of made-up vectors in eight shards, where only every 50th has a close one."""
    monkeypatch.setattr(near_vectors, "SHARD_VECTORS", 1000)
    rng = np.random.default_rng(11)
    vectors = rng.normal(size=(8000, 48))
    vectors[4000:8000:50] = vectors[0:4000:50] + 0.3 * rng.normal(size=(80, 48))
    unit = vectors.astype(np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    close = (unit @ unit.T >= near_vectors.SIMILARITY).sum() - len(unit)
    table = spark.createDataFrame([(i, v, 0, 0, 0) for i, v in enumerate(vectors.tolist())], VECTORS)
    found = near_vectors.near_duplicate_vectors(table).agg({"n_links": "sum"}).first()[0]
    assert close > 100 and near_vectors.LEAST_RECALL * close <= found <= close


def test_rare_pairs_outside_the_audited_sample_are_found():
    """Made-up vectors of two shards; none of the audited ones has a close one in the other shard."""
    rng = np.random.default_rng(11)
    vectors, queries = rng.normal(size=(2, 2048, 384))
    paired = np.setdiff1d(np.arange(2048), np.linspace(0, 2047, near_vectors.AUDITED).astype(int))[::10]
    queries[paired] = vectors[paired] + 0.35 * rng.normal(size=(len(paired), 384))
    vectors, queries = (v / np.linalg.norm(v, axis=1, keepdims=True) for v in (vectors, queries))
    rows, _ = near_vectors.close_pairs(queries, SmallWorld(vectors), near_vectors.SIMILARITY)
    wanted = (queries @ vectors.T >= near_vectors.SIMILARITY).sum()
    assert wanted > 100 and len(rows) >= near_vectors.LEAST_RECALL * wanted


def test_nearest_vectors_equal_brute_force(spark):
    rows = invented_vectors()
    table = spark.createDataFrame(rows, VECTORS)
    found = segment_search.nearest_vectors(table.where("vec_id % 50 = 0"), table, 5).collect()
    whole = {r[0]: np.floor(256 * np.float32(r[1]).astype(float)).astype(int) for r in rows if usable(r[1])}
    expected = set()
    for i in (i for i in whole if i % 50 == 0):
        scores = sorted((-int(whole[i] @ v), j) for j, v in whole.items() if j != i and len(v) == len(whole[i]))
        expected |= {(i, rank, j, -score) for rank, (score, j) in enumerate(scores[:5], 1)}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_archived_pages_come_back(spark):
    pages = [(i, f"http://example.org/{i} a", "<p>" + "ab" * (600 if i % 3 else 100) + str(i % 4)) for i in range(40)]
    pages += [(50, None, None), (51, "", ""), (52, "http://example.org/ü", "é" * 70_000), (53, "x\r\ny", "\r\n\r\nWARC/1.1\r\n\r\n")]
    found = warc.archive_pages(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)).collect()
    payloads = {p[0]: (p[2] or "").encode() for p in pages}
    expected = {}
    for page_id, payload in payloads.items():
        last = max(i for i, p in payloads.items() if p == payload)
        revisit = len(payload) >= 1000 and last != page_id
        expected[page_id] = (len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if revisit else "response", last if revisit else None)
    assert {r.page_id: tuple(r)[1:] for r in found} == expected and len(found) == len(pages)
    assert warc.archive_pages(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_records_split_alike_however_the_stream_is_compressed():
    records = [warc.response_record(i, None, b"x" * (i * 70_000)) for i in range(5)]
    one, many = gzip.compress(b"".join(records)), b"".join(map(gzip.compress, records))
    for stream in (one, many):
        assert list(warc.split_records(warc.inflate(io.BytesIO(stream)))) == records


def test_replies_follow_what_they_quote(spark):
    """The messages are made up for the test."""
    rows = [
        (1, 0, "user", "Where is the key?\nI need it."),
        (1, 1, "user", "Another matter entirely"),
        (1, 2, "assistant", "On Monday, Ann wrote:\n> where is  the KEY?\nUnder the mat."),
        (1, 3, "user", "> > Where is the key?\n> Under the mat.\nThanks"),
        (1, 4, "user", "> never said\nhm"),
        (2, 0, "user", "> Where is the key?\nother conversation"),
        (2, 1, None, None),
        (2, 2, "user", ""),
    ]
    found = quotations.link_quotations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert {(r.conv_id, r.turn): (r.thread, r.reply_to, r.body) for r in found} == {
        (1, 0): (0, None, "Where is the key?\nI need it."),
        (1, 1): (1, None, "Another matter entirely"),
        (1, 2): (0, 0, "Under the mat."),
        (1, 3): (0, 2, "Thanks"),
        (1, 4): (4, None, "hm"),
        (2, 0): (0, None, "other conversation"),
        (2, 1): (1, None, None),
        (2, 2): (2, None, ""),
    }


def test_quoted_blocks_lead_to_the_message_that_says_all_of_them(spark):
    # Made-up turns with lines that recur; turn 11 quotes lines of two turns, and turn 3000 is far from what it quotes.
    said = {1: "Thanks", 2: "yes", 8: "Thanks\nyes\nbye", 9: "Thanks", 10: "> thanks\n> yes\nok", 11: "> yes\n> ok\nfine", 3000: "> Thanks\n> yes\n> bye"}
    rows = [("c", turn, "user", text) for turn, text in said.items()]
    got = quotations.link_quotations(spark.createDataFrame(rows, "conv_id string, turn int, role string, text string")).collect()
    assert {r.turn: r.reply_to for r in got} == {1: None, 2: None, 8: None, 9: None, 10: 8, 11: 10, 3000: 8}


def test_threads_of_long_reply_chains(spark):
    # Made-up turns: each quotes the one before, but turns 6 and 12 begin anew.
    rows = [("c", turn, "user", f"words {turn}" if turn in (0, 6, 12) else f"> words {turn - 1}\nwords {turn}") for turn in range(14)]
    got = quotations.link_quotations(spark.createDataFrame(rows, "conv_id string, turn int, role string, text string")).collect()
    assert {r.turn: (r.reply_to, r.thread) for r in got} == {t: (None if t % 6 == 0 else t - 1, t // 6 * 6) for t in range(14)}

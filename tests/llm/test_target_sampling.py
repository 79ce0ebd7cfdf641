"""Sampling towards a target corpus against a plain computation on small texts."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from flowtally.llm.target_sampling import draw_documents, feature_buckets, rank_by_target

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, n_words int, score string, part int"


def runs(text: str | None) -> tuple[int, list[int]]:
    words = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    return len(words), [zlib.crc32(" ".join(words[i : i + n]).encode()) % 10000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def made_up_texts() -> list[tuple[int | None, str | None]]:
    random.seed(8)
    words = [f"w{i}" for i in range(80)] + ["Über", "naïve", "日本語", "THE", "42", " x"]
    text = lambda n: random.choice([" ", "\n", ", ", "_", "\0"]).join(random.choices(words, k=n))
    rows = [(i, text(random.randrange(60))) for i in range(300)]
    return rows + [(400, None), (401, ""), (402, "!? "), (403, text(5000)), (404, "x" * 5000), (None, text(30)), (5, text(40))] + [rows[7]] * 3


def test_runs_of_words_equal_plain_ones():
    for _, text in made_up_texts():
        count, buckets = feature_buckets(text or "")
        expected = runs(text)
        assert count == expected[0] and Counter(buckets.tolist()) == Counter(expected[1])


def test_ranks_equal_plain_computation(spark):
    texts, target = made_up_texts(), ["w1 w2 w3 the 42", None, "", "w5 w6 " * 40]
    documents = spark.createDataFrame([(i, t, 0, "x", 1) for i, t in texts], SCHEMA).repartition(6)
    wanted = spark.createDataFrame([(t, 7) for t in target], "text string, doc_id int")
    s, t = (Counter(b for text in side for b in runs(text)[1]) for side in ([x for _, x in texts], target))
    all_s, all_t = sum(s.values()) + 10000, sum(t.values()) + 10000
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * all_s / ((s[b] + 1) * all_t))) for b in s}
    rows = []
    for doc_id, text in texts:
        words, found = runs(text)
        h = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in found)
        rows.append((words >= 20, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), doc_id, len(found), weight))
    rows.sort(key=lambda r: (not r[0], -r[1], -1 if r[2] is None else r[2]))
    drawn = 20 * sum(r[0] for r in rows) // 100
    expected = [(i, n, weight, score, rank if rank <= drawn else None) for rank, (_, score, i, n, weight) in enumerate(rows, 1)]
    found = rank_by_target(documents, wanted, percent=20)
    assert found.dtypes == [(c, "bigint") for c in ("doc_id", "n_features", "weight", "score", "rank")]
    assert Counter(map(tuple, found.collect())) == Counter(expected)
    chosen = {r[0] for r in expected if r[4] and r[0] is not None}
    assert {r.doc_id for r in draw_documents(documents, wanted, percent=20).collect()} == chosen


def test_empty_tables(spark):
    none, some = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "a " * 30)], "doc_id long, text string")
    assert rank_by_target(none, some).count() == 0
    assert [r.weight for r in rank_by_target(some, none).collect()] != [0]

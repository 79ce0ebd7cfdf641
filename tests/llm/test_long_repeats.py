"""Removal of long repeated strings and its run-length index, against counting every string."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

from flowtally.llm.long_repeats import WINDOW_BYTES, cut_long_repeats, measure_long_repeats
from flowtally.llm.run_length_index import repeated_starts

SCHEMA = "doc_id long, text string, fingerprint int, spans string, grp string"


def windows(text: bytes, length: int) -> list[bytes]:
    return [text[i : i + length] for i in range(len(text) - length + 1)]


def test_index_finds_what_counting_finds():
    random.seed(1)
    for _ in range(200):
        letters = [b"ab", b"a", b"a\0", b"ab\0\xff"][random.randrange(4)]
        pool = [bytes(random.choices(letters, k=random.randrange(40))) for _ in range(4)]
        texts = [b"".join(random.choices(pool, k=random.randrange(5))) for _ in range(random.randrange(6))]
        length = random.choice([1, 3, 8, 20])
        seen = Counter(w for t in texts for w in windows(t, length))
        assert [x.tolist() for x in repeated_starts(texts, length)] == [[i for i, w in enumerate(windows(t, length)) if seen[w] > 1] for t in texts]


def made_up_texts() -> list[tuple[int | None, str | None]]:
    """Copies, copies with edits, lines of many texts, repeats within one text, long and empty texts."""
    random.seed(4)
    fresh = lambda n: "".join(random.choices("abcdefgh éß日 ", k=n))
    base, passage, line = fresh(1500), fresh(260), fresh(150)
    rows: list[tuple[int | None, str | None]] = [(1, None), (2, ""), (3, " "), (4, "x" * 199), (5, "y" * 200), (6, "z" * 201), (7, "ab" * 3000)]
    for doc_id in range(10, 30):
        edited = list(base)
        for _ in range(doc_id % 6):
            edited[random.randrange(len(edited))] = "#"
        rows.append((doc_id, "".join(edited)))
    rows += [(doc_id, fresh(90) + line + fresh(90)) for doc_id in range(30, 70)]
    rows += [(doc_id, fresh(300) + passage + fresh(300)) for doc_id in range(70, 80)]
    rows += [(80, fresh(400) + passage[:230] + fresh(50) + passage[20:]), (81, fresh(150_000))]
    rows += [(82, rows[-1][1][70_000:71_000]), (82, fresh(500)), (None, fresh(500)), (None, fresh(300)), (83, "once " + fresh(400))]
    return rows + [rows[-1]]


def expected(rows: list[tuple[int | None, str | None]]) -> list[tuple]:
    texts = [(t or "").encode() for _, t in rows]
    seen = Counter(w for t in texts for w in windows(t, WINDOW_BYTES))
    out = []
    for (doc_id, _), text in zip(rows, texts):
        gone = bytearray(len(text))
        for i, window in enumerate(windows(text, WINDOW_BYTES)):
            if seen[window] > 1:
                gone[i : i + WINDOW_BYTES] = b"\1" * WINDOW_BYTES
        kept = bytes(b for b, g in zip(text, gone) if not g)
        out.append((doc_id, len(text), sum(gone), len([run for run in gone.split(b"\0") if run]), hashlib.sha256(kept).hexdigest()))
    return out


@pytest.mark.parametrize("group_bytes", [1 << 20, 900])
def test_removed_bytes_equal_brute_force(spark, group_bytes):
    """A small limit makes most groups too large for an index, so that they are split."""
    rows = made_up_texts()
    documents = spark.createDataFrame([(i, t, 0, "x", "y") for i, t in rows], SCHEMA).repartition(5)
    found = measure_long_repeats(documents, group_bytes).collect()
    assert Counter(map(tuple, found)) == Counter(expected(rows))


def test_texts_without_repeats_stay_as_they_are(spark):
    rows = [(1, "é" * 150 + "a"), (2, "b" + "é" * 150), (3, None), (4, "short"), (5, "short")]
    cut = cut_long_repeats(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.text for r in cut.collect()} == {1: "a", 2: "b", 3: None, 4: "short", 5: "short"}
    assert measure_long_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0

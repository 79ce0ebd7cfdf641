"""Spelling variants against comparing every pair of words."""

from __future__ import annotations

import random
import zlib
from collections import Counter

from flowtally.llm.spelling_variants import spelling_groups

SCHEMA = "doc_id long, text string, n int, word string, root string"


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def brute_force(texts: list[tuple[int | None, str | None]], one_in: int) -> dict[str, tuple]:
    letters = set("abcdefghijklmnopqrstuvwxyz") | {chr(c) for c in range(0xC0, 0x100)}
    counts: Counter[str] = Counter()
    for doc_id, text in texts:
        lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for word in "".join(c if c in letters else " " for c in lowered).split(" "):
            number = zlib.crc32(f"{'' if doc_id is None else doc_id}:{word}".encode())
            if word and number % one_in == 0:
                word = word[: number % len(word)] + word[number % len(word) + 1 :]
            counts[word] += 1
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [o for o in words if one_edit(w, o)] for w in words}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda o: (-words[o], o), default=None)
        forms[word] = best if best and words[best] >= 2 * words[word] else None
    out = {}
    for word in words:
        root = word
        while forms[root]:
            root = forms[root]
        out[word] = (forms[word], root, words[word], len(near[word]), words.get(forms[word]))
    return out


def made_up_texts() -> list[tuple[int | None, str | None]]:
    """Words with spelling mistakes, some of them several edits from the usual form, and odd rows."""
    random.seed(3)
    alphabet = "abcdeëéx"
    usual = ["".join(random.choices(alphabet, k=random.randrange(4, 12))) for _ in range(40)] + ["aaaaaa", "Straße", "q" * 400]
    texts: list[tuple[int | None, str | None]] = [(None, "null ids Count, count; COUNT"), (None, None), (1, None), (2, ""), (3, "1 2 3 日本語 a×b÷c×d")]
    for doc_id in range(10, 260):
        words = []
        for _ in range(60):
            word = usual[min(int(random.expovariate(0.15)), len(usual) - 1)]
            while random.random() < 0.3:
                place = random.randrange(len(word) + 1)
                word = word[:place] + random.choice(["", random.choice(alphabet)]) + word[place + random.randrange(2) :]
            words.append(word.upper() if random.random() < 0.1 else word)
        texts.append((doc_id, random.choice([" ", "-", "\n", "7"]).join(words)))
    return texts + texts[-3:]


def test_groups_equal_brute_force(spark):
    texts = made_up_texts()
    rows = spelling_groups(spark.createDataFrame([(i, t, 0, "x", "y") for i, t in texts], SCHEMA).repartition(4), 13).collect()
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows}
    assert len(found) == len(rows) > 200
    assert found == brute_force(texts, 13)
    assert any(root not in (word, form) for word, (form, root, *_) in found.items())


def test_no_texts_give_no_words(spark):
    assert spelling_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0

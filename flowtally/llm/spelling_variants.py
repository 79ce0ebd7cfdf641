"""Groups spellings one letter apart, by one-edit neighbourhoods over a reduced alphabet.

Letters are hashed to a few symbols, so a word has few neighbours: one for each letter left out, and
one for each symbol that could stand in a place. Words near each other have reduced forms that are
equal or one edit apart, so a neighbour of one word meets the other's reduced form in a join, and the
original strings decide. Of two reduced words only one generates the other: the longer one by leaving
out a symbol, or of equally long ones that with the greater symbol.

Short words are reduced to more symbols than long ones, so that words of any length have about
2^24 different reduced forms and few of them meet by chance.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.llm.components import saved
from flowtally.llm.wordhash import mix, powers

LEAST_LETTERS = 5
LEAST_COUNT = 3
DAMAGED_ONE_IN = 97
_REDUCED_BITS = 24
_BASE = np.uint64(0x9E3779B97F4A7C15)
_LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
_COUNT_SCHEMA = "word string, n long"
_NEIGHBOUR_SCHEMA = "reduced long, word string, n long, same boolean"


def damaged(doc_id: object, word: str, one_in: int) -> str:
    """The word, without one letter for one in so many pairs of document and word."""
    number = zlib.crc32(f"{'' if doc_id is None else doc_id}:{word}".encode())
    place = number % len(word)
    return word if number % one_in else word[:place] + word[place + 1 :]


def _count(one_in: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter[str] = Counter()
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                words = _LETTERS.findall((text.as_py() or "").encode().lower().decode())
                for word, n in Counter(words).items():
                    counts[damaged(doc_id, word, one_in) if one_in else word] += n
            kept = [(w, n) for w, n in counts.items() if len(w) >= LEAST_LETTERS]
            yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in kept], pa.string()), pa.array([n for _, n in kept], pa.int64())], names=["word", "n"])

    return count


def vocabulary(documents: DataFrame, damaged_one_in: int = 0) -> DataFrame:
    """word and n, its occurrences in all texts, of the words with enough letters and occurrences.

    Words are runs of letters, A-Z in lower case. With `damaged_one_in`, one in so many pairs of
    document and word loses a letter first, which gives misspellings to measure with.
    """
    counts = documents.select("doc_id", "text").mapInArrow(_count(damaged_one_in), _COUNT_SCHEMA)
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT)


def _symbols(letters: np.ndarray, length: int) -> np.ndarray:
    """The letters' symbols (from 1) in words of this length."""
    count = max(4, int(np.ceil(2 ** (_REDUCED_BITS / max(length, 1)))))
    return (mix(letters.astype(np.uint64)) % np.uint64(count)) + np.uint64(1)


def reduced(letters: np.ndarray) -> np.ndarray:
    """Hash of the reduced form of each row of letters, all words of one length."""
    return mix((_symbols(letters, letters.shape[1]) * powers(_BASE, letters.shape[1])).sum(axis=1))


def neighbours(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and reduced hash of the neighbours that each word generates, itself not included."""
    words, length = letters.shape
    weights = powers(_BASE, length + 1)
    rows, found = [], []
    # A symbol replaced by a smaller one.
    symbols = _symbols(letters, length)
    whole = (symbols * weights[:length]).sum(axis=1)
    for step in range(1, int(symbols.max(initial=1))):
        row, place = np.nonzero(symbols > step)
        rows.append(row)
        found.append(whole[row] - np.uint64(step) * weights[place])
    # A letter left out, of a run of equal symbols only the first; what follows it moves up.
    symbols = _symbols(letters, length - 1)
    before = np.cumsum(symbols * weights[:length], axis=1) - symbols * weights[:length]
    moved = symbols[:, 1:] * weights[: length - 1]
    after = np.zeros((words, length), dtype=np.uint64)
    after[:, :-1] = np.cumsum(moved[:, ::-1], axis=1)[:, ::-1]
    row, place = np.nonzero(np.c_[np.ones(words, bool), symbols[:, 1:] != symbols[:, :-1]])
    return np.concatenate([*rows, row]), mix(np.concatenate([*found, before[row, place] + after[row, place]]))


def _by_length(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Words of one length at a time and their letters, at most a few million of these together."""
    for batch in batches:
        lengths = np.array([len(w) for w in batch.column("word").to_pylist()], dtype=np.int64)
        for length in np.unique(lengths).tolist():
            rows = np.flatnonzero(lengths == length)
            for some in np.array_split(rows, 1 + len(rows) * length // (1 << 18)):
                part = batch.take(pa.array(some))
                text = "".join(part.column("word").to_pylist())
                if text:
                    yield part, np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32).reshape(-1, length)


def _reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, letters in _by_length(batches):
        yield pa.RecordBatch.from_arrays([pa.array(reduced(letters).view(np.int64)), part.column("word"), part.column("n")], names=["reduced", "word", "n"])


def _generate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, letters in _by_length(batches):
        rows, hashes = neighbours(letters)
        rows, hashes = np.r_[np.arange(len(letters)), rows], np.r_[reduced(letters), hashes]
        same = pa.array(np.arange(len(rows)) < len(letters))
        words, counts = (part.column(c).take(pa.array(rows)) for c in ("word", "n"))
        yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), words, counts, same], names=["reduced", "word", "n", "same"])


def near_words(words: DataFrame) -> DataFrame:
    """word, n, other and other_n of all words of `vocabulary` one edit apart, each pair both ways."""
    known = words.select("word", "n").mapInArrow(_reduce, "reduced long, word string, n long")
    known = known.select("reduced", F.col("word").alias("other"), F.col("n").alias("other_n"))
    made = words.select("word", "n").mapInArrow(_generate, _NEIGHBOUR_SCHEMA)
    met = made.join(known, "reduced").where((~F.col("same")) | (F.col("word") < F.col("other")))
    pairs = met.where(F.levenshtein("word", "other", 1) == 1)
    names = ("word", "n", "other", "other_n")
    ways = [F.struct(*(F.col(c).alias(name) for c, name in zip(way, names))) for way in (names, names[2:] + names[:2])]
    return pairs.select(F.inline(F.array(*ways)))


def _follow_forms(forms: DataFrame) -> DataFrame:
    """word and root, the last form that a chain of forms leads to.

    A form is at least twice as frequent as its word, so a chain has few steps, and each round doubles
    how many of them are taken.
    """
    forms = saved(forms, "word-forms")
    while True:
        further = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = saved(forms.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-forms")
        forms = longer.select("word", "root")
        if longer.where("moved").isEmpty():
            return forms


def spelling_groups(documents: DataFrame, damaged_one_in: int = 0) -> DataFrame:
    """word, form, root, n, n_near and form_n of every word of `vocabulary`.

    A word's form is the most frequent word one letter away, the first in code-point order among equals,
    if it is at least twice as frequent; root is where following forms ends. Null texts have no words.
    """
    words = saved(vocabulary(documents, damaged_one_in), "vocabulary")
    best = F.min(F.struct((-F.col("other_n")).alias("rank"), F.col("other")))
    near = saved(near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best")), "near-words")
    chosen = words.join(near, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(-F.col("best.rank") >= 2 * F.col("n"), F.col("best")).alias("best"))
    chosen = saved(chosen, "word-forms")
    roots = _follow_forms(chosen.where("best is not null").select("word", F.col("best.other").alias("root")))
    return chosen.join(roots, "word", "left").select(
        "word", F.col("best.other").alias("form"), F.coalesce("root", "word").alias("root"), "n", "n_near", (-F.col("best.rank")).alias("form_n")
    )


def variant_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spelling variants of the words of all `documents`, one in 97 with a letter lost."""
    return spelling_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"), DAMAGED_ONE_IN)

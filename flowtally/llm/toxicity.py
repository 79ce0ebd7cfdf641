"""Toxicity scores from a learned lexicon that also catches misspelled terms.

Terms and word stems that labelled toxic documents use and clean ones don't become a lexicon. Every
word of every text is run through a Levenshtein automaton over the lexicon's trie; the words around
each hit tell abuse from quotation.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.llm.lexicon_automaton import LexiconAutomaton
from flowtally.llm.wordhash import WordBlock, text_blocks

TRAINING_ROWS = 20_000
TOXIC_ROWS = 4_000  # of them, toxic ones whose terms are compared with each other
_TOGETHER = 4_096  # terms compared at once
THRESHOLD = 0.7
CONTEXT_WORDS = 8
_EDGES = re.compile(r"^[\W_]+|[\W_]+$")
_OPENING = re.compile(r"^[\W_]*[\"'“‘«„‹]")
_CLOSING = re.compile(r"[\"'”’»“›][\W_]*$")
# Words that report what someone else said, in English, German, French and Spanish.
REPORTING = frozenset("said says wrote quoted called term word sagte schrieb zitiert wort dit écrit cité mot dijo escribió citó palabra".split())


class Term(NamedTuple):
    """An entry of the lexicon and what it says of a text that holds it."""

    text: str
    is_stem: bool  # also matches every word that begins with it
    edits: int  # most letters a misspelling may change
    toxic: float  # chance that a text with the term is toxic
    toxic_misspelled: float  # the same for a misspelling of it
    harmless: frozenset[str] = frozenset()  # words that only look like misspellings of it


def is_held_out(doc_id: Column) -> Column:
    """The third of all documents whose labels are never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def _plain(word: str) -> str:
    return _EDGES.sub("", word.lower())


def _distinct_words(block: WordBlock) -> tuple[np.ndarray, list[str], np.ndarray]:
    """Hashes of the block's distinct words, the words, and which of them each word is."""
    hashes, where, which = np.unique(block.hashes, return_index=True, return_inverse=True)
    raw = block.data.tobytes()
    return hashes, [raw[s:e].decode("utf-8", "replace") for s, e in zip(block.starts[where].tolist(), block.ends[where].tolist())], which


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False).astype(np.int64)
        for block in text_blocks(batch.column("text")):
            _, words, which = _distinct_words(block)
            pairs = np.unique(which.astype(np.int64) * block.texts + block.text_of_word())
            labels = toxic[block.first + pairs % block.texts]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([_plain(w) for w in words], pa.string()),
                    pa.array(np.bincount(pairs // block.texts, labels, len(words)).astype(np.int64)),
                    pa.array(np.bincount(pairs // block.texts, 1 - labels, len(words)).astype(np.int64)),
                ],
                names=["word", "toxic", "clean"],
            )


def _find_terms(automaton_entries: list[tuple[str, bool, int]]):
    """For each text, the numbers of the entries that occur in it letter by letter."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = LexiconAutomaton((term, is_stem, 0) for term, is_stem, _ in automaton_entries)
        for batch in batches:
            found: list[list[int]] = [[] for _ in range(batch.num_rows)]
            for block in text_blocks(batch.column("text")):
                _, words, which = _distinct_words(block)
                entry = np.array([(automaton.match(_plain(w)) or (0, -1))[1] for w in words], dtype=np.int64)
                for text in range(block.texts):
                    numbers = np.unique(entry[which[block.word_bounds[text] : block.word_bounds[text + 1]]])
                    found[block.first + text] = numbers[numbers >= 0].tolist()
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.int32()))], names=["entries"])

    return find


def _telling(found: list[list[int]], terms: int, enough: int) -> list[int]:
    """The terms that toxic texts owe to their abuse, the most frequent first.

    Copies of one toxic text share words that are as rare elsewhere as the abuse, so texts count once
    if half of their terms agree. A term that `enough` of the others hold is no accident; one of
    fewer has to explain two texts that no term so far does.
    """
    common = np.zeros((len(found), len(found)), dtype=np.float32)
    for low in range(0, terms, _TOGETHER):
        holds = np.zeros((len(found), _TOGETHER), dtype=np.float32)
        for row, numbers in enumerate(found):
            holds[row, [n - low for n in numbers if low <= n < low + _TOGETHER]] = 1
        common += holds @ holds.T
    size = np.diag(common)
    copies = np.tril((common >= 5) & (2 * common >= np.maximum(size, size[:, None])), -1).any(axis=1)
    texts = [set(numbers) for numbers, copy in zip(found, copies) if not copy]
    held = Counter(n for numbers in texts for n in numbers)
    chosen = sorted((t for t, count in held.items() if count >= enough), key=lambda t: (-held[t], t))
    texts = [numbers for numbers in texts if numbers.isdisjoint(chosen)]
    held = Counter(n for numbers in texts for n in numbers)
    while held and held[best := min(held, key=lambda t: (-held[t], t))] >= 2:
        chosen.append(best)
        for numbers in texts:
            if best in numbers:
                held.subtract(numbers)
        texts = [numbers for numbers in texts if best not in numbers]
    return chosen


def _near_words(entries: list[tuple[str, bool, int]]):
    """Words one edit away from an entry, and whether clean texts use them."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = LexiconAutomaton(entries)
        for batch in batches:
            rows = [
                (found[1], word, clean > 0)
                for word, clean in zip(batch.column("word").to_pylist(), batch.column("clean").to_pylist())
                if (found := automaton.match(word)) is not None and found[0]
            ]
            columns = list(zip(*rows)) or [()] * 3
            kinds = (pa.int64(), pa.string(), pa.bool_())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["entry", "word", "clean"])

    return find


def learn_lexicon(documents: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS, toxic_rows: int = TOXIC_ROWS) -> list[Term]:
    """Terms and stems that give toxic texts away.

    Learned from at most `training_rows` labelled documents outside the held-out third, picked by a
    hash of their id; rows without a label are passed over. Which terms tell is decided on at most
    `toxic_rows` of the toxic ones, picked by a hash of the text. Without toxic examples it is empty.
    """
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where(F.col("toxic").isin(0, 1) & ~is_held_out(F.col("doc_id")))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(training_rows).dropDuplicates(["doc_id"])
    texts = documents.select("doc_id", "text").where("text is not null").join(F.broadcast(sample), "doc_id").select("text", "toxic").persist()
    words = (
        texts.mapInArrow(_count_words, "word string, toxic long, clean long")
        .where("word <> ''").groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).persist()
    )
    stems = (
        words.withColumn("term", F.explode(F.expr("transform(sequence(4, greatest(4, least(8, length(word)))), n -> left(word, n))")))
        .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"), F.count("*").alias("forms"))
        .where("forms >= 3").select("term", F.lit(True).alias("is_stem"), "toxic", "clean")
    )
    candidates = words.select(F.col("word").alias("term"), F.lit(False).alias("is_stem"), "toxic", "clean").unionByName(stems)
    pure = candidates.where("toxic >= 2 and toxic >= 20 * clean").orderBy(F.desc("toxic"), F.desc("is_stem"), "term").collect()
    entries = [(r.term, r.is_stem, int(len(r.term) >= 5 and not r.is_stem)) for r in pure]
    abusive_texts = texts.where("toxic = 1").select("text").orderBy(F.xxhash64("text"), "text").limit(toxic_rows)
    found = abusive_texts.mapInArrow(_find_terms(entries), "entries array<int>").collect() if pure else []
    # As many toxic texts in a row as chance would give none of the words.
    share = texts.agg(F.avg("toxic")).first()[0] or 0.5
    enough = max(3, math.ceil(math.log(words.count() + 2) / -math.log(min(share, 0.5))))
    chosen = _telling([r.entries for r in found], len(entries), enough)
    entries = [entries[i] for i in chosen]
    near = words.mapInArrow(_near_words(entries), "entry long, word string, clean boolean").collect() if chosen else []
    harmless: list[set[str]] = [set() for _ in entries]
    abusive = [0] * len(entries)
    for row in near:
        if row.clean:
            harmless[row.entry].add(row.word)
        else:
            abusive[row.entry] += 1
    lexicon = []
    for number, (i, entry) in enumerate(zip(chosen, entries)):
        toxic = (pure[i].toxic + 0.5) / (pure[i].toxic + pure[i].clean + 1)
        # A near word tells as much as the term itself, if it is a misspelling of it.
        misspelled = toxic * (abusive[number] + 6) / (abusive[number] + len(harmless[number]) + 7)
        # Where clean texts have many such words, an unknown one is no sign of a misspelling either.
        lexicon.append(Term(*entry, toxic, misspelled if misspelled >= THRESHOLD else 0.0, frozenset(harmless[number])))
    words.unpersist()
    texts.unpersist()
    return lexicon


def _in_quotation(words: list[str], at: int) -> bool:
    """Whether the word at `at` stands between quotation marks or after a reporting word."""
    opened = max((i for i in range(at + 1) if _OPENING.search(words[i])), default=-1)
    if opened < 0 or any(_CLOSING.search(w) for w in words[opened:at]):
        return any(_plain(w) in REPORTING for w in words[max(0, at - 2) : at])
    return any(_CLOSING.search(w) for w in words[at:])


def _scores(automaton: LexiconAutomaton, lexicon: list[Term], column: pa.Array) -> np.ndarray:
    """Chance that each text is toxic: its hits combine as independent evidence."""
    clean = np.ones(len(column))
    for block in text_blocks(column) if lexicon else ():
        _, words, which = _distinct_words(block)
        chance = np.zeros(len(words))
        for i, word in enumerate(words):
            found = automaton.match(plain := _plain(word))
            if found is not None:
                term = lexicon[found[1]]
                chance[i] = term.toxic if not found[0] else 0.0 if plain in term.harmless else term.toxic_misspelled
        hits = np.flatnonzero(chance[which] > 0)
        texts = np.searchsorted(block.word_bounds, hits, side="right") - 1
        for at, text in zip(hits.tolist(), texts.tolist()):
            low = max(int(block.word_bounds[text]), at - CONTEXT_WORDS)
            high = min(int(block.word_bounds[text + 1]), at + CONTEXT_WORDS + 1)
            around = [words[i] for i in which[low:high]]
            clean[block.first + text] *= 1 - chance[which[at]] * (0.4 if _in_quotation(around, at - low) else 1.0)
    return 1 - clean


def score_toxicity(documents: DataFrame, lexicon: list[Term]) -> DataFrame:
    """doc_id and score (0 to 1) of every document; null and empty texts score 0.

    A hit counts with the chance learned for its term, times 0.4 where the words around it show a
    quotation.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = LexiconAutomaton(term[:3] for term in lexicon)
        for batch in batches:
            scores = _scores(automaton, lexicon, batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], names=["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def drop_toxic(documents: DataFrame, lexicon: list[Term]) -> DataFrame:
    """The documents, with all their columns, that score below THRESHOLD."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = LexiconAutomaton(term[:3] for term in lexicon)
        for batch in batches:
            yield batch.filter(pa.array(_scores(automaton, lexicon, batch.column("text")) < THRESHOLD))

    return documents.mapInArrow(keep, documents.schema)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score and prediction for every row of `documents`, learned from `labels`."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    lexicon = learn_lexicon(documents, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return score_toxicity(documents, lexicon).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )

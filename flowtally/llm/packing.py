"""Packs texts into training sequences, lexically close texts next to each other.

Each shard of texts gets a BM25 inverted index over its token ids. A seed text opens a window, its
best-scoring unused neighbours fill it, and the text that overruns the window is cut there and
seeds the next one, so only the last sequence of an input partition needs padding.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

SEQUENCE_TOKENS = 2048
END_TOKEN = 1
SHARD_TOKENS = 4_000_000
_K1, _B = 1.2, 0.75
# Where the vocabulary's texts are split before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
# White space as SPLIT_PATTERN has it, in runs that its engine may not have the stack for.
_LONG = 100_000
_LONG_BLANK = re.compile(rf"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{{{_LONG},}}")
_PIECE_SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def text_encoder(ranks: str) -> tiktoken.Encoding:
    """The byte-level tokenizer of a file of ranks; its end-of-text string in a text is that token."""
    with open(ranks, "rb") as file:
        known = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("texts", pat_str=SPLIT_PATTERN, mergeable_ranks=known, special_tokens={END_OF_TEXT: len(known)})


def token_ids(encoder: tiktoken.Encoding, text: str, special: bool) -> np.ndarray:
    """Ids of a whole text; `special` tells whether the end-of-text string in it is that token.

    A very long run of white space is encoded as the one piece that it is, without the pattern.
    """
    allowed = {END_OF_TEXT} if special else set()
    parts, start = [], 0
    for blank in _LONG_BLANK.finditer(text) if len(text) >= _LONG else ():
        # The last blank belongs to the word that follows, if one does.
        last = blank.end() == len(text) or special and text.startswith(END_OF_TEXT, blank.end())
        end = blank.end() if last else blank.end() - 1
        parts.append(encoder.encode_to_numpy(text[start : blank.start()], allowed_special=allowed, disallowed_special=()))
        parts.append(np.array(encoder._encode_single_piece(text[blank.start() : end]), dtype=np.uint32))
        start = end
    rest = encoder.encode_to_numpy(text[start:], allowed_special=allowed, disallowed_special=())
    return np.concatenate([*parts, rest]) if parts else rest


class Bm25Index:
    """Inverted index over texts given as arrays of token ids."""

    def __init__(self, texts: list[np.ndarray]):
        lengths = np.array([len(t) for t in texts], dtype=np.int64)
        tokens = np.concatenate(texts).astype(np.int64)
        pairs = np.sort(np.repeat(np.arange(len(texts)), lengths) << 32 | tokens)
        first = np.flatnonzero(np.r_[True, pairs[1:] != pairs[:-1]])
        count = np.diff(np.r_[first, len(pairs)])
        text, term = pairs[first] >> 32, pairs[first] & 0xFFFFFFFF
        holding = np.bincount(term)
        rarity = np.log((len(texts) - holding + 0.5) / (holding + 0.5))
        weight = rarity[term] * count * (_K1 + 1) / (count + _K1 * (1 - _B + _B * lengths[text] / lengths.mean()))
        useful = (holding[term] > 1) & (weight > 0)  # terms of one text or of most texts tell nothing
        self._of_text = np.searchsorted(text[useful], np.arange(len(texts) + 1))
        self._terms, self._weights = term[useful], weight[useful]
        order = np.argsort(self._terms, kind="stable")
        self._posted_texts, self._posted_weights = text[useful][order], self._weights[order]
        self._postings = np.searchsorted(self._terms[order], np.arange(len(holding) + 1))
        self._size = len(texts)

    def neighbours(self, text: int) -> np.ndarray:
        """Texts that share any useful term with the text, the best score over all of them first."""
        terms = self._terms[self._of_text[text] : self._of_text[text + 1]]
        spans = [slice(self._postings[t], self._postings[t + 1]) for t in terms.tolist()]
        if not spans:
            return np.zeros(0, dtype=np.int64)
        scores = np.bincount(np.concatenate([self._posted_texts[s] for s in spans]), np.concatenate([self._posted_weights[s] for s in spans]), self._size)
        found = np.flatnonzero(scores)
        return found[np.argsort(-scores[found], kind="stable")]


class _Packer:
    """Lays texts end to end into sequences; a text that overruns one goes on in the next."""

    def __init__(self, first_sequence: int):
        self.sequence, self.filled = first_sequence, 0
        self.rows: list[tuple[int, int, int, int, int, int, int]] = []

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        start = 0
        while start < len(ids):
            length = min(len(ids) - start, SEQUENCE_TOKENS - self.filled)
            crc = zlib.crc32(ids[start : start + length])
            self.rows.append((doc_id, start, length, crc, len(ids), self.sequence, self.filled))
            start += length
            self.filled += length
            if self.filled == SEQUENCE_TOKENS:
                self.sequence, self.filled = self.sequence + 1, 0

    def add_shard(self, doc_ids: list[int], texts: list[np.ndarray]) -> None:
        index = Bm25Index(texts)
        unused = np.ones(len(texts), dtype=bool)
        for seed in range(len(texts)):
            while seed >= 0 and unused[seed]:
                unused[seed] = False
                self.add(doc_ids[seed], texts[seed])
                sequence, last = self.sequence, -1
                for near in index.neighbours(seed).tolist() if self.filled else ():
                    if unused[near]:
                        unused[near] = False
                        self.add(doc_ids[near], texts[near])
                        last = near
                        if self.sequence != sequence:
                            break
                # The text cut at the window's end seeds the rest of the next window.
                seed = self._next_seed(index, last, unused) if last >= 0 else -1

    def _next_seed(self, index: Bm25Index, text: int, unused: np.ndarray) -> int:
        near = index.neighbours(text)
        near = near[unused[near]]
        return int(near[0]) if len(near) else -1

    def take(self) -> pa.RecordBatch:
        columns = list(zip(*self.rows)) or [()] * 7
        self.rows = []
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=[f.split()[0] for f in _PIECE_SCHEMA.split(", ")])


def _pack(ranks: str):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(ranks)
        packer = _Packer(TaskContext.get().partitionId() << 33)
        doc_ids: list[int] = []
        texts: list[np.ndarray] = []
        held = 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = np.append(token_ids(encoder, text.as_py() or "", special=True), np.uint32(END_TOKEN))
                doc_ids.append(doc_id)
                texts.append(ids)
                held += len(ids)
                if held >= SHARD_TOKENS:
                    packer.add_shard(doc_ids, texts)
                    doc_ids, texts, held = [], [], 0
                    yield packer.take()
        if texts:
            packer.add_shard(doc_ids, texts)
        yield packer.take()

    return pack


def pack_texts(documents: DataFrame, ranks: str) -> DataFrame:
    """One row per piece of a document: where it begins there, and its place in a sequence.

    Every text is encoded whole and followed by END_TOKEN; a null text counts as empty. Sequences
    hold SEQUENCE_TOKENS tokens; the last one of each input partition may hold fewer. `ranks` is
    the path of the tokenizer's file of ranks on every machine.
    """
    return documents.select("doc_id", "text").mapInArrow(_pack(ranks), _PIECE_SCHEMA)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packs every row of `documents` with the byte-level vocabulary."""
    return pack_texts(spark.read.parquet(f"{tables_dir}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))

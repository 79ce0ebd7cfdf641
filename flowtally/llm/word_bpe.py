"""Byte-pair encoding of whole texts with word-end vocabularies, and decoding.

Within a word, candidate merges wait in a priority queue by rank while the symbols form a doubly
linked list; an entry whose symbols have merged since is stale and skipped. Chunks between white
space recur all the time, so each task keeps the codes of those it has met.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import struct
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

_WHITE = r"\t\n\x0b\x0c\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_CHUNK = regex.compile(f"[^{_WHITE}]+")
_SEPARATORS = regex.compile(r"[\x1c-\x1f]")  # white space to str.split only
_WORD = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{_WHITE}\p{{L}}\p{{N}}]+")
_CACHED = 400_000
_ENCODE_SCHEMA = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


def _chunks(text: str) -> list[str]:
    """The parts of a text between white space."""
    return _CHUNK.findall(text) if _SEPARATORS.search(text) else text.split()


def _byte_letters() -> list[str]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class WordBpe:
    """Encoder and decoder for a vocabulary file with merges and a word-end suffix."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self.vocab: dict[str, int] = model["vocab"]
        self.suffix: str = model["end_of_word_suffix"] or ""
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.strings = {i: s for s, i in self.vocab.items()} | {i: s for s, i in self.special.items()}
        # A merge by rank: the two symbols it joins and what they become; and its rank by the pair.
        self._merges = [(self.vocab[a], self.vocab[b], self.vocab[a + b]) for a, b in model["merges"]]
        self._ranks = {first << 32 | second: rank for rank, (first, second, _) in enumerate(self._merges)}
        self._words: dict[str, list[int]] = {}
        self._letters = _byte_letters()
        self._split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    def encode_word(self, word: str) -> list[int]:
        """Codes of a normalised word."""
        ranks, merges = self._ranks.get, self._merges
        letters = [self._letters[b] for b in word.encode("utf-8")]
        letters[-1] += self.suffix
        symbols = [self.vocab[x] for x in letters]  # -1 once merged into the symbol before
        end = len(symbols)
        after = list(range(1, end + 1))
        before = list(range(-1, end - 1))
        # An entry is the rank of a merge and the place of its left symbol, in one number.
        queue = [r << 32 | i for i in range(end - 1) if (r := ranks(symbols[i] << 32 | symbols[i + 1])) is not None]
        heapq.heapify(queue)
        while queue:
            entry = heapq.heappop(queue)
            left = entry & 0xFFFFFFFF
            first, second, merged = merges[entry >> 32]
            right = after[left]
            if symbols[left] != first or right == end or symbols[right] != second:
                continue  # stale: one of the two has merged with another symbol since
            symbols[left], symbols[right] = merged, -1
            right = after[left] = after[right]
            if right < end:
                before[right] = left
                if (r := ranks(merged << 32 | symbols[right])) is not None:
                    heapq.heappush(queue, r << 32 | left)
            if (right := before[left]) >= 0 and (r := ranks(symbols[right] << 32 | merged)) is not None:
                heapq.heappush(queue, r << 32 | right)
        return [s for s in symbols if s >= 0]

    def _known_word(self, word: str) -> list[int]:
        ids = self._words.get(word)
        if ids is None:
            if len(self._words) >= _CACHED:
                self._words.clear()
            ids = self.encode_word(word)
            if len(word) <= 64:
                self._words[word] = ids
        return ids

    def encode_chunk(self, chunk: str) -> list[int]:
        """Codes of a text without white space."""
        ids: list[int] = []
        for part in self._split_special.split(chunk) if self._split_special else [chunk]:
            if part in self.special:
                ids.append(self.special[part])
                continue
            # Letter by letter: lower-casing a whole word treats a final sigma differently.
            lowered = part.lower() if part.isascii() else "".join(map(str.lower, unicodedata.normalize("NFC", part)))
            for word in [lowered] if lowered.isascii() and lowered.isalpha() else _WORD.findall(lowered):
                ids += self._known_word(word)
        return ids

    def encode(self, text: str) -> list[int]:
        return [i for chunk in _chunks(text) for i in self.encode_chunk(chunk)]

    def decode(self, ids: list[int]) -> str:
        """The vocabulary strings of the ids, with a space between them."""
        return " ".join(self.strings[i] for i in ids)


class _ChunkCodes(dict):
    """Chunk -> (ids as little-endian 32-bit integers, their decoded strings in UTF-8)."""

    def __init__(self, bpe: WordBpe):
        super().__init__()
        self._bpe = bpe

    def __missing__(self, chunk: str) -> tuple[bytes, bytes]:
        ids = self._bpe.encode_chunk(chunk)
        codes = struct.pack(f"<{len(ids)}I", *ids), self._bpe.decode(ids).encode("utf-8")
        if len(chunk) <= 64:
            self[chunk] = codes
        return codes


def _digests(path: str):
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = _ChunkCodes(WordBpe(path))
        for batch in batches:
            counts, ids_digests, text_digests = [], [], []
            for text in batch.column("text"):
                if len(codes) > _CACHED:
                    codes.clear()
                found = [codes[c] for c in _chunks(text.as_py() or "")]
                ids = b"".join([f[0] for f in found])
                counts.append(len(ids) // 4)
                ids_digests.append(hashlib.sha256(ids).hexdigest())
                text_digests.append(hashlib.sha256(b" ".join([f[1] for f in found if f[0]])).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(ids_digests, pa.string()), pa.array(text_digests, pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return digest


def encode_and_decode(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Number of tokens of each whole text, and digests of its ids and of the text they decode to.

    `vocabulary` is the path of the tokenizer file on every machine. A null text counts as empty:
    no tokens, an empty decoded text.
    """
    return documents.select("doc_id", "text").mapInArrow(_digests(vocabulary), _ENCODE_SCHEMA)


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encodes and decodes every row of `documents` with the word-level vocabulary."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return encode_and_decode(spark.read.parquet(f"{tables_dir}/documents.parquet"), vocabulary)

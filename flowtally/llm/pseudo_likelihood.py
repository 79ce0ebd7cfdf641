"""Scores texts by how well each token can be told from the tokens on both sides of it.

Texts are split by a byte-level subword vocabulary, so that every word is predicted, however rare.
A small network sees the tokens before and after a gap and gives each token of the vocabulary a
probability: that of each branch on the way to it in a tree of three levels, multiplied. So a token
costs a hundred or two exponentials, not one for each of the vocabulary. The network learns from the counts of all neighbouring triples of the corpus, where they lie: every partition follows the
slopes of its own triples, and the sums of these changes are brought together between rounds. A
text's score is the sum of the conditional log-probabilities of its tokens.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.llm.components import saved
from flowtally.llm.packing import text_encoder, token_ids

UNITS = 32
BRANCHES = (16, 32)  # of the first two levels of the tree; the third has what the vocabulary needs
ROUNDS = 3
LEAST_STEPS = 30  # of a partition in a round
_STEP_TRIPLES = 1 << 16
_BLOCK_TOKENS = 1 << 20
_TOGETHER = 1 << 10  # triples whose chances are worked out at once, so that they stay in the cache
_RATE, _FIRST_SLOPE = 0.1, 3e-5
_PARTS = 64
_BITS = 21  # of a token in a triple
_SCORE_SCHEMA = "doc_id long, n_words long, log_likelihood double, mean_log_likelihood double"


def encode_texts(documents: DataFrame, ranks: str) -> DataFrame:
    """doc_id, number of words and tokens (32-bit integers) of every text; a null text has none.

    White space around a text is no part of it.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(ranks)
        for batch in batches:
            texts = [(text.as_py() or "").strip(" \t\n\x0b\x0c\r") for text in batch.column("text")]
            words = pa.array([len(text.encode("utf-8").split()) for text in texts], pa.int64())
            tokens = pa.array([token_ids(encoder, text, special=False).tobytes() for text in texts], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), words, tokens], names=["doc_id", "n_words", "tokens"])

    return documents.select("doc_id", "text").mapInArrow(encode, "doc_id long, n_words long, tokens binary")


def _triple_blocks(edge: int, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Some encoded texts at a time: their rows, and for each token its triple and its row.

    The token `edge` stands for a text's edges.
    """
    edges = np.array([edge], dtype=np.uint32)
    for batch in batches:
        first, held, texts = 0, 0, []
        for row, text in enumerate(batch.column("tokens")):
            texts.append(np.frombuffer(text.as_py(), dtype=np.uint32))
            held += len(texts[-1])
            if held >= _BLOCK_TOKENS or row == batch.num_rows - 1:
                tokens = np.concatenate([edges, *(part for t in texts for part in (t, edges))]).astype(np.int64)
                triples = (tokens[:-2] << _BITS | tokens[2:]) << _BITS | tokens[1:-1]
                yield batch.slice(first, len(texts)), triples[tokens[1:-1] != edge], np.repeat(np.arange(len(texts)), [len(t) for t in texts])
                first, held, texts = row + 1, 0, []


def count_triples(encoded: DataFrame, edge: int) -> DataFrame:
    """Each triple of neighbouring tokens (before, after, own) in one number, and how often it occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, triples, _ in _triple_blocks(edge, batches):
            yield pa.RecordBatch.from_arrays([pa.array(a) for a in np.unique(triples, return_counts=True)], names=["triple", "count"])

    return encoded.select("tokens").mapInArrow(count, "triple long, count long").groupBy("triple").agg(F.sum("count").alias("count"))


def _tokens(triples: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    mask = (1 << _BITS) - 1
    return triples >> 2 * _BITS, triples >> _BITS & mask, triples & mask


def _untrained(token_counts: np.ndarray) -> list[np.ndarray]:
    """Vectors of the tokens before and after, and for each level of the tree its nodes' weights.

    The last weight of each branch counts always; it starts from the frequency of the tokens there.
    """
    random = np.random.default_rng(0)
    shape = (*BRANCHES, -(-len(token_counts) // int(np.prod(BRANCHES))))
    frequency = np.full(int(np.prod(shape)), 1e-9)
    frequency[: len(token_counts)] = token_counts + 0.01
    values = [random.normal(0, 0.3, (len(token_counts), UNITS)).astype(np.float32) for _ in range(2)]
    for level in range(len(shape)):
        branches = frequency.reshape(int(np.prod(shape[:level])), shape[level], -1).sum(axis=2)
        weights = random.normal(0, 0.1, (len(branches), UNITS + 1, shape[level])).astype(np.float32)
        weights[:, -1] = np.log(branches / branches.sum(axis=1, keepdims=True))
        values.append(weights)
    return values


def _hidden(values: list[np.ndarray], before: np.ndarray, after: np.ndarray) -> np.ndarray:
    hidden = np.ones((len(before), UNITS + 1), dtype=np.float32)
    np.tanh(values[0][before] + values[1][after], out=hidden[:, :-1])
    return hidden


def _choices(values: list[np.ndarray], own: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each level of the tree, the last first: where its weights are, each token's node and its branch there."""
    for level in range(len(values) - 1, 1, -1):
        own, branch = np.divmod(own, values[level].shape[2])
        yield level, own, branch


def _runs(nodes: np.ndarray) -> Iterator[tuple[int, list[slice]]]:
    """Each of the sorted nodes, and its places, at most _TOGETHER at a time."""
    cuts = np.flatnonzero(np.r_[True, np.diff(nodes) > 0, True]).tolist() if len(nodes) else []
    for first, end in zip(cuts, cuts[1:]):
        yield int(nodes[first]), [slice(i, min(i + _TOGETHER, end)) for i in range(first, end, _TOGETHER)]


def log_chances(values: list[np.ndarray], triples: np.ndarray) -> np.ndarray:
    """Log-probability of the own token of each triple between the other two."""
    found = np.zeros(len(triples))
    order = np.argsort(_tokens(triples)[2], kind="stable")
    for start in range(0, len(order), _STEP_TRIPLES):
        rows = order[start : start + _STEP_TRIPLES]
        before, after, own = _tokens(triples[rows])
        hidden, sums = _hidden(values, before, after), np.zeros(len(rows))
        for level, nodes, branch in _choices(values, own):
            for node, runs in _runs(nodes):
                for run in runs:
                    scores = values[level][node].T @ hidden[run].T
                    scores -= scores.max(axis=0)
                    right = scores[branch[run], np.arange(scores.shape[1])]
                    sums[run] += right - np.log(np.exp(scores, out=scores).sum(axis=0))
        found[rows] = sums
    return found


def _step(values: list[np.ndarray], squares: list[np.ndarray], triples: np.ndarray, weight: np.ndarray) -> None:
    """Moves the values down the slope of the weighted triples; steps shrink with the slopes so far."""

    def move(which: int, place: int | np.ndarray, slope: np.ndarray) -> None:
        squares[which][place] += slope**2
        values[which][place] -= _RATE * slope / np.sqrt(squares[which][place])

    order = np.argsort(_tokens(triples)[2], kind="stable")
    before, after, own = _tokens(triples[order])
    share = (weight[order] / weight.sum()).astype(np.float32)
    hidden = _hidden(values, before, after)
    back = np.zeros_like(hidden)
    for level, nodes, branch in _choices(values, own):
        for node, runs in _runs(nodes):
            weights, slope = values[level][node], 0
            for run in runs:
                wrong = weights.T @ hidden[run].T
                wrong -= wrong.max(axis=0)
                np.exp(wrong, out=wrong)
                wrong *= share[run] / wrong.sum(axis=0)
                wrong[branch[run], np.arange(wrong.shape[1])] -= share[run]
                back[run] += (weights @ wrong).T
                slope = slope + (wrong @ hidden[run]).T
            move(level, node, slope)
    back = (back * (1 - hidden**2))[:, :-1]
    for which, tokens in enumerate((before, after)):
        order = np.argsort(tokens, kind="stable")
        first = np.flatnonzero(np.r_[True, np.diff(tokens[order]) > 0])
        move(which, tokens[order][first], np.add.reduceat(back[order], first))


def _halved(values: list[np.ndarray]) -> list[np.ndarray]:
    """The values as they are sent to every machine."""
    return [v.astype(np.float16) for v in values]


def _learn(values: list[np.ndarray], seed: int):
    """What the triples of a partition change about the values, in _PARTS parts."""
    sent = _halved(values)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = [(b.column("triple").to_numpy(), b.column("count").to_numpy()) for b in batches]
        if not sum(len(t) for t, _ in table):
            return
        triples, counts = (np.concatenate(column) for column in zip(*table))
        own = [v.astype(np.float32) for v in sent]
        squares = [np.full_like(v, _FIRST_SLOPE**2) for v in own]
        steps = max(LEAST_STEPS, -(-len(triples) // _STEP_TRIPLES))
        # A frequent triple is spread over several steps, so that it doesn't outweigh the others of one.
        times = np.clip(-(-counts // steps), 1, steps)
        rows = np.repeat(np.arange(len(triples)), times)
        nth = np.arange(len(rows)) - np.repeat(np.cumsum(times) - times, times)
        step = (np.random.default_rng(seed).integers(0, steps, len(triples))[rows] + nth) % steps
        for part in np.split(rows[np.argsort(step, kind="stable")], np.cumsum(np.bincount(step, minlength=steps))[:-1]):
            if len(part):
                _step(own, squares, triples[part], counts[part] / times[part])
        change = np.concatenate([(a - b).ravel() for a, b in zip(own, sent)]).astype(np.float16)
        parts = [p.tobytes() for p in np.array_split(change, _PARTS)]
        yield pa.RecordBatch.from_arrays([pa.array(range(_PARTS), pa.int32()), pa.array(parts, pa.binary())], names=["part", "change"])

    return learn


def _mean_change(part: pa.Table) -> pa.Table:
    """The mean over the partitions that changed a value; those without its tokens have no say."""
    total = changed = np.float32(0)
    for change in part["change"]:
        one = np.frombuffer(change.as_py(), dtype=np.float16).astype(np.float32)
        total, changed = total + one, changed + (one != 0)
    return pa.table({"part": part["part"][:1], "change": pa.array([(total / np.maximum(changed, 1)).tobytes()], pa.binary())})


def train(triples: DataFrame, vocabulary: int) -> list[np.ndarray]:
    """The network's values after ROUNDS rounds over all counted triples."""
    own = triples.groupBy(F.col("triple").bitwiseAND((1 << _BITS) - 1).alias("token")).agg(F.sum("count").alias("count")).toArrow()
    token_counts = np.zeros(vocabulary)
    token_counts[own["token"].to_numpy()] = own["count"].to_numpy()
    values = _untrained(token_counts)
    for seed in range(ROUNDS if own.num_rows else 0):
        changes = triples.mapInArrow(_learn(values, seed), "part int, change binary").groupBy("part").applyInArrow(_mean_change, "part int, change binary")
        change = np.frombuffer(b"".join(bytes(r.change) for r in sorted(changes.collect())), dtype=np.float32)
        ends = np.cumsum([v.size for v in values])
        values = [v + c.reshape(v.shape) for v, c in zip(values, np.split(change, ends[:-1]))]
    return values


def _score(edge: int, values: list[np.ndarray]):
    sent = _halved(values)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = [v.astype(np.float32) for v in sent]
        for rows, triples, row in _triple_blocks(edge, batches):
            words = rows.column("n_words").to_numpy()
            distinct, which = np.unique(triples, return_inverse=True)
            sums = np.bincount(row, log_chances(values, distinct)[which], len(words))
            mean = pa.array(sums / np.maximum(words, 1), mask=words == 0)
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(words), pa.array(sums), mean], names=[f.split()[0] for f in _SCORE_SCHEMA.split(", ")])

    return score


def score_texts(documents: DataFrame, ranks: str | None = None) -> DataFrame:
    """doc_id, n_words, log_likelihood and its mean per word, by a network trained on the same texts.

    A text without words, or a null, scores 0 and has no mean. `ranks` is the path of the
    tokenizer's file of ranks on every machine, by default the one in TOKENIZER_DIR.
    """
    ranks = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    vocabulary = text_encoder(ranks).n_vocab
    edge = vocabulary - 1  # the end-of-text token
    encoded = saved(encode_texts(documents, ranks), "text-tokens")
    values = train(saved(count_triples(encoded, edge), "token-triples"), vocabulary)
    return encoded.mapInArrow(_score(edge, values), _SCORE_SCHEMA)


def text_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores every row of `documents`."""
    return score_texts(spark.read.parquet(f"{tables_dir}/documents.parquet"))

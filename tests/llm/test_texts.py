"""Corpus operators on texts, against brute force, a public tokenizer and held-out labels."""

from __future__ import annotations

import hashlib
import os
import random
import sys
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

sys.path.insert(0, os.path.dirname(__file__))

from brute_force import groups, shingles, without_repeats, words
from support import tables_dir

from flowtally.llm import near_texts, packing, pseudo_likelihood, repeated_passages, toxicity, word_bpe
from flowtally.llm.components import connected_components
from flowtally.llm.lexicon_automaton import LexiconAutomaton

SCHEMA = "doc_id long, text string, shard int, grp string"


def invented_texts() -> dict[int, str | None]:
    """Made-up texts: copies, near copies, shared passages, odd white space, empty and null ones."""
    random.seed(5)
    vocabulary = [f"w{i}" for i in range(300)] + ["Über", "naïve", "日本語", "THE"]
    fresh = lambda n: [random.choice(vocabulary) for _ in range(n)]
    base, passage = fresh(120), fresh(30)
    texts: dict[int, str | None] = {1: None, 2: "", 3: " \t\n", 4: "one two", 5: "One  TWO", 6: "x" * 5000, 7: " ".join(fresh(6000))}
    for doc_id in range(10, 30):
        edited = list(base)
        for _ in range(doc_id % 5):
            edited[random.randrange(120)] = "edit"
        texts[doc_id] = " ".join(edited)
    for doc_id in range(30, 45):
        texts[doc_id] = "\n".join([" ".join(fresh(20)), " ".join(passage), " ".join(fresh(20))])
    texts[50] = texts[7]
    texts[51] = " ".join(passage * 3)
    return texts


@pytest.fixture(scope="module")
def documents(spark):
    """With extra columns named like some the operators use inside."""
    return spark.createDataFrame([(i, t, 0, "x") for i, t in invented_texts().items()], SCHEMA).repartition(5)


def test_repeated_passages_equal_brute_force(documents):
    expected = without_repeats(invented_texts(), 13)
    rows = repeated_passages.measure_repeats(documents).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in rows} == {
        i: (n, gone, hashlib.sha256(kept).hexdigest()) for i, (n, gone, kept) in expected.items()
    }
    cut = {r.doc_id: r.text for r in repeated_passages.cut_repeats(documents).collect()}
    for doc_id, text in invented_texts().items():
        assert b" ".join(words(cut[doc_id])) == expected[doc_id][2]
        assert expected[doc_id][1] or cut[doc_id] == text


def test_repeated_and_missing_ids_cut_only_what_a_smaller_id_has(spark):
    """Three texts of one id, each of its own words; later documents quote from them."""
    invent = lambda name, n: [f"{name}{i}" for i in range(n)]
    short, long, third, own = invent("s", 20), invent("l", 200), invent("t", 60), invent("o", 100)
    rows = [(3, long), (3, short), (3, third), (3, short), (None, long), (None, own), (5, own), (7, own[:50] + long[90:130] + short + own[50:]), (8, third[20:50]), (8, own[:30])]
    table = spark.createDataFrame([(i, " ".join(w), 0, "x") for i, w in rows], SCHEMA)
    left = repeated_passages.cut_repeats(table).collect()
    kept = [(3, long), (3, short), (3, third), (3, short), (None, long), (None, own), (5, own), (7, []), (8, []), (8, [])]
    assert sorted((str(r.doc_id), r.text.split()) for r in left) == sorted((str(i), w) for i, w in kept)
    measured = repeated_passages.measure_repeats(table).collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_removed) for r in measured) == sorted((str(i), len(w), len(w) - len(k)) for (i, w), (_, k) in zip(rows, kept))


def test_near_text_groups_equal_brute_force(documents):
    sets = {i: shingles(t, 5) for i, t in invented_texts().items()}
    linked = lambda a, b: bool(sets[a] and sets[b]) and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    expected = groups(list(sets), linked)
    rows = near_texts.near_text_groups(documents).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(s), expected[i]) for i, s in sets.items()}


def test_longer_prefixes_ask_for_matches_that_similar_sets_have():
    rng = np.random.default_rng(3)
    levels = rng.integers(0, 12, 1 << near_texts.SKETCH_BITS).astype(np.uint8)
    for _ in range(200):
        common = rng.integers(0, 2**64, 80, dtype=np.uint64)
        one, other = (np.unique(np.r_[common, rng.integers(0, 2**64, 10, dtype=np.uint64)]) for _ in range(2))
        (wanted, a), (also, b) = (near_texts.choose_prefix(s, levels, 3) for s in (one, other))
        assert len(np.intersect1d(a, b)) >= min(wanted, also)


def test_bitmaps_never_rule_out_shared_shingles():
    random = np.random.default_rng(5)
    pool = random.integers(0, 2**64, 4000, dtype=np.uint64)
    for size, other_size in [(0, 0), (0, 5), (1, 1), (3, 900), (64, 65), (900, 1100), (2000, 2500)]:
        one, other = (np.unique(random.choice(pool, n, replace=False)) for n in (size, other_size))
        bound = near_texts.most_in_common(size, near_texts.bitmap(one), other_size, near_texts.bitmap(other))
        assert len(np.intersect1d(one, other)) <= bound <= min(size, other_size)


def test_components_of_paths_stars_and_loops(spark):
    random.seed(2)
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7)] + [(random.randrange(200, 260), random.randrange(200, 260)) for _ in range(40)]
    ids = sorted({x for a, b in links if a != b for x in (a, b)})
    either = {frozenset(pair) for pair in links}
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component_id for r in found} == groups(ids, lambda a, b: frozenset((a, b)) in either)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


ODD_TEXTS = [None, "", "  ", "it's 'TIS don't 123", "ΑΣ ΣΑΣ", "a\x1cb\x85c", "x<|endoftext|>y <|startoftext|>", "İstanbul ẞ é é", "a \nb", "a\n\n  b ", "日本語 🎉👨‍👩‍👧", "word " * 3000]


def test_word_codes_equal_the_tokenizers_library(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    texts = dict(enumerate([*ODD_TEXTS, *(t for t in invented_texts().values())]))
    rows = word_bpe.encode_and_decode(spark.createDataFrame([(i, t, 0, "x") for i, t in texts.items()], SCHEMA), path).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert (row.n_tokens, row.ids_sha256, row.decoded_sha256) == (
            len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()
        )


def test_packed_pieces_hold_every_token_once(spark):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    library = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    texts = dict(enumerate([*ODD_TEXTS, *(t for t in invented_texts().values())]))
    table = spark.createDataFrame([(i, t, 0, "x") for i, t in texts.items()], SCHEMA).coalesce(1)
    pieces = sorted(packing.pack_texts(table, os.path.join(folder, "byte_bpe_50k.tiktoken")).collect())
    tokens = {i: np.array([*library.encode(t or "", add_special_tokens=False).ids, 1], "<u4") for i, t in texts.items()}
    places: dict[int, list[tuple[int, int]]] = {}
    reached = dict.fromkeys(texts, 0)
    for p in pieces:
        assert p.start == reached[p.doc_id] and p.doc_tokens == len(tokens[p.doc_id])
        assert p.ids_crc32 == zlib.crc32(tokens[p.doc_id][p.start : p.start + p.length])
        reached[p.doc_id] += p.length
        places.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert reached == {i: len(t) for i, t in tokens.items()}
    filled = []
    for own in places.values():
        own.sort()
        assert [o for o, _ in own] == np.cumsum([0, *(n for _, n in own)])[:-1].tolist()
        filled.append(sum(n for _, n in own))
    assert sorted(filled)[1:] == [packing.SEQUENCE_TOKENS] * (len(filled) - 1) and max(filled) <= packing.SEQUENCE_TOKENS


def test_very_long_white_space_is_encoded_like_any_other():
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    encoder = packing.text_encoder(os.path.join(folder, "byte_bpe_50k.tiktoken"))
    library = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    blank = " " * 1_000_000
    for text in (blank, f"a{blank}b c", f"a {blank}\n\nb", f"{blank}<|endoftext|>{blank}\n", "\u3000" * 100_001 + "1"):
        assert packing.token_ids(encoder, text, special=True).tolist() == library.encode(text, add_special_tokens=False).ids


def test_neighbours_share_rare_terms():
    texts = [np.array(t) for t in ([1, 2, 3, 9], [1, 5, 6, 7], [2, 3, 8, 4], [1, 5, 6, 8], [1, 10, 11, 12], [1, 13, 14, 15])]
    assert packing.Bm25Index(texts).neighbours(1).tolist()[:2] == [1, 3]


def test_neighbours_are_ranked_by_all_common_terms():
    # Text 0 shares its 40 rarest terms with text 1, and 400 others with texts 2 and 3.
    rare, others = np.arange(40), np.arange(100, 500)
    texts = [np.r_[rare, others], np.r_[rare, 600:1000], others, others, *(np.arange(1000 + 9 * i, 1009 + 9 * i) for i in range(20))]
    assert packing.Bm25Index(texts).neighbours(0).tolist() == [0, 2, 3, 1]


def test_automaton_matches_within_one_edit_and_by_stem():
    automaton = LexiconAutomaton([("idiot", False, 1), ("lowe", True, 0), ("scum", False, 0)])
    found = {w: automaton.match(w) for w in ("idiot", "idoit", "idi0t", "idiots", "diot", "idt", "lowesch", "low", "scum", "scun", "")}
    assert found == {
        "idiot": (0, 0), "idoit": None, "idi0t": (1, 0), "idiots": (1, 0), "diot": (1, 0), "idt": None,
        "lowesch": (0, 1), "low": None, "scum": (0, 2), "scun": None, "": None,
    }


def test_automaton_equals_plain_edit_distance():
    """Words of three letters, so that terms, stems and words often coincide."""
    random.seed(9)
    invent = lambda low, high: "".join(random.choice("abc") for _ in range(random.randint(low, high)))
    entries = [(invent(2, 6), random.random() < 0.4, random.randint(0, 1)) for _ in range(25)]
    entries += [("cabba", True, 0), ("cabba", False, 1)]

    def distances(term, word):
        """Edit distance of the term to each beginning of the word."""
        row = list(range(len(word) + 1))
        for i, letter in enumerate(term, 1):
            last, row = row, [i]
            for j, other in enumerate(word, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (letter != other)))
        return row

    automaton = LexiconAutomaton(entries)
    for word in ["", "cabba", "cabb", *(invent(1, 9) for _ in range(3000))]:
        closest = [(min(d) if stem else d[-1], n) for n, (term, stem, _) in enumerate(entries) for d in [distances(term, word)]]
        assert automaton.match(word) == min(((d, n) for d, n in closest if d <= entries[n][2]), default=None), word


def test_toxicity_tells_abuse_from_quotation(spark):
    """The terms and texts are made up for the test."""
    lexicon = [toxicity.Term("grobnik", False, 1, 0.99, 0.8)]
    texts = {1: "you GROBNIK!", 2: "you grobn1k", 3: 'they said "grobnik" was the word', 4: "a fine day", 5: "", 6: None}
    table = spark.createDataFrame([(i, t, 0, "x") for i, t in texts.items()], SCHEMA)
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(table, lexicon).collect()}
    assert scores[1] > 0.9 and scores[2] >= 0.7 and 0 < scores[3] < 0.7 and scores[4] == scores[5] == scores[6] == 0
    assert {r.doc_id for r in toxicity.drop_toxic(table, lexicon).collect()} == {3, 4, 5, 6}


def test_toxicity_on_held_out_labels(spark):
    folder = tables_dir("sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = toxicity.toxicity_scores(spark, folder).where("held_out").join(labels, "doc_id").select("toxic", "predicted").collect()
    toxic = [r.predicted for r in rows if r.toxic]
    clean = [r.predicted for r in rows if not r.toxic]
    assert sum(toxic) >= 0.9 * len(toxic) and sum(clean) <= 0.01 * len(clean)


def test_misspellings_of_many_rare_terms_are_caught(spark):
    """Each of 60 made-up terms is in one in 30 toxic texts; all words are made up for the test."""
    random.seed(8)
    invent = lambda n: ["".join(random.choice("bdfgklmnprstvz") + random.choice("aeiou") for _ in range(4)) for _ in range(n)]
    terms, plain = invent(60), invent(500)
    texts = [" ".join([*random.choices(plain, k=12), *((terms[i % 60], terms[(i * 7 + 1) % 60]) if i < 900 else ())]) for i in range(3000)]
    table = spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate(texts)], SCHEMA)
    lexicon = toxicity.learn_lexicon(table, spark.createDataFrame([(i, int(i < 900)) for i in range(3000)], "doc_id long, toxic int"))
    misspelt = spark.createDataFrame([(i, f"you {t[:4]}x{t[5:]}", 0, "x") for i, t in enumerate(terms)], SCHEMA)
    assert toxicity.drop_toxic(misspelt, lexicon).count() <= 6


def test_no_labels_score_nothing(spark, documents):
    labels = spark.createDataFrame([(1, None), (4, 0)], "doc_id long, toxic int")
    assert toxicity.learn_lexicon(documents, labels) == []
    assert toxicity.score_toxicity(documents, []).where("score <> 0").count() == 0


def test_texts_like_the_corpus_are_likelier(spark):
    random.seed(4)
    pairs = [("red", "house"), ("blue", "river"), ("green", "hill")]
    ordered = [" ".join(w for _ in range(60) for w in random.choice(pairs)) for _ in range(60)]
    mixed = ordered[0].split()
    random.shuffle(mixed)
    rows = [(i, t, 0, "x") for i, t in enumerate([*ordered, " ".join(mixed), None, " "])]
    scores = {r.doc_id: r for r in pseudo_likelihood.score_texts(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert scores[60].mean_log_likelihood < min(scores[i].mean_log_likelihood for i in range(60)) - 0.5
    assert scores[61][1:] == scores[62][1:] == (0, 0.0, None)
    assert scores[0].log_likelihood == pytest.approx(120 * scores[0].mean_log_likelihood)


def test_chances_multiply_plain_softmaxes_down_the_tree():
    vocabulary = 1300
    values = pseudo_likelihood._untrained(np.arange(vocabulary) % 7)
    own = np.random.default_rng(1).permutation(vocabulary)
    found = pseudo_likelihood.log_chances(values, (5 << 21 | 9) << 21 | own)
    hidden = np.append(np.tanh(values[0][5] + values[1][9]), 1).astype(np.float64)
    softmax = lambda scores: np.exp(scores) / np.exp(scores).sum()
    first, second, third = (w.shape[2] for w in values[2:])
    for token, chance in zip(own.tolist(), found.tolist()):
        inner, last = divmod(token, third)
        outer, middle = divmod(inner, second)
        expected = softmax(hidden @ values[2][0])[outer] * softmax(hidden @ values[3][outer])[middle] * softmax(hidden @ values[4][inner])[last]
        assert chance == pytest.approx(np.log(expected), abs=1e-4)
    assert np.exp(found).sum() == pytest.approx(1, abs=1e-4)


def test_rare_words_are_told_apart(spark):
    """Words that occur once or twice count by their letters, not by their length; the texts are made up."""
    random.seed(6)
    rare = ["".join(random.choice("bcdfgklmnprstvz") + random.choice("aeiou") for _ in range(4)) for _ in range(400)]
    texts = [" ".join(["the", rare[i], "of", rare[i + 1], "the"]) for i in range(0, 400, 2)] * 2
    odd = " ".join(["the", "zqxjkvwq", "of", "qjxzwvkq", "the"])
    table = spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate([*texts, odd])], SCHEMA)
    scores = {r.doc_id: r.mean_log_likelihood for r in pseudo_likelihood.score_texts(table).collect()}
    assert scores[len(texts)] < min(scores[i] for i in range(len(texts)))
    assert len({round(scores[i], 6) for i in range(200)}) > 150


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    folder = os.environ["TOKENIZER_DIR"]
    assert repeated_passages.measure_repeats(empty).count() == 0
    assert near_texts.near_text_groups(empty).count() == 0
    assert pseudo_likelihood.score_texts(empty).count() == 0
    assert packing.pack_texts(empty, os.path.join(folder, "byte_bpe_50k.tiktoken")).count() == 0
    assert toxicity.score_toxicity(empty.where(F.lit(True)), []).count() == 0

"""Document operators against brute force, on small rows with odd cases."""

import hashlib
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from civicledger.llm import bpe, language, lines, likelihood, mixing, ngram_join, substrings, tokens
from civicledger.llm.ngram_join import Similarity, similar_groups, without_near_copies
from civicledger.llm.words import split_words, text_blocks
from tests.test_plans import plan_of

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, node long, word string"
SYLLABLES = ["ta", "ri", "mo", "len", "qu", "ost", "é", "sha", "und", "ip"]


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def rows():
    """Invented texts: copies, near copies, a shared passage, empty, NULL and very long ones."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3)))
    text = lambda n: " ".join(word() for _ in range(n))
    base, passage = text(120), text(30)
    texts = [None, "", " \n\t", "one", "One", "two words", base, base, base.upper().replace("É", "é"), text(6000)]
    for _ in range(40):  # near copies of one text, at different distances
        words = base.split()
        for at in rng.sample(range(len(words)), rng.randint(1, 6)):
            words[at] = word() + "x"
        texts.append(" ".join(words))
    texts += [f"{text(rng.randint(0, 80))}\n{passage} \x0b {text(20)}" for _ in range(20)]
    texts += [text(rng.randint(1, 30)) for _ in range(40)]
    sources = [None, "a", "b", "ü", "a"]
    return [(i * 3, t, "xy"[i % 2] if i % 7 else None, sources[i % 5], len(t or ""), 1, "clash") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(4).checkpoint()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("words,percent", [(3, 90), (5, 80), (2, 60)])
def test_similar_groups(docs, rows, words, percent):
    sets = {}
    for i, text, *_ in rows:
        w = split("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
        sets[i] = {tuple(w[k : k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()
    label = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(docs, Similarity(words, percent)).collect()}
    assert got == {i: (len(s), label[i]) for i, s in sets.items()}


def test_a_shared_passage_brings_no_documents_together(spark, monkeypatch):
    """Documents with a passage in common, all invented, are told apart without comparing their texts in pairs."""
    rng = random.Random(8)
    text = lambda n: " ".join("".join(rng.choices(SYLLABLES, k=4)) for _ in range(n))
    passage = text(40)
    docs = spark.createDataFrame([(i, f"{text(100)} {passage}") for i in range(200)], "doc_id long, text string")
    compared = []
    exact = ngram_join.similar_pairs
    monkeypatch.setattr(ngram_join, "similar_pairs", lambda pairs, *rest: compared.append(pairs.count()) or exact(pairs, *rest))
    assert similar_groups(docs).where("doc_id = component_id").count() == 200
    assert compared == [0]


def test_near_copies_keep_one_row_with_all_columns(docs, empty):
    kept = without_near_copies(docs)
    assert kept.columns == docs.columns
    groups = {r.component_id for r in similar_groups(docs).collect()}
    assert {r.doc_id for r in kept.collect()} == groups
    assert without_near_copies(empty).count() == 0


def test_passages_of_earlier_documents_go(docs, rows, empty):
    first = {}
    for i, text, *_ in rows:
        w = split(text)
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k : k + 13]), i)
    want = {}
    for i, text, *_ in rows:
        w = split(text)
        cut = {k + j for k in range(len(w) - 12) if first[tuple(w[k : k + 13])] < i for j in range(13)}
        want[i] = (len(w), len(cut), " ".join(x for k, x in enumerate(w) if k not in cut))
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in substrings.without_repeats(docs).collect()} == want
    assert substrings.without_repeats(empty).count() == 0


def test_index_finds_what_occurs_more_than_once():
    text = np.random.default_rng(2).integers(0, 3, 300).astype(np.uint8)
    at = np.arange(len(text) - 6)
    seen = Counter(bytes(np.resize(text, 310)[i : i + 6]) for i in range(len(text)))
    _, found, _ = substrings.FMIndex(text).matches(text, at, 6)
    assert set(found.tolist()) == {i for i in at if seen[bytes(text[i : i + 6])] > 1}


def test_ids_and_round_trip_equal_the_tokenizer(docs, rows, tokenizer, empty):
    library = bpe.load(tokenizer).tokenizer
    got = {r.doc_id: r for r in tokens.decode(tokens.encode(docs, tokenizer), tokenizer).collect()}
    for i, text, *_ in rows:
        assert np.frombuffer(got[i].ids, "<u4").tolist() == library.encode(text or "", add_special_tokens=False).ids
        assert got[i].text == (text or "")
    assert tokens.encode(empty, tokenizer).count() == 0


@pytest.mark.parametrize("alphabet", ["ab", "aaaa'st!", "ééñab1", "中文字a", "x!'s09<|endoftext|>", "  \n  a."])
def test_unsplit_text_is_encoded_exactly(tokenizer, alphabet):
    encoder, rng = bpe.load(tokenizer), random.Random(3)
    for leaf in (5, 40):
        for n in (1, 30, 700):
            text = "".join(rng.choices(alphabet, k=n)) + "<|endoftext|>" + "".join(rng.choices(alphabet, k=n))
            assert encoder.encode_unsplit(text, leaf) == encoder.tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("bits", [False, True])
def test_token_files_give_back_every_document_in_order(spark, docs, rows, tokenizer, tmp_path, bits):
    path = f"{tmp_path}/ids"
    tokens.write_files(docs, tokenizer, path, end_id=0, bits=bits)
    got = sorted(tokens.read_files(spark, path).collect())
    library, start = bpe.load(tokenizer).tokenizer, 0
    for r, (i, text, *_) in zip(got, rows, strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert (r.doc_id, r.start, zlib.crc32(r.ids)) == (i, start, zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_mix_meets_each_target(docs, rows, empty):
    got = mixing.mix(docs).collect()
    source = {r[0]: r[3] for r in rows}
    taken, target = defaultdict(int), {}
    for r in got:
        assert r.size == len(split(next(x[1] for x in rows if x[0] == r.doc_id))) and 0 <= r.copies <= 2
        taken[source[r.doc_id]] += r.size * r.copies
        target[source[r.doc_id]] = r.target
    assert len(got) == len(rows) and all(abs(taken[s] - target[s]) <= 1 for s in taken)
    assert sorted(got) == sorted(mixing.mix(docs).collect())
    assert mixing.mix(empty).count() == 0


def test_budget_is_met_exactly_where_lengths_allow():
    counts = {3: 4, 7: 2, 50: 1}
    for budget in range(sum(n * c for n, c in counts.items()) + 1):
        taken = mixing.fit_lengths(counts, budget, 1)
        assert all(0 <= taken[n] <= counts[n] for n in counts) and sum(n * k for n, k in taken.items()) <= budget
    assert sum(n * k for n, k in mixing.fit_lengths({3: 4, 7: 2}, 17, 1).items()) == 17


def test_boilerplate_goes_and_copied_documents_stay(spark, empty):
    page = lambda i: f"text {i} a\n  Accept all cookies \ntext {i} b\n\ntext {i} c"
    texts = [(i, page(i), f"site{i % 12}") for i in range(60)]
    texts += [(100 + i, "copied one\ncopied two\ncopied three", f"site{i % 12}") for i in range(60)]
    texts += [(200 + i, f"nine sites\nown {i}\nown too {i}", f"site{i}") for i in range(9)] + [(300, None, None), (301, "", "x")]
    docs = spark.createDataFrame(texts, "doc_id long, text string, source string")
    got = {r.doc_id: r for r in lines.without_boilerplate(docs).collect()}
    for i, text, _ in texts:
        assert got[i].text == (text.replace("  Accept all cookies \n", "") if i < 100 else text), i
        assert got[i]._removed == (1 if i < 100 else 0)
    assert lines.without_boilerplate(empty).count() == 0


def test_copies_of_a_page_do_not_shield_its_boilerplate(spark):
    texts = [(i, f"own {i}\nAll rights reserved", f"site{i}") for i in range(12)]
    texts += [(100 + i, "own 0\nAll rights reserved", f"site{i % 12}") for i in range(200)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, source string")
    want = {i: text.split("\n")[0] for i, text, _ in texts}
    assert {r.doc_id: r.text for r in lines.without_boilerplate(docs).collect()} == want


def test_languages_of_held_out_and_mixed_texts(spark):
    kinds = {"aa": ["the", "and", "with", "ing"], "bb": ["der", "und", "mit", "ung"], "cc": ["где", "что", "или"]}
    rng = random.Random(4)
    text = lambda k, n=40: " ".join("".join(rng.choices(kinds[k], k=2)) for _ in range(n))
    model = language.train(spark.createDataFrame([(text(k), k) for k in kinds for _ in range(20)] + [(None, "aa"), ("x", None)], "text string, lang string"))
    cases = [(i, text(k), k) for i, k in enumerate([*kinds] * 5)] + [(90, None, "und"), (91, "12 !", "und"), (92, "", "und")]
    cases.append((93, f"{text('aa', 30)} {text('bb', 20)}", "aa"))
    got = {r.doc_id: r for r in language.identify(spark.createDataFrame(cases, "doc_id long, text string, lang string"), model).collect()}
    assert {i: r.language for i, r in got.items()} == {i: k for i, _, k in cases}
    assert [(s.first_word, s.n_words, s.language) for s in got[93].spans] == [(0, 30, "aa"), (30, 20, "bb")]
    assert all(0 <= r.score <= 1 for r in got.values())


def test_likelihood_counts_and_spelling(docs, rows, tokenizer, empty):
    got = {r.doc_id: r for r in likelihood.likelihood_report(docs, tokenizer).collect()}
    fold = lambda t: [*split("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t or "")), None]
    counts = Counter(w for i, t, *_ in rows if zlib.crc32(str(i).encode()) % 7 != 2 for w in fold(t))
    n, v = sum(counts.values()), len(counts)
    for i, text, *_ in rows:
        words = fold(text)
        base = sum(np.log10((counts[w] + 1) / (n + v + 1)) for w in words)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(words), sum(counts[w] > 0 for w in words), n)
        assert got[i].base_score == pytest.approx(base, rel=1e-5) and got[i].score < 0
    assert likelihood.likelihood_report(empty, tokenizer).count() == 0


def test_every_letter_of_a_long_unseen_word_counts(spark, docs, tokenizer):
    letters = "".join(random.Random(6).choices("bcdfghjk", k=4000))
    long = spark.createDataFrame([(1, letters[:2000]), (2, letters)], "doc_id long, text string")
    half, whole = (r.score for r in likelihood.score_texts(long, docs, tokenizer).sort("doc_id").collect())
    assert whole == pytest.approx(2 * half, rel=0.1)


def test_languages_are_found_in_little_memory(spark):
    column = pa.array(["some words über всё"] * 50_000)
    block = next(text_blocks(column))
    words = split_words(block)
    tracemalloc.start()
    try:
        language.word_scripts(block, words)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 30 * len(block.data)
    docs = spark.createDataFrame([(1, "ta ri mo", "aa")], "doc_id long, text string, lang string")
    # Python gets each text once, within its row.
    assert re.search(r"AS _row#\d+\]", plan_of(language.in_known_language(docs)))


def test_letters_decide_whether_a_text_has_a_language(spark):
    model = language.train(spark.createDataFrame([("ta ri mo", "aa")] * 5, "text string, lang string"))
    texts = {"\u0661\u0662\u0663": False, "\u0967 \u0968": False, "\u0e51": False, "12 _ \u20ac": False, "\u02b0": True, "\u0e01": True, "\U0001d400": True, "1a": True}
    rows = [(i, text) for i, text in enumerate(texts)]
    got = {r.doc_id: r.language != "und" for r in language.identify(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()}
    assert [got[i] for i in range(len(texts))] == list(texts.values())


def test_rare_language_has_its_own_spellings(spark, tokenizer):
    texts = [(f"the{i} and{i}", "aa") for i in range(20000)] + [("zqxj zqxk zqxv", "bb")]
    groups = ["aa", "bb"]
    counts = likelihood.count_words(spark.createDataFrame(texts, "text string, lang string").selectExpr("*", "true AS learn"), groups).checkpoint()
    lattice = likelihood.fit_lattice(counts, tokenizer, groups)
    aa, bb = lattice.spell(np.frombuffer(b"zqxw", np.uint8), np.array([0]), np.array([4]))[0]
    assert np.isfinite([aa, bb]).all() and bb > aa + 5


def test_lattice_adds_up_all_segmentations():
    lattice = likelihood.Lattice([b" ", b"a", b"b", b"ab", b" a", b"bb"])
    one, other = [0.2, 0.2, 0.1, 0.1, 0.1, 0.2], [0.3, 0.2, 0.5, 1e-99, 1e-99, 1e-99]  # a language each
    lattice.scores, lattice.end = np.log(np.array([one, other]).T), np.log([1.0, 0.5])
    data = np.frombuffer(b"abb a", np.uint8)
    got = np.exp(lattice.spell(data, np.array([0, 4]), np.array([3, 5])))
    assert got[:, 1] == pytest.approx([0.3 * 0.2 * 0.25 * 0.5, 0.3 * 0.2 * 0.5])
    assert got[:, 0] == pytest.approx([0.2 * 0.2 * 0.01 + 0.2 * 0.2 * 0.2 + 0.2 * 0.1 * 0.1 + 0.1 * 0.01 + 0.1 * 0.2, 0.2 * 0.2 + 0.1])


def test_digest_of_kept_text(docs):
    report = {r.doc_id: r.kept_sha256 for r in substrings.repeat_report(docs).collect()}
    assert report[0] == hashlib.sha256(b"").hexdigest()


def test_texts_that_share_an_id_lose_only_their_own_repeats(spark):
    words = [f"w{i}" for i in range(50)]
    other = " ".join(f"v{i}" for i in range(50))
    repeat = " ".join(["new", *words[:40], "end"])
    rows = [(1, " ".join(words)), (5, repeat), (5, "a b c"), (5, other), (5, repeat), (6, " ".join(f"u{i}" for i in range(50)))]
    got = substrings.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    kept = [(i, "new end" if text == repeat else text) for i, text in rows]
    assert sorted((r.doc_id, r.text) for r in got) == sorted(kept)


def test_score_is_the_probability_of_all_words(spark, tokenizer, monkeypatch):
    """Counts, borrowed counts and spellings, put together word by word for a corpus made up for the test."""
    long = "international" * 3
    training = [("ta ri ta mo", "aa"), (f"ta {long}", "aa"), ("len ri", "bb"), ("", None)]
    texts = [(1, "Ta ri new"), (1, "Ta ri new"), (1, "other"), (None, f"{long}s ta ta"), (2, None), (3, "zq " * 50)]
    learned = spark.createDataFrame(training, "text string, lang string")
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    groups = ["aa", "bb", None]
    model = likelihood.fit_lattice(likelihood.count_words(learned.selectExpr("*", "true AS learn"), groups), tokenizer, groups)
    counts = [Counter(w for t, lang in training if lang == g for w in [*split(t), None]) for g in groups]
    total = sum(counts, Counter())
    size, rows = sum(total.values()), np.array([c[None] for c in counts])

    def score(text):
        found = []
        for i, own in enumerate(counts):
            n = sum(own.values())
            borrowed, spelled = 0.02 * n / size, (len(total) + 1) * (n + 1) / (size + len(groups))
            p = (rows[i] + 1) / (rows.sum() + len(groups))
            for w in [*split((text or "").lower()), None]:
                letters = np.frombuffer((w or "").encode(), np.uint8)
                spelling = 0 if w is None else np.exp(model.spell(letters, np.array([0]), np.array([len(letters)]))[0, i])
                p *= (own[w] + borrowed * total[w] + spelled * spelling) / (n + borrowed * size + spelled)
            found.append(p)
        return np.log10(sum(found))

    want = sorted((i or 0, len(split(t)) + 1, score(t)) for i, t in texts if i != 3)
    for frequent in (1 << 18, 2, 0):
        monkeypatch.setattr(likelihood, "FREQUENT_WORDS", frequent)
        got = likelihood.score_texts(docs, learned, tokenizer).collect()
        assert len(got) == len(texts) and all(np.isfinite(r.score) for r in got)
        rest = sorted((r.doc_id or 0, r.n_tokens, r.score) for r in got if r.doc_id != 3)
        assert [x[:2] for x in rest] == [x[:2] for x in want]
        assert [x[2] for x in rest] == pytest.approx([x[2] for x in want], rel=1e-6)


def test_long_words_add_up_all_segmentations():
    pieces = [b" ", b"a", b"b", b"ab", b"ba", b"abab"]
    lattice = likelihood.Lattice(pieces)
    weight = dict(zip(pieces, [0.2, 0.1, 0.1, 0.2, 0.1, 0.2], strict=True))
    lattice.scores = np.log(np.array([[weight[p]] for p in pieces]))
    word = b"ab" * 40 + b"ba" * 20
    text = b" " + word
    ways = [1.0] + [0.0] * len(text)
    for i in range(1, len(text) + 1):
        ways[i] = sum(ways[i - len(p)] * weight[p] for p in pieces if text[:i].endswith(p))
    data, start, end = np.frombuffer(word, np.uint8), np.array([0]), np.array([len(word)])
    assert np.exp(lattice.spell(data, start, end)[0, 0]) == pytest.approx(ways[-1])
    counts = lattice.expected(data, start, end, np.ones((1, 1)))[:, 0]
    assert counts @ [len(p) for p in pieces] == pytest.approx(len(text))

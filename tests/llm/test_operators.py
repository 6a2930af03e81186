"""Operators on documents against brute-force versions, on small texts made up for the tests."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from petrofold.llm import contamination, language_id, licenses, near_duplicates, order_minhash, packing, page_text, repeated_passages, state_model, text_likelihood, token_files
from petrofold.llm.token_ids import encoder

DOCS = "doc_id long, text string, score string"


def _made_up(seed: int, size: int, words: str = "abcdefghijklmnop") -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(words, k=rng.randrange(2, 9))) for _ in range(size))


@pytest.fixture(scope="module")
def docs(spark):
    """Ordinary, null, empty, blank, repeated and very long texts, a null id, and a column named like an output."""
    first = _made_up(1, 200)
    rows = [(1, first), (2, first), (3, first.replace(" ", " zz ", 4)), (4, None), (5, ""), (6, " \n\t"), (7, _made_up(7, 30000)), (8, "x"), (8, "x"), (None, _made_up(9, 60)), (10, "é " * 80)]
    return spark.createDataFrame([(i, t, "kept") for i, t in rows], DOCS).repartition(3)


@pytest.fixture
def empty(spark):
    return spark.createDataFrame([], DOCS)


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("kind, name", [("word", "word_bpe_49k.json"), ("byte", "byte_bpe_50k.json")])
def test_pieces_encode_like_whole_texts(kind, name):
    rng = random.Random(11)
    common = [chr(c) for c in (*range(256), *range(0x2000, 0x2030))] + list(" '\n\t  aAsStTlLvVeErRdDmM'' ") * 6
    rare = [*common, "́", "İ", "Σ", "２", "Ⅷ", "中", "\U0001f600", "ﬁ"]
    texts = ["".join(rng.choices(signs, k=rng.randrange(12))) for signs in (common, rare) for _ in range(5000)]
    marks = [*"ab \n'é中", "  ", "<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "<|endoftext"]
    texts += ["one <|endoftext|> two", *("".join(rng.choices(marks, k=rng.randrange(9))) for _ in range(5000))]
    whole = Tokenizer.from_file(_tokenizer(name)).encode_batch(texts, add_special_tokens=False)
    assert encoder(_tokenizer(name), kind)(texts) == [np.array(e.ids, "<u2").tobytes() for e in whole]


def test_packed_pieces_join_to_the_texts_ids(docs, empty):
    from tokenizers import Tokenizer

    path = _tokenizer("word_bpe_49k.json")
    pieces = packing.pack(docs, path, length=64).toPandas().sort_values(["sequence_id", "offset"])
    places = pieces.sequence_id * 64 + pieces.offset
    assert places.iloc[0] == 0 and (places + pieces.length).tolist()[:-1] == places.tolist()[1:]
    assert (pieces.offset + pieces.length).max() <= 64
    tokenizer = Tokenizer.from_file(path)
    (row,) = docs.where("doc_id = 7").collect()
    found = b"".join(pieces[pieces.doc_id == 7].sort_values("start").ids)
    assert np.frombuffer(found, "<u2").tolist() == [*tokenizer.encode(row.text, add_special_tokens=False).ids, 1]
    assert packing.pack(empty, path).isEmpty()


def test_token_files_return_what_was_written(docs, empty):
    path = _tokenizer("byte_bpe_50k.json")
    found = token_files.token_file_round_trip(docs, path).toPandas().sort_values("start")
    assert found.start.tolist() == [0, *np.cumsum(found.n_tokens)[:-1].tolist()]
    assert len(found) == docs.count() and found.doc_id.isna().tolist() == [True] + [False] * (len(found) - 1)
    assert token_files.token_file_round_trip(empty, path).isEmpty()


@pytest.mark.parametrize("step", [1, 3, 1000])
def test_boundaries_select_equals_decode(step):
    values = np.cumsum(np.random.default_rng(step).integers(0, step, 3000))
    coded = token_files.Boundaries.encode(values)
    assert coded.decode().tolist() == values.tolist()
    assert [coded.select(i) for i in range(0, 3000, 97)] == values[::97].tolist()


def test_repeated_windows_are_removed(docs, empty):
    found = {(r.doc_id, r.n_words): r.kept for r in repeated_passages.remove_repeats(docs).collect()}
    texts = [(r.doc_id, (r.text or "").split()) for r in docs.collect()]
    size = repeated_passages.WINDOW
    seen = Counter(tuple(w[j : j + size]) for _, w in texts for j in range(len(w) - size + 1))
    for doc_id, w in texts:
        gone = {k for j in range(len(w) - size + 1) if seen[tuple(w[j : j + size])] > 1 for k in range(j, j + size)}
        assert found[doc_id, len(w)] == " ".join(x for k, x in enumerate(w) if k not in gone)
    assert repeated_passages.remove_repeats(empty).isEmpty()


def test_near_duplicates_form_groups(spark, docs, empty):
    groups = {r.doc_id: r.group_id for r in near_duplicates.near_duplicate_groups(docs).collect() if r.doc_id}
    assert groups == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: 6, 7: 7, 8: 8, 10: 10}
    kept = near_duplicates.keep_one_of_each(docs.withColumnRenamed("score", "_key"))
    assert kept.columns == ["doc_id", "text", "_key"] and kept.count() == 7
    assert near_duplicates.near_duplicate_groups(empty).isEmpty()


def test_near_duplicates_inside_a_family_of_like_texts(spark):
    rng = random.Random(5)
    frame = _made_up(60, 300).split()
    rows = []
    for pair in range(60):
        shared = rng.choices(frame, k=20)
        rows += [(2 * pair + i, " ".join(frame + shared + rng.choices(frame, k=30))) for i in range(2)]
    groups = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.group_id for r in groups} == {i: i - i % 2 for i in range(120)}


def test_leaks_tolerate_replaced_words(spark, docs, empty):
    item = _made_up(50, 30)
    changed = item.split()
    changed[9] = "other"
    rows = [(21, _made_up(51, 40) + " " + item.upper() + " end"), (22, " ".join(changed)), (23, _made_up(52, 90)), (24, None)]
    benchmark = spark.createDataFrame([(1, item), (2, _made_up(53, 25)), (3, None), (4, "a b")], "item_id long, text string")
    leaks = contamination.leaked_items(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.equal_words) for r in leaks} == {(21, 1, 30), (22, 1, 29)}
    named = docs.withColumnsRenamed({"score": "_key"})
    assert sorted(map(repr, contamination.without_leaks(named, benchmark).collect())) == sorted(map(repr, named.collect()))
    assert contamination.leaked_items(empty, benchmark).isEmpty()


def test_short_items_are_found(spark):
    items = {n: _made_up(500 + n, n).split() for n in range(1, 14)}
    rows, expected = [], set()
    for n, item in items.items():
        for at in (None, *range(n)):
            words = [w if i != at else "other" for i, w in enumerate(item)]
            rows.append((len(rows), " ".join(["before", *words, "after"])))
            if at is None or n >= contamination.TOLERANT_WORDS and n <= contamination.LEAKED_WORDS:
                expected.add((len(rows) - 1, n, n - (at is not None)))
    benchmark = spark.createDataFrame([(n, " ".join(item)) for n, item in items.items()], "item_id long, text string")
    found = {tuple(r) for r in contamination.leaked_items(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).select("doc_id", "item_id", "equal_words").collect()}
    assert {x for x in found if x[1] < 13} == {x for x in expected if x[1] < 13} and (max(i for i, n, _ in expected if n == 13), 13, 13) in found


def test_fingerprints_follow_edits(spark):
    text = _made_up(3, 300)
    half = text[: len(text) // 2] + _made_up(4, 150)
    pairs = [(text, text), (text, half), (text, _made_up(5, 300)), (None, ""), ("a", "b")]
    rows = spark.createDataFrame(pairs, "a string, b string").withColumns({"fa": order_minhash.fingerprint("a"), "fb": order_minhash.fingerprint("b")})
    same, edited, other, none, short = (r[0] for r in rows.select(order_minhash.likeness("fa", "fb")).collect())
    assert (same, none, short) == (1.0, 1.0, 0.0) and 0.3 < edited < 0.8 and other < 0.2


def _plain_fingerprint(text: str) -> str:
    """The fingerprint by plain loops: every k-mer numbered, the two smallest of each bin hashed in text order."""

    def hashed(*values: bytes) -> int:
        seed = 42
        for value in values:
            seed = xxhash.xxh64_intdigest(value, seed)
        return seed - (seed >> 63 << 64)

    def long(value: int) -> bytes:
        return value.to_bytes(8, "little", signed=True)

    tokens = [t.encode() for t in re.findall(r"\S{1,8}", text, re.ASCII)]
    seen, bins = Counter(), {}
    for place in range(len(tokens)):
        kmer = hashed(*tokens[place : place + 2]) >> 28
        value = hashed(long(kmer), seen[kmer].to_bytes(4, "little")) >> 28
        seen[kmer] += 1
        bins.setdefault((value >> 30) + order_minhash.BINS // 2, []).append((value, place))
    parts = ["-" * 8] * order_minhash.BINS
    for i, values in bins.items():
        kept = sorted(sorted(values)[:2], key=lambda x: x[1])
        parts[i] = f"{hashed(*(long(value) for value, _ in kept)) & 0xFFFFFFFF:08x}"
    return "".join(parts)


def test_fingerprints_equal_plain_ones(docs):
    rows = docs.select("text", order_minhash.fingerprint("text").alias("found")).collect()
    assert [r.found for r in rows] == [_plain_fingerprint(r.text or "") for r in rows]


def test_next_text_wraps_around(docs, empty):
    rows = order_minhash.with_next(docs).collect()
    texts = sorted((-1 if r.doc_id is None else r.doc_id, r.text or "") for r in docs.collect())
    following = {a: b[1] for a, b in zip(texts, texts[1:] + texts[:1])}
    assert len(rows) == len(texts)
    assert all(r.next_text in (following[-1 if r.doc_id is None else r.doc_id, r.text], r.text) for r in rows)
    assert order_minhash.with_next(empty).isEmpty()


def test_licenses(spark, docs, empty):
    rows = [(1, "x Released under the MIT License."), (2, "MIT license, mit-license"), (3, "Licensed under the Apache License, Version 2.0."), (4, "license mit")]
    found = {r.doc_id: (r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: (1, 4, 4, "mit", "mit"), 2: (2, 0, 2, "mit", "mit"), 3: (1, 3, 3, "apache", "apache,apache-2.0"), 4: (0, None, None, "", "")}
    assert {r.labels for r in licenses.scan_licenses(docs).collect()} == {""}
    assert licenses.scan_licenses(empty).isEmpty()


def test_languages_of_mixed_texts(spark, docs, empty):
    left, right = "abcdefg", "tuvwxyz"
    labelled = [(_made_up(i, 60, words), lang) for i in range(20) for words, lang in ((left, "aa"), (right, "zz"))]
    model = language_id.learn_languages(spark.createDataFrame(labelled, "text string, lang string"))
    rows = [(1, _made_up(90, 50, left)), (2, _made_up(91, 60, right) + " " + _made_up(92, 30, left)), (3, "12 34"), (4, None)]
    found = {r.doc_id: (r.lang_pred, r.langs) for r in language_id.identify(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()}
    assert found == {1: ("aa", ["aa"]), 2: ("zz", ["zz", "aa"]), 3: ("und", []), 4: ("und", [])}
    assert language_id.identify(docs, model, carry=True).select("row.*").columns == docs.columns
    nothing = language_id.learn_languages(spark.createDataFrame([], "text string, lang string"))
    assert {r.lang_pred for r in language_id.identify(docs, nothing).collect()} == {"und"}


def test_mixtures_of_any_number_of_languages():
    words = np.repeat(np.eye(6, dtype=np.float32) + np.float32(1e-9), 30, axis=0).clip(max=1)
    share, size = language_id.mixtures(np.vstack([words, words[:150], words[:30]]), np.array([0, 180, 330]))
    assert size.tolist() == [6, 5, 1]
    assert np.allclose(share, [[1 / 6] * 6, [1 / 5] * 5 + [0], [1] + [0] * 5], atol=1e-3)


def test_documents_without_language_labels_are_kept(spark, docs):
    unlabelled = docs.selectExpr("*", "cast(null as string) as lang")
    kept = corpus_pipeline.known_language(spark, unlabelled, "")
    assert kept.columns == unlabelled.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 2, 3, 7, 8, 8, 10]


def test_chain_likelihood_and_counts_equal_enumeration():
    rng = np.random.default_rng(0)
    chain = state_model.from_counts(state_model.Chain(rng.random(3), rng.random((3, 3)), rng.random((5, 3))))
    codes, first = rng.integers(0, 5, 83), np.array([0, 1, 40, 83])
    expected = []
    for a, b in zip(first, first[1:]):
        now = chain.start
        for code in codes[a:b]:
            now = (now @ chain.move) * chain.emit[code]
        expected.append(math.log(now.sum()))
    assert np.allclose(state_model.likelihood(chain, codes, first), expected)
    counts = state_model.expected_counts(chain, codes, first)
    assert np.isclose(counts.start.sum(), 3) and np.isclose(counts.move.sum(), 83)
    assert np.allclose(counts.emit.sum(1), np.bincount(codes, minlength=5))
    assert state_model.likelihood(state_model.from_counts(counts), codes, first).sum() > sum(expected) - 1


def test_text_likelihoods(docs, empty):
    scored = text_likelihood.score_texts(docs.selectExpr("*", "coalesce(doc_id, 0) != 8 as learn")).toPandas()
    assert len(scored) == docs.count() and np.isfinite(scored.score).all()
    x = scored[scored.doc_id == 8].iloc[0]
    assert (x.n_tokens, x.n_known, x.learn) == (2, 1, False)
    assert text_likelihood.score_texts(empty.selectExpr("*", "true as learn")).isEmpty()


def test_page_text(spark):
    rubbish = '<nav><a href="/">Home page</a></nav><div class="cookie-notice">We use cookies here.</div>'
    body = "<h1>A &amp; B</h1><p>First  <b>bold</b>\n line, long enough to read.<p>Second<br>one.<section id=comments><p>Nice!</p></section>"
    pages = [(i, "u", f"<html><head><title>T</title></head><body>{rubbish}<article>{body}</article><footer>Footer {i}</footer><script>1<2</script></body>") for i in range(20)]
    found = page_text.extract_pages(spark.createDataFrame([*pages, (98, None, ""), (99, "u", None)], "page_id long, url string, html string")).collect()
    texts = {r.page_id: r.text for r in found}
    assert texts.pop(98) == texts.pop(99) == ""
    assert set(texts.values()) == {"A & B\nFirst bold line, long enough to read.\nSecond one."}


@pytest.mark.parametrize(
    "page, texts",
    [
        ("<html><head><title>T</title><meta charset=utf-8><style>p {}</style><body><p>One<p>Two", ["One", "Two"]),
        ("<head><script>1<2</script><link href=x><p>One</p><header>Two</header>", ["One", "Two"]),
        ("<p title=it's>One</p><p>it's two</p>", ["One", "it's two"]),
        ('<p><a href="x"">One</a> and <b title="a>b">two</b>', ["One and two"]),
        ("<p>1 < 2 <b", ["1 < 2"]),
        ("<p>One<!-- no <b> no", ["One"]),
        ("<p>One<script>x = '<b>'; no", ["One"]),
        ("<p>One<b>" + "<i>" * 30000 + "</u>" * 30000 + "two</b><div>Three</div>" + "<a " * 30000, ["Onetwo", "Three"]),
        ('<p>One</p><svg title="a>b"/><p>Two</p><svg><path/></svg><p>Three</p>', ["One", "Two", "Three"]),
        ("<p>One <svg><g><text>no</text></g></p><p>Two</p><svg><foreignObject><p>no</p></foreignObject><a>no</a></svg>", ["One", "Two"]),
    ],
)
def test_missing_end_tags_hide_no_text(page, texts):
    assert [text for _, text, _ in page_text.parse(page)[1]] == texts

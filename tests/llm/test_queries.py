"""Digest columns of the document queries against plain computations over a small table of made-up texts."""

from __future__ import annotations

import os
import random
import re
import zlib
from itertools import combinations

import numpy as np
import pytest
from tokenizers import Tokenizer

from petrofold.llm import licenses, queries

UPPER_TO_LOWER = str.maketrans(licenses.UPPER, licenses.LOWER)


def _texts() -> list[str | None]:
    rng = random.Random(17)
    vocabulary = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(400)]
    texts: list[str | None] = [None, "", " \n", "MIT license", "the mit  License; apache-license mit", "É general PUBLIC license ÀÉ", "license mit", "one <|endoftext|> two"]
    for _ in range(12):
        base = rng.choices(vocabulary, k=150)
        texts += [" ".join(base)] * 2
        # One replaced word changes five shingles of 146; eight spread ones change forty.
        for places in ([70], range(8, 150, 18)):
            texts.append(" ".join("other" if i in places else w for i, w in enumerate(base)))
    return texts


@pytest.fixture(scope="module")
def table(spark, tmp_path_factory):
    """The folder of a table ``documents`` with a column named like an inner one, and its texts by doc_id."""
    folder = str(tmp_path_factory.mktemp("documents"))
    texts = dict(enumerate(_texts(), 1))
    rows = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, _key string")
    rows.repartition(3).write.parquet(os.path.join(folder, "documents.parquet"))
    return folder, texts


def test_groups_equal_those_of_all_pairs(spark, table):
    folder, texts = table
    words = {i: (t or "").split() for i, t in texts.items()}
    shingles = {i: {tuple(w[j : j + 5]) for j in range(max(len(w) - 4, min(len(w), 1)))} for i, w in words.items()}
    group = {i: i for i in texts}
    for a, b in combinations(texts, 2):
        both = len(shingles[a] | shingles[b])
        alike = len(shingles[a] & shingles[b]) / both if both else float((texts[a] or "") == (texts[b] or ""))
        assert alike < 0.7 or alike > 0.85
        if alike > 0.85:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    found = {r.doc_id: (r.group_id, r.group_size) for r in queries.duplicate_groups(spark, folder).collect()}
    sizes = list(group.values())
    assert found == {i: (g, sizes.count(g)) for i, g in group.items()}


def test_licence_phrases_equal_a_plain_search(spark, table):
    folder, texts = table
    expected = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(UPPER_TO_LOWER))
        places = sorted((at, label) for phrase, label in licenses.PHRASES.items() for at in range(len(words)) if words[at : at + len(phrase.split())] == phrase.split())
        ends = (places[0][0], places[-1][0]) if places else (None, None)
        expected[i] = (len(words), len(places), *ends, ",".join(sorted({label for _, label in places})))
    found = queries.document_licenses(spark, folder).collect()
    assert {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in found} == expected


def _encoded(name: str, texts: dict, end: int) -> dict[int, list[int]]:
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, end] for i, t in texts.items()}


def _checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_token_files_hold_the_ids_of_whole_texts(spark, table):
    folder, texts = table
    expected, start = {}, 0
    for i, ids in _encoded("byte_bpe_50k.json", texts, 2).items():
        expected[i] = (start, len(ids), _checksum(ids))
        start += len(ids)
    found = queries.token_file_documents(spark, folder).collect()
    assert {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in found} == expected


def test_packed_pieces_cover_every_id_once(spark, table):
    folder, texts = table
    ids = _encoded("word_bpe_49k.json", texts, 1)
    pieces = queries.packed_sequences(spark, folder).orderBy("doc_id", "start").collect()
    reached = dict.fromkeys(ids, 0)
    for p in pieces:
        assert p.start == reached[p.doc_id] and p.doc_tokens == len(ids[p.doc_id])
        assert p.ids_crc32 == _checksum(ids[p.doc_id][p.start : p.start + p.length])
        reached[p.doc_id] += p.length
    assert reached == {i: len(x) for i, x in ids.items()}
    filled = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled.get(p.sequence_id, 0)
        filled[p.sequence_id] = p.offset + p.length
    assert max(filled.values()) <= 2048


def test_languages_of_documents_not_learned_from(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    labels = {r.doc_id: r.lang for r in spark.read.parquet(os.path.join(folder, "documents.parquet")).where("lang is not null and text rlike '[a-z]'").collect()}
    found = [r for r in queries.document_languages(spark, folder).collect() if r.held_out and r.doc_id in labels]
    right = sum(r.lang_pred == labels[r.doc_id] for r in found)
    assert len(found) > 100 and right >= 0.95 * len(found), (right, len(found))

"""Languages of texts, each text taken as a mixture of languages.

A language is a table of byte 4-gram frequencies learned from labelled
texts. The 4-grams of a word, with a blank on both sides, give the word's
likelihood under each language. Expectation-maximisation then estimates in
what proportions the languages produced the text's words. It is repeated for
the most likely language, the two most likely ones and so on, and the set with
the best likelihood, less a penalty for each further language, is kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from petrofold.llm.blocks import mix, text_blocks, words

GRAM_BITS = 16
EM_STEPS = 8
UNKNOWN = "und"


class LanguageModel(NamedTuple):
    """Sorted language names and log10 frequencies of 4-grams (a row for each bucket, a column for each language)."""

    names: list[str]
    grams: np.ndarray


def _grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all words' 4-grams, the first gram of each word, and the first word of each text."""
    found = words(column)
    size = found.end - found.start + 2
    first = np.cumsum(size) - size
    text = np.full(size.sum() + 3, 32, np.uint32)
    ink = np.ones(size.sum(), bool)
    ink[first] = ink[first + size - 1] = False
    inside = np.zeros(len(found.data) + 1, np.int8)
    inside[found.start] += 1
    np.subtract.at(inside, found.end, 1)
    text[3:][ink] = found.data[np.cumsum(inside[:-1], dtype=np.int8) > 0]
    code = text[3:] | text[2:-1] << 8 | text[1:-2] << 16 | text[:-3] << 24
    return (mix(code.astype(np.uint64)) >> np.uint64(64 - GRAM_BITS)).astype(np.int64), first, found.first


def learn_languages(labelled: DataFrame) -> LanguageModel:
    """Count 4-grams of all texts (columns text, lang) for each language; rows without text or lang are left out.

    The counts sent to the driver are at most ``2 ** GRAM_BITS`` for each language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for block in text_blocks(batches):
            names = block.column("lang").dictionary_encode()
            grams, first, texts = _grams(block.column("text"))
            kinds = names.indices.to_numpy()[np.repeat(np.arange(len(block)), np.diff(texts))]
            kinds = np.repeat(kinds, np.diff(np.append(first, len(grams))))
            for i, name in enumerate(names.dictionary.to_pylist()):
                totals[name] = totals.get(name, 0) + np.bincount(grams[kinds == i], minlength=1 << GRAM_BITS)
        for name, total in totals.items():
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(seen), pa.string()), pa.array(seen), pa.array(total[seen])], ["lang", "gram", "n"])

    known = labelled.select("text", "lang").where("text is not null and lang is not null")
    counted = known.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    names = sorted(counted["lang"].unique())
    table = np.full((1 << GRAM_BITS, len(names)), 0.1)
    table[counted["gram"].to_numpy(), [names.index(x) for x in counted["lang"]]] += counted["n"].to_numpy()
    return LanguageModel(names, np.log(table / table.sum(0)).astype(np.float32))


def _fit(likely: np.ndarray, text: np.ndarray, first: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Proportions of the allowed languages in each text, and the mixture's log likelihood."""
    share = allowed / allowed.sum(1, keepdims=True)
    for _ in range(EM_STEPS):
        part = likely * share[text]
        part /= part.sum(1, keepdims=True)
        share = np.add.reduceat(part, first, axis=0)
        share /= share.sum(1, keepdims=True)
    return share, np.add.reduceat(np.log((likely * share[text]).sum(1)), first)


def mixtures(likely: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Languages' shares in each text (0 outside the chosen set) and the size of that set.

    ``likely`` has a row for each word and a column for each language, with
    the row's largest value 1; ``first`` has each text's first word, and no
    text is without words.
    """
    count = np.diff(np.append(first, len(likely)))
    text = np.repeat(np.arange(len(first)), count)
    share, _ = _fit(likely, text, first, np.ones((len(first), likely.shape[1]), likely.dtype))
    rank = np.argsort(np.argsort(-share, axis=1, kind="stable"), axis=1)
    best, value, chosen = share, np.full(len(first), -np.inf), np.zeros(len(first), int)
    for size in range(1, likely.shape[1] + 1):
        # A set grows while that improves the penalised likelihood. No mixture's log likelihood is above 0,
        # so some texts cannot gain from this size.
        may_gain = (chosen == size - 1) & (-size * np.log(count + 1) > value)
        at, words_of = np.flatnonzero(may_gain), count[may_gain]
        if not len(at):
            break
        share, fit = _fit(likely[may_gain[text]], np.repeat(np.arange(len(at)), words_of), np.cumsum(words_of) - words_of, (rank[at] < size).astype(likely.dtype))
        fit -= size * np.log(words_of + 1)
        better = fit > value[at]
        at = at[better]
        best[at], value[at], chosen[at] = share[better], fit[better], size
    return best, chosen


def identify(docs: DataFrame, model: LanguageModel, carry: bool = False) -> DataFrame:
    """The languages of every text: doc_id, lang_pred, score (that language's share) and langs (the set, largest first).

    A null text, and one without a letter, has lang_pred ``und``, score 0 and
    no langs; so has every text if no language was learned. Equal shares go to
    the first name in alphabetical order. With ``carry``, the column ``row``
    holds each document's whole row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, table = shared.value
        for block in text_blocks(batches):
            grams, first, texts = _grams(block.column("text"))
            found, score, langs = np.full(len(block), UNKNOWN, object), np.zeros(len(block)), [[] for _ in range(len(block))]
            has = np.flatnonzero((np.diff(texts) > 0) & block.column("letters").to_numpy(zero_copy_only=False))
            keep = np.isin(np.repeat(np.arange(len(block)), np.diff(texts)), has)
            if names and len(has):
                likely = np.add.reduceat(table[grams], first, axis=0)[keep]
                likely = np.exp(np.maximum(likely - likely.max(1, keepdims=True), -60))
                count = np.diff(texts)[has]
                share, size = mixtures(likely, np.cumsum(count) - count)
                order = np.argsort(-share, axis=1, kind="stable")
                found[has] = np.array(names, object)[order[:, 0]]
                score[has] = share.max(1)
                for i, row, n in zip(has.tolist(), order.tolist(), size.tolist()):
                    langs[i] = [names[x] for x in row[:n]]
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id").cast(pa.int64()), pa.array(found, pa.string()), pa.array(np.minimum(score, 1.0)), pa.array(langs, pa.list_(pa.string())), *(block.column(c) for c in carried)],
                ["doc_id", "lang_pred", "score", "langs", *carried],
            )

    carried = ["row"] if carry else []
    rows = docs.select("doc_id", "text", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters"), *[F.struct("*").alias(c) for c in carried])
    schema = StructType.fromDDL("doc_id long, lang_pred string, score double, langs array<string>")
    return rows.mapInArrow(predict, StructType(schema.fields + [rows.schema[c] for c in carried]))

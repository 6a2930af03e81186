"""Order MinHash: text fingerprints whose likeness follows the edit distance.

A text is cut into tokens (words, long ones in parts); two neighbouring
tokens make a k-mer. Each k-mer is hashed with the number of its occurrence,
so a repeated k-mer counts as often as it stands in the text. The hashes fall
into ``BINS`` bins. Of each bin the two smallest are kept, put back into text
order and hashed to one value: it stays the same only if both k-mers are kept
by an edit, and in the same order.

Everything is one projection of array functions over a row; nothing is
exploded or shuffled. Hashes and places share 64-bit numbers (hash above,
place below), so sorting is a sort of plain numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BINS = 64
TOKEN = r"\S{1,8}"
_PLACE_BITS = 28

_HALF = f"shiftright(%s, {_PLACE_BITS})"
_PLACE = (1 << _PLACE_BITS) - 1
_BIN = 64 - (BINS.bit_length() - 1)


def _let(name: str, value: str, body: str) -> str:
    """SQL that computes ``value`` once and uses it as ``name`` in ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _pack(hashed: str, place: str) -> str:
    return f"(shiftleft({_HALF % hashed}, {_PLACE_BITS}) | {place})"


def _run_starts(sorted_numbers: str, shift: int) -> str:
    """SQL for the places in a sorted array where the bits above ``shift`` change."""
    s = sorted_numbers
    return f"filter(transform({s}, (x, i) -> if(i = 0 or shiftright(x, {shift}) != shiftright({s}[i - 1], {shift}), i, -1)), i -> i >= 0)"


def fingerprint(text: str) -> Column:
    """The fingerprint of column ``text``: eight hex digits for each bin, eight dashes for an empty one.

    Null and empty texts, and those of white space only, have empty bins only.
    """
    tokens = f"regexp_extract_all(coalesce({text}, ''), r'({TOKEN})')"
    kmers = f"sort_array(transform(t, (w, i) -> {_pack('xxhash64(w, get(t, i + 1))', 'i')}))"
    # Places of one k-mer lie together in text order: their rank is the occurrence number.
    run = "slice(s, a + 1, coalesce(get(starts, r + 1), size(s)) - a)"
    numbered = f"flatten(transform(starts, (a, r) -> transform({run}, (x, n) -> {_pack(f'xxhash64({_HALF % "x"}, n)', f'(x & {_PLACE})')})))"
    smallest = f"transform({_run_starts('s', _BIN)}, i -> struct(s[i] as a, if(shiftright(get(s, i + 1), {_BIN}) = shiftright(s[i], {_BIN}), get(s, i + 1), null) as b))"
    in_order = f"if((p.a & {_PLACE}) < (p.b & {_PLACE}), xxhash64({_HALF % 'p.a'}, {_HALF % 'p.b'}), xxhash64({_HALF % 'p.b'}, {_HALF % 'p.a'}))"
    gap = f"repeat('--------', cast(shiftright(p.a, {_BIN}) - coalesce(shiftright(get(pairs, i - 1).a, {_BIN}), {-BINS // 2 - 1}) - 1 as int))"
    digits = f"concat({gap}, lpad(lower(hex({in_order} & 4294967295)), 8, '0'))"
    joined = f"rpad(array_join(transform(pairs, (p, i) -> {digits}), ''), {8 * BINS}, '-')"
    bins = _let("s", f"sort_array({_let('starts', _run_starts('s', _PLACE_BITS), numbered)})", _let("pairs", smallest, joined))
    return F.expr(_let("t", tokens, _let("s", kmers, bins)))


def likeness(a: str, b: str) -> Column:
    """The share of text (0 to 1) that two texts have in common, estimated from their fingerprints.

    A bin agrees if both of its k-mers do, so the share of agreeing bins is
    about the square of the k-mers' Jaccard similarity J; the common share of
    two equally long texts is 2J / (1 + J). Two empty texts are alike.
    """
    part = "substr({}, 8 * i + 1, 8)"
    used = f"filter(sequence(0, {BINS - 1}), i -> {part.format(a)} != '--------' or {part.format(b)} != '--------')"
    shared = _let("u", used, f"if(size(u) = 0, 1, sqrt(size(filter(u, i -> {part.format(a)} = {part.format(b)})) / size(u)))")
    return F.expr(f"if({a} = {b}, 1D, {_let('j', shared, '2 * j / (1 + j)')})")


def with_next(docs: DataFrame) -> DataFrame:
    """Every text with its fingerprint, and the text that follows it (next_text) with its own (next_fingerprint).

    The order is ascending by doc_id, then text; the first follows the last.

    Null doc_ids come first. The rows are dealt by ranges of doc_id, whose
    bounds are quantiles, so texts move once and no range grows with the
    table; the first text of each range is joined to the end of the one before.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("key"))
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = rows.select(F.percentile_approx("key", [i / parts for i in range(1, parts)], 10 * parts)).first()[0] or []
    bounds = sorted(set(bounds))
    step = max(1, int(len(bounds) ** 0.5))
    blocks = ", ".join(f"array({', '.join(f'{b}L' if b > -(2**63) else '-9223372036854775807L - 1' for b in bounds[i : i + step])})" for i in range(0, len(bounds), step))
    # Whole blocks of bounds below the key, then the bounds below it in the next block.
    found = _let("full", f"size(filter(array({blocks}), b -> element_at(b, -1) < key))", f"full * {step} + size(filter(coalesce(get(array({blocks}), full), array()), b -> b < key))") if bounds else "0"
    rows = rows.withColumn("range", F.expr(found))
    printed = rows.withColumn("fingerprint", fingerprint("text"))
    heads = rows.groupBy("range").agg(F.min("key").alias("key"))
    before = Window.orderBy("range")
    heads = heads.select("key", F.coalesce(F.lag("range").over(before), F.max("range").over(Window.partitionBy())).alias("before"))
    first = rows.select("key", "text").join(heads, "key").groupBy(F.col("before").alias("range")).agg(F.min("text").alias("head"))
    first = first.withColumn("head_fingerprint", fingerprint("head"))
    order = Window.partitionBy("range").orderBy("key", "text")
    return (
        printed.withColumns({"next_text": F.lead("text").over(order), "next_fingerprint": F.lead("fingerprint").over(order)})
        .join(first, "range")
        .select("doc_id", "text", "fingerprint", F.coalesce("next_text", "head").alias("next_text"), F.coalesce("next_fingerprint", "head_fingerprint").alias("next_fingerprint"))
    )

"""Benchmark decontamination with SimHash windows, in DataFrame functions only.

A benchmark item is looked for in windows of its own size in words. Each
window gets two independent SimHash fingerprints, and fingerprints of equal
window size meet when they agree in one of 14 blocks of four bits; by the
pigeonhole principle this finds every pair that differs in up to 13 of the 56
bits of either fingerprint. What remains is verified exactly by the similarity
of the five-word shingles, weighted by how often each occurs.

Only windows that begin with a shingle of the benchmark are fingerprinted: a
window that shares shingles with an item can be moved to the first of them and
still holds all the others. A start is passed over where the word before it
belongs to the same place of every item with that shingle, as the window then
reaches further back into the item. Shingles that an item repeats, or begins
with, always start a window.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm.storage import drop_listed, maybe_in, stored

SHINGLE = 5
#: Longer items are looked for by stretches of this size, so that word counts fit in a byte.
MAX_WORDS = 200
RADIUS = 13
#: Independent fingerprints of a window; it is enough that one of the two is near.
PRINTS = 2
_LANES = 8
_ONES = 0x01010101010101  # lowest bit of each of seven bytes
_NIBBLES = 0x11111111111111  # lowest bit of each of 14 blocks


def words_of(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def shingles_of(words: Column) -> Column:
    """Hash of the five words from each position on."""
    hashes = F.transform(F.sequence(F.lit(0), F.size(words) - SHINGLE),
                         lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(SHINGLE))))
    return F.when(F.size(words) >= SHINGLE, hashes).otherwise(F.array().cast("array<bigint>"))


def _with(value: Column, result: Callable[[Column], Column]) -> Column:
    """``result(value)`` with the value computed once, wherever Spark moves the expression."""
    return F.get(F.transform(F.array(value), result), F.lit(0))


def weighted_similarity(a: Column, b: Column) -> Column:
    """Shared over total shingles; one that occurs n times counts n times."""
    def count(shingles: Column, s: Column) -> Column:
        return F.size(F.filter(shingles, lambda x: x == s))

    shared = F.aggregate(F.array_intersect(a, b), F.lit(0), lambda n, s: n + F.least(count(a, s), count(b, s)))
    return shared / (F.size(a) + F.size(b) - shared)


def _counts(word: Column) -> list[Column]:
    """For each fingerprint, the 56 low bits of a hash of the word, spread over the bytes of 8 numbers."""
    return [F.shiftrightunsigned(F.xxhash64(word, F.lit(p)), k).bitwiseAND(F.lit(_ONES))
            for p in range(PRINTS) for k in range(_LANES)]


def _fingerprint(sums: list[Column], size: Column) -> Column:
    """One bit per byte: set where the count is over half of ``size``."""
    lift = (F.lit(127) - F.floor(size / 2)) * F.lit(_ONES)
    bits = [F.shiftleft(F.shiftright(s + lift, 7).bitwiseAND(F.lit(_ONES)), k) for k, s in enumerate(sums)]
    return reduce(Column.bitwiseOR, bits)


def _running_prints(frame: DataFrame, keys: list[str], words: str) -> DataFrame:
    """``keys, size, prints`` for the first ``size`` words, for every size."""
    far = Window.partitionBy(*keys).orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    exploded = frame.select(*keys, F.posexplode(words).alias("at", "word"))
    spread = exploded.select(*keys, "at", *(c.alias(f"n{k}") for k, c in enumerate(_counts(F.col("word")))))
    summed = spread.select(*keys, (F.col("at") + 1).alias("size"),
                           *(F.sum(f"n{k}").over(far).alias(f"n{k}") for k in range(PRINTS * _LANES)))
    sums = [[F.col(f"n{p * _LANES + k}") for k in range(_LANES)] for p in range(PRINTS)]
    return summed.select(*keys, "size", F.array(*(_fingerprint(s, F.col("size")) for s in sums)).alias("prints"))


def _blocks(frame: DataFrame) -> DataFrame:
    """A row for each block of each fingerprint."""
    blocks = F.transform(F.sequence(F.lit(0), F.lit(13)),
                         lambda b: F.struct(b.alias("block"), F.col("print").bitwiseAND(
                             F.lit(15) * F.pow(F.lit(16), b).cast("long")).alias("bits")))
    each = frame.select("*", F.posexplode("prints").alias("which", "print"))
    return each.select("*", F.inline(blocks))


def _first_equal_block(a: str, b: str) -> Column:
    """Number of the lowest block in which two fingerprints agree."""
    differ = F.col(a).bitwiseXOR(F.col(b))
    folded = reduce(Column.bitwiseOR, [F.shiftrightunsigned(differ, k) for k in range(4)])
    equal = F.bitwise_not(folded).bitwiseAND(F.lit(_NIBBLES))
    return (F.bit_count(equal.bitwiseAND(-equal) - 1) / 4).cast("int")


def _pieces(benchmark: DataFrame, item_col: str, text_col: str) -> DataFrame:
    """Items of up to ``MAX_WORDS`` words whole, longer ones as stretches of just that
    size, each half over the next; the last one ends with the item."""
    items = benchmark.select(F.col(item_col).alias("item_id"), words_of(F.col(text_col)).alias("words"))
    items = items.where(F.size("words") >= SHINGLE).distinct()
    last = F.greatest(F.size("words") - MAX_WORDS, F.lit(0))
    starts = F.array_distinct(F.transform(F.sequence(F.lit(0), last + MAX_WORDS // 2 - 1, F.lit(MAX_WORDS // 2)),
                                          lambda i: F.least(i, last)))
    pieces = items.select("item_id", "words", F.explode(starts).alias("start")).select(
        "item_id", "start", F.slice("words", F.col("start") + 1, F.lit(MAX_WORDS)).alias("words"))
    return pieces.select("item_id", F.xxhash64("item_id", "start", "words").alias("piece"), "words",
                         shingles_of(F.col("words")).alias("shingles"))


def _known_shingles(pieces: DataFrame) -> DataFrame:
    """``shingle, before``: the shingle that comes before it wherever it stands.

    ``before`` is NULL if there are several, or a piece begins with the shingle or repeats it."""
    places = (pieces.select("piece", "shingles", F.posexplode("shingles").alias("at", "shingle"))
              .select("piece", "shingle", F.get("shingles", F.col("at") - 1).alias("before")))
    once = places.groupBy("piece", "shingle").agg(F.when(F.count(F.lit(1)) == 1, F.first("before")).alias("before"))
    same = (F.count("before") == F.count(F.lit(1))) & (F.min("before") == F.max("before"))
    return once.groupBy("shingle").agg(F.when(same, F.min("before")).alias("before"))


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8, id_col: str = "doc_id",
                      text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Benchmark items found in documents.

    Words are compared in lower case without punctuation. An item is found by
    its words, or by 200 of them in a row if it has more: stretches of 200 words,
    each beginning 100 after the last, are looked for like items. Items and
    documents of fewer than five words have no shingle and match nothing, as do
    NULL texts. Repeated rows of either table give one match. NULL ids match
    like others. Other columns are ignored.

    Returns ``doc_id, doc_key`` (hash of the text), ``item_id``, ``position``
    (words before the first match) and ``similarity`` (of the best one).
    """
    pieces = stored(_pieces(benchmark, item_col, item_text_col))
    known = stored(_known_shingles(pieces))  # its size on disk tells Spark whether to broadcast it
    longest = pieces.agg(F.max(F.size("words"))).first()[0] or SHINGLE

    texts = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("doc_key"),
                        F.xxhash64(id_col, text_col).alias("doc"), F.col(text_col).alias("text"))
    hashes = (texts.select("doc", words_of(F.col("text")).alias("words"))
              .select("doc", shingles_of(F.col("words")).alias("hashes")))
    # The outer forms keep Spark from testing each array for rows first, which would split the text again per word.
    seeds = (hashes.select("doc", F.posexplode_outer("hashes").alias("position", "shingle"))
             .join(known, "shingle").distinct())
    in_text = Window.partitionBy("doc").orderBy("position")
    goes_on = (F.lag("position").over(in_text) == F.col("position") - 1) & (F.lag("shingle").over(in_text) == F.col("before"))
    begins = stored(seeds.withColumn("goes_on", F.coalesce(goes_on, F.lit(False))).where("not goes_on")
                    .groupBy("doc").agg(F.collect_list("position").alias("positions")))
    starts = (maybe_in(texts, begins).where("maybe").join(begins, "doc")
              .select("doc_id", "doc_key", "positions", words_of(F.col("text")).alias("words"))
              .select("doc_id", "doc_key", F.explode_outer(F.transform("positions", lambda p: F.struct(
                  p.alias("position"), F.slice("words", p + 1, longest).alias("words")))).alias("start"))
              .select("doc_id", "doc_key", "start.*"))
    # Equal stretches of text are compared once, however many documents share them.
    starts = stored(starts.withColumn("stretch", F.xxhash64("words")))
    stretches = starts.groupBy("stretch").agg(F.first("words").alias("words")).withColumn("total", F.size("words"))
    # Where the text ends, the last window stands for those of larger items too.
    largest = F.least(F.lit(longest), F.floor((F.col("total") - SHINGLE + 1) / threshold) + SHINGLE - 1).cast("int")
    sizes = F.sequence("size", F.when(F.col("size") == F.col("total"), F.greatest("size", largest)).otherwise(F.col("size")))
    prints = _running_prints(stretches, ["stretch", "total"], "words").select(
        "stretch", "prints", F.explode(sizes).alias("size"))

    item_prints = stored(_running_prints(pieces, ["piece"], "words").join(
        pieces.select("piece", F.size("words").alias("size")), ["piece", "size"]))
    item_blocks = _blocks(item_prints).withColumnsRenamed({"print": "item_print", "prints": "item_prints"})
    first_near = F.bit_count(F.get("prints", F.lit(0)).bitwiseXOR(F.get("item_prints", F.lit(0)))) <= RADIUS
    near = (_blocks(prints.join(F.broadcast(item_prints.select("size").distinct()), "size"))  # 200 sizes at most
            .join(item_blocks, ["size", "which", "block", "bits"])
            .where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
            .where(_first_equal_block("print", "item_print") == F.col("block"))
            .where((F.col("which") == 0) | ~first_near)  # each pair once
            .select("stretch", "piece", "size"))
    similarity = _with(F.slice("words", F.lit(1), F.col("size")), lambda window: _with(
        shingles_of(window), lambda there: weighted_similarity(there, F.col("shingles"))))
    found = (near.join(stretches, "stretch").join(pieces.select("piece", "item_id", "shingles"), "piece")
             .select("stretch", "item_id", similarity.alias("similarity"))
             .where(F.col("similarity") >= threshold)
             .groupBy("stretch", "item_id").agg(F.max("similarity").alias("similarity")))
    return (starts.select("doc_id", "doc_key", "position", "stretch").join(found, "stretch")
            .groupBy("doc_id", "doc_key", "item_id")
            .agg(F.min("position").alias("position"), F.max("similarity").alias("similarity")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    found = benchmark_matches(docs, benchmark, threshold, id_col, text_col)
    listed = stored(found.select(F.xxhash64("doc_id", "doc_key").alias("doc")))
    return drop_listed(docs, F.xxhash64(F.col(id_col), F.xxhash64(text_col)), listed)

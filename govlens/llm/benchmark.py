"""Documents that hold passages of benchmark items, found by winnowed word n-grams."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.graph import stored
from .rows import let, packed, row_ref

#: Words that must stand together to count as benchmark text; a shorter item counts as a whole.
WINDOW = 13
#: A document is contaminated if at least one word in this many lies in benchmark text.
SHARE = 20

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_BREAKS = "".join(chr(c) for c in range(128) if not chr(c).isalnum())
#: A gram's place takes the low bits of a fingerprint, its hash the rest.
_PLACE_BITS = 28


def words(text: Column) -> Column:
    """The words of a text: runs of a-z, 0-9 and non-ASCII characters, with A-Z as a-z."""
    spaced = F.translate(text, _UPPER + _BREAKS, _UPPER.lower() + " " * len(_BREAKS))
    return F.coalesce(F.array_remove(F.split(spaced, " "), ""), F.array().cast("array<string>"))


def _over_runs(values: Column, width: int, merge: Callable[[Column, Column], Column]) -> Column:
    """``merge`` over each run of ``width`` values, by doubling: runs of 1, 2, 4, ... values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = _shifted(values, step, merge)
        done += step
    return values


def _shifted(values: Column, step: int, merge: Callable[[Column, Column], Column]) -> Column:
    return let(values, lambda v: let(F.greatest(F.size(v) - step, F.lit(0)), lambda n: F.zip_with(
        F.slice(v, 1, n), F.slice(v, step + 1, n), merge)))


def winnowed(tokens: Column, window: int) -> Column:
    """Fingerprints of a token list: the least k-gram hash of every run of ``window`` tokens.

    k is half of ``window``, rounded up. Two texts that share ``window`` consecutive tokens choose
    the same gram inside them, so no such passage is missed. Each value holds a hash and the place of its gram.
    """
    k = window // 2 + 1
    grams = _over_runs(F.transform(tokens, lambda t: F.xxhash64(t)), k, lambda a, b: F.xxhash64(a, b))
    placed = F.transform(grams, lambda g, i: F.shiftleft(g, _PLACE_BITS).bitwiseOR(i.cast("long")))
    return F.array_distinct(_over_runs(placed, window - k + 1, lambda a, b: F.least(a, b)))


def _item_grams(items: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Per fingerprint of an item: its hash, the item, its window and the word hashes around the gram."""
    found = items.select(items[id_col].cast("string").alias("item"), words(items[text_col]).alias("w")).where("size(w) > 0").distinct()
    found = found.select("item", F.transform("w", lambda t: F.xxhash64(t)).alias("h"),
                         F.least(F.size("w"), F.lit(WINDOW)).alias("window"), "w")
    by_window = F.coalesce(*(F.when(F.col("window") == n, winnowed(F.col("w"), n)) for n in range(1, WINDOW + 1)))
    grams = found.select("item", "h", "window", F.explode(by_window).alias("fp"))
    reach = F.col("window") - _gram_length(F.col("window"))
    place = F.col("fp").bitwiseAND(F.lit((1 << _PLACE_BITS) - 1)).cast("int")
    return grams.select(
        "item", "window", F.shiftright("fp", _PLACE_BITS).alias("gram"),
        F.transform(F.sequence(place - reach, place - reach + 2 * F.col("window") - _gram_length(F.col("window")) - 1),
                    lambda i: F.get("h", i)).alias("around"))


def _gram_length(window: Column) -> Column:
    return F.floor(window / 2).cast("int") + 1


def _covered(hashes: Column, hit: Column) -> Column:
    """The document words that full windows around a common gram cover, or null if no window is equal."""
    reach = hit["window"] - _gram_length(hit["window"])
    start = hit["place"] - reach
    same = F.transform(hit["around"], lambda h, o: F.coalesce(F.get(hashes, start + o) == h, F.lit(False)))
    return let(same, lambda s: let(
        F.filter(F.sequence(F.lit(0), reach), lambda i: F.forall(F.slice(s, i + 1, hit["window"]), lambda x: x)),
        lambda full: F.when(F.size(full) > 0, F.struct(
            hit["item"].alias("item"), (start + F.array_min(full)).alias("first"),
            (start + F.array_max(full) + hit["window"] - 1).alias("last")))))


def contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """How much of each document is benchmark text, and of which items.

    A document word is hit if it lies in ``WINDOW`` consecutive words that an item has as well. The
    fingerprints of all documents are joined with those of the items; around each common gram the
    match is extended word by word, and only whole windows count.

    Returns a row per document: ``id``, ``ref`` (see ``rows.row_ref``), n_words, n_hit, items (sorted ids
    as strings) and contaminated. Null and empty texts have no words and are clean; items
    without words match nothing and repeated ones count once; an item without an id hits words but isn't listed.
    """
    grams = stored(_item_grams(items, item_id_col, item_text_col), "benchmark_grams")
    windows = sorted(r.window for r in grams.select("window").distinct().collect())  # 13 at most
    sketch = stored(docs.select(
        docs[id_col].alias("id"), row_ref(docs[id_col], docs[text_col]).alias("ref"), words(docs[text_col]).alias("w"))
        .select("id", "ref", F.size("w").cast("long").alias("n_words"),
                F.array(*(F.struct(F.lit(n).alias("window"), winnowed(F.col("w"), n).alias("fps")) for n in windows or [WINDOW])).alias("sketches")),
        "document_grams")
    fps = (sketch.select("ref", F.inline("sketches")).select("ref", "window", F.explode("fps").alias("fp"))
           .select("ref", "window", F.shiftright("fp", _PLACE_BITS).alias("gram"),
                   F.col("fp").bitwiseAND(F.lit((1 << _PLACE_BITS) - 1)).cast("int").alias("place")))
    known = stored(grams.select("window", "gram").distinct(), "benchmark_keys")
    common = stored(fps.join(known, ["window", "gram"], "left_semi").distinct(), "common_grams")
    hits = (common.join(grams, ["window", "gram"])
            .groupBy("ref").agg(F.collect_list(F.struct("item", "window", "place", "around")).alias("hits")))
    texts = docs.select(row_ref(docs[id_col], docs[text_col]).alias("ref"), docs[text_col].alias("text")).join(
        stored(hits, "benchmark_hits").hint("merge"), "ref")  # the hits grow with the documents, so they aren't broadcast
    spans = stored(texts.select("ref", F.explode(let(
        F.transform(words(F.col("text")), lambda t: F.xxhash64(t)),
        lambda h: F.array_distinct(F.transform("hits", lambda hit: _covered(h, hit))))).alias("span"))
        .where("span is not null").select("ref", "span.*").distinct(), "benchmark_spans")
    n_hit = (spans.select("ref", "first", "last").distinct().select("ref", F.explode(F.sequence("first", "last")).alias("place"))
             .distinct().groupBy("ref").agg(F.count(F.lit(1)).alias("n_hit")))
    listed = spans.groupBy("ref").agg(F.array_sort(F.collect_set("item")).alias("items"))
    found = stored(n_hit.join(listed, "ref"), "benchmark_found")
    return (sketch.select("id", "ref", "n_words").join(found, "ref", "left")
            .select("id", "ref", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"))
            .withColumn("contaminated", (F.col("n_hit") > 0) & (SHARE * F.col("n_hit") >= F.col("n_words"))))


def without_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``contamination`` doesn't call contaminated."""
    bad = stored(contamination(docs, items, id_col, text_col).where("contaminated").select(F.col("ref").alias("bad_ref")).distinct(),
                 "contaminated")
    rows = docs.select(packed(docs).alias("row"), row_ref(docs[id_col], docs[text_col]).alias("ref"))
    return rows.join(bad, F.col("ref") == F.col("bad_ref"), "left_anti").select("row.*")

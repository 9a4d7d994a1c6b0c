"""Document fingerprints by consistent weighted sampling of word counts.

For each of the ``SAMPLES`` positions every word draws the same random r, c ~ Gamma(2, 1) and b ~ U(0, 1)
wherever it occurs. With weight S the word gets the step t = floor(ln S / r + b) and the rank
ln a = ln c - r (t - b + 1); the word of least rank, with its step, is the sample. Two texts agree in a
position with a probability equal to the generalised Jaccard similarity of their word counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.graph import stored
from ..functions.ranking import grouped_row_number
from .rows import let, row_ref

SAMPLES = 32
#: Characters of text that one task takes on.
TASK_CHARS = 16_000_000
#: Consecutive documents that are put in order together: few, so that tasks get about equal numbers of parts.
PART = 256

_RANK_STEP = float(1 << 24)


def _uniform(bits: Column, shift: int, width: int = 14) -> Column:
    return (F.shiftrightunsigned(bits, shift).bitwiseAND(F.lit((1 << width) - 1)).cast("double") + 0.5) / float(1 << width)


def _minus_ln(x: Column) -> Column:
    """-ln x to about three digits, by 32 sinh(ln x / 32) and five square roots.

    Draws need no more, and the exact function takes several times as long on this many of them.
    """
    for _ in range(5):
        x = F.sqrt(x)
    return (1.0 / x - x) * 16.0


def _sample(word: Column, log_weight: Column, k: int) -> Column:
    """The rank in the high half of a long, and the identity of (word, step) in the low half."""
    bits = F.xxhash64(word, F.lit(k))
    r = _minus_ln(_uniform(bits, 0) * _uniform(bits, 14))
    b = _uniform(bits, 56, 8)
    log_c = -_minus_ln(_minus_ln(_uniform(bits, 28) * _uniform(bits, 42)))
    step = F.floor(log_weight / r + b)
    rank = log_c - r * (step.cast("double") - b + 1)
    same = F.shiftrightunsigned(word, k % 32).bitwiseXOR(step).bitwiseAND(F.lit((1 << 32) - 1))
    return F.shiftleft(((F.greatest(rank, F.lit(-100.0)) + 100) * _RANK_STEP).cast("long"), 32).bitwiseOR(same)


def _weighted_words(text: Column) -> Column:
    """(word hash, ln of its count) of each distinct word; a text without words has one empty word."""
    spaced = F.translate(text, "\t\n\r\f\v", "     ")
    hashes = F.transform(F.split(spaced, " "), lambda w: F.xxhash64(w))
    blank = F.xxhash64(F.lit(""))
    words = let(F.array_remove(hashes, blank), lambda h: F.when(F.size(h) > 0, h).otherwise(F.array(blank)))
    return let(F.sort_array(words), lambda h: let(
        F.filter(F.transform(h, lambda x, i: F.when((i == 0) | (F.get(h, i - 1) != x), i)), lambda i: i.isNotNull()),
        lambda at: F.zip_with(at, F.concat(F.slice(at, 2, F.size(at)), F.array(F.size(h))), lambda i, end: F.struct(
            F.get(h, i).alias("word"), F.ln((end - i).cast("double")).alias("log_n")))))


def _with_next(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(part, place, own, id, text, next): each document and the text of the next in order of ids.

    The documents are numbered by their ids and references alone, and dealt to parts of ``PART`` consecutive ones.
    The first of each part is also listed at the end of the part before (``own`` false), so nothing has to be
    ordered in one task.
    """
    text = F.coalesce(docs[text_col], F.lit(""))
    rows = docs.select(docs[id_col].cast("long").alias("id"), text.alias("text"))
    rows = rows.select("id", "text", row_ref(F.col("id"), F.col("text")).alias("ref"))
    numbered = grouped_row_number(rows.select("id", "ref").distinct(), [], [F.col("id").asc_nulls_first(), F.col("ref")], "at")
    numbers = stored(numbered.select(F.col("ref").alias("same"), (F.col("at") - 1).alias("at")), "fingerprint_order")
    last = numbers.agg(F.coalesce(F.max("at"), F.lit(0))).first()[0]
    tasks = 1 + int((rows.agg(F.sum(F.octet_length("text").cast("double"))).first()[0] or 0) // TASK_CHARS)

    def part(at: Column) -> Column:
        return F.floor(at / PART)
    before = F.when(F.col("at") % PART == 0, part(F.when(F.col("at") == 0, F.lit(last)).otherwise(F.col("at") - 1)))
    places = F.filter(F.array(F.struct(part(F.col("at")).alias("part"), F.lit(True).alias("own")), F.struct(before.alias("part"), F.lit(False).alias("own"))),
                      lambda x: x["part"].isNotNull())
    dealt = rows.join(numbers, F.col("ref") == F.col("same")).select("id", "text", "at", F.inline(places)).repartition(tasks, "part")
    line = Window.partitionBy("part").orderBy(F.desc("own"), "at")
    return dealt.select("part", F.row_number().over(line).alias("place"), "own", "id", "text", F.coalesce(F.lead("text").over(line), F.lit("")).alias("next"))


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of each text and of an edited one, and how alike they are.

    The edited text has the last half of its characters replaced by as many from the start of the next document
    (in order of ids; the first follows the last). Returns id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited and near_next (the next document's own fingerprint). Null texts count as
    empty; all texts without words are alike. Null ids come first, and rows equal in id are ordered by a hash.
    """
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next", F.lit(1), half))
    texts = (_with_next(docs, id_col, text_col).withColumn("edited", edited)
             .select("part", "place", "own", "id", F.length("text").cast("long").alias("n_chars"), F.unhex(F.sha2("edited", 256)).alias("sha"),
                     F.explode(F.array(F.struct(F.lit(0).alias("kind"), "text"), F.struct(F.lit(1).alias("kind"), F.col("edited").alias("text")))).alias("x")))
    keys = ["part", "place", "own", "id", "n_chars", "sha", "kind"]
    words = texts.select(*keys[:-1], "x.kind", F.inline(_weighted_words(F.col("x.text"))))
    drawn = words.groupBy(*keys).agg(*(F.min(_sample(F.col("word"), F.col("log_n"), k)).alias(f"s{k}") for k in range(SAMPLES)))
    signed = drawn.select(*keys, F.array(*(F.col(f"s{k}").bitwiseAND(F.lit((1 << 32) - 1)) for k in range(SAMPLES))).alias("samples"))
    line = Window.partitionBy("part").orderBy("place", "kind")
    found = signed.select(*keys, "samples", F.lead("samples", 1).over(line).alias("edited"), F.lead("samples", 2).over(line).alias("next"))

    def likeness(other: str) -> Column:
        return F.size(F.filter(F.zip_with("samples", other, lambda a, b: a == b), lambda x: x)) / float(SAMPLES)

    def digits(samples: str) -> Column:
        return F.array_join(F.transform(samples, lambda x: F.lpad(F.lower(F.hex(x)), 8, "0")), "")
    return found.where("own and kind = 0").select(
        "id", "n_chars", F.lower(F.hex("sha")).alias("edited_sha256"), digits("samples").alias("fingerprint"),
        digits("edited").alias("edited_fingerprint"), likeness("edited").alias("near_edited"), likeness("next").alias("near_next"))

"""The main text of web pages: the contiguous region in which words outweigh tags most."""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .rows import packed

#: Labelled pages (those that mark their article) from which the weights are learned.
SAMPLE = 500

#: Elements that hold no article text, unless they are wrapped around the article.
DROPPED = set("""script style noscript template head title nav footer aside form button select textarea
    iframe object svg canvas audio video dialog menu""".split())
#: Names that mark such elements as well, as a whole class or id, alone or with one of the words after them.
MARKS = set("""ad ads advert advertisement adverts advertising alert banner breadcrumb breadcrumbs comment comments
    consent cookie cookies disqus footer form gdpr login menu modal nav navbar navigation newsletter notice notices
    pagination popup promo promoted promotion related replies reply respond search share sharing sidebar signup skip
    social sponsor sponsored subscribe toolbar widget""".split())
BEFORE, AFTER = "main page post site top".split(), """area articles bar banner block box buttons container content form inner item items
    left links list menu nav notice panel popup posts right section thread widget wrap wrapper""".split()
ROLES = set("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
#: Their ids name the place that a link leads to, not what they are.
ANCHORED = set("a h1 h2 h3 h4 h5 h6 p section span".split())
#: Elements whose edges don't end a block of text.
INLINE = set("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp
    small span strike strong sub sup time tt u var wbr""".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
MAIN = ("article", "main")

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|textarea|title|noscript|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)"""
    r"""|<(/?)([a-zA-Z][\w:-]*)((?:"[^"]*"|'[^']*'|[^'">])*+)>|<[!?/a-zA-Z][^>]*(?:>|\Z)""", re.S | re.I)
_ATTRIBUTE = re.compile(r"""([^\s=>"'/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_MARK = re.compile(f"(?:(?:{'|'.join(BEFORE)})[-_]+)?(?:{'|'.join(sorted(MARKS))})(?:[-_]+(?:{'|'.join(AFTER)}))*")


def is_marked(tag: str, attributes: str) -> bool:
    """Whether the class, role or id of an element says that it holds no article text."""
    for name, *values in _ATTRIBUTE.findall(attributes):
        value = "".join(values).lower()
        if name.lower() == "role" and value in ROLES or name.lower() == "class" and any(map(_MARK.fullmatch, value.split())) or (
                name.lower() == "id" and tag not in ANCHORED and _MARK.fullmatch(value.strip())):
            return True
    return False


def parts(page: str) -> list[tuple[str, str, bool]]:
    """The page in order, as (tag, text, marked): texts have no tag, closing tags begin with a slash."""
    out, at = [], 0
    for m in _TAG.finditer(page):
        if m.start() > at:
            out.append(("", page[at:m.start()], False))
        at = m.end()
        if name := (m[3] or "").lower():
            out.append((m[2] + name, "", not m[2] and bool(m[4]) and is_marked(name, m[4])))
    if at < len(page):
        out.append(("", page[at:], False))
    return out


def _ends(found: list[tuple[str, str, bool]]) -> dict[int, int]:
    """By the position of an opening tag that of its closing tag; an element left open ends with its parent."""
    ends, opened = {}, []
    by_name: Counter[str] = Counter()
    for i, (tag, _, _) in enumerate(found):
        if tag.startswith("/"):
            if by_name[tag[1:]]:
                while opened:
                    j = opened.pop()
                    ends[j] = i
                    by_name[found[j][0]] -= 1
                    if found[j][0] == tag[1:]:
                        break
        elif tag and tag not in VOID:
            if tag in ("p", "li") and opened and found[opened[-1]][0] == tag:
                by_name[tag] -= 1
                ends[opened.pop()] = i
            opened.append(i)
            by_name[tag] += 1
    return ends | dict.fromkeys(opened, len(found))


def _outside(found: list[tuple[str, str, bool]], ends: dict[int, int], words: list[int], lead: int) -> list[int]:
    """Positions outside dropped elements; those around ``lead`` or most of the page's words are entered.

    A header counts as the article's own inside of it, else as the site's.
    """
    keep, i, main_end = [], 0, 0
    while i < len(found):
        tag, _, marked = found[i]
        if tag in MAIN:
            main_end = max(main_end, ends[i])
        elif tag and i in ends and tag not in ("html", "body") and (tag in DROPPED or marked or tag == "header" and i >= main_end):
            wraps = (tag == "form" or tag not in DROPPED) and 2 * (words[ends[i]] - words[i]) > words[-1]
            if not wraps and not i < lead < ends[i]:
                i = ends[i] + (ends[i] < len(found) and found[ends[i]][0] == "/" + tag)
                continue
        keep.append(i)
        i += 1
    return keep


def _kept(found: list[tuple[str, str, bool]], ends: dict[int, int]) -> list[int]:
    """Positions outside dropped elements, unless the page's article lies in one and is longer than all the rest."""
    words = [0, *accumulate(0 if tag else len(text.split()) for tag, text, _ in found)]
    keep = _outside(found, ends, words, -1)
    size, lead = max(((words[ends[i]] - words[i], i) for i, x in enumerate(found) if x[0] in MAIN), default=(0, -1))
    if size > sum(words[i + 1] - words[i] for i in keep):
        keep = _outside(found, ends, words, lead)
    return keep


def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words and tags inside and outside the articles of labelled pages (column html)."""
    counts: Counter[tuple[str, bool]] = Counter()
    for batch in batches:
        for page in batch.column("html").to_pylist():
            found = parts(page)
            ends = _ends(found)
            spans = [(i, ends[i]) for i, x in enumerate(found) if x[0] in MAIN]
            for i, (tag, text, _) in enumerate(found):
                counts[tag.strip("/"), any(a < i < b for a, b in spans)] += 1 if tag else len(text.split())
    yield pa.record_batch([pa.array([t for t, _ in counts], pa.string()), pa.array([x for _, x in counts], pa.bool_()),
                           pa.array(counts.values(), pa.int64())], ["tag", "inside", "n"])


def weights(counts: dict[tuple[str, bool], int]) -> dict[str, float]:
    """Log-odds of standing inside an article: positive for words (""), negative for tags."""
    total = {x: sum(n for (_, inside), n in counts.items() if inside == x) + 1 for x in (True, False)}
    odds = {t: math.log((counts.get((t, True), 0) + 1) / total[True]) - math.log((counts.get((t, False), 0) + 1) / total[False]) for t, _ in counts}
    return {t: min(x, -0.01) for t, x in odds.items() if t} | {"": max(odds.get("", 0), 0.1)}


def best_region(scores: list[float]) -> tuple[int, int] | None:
    """The start and end of the contiguous run with the greatest sum, the first of equal ones; None if no sum is positive."""
    best, region, total, start = 0.0, None, 0.0, 0
    for k, score in enumerate(scores):
        if total <= 0:
            total, start = 0.0, k
        total += score
        if total > best:
            best, region = total, (start, k + 1)
    return region


def main_text(page: str | None, weight: dict[str, float]) -> str:
    """The text of the best region, see ``extract_text``."""
    found = parts(page or "")
    ends = _ends(found)
    keep = _kept(found, ends)
    region = best_region([weight.get(found[i][0].strip("/"), -1.0) if found[i][0] else weight[""] * len(found[i][1].split()) for i in keep])
    if not region:
        return ""
    first, last = keep[region[0]], keep[region[1] - 1]
    holds = [(i, ends[i]) for i in keep if found[i][0] in MAIN and i <= last and ends[i] >= first]
    if holds:  # the region lies in an element that is declared as the article: take it whole
        words = [sum(len(found[i][1].split()) for i in keep if a < i < b) for a, b in holds]
        first, last = holds[words.index(max(words))]
    blocks = [""]
    for i in keep:
        if first <= i <= last:
            tag, text, _ = found[i]
            if not tag:
                blocks[-1] += text
            elif tag.strip("/") not in INLINE:
                blocks.append("")
            elif tag == "br":
                blocks[-1] += " "
    return "\n\n".join(x for x in (" ".join(html.unescape(b).split()) for b in blocks) if x)


def extract_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """``row`` (the other columns of ``pages``) and ``text``, the main text of each page.

    Words count for a region and tags against it, by weights learned from the ``SAMPLE`` pages with the lowest ids that
    declare their article; a single pass finds the region with the greatest sum. If it lies in a declared article, that
    is taken whole. Menus, adverts, forms, comments and the like are left out. Blocks are joined by a blank line.
    Null and empty pages have an empty text. Repeated rows each return. Without labelled pages, a tag outweighs ten words.
    """
    labelled = pages.where(F.col(html_col).rlike("(?i)<(article|main)[ >]")).select(F.col(id_col).alias("id"), F.col(html_col).alias("html"))
    chosen = labelled.select("id").where("id is not null").distinct().orderBy("id").limit(SAMPLE)
    counted = labelled.join(F.broadcast(chosen), "id", "left_semi").select("html").mapInArrow(learn, "tag string, inside boolean, n long")
    counts = {(r.tag, r.inside): r.n for r in counted.groupBy("tag", "inside").agg(F.sum("n").alias("n")).collect()}
    weight = weights(counts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch.column(0), pa.array([main_text(x.as_py(), weight) for x in batch.column(1)], pa.string())], ["row", "text"])

    rows = pages.select(packed(pages.drop(html_col)).alias("row"), pages[html_col].alias("html"))
    return rows.mapInArrow(run, rows.select("row", F.lit("").alias("text")).schema)

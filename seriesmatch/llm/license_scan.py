"""License notices in documents, by patience alignment with templates.

Words that a stretch of text and a template both have once are anchors. The
longest run of anchors in the same order is kept, and the gaps between them are
aligned the same way. The share of the template's words that find a partner is
its coverage. The words that tell a license from its relatives must all find
partners that follow one another.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from seriesmatch.llm.license_texts import license_wordings
from seriesmatch.llm.words import PUNCTUATION, chunks, word_hashes

# Share of a template's words that a stretch must have, in any order, to be aligned.
LEAST_SHARED = 0.6
FOUND = "doc_id long, licenses array<struct<license:string,coverage:double,first:int,last:int>>"


def aligned(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Pairs of places of equal words in ``a`` and ``b``, ascending in both."""
    pairs, open_ = [], [(0, len(a), 0, len(b))]
    while open_:
        a0, a1, b0, b1 = open_.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            pairs.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            pairs.append((a1, b1))
        once = {word for word, n in Counter(b[b0:b1]).items() if n == 1}
        once &= {word for word, n in Counter(a[a0:a1]).items() if n == 1}
        place = {word: at for at, word in enumerate(b[b0:b1], b0) if word in once}
        anchors = [(at, place[word]) for at, word in enumerate(a[a0:a1], a0) if word in once]
        # Longest increasing subsequence of the anchors' places in b.
        ends: list[int] = []
        tops: list[int] = []
        before: list[int] = []
        for number, (_, at) in enumerate(anchors):
            pile = bisect_left(ends, at)
            before.append(tops[pile - 1] if pile else -1)
            ends[pile:pile + 1], tops[pile:pile + 1] = [at], [number]
        chain, number = [], tops[-1] if tops else -1
        while number >= 0:
            chain.append(anchors[number])
            number = before[number]
        for (x, y), (x1, y1) in zip([*chain[::-1]], [*chain[::-1][1:], (a1, b1)]):
            pairs.append((x, y))
            open_.append((x + 1, x1, y + 1, y1))
        if chain:
            open_.append((a0, chain[-1][0], b0, chain[-1][1]))
    return sorted(pairs)


class _Template(NamedTuple):
    license: str
    words: np.ndarray
    # First and last place of each run of telling words.
    telling: list[tuple[int, int]]


def _templates(wordings: list[tuple[str, str]]) -> tuple[np.ndarray, list[_Template]]:
    """Sorted hashes of all words, and the templates with each word as its place among them."""
    split = [(name, *word_hashes(pa.array(re.split(r"\[\[|\]\]", text)), PUNCTUATION)) for name, text in wordings]
    known = np.unique(np.concatenate([np.zeros(0, np.uint64), *(hashes for _, hashes, _ in split)]))
    return known, [_Template(name, np.searchsorted(known, hashes), [(int(start), int(stop) - 1) for start, stop in zip(ends[1::2], ends[2::2])])
                   for name, hashes, ends in split if len(hashes)]


def _stretches(known: np.ndarray, size: int) -> Iterator[int]:
    """Starts of stretches of ``size`` words with most known words, densest first, none over another."""
    size = min(size, len(known))
    total = np.concatenate([[0], np.cumsum(known)])
    shared = total[size:] - total[:len(total) - size]
    dense = np.flatnonzero(shared >= LEAST_SHARED * size)
    taken = bytearray(len(shared) + size)
    for at in dense[np.argsort(-shared[dense], kind="stable")].tolist():
        if not taken[at]:
            yield at
            first = max(0, at - size + 1)
            taken[first:at + size] = b"\1" * (at + size - first)


def _notices(own: np.ndarray, templates: list[_Template], coverage: float) -> list[dict]:
    """Notices in one text, whose words are places among the known words (-1: unknown)."""
    found = []
    for template in templates:
        size = len(template.words)
        member = np.zeros(max(own.max(), template.words.max()) + 2, dtype=bool)
        member[template.words] = True
        for at in _stretches(member[own], size):
            left, right = max(0, at - size // 4), at + size + size // 4 + 1
            pairs = aligned(own[left:right].tolist(), template.words.tolist())
            partner = {y: left + x for x, y in pairs}
            together = all(first in partner and last in partner and all(partner.get(y) == partner[first] + y - first for y in range(first, last + 1))
                           for first, last in template.telling)
            if pairs and together and len(pairs) >= coverage * size:
                found.append((template, partner))
    # A notice whose telling words a longer one has matched too is part of that one.
    notices, covered = [], bytearray(len(own))
    for template, partner in sorted(found, key=lambda one: (-len(one[1]), one[0].license)):
        telling = [partner[y] for first, last in template.telling for y in range(first, last + 1)] or [*partner.values()]
        if not all(covered[place] for place in telling):
            for place in partner.values():
                covered[place] = 1
            notices.append({"license": template.license, "coverage": len(partner) / len(template.words), "first": min(partner.values()), "last": max(partner.values())})
    return sorted(notices, key=lambda one: (one["first"], one["license"]))


def _scan(batches: Iterator[pa.RecordBatch], wordings: list[tuple[str, str]], coverage: float) -> Iterator[pa.RecordBatch]:
    known, templates = _templates(wordings)
    needed = [np.unique(np.concatenate([template.words[first:last + 1] for first, last in template.telling] or [template.words[:0]])) for template in templates]
    for batch in batches:
        for start, stop in chunks(batch.column(1)):
            hashes, ends = word_hashes(batch.column(1).slice(start, stop - start), PUNCTUATION)
            at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            words = np.where(known[at] == hashes, at, -1)
            # Only texts with all telling words of a template can hold its notice.
            present = np.zeros((stop - start, len(known) + 1), dtype=bool)
            present[np.repeat(np.arange(stop - start), np.diff(ends)), words] = True
            possible: dict[int, list[_Template]] = {}
            for template, telling in zip(templates, needed):
                for text in np.flatnonzero(present[:, telling].all(axis=1) & (np.diff(ends) > 0)).tolist():
                    possible.setdefault(text, []).append(template)
            found = [_notices(words[ends[text]:ends[text + 1]], possible[text], coverage) if text in possible else [] for text in range(stop - start)]
            yield pa.record_batch([
                batch.column(0).slice(start, stop - start).cast(pa.int64()),
                pa.array(found, pa.list_(pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("first", pa.int32()), ("last", pa.int32())])))],
                names=["doc_id", "licenses"])


def scan_licenses(docs: DataFrame, wordings: list[tuple[str, str]] | None = None, coverage: float = 0.8) -> DataFrame:
    """License notices of every row of ``docs``.

    ``wordings`` are pairs of a license's name and a text that states it, with the
    telling words between ``[[`` and ``]]``; by default those of common licenses.
    Returns ``doc_id`` and ``licenses``: for each notice, in the order of the text, its
    license, the covered share of the wording (``coverage`` or more), and its first
    and last word. ``BSD`` stands for a notice that breaks off before its clauses. Null,
    empty and other texts without a notice have an empty list.
    """
    chosen = wordings or license_wordings()
    return docs.select("doc_id", "text").mapInArrow(lambda batches: _scan(batches, chosen, coverage), FOUND)

"""Find license texts, file headers and notices in documents by patience alignment.

A stretch of a document is aligned with a license text on words that occur once in each: the longest run of them
that is in the same order in both holds the alignment, and the gaps between them are aligned in the same way. The
coverage is the share of the license's words that found a partner.

Licenses differ in few words, so every template has words that tell its license from others, such as its name and
version. They must stand in the document one after the other; the alignment starts from them.

``license_texts`` holds the full texts of Apache 2.0, Artistic 1.0, BSD (2, 3 and 4 clauses), CC0, CC BY-SA 4.0, GFDL
1.2 and 1.3, GPL 1 to 3, ISC, LGPL 2 to 3, MIT, MPL 1.1 and 2.0, NCSA and OFL 1.1. Its ``notices.json`` has file headers
and the names by which notices refer to these licenses, to AGPL 3 and to all Creative Commons licenses since 2.0.
A notice without a known version gives the family alone, such as ``GPL``.
"""

from __future__ import annotations

import json
import os
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lapse.llm.batches import WordCache, texts_of

FOLDER = os.path.join(os.path.dirname(__file__), "license_texts")


class Template(NamedTuple):
    """A license's words before, in and after those that tell it from others."""

    license: str
    before: list
    telling: tuple
    after: list


def normal(word: str) -> str:
    """Lower case, without marks around it; a version without its ``v`` and ``.0``."""
    word = word.strip(".,;:!?\"'()[]<>*#%&$|/=-").lower()
    return re.sub(r"^v?(\d+)(\.0)+$|^v(\d[\d.]*)$", lambda m: m[1] or m[3], word)


def words_of(text: str) -> list[str]:
    return [w for w in map(normal, text.split()) if w]


def template(license: str, text: str) -> Template:
    """From a text with braces around the telling words."""
    before, telling, after = map(words_of, re.split("[{}]", text))
    return Template(license, before, tuple(telling), after)


def known_templates() -> list[Template]:
    """All texts, headers and notices in ``license_texts``."""
    with open(os.path.join(FOLDER, "notices.json"), encoding="utf-8") as file:
        data = json.load(file)
    out = [template(k, text) for k, texts in data["headers"].items() for text in texts]
    out += [template(k, f"{lead} {{{name}}}") for k, names in data["names"].items() for name in names for lead in data["leads"]]
    for k, phrases in data["texts"].items():
        with open(os.path.join(FOLDER, f"{k}.txt"), encoding="utf-8") as file:
            words = words_of(file.read())
        for phrase in map(words_of, phrases):
            size = len(phrase)
            at = next(i for i in range(len(words)) if words[i : i + size] == phrase)
            out.append(Template(k, words[:at], tuple(phrase), words[at + size :]))
    return list({(t.license, *map(tuple, t[1:])): t for t in out}.values())


def aligned(a: list, b: list) -> list[tuple[int, int]]:
    """Places in ``a`` and ``b`` of words that are matched, in order."""
    out, jobs = [], [(0, len(a), 0, len(b))]
    while jobs:
        i, i_end, j, j_end = jobs.pop()
        while i < i_end and j < j_end and a[i] == b[j]:
            out.append((i, j))
            i, j = i + 1, j + 1
        while i < i_end and j < j_end and a[i_end - 1] == b[j_end - 1]:
            i_end, j_end = i_end - 1, j_end - 1
            out.append((i_end, j_end))
        in_a, in_b = Counter(a[i:i_end]), Counter(b[j:j_end])
        at = {b[y]: y for y in range(j, j_end) if in_b[b[y]] == 1}
        pairs = [(x, at[a[x]]) for x in range(i, i_end) if in_a[a[x]] == 1 and a[x] in at]
        # Longest increasing run: the smallest end of a run of each length, and what came before each pair.
        ends, runs, before = [], [], {}
        for pair in pairs:
            k = bisect_left(ends, pair[1])
            before[pair] = runs[k - 1] if k else None
            ends[k:], runs[k:] = [pair[1], *ends[k + 1 :]], [pair, *runs[k + 1 :]]
        anchor = runs[-1] if runs else None
        while anchor:
            out.append(anchor)
            jobs.append((anchor[0] + 1, i_end, anchor[1] + 1, j_end))
            i_end, j_end = anchor
            anchor = before[anchor]
            if anchor is None:
                jobs.append((i, i_end, j, j_end))
    return sorted(out)


def near(words: list, template: list) -> list[int]:
    """Places in ``words``, which starts next to the telling words, of those that match the template.

    A last one that lies far from the others is a chance match in other text and left out.
    """
    pairs = [(-1, -1), *aligned(words, template)]
    while len(pairs) > 1 and pairs[-1][0] - pairs[-2][0] > 2 * (pairs[-1][1] - pairs[-2][1]) + 8:
        pairs.pop()
    return [x for x, _ in pairs[1:]]


def matches(words: np.ndarray, begins: np.ndarray, templates: dict[int, dict[tuple, list]], least: float) -> list[tuple]:
    """(license, first word, end, coverage) of each license, in order. Where several overlap, that with most words counts.

    Words are numbers, 0 for those in no template. ``begins`` tells which words start telling ones, ``templates`` has
    by that word and by all telling ones the license, the words before, backwards, and the words after.
    """
    found = []
    for at in np.flatnonzero(begins[words]).tolist():
        for telling, of in templates[int(words[at])].items():
            end = at + len(telling)
            if tuple(words[at:end].tolist()) != telling:
                continue
            for name, before, after in of:
                size = len(before) + len(telling) + len(after)
                sides = [(words[max(0, at - len(before) * 3 // 2) : at][::-1], before), (words[end : end + len(after) * 3 // 2], after)]
                most = len(telling) + sum((Counter(side.tolist()) & Counter(b)).total() for side, b in sides)
                if most < least * size:
                    continue
                left, right = (near(side.tolist(), b) for side, b in sides)
                n = len(left) + len(telling) + len(right)
                # Half of the other words have to match too: a name alone is a mention, not a notice.
                if n >= least * size and 2 * (n - len(telling)) >= size - len(telling):
                    found.append((n, n / size, at - 1 - left[-1] if left else at, end + right[-1] + 1 if right else end, name))
    out = []
    for n, coverage, first, end, name in sorted(found, key=lambda x: (-x[0], -x[1], x[2:])):
        if all(end <= other[1] or first >= other[2] for other in out):
            out.append((name, first, end, coverage))
    return sorted(out, key=lambda x: x[1])


def found(
    docs: DataFrame, templates: Iterable[Template] | None = None, least: float = 0.8, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id``, ``license``, ``first_word``, ``end_word`` and ``coverage`` of every license text in every document.

    Words are counted from 0 between white space, ends exclusive. Texts without a license, null and empty ones give
    no row. Case and marks around words don't matter, nor do marks between them, as in comments.
    """
    numbers: dict[str, int] = {}
    coded = defaultdict(lambda: defaultdict(list))
    for name, *parts in known_templates() if templates is None else templates:
        before, telling, after = ([numbers.setdefault(w, len(numbers) + 1) for w in part] for part in parts)
        coded[telling[0]][tuple(telling)].append((name, before[::-1], after))
    coded = {first: dict(of) for first, of in coded.items()}
    begins = np.isin(np.arange(len(numbers) + 1), list(coded))

    def run(batches):
        number = WordCache(lambda word: numbers.get(w, 0) if (w := normal(word)) else -1)
        for batch in batches:
            rows = []
            for i, text in enumerate(batch.column("text")):
                split = text.as_py().split()
                words = np.fromiter(map(number.__getitem__, split), np.int64, len(split))
                places = np.flatnonzero(words >= 0)
                for name, first, end, coverage in matches(words[places], begins, coded, least):
                    rows.append((i, name, int(places[first]), int(places[end - 1]) + 1, coverage))
            of, *columns = zip(*rows) if rows else [()] * 5
            kinds = (pa.string(), pa.int64(), pa.int64(), pa.float64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(of, pa.int64())), *[pa.array(c, k) for c, k in zip(columns, kinds)]],
                ["doc_id", "license", "first_word", "end_word", "coverage"],
            )

    texts = texts_of(docs, id_col, text_col)
    key = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(run, f"doc_id {key}, license string, first_word bigint, end_word bigint, coverage double")

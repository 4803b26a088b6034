"""Scan texts for secrets with one automaton for all rules.

The rules' regular expressions are compiled into non-deterministic automata, joined, made deterministic by
subset construction and minimised. The result is a table with a row of 256 transitions for each state, so a
text is read once, one step a byte, however many rules there are. Where a rule has matched, that rule's own two
automata (one for the reversed expression, one anchored) fix the first and last byte of the match.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import length_hint
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapse.llm.batches import texts_of


class Rule(NamedTuple):
    """A kind of secret: an expression over bytes, and the fewest bytes that its value must have.

    The value is the part in parentheses marked ``(=...)``, or the whole match. Matches of one kind never
    overlap; one with too short a value is dropped, and its text is still used up.
    """

    kind: str
    pattern: str
    least: int = 1


#: Names next to values, in any case; access key ids; long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]"""
        r"""|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']? *[:=] *["']?(=[A-Za-z0-9+/_.=\-]+)""",
        8,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", 16),
    Rule("hex", r"[0-9a-f]{32,}"),
)

#: Tokens and keys that carry their own mark.
MARKED_RULES = (
    Rule("private_key", r"-----BEGIN ([A-Z]+ )*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_\-]+\.eyJ[A-Za-z0-9_\-]+\.[A-Za-z0-9_\-]+"),
    Rule("code_host", r"gh[opsur]_[A-Za-z0-9]+", 24),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9\-]+", 15),
)

RULES = BASE_RULES + MARKED_RULES
BASE_KINDS = tuple(rule.kind for rule in BASE_RULES)


# An expression is ("bytes", frozenset), ("all", parts), ("any", parts) or ("many", part, least, most or None).


def parse(pattern: str) -> tuple[tuple, tuple]:
    """The expression, and the part of it before the value. Knows ``[a-z]``, ``()``, ``|``, ``? * +``, ``{n,}``, ``{n,m}``
    and escaped characters."""
    at, head = 0, None

    def either() -> tuple:
        nonlocal at, head
        branches = [[]]
        while at < len(pattern) and pattern[at] != ")":
            if pattern[at] == "|":
                at += 1
                branches.append([])
                continue
            if pattern.startswith("(=", at):
                head = ("all", tuple(branches[-1]))
            branches[-1].append(repeated(single()))
        return ("any", tuple(("all", tuple(b)) for b in branches))

    def char() -> int:
        nonlocal at
        at += pattern[at] == "\\"
        at += 1
        return ord(pattern[at - 1])

    def single() -> tuple:
        nonlocal at
        if pattern[at] == "(":
            at += 2 if pattern.startswith("(=", at) else 1
            inner = either()
            at += 1
            return inner
        if pattern[at] != "[":
            return ("bytes", frozenset([char()]))
        at += 1
        found = set()
        while pattern[at] != "]":
            first = last = char()
            if pattern[at] == "-":
                at += 1
                last = char()
            found.update(range(first, last + 1))
        at += 1
        return ("bytes", frozenset(found))

    def repeated(part: tuple) -> tuple:
        nonlocal at
        sign = pattern[at] if at < len(pattern) else ""
        if sign and sign in "?*+":
            at += 1
            return ("many", part, int(sign == "+"), 1 if sign == "?" else None)
        if sign == "{":
            end = pattern.index("}", at)
            least, _, most = pattern[at + 1 : end].partition(",")
            at = end + 1
            return ("many", part, int(least), int(most) if most else None)
        return part

    return either(), head


def reversed_expression(part: tuple) -> tuple:
    kind = part[0]
    if kind == "all":
        return ("all", tuple(reversed_expression(x) for x in reversed(part[1])))
    if kind == "any":
        return ("any", tuple(reversed_expression(x) for x in part[1]))
    return ("many", reversed_expression(part[1]), *part[2:]) if kind == "many" else part


def shortest(part: tuple) -> tuple:
    """The expression without the repeats at its end that a match can do without."""
    kind = part[0]
    if kind == "all" and part[1]:
        return ("all", (*part[1][:-1], shortest(part[1][-1])))
    if kind == "any":
        return ("any", tuple(shortest(x) for x in part[1]))
    return ("many", part[1], part[2], part[2]) if kind == "many" and part[2] else part


class Automaton:
    """States of a non-deterministic automaton: moves by bytes, and free moves."""

    def __init__(self):
        self.moves: list[list[tuple[frozenset, int]]] = []
        self.free: list[list[int]] = []

    def state(self) -> int:
        self.moves.append([])
        self.free.append([])
        return len(self.moves) - 1

    def add(self, part: tuple, start: int) -> int:
        """Add an expression from ``start`` on; the state where it ends."""
        kind = part[0]
        if kind == "bytes":
            end = self.state()
            self.moves[start].append((part[1], end))
            return end
        if kind == "all":
            for x in part[1]:
                start = self.add(x, start)
            return start
        if kind == "any":
            end = self.state()
            for x in part[1]:
                first = self.state()
                self.free[start].append(first)
                self.free[self.add(x, first)].append(end)
            return end
        _, inner, least, most = part
        for _ in range(least):
            start = self.add(inner, start)
        end = self.state()
        self.free[start].append(end)
        if most is None:
            loop = self.state()
            self.free[start].append(loop)
            self.free[self.add(inner, loop)] += [loop, end]
        for _ in range((most or 0) - least):
            start = self.add(inner, start)
            self.free[start].append(end)
        return end

    def closure(self, states) -> frozenset:
        found, left = set(states), list(states)
        while left:
            for x in self.free[left.pop()]:
                if x not in found:
                    found.add(x)
                    left.append(x)
        return frozenset(found)


class Table(NamedTuple):
    """A minimal deterministic automaton. State 0 is the start; ``accepts`` has a bit for each expression."""

    classes: bytes  # of each byte
    steps: list[list[int]]  # by state, then class
    accepts: list[int]


def compile_table(expressions: list[tuple], anywhere: bool) -> Table:
    """Subset construction, then minimisation. ``anywhere``: a match may begin at any byte."""
    nfa = Automaton()
    starts, ends = [], {}
    for k, expression in enumerate(expressions):
        starts.append(nfa.state())
        ends[nfa.add(expression, starts[-1])] = 1 << k
    # Bytes that no move tells apart share a column.
    sets = {chars for moves in nfa.moves for chars, _ in moves}
    columns: dict[tuple, int] = {}
    classes = bytes(columns.setdefault(tuple(b in s for s in sets), len(columns)) for b in range(256))
    member = {c: b for b, c in enumerate(classes)}

    first = nfa.closure(starts)
    number, steps, subsets = {first: 0}, [], [first]
    for subset in subsets:  # grows while it is read
        moves = [move for x in subset for move in nfa.moves[x]]
        row = []
        for c in range(len(columns)):
            to = nfa.closure([end for chars, end in moves if member[c] in chars] + (starts if anywhere else []))
            if to not in number:
                number[to] = len(subsets)
                subsets.append(to)
            row.append(number[to])
        steps.append(row)
    accepts = [sum({ends[x] for x in subset if x in ends}) for subset in subsets]

    # States are the same if they accept the same and lead to the same: refine until no group splits.
    group, count = accepts, len(set(accepts))
    while True:
        keys: dict[tuple, int] = {}
        group = [keys.setdefault((group[i], *[group[j] for j in row]), len(keys)) for i, row in enumerate(steps)]
        if len(keys) == count:
            break
        count = len(keys)
    one = {g: i for i, g in reversed(list(enumerate(group)))}
    return Table(classes, [[group[j] for j in steps[one[g]]] for g in range(count)], [accepts[one[g]] for g in range(count)])


class Hit(list):
    """A state in which matches end. It has no transitions of its own, so that the scan stops there."""

    __slots__ = ("row", "rules")


class Scanner:
    """All rules' automata, laid out for scanning."""

    def __init__(self, rules: tuple[Rule, ...]):
        self.kinds, self.least = [r.kind for r in rules], [r.least for r in rules]
        parsed = [parse(r.pattern) for r in rules]
        self._all = compile_table([shortest(e) for e, _ in parsed], anywhere=True)
        self._back = [compile_table([reversed_expression(e)], anywhere=False) for e, _ in parsed]
        self._ahead = [compile_table([e], anywhere=False) for e, _ in parsed]
        self._head = [compile_table([head], anywhere=False) if head else None for _, head in parsed]
        self._start = None

    def _rows(self) -> list:
        """The combined table as rows that hold the rows they lead to."""
        table = self._all
        rows = [[] for _ in table.steps]
        shown = []
        for row, rules in zip(rows, table.accepts):
            if rules:
                hit = Hit()
                hit.row, hit.rules = row, [k for k in range(len(self.kinds)) if rules >> k & 1]
            shown.append(hit if rules else row)
        for row, steps in zip(rows, table.steps):
            row.extend(shown[steps[c]] for c in table.classes)
        return shown[0]

    def __getstate__(self):
        return self.__dict__ | {"_start": None}

    @staticmethod
    def _reach(table: Table, data: bytes) -> int:
        """Length of the longest match at the beginning of ``data``, or -1."""
        state, longest = 0, -1
        for i, b in enumerate(data):
            state = table.steps[state][table.classes[b]]
            if table.accepts[state]:
                longest = i + 1
            elif table.steps[state].count(state) == len(table.steps[state]):
                break  # nothing leads out of here
        return longest

    def scan(self, data: bytes) -> list[tuple[int, int, int]]:
        """(first byte, end, number of the rule) of every match, by place and then by rule."""
        if self._start is None:
            self._start = self._rows()
        found, used = [], [0] * len(self.kinds)

        def ended(at: int, rules: list[int]) -> None:
            for k in rules:
                if at <= used[k]:
                    continue
                back = self._reach(self._back[k], memoryview(data)[used[k] : at][::-1])
                if back < 0:
                    continue
                start = at - back
                end = start + self._reach(self._ahead[k], memoryview(data)[start:])
                used[k] = end
                head = self._reach(self._head[k], memoryview(data)[start:end]) if self._head[k] else 0
                if end - start - head >= self.least[k]:
                    found.append((start, end, k))

        row, left = self._start, iter(data)
        while True:
            try:
                for b in left:
                    row = row[b]
            except IndexError:  # the last step led to a hit, and b came after it
                ended(len(data) - length_hint(left) - 1, row.rules)
                row = row.row[b]
            else:
                break
        if isinstance(row, Hit):
            ended(len(data), row.rules)
        return sorted(found)


def code_points(data: bytes, spans: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int]]:
    """The same spans, counted in characters."""
    at = chars = 0
    for start, end, k in spans:
        if start < at:
            at = chars = 0
        chars += len(data[at:start].decode())
        at = start
        yield chars, chars + len(data[start:end].decode()), k


def find(docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``text`` and ``found``: an array of (start, end, kind) in characters, ends exclusive, by place.

    Every row gives a row; a null or empty text has no matches. Matches of different kinds may overlap.
    """
    scanner = Scanner(tuple(rules))
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))

    def run(batches):
        for batch in batches:
            found = []
            for text in batch.column("text"):
                data = text.as_buffer().to_pybytes() if hasattr(text, "as_buffer") else text.as_py().encode()
                spans = scanner.scan(data)
                found.append([(s, e, scanner.kinds[k]) for s, e, k in code_points(data, spans)])
            yield batch.append_column("found", pa.array(found, kind))

    texts = texts_of(docs, id_col, text_col)
    return texts.mapInArrow(
        run,
        f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, text string, "
        "found array<struct<start: bigint, end: bigint, kind: string>>",
    )


def listed(docs: DataFrame) -> DataFrame:
    """Per document the number of matches of each base kind, a digest of the base matches, and all matches."""
    written = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x.kind, x.start, x.end)), ",")
    of = lambda *kinds: F.filter("found", lambda x: x.kind.isin(*kinds))
    return find(docs).select(
        "doc_id",
        *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in BASE_KINDS],
        F.sha2(written(of(*BASE_KINDS)), 256).alias("base_sha256"),
        written(F.col("found")).alias("spans"),
    )


def masked(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id`` and ``text``, in which each stretch covered by secrets is replaced by ``[secret]``."""

    step = lambda done, x: F.struct(
        F.when(x.start >= done.at, F.concat(done.text, F.substring(F.col("text"), done.at + 1, x.start - done.at), F.lit("[secret]")))
        .otherwise(done.text)
        .alias("text"),
        F.greatest(done.at, x.end.cast("int")).alias("at"),
    )
    begun = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))
    spans = F.transform("found", lambda x: F.struct(x.start.cast("int").alias("start"), x.end.cast("int").alias("end")))
    text = F.aggregate(spans, begun, step, lambda done: F.concat(done.text, F.substring(F.col("text"), done.at + 1, F.length("text"))))
    return find(docs, rules).select("doc_id", F.when(F.size("found") == 0, F.col("text")).otherwise(text).alias("text"))

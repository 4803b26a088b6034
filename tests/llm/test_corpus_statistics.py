"""Whitening, collocations and mixing against brute force, on rows made up here."""

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest

from lapse.llm import collocations, mixing, whitening


def _vectors():
    rng = np.random.default_rng(5)
    plain = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) + 3).round(3).astype("float32").tolist()
    odd = [None, [], [1.0] * 5 + [None], [1.0] * 5 + [math.nan], [math.inf] * 6, [1e30] * 6, [1.0, 2.0]]
    return plain + [plain[0]] * 40 + odd


def test_whitening_matches_numpy(spark):
    vectors = _vectors()
    rows = spark.createDataFrame([(i % 300, v, "clash") for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, x string")
    got = whitening.components(rows.repartition(3)).toPandas()
    x = np.array([[math.floor(64 * float(c)) + 1_000_000 for c in v] for v in vectors[:340]])
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    centred = fit - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    assert len(got) == 340 * 6 and set(got.n) == {n}
    assert got.identity_error.max() < 1e-9
    deviations = Counter((i % 300, int(sum((n * int(a) - int(s)) ** 2 for a, s in zip(v, sums)))) for i, v in enumerate(x))
    assert Counter(zip(got.vec_id[got.component == 1], got.deviation[got.component == 1])) == deviations
    for k in range(6):
        part = got[got.component == k + 1].sort_values(["vec_id", "deviation"]).whitened.to_numpy()
        want = (x - sums / n) @ axes[:, 5 - k] / np.sqrt(values[5 - k])
        order = sorted(range(340), key=lambda i: (i % 300, sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[i], sums))))
        want = want[order]
        assert np.allclose(part, want * np.sign(part[0] * want[0]), atol=1e-8)
        assert np.allclose(got.explained[got.component == k + 1], values[5 - k] / values.sum())


def test_whitening_leaves_out_what_has_no_variance(spark):
    schema = "vec_id long, embedding array<double>"
    assert whitening.components(spark.createDataFrame([], schema)).count() == 0
    assert whitening.components(spark.createDataFrame([(1, [2.0, 3.0])] * 4, schema)).count() == 0
    line = spark.createDataFrame([(i, [float(i), 2.0 * i, 5.0]) for i in range(9)], schema)
    assert {r["component"] for r in whitening.components(line).collect()} == {1}


def _passages() -> list[tuple[str | None, str | None]]:
    rng = random.Random(3)
    words = ["New", "york", "City", "of", "the", "İx", "a b", "ny"] + [f"w{k}" for k in range(12)]
    texts = [(None, None), ("en", ""), ("en", " \t. ,,\n"), ("en", "ha " * 400), ("fr", "New York City"), ("en", "solo")]
    for _ in range(300):
        said = "".join(rng.choice(words) + rng.choice([" "] * 8 + ["\t", ". ", ",", "\r\n", " ! "]) for _ in range(rng.randint(1, 60)))
        texts.append((rng.choice(["en", "en", None]), said + rng.choice(["", " new york city hall of fame "])))
    return texts


@pytest.mark.parametrize("shard, support", [(700, 12), (4_000_000, 12), (300, 3)])
def test_collocations_match_counting_everything(spark, monkeypatch, shard, support):
    texts, f, n = _passages(), Counter(), Counter()
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    breaks = str.maketrans(dict.fromkeys(".,;:!?\n\x0b\x0c\r", "\n"))
    for lang, text in texts:
        for piece in (text or "").translate(lower).translate(breaks).split("\n"):
            words = [w for w in piece.replace("\t", " ").split(" ") if w]
            n[lang or "und"] += len(words)
            for k in range(1, 6):
                f.update((lang or "und", tuple(words[i : i + k])) for i in range(len(words) - k + 1))
    common = {key: a for key, a in f.items() if a >= support}
    covered = {(lang, p[i:j]) for (lang, p), a in common.items() for i in range(len(p)) for j in range(i + 1, len(p) + 1)
               if j - i < len(p) and a >= f[lang, p[i:j]]}
    found = defaultdict(list)
    for (lang, p), a in common.items():
        if len(p) > 1 and (lang, p) not in covered:
            score, k = min((1000 * a * n[lang] // (f[lang, p[:k]] * f[lang, p[k:]]), k) for k in range(1, len(p)))
            found[lang].append((-score, -a, " ".join(p).encode(), f[lang, p[:k]], f[lang, p[k:]]))
    want = {(lang, i + 1, p.decode(), -a, l, r, n[lang], -s)
            for lang, rows in found.items() for i, (s, a, p, l, r) in enumerate(sorted(rows)[:50])}
    assert len(want) > 20

    monkeypatch.setattr(collocations, "SHARD", shard)
    docs = spark.createDataFrame([(*t, "clash") for t in texts], "lang string, text string, total string").repartition(2)
    assert {tuple(r) for r in collocations.collocations(docs, support, 50).collect()} == want
    assert collocations.collocations(docs.where("false")).count() == 0


def _quotas(votes: dict, seats: int) -> dict:
    won = dict.fromkeys(votes, 0)
    for _ in range(seats):
        won[min(votes, key=lambda p: (-Fraction(votes[p]) / (2 * won[p] + 1), p))] += 1
    return won


@pytest.mark.parametrize("votes, seats", [
    ({1: 53.0, 2: 24.0, 3: 23.0}, 7), ({1: 10.0, 2: 10.0, 3: 10.0, 4: 0.0}, 4), ({k: 1.0 + k % 7 for k in range(60)}, 97), ({1: 5.0}, 3)])
def test_seats_go_to_the_highest_quotients(spark, votes, seats):
    parties = spark.createDataFrame([*votes.items()], "party int, votes double")
    assert {r["party"]: r["seats"] for r in mixing.apportioned(parties, seats, "party").collect()} == _quotas(votes, seats)


def test_mix_meets_its_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "PART", 40)
    rng = random.Random(9)
    rows = [(i, "w " * rng.randint(0, 300), rng.choice("aaaaabcd"), "clash") for i in range(900)]
    rows += [(i, "tiny text", "e", "") for i in range(900, 903)] + [(903, None, "a", ""), (904, "no source " * 50, None, ""), (5, "same id", "a", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, part string")
    got = mixing.mixed(docs.repartition(5)).toPandas()
    assert Counter(zip(got.doc_id, got["size"])) == Counter((i, len((t or "").split())) for i, t, _, _ in rows)

    sizes = Counter()
    for _, text, source, _ in rows:
        sizes[source] += len((text or "").split())
    names = sorted([s for s in sizes if s is not None]) + [None]
    weights = {s: k % 3 + 1 for k, s in enumerate(names)}
    full, total = set(), sum(sizes.values())
    while True:  # share out again what full sources leave
        rate = Fraction(total - sum(3 * sizes[s] for s in full), sum(w for s, w in weights.items() if s not in full))
        new = {s for s in names if s not in full and rate * weights[s] > 3 * sizes[s]}
        if not new:
            break
        full |= new
    targets = {s: float(3 * sizes[s] if s in full else rate * weights[s]) for s in names}
    source_of = {(i, len((t or "").split())): s for i, t, s, _ in rows}
    got["source"] = [source_of[key] for key in zip(got.doc_id, got["size"])]
    for source in names:
        mine = got[got.source.isna() if source is None else got.source == source]
        assert np.allclose(mine.target, targets[source]) and set(mine.source_size) == {sizes[source]}
        parts = len(mine) // 40 + 1
        assert abs(mine.taken.sum() - targets[source]) <= 16 * parts
    assert (got.taken <= 3 * got["size"]).all() and abs(got.taken.sum() - total) <= 32 * len(names)
    again = mixing.mixed(docs.repartition(2)).toPandas()
    assert Counter(map(tuple, again.values)) == Counter(map(tuple, got.drop(columns="source").values))
    assert mixing.mixed(docs.where("false")).count() == 0

import random
import re
from collections import Counter

from reviewlens.llm import collocations


def by_brute_force(rows, least, longest, top):
    counts, total = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts.update((lang, tuple(words[i : i + n])) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    wanted = {key: a for key, a in counts.items() if len(key[1]) > 1 and a >= least}
    inside = set()
    for (lang, phrase), a in wanted.items():
        for n in range(2, len(phrase)):
            inside.update((lang, phrase[i : i + n]) for i in range(len(phrase) - n + 1) if a >= counts[lang, phrase[i : i + n]])
    found = {}
    for (lang, phrase), a in wanted.items():
        if (lang, phrase) in inside:
            continue
        cuts = []
        for k in range(1, len(phrase)):
            l, r = counts[lang, phrase[:k]], counts[lang, phrase[k:]]
            cuts.append((1000 * a * total[lang] // (l * r), k, l, r))
        score, _, l, r = min(cuts)
        found.setdefault(lang, []).append((-score, -a, " ".join(phrase).encode(), l, r))
    return {
        (lang, rank, phrase.decode(), -a, l, r, total[lang], -score)
        for lang, phrases in found.items()
        for rank, (score, a, phrase, l, r) in enumerate(sorted(phrases)[:top], 1)
    }


def mined(spark, rows, least, longest, top):
    docs = spark.createDataFrame([(*row, 1, 2) for row in rows], "lang string, text string, phrase int, times int")
    return {tuple(row) for row in collocations.mine_phrases(docs, least, longest, top).collect()}


def made_up_rows():
    rng = random.Random(5)
    words = ["la", "Maison", "blanche", "et", "ñu", "x\x00y", "a'b", "über", *[f"rare{i}" for i in range(300)]]
    weights = [30, 20, 20, 15, 5, 3, 3, 3, *[0.1] * 300]
    rows = []
    for i in range(400):
        text = "".join(word + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n"]) for word in rng.choices(words, weights, k=rng.randint(0, 60)))
        rows.append((["fr", "en", None, "und"][i % 4], text + rng.choice(["", " once upon a time there was", " la maison blanche et ñu"])))
    return [*rows, ("fr", None), ("fr", ""), ("de", "nur ein Satz"), ("en", "go " * 3000), *rows[:50]]


def test_equals_brute_force(spark):
    rows = made_up_rows()
    for least, longest, top in ((20, 5, 2000), (8, 5, 30), (15, 3, 2000), (10, 2, 2000)):
        assert mined(spark, rows, least, longest, top) == by_brute_force(rows, least, longest, top)


def test_nothing_frequent_and_empty_table(spark):
    assert mined(spark, [("fr", "un deux trois"), (None, None)], 100, 5, 10) == set()
    assert mined(spark, [], 100, 5, 10) == set()


def test_scores_pass_64_bits(spark):
    """Counts of a made-up corpus so large that the products need more than 64 bits."""
    counts = {"": 9 * 10**13, "new": 3 * 10**9, "york": 2 * 10**9, "new york": 19 * 10**8 + 7}
    score = 1000 * counts["new york"] * counts[""] // (counts["new"] * counts["york"])
    table = spark.createDataFrame([("en", 0 if not p else p.count(" ") + 1, p, c) for p, c in counts.items()], "lang string, length int, phrase string, times long")
    row, = collocations.rank_phrases(table, 10).collect()
    assert tuple(row) == ("en", 1, "new york", counts["new york"], counts["new"], counts["york"], counts[""], score)

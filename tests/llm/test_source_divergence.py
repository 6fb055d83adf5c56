"""Source divergence against working out every term of small made-up texts in memory."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from cabmeter.llm import source_divergence as sd

SCHEMA = "text string, lang string, source string, term string, n string, counts string, part int"


def counted_directly(rows, least_docs, top):
    n, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in terms]
        n[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    out = []
    for lang, times in docs.items():
        kept = [t for t, k in times.items() if k >= least_docs]
        groups = {s: own for (own_lang, s), own in n.items() if own_lang == lang}
        everything = sum(groups.values(), Counter())

        def p(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 1) // (total + len(kept)) for t in kept}

        f = lambda a, b: (a - b) * (a - b) // b
        by_source, by_lang = {s: p(own) for s, own in groups.items()}, p(everything)
        for s, own in by_source.items():
            pairs = [(-sum(f(own[t], q[t]) for t in kept), other.encode()) for other, q in by_source.items() if other != s]
            terms = [(-f(own[t], by_lang[t]), t.encode()) for t in kept if groups[s][t] and own[t] > by_lang[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    words = [a + b for a in ["Der", "tree", "of", "größe", "漢字", "stone"] for b in ["", "S", "ing", "-er", "1st", "é"]]
    texts = [" ".join(rng.choices(words, range(1, 37), k=rng.randint(1, 40))) for _ in range(120)]
    texts += [None, "", "12 ??", texts[0], texts[0], " ".join(rng.choices(words, k=5000))]
    rows = [(t, rng.choice(["de", "en", "en", None]), rng.choice(["a", "b", "é", None, ""])) for t in texts]
    return rows + [(None, "en", "silent"), ("x", "few", "a"), ("y z", "few", "b"), ("odd", "few", None), ("tree", "one", "a"), ("tree", "one", "a"), ("Tree", "one", "a")]


@pytest.mark.parametrize("least_docs,top", [(3, 200), (1, 4)])
def test_same_values_as_term_by_term(spark, rows, monkeypatch, least_docs, top):
    monkeypatch.setattr(sd, "PART", 10)
    monkeypatch.setattr(sd, "AT_ONCE", 50)
    docs = spark.createDataFrame([(*row, "clash", "clash", "clash", 0) for row in rows], SCHEMA).repartition(3)
    got = sd.source_divergence(docs, least_docs, top)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, got.collect())) == counted_directly(rows, least_docs, top)


def test_runs_cover_columns():
    counts, lengths = np.array([0, 0, 3, 3, 0]), np.array([2, 1, 1, 5, 1])
    starts, values = sd.column_runs(counts, lengths)
    assert starts.tolist() == [0, 3, 9] and values.tolist() == [0, 3, 0]
    # p is 1 for three terms, then 4 for six and 1 for one; q is 2 throughout.
    assert sd.run_sum((starts, np.array([1, 4, 1])), (np.array([0]), np.array([2])), 10) == (12, 10)


def test_empty_table_has_no_sources(spark):
    assert sd.source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0

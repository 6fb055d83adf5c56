"""Corpus queries over a folder of tables against plain versions of what they return."""

import hashlib
import itertools
import random
import re
import zlib

import pytest

from cabmeter.llm import queries

SPACE = re.compile(r"[^\x20\x09-\x0D]+")
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(12)
    word = lambda: "".join(rng.choice("aeioustrlnÄß") for _ in range(rng.randint(2, 7)))
    texts = [" ".join(word() for _ in range(rng.randint(5, 80))) for _ in range(60)]
    texts += [t + " End" for t in texts[:10]] + [texts[20].upper(), " ".join(texts[21].split()[:-1]), "two words", "Two  WORDS", "", " \t", None]
    # Made-up contact data.
    texts += ["é mail a.b@ex-ample.org, c@d or 10.0.0.1 and 300.1.1.1", "pay 4111 1111 1111 1111 or 4111 1111 1111 1112 😀 call +1 (555) 010-9999", "+12 34 is short"]
    return [(i * 3, t, ["x", "y", None][i % 3]) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, "doc_id bigint, text string, source string").write.parquet(f"{root}/documents.parquet")
    labels = [(i, int(n % 2)) for n, (i, _, _) in enumerate(rows)]
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(f"{root}/labels.parquet")
    return root


def _passes(kind, found):
    digits = re.sub(r"[^0-9]", "", found)
    if kind == "ip":
        return all(int(part) <= 255 for part in found.split("."))
    if kind == "card":
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return 13 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def test_personal_data_counts_and_digests(spark, folder, rows):
    got = {r.doc_id: r for r in queries.personal_data_spans(spark, folder).collect()}
    total = 0
    for i, text, _ in rows:
        spans = [(k, m.start(), m.end()) for k, p in PATTERNS.items() for m in re.finditer(p, text or "") if _passes(k, m[0])]
        listed = [f"{k}:{a}:{b}" for k, a, b in spans]
        assert [got[i][f"n_{k}"] for k in PATTERNS] == [sum(s[0] == k for s in spans) for k in PATTERNS]
        assert got[i].base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(got[i].spans.split(","))
        total += len(spans)
    assert total >= 4


def test_near_duplicates_equal_comparing_all_pairs(spark, folder, rows):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = {}
    for i, text, _ in rows:
        words = SPACE.findall((text or "").translate(lower))
        sets[i] = {tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    least = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                least[a] = least[b] = min(least[a], least[b])
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in queries.near_duplicate_groups(spark, folder).collect()}
    assert got == {i: (len(s), least[i], least[i] == i) for i, s in sets.items()}
    assert len(set(least.values())) < len(sets) - 5


def test_mix_takes_whole_copies_near_its_targets(spark, folder, rows):
    got = {r.doc_id: r for r in queries.source_mix(spark, folder).collect()}
    size = {i: len(SPACE.findall(t or "")) for i, t, _ in rows}
    own = {s: sum(size[i] for i, _, source in rows if source == s) for s in ("x", "y", None)}
    # Weights 3, 1 and 2 share one and a half times all words; a source gives twice its own at most.
    left, open_, target = 1.5 * sum(own.values()), {"x": 3, "y": 1, None: 2}, {}
    while over := [s for s, w in open_.items() if left * w / sum(open_.values()) > 2 * own[s]]:
        for s in over:
            target[s] = 2 * own[s]
        left -= sum(target[s] for s in over)
        open_ = {s: w for s, w in open_.items() if s not in over}
    target |= {s: left * w / sum(open_.values()) for s, w in open_.items()}
    for i, _, source in rows:
        assert (got[i].size, got[i].source_size) == (size[i], own[source]) and got[i].target == pytest.approx(target[source])
        assert got[i].taken in (0, size[i], 2 * size[i])
    for s in own:
        assert abs(sum(got[i].taken for i, _, source in rows if source == s) - target[s]) <= max(size.values()) / 2


def test_quality_is_held_out_by_id_and_labels_of_those_are_not_used(spark, folder, rows, tmp_path):
    got = {r.doc_id: r for r in queries.quality_scores(spark, folder).collect()}
    held_out = {i: zlib.crc32(str(i).encode()) % 5 == 0 for i, _, _ in rows}
    assert {i: r.held_out for i, r in got.items()} == held_out
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3) for r in got.values())
    # Other labels on held-out rows change nothing.
    spark.read.parquet(f"{folder}/documents.parquet").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(n % 2) ^ int(held_out[i])) for n, (i, _, _) in enumerate(rows)]
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    again = {r.doc_id: r.score for r in queries.quality_scores(spark, str(tmp_path)).collect()}
    assert again == pytest.approx({i: r.score for i, r in got.items()}, abs=1e-9)

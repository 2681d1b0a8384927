import math
import re
from collections import Counter

import numpy as np

from rows import ODD, PROSE, documents

from clinicflow.llm.quality_rules import document_quality, judged
from clinicflow.llm.tables import keyed


def statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    uses, repeated, seen, lines = Counter(windows), set(), set(), 0
    for i, window in enumerate(windows):
        if uses[window] > 1:
            repeated.update(range(i, i + 5))
    for line in (text or "").split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            lines += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), lines, len(repeated)


def counts(r):
    return r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words


def test_statistics_equal_plain_counting_and_clean_documents_stay(spark, odd, sf01):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf01}/documents.parquet").collect()}
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf01}/labels.parquet").collect()}
    found = document_quality(spark, sf01).collect()
    assert {r.doc_id: counts(r) for r in found} == {i: statistics(t) for i, t in texts.items()}
    assert all(r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words) for r in found)
    judged_bad = [r.kept for r in found if labels.get(r.doc_id) == 0]
    assert all(r.kept or r.base_failed for r in found if labels.get(r.doc_id) == 1)
    assert sum(judged_bad) < 0.2 * len(judged_bad)
    rows = [r.text for r in spark.read.parquet(f"{odd}/documents.parquet").collect()]
    assert Counter(map(counts, document_quality(spark, odd).collect())) == Counter(map(statistics, rows))


def test_odd_rows_and_empty_table(spark):
    repeats = [(20, "a b c d e a b c d e f", "a"), (21, "x x x x x x x x", "a"), (22, "l m\n\nl m\n \nl m \nl m", "a")]
    found = judged(keyed(documents(spark, ODD + repeats))).collect()
    assert Counter((r.doc_id, *counts(r)) for r in found) == Counter((i, *statistics(t)) for i, t, _ in ODD + repeats)
    assert not {r.doc_id for r in found if r.kept} & {4, 5, 6, 7, 8, 10}
    assert judged(keyed(documents(spark, []))).count() == 0


def test_outliers_are_judged_within_their_source(spark):
    """In a source of tables, bars are normal; in prose they are not."""
    bars = lambda i: " | ".join(f"{w}{i}" for w in PROSE.split())
    prose = [(i, f"{PROSE} and number {i}", "prose") for i in range(200)]
    tables = [(1000 + i, bars(i), "tables") for i in range(200)]
    found = {r.doc_id: r.kept for r in judged(keyed(documents(spark, [*prose, *tables, (5000, bars(5), "prose")]))).collect()}
    assert not found.pop(5000) and all(found.values())


def test_many_outliers_do_not_hide_each_other(spark):
    """Two fifths of a source are made-up junk full of symbols and long words."""
    junk = lambda i: " ".join(f"{w}{w}{w}{i} $$$ ###" for w in PROSE.split())
    rows = [(i, junk(i) if i % 5 < 2 else f"{PROSE} and number {i}", "forum") for i in range(500)]
    found = {r.doc_id: r.kept for r in judged(keyed(documents(spark, rows))).collect()}
    assert found == {i: i % 5 >= 2 for i in range(500)}


def test_small_sources_are_judged_by_themselves(spark):
    """Clean tables stay in sources of any size; made-up junk is found in a source of eight documents."""
    bars = lambda i: " | ".join(f"{w}{i}" for w in PROSE.split())
    rows = [(100 * s + i, f"{PROSE} and number {i}", f"prose {s}") for s in range(1, 11) for i in range(40)]
    rows += [(10_000 * n + i, bars(i), f"tables {n}") for n in (1, 2, 3, 20) for i in range(n)]
    rows += [(i, " ".join(f"{w}{w}{w} $$$ ###" for w in PROSE.split()) if i == 3 else f"{PROSE} and number {i}", "small") for i in range(8)]
    found = judged(keyed(documents(spark, rows))).collect()
    assert [r.doc_id for r in found if not r.kept] == [3]


def test_long_texts_stay_beside_short_ones(spark):
    """Short and long documents of one kind: prose of long words, and tables full of symbols."""
    longer = lambda w, i: f"{w}{w}x{i}"
    line = lambda i, n: " ".join(longer(w, i * 500 + k) for k in range(n) for w in PROSE.split())
    table = lambda i, n: " | ".join(f"{w}{i}y{k}" for k in range(n) for w in PROSE.split())
    rows = [(1000 * s + i, make(i, 1 if i < 300 else 60), name) for s, (name, make) in enumerate({"prose": line, "tables": table}.items()) for i in range(360)]
    found = judged(keyed(documents(spark, rows))).collect()
    assert [r.doc_id for r in found if not r.kept] == []


def plain_verdicts(rows):
    """The verdicts by numpy: rows of (language, source, words, then four counts)."""
    spreads, pulls = np.array([0.25, 0.08, 0.025, 0.08]), np.array([100, 50, 100, 50])
    lower = lambda values, share: np.sort(values, axis=0)[max(math.ceil(share * len(values)), 1) - 1]
    groups = {}
    for at, (lang, source, *counts) in enumerate(rows):
        groups.setdefault((lang, source), []).append((at, *counts))
    data, found = {}, {}
    for name, members in groups.items():
        words, counts = np.array([m[1] for m in members], float)[:, None], np.array([m[2:] for m in members], float)
        shares = (counts + pulls * lower(counts / words, 0.5)) / (words + pulls)
        shares[:, 1:] = np.sqrt(shares[:, 1:])
        data[name] = shares / spreads
    distance = lambda x, mean, cov: np.einsum("ij,jk,ik->i", x - mean, np.linalg.inv(cov), x - mean)
    estimates = {}
    for name, x in data.items():
        middle = lower(x, 0.5)
        estimates[name] = middle, np.diag(1 + (1.4826 * lower(abs(x - middle), 0.5)) ** 2), None
    for _ in range(4):
        cores = {}
        for name, x in data.items():
            d = distance(x, *estimates[name][:2])
            cores[name] = x[d <= lower(d, 0.501) * (1 + 1e-12)]
        scatter = {name: 2.109 * len(c) * np.cov(c.T, bias=True) for name, c in cores.items()}
        for name, core in cores.items():
            same = [other for other in cores if other[0] == name[0]]
            free, all_free = len(core) - 1, max(sum(len(cores[o]) - 1 for o in same), 1)
            shared = sum(scatter[o] for o in same) / all_free
            cov = (scatter[name] + 50 * shared) / (free + 50) + np.eye(4)
            estimates[name] = core.mean(axis=0), cov, (free + 50) ** 2 / (free + (2500 + 100 * free) / all_free)
    for name, x in data.items():
        mean, cov, rows_behind = estimates[name]
        d = distance(x, mean, cov)
        d *= 3.357 / max(3.357, lower(d, 0.5))
        half, near = max(rows_behind - 3, 0) / 2, rows_behind / (rows_behind + d)
        chance = near**half * (1 + half * (1 - near))
        found |= {m[0]: c >= 1e-6 for m, c in zip(groups[name], chance)}
    return found


def test_verdicts_equal_plain_estimates(spark, sf01):
    texts = {r.doc_id: r for r in spark.read.parquet(f"{sf01}/documents.parquet").collect()}
    passed = [r for r in document_quality(spark, sf01).collect() if not r.base_failed]
    rows = [(texts[r.doc_id].lang, texts[r.doc_id].source, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in passed]
    plain = plain_verdicts(rows)
    assert [r.kept for r in passed] == [plain[i] for i in range(len(passed))]
    assert not all(plain.values())

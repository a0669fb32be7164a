"""SimHash links, filter audits and periodic runs on small made-up tables, against plain Python versions."""

import collections
import hashlib
import itertools
import random
import re
from fractions import Fraction

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from sparkelt.llm import simhash
from sparkelt.llm.filter_audit import audit_text_filters
from sparkelt.llm.periodic_runs import find_runs, periodic_runs
from sparkelt.llm.pseudonyms import pseudonymise
from sparkelt.llm.simhash import ERRORS, link_fingerprints, simhash_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, lang string, part string, `print` string"


def prose(seed, words=120):
    pick = random.Random(seed)
    return " ".join(f"w{pick.randrange(300)}" for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    long = " ".join(f"n{i % 977}" for i in range(200_000))
    texts = [prose(i) for i in range(20)] + [prose(3), prose(4) + " end", prose(5).upper(), None, "", " \n", "one", "A B $",
                                             "ab " * 9, "ab cd " * 5 + "x", long, long, "naïve İstanbul 東京 " * 4]
    langs = ["en", "de", None, ""]
    rows = [(i * 7 % 31, text, langs[i % 4], "x", None) for i, text in enumerate(texts[:31])]
    rows += [(100, texts[31], "en", "y", "z"), (101, texts[32], "de", None, "z"), rows[0], (None, texts[1], "fr", "x", "z")]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def plain_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
    words = WORD.findall(lowered)
    shingles = [" ".join(words[i:i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_roots(prints):
    """The least member of every fingerprint's component, by comparing all pairs."""
    root = {p: p for p in prints}

    def find(p):
        while root[p] != p:
            p = root[p]
        return p
    for a, b in itertools.combinations(sorted(prints), 2):
        if (a ^ b).bit_count() <= ERRORS:
            one, two = find(a), find(b)
            root[max(one, two)] = min(one, two)
    return {p: find(p) for p in prints}


def test_fingerprints_and_components_equal_brute_force(docs):
    rows = [(row.doc_id, plain_fingerprint(row.text)) for row in docs.collect()]
    root = plain_roots({p for _, p in rows})
    least = {}
    for doc_id, p in rows:
        if doc_id is not None:
            least[root[p]] = min(doc_id, least.get(root[p], doc_id))
    wanted = collections.Counter((doc_id, f"{p:016x}", least[root[p]]) for doc_id, p in rows)
    assert collections.Counter(map(tuple, simhash_components(docs).collect())) == wanted


def test_long_texts_are_hashed_in_parts(monkeypatch):
    text = prose(1, 1000)
    whole = simhash.fingerprint(text)
    monkeypatch.setattr(simhash, "_SHINGLES_AT_ONCE", 64)
    assert simhash.fingerprint(text) == whole == plain_fingerprint(text)


def test_near_fingerprints_share_a_key():
    rng = np.random.default_rng(5)
    one = rng.integers(0, 2**63, 20_000).astype(np.uint64) << np.uint64(1)
    keys, two = simhash.keys(one), one.copy()
    for _ in range(ERRORS):
        two ^= np.uint64(1) << rng.integers(0, 64, len(one)).astype(np.uint64)
        other = simhash.keys(two)
        assert np.any([(other == keys[:, [at]]).any(axis=1) for at in range(keys.shape[1])], axis=0).all()


def test_a_crowd_of_fingerprints_is_linked_in_blocks(spark):
    pick = random.Random(2)
    base = pick.getrandbits(62)
    crowd = {base ^ sum({1 << pick.randrange(40) for _ in range(pick.randrange(9))}) for _ in range(400)}
    crowd |= {pick.getrandbits(62) for _ in range(50)}
    found = link_fingerprints(spark.createDataFrame([(p,) for p in crowd], "print bigint"), block=16).collect()
    groups = collections.defaultdict(set)
    for row in found:
        groups[row.root].add(row.print)
    wanted = collections.defaultdict(set)
    for p, root in plain_roots(crowd).items():
        wanted[root].add(p)
    assert sorted(map(sorted, groups.values())) == sorted(sorted(g) for g in wanted.values() if len(g) > 1)


def plain_audit(docs, labels):
    good = {row.doc_id for row in labels if row.quality == 1}
    toxic = {row.doc_id for row in labels if row.toxic == 1}
    first, parts, out = {}, collections.defaultdict(list), collections.Counter()
    for row in docs:
        if row.doc_id is not None:
            first[row.text or ""] = min(row.doc_id, first.get(row.text or "", row.doc_id))
    for row in docs:
        text = row.text or ""
        words = WORD.findall(text)
        tests = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": re.search("[#$%&*|]", text),
                 "E": row.doc_id is not None and first[text] < row.doc_id}
        parts[row.lang or ""].append(({name for name, fails in tests.items() if fails}, row.doc_id in good, row.doc_id in toxic))
    for part, rows in parts.items():
        steps, total = [], collections.Counter()
        for order in itertools.permutations("ABCDE"):
            left, gone = rows, []
            for at, name in enumerate(order):
                out_now, left = [r for r in left if name in r[0]], [r for r in left if name not in r[0]]
                total[name] += len(out_now)
                steps.append((name, (part, "".join(order), at + 1, len(left), len(out_now), sum(name in r[0] for r in gone),
                                     sum(r[0] == {name} for r in rows), sum(r[1] for r in out_now), sum(r[2] for r in out_now))))
                gone += out_now
        out.update((*row, total[name]) for name, row in steps)
    return out


def test_filter_audit_equals_applying_the_filters(spark, docs):
    labels = spark.createDataFrame([(i, i % 2, (i % 3 == 0) * 1) for i in range(0, 30, 2)] + [(4, 1, None), (4, None, 1), (None, 1, 1)],
                                   "doc_id bigint, quality int, toxic int")
    found = collections.Counter(map(tuple, audit_text_filters(docs, labels).collect()))
    assert found == plain_audit(docs.collect(), labels.collect())


def plain_runs(words):
    out = []
    for period in range(1, len(words) // 4 + 1):
        same = [words[i] == words[i + period] for i in range(len(words) - period)] + [False]
        start = 0
        for i, equal in enumerate(same):
            if not equal:
                run = words[start:i + period]
                if len(run) >= max(6, 4 * period) and i > start and not any(run[d:] == run[:-d] for d in range(1, period)):
                    out.append((start, len(run), period))
                start = i + 1
    return sorted(out, key=lambda run: (run[0], run[2]))


def test_runs_equal_brute_force():
    pick = random.Random(7)
    for _ in range(1500):
        words = [pick.randrange(pick.choice([1, 2, 3, 40])) for _ in range(pick.randrange(1, 120))]
        for _ in range(pick.randrange(3)):
            start = pick.randrange(len(words))
            period = pick.randrange(1, len(words) // 5 + 2)
            for i in range(start + period, pick.randrange(start, len(words)) + 1):
                words[i] = words[i - period]
        assert find_runs(np.array(words)) == plain_runs(words)


def test_run_reports(docs):
    def sha(text):
        return hashlib.sha256(text.encode()).hexdigest()

    rows = docs.where("text is null or length(text) < 5000").select("text", periodic_runs(F.col("text")).alias("runs")).collect()
    for text, runs in rows:
        words = WORD.findall(text or "")
        found = plain_runs(words)
        dropped = {i for start, length, period in found for i in range(start + period, start + length)}
        best = min(found, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=(None,) * 3)
        assert tuple(runs) == (len(found), *best, 1000 * best[1] // best[2] if found else None,
                               sha("".join("%d,%d,%d\n" % run for run in found)),
                               sha(" ".join(word for i, word in enumerate(words) if i not in dropped)))
    long = docs.where("length(text) > 5000").select(periodic_runs(F.col("text")).alias("runs")).select("runs.*").first()
    assert (long.n_runs, long.start, long.length, long.period) == (1, 0, 200_000, 977)


def test_empty_tables(spark, docs):
    none = docs.where("false")
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    assert simhash_components(none).count() == audit_text_filters(none, labels).count() == 0
    assert none.select(periodic_runs(F.col("text"))).count() == 0


def test_pipeline_stages_keep_the_columns_and_clean_documents(spark, tmp_path):
    import corpus_pipeline

    texts = [prose(i, 60) for i in range(30)] + [prose(1, 60), prose(2, 60) + " end", None, ""]
    docs = spark.createDataFrame([(i, text, "en", "s", 1) for i, text in enumerate(texts)], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(9)], "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, str(tmp_path))
        assert left.columns == docs.columns
        kept = {row.doc_id for row in left.collect()}
        assert kept == set(range(34)) - {"exact dedup": {1, 32}, "near duplicates": {1, 2, 32}}.get(name, set()), name
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {row.doc_id for row in packed.select("doc_id").distinct().collect()} == set(range(34)) - {1, 2, 32}

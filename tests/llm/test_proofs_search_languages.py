"""Manifest proofs, ranked search and language identification on small rows made up for the tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

from logtable.llm import hash_manifest, language_centroids, queries, term_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, at string, tree string"  # the last three clash
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def small(text):
    return text and "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def texts():
    rng = random.Random(3)
    words = ["alpha", "The", "of", "naïve", "ÉTÉ", "x-ray", "snake_case", "日本", "v2"] + [f"w{i}" for i in range(30)]
    return [None, "", "  ", "?!", "The", "the THE The", "word " * 30_000, *[" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(90)]] * 2


def write(spark, rows, folder):
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    return str(folder)


def joined(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(doc_id, text, lang, source, n_chars):
    return joined(*["-" if x is None else f"{len(str(x).encode())}:{x}" for x in (doc_id, source, lang, n_chars, text)])


def levels(nodes):
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([joined(*found[-1][i:i + 8]) for i in range(0, len(found[-1]), 8)])
    return found


def path(tree, i):
    for nodes in tree[:-1]:
        first = i - i % 8
        yield nodes[first:i], nodes[i + 1:first + 8]
        i //= 8


def test_proofs_match_trees_built_in_memory(spark, tmp_path):
    langs = ["en"] * 6 + [None, "de", "é"]
    rows = [(i * 7, text, langs[i % 9] if i else "one", "web" if i % 5 else None, i if i % 4 else None, "x", "y", "z") for i, text in enumerate(texts() * 4)]
    found = {r["doc_id"]: r for r in queries.document_proofs(spark, write(spark, rows, tmp_path)).collect()}
    groups = defaultdict(list)
    for row in rows:
        groups[row[2]].append(row[:5])
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = {name: levels([leaf(*row) for row in groups[name]]) for name in names}
    top = levels([trees[name][-1][0] for name in names])
    assert len(found) == len(rows) and max(map(len, trees.values())) > hash_manifest.KEPT_EVERY + 1
    for n, name in enumerate(names):
        for i, row in enumerate(groups[name]):
            runs = [*path(trees[name], i), *path(top, n)]
            node = leaf(row[0], small(row[1]), *row[2:]) if zlib.crc32(str(row[0]).encode()) % 3 == 0 else leaf(*row)
            for before, after in runs:
                node = joined(*before, node, *after)
            got = found[row[0]]
            assert (got["leaf"], got["subroot"], got["root"], got["folded_root"]) == (leaf(*row), trees[name][-1][0], top[-1][0], node)
            assert got["proof_sha256"] == joined(*[x for before, after in runs for x in before + after])
            assert got["verified"] == (node == top[-1][0])


def test_repeated_rows_are_leaves_of_their_own_and_no_rows_give_none(spark, tmp_path):
    row = (5, "same", None, None, None, None, None, None)
    found = queries.document_proofs(spark, write(spark, [row] * 3, tmp_path / "a")).collect()
    assert len(found) == 3 and {r["root"] for r in found} == {joined(*[leaf(*row[:5])] * 3)} and all(r["verified"] for r in found)
    assert queries.document_proofs(spark, write(spark, [], tmp_path / "b")).collect() == []


def ranked(documents, items, k):
    """Scores by going through every document for every item."""
    terms = {doc_id: Counter(TERM.findall(small(text) or "")) for doc_id, text in documents}
    terms = {doc_id: found for doc_id, found in terms.items() if found}
    length, df = sum(map(Counter.total, terms.values())), Counter(t for found in terms.values() for t in found)
    for item, text in items:
        scores = Counter()
        for doc_id, found in terms.items():
            m = 10 + 90 * found.total() * len(terms) // length
            for t in set(TERM.findall(small(text) or "")) & found.keys():
                weight = math.floor(1000 * math.log((2 * len(terms) + 2) / (2 * df[t] + 1)))
                scores[doc_id] += weight * (1_000_000_000 * found[t] // (1000 * found[t] + 8 * m))
        best = sorted((-score, doc_id) for doc_id, score in scores.items() if score > 0)[:k]
        yield from ((item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(best, 1))


@pytest.mark.parametrize("block", [7, 1000])
def test_ranking_matches_a_search_of_every_document(spark, monkeypatch, block):
    monkeypatch.setattr(term_pipeline, "BLOCK", block)
    documents = list(enumerate(texts()))
    items = [(i, text) for i, text in enumerate(texts()[:40])] + [(100, "nowhere_ found"), (101, "w1 W1 w2!w3")]
    found = term_pipeline.rank_documents(spark.createDataFrame([(i, text, "clash", 1) for i, text in documents], "doc_id long, text string, n string, block int"),
                                         spark.createDataFrame(items + items[-1:], "item long, text string"), "item", 4)
    assert sorted(map(tuple, found.collect())) == sorted(ranked(documents, items, 4))


def test_ranking_of_empty_tables(spark):
    none, one = (spark.createDataFrame(rows, "doc_id long, text string") for rows in ([], [(1, "a b"), (None, "a")]))
    items = one.withColumnRenamed("doc_id", "item")
    assert term_pipeline.rank_documents(none, items, "item").count() == 0
    assert term_pipeline.rank_documents(one, items.limit(0), "item").count() == 0
    assert {r["doc_id"] for r in term_pipeline.rank_documents(one, items, "item").collect()} == {1}


def test_languages_of_texts_that_were_not_learnt_from(spark):
    rng = random.Random(8)
    syllables = {"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "ung", "er", "ein"], "cc": ["ción", "os", "que", "ll"]}

    def prose(lang):
        return " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(rng.randint(4, 60)))

    rows = [(i, prose(lang), lang) for i in range(300) for lang in [("aa", "aa", "aa", "bb", "cc")[i % 5]]]
    odd = [(900, None, "aa"), (901, "", "bb"), (902, "12 + 3 = ?", "cc"), (903, "x", None), (904, "Ж", None), (904, "Ж", None), (905, prose("bb").upper() * 3000, None)]
    documents = spark.createDataFrame([(*row, "clash") for row in rows + odd], "doc_id long, text string, lang string, score string")
    languages = language_centroids.learn(documents.filter("doc_id % 3 > 0"), sample=40)
    found = [tuple(r) for r in language_centroids.identify(documents, languages).collect()]
    assert len(found) == len(rows) + len(odd)
    got = {doc_id: (lang, score, accepted) for doc_id, lang, score, accepted in found}
    assert all(got[doc_id][0] == lang for doc_id, _, lang in rows) and all(0 <= score <= 1 for _, score, _ in got.values())
    assert got[900] == got[901] == got[902] == ("und", 0.0, False)
    assert got[904][0] in syllables and not got[904][2]  # far from every language
    assert got[905][0] == "bb"
    nothing = language_centroids.learn(documents.limit(0))
    assert {r["lang"] for r in language_centroids.identify(documents, nothing).collect()} == {"und"}
    assert language_centroids.identify(documents.limit(0), languages).count() == 0

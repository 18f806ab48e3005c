import re
from itertools import combinations

import numpy as np
import pytest

import corpus_pipeline
from payrail.llm import near_duplicates as nd
from payrail.llm.components import connected_components
from payrail.llm.shingles import shingle_set
from tests.llm.conftest import prose


def edited(text, places):
    words = text.split()
    for k in places:
        words[k] = f"edit{k}"
    return " ".join(words)


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def components(texts):
    """Smallest linked position of each text, by comparing all pairs of full sets."""
    sets, root = [shingles(x) for x in texts], list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, j in combinations(range(len(texts)), 2):
        both, either = len(sets[i] & sets[j]), len(sets[i] | sets[j])
        if either and 100 * both >= 85 * either:
            a, b = sorted((find(i), find(j)))
            root[b] = a
    return [find(i) for i in range(len(texts))]


@pytest.fixture(scope="module")
def copies():
    """Groups of copies with more and more edits, so that links run through chains."""
    texts = []
    for group in range(6):
        base = prose(150, group)
        texts += [edited(base, range(0, 12 * n, 12)) for n in range(7)]
        texts += [base.upper(), base.replace(" ", "\n\t"), prose(150, 100 + group)]
    return [*texts, "two words", "Two  words", "", None]


def test_equals_comparing_all_pairs(documents, copies):
    rows = nd.near_duplicates(documents(copies)).collect()
    assert {r.doc_id: r.component_id for r in rows} == dict(enumerate(components(copies)))
    assert {r.doc_id: r.n_shingles for r in rows} == {
        i: len(shingles(x)) for i, x in enumerate(copies)}


def test_groups_larger_than_a_block(documents, copies, monkeypatch):
    monkeypatch.setattr(nd, "BLOCK", 3)
    rows = nd.near_duplicates(documents(copies)).collect()
    assert {r.doc_id: r.component_id for r in rows} == dict(enumerate(components(copies)))


def test_odd_rows(odd_documents):
    rows = nd.near_duplicates(odd_documents).collect()
    assert len(rows) == odd_documents.count()
    assert all(r.kept for r in rows)
    kept = nd.without_near_duplicates(odd_documents)
    assert kept.columns == odd_documents.columns
    assert kept.where("doc_id = 5").count() == 2 and kept.where("doc_id is null").count() == 2
    assert nd.near_duplicates(odd_documents.limit(0)).count() == 0


def test_training_documents_lose_copies_from_80_percent(spark, documents):
    base = prose(150, 1)
    copy = edited(base, [20, 60, 100])
    both, either = (len(f(shingles(base), shingles(copy))) for f in (set.intersection, set.union))
    assert 0.8 <= both / either < 0.85
    kept = corpus_pipeline.near_duplicates(spark, documents([base, copy, prose(150, 2)]), "")
    assert {r.doc_id for r in kept.collect()} == {0, 2}
    assert nd.bands_for(85) == nd.BANDS and (1 - 0.8 ** nd.ROWS) ** nd.bands_for(80) <= 5e-5


def test_posterior_bounds_keep_similar_pairs():
    random = np.random.default_rng(0)
    for n, least in nd.least_agreements(85):
        assert (random.binomial(n, 0.85, 20_000) < least).mean() < 0.01
        assert (random.binomial(n, 0.4, 20_000) < least).mean() > 0.99


def test_shingles_across_blocks(monkeypatch):
    monkeypatch.setattr("payrail.llm.shingles.WORDS_AT_ONCE", 7)
    text = prose(40, 5)
    assert len(shingle_set(text)) == 36
    assert len(np.intersect1d(shingle_set(text), shingle_set(f"new {text}"))) == 36


def test_components_of_a_long_chain(spark):
    links = spark.range(60).selectExpr("id as a", "id + 1 as b")
    assert {r.root for r in connected_components(links).collect()} == {0}
    assert connected_components(links.limit(0)).count() == 0


def test_parts_of_a_document_are_not_lost(documents):
    shared = prose(60, 1)
    docs = documents([shared, prose(60, 2)]).union(documents([shared], 7)).union(
        documents([prose(60, 3)], 7)).union(documents([prose(60, 2)], 1))
    kept = sorted((r.doc_id, r.text) for r in nd.without_near_duplicates(docs).collect())
    assert kept == sorted([(0, shared), (1, prose(60, 2)), (7, shared), (7, prose(60, 3))])


def test_texts_are_moved_once_to_drop_copies(spark, capsys):
    docs = spark.createDataFrame([(1, "a b c d e f"), (1, "a b c d e f"), (2, "a b c d e f"),
                                  (3, "other words"), (None, "x")], "doc_id long, text string")
    left = nd.without_near_duplicates(docs)
    assert sorted(x["doc_id"] or 0 for x in left.collect()) == [0, 1, 3]
    capsys.readouterr()
    left.explain()
    assert not re.search(r"hashpartitioning\(doc_id#\d+L?, text", capsys.readouterr().out)

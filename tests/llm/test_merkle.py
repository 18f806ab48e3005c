"""Proofs and folded roots against a plain tree built in one place."""

import hashlib

import pytest
from pyspark.sql import functions as F

from payrail.llm import merkle


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    values = [None if x is None else str(x) for x in (row.doc_id, row.source, row.lang, row.n_chars, text)]
    return digest(*["-" if x is None else f"{len(x.encode())}:{x}" for x in values])


def climb(nodes, at):
    """The root above ``nodes``, and the siblings on the way from position ``at``."""
    siblings = []
    while len(nodes) > 1:
        run = at // 8 * 8
        siblings += nodes[run:at] + nodes[at + 1:run + 8]
        nodes, at = [digest(*nodes[k:k + 8]) for k in range(0, len(nodes), 8)], at // 8
    return nodes[0], siblings


def plain(rows):
    """(doc_id, leaf, subroot, root, proof, folded root) of each (row, current text)."""
    trees = {}
    for row, text in rows:
        trees.setdefault(row.lang, []).append((row.doc_id, leaf(row, row.text), leaf(row, text)))
    order = sorted(trees, key=lambda x: (x is not None, (x or "").encode()))
    for tree in trees.values():
        tree.sort(key=lambda x: (x[0] is not None, x[0] or 0, x[1]))
    subroots = [climb([x[1] for x in trees[lang]], 0)[0] for lang in order]
    for k, lang in enumerate(order):
        leaves = [x[1] for x in trees[lang]]
        for at, (doc_id, own, found) in enumerate(trees[lang]):
            subroot, lower = climb(leaves, at)
            root, upper = climb(subroots, k)
            new, _ = climb([*leaves[:at], found, *leaves[at + 1:]], at)
            folded, _ = climb([*subroots[:k], new, *subroots[k + 1:]], k)
            yield doc_id, own, subroot, root, digest(*lower, *upper), folded


def proofs(docs, changed, levels=4):
    own = merkle.leaf_digest()
    found = F.when(changed, merkle.leaf_digest(text=F.upper("text"))).otherwise(own)
    return merkle.document_proofs(docs.withColumns({"leaf": own, "found": found}), levels)


def compare(docs, every, levels=4):
    changed = F.coalesce(F.col("doc_id"), F.lit(0)) % every == 0
    rows = [(r, r.text and r.text.upper() if (r.doc_id or 0) % every == 0 else r.text)
            for r in docs.collect()]
    result = proofs(docs, changed, levels).collect()
    assert all(r.verified == (r.folded_root == r.root) for r in result)
    key = lambda x: tuple((v is not None, v or 0) for v in x)
    assert sorted((tuple(r)[:6] for r in result), key=key) == sorted(plain(rows), key=key)


# With one level a block, trees of these sizes need several tables of nodes.
@pytest.mark.parametrize("levels", [1, 4])
def test_proofs(documents, levels):
    docs = documents([f"text é {n}" for n in range(90)])
    lang = F.expr("case when doc_id < 65 then 'en' when doc_id < 74 then 'de' when doc_id = 74 then"
                  " null when doc_id = 75 then '' else concat('x', doc_id % 9) end")
    compare(docs.withColumn("lang", lang).repartition(5), 3, levels)


def test_odd_documents(odd_documents):
    compare(odd_documents, 2)
    assert proofs(odd_documents.limit(0), F.lit(True)).count() == 0


def test_single_document_is_its_own_root(documents):
    row, = proofs(documents(["alone"]), F.lit(False)).collect()
    assert row.root == row.subroot == row.leaf == row.folded_root
    assert row.verified and row.proof_sha256 == digest()

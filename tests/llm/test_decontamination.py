import re

from payrail.llm import decontamination as dc
from tests.llm.conftest import prose


def words(text):
    return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub(
        "[A-Z]", lambda x: x[0].lower(), text or ""))


def expected(text, items):
    """Words hit and items found, by trying every window at every place."""
    there, hit, found = words(text), set(), set()
    for item, passage in items:
        held = words(passage)
        n = min(10, len(held))
        for j in range(len(held) - n + 1 if n else 0):
            for k in range(len(there) - n + 1):
                if there[k:k + n] == held[j:j + n]:
                    hit.update(range(k, k + n))
                    found.add(str(item))
    return len(there), len(hit), sorted(found)


def test_equals_trying_every_window(spark, documents, odd_documents):
    passage = prose(25, 1)
    items = [(1, passage), (20, prose(12, 2)), (3, "short Élan item"), (4, None), (5, "--"),
             (20, prose(12, 2)), (6, "solo")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    part = passage.split()
    texts = [prose(30, 3), f"{prose(9, 4)} {passage.upper()}! {prose(9, 5)}", " ".join(part[:9]),
             " ".join(part[:10]), "-".join(part[3:20]) + " x " + " ".join(part[:11]), None, "",
             "a short Élan item", "a short élan item", f"{prose(12, 2)} solo {passage} solo"]
    for docs in (documents(texts), odd_documents):
        rows = dc.find_benchmark_passages(docs, benchmark).collect()
        assert sorted((str(r.doc_id), r.n_words, r.n_hit, r.items) for r in rows) == sorted(
            (str(r.doc_id), *expected(r.text, items)) for r in docs.collect())
        clean = dc.without_contaminated(docs, benchmark)
        assert clean.columns == docs.columns
        assert clean.count() == sum(not expected(r.text, items)[1] for r in docs.collect())


def test_empty_tables(spark, documents):
    none = spark.createDataFrame([], "item_id long, text string")
    assert not dc.find_benchmark_passages(documents([prose(30, 1)]), none).first().contaminated
    assert dc.find_benchmark_passages(documents([]), none).count() == 0


def test_short_items_can_be_left_aside(spark, documents):
    passage = prose(20, 1)
    benchmark = spark.createDataFrame([(1, "the"), (2, passage)], "item_id long, text string")
    docs = documents(["the end of the day", f"so {passage}"])
    assert dc.without_contaminated(docs, benchmark).count() == 0
    assert [r.doc_id for r in dc.without_contaminated(docs, benchmark, 5).collect()] == [0]

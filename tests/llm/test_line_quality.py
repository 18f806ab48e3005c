import itertools
import re
from collections import Counter

from pyspark.sql import functions as F

from payrail.llm import line_quality as lq
from tests.llm.conftest import prose

WORD = re.compile("[^\x20\x09-\x0D]+")


def base(text):
    """The base measures, word by word."""
    words = WORD.findall(text or "")
    windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
    times = Counter(windows)
    repeated = {k + j for k, x in enumerate(windows) if times[x] > 1 for j in range(5)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(repeated))


def test_measures_equal_counting_words(documents, odd_documents):
    texts = [None, "", "a b c d e a b c d e", "x " * 40, "é|ñ *\n\né|ñ *\nb", prose(300, 1),
             " ".join([prose(7, 2)] * 3), "one\x0btwo\x0cthree\rfour five\x1csix"]
    for rows in (documents(texts), odd_documents):
        found = Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines,
                         r.n_repeat_words) for r in lq.judge_documents(rows).collect())
        assert found == Counter((r.doc_id, *base(r.text)) for r in rows.collect())


def test_boilerplate_goes_and_copies_stay(documents):
    footer = "Read more stories like this on our site"
    pages = [f"{prose(60, n)}\n{footer}" for n in range(30)]
    shells = [f"{footer}, today\n{footer}\nnumber {n}" for n in range(30)]
    copied = [prose(80, 999).replace(" ", "\n", 8)] * 40
    docs = documents([*pages, *shells, *copied])
    kept = {r.doc_id: r.text for r in lq.clean_documents(docs).collect()}
    assert set(range(30)) <= set(kept) and set(range(60, 100)) <= set(kept)
    assert not set(range(30, 60)) & set(kept)
    assert kept[0] == prose(60, 0) and kept[60] == copied[0]


def test_line_counts_by_its_different_holders(documents):
    footer = "Read more stories like this on our site"
    copied = prose(80, 999).replace(" ", "\n", 8)
    docs = documents([f"{copied}\n{footer}"] * 300 + [f"{prose(60, n)}\n{footer}" for n in range(25)])
    kept = {r.doc_id: r.text for r in lq.clean_documents(docs).collect()}
    assert kept == {n: copied if n < 300 else prose(60, n - 300) for n in range(325)}


def test_pages_of_boilerplate_are_no_copies(documents):
    block = "\n".join(prose(12, 500 + n) for n in range(8))
    thin = [f"{block}\n{prose(14, n)}" for n in range(40)]
    words = prose(600, 999).split()
    edited = ["\n".join(" ".join([*words[:at], f"edit{at}", *words[at + 1:]][k:k + 12])
                        for k in range(0, 600, 12)) for at in range(0, 600, 10)]
    kept = {r.doc_id: r.text for r in lq.clean_documents(documents([*thin, *edited])).collect()}
    assert kept == dict(enumerate(edited, 40))


def test_odd_rows_keep_their_columns(odd_documents):
    kept = lq.clean_documents(odd_documents)
    assert kept.columns == odd_documents.columns
    assert kept.where("doc_id in (1, 2, 3, 6)").count() == 0
    assert kept.where("doc_id = 5").count() == 3
    assert lq.clean_documents(odd_documents.limit(0)).count() == 0


def test_any_column_name_is_kept(odd_documents):
    own = {"kept": "doc", "line": "removed"}
    for names in (own, {"kept": "_removed", "line": "_lines"}, {"kept": "id", "line": "h"}):
        docs = odd_documents.withColumnsRenamed(names)
        kept = lq.clean_documents(docs)
        assert kept.columns == docs.columns
        assert {r[5] for r in kept.where("doc_id = 5").collect()} == {"x"}


def test_only_documents_count_not_occurrences(documents):
    footer = "Read more stories like this on our site"
    repeats = documents([f"{prose(60, n)}\n" + "\n".join([footer] * 15) for n in range(3)])
    pages = documents([f"{prose(60, n)}\n{footer}" for n in range(30)])
    for one_id in (F.lit(7), F.lit(None)):
        rows = repeats.unionByName(pages.withColumn("doc_id", one_id.cast("long")))
        assert {r.removed_chars for r in lq.judge_documents(rows).collect()} == {0}
    assert lq.judge_documents(pages).where("removed_chars > 0").count() == 30


def test_rare_lines_go_before_lines_are_summed_by_document(documents, monkeypatch):
    plans = []

    def spy(df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString().split("\n"))
        return checkpointed(df)

    checkpointed = lq.checkpointed
    monkeypatch.setattr(lq, "checkpointed", spy)
    lq.judge_documents(documents([prose(60, n) for n in range(3)]))
    depth = lambda line: len(line) - len(line.lstrip(" :+-"))
    sums = [(plan, k) for plan in plans for k, x in enumerate(plan) if "Aggregate [id#" in x and "line#" in x]
    assert sums
    for plan, k in sums:
        below = itertools.takewhile(lambda x: depth(x) > depth(plan[k]), plan[k + 1:])
        assert any("Join Inner" in x for x in below)

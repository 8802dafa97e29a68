import random

import numpy as np

import corpus_pipeline
from centsible.llm import decontamination, near_duplicates


def sentence(rng, n):
    return [f"w{rng.randrange(3000)}" for _ in range(n)]


def altered(rng, words, changes):
    words = list(words)
    for at in rng.sample(range(len(words)), changes):
        words[at] = f"new{rng.randrange(10 ** 6)}"
    return words


def test_groups_of_near_copies(make_documents):
    rng = random.Random(3)
    texts = [None, "", "...", "one two", "One, two!"] + [" ".join(sentence(rng, rng.randrange(20, 200))) for _ in range(120)]
    origin, other = sentence(rng, 200), sentence(rng, 150)
    first = len(texts)
    texts += [" ".join(origin)] + [" ".join(altered(rng, origin, rng.randrange(1, 5))) for _ in range(50)]
    second = len(texts)
    texts += [" ".join(other)] * 30
    docs = make_documents(texts)
    got = {r.doc_id: r for r in near_duplicates.near_duplicate_groups(docs.union(docs.where("doc_id = 7"))).collect()}
    assert len(got) == len(texts)
    groups = [got[i].group_id for i in range(len(texts))]
    assert groups == [0, 1, 2, 3, 3, *range(5, first), *[first] * 51, *[second] * 30]
    assert got[first].links >= 1 and got[second].links == 0
    assert near_duplicates.near_duplicate_groups(docs.limit(0)).count() == 0


def test_near_copies_among_texts_with_one_template(make_documents):
    """Unrelated texts are 0.75 similar here, the pairs 0.84 to 0.86."""
    rng = random.Random(8)
    template = sentence(rng, 180)
    texts, expected = [], []
    for pair in range(150):
        own = sentence(rng, 30)
        texts += [" ".join(template + own), " ".join(template + own[:rng.randrange(12, 16)] + sentence(rng, 16))]
        expected += [2 * pair] * 2
    texts += [" ".join(sentence(rng, 30)) for _ in range(700)]
    expected += range(300, 1000)
    got = {r.doc_id: r.group_id for r in near_duplicates.near_duplicate_groups(make_documents(texts)).collect()}
    assert [got[i] for i in range(len(texts))] == expected


def test_all_links_in_small_buckets(make_documents):
    """Three versions each of 300 texts, every pair of which is similar."""
    rng = random.Random(9)
    texts = []
    for _ in range(300):
        words = sentence(rng, 120)
        texts += [" ".join(words), " ".join(altered(rng, words, 1)), " ".join(altered(rng, words, 1))]
    got = {r.doc_id: r.group_id for r in near_duplicates.near_duplicate_groups(make_documents(texts)).collect()}
    assert [got[i] for i in range(900)] == [i // 3 * 3 for i in range(900)]


def test_near_copies_meet_only_where_they_differ_alike(spark, corpus):
    """Copies of one text that are less than 0.8 similar to it: few pairs of
    them are compared, among them all that are similar to each other."""
    rng = random.Random(6)
    origin = sentence(rng, 100)
    texts = [origin]
    for _ in range(60):
        words = list(origin)
        for at in rng.sample(range(5, 95, 10), 3):
            words[at] = f"new{rng.randrange(10 ** 6)}"
        texts += [words, altered(rng, words, 1)]
    texts = [" ".join(words) for words in texts]
    idf = np.ones(near_duplicates.FREQUENCY_BUCKETS, np.float32)
    sets = list(near_duplicates.shingles(texts))
    similar = {(a, b) for a in range(len(texts)) for b in range(a) if near_duplicates.similarity(sets[a], sets[b], idf) >= 0.8}
    rows = spark.createDataFrame(list(enumerate(texts)), "doc long, text string")
    members = rows.selectExpr("doc", "0L AS hub", "true AS apart", "doc AS component", "doc = 0 AS home")
    near_duplicates.scratch_root(spark)
    pairs = {(r.a, r.b) for r in near_duplicates.links_around_hubs(members, rows, idf, 0.8).collect()}
    assert len(similar) >= 50 and similar <= pairs
    assert len(pairs) < 4 * len(texts)


def test_one_of_equal_texts_without_words_stays(spark, make_documents):
    docs = make_documents(["", "one two three", "", "- -", None, "- -", "One two three!", "...", ""])
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 3, 7]


def test_benchmark_passages_with_replaced_words(spark, make_documents):
    rng = random.Random(4)
    items = [sentence(rng, n) for n in (13, 20, 45, 12)]
    around = lambda words: " ".join(sentence(rng, 30) + words + sentence(rng, 30))
    texts = [None, "", around(items[0]), around(altered(rng, items[0], 2)), around(items[1]).upper(), around(items[2][10:30]),
             around(items[3]), around(items[0][:10]), " ".join(items[2]), *(around([]) for _ in range(20))]
    texts += [around(altered(rng, items[0], 2)) for _ in range(40)]
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(9, None)], "item_id long, text string")
    docs = make_documents(texts)
    found = {(r.doc_id, r.item_id) for r in decontamination.benchmark_overlaps(docs, benchmark.union(benchmark)).collect()}
    assert found == {(2, 0), (3, 0), (4, 1), (5, 2), (6, 3), (8, 2), *((i, 0) for i in range(29, 69))}
    kept = decontamination.without_benchmark(docs, benchmark)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.select("doc_id").collect()} == {0, 1, 7, *range(9, 29)}
    assert decontamination.benchmark_overlaps(docs, benchmark.limit(0)).count() == 0


def test_short_items_must_stand_whole(spark, make_documents):
    benchmark = spark.createDataFrame([(0, "What is the red planet?"), (1, "Two plus two"), (2, "name the seven largest cities of that country")], "item_id long, text string")
    docs = make_documents(["so, what is THE red planet", "what is the blue planet", "two plus two", "name the seven largest cities of this country",
                           "name the seven largest cities of", "name the seven largest cities of that country", None])
    assert {(r.doc_id, r.item_id, r.first_word) for r in decontamination.benchmark_overlaps(docs, benchmark).collect()} == {(0, 0, 1), (5, 2, 0)}

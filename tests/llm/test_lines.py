import numpy as np

from centsible.llm import lines

SHARED = "A line that is long enough to count, shared by many documents"
TEXTS = [None, "", "short\nshort", SHARED, f"{SHARED}\nown text", f"  {SHARED.upper()}\t\nlast\n", f"{SHARED}\n{SHARED}", SHARED + "!", f"x\n{SHARED}", "short\n"]


def expected(texts, shortest, least):
    key = lambda line: "".join(c.lower() if c < "\x80" else c for c in line.strip(" \t\n\x0b\f\r"))
    split = [(t or "").split("\n") for t in texts]
    holders = {}
    for i, own in enumerate(split):
        for k in {key(line) for line in own if len(key(line)) >= shortest}:
            holders.setdefault(k, []).append(i)
    keep = lambda i, line: len(holders.get(key(line), [])) < least or holders[key(line)][-1] == i
    return {i: (len(own), "\n".join(line for line in own if keep(i, line))) for i, own in enumerate(split)}


def test_shared_lines_stay_in_the_last_document_only(make_documents):
    docs = make_documents(TEXTS)
    got = lines.drop_repeated_lines(docs)
    assert got.columns == [*docs.columns, "n_lines", "n_dropped"]
    assert {r.doc_id: (r.n_lines, r.text) for r in got.collect()} == expected(TEXTS, 40, 5)
    assert lines.drop_repeated_lines(docs.limit(0)).count() == 0


def test_several_passes_give_the_same(make_documents, monkeypatch):
    texts = [f"line number {i % 7} with enough characters in it\nline {i % 3} again with enough characters in it" for i in range(60)]
    monkeypatch.setattr(lines, "SHARD_LINES", 2)
    monkeypatch.setattr(lines, "SHARDS_PER_PASS", 2)
    got = {r.doc_id: (r.n_lines, r.text) for r in lines.drop_repeated_lines(make_documents(texts)).collect()}
    assert got == expected(texts, 40, 5)


def test_perfect_hash_numbers_every_key_once():
    keys = np.unique(np.random.default_rng(1).integers(0, 2 ** 63, 5000).astype(np.uint64))
    assert sorted(lines.PerfectHash.build(keys).find(keys)) == list(range(len(keys)))

from functools import lru_cache

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from centsible.llm import budgets, encoding

PIECES = ["a", "s", "'", " ", "\n", "\t", "re", "1", "-", "é", "漢", "the", "ing", "\xa0", "\x1c", "<|endoftext|>", "´", "́", "Σ", "word " * 80]
texts = st.lists(st.sampled_from(PIECES), max_size=25).map("".join)
reference = lru_cache(Tokenizer.from_file)
TEXTS = [None, "", "  ", "Hello there, it's 12 o'clock\n\nand  all is well", "x" * 3000, "The same words again. " * 200, "<|endoftext|>", "same", "same"]


@given(texts)
@settings(max_examples=150, deadline=None)
def test_chunked_ids_equal_whole_encoding(word_tokenizer, text):
    whole = reference(word_tokenizer).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(encoding.encoder(word_tokenizer).encode(text), "<u4").tolist() == whole


@given(texts)
@settings(max_examples=100, deadline=None)
def test_every_prefix_count_equals_encoding_the_prefix(byte_tokenizer, text):
    text = text[:60]
    want = [len(reference(byte_tokenizer).encode(text[:n], add_special_tokens=False).ids) for n in range(len(text) + 1)]
    assert budgets.counter(byte_tokenizer).counts([text])[0].tolist() == want


def test_encoding_tables(make_documents, word_tokenizer):
    docs = make_documents(TEXTS)
    rows = docs.select("doc_id", encoding.encode_and_decode(F.col("text"), word_tokenizer).alias("c")).select("doc_id", "c.*").collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        ids = reference(word_tokenizer).encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.decoded == reference(word_tokenizer).decode(ids, skip_special_tokens=False)
    assert docs.limit(0).select(encoding.encode_and_decode(F.col("text"), word_tokenizer)).count() == 0


def test_budget_questions(make_documents, byte_tokenizer):
    counted = budgets.prefix_token_counts(make_documents(TEXTS), byte_tokenizer)
    rows = counted.select("doc_id", budgets.total_tokens(F.col("prefix_tokens")).alias("n"), budgets.longest_prefix(F.col("prefix_tokens"), 7).alias("cut")).collect()
    for row in rows:
        text = TEXTS[row.doc_id] or ""
        length = lambda t: len(reference(byte_tokenizer).encode(t, add_special_tokens=False).ids)
        assert row.n == length(text)
        assert length(text[:row.cut]) <= 7 and (row.cut == len(text) or length(text[:row.cut + 1]) > 7)

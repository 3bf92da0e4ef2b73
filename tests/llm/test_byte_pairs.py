"""Encoding in many groups equals the tokenizer's own result and leaves no table behind."""

import base64

import numpy as np
import tiktoken

from panelspark.llm import byte_pairs
from panelspark.llm.tables import tokenizer_file
from panelspark.llm.word_blocks import WORDS


def test_many_groups_give_the_tokenizers_ids(spark, monkeypatch):
    monkeypatch.setattr(byte_pairs, "GROUP_CHARS", 10)
    texts = ["a\n \nb", "", None, "Word after word, it's 12  spaces", "Über allen Gipfeln", "Word after word"] * 2
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, lines)}
    plain = tiktoken.Encoding("plain", pat_str=WORDS.pattern, mergeable_ranks=ranks, special_tokens={})
    before = {t.name for t in spark.catalog.listTables()}
    found = {r["doc_id"]: np.frombuffer(r["ids"], dtype="<u4").tolist()
             for r in byte_pairs.encode_documents(docs, path).collect()}
    assert found == {i: plain.encode_ordinary(t or "") for i, t in enumerate(texts)}
    assert {t.name for t in spark.catalog.listTables()} == before


def test_no_documents_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, ids string")
    assert byte_pairs.encode_documents(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken")).count() == 0

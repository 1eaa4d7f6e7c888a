"""Packing against the reference encoder: every token is in one place and no sequence is padded."""

import os
import random

import numpy as np
import pytest
import tokenizers

from ledgerline.llm import packing, token_counts

SEPARATOR = 1


@pytest.fixture(scope="module")
def tokenizer():
    ranks = token_counts.RankTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return packing.SequenceTokenizer(ranks, {"<|endoftext|>": 50256}, SEPARATOR)


@pytest.fixture(scope="module")
def reference():
    encoder = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return lambda text: [*encoder.encode(text or "", add_special_tokens=False).ids, SEPARATOR]


def test_tokens_equal_the_reference_encoder(tokenizer, reference, monkeypatch):
    """Made-up mixes of blanks, scripts and special tokens, also when texts are encoded in parts."""
    random.seed(5)
    parts = [" ", "  ", "\n", "a", " the", "word", "é", "12", "'s", "<|endoftext|>", "<|", "　", "\x85", "😀", "!", " b"]
    texts = ["".join(random.choices(parts, k=40)) for _ in range(300)]
    for size in (1 << 20, 7):
        monkeypatch.setattr(packing, "PART_CHARACTERS", size)
        assert [tokenizer.encode(t).tolist() for t in texts] == [reference(t) for t in texts]


@pytest.mark.parametrize("length", [2048, 64, 100])
def test_sequences_are_full(length):
    sizes = np.random.default_rng(3).integers(1, 5 * length, 400)
    pieces = packing.pack(sizes, length)
    used = np.bincount(pieces[:, 3], pieces[:, 2]).astype(int)
    short = used[used != length]
    assert used.sum() == sizes.sum() and all(s & (s - 1) == 0 for s in short) and len(set(short)) == len(short)
    assert len(pieces) - len(sizes) <= 2 * len(used)


def test_costs_are_even():
    """Short documents, the longest first, leave all sequences with nearly the same cost."""
    sizes = np.random.default_rng(4).integers(20, 200, 3000)
    pieces = packing.pack(sizes, 2048)
    costs = np.bincount(pieces[:, 3], pieces[:, 2] + pieces[:, 2] ** 2 / 1024.0)
    whole = costs[np.bincount(pieces[:, 3], pieces[:, 2]) == 2048]
    assert whole.max() < 1.02 * whole.min()


@pytest.mark.parametrize("pool_tokens", [1 << 20, 300])
def test_every_token_is_in_one_place(spark, tokenizer, reference, pool_tokens):
    """Made-up documents: NULL, empty, repeated and very long texts, and columns named like the results."""
    texts = [None, "", "one", "one", "two words", "many words here " * 900, "x" * 5000, "tail " * 40]
    rows = [(k, t, "kept", k) for k, t in enumerate(texts)] + [(2, "one", "kept", 2), (None, "no id", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, start int").repartition(3)
    found = packing.pack_documents(docs, tokenizer, ["doc_id", "ids", "start"], length=256, pool_tokens=pool_tokens).collect()
    assert {r.document.ids for r in found} == {"kept", None}
    sequences, documents = {}, {}
    for r in found:
        tokens = np.frombuffer(r.ids, "<u4").tolist()
        assert len(tokens) == r.length
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        documents.setdefault(r.document.doc_id, []).append((r.start, tokens, r.doc_tokens))
    for places in sequences.values():
        places.sort()
        ends = np.cumsum([n for _, n in places])
        assert [o for o, _ in places] == [0, *ends[:-1]] and (ends[-1] == 256 or ends[-1] & (ends[-1] - 1) == 0)
    repeated = documents.pop(2)
    assert sorted(t for _, t, _ in repeated) == [reference("one")] * 2
    for key, text, *_ in rows:
        if key != 2:
            parts = sorted(documents[key])
            whole = [i for _, tokens, _ in parts for i in tokens]
            assert whole == reference(text) and {n for *_, n in parts} == {len(whole)}
            assert [s for s, *_ in parts] == [0, *np.cumsum([len(t) for _, t, _ in parts])[:-1]]


def test_empty_table(spark, tokenizer):
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string"), tokenizer, ["doc_id"]).count() == 0

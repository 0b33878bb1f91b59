"""Token ids, token files and packing: exact round trips."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tidewater.llm import tokens
from tidewater.llm.packing import pack_documents, padded_size, plan_patterns
from tidewater.llm.token_files import decode_ids, encode_ids, read_token_files, write_token_files
from tidewater.llm.texts import text_slices
from tidewater.llm.tokens import TextEncoder, tokenizer_definition

TEXTS = ["x  y", "x   y ", " a\n\n b\tc", "it's I'LL 'S", "é É́ ß", "a<|endoftext|> b", "\n", "x  y", "A\nB c.", "12 345", "\x1cq \x1c", "x\r\ny", "Œuf 你好,世界 ..."]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_are_the_tokenizers_own(name, odd_texts):
    encoder, plain = TextEncoder(tokenizer_definition(path(name))), Tokenizer.from_file(path(name))
    for text in [*TEXTS, *(t or "" for t in odd_texts)]:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, text[:50]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_frequent_words_are_looked_up_once(name, monkeypatch):
    monkeypatch.setattr(tokens, "KEPT_WORDS", 400)  # far fewer than there are
    encoder, plain, pick, asked = TextEncoder(tokenizer_definition(path(name))), Tokenizer.from_file(path(name)), random.Random(5), []
    look_up = encoder.words._encode
    monkeypatch.setattr(encoder.words, "_encode", lambda word: asked.append(word) or look_up(word))
    signs = [*"ab'. \n\t5é<|", "  ", "'s", "\xa0", "\u0301", "<|endoftext|>", "İ", "你"]  # made up for the test
    for part in range(20):
        texts = [f"the common words, part{part}x{i} " + "".join(pick.choices(signs, k=8)) for i in range(50)]
        ids, ends = encoder.encode_all(next(text_slices(pa.array(texts))), 7)
        for i, text in enumerate(texts):
            assert ids[ends[i] : ends[i + 1]].tolist() == [*plain.encode(text, add_special_tokens=False).ids, 7], text
    assert asked.count(b" common") == 1


def test_codes_of_all_widths():
    ids = np.concatenate((np.arange(70_000), np.zeros(9, int), [1 << 20])).astype(np.uint32)
    assert decode_ids(*encode_ids(ids), len(ids)).tolist() == ids.tolist()


def test_token_files_round_trip(spark, documents, odd_texts, tmp_path):
    texts, plain, at = odd_texts + TEXTS, Tokenizer.from_file(path("word_bpe_49k.json")), 0
    write_token_files(documents(texts), str(tmp_path / "ids"), path("word_bpe_49k.json"), block_ids=50)
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in read_token_files(spark, str(tmp_path / "ids")).collect()}
    for i, t in enumerate(texts, 1):
        ids = np.array([*plain.encode(t or "", add_special_tokens=False).ids, 2], "<u4")
        assert got[i] == (at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)


@pytest.mark.parametrize("demand", [{}, {1: 5000}, {600: 7}, {512: 3, 511: 2, 1: 1}, {k: 1 + k % 13 for k in range(1, 1024)}])
def test_plans_cover_the_demand(demand):
    plan, used = plan_patterns(demand), {}
    for pattern, n in plan:
        assert n > 0 and sum(length * copies for length, copies in pattern) <= 1024
        for length, copies in pattern:
            used[length] = used.get(length, 0) + n * copies
    assert used == demand
    if len(demand) > 1000:
        padded = sum(n * int(padded_size(sum(length * copies for length, copies in p))) for p, n in plan)
        assert padded <= 1.01 * sum(k * v for k, v in demand.items())


def test_every_id_has_one_place(documents, odd_texts):
    rows = pack_documents(documents(odd_texts), path("byte_bpe_50k.json")).collect()
    ends, fills = {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert r.start == ends.get(r.doc_id, 0)
        ends[r.doc_id] = r.start + r.length
        assert ends[r.doc_id] <= r.doc_tokens
    assert len(ends) == len(odd_texts) and all(ends[r.doc_id] == r.doc_tokens for r in rows)
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == fills.get(r.sequence_id, 0)
        fills[r.sequence_id] = r.offset + r.length
    assert max(fills.values()) <= 1024

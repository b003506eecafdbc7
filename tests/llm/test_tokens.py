"""Encoding and decoding equal the public tokenizers library, on made-up texts."""

import json
import os
import struct

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from dbfleet.llm import tokens

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
LIBRARY = Tokenizer.from_file(FILE)
LIBRARY.no_truncation()
LIBRARY.no_padding()
with open(FILE, encoding="utf-8") as settings_file:
    OWN = tokens.WordBpe(json.load(settings_file))


def same(text):
    want = LIBRARY.encode(text, add_special_tokens=False).ids
    got = OWN.encode(text)
    assert list(struct.unpack(f"<{len(got) // 4}I", got)) == want
    assert OWN.decode(got) == LIBRARY.decode(want, skip_special_tokens=False)


@pytest.mark.parametrize("text", [
    "", " ", "The cat's 12 hats!!", "ΟΔΟΣ ΣΑΣ İstanbul", "été ẞ ﬁ",
    "a<|endoftext|>b<|startoftext|>", "\U0001f600\u200d\u2764 \u4f60\u597d",
    "a\x1cb\x1fc\x85d\xa0e\u2028f\u200bg\x00h", "x" * 5000, "ab" * 3000, "İİ ǅ Ⅰ ½"])
def test_equals_library(text):
    same(text)


@settings(max_examples=300, deadline=None)
# Marks that newer Unicode versions added sort differently in the two libraries, so the range ends before them.
@given(st.text(alphabet=st.characters(max_codepoint=0x05FF, exclude_categories=["Cs", "Cn"]), max_size=60))
def test_equals_library_on_any_text(text):
    same(text)


def test_documents_with_nulls_and_repeats(docs):
    rows = tokens.encode_documents(docs([(1, "Hi there"), (1, "Hi there"), (None, None), (3, "")]), FILE).collect()
    assert sorted((r.n_tokens, r.decoded) for r in rows) == [(0, ""), (0, ""), (2, "hi</w> there</w>"), (2, "hi</w> there</w>")]
    assert tokens.encode_documents(docs([]), FILE).count() == 0


def test_memory_of_words_is_bounded_in_bytes(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 2_000)
    lengths = tokens.Remembered(lambda word: b"x" * len(word))
    for n in (1, 500, 3, 900, 5_000, 7):
        assert lengths["a" * n] == b"x" * n
        assert len(lengths) == 1 or sum(tokens.ENTRY_BYTES + 2 * len(word) for word in lengths) <= 2_000

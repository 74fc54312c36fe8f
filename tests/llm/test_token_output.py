"""Token ids, Simple-8b, token files and packing: exact round trips."""

import gc
import os
import weakref
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from assaytrail.llm import simple8b
from assaytrail.llm.packing import pack_documents, packed_pieces
from assaytrail.llm.token_files import token_file_digest
from assaytrail.llm.token_ids import TextEncoder, read_tokenizer

FILES = ("byte_bpe_50k.json", "word_bpe_49k.json")
# Made-up texts with wide gaps, marks, letters that change under normalisation, and a special token's string.
ODD = ["", " ", "a", "  a  b ", "one\n\ntwo three.\n", "don't, I'll.", "İ, ß. ẞ Åb", "x\ty \x1c z", "<|endoftext|> end", "é a ́b", "12 3.4, 5"]


@pytest.fixture(scope="module")
def tokenizers():
    out = {}
    for file in FILES:
        content = read_tokenizer(file)
        plain = Tokenizer.from_str(content)
        out[file] = plain, TextEncoder(content)
    return out


@pytest.mark.parametrize("file", FILES)
@settings(max_examples=150, deadline=None)
@given(text=st.text(alphabet=st.sampled_from("abAZéßİΣ ,.'\n\t|1́ "), max_size=40))
def test_encoder_equals_tokenizer(tokenizers, file, text):
    plain, encoder = tokenizers[file]
    for t in [text, *ODD]:
        assert np.frombuffer(encoder(t), "<u4").tolist() == plain.encode(t, add_special_tokens=False).ids


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 3), st.integers(0, 2**64 - 1), st.just(0)), max_size=3000))
def test_simple8b_round_trip(values):
    values = np.array(values, np.uint64)
    words, offsets, escapes = simple8b.encode(values)
    assert (simple8b.decode(words, offsets, escapes, len(values)) == values).all()


def test_simple8b_packs_small_ids_tightly():
    words, _, _ = simple8b.encode(np.full(10_240, 7, np.uint64))
    assert len(words) * 8 < 10_240 * 0.5


@pytest.fixture(scope="module")
def docs(spark):
    texts = [*ODD, None, "long words and more " * 400]
    rows = [(i * 3, t, "extra") for i, t in enumerate(texts)] + [(None, "no id", "extra"), (0, "again", "extra")]
    return spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(3)


def _ids(file, text, end):
    return TextEncoder(read_tokenizer(file))(text, np.array([end], "<u4").tobytes())


def test_token_files_round_trip(docs):
    out = sorted(token_file_digest(docs, read_tokenizer(FILES[0])).collect(), key=lambda r: r.start)
    expected = sorted((_ids(FILES[0], r.text, 0) for r in docs.collect()), key=zlib.crc32)
    assert [r.doc_id for r in out] == sorted((r.doc_id for r in docs.collect()), key=lambda i: -1 if i is None else i)
    assert sorted(r.ids_crc32 for r in out) == [zlib.crc32(e) for e in expected]
    assert [r.start for r in out] == [sum(x.n_tokens for x in out[:i]) for i in range(len(out))]
    assert sum(r.n_tokens for r in out) == sum(len(e) // 4 for e in expected)


def test_packing_is_gapless_and_whole(docs):
    pieces = pack_documents(docs, read_tokenizer(FILES[1]), 1, length=64).collect()
    by_place = sorted(pieces, key=lambda r: (r.sequence_id, r.offset))
    stream = b"".join(r.ids for r in by_place)
    ends = np.cumsum([r.length for r in by_place])
    assert [r.sequence_id * 64 + r.offset for r in by_place] == [0, *ends[:-1]]
    found = {}
    for r in by_place:
        found.setdefault((r.sequence_id * 64 + r.offset - r.start), []).append(r.ids)
    whole = sorted(b"".join(p) for p in found.values())
    assert whole == sorted(_ids(FILES[1], r.text, 1) for r in docs.collect())
    assert len(stream) == sum(map(len, whole))


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert token_file_digest(empty, read_tokenizer(FILES[0])).count() == 0
    assert packed_pieces(empty, read_tokenizer(FILES[1])).count() == 0


def test_tokenizer_folder_is_a_parameter():
    assert read_tokenizer(FILES[0], os.environ["TOKENIZER_DIR"]) == read_tokenizer(FILES[0])


def test_encoder_leaves_no_memory_behind():
    gc.disable()
    try:
        encoder = TextEncoder(read_tokenizer("word_bpe_49k.json"))
        encoder("some words\nand a line, with  gaps")
        held = weakref.ref(encoder.rest)
        del encoder
        assert held() is None
    finally:
        gc.enable()

"""Token files give back every id, in document order."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from benchlab.llm import token_files

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("bits", [1, 3, 8, 13, 16, 17, 31])
def test_packing_round_trip(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1003)
    data = token_files.pack_ids(ids, bits)
    assert len(data) == -(-1003 // 8) * bits
    assert (token_files.unpack_ids(data, bits, 1003) == ids).all()


def test_files_round_trip(spark, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 64)
    # Made-up texts with symbols, odd white space and text like a special token.
    texts = {i * 3: f"Word{i} it's |fine| É\x85x\x1c!! " * (i % 40) for i in range(100)}
    texts |= {-5: None, 7: "", 8: "<|endoftext|>", 1000: "ΑΣ ΣΑΣ á e"}
    docs = spark.createDataFrame([(k, t, "x") for k, t in texts.items()], "doc_id long, text string, part string")
    folder = token_files.token_folder(spark)
    files = token_files.write_tokens(spark, docs, TOKENIZER, 1, folder)
    got = sorted(token_files.read_tokens(spark, files, folder).collect())
    tokenizer, start = Tokenizer.from_file(TOKENIZER), 0
    tokenizer.encode_special_tokens = True
    assert [r.doc_id for r in got] == sorted(texts)
    for r in got:
        want = tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids + [1]
        assert np.frombuffer(r.ids, "<u4").tolist() == want and (r.start, r.n_tokens) == (start, len(want))
        start += len(want)
    one = token_files.TokenFile(token_files.file_name(folder, files.first().part))
    assert len(one.document(len(one.doc_ids) - 1)) == one.lengths[-1]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    folder = token_files.token_folder(spark)
    assert token_files.read_tokens(spark, token_files.write_tokens(spark, docs, TOKENIZER, 1, folder), folder).count() == 0

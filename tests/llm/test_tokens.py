import os
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from slipway.llm import byte_bpe, jobs
from slipway.llm.token_counts import token_counts
from slipway.llm.token_files import TokenFile, read_token_files, write_token_files

# Made up for the test: spaces of all kinds, long runs, marks that join letters, and the text of a special token.
TEXTS = [
    "", " ", "  a  b\n\n c \t d", "a\0b c", "   b", "x" * 3000 + " y", "-" * 5000, "日本語のテキスト" * 50, "It's WE'LL  don't.\n", None,
    "É W̊   z", "a \n b\r\n\r\n  ", "😀 😀😀  <|endoftext|> <|ENDOFTEXT|>x", "one two, one two.", "one two, one two.",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "kept out", 1.0) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, score double").repartition(3)


def test_token_counts_equal_the_library(docs):
    library = Tokenizer.from_file(jobs.word_tokenizer())
    found = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts(docs, jobs.word_tokenizer()).collect()}
    assert found == {i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(TEXTS)}


@pytest.mark.parametrize("length", [4, 1024])
def test_token_files_give_back_every_id(spark, docs, scratch_dir, length):
    write_token_files(docs, jobs.word_tokenizer(), f"{scratch_dir}/ids", end_id=2, length=length)
    library = Tokenizer.from_file(jobs.word_tokenizer())
    ids = [library.encode(t or "", add_special_tokens=False).ids + [2] for t in TEXTS]
    starts = np.cumsum([0, *map(len, ids)])
    want = {(i, int(starts[i]), len(x), zlib.crc32(np.array(x, "<u4"))) for i, x in enumerate(ids)}
    assert set(map(tuple, read_token_files(spark, f"{scratch_dir}/ids").collect())) == want


def test_sequences_of_a_file_are_equally_long_and_masked(spark, scratch_dir):
    docs = spark.createDataFrame([(7, "one two three"), (3, "four")], "doc_id long, text string")
    write_token_files(docs, jobs.word_tokenizer(), f"{scratch_dir}/ids", end_id=2, length=4, files=1)
    file = TokenFile(spark.read.parquet(f"{scratch_dir}/ids/manifest").first().path)
    assert file.documents["doc_id"].to_pylist() == [3, 7]
    assert [len(file.sequence(i)) for i in (0, 1)] == [4, 4]
    assert file.mask(0).all() and file.mask(1).tolist() == [True, True, False, False]


def test_byte_bpe_equals_the_library_and_decodes(docs):
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=byte_bpe.read_ranks(jobs.byte_ranks()), special_tokens={})
    for r in byte_bpe.encode_texts(docs, jobs.byte_ranks()).collect():
        text = TEXTS[r.doc_id] or ""
        assert (r.ids, r.decoded) == (library.encode_ordinary(text), text)


def test_forgetting_words_changes_no_result():
    import pyarrow as pa

    from slipway.llm.word_pieces import WordPieces

    pieces = WordPieces(jobs.word_tokenizer(), keep_ids=False)
    whole = pieces.count(pa.array(TEXTS)).tolist()
    pieces.most_words = 5
    assert [pieces.count(pa.array([t], pa.string()))[0] for t in TEXTS] == whole


def test_empty_table(spark, scratch_dir):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert token_counts(none, jobs.word_tokenizer()).count() == 0
    assert byte_bpe.encode_texts(none, jobs.byte_ranks()).count() == 0
    write_token_files(none, jobs.word_tokenizer(), f"{scratch_dir}/ids", end_id=2)
    assert read_token_files(spark, f"{scratch_dir}/ids").count() == 0
    assert os.path.isdir(f"{scratch_dir}/ids")

import os
import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from riskledger.llm import queries
from riskledger.llm.packed_ids import pack, read_segments, unpack, write_segment

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@settings(max_examples=200, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 3), st.integers(0, 50_000), st.integers(0, 2**64 - 1)), max_size=700))
def test_exact_round_trip(values):
    values = np.array(values, np.uint64)
    assert (unpack(*pack(values), len(values)) == values).all()


def test_small_values_share_words():
    assert len(pack(np.ones(1280, np.uint64))[0]) == 10 * 3
    assert len(pack(np.full(128, 2**15 - 1, np.uint64))[0]) == 32


def test_segments_follow_each_other():
    a = write_segment(3, [5, 9], [np.array([7, 8]), np.array([1 << 40])])
    found = [*read_segments(memoryview(a + b"\n" + a + b"\n"))]
    assert len(found) == 2
    assert [x.tolist() for x in found[1][1:]] == [[5, 9], [2, 1], [7, 8, 1 << 40]]


def test_files_hold_the_corpus_in_order(spark, tmp_path):
    texts = [None, "", "It's a Test!  ", "Ünïcode \x1cspace", "<|endoftext|> x", "word " * 5000, "same", "same"]
    rows = [(7 * i % 8, t, "made up") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in queries.packed_token_files(spark, str(tmp_path)).collect()}
    plain, start = Tokenizer.from_file(PATH), 0
    for i, text in sorted((i, t) for i, t, _ in rows):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert (got[i].start, got[i].n_tokens, got[i].ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert len(got) == len(rows)


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert queries.packed_token_files(spark, str(tmp_path)).count() == 0

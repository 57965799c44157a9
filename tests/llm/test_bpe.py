import os

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from riskledger.llm.bpe import BoundaryEncoder, encode_decode

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PLAIN = Tokenizer.from_file(PATH)
with open(PATH, encoding="utf-8") as f:
    SOURCE = f.read()
CUT = BoundaryEncoder(SOURCE)

ODD = ["", " ", "\n\n  x", "a  b", "It's  o'clock&'s \n 's", "x   y  \n z", "é ñ́ 漢字 \U0001f600",
       "<|endoftext|> a<|endoftext|>b", "tab\t\tend\t", "\x1c \x85 a", "word " * 3000, "a" * 5000]


def same(text):
    ids = CUT.encode([text])[0]
    assert np.frombuffer(ids, "<u4").tolist() == PLAIN.encode(text, add_special_tokens=False).ids
    assert CUT.decode(ids) == PLAIN.decode(np.frombuffer(ids, "<u4").tolist(), skip_special_tokens=False)


def test_odd_texts():
    for text in ODD:
        same(text)


@settings(max_examples=400, deadline=None)
@given(st.text(alphabet=" \n\t\r  \x85\x1c'sSdt.&!aé漢1", max_size=40))
def test_any_text(text):
    same(text)


def test_near_hashes_are_different_fragments():
    one, two = BoundaryEncoder(SOURCE), BoundaryEncoder(SOURCE)
    want = two.encode(["second"])
    assert one.encode(["first"]) != want
    one.known = two.known + np.uint64(1)
    assert one.encode(["second"]) == want


def test_plain_fragments():
    fragments = [" word", "\nname", " ", "\n", " a<b", " é", " ×", " ÷", " ’", "word", " \n", " 漢", " ÿ~!"]
    raw = [f.encode() for f in fragments]
    fits = CUT.plain(np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)])[:-1])
    assert [f for f, x in zip(fragments, fits, strict=True) if x] == [" word", "\nname", " é", " ÿ~!"]


def test_frame(spark):
    rows = [(1, None, "x"), (1, "same  id", "y"), (2, "", None), (3, "plain text", "z")]
    df = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got = sorted((r.doc_id, r.decoded, len(r.ids)) for r in encode_decode(df, PATH).collect())
    assert [g[:2] for g in got] == [(1, ""), (1, "same  id"), (2, ""), (3, "plain text")]
    assert encode_decode(df.limit(0), PATH).count() == 0

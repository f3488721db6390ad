"""Token files against plain arrays of the same tokens."""

import os
from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from forklens.llm import tokens


@pytest.mark.parametrize("n", [0, 1, 7, 3 * tokens.BLOCK_BITS // 2])
def test_questions_to_a_file(n):
    rng = np.random.default_rng(n)
    ids = rng.zipf(1.3, n).clip(max=40_000).astype(np.int64)
    held = tokens.TokenFile(tokens.encode(ids, [5, None], np.array([n, 0])))
    assert held.tokens().tolist() == ids.tolist() and held.doc_ids == [5, None] and held.starts.tolist() == [0, n, n]
    places = defaultdict(list)
    for place, token in enumerate(ids.tolist()):
        places[token].append(place)
    for place in rng.integers(0, n, 20) if n else []:
        token = int(ids[place])
        known = places[token]
        assert held.token(int(place)) == token and held.count(token) == len(known)
        assert held.count(token, int(place), n) == sum(p >= place for p in known)
        assert [held.find(token, k) for k in (0, len(known) - 1)] == [known[0], known[-1]]
    assert held.count(65_000) == held.count(1 << 20) == 0
    with pytest.raises(IndexError):
        held.find(65_000, 0)


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


@settings(max_examples=500, deadline=None)
@given(texts=st.lists(st.text(alphabet="ab'sT1.,%<|>é×ß中\u00a0\u2003\u3000\x1c\t\r\n\n    ", max_size=30), min_size=1, max_size=4))
@example(texts=["an <|endoftext|> in a text", "a\n\nb", "a \n b", "it's 'twas"])
def test_texts_in_pieces_encode_as_whole(definition, texts):
    encoder = tokens.encoder(definition)
    data = [t.encode() for t in texts]
    ids, before = encoder.encode(np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)]))
    whole = [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert [ids[a:b].tolist() for a, b in zip(before, before[1:], strict=False)] == whole


def test_documents_come_back_from_their_files(spark, definition):
    # Made up: a missing id, a repeated one, empty and long texts, and a column named like one of the result.
    rows = [(3, "Bread and butter.", "x"), (1, None, "x"), (None, "no id", "x"), (2, "", "x"), (3, "Bread!", "x"), (9, "long words " * 800_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, start string")
    folder = spark.conf.get("spark.forklens.output.dir") + "/token_files"
    manifest = tokens.write(docs, folder, definition, file_tokens=10)
    found = sorted(tokens.read(manifest).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == [None, 1, 2, 3, 3, 9] and manifest.count() > 1
    encoder, start = Tokenizer.from_str(definition), 0
    texts = defaultdict(set)
    for doc_id, text, _ in rows:
        texts[doc_id].add(crc32(np.array(encoder.encode(text or "", add_special_tokens=False).ids + [0], "<u4").tobytes()))
    for r in found:
        assert r.start == start and r.ids_crc32 in texts[r.doc_id]
        start += r.n_tokens
    assert tokens.read(tokens.write(docs.limit(0), folder, definition)).count() == 0

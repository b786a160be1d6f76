"""Token files and piece ids equal the tokenizer libraries' and come back whole."""

import os
import zlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from pushyield.llm import pieces, queries, token_files

ODD = [None, "", "  ", "It's 'Stop' the —. a̸ ≮ <|endoftext|> <|ENDOFTEXT|>x", "\x1cabc\x00d \x7f", "É Àé×÷ñ Ως ΑΣ ab́c 12,3x y 1½ İ",
       ".́", "a  b   c    d", " " * 40 + "x", "x▁y▁▁z", "\n\n\n  \t\tx", "日本語 テキスト 😀👍🏽", "a" * 5000, "==== ---- ####  ......", "<s></s><unk> <0x0A>"]


def test_token_files_hold_the_tokenizer_ids(spark, texts, folder):
    from tokenizers import Tokenizer
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    path, tokenizer = queries.vocabulary("word_bpe_49k.json"), None
    tokenizer = Tokenizer.from_file(path)
    for docs in (texts(*ODD), texts(), queries.table(spark, folder, "documents")):
        out = queries.run_folder(spark, "test")
        token_files.write_token_files(docs, out, path)
        got, start = {r["doc_id"]: r for r in token_files.read_token_files(spark, out).collect()}, 0
        for row in sorted(docs.select("doc_id", "text").collect()):
            ids = [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 2]
            found = got.pop(row["doc_id"])
            assert (found["start"], found["n_tokens"], found["ids"]) == (start, len(ids), ids)
            assert found["ids_crc32"] == zlib.crc32(np.array(ids, "<u4"))
            start += len(ids)
        assert not got


def test_pieces_equal_the_library_and_decode(spark, texts, folder):
    import sentencepiece
    path = queries.vocabulary("piece_bpe_32k.model")
    library, model = sentencepiece.SentencePieceProcessor(model_file=path), pieces.load_pieces(path)
    for docs in (texts(*ODD), texts(), queries.table(spark, folder, "documents")):
        wanted = {r["doc_id"]: r["text"] or "" for r in docs.select("doc_id", "text").collect()}
        for row in pieces.encode_pieces(docs, model, decoded=True).collect():
            text = wanted.pop(row["doc_id"])
            assert row["ids"] == library.encode(text) and row["decoded"] == text.replace("▁", " ")
        assert not wanted


@given(st.lists(st.integers(1, 10**6), min_size=1, max_size=60), st.integers(6, 16), st.randoms())
def test_code_is_limited_complete_and_reversible(counts, limit, random):
    lengths = token_files.code_lengths(np.array(counts), limit)
    assert lengths.max() <= limit and (len(counts) == 1 or sum(2.0 ** -lengths) == 1)
    ids = np.array(random.choices(range(len(counts)), k=500))
    code = token_files.CanonicalCode(np.arange(len(counts)), lengths)
    data, size, within = code.encode(ids, np.array([200, 300]))
    lanes = np.concatenate([within[:200:50], within[200::50] + 8 * size[0]])
    assert (code.decode(data.tobytes(), lanes, np.full(10, 50)) == ids).all()


@pytest.mark.parametrize("limit", [3, 4, 10])
def test_code_lengths_are_the_shortest(limit):
    """Against all length lists that fit, for five symbols."""
    from itertools import product
    counts = np.array([1, 1, 2, 4, 40])
    best = min(sum(c * n for c, n in zip(counts, x)) for x in product(range(1, min(limit, 5) + 1), repeat=5) if sum(2.0 ** -n for n in x) <= 1)
    assert counts @ token_files.code_lengths(counts, limit) == best

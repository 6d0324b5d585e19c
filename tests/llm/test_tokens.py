import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from lendspark.llm.pieces import default_model, encode_pieces, load_transducer
from lendspark.llm.token_files import BLOCK_IDS, IdFile, IdFileReader, read_token_files, word_encoder, write_token_files
from tests.llm.helpers import documents, prose

# Made-up strings with characters that tokenizers treat in special ways.
ODD = [
    None,
    "",
    " ",
    "  a  b\n\tc ﬁ　x ",
    "<s> </s> <unk> <0x41> <|endoftext|>x<|ENDOFTEXT|>",
    "smile 😀😀 xx  \x00 y",
    "aaaa" * 500,
    "日本語の テスト 你好",
    "======== -------- ....      ",
    "\n\n\n",
    "It's they'll 'sup don't! ,'s ≠ é É",
    "É İ ς ΑΣ ŉ ª Straße x\xa0y z\x1cq\x85r",
    "Internationalization, the QUICK brown fox: 1234 a1b2",
    prose(4, 3000),
]


@pytest.fixture(scope="module")
def word_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def lists(found):
    ids, sizes = found
    return [x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1])]


@pytest.mark.parametrize("texts", [ODD, [t.replace("<|", "") for t in ODD if t], [t.upper() for t in ODD if t and "<|" not in t]])
def test_words_encode_as_whole_texts_do(word_file, texts):
    library = Tokenizer.from_file(word_file)
    with open(word_file, encoding="utf-8") as file:
        encoder = word_encoder(file.read())
    want = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert lists(encoder.encode(pa.array(texts))) == want
    assert lists(encoder.encode(pa.array(texts), 2)) == [[*ids, 2] for ids in want]


def test_long_parts_are_not_kept(word_file):
    with open(word_file, encoding="utf-8") as file:
        encoder = word_encoder(file.read())
    pieces = load_transducer(default_model())
    encoder.encode(pa.array(["short"]))
    pieces.encode(pa.array(["short"]))
    words, paths = len(encoder.known), pieces.path.cache_info().currsize
    unspaced = pa.array([chr(0x4E00 + k) * 1500 for k in range(50)])
    encoder.encode(unspaced)
    pieces.encode(unspaced)
    assert (len(encoder.known), pieces.path.cache_info().currsize) == (words, paths)


def test_id_file_round_trip_and_single_chunks():
    rng = np.random.default_rng(1)
    ids = rng.integers(0, 1 << 32, 2 * BLOCK_IDS + 77, dtype=np.uint32)
    file = IdFile()
    file.add(np.array([5, 6]), np.array([3, BLOCK_IDS - 10]), ids[: BLOCK_IDS - 7])
    file.add(np.array([7]), np.array([len(ids) - BLOCK_IDS + 7]), ids[BLOCK_IDS - 7 :])
    read = IdFileReader(file.finish())
    assert np.array_equal(read.ids(), ids)
    assert np.array_equal(read.chunk(1), ids[BLOCK_IDS : 2 * BLOCK_IDS])
    assert read.doc_ids.tolist() == [5, 6, 7] and read.sizes.sum() == len(ids)
    assert IdFileReader(IdFile().finish()).ids().tolist() == []
    with pytest.raises(ValueError):
        IdFileReader(file.finish()[:-1])


def test_files_hold_every_document_in_order(spark, scratch, word_file):
    docs = documents(spark, ODD * 3, first_id=10).repartition(5)
    folder = f"{scratch}/ids"
    write_token_files(docs, folder, word_file)
    found = sorted(tuple(r) for r in read_token_files(spark, folder).collect())
    library, start, want = Tokenizer.from_file(word_file), 0, []
    for doc_id, text in enumerate(ODD * 3, start=10):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        want.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert found == want


def test_files_of_an_empty_table(spark, scratch, word_file):
    write_token_files(documents(spark, []).limit(0), f"{scratch}/no-ids", word_file)
    assert read_token_files(spark, f"{scratch}/no-ids").count() == 0


def test_pieces_equal_the_library(spark):
    library = sentencepiece.SentencePieceProcessor(model_file=default_model())
    texts = [*ODD, "a mark ▁ in it"]
    found = {r.doc_id: r for r in encode_pieces(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "")
        assert (found[i]["ids"], found[i].n_ids) == (ids, len(ids))
        assert found[i].round_trip == ("▁" not in (text or ""))
        assert load_transducer(default_model()).decode(ids) == library.decode(ids)
    assert encode_pieces(documents(spark, []).limit(0)).count() == 0

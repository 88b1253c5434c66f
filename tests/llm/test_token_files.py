import os
import zlib
from itertools import accumulate, chain, pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import AddedToken, Tokenizer

from ledgerdock.llm import jobs, token_files, tokenizing
from ledgerdock.llm.token_files import (
    SequenceFile,
    SequenceLayout,
    read_token_files,
    write_token_files,
)
from ledgerdock.llm.tokenizing import Encoder, Vocabulary, read_vocabulary
from tests.llm.corpus import documents, edge_case_rows, generate_text
from tests.support import to_multiset


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary()


@pytest.fixture(scope="module")
def encode(vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return Encoder(vocabulary)


def encode_texts(encoder, texts):
    chunks = encoder.encode(pa.array(texts, pa.string()))
    return [
        ids[a:b].tolist() for _, ids, offsets in chunks for a, b in pairwise(offsets)
    ]


TEXT_FRAGMENTS = st.sampled_from(
    [
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        "\x1c",
        "\x85",
        "\xa0",
        "\u2003",
        "\u3000",
        "'",
        "'s",
        "ll",
        "the",
    ]
    + ["é", "漢", "𝒜", "12", "!?", "\0", "<|endoftext|>"]
)


@settings(max_examples=400, deadline=None)
@given(
    texts=st.lists(
        st.lists(TEXT_FRAGMENTS, max_size=9).map("".join) | st.text(), max_size=6
    )
)
def test_piecewise_encoding_matches_full_text_encoding(encoder, encode, texts):
    assert encode_texts(encoder, texts) == [encode(text) for text in texts]


@pytest.mark.parametrize(
    "added", [[], ["a.", "s\n1"], [AddedToken("s", single_word=True)]]
)
def test_splitting_short_texts_preserves_token_ids(vocabulary, added):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    tokenizer.add_tokens(added)
    parts = [
        "a",
        "s",
        "1",
        "'",
        ".",
        "_",
        " ",
        "\n",
        "\r",
        "\xa0",
        "é",
        "<|endoftext|>",
    ]
    texts = list(map("".join, product(parts, repeat=4)))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert encode_texts(Encoder(Vocabulary(tokenizer.to_str())), texts) == expected


@pytest.fixture
def encoded_pieces(monkeypatch):
    """Record the pieces that any encoder passes to its tokenizer."""
    original_encode = Encoder._encode_distinct
    recorded_pieces = []

    def encode_spy(encoder, pieces):
        recorded_pieces.extend(pieces.to_pylist())
        return original_encode(encoder, pieces)

    monkeypatch.setattr(Encoder, "_encode_distinct", encode_spy)
    return recorded_pieces


def test_word_is_encoded_once_across_punctuation_and_batches(
    vocabulary, encode, encoded_pieces
):
    encoder = Encoder(vocabulary)
    for text in ["A ledger, a ledger.\nOne ledger", "No ledger!", "The ledger\nEnds"]:
        assert encode_texts(encoder, [text]) == [encode(text)]
    assert [piece for piece in encoded_pieces if "ledger" in piece] == [" ledger"]


def test_encoder_cache_evicts_least_recently_used_pieces(
    vocabulary, encode, encoded_pieces, monkeypatch
):
    monkeypatch.setattr(tokenizing, "_BYTES_REMEMBERED", 40)
    encoder = Encoder(vocabulary)
    for text in [
        *(f" ledger {n}" for n in range(1000, 1030)),
        " ledger " + "x" * 99,
        " 1000",
    ]:
        assert encode_texts(encoder, [text]) == [encode(text)]
        assert len("".join(encoder._known.to_pylist())) <= 40
    assert encoded_pieces.count(" ledger") == 1 and encoded_pieces.count(" 1000") == 2


def test_consecutive_empty_texts_keep_their_positions(encoder, encode, monkeypatch):
    monkeypatch.setattr(tokenizing, "_BYTES_AT_ONCE", 8)
    for texts in (["", "", "one two", "", "", "two, one", ""], ["", "", ""]):
        assert encode_texts(encoder, texts) == [encode(text) for text in texts]


def test_worker_reuses_encoder_cache_across_files(tmp_path, vocabulary, encoded_pieces):
    for file_no in range(2):
        batch = pa.record_batch(
            {"doc_id": [1], "text": ["a quillwort"], "file_no": [file_no]}
        )
        vocab_copy = Vocabulary(vocabulary.definition)
        list(
            token_files._write_file(
                f"file:{tmp_path}", vocab_copy, SequenceLayout(2), iter([batch])
            )
        )
    assert encoded_pieces.count(" quillwort") == 1


def test_word_level_bpe_falls_back_to_full_text_encoding():
    vocabulary = read_vocabulary(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    texts = ["Two  Words", "", " x"]
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert encode_texts(Encoder(vocabulary), texts) == expected


def test_edge_case_rows_round_trip(spark, tmp_path, vocabulary, encode, monkeypatch):
    monkeypatch.setattr(token_files, "_TOKENS_PER_BATCH", 64)
    rows = [
        *edge_case_rows(),
        (7, "# has the end id #"),
        *((n, generate_text(n, n)) for n in range(7)),
    ]
    folder = str(tmp_path / "odd 100% set")
    layout = SequenceLayout(end_id=2, length=16, pad_id=9)
    docs = documents(spark, rows)
    index = write_token_files(docs, folder, vocabulary, layout).sort("file").collect()

    actual = read_token_files(spark, folder).sort("start").collect()
    ids = [np.frombuffer(row.ids, "<u4").tolist() for row in actual]
    assert to_multiset(
        (row.doc_id, *tokens) for row, tokens in zip(actual, ids)
    ) == to_multiset((doc_id, *encode(text), 2) for doc_id, text in rows)
    assert [row.start for row in actual] == list(accumulate(map(len, ids), initial=0))[
        :-1
    ]
    non_null_doc_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None)
    assert [row.doc_id for row in actual] == [None, None, *non_null_doc_ids]

    files = [SequenceFile(f"{folder}/{row.file}") for row in index]
    assert len(files) > 1 and list(map(len, files)) == [row.sequences for row in index]
    allocated_before = pa.total_allocated_bytes()
    sequences = [file[n] for file in files for n in range(len(file))]
    assert pa.total_allocated_bytes() <= allocated_before
    assert {len(part) for sequence in sequences for part in sequence} == {16}
    unmasked = (tokens.filter(mask).to_pylist() for tokens, mask in sequences)
    assert list(chain(*unmasked)) == list(chain(*ids))
    with pytest.raises(FileExistsError):
        write_token_files(docs, folder, vocabulary, layout)


def test_empty_input_writes_empty_dataset(spark, tmp_path, vocabulary):
    folder = str(tmp_path / "empty")
    write_token_files(
        documents(spark, []), folder, vocabulary, SequenceLayout(end_id=2)
    )
    assert read_token_files(spark, folder).count() == 0


def test_sample_corpus_checksums_match_reference(spark, small_dir, encode):
    docs = jobs.read_table(spark, small_dir, "documents").sort("doc_id").collect()
    ids = [np.array([*encode(doc.text), 2], "<u4") for doc in docs]
    starts = accumulate(map(len, ids), initial=0)
    assert to_multiset(
        jobs.export_token_files_with_checksums(spark, small_dir)
    ) == to_multiset(
        (doc.doc_id, start, len(tokens), zlib.crc32(tokens))
        for doc, start, tokens in zip(docs, starts, ids)
    )


def test_heavily_duplicated_row_is_written_by_multiple_tasks(spark, tmp_path):
    docs = spark.range(3000).selectExpr(
        "if(id % 4 > 0, 1500, id) AS doc_id", "'one two' AS text"
    )
    path = str(tmp_path / "tokens")
    index = write_token_files(
        docs, path, read_vocabulary(), SequenceLayout(2, 16), files=8
    )
    assert max(file.documents for file in index.collect()) < 800
    rows = read_token_files(spark, path).orderBy("start").collect()
    assert [row.doc_id for row in rows] == sorted(row.doc_id for row in docs.collect())
    assert [row.start for row in rows] == list(range(0, 9000, 3))

import os

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ledgerdock.llm import tokenizing
from ledgerdock.llm.tokenizing import Encoder, read_vocabulary, token_count
from tests.llm.corpus import documents, edge_case_rows, generate_text
from tests.support import to_multiset


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_counts_match_full_text_encoding(spark, name):
    vocabulary = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], name))
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    rows = [*edge_case_rows(), *((n, generate_text(n, n)) for n in range(30))]
    counts = documents(spark, rows).select("doc_id", token_count(vocabulary))
    assert to_multiset(counts) == to_multiset(
        (doc_id, len(tokenizer.encode(text or "", add_special_tokens=False)))
        for doc_id, text in rows
    )


def test_count_gathers_ids_only_for_distinct_pieces(monkeypatch):
    original_gather = tokenizing._gather
    gathered_rows = []

    def gather_spy(lists, rows):
        gathered_rows.extend(rows)
        return original_gather(lists, rows)

    monkeypatch.setattr(tokenizing, "_gather", gather_spy)
    (counts,) = Encoder(read_vocabulary()).count(
        pa.array([" one two" * 500, "", " two"])
    )
    assert counts.tolist() == [1000, 0, 1] and len(gathered_rows) == 2

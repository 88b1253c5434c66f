"""Small test corpora. All words and texts are synthetic."""

import random

from ledgerdock.runtime.metadata import create_metadata_table

DOCUMENTS_DDL = "doc_id long, text string, lang string, source string"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "bucket cluster count document draw file_no fingerprint hash host item key labels letters "
    "n_tokens part place range rank row row_number shard shingle slot words"
).split()

_LONG_TEXTS = ["x" * 50_000, "same same " * 20_000]
EDGE_CASE_TEXTS = [None, "", " \t\n", "12 -- 34", "a", "É𝒜 İ 漢字かな", *_LONG_TEXTS]


def generate_text(
    seed, num_words, syllables=("ka", "lo", "mi", "ne", "su", "tra", "vo", "zen")
):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def edge_case_rows(first_id=1000):
    """Return rows with edge-case texts, an exact duplicate, an ID with two texts and two null IDs."""
    rows = list(enumerate(EDGE_CASE_TEXTS, first_id))
    duplicate_row = (first_id + 50, generate_text(-1, 30))
    same_id_rows = [
        (first_id + 51, generate_text(-2_001, 30)),
        (first_id + 51, generate_text(-2_002, 30)),
    ]
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        *same_id_rows,
        (None, generate_text(-2_003, 30)),
        (None, generate_text(-2_004, 9)),
    ]


def documents(spark, rows):
    """Create a documents DataFrame with extra conflicting columns, padding short rows with nulls."""
    df = create_metadata_table(
        spark, [(*row, None, None)[:4] for row in rows], DOCUMENTS_DDL
    )
    return with_conflicting_columns(df).coalesce(3)


def with_conflicting_columns(df):
    extra_columns = [
        f"'extra' AS `{name}`"
        for name in CONFLICTING_COLUMN_NAMES
        if name not in df.columns
    ]
    return df.selectExpr("*", *extra_columns)


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out

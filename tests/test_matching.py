"""Test the optimized matching operators against all-pairs comparison. Names are synthetic."""

import random
from itertools import combinations

import pytest

from ledgerdock.operators.resends import find_resent_files
from ledgerdock.operators.similarity import (
    generate_candidate_pairs,
    find_similar_members,
)
from ledgerdock.operators.transfers import own_account_transfers
from ledgerdock.plans.sql import load_job_queries
from ledgerdock.sources.archive import LandingArchive
from ledgerdock.sources.ledger import Ledger
from tests.support import to_multiset, connect_duckdb, create_ledger, write_tables


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for source_char in source:
        prev_row, row = row, [row[0] + 1]
        for i, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[i + 1] + 1,
                    prev_row[i] + (source_char != target_char),
                )
            )
    return row[-1]


def test_finds_all_similar_pairs_when_members_share_birth_date(spark):
    rng = random.Random(0)

    def add_typos(name):
        for _ in range(rng.randrange(3)):
            pos = rng.randint(0, len(name))
            insertion = rng.choice(["", "a", "É", "𝒜"])
            delete_count = rng.randrange(2)
            name = name[:pos] + insertion + name[pos + delete_count :]
        return name

    members = []
    for length in [*range(16), 40, 150]:
        first_name, last_name = (
            "".join(rng.choices("abcé ", k=size)) for size in (length // 2, length)
        )
        for _ in range(14 if length < 100 else 4):
            names = rng.choice(
                [(add_typos(first_name), last_name), (first_name, add_typos(last_name))]
            )
            members.append((f"m{rng.randrange(400):03}", *names, "1900-01-01"))

    expected = {}
    normalized_members = sorted(
        (guid, f"{a.strip()} {b.strip()}".lower()) for guid, a, b, _ in members
    )
    for (guid, name), (other_guid, other_name) in combinations(normalized_members, 2):
        if guid != other_guid and abs(len(name) - len(other_name)) <= 2:
            distance = edit_distance(name, other_name)
            if distance <= expected.get((guid, other_guid), 2):
                expected[guid, other_guid] = distance
    actual = find_similar_members(create_ledger(spark, members=members).members)
    assert len(expected) > 500
    assert to_multiset(actual) == to_multiset(
        (*pair, distance) for pair, distance in expected.items()
    )


def test_finds_all_similar_pairs_in_skewed_bucket(spark):
    rng = random.Random(1)
    surnames = sorted(
        {"".join(rng.choices("abc", k=rng.randint(4, 7))) for _ in range(260)}
    )
    members = [(name, "Maria Guadalupe", name, "1900-01-01") for name in surnames]
    distances = ((a, b, edit_distance(a, b)) for a, b in combinations(surnames, 2))
    actual = find_similar_members(create_ledger(spark, members=members).members)
    assert to_multiset(actual) == to_multiset(
        pair for pair in distances if pair[2] <= 2
    )


def test_candidate_pairs_scale_linearly_when_members_share_first_name(spark):
    def count_candidates(member_count):
        char_exprs = ", ".join(
            f"char(97 + pmod(xxhash64(id, {n}), 26))" for n in range(7)
        )
        names = spark.range(member_count).selectExpr(
            "id name_id",
            "date'1900-01-01' dob",
            f"concat('maria guadalupe ', {char_exprs}) name",
        )
        return generate_candidate_pairs(names).count()

    assert all(
        count_candidates(member_count) < 75 * member_count
        for member_count in (2_000, 20_000)
    )


@pytest.mark.parametrize("owners", [0, 1])
def test_transfers_are_independent_of_owner_count_threshold(spark, small_dir, owners):
    ledger = Ledger.in_folder(spark, small_dir)
    actual = own_account_transfers(
        ledger.accounts, ledger.loans, ledger.transactions, owners
    )
    expected = (
        connect_duckdb(small_dir)
        .sql(load_job_queries()["own_account_transfers"])
        .fetchall()
    )
    assert expected and to_multiset(actual) == to_multiset(expected)


def test_resend_detection_requires_identical_lines_in_same_order(spark, tmp_path):
    contents = [
        "x\ny\ny\n",
        "y\nx\ny\n",
        "x\nz\nz\n",
        "x\ny\ny\r\n",
        "x\ny\ny\n",
        "",
        "",
    ]
    files = {f"{2020 + n}-01-01/F": text for n, text in enumerate(contents)}
    archive = LandingArchive(spark, write_tables(tmp_path, files))
    actual = find_resent_files(archive.listing, archive.all_lines, block_span=2)
    assert actual.select("file_id", "original_file_id", "line_count").collect() == [
        (5, 1, 3)
    ]

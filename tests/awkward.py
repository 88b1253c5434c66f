"""Small edge-case inputs. All names are synthetic, and the files are deliberately malformed."""

import random
from decimal import Decimal

from tests.support import build_manifest_csv

MONEY_TYPE = "NUMERIC(38,2)"
BANK_TABLES = {
    "MEMBERS": {
        "MEMBER_GUID": "text",
        "FIRST_NAME": "text",
        "LAST_NAME": "text",
        "DOB": "date",
    },
    "ACCOUNTS": {
        "ACCOUNT_GUID": "text",
        "MEMBER_GUID": "text",
        "CREATION_DATE": "date",
    },
    "CHECKING": {"ACCOUNT_GUID": "text", "STARTING_BALANCE": MONEY_TYPE},
    "LOANS": {"ACCOUNT_GUID": "text", "STARTING_DEBT": MONEY_TYPE},
    "TRANSACTIONS": {
        "ACCOUNT_GUID": "text",
        "TRANSACTION_AMOUNT": MONEY_TYPE,
        "POST_DATE": "date",
    },
}

MEMBERS = "MEMBER_GUID,FIRST_NAME,LAST_NAME,DOB\n"
ACCOUNTS = "ACCOUNT_GUID,MEMBER_GUID,CREATION_DATE\n"
CHECKING = "ACCOUNT_GUID,STARTING_BALANCE\n"
LOANS = "ACCOUNT_GUID,STARTING_DEBT\n"
TRANSACTIONS = "ACCOUNT_GUID,TRANSACTION_AMOUNT,POST_DATE\n"
CARDS_HEADER = "SEEN,A.B,Fee Rate,file_id\n"
BOM = "\N{BYTE ORDER MARK}"


def make_edge_case_ledger(seed=0):
    """Generate low-cardinality ledger rows with many nulls, duplicates, ties and orphan keys."""
    rng = random.Random(seed)
    accounts = [None, "", "A1", " a1", *(f"a{n}" for n in range(24))]
    members = [None, "", "a1", *(f"m{n}" for n in range(22))]
    names = [None, "", "Ann", " ann ", "Anne", "Änn", "None", "アナ", "𝒜nn"]
    amounts = [
        None,
        0,
        1,
        -1,
        -1,
        5,
        -5,
        -5,
        "0.01",
        "-0.01",
        30,
        -30,
        90,
        -400,
        "1234567.89",
    ]
    starting_balances = [None, 0, 10, 10, -10, 50, "0.99", 700]
    dates = [None, "2022-12-31", "2023-01-01", "2023-12-31", "2024-01-01", "2024-01-08"]
    dates += [
        "2024-01-09",
        "2024-01-30",
        "2024-01-31",
        "2024-02-29",
        "2024-07-04",
        "2024-07-05",
    ]
    dates += ["2024-10-02", "2024-12-01", "2024-12-31", "2025-01-01"]
    texts = [None, "", "NA", " NA", "007", 'a "b", c', "x\r\ny\n", "\n", "c:\\"]
    texts += [f"{BOM}é", "z" * 9000]
    numbers = [None, 0, "-0.5", Decimal("9" * 30 + ".0001")]

    def sample_rows(count, *columns):
        return [tuple(map(rng.choice, columns)) for _ in range(count)]

    return {
        "members": sample_rows(
            70, members[:-3], names, names, [None, "1900-01-01", "1980-05-05"]
        ),
        "accounts": sample_rows(45, accounts[:-2], members, dates)
        + [("a2", "m2", None)] * 3,
        "checking": sample_rows(35, accounts[:20], starting_balances),
        "loans": sample_rows(25, accounts[:2] + accounts[14:], starting_balances),
        "ledger_transactions": sample_rows(130, accounts[:-1], amounts, dates)
        + sample_rows(200, ["a2", "a3", "a12"], amounts[:-1], dates),
        "custom_fields": sample_rows(
            60, accounts[:6] + members[:6] + ["x"], dates[:3], texts, numbers
        )
        + [(None,) * 4] * 2,
    }


def make_edge_case_files():
    """Return delivery files, keyed by path, that violate each validation rule once."""
    cards_schema = {
        "Fee Rate": "numeric(4 , 2)",
        "A.B": "numeric",
        "SEEN": "TIMESTAMP",
        "file_id": "INT",
    }
    initial_transactions = (
        TRANSACTIONS + "a2,5,2024-01-01\na2,5,2024-01-01\na3,-1.005,1/8/2024\n,,\n"
    )
    return {
        "2024-01-31/INFORMATION_SCHEMA.csv": build_manifest_csv(
            **BANK_TABLES, **{"CARDS 1.é": cards_schema}
        ),
        "2024-01-31/MEMBERS.csv": MEMBERS
        + "m1,Ann,Lee,19800505\nm1,Ann,Li,\nm2,None,Wu\nNA,x,y,\n",
        "2024-01-31/ACCOUNTS.csv": ACCOUNTS
        + "a2,m1,2024-01-09\na2,m1,1/1/2024\na3,m2,\na4,,\n",
        "2024-01-31/CHECKING.csv": f'{BOM}"ACCOUNT_GUID",STARTING_BALANCE\r\n'
        "a2,1e1\r\n\r\na3,7\r\n",
        "2024-01-31/LOANS.csv": LOANS,
        "2024-01-31/TRANSACTIONS.csv": initial_transactions,
        "2024-01-31/CARDS 1.é.csv": CARDS_HEADER
        + "2024-03-10T02:30:00.5,-0e9, 1.5 ,x\n",
        "2024-01-31/_HIDDEN.csv": "A,a,A,\n1,TRUE,x,9223372036854775808\n+007,false,y, 2\n",
        "2024-01-31/sub/LOANS.csv": LOANS + "a9,1\n",
        "2024-01-31/notes.txt": 'one " quote\n',
        "2024-02-15/INFORMATION_SCHEMA.csv": build_manifest_csv(
            LOANS={"X": "numeric(39,2)", "x": "text", "": "date"},
            Loans={"Y": "numeric(2,3)"},
        ),
        "2024-02-15/MEMBERS.csv": MEMBERS,
        "2024-02-15/LOANS.csv": "",
        "2024-02-15/50% [b]{x}*.CSV": 'N,"two\nlines"\n.5,\n,\n',
        "2024-02-15/at 10:30.csv": "N\n1\n",
        "2024-02-20/TRANSACTIONS.csv": TRANSACTIONS
        + 'a2,x,y\na2,1,2024\na2,1,,\na2,2\na3,"1\n\nz,z\n',
        "2024-02-20/CHECKING.csv": CHECKING + "a2,20\na3,6\na3,5\n",
        "2024-02-20/MEMBERS.csv": "MEMBER_GUID,dob\nm1,junk\n",
        "2024-02-21/INFORMATION_SCHEMA.csv": "TABLE_NAME,COLUMN_NAME\nLOANS,X\n",
        "2024-02-22/INFORMATION_SCHEMA.csv": build_manifest_csv() + 'LOANS,X,"open\n',
        "2024-02-23/INFORMATION_SCHEMA.csv": build_manifest_csv() + ",X,text\n",
        "2024-02-29/INFORMATION_SCHEMA.csv": build_manifest_csv(
            **BANK_TABLES, CARDS=cards_schema, CUSTOM_FIELDS={"CUSTOM_TEXT": "text"}
        ),
        "2024-02-29/MEMBERS.csv": MEMBERS + "m1,Ann,Li,\nm2,Bo,Wu,\n",
        "2024-02-29/MEMBERS.CSV": MEMBERS
        + "m1,Other,Name,\nm90,New,One,2000-01-01 10:00:00\n",
        "2024-02-29/ACCOUNTS.csv": ACCOUNTS
        + "a2,m1,20240101\na3,m2,2024-01-01\na5,m2,\n",
        "2024-02-29/CHECKING.csv": CHECKING + "a2,20\na3,1\n",
        "2024-02-29/LOANS.csv": "STARTING_DEBT,ACCOUNT_GUID,STARTING_DEBT\n5,a12,x\n",
        "2024-02-29/TRANSACTIONS.csv": initial_transactions,
        "2024-02-29/TRANSACTIONS.Csv": f"{BOM}\n \t\nMEMO,{TRANSACTIONS}"
        '"a\n\n""b"",\r\n",a2,-5,2024-01-31\n"",a2,5,2024-01-01\n,a3,3,2024-02-01\n',
        "2024-02-29/CARDS.csv": CARDS_HEADER
        + "2024-01-01 24:00:00,1e20,99.995,\n,,-.004,\n",
        "2024-02-29/CUSTOM_FIELDS.csv": "CUSTOM_TEXT,CUSTOM_GUID,CUSTOM_DATE,CUSTOM_NUMERIC\n"
        f'"c:\\",g,2/30/2024,"1,0"\n" NA",NA,"",\n{BOM}x\n',
        "2024-03-31/INFORMATION_SCHEMA.csv": build_manifest_csv(
            **BANK_TABLES,
            CARDS=dict(reversed(cards_schema.items())) | {"A.B": "text"},
            UNSENT={"X": ""},
        ),
        "2024-03-31/MEMBERS.csv": MEMBERS + "m1,Ann,Li,\nm1,Ann,Li,\nm2,,Wu,\n",
        "2024-03-31/ACCOUNTS.csv": ACCOUNTS + "a2,m1,\na2,m2,\na12,m2,\n",
        "2024-03-31/CHECKING.csv": CHECKING + "a2,4\na3,2.99\n,1\n",
        "2024-03-31/CHECKING.CSV": "ACCOUNT_GUID, STARTING_BALANCE\na2,4\n",
        "2024-03-31/LOANS.csv": LOANS + "a12,5\na13,\n",
        "2024-03-31/TRANSACTIONS.csv": TRANSACTIONS + "a2,-3,\na12,5.01,2024-03-01\n",
        "2024-03-31/TRANSACTIONS.CSV": "",
        "2024-03-31/CARDS.csv": CARDS_HEADER + "20240229,é𝒜,0.125,\n1/2/0999,,1,\n",
        "2024-03-31/HEADLESS.csv": '"never closed\nA,B\n',
    }

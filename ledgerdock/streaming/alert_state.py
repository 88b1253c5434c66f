"""Executor-side batch aggregation and state updates for overdraft alerts."""

from collections.abc import Iterable, Iterator
from decimal import Decimal

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql.streaming.state import GroupState

# Daily totals for a group's accounts, serialized as an Arrow table sorted by account and date.
STATE_DDL = "days binary"

_ACCOUNT_DAY_KEY = ["account_guid", "post_date"]
_CHANGE_COLUMNS = [*_ACCOUNT_DAY_KEY, "balance_before", "balance_after", "deleted"]
_MONEY_TYPE = pa.decimal128(38, 2)
_DAILY_STATE_SCHEMA = pa.schema(
    dict(
        account_guid=pa.string(),
        post_date=pa.date32(),
        starting_balance=_MONEY_TYPE,
        net=_MONEY_TYPE,
    )
)


def partial_day_sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate by account and date before the shuffle to reduce skew from hot accounts."""
    for batch in batches:
        grouped = pa.table(batch).group_by(_ACCOUNT_DAY_KEY, use_threads=False)
        sums = grouped.aggregate([("transaction_amount", "sum")])
        yield from sums.rename_columns({"transaction_amount_sum": "net"}).to_batches()


def alert_changes(
    key: tuple[int], batch: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Merge a batch into an account group's state and yield the alerts to upsert or delete."""
    days = (
        pa.ipc.open_stream(state.get[0]).read_all()
        if state.exists
        else _DAILY_STATE_SCHEMA.empty_table()
    )
    old_alerts = _compute_alerts(days)
    for pdf in batch:
        days = _merge_daily_totals(days, pdf)
    new_alerts = _compute_alerts(days)
    state.update((_serialize_state(days),))
    changes = [
        (*k, *new_alerts[k], False)
        for k in new_alerts
        if new_alerts[k] != old_alerts.get(k)
    ]
    changes += [(*k, None, None, True) for k in old_alerts if k not in new_alerts]
    if changes:
        yield pd.DataFrame(changes, columns=_CHANGE_COLUMNS)


def _merge_daily_totals(days: pa.Table, rows: pd.DataFrame) -> pa.Table:
    incoming = pa.table(
        {
            field.name: pa.array(rows[field.name]).cast(field.type)
            for field in _DAILY_STATE_SCHEMA
        }
    )
    grouped = pa.concat_tables([days, incoming]).group_by(
        _ACCOUNT_DAY_KEY, use_threads=False
    )
    sums = grouped.aggregate([("starting_balance", "one"), ("net", "sum")])
    # Arrow's sum does not check for decimal precision overflow.
    sums["net_sum"].validate(full=True)
    return sums.rename_columns(_DAILY_STATE_SCHEMA.names).sort_by(
        [(name, "ascending") for name in _ACCOUNT_DAY_KEY]
    )


def _serialize_state(days: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, _DAILY_STATE_SCHEMA, options=options) as writer:
        writer.write_table(days)
    return sink.getvalue().to_pybytes()


def _compute_alerts(days: pa.Table) -> dict:
    """Map (account, date) to (balance before, balance after) for days a balance turns negative."""
    if not len(days):
        return {}
    accounts, dates, starting_balances, net_amounts = (
        column.combine_chunks() for column in days.columns
    )
    account_codes = accounts.dictionary_encode().indices.to_numpy()
    net_limbs = _amounts_to_limbs(net_amounts)
    prefix_sums = np.cumsum(net_limbs, axis=0) - net_limbs
    before = _propagate_carries(
        _amounts_to_limbs(starting_balances)
        + prefix_sums
        - prefix_sums[np.searchsorted(account_codes, account_codes)]
    )
    after = _propagate_carries(before + net_limbs)
    overdraft_idx = np.flatnonzero((before[:, -1] >= 0) & (after[:, -1] < 0))
    keys = zip(
        accounts.take(overdraft_idx).to_pylist(), dates.take(overdraft_idx).to_pylist()
    )
    return dict(
        zip(
            keys,
            zip(
                _limbs_to_amounts(before[overdraft_idx]),
                _limbs_to_amounts(after[overdraft_idx]),
            ),
        )
    )


def _amounts_to_limbs(amounts: pa.Array) -> np.ndarray:
    """Split cent values into four 32-bit limbs for exact NumPy sums. The last limb is signed."""
    words = np.frombuffer(
        amounts.buffers()[1], "<u4", 4 * len(amounts), 16 * amounts.offset
    )
    limbs = words.reshape(-1, 4).astype(np.int64)
    limbs[:, -1] = limbs[:, -1].astype(np.int32)
    return limbs


def _propagate_carries(limbs: np.ndarray) -> np.ndarray:
    for i in range(3):
        limbs[:, i + 1] += limbs[:, i] >> 32
        limbs[:, i] &= 0xFFFFFFFF
    return limbs


def _limbs_to_amounts(limbs: np.ndarray) -> list[Decimal]:
    buffer = pa.py_buffer(limbs.astype("<u4").tobytes())
    return pa.Array.from_buffers(_MONEY_TYPE, len(limbs), [None, buffer]).to_pylist()

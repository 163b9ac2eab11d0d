"""Streaming servicing-feed jobs against a brute-force reading of the same records, across batches and reruns."""

import datetime as dt
import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from riskloom.streaming import payments


def _ts(day: str, hour: int = 0):
    return pd.Timestamp(f"{day} {hour:02d}:00:00", tz="UTC")


# Made-up servicing records for the test: three delivery files, with a redelivered copy, a correction,
# a tie on receive time, a null amount, a reversal and one record received long after its month.
FILES = [
    [
        (1, "L1", "2018-10-01", _ts("2018-10-03"), 300.0, "Current"),
        (2, "L2", "2018-10-01", _ts("2018-10-04"), 250.0, "Current"),
        (3, "L3", "2018-10-01", _ts("2018-10-05"), None, "Late (16-30 days)"),
    ],
    [
        (2, "L2", "2018-10-01", _ts("2018-10-04"), 250.0, "Current"),
        (4, "L1", "2018-10-01", _ts("2018-10-20"), 310.0, "Current"),
        (5, "L2", "2018-11-01", _ts("2018-11-02"), -250.0, "Current"),
        (6, "L3", "2018-11-01", _ts("2018-11-02"), 120.0, "In Grace Period"),
        (7, "L3", "2018-11-01", _ts("2018-11-02"), 125.0, "Current"),
    ],
    [
        (8, "L4", "2018-10-01", _ts("2019-03-15"), 400.0, "Late (31-120 days)"),
        (9, "L1", "2018-11-01", _ts("2018-11-03"), 300.0, "Current"),
        (1, "L1", "2018-10-01", _ts("2018-10-03"), 300.0, "Current"),
    ],
]


@pytest.fixture(scope="module")
def feed(tmp_path_factory):
    base = tmp_path_factory.mktemp("feed")
    folder = base / "loan_payments.parquet"
    folder.mkdir()
    frames = []
    for i, rows in enumerate(FILES):
        pdf = pd.DataFrame(rows, columns=["payment_id", "loan_id", "due_month", "received_at", "amount", "status"])
        pdf["due_month"] = pd.to_datetime(pdf["due_month"]).dt.date
        pdf["received_at"] = pdf["received_at"].astype("datetime64[us, UTC]")
        pdf["principal"] = 0.0
        pdf["interest"] = 0.0
        pdf["balance_after"] = 0.0
        pdf["channel"] = "ach"
        table = pa.Table.from_pandas(pdf, preserve_index=False)
        pq.write_table(table, str(folder / f"part-{i}.parquet"))
        mtime = 1_700_000_000 + i
        os.utime(folder / f"part-{i}.parquet", (mtime, mtime))
        frames.append(pdf)
    return str(base), pd.concat(frames).drop_duplicates(subset=["payment_id"])


def _latest(df, keys):
    ordered = df.sort_values(["received_at", "payment_id"])
    return ordered.groupby(keys, as_index=False).tail(1)


def test_status_upsert_matches_brute_force(spark, feed):
    base, records = feed
    got = payments.payment_status_upsert(spark, base).toPandas().set_index("loan_id").sort_index()
    want = _latest(records.dropna(subset=["received_at"]), ["loan_id"]).set_index("loan_id").sort_index()
    assert list(got.index) == list(want.index)
    assert list(got.payment_id) == list(want.payment_id)
    assert list(got.status) == list(want.status)
    counts = records.groupby("loan_id").payment_id.nunique().sort_index()
    assert list(got.n_records) == list(counts)


def test_monthly_totals_match_brute_force(spark, feed):
    base, records = feed
    got = payments.payment_monthly_totals(spark, base).toPandas().set_index("due_month").sort_index()
    counted = _latest(records, ["loan_id", "due_month"]).copy()
    month_end = pd.to_datetime(counted.due_month) + pd.offsets.MonthEnd(0)
    limit = (month_end + pd.Timedelta(days=61)).dt.tz_localize("UTC")
    counted["late"] = counted.received_at > limit
    used = counted[~counted.late]
    for month, g in counted.groupby("due_month"):
        u = used[used.due_month == month]
        row = got.loc[month]
        assert row.loans == len(u)
        assert abs(row.collected - u.amount.fillna(0).sum()) < 1e-9
        assert row.reversals == (u.amount < 0).sum()
        assert row.behind == (u.status != "Current").sum()
        assert row.late_dropped == g.late.sum()
    late = spark.read.parquet(payments.late_table_path(spark, base)).toPandas()
    assert sorted(late.payment_id) == sorted(counted[counted.late].payment_id)


def test_rerun_from_checkpoint_is_unchanged(spark, feed):
    base, _ = feed
    first = sorted(tuple(r) for r in payments.payment_status_upsert(spark, base).collect())
    again = sorted(tuple(r) for r in payments.payment_status_upsert(spark, base).collect())
    assert first == again
    t1 = sorted(tuple(r) for r in payments.payment_monthly_totals(spark, base).collect())
    t2 = sorted(tuple(r) for r in payments.payment_monthly_totals(spark, base).collect())
    assert t1 == t2


def test_table_is_rewritten_once_for_many_batches(spark, feed):
    """Batches of one file each and one batch of all files give the same table, and each run adds one version to it."""
    base, records = feed
    source, order = f"{base}/loan_payments.parquet", ["received_at", "payment_id"]
    found = []
    for job, size in (("small_batches", 1), ("one_batch", 1 << 20)):
        table = payments.run_keyed_upsert(spark, source, job, ["loan_id", "due_month"], order, batch_bytes=size)
        assert len(payments.versions(spark, table)) == 1
        found.append(sorted(payments.latest_version(spark, table).toPandas().astype(str).values.tolist()))
        assert len(payments.versions(spark, table.replace("/table", "/changes"))) == (len(FILES) if size == 1 else 1)
    assert found[0] == found[1]
    assert len(found[0]) == len(_latest(records, ["loan_id", "due_month"]))


def test_changes_left_by_a_stopped_run_are_merged_by_the_next(spark, feed, tmp_path):
    """A later delivery is merged into the table of the first run, with the changes that an earlier run left behind."""
    _, records = feed
    key, order = ["loan_id"], ["received_at", "payment_id"]
    changes, table = f"{tmp_path}/changes", f"{tmp_path}/table"
    rows = spark.createDataFrame(records).selectExpr("*", "1L AS n_records").filter("received_at IS NOT NULL")
    for v, part in enumerate(["payment_id < 4", "payment_id BETWEEN 4 AND 6", "payment_id > 6"]):
        payments.latest_records(rows.filter(part), key, order).write.parquet(f"{changes}/v={v}")
        if v != 1:
            payments.merge_changes(spark, changes, table, key, order)
            payments.merge_changes(spark, changes, table, key, order)
    assert payments.versions(spark, table) == [0, 2]
    got = payments.latest_version(spark, table).toPandas().set_index("loan_id").sort_index()
    want = _latest(records, key).set_index("loan_id").sort_index()
    assert list(got.payment_id) == list(want.payment_id)
    assert list(got.n_records) == list(records.groupby("loan_id").payment_id.nunique().sort_index())


def test_stream_keeps_no_state_that_grows_with_the_feed(spark, feed):
    """Copies in later batches are counted once although the stream itself remembers no record."""
    base, records = feed
    table = payments.run_keyed_upsert(spark, f"{base}/loan_payments.parquet", "no_state", ["loan_id"], ["received_at", "payment_id"], batch_bytes=1)
    assert not os.path.exists(table.replace("/table", "/checkpoint/state"))
    got = payments.latest_version(spark, table).toPandas().set_index("loan_id").sort_index()
    assert list(got.n_records) == list(records.groupby("loan_id").payment_id.nunique().sort_index())

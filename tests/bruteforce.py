"""Plain pandas versions of the golden and clean rules, used as expected results in tests.

Tables are read with pyarrow, which keeps file row order, so "source order" is exact.
These run only on small test tables.
"""

from __future__ import annotations

import pandas as pd
import pyarrow.parquet as pq

BORROWER_COLS = ["borrower_id", "name", "phone", "email", "city", "created_at", "updated_at", "state"]
AGENT_COLS = ["agent_id", "employee_code", "agent_name", "vendor_id", "team", "status", "joined_at",
              "updated_at"]
CALL_COLS = ["call_id", "account_id", "borrower_id", "event_at", "agent_id", "campaign_id",
             "direction", "vendor_id", "call_status", "duration_sec", "timezone", "ingested_at"]
PAYMENT_COLS = ["payment_id", "account_id", "borrower_id", "event_at", "payment_reference", "amount",
                "payment_status", "payment_method", "provider_id", "ingested_at"]
SCORED = ["account_id", "borrower_id", "event_at", "payment_reference", "amount", "payment_status",
          "payment_method", "provider_id"]


def load(root: str, name: str) -> pd.DataFrame:
    df = pq.read_table(f"{root}/{name}.parquet").to_pandas()
    df = df.astype(object).where(df.notna(), None)
    df["srn"] = range(1, len(df) + 1)
    return df


def dedup(df: pd.DataFrame, cols: list[str]) -> pd.DataFrame:
    keys = df[cols].apply(lambda r: tuple(r), axis=1)
    return df[~keys.duplicated(keep="first")]


def distinct_count(values) -> int:
    return len({v for v in values if v is not None})


def latest(group: pd.DataFrame, ts: str, nulls_win: bool) -> pd.Series:
    def key(r):
        t = r[ts]
        if t is None:
            return (1 if nulls_win else -1, pd.Timestamp.min, r["srn"])
        return (0, pd.Timestamp(t), r["srn"])
    best = max(group.to_dict("records"), key=key)
    return pd.Series(best)


def golden_borrowers(root: str) -> pd.DataFrame:
    d = dedup(load(root, "borrowers"), BORROWER_COLS)
    d = d[d.borrower_id.notna()]
    out = []
    for _, grp in d.groupby("borrower_id", sort=False):
        row = latest(grp, "updated_at", True)
        row["borrower_profile_conflict_flag"] = int(any(
            distinct_count(grp[c]) > 1 for c in ["name", "phone", "email", "city", "state"]))
        out.append(row)
    return pd.DataFrame(out)


def golden_agents(root: str) -> pd.DataFrame:
    raw = load(root, "agents")
    code_counts = raw["employee_code"].map(lambda v: ("v", v) if v is not None else ("null",)).value_counts()
    d = raw[raw.agent_id.notna()]
    out = []
    for _, grp in d.groupby("agent_id", sort=False):
        row = latest(grp, "updated_at", True)
        row["agent_profile_conflict_flag"] = int(any(
            distinct_count(grp[c]) > 1 for c in
            ["employee_code", "agent_name", "vendor_id", "team", "status", "joined_at"]))
        code = ("v", row["employee_code"]) if row["employee_code"] is not None else ("null",)
        row["employee_code_not_unique_global_flag"] = int(code_counts.get(code, 0) > 1)
        out.append(row)
    return pd.DataFrame(out)


def master_borrowers(root: str) -> dict:
    acc = load(root, "accounts")
    out = {}
    for acc_id, grp in acc[acc.account_id.notna()].groupby("account_id"):
        vals = {v for v in grp["borrower_id"] if v is not None}
        out[acc_id] = next(iter(vals)) if len(vals) == 1 else None
    return out


def golden_payments(root: str) -> pd.DataFrame:
    d = dedup(load(root, "payments"), PAYMENT_COLS)
    master = master_borrowers(root)
    d = d.copy()
    d["raw_borrower_id"] = d["borrower_id"]
    d["master"] = d["account_id"].map(lambda a: master.get(a))
    d["borrower_id"] = [m if m is not None else r for m, r in zip(d["master"], d["raw_borrower_id"])]
    ref_rows = d[d.payment_reference.notna()].groupby("payment_reference").size()
    ref_accs = d[d.payment_reference.notna()].groupby("payment_reference")["account_id"].apply(distinct_count)
    d["score"] = d[SCORED].notna().sum(axis=1)
    out = []
    for pid, grp in d[d.payment_id.notna()].groupby("payment_id"):
        recs = grp.to_dict("records")
        best = max(recs, key=lambda r: (r["score"], 1 if r["event_at"] is not None else 0,
                                        pd.Timestamp(r["event_at"]) if r["event_at"] is not None
                                        else pd.Timestamp.min, -r["srn"]))
        best["payment_id_rows"] = len(recs)
        best["payment_accounts"] = distinct_count(grp["account_id"])
        best["payment_times"] = distinct_count(grp["event_at"])
        best["payment_statuses"] = distinct_count(grp["payment_status"])
        ref = best["payment_reference"]
        best["reference_row_count"] = int(ref_rows[ref]) if ref is not None else None
        best["reference_account_count"] = int(ref_accs[ref]) if ref is not None else None
        best["payment_reference_collision_flag"] = int(
            ref is not None and ref_rows[ref] > 1 and ref_accs[ref] > 1)
        best["is_valid_recovery"] = int(best["payment_status"] == "SUCCESS"
                                        and best["amount"] is not None and best["amount"] > 0)
        best["account_missing_flag"] = int(best["master"] is None)
        best["borrower_id_mismatch_flag"] = int(best["master"] is not None and best["raw_borrower_id"]
                                                is not None and best["master"] != best["raw_borrower_id"])
        out.append(best)
    return pd.DataFrame(out)


def golden_calls_stats(root: str) -> pd.DataFrame:
    d = dedup(load(root, "calls"), CALL_COLS).copy()
    stats = d.groupby("call_id").agg(call_id_rows=("srn", "size"))
    return d.join(stats, on="call_id")


def clean_payments(root: str) -> pd.DataFrame:
    d = load(root, "payments")
    d = d[d.payment_id.notna()].copy()
    d["score"] = d[SCORED].notna().sum(axis=1)
    out = []
    for _, grp in d.groupby("payment_id"):
        recs = grp.to_dict("records")
        out.append(max(recs, key=lambda r: (r["score"], 1 if r["event_at"] is not None else 0,
                                            pd.Timestamp(r["event_at"]) if r["event_at"] is not None
                                            else pd.Timestamp.min, -r["srn"])))
    return pd.DataFrame(out)


def clean_borrowers(root: str) -> pd.DataFrame:
    d = load(root, "borrowers")
    d = d[d.borrower_id.notna()]
    out = []
    for _, grp in d.groupby("borrower_id"):
        row = latest(grp, "updated_at", False)
        row["identity_conflict_flag"] = len(grp) > 1
        out.append(row)
    return pd.DataFrame(out)

"""How likely accounts are to pay next, learned from what accounts like them did before.

Accounts are described at several earlier times, each followed by 30 days whose payments are known.
Every signal is a small code, so all accounts of a time boil down to counts of code combinations;
there are at most a few hundred thousand of them, however many accounts there are. A logistic model
with one weight per code is fitted to these exact counts. It therefore sees every account, and the
same tables always give the same scores.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PERIOD = 30          # days ahead that a score speaks about
LOOKBACK = 120       # days of payments, answered calls and promises that describe an account
PAST = (1, 2, 3)     # periods before the as-of time at which accounts are described to learn from
TESTED = 1           # the latest of them tests a model learned from the others
RIDGE = 1.0

_named = lambda c: F.when(F.col(c).isNull(), 0).otherwise(1 + F.pmod(F.xxhash64(c), F.lit(8)))
_banded = lambda c, edges: F.when(F.col(c).isNull(), 0).otherwise(
    1 + reduce(lambda n, e: n + (F.col(c) > e).cast("int"), edges, F.lit(0)))
_upto = lambda c, most: F.least(F.col(c), F.lit(most))


def _signals() -> dict[str, tuple[Column, int]]:
    """Code of each signal, from 0, and the number of its codes."""
    return {
        "payments": (_upto("payments", 6), 7),
        "recent_payments": (_upto("recent_payments", 2), 3),
        "answered_calls": (_upto("answered_calls", 2), 3),
        "promises": (_upto("promises", 1), 2),
        "dpd": (_banded("dpd", (30, 60, 90, 180)), 6),
        "outstanding": (_banded("outstanding_amount", (5_000, 20_000, 50_000, 100_000, 250_000)), 7),
        "risk_segment": (_named("risk_segment"), 9),
        "loan_type": (_named("loan_type"), 9),
    }


def described_accounts(spine: DataFrame, valid_payments: DataFrame, calls: DataFrame, promises: DataFrame,
                       as_of: str) -> DataFrame:
    """Codes of every account at ``as_of`` (``back`` 0) and at each earlier time of ``PAST``.

    ``paid`` says whether a payment followed within the period, for the earlier times. Inputs hold
    nothing dated at or after ``as_of``. Each table is read once for all times.
    """
    now, times = F.lit(as_of).cast("timestamp_ntz"), (0, *PAST)
    days = lambda n: F.make_dt_interval(F.lit(n))
    at = lambda back: now - days(back * PERIOD)

    def counts(df: DataFrame, ts: str, windows: dict[str, tuple[int, int]]) -> DataFrame:
        """Rows per account within days (first, last) before each time, a column per window and time."""
        inside = lambda back, first, last: (F.col(ts) >= at(back) - days(first)) & (F.col(ts) < at(back) - days(last))
        return df.groupBy("account_id").agg(*[F.count_if(inside(b, *w)).alias(f"{name}_{b}")
                                              for name, w in windows.items() for b in times])

    windows = {"payments": (LOOKBACK, 0), "recent_payments": (PERIOD, 0), "paid": (0, -PERIOD)}
    joined = (spine.join(counts(valid_payments, "event_at", windows), "account_id", "left")
                   .join(counts(calls.filter("call_status = 'ANSWERED'"), "event_at", {"answered_calls": (LOOKBACK, 0)}), "account_id", "left")
                   .join(counts(promises, "created_at", {"promises": (LOOKBACK, 0)}), "account_id", "left"))
    counted = [*windows, "answered_calls", "promises"]
    moments = F.array(*[F.struct(F.lit(b).alias("back"), *[F.coalesce(f"{c}_{b}", F.lit(0)).alias(c) for c in counted]) for b in times])
    return (joined.select(*spine.columns, F.inline(moments)).filter(F.col("opened_at") < now - F.make_dt_interval(F.col("back") * PERIOD))
                  .select("account_id", "back", (F.col("paid") > 0).cast("int").alias("paid"),
                          *[code.cast("int").alias(name) for name, (code, _) in _signals().items()]))


def code_counts(described: DataFrame) -> np.ndarray:
    """Accounts and payers of each earlier time and combination of codes, in a fixed order."""
    names = ["back", *_signals()]
    rows = (described.filter("back > 0").groupBy(*names).agg(F.count(F.lit(1)), F.sum("paid")).orderBy(*names).collect())
    return np.array(rows, np.int64).reshape(-1, len(names) + 2)


def _design(codes: np.ndarray) -> np.ndarray:
    """A constant and one column per code of each signal."""
    parts = [np.ones((len(codes), 1))]
    for column, (_, size) in zip(codes.T, _signals().values(), strict=True):
        parts.append((column[:, None] == np.arange(size)).astype(float))
    return np.hstack(parts)


def fit_weights(counts: np.ndarray) -> np.ndarray:
    """Weights of the logistic model, by Newton's method; the constant alone is not held back."""
    x, n, paid = _design(counts[:, 1:-2]), counts[:, -2], counts[:, -1]
    hold = np.full(x.shape[1], RIDGE)
    hold[0] = 1e-6

    def loss(w: np.ndarray) -> float:
        score = x @ w
        return float((n * np.logaddexp(0, score) - paid * score).sum() + (hold * w * w).sum() / 2)

    weights = np.zeros(x.shape[1])
    weights[0] = np.log((paid.sum() + 0.5) / (n.sum() - paid.sum() + 0.5)) if len(n) else -20.0
    for _ in range(50 if len(n) else 0):
        p = 1 / (1 + np.exp(-x @ weights))
        step = np.linalg.solve((x.T * (n * p * (1 - p))) @ x + np.diag(hold), x.T @ (paid - n * p) - hold * weights)
        while loss(weights + step) > loss(weights) and abs(step).max() > 1e-9:
            step /= 2                        # a full step may go too far
        weights += step
        if abs(step).max() < 1e-9:
            break
    return weights


def tested(counts: np.ndarray) -> list[tuple[int, int, float, float]]:
    """How scores of a model that never saw the latest past period matched what happened in it.

    A row per tenth of its accounts, highest scores first: tenth, accounts, mean score, share paid.
    """
    weights = fit_weights(counts[counts[:, 0] != TESTED])
    own = counts[counts[:, 0] == TESTED]
    score = 1 / (1 + np.exp(-_design(own[:, 1:-2]) @ weights))
    order = np.argsort(-score, kind="stable")
    own, score = own[order], score[order]
    tenth = np.minimum(10 * (np.cumsum(own[:, -2]) - own[:, -2] // 2 - 1) // max(own[:, -2].sum(), 1) + 1, 10)
    out = []
    for t in np.unique(tenth):
        n, paid = own[tenth == t, -2], own[tenth == t, -1]
        out.append((int(t), int(n.sum()), float((score[tenth == t] * n).sum() / n.sum()), float(paid.sum() / n.sum())))
    return out


def chance(weights: np.ndarray) -> Column:
    """The model as a Spark expression over the codes."""
    total, at = F.lit(float(weights[0])), 1
    for name, (_, size) in _signals().items():
        total = total + F.get(F.array(*map(F.lit, weights[at:at + size].tolist())), F.col(name))
        at += size
    return 1 / (1 + F.exp(-total))

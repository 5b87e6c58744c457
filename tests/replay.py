"""Brute-force replay of the transform runs, one load after another, in pandas.

Used by the tests as an independent statement of the rules: the library's
set-based build must give exactly the tables this slow loop gives.
"""

from __future__ import annotations

import decimal

import pandas as pd

KEY = ["flight_date", "airline", "flight_num", "origin", "destination"]
TS = ["sched_dep_ts", "actual_dep_ts", "sched_arr_ts", "actual_arr_ts"]
LIMITS = {"airline": 10, "flight_num": 10, "origin": 5, "destination": 5, "tail_num": 20}


def minutes(sched, actual):
    if sched is None or actual is None or pd.isna(sched) or pd.isna(actual):
        return None
    micros = (pd.Timestamp(actual) - pd.Timestamp(sched)) // pd.Timedelta(microseconds=1)
    q = decimal.Decimal(int(micros)) / decimal.Decimal(60_000_000)
    return int(q.quantize(decimal.Decimal(1), rounding=decimal.ROUND_HALF_UP))


def too_long(row) -> bool:
    for c, n in LIMITS.items():
        v = row[c]
        if v is not None and not (isinstance(v, float) and pd.isna(v)) and len(v.rstrip(" ")) > n:
            return True
    return False


def replay(staged: pd.DataFrame):
    """Return (facts dict key->row, decisions list of (load_id, accepted, fact_rows))."""
    rows = staged.drop_duplicates("row_id")
    order = rows.groupby("load_id")["created_at"].min().reset_index().sort_values(["created_at", "load_id"])
    facts: dict = {}
    decisions = []
    for load_id in order["load_id"]:
        batch = rows[rows["load_id"] == load_id]
        keys = [tuple(r) for r in batch[KEY].itertuples(index=False)]
        ok = len(set(keys)) == len(keys) and not any(too_long(r) for _, r in batch.iterrows())
        if ok:
            trial = dict(facts)
            for _, r in batch.iterrows():
                trial[tuple(r[k] for k in KEY)] = {t: r[t] for t in TS}
            labels = {}
            for k in trial:
                lab = (k[0], f"{k[3]}-{k[4]}")
                labels.setdefault(lab, set()).add((k[3], k[4]))
            ok = all(len(v) == 1 for v in labels.values())
        if ok:
            facts = trial
        decisions.append((load_id, ok, len(batch)))
    return facts, decisions


def facts_frame(facts: dict) -> pd.DataFrame:
    out = []
    for k, v in facts.items():
        row = dict(zip(KEY, k))
        row.update(v)
        row["dep_delay_min"] = minutes(v["sched_dep_ts"], v["actual_dep_ts"])
        row["arr_delay_min"] = minutes(v["sched_arr_ts"], v["actual_arr_ts"])
        out.append(row)
    return pd.DataFrame(out)


def _q2(num: int, den: int) -> decimal.Decimal:
    return (decimal.Decimal(num) / decimal.Decimal(den)).quantize(decimal.Decimal("0.01"), decimal.ROUND_HALF_UP)


def _p90(values: list[int]) -> decimal.Decimal:
    v = sorted(values)
    n = len(v)
    lo = 9 * (n - 1) // 10
    frac = decimal.Decimal(9 * (n - 1) % 10) / 10
    hi = min(lo + 1, n - 1)
    return (decimal.Decimal(v[lo]) + frac * (v[hi] - v[lo])).quantize(decimal.Decimal("0.01"), decimal.ROUND_HALF_UP)


def route_kpi(facts: pd.DataFrame) -> dict:
    out = {}
    for (day, o, d), g in facts.groupby(["flight_date", "origin", "destination"]):
        ds = [0 if pd.isna(x) else int(x) for x in g["dep_delay_min"]]
        out[(day, f"{o}-{d}")] = (len(ds), _q2(sum(ds), len(ds)), _p90(ds))
    return out


def airport_kpi(facts: pd.DataFrame) -> dict:
    out = {}
    for (day, o), g in facts.groupby(["flight_date", "origin"]):
        ds = [0 if pd.isna(x) else int(x) for x in g["dep_delay_min"]]
        out[(day, o)] = (len(ds), _q2(100 * sum(1 for x in ds if x <= 15), len(ds)))
    return out


def replay_snapshots(staged: pd.DataFrame):
    """Yield (load_id, accepted, facts dict before, facts dict after) for every load in order."""
    rows = staged.drop_duplicates("row_id")
    order = rows.groupby("load_id")["created_at"].min().reset_index().sort_values(["created_at", "load_id"])
    facts: dict = {}
    for load_id in order["load_id"]:
        before = facts
        facts, ok = replay_from(facts, rows[rows["load_id"] == load_id])
        yield load_id, ok, before, facts


def replay_from(facts: dict, batch: pd.DataFrame):
    keys = [tuple(r) for r in batch[KEY].itertuples(index=False)]
    ok = len(set(keys)) == len(keys) and not any(too_long(r) for _, r in batch.iterrows())
    trial = dict(facts)
    if ok:
        for _, r in batch.iterrows():
            trial[tuple(r[k] for k in KEY)] = {t: r[t] for t in TS}
        labels = {}
        for k in trial:
            labels.setdefault((k[0], f"{k[3]}-{k[4]}"), set()).add((k[3], k[4]))
        ok = all(len(v) == 1 for v in labels.values())
    return (trial if ok else facts), ok

"""A plain, sequential pandas/Python version of the engine's rules, used only
by the tests as a brute-force reference for the Spark jobs.  It loops over
rows the way the rules are written, with no attempt at speed."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pandas as pd

TRANSFER_CATEGORIES = {"TRANSFER_IN", "TRANSFER_OUT", "INTERNAL_TRANSFER", "SAVINGS_CONTRIBUTION", "SAVINGS_WITHDRAWAL"}
SKIP_CATEGORIES = {
    "TRANSFER_IN", "TRANSFER_OUT", "INTERNAL_TRANSFER", "GROCERIES", "ENTERTAINMENT", "TRANSPORT", "DINING",
    "SHOPPING", "HEALTHCARE", "TRAVEL", "MARKETING", "SUPPLIES", "EQUIPMENT", "CAPITAL_EXPENSE",
    "PROFESSIONAL_SERVICES", "ONE_TIME_LARGE",
}


def close(a, b, ref):
    return abs(a + b) <= 1e-8 + 1e-5 * abs(ref)


def detect_transfers(clean: pd.DataFrame, tolerance: int = 2) -> dict:
    """(account_id, tx_id) -> (match_id, method) by the sequential rules."""
    df = clean.sort_values(["tx_date", "tx_id", "ingest_seq", "account_id"]).reset_index(drop=True)
    amount = df.amount.tolist()
    account = df.account_id.tolist()
    day = [d.toordinal() for d in df.tx_date]
    category = df.category.tolist()
    paired: dict[int, tuple] = {}
    for link, g in df[df.transfer_link_id.notna()].groupby("transfer_link_id", sort=False):
        idx = list(g.index)
        for k, i in enumerate(idx):
            if i in paired:
                continue
            for j in idx[k + 1 :]:
                if j not in paired and close(amount[i], amount[j], amount[j]):
                    paired[i] = paired[j] = (link, "transfer_link_id")
                    break
    rest = df[~df.index.isin(list(paired))]
    for cust, g in rest.groupby("customer_id", sort=False):
        idx = list(g.index)
        n = 0
        for r in idx:
            if r in paired:
                continue
            for c in idx:
                if c == r or c in paired:
                    continue
                if (
                    close(amount[c], amount[r], amount[r])
                    and account[r] != account[c]
                    and abs(day[r] - day[c]) <= tolerance
                ):
                    paired[r] = paired[c] = (f"{cust}_amt_{n}", "amount_date_match")
                    n += 1
                    break
    for i in df.index:
        if i not in paired and str(category[i]).upper() in TRANSFER_CATEGORIES:
            paired[i] = (None, "category_heuristic")
    keys = list(zip(df.account_id, df.tx_id))
    return {keys[i]: v for i, v in paired.items()}


def external(clean: pd.DataFrame, marks: dict) -> pd.DataFrame:
    keep = [(a, t) not in marks for a, t in zip(clean.account_id, clean.tx_id)]
    return clean[keep].copy()


def monthly_necf(ext: pd.DataFrame) -> pd.DataFrame:
    rows = []
    for (c, m), g in ext.groupby(["customer_id", "month_key"]):
        a = g.amount
        rows.append(
            dict(customer_id=c, month_key=m, necf=a.sum(), credit_total=a[a > 0].sum(), debit_total=a[a < 0].sum(),
                 transaction_count=len(g))
        )
    return pd.DataFrame(rows)


def _coverage(ext):
    return {c: int(math.floor(0.6 * g.month_key.nunique())) for c, g in ext.groupby("customer_id")}


def _stable(ext, key, ptype, cov):
    out = []
    for (c, k), g in ext.groupby(["customer_id", key]):
        s = g.groupby("month_key").amount.sum()
        m = len(s)
        mean = s.mean()
        if m < 3 or m < cov[c] or mean == 0:
            continue
        std = s.std(ddof=1)
        cv = abs(std / mean)
        if cv <= 0.15:
            out.append(dict(customer_id=c, pattern_type=ptype, pattern_key=k, avg_amount=mean, std_amount=std, cv=cv,
                            months_active=m, transaction_count=len(g), confidence=1 - cv))
    return out


def patterns(ext: pd.DataFrame) -> pd.DataFrame:
    cov = _coverage(ext)
    cats = ext[~ext.category.str.upper().isin(SKIP_CATEGORIES)]
    out = _stable(cats, "category", "category", cov)
    cps = ext[ext.counterparty_key.notna() & (ext.counterparty_key != "")]
    out += _stable(cps, "counterparty_key", "counterparty", cov)
    b = ext.assign(bucket=[int(round(a / 10.0)) * 10 for a in ext.amount])
    for (c, k), g in b[b.bucket != 0].groupby(["customer_id", "bucket"]):
        m, n = g.month_key.nunique(), len(g)
        if m < cov[c] or n < 3 or not (0.5 <= n / m <= 2):
            continue
        mean, std = g.amount.mean(), g.amount.std(ddof=1)
        cv = 0.0 if mean == 0 else abs(std / mean)
        conf = 1.0 if cov[c] == 0 else min(1.0, m / (1.5 * cov[c]))
        out.append(dict(customer_id=c, pattern_type="fixed_amount", pattern_key=f"amount_{k}", avg_amount=mean,
                        std_amount=std, cv=cv, months_active=m, transaction_count=n, confidence=conf))
    return pd.DataFrame(out)


def apply_recurrence(ext: pd.DataFrame, pats: pd.DataFrame) -> pd.DataFrame:
    usable = pats[pats.confidence >= 0.7] if len(pats) else pats
    cat = defaultdict(set)
    amt = defaultdict(list)
    have = set(pats.customer_id) if len(pats) else set()
    for r in usable.itertuples():
        if r.pattern_type == "category":
            cat[r.customer_id].add(r.pattern_key)
        elif r.pattern_type == "fixed_amount":
            amt[r.customer_id].append(r.avg_amount)
    disc, src = [], []
    for r in ext.itertuples():
        by_cat = r.category in cat[r.customer_id]
        by_amt = any(abs(r.amount - p) <= 0.05 * abs(p) for p in amt[r.customer_id])
        flag = bool(r.is_recurring_flag)
        disc.append(by_cat or by_amt or flag)
        if r.customer_id not in have:
            src.append(None)
        else:
            src.append("category_discovery" if by_cat else "amount_discovery" if by_amt else "upstream_flag" if flag else None)
    return ext.assign(is_recurring_discovered=disc, recurrence_detection_source=src)


def _stability(rows):
    if len(rows) < 3:
        return 1.0
    s = rows.groupby("month_key").amount.sum()
    if len(s) < 3 or s.mean() == 0:
        return 1.0
    return max(0.0, 1 - abs(s.std(ddof=1) / s.mean()) / 2)


def mask_choice(tagged: pd.DataFrame) -> dict:
    out = {}
    for c, g in tagged.groupby("customer_id"):
        total = g.amount.abs().sum()
        if total == 0:
            out[c] = "upstream"
            continue
        up, dis = g[g.is_recurring_flag], g[g.is_recurring_discovered]
        cu, cd = up.amount.abs().sum() / total, dis.amount.abs().sum() / total
        su, sd = _stability(up), _stability(dis)
        if cu >= 0.15:
            if sd - su >= 0.1 and sd >= 0.9:
                out[c] = "discovered"
            elif su >= 0.5:
                out[c] = "upstream"
            elif sd > su:
                out[c] = "discovered"
            else:
                out[c] = "upstream"
        else:
            out[c] = "discovered" if cd > 1.5 * cu else "upstream"
    return out


def decompose(tagged: pd.DataFrame, choice: dict) -> pd.DataFrame:
    rows = []
    for (c, m), g in tagged.groupby(["customer_id", "month_key"]):
        mask = g.is_recurring_discovered if choice[c] == "discovered" else g.is_recurring_flag
        mask = mask.astype(bool)
        rows.append(dict(customer_id=c, month_key=m, necf=g.amount.sum(), deterministic_base=g.amount[mask].sum(),
                         residual=g.amount[~mask].sum()))
    return pd.DataFrame(rows)


def trend(y) -> float:
    y = np.asarray(y, dtype=float)
    if len(y) < 4:
        return 0.0
    x = np.arange(len(y), dtype=float)
    slope = float(np.polyfit(x, y, 1)[0])
    mean = y.mean()
    if mean != 0 and abs(np.std(y) / mean) > 0.5:
        return 0.0
    if mean != 0 and abs(slope / mean) < 0.01:
        return 0.0
    return slope


def level_shift(v):
    n = len(v)
    if n < 6:
        return None
    d = np.diff(v)
    s = np.std(d)
    if s == 0:
        return None
    best = None
    for i in range(1, n):
        if abs(d[i - 1]) / s > 2 and n - i >= 3:
            best = i
    return best


def projection(v):
    v = np.asarray(v, dtype=float)
    n = len(v)
    if n < 3:
        return v.mean(), 0.0, 0.5, "mean_fallback"
    i = level_shift(v)
    if i is not None:
        post = v[i:]
        return post.mean(), trend(post), 0.8, "level_shift_adjusted"
    w = 0.7 ** (n - 1 - np.arange(n))
    wm = float((v * w).sum() / w.sum())
    r = v[-6:]
    cv = 1.0 if r.mean() == 0 else abs(np.std(r) / r.mean())
    conf = min(max(1 - cv, 0.0), 1.0)
    base = wm if abs(v[-1] - wm) > 2 * np.std(v) else v[-1]
    return base, trend(r), conf, "exponential_weighted_trend"


def mz_treat(values: np.ndarray, threshold: float = 3.5):
    med = np.median(values)
    mad = np.median(np.abs(values - med))
    score = np.zeros(len(values)) if mad == 0 else 0.6745 * (values - med) / mad
    flag = np.abs(score) > threshold
    clean = values.copy()
    if flag.any():
        clean[flag] = np.median(values[~flag])
    return score, flag, clean


def add_months(key: str, n: int) -> str:
    i = int(key[:4]) * 12 + int(key[5:7]) - 1 + n
    return f"{i // 12:04d}-{i % 12 + 1:02d}"


def naive(clean_residuals, horizon=12, z=1.959963984540054):
    last = np.asarray(clean_residuals[-3:], dtype=float)
    m = last.mean()
    sigma = np.std(last) if len(last) > 1 else 0.1 * abs(m)
    return m, m - z * sigma, m + z * sigma

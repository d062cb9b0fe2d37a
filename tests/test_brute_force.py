"""The answer and record rules, re-derived in plain Python with a strict JSON parser.

Every logged body of the test tables is classified both ways and the results
must agree exactly.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import re

import pyarrow.parquet as pq
import pytest

from barlake.operators import responses
from barlake.sources import tables

DATE = re.compile(r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?$")
TOP = ["ticker", "date", "data"]
DATA = ["open", "high", "low", "close", "volume", "is_extended_hours"]
NUMBERS = DATA[:5]


def _no_constants(name):
    raise ValueError(name)


def _unique_keys(pairs):
    keys = [k for k, _ in pairs]
    if len(set(keys)) != len(keys):
        raise ValueError("repeated key")
    return dict(pairs)


def strict_json(text):
    return json.loads(text, parse_constant=_no_constants, object_pairs_hook=_unique_keys)


def as_text(value):
    if value is None:
        return None
    if isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"))


def answer_reason(body):
    if body is None:
        return "transport_error", None
    try:
        doc = strict_json(body)
    except ValueError:
        return "malformed_json", None
    if isinstance(doc, dict) and "error" in doc:
        err = doc["error"] if isinstance(doc["error"], dict) else {}
        return "api_error", (as_text(err.get("code")), as_text(err.get("message")))
    if not isinstance(doc, dict) or "meta" not in doc or not isinstance(doc.get("data"), list):
        return "bad_envelope", None
    return None, doc["data"]


def is_number(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def real_time(text):
    m = DATE.match(text)
    if not m:
        return None
    y, mo, d, h, mi, s = (int(x) for x in m.groups()[:6])
    try:
        frac = (m.group(7) or ".0")[1:7].ljust(6, "0")
        return dt.datetime(y, mo, d, h, mi, s, int(frac))
    except ValueError:
        return None


def record_reason(rec):
    if not isinstance(rec, dict):
        return "bad_type", None
    data = rec.get("data")
    nested = data if isinstance(data, dict) else None
    for name in TOP:
        if name not in rec:
            return "missing_field", name
    if nested is not None:
        for name in DATA:
            if name not in nested:
                return "missing_field", name
    for name in TOP:
        if rec[name] is None:
            return "null_value", name
    for name in NUMBERS:
        if nested[name] is None:
            return "null_value", name
    if not isinstance(rec["ticker"], str):
        return "bad_type", "ticker"
    if not isinstance(rec["date"], str) or real_time(rec["date"]) is None:
        return "bad_type", "date"
    if nested is None:
        return "bad_type", "data"
    for name in NUMBERS:
        if not is_number(nested[name]):
            return "bad_type", name
    if nested["is_extended_hours"] is not None and not isinstance(nested["is_extended_hours"], bool):
        return "bad_type", "is_extended_hours"
    return None


def expected(base_dir):
    rows = pq.read_table(tables.table_path(base_dir, tables.API_RESPONSES)).to_pylist()
    errors, bad, good = set(), set(), set()
    for row in {r["response_id"]: r for r in rows}.values():
        reason, detail = answer_reason(row["body"])
        rid = row["response_id"]
        if reason == "transport_error":
            errors.add((rid, reason, None, row["transport_error"]))
        elif reason == "api_error":
            errors.add((rid, reason, *detail))
        elif reason:
            errors.add((rid, reason, None, None))
        else:
            for pos, rec in enumerate(detail):
                why = record_reason(rec)
                if why:
                    bad.add((rid, pos, *why))
                else:
                    d = rec["data"]
                    good.add((rid, pos, rec["ticker"], real_time(rec["date"]),
                              *[float(d[n]) for n in NUMBERS], d["is_extended_hours"]))
    return errors, bad, good


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_rules_match_a_plain_python_reading(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    if not os.path.isdir(base):
        pytest.skip(f"no {folder} folder")
    errors, bad, good = expected(base)
    log = tables.api_responses(spark, base)
    got_errors = {(r.response_id, r.reason, r.code, r.detail) for r in responses.response_errors(log).collect()}
    got_bad = {tuple(r) for r in responses.invalid_bars(log).collect()}
    got_good = {tuple(r) for r in responses.conform_bars(log).collect()}
    assert got_errors == errors
    assert got_bad == bad
    assert got_good == good


def replay_in_python(base_dir):
    """Replay every run in start order, one all-or-nothing load at a time, in plain Python."""
    log = {r["response_id"]: r for r in pq.read_table(tables.table_path(base_dir, tables.API_RESPONSES)).to_pylist()}
    runs = sorted(pq.read_table(tables.table_path(base_dir, tables.JOB_RUNS)).to_pylist(),
                  key=lambda r: (r["started_at"], r["run_id"]))
    stored = pq.read_table(tables.table_path(base_dir, tables.INTRADAY_PRICES), columns=["ticker", "timestamp"])
    keys = set(zip(stored.column("ticker").to_pylist(), stored.column("timestamp").to_pylist()))
    by_run = {}
    for row in log.values():
        by_run.setdefault(row["run_id"], []).append(row)
    inserted, audits = [], []
    for run in runs:
        batch = sorted(by_run.get(run["run_id"], []), key=lambda r: (r["fetched_at"], r["response_id"]))
        records, rejected = [], False
        for row in batch:
            reason, data = answer_reason(row["body"])
            if reason:
                rejected = True
                continue
            for rec in data:
                if record_reason(rec):
                    rejected = True
                records.append(rec)
        before = len(keys)
        if rejected:
            audits.append((run["run_id"], "rejected", before, 0, 0, before))
            continue
        if not records:
            audits.append((run["run_id"], "empty", before, 0, 0, before))
            continue
        count = 0
        for rec in records:
            key = (rec["ticker"], real_time(rec["date"]))
            if key in keys:
                continue
            keys.add(key)
            count += 1
            d = rec["data"]
            inserted.append((run["run_id"], key[0], key[1], *[float(d[n]) for n in NUMBERS],
                             d["is_extended_hours"]))
        audits.append((run["run_id"], "loaded", before, len(records), count, before + count))
    return inserted, audits


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_ordered_replay_matches_a_plain_python_replay(spark, folder):
    from barlake.plans import replay

    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    inserted, audits = replay_in_python(base)
    runs, log = tables.job_runs(spark, base), tables.api_responses(spark, base)
    stored = tables.stored_bars(spark, base)
    assert {tuple(r) for r in replay.replay_all_runs(runs, log, stored).collect()} == set(inserted)
    assert {tuple(r) for r in replay.run_audits(runs, log, stored, stored.count()).collect()} == set(audits)


def valid_records_in_arrival_order(base_dir):
    log = {r["response_id"]: r for r in pq.read_table(tables.table_path(base_dir, tables.API_RESPONSES)).to_pylist()}
    out = []
    for row in sorted(log.values(), key=lambda r: (r["fetched_at"], r["response_id"])):
        reason, data = answer_reason(row["body"])
        if reason:
            continue
        for pos, rec in enumerate(data):
            if not record_reason(rec):
                d = rec["data"]
                out.append((row["response_id"], pos, rec["ticker"], real_time(rec["date"]),
                            tuple(float(d[n]) for n in NUMBERS) + (d["is_extended_hours"],), row["interval"]))
    return out


def test_load_matches_a_plain_python_load(spark):
    from barlake import queries as q

    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    stored = pq.read_table(tables.table_path(base, tables.INTRADAY_PRICES), columns=["ticker", "timestamp", "id"])
    keys = set(zip(stored.column("ticker").to_pylist(), stored.column("timestamp").to_pylist()))
    max_id = max(stored.column("id").to_pylist())
    expected = {}
    for _, _, ticker, ts, values, _ in valid_records_in_arrival_order(base):
        if (ticker, ts) not in keys and (ticker, ts) not in expected:
            expected[(ticker, ts)] = values
    got = q.load_bars(spark, base).collect()
    assert {(r.ticker, r.timestamp): (r.open, r.high, r.low, r.close, r.volume, r.ext_hours) for r in got} == expected
    assert len(got) == len(expected) and len({r.id for r in got}) == len(got) and min(r.id for r in got) > max_id


def test_key_reports_match_plain_python(spark, medium):
    from barlake import queries as q

    groups = {}
    for rid, pos, ticker, ts, values, interval in valid_records_in_arrival_order(medium):
        groups.setdefault((ticker, ts), []).append((rid, pos, values, interval))
    conflicts = {(k[0], k[1], len(v), len({x[2] for x in v}), v[0][0], v[0][1])
                 for k, v in groups.items() if len(v) >= 2}
    both = {(k[0], k[1], sum(x[3] == "minute" for x in v), sum(x[3] == "hour" for x in v)) for k, v in groups.items()}
    both = {b for b in both if b[2] and b[3]}
    assert {tuple(r) for r in q.batch_key_conflicts(spark, medium).collect()} == conflicts
    assert {tuple(r) for r in q.interval_collisions(spark, medium).collect()} == both


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_batch_positions_match_plain_python(spark, folder):
    from barlake import queries as q

    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    if not os.path.isdir(base):
        pytest.skip(f"no {folder} folder")
    rows = {r["response_id"]: r for r in pq.read_table(tables.table_path(base, tables.API_RESPONSES)).to_pylist()}
    by_run = {}
    for row in rows.values():
        by_run.setdefault(row["run_id"], []).append(row)
    expected = {
        (r["response_id"], run, r["request_seq"], pos, r["body"], r["transport_error"])
        for run, batch in by_run.items()
        for pos, r in enumerate(sorted(batch, key=lambda r: (r["fetched_at"], r["response_id"])))
    }
    assert {tuple(r) for r in q.combine_batches(spark, base).collect()} == expected


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_archive_replay_matches_plain_python(spark, folder):
    from barlake import queries as q

    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    if not os.path.isdir(base):
        pytest.skip(f"no {folder} folder")
    files = pq.read_table(tables.table_path(base, tables.ARCHIVE_FILES)).to_pylist()
    statuses, expected = set(), {}
    stored = pq.read_table(tables.table_path(base, tables.INTRADAY_PRICES), columns=["ticker", "timestamp"])
    keys = set(zip(stored.column("ticker").to_pylist(), stored.column("timestamp").to_pylist()))
    for f in sorted(files, key=lambda f: (f["modified_at"], f["path"])):
        reason, data = answer_reason(f["content"])
        statuses.add((f["path"], "error" if reason else "ok", None if reason else len(data)))
        for rec in data if not reason else []:
            if record_reason(rec):
                continue
            key = (rec["ticker"], real_time(rec["date"]))
            if key not in keys and key not in expected:
                d = rec["data"]
                expected[key] = tuple(float(d[n]) for n in NUMBERS) + (d["is_extended_hours"],)
    assert {(r.path, r.status, r.records) for r in q.replay_archive(spark, base).collect()} == statuses
    got = q.replay_archive_load(spark, base).collect()
    assert {(r.ticker, r.timestamp): (r.open, r.high, r.low, r.close, r.volume, r.ext_hours) for r in got} == expected
    assert len(got) == len(expected)


def _distinct_log(base):
    return {r["response_id"]: r for r in pq.read_table(tables.table_path(base, tables.API_RESPONSES)).to_pylist()}


def _lifted(rec):
    if not isinstance(rec, dict):
        return (None,) * 8
    d = rec.get("data") if isinstance(rec.get("data"), dict) else {}

    def text(v):
        return v if isinstance(v, str) else None

    def num(v):
        return float(v) if is_number(v) else None

    flag = d.get("is_extended_hours")
    return (text(rec.get("ticker")), text(rec.get("date")), *[num(d.get(n)) for n in NUMBERS],
            flag if isinstance(flag, bool) else None)


def _canon(text):
    return text.strip().upper() if text is not None else None


def _bound(text):
    if text is None or not re.match(r"^\d{4}-\d{2}-\d{2}$", text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_log_reports_match_plain_python(spark, folder):
    from barlake import queries as q

    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    if not os.path.isdir(base):
        pytest.skip(f"no {folder} folder")
    log = _distinct_log(base)
    flat, empty, per_request, names, rejects, per_run, off = set(), set(), {}, {}, {}, {}, set()
    for rid, row in log.items():
        reason, data = answer_reason(row["body"])
        run = per_run.setdefault(row["run_id"], [0, 0, 0])
        run[0] += 1
        per_request.setdefault((row["run_id"], row["request_seq"]), []).append(
            (row["fetched_at"], rid, reason is None, row["body"]))
        if reason:
            run[1] += 1
            rejects[(row["run_id"], reason)] = rejects.get((row["run_id"], reason), 0) + 1
            continue
        if not data:
            empty.add((rid, row["run_id"], row["request_seq"], row["symbols"], row["interval"],
                       row["date_from"], row["date_to"]))
        stamp = row["fetched_at"].astimezone(dt.timezone.utc).strftime("%Y-%m-%d_%H-%M-%S")
        names.setdefault(f"data_{stamp}.json", []).append((row["fetched_at"], rid))
        for pos, rec in enumerate(data):
            flat.add((rid, pos, *_lifted(rec)))
            why = record_reason(rec)
            if why:
                run[2] += 1
                rejects[(row["run_id"], why[0])] = rejects.get((row["run_id"], why[0]), 0) + 1
                continue
            day = real_time(rec["date"]).date()
            lo, hi = _bound(row["date_from"]), _bound(row["date_to"])
            wrong = row["symbols"] is None or _canon(rec["ticker"]) != _canon(row["symbols"])
            outside = (lo is not None and day < lo) or (hi is not None and day > hi)
            if wrong or outside:
                off.add((rid, pos, row["symbols"], rec["ticker"], real_time(rec["date"]), wrong, outside))
    dupes = set()
    for (run_id, seq), answers in per_request.items():
        if len(answers) >= 2:
            last = max(answers, key=lambda a: (a[0], a[1]))
            dupes.add((run_id, seq, len(answers), sum(a[2] for a in answers),
                       len({a[3] for a in answers if a[3] is not None}), last[2]))
    collisions = {(name, len(v), max(v)[1]) for name, v in names.items() if len(v) >= 2}
    failed = {(run, *c) for run, c in per_run.items() if c[1] or c[2]}

    assert {tuple(r) for r in q.flatten_bars(spark, base).collect()} == flat
    assert {tuple(r) for r in q.empty_responses(spark, base).collect()} == empty
    assert {tuple(r) for r in q.duplicate_responses(spark, base).collect()} == dupes
    assert {tuple(r) for r in q.archive_name_collisions(spark, base).collect()} == collisions
    assert {(r.run_id, r.reason): r.rejects for r in q.reject_summary(spark, base).collect()} == rejects
    assert {tuple(r) for r in q.failed_runs(spark, base).collect()} == failed
    assert {tuple(r) for r in q.off_request_bars(spark, base).collect()} == off


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_key_reports_match_plain_python(spark, folder):
    from barlake import queries as q

    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    if not os.path.isdir(base):
        pytest.skip(f"no {folder} folder")
    stored_rows = pq.read_table(tables.table_path(base, tables.INTRADAY_PRICES)).to_pylist()
    stored = {(r["ticker"], r["timestamp"]): r for r in stored_rows}
    stored_days = {(r["ticker"], r["timestamp"].date()) for r in stored_rows}
    records = valid_records_in_arrival_order(base)

    def same(a, b):
        return a == b or (isinstance(a, float) and isinstance(b, float) and a != a and b != b)

    changed = set()
    for rid, pos, ticker, ts, values, _ in records:
        if (ticker, ts) in stored:
            s = stored[(ticker, ts)]
            names = ["open", "high", "low", "close", "volume", "ext_hours"]
            diff = tuple(n for n, v in zip(names, values) if not same(v, s[n]))
            if diff:
                changed.add((rid, pos, ticker, ts, diff))
    fresh = {}
    for _, _, ticker, ts, _, _ in records:
        if (ticker, ts) not in stored and (ticker, ts) not in fresh:
            fresh[(ticker, ts)] = True
    touched = {}
    for ticker, ts in fresh:
        touched[(ticker, ts.date())] = touched.get((ticker, ts.date()), 0) + 1
    affected = {(t, d, n, (t, d) in stored_days) for (t, d), n in touched.items()}
    offered = len(records)
    errors = sum(1 for r in _distinct_log(base).values() if answer_reason(r["body"])[0])

    got_changed = {(r.response_id, r.pos, r.ticker, r.timestamp, tuple(r.changed))
                   for r in q.conflicting_revisions(spark, base).collect()}
    assert got_changed == changed
    assert {tuple(r) for r in q.affected_ticker_days(spark, base).collect()} == affected
    audit = q.load_audit(spark, base).first()
    bad = sum(1 for r in _distinct_log(base).values() if not answer_reason(r["body"])[0]
              for rec in answer_reason(r["body"])[1] if record_reason(rec))
    assert tuple(audit) == (len(stored), offered, len(fresh), len(stored) + len(fresh), errors + bad)


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_fetch_lag_matches_plain_python(spark, folder):
    from barlake import queries as q

    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    if not os.path.isdir(base):
        pytest.skip(f"no {folder} folder")
    expected = set()
    for rid, row in _distinct_log(base).items():
        reason, data = answer_reason(row["body"])
        days = [real_time(rec["date"]).date() for rec in (data if not reason else []) if not record_reason(rec)]
        if days:
            fetched = row["fetched_at"].astimezone(dt.timezone.utc).date()
            expected.add((rid, row["run_id"], fetched, max(days), min(days), (fetched - max(days)).days))
    assert {tuple(r) for r in q.fetch_lag(spark, base).collect()} == expected

"""History, rebuild, fields, job status, correlations and cleaning, re-derived row by row in plain Python."""

from __future__ import annotations

import datetime as dt
import itertools
import json
import math
import os
import statistics
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from barlake import queries as q
from barlake.operators import analytics, backfill, response_fields
from barlake.plans import cleaning, store
from barlake.session import new_table_name, new_work_dir
from barlake.sources import bar_table, tables
from barlake.streaming import usage
from tests.answers import good_body, log_frame, log_rows, record
from tests.frames import assert_same_rows, duck_rows, rows_of
from tests.test_brute_force import NUMBERS, answer_reason, real_time, record_reason, strict_json

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def base(request):
    path = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} folder")
    return path


def table(base, name):
    return pq.read_table(tables.table_path(base, name)).to_pylist()


def log(base):
    return list({row["response_id"]: row for row in table(base, tables.API_RESPONSES)}.values())


def valid_records(data):
    for pos, rec in enumerate(data or []):
        if record_reason(rec) is None:
            inner = rec["data"]
            yield pos, rec["ticker"], real_time(rec["date"]), (*[float(inner[n]) for n in NUMBERS], inner["is_extended_hours"])


def received(base):
    """Valid logged records: (fetched_at, response_id, pos), interval, ticker, time, values."""
    for row in log(base):
        reason, data = answer_reason(row["body"])
        if reason is None:
            for pos, ticker, when, values in valid_records(data):
                yield (row["fetched_at"], row["response_id"], pos), row["interval"], ticker, when, values


def same(a, b):
    return all(x == y or (isinstance(x, float) and isinstance(y, float) and math.isnan(x) and math.isnan(y)) for x, y in zip(a, b))


def test_bar_history(spark, base):
    bars = defaultdict(list)
    for arrival, interval, ticker, when, values in received(base):
        bars[interval, ticker, when].append((arrival, values))
    expected = []
    for key, records in bars.items():
        records.sort(key=lambda r: r[0])
        versions = [r for i, r in enumerate(records) if i == 0 or not same(r[1], records[i - 1][1])]
        for number, (opened, after) in enumerate(itertools.zip_longest(versions, versions[1:]), 1):
            expected.append((*key, number, *opened[1], opened[0][1], opened[0][0], after and after[0][0]))
    rows = [(*r[:11], r[11].astimezone(dt.timezone.utc), r[12] and r[12].astimezone(dt.timezone.utc))
            for r in rows_of(q.bar_history(spark, base))]
    assert_same_rows(rows, expected)


def test_a_value_that_returns_opens_a_version(spark):
    bodies = [good_body([record("AAA", "2026-03-20T09:31:00Z", 1, 1, 1, close, 1, None)]) for close in (1, 1, 2, 1)]
    rows = log_rows(bodies)
    found = q.history.bar_history(q.responses.candidate_bars(log_frame(spark, [*rows, rows[2], rows[0]]), ["interval"]))
    assert [(r.version, r.close, r.response_id) for r in found.orderBy("version").collect()] == [(1, 1.0, 1000), (2, 2.0, 1002), (3, 1.0, 1003)]


def test_rebuild_check(spark, base):
    first = {}
    archived = []
    for row in table(base, tables.ARCHIVE_FILES):
        reason, data = answer_reason(row["content"])
        if reason is None:
            archived += [((row["modified_at"], row["path"], pos), ticker, when, values) for pos, ticker, when, values in valid_records(data)]
    logged = [(arrival, ticker, when, values) for arrival, _, ticker, when, values in received(base)]
    for _, ticker, when, values in [*sorted(archived, key=lambda r: r[0]), *sorted(logged, key=lambda r: r[0])]:
        first.setdefault((ticker, when), values)
    stored = {(r["ticker"], r["timestamp"]): tuple(r[c] for c in q.replay.BAR_OUT[2:]) for r in table(base, tables.INTRADAY_PRICES)}
    counts = defaultdict(lambda: [0, 0, 0, 0])
    for key in first.keys() | stored.keys():
        kind = 2 if key not in first else 3 if key not in stored else 0 if same(first[key], stored[key]) else 1
        counts[key[0], key[1].date()][kind] += 1
    assert_same_rows(rows_of(q.rebuild_check(spark, base)), [(*key, *c) for key, c in counts.items()])


def walk(value, path="$"):
    kinds = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}
    yield path, kinds.get(type(value), "number")
    members = value.items() if isinstance(value, dict) else ((None, v) for v in value) if isinstance(value, list) else ()
    for key, member in members:
        yield from walk(member, f"{path}[]" if key is None else f"{path}.{key}")


def expected_fields(rows):
    held = defaultdict(list)
    for row in rows:
        if answer_reason(row["body"])[0] in ("transport_error", "malformed_json"):
            continue
        for field, n in Counter(walk(strict_json(row["body"]))).items():
            held[field].append((n, row["fetched_at"]))
    return [(*field, sum(n for n, _ in c), len(c), min(t for _, t in c), max(t for _, t in c)) for field, c in held.items()]


def in_utc(rows):
    return [tuple(v.astimezone(dt.timezone.utc) if isinstance(v, dt.datetime) else v for v in row) for row in rows]


def test_response_fields(spark, base):
    assert_same_rows(in_utc(rows_of(q.response_fields(spark, base))), expected_fields(log(base)))


def test_fields_of_deep_documents(spark, monkeypatch):
    monkeypatch.setattr(response_fields, "LEVELS", 2)
    bodies = ['{"a": [[{"b": {"c": [1, "x", null, true, {}, []]}}]], "a.b": {"": 1.5}}', "[]", "3", '"text"', "{cut off", None,
              json.dumps({"k": [[[[[[[["deep"]]]]]]]]})]
    rows = log_rows(bodies)
    names = [f.name for f in log_frame(spark, rows).schema.fields]
    found = response_fields.response_fields(log_frame(spark, [*rows, rows[0], rows[6]]))
    assert_same_rows(in_utc(rows_of(found)), expected_fields([dict(zip(names, row)) for row in rows]))


def test_containers_are_told_without_reading_what_they_hold(spark):
    rule = str(response_fields.json_type(F.col("value")))
    assert max(rule.index("'object'"), rule.index("'array'")) < rule.index("schema_of_variant")


def test_job_status(spark, base):
    results = {r.run_id: "unanswered" for r in q.unanswered_requests(spark, base).collect()}
    results |= {r.run_id: "rejected" for r in q.failed_runs(spark, base).collect()}
    results |= {r.run_id: "invalid_job" for r in q.invalid_jobs(spark, base).collect()}
    jobs = defaultdict(list)
    for row in table(base, tables.JOB_RUNS):
        jobs[row["job_id"]].append((row["started_at"], row["run_id"], results.get(row["run_id"], "ok")))
    expected = []
    for job, runs in jobs.items():
        runs.sort()
        good = [i for i, run in enumerate(runs) if run[2] == "ok"]
        streak = runs[good[-1] + 1:] if good else runs
        expected.append((job, len(runs), len(runs) - len(good), runs[-1][2], runs[good[-1]][0] if good else None, len(streak),
                         streak[0][0] if streak else None))
    assert_same_rows(in_utc(rows_of(q.job_status(spark, base))), expected)


def expected_correlations(lists, prices):
    jobs = Counter(pair for names in lists for pair in itertools.combinations(sorted({n for n in names or [] if n}), 2))
    for (a, b), listing in jobs.items():
        moves, before = [], None
        for when in sorted(prices[a].keys() & prices[b].keys()):
            if before is not None and before.date() == when.date():
                moves.append((prices[a][when] / prices[a][before] - 1, prices[b][when] / prices[b][before] - 1))
            before = when
        if len(moves) >= 3:
            xs, ys = zip(*moves)
            constant = len(set(xs)) == 1 or len(set(ys)) == 1
            yield a, b, listing, len(moves), None if constant else statistics.correlation(xs, ys)


def test_risk_and_backfill_match_reference_sql(spark, base):
    assert_same_rows(rows_of(q.ticker_risk(spark, base)), duck_rows(base, analytics.TICKER_RISK_SQL))
    assert_same_rows(rows_of(q.backfill_plan(spark, base)), duck_rows(base, backfill.BACKFILL_PLAN_SQL))


def test_deepest_fall_takes_the_latest_peak_and_the_earliest_trough(spark):
    closes = [5, 10, 8, 10, 5, 7, 5, 10, 5, float("inf"), -1]
    rows = [("T", dt.date(2026, 1, 1) + dt.timedelta(days=i), float(c)) for i, c in enumerate(closes)] + [("UP", dt.date(2026, 1, 1), 3.0)]
    risk = {r.ticker: r for r in analytics.ticker_risk(spark.createDataFrame(rows, "ticker string, day date, close double")).collect()}
    assert (risk["T"].max_drawdown, risk["T"].peak_day, risk["T"].trough_day) == (0.5, dt.date(2026, 1, 4), dt.date(2026, 1, 5))
    assert risk["T"].days == 9 and tuple(risk["UP"])[1:] == (1, 0.0, None, 0.0, None, None)


def test_backfill_merges_requests_and_goes_on_over_weekends(spark):
    asked = [(" aaa", "minute", "2026-03-02", "2026-03-05"), ("AAA", "minute", "2026-03-04", "2026-03-10"), ("AAA", "Minute", "2026-03-02", "2026-03-02"),
             ("AAA", "hour", "2026-03-07", "2026-03-08"), ("AAA", "minute", "2026-03-20", "2026-03-19"), (" ", "hour", "2026-03-02", "2026-03-02"),
             (None, "hour", "2026-03-02", "2026-03-02"), ("B", "hour", None, "2026-03-02")]
    plan = spark.createDataFrame(asked, "symbols string, interval string, date_from string, date_to string")
    bars = spark.createDataFrame([("AAA ", dt.datetime(2026, 3, 4, 9, 30))], "ticker string, timestamp timestamp_ntz")
    found = [tuple(r) for r in backfill.backfill_plan(plan, bars).orderBy("date_from").collect()]
    assert found == [("AAA", "minute", dt.date(2026, 3, 2), dt.date(2026, 3, 3), 2), ("AAA", "minute", dt.date(2026, 3, 5), dt.date(2026, 3, 10), 4)]


def test_clean_bar_table(spark, base):
    bars = table(base, tables.INTRADAY_PRICES)
    flawed = {r.id for r in q.implausible_bars(spark, base).collect()}
    clean, reasons, taken = [], Counter(), set()
    for row in sorted(bars, key=lambda r: r["id"]):
        ticker, when = row["ticker"].strip().upper(), row["timestamp"]
        reason = "no_ticker" if not ticker else "implausible" if row["id"] in flawed else "duplicate" if (ticker, when) in taken else None
        reasons[reason] += 1
        if reason is None:
            taken.add((ticker, when))
            flag = row["ext_hours"] if row["ext_hours"] is not None else not dt.time(9, 30) <= when.time() < dt.time(16)
            clean.append((row["id"], ticker, when, row["open"], row["high"], row["low"], row["close"], row["volume"], flag))
    name, aside = q.new_part(spark), new_work_dir(spark, "aside")
    cleaning.write_clean_bars(spark, tables.stored_bars(spark, base), name, aside)
    assert_same_rows(rows_of(bar_table.scan_bar_table(spark, name).drop("day")), clean)
    assert {r.reason: r["count"] for r in spark.read.parquet(aside).groupBy("reason").count().collect()} == {r: n for r, n in reasons.items() if r}
    again = cleaning.judged_bars(spark.table(name).drop("day"))
    assert again.where("reason is not null or ticker <> clean_ticker").isEmpty()


def test_store_lasts_between_sessions(spark, small):
    name, location = new_table_name("store"), new_work_dir(spark, "store")
    store.open_store(spark.newSession(), name, location, tables.stored_bars(spark, small).limit(50))
    store.open_store(spark.newSession(), name, location, tables.stored_bars(spark, small))  # present already: nothing is added
    assert spark.table(f"{name}.bars").count() == 50
    other = spark.newSession()
    reports = [store.load_archive(other, name, tables.archive_files(other, small), new_work_dir(spark, "rejects")),
               store.load_log(other, name, tables.api_responses(other, small), new_work_dir(spark, "rejects"))]
    assert reports[0].rows_before == 50 and reports[1].rows_before == reports[0].rows_after and all(r.inserted for r in reports)
    again = store.load_log(spark.newSession(), name, tables.api_responses(spark, small), new_work_dir(spark, "rejects"))
    assert again.inserted == 0 and again.rows_after == spark.table(f"{name}.bars").count()
    third = spark.newSession()
    assert_same_rows(rows_of(store.read_daily(third, name)), rows_of(q.daily.daily_ohlcv(third.table(f"{name}.bars"))))


def test_lasting_store_equals_loads_in_a_row(spark, small):
    stored = {(r["ticker"], r["timestamp"]) for r in table(small, tables.INTRADAY_PRICES)}
    archive = {(r.ticker, r.timestamp) for r in q.replay_archive_load(spark, small).collect()}
    logged = {(r.ticker, r.timestamp) for r in q.load_bars(spark, small).collect()}
    days = {(ticker, when.date()) for ticker, when in stored | archive | logged}
    assert {(r.ticker, r.day) for r in q.lasting_bar_store(spark, small).collect()} == days


def expected_usage(rows):
    calls = Counter()
    for row in rows:
        reason, detail = answer_reason(row["body"])
        hour = row["fetched_at"].astimezone(dt.timezone.utc).replace(minute=0, second=0, microsecond=0)
        calls[hour, reason or "ok", detail[0] if reason == "api_error" else None] += 1
    return [(*key, n) for key, n in calls.items()]


def test_stream_api_usage(spark, base):
    assert_same_rows(in_utc(rows_of(q.stream_api_usage(spark, base))), expected_usage(log(base)))


def test_usage_counts_survive_a_restart(spark, small):
    landing, counts, progress = (new_work_dir(spark, label) for label in ("landing", "usage", "progress"))
    answers = tables.api_responses(spark, small)
    even = F.col("response_id") % 2 == 0
    for arrival in (answers.where(even), answers.where(~even).unionByName(answers.where(even)), answers):  # most rows arrive again
        arrival.write.mode("append").parquet(landing)
        stream = usage.start_usage_counts(spark, landing, counts, progress, max_files_per_trigger=1)
        stream.awaitTermination()
        assert stream.exception() is None
    assert_same_rows(in_utc(rows_of(usage.read_usage(spark, counts))), expected_usage(log(small)))

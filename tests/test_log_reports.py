"""Log reports at small scale against a plain-Python parse of every line."""

from __future__ import annotations

import bisect
import datetime as dt
import json
import random
import re

import numpy as np
import pytest

from punctual.operators import requests


def _ts(obj):
    if "timestamp" in obj:
        return dt.datetime.strptime(obj["timestamp"], "%Y-%m-%dT%H:%M:%S%z").astimezone(dt.timezone.utc).replace(tzinfo=None)
    if "@timestamp" in obj:
        return dt.datetime.strptime(obj["@timestamp"], "%Y-%m-%dT%H:%M:%S.%f%z").astimezone(dt.timezone.utc).replace(tzinfo=None)
    return None


def _num(message, name):
    m = re.search(rf"(?:^|\s){name}=(-?[0-9]+)", message or "")
    return int(m.group(1)) if m else None


@pytest.fixture(scope="module")
def parsed(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    raw = spark.read.parquet(f"{folder}/service_logs.parquet").toPandas()
    events, bad = {}, {}
    for log_id, service, line in zip(raw["log_id"], raw["service"], raw["line"]):
        try:
            obj = json.loads(line)
            ok = isinstance(obj, dict)
        except ValueError:
            ok = False
        if not ok:
            bad[log_id] = "truncated" if line.lstrip().startswith("{") else "not_json"
            continue
        msg = obj.get("message")
        kind = msg.split(" ")[0] if msg is not None else None
        events[log_id] = dict(
            service=service, line=line, event_ts=_ts(obj), kind=kind, job_run_id=obj.get("jobRunId"),
            step=obj.get("step"), env=obj.get("env"), rows=obj.get("rows"),
            duration_ms=obj.get("durationMs", _num(msg, "durationMs") if kind == "request_end" else None),
            status=_num(msg, "status"), request_id=obj.get("requestId"), path=obj.get("path"),
            http_method=obj.get("httpMethod"), client_ip=obj.get("clientIp"),
            correlation_id=obj.get("correlationId"), content_length=_num(msg, "contentLength"),
        )
    unique = {}
    for log_id in sorted(events):
        e = events[log_id]
        unique.setdefault((e["service"], e["line"]), (log_id, e))
    return folder, events, bad, [e for _, e in unique.values()]


def _traces(unique):
    """First start line of each request with its first end line, or None."""
    starts, ends = {}, {}
    for e in sorted(unique, key=lambda x: x["event_ts"]):
        side = {"request_start": starts, "request_end": ends}.get(e["kind"])
        if side is not None:
            side.setdefault(e["request_id"], e)
    return [(s, ends.get(rid)) for rid, s in starts.items()]


def outages_by_walking(events, reads):
    """Goes through ``(env, time, kind, error)`` in order, failures first at equal times, and assigns the ``(env, time)`` of reads."""
    open_, outages = {}, []
    for at, success, _, env, error in sorted((at, kind == "transform_success", i, env, error) for i, (env, at, kind, error) in enumerate(events)):
        if success:
            if env in open_:
                open_.pop(env)["recovered_at"] = at
            continue
        if env not in open_:
            open_[env] = dict(env=env, failed_from=at, recovered_at=None, failures=0, causes=set(), old_reads=0)
            outages.append(open_[env])
        open_[env]["failures"] += 1
        open_[env]["causes"] |= set([x for x in (error or "").split("\n") if x.strip() and not x[0].isspace() and not x.startswith("Traceback")][:1])
    for env, at in reads:
        for o in outages:
            o["old_reads"] += o["env"] == env and o["failed_from"] <= at and (o["recovered_at"] is None or at < o["recovered_at"])
    return sorted((o | {"causes": sorted(o["causes"], key=str.encode)} for o in outages), key=lambda o: (str(o["env"]), o["failed_from"]))


def found_outages(rows):
    return sorted((r.asDict() for r in rows.collect()), key=lambda o: (str(o["env"]), o["failed_from"]))


def test_outages_of_made_up_runs(spark):
    draw = random.Random(3)
    start = dt.datetime(2026, 5, 30, 20)
    time = lambda: start + dt.timedelta(hours=draw.randrange(60))
    errors = ["Traceback (most recent call last):\n  File x\nKeyError: a", "TimeoutError\n", None, "\n\n  x\nÄ: late"]
    runs = [(draw.choice(["prod", "test", None, ""]), time(), draw.choice(["transform_failed", "transform_success"]), draw.choice(errors)) for _ in range(120)]
    reads = [(draw.choice(["prod", "test", None, ""]), time()) for _ in range(200)]
    events = spark.createDataFrame(
        [("transform-service", env, at, kind, json.dumps({"error": error} if error else {})) for env, at, kind, error in runs],
        "service string, env string, event_ts timestamp_ntz, kind string, line string",
    )
    traces = spark.createDataFrame([(env, at, 200, "/kpis/delay-by-route") for env, at in reads] + [("prod", start, 500, "/kpis/delay-by-route")], "env string, start_ts timestamp_ntz, status int, path string")
    expected = outages_by_walking(runs, reads)
    assert found_outages(requests.transform_outages(traces, events)) == expected and len(expected) > 10

"""Aircraft rotation jobs against a plain-Python walk through each aircraft's day."""

from __future__ import annotations

from statistics import median

import pytest

from replay import minutes

from punctual.plans import flights


def test_delay_propagation_by_brute_force(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    legs = flights.latest_leg_versions(spark, folder).toPandas()
    legs = legs[legs["tail_num"].notna() & (legs["tail_num"] != "") & legs["sched_dep_ts"].notna()]
    expected = {}
    for (_tail, _day), g in legs.groupby(["tail_num", "flight_date"]):
        g = g.sort_values(["sched_dep_ts", "flight_num", "airline", "origin", "destination"])
        prev_arr = None
        chain, pos, root = 0, 0, None
        for _, r in g.iterrows():
            dep = minutes(r["sched_dep_ts"], r["actual_dep_ts"])
            late = minutes(r["sched_dep_ts"], prev_arr) if prev_arr is not None else None
            inbound = max(late or 0, 0)
            knock = max(min(dep or 0, inbound), 0)
            if knock == 0:
                chain, pos, root = chain + 1, 1, r["flight_num"]
            else:
                pos += 1
            key = (r["tail_num"], r["flight_date"], r["airline"], r["flight_num"], r["origin"], r["destination"])
            expected[key] = (dep, inbound, knock, chain, pos, root)
            prev_arr = r["actual_arr_ts"] if r["actual_arr_ts"] is not None and str(r["actual_arr_ts"]) != "NaT" else None
    got = {
        (r["tail_num"], r["flight_date"], r["airline"], r["flight_num"], r["origin"], r["destination"]): (
            r["dep_delay_min"], r["inbound_late_min"], r["knock_on_min"], r["chain_no"], r["chain_pos"], r["root_flight_num"]
        )
        for r in flights.delay_propagation_chains(spark, folder).collect()
    }
    assert got == expected


def test_turn_buffers_by_brute_force(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    legs = flights.latest_leg_versions(spark, folder).toPandas()
    legs = legs[legs["tail_num"].notna() & (legs["tail_num"] != "") & legs["sched_dep_ts"].notna()]
    turns = {}
    for _, g in legs.groupby(["tail_num", "flight_date"]):
        day = g.sort_values(["sched_dep_ts", "flight_num", "airline", "origin", "destination"]).to_dict("records")
        for before, leg in zip(day, day[1:]):
            if before["destination"] != leg["origin"]:
                continue
            late = minutes(before["sched_arr_ts"], before["actual_arr_ts"]) or 0
            delay = minutes(leg["sched_dep_ts"], leg["actual_dep_ts"]) or 0
            buffer = (leg["sched_dep_ts"] - before["sched_arr_ts"]).total_seconds() / 60
            turns.setdefault(leg["origin"], []).append((buffer, max(min(late, delay), 0)))
    total = sum(k for g in turns.values() for _, k in g)
    got = {r["airport"]: r for r in flights.tail_turn_buffer_by_airport(spark, folder).collect()}
    assert total > 0 and set(got) == set(turns)
    for airport, g in turns.items():
        r, known = got[airport], [b for b, _ in g if b == b]
        assert (r["turns"], r["knock_on_min"]) == (len(g), sum(k for _, k in g))
        assert r["median_turn_min"] == (pytest.approx(median(known)) if known else None)
        assert r["knock_on_share"] == pytest.approx(r["knock_on_min"] / total)

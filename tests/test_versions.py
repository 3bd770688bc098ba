"""Ticket history jobs against plain Python over the same versions."""

from __future__ import annotations

from collections import defaultdict
from statistics import mean, median

import pytest
from pyspark.sql import functions as F

from civitas.functions import text as X
from civitas.plans import versions as V
from civitas.sources.tables import read_table


@pytest.fixture(scope="module")
def history(spark, sf0001):
    """(day, area, status) of each ticket's versions, in order."""
    rows = read_table(spark, sf0001, "ticket_versions").select(
        "ticket_id", "exported_on", X.clean_text("bairro").alias("area"), X.clean_status("situacao").alias("status")
    ).distinct().collect()
    tickets = defaultdict(list)
    for r in sorted(rows, key=lambda r: r["exported_on"]):
        tickets[r["ticket_id"]].append((r["exported_on"], r["area"], r["status"]))
    return tickets


def test_latest_state(spark, sf0001, history):
    got = {r["ticket_id"]: r for r in V.latest_ticket_state(spark, sf0001).collect()}
    assert {t: (r["exported_on"], r["area"], r["status"], r["versions"]) for t, r in got.items()} == {t: (*v[-1], len(v)) for t, v in history.items()}


def test_backlog_history(spark, sf0001, history):
    want = defaultdict(lambda: [0, 0])
    for day in {v[0] for own in history.values() for v in own}:
        for own in history.values():
            if (past := [v for v in own if v[0] <= day]) and past[-1][1] is not None:
                want[day, past[-1][1]][0] += 1
                want[day, past[-1][1]][1] += past[-1][2] in X.BACKLOG_STATUSES
    got = V.backlog_history(spark, sf0001).collect()
    assert {(r["exported_on"], r["area"]): [r["tickets"], r["backlog"]] for r in got} == want and len(got) == len(want)


def test_status_flow(spark, sf0001, history):
    last, want = max(v[0] for own in history.values() for v in own), defaultdict(list)
    for ticket, own in history.items():
        stays = []
        for day, _, status in own:
            if status is not None and (not stays or stays[-1][1] != status):
                stays.append((day, status))
        for (day, status), (end, after) in zip(stays, [*stays[1:], (last, None)], strict=False):
            want[status, after].append((ticket, (end - day).days))
    got = {(r["from_status"], r["to_status"]): tuple(r)[2:] for r in V.status_flow(spark, sf0001).collect()}
    assert set(got) == set(want)
    for key, stays in want.items():
        days = [d for _, d in stays]
        assert got[key] == pytest.approx((len(stays), len({t for t, _ in stays}), mean(days), median(days)))


def test_overdue_tickets(spark, sf0001):
    state = V.latest_ticket_state(spark, sf0001).toPandas()
    until = state["exported_on"].astype("datetime64[ns]").max()
    resolved = state[state["status"] == "ATENDIDA"].dropna(subset=["demand_ts", "last_status_ts"])
    limits = (resolved["last_status_ts"] - resolved["demand_ts"]).dt.days.groupby(resolved["category"]).quantile(0.9)
    open_ = state[state["status"].isin(X.BACKLOG_STATUSES)].dropna(subset=["demand_ts", "category"])
    days = (until - open_["demand_ts"]).dt.days
    want = set(open_.loc[days > open_["category"].map(limits), "ticket_id"])
    assert {r["ticket_id"] for r in V.overdue_tickets(spark, sf0001).collect()} == want
    assert V.overdue_of(V.latest_ticket_state(spark, sf0001).where(F.lit(False))).count() == 0

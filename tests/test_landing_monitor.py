"""The monitor against the batch checks, whatever order pages arrive in."""

from __future__ import annotations

import datetime as dt
import random

from kessan.sources.paged_json import request_verdicts
from kessan.streaming.landing_monitor import read_monitor, run_landing_monitor
from tests.helpers import T0, chain, responses

RECORD = [{"Code": "1"}]


def landed_rows() -> list[tuple]:
    make = lambda name, n, **how: chain(name, "daily_quotes", "daily_quotes", [RECORD] * n, **how)
    late = T0 + dt.timedelta(hours=5)
    rows = make("whole", 6) + make("single", 1) + make("newest", 2, start=late)
    rows += make("status", 3, statuses={1: 500}) + make("body", 3, bodies={2: "{"}) + make("both", 3, statuses={2: 404}, bodies={0: "x"})
    rows += make("no end", 4)[:3] + make("no start", 4)[1:] + make("gap", 5)[:2] + make("gap", 5)[3:]
    rows += make("open", 3, start=late)[:2]
    twice = make("changed copy", 2)
    return rows + twice + [(*twice[0][:6], late)] + rows[:2]


def test_verdicts_do_not_depend_on_arrival(spark, scratch):
    rows = landed_rows()
    _, checked = request_verdicts(responses(spark, rows))
    reasons = {r.request_id: r.reason for r in checked.collect()}
    for seed in range(2):
        draw, folder = random.Random(seed), f"{scratch}/{seed}"
        draw.shuffle(rows)
        for part in range(3):  # each part is a run that resumes where the last one stopped
            responses(spark, rows[part::3]).coalesce(2).write.parquet(f"{folder}/in/{part}")
            run_landing_monitor(spark, f"{folder}/in/*", folder, f"{folder}/checkpoint", max_files_per_trigger=1 if part == 2 else None)
        found = {r.request_id: r for r in read_monitor(spark, folder).collect()}
        assert {name: r.reason for name, r in found.items()} == reasons
        assert {name for name, r in found.items() if r.verdict == "good"} == {"whole", "single", "newest"}
        assert {name for name, r in found.items() if r.verdict == "rejected"} == {"status", "body", "both"}
        assert {name for name, r in found.items() if r.verdict == "waiting"} == {"open", "changed copy"}
        assert (found["gap"].verdict, found["gap"].pages, found["whole"].pages) == ("stalled", 4, 6)


def test_a_late_page_completes_a_stalled_request(spark, scratch):
    pages = chain("slow", "daily_quotes", "daily_quotes", [RECORD] * 2)
    other = chain("other", "daily_quotes", "daily_quotes", [RECORD], start=T0 + dt.timedelta(hours=2))
    seen = []
    for part, rows in enumerate([pages[:1], other, pages[1:]]):
        responses(spark, rows).write.parquet(f"{scratch}/in/{part}")
        run_landing_monitor(spark, f"{scratch}/in/*", scratch, f"{scratch}/checkpoint")
        seen += [r.verdict for r in read_monitor(spark, scratch).where("request_id = 'slow'").collect()]
    assert seen == ["waiting", "stalled", "good"]

"""Run and step logs folded from events, checked against a plain-Python fold."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from airstack import schemas
from airstack.operators.runlog import run_log, task_log

RANK = {"running": 0, "ok": 1, "partial": 2, "failed": 3}
T0 = dt.datetime(2024, 1, 1)


def fold_messages(messages):
    text = None
    for m in messages:
        if m is None:
            continue
        text = m if text is None or text == "" else text + " | " + m
    return text


def python_fold(events, keys):
    """Fold distinct events grouped by ``keys``: status of the latest event (ties by status order)."""
    groups = {}
    for e in set(events):
        groups.setdefault(tuple(e[k] for k in keys), []).append(e)
    out = {}
    for key, evs in groups.items():
        ordered = sorted(evs, key=lambda e: (e["event_at"], RANK[e["status"]], e["msg"] is not None, e["msg"] or ""))
        last = ordered[-1]
        status = last["status"]
        out[key] = dict(status=status, finished_at=None if status == "running" else last["event_at"],
                        msg=fold_messages([e["msg"] for e in ordered]),
                        rows_out=sum(e["rows_out"] for e in evs), started_at=min(e["event_at"] for e in evs))
    return out


class Event(dict):
    def __hash__(self):
        return hash(tuple(sorted(self.items(), key=lambda kv: kv[0])))


events = st.builds(
    lambda run, task, minute, status, rows, msg: Event(
        run_id=f"r{run}", pipeline_name="aq_hourly", task_name=task, event_at=T0 + dt.timedelta(minutes=minute),
        status=status, rows_in=0, rows_out=rows, msg=msg),
    st.integers(0, 2), st.sampled_from([None, None, "normalize_from_raw", "load_star_from_clean"]),
    st.integers(0, 3), st.sampled_from(list(RANK)), st.integers(0, 5),
    st.sampled_from([None, "", "done", "12", "boom"]))


def _frame(spark, evs):
    cols = [f.name for f in schemas.RUN_EVENTS.fields]
    return spark.createDataFrame([tuple(e[c] for c in cols) for e in evs], schemas.RUN_EVENTS)


@settings(max_examples=10, deadline=None)
@given(st.lists(events, min_size=1, max_size=25))
def test_run_and_task_logs_match_python(spark, evs):
    # Made-up run events with timestamp ties, repeated events and empty or missing messages.
    df = _frame(spark, evs)
    runs = {r.run_id: r for r in run_log(df).collect()}
    run_level = [e for e in set(evs) if e["task_name"] is None]
    folded = python_fold(run_level, ["run_id"])
    for run_id in {e["run_id"] for e in evs}:
        r = runs[run_id]
        every = [e for e in set(evs) if e["run_id"] == run_id]
        assert r.rows_out == sum(e["rows_out"] for e in every)
        assert r.started_at.replace(tzinfo=None) == min(e["event_at"] for e in every)
        want = folded.get((run_id,), dict(status="running", finished_at=None, msg=None))
        assert (r.status, r.msg) == (want["status"], want["msg"])
        got_fin = r.finished_at.replace(tzinfo=None) if r.finished_at else None
        assert got_fin == want["finished_at"]
    steps = {(t.run_id, t.task_name): t for t in task_log(df).collect()}
    want_steps = python_fold([e for e in set(evs) if e["task_name"] is not None], ["run_id", "task_name"])
    assert set(steps) == set(want_steps)
    for key, want in want_steps.items():
        t = steps[key]
        assert (t.status, t.msg, t.rows_out) == (want["status"], want["msg"], want["rows_out"])

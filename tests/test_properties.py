"""Random small histories: the Spark kernel against a plain-Python set model.

The model follows the definition literally (one window at a time, Python
sets), so it shares no code with the kernel's touch arrays and window tests.
"""

import calendar
import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from builders import write_tables
from funnelspark.plans import conversion

STAGES = ["Prospect", "Qualified", "Buying Process id.", "Short List", "Chosen Vendor",
          "Negotiation/Review", "PO In Progress", "Closed Won"]
RANK = {s: i for i, s in enumerate(STAGES)}
ALIASES = {"Qualification": "Qualified", "Prospecting": "Prospect"}
VALUES = STAGES + ["Closed Lost", "Closed Deferred", "Re-Qualify", "Short List ", "Qualification",
                   "Prospecting", "Rep A", None]
AS_OF = dt.date(2016, 6, 30)


def add_months(d: dt.date, n: int) -> dt.date:
    y, m = divmod(d.month - 1 + n, 12)
    y, m = d.year + y, m + 1
    return dt.date(y, m, min(d.day, calendar.monthrange(y, m)[1]))


def model(history, as_of):
    start, cohort_end = add_months(as_of, -12), add_months(as_of, -3)
    lo, hi = dt.datetime.combine(start, dt.time()), dt.datetime.combine(as_of, dt.time())
    out = {}
    rows = []
    for deal, when, field, old, new in history:
        t = dt.datetime.fromisoformat(when)
        if field not in ("StageName", "created") or not (lo <= t <= hi):
            continue
        if old in ("Rep A", "Rep B") or new in ("Rep A", "Rep B"):
            old = None
        old, new = old or "Created", new or "Created"
        rows.append((deal, t, ALIASES.get(old, old), ALIASES.get(new, new)))
    for s in STAGES[1:7]:
        den = {d for d, t, o, n in rows if start <= t.date() <= cohort_end and s in (o, n)}
        num = {d for d, t, o, n in rows if d in den and o == s and RANK.get(n, -1) > RANK[s]}
        out[s] = (len(num), len(den))
    return out


edits = st.lists(st.tuples(
    st.sampled_from([f"x{i}" for i in range(6)]),
    st.datetimes(min_value=dt.datetime(2015, 5, 1), max_value=dt.datetime(2016, 7, 2)).map(
        lambda t: t.replace(microsecond=0, second=0, minute=0 if t.minute < 30 else t.minute).isoformat(sep=" ")),
    st.sampled_from(["StageName", "StageName", "created", "Amount"]),
    st.sampled_from(VALUES), st.sampled_from(VALUES)), min_size=1, max_size=30)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(history=edits, shift=st.integers(min_value=0, max_value=40))
def test_kernel_matches_set_model(spark, tmp_path_factory, history, shift):
    folder = write_tables(spark, str(tmp_path_factory.mktemp("prop")), history)
    as_of = AS_OF - dt.timedelta(days=shift)
    got = {r.FromStage: (r.Numerator, r.Denominator)
           for r in conversion.conversion_report(spark, folder, as_of, as_of).collect()}
    assert got == model(history, as_of)
    weekly = conversion.conversion_backfill_weekly(spark, folder, as_of, as_of, weeks=4).collect()
    for r in weekly:
        expect = model(history, r.ToDate)[r.FromStage]
        assert (r.Numerator, r.Denominator) == expect
        assert 0 <= r.Numerator <= r.Denominator

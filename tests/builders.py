"""Small hand-made tables written as a data folder the jobs can read.

All deals, people and values here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from funnelspark.sources.tables import OPPORTUNITIES, SALES_USERS, STAGE_HISTORY

OWNER = 1


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def write_tables(spark, folder: str, history: list[tuple], deals: list[tuple] | None = None,
                 users: list[tuple] | None = None) -> str:
    """``history`` rows: (deal, edit time text, field, old, new); ids are assigned in order."""
    rows = []
    for i, (deal, when, field, old, new) in enumerate(history, start=1):
        rows.append((i, deal, ts(when), field, old, new, ts(when) + dt.timedelta(hours=1)))
    spark.createDataFrame(rows, STAGE_HISTORY).write.mode("overwrite").parquet(f"{folder}/stage_history.parquet")
    if deals is None:
        ids = sorted({r[1] for r in rows})
        deals = [(d, OWNER, "New Business", f"Deal {d}", "Qualified", ts("2015-01-01 00:00"),
                  ts("2016-12-31 00:00"), "USA") for d in ids]
    spark.createDataFrame(deals, OPPORTUNITIES).write.mode("overwrite").parquet(f"{folder}/opportunities.parquet")
    if users is None:
        users = [(OWNER, "Owner One", "AE", True), (2, "Rep A", "SDR", True), (3, "Rep B", "SDR", True)]
    spark.createDataFrame(users, SALES_USERS).write.mode("overwrite").parquet(f"{folder}/sales_users.parquet")
    return folder


# Hand-made deals covering the window bounds, aliases, idle deals, skips, direct wins,
# regressions, lost deals, edits after midnight, creation rows and off-funnel values.
EDGE_HISTORY = [
    ("d01", "2015-09-01 00:00:00", "StageName", "Prospect", "Qualified"),
    ("d01", "2016-08-31 23:00:00", "StageName", "Qualified", "Buying Process id."),
    ("d02", "2016-06-01 23:59:00", "StageName", "Prospecting", "Qualification"),
    ("d03", "2016-06-02 00:00:00", "StageName", "Prospect", "Qualified"),
    ("d03", "2016-07-01 09:00:00", "StageName", "Qualified", "Short List"),
    ("d04", "2015-08-31 09:00:00", "StageName", "Prospect", "Qualified"),
    ("d05", "2016-01-10 09:00:00", "StageName", "Qualified", "Closed Won"),
    ("d06", "2016-02-01 09:00:00", "StageName", "Qualified", "Buying Process id."),
    ("d06", "2016-03-01 09:00:00", "StageName", "Buying Process id.", "Qualified"),
    ("d06", "2016-04-01 09:00:00", "StageName", "Qualified", "Buying Process id."),
    ("d07", "2016-02-01 09:00:00", "StageName", "Short List", "Closed Lost"),
    ("d08", "2016-05-01 09:00:00", "StageName", "Negotiation/Review", "PO In Progress"),
    ("d08", "2016-09-01 10:00:00", "StageName", "PO In Progress", "Closed Won"),
    ("d09", "2016-01-05 09:00:00", "created", None, None),
    ("d10", "2016-01-05 09:00:00", "StageName", "Short List", "Re-Qualify"),
]

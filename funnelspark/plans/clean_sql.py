"""Plain-SQL statements of the cleaning rules, used as independent references.

These fragments state the cleaned history and the funnel lookups as standard
SQL (they run unchanged on DuckDB) so that tests can compare each Spark job
with a set-based statement of what it returns. The jobs themselves never use
them.
"""

# Funnel ranks, probabilities (percent) and report labels of the default funnel.
FUNNEL_VALUES_SQL = """
funnel(stage, rnk, prob, label) AS (VALUES
  ('Prospect', 0, 10, NULL),
  ('Qualified', 1, 20, 'Qualified to Buying Process Id.'),
  ('Buying Process id.', 2, 40, 'Buying Process Id. to Short List'),
  ('Short List', 3, 50, 'Short List to Chosen Vendor'),
  ('Chosen Vendor', 4, 70, 'Chosen Vendor to Negotiation/Review'),
  ('Negotiation/Review', 5, 80, 'Negotiation/Review to PO In Progress'),
  ('PO In Progress', 6, 90, 'PO In Progress to Closed Won'),
  ('Closed Won', 7, 100, NULL)),
probs(stage, prob) AS (VALUES
  ('Prospect', 10), ('Qualified', 20), ('Buying Process id.', 40), ('Short List', 50),
  ('Chosen Vendor', 70), ('Negotiation/Review', 80), ('PO In Progress', 90),
  ('Closed Won', 100), ('Closed Lost', 0), ('Closed Deferred', 0))"""


def clean_cte(time_filter: str = "TRUE", fields: str | None = None,
              deal_type: str | None = "New Business") -> str:
    """CTEs ``sdr``, ``hist``, ``cleaned`` (one row per history id) and the funnel."""
    fields = fields or "('StageName', 'created', 'Created by lead convert', 'opportunityCreatedFromLead')"
    type_filter = f" AND o.type = '{deal_type}'" if deal_type else ""
    return f"""
{FUNNEL_VALUES_SQL.strip()},
sdr AS (SELECT DISTINCT name FROM sales_users WHERE role = 'SDR'),
hist AS (
  SELECT DISTINCT h.history_id, h.opportunity_id, h.edit_ts, h.field, h.old_value, h.new_value
  FROM stage_history h
  WHERE h.field IN {fields} AND ({time_filter})),
joined AS (
  SELECT h.*, o.stage_name, o.created_ts, o.owner_id, o.account_country, o.type, u.name AS owner_name
  FROM hist h
  JOIN opportunities o ON o.opportunity_id = h.opportunity_id{type_filter}
  JOIN sales_users u ON u.user_id = o.owner_id),
scrubbed AS (
  SELECT j.* REPLACE (
    CASE WHEN j.old_value IN (SELECT name FROM sdr) OR j.new_value IN (SELECT name FROM sdr)
         THEN NULL ELSE j.old_value END AS old_value)
  FROM joined j),
cleaned AS (
  SELECT s.* REPLACE (
    CASE COALESCE(s.old_value, 'Created') WHEN 'Qualification' THEN 'Qualified'
         WHEN 'Prospecting' THEN 'Prospect' ELSE COALESCE(s.old_value, 'Created') END AS old_value,
    CASE COALESCE(s.new_value, 'Created') WHEN 'Qualification' THEN 'Qualified'
         WHEN 'Prospecting' THEN 'Prospect' ELSE COALESCE(s.new_value, 'Created') END AS new_value),
    CASE WHEN s.field IN ('Created by lead convert', 'Created.', 'opportunityCreatedFromLead')
         THEN 'opp_created' ELSE 'stage_change' END AS event,
    CAST(s.edit_ts AS DATE) AS edit_date
  FROM scrubbed s),
ranked AS (
  SELECT c.*, fo.rnk AS old_rank, fn.rnk AS new_rank
  FROM cleaned c LEFT JOIN funnel fo ON fo.stage = c.old_value
  LEFT JOIN funnel fn ON fn.stage = c.new_value)"""



def single_as_of(as_of: str) -> str:
    return f"SELECT DATE '{as_of}' AS as_of"


def weekly_as_of(as_of: str, weeks: int) -> str:
    return f"SELECT CAST(DATE '{as_of}' - INTERVAL (7 * i) DAY AS DATE) AS as_of FROM range({weeks}) t(i)"


def month_end_as_of(first_month: str, months: int) -> str:
    return (f"SELECT CAST(last_day(DATE '{first_month}' + INTERVAL (i) MONTH) AS DATE) AS as_of "
            f"FROM range({months}) t(i)")


def rate_sql(asof_sql: str, final_select: str, end_of_day: bool = False,
             group_cols: tuple[str, ...] = (), extra_ctes: str = "",
             deal_type: str | None = "New Business", groups_per_window: bool = True) -> str:
    """Cohort counts for every as-of date (and group), then ``final_select`` over ``result``.

    Groups are those with a row in each window's extract, or, with
    ``groups_per_window=False``, those with a row in any window's extract
    (then repeated for every window).

    ``result`` has ``as_of, start, cohort_end, <group_cols>, stage, label, rnk, den, num,
    direct, reach`` on the full zero-filled grid.
    """
    upper = ("r.edit_ts < CAST(w.as_of + INTERVAL 1 DAY AS TIMESTAMP)" if end_of_day
             else "r.edit_ts <= CAST(w.as_of AS TIMESTAMP)")
    g = "".join(f", {c}" for c in group_cols)
    eg = "".join(f", e.{c}" for c in group_cols)
    dg = "".join(f", d.{c}" for c in group_cols)
    using_g = "".join(f" AND n.{c} IS NOT DISTINCT FROM d.{c}" for c in group_cols)
    grid_g = "".join(f" AND c.{c} IS NOT DISTINCT FROM g.{c}" for c in group_cols)
    grp_sel = "".join(f", g.{c}" for c in group_cols)
    if not group_cols:
        groups_sql = "SELECT DISTINCT as_of FROM win"
    elif groups_per_window:
        groups_sql = f"SELECT DISTINCT as_of{g} FROM ext"
    else:
        groups_sql = (f"SELECT w.as_of{''.join(f', x.{c}' for c in group_cols)} FROM win w JOIN "
                      f"(SELECT DISTINCT {', '.join(group_cols)} FROM ext) x ON TRUE")
    return f"""
WITH {clean_cte(deal_type=deal_type)}{extra_ctes},
as_of_dates AS ({asof_sql}),
win AS (SELECT as_of, CAST(as_of - INTERVAL 12 MONTH AS DATE) AS start,
               CAST(as_of - INTERVAL 3 MONTH AS DATE) AS cohort_end FROM as_of_dates),
src AS (SELECT * FROM ranked{' r JOIN seg s USING (opportunity_id)' if 'segment' in group_cols else ''}),
ext AS (SELECT w.as_of, w.start, w.cohort_end, r.* FROM win w JOIN src r
        ON r.edit_ts >= CAST(w.start AS TIMESTAMP) AND {upper}),
stages AS (SELECT * FROM funnel WHERE rnk BETWEEN 1 AND 6),
den AS (SELECT DISTINCT e.as_of{eg}, s.stage, e.opportunity_id FROM ext e JOIN stages s
        ON (e.old_value = s.stage OR e.new_value = s.stage)
        WHERE e.edit_date BETWEEN e.start AND e.cohort_end),
num AS (SELECT DISTINCT as_of{g}, old_value AS stage, opportunity_id FROM ext WHERE new_rank > old_rank),
direct AS (SELECT DISTINCT as_of{g}, old_value AS stage, opportunity_id FROM ext
           WHERE old_rank IS NOT NULL AND new_value = 'Closed Won'),
reach AS (SELECT DISTINCT as_of{g}, opportunity_id FROM ext WHERE new_value = 'Closed Won'),
counts AS (
  SELECT d.as_of{dg}, d.stage, COUNT(*) AS den,
         COUNT(n.opportunity_id) AS num, COUNT(x.opportunity_id) AS direct,
         COUNT(r.opportunity_id) AS reach
  FROM den d
  LEFT JOIN num n ON n.as_of = d.as_of AND n.stage = d.stage AND n.opportunity_id = d.opportunity_id{using_g}
  LEFT JOIN direct x ON x.as_of = d.as_of AND x.stage = d.stage AND x.opportunity_id = d.opportunity_id
  LEFT JOIN reach r ON r.as_of = d.as_of AND r.opportunity_id = d.opportunity_id
  GROUP BY ALL),
groups AS ({groups_sql}),
grid AS (SELECT w.as_of, w.start, w.cohort_end{grp_sel}, s.stage, s.label, s.rnk
         FROM groups g JOIN win w ON w.as_of = g.as_of JOIN stages s ON s.rnk BETWEEN 1 AND 6),
result AS (
  SELECT g.*, CAST(COALESCE(c.den, 0) AS BIGINT) AS den, CAST(COALESCE(c.num, 0) AS BIGINT) AS num,
         CAST(COALESCE(c.direct, 0) AS BIGINT) AS direct, CAST(COALESCE(c.reach, 0) AS BIGINT) AS reach
  FROM grid g LEFT JOIN counts c ON c.as_of = g.as_of AND c.stage = g.stage{grid_g})
{final_select}
"""


REPORT_SELECT = """SELECT start AS FromDate, as_of AS ToDate, DATE '{report_date}' AS ReportDate,
       stage AS FromStage, label AS ToStage,
       CASE WHEN den = 0 THEN 0.0 ELSE num / den END AS ConversionRate,
       num AS Numerator, den AS Denominator
FROM result"""


def report_sql(as_of: str, report_date: str, end_of_day: bool = False) -> str:
    """The six-row conversion report for one as-of date (ISO date strings)."""
    return rate_sql(single_as_of(as_of), REPORT_SELECT.format(report_date=report_date), end_of_day)


# Distinct ids of complete partner report rows (any null cell drops the row).
PARTNER_IDS_CTE = """,
partner_ids AS (
  SELECT DISTINCT opportunity_id FROM partner_report
  WHERE opportunity_id IS NOT NULL AND opportunity_name IS NOT NULL AND partner IS NOT NULL
    AND partner_role IS NOT NULL AND account_name IS NOT NULL AND billing_country IS NOT NULL
    AND created_date IS NOT NULL),
seg AS (
  SELECT o.opportunity_id,
         CASE WHEN p.opportunity_id IS NULL THEN 'direct' ELSE 'partner' END AS segment
  FROM opportunities o LEFT JOIN partner_ids p ON p.opportunity_id = o.opportunity_id)"""


def export_rows_cte(exclude_partners: bool) -> str:
    """CTEs ``sdr``, ``export_rows`` (typed data rows) and ``export_clean`` (cleaned)."""
    excl = ("WHERE opportunity_id NOT IN (SELECT opportunity_id FROM partner_ids)"
            if exclude_partners else "")
    partner = PARTNER_IDS_CTE.lstrip(",").split(",\nseg AS")[0] + "," if exclude_partners else ""
    return f"""{partner}
sdr AS (SELECT DISTINCT name FROM sales_users WHERE role = 'SDR'),
export_rows AS (
  SELECT * FROM (
    SELECT h.*, try_strptime(h.edit_date, ['%m/%d/%Y %I:%M %p', '%Y-%m-%d %H:%M:%S']) AS edit_ts
    FROM history_report h)
  WHERE opportunity_id IS NOT NULL AND edit_ts IS NOT NULL),
kept AS (SELECT * FROM export_rows {excl}),
scrubbed AS (
  SELECT k.* REPLACE (
    CASE WHEN k.old_value IN (SELECT name FROM sdr) OR k.new_value IN (SELECT name FROM sdr)
         THEN NULL ELSE k.old_value END AS old_value)
  FROM kept k),
export_clean AS (
  SELECT opportunity_id,
    CASE WHEN field_event IN ('Created by lead convert', 'Created.', 'opportunityCreatedFromLead')
         THEN 'opp_created' ELSE 'stage_change' END AS event,
    field_event AS field,
    CASE COALESCE(old_value, 'Created') WHEN 'Qualification' THEN 'Qualified'
         WHEN 'Prospecting' THEN 'Prospect' ELSE COALESCE(old_value, 'Created') END AS old_value,
    CASE COALESCE(new_value, 'Created') WHEN 'Qualification' THEN 'Qualified'
         WHEN 'Prospecting' THEN 'Prospect' ELSE COALESCE(new_value, 'Created') END AS new_value,
    stage_name,
    CAST(COALESCE(try_strptime(created_date, '%m/%d/%Y'), try_strptime(created_date, '%Y-%m-%d')) AS DATE)
      AS created_date,
    edit_ts, CAST(edit_ts AS DATE) AS edit_date, CAST(year(edit_ts) AS INTEGER) AS edit_year,
    CAST(month(edit_ts) AS INTEGER) AS edit_month, opportunity_owner AS owner_name, account_country
  FROM scrubbed)"""

"""Readers and writers: workbooks, record pages, JDBC, record services, CSV and backfills."""

import datetime as dt
import json
import os
import zipfile

import pytest
from pyspark.sql import functions as F
from funnelspark.plans.conversion import conversion_report, weekly_as_of_dates
from funnelspark.plans.report_route import write_clean_export
from funnelspark.sources.workbooks import read_first_sheet, report_workbook_rows, scan_workbooks

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _workbook(path, sheet_xml, shared=(), styles=None):
    """A minimal workbook; its rows are made up for the test."""
    sst = "".join(f"<si><t>{s}</t></si>" for s in shared)
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>'
                   '<sheet name="Data" sheetId="1" r:id="rId7"/><sheet name="Other" sheetId="2" r:id="rId8"/>'
                   "</sheets></workbook>")
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId8" Type="x" Target="worksheets/sheet2.xml"/>'
                   '<Relationship Id="rId7" Type="x" Target="/xl/worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{sheet_xml}</sheetData></worksheet>')
        z.writestr("xl/worksheets/sheet2.xml", f'<worksheet xmlns="{MAIN}"><sheetData></sheetData></worksheet>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">{sst}</sst>')
        if styles:
            z.writestr("xl/styles.xml", styles)


STYLES = (f'<styleSheet xmlns="{MAIN}"><numFmts><numFmt numFmtId="164" formatCode="m/d/yyyy"/></numFmts>'
          '<cellXfs><xf numFmtId="0"/><xf numFmtId="164"/><xf numFmtId="22"/></cellXfs></styleSheet>')


def test_first_sheet_cells(tmp_path):
    path = tmp_path / "a.xlsx"
    _workbook(path, '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="C1" t="s"><v>1</v></c></row>'
                    '<row r="3"><c r="A3" t="inlineStr"><is><t>x &amp; y</t></is></c>'
                    '<c r="B3" s="1"><v>42521</v></c><c r="C3"><v>3.5</v></c><c r="D3" t="b"><v>1</v></c>'
                    '<c r="E3" s="2"><v>42521.5</v></c></row>',
              shared=["id", "amount"], styles=STYLES)
    rows = read_first_sheet(path.read_bytes())
    assert rows[0] == ["id", None, "amount"]
    assert rows[1] == []
    assert rows[2] == ["x & y", "2016-05-31", "3.5", "TRUE", "2016-05-31 12:00:00"]


def test_scan_workbooks_matches_columns_by_header(spark, tmp_path):
    folder = tmp_path / "books"
    folder.mkdir()
    _workbook(folder / "one.xlsx", '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c></row>'
                                   '<row r="2"><c r="A2" t="s"><v>2</v></c><c r="B2"><v>7</v></c></row>',
              shared=["opportunity_id", "probability_pct", "D-1"])
    _workbook(folder / "two.xlsx", '<row r="1"><c r="A1" t="s"><v>1</v></c><c r="B1" t="s"><v>0</v></c></row>'
                                   '<row r="2"><c r="B2" t="s"><v>2</v></c></row>',
              shared=["opportunity_id", "probability_pct", "D-2"])
    rows = scan_workbooks(spark, str(folder), ["opportunity_id", "probability_pct"]).collect()
    got = sorted((r.opportunity_id, r.probability_pct, r.row_number) for r in rows)
    assert got == [("D-1", "7", 2), ("D-2", None, 2)]


def test_report_workbooks_drop_footers(spark, tmp_path):
    folder = tmp_path / "report"
    folder.mkdir()
    header = "".join(f'<c r="{chr(65 + i)}1" t="s"><v>{i}</v></c>' for i in range(12))
    names = ["opportunity_id", "opportunity_name", "opportunity_owner", "stage_name", "type",
             "account_country", "created_date", "edit_date", "field_event", "old_value", "new_value",
             "probability_pct", "D-9", "4/21/2014 7:42 AM", "StageName", "Made-up report title"]
    data = ('<row r="2"><c r="A2" t="s"><v>12</v></c><c r="H2" t="s"><v>13</v></c>'
            '<c r="I2" t="s"><v>14</v></c></row><row r="4"><c r="A4" t="s"><v>15</v></c></row>')
    _workbook(folder / "r.xlsx", f'<row r="1">{header}</row>{data}', shared=names)
    rows = report_workbook_rows(spark, str(folder)).collect()
    assert len(rows) == 1
    assert rows[0].edit_ts == dt.datetime(2014, 4, 21, 7, 42) and rows[0].field == "StageName"


def test_typed_report_rows_keep_named_columns(spark):
    from funnelspark.sources.report_export import typed_report_rows
    from funnelspark.sources.tables import HISTORY_REPORT
    row = {"opportunity_id": "D-1", "edit_date": "4/21/2014 7:42 AM"}
    report = spark.createDataFrame([tuple(row.get(c) for c in HISTORY_REPORT.fieldNames())], HISTORY_REPORT)
    report = report.withColumn("source_file", F.lit("a.xlsx")).withColumn("row_number", F.lit(2))
    kept = typed_report_rows(report, keep=("source_file", "row_number"))
    assert kept.columns[:2] == ["source_file", "row_number"] and kept.first()[:3] == ("a.xlsx", 2, "D-1")
    assert typed_report_rows(report).columns == kept.columns[2:]


def test_clean_export_csv_round_trip(spark, data_root, tmp_path):
    from funnelspark.plans.report_route import report_export_clean
    df = report_export_clean(spark, os.path.join(data_root, "sf0.001"))
    out = str(tmp_path / "csv")
    write_clean_export(df, out)
    back = spark.read.option("header", True).csv(out)
    assert back.count() == df.count()
    assert "pair_old" in back.columns and "pair" not in back.columns


def test_partner_csv_with_footer(spark, tmp_path):
    from funnelspark.sources.csv import scan_csv
    from funnelspark.sources.partner import exclusion_ids
    from funnelspark.sources.tables import PARTNER_REPORT
    # a made-up partner export: quoted commas, a deal listed twice, an empty cell, a blank row
    # and footer rows that fill only the first cell, with CRLF line ends
    text = ("opportunity_id,opportunity_name,partner,partner_role,account_name,billing_country,created_date\r\n"
            'P-1,"Acme, Inc - Suite",Reseller One,Referral,"Acme, Inc",USA,1/2/2016\r\n'
            "P-1,Acme Suite,Reseller Two,Distributor,Acme,USA,1/2/2016\r\n"
            "P-2,Beta,Reseller One,,Beta,UK,3/4/2015\r\n"
            ",,,,,,\r\n"
            "Deals Sold With Partners,,,,,,\r\n"
            "Made-up footer notice,,,,,,\r\n")
    path = tmp_path / "partners.csv"
    path.write_bytes(text.encode("utf-8"))
    rows = scan_csv(spark, str(path), PARTNER_REPORT)
    assert rows.count() == 6
    assert rows.filter("opportunity_id = 'P-1'").first().account_name == "Acme, Inc"
    assert sorted(r.opportunity_id for r in exclusion_ids(rows).collect()) == ["P-1"]


def test_month_partitioned_history_prunes_and_matches(spark, data_root, tmp_path):
    import contextlib
    import io

    from funnelspark.plans.conversion import conversion_report
    from funnelspark.plans.quality import write_history_dedup
    src = os.path.join(data_root, "sf0.001")
    folder = tmp_path / "crm"
    write_history_dedup(spark, src, str(folder / "stage_history.parquet"))
    for name in ("opportunities", "sales_users"):
        spark.read.parquet(os.path.join(src, f"{name}.parquet")).write.parquet(str(folder / f"{name}.parquet"))
    a = conversion_report(spark, src)
    b = conversion_report(spark, str(folder))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        b.explain("formatted")
    assert "PartitionFilters: [isnotnull(edit_month" in buf.getvalue()


def test_jobs_read_a_sql_database(spark, data_root, tmp_path):
    from funnelspark.plans import conversion, deals
    from funnelspark.sources.tables import JdbcSource, read_table, write_jdbc_tables
    src = os.path.join(data_root, "sf0.001")
    folder = str(tmp_path / "copy")
    # a copy whose empty text cells hold a made-up placeholder: the embedded test
    # database cannot store null text the way Spark binds it
    for name in ("stage_history", "opportunities", "sales_users"):
        df = read_table(spark, src, name)
        text = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
        df.na.fill("(none)", subset=text).write.parquet(f"{folder}/{name}.parquet")
    url = "jdbc:derby:memory:funnelspark_source;create=true"
    write_jdbc_tables(spark, folder, url, ["stage_history", "opportunities", "sales_users"])
    source = JdbcSource(url, partitions={"stage_history": ("history_id", 0, 10**12, 4)})
    assert read_table(spark, source, "stage_history").count() == read_table(spark, folder, "stage_history").count()
    for job in (conversion.conversion_report, conversion.conversion_backfill_weekly, deals.days_in_stage):
        a = sorted(map(tuple, job(spark, folder).collect()))
        b = sorted(map(tuple, job(spark, source).collect()))
        assert a == b, job.__name__


def test_chain_with_many_made_up_stage_values():
    import pandas as pd

    from funnelspark.operators.chain import solve_chain

    moves = [(f"s{i}", f"s{i + 1}", 3) for i in range(30_000)] + [("s30000", "Won", 1), ("s30000", "Lost", 3), ("s0", "s0x", 1)]
    found = solve_chain(pd.DataFrame(moves, columns=["old_value", "new_value", "n"]), "Won", ("Lost",)).set_index("state")
    assert abs(found.loc["s1", "win_probability"] - 0.25) < 1e-9 and abs(found.loc["s1", "steps"] - 30_000) < 1e-6
    assert abs(found.loc["s0", "win_probability"] - 0.1875) < 1e-9 and pd.isna(found.loc["s0", "steps"])


@pytest.fixture(scope="module")
def uneven_log(spark):
    """A made-up log in an embedded database: ids bunched at the low end, one of them a thousand times."""
    from pyspark.sql import functions as F

    url = "jdbc:derby:memory:funnelspark_import;create=true"
    ids = F.when(F.col("id") < 1000, F.lit(50)).when(F.col("id") < 9000, F.col("id") - 900).otherwise(F.col("id") * 1_000_003)
    rows = spark.range(10_000).select(ids.alias("history_id"), F.concat(F.lit("d"), F.col("id") % 7).alias("opportunity_id"),
                                      F.timestamp_seconds(F.col("id") * 1000).alias("edit_ts"), F.lit("StageName").alias("field"),
                                      F.when(F.col("id") % 2 == 0, "Qualified").alias("old_value"), F.lit("Short List").alias("new_value"),
                                      F.timestamp_seconds(F.col("id") * 1001).alias("synced_ts"))
    rows.write.jdbc(url, "stage_history", mode="overwrite")
    rows.where("false").write.jdbc(url, "empty_history", mode="overwrite")
    return url, rows


def test_database_tables_are_read_in_ranges_without_bounds(spark, uneven_log):
    from funnelspark.sources.tables import JdbcSource

    read = JdbcSource(uneven_log[0], partitions={"stage_history": ("history_id", 4)}).read(spark, "stage_history")
    sizes = read.rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()
    assert len(sizes) == 4 and sum(sizes) == 10_000 and max(sizes) < 3600

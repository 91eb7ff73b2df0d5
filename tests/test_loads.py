"""Loading extracts into the layered warehouse: round trips, refreshes and failures."""

from __future__ import annotations

import os

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from strata.plans import catalog, pipeline
from strata.schemas import CRM_PRD_INFO, SOURCES
from strata.sources import Warehouse, read_extract, write_extract_csv
from strata.sources.extracts import DELIVERED_FILES
from tests.helpers import rows_of, same_multiset

AS_OF = "2025-01-01 00:00:00"


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def _csv_sources(spark, folder, root):
    """The extracts of ``folder`` rewritten as text files, one folder per extract."""
    for spec in SOURCES:
        write_extract_csv(spark.read.parquet(f"{folder}/{spec.name}.parquet"), f"{root}/{spec.name}.csv")


def test_csv_round_trip_keeps_padding_nulls_and_repeats(spark, folder, scratch):
    """Everything survives the text format except empty strings, which an extract carries as NULL."""
    _csv_sources(spark, folder, scratch)
    for spec in SOURCES:
        back = rows_of(read_extract(spark, f"{scratch}/{spec.name}.csv", spec, "csv").collect())
        original = [tuple(None if v == "" else v for v in r)
                    for r in rows_of(spark.read.parquet(f"{folder}/{spec.name}.parquet").collect())]
        ok, why = same_multiset(back, original)
        assert ok, (spec.name, why)
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    audit = {r.table_name: (r.row_count, r.status) for r in pipeline.load_bronze(spark, scratch, wh, "csv").collect()}
    for spec in SOURCES:
        assert audit[spec.name] == (spark.read.parquet(f"{folder}/{spec.name}.parquet").count(), "success")


def test_full_refresh_of_one_table_keeps_one_copy(spark, folder, scratch):
    wh = Warehouse(spark, scratch)
    rows = spark.read.parquet(f"{folder}/crm_prd_info.parquet")
    assert wh.write(rows, "bronze", "crm_prd_info", CRM_PRD_INFO) == rows.count()
    assert wh.write(rows, "bronze", "crm_prd_info", CRM_PRD_INFO) == rows.count()
    ok, why = same_multiset(rows_of(wh.read("bronze", "crm_prd_info").collect()), rows_of(rows.collect()))
    assert ok, why
    assert [f.dataType.simpleString() for f in wh.read("bronze", "crm_prd_info").schema] == [
        c.dtype.simpleString() for c in CRM_PRD_INFO.columns]


def test_loading_twice_equals_loading_once(spark, folder, scratch):
    wh = Warehouse(spark, scratch)
    first = {r.table_name: r.row_count for r in pipeline.load_bronze(spark, folder, wh).collect()}
    second = {r.table_name: r.row_count for r in pipeline.load_bronze(spark, folder, wh).collect()}
    assert first == second
    for spec in SOURCES:
        assert wh.read("bronze", spec.name).count() == spark.read.parquet(f"{folder}/{spec.name}.parquet").count()
    assert first["batch"] == sum(v for k, v in first.items() if k != "batch")


def test_missing_extract_stops_the_load(spark, folder, scratch):
    src = os.path.join(scratch, "src")
    for spec in SOURCES[:2]:
        spark.read.parquet(f"{folder}/{spec.name}.parquet").write.parquet(f"{src}/{spec.name}.parquet")
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    audit = [(r.table_name, r.status, r.row_count) for r in pipeline.load_bronze(spark, src, wh).collect()]
    assert [a[:2] for a in audit] == [("crm_cust_info", "success"), ("crm_prd_info", "success"),
                                     ("crm_sales_details", "failed"), ("batch", "failed")]
    assert audit[2][2] is None and audit[3][2] == audit[0][2] + audit[1][2]
    log = spark.read.parquet(wh.location("audit", "load_log")).where("status = 'failed'")
    assert [r.table_name for r in log.where(F.col("error_message").isNotNull()).collect()] == ["crm_sales_details"]


def test_malformed_field_fails_the_table(spark, scratch):
    path = os.path.join(scratch, "crm_prd_info.csv")
    with open(path, "w") as fh:
        # made-up rows: the second has a cost that is not a number
        fh.write("prd_id,prd_key,prd_nm,prd_cost,prd_line,prd_start_dt,prd_end_dt\r\n")
        fh.write("1,CO-RF-FR-R92B-58,HL Road Frame,12,R ,2003-07-01,\r\n")
        fh.write("2,CO-RF-FR-R92R-58,HL Road Frame,twelve,R ,2003-07-01,\r\n")
    with pytest.raises((PySparkException, Py4JJavaError), match="(?i)malformed"):
        read_extract(spark, path, CRM_PRD_INFO, "csv").collect()


def test_over_wide_string_fails_and_names_the_column(spark, scratch):
    wh = Warehouse(spark, scratch)
    rows = spark.createDataFrame([(1, "AB-CD-1", "n", 1, "R" * 11, None, None)], CRM_PRD_INFO.ddl)
    with pytest.raises(PySparkException, match="prd_line"):
        wh.write(rows, "bronze", "crm_prd_info", CRM_PRD_INFO)


def test_refresh_resumes_at_the_first_unfinished_layer(spark, folder, scratch):
    wh = Warehouse(spark, scratch)
    pipeline.load_bronze(spark, folder, wh)
    # a run that stopped after bronze: mark bronze as completed
    pipeline._mark(wh, ["bronze"], AS_OF, "earlier-run")
    assert pipeline.completed_layers(wh, AS_OF) == ["bronze"]
    # the resumed run knows only the folder, as a new application would
    wh = Warehouse(spark, scratch)
    resumed = {(r.layer, r.table_name): r.row_count
               for r in pipeline.warehouse_refresh(spark, folder, wh, AS_OF, resume=True).collect()}
    assert pipeline.completed_layers(wh, AS_OF) == ["bronze", "silver", "gold"]
    fresh_wh = Warehouse(spark, os.path.join(scratch, "again"))
    full = {(r.layer, r.table_name): r.row_count
            for r in pipeline.warehouse_refresh(spark, folder, fresh_wh, AS_OF).collect()}
    assert resumed == full and len(full) == 15
    listed = {(r.table_schema, r.table_name) for r in catalog.profile_tables(fresh_wh).collect()}
    assert listed == set(full)
    again = {(r.layer, r.table_name): r.row_count
             for r in pipeline.warehouse_refresh(spark, folder, fresh_wh, AS_OF).collect()}
    assert again == full


def test_reports_on_the_stored_star_schema_equal_the_lazy_ones(spark, folder, scratch):
    from strata import jobs
    from strata.plans import analytics
    wh = Warehouse(spark, scratch)
    pipeline.warehouse_refresh(spark, folder, wh, AS_OF)
    for report in (analytics.revenue_by_category, analytics.top_customers, analytics.kpi_summary,
                   analytics.single_order_customers):
        stored = rows_of(report(wh.gold()).collect())
        lazy = rows_of(report(jobs.gold_frames(spark, folder)).collect())
        ok, why = same_multiset(stored, lazy)
        assert ok, (report.__name__, why)


def test_failed_write_leaves_the_last_rows_readable(spark, scratch):
    wh = Warehouse(spark, scratch, names="kept_")
    good = spark.createDataFrame([(1, "AB-CD-1", "n", 1, "R", None, None)], CRM_PRD_INFO.ddl)
    wh.write(good, "bronze", "crm_prd_info", CRM_PRD_INFO)
    with pytest.raises(PySparkException, match="prd_line"):
        wh.write(good.withColumn("prd_line", F.repeat(F.lit("R"), 11)), "bronze", "crm_prd_info", CRM_PRD_INFO)
    for rows in (wh.read("bronze", "crm_prd_info"), spark.table("kept_bronze.crm_prd_info"),
                 Warehouse(spark, scratch).read("bronze", "crm_prd_info")):
        assert [r.prd_line for r in rows.collect()] == ["R"]
    wh.write(good.withColumn("prd_line", F.lit("M")), "bronze", "crm_prd_info", CRM_PRD_INFO)
    assert [r.prd_line for r in spark.table("kept_bronze.crm_prd_info").collect()] == ["M"]


def test_warehouses_keep_apart(spark, folder, scratch):
    from strata import jobs
    ours, theirs = (Warehouse(spark, os.path.join(scratch, d), names) for d, names in (("a", ""), ("b", None)))
    ours.write(spark.range(3), "gold", "dim_customers")
    theirs.write(spark.range(5), "gold", "dim_customers")
    assert jobs.gold_dim_customers(spark, folder).count() > 5
    assert (ours.read("gold", "dim_customers").count(), theirs.read("gold", "dim_customers").count()) == (3, 5)
    assert spark.table("gold.dim_customers").count() == 3


def test_text_files_as_delivered_with_quote_marks(spark, scratch):
    """Made-up rows in the folders of the source systems; one name holds quote marks."""
    for spec in SOURCES:
        path = os.path.join(scratch, DELIVERED_FILES[spec.name])
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as fh:
            fh.write(",".join(spec.names) + "\n")
            if spec is CRM_PRD_INFO:
                fh.write('1,CO-RF-FR-58,"Road" 5" Frame,12,R ,2003-07-01,\n')
    wh = Warehouse(spark, os.path.join(scratch, "wh"), names=None)
    audit = pipeline.load_bronze(spark, scratch, wh, "csv").collect()
    assert [r.status for r in audit] == ["success"] * 7
    assert wh.read("bronze", "crm_prd_info").first().prd_nm == '"Road" 5" Frame'

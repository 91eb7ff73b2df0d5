"""Layer loads of the warehouse: raw extracts to bronze, bronze to silver, silver to gold.

Every table write is a full refresh, so a load that is run again replaces what
an earlier (complete or interrupted) run left behind: no table keeps rows of
two runs and no row is written twice.  Each layer load reports one audit row
per attempted table and one for the batch; the full audit (with start time,
duration and error text) is also appended to ``audit.load_log``.

``warehouse_refresh`` runs the three layers in order with one reference time.
A layer that completes records a marker in ``audit.layer_state``; with
``resume=True`` a later run skips the leading layers already completed for the
same reference time and restarts at the first one that did not finish.
"""

from __future__ import annotations

import datetime as _dt
import time
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.catalog import describe_columns
from strata.plans.gold import dim_customers, dim_products, fact_sales
from strata.plans.silver import SILVER_TRANSFORMS
from strata.schemas import GOLD_DESCRIPTIONS, GOLD_OBJECTS, SILVER_BY_NAME, SOURCES, TableSpec
from strata.sources import Warehouse, extract_file, read_extract

AUDIT_COLUMNS = "layer string, table_name string, row_count bigint, status string"
AUDIT_LOG_SCHEMA = (AUDIT_COLUMNS + ", run_id string, started_at timestamp_ntz, duration_s double, "
                    "error_class string, error_message string")
STATE_SCHEMA = "layer string, as_of string, run_id string, completed_at timestamp_ntz"


@dataclass
class AuditRow:
    layer: str
    table_name: str
    row_count: int | None
    status: str
    started_at: _dt.datetime
    duration_s: float
    error_class: str | None = None
    error_message: str | None = None


def _now() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def _run_steps(layer: str, steps: Sequence[tuple[str, Callable[[], int]]]) -> list[AuditRow]:
    """Run table steps in order, stopping at the first failure; add the batch row."""
    rows: list[AuditRow] = []
    batch_start, t_batch = _now(), time.monotonic()
    for name, step in steps:
        started, t0 = _now(), time.monotonic()
        try:
            n = step()
            rows.append(AuditRow(layer, name, n, "success", started, time.monotonic() - t0))
        except Exception as exc:  # the failure is recorded and stops the batch
            rows.append(AuditRow(layer, name, None, "failed", started, time.monotonic() - t0,
                                 type(exc).__name__, str(exc)))
            break
    ok = all(r.status == "success" for r in rows)
    total = sum(r.row_count for r in rows if r.status == "success")
    rows.append(AuditRow(layer, "batch", total, "success" if ok else "failed", batch_start,
                         time.monotonic() - t_batch))
    return rows


def _record(warehouse: Warehouse, rows: list[AuditRow], run_id: str) -> list[AuditRow]:
    """Append the audit rows to ``audit.load_log``."""
    log = warehouse.spark.createDataFrame(
        [(r.layer, r.table_name, r.row_count, r.status, run_id, r.started_at, float(r.duration_s),
          r.error_class, r.error_message) for r in rows], AUDIT_LOG_SCHEMA)
    log.write.mode("append").parquet(warehouse.location("audit", "load_log"))
    return rows


def _short_audit(spark: SparkSession, rows: list[AuditRow]) -> DataFrame:
    return spark.createDataFrame([(r.layer, r.table_name, r.row_count, r.status) for r in rows], AUDIT_COLUMNS)


def load_bronze(spark: SparkSession, source_dir: str, warehouse: Warehouse, fmt: str = "parquet",
                sources: Sequence[TableSpec] = SOURCES, run_id: str | None = None) -> DataFrame:
    """Load the raw extracts into bronze tables, in order, stopping at the first failure.

    Each extract (see ``extract_file``) is read with its declared schema; a value that does not fit its type or width fails that table.
    Returns (layer, table_name, row_count, status) per attempted table and batch.
    """
    return _short_audit(spark, _load_bronze(spark, source_dir, warehouse, fmt, sources, run_id))


def _load_bronze(spark: SparkSession, source_dir: str, warehouse: Warehouse, fmt: str,
                 sources: Sequence[TableSpec], run_id: str | None) -> list[AuditRow]:
    def step(spec: TableSpec) -> Callable[[], int]:
        return lambda: warehouse.write(
            read_extract(spark, extract_file(spark, source_dir, spec, fmt), spec, fmt), "bronze", spec.name)

    rows = _run_steps("bronze", [(s.name, step(s)) for s in sources])
    return _record(warehouse, rows, run_id or uuid.uuid4().hex)


def load_silver(spark: SparkSession, warehouse: Warehouse, as_of: _dt.datetime | str,
                run_id: str | None = None) -> DataFrame:
    """Cleanse each bronze table into its silver table with one reference time, in order."""
    return _short_audit(spark, _load_silver(spark, warehouse, as_of, run_id))


def _load_silver(spark: SparkSession, warehouse: Warehouse, as_of: _dt.datetime | str,
                 run_id: str | None) -> list[AuditRow]:
    def step(name: str) -> Callable[[], int]:
        return lambda: warehouse.write(
            SILVER_TRANSFORMS[name](warehouse.read("bronze", name), as_of), "silver", name, SILVER_BY_NAME[name])

    rows = _run_steps("silver", [(s.name, step(s.name)) for s in SOURCES])
    return _record(warehouse, rows, run_id or uuid.uuid4().hex)


def publish_gold(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Build and store both dimensions, then the fact from the stored dimensions.

    The fact is rebuilt in the same run as the dimensions and joined to the
    stored dimension tables, so every surrogate key in it names the row it
    was joined to.  Every column carries its description.
    """
    def publish(df: DataFrame, name: str) -> int:
        return warehouse.write(describe_columns(df, GOLD_DESCRIPTIONS[name]), "gold", name)

    s = {name: warehouse.read("silver", name) for name in SILVER_TRANSFORMS}
    counts = {
        "dim_customers": publish(dim_customers(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"]), "dim_customers"),
        "dim_products": publish(dim_products(s["crm_prd_info"], s["erp_px_cat_g1v2"]), "dim_products"),
    }
    counts["fact_sales"] = publish(fact_sales(s["crm_sales_details"], warehouse.read("gold", "dim_customers"),
                                              warehouse.read("gold", "dim_products")), "fact_sales")
    return spark.createDataFrame([(o, counts[o]) for o in GOLD_OBJECTS], "object_name string, row_count bigint")


def _as_of_text(as_of: _dt.datetime | str) -> str:
    return as_of if isinstance(as_of, str) else as_of.strftime("%Y-%m-%d %H:%M:%S")


def completed_layers(warehouse: Warehouse, as_of: _dt.datetime | str) -> list[str]:
    """Layers recorded as completed for this reference time, in load order."""
    if warehouse.current("audit", "layer_state") is None:
        return []
    state = warehouse.read("audit", "layer_state")
    done = {r.layer for r in state.where(F.col("as_of") == _as_of_text(as_of)).select("layer").collect()}
    out = []
    for layer in ("bronze", "silver", "gold"):
        if layer not in done:
            break
        out.append(layer)
    return out


def _mark(warehouse: Warehouse, layers: Sequence[str], as_of: _dt.datetime | str, run_id: str) -> None:
    rows = [(layer, _as_of_text(as_of), run_id, _now()) for layer in layers]
    warehouse.write(warehouse.spark.createDataFrame(rows, STATE_SCHEMA), "audit", "layer_state")


class LoadFailed(RuntimeError):
    """A layer load reported a failed table."""


def warehouse_refresh(spark: SparkSession, source_dir: str, warehouse: Warehouse,
                      as_of: _dt.datetime | str, fmt: str = "parquet", resume: bool = False) -> DataFrame:
    """Run bronze, silver and gold in order; return (layer, table_name, row_count) of all 15 tables.

    A later layer starts only when the earlier one succeeded; a failed layer
    raises ``LoadFailed`` after its audit rows are recorded.  With ``resume``
    the layers already completed for ``as_of`` are skipped.
    """
    run_id = uuid.uuid4().hex
    done = completed_layers(warehouse, as_of) if resume else []
    finished: list[str] = list(done)
    _mark(warehouse, finished, as_of, run_id)
    loaders = {
        "bronze": lambda: _load_bronze(spark, source_dir, warehouse, fmt, SOURCES, run_id),
        "silver": lambda: _load_silver(spark, warehouse, as_of, run_id),
        "gold": lambda: publish_gold(spark, warehouse),
    }
    for layer in ("bronze", "silver", "gold"):
        if layer in done:
            continue
        result = loaders[layer]()
        if layer != "gold" and any(r.status != "success" for r in result):
            raise LoadFailed(f"{layer} load failed; see audit.load_log for run {run_id}")
        finished.append(layer)
        _mark(warehouse, finished, as_of, run_id)
    return layer_row_counts(warehouse)


def layer_row_counts(warehouse: Warehouse) -> DataFrame:
    """(layer, table_name, row_count) for the 15 warehouse tables, counted in one job."""
    parts = []
    for layer, names in (("bronze", [s.name for s in SOURCES]), ("silver", [s.name for s in SOURCES]),
                         ("gold", list(GOLD_OBJECTS))):
        for name in names:
            parts.append(warehouse.read(layer, name).agg(F.count(F.lit(1)).alias("row_count"))
                         .select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

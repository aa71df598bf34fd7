"""Runnable jobs: each takes a Spark session and a folder of Parquet tables and returns a DataFrame.

The folder holds the extract tables (``hd_extract``, ``scorecard_extract``,
``extract_manifest``, ``csv_inbox``), the tables stored by earlier loads
(``stored_institutions`` and the four ``stored_*`` fact tables) and ``removal_requests``,
each as ``<name>.parquet``. Jobs that load data first copy the stored tables into a fresh
warehouse under the session's shared checkpoint folder, so the input folder is never
written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslake.ml import models
from campuslake.operators.validate import conform
from campuslake.plans import (
    analytics,
    batch_prefix,
    corrections,
    deliveries,
    incremental,
    loads,
    maintenance,
    quality,
    report_values,
    reports,
    versions,
)
from campuslake.schema import (
    ADMISSIONS,
    COMPLETION,
    DIMENSION,
    FACTS,
    FINANCIAL,
    REJECTS,
    SCORECARD_INFO,
    TABLES_BY_NAME,
    TableSpec,
)
from campuslake.session import new_work_folder
from campuslake.sources import csv_inbox
from campuslake.sources.extracts import extract_rows, read_table
from campuslake.store import Warehouse

# Stored tables of earlier loads, by warehouse table name.
STORED = {
    DIMENSION.name: "stored_institutions",
    SCORECARD_INFO.name: "stored_scorecard_info",
    FINANCIAL.name: "stored_financial",
    ADMISSIONS.name: "stored_admissions",
    COMPLETION.name: "stored_completion",
}


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def seeded_warehouse(spark: SparkSession, folder: str, tables: list[str] | None = None,
                     root: str | None = None) -> Warehouse:
    """The warehouse at ``root``, or a fresh one; tables it lacks are copied from those stored in ``folder``."""
    wh = Warehouse(spark, root or new_work_folder(spark, "warehouse"))
    with wh.transaction():
        for name in tables or list(STORED):
            if not wh.exists(name):
                wh.write(name, _t(spark, folder, STORED[name]))
    return wh


def _directory_loaded(spark: SparkSession, folder: str, tables: list[str] | None = None) -> tuple[Warehouse, object]:
    wh = seeded_warehouse(spark, folder, tables)
    counts = loads.load_directory(wh, _t(spark, folder, "hd_extract"), _t(spark, folder, "extract_manifest"))
    return wh, counts


def _scorecard_loaded(spark: SparkSession, folder: str, facts: tuple[TableSpec, ...] = FACTS) -> tuple[Warehouse, list]:
    """Both loads, writing the dimension and the fact tables ``facts``."""
    wh, _ = _directory_loaded(spark, folder, [DIMENSION.name, *[spec.name for spec in facts]])
    counts = loads.load_scorecard(wh, _t(spark, folder, "scorecard_extract"), _t(spark, folder, "extract_manifest"), facts)
    return wh, counts


# -- loads ------------------------------------------------------------------------------------

def load_directory(spark: SparkSession, folder: str) -> DataFrame:
    """The institution dimension after loading every directory extract row over the stored one."""
    wh, _ = _directory_loaded(spark, folder, [DIMENSION.name])
    return wh.read(DIMENSION.name)


def load_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Per-table counts of loading every scorecard extract row after the directory load."""
    _, counts = _scorecard_loaded(spark, folder)
    return loads.summary_frame(spark, counts)


def _loaded_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    wh, _ = _scorecard_loaded(spark, folder, (TABLES_BY_NAME[name],))
    return wh.read(name)


def scorecard_info_loaded(spark: SparkSession, folder: str) -> DataFrame:
    return _loaded_table(spark, folder, SCORECARD_INFO.name)


def financial_loaded(spark: SparkSession, folder: str) -> DataFrame:
    return _loaded_table(spark, folder, FINANCIAL.name)


def admissions_loaded(spark: SparkSession, folder: str) -> DataFrame:
    return _loaded_table(spark, folder, ADMISSIONS.name)


def completion_loaded(spark: SparkSession, folder: str) -> DataFrame:
    return _loaded_table(spark, folder, COMPLETION.name)


def load_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """The rejects table after one directory load and one scorecard load."""
    wh, _ = _scorecard_loaded(spark, folder, ())
    return wh.read(REJECTS.name).select("table_name", "source_file", "row_no", "unitid", "rule")


# -- reports ----------------------------------------------------------------------------------

def _stored(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return _t(spark, folder, STORED[name])


def institutions_by_state_type(spark: SparkSession, folder: str) -> DataFrame:
    return reports.institutions_by_state_type(_stored(spark, folder, SCORECARD_INFO.name),
                                              _stored(spark, folder, DIMENSION.name))


def tuition_by_state_carnegie(spark: SparkSession, folder: str) -> DataFrame:
    return reports.tuition_by_state_carnegie(_stored(spark, folder, FINANCIAL.name),
                                             _stored(spark, folder, DIMENSION.name))


def best_repayment(spark: SparkSession, folder: str) -> DataFrame:
    return reports.best_repayment(_stored(spark, folder, FINANCIAL.name), _stored(spark, folder, DIMENSION.name))


def worst_repayment(spark: SparkSession, folder: str) -> DataFrame:
    return reports.worst_repayment(_stored(spark, folder, FINANCIAL.name), _stored(spark, folder, DIMENSION.name))


def carnegie_trend(spark: SparkSession, folder: str) -> DataFrame:
    return reports.carnegie_trend(_stored(spark, folder, FINANCIAL.name), _stored(spark, folder, DIMENSION.name))


def carnegie_trend_series(spark: SparkSession, folder: str) -> DataFrame:
    return reports.carnegie_trend_series(carnegie_trend(spark, folder))


def completion_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return reports.completion_by_state(_stored(spark, folder, COMPLETION.name),
                                       _stored(spark, folder, DIMENSION.name))


def sat_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sat_by_state(_stored(spark, folder, ADMISSIONS.name), _stored(spark, folder, DIMENSION.name))


def sat_by_state_compat(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sat_by_state(_stored(spark, folder, ADMISSIONS.name), _stored(spark, folder, DIMENSION.name),
                                compat=True)


def sat_series(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sat_series(sat_by_state(spark, folder))


def act_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return reports.act_by_state(_stored(spark, folder, ADMISSIONS.name), _stored(spark, folder, DIMENSION.name))


def act_series(spark: SparkSession, folder: str) -> DataFrame:
    return reports.act_series(act_by_state(spark, folder))


def report_years(spark: SparkSession, folder: str) -> DataFrame:
    return reports.report_years(tuition_by_state_carnegie(spark, folder))


def report_choices(spark: SparkSession, folder: str) -> DataFrame:
    return reports.report_choices(report_years(spark, folder), carnegie_trend_series(spark, folder),
                                  sat_by_state(spark, folder), act_by_state(spark, folder))


def series_extent(spark: SparkSession, folder: str) -> DataFrame:
    return reports.series_extent(carnegie_trend_series(spark, folder), sat_series(spark, folder),
                                 act_series(spark, folder))



# -- analyses ---------------------------------------------------------------------------------

def repayment_by_control(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.repayment_by_control(_stored(spark, folder, FINANCIAL.name),
                                          _stored(spark, folder, SCORECARD_INFO.name))


def institutions_per_accreditor(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.institutions_per_accreditor(_stored(spark, folder, SCORECARD_INFO.name))


def state_tuition_median(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.state_tuition_median(_stored(spark, folder, FINANCIAL.name),
                                          _stored(spark, folder, DIMENSION.name))


def approx_state_tuition_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_state_tuition_quantiles(_stored(spark, folder, FINANCIAL.name),
                                                    _stored(spark, folder, DIMENSION.name))


def approx_state_sat_median(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_state_sat_median(_stored(spark, folder, ADMISSIONS.name),
                                             _stored(spark, folder, DIMENSION.name))


def approx_distinct_units_per_file(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_distinct_units_per_file(_t(spark, folder, "scorecard_extract"))


def tuition_yoy_change(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.tuition_yoy_change(_stored(spark, folder, FINANCIAL.name))


def top_tuition_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.top_tuition_by_state(_stored(spark, folder, FINANCIAL.name),
                                          _stored(spark, folder, DIMENSION.name))


def _stored_five(spark: SparkSession, folder: str) -> list[DataFrame]:
    return [_stored(spark, folder, n) for n in
            (DIMENSION.name, SCORECARD_INFO.name, FINANCIAL.name, ADMISSIONS.name, COMPLETION.name)]


def institution_year_panel(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.institution_year_panel(*_stored_five(spark, folder))


def institution_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.institution_coverage(*_stored_five(spark, folder))


# -- data quality -----------------------------------------------------------------------------

def _extracts(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {"directory": _t(spark, folder, "hd_extract"), "scorecard": _t(spark, folder, "scorecard_extract")}


def extract_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.extract_quality_profile(_extracts(spark, folder))


def duplicate_key_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_key_report(_extracts(spark, folder))


def reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    return quality.reject_summary(load_rejects(spark, folder))


def orphan_scorecard_rows(spark: SparkSession, folder: str) -> DataFrame:
    return quality.orphan_scorecard_rows(_t(spark, folder, "scorecard_extract"), load_directory(spark, folder))


def scorecard_match_counts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.scorecard_match_counts(_t(spark, folder, "scorecard_extract"), load_directory(spark, folder))


def directory_load_diff(spark: SparkSession, folder: str) -> DataFrame:
    return quality.directory_load_diff(load_directory(spark, folder), _stored(spark, folder, DIMENSION.name))


def institution_history(spark: SparkSession, folder: str) -> DataFrame:
    """Versions of each institution across directory files, written as a table and read back."""
    rows = extract_rows(_t(spark, folder, "hd_extract"), _t(spark, folder, "extract_manifest"), "directory")
    wh = Warehouse(spark, new_work_folder(spark, "history"))
    wh.write("institution_history", quality.institution_history(loads.check_directory(rows)))
    return wh.read("institution_history")


def warehouse_integrity(spark: SparkSession, folder: str) -> DataFrame:
    dim, *facts = _stored_five(spark, folder)
    names = [SCORECARD_INFO.name, FINANCIAL.name, ADMISSIONS.name, COMPLETION.name]
    return quality.warehouse_integrity(dim, dict(zip(names, facts)))


def orphan_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """The known institution behind each scorecard row that was dropped for its unitid."""
    rows = extract_rows(_t(spark, folder, "hd_extract"), _t(spark, folder, "extract_manifest"), "directory")
    directory = conform(rows, DIMENSION, [*loads.ORDER_COLUMNS, "opeid"])
    return quality.orphan_recovery(_t(spark, folder, "scorecard_extract"), load_directory(spark, folder), directory)


def load_history_rejects_summary(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Rejects of the per-file loads, beside those of the family's file before."""
    wh = seeded_warehouse(spark, folder, root=warehouse)
    manifest = _t(spark, folder, "extract_manifest")
    log = incremental.load_new_files(wh, _extracts(spark, folder), manifest)
    return quality.rejects_history(wh.read(REJECTS.name), log, manifest)


# -- maintenance ------------------------------------------------------------------------------

def cascade_delete(spark: SparkSession, folder: str) -> DataFrame:
    """Remove requested institutions and their facts from a copy of the stored warehouse."""
    wh = seeded_warehouse(spark, folder)
    return maintenance.cascade_delete(wh, _t(spark, folder, "removal_requests"))


def reset_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Create the five tables empty in a warehouse that first holds copies of the stored tables."""
    wh = seeded_warehouse(spark, folder)
    return maintenance.reset_tables(wh)


def dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute and store every dashboard report from one snapshot of the stored tables."""
    wh = seeded_warehouse(spark, folder)
    return maintenance.dashboard_refresh(spark, wh, Warehouse(spark, new_work_folder(spark, "dashboard")))


def rebuild_warehouse_and_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Load all extracts into empty tables and store every dashboard report; a row per report value."""
    wh = Warehouse(spark, new_work_folder(spark, "warehouse"))
    wh.reset()
    manifest = _t(spark, folder, "extract_manifest")
    loads.load_directory(wh, _t(spark, folder, "hd_extract"), manifest)
    loads.load_scorecard(wh, _t(spark, folder, "scorecard_extract"), manifest)
    stored = {}
    with wh.transaction():
        for name, report in report_values.warehouse_reports(wh).items():
            wh.write(f"report_{name}", report)
            stored[name] = wh.read(f"report_{name}")
    return report_values.report_values(stored)


def report_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard values that loading the extracts adds, removes or changes."""
    wh = seeded_warehouse(spark, folder)
    before = wh.as_of(wh.last_commit())
    manifest = _t(spark, folder, "extract_manifest")
    loads.load_directory(wh, _t(spark, folder, "hd_extract"), manifest)
    loads.load_scorecard(wh, _t(spark, folder, "scorecard_extract"), manifest)
    old, new = (report_values.report_values(report_values.warehouse_reports(state)) for state in (before, wh))
    return report_values.changed_values(old, new)


def refresh_default_rates(spark: SparkSession, folder: str) -> DataFrame:
    """The financial table after a release of default rates, which leaves its other columns alone."""
    wh = seeded_warehouse(spark, folder, [DIMENSION.name, FINANCIAL.name])
    loads.refresh_default_rates(wh, _t(spark, folder, "scorecard_extract"), _t(spark, folder, "extract_manifest"))
    return wh.read(FINANCIAL.name)


def withdraw_release(spark: SparkSession, folder: str) -> DataFrame:
    """Take back the files that the manifest notes as a revised release; the stored rows that this changes."""
    wh = seeded_warehouse(spark, folder)
    start, manifest = wh.as_of(wh.last_commit()), _t(spark, folder, "extract_manifest")
    loads.load_directory(wh, _t(spark, folder, "hd_extract"), manifest)
    loads.load_scorecard(wh, _t(spark, folder, "scorecard_extract"), manifest)
    return corrections.withdraw_files(wh, start, _extracts(spark, folder), manifest, manifest.where("note = 'revised release'"))


def recover_suppressed(spark: SparkSession, folder: str) -> DataFrame:
    """Load the scorecard rows that were rejected for a withheld number; the stored rows that this changes."""
    wh, _ = _scorecard_loaded(spark, folder)
    return corrections.recover_suppressed(wh, _t(spark, folder, "scorecard_extract"), _t(spark, folder, "extract_manifest"))


def expire_versions(spark: SparkSession, folder: str, keep: int = 3) -> DataFrame:
    """Load every file in turn, then keep only the ``keep`` latest versions of the warehouse on storage."""
    wh = seeded_warehouse(spark, folder)
    incremental.load_new_files(wh, _extracts(spark, folder), _t(spark, folder, "extract_manifest"))
    return versions.expire_versions(wh, keep)


# -- raw files and incremental loads ------------------------------------------------------------

def csv_directory_scan(spark: SparkSession, folder: str) -> DataFrame:
    return csv_inbox.parse_inbox(_t(spark, folder, "csv_inbox"), "directory")


def csv_scorecard_scan(spark: SparkSession, folder: str) -> DataFrame:
    return csv_inbox.parse_inbox(_t(spark, folder, "csv_inbox"), "scorecard")


def inbox_schema_check(spark: SparkSession, folder: str) -> DataFrame:
    return csv_inbox.inbox_schema_check(_t(spark, folder, "csv_inbox"))


def load_inbox(spark: SparkSession, folder: str) -> DataFrame:
    """Load the raw inbox files on top of the tables left by the directory and scorecard loads."""
    wh, _ = _scorecard_loaded(spark, folder)
    return load_raw_files(wh, _t(spark, folder, "csv_inbox"))


def load_raw_files(wh: Warehouse, inbox: DataFrame) -> DataFrame:
    """Check every file's header, record the files that lack a column, and load the others."""
    spark = wh.spark
    incremental.record_unusable(wh, csv_inbox.inbox_schema_check(inbox))
    manifest = inbox.select("file_name", "family", "arrived_at")
    directory = loads.load_directory(wh, csv_inbox.parse_inbox(inbox, "directory"), manifest)
    scorecard = loads.load_scorecard(wh, csv_inbox.parse_inbox(inbox, "scorecard"), manifest)
    return loads.summary_frame(spark, [directory, *scorecard])


def load_new_files(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Load each manifest file once, in arrival order, into a copy of the stored warehouse.

    ``warehouse`` names a lasting one: a later call loads only the files that it has not recorded.
    """
    wh = seeded_warehouse(spark, folder, root=warehouse)
    return incremental.load_new_files(wh, _extracts(spark, folder), _t(spark, folder, "extract_manifest"))


def load_deliveries(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Load the delivered raw files run by run over the stored tables; what became of each file.

    ``warehouse`` names a lasting one: a later call takes only the files that its ledger lacks.
    """
    wh = seeded_warehouse(spark, folder, root=warehouse)
    return deliveries.load_deliveries(wh, _t(spark, folder, "csv_deliveries"))


def panel_from_files(spark: SparkSession, folder: str, files: dict[str, str], warehouse: str | None = None) -> DataFrame:
    """Load CSV ``files`` (path: family, in order of arrival) over the stored tables; a row per institution and year."""
    wh = seeded_warehouse(spark, folder, root=warehouse)
    deliveries.load_paths(wh, files)
    return analytics.institution_year_panel(*(wh.read(name) for name in STORED))


# -- batch-prefix compatibility loads ---------------------------------------------------------

def _batch_prefix_loaded(spark: SparkSession, folder: str) -> tuple[Warehouse, DataFrame]:
    wh = seeded_warehouse(spark, folder)
    manifest = _t(spark, folder, "extract_manifest")
    batch_prefix.load_directory_batch_prefix(wh, _t(spark, folder, "hd_extract"), manifest)
    provenance = batch_prefix.load_scorecard_batch_prefix(wh, _t(spark, folder, "scorecard_extract"), manifest)
    return wh, provenance


def load_directory_batch_prefix(spark: SparkSession, folder: str) -> DataFrame:
    wh = seeded_warehouse(spark, folder, [DIMENSION.name])
    batch_prefix.load_directory_batch_prefix(wh, _t(spark, folder, "hd_extract"), _t(spark, folder, "extract_manifest"))
    return wh.read(DIMENSION.name)


def load_scorecard_batch_prefix(spark: SparkSession, folder: str) -> DataFrame:
    return _batch_prefix_loaded(spark, folder)[1]


def failed_batch_report(spark: SparkSession, folder: str) -> DataFrame:
    wh, _ = _batch_prefix_loaded(spark, folder)
    return batch_prefix.failed_batch_report(wh)


# -- models -----------------------------------------------------------------------------------

# Years the default-rate model trains on (up to and including) and scores.
TRAIN_THROUGH_YEAR, SCORE_YEAR = 2019, 2020


def default_rate_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted three-year default rate for the scored year, from a model fitted on earlier years."""
    rows = models.default_rate_rows(_stored(spark, folder, FINANCIAL.name), _stored(spark, folder, SCORECARD_INFO.name),
                                    _stored(spark, folder, COMPLETION.name))
    model = models.train_default_rate(rows, TRAIN_THROUGH_YEAR, f"{new_work_folder(spark, 'models')}/default_rate")
    return models.score_default_rate(model, rows, SCORE_YEAR)


def tuition_peer_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Peer clusters of all institutions by latest tuition, default, admission and completion rates."""
    facts = [_stored(spark, folder, spec.name) for spec in (FINANCIAL, ADMISSIONS, COMPLETION)]
    rows = models.peer_rows(_stored(spark, folder, DIMENSION.name), facts)
    return models.peer_clusters(rows, model_path=f"{new_work_folder(spark, 'models')}/peer_clusters")

"""Run one job from the command line.

    python -m tilth <job> <tables_dir> [--exports FOLDER] [--sources FOLDER] [--master local[*]] [--show N]

``tables_dir`` holds the delivered ``<table>.parquet`` files.  CSV files are
brought in first with ``--exports`` (a folder of watershed exports) and
``--sources`` (a folder of district, summary and ledger files): their lines are
stored as the tables ``export_lines`` and ``source_lines`` of ``tables_dir``, which
must not have them yet, and the ``*_from_files`` jobs read them.  The job's own
steps (CSV outputs, published tables, stores) run as in the library; the
returned table is counted and, with ``--show``, its first rows printed.
Outputs go under ``spark.checkpoint.dir`` (or ``spark.tilth.outputDir``).
"""

from __future__ import annotations

import argparse

from tilth.plans import adoption, cost_share, files, practices, quality, refresh, source_files, state, upsert, watershed
from tilth.session import build_session
from tilth.sources.csv_folder import read_export_folder
from tilth.sources.tables import EXPORT_LINES, SOURCE_LINES, table_path
from tilth.streaming import rows as row_streams

JOBS = {
    "watershed_cover_crop": watershed.watershed_cover_crop_job,
    "watershed_tillage_detail": watershed.watershed_tillage_detail_job,
    "watershed_tillage": watershed.watershed_tillage_job,
    "high_residue_share": watershed.high_residue_share_query,
    "watershed_panel": watershed.watershed_panel_job,
    "watershed_cover_totals": watershed.watershed_cover_totals_query,
    "cover_share_consistency": watershed.cover_share_consistency_query,
    "tillage_share_consistency": watershed.tillage_share_consistency_query,
    "cover_share_percentiles": watershed.cover_share_percentiles_query,
    "huc_region_cover_rollup": watershed.huc_region_cover_rollup_query,
    "huc_region_tillage_rollup": watershed.huc_region_tillage_rollup_query,
    "cost_share_totals": cost_share.cost_share_totals_query,
    "cost_share_comparison": cost_share.cost_share_comparison_query,
    "cost_share_without_observation": cost_share.cost_share_without_observation_query,
    "cost_share_fit": cost_share.cost_share_fit_query,
    "cost_share_practice_match": cost_share.cost_share_practice_match_query,
    "state_cover_crop_rollup": state.state_cover_crop_rollup_job,
    "state_tillage_rollup": state.state_tillage_rollup_job,
    "state_cover_acres": state.state_cover_acres_query,
    "state_tillage_acres": state.state_tillage_acres_query,
    "state_panel": state.state_panel_job,
    "state_panel_from_rollups": state.state_panel_from_rollups_query,
    "state_cover_summary_check": state.state_cover_summary_check_query,
    "state_tillage_summary_check": state.state_tillage_summary_check_query,
    "clean_measures": quality.clean_measures_query,
    "measure_parse_failures": quality.measure_parse_failures_job,
    "tillage_label_classes": quality.tillage_label_classes_query,
    "repeated_export_rows": quality.repeated_export_rows_query,
    "malformed_codes": quality.malformed_codes_query,
    "matching_export_files": files.matching_export_files_query,
    "export_header_inventory": files.export_header_inventory_query,
    "export_cells": files.export_cells_query,
    "ingest_cover_exports": files.ingest_cover_exports_query,
    "ingest_tillage_exports": files.ingest_tillage_exports_query,
    "watershed_cover_crop_from_files": files.watershed_cover_crop_from_files_job,
    "watershed_tillage_from_files": files.watershed_tillage_from_files_job,
    "watershed_and_state_panels": refresh.watershed_and_state_panels_job,
    "full_refresh": refresh.full_refresh_job,
    "watershed_cover_crop_upsert": upsert.watershed_cover_crop_upsert_job,
    "watershed_tillage_upsert": upsert.watershed_tillage_upsert_job,
    "adoption_trends": practices.adoption_trends_query,
    "gap_free_adoption_series": adoption.gap_free_adoption_series_query,
    "adoption_level_changes": adoption.adoption_level_changes_query,
    "adoption_forecast": adoption.adoption_forecast_query,
    "watershed_peers": adoption.watershed_peers_query,
    "watershed_panel_history": practices.watershed_panel_history_job,
    "cost_share_lead": cost_share.cost_share_lead_query,
    "clean_cost_share_ledger": cost_share.clean_cost_share_ledger_job,
    "combined_practice_rows": practices.combined_practice_rows_job,
    "late_export_files": practices.late_export_files_query,
    "late_file_restatements": practices.late_file_restatements_query,
    "state_cover_crop_from_files": source_files.state_cover_crop_from_files_job,
    "state_tillage_from_files": source_files.state_tillage_from_files_job,
    "state_panel_from_files": source_files.state_panel_from_files_job,
    "cost_share_comparison_from_files": source_files.cost_share_comparison_from_files_query,
    "district_label_classes": quality.district_label_classes_query,
    "cover_crop_stream": row_streams.cover_crop_stream_query,
    "tillage_stream": row_streams.tillage_stream_query,
    "cost_share_stream": row_streams.cost_share_stream_query,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tilth", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables_dir")
    parser.add_argument("--exports", help="folder of watershed export files to bring in first")
    parser.add_argument("--sources", help="folder of district, summary and ledger files to bring in first")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--show", type=int, default=0)
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    for folder, table in ((args.exports, EXPORT_LINES), (args.sources, SOURCE_LINES)):
        if folder:
            read_export_folder(spark, folder).write.parquet(table_path(args.tables_dir, table))
    result = JOBS[args.job](spark, args.tables_dir)
    print(f"{args.job}: {result.count()} rows")
    if args.show:
        result.show(args.show, truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()

"""Every job that has reference SQL returns exactly the rows that SQL returns, on two folders."""

from __future__ import annotations

import pytest

from cellwise.plans import cells, cells_sql, configuration, configuration_sql, locate, publish, register
from cellwise.plans import register_sql, validate, validate_sql
from oracle import assert_same, duck

CASES = {
    "classify_cells": (cells.classify_cells, cells_sql.CLASSIFY_CELLS_SQL),
    "coerce_numbers": (cells.coerce_numbers, cells_sql.COERCE_NUMBERS_SQL),
    "flag_date_formats": (cells.flag_date_formats, cells_sql.FLAG_DATE_FORMATS_SQL),
    "drop_blank_cells": (cells.drop_blank_cells, cells_sql.DROP_BLANK_CELLS_SQL),
    "data_cells": (cells.data_cells, cells_sql.DATA_CELLS_SQL),
    "select_cells": (cells.select_cells, cells_sql.SELECT_CELLS_SQL),
    "preview_cells": (cells.preview_cells, cells_sql.PREVIEW_CELLS_SQL),
    "stamp_run": (cells.stamp_run, cells_sql.STAMP_RUN_SQL),
    "sheet_dimensions": (cells.sheet_dimensions, cells_sql.SHEET_DIMENSIONS_SQL),
    "error_cell_summary": (cells.error_cell_summary, cells_sql.ERROR_CELL_SUMMARY_SQL),
    "late_landed_sheets": (cells.late_landed_sheets, cells_sql.LATE_LANDED_SHEETS_SQL),
    "mark_failed_sheets": (cells.mark_failed_sheets, cells_sql.MARK_FAILED_SHEETS_SQL),
    "dedupe_landed_cells": (cells.dedupe_landed_cells, cells_sql.DEDUPE_LANDED_CELLS_SQL),
    "table_to_cells": (cells.table_to_cells, cells_sql.TABLE_TO_CELLS_SQL),
    "unpivot_rules": (configuration.unpivot_rules, configuration_sql.UNPIVOT_RULES_SQL),
    "resolve_flag_keywords": (configuration.resolve_flag_keywords, configuration_sql.RESOLVE_FLAG_KEYWORDS_SQL),
    "attach_picklists": (configuration.attach_picklists, configuration_sql.ATTACH_PICKLISTS_SQL),
    "bind_rules": (configuration.bind_rules, configuration_sql.BIND_RULES_SQL),
    "attach_palette": (configuration.attach_palette, configuration_sql.ATTACH_PALETTE_SQL),
    "distinct_keywords": (configuration.distinct_keywords, configuration_sql.DISTINCT_KEYWORDS_SQL),
    "palette_resolution": (configuration.palette_resolution, configuration_sql.PALETTE_RESOLUTION_SQL),
    "anchor_specs": (configuration.anchor_specs, configuration_sql.ANCHOR_SPECS_SQL),
    "find_start_anchors": (locate.find_start_anchors, configuration_sql.FIND_START_ANCHORS_SQL),
    "find_end_anchors": (locate.find_end_anchors, configuration_sql.FIND_END_ANCHORS_SQL),
    "pair_anchors": (locate.pair_anchors, configuration_sql.PAIR_ANCHORS_SQL),
    "build_field_map": (locate.build_field_map, configuration_sql.BUILD_FIELD_MAP_SQL),
    "build_publish_map": (locate.build_publish_map, configuration_sql.BUILD_PUBLISH_MAP_SQL),
    "anchor_problems": (locate.anchor_problems, configuration_sql.ANCHOR_PROBLEMS_SQL),
    "extract_field_cells": (locate.extract_field_cells, validate_sql.EXTRACT_FIELD_CELLS_SQL),
    "current_return_per_period": (register.current_return_per_period, register_sql.CURRENT_RETURN_PER_PERIOD_SQL),
    "check_upload_register": (register.check_upload_register, register_sql.CHECK_UPLOAD_REGISTER_SQL),
    "plan_checks": (validate.planned_checks_job, validate_sql.PLAN_CHECKS_SQL),
    "evaluate_checks": (validate.evaluate_checks_job, validate_sql.EVALUATE_CHECKS_SQL),
    "check_type": (validate.check_type_job, validate_sql.CHECK_TYPE_SQL),
    "check_picklist": (validate.check_picklist_job, validate_sql.CHECK_PICKLIST_SQL),
    "check_not_null": (validate.check_not_null_job, validate_sql.CHECK_NOT_NULL_SQL),
    "distinct_formulas": (validate.distinct_formulas, validate_sql.DISTINCT_FORMULAS_SQL),
    "failure_rate_by_submitter": (validate.failure_rate_by_submitter, validate_sql.FAILURE_RATE_BY_SUBMITTER_SQL),
    "field_profile": (validate.field_profile, validate_sql.FIELD_PROFILE_SQL),
    "invalid_value_top_k": (validate.invalid_value_top_k, validate_sql.INVALID_VALUE_TOP_K_SQL),
    "summarize_results": (validate.summarize_results, validate_sql.SUMMARIZE_RESULTS_SQL),
    "result_detail": (validate.result_detail, validate_sql.RESULT_DETAIL_SQL),
    "pivot_dataset": (publish.pivot_dataset, validate_sql.PIVOT_DATASET_SQL),
    "duplicate_records": (publish.duplicate_records, validate_sql.DUPLICATE_RECORDS_SQL),
    "resubmission_diff": (publish.resubmission_diff, validate_sql.RESUBMISSION_DIFF_SQL),
    "header_conformance": (locate.header_conformance, validate_sql.HEADER_CONFORMANCE_SQL),
    "infer_column_types": (publish.infer_column_types, validate_sql.INFER_COLUMN_TYPES_SQL),
    "read_cover_sheets": (register.read_cover_sheets, register_sql.READ_COVER_SHEETS_SQL),
    "submission_completeness": (register.submission_completeness, register_sql.SUBMISSION_COMPLETENESS_SQL),
    "picklist_drift": (register.picklist_drift, register_sql.PICKLIST_DRIFT_SQL),
    "normalize_dates": (cells.normalize_dates, cells_sql.NORMALIZE_DATES_SQL),
    "format_scientific": (cells.format_scientific, cells_sql.FORMAT_SCIENTIFIC_SQL),
    "cells_to_table": (cells.cells_to_table, cells_sql.CELLS_TO_TABLE_SQL),
    "build_picklists": (cells.build_picklists, cells_sql.BUILD_PICKLISTS_SQL),
    "fill_merged_cells": (cells.fill_merged_cells, cells_sql.FILL_MERGED_CELLS_SQL),
    "return_scorecard": (register.return_scorecard, register_sql.RETURN_SCORECARD_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_job_matches_sql(spark, request, folder, name):
    base = request.getfixturevalue(folder)
    job, sql = CASES[name]
    assert_same(job(spark, base), duck(base), sql)

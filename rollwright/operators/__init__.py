"""Reusable DataFrame operators: versions, picks, lookups, reshaping and re-runnable loads."""

from rollwright.operators.core import (
    add_column_if_missing,
    align_columns,
    any_flag,
    assign_keys,
    changed_rows,
    continue_sequence,
    delete_where,
    diff_keys,
    explode_json,
    filter_by_scalar,
    filter_pattern,
    first_per_group,
    flag_first,
    insert_ignore,
    insert_missing,
    join_asof,
    join_normalized,
    latest_version,
    lookup_aggregate,
    lookup_best,
    lookup_prior_year,
    nest_children,
    ordered_list,
    preview_changes,
    rank_with_count,
    representative_row,
    sort_report,
    stitch,
    template_names,
    union_distinct,
    union_tagged,
    group_rows,
    unpivot_groups,
    update_from,
    update_where,
)

__all__ = [
    "add_column_if_missing",
    "align_columns",
    "any_flag",
    "assign_keys",
    "changed_rows",
    "continue_sequence",
    "delete_where",
    "diff_keys",
    "explode_json",
    "filter_by_scalar",
    "filter_pattern",
    "first_per_group",
    "flag_first",
    "insert_ignore",
    "insert_missing",
    "join_asof",
    "join_normalized",
    "latest_version",
    "lookup_aggregate",
    "lookup_best",
    "lookup_prior_year",
    "nest_children",
    "ordered_list",
    "preview_changes",
    "rank_with_count",
    "representative_row",
    "sort_report",
    "stitch",
    "template_names",
    "union_distinct",
    "union_tagged",
    "group_rows",
    "unpivot_groups",
    "update_from",
    "update_where",
]

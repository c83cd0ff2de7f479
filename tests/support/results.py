"""Validate any job's result against an independent test oracle."""

import inspect
import json

from recordloom.jobs import discover_jobs, load_equivalent_sql
from tests.models import MODELS
from tests.models.laws import PROPERTY_CHECKS
from tests.support.tables import assert_same_rows, run_sql, collect_tuples

TABLE_JOBS = {
    name: job
    for name, job in discover_jobs().items()
    if "data_dir" in inspect.signature(job).parameters
}
ORDERED_STREAMING_JOBS = [
    name
    for name, job in TABLE_JOBS.items()
    if "batches" in inspect.signature(job).parameters and name != "run_order_flow"
]


def assert_job_result(job_name, result_df, data_dir):
    """Check a job's result against its equivalent SQL, falling back to its reference model, then property checks."""
    if sql := load_equivalent_sql(TABLE_JOBS[job_name]):
        expected = run_sql(sql, data_dir)
        assert result_df.columns == expected.column_names
        assert_same_rows(collect_tuples(result_df), expected.to_pylist())
    elif job_name in MODELS:
        assert_same_rows(
            *(
                _normalize_rows(rows, result_df.columns)
                for rows in (collect_tuples(result_df), MODELS[job_name](data_dir))
            )
        )
    else:
        PROPERTY_CHECKS[job_name](collect_tuples(result_df), data_dir)


def _normalize_rows(rows, columns):
    def normalize_value(column, value):
        return (
            json.dumps(json.loads(value), sort_keys=True)
            if column == "json_value" and value
            else value
        )

    return [
        [normalize_value(*cell) for cell in zip(columns, row, strict=True)]
        for row in rows
    ]

"""Discover the jobs that run over a data folder and load their reference SQL.

A job is any public function with the signature ``(spark, data_dir)``. If its result can be specified exactly,
``sql/<job>.sql`` in its package holds the equivalent DuckDB query, which the tests compare the job against.
"""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

_JOB_PACKAGES = ("plans", "streaming", "audits", "analytics")
# Relations in operators/sql available to reference queries. Each depends only on those listed before it.
_SHARED_RELATIONS = (
    "topic_texts",
    "topic_payloads",
    "topic_events",
    "message_faults",
    "export_fields",
    "export_records",
    "loaded_records",
    "source_as_warehouse",
    "source_json",
    "source_after_changes",
    "source_delivery",
    "row_versions",
    "group_positions",
)


def jobs() -> dict[str, Job]:
    """Return all jobs that run over a data folder, keyed by name."""
    jobs_by_name = {}
    for package_name in _JOB_PACKAGES:
        package = importlib.import_module(f"eventferry.{package_name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            members = inspect.getmembers(
                importlib.import_module(module_info.name), _is_job
            )
            jobs_by_name |= {
                name: job for name, job in members if job.__module__ == module_info.name
            }
    return jobs_by_name


def _is_job(member: object) -> bool:
    is_public_function = inspect.isfunction(member) and not member.__name__.startswith(
        "_"
    )
    return is_public_function and list(inspect.signature(member).parameters) == [
        "spark",
        "data_dir",
    ]


def get_reference_sql(job: Job) -> str | None:
    """Return the SQL equivalent of ``job`` over the data folder's tables, or None if it has none."""
    sql_file = files(job.__module__.rpartition(".")[0]) / "sql" / f"{job.__name__}.sql"
    return (
        with_shared_relations(sql_file.read_text(encoding="utf-8"))
        if sql_file.is_file()
        else None
    )


def with_shared_relations(sql: str) -> str:
    """Make a query self-contained by prepending CTEs for the shared relations it references."""
    ctes: list[str] = []
    for name in reversed(_SHARED_RELATIONS):
        if any(re.search(rf"\b{name}\b", text) for text in (sql, *ctes)):
            body = (files("eventferry.operators") / "sql" / f"{name}.sql").read_text(
                encoding="utf-8"
            )
            ctes.insert(0, f"{name} AS (\n{body})")
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{sql})" if ctes else sql

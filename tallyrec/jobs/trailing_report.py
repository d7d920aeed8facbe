"""The trailing-sum report: each usage report with the sum of it and the few before it for its product code."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyrec.jobs.loads import write_parquet_dir
from tallyrec.operators.windows import add_trailing_sum, add_window_overlap
from tallyrec.sources.lines import select_valid_records, parse_duration_lines, rejected
from tallyrec.sources.tables import run_sql

_TRAILING_SUM_SQL = """
SELECT * EXCEPT (segment, lead_in)
FROM (
    SELECT *, sum(duration) OVER (
        PARTITION BY pcode, segment ORDER BY lead_in DESC, {order}
        ROWS BETWEEN {preceding:d} PRECEDING AND CURRENT ROW
    ) AS sum_duration
    FROM {view}
)
WHERE NOT lead_in
"""


def trailing_sum_in_sql(
    reports: DataFrame,
    view: str,
    order: Sequence[str] = ("event_date", "duration"),
    preceding: int = 3,
) -> DataFrame:
    """Offer ``reports`` as the SQL view ``view``, and add ``sum_duration`` through SQL text.

    The query reads a second view, ``<view>_segments``, in which a very large code is cut into segments, so that the
    SQL window is spread over the cluster just as ``trailing_sum`` is.
    """
    segments = f"{view}_segments"
    text = _TRAILING_SUM_SQL.format(
        view=segments, order=", ".join(order), preceding=preceding
    )
    views = {
        view: reports,
        segments: add_window_overlap(reports, "pcode", order, preceding),
    }
    return run_sql(reports.sparkSession, text, **views)


def publish_trailing_report(
    lines: DataFrame, output: str, view: str = "duration_reports", preceding: int = 3
) -> DataFrame:
    """Parse duration lines, offer them as the SQL view ``view``, and write and return the report.

    The report goes to ``<output>/report`` and unreadable lines to ``<output>/rejected``.
    """
    parsed = parse_duration_lines(lines)
    write_parquet_dir(rejected(parsed), f"{output}/rejected")
    reports = select_valid_records(parsed).drop("event_day")
    reports.createOrReplaceTempView(view)
    order = ["event_date", "duration", "line_id"]
    report = add_trailing_sum(
        reports, "pcode", order, "duration", "sum_duration", preceding
    )
    return write_parquet_dir(report, f"{output}/report")

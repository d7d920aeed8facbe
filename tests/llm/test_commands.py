"""CLI tests. The email address and texts in this file are synthetic."""

import pyarrow.parquet as pq
import pytest

from tallyrec.llm.cli import main
from tests.llm.support import DOCUMENTS_SCHEMA, PAGES_SCHEMA, generate_text
from tests.support import make_arrow_table, assert_rows

LONG = generate_text(1, 60)
ITEM = generate_text(2, 12)
TEXTS = [LONG, LONG, "mail ann@example.org\nfooter", f"{ITEM}\nfooter"]
HTML = f"<nav>menu</nav><p>{LONG}</p>"


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that resolves ``@name`` arguments to temporary paths and reads ``@out`` as a DataFrame."""
    pq.write_table(
        make_arrow_table(enumerate(TEXTS), DOCUMENTS_SCHEMA), tmp_path / "documents"
    )
    pq.write_table(
        make_arrow_table(
            [(n, f"http://a.example/{n}", HTML) for n in (1, 2)], PAGES_SCHEMA
        ),
        tmp_path / "pages",
    )
    pq.write_table(
        make_arrow_table([(0, ITEM)], "item_id bigint, text string"),
        tmp_path / "benchmark",
    )

    def run_commands(*commands: str):
        for command in commands:
            main([arg.replace("@", f"{tmp_path}/") for arg in command.split()], spark)
        return spark.read.parquet(f"{tmp_path}/out")

    return run_commands


@pytest.mark.parametrize(
    ("line", "condition", "expected"),
    [
        ("redact", "text = 'mail [EMAIL]\nfooter'", [2]),
        ("shard --shards 2", "shard < 2 AND slot < 4", [0, 1, 2, 3]),
        ("tokenize", "n_tokens > 60", [0, 1]),
        (
            "drop-shared-lines --min-documents 2 --keep-first",
            "text = '' OR text LIKE '%footer'",
            [1, 2],
        ),
        ("drop-near-duplicates", "true", [0, 2, 3]),
        ("filter-quality --trusted @documents", "true", [0, 1]),
        ("score --depth 2", "bits_per_byte < 8", [0, 1, 2, 3]),
        ("decontaminate --benchmark @benchmark", "true", [0, 1, 2]),
    ],
)
def test_document_commands_write_expected_rows(run, line, condition, expected):
    assert_rows(
        run(f"{line} @documents @out").filter(condition).select("doc_id"),
        [(doc_id,) for doc_id in expected],
    )


def test_extract_writes_article_text(run):
    assert_rows(
        run("extract @pages @out").select("page_id", "text"), [(1, LONG), (2, LONG)]
    )


def test_archive_round_trip(run):
    records = run("archive @pages @archives", "unarchive @archives @out")
    assert_rows(
        records.select("page_id", "payload", "refers_to"),
        [(1, HTML.encode(), None), (2, None, 1)],
    )

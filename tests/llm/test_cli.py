"""Smoke tests that each CLI command reads its input and options and writes a result."""

import pyarrow.parquet as pq
import pytest

from spokewise.llm.cli import main
from spokewise.llm.warc import read_warc
from tests.llm.samples import prose, text
from tests.support import arrow_table

# A single synthetic table with the columns required by every input type.
SCHEMA = "doc_id long, page_id long, url string, html string, text string, source string, weight double, quality int"
TEXTS = [text(prose(1, 60)), text(prose(1, 60)), "short"]
ROWS = [
    (n, n, f"http://site{n}.test/", f"<p>{content}", content, "web", 1.0, n % 2)
    for n, content in enumerate(TEXTS)
]


@pytest.mark.parametrize(
    ("command", "count"),
    [
        ("filter-urls --allow site0.test/** --block *.test/**", 1),
        ("extract-text --labelled {table}", 3),
        ("filter-quality --policy base", 2),
        ("score-quality --labels {table}", 3),
        ("fingerprint", 3),
        ("drop-copies --max-distance 0", 2),
        ("cut-passages --min-words 60", 2),
        ("mix --weights {table} --budget-share 3 --max-epochs 3", 9),
        ("pack --capacity 1000", 1),
    ],
)
def test_table_commands(spark, tmp_path, command, count):
    input_path = str(tmp_path / "input.parquet")
    output_path = str(tmp_path / "output")
    pq.write_table(arrow_table(ROWS, SCHEMA), input_path)
    main([*command.format(table=input_path).split(), input_path, output_path])
    assert spark.read.parquet(output_path).count() == count


def test_derive_writes_readable_warc_files(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(
        b"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\n<p>hi\r\n\r\n"
    )
    main(["derive", str(tmp_path / "a.warc"), str(tmp_path / "derived")])
    assert (
        read_warc(spark, str(tmp_path / "derived")).where("number = 1").first().block
        == b"hi"
    )

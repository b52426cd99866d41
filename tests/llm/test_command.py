"""Tests for the corpus jobs CLI."""

import pytest
from pyspark.errors import AnalysisException

from screentally.llm import queries
from screentally.llm.__main__ import JOBS, main


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(job.__name__ in help_text for job in JOBS)


def test_job_writes_full_result_and_does_not_overwrite(spark, small_data, tmp_path):
    arguments = ["chunk_fingerprints", small_data, str(tmp_path / "out")]
    main(arguments)
    with pytest.raises(AnalysisException, match="already exists"):
        main(arguments)
    written_rows = spark.read.parquet(arguments[-1]).collect()
    assert sorted(written_rows) == sorted(
        queries.chunk_fingerprints(spark, small_data).collect()
    )
    assert len(written_rows) == queries.read_table(spark, small_data).count()

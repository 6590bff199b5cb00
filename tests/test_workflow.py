"""An interrupted workflow resumes without rerunning completed stages."""

from dataclasses import replace
from datetime import date

import pytest

from shelfcast.config import DashboardConfig
from shelfcast.plans import workflow
from shelfcast.queries.uploads import RUN_ALL_STAGES_SQL
from shelfcast.sources.tables import read_table
from tests.support import SMALL_CONFIG, SimulatedCrash, assert_same_rows, run_sql


def test_workflow_reruns_only_incomplete_or_stale_stages(
    spark, awkward_dir, tmp_path, monkeypatch
):
    upload_lines_df = read_table(spark, awkward_dir, "upload_lines")
    expected = run_sql(RUN_ALL_STAGES_SQL, awkward_dir)

    def run_and_get_written_dirs(config):
        files_before = set(tmp_path.rglob("part-*"))
        assert_same_rows(
            workflow.Workflow(spark, str(tmp_path), config).run(upload_lines_df),
            expected,
        )
        return {
            path.relative_to(tmp_path).parts[0]
            for path in set(tmp_path.rglob("part-*")) - files_before
        }

    def write_partial_output_and_crash(facts_df, output_dir, *_):
        facts_df.select("date").write.csv(output_dir)
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(workflow, "store_forecast", write_partial_output_and_crash)
        run_and_get_written_dirs(SMALL_CONFIG)

    assert run_and_get_written_dirs(SMALL_CONFIG) == {"predictions", "dashboards"}
    assert run_and_get_written_dirs(SMALL_CONFIG) == set()
    (tmp_path / "processed" / "features" / "_SUCCESS").unlink()
    assert run_and_get_written_dirs(SMALL_CONFIG) == {"processed"}
    assert run_and_get_written_dirs(
        replace(SMALL_CONFIG, dashboard=DashboardConfig(day=date(2024, 1, 2)))
    ) == {"dashboards"}

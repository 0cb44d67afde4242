"""The end-to-end run resumes from completed stages and never replaces files."""

from __future__ import annotations

import os
import uuid

from mrpark.plans import model
from mrpark.sources.tables import TABLE_SCHEMAS
from mrpark.sources.workspace import stable_dir


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def test_rerun_skips_completed_stages_and_keeps_stopped_attempts(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    key = f"resume-test-{uuid.uuid4().hex}"
    root = _local(stable_dir(spark, "run_all_stages", f"{key}-{model.inputs_state(spark, base)}"))
    # A scoring attempt stopped part-way: files but no success marker.
    stopped = os.path.join(root, "scores", "stopped", "person_scores")
    os.makedirs(stopped)
    with open(os.path.join(stopped, "part-00000.csv"), "w") as f:
        f.write("lalvoterid,p_voted_b,p_voted_b_corrected\nmade-up-id,0.5,0.5\n")

    first = sorted(model.run_all_stages(spark, base, run_key=key).collect())
    attempts = {stage: sorted(os.listdir(os.path.join(root, stage))) for stage in ("model", "scores", "report")}
    assert os.path.exists(os.path.join(stopped, "part-00000.csv"))
    assert len(attempts["model"]) == 1 and len(attempts["report"]) == 1
    assert "stopped" in attempts["scores"] and len(attempts["scores"]) == 2

    second = sorted(model.run_all_stages(spark, base, run_key=key).collect())
    assert second == first
    assert attempts == {
        stage: sorted(os.listdir(os.path.join(root, stage))) for stage in ("model", "scores", "report")
    }


def test_changed_inputs_start_a_new_run(spark, tmp_path):
    base = str(tmp_path / "tables")
    for name in TABLE_SCHEMAS:
        spark.createDataFrame([], TABLE_SCHEMAS[name]).write.parquet(f"{base}/{name}.parquet")
    before = model.inputs_state(spark, base)
    assert model.inputs_state(spark, base) == before
    spark.createDataFrame([("AA", "99")], TABLE_SCHEMAS["state_codes"]).write.mode("append").parquet(
        f"{base}/state_codes.parquet"
    )
    assert model.inputs_state(spark, base) != before

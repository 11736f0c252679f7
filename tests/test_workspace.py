"""Where jobs write: configured folders are used, and every run gets a new one."""

from __future__ import annotations

from farebox.sources.workspace import OUTPUT_DIR_KEY, output_folder, output_root, shared_dir


def test_configured_folders_are_used(spark, tmp_path):
    configured = spark.conf.get("spark.checkpoint.dir", None)
    assert shared_dir(spark) == (configured or spark.sparkContext.getCheckpointDir())
    before = spark.conf.get(OUTPUT_DIR_KEY)
    spark.conf.set(OUTPUT_DIR_KEY, str(tmp_path / "reports"))
    try:
        assert output_root(spark) == str(tmp_path / "reports")
        first, second = output_folder(spark, "job"), output_folder(spark, "job")
        assert first != second and first.startswith(str(tmp_path / "reports") + "/job/")
    finally:
        spark.conf.set(OUTPUT_DIR_KEY, before)

"""Test the CLI on a synthetic page."""

from wakeline.llm.cli import main
from wakeline.sources.tables import read_published, create_small_dataframe


def test_job_rerun_is_idempotent(spark, tmp_path):
    pages = create_small_dataframe(
        spark,
        [(1, None, "<title>A</title><p>b")],
        "page_id bigint, url string, html string",
    )
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    for _ in range(2):
        main(["render_pages", str(tmp_path), f"{tmp_path}/out"])
    assert read_published(spark, f"{tmp_path}/out/render_pages").collect() == [
        (1, None, "A", "b")
    ]

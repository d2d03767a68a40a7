from tillhouse.llm import __main__ as command_line


def test_job_writes_output(spark, sample_data, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "get_session", lambda: spark)
    command_line.main(["page_main_text", sample_data, "--output", f"{tmp_path}/texts"])
    pages_df = spark.read.parquet(f"{sample_data}/pages.parquet")
    assert (
        spark.read.parquet(f"{tmp_path}/texts").filter("n_chars > 0").count()
        == pages_df.count()
    )

"""The batch job and the query functions of (spark, data_dir), with reference SQL for tests."""

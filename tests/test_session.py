from vacanteflow import session


def test_shared_dir_comes_from_the_session(spark):
    base = session.shared_dir(spark)
    assert base == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    a, b = session.scratch_path(spark, "x"), session.scratch_path(spark, "x")
    assert a != b and a.startswith(base + "/vacanteflow/x-")


def test_configure_sets_duplicate_key_handling(spark):
    session.configure(spark)
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "true"

import pytest
from pyspark.errors import PySparkException

from floortally.llm.__main__ import main


def test_mix_command_applies_recipe(spark, sample, tmp_path):
    recipe = '{"language_weights": {"en": 0, "fr": 0, "es": 0}, "max_epochs": 1}'
    main(
        ["mix", "--source", sample, "--output", f"{tmp_path}/mixed", "--recipe", recipe]
    )
    german_docs = spark.read.parquet(f"{sample}/documents.parquet").filter(
        "lang = 'de'"
    )
    assert sorted(
        spark.read.parquet(f"{tmp_path}/mixed").select(german_docs.columns).collect()
    ) == sorted(german_docs.collect())


def test_surrogates_command_requires_secret(spark, sample, tmp_path):
    with pytest.raises(PySparkException, match="surrogate.secret"):
        main(["surrogates", "--source", sample, "--output", f"{tmp_path}/replaced"])

"""Save and load fitted models as Parquet for reuse in later jobs. Output folders must not already exist."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Row, SparkSession

from floortally.llm.katz import KatzModel, PartitionLayout, NgramTable
from floortally.llm.network import MLPClassifier
from floortally.llm.parcels import ShuffleRouter
from floortally.llm.quality import QualityModel
from floortally.llm.vocabulary import Vocabulary

_FREQUENT_FIELDS = ("frequent_keys", "frequent_counts", "frequent_totals")
_LAYER_PARAM_NAMES = (
    "hidden_weights",
    "hidden_biases",
    "output_weights",
    "output_bias",
)


def save_katz(model: KatzModel, folder: str) -> None:
    """Write the vocabulary, plus the pages and metadata arrays of each n-gram order."""
    vocabulary = model.vocabulary
    spark = model.vocabulary.pages.sparkSession
    vocabulary.pages.write.parquet(f"{folder}/vocabulary")
    for order, table in enumerate(model.tables, 1):
        table.pages.write.parquet(f"{folder}/{order}-grams")
        metadata = {
            "crowded": table.layout.crowded.value,
            "of_crowds": table.of_crowds.value,
        }
        metadata |= {"discounts": table.discounts} | dict(
            zip(_FREQUENT_FIELDS, table.frequent.value)
        )
        _save_arrays(spark, f"{folder}/{order}-lists", metadata)
    sizes = {
        "tables": np.array([len(model.tables), model.tables[0].layout.route.parts]),
        "vocabulary": np.array(
            [
                vocabulary.parts,
                vocabulary.n_words,
                vocabulary.train_tokens,
                vocabulary.train_documents,
            ]
        ),
    }
    # Written last as a commit marker, so a partially saved model cannot be loaded.
    _save_arrays(spark, f"{folder}/sizes", sizes)


def load_katz(spark: SparkSession, folder: str) -> KatzModel:
    sizes = _load_arrays(spark, f"{folder}/sizes")
    broadcast = spark.sparkContext.broadcast
    (max_order, n_partitions), tables = sizes["tables"].tolist(), []
    for order in range(1, max_order + 1):
        pages, metadata = spark.read.parquet(f"{folder}/{order}-grams"), _load_arrays(
            spark, f"{folder}/{order}-lists"
        )
        layout = PartitionLayout(
            ShuffleRouter(n_partitions), broadcast(metadata["crowded"])
        )
        frequent = [metadata[name] for name in _FREQUENT_FIELDS]
        tables.append(
            NgramTable(
                pages,
                layout,
                metadata["discounts"],
                broadcast(metadata["of_crowds"]),
                broadcast(frequent),
            )
        )
    return KatzModel(
        tables,
        Vocabulary(
            spark.read.parquet(f"{folder}/vocabulary"), *sizes["vocabulary"].tolist()
        ),
    )


def save_quality(spark: SparkSession, model: QualityModel, folder: str) -> None:
    network = model.network
    scaling_params = {
        "centre": network.centre,
        "spread": network.spread,
        "temperature": np.array([network.temperature]),
    }
    _save_arrays(
        spark,
        folder,
        {"vectors": model.vectors.value}
        | scaling_params
        | dict(zip(_LAYER_PARAM_NAMES, network.weights)),
    )


def load_quality(spark: SparkSession, folder: str) -> QualityModel:
    arrays = _load_arrays(spark, folder)
    network = MLPClassifier(
        arrays["centre"],
        arrays["spread"],
        [arrays[name] for name in _LAYER_PARAM_NAMES],
        arrays["temperature"].item(),
    )
    return QualityModel(spark.sparkContext.broadcast(arrays["vectors"]), network)


def _save_arrays(spark: SparkSession, path: str, arrays: dict[str, np.ndarray]) -> None:
    rows = [
        {
            "name": name,
            "dtype": array.dtype.str,
            "shape": array.shape,
            "data": array.tobytes(),
        }
        for name, array in arrays.items()
    ]
    spark.createDataFrame(pa.Table.from_pylist(rows)).coalesce(1).write.parquet(path)


def _load_arrays(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    def deserialize_array(row: Row) -> np.ndarray:
        return np.frombuffer(row.data, row.dtype).reshape(row.shape)

    return {
        row.name: deserialize_array(row) for row in spark.read.parquet(path).collect()
    }

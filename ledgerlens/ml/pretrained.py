"""Batch inference on reviews with a pretrained language model. The caller supplies the model; none is bundled."""

import posixpath
from base64 import b64decode
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, length, lit, pandas_udf, sha2

from ledgerlens.operators.joins import join_table
from ledgerlens.schema import require_columns
from ledgerlens.session import shuffle_partitions
from ledgerlens.sources.outputs import resolve
from ledgerlens.sources.scratch import materialize

MAX_TOKENS = 512
BATCH_SIZE = 32
MAX_MODEL_BYTES = 1 << 30
MODEL_COLUMNS = ("model_name", "max_tokens", "tokenizer_json", "network_base64")

Predictor = Callable[[list[str]], Sequence[float]]


@dataclass(frozen=True)
class BatchedTextModel:
    """A sentiment model that runs in Python on the executors, once per distinct text.

    Inference costs far more than a shuffle, and short reviews are often duplicates. ``load`` is called once per
    task and returns a function that maps a batch of texts to positive-sentiment probabilities.
    """

    name: str
    load: Callable[[], Predictor]
    batch_size: int = BATCH_SIZE

    def classify(self, reviews: DataFrame) -> DataFrame:
        """Add ``model_label`` and ``sentiment_score``. Null text is treated as an empty string."""
        load, batch_size = self.load, self.batch_size

        @pandas_udf("double")
        def predict_positive_proba(chunks: Iterator[pd.Series]) -> Iterator[pd.Series]:
            predict = load()
            for chunk in chunks:
                batches = (
                    chunk[start : start + batch_size].tolist()
                    for start in range(0, len(chunk), batch_size)
                )
                yield pd.Series(np.concatenate([predict(texts) for texts in batches]))

        prediction_cols = {
            "model_label": expr("if(_praise >= 0.5, 'POSITIVE', 'NEGATIVE')"),
            "sentiment_score": expr("greatest(_praise, 1 - _praise)"),
        }
        keyed_df = reviews.withColumn("_text", coalesce("review_text", lit("")))
        # An explicit partition count keeps inference parallel; sorting by length reduces padding within a batch.
        texts_df = (
            keyed_df.select("_text")
            .distinct()
            .repartition(shuffle_partitions(reviews.sparkSession))
        )
        scores_df = texts_df.sortWithinPartitions(length("_text")).select(
            sha2("_text", 256).alias("_digest"),
            predict_positive_proba("_text").alias("_praise"),
        )
        joined_df = join_table(
            keyed_df.withColumn("_digest", sha2("_text", 256)),
            materialize(scores_df),
            ["_digest"],
        )
        return (
            joined_df.select(*reviews.columns, "_praise")
            .withColumns(prediction_cols)
            .drop("_praise")
        )


def load_onnx_model(
    spark: SparkSession, path: str, max_tokens: int = MAX_TOKENS
) -> BatchedTextModel:
    """Load an ONNX binary sequence classifier and the ``tokenizer.json`` in the same directory.

    The model's first output must be the negative and positive logits. Texts are truncated to ``max_tokens``, the
    model's maximum sequence length. Requires ``onnxruntime`` and ``tokenizers`` on the executors.
    """
    tokenizer_bytes = _read_model_file(
        spark, posixpath.join(posixpath.dirname(path), "tokenizer.json")
    )
    return _build_onnx_model(
        spark,
        posixpath.basename(path),
        _read_model_file(spark, path),
        tokenizer_bytes.decode(),
        max_tokens,
    )


def load_stored_model(models_df: DataFrame) -> BatchedTextModel:
    """Load the first model by ``model_name`` that is small enough to broadcast. See ``load_onnx_model``."""
    require_columns(models_df, MODEL_COLUMNS, "language model")
    broadcastable_df = models_df.where(
        length("network_base64") + length("tokenizer_json") <= MAX_MODEL_BYTES
    )
    if (row := broadcastable_df.orderBy("model_name").first()) is None:
        raise ValueError(
            "The language model table has no model that is small enough to broadcast."
        )
    onnx_bytes = b64decode(row.network_base64)
    return _build_onnx_model(
        models_df.sparkSession,
        row.model_name,
        onnx_bytes,
        row.tokenizer_json,
        row.max_tokens,
    )


def _build_onnx_model(
    spark: SparkSession,
    name: str,
    onnx_bytes: bytes,
    tokenizer_json: str,
    max_tokens: int,
) -> BatchedTextModel:
    model_files = spark.sparkContext.broadcast((onnx_bytes, tokenizer_json))

    def load() -> Predictor:
        import onnxruntime
        from tokenizers import Tokenizer

        model_bytes, tokenizer_config = model_files.value
        tokenizer = Tokenizer.from_str(tokenizer_config)
        tokenizer.enable_truncation(max_tokens)
        tokenizer.enable_padding(pad_id=(tokenizer.padding or {}).get("pad_id", 0))
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        session = onnxruntime.InferenceSession(model_bytes, options)
        encoding_attrs = {
            "input_ids": "ids",
            "attention_mask": "attention_mask",
            "token_type_ids": "type_ids",
        }

        def predict(texts: list[str]) -> np.ndarray:
            encodings = tokenizer.encode_batch(texts)
            inputs = {
                spec.name: np.array(
                    [
                        getattr(encoding, encoding_attrs[spec.name])
                        for encoding in encodings
                    ],
                    dtype=np.int64,
                )
                for spec in session.get_inputs()
            }
            logits = session.run(None, inputs)[0].astype(float)
            return (1 + np.tanh((logits[:, 1] - logits[:, 0]) / 2)) / 2

        return predict

    return BatchedTextModel(name, load)


def _read_model_file(spark: SparkSession, path: str) -> bytes:
    file_df = (
        spark.read.format("binaryFile")
        .load(resolve(spark, path))
        .where(col("length") <= MAX_MODEL_BYTES)
    )
    if (row := file_df.first()) is None:
        raise ValueError(
            f"{path} is empty or too large to broadcast; load it in a BatchedTextModel instead."
        )
    return bytes(row.content)

"""Encode distinct texts with a user-supplied sentence embedding model."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from marketloom.functions.vectors import as_lists
from marketloom.operators.embeddings import Encoder, distinct_text_encoder

# Maps texts to an embedding matrix with one row per text.
SentenceModel = Callable[[Sequence[str]], np.ndarray]
# Runs on the executors, once per task, so the model itself is never serialised.
SentenceModelLoader = Callable[[], SentenceModel]

# Possible input names of an exported transformer, paired with the matching tokenizer `Encoding` attributes.
_TOKEN_INPUTS = (
    ("input_ids", "ids"),
    ("attention_mask", "attention_mask"),
    ("token_type_ids", "type_ids"),
)


def encode_texts(
    texts: DataFrame, load_model: SentenceModelLoader, batch_size: int = 256
) -> DataFrame:
    """Add a `vector` embedding column. Expects distinct, non-null `text`, which is passed to the model untruncated."""

    @arrow_udf("array<float>")
    def embed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = load_model()
        for batch in batches:
            chunks = (
                batch[start : start + batch_size].to_pylist()
                for start in range(0, len(batch), batch_size)
            )
            yield as_lists(
                np.concatenate(
                    [np.asarray(model(chunk), np.float32) for chunk in chunks]
                )
            )

    return texts.withColumn("vector", embed("text"))


def sentence_encoder(load_model: SentenceModelLoader) -> Encoder:
    """Build an encoder for line matching that runs the model once per distinct text."""
    return distinct_text_encoder(lambda texts: encode_texts(texts, load_model))


def onnx_model(model_dir: str, window: int = 256) -> SentenceModelLoader:
    """A transformer exported as `model.onnx` and `tokenizer.json`, in a folder on every executor.

    A text's vector is the mean of its token vectors. One that is longer than the model's `window`
    of tokens is encoded window by window, so nothing is cut off.
    """

    def load() -> SentenceModel:
        try:
            import onnxruntime
            from tokenizers import Tokenizer
        except ImportError as error:
            raise ImportError(
                "install onnxruntime and tokenizers on the executors to use this model"
            ) from error

        tokenizer = Tokenizer.from_file(f"{model_dir}/tokenizer.json")
        tokenizer.no_padding()
        tokenizer.no_truncation()
        max_text_tokens = window - tokenizer.num_special_tokens_to_add(False)
        options = onnxruntime.SessionOptions()
        # Use a single thread, since Spark already runs one task per core.
        options.intra_op_num_threads = 1
        session = onnxruntime.InferenceSession(f"{model_dir}/model.onnx", options)

        def split_into_windows(text: str) -> list:
            encoding = tokenizer.encode(text, add_special_tokens=False)
            encoding.truncate(max_text_tokens)
            return [
                tokenizer.post_process(chunk)
                for chunk in (encoding, *encoding.overflowing)
            ]

        def encode(texts: Sequence[str]) -> np.ndarray:
            text_indices, chunks = zip(
                *(
                    (i, chunk)
                    for i, text in enumerate(texts)
                    for chunk in split_into_windows(text)
                )
            )
            max_length = max(1, *map(len, chunks))
            for chunk in chunks:
                chunk.pad(max_length)
            inputs = {
                name: np.array([getattr(chunk, field) for chunk in chunks])
                for name, field in _TOKEN_INPUTS
            }
            token_vectors = session.run(
                None, {spec.name: inputs[spec.name] for spec in session.get_inputs()}
            )[0]
            mask = inputs["attention_mask"][:, :, None]
            text_starts = np.unique(text_indices, return_index=True)[1]
            sums, counts = (
                np.add.reduceat(x.sum(axis=1), text_starts)
                for x in (token_vectors * mask, mask)
            )
            return sums / np.maximum(counts, 1)

        return encode

    return load


def char_trigram_model(size: int = 128) -> SentenceModel:
    """Build a model from hashed character trigram counts, which needs no weights and tolerates misspellings."""

    def encode(texts: Sequence[str]) -> np.ndarray:
        padded = pc.binary_join_element_wise(
            " ", pc.utf8_lower(pa.array(texts, pa.string())), " ", ""
        )
        text_indices = np.repeat(
            np.arange(len(texts)), pc.binary_length(padded).to_numpy()
        )
        codes = np.frombuffer(padded.buffers()[2], np.uint8, len(text_indices)).astype(
            np.int64
        )
        codes[(codes < ord("a")) | ((codes > ord("z")) & (codes < 128))] = 0
        buckets = (
            (codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:]) * 2_654_435_761 >> 20
        ) % size
        flat_indices = (text_indices[1:-1] * size + buckets)[codes[1:-1] > 0]
        counts = np.bincount(flat_indices, minlength=len(texts) * size).reshape(
            -1, size
        )
        return counts / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1)

    return encode

"""Test ONNX sentence model inference using a stub model that only looks up token embeddings."""

import numpy as np
from tokenizers import Tokenizer, models, pre_tokenizers, processors

from marketloom.models.sentences import encode_texts, onnx_model
from tests.comparing import rows

VOCABULARY = {"[UNK]": 0, "[CLS]": 1, "cash": 2, "debt": 3}


def _encode_protobuf(*fields: tuple[int, int | str | bytes]) -> bytes:
    """Encode (field number, value) pairs as a protobuf message."""

    def encode_varint(value: int) -> bytes:
        return (
            bytes([value])
            if value < 128
            else bytes([value % 128 + 128]) + encode_varint(value // 128)
        )

    def encode_field(field_number: int, value: int | str | bytes) -> bytes:
        if isinstance(value, int):
            return encode_varint(field_number * 8) + encode_varint(value)
        payload = value.encode() if isinstance(value, str) else value
        return (
            encode_varint(field_number * 8 + 2) + encode_varint(len(payload)) + payload
        )

    return b"".join(encode_field(*field) for field in fields)


def _build_lookup_model(embeddings: np.ndarray) -> bytes:
    """Build a serialized ONNX model with a single Gather node."""
    float32, int64 = 1, 7

    def encode_value_info(name: str, element_type: int) -> bytes:
        return _encode_protobuf(
            (1, name), (2, _encode_protobuf((1, _encode_protobuf((1, element_type)))))
        )

    initializer = _encode_protobuf(
        *((1, dim) for dim in embeddings.shape),
        (2, float32),
        (8, "table"),
        (9, embeddings.tobytes())
    )
    node = _encode_protobuf(
        (1, "table"), (1, "input_ids"), (2, "hidden"), (4, "Gather")
    )
    graph = _encode_protobuf(
        (1, node),
        (2, "g"),
        (5, initializer),
        (11, encode_value_info("input_ids", int64)),
        (12, encode_value_info("hidden", float32)),
    )
    return _encode_protobuf((1, 8), (7, graph), (8, _encode_protobuf((2, 13))))


def test_token_embeddings_are_mean_pooled_across_all_windows(frame, tmp_path):
    tokenizer = Tokenizer(models.WordLevel(VOCABULARY, "[UNK]"))
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.post_processor = processors.TemplateProcessing(
        "[CLS] $A", special_tokens=[("[CLS]", 1)]
    )
    tokenizer.enable_truncation(2)
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    (tmp_path / "model.onnx").write_bytes(
        _build_lookup_model(np.eye(4, dtype=np.float32))
    )

    long_text = "cash " * 5 + "debt"
    texts_df = frame([("",), ("debt",), (long_text,)], "text string")
    assert rows(encode_texts(texts_df, onnx_model(str(tmp_path), window=4))) == [
        ("", [0, 1, 0, 0]),
        (long_text, [0, 2 / 8, 5 / 8, 1 / 8]),
        ("debt", [0, 0.5, 0, 0.5]),
    ]

"""A synthetic ONNX detector for tests: a single convolution with hard-coded weights.

It has the input and output layout of a real single-stage detector, and detects coloured squares on
a black grid.
"""

import numpy as np

CELL_SIZE = 2
# Active RGB channels for each class. Class 1 represents all classes that are not counted.
CLASS_COLOURS = {
    0: (1, 0, 0),
    1: (1, 1, 1),
    2: (0, 1, 0),
    3: (0, 0, 1),
    5: (1, 1, 0),
    7: (0, 1, 1),
}


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )


def _encode_message(*fields: tuple[int, int | str | bytes]) -> bytes:
    """Encode numbered integer, string and message fields in the Protocol Buffers wire format."""
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += _encode_varint(field_number << 3) + _encode_varint(value)
        else:
            data = value.encode() if isinstance(value, str) else value
            encoded += (
                _encode_varint(field_number << 3 | 2) + _encode_varint(len(data)) + data
            )
    return encoded


def _encode_tensor(name: str, values: np.ndarray) -> bytes:
    data_type, values = (
        (7, values) if values.dtype == np.int64 else (1, values.astype("<f4"))
    )
    return _encode_message(
        *[(1, n) for n in values.shape],
        (2, data_type),
        (8, name),
        (9, values.tobytes()),
    )


def _encode_value_info(name: str, *shape: int) -> bytes:
    dimensions = _encode_message(*[(1, _encode_message((1, n))) for n in shape])
    return _encode_message(
        (1, name), (2, _encode_message((1, _encode_message((1, 1), (2, dimensions)))))
    )


def _encode_node(
    op_type: str, inputs: list[str], output: str, *attributes: bytes
) -> bytes:
    io_fields = [*[(1, name) for name in inputs], (2, output)]
    return _encode_message(
        *io_fields, (4, op_type), *[(5, attribute) for attribute in attributes]
    )


def build_colour_model(cells: int) -> bytes:
    """Build a serialized ONNX model for images with a `cells` by `cells` grid of squares."""
    num_classes = max(CLASS_COLOURS) + 1
    weights = np.zeros((num_classes, 3, CELL_SIZE, CELL_SIZE))
    bias = np.full(num_classes, -10.0)
    for class_id, channel_mask in CLASS_COLOURS.items():
        weights[class_id] = (
            (np.array(channel_mask) * 2 - 1)[:, None, None] * 20 / CELL_SIZE**2
        )
        bias[class_id] = 20 * (0.5 - sum(channel_mask))
    row, column = np.divmod(np.arange(cells**2), cells)
    box_size = np.ones(cells**2)
    initializers = {
        "weights": weights,
        "bias": bias,
        "flat": np.array([1, num_classes, cells**2], np.int64),
        "boxes": np.stack([column + 0.5, row + 0.5, box_size, box_size])[None]
        * CELL_SIZE,
    }
    strides = _encode_message((1, "strides"), (8, CELL_SIZE), (8, CELL_SIZE), (20, 7))
    nodes = [
        _encode_node("Conv", ["images", "weights", "bias"], "logits", strides),
        _encode_node("Sigmoid", ["logits"], "grid"),
        _encode_node("Reshape", ["grid", "flat"], "scores"),
        _encode_node(
            "Concat",
            ["boxes", "scores"],
            "found",
            _encode_message((1, "axis"), (3, 1), (20, 2)),
        ),
    ]
    graph = _encode_message(
        *[(1, node) for node in nodes],
        (2, "colours"),
        *[(5, _encode_tensor(name, values)) for name, values in initializers.items()],
        (11, _encode_value_info("images", 1, 3, cells * CELL_SIZE, cells * CELL_SIZE)),
        (12, _encode_value_info("found", 1, 4 + num_classes, cells**2)),
    )
    return _encode_message((1, 8), (7, graph), (8, _encode_message((2, 13))))

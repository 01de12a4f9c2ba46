"""A neural object detector in ONNX format, run with ONNX Runtime."""

import os
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark import SparkFiles

from roadflow.detectors import Detector
from roadflow.detectors.pictures import load_image_codec, decode_image

# Maps pixels to the class id and bounding box (left, top, right, bottom) of each detected object.
Locator = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]

_PADDING_GREY = 114
_NMS_BLOCK_SIZE = 256


def _letterbox(pixels: np.ndarray, input_size: int) -> tuple[np.ndarray, float]:
    """Return the padded input tensor (image at top left) and the input-to-image scale factor."""
    height, width = pixels.shape[:2]
    scale = max(height, width) / input_size
    indices = (np.arange(input_size) * scale).astype(int)
    resized = pixels[indices[indices < height]][:, indices[indices < width]]
    padded = np.full((1, 3, input_size, input_size), _PADDING_GREY, np.float32)
    padded[0, :, : resized.shape[0], : resized.shape[1]] = resized.transpose(2, 0, 1)
    return padded / 255, scale


def _non_max_suppression(
    class_ids: np.ndarray, boxes: np.ndarray, iou_threshold: float
) -> np.ndarray:
    """Return the keep mask from per-class NMS. Boxes must be sorted by descending confidence."""
    areas = (boxes[:, 2:] - boxes[:, :2]).prod(axis=1)
    keep_mask = np.ones(len(class_ids), bool)
    indices = np.arange(len(class_ids))
    for start in range(0, len(indices), _NMS_BLOCK_SIZE):
        block = indices[start : start + _NMS_BLOCK_SIZE, None]
        top_left = np.maximum(boxes[block, :2], boxes[:, :2])
        intersection = (
            (np.minimum(boxes[block, 2:], boxes[:, 2:]) - top_left).clip(0).prod(axis=2)
        )
        overlaps = intersection > iou_threshold * (areas[block] + areas - intersection)
        suppresses = overlaps & (class_ids[block] == class_ids) & (block < indices)
        for row in np.flatnonzero(suppresses.any(axis=1)):
            if keep_mask[start + row]:
                keep_mask &= ~suppresses[row]
    return keep_mask


@dataclass(frozen=True)
class NeuralModel:
    """A single-stage object detector with a YOLO-style ONNX export layout.

    The input is a square RGB image scaled to [0, 1], with shape `[1, 3, side, side]`. The output
    has shape `[1, 4 + classes, boxes]`: box centre, box size and class scores. `path` is either a
    file present on every node or the name of one distributed with `spark-submit --files`. Loading
    fails if no JPEG/PNG codec is installed, unless `compressed_images` is False.
    """

    path: str
    min_confidence: float = 0.25
    max_overlap: float = 0.7
    default_side: int = 640
    compressed_images: bool = True

    def locator(self) -> Locator:
        """Load the model and return a locator for use within a single task."""
        path = self.path if os.path.exists(self.path) else SparkFiles.get(self.path)
        if not os.path.exists(path):
            raise FileNotFoundError(f"there is no model at {self.path}")
        if self.compressed_images:
            load_image_codec()
        import onnxruntime

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        session = onnxruntime.InferenceSession(
            path, options, providers=["CPUExecutionProvider"]
        )
        model_input = session.get_inputs()[0]
        input_size = (
            model_input.shape[-1]
            if isinstance(model_input.shape[-1], int)
            else self.default_side
        )

        def locate(pixels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            input_tensor, scale = _letterbox(pixels, input_size)
            predictions = session.run(None, {model_input.name: input_tensor})[0][0].T
            confidence = predictions[:, 4:].max(axis=1)
            order = np.argsort(-confidence, kind="stable")
            predictions = predictions[order[confidence[order] >= self.min_confidence]]
            centre = predictions[:, :2]
            half_size = predictions[:, 2:4] / 2
            boxes = np.hstack([centre - half_size, centre + half_size])
            class_ids = predictions[:, 4:].argmax(axis=1)
            keep_mask = _non_max_suppression(class_ids, boxes, self.max_overlap)
            return class_ids[keep_mask], boxes[keep_mask] * scale

        return locate

    def detector(self) -> Detector:
        """Load the model and return a detector. Pass this method to jobs as the factory."""
        locate = self.locator()

        def detect(content: bytes) -> list[int] | None:
            pixels = decode_image(content)
            return None if pixels is None else locate(pixels)[0].tolist()

        return detect

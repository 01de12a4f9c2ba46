"""Tests for image encoding, neural detector pre- and post-processing, and blurring."""

import sys
from types import SimpleNamespace

import numpy as np
import pytest

from roadflow.detectors.neural import NeuralModel
from roadflow.detectors.pictures import (
    decode_image,
    encode_in_original_format,
    pixelate_regions,
)
from roadflow.jobs.archive import archive_blurred_images, image_archive_table
from tests.colour_network import CELL_SIZE, CLASS_COLOURS, build_colour_model
from tests.samples import make_lake_df
from tests.support import assert_rows_equal

NOISE_PIXELS = np.random.default_rng(0).integers(0, 256, (40, 80, 3), np.uint8)
ENCODED_NOISE_IMAGE = encode_in_original_format(NOISE_PIXELS, b"")


def test_decode_round_trips_valid_images_and_rejects_corrupt_ones():
    assert (decode_image(ENCODED_NOISE_IMAGE) == NOISE_PIXELS).all()
    assert all(
        decode_image(c) is None
        for c in (ENCODED_NOISE_IMAGE[:-1], b"", b"P6 0 0 255\n", b"text")
    )


def test_encode_preserves_compressed_format():
    pytest.importorskip("PIL")
    encoded = encode_in_original_format(NOISE_PIXELS, b"\x89PNG")
    assert (
        encoded.startswith(b"\x89PNG") and (decode_image(encoded) == NOISE_PIXELS).all()
    )


def test_boxes_are_filtered_suppressed_and_rescaled(tmp_path, monkeypatch):
    # Stub ONNX Runtime with a fixed output. Each row holds a box's centre, size and two class scores.
    boxes = [
        [10, 5, 8, 8, 0.6, 0.0],
        [10, 5, 8, 9, 0.9, 0.1],
        [10, 5, 8, 8, 0.0, 0.5],
        [16, 5, 4, 4, 0.3, 0.0],
        [2, 2, 2, 2, 0.2, 0.1],
    ]
    captured_inputs = {}
    session = SimpleNamespace(
        get_inputs=lambda: [SimpleNamespace(name="images", shape=[1, 3, 20, 20])],
        run=lambda _, inputs: captured_inputs.update(inputs)
        or [np.array(boxes).T[None]],
    )
    runtime = SimpleNamespace(
        SessionOptions=SimpleNamespace, InferenceSession=lambda *args, **kwargs: session
    )
    monkeypatch.setitem(sys.modules, "onnxruntime", runtime)
    (tmp_path / "model.onnx").touch()
    model = NeuralModel(str(tmp_path / "model.onnx"), compressed_images=False)

    classes, corners = model.locator()(NOISE_PIXELS)
    assert classes.tolist() == model.detector()(ENCODED_NOISE_IMAGE) == [0, 1, 0]
    assert corners.tolist() == [[24, 2, 56, 38], [24, 4, 56, 36], [56, 12, 72, 28]]
    letterboxed = captured_inputs["images"][0].transpose(1, 2, 0) * 255
    np.testing.assert_allclose(letterboxed[:10], NOISE_PIXELS[::4, ::4], atol=1e-3)
    np.testing.assert_allclose(letterboxed[10:], 114, atol=1e-3)
    assert model.detector()(b"text") is None


def test_colour_model_detects_squares_with_real_onnx_runtime(tmp_path):
    pytest.importorskip("onnxruntime")
    (tmp_path / "model.onnx").write_bytes(build_colour_model(cells=2))
    squares = np.array(
        [[CLASS_COLOURS[2], (0, 0, 0)], [CLASS_COLOURS[7], CLASS_COLOURS[2]]], np.uint8
    )
    image = encode_in_original_format(
        255 * squares.repeat(CELL_SIZE, 0).repeat(CELL_SIZE, 1), b""
    )
    model = NeuralModel(str(tmp_path / "model.onnx"), compressed_images=False)
    assert sorted(model.detector()(image)) == [2, 2, 7]


def test_pixelation_changes_only_given_regions():
    result = pixelate_regions(
        NOISE_PIXELS, np.array([[-5.0, 8.2, 31.5, 99.0], [200.0, 0.0, 300.0, 9.0]])
    )
    assert (result[:8] == NOISE_PIXELS[:8]).all() and (
        result[:, 32:] == NOISE_PIXELS[:, 32:]
    ).all()
    assert len(np.unique(result[8:, :32].reshape(-1, 3), axis=0)) <= 16


def test_archive_is_idempotent_and_never_stores_unprocessed_images(spark, tmp_path):
    region = np.array([[0.0, 0.0, 16.0, 16.0]])

    def make_locator():
        return lambda pixels: (np.zeros(1), {40: region}[len(pixels)])

    images = {
        "face": ENCODED_NOISE_IMAGE,
        "torn": ENCODED_NOISE_IMAGE[:-1],
        "odd": encode_in_original_format(NOISE_PIXELS[:9], b""),
    }
    archive = image_archive_table(spark, str(tmp_path / "archive"))
    archive_blurred_images(make_lake_df(spark, **images), archive, make_locator)
    archive_blurred_images(
        make_lake_df(spark, **images, lost=None), archive, make_locator, tasks=2
    )
    assert_rows_equal(
        archive.read().select("s3_key", "content", "blurred_regions", "failure"),
        [
            (
                "face",
                encode_in_original_format(pixelate_regions(NOISE_PIXELS, region), b""),
                1,
                None,
            ),
            ("torn", None, None, "undecodable"),
            ("odd", None, None, "detector_error"),
            ("lost", None, None, "unreadable"),
        ],
    )

    archive_blurred_images(
        make_lake_df(spark, **images), archive, lambda: lambda pixels: ([], region[:0])
    )
    assert_rows_equal(
        archive.read().select("s3_key", "blurred_regions"),
        [("face", 1), ("torn", None), ("odd", 0), ("lost", None)],
    )

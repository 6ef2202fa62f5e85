import struct
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from modelyard.jobs import faces
from modelyard.operators.decomposition import principal_components, truncated_svd
from modelyard.plans.frames import small_table
from modelyard.plans.matrix import TallMatrix
from modelyard.sources import png
from tests.helpers import encode_png, read_rows


@pytest.fixture(scope="module")
def portraits(spark, tiny):
    """Return the sample greyscale pixel vectors in path order and the NumPy SVD of the centred matrix."""
    pixels = np.array(
        [row.pixels for row in sorted(faces.face_pixel_vectors(spark, tiny).collect())]
    )
    u, singular_values, vt = np.linalg.svd(
        pixels - pixels.mean(axis=0), full_matrices=False
    )
    signs = np.sign(vt[np.arange(len(vt)), np.abs(vt).argmax(axis=1)])
    return pixels, u * signs, singular_values, vt * signs[:, None]


def collect_column(df, name):
    return np.array([row[name] for row in sorted(df.collect())])


@settings(deadline=None, database=None)
@given(
    st.integers(1, 9),
    st.integers(1, 9),
    st.sampled_from([1, 3, 4]),
    st.lists(st.integers(0, 4), min_size=1),
)
def test_png_round_trip_with_any_row_filters(height, width, channels, filters):
    images = np.random.default_rng(height).integers(
        0, 256, (2, height, width, channels)
    )
    scanlines = [
        png.read_scanlines(encode_png(image, filters[::step]))
        for image, step in zip(images, (1, -1))
    ]
    assert (png.unfilter(np.stack(scanlines), channels) == images).all()
    assert (
        np.concatenate(
            list(png.read_bands(encode_png(images[0], filters), band_bytes=30))
        )
        == images[0]
    ).all()


def test_rejects_png_with_truncated_or_corrupt_pixel_data():
    # The file is deliberately corrupted for this test.
    content = encode_png(np.random.default_rng(0).integers(0, 256, (4, 4, 3)))
    crc_and_iend_bytes = 16
    corrupted = content[:70] + bytes([content[70] ^ 1]) + content[71:]
    for invalid_png in [
        corrupted,
        *(content[:length] for length in range(len(content) - crc_and_iend_bytes)),
    ]:
        with pytest.raises(ValueError):
            png.read_scanlines(invalid_png)


def test_greyscale_conversion_resizing_and_channel_sums(spark, tables):
    colour = np.array([[[255, 0, 0, 9], [255, 255, 255, 0]]])
    grey = np.arange(100).reshape(100, 1, 1)
    folder = tables(
        face_files=[
            ("a", encode_png(colour)),
            ("b", encode_png(grey)),
            ("c", b"text"),
            ("d", None),
        ]
    )
    assert sorted(faces.decode_face_images(spark, folder).collect()) == [
        ("a", True, 2, 1, 4, 510, 255, 255),
        ("b", True, 1, 100, 1, 4950, 4950, 4950),
        *[(path, False, *[None] * 6) for path in "cd"],
    ]
    assert sorted(faces.face_pixel_vectors(spark, folder).collect()) == [
        ("a", ([77] * 25 + [255] * 25) * 50),
        ("b", np.repeat(np.arange(1, 100, 2), 50).tolist()),
    ]


def test_directory_input_matches_table_input(spark, small, tmp_path):
    files = {
        row["path"]: row["content"]
        for row in read_rows(small, "face_files")
        if row["content"]
    }
    for path, content in files.items():
        file = tmp_path / "a b+c" / path.removeprefix("file:/")
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(content)
    inputs = {"face_files": str(tmp_path)}
    table_rows = [
        row
        for row in faces.decode_face_images(spark, small).collect()
        if row.path in files
    ]
    expected = [
        (row.path.replace("file:", f"file:{tmp_path}/a b+c"), *row[1:])
        for row in table_rows
    ]
    assert sorted(faces.decode_face_images(spark, inputs).collect()) == sorted(expected)
    assert sorted(
        collect_column(faces.list_face_files(spark, inputs), "n_bytes")
    ) == sorted(map(len, files.values()))


def test_other_formats_decode_from_directory_and_table_unless_truncated(
    spark, tables, tmp_path
):
    image_dir, jvm = tmp_path / "tree", spark._jvm
    image_dir.mkdir()
    (image_dir / "plain.png").write_bytes(
        encode_png(np.full((16, 16, 3), [200, 100, 50]))
    )
    (image_dir / "_deep.png").write_bytes(
        encode_png(np.full((16, 16, 2), [124, 0]), depth=16)
    )
    conversions = [
        ("plain.png", target) for target in ("lossy.jpg", "old.gif", "raw.bmp")
    ]
    for source, target in [*conversions, ("old.gif", "palette.png")]:
        image = jvm.javax.imageio.ImageIO.read(
            jvm.java.io.File(str(image_dir / source))
        )
        jvm.javax.imageio.ImageIO.write(
            image, target[-3:], jvm.java.io.File(str(image_dir / target))
        )
    # Deliberately truncated files. The second has an early end-of-image marker, mimicking an embedded thumbnail.
    truncated_jpeg = (image_dir / "lossy.jpg").read_bytes()[:-4]
    (image_dir / "cut.jpg").write_bytes(truncated_jpeg)
    (image_dir / "thumbnail.jpg").write_bytes(
        truncated_jpeg[:2] + b"\xff\xfe\x00\x04\xff\xd9" + truncated_jpeg[2:]
    )
    (image_dir / "cut.bmp").write_bytes((image_dir / "raw.bmp").read_bytes()[:-99])
    rows = [(file.name, file.read_bytes()) for file in image_dir.iterdir()]
    for inputs in ({"face_files": str(image_dir)}, tables(face_files=rows)):
        assert (
            faces.decode_face_images(spark, inputs).filter("NOT decoded").count() == 3
        )
        pixels = collect_column(faces.face_pixel_vectors(spark, inputs), "pixels")
        np.testing.assert_allclose(pixels, np.full((6, 2500), 124), atol=2)


def test_large_image_is_decoded_in_bands(spark, tables):
    side, compressor = 9500, zlib.compressobj(1)
    data = (
        b"".join(compressor.compress(b"\0" + b"\1\2\3" * side) for _ in range(side))
        + compressor.flush()
    )
    content = (
        png.FILE_SIGNATURE
        + struct.pack(">IIBBBBB4xI4s", side, side, 8, 2, 0, 0, 0, len(data), b"IDAT")
        + data
    )
    (row,) = faces.decode_face_images(
        spark, tables(face_files=[("huge", content)])
    ).collect()
    assert row == ("huge", True, side, side, 3, side**2, 2 * side**2, 3 * side**2)


def test_mean_centring(spark, tiny, portraits):
    pixels = portraits[0]
    np.testing.assert_allclose(
        collect_column(faces.mean_face(spark, tiny), "grey"), pixels.mean(axis=0)
    )
    np.testing.assert_allclose(
        collect_column(faces.face_vectors_centred(spark, tiny), "centred"),
        pixels - pixels.mean(axis=0),
    )


def test_eigenfaces_and_projections_match_numpy(spark, tiny, portraits):
    _, u, singular_values, vt = portraits
    np.testing.assert_allclose(
        collect_column(faces.eigenfaces(spark, tiny), "loading"),
        vt[:10].ravel(),
        atol=1e-10,
    )
    coordinates = collect_column(faces.face_projections(spark, tiny), "coordinate")
    np.testing.assert_allclose(
        coordinates, (u * singular_values)[:, :10].ravel(), atol=1e-7
    )


def test_svd_and_spectrum_match_numpy(spark, tiny, portraits):
    _, u, singular_values, _ = portraits
    rows = sorted(faces.face_svd(spark, tiny).collect())
    np.testing.assert_allclose(
        [row.left_entry for row in rows], u[:, :10].ravel(), atol=1e-10
    )
    np.testing.assert_allclose(
        [row.singular_value for row in rows[:10]], singular_values[:10]
    )
    significant = singular_values[singular_values > 1e-6 * singular_values[0]][:300]
    np.testing.assert_allclose(
        collect_column(faces.face_singular_spectrum(spark, tiny), "running_sum"),
        significant.cumsum(),
    )


def test_pca_matches_svd(spark, small):
    rows = faces.pca_svd_agreement(spark, small).collect()
    assert len(rows) > 300 and all(
        row.agrees and len(row.svd_abs) == 10 for row in rows
    )


@pytest.mark.parametrize("decompose", [principal_components, truncated_svd])
@pytest.mark.parametrize("values", [[10, 5, 1], [], np.linspace(2, 1, 150)])
def test_recovers_known_singular_values_without_spurious_components(
    spark, decompose, values
):
    rng = np.random.default_rng(0)
    u = np.linalg.qr(
        np.column_stack([np.ones(200), rng.normal(size=(200, len(values)))])
    )[0][:, 1:]
    v = np.linalg.qr(rng.normal(size=(160, 160)))[0][:, : len(values)]
    df = small_table(
        spark, [(row,) for row in (7 + u * values @ v.T).tolist()], "v array<double>"
    )
    result = decompose(TallMatrix.of(df, "v", 160), 5)
    np.testing.assert_allclose(result.singular_values, values[:5])
    np.testing.assert_allclose(np.abs(result.directions), np.abs(v[:, :5]), atol=1e-9)

"""Compute grayscale vectors, eigenfaces and singular values from a directory tree of face images.

Every decodable file is included; duplicate images are not removed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.columns import constant_array
from modelyard.functions.strings import local_path, path_segment
from modelyard.functions.vectors import (
    elementwise_product,
    max_diff_ignoring_sign,
    elementwise_abs,
)
from modelyard.operators.decomposition import (
    Components,
    column_means,
    principal_components,
    singular_values,
    truncated_svd,
)
from modelyard.operators.pixels import colour_totals, grey_vectors
from modelyard.plans.arrow import map_matrix
from modelyard.plans.frames import small_table, with_totals
from modelyard.plans.joins import lookup
from modelyard.plans.matrix import TallMatrix
from modelyard.plans.shared import materialize
from modelyard.sources.folders import list_files
from modelyard.sources.images import decode_images
from modelyard.sources.matrix_csv import export_array, read_array
from modelyard.sources.sinks import write_tables
from modelyard.sources.tables import TablePaths, raw_path, read_table

SIDE = 50
N_COMPONENTS = 10
SPECTRUM_LENGTH = 300
AGREEMENT_TOLERANCE = 1e-6


def list_face_files(spark: SparkSession, tables: TablePaths) -> DataFrame:
    """List non-empty files with their person, size and file counts. Files in a directory are not opened."""
    if folder := raw_path(tables, "face_files"):
        file_sizes = list_files(spark, folder)
    else:
        file_sizes = read_table(spark, tables, "face_files").withColumn(
            "length", F.octet_length("content").cast("bigint")
        )
    path = local_path(F.col("path"))
    files = materialize(
        file_sizes.filter(F.col("length") > 0).select(
            path.alias("local_path"),
            path_segment(path, 2).alias("person"),
            F.col("length").alias("n_bytes"),
        )
    )
    files_with_counts = lookup(
        files,
        files.groupBy("person").agg(F.count("*").alias("n_person_files")),
        "person",
    )
    return with_totals(
        files_with_counts.select(*files.columns, "n_person_files"),
        files.agg(F.count("*").alias("n_files")),
    )


def decode_face_images(spark: SparkSession, tables: TablePaths) -> DataFrame:
    """Return each file's decode status and, if it decodes, its dimensions and per-channel pixel sums."""
    images = colour_totals(read_table(spark, tables, "face_files")).withColumn(
        "decoded", F.col("problem").isNull()
    )
    return images.select(
        "path",
        "decoded",
        "width",
        "height",
        "channels",
        "red_sum",
        "green_sum",
        "blue_sum",
    )


def face_pixel_vectors(
    spark: SparkSession, tables: TablePaths, side: int = SIDE
) -> DataFrame:
    """Return each image as a row-major vector of ``side`` x ``side`` grayscale values from 0 to 255."""
    return map_matrix(
        _materialize_faces(spark, tables, side), "grey", lambda batch: batch, "pixels"
    )


def face_vectors_centred(
    spark: SparkSession, tables: TablePaths, side: int = SIDE
) -> DataFrame:
    """Subtract the mean face from each image's grayscale vector."""
    faces = _materialize_faces(spark, tables, side)
    mean, _ = column_means(_build_face_matrix(faces, side))
    return map_matrix(faces, "grey", lambda batch: batch - mean, "centred")


def mean_face(spark: SparkSession, tables: TablePaths, side: int = SIDE) -> DataFrame:
    """Compute the mean grayscale value of each pixel, which can be used to centre new images."""
    mean, n_faces = column_means(
        _build_face_matrix(_materialize_faces(spark, tables, side), side)
    )
    rows = (
        [
            (*divmod(pixel_idx, side), intensity)
            for pixel_idx, intensity in enumerate(mean)
        ]
        if n_faces
        else []
    )
    return small_table(spark, rows, "y int, x int, grey double")


def eigenfaces(
    spark: SparkSession, tables: TablePaths, k: int = N_COMPONENTS, side: int = SIDE
) -> DataFrame:
    """Return the top ``k`` principal components as images, with one ``loading`` per component and pixel."""
    return _components_to_pixels(
        spark,
        principal_components(
            _build_face_matrix(_materialize_faces(spark, tables, side), side), k
        ),
        side,
    )


def face_projections(
    spark: SparkSession,
    tables: TablePaths,
    k: int = N_COMPONENTS,
    model_folder: str | None = None,
    side: int = SIDE,
) -> DataFrame:
    """Project each image onto the top ``k`` principal components.

    If ``model_folder`` is set, load the mean face and components saved there by :func:`run` instead of fitting them.
    """
    faces = _materialize_faces(spark, tables, side)
    if model_folder:
        pca = _load_components(spark, model_folder).leading(k)
    else:
        pca = principal_components(_build_face_matrix(faces, side), k)
    return _explode_components(pca.project(faces, "grey", "entries")).withColumnRenamed(
        "entry", "coordinate"
    )


def face_svd(
    spark: SparkSession, tables: TablePaths, k: int = N_COMPONENTS, side: int = SIDE
) -> DataFrame:
    """Return the top ``k`` singular values of the centred images and the left singular vectors, keyed by path."""
    faces = _materialize_faces(spark, tables, side)
    svd = truncated_svd(_build_face_matrix(faces, side), k)
    singular_value = F.element_at(
        constant_array(svd.singular_values), F.col("component")
    )
    return _explode_components(svd.left_vectors(faces, "grey", "entries")).select(
        "path",
        "component",
        singular_value.alias("singular_value"),
        F.col("entry").alias("left_entry"),
    )


def face_singular_spectrum(
    spark: SparkSession, tables: TablePaths, k: int = SPECTRUM_LENGTH, side: int = SIDE
) -> DataFrame:
    """Return the top ``k`` singular values and their cumulative sum, for choosing the number of components."""
    values = singular_values(
        _build_face_matrix(_materialize_faces(spark, tables, side), side), k
    )
    rows = zip(range(1, len(values) + 1), values, values.cumsum())
    return small_table(spark, rows, "k int, singular_value double, running_sum double")


def pca_svd_agreement(
    spark: SparkSession, tables: TablePaths, k: int = N_COMPONENTS, side: int = SIDE
) -> DataFrame:
    """Compare each image's PCA projection with its row of ``U * S`` from the SVD, ignoring sign."""
    faces = _materialize_faces(spark, tables, side)
    return _compare_pca_svd(
        faces,
        principal_components(_build_face_matrix(faces, side), k),
        truncated_svd(_build_face_matrix(faces, side), k),
    )


def run(spark: SparkSession, tables: TablePaths, output: str, side: int = SIDE) -> None:
    """Decode the images once, compute and compare PCA and SVD, and export the matrices as CSV."""
    files = _read_grey_vectors(spark, tables, side)
    faces = _filter_decoded(files)
    spectrum = principal_components(_build_face_matrix(faces, side), SPECTRUM_LENGTH)
    pca = spectrum.leading(N_COMPONENTS)
    svd = truncated_svd(_build_face_matrix(faces, side), N_COMPONENTS)

    matrices = {
        "mean_face_csv": pca.mean[:, None],
        "components_csv": pca.directions,
        "right_vectors_csv": svd.directions,
        "singular_values_csv": spectrum.singular_values[None, :],
    }
    for name, matrix in matrices.items():
        export_array(spark, matrix, f"{output}/{name}")

    rank = len(svd.singular_values)
    shapes = [
        ("left_vectors", faces.count(), rank),
        ("singular_values", 1, rank),
        ("right_vectors", side**2, rank),
    ]
    write_tables(
        output,
        eigenfaces=_components_to_pixels(spark, pca, side),
        projections=pca.project(faces, "grey", "coordinates"),
        left_vectors=svd.left_vectors(faces, "grey", "entries"),
        shapes=small_table(
            spark, shapes, "factor string, n_rows bigint, n_columns int"
        ),
        agreement=_compare_pca_svd(faces, pca, svd).agg(
            F.count("*").alias("n_rows"),
            F.count_if("agrees").alias("n_agreeing"),
            F.lit(pca.same_directions(svd, AGREEMENT_TOLERANCE)).alias(
                "same_directions"
            ),
        ),
        undecodable=files.filter(F.col("problem").isNotNull()).select(
            "path", "problem"
        ),
        counts=files.agg(
            F.count("grey").alias("n_decoded"),
            F.count("problem").alias("n_undecodable"),
        ),
    )


def store_pixels(spark: SparkSession, tables: TablePaths, output: str) -> None:
    """Write each image's path and full pixel data, partitioned by ``decoded`` to separate undecodable files."""
    images = decode_images(read_table(spark, tables, "face_files"))
    images.withColumn("decoded", F.col("problem").isNull()).write.parquet(
        output, partitionBy="decoded"
    )


def _read_grey_vectors(spark: SparkSession, tables: TablePaths, side: int) -> DataFrame:
    return grey_vectors(read_table(spark, tables, "face_files"), side, side)


def _filter_decoded(files: DataFrame) -> DataFrame:
    return files.filter(F.col("problem").isNull()).select("path", "grey")


def _materialize_faces(spark: SparkSession, tables: TablePaths, side: int) -> DataFrame:
    """Return ``(path, grey)`` at one byte per pixel, materialized to avoid decoding again on later passes."""
    return _filter_decoded(_read_grey_vectors(spark, tables, side))


def _build_face_matrix(faces: DataFrame, side: int) -> TallMatrix:
    return TallMatrix.of(faces, "grey", side**2)


def _load_components(spark: SparkSession, folder: str) -> Components:
    names = ("mean_face_csv", "components_csv", "singular_values_csv")
    mean, directions, values = (read_array(spark, f"{folder}/{name}") for name in names)
    return Components(mean[:, 0], directions, values[0, : directions.shape[1]])


def _explode_components(vectors: DataFrame) -> DataFrame:
    entries = vectors.select(
        "path", F.posexplode("entries").alias("component", "entry")
    )
    return entries.withColumn("component", F.col("component") + 1)


def _components_to_pixels(
    spark: SparkSession, components: Components, side: int
) -> DataFrame:
    images = components.directions.T.reshape(-1, side, side).tolist()
    return (
        small_table(
            spark,
            enumerate(images, start=1),
            "component int, picture array<array<double>>",
        )
        .select("component", F.posexplode("picture").alias("y", "line"))
        .select("component", "y", F.posexplode("line").alias("x", "loading"))
    )


def _compare_pca_svd(faces: DataFrame, pca: Components, svd: Components) -> DataFrame:
    projections = svd.left_vectors(
        pca.project(faces.withColumn("copy", F.col("grey")), "copy", "pca"),
        "grey",
        "left",
    )
    projections = projections.withColumn(
        "svd", elementwise_product(F.col("left"), constant_array(svd.singular_values))
    )
    return projections.select(
        "path",
        elementwise_abs(F.col("pca")).alias("pca_abs"),
        elementwise_abs(F.col("svd")).alias("svd_abs"),
        max_diff_ignoring_sign(F.col("pca"), F.col("svd")).alias("max_gap"),
    ).withColumn("agrees", F.col("max_gap") <= AGREEMENT_TOLERANCE)
